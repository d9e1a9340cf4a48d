"""Near-duplicate detection by SimHash, with BK-trees over the fingerprints.

Fingerprints within a small Hamming distance must agree on some of their bits:
cut into ``blocks`` parts, two fingerprints that differ in at most ``radius``
bits have ``blocks - radius`` parts in common. Each choice of parts therefore
deals the fingerprints into shards, and every near pair meets in one of them. A
shard's tree keys children by their distance to the parent, so that a search
follows only the edges within the radius. Shards travel with Spark's shuffle,
as all trees together grow with the corpus. A shard sends on one link for each
fingerprint that has a neighbour, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statwarden.llm.common import read_documents, stored
from statwarden.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
LEAF = 256
#: More members are searched in slices, two slices a task.
SHARD_MEMBERS = 20_000
_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
_lanes = np.arange(8, dtype=np.int64) * 256


def _word_runs(data: bytes, keep: int, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text in runs; each run repeats the last ``keep`` words of the one before."""
    start, tail = 0, []
    while start < len(data):
        end = start + size
        while end < len(data) and not data[end : end + 1].isspace():
            end += 1
        words = data[start:end].split()
        yield tail + words
        tail, start = (tail + words)[-keep:] if keep else [], end


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A-Z count as a-z. A text of fewer words is one shingle. A bit is set if it
    is set in more than half of the shingles' XXH64 hashes (seed 42).
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    counts, total, short = np.zeros((8, 8), np.int64), 0, []
    for words in _word_runs(data, shingle_words - 1):
        if len(words) < shingle_words:
            short = words
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - shingle_words + 1]
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[shingle_words - 1 :].tolist())], np.uint64)
        lanes = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _lanes).reshape(-1), minlength=2048).reshape(8, 256)
        counts += lanes @ _bits
        total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(short), 42) if short else 0
    return sum(1 << int(i) for i in np.flatnonzero(2 * counts.reshape(-1) > total))


def simhash_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each text, as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprint(text)


class BKTree:
    """Fingerprints as a tree: children keyed by their Hamming distance to the parent, small subtrees as lists."""

    def __init__(self, values: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(values)) if members is None else members
        self.root, self.rest, self.children = members[0], members[1:], {}
        if len(self.rest) > LEAF:
            distances = np.bitwise_count(values[self.rest] ^ values[self.root])
            if distances.any():
                self.children = {int(d): BKTree(values, self.rest[distances == d]) for d in np.unique(distances)}
                self.rest = self.rest[:0]

    def take(self, values: np.ndarray, waiting: np.ndarray, queries: np.ndarray, radius: int) -> list[np.ndarray]:
        """Members still waiting that are within ``radius`` of any query; they stop waiting."""
        distances = np.bitwise_count(queries ^ values[self.root])
        found = []
        if waiting[self.root] and (distances <= radius).any():
            found.append(np.array([self.root]))
        self.rest = self.rest[waiting[self.rest]]
        for part in np.array_split(queries, 1 + len(queries) * len(self.rest) // 10_000_000) if len(self.rest) else []:
            near = (np.bitwise_count(values[self.rest][:, None] ^ part) <= radius).any(axis=1)
            found.append(self.rest[near])
            self.rest = self.rest[~near]
        for members in found:
            waiting[members] = False
        for distance, child in self.children.items():
            reachable = queries[np.abs(distances.astype(np.int16) - distance) <= radius]
            if len(reachable):
                found += child.take(values, waiting, reachable, radius)
        return found


def shard_links(nodes: np.ndarray, values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """A link from each node to the first one of its group, for the groups that ``radius`` joins within a shard."""
    order = np.argsort(nodes)
    nodes, values = nodes[order], values[order]
    tree, waiting = BKTree(values), np.full(len(values), True)
    for first in range(len(values)):
        if waiting[first]:
            waiting[first], queries = False, values[first : first + 1]
            while len(queries):
                found = np.concatenate([*tree.take(values, waiting, queries, radius), np.zeros(0, np.int64)]).astype(np.int64)
                yield from ((int(n), int(nodes[first])) for n in nodes[found])
                queries = values[found]


def _masks(blocks: int, shared: int) -> list[int]:
    """For each choice of ``shared`` of the blocks, a signed mask of their bits."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = (reduce(int.__or__, chosen) for chosen in combinations(parts, shared))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links_in_partition(radius: int):
    """Search shard after shard of a partition sorted by shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((4, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                kept = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            starts = np.concatenate([[0], 1 + np.flatnonzero((kept[:2, 1:] != kept[:2, :-1]).any(axis=0))]) if kept.shape[1] else np.zeros(1, np.int64)
            ends = np.append(starts[1:], kept.shape[1])
            done = len(starts) - (batch is not None)
            found: list[tuple[int, int]] = []
            for a, b in zip(starts[:done][ends[:done] - starts[:done] > 1], ends[:done][ends[:done] - starts[:done] > 1]):
                nodes, values = kept[2, a:b], kept[3, a:b].view(np.uint64)
                if b - a == 2:
                    if int(values[0] ^ values[1]).bit_count() <= radius:
                        found.append((int(nodes.max()), int(nodes.min())))
                else:
                    found += shard_links(nodes, values, radius)
            kept = kept[:, starts[-1] :]
            yield pa.RecordBatch.from_pydict({"a": [x for x, _ in found], "b": [y for _, y in found]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return search


def near_links(fingerprints: DataFrame, radius: int = MAX_DISTANCE, blocks: int = 6, shard_members: int = SHARD_MEMBERS) -> DataFrame:
    """Links that join every two ``node``s whose ``fingerprint``s differ in at most ``radius`` bits, directly or over others.

    More ``blocks`` make smaller shards but more copies of each fingerprint.
    """
    keys = [F.struct(F.lit(i).cast("long").alias("choice"), F.col("fingerprint").bitwiseAND(m).alias("part")) for i, m in enumerate(_masks(blocks, blocks - radius))]
    dealt = fingerprints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("k")).select(F.xxhash64("k.choice", "k.part").alias("shard"), "node", "fingerprint")
    large = dealt.groupBy("shard").agg(F.count("*").alias("members")).where(F.col("members") > shard_members)
    slices = F.ceil(F.col("members") / shard_members).cast("long")
    own = F.pmod(F.xxhash64("node"), slices)
    other = F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))
    sliced = dealt.join(large, "shard").select("shard", "node", "fingerprint", slices.alias("slices"), own.alias("own"), other.alias("other"))
    pairs = sliced.select("shard", (F.least("own", "other") * F.col("slices") + F.greatest("own", "other") + 1).alias("slice"), "node", "fingerprint")
    whole = dealt.join(large, "shard", "left_anti").select("shard", F.lit(0).cast("long").alias("slice"), "node", "fingerprint")
    shards = whole.union(pairs).repartition("shard", "slice").sortWithinPartitions("shard", "slice")
    return shards.mapInArrow(_links_in_partition(radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest ``doc_id`` of the group. Texts without
    words have fingerprint zero and are linked like others. Rows that share a
    ``doc_id`` are in one group. Rows without one never name a group; a
    fingerprint that only such rows have gets a null group.
    """
    marked = stored(docs.select(F.col("doc_id").cast("long"), simhash_of(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    first = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    nodes = first.where("first_id IS NOT NULL").select(F.col("first_id").alias("node"), "fingerprint")
    groups = connected_components(near_links(nodes, max_distance))
    named = first.join(groups, first.first_id == groups.node, "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return marked.join(named, "fingerprint").select("doc_id", digits, "component_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies in the corpus: for every document its fingerprint and its group."""
    return near_duplicates(read_documents(spark, folder))
