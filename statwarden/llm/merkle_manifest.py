"""A Merkle manifest of a corpus: one root digest, and a proof for every document.

Each source has a tree over its documents, and one tree joins the sources. A
node is the digest of up to 16 consecutive ones below it. Trees are built by
aligned builders: each takes 4096 consecutive nodes and appends all nodes above
them to a log as they are completed. Where a node stands in such a log follows
from sizes alone, so a proof reads a node's siblings by position. The builders'
last nodes are the bottom of the next storey, until one builder holds the top.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statwarden.llm.common import in_fold, read_documents, running_total, stored
from statwarden.plans.context import work_dir

RUN = 16
LEVELS = 3
SEGMENT = RUN**LEVELS
SEGMENTS = "tree long, segment long, nodes int, top boolean, log binary"
PATHS = "tree long, segment long, above array<array<string>>, subroot string, root string"


def digest_of(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """The digest of a document's fields, each led by its length in bytes; a null field is a dash."""
    fields = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in (doc_id, source, lang, n_chars, text)]
    return F.sha2(F.concat(*fields), 256)


def position(level: int, index: np.ndarray | int, nodes: int, height: int) -> np.ndarray | int:
    """Where a node stands in the log of a tree over ``nodes`` bottom nodes.

    Before it stand all bottom nodes up to its own last one, and whatever was
    completed with them: its own levels in full, higher ones but for the last.
    """
    last = np.minimum((np.asarray(index) + 1) * RUN**level, nodes)
    done = sum(-(-last // RUN**k) for k in range(level + 1))
    return done + sum((last - 1) // RUN**k for k in range(level + 1, height + 1)) - 1


def height_of(nodes: int, top: bool) -> int:
    """The levels above a builder's bottom nodes: up to a single one at the top, else always the same number."""
    height = 0
    while top and nodes > RUN**height:
        height += 1
    return height if top else LEVELS


def build_log(digests: list[str], top: bool) -> bytes:
    """All nodes over some bottom nodes, in the order in which they are completed."""
    height = height_of(len(digests), top)
    log = np.zeros((int(position(height, 0, len(digests), height)) + 1, 32), np.uint8)
    level = digests
    for k in range(height + 1):
        log[position(k, np.arange(len(level)), len(digests), height)] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        level = [digest_of(*level[i : i + RUN]) for i in range(0, len(level), RUN)]
    return log.tobytes()


def siblings(log: bytes, nodes: int, top: bool) -> Iterator[list[list[str]]]:
    """For each bottom node, level by level, the digests to its left and right in its run, each joined."""
    height, rows = height_of(nodes, top), np.frombuffer(log, np.uint8).reshape(-1, 32)
    levels = [rows[position(k, np.arange(-(-nodes // RUN**k)), nodes, height)].tobytes().hex() for k in range(height)]
    beside: dict[tuple[int, int], list[str]] = {}
    for i in range(nodes):
        path = []
        for k, text in enumerate(levels):
            at = i // RUN**k
            if (k, at) not in beside:
                run = at // RUN * RUN * 64
                beside[k, at] = [text[run : at * 64], text[at * 64 + 64 : run + RUN * 64]]
            path.append(beside[k, at])
        yield path


def fold(node: str, path: list[list[str]]) -> str:
    """The digest that a node leads to with the given siblings."""
    for left, right in path:
        node = digest_of(left, node, right)
    return node


def write_trees(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Build the trees of ``nodes`` (``tree``, ``index``, ``digest``, ``total``) and return the stored log of each storey."""
    spark, storeys = nodes.sparkSession, []

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("index"), bool(rows.total.iloc[0] <= SEGMENT)
        return pd.DataFrame({"tree": [key[0]], "segment": [key[1]], "nodes": [len(rows)], "top": [top], "log": [build_log(rows.digest.tolist(), top)]})

    while True:
        segment = F.floor(F.col("index") / SEGMENT).alias("segment")
        target = f"{path}/storey={len(storeys)}"
        nodes.groupBy("tree", segment).applyInPandas(build, SEGMENTS).write.parquet(target)
        storeys.append(spark.read.schema(SEGMENTS).parquet(target))
        below = storeys[-1].where("NOT top")
        if below.isEmpty():
            return storeys
        totals = below.groupBy("tree").agg(F.count("*").alias("total"))
        nodes = below.select("tree", F.col("segment").alias("index"), _last(below).alias("digest")).join(totals, "tree")


def _last(segments: DataFrame) -> Column:
    """The digest that a builder completed last."""
    return F.lower(F.hex(F.substring("log", F.length("log") - 31, F.lit(32))))


def _with_paths(storey: DataFrame, tops: DataFrame, upper: DataFrame | None) -> DataFrame:
    """A storey's logs with the siblings above each: from the storey above, or, at a tree's top, from ``tops``."""
    found = storey.where("top").join(tops, ["tree", "segment"])
    return found if upper is None else found.unionByName(storey.where("NOT top").join(upper, ["tree", "segment"]))


def paths_down(storeys: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest storey's logs with the siblings above each of them."""

    def down(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                above = [list(x) for x in row.above]
                yield pd.DataFrame(
                    [(row.tree, row.segment * SEGMENT + i, path + above, row.subroot, row.root) for i, path in enumerate(siblings(row.log, row.nodes, row.top))],
                    columns=["tree", "segment", "above", "subroot", "root"],
                )

    upper = None
    for storey in reversed(storeys[1:]):
        upper = _with_paths(storey, tops, upper).mapInPandas(down, PATHS)
    return _with_paths(storeys[0], tops, upper)


def numbered(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Add ``index``, each row's place from 0 on within its ``key``; a large key is numbered by many tasks."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(ranges, F.col(key), *order).select("*", F.spark_partition_id().alias("part"), F.lit(1).alias("one"))
    return running_total(stored(dealt, "numbered"), key, "part", order, "one", "index").drop("part", "one")


def checked_documents(docs: DataFrame, received: Column, path: str) -> DataFrame:
    """Write the manifest of ``docs`` to a new folder and check the texts received for them against its root.

    Leaves are ordered by ``doc_id`` within a source, null first, then by
    digest, so repeated rows have leaves of their own; null sources form one.
    Fields may be null, and other columns are left out. One row per document:
    ``doc_id``, ``leaf``, ``subroot`` and ``root`` (of its source, of all),
    ``proof_sha256`` (of its siblings), ``folded_root`` (from the received text
    and those siblings) and ``verified``. Without documents there are no rows.
    """
    spark = docs.sparkSession
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    leaf = leaf_digest(*fields)
    changed = F.when(~received.eqNullSafe(F.col("text")), leaf_digest(*fields[:4], received))
    leaves = stored(docs.select("doc_id", "source", leaf.alias("digest"), changed.alias("received")), "leaves")
    indexed = numbered(leaves, "source", [F.col("doc_id"), F.col("digest")])
    sizes = leaves.groupBy("source").agg(F.count("*").alias("total")).withColumn("all", F.lit(0).cast("long"))
    trees = stored(numbered(sizes, "all", [F.col("source")]).select(F.col("source").alias("name"), "total", F.col("index").alias("tree")), "trees")
    placed = stored(indexed.join(trees, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name"), "placed")

    storeys = write_trees(placed.select("tree", "index", "digest", "total"), f"{path}/documents")
    tops = [s.where("top").select(F.col("tree").alias("index"), _last(s).alias("digest")) for s in storeys]
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.union(more)
    subroots = subroots.select(F.lit(0).cast("long").alias("tree"), "index", "digest", F.lit(trees.count()).alias("total"))
    joined = write_trees(subroots, f"{path}/sources")
    whole = joined[-1].where("top")
    top = whole.select("tree", "segment", F.array().cast("array<array<string>>").alias("above"), F.lit("").alias("subroot"), _last(whole).alias("root"))

    def of_sources(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                digests = np.frombuffer(row.log, np.uint8).reshape(-1, 32)[position(0, np.arange(row.nodes), row.nodes, height_of(row.nodes, row.top))]
                above = [list(x) for x in row.above]
                yield pd.DataFrame(
                    [
                        (row.segment * SEGMENT + i, 0, path + above, digests[i].tobytes().hex(), row.root)
                        for i, path in enumerate(siblings(row.log, row.nodes, row.top))
                    ],
                    columns=["tree", "segment", "above", "subroot", "root"],
                )

    source_tops = stored(paths_down(joined, top).mapInPandas(of_sources, PATHS), "subroots")

    def check(key: tuple, rows: pd.DataFrame, logs: pd.DataFrame) -> pd.DataFrame:
        log = logs.iloc[0]
        above = [list(x) for x in log.above]
        paths, folded, tails = list(siblings(log.log, log.nodes, log.top)), {}, {}
        out = []
        for doc_id, digest, received, index in zip(rows.doc_id, rows.digest, rows.received, rows["index"]):
            path, run = paths[index % SEGMENT] + above, index % SEGMENT // RUN
            if run not in tails:
                tails[run] = "".join(left + right for left, right in path[1:])
            proof = digest_of(*(path[0] if path else []), tails[run])
            node = fold(received or digest, path[:1])
            if (run, node) not in folded:
                folded[run, node] = fold(node, path[1:])
            node = folded[run, node]
            out.append((doc_id, digest, log.subroot, log.root, proof, node, node == log.root))
        return pd.DataFrame(out, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]).astype({"doc_id": "Int64"})

    logs = paths_down(storeys, source_tops).groupBy("tree", "segment")
    documents = placed.withColumn("segment", F.floor(F.col("index") / SEGMENT)).groupBy("tree", "segment")
    columns = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return documents.cogroup(logs).applyInPandas(check, columns)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus's manifest, checked against texts of which a fifth lost their capital letters."""
    docs = read_documents(spark, folder)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    received = F.when(in_fold(F.col("doc_id"), 5, 0), lower).otherwise(F.col("text"))
    return checked_documents(docs, received, f"{work_dir(spark)}/manifest-{uuid4().hex}")
