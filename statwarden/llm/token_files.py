"""Token files with keyed access.

A file set is a Parquet folder with one row per block, in ascending order of
documents. A block holds the raw identifiers of its documents one after another
(little-endian, unsigned, 32 bits) and a minimal perfect hash index over their
keys: bucket seeds send each key to a slot of its own, and the slot holds a
fingerprint of the key and where its identifiers begin and end. A lookup hashes
a key once and reads one slot; a key that is not there fails the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwarden.llm.common import parts_for, read_documents
from statwarden.llm.token_ids import END_OF_DOCUMENT, default_tokenizer, encoded
from statwarden.plans.context import work_dir

BLOCK_BYTES = 4 << 20
FILE_CHARS = 24 << 20
KEYS_A_BUCKET = 4
BLOCK = "first_id long, last_id long, no_id boolean, tokens long, doc_ids binary, seeds binary, slots binary, ends binary, ids binary"
NO_ID = -(1 << 63)
_mix = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _hash(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each key under a seed."""
    x = keys.astype(np.int64).view(np.uint64) + (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)) * _mix[0]
    x = (x ^ (x >> np.uint64(30))) * _mix[1]
    x = (x ^ (x >> np.uint64(27))) * _mix[2]
    return x ^ (x >> np.uint64(31))


@dataclass
class KeyIndex:
    """A minimal perfect hash: ``seeds`` by bucket; by slot, a key's fingerprint and its position."""

    seeds: np.ndarray
    fingerprints: np.ndarray
    positions: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """Index different keys: large buckets first, each takes the first seed that sends its keys to free slots."""
        n = len(keys)
        seeds, positions = np.zeros(max(1, -(-n // KEYS_A_BUCKET)), np.uint32), np.full(n, -1, np.int32)
        bucket = (_hash(keys, 0) % np.uint64(len(seeds))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=len(seeds))
        starts = np.cumsum(sizes) - sizes
        tried = np.arange(1, 65)
        for b in np.argsort(-sizes, kind="stable")[: int((sizes > 0).sum())]:
            members = order[starts[b] : starts[b] + sizes[b]]
            base = 0
            while True:
                slots = (_hash(keys[members][None, :], (tried + base)[:, None]) % np.uint64(n)).astype(np.int64)
                free = (positions[slots] < 0).all(axis=1)
                if len(members) > 1:
                    ordered = np.sort(slots, axis=1)
                    free &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if free.any():
                    first = int(np.argmax(free))
                    seeds[b] = tried[first] + base
                    positions[slots[first]] = members
                    break
                base += len(tried)
        return cls(seeds, (_hash(keys[positions], 1 << 40) >> np.uint64(32)).astype(np.uint32), positions)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1 for keys that were not indexed (but for one in four billion)."""
        if not len(self.positions):
            return np.full(len(keys), -1)
        seeds = self.seeds[(_hash(keys, 0) % np.uint64(len(self.seeds))).astype(np.int64)]
        slots = (_hash(keys, seeds) % np.uint64(len(self.positions))).astype(np.int64)
        known = self.fingerprints[slots] == (_hash(keys, 1 << 40) >> np.uint64(32)).astype(np.uint32)
        return np.where(known, self.positions[slots], -1)


def _block(doc_ids: list[int | None], ids: list[bytes]) -> dict:
    """One block's row. The index leads to the first document of each key; repeated keys follow it."""
    keys = np.array([NO_ID if d is None else d for d in doc_ids], "<i8")
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    index = KeyIndex.build(keys[firsts])
    slots = np.stack([index.fingerprints, firsts[index.positions].astype(np.uint32)], axis=1).astype("<u4")
    known = [d for d in doc_ids if d is not None]
    return {
        "first_id": min(known, default=None),
        "last_id": max(known, default=None),
        "no_id": len(known) < len(doc_ids),
        "tokens": sum(map(len, ids)) // 4,
        "doc_ids": keys.tobytes(),
        "seeds": index.seeds.astype("<u4").tobytes(),
        "slots": slots.tobytes(),
        "ends": np.cumsum([len(i) // 4 for i in ids], dtype="<i8").tobytes(),
        "ids": b"".join(ids),
    }


def write_token_files(docs: DataFrame, tokenizer: str, path: str, block_bytes: int = BLOCK_BYTES) -> None:
    """Encode every text, end it with token 2 and write the files in ascending ``doc_id`` order, null last.

    Null texts count as empty. Repeated identifiers stay side by side. A task
    holds one block at a time; a document longer than a block has its own.
    """
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in BLOCK.split(", "))])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for doc_id, own in encoded(tokenizer, batch):
                doc_ids.append(doc_id)
                ids.append(own + end)
                size += len(ids[-1])
                if size >= block_bytes:
                    yield pa.RecordBatch.from_pylist([_block(doc_ids, ids)], schema)
                    doc_ids, ids, size = [], [], 0
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_block(doc_ids, ids)], schema)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    characters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    order = F.col("doc_id").asc_nulls_last()
    ordered = rows.repartitionByRange(parts_for(characters, FILE_CHARS), order).sortWithinPartitions(order, "text")
    ordered.mapInArrow(blocks, BLOCK).write.option("compression", "zstd").parquet(path)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The blocks of some batches as Python values, one at a time."""
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _parts(row: dict) -> tuple[np.ndarray, KeyIndex, np.ndarray]:
    """A block's keys, its index and where each document's identifiers end, from 0 on."""
    slots = np.frombuffer(row["slots"], "<u4").reshape(-1, 2)
    index = KeyIndex(np.frombuffer(row["seeds"], "<u4"), slots[:, 0], slots[:, 1].astype(np.int64))
    return np.frombuffer(row["doc_ids"], "<i8"), index, np.concatenate([[0], np.frombuffer(row["ends"], "<i8")])


def _found(keys: np.ndarray, block_keys: np.ndarray, index: KeyIndex) -> Iterator[tuple[int, int]]:
    """Each key with the position of every document it has in a block."""
    for key, position in zip(keys.tolist(), index.find(keys).tolist()):
        while 0 <= position < len(block_keys) and block_keys[position] == key:
            yield key, position
            position += 1


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold, one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the identifiers of all documents before it. Every document
    is found by its key through its block's index.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    place = F.struct(F.isnull("first_id").alias("none"), "first_id", "last_id", "no_id").alias("place")
    named = blocks.select("*", place, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    earlier_files = Window.orderBy("place", "file").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    files = named.groupBy("file").agg(F.min("place").alias("place"), F.sum("tokens").alias("tokens"))
    files = files.select("file", F.coalesce(F.sum("tokens").over(earlier_files), F.lit(0)).alias("before_file"))
    within = F.coalesce(F.sum("tokens").over(earlier_blocks), F.lit(0))
    starts = named.select("file", "row", within.alias("before_block")).join(files, "file")
    starts = starts.select("file", "row", (F.col("before_file") + F.col("before_block")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys, index, ends = _parts(row)
            out = [
                (None if key == NO_ID else key, int(ends[i]), int(ends[i + 1] - ends[i]), crc32(row["ids"][4 * ends[i] : 4 * ends[i + 1]]))
                for key, i in _found(np.unique(keys), keys, index)
            ]
            names = ["doc_id", "within", "n_tokens", "ids_crc32"]
            made = [pa.array([r[k] for r in out], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([*made, pa.array([row["file"]] * len(out)), pa.array([row["row"]] * len(out))], [*names, "file", "row"])

    found = named.drop("place").mapInArrow(documents, "doc_id long, within long, n_tokens long, ids_crc32 long, file string, row long")
    joined = found.join(starts, ["file", "row"])
    return joined.select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def look_up(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the given documents; only blocks whose range holds one of them are read."""
    wanted = sorted({int(d) for d in doc_ids})
    blocks = spark.read.schema(BLOCK).parquet(path)
    near = F.exists(F.array(*(F.lit(d).cast("long") for d in wanted)), lambda d: d.between(F.col("first_id"), F.col("last_id"))) if wanted else F.lit(False)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys, index, ends = _parts(row)
            ids = np.frombuffer(row["ids"], "<u4")
            out = [(key, ids[ends[i] : ends[i + 1]].astype(np.int64)) for key, i in _found(np.array(wanted), keys, index)]
            kinds = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_pydict({"doc_id": [k for k, _ in out], "ids": [v for _, v in out]}, kinds)

    if wanted:
        blocks = blocks.where((F.col("last_id") >= wanted[0]) & (F.col("first_id") <= wanted[-1]))
    return blocks.where(near).mapInArrow(read, "doc_id long, ids array<long>")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list its documents as the files give them back."""
    path = f"{work_dir(spark)}/token-files-{uuid4().hex}"
    write_token_files(read_documents(spark, folder), default_tokenizer("word_bpe_49k.json"), path)
    return read_token_files(spark, path)
