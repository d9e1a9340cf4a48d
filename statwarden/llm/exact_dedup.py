"""Exact deduplication by content-defined chunks.

A text without its white space is cut where its own bytes say so, which gives
equal texts equal chunks. A text is then the ordered list of its chunks'
identifiers, and documents are compared by these short lists; the texts are read
once and never moved. An identifier is 64 bits of the chunk's SHA-256 digest. It
is verified against the whole digest: where one identifier stands for different
chunks, the chunks are told apart by a number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwarden.llm.common import read_documents, stored

SPACE = b" \t\n\v\f\r"
SMALLEST, USUAL_BITS, LARGEST = 512, 11, 16384
RECIPE = "doc_id long, row long, chars long, text_sha256 string, recipe array<long>, digests array<binary>"


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of some bytes end.

    A chunk ends where a hash of the last eight bytes has ``USUAL_BITS`` leading
    zeros, after ``SMALLEST`` bytes at least and ``LARGEST`` at most.
    """
    if len(data) <= SMALLEST:
        return [len(data)] if data else []
    window = np.frombuffer(data, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        window = (window[:-width] << np.uint64(8 * width)) | window[width:]
    marks = np.flatnonzero((window * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - USUAL_BITS) == 0) + 8
    ends, last = [], 0
    while len(data) - last > SMALLEST:
        at = np.searchsorted(marks, last + SMALLEST)
        last = min(int(marks[at]) if at < len(marks) else len(data), last + LARGEST, len(data))
        ends.append(last)
    if last < len(data):
        ends.append(len(data))
    return ends


def chunks(data: bytes) -> list[bytes]:
    ends = chunk_ends(data)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def recipes(docs: DataFrame, identifier_bits: int = 64) -> DataFrame:
    """For each document its code points, the digest of its normalised text, and its chunks' identifiers and digests."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                whole = text.as_py() or b""
                chars = len(whole) - int(np.count_nonzero((np.frombuffer(whole, np.uint8) & 0xC0) == 0x80))
                data = whole.translate(None, SPACE)
                digests = [hashlib.sha256(c).digest() for c in chunks(data)]
                recipe = [int.from_bytes(d[:8], "big", signed=True) >> (64 - identifier_bits) for d in digests]
                rows.append((chars, hashlib.sha256(data).hexdigest(), recipe, digests))
            kinds = (("chars", pa.int64()), ("text_sha256", pa.string()), ("recipe", pa.list_(pa.int64())), ("digests", pa.list_(pa.binary())))
            made = [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), *made], ["doc_id", "row", *(name for name, _ in kinds)])

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text")
    return rows.mapInArrow(build, RECIPE)


def clashing_chunks(listed: DataFrame) -> DataFrame:
    """Chunks whose identifier also stands for another chunk, with a number each: ``digest`` and ``variant``."""
    known = listed.select(F.explode(F.arrays_zip("recipe", "digests")).alias("c")).select("c.recipe", F.col("c.digests").alias("digest")).distinct()
    shared = known.groupBy("recipe").agg(F.count("*").alias("n")).where("n > 1")
    order = Window.partitionBy("recipe").orderBy("digest")
    return known.join(shared, "recipe", "left_semi").select("digest", F.row_number().over(order).alias("variant"))


def _told_apart(listed: DataFrame, clashes: DataFrame) -> DataFrame:
    """The recipes, followed by the place and number of each clashing chunk."""
    places = listed.select("row", F.posexplode("digests").alias("place", "digest")).join(clashes, "digest")
    numbers = places.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "variant"))).alias("found"))
    extra = F.flatten(F.transform("found", lambda x: F.array(x["place"].cast("long"), x["variant"].cast("long"))))
    return listed.join(numbers, "row", "left").withColumn("recipe", F.concat("recipe", F.coalesce(extra, F.array().cast("array<long>")))).drop("found")


def exact_duplicates(docs: DataFrame, identifier_bits: int = 64) -> DataFrame:
    """Which documents have equal texts, white space aside, and which of them stay.

    Null texts count as empty, and empty texts are equal. Of equal texts the one
    with the most code points stays, then the smallest ``doc_id`` (null last),
    then the first row, so repeated rows leave one. One row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    listed = stored(recipes(docs, identifier_bits), "recipes")
    clashes = stored(clashing_chunks(listed), "clashes")
    if not clashes.isEmpty():
        listed = stored(_told_apart(listed, clashes), "recipes")
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("best")
    groups = listed.groupBy("recipe").agg(F.count("*").alias("group_size"), best)
    return listed.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in the corpus: for every document the one that stays for it."""
    return exact_duplicates(read_documents(spark, folder))
