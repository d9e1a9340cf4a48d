"""Sharding documents by extendible hashing.

A directory maps the first bits of a document's hash to a shard. It starts with
one shard; only a shard over its limit of bytes splits, on one more bit, until
every shard fits. Shards thus have prefixes of different lengths. Sizes are
summed for several bits at once, so that few passes settle all splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwarden.llm.common import read_documents, stored

SHARD_BYTES = 64 << 20
BITS_A_PASS = 10
HASH_BITS = 60
#: The last bits of the hash differ between equal rows, so these split too.
ROW_BITS = 20


def _prefix(bits: int) -> Column:
    return F.shiftright("hash", HASH_BITS - bits)


def _directory(unsettled: DataFrame, known: int, bits: int, limit: int) -> DataFrame:
    """Which prefixes of ``bits`` bits become part of which shard: ``prefix``, ``depth``, null where a shard must split on."""
    cells = unsettled.groupBy(_prefix(bits).alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("documents"))
    settled = []
    for depth in range(known, bits + 1):
        shard = Window.partitionBy(F.shiftright("prefix", bits - depth))
        if depth == known and known:
            continue
        fits = (F.sum("bytes").over(shard) <= limit) | (F.sum("documents").over(shard) == 1)
        settled.append(F.when(fits, depth))
    return cells.select("prefix", F.coalesce(*settled).alias("depth"))


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shard of each document, such that no shard's texts exceed ``shard_bytes``.

    One row per input row: ``doc_id``, ``bytes`` (UTF-8, 0 for null), ``shard``
    (its hash prefix in binary digits, empty if there is one shard), ``depth``
    (the number of digits) and ``shard_size``. Equal rows may part. A document
    over the limit has a shard of its own.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS + ROW_BITS)
    row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - ROW_BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    hashed = docs.select(F.col("doc_id").cast("long"), F.shiftleft(place, ROW_BITS).bitwiseOR(row).alias("hash"), size.alias("bytes"))
    unsettled, settled, known = stored(hashed, "hashes"), [], 0
    while True:
        bits = min(known + BITS_A_PASS, HASH_BITS)
        directory = stored(_directory(unsettled, known, bits, shard_bytes), "directory")
        found = unsettled.withColumn("prefix", _prefix(bits)).join(directory, "prefix").drop("prefix")
        last = bits == HASH_BITS or directory.where("depth IS NULL").isEmpty()
        settled.append(found.withColumn("depth", F.coalesce("depth", F.lit(HASH_BITS))) if last else found.where("depth IS NOT NULL"))
        if last:
            break
        unsettled, known = stored(found.where("depth IS NULL").drop("depth"), "hashes"), bits
    digits = F.lpad(F.bin("hash"), HASH_BITS, "0")
    named = reduce(DataFrame.union, settled).withColumn("shard", digits.substr(F.lit(1), F.col("depth")))
    sizes = named.groupBy("shard").agg(F.sum("bytes").alias("shard_size"))
    return named.join(sizes, "shard").select("doc_id", "bytes", "shard", "depth", "shard_size")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus dealt into shards of at most 64 MiB of text."""
    return assign_shards(read_documents(spark, folder))
