"""What the corpus operators share: reading documents, stored tables, samples and running totals."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwarden.plans.context import work_dir

PIECE_CHARS = 1 << 20
_SPACE = re.compile(r"\s")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared work directory and read it back.

    Cuts the lineage: a lost executor costs a file read, not the work before.
    """
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The whole text in pieces of about ``size`` characters, cut before white space."""
    start = 0
    while len(text) - start > size:
        cut = _SPACE.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document's identifier falls into one of ``folds`` fixed parts."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _sampled_hashes(rows: DataFrame, per_label: int) -> DataFrame:
    """The rows of about ``per_label`` different values of ``text_hash`` for each ``label``."""
    sizes = rows.groupBy("label").agg(F.approx_count_distinct("text_hash").alias("texts"))
    share = sizes.select("label", (F.lit(per_label) / F.col("texts")).alias("share"))
    point = F.shiftrightunsigned(F.xxhash64(F.lit(per_label), "text_hash"), 11) / F.lit(float(1 << 53))
    return rows.join(F.broadcast(share), "label").where(point < F.col("share"))


def sample_by_label(labelled: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` different texts of each ``label``, from a table of ``text`` and ``label``.

    Texts are chosen by their hash, so a run can be repeated and copies of a
    text count once, however many there are.
    """
    rows = labelled.select("label", "text", F.xxhash64("text").alias("text_hash")).where("text IS NOT NULL AND label IS NOT NULL")
    return _sampled_hashes(rows, per_label).groupBy("label", "text_hash").agg(F.first("text").alias("text")).select("label", "text")


def sample_by_known_label(docs: DataFrame, known: DataFrame, per_label: int) -> DataFrame:
    """The same from ``docs`` (``doc_id``, ``text``) and a table of ``doc_id`` and ``label``, without moving all texts.

    The join and the choice see hashes only. The list of chosen ones is as short
    as the sample, and a second scan picks their texts.
    """
    hashes = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"))
    labelled = stored(hashes.join(known.where("label IS NOT NULL"), "doc_id").select("label", "text_hash"), "labelled")
    chosen = stored(_sampled_hashes(labelled, per_label).select("label", "text_hash").distinct(), "chosen")
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).join(F.broadcast(chosen), "text_hash")
    return stored(texts.groupBy("label", "text_hash").agg(F.first("text").alias("text")).select("label", "text"), "sample")


def running_total(df: DataFrame, key: str, part: str, order: list[Column], value: str, total: str) -> DataFrame:
    """Add ``total``, the sum of ``value`` over a key's earlier rows.

    ``part`` splits a key's rows into consecutive parts (its values follow the
    order). Sums of parts are taken first, so no task sees all rows of a key.
    """
    parts = df.groupBy(key, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        F.col(key).alias("_key"), F.col(part).alias("_part"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = df.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = within.join(before, F.col(key).eqNullSafe(F.col("_key")) & F.col(part).eqNullSafe(F.col("_part")))
    return joined.withColumn(total, F.col("_before") + F.col("_within")).drop("_key", "_part", "_before", "_within")


def parts_for(rows: int, rows_a_part: int) -> int:
    """How many parts of about ``rows_a_part`` rows a table needs."""
    return max(1, math.ceil(rows / rows_a_part))
