"""From raw documents to packed training sequences.

Low-quality documents, exact copies and near copies go; what is left is mixed
to target weights by source and packed into sequences. Each stage takes the
documents that the stage before it kept and is written before the next begins,
so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statwarden.llm.common import read_documents, stored
from statwarden.llm.exact_dedup import exact_duplicates
from statwarden.llm.mixing import words_taken_by_row
from statwarden.llm.packing import pack_documents
from statwarden.llm.quality import THRESHOLD, fit_quality_model, labelled_texts, quality_of
from statwarden.llm.simhash import near_duplicates
from statwarden.llm.token_ids import default_tokenizer


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, or with underscores in front if the documents have such a column."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name = f"_{name}"
    return name


def _matching(docs: DataFrame, kept: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The documents whose ``keys`` are in ``kept``; a null key matches null."""
    wanted = kept.select(*(F.col(k).alias(f"_kept_{k}") for k in keys))
    same = F.lit(True)
    for name, value in keys.items():
        same = same & value.eqNullSafe(F.col(f"_kept_{name}"))
    return docs.join(wanted, same, "left_semi")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, learned from the labelled ones among them, does not reject.

    Null texts are judged as empty ones; repeated rows are judged alike.
    """
    model = fit_quality_model(labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return docs.where(quality_of(spark, model, F.col("text")) >= THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside. Of fully repeated rows one stays."""
    decided = stored(exact_duplicates(docs), "copies")
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), " \t\n\v\f\r", ""), 256)
    kept = _matching(docs, decided.where("kept"), {"doc_id": docs.doc_id, "text_sha256": digest})
    if decided.groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        return kept
    name = _new_name(docs, "digest")
    return kept.withColumn(name, digest).dropDuplicates(["doc_id", name]).drop(name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. Documents without an identifier stay."""
    groups = stored(near_duplicates(docs), "near-copies")
    kept = _matching(docs.where("doc_id IS NOT NULL"), groups.where("doc_id = component_id"), {"doc_id": docs.doc_id})
    if not groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number, in the order of the mix's schedule.

    Documents without words are in no slot and go. Repeated rows are mixed one
    by one, also those without an identifier.
    """
    row, slot = (_new_name(docs, name) for name in ("row", "slot"))
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    times = F.round(F.col("taken") / F.nullif(F.col("size"), F.lit(0))).cast("int")
    copies = words_taken_by_row(numbered, row=F.col(row)).where("taken > 0").select(F.col("row").alias(row), F.explode(F.slice("slots", F.lit(1), times)).alias(slot))
    return numbered.join(copies, row).repartitionByRange(slot, row).sortWithinPartitions(slot, row).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of a document lies in the training sequences.

    A null or empty text is its end token alone; repeated rows are packed one by one.
    """
    return pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mix", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result places them in sequences."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
