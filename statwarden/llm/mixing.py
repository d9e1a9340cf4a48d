"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream and cut into blocks of
equal size, the last one shorter. The source takes its blocks in order, anew
when all are used, until it has its target to the word; so its target says how
many slots it needs. A slot's point is the fractional part of its number times
the golden ratio. Sources own consecutive points, as many as they need slots,
so any stretch of the schedule is close to the target weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwarden.llm.common import parts_for, read_documents, running_total, stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SLOTS = 1 << 17
BLOCK_WORDS = 8192
ROWS_A_PART = 50_000
_range = 1 << 32


def word_count(text: Column) -> Column:
    """Words of a text, split at white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    Sources in order, null last, weigh ``weights`` in turn and share the whole
    size. No target exceeds ``most_repeats`` times its source; what is cut off
    goes to the others by weight, until none is above. That is one level at
    which each source gets its weight's share or its limit, whichever is less.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(order) - 1) % len(weights)]
    weighed = sources.withColumn("weight", turn).withColumn("most", F.col("source_size") * most_repeats)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full), F.lit(0))
    level = weighed.withColumn("level", left / F.sum("weight").over(rest))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    water = level.withColumn("water", F.max(fits).over(everything))
    share = F.coalesce(F.least(F.col("water") * F.col("weight"), F.col("most")), F.col("most"))
    return water.select("source", "source_size", share.cast("double").alias("target"))


def slots_needed(targets: DataFrame, block: int) -> DataFrame:
    """Add to each source its ``blocks``, the ``passes`` over all of them, the ``rest`` in words after these, and ``slots``."""
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    cut = targets.where("source_size > 0").withColumn("blocks", F.ceil(size / block)).withColumn("passes", F.floor(wanted / size))
    cut = cut.withColumn("rest", wanted - F.col("passes") * size)
    return cut.withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block))


def schedule(needs: DataFrame) -> DataFrame:
    """``slot`` and ``source`` for a table of ``source`` and ``slots``, and ``turn``, the slot's rank within its source."""
    spark = needs.sparkSession
    slots = needs.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    owners = needs.withColumn("from", F.coalesce(F.sum("slots").over(earlier), F.lit(0))).where("slots > 0")
    runs = owners.select("source", "slots", "from", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / ROWS_A_PART))).alias("run"))
    last = F.least((F.col("run") + 1) * ROWS_A_PART, F.col("slots")) - 1
    owned = runs.select("source", F.explode(F.sequence(F.col("from") + F.col("run") * ROWS_A_PART, F.col("from") + last)).alias("owned"))
    points = spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") * 2654435769) % _range).alias("point"), F.lit(1).alias("one"))
    points = points.withColumn("all", F.lit(0)).withColumn("part", F.floor(F.col("point") * parts_for(slots, ROWS_A_PART) / _range))
    ranked = running_total(points, "all", "part", [F.col("point"), F.col("slot")], "one", "rank")
    named = ranked.join(owned, F.col("rank") == F.col("owned")).select("slot", "source", "one", F.floor(F.col("slot") / ROWS_A_PART).alias("part"))
    return running_total(named, "source", "part", [F.col("slot")], "one", "turn").select("slot", "source", "turn")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 0, row: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents it is made of.

    The mix has a row for each stretch of a document in a slot: ``slot``,
    ``row``, ``first_word``, ``words``. The documents have ``row``, ``doc_id``,
    ``size`` in words, ``source_size`` and ``target``. ``row`` is a number of
    its own for each document, made here unless given. The same input and
    ``seed`` give the same mix. Null texts and texts without words have size 0
    and are in no slot. A block has as many words as give the whole mix about
    ``SLOTS`` slots, but ``BLOCK_WORDS`` at most.
    """
    number = F.monotonically_increasing_id() if row is None else row
    fields = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"), number.alias("row"))
    sized = stored(fields, "sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats), "targets")
    documents = sized.join(F.broadcast(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "doc_id", "source", "size", "source_size", "target"
    )
    words, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    block = min(BLOCK_WORDS, max(1, words // SLOTS))
    parts = parts_for(rows, ROWS_A_PART)
    dealt = sized.where("size > 0").withColumn("part", F.pmod(F.shiftright("place", 20), F.lit(parts)))
    placed = running_total(dealt, "source", "part", [F.col("place"), F.col("doc_id"), F.col("row")], "size", "begins")
    blocks = F.explode(F.sequence(F.floor(F.col("begins") / block), F.floor((F.col("begins") + F.col("size") - 1) / block))).alias("block")
    stretches = placed.select("source", "row", "size", "begins", blocks)
    first = F.greatest(F.col("block") * block, F.col("begins"))
    last = F.least((F.col("block") + 1) * block, F.col("begins") + F.col("size"))
    stretches = stretches.select("source", "block", "row", "begins", first.alias("first"), last.alias("last"))
    needs = stored(slots_needed(targets, block), "slots")
    owners = needs.select(F.col("source").alias("of"), "source_size", "blocks", "passes", "rest")
    turns = schedule(needs).join(F.broadcast(owners), F.col("source").eqNullSafe(F.col("of")))
    until = F.when(F.floor(F.col("turn") / F.col("blocks")) < F.col("passes"), F.col("source_size")).otherwise(F.col("rest"))
    taken = turns.select("slot", F.col("source").alias("from_source"), (F.col("turn") % F.col("blocks")).alias("from_block"), until.alias("until"))
    same = F.col("source").eqNullSafe(F.col("from_source")) & (F.col("block") == F.col("from_block"))
    words_of = F.least("last", "until") - F.col("first")
    mix = stretches.join(taken, same).select("slot", "row", (F.col("first") - F.col("begins")).alias("first_word"), words_of.alias("words"))
    return mix.where("words > 0"), documents


def words_taken_by_row(docs: DataFrame, **settings) -> DataFrame:
    """What ``words_taken`` lists, with the number of each document's ``row`` and the ``slots`` in which it begins, in order."""
    mix, documents = mix_sources(docs, **settings)
    begins = F.array_sort(F.collect_list(F.when(F.col("first_word") == 0, F.col("slot"))))
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"), begins.alias("slots"))
    joined = documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return joined.select("row", "doc_id", "size", "source_size", "target", "taken", "slots")


def words_taken(docs: DataFrame, **settings) -> DataFrame:
    """For each document its size, its source's size and target, and how many of its words the mix takes, repeats counted.

    ``first_slot`` is the slot of the schedule in which the document first
    begins; null if the mix leaves it out. In this order the mix is read.
    """
    return words_taken_by_row(docs, **settings).withColumn("first_slot", F.get("slots", F.lit(0))).drop("row", "slots")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a training mix takes that weighs the sources 5, 2, 1 in turn."""
    return words_taken(read_documents(spark, folder))
