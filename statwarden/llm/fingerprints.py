"""Document fingerprints by consistent weighted sampling.

A document's terms are its five-word shingles, weighted by how often they
occur. For each sample a term draws two gamma variates and a uniform one from
its hash; they fix steps of weight (level 0, 1, ...) and a priority for every
level. A term takes part with the highest level that its weight reaches, and
the document keeps the level of the lowest priority. Two documents have the same
sample with a probability equal to their generalised Jaccard similarity, so the
share of equal samples estimates it.

A Gamma(2, 1) variate is the sum of two exponential ones, and its product with
a uniform variate is exponential, too. Drawn in these parts, the priority of
level 0 rises with a single uniform variate. Priorities are therefore kept on
that scale, where a term that occurs once needs no more than its hash.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwarden.llm.common import read_documents

SHINGLE_WORDS = 5
SAMPLES = 64
#: Tasks for each of the session's shuffle partitions: a text's terms take many times its room, and those of a task should fit in memory.
TASKS = 8
SPACE = r"[\x20\x09-\x0D]+"


def _draw(term: Column, number: Column | int) -> Column:
    return F.xxhash64(term.bitwiseXOR(number))


def _exponential(draw: Column) -> Column:
    """An exponential variate that rises with a hash."""
    return -F.log1p(-((F.shiftright(draw, 12) + F.lit(0.5)) / F.lit(float(1 << 52)) + F.lit(0.5)))


def repeated_priorities(term: Column, weight: Column) -> Column:
    """For each sample, the priority of a term at the highest level that its weight reaches, on the scale of hashes.

    With c and r from Gamma(2, 1) and b uniform, a level is r wide on the scale
    of log weights, and offset by b * r. ``first`` is c times a uniform variate
    v, ``rest`` is c * (1 - v), ``offset`` is b * r, and (1 - b) * r is -ln v.
    """

    def priority(number: Column) -> Column:
        draw = _draw(term, number)
        first, rest, offset = _exponential(draw), _exponential(F.xxhash64(draw)), _exponential(F.xxhash64(draw, F.lit(1)))
        width = offset + F.log1p(rest / first)
        level = F.floor((F.ln(weight) + offset) / width)
        uniform = -F.expm1(-first * F.exp(-width * level))
        return F.when(level == 0, draw).otherwise(((uniform - 0.5) * F.lit(float((1 << 64) - (1 << 12)))).cast("long"))

    return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(SAMPLES - 1).cast("long")), priority)


def padded_words(text: Column) -> Column:
    """The words of a text, filled up with empty ones to the length of a shingle."""
    found = F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")
    return F.concat(found, F.array_repeat(F.lit(""), F.greatest(SHINGLE_WORDS - F.size(found), F.lit(0))))


def shingles(words: Column) -> Column:
    """The shingles of padded words, as an array of structs; a shorter text is one shingle, also an empty one."""
    return F.arrays_zip(*(F.slice(words, k + 1, F.size(words) - SHINGLE_WORDS + 1) for k in range(SHINGLE_WORDS)))


def signatures(texts: DataFrame, keys: list[str], versions: list[str]) -> DataFrame:
    """For each row of ``keys``, an array of 16-bit samples for every column named in ``versions``.

    Versions of a text share most terms, so a term draws once for all versions
    in which it weighs the same: ``held_by`` has a bit for each of them. A
    priority belongs to one level of one term, so its hash names the sample.
    """
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("version"), F.col(c).alias("text")) for k, c in enumerate(versions)))).alias("v")
    split = texts.select(*keys, each).select(*keys, "v.version", padded_words(F.col("v.text")).alias("words"))
    terms = split.select(*keys, "version", F.explode(shingles(F.col("words"))).alias("shingle"))
    counts = [F.count_if(F.col("version") == v).alias(f"n{v}") for v in range(len(versions))]
    weighted = terms.select(*keys, "version", F.xxhash64("shingle").alias("term")).groupBy(*keys, "term").agg(*counts)
    weights = F.array_distinct(F.array(*(f"n{v}" for v in range(len(versions)))))
    single = weighted.withColumn("weight", F.explode(F.filter(weights, lambda n: n > 0)))
    held_by = sum((F.when(F.col("weight") == F.col(f"n{v}"), 1 << v).otherwise(0) for v in range(len(versions))), F.lit(0))
    repeated = F.when(F.col("weight") > 1, repeated_priorities(F.col("term"), F.col("weight")))
    elements = single.select(*keys, held_by.alias("held_by"), "term", repeated.alias("repeated"))
    drawn = elements.groupBy(*keys, "held_by").agg(
        *(F.min(F.coalesce(F.get("repeated", F.lit(k)), _draw(F.col("term"), k))).alias(f"s{k}") for k in range(SAMPLES))
    )
    found = [
        F.xxhash64(F.min(F.when(F.col("held_by").bitwiseAND(1 << v) != 0, F.col(f"s{k}")))).bitwiseAND(0xFFFF).cast("int").alias(f"{name}_{k}")
        for v, name in enumerate(versions)
        for k in range(SAMPLES)
    ]
    wide = drawn.groupBy(*keys).agg(*found)
    return wide.select(*keys, *(F.array(*(f"{name}_{k}" for k in range(SAMPLES))).alias(name) for name in versions))


def likeness(a: Column, b: Column) -> Column:
    """The estimated similarity of two documents: the share of equal samples."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(SAMPLES)


def as_text(samples: Column) -> Column:
    """Samples as hexadecimal digits, four each."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 4, "0")), ""))


def with_next(docs: DataFrame) -> DataFrame:
    """Each document with the text of the next one in falling ``doc_id`` order; the first one follows the last.

    Documents are dealt into ranges of ``doc_id``, and each range also gets the
    document that follows it (``guest``), so ranges are independent. ``bucket``
    and ``place`` identify a row. Documents without an identifier take a place
    by the hash of their text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    tasks = TASKS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * tasks
    edges = rows.approxQuantile("key", [k / ranges for k in range(1, ranges)], 1 / (4 * ranges))
    splits = [float("-inf"), *sorted(set(edges)), float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    dealt = Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(rows)
    dealt = dealt.withColumn("bucket", F.col("range").cast("int")).drop("range")
    tops = dealt.groupBy("bucket").agg(F.max("key").alias("top"))
    order = Window.orderBy("bucket")
    following = tops.select(F.coalesce(F.lag("top").over(order), F.max("top").over(Window.partitionBy())).alias("key"), F.col("bucket").alias("host"))
    guests = rows.join(F.broadcast(following), "key").select("doc_id", "text", "key", F.col("host").alias("bucket"), F.lit(True).alias("guest"))
    everyone = dealt.withColumn("guest", F.lit(False)).unionByName(guests).repartition(tasks, "bucket")
    window = Window.partitionBy("bucket").orderBy("guest", F.desc("key"), "text")
    return everyone.withColumn("place", F.row_number().over(window)).withColumn("next_text", F.lead("text").over(window))


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, and how they change with an edit.

    The edited text has its last third (rounded down, in code points) replaced
    by as much of the next document's beginning. One row per input row:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and the likeness of the fingerprint to the edited
    text's (``near_edited``) and the next document's (``near_next``). Null
    texts count as empty; empty texts are alike, and unlike all others.
    """
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - third), F.substr(F.coalesce("next_text", F.lit("")), F.lit(1), third))
    texts = with_next(docs).withColumn("edited", edited)
    keys = ["bucket", "place"]
    signed = signatures(texts, [*keys, "doc_id"], ["text", "edited"])
    following = F.lead("text").over(Window.partitionBy("bucket").orderBy("place"))
    compared = signed.withColumn("following", following).select(
        *keys,
        as_text(F.col("text")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("following")).alias("near_next"),
    )
    facts = texts.where("NOT guest").select(*keys, "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    return facts.join(compared, keys).drop(*keys)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the corpus, each compared with an edited copy and with the next document."""
    return compare_fingerprints(read_documents(spark, folder))
