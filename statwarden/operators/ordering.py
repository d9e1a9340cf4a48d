"""Positions and running totals within a key, however many rows the key has.

A window partitioned by server puts all of a server's rows into one task. Here
rows are split into ranges of the order instead; each range is numbered on its
own, and the sizes of the ranges before it, a small table, are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statwarden.plans.context import new_output_dir


def add_positions(df: DataFrame, key: str, order: list[Column], position: str, totals: dict[str, Column] | None = None) -> DataFrame:
    """Add ``position`` (1, 2, … per ``key``) and, by name, each total of an expression up to and including the row.

    The order must tell any two rows of a key apart. Rows are stored with their
    range, so that numbers and sizes always come from the same split.
    """
    spark = df.sparkSession
    totals = totals or {}
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = df.withColumns(totals) if totals else df
    path = new_output_dir(spark, "ordered")
    named.repartitionByRange(ranges, F.col(key), *order).withColumn("_range", F.spark_partition_id()).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)

    inside = Window.partitionBy(key, "_range").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(F.col(key).alias("_key"), F.col("_range").alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(t).alias(f"_sum_{t}") for t in totals]
    )
    offsets = sizes.select(
        "_key", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        *[F.coalesce(F.sum(f"_sum_{t}").over(before), F.lit(0)).alias(f"_before_{t}") for t in totals],
    )
    numbered = rows.withColumn("_n", F.row_number().over(inside))
    for t in totals:
        numbered = numbered.withColumn(f"_sum_{t}", F.coalesce(F.sum(t).over(upto), F.lit(0)))
    joined = numbered.join(offsets, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_part")))
    found = {t: F.col(f"_before_{t}") + F.col(f"_sum_{t}") for t in totals}
    kept = [F.col(c) for c in df.columns if c not in totals and c != position]
    return joined.select(*kept, (F.col("_rows_before") + F.col("_n")).cast("int").alias(position), *[c.alias(t) for t, c in found.items()])


def running_max(df: DataFrame, key: str, part: str, order: list[str], value: str, name: str, earlier_only: bool = False) -> DataFrame:
    """Add ``name``, the largest ``value`` among a key's rows up to this one, or only before it.

    ``part`` is a column that splits a key's rows into consecutive parts, so no
    task sees all rows of a key; the maxima of whole parts are a small table.
    """
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tops = df.groupBy(F.col(key).alias("_key"), F.col(part).alias("_part")).agg(F.max(value).alias("_top"))
    tops = tops.select("_key", "_part", F.max("_top").over(before).alias("_before"))
    inside = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if earlier_only else 0)
    joined = df.withColumn("_inside", F.max(value).over(inside)).join(tops, (F.col(key) == F.col("_key")) & (F.col(part) == F.col("_part")))
    return joined.withColumn(name, F.greatest("_before", "_inside")).drop("_key", "_part", "_before", "_inside")
