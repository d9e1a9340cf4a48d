"""Reading the fleet: the cleaned server list and the listed servers' log rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def clean_name(c: Column) -> Column:
    """Server key: the name trimmed of white space (tabs included), lower-case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def clean_inventory(inventory: DataFrame) -> DataFrame:
    """One row per listed server: blanks dropped, names equal ignoring case merged."""
    return (
        inventory.select(clean_name(F.col("server")).alias("server_key"), "time_zone")
        .filter(F.col("server_key") != "")
        .groupBy("server_key")
        .agg(F.min("time_zone").alias("time_zone"))
    )


def read_fleet(inventory: DataFrame, command_log: DataFrame, check: bool = True) -> tuple[DataFrame, DataFrame]:
    """(servers, log): the cleaned server list with log row counts, and the listed servers' log rows.

    With ``check``, warns when blanks or duplicates were removed and fails when no
    usable name remains; these checks count the server list, not the log.
    """
    servers = clean_inventory(inventory)
    if check:
        raw = inventory.agg(
            F.count(F.lit(1)).alias("raw"),
            F.count_if(clean_name(F.col("server")) == "").alias("blank"),
        ).first()
        kept = servers.count()
        if kept == 0:
            raise ValueError("the server list holds no usable server name")
        dropped = raw["raw"] - kept
        if raw["blank"]:
            log.warning("dropped %d blank server name(s)", raw["blank"])
        if dropped - raw["blank"] > 0:
            log.warning("merged %d duplicate server name(s)", dropped - raw["blank"])
    keyed = command_log.withColumn("server_key", clean_name(F.col("server")))
    listed_log = keyed.join(servers.select("server_key"), "server_key", "left_semi")
    counts = listed_log.groupBy("server_key").agg(F.count(F.lit(1)).alias("log_rows"))
    out = servers.join(counts, "server_key", "left").select(
        "server_key", "time_zone", F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows")
    )
    return out, listed_log.drop("server_key")


def collection_status(servers: DataFrame) -> DataFrame:
    """COMPLETE when a server delivered log rows, else FAILED."""
    return servers.select(
        "server_key",
        F.when(F.col("log_rows") > 0, F.lit("COMPLETE")).otherwise(F.lit("FAILED")).alias("status"),
        "log_rows",
    )
