"""Generic key reconciliation: key statistics, redelivery counts, key classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdsync.functions.text import WEEKDAYS, text
from mdsync.sources.tables import master_rows


def key_stats(rows: DataFrame, key: str, feed: str) -> DataFrame:
    """Per snapshot: distinct rows, distinct keys ('' included), repeats beyond
    the distinct keys, and 1 when a blank key occurs.

    Rows are counted once per `_ord` (copies share it). The first aggregation
    is keyed by (snapshot, key) and combines map-side, so a hot key costs one
    partial row per task.
    """
    per_key = rows.select("snapshot_id", text(key).alias("_key"), "_ord") \
        .groupBy("snapshot_id", "_key").agg(F.count_distinct("_ord").alias("_rows"))
    return per_key.groupBy("snapshot_id").agg(
        F.sum("_rows").alias("rows"), F.count("*").alias("distinct_keys"),
        F.max((F.col("_key") == "").cast("int")).alias("count_whitespace")
    ).select(F.lit(feed).alias("feed"), "snapshot_id", "rows", "distinct_keys",
             (F.col("rows") - F.col("distinct_keys")).alias("count_repeat"), "count_whitespace")


def redelivered(feed_df: DataFrame, identity: Sequence[str], feed: str) -> DataFrame:
    """Per snapshot: all rows, and rows beyond the first of each group of copies.

    Copies are equal in every column, which the identity columns decide.
    """
    groups = feed_df.groupBy(*identity).agg(F.count("*").alias("_n"))
    return groups.groupBy("snapshot_id").agg(
        F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeated")
    ).select(F.lit(feed).alias("feed"), "snapshot_id", "rows", "repeated")


def classify_keys(keys: DataFrame, key: str, stored: DataFrame, stored_key: str = "name"
                  ) -> DataFrame:
    """Split distinct non-blank keys into new and existing by exact match."""
    distinct = keys.where(F.col(key) != "").select("snapshot_id", key).distinct()
    names = stored.select(F.col(stored_key).alias(key), F.lit(True).alias("_stored")).distinct()
    return distinct.join(names, key, "left").select(
        "snapshot_id", key, F.col("_stored").isNull().alias("is_new"))


def constraint_violations(master_row: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Stored rows breaking the declared rules of carriers, schedules and
    customer shipping methods, one row per rule and offending key."""
    carriers = master_rows(master_row, "shipping_type")
    schedules = master_rows(master_row, "weekly_schedule")
    carrier_names = carriers.select(F.col("name").alias("_method")).distinct()
    unique = carriers.groupBy("name").count().where("count > 1") \
        .select(F.lit("shipping_type_unique").alias("rule"), F.col("name").alias("key"))
    required = carriers.where(F.col("detail").isNull() | (F.col("detail") == "")) \
        .select(F.lit("shipping_type_required").alias("rule"), F.col("name").alias("key"))
    day = schedules.where(~F.coalesce(F.col("title").isin(WEEKDAYS), F.lit(False))) \
        .select(F.lit("schedule_day").alias("rule"), F.col("name").alias("key"))
    parent = schedules.join(carrier_names, schedules.parent_name == carrier_names._method,
                            "left_anti") \
        .select(F.lit("schedule_parent").alias("rule"), F.col("name").alias("key"))
    links = customer_master.select("name", F.explode("shipping_methods").alias("_method"))
    link = links.join(carrier_names, "_method", "left_anti").select(
        F.lit("shipping_link").alias("rule"), F.concat_ws(":", "name", "_method").alias("key"))
    return unique.unionByName(required).unionByName(day).unionByName(parent) \
        .unionByName(link).distinct()
