"""Discount levels: scope to synced customer groups, upsert by pair, roll up SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdsync.functions.rows import bounded
from mdsync.functions.text import to_decimal
from mdsync.sources.feeds import envelope_rows
from mdsync.sources.tables import master_rows

LEVEL_FIELDS = ["IdLevel", "Group", "Level", "Currency", "DiscountPercentage"]


def level_rows(small_feed: DataFrame) -> DataFrame:
    """Level rows of JSON-object bodies, fields as text."""
    return envelope_rows(small_feed, "Levels", LEVEL_FIELDS)


def scope_levels(small_feed: DataFrame, master_row: DataFrame) -> DataFrame:
    """Level rows whose IdLevel is a stored customer group flagged for sync."""
    synced = master_rows(master_row, "customer_group").where(F.col("flag")) \
        .select(F.col("name").alias("IdLevel")).distinct()
    return level_rows(small_feed).join(bounded(synced, master_row), "IdLevel", "left_semi") \
        .select("snapshot_id", "_ord", "IdLevel", "Group", "Level", "Currency",
                to_decimal("DiscountPercentage").alias("DiscountPercentage"))


def stored_levels(master_row: DataFrame) -> DataFrame:
    return master_rows(master_row, "level").groupBy(
        F.col("detail").alias("IdLevel"), F.col("parent_name").alias("Group")
    ).agg(F.min("name").alias("stored_name"), F.min("title").alias("stored_level"))


def upsert_levels(scoped: DataFrame, master_row: DataFrame) -> DataFrame:
    """New pairs are inserted (label from the first row); stored pairs get the
    last row's currency and discount but keep their name and label."""
    usable = scoped.where(F.col("DiscountPercentage").isNotNull())
    pairs = usable.groupBy("snapshot_id", "IdLevel", "Group").agg(
        F.min_by("Level", "_ord").alias("first_level"),
        F.max_by("Currency", "_ord").alias("currency"),
        F.max_by("DiscountPercentage", "_ord").alias("discountpercentage"),
        F.count("*").alias("_rows"))
    x = pairs.join(bounded(stored_levels(master_row), master_row), ["IdLevel", "Group"], "left")
    is_stored = F.col("stored_name").isNotNull()
    return x.select(
        "snapshot_id",
        F.when(is_stored, F.col("stored_name")).otherwise(F.concat("IdLevel", "Group"))
        .alias("name"),
        F.col("IdLevel").alias("idlevel"), F.col("Group").alias("group_type"),
        F.when(is_stored, F.col("stored_level")).otherwise(F.col("first_level")).alias("level"),
        "currency", "discountpercentage",
        F.when(is_stored, F.lit("update")).otherwise(F.lit("insert")).alias("action"), "_rows")


def new_level_groups(scoped: DataFrame, master_row: DataFrame) -> DataFrame:
    """Distinct Group values of scoped rows, blank included, with no stored group."""
    stored = master_rows(master_row, "level_group").select(F.col("name").alias("Group"))
    return scoped.select("snapshot_id", "Group").distinct() \
        .join(bounded(stored.distinct(), master_row), "Group", "left_anti") \
        .select("snapshot_id", F.col("Group").alias("name"),
                F.lit(None).cast("string").alias("title"))


def class_rollup(master_row: DataFrame, item_master: DataFrame) -> DataFrame:
    """For each level group not yet rolled up: its sorted distinct SKUs joined
    by spaces (commas become spaces), and its smallest level id.

    Only the SKUs of these groups are collected.
    """
    groups = master_rows(master_row, "level_group").groupBy(F.col("name").alias("code")) \
        .agg(F.min("title").alias("title"))
    levels = master_rows(master_row, "level").groupBy(F.col("parent_name").alias("code")) \
        .agg(F.min("detail").alias("idlevel"))
    done = master_rows(master_row, "class_sync").select(F.col("parent_name").alias("code"))
    wanted = groups.join(levels, "code").join(done, "code", "left_anti")
    skus = item_master.select(F.col("item_class").alias("code"), "sku") \
        .join(bounded(wanted.select("code"), master_row), "code", "left_semi").distinct() \
        .groupBy("code").agg(F.array_sort(F.collect_list("sku")).alias("_skus"))
    x = wanted.join(skus, "code")
    joined = F.when(F.size("_skus") > 0, F.replace(F.array_join("_skus", " "), F.lit(","),
                                                     F.lit(" ")))
    return x.select("code", "title", "idlevel", joined.alias("class"))


def level_name_collisions(small_feed: DataFrame, master_row: DataFrame) -> DataFrame:
    """Distinct (IdLevel, Group) pairs, fed or stored, whose concatenated name
    equals that of a different pair."""
    fed = level_rows(small_feed).select(F.col("IdLevel").alias("idlevel"),
                                        F.col("Group").alias("group_type"))
    stored = master_rows(master_row, "level").select(F.col("detail").alias("idlevel"),
                                                     F.col("parent_name").alias("group_type"))
    pairs = fed.unionByName(stored).where(F.col("idlevel").isNotNull()
                                          & F.col("group_type").isNotNull()).distinct() \
        .withColumn("name", F.concat("idlevel", "group_type"))
    clashing = pairs.groupBy("name").agg(F.count("*").alias("_pairs")).where("_pairs > 1") \
        .select("name")
    return pairs.join(clashing, "name", "left_semi").select("name", "idlevel", "group_type")
