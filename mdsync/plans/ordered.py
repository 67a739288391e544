"""Snapshots applied in order, each to the tables that the earlier ones left.

What that leads to is found over all snapshots at once, without running them one
by one: a row is added by the first snapshot that has it, and a value ends as the
last snapshot leaves it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdsync.functions.rows import pick_per_key
from mdsync.operators import items as I
from mdsync.operators import prices as P
from mdsync.operators import setups as S
from mdsync.plans.items import created_price_lists
from mdsync.plans.runs import DEFAULT_USER, run_date


def first_time(changes: DataFrame, *keys: str) -> DataFrame:
    """Each new row as the first snapshot brought it."""
    return pick_per_key(changes, keys, order="snapshot_id")


def defaults_over_time(feed: I.ItemFeed, item_master: DataFrame, item_child: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Item defaults, where an item that one snapshot adds is stored for the next."""
    added = new_rows.select("name", F.col("snapshot_id").alias("_added"))
    at_once = I.item_defaults(feed, item_master, item_child)
    stored = item_master.select("name").union(added.select("name"))
    later = I.item_defaults(feed, stored, item_child).join(added.withColumnRenamed("name", "parent"), "parent", "left") \
        .where(F.col("_added").isNull() | (F.col("snapshot_id") > F.col("_added"))).select(at_once.columns)
    return first_time(at_once.where("is_new").unionByName(later), "parent", "company")


def prices_after(item_price: DataFrame, rates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The price table after all snapshots, with what became of each price
    (`change`) and the snapshot whose rate it ends with (`set_by`)."""
    last = rates.where(F.col("rate").isNotNull()).groupBy("item_code", "price_list").agg(
        F.max_by(F.struct("rate", "snapshot_id"), "snapshot_id").alias("_last"),
        F.min_by("Description", "snapshot_id").alias("_description"))
    stored = item_price.withColumn("_stored", F.lit(True))
    both = stored.join(last, ["item_code", "price_list"], "full_outer")
    rate, new = F.coalesce("_last.rate", "price_list_rate"), F.col("_stored").isNull()
    differs = ~F.col("price_list_rate").eqNullSafe(rate)
    changed = F.when(new, F.lit("inserted")).when(differs, F.lit("updated")).otherwise(F.lit("kept"))
    values = {
        "name": F.when(new, F.concat_ws(":", "item_code", "price_list")).otherwise(F.col("name")),
        "item_name": F.when(new, F.col("_description")).otherwise(F.col("item_name")),
        "item_description": F.when(new, F.col("_description")).otherwise(F.col("item_description")),
        "price_list_rate": rate,
        "valid_from": F.when(new, F.lit(run_date(as_of))).otherwise(F.col("valid_from")),
        "modified": F.when(new | differs, F.lit(as_of).cast("timestamp")).otherwise(F.col("modified")),
    }
    return both.select(*(values.get(c, F.col(c)).alias(c) for c in item_price.columns), changed.alias("change"),
                       F.col("_last.snapshot_id").alias("set_by"))


def item_changes(feed: I.ItemFeed, item_master: DataFrame, item_price: DataFrame, item_child: DataFrame, master_row: DataFrame,
                 sync_setup: DataFrame, as_of: dt.datetime, user: str = DEFAULT_USER
                 ) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """What item syncs of all snapshots add, by table, and the price table they
    leave. The third is the persisted rows of new items; the caller releases it."""
    live = feed.runs.where("has_ids").select("snapshot_id")
    lists = S.ensure_price_lists(sync_setup, master_row)
    new_rows = first_time(I.new_item_rows(feed, item_master, master_row), "name").persist()
    stamp = F.lit(as_of).cast("timestamp")
    once = {"price_list": created_price_lists(feed, sync_setup, master_row, lists), "uom": I.new_uoms(feed, master_row),
            "item_group": I.new_item_groups(feed, master_row), "warehouse": I.new_warehouses(feed, master_row)}
    changes = {name: first_time(df.join(live, "snapshot_id", "left_semi"), "name") for name, df in once.items()} | {
        "item": new_rows.select(*I.NEW_ITEM_COLUMNS, stamp.alias("creation"), stamp.alias("modified"), F.lit(user).alias("owner")),
        "uom_conversion": I.uom_conversions(new_rows), "item_attribute": I.item_attributes(new_rows),
        "item_default": defaults_over_time(feed, item_master, item_child, new_rows)}
    return changes, prices_after(item_price, P.item_rates(feed, lists), as_of), new_rows


def first_accepted(rows: DataFrame, customer_master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The row that adds each customer, over all snapshots, and the rows rejected
    until then for a blank name."""
    stored = customer_master.select(F.col("name").alias("CustomerNumber"))
    new = rows.where(F.col("CustomerNumber") != "").join(stored, "CustomerNumber", "left_anti")
    place = F.struct("snapshot_id", "_ord")
    firsts = new.where(F.col("CustomerName") != "").groupBy("CustomerNumber").agg(F.min(place).alias("_first"))
    placed = new.join(firsts, "CustomerNumber", "left")
    open_ = F.col("_first").isNull() | (F.col("snapshot_id") <= F.col("_first.snapshot_id"))
    return (placed.where(place == F.col("_first")).drop("_first"),
            placed.where((F.col("CustomerName") == "") & open_).drop("_first"))
