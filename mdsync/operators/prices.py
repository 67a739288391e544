"""Price reconciliation: rates from each item's first row against stored prices.

Inserts and updates both compare with the prices as they were before the
run. Stored prices are first cut to the run's lists with a broadcast semi
join, so the shuffle only carries rows that can match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdsync.functions.rows import bounded, per_snapshot
from mdsync.functions.text import to_decimal
from mdsync.operators.items import ItemFeed
from mdsync.operators.setups import DIALECT_A_LISTS


def item_rates(feed: ItemFeed, price_lists: DataFrame) -> DataFrame:
    """One row per snapshot, non-blank item and run price list, with its rate.

    Dialect A reads the column of the list's currency; dialect B reads Price,
    with 0 turned into 1. The rate is NULL when the text is not a number.
    """
    lists = bounded(price_lists.select("setup_name", "price_list", "currency"), price_lists)
    first = feed.first.select("snapshot_id", "setup_name", "IdItem", "Description", "dialect",
                              "Price", "PriceUSD", "PriceEU")
    x = first.join(lists, "setup_name")
    a_rate = F.lit(None).cast("decimal(21,9)")
    for _, currency, column in DIALECT_A_LISTS:
        a_rate = F.when(F.col("currency") == currency, to_decimal(column)).otherwise(a_rate)
    price = to_decimal("Price")
    b_rate = F.when(price == 0, F.lit(1).cast("decimal(21,9)")).otherwise(price)
    rate = F.when(F.col("dialect") == "A", a_rate).otherwise(b_rate)
    return x.select("snapshot_id", F.col("IdItem").alias("item_code"), "price_list",
                    "Description", rate.alias("rate"))


def prices_in_lists(item_price: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Stored prices of the run's lists only."""
    names = bounded(price_lists.select("price_list").distinct(), price_lists)
    return item_price.join(names, "price_list", "left_semi")


def price_diff(rates: DataFrame, item_price: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Readable rates left-joined to the stored prices of the same item and list.

    One join decides both outcomes: no stored row means insert, a stored
    rate that differs means update. Pipelines persist it and derive both.
    """
    stored = prices_in_lists(item_price, price_lists).select(
        "name", "item_code", "price_list", F.col("price_list_rate").alias("old_rate"),
        F.lit(True).alias("_stored"))
    return rates.where(F.col("rate").isNotNull()).join(stored, ["item_code", "price_list"], "left")


def price_inserts(rates: DataFrame, item_price: DataFrame, price_lists: DataFrame,
                  as_of: dt.date, diff: DataFrame | None = None) -> DataFrame:
    """Feed items with no stored price in a run list, at their first row's rate."""
    diff = diff if diff is not None else price_diff(rates, item_price, price_lists)
    return diff.where(F.col("_stored").isNull()).select(
        "snapshot_id", F.concat_ws(":", "item_code", "price_list").alias("name"), "item_code",
        "price_list", F.col("rate").alias("price_list_rate"),
        F.col("Description").alias("item_name"), F.col("Description").alias("item_description"),
        F.lit(as_of).cast("date").alias("valid_from"))


def price_updates(rates: DataFrame, item_price: DataFrame, price_lists: DataFrame,
                  diff: DataFrame | None = None) -> DataFrame:
    """Stored prices whose rate differs from the item's first feed row.

    Rates compare as decimals; a stored NULL differs from any number.
    """
    diff = diff if diff is not None else price_diff(rates, item_price, price_lists)
    return diff.where(F.col("_stored") & ~F.col("old_rate").eqNullSafe(F.col("rate"))).select(
        "snapshot_id", "name", "item_code", "price_list", "old_rate",
        F.col("rate").alias("new_rate"))


def price_changes(diff: DataFrame) -> DataFrame:
    """Inserts and updates side by side with old and new rates, from one diff."""
    changed = F.col("_stored").isNull() | ~F.col("old_rate").eqNullSafe(F.col("rate"))
    return diff.where(changed).select(
        "snapshot_id", "item_code", "price_list",
        F.when(F.col("_stored").isNull(), F.lit("insert")).otherwise(F.lit("update"))
        .alias("action"), "old_rate", F.col("rate").alias("new_rate"))


def feed_price_scan(feed: ItemFeed, item_price: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Stored prices a sync compares: run lists, items present in the snapshot."""
    keys = feed.keyed.select("snapshot_id", "setup_name", F.col("IdItem").alias("item_code")) \
        .distinct()
    wanted = keys.join(bounded(price_lists.select("setup_name", "price_list"), price_lists),
                       "setup_name")
    stored = prices_in_lists(item_price, price_lists) \
        .select("name", "item_code", "price_list", "price_list_rate")
    return wanted.join(stored, ["item_code", "price_list"]).select(
        "snapshot_id", "name", "item_code", "price_list", "price_list_rate")


def updated_column(name: str, updated: F.Column, new_rate: F.Column, as_of: dt.datetime) -> F.Column:
    """A column of the price table after an update: only the rate and its time change."""
    new = {"price_list_rate": new_rate, "modified": F.lit(as_of).cast("timestamp")}
    return F.when(updated, new[name]).otherwise(F.col(name)).alias(name) if name in new else F.col(name)


def apply_updates(item_price: DataFrame, updates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The price table after one run's updates: changed rates set, everything
    else untouched. `updates` holds one run's rows (name, new_rate)."""
    changed = updates.select("name", F.col("new_rate").alias("_new_rate"),
                             F.lit(True).alias("_updated"))
    x = item_price.join(changed, "name", "left")
    updated = F.coalesce(F.col("_updated"), F.lit(False))
    return x.select(*(updated_column(c, updated, F.col("_new_rate"), as_of) for c in item_price.columns),
                    updated.alias("updated"))


def added_prices(inserts: DataFrame, item_price: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One run's new prices as rows of the price table."""
    return inserts.withColumn("modified", F.lit(as_of).cast("timestamp")).select(*item_price.columns)


def price_history(rates: DataFrame, item_price: DataFrame, landed: DataFrame) -> DataFrame:
    """The spans of one rate of every price, from the stored rate through all
    snapshots. `landed` has each snapshot's first landing time.

    Each price is a window of its own: one row per snapshot that names its item.
    """
    stored = item_price.select("item_code", "price_list", "name", F.lit(None).cast("bigint").alias("from_snapshot"),
                               F.col("price_list_rate").alias("rate"), "valid_from")
    names = item_price.select("item_code", "price_list", "name")
    days = per_snapshot(landed.select("snapshot_id", F.to_date("landed_at").alias("valid_from")))
    set_ = rates.where(F.col("rate").isNotNull()).join(names, ["item_code", "price_list"], "left").join(days, "snapshot_id") \
        .select("item_code", "price_list", F.coalesce("name", F.concat_ws(":", "item_code", "price_list")).alias("name"),
                F.col("snapshot_id").alias("from_snapshot"), "rate", "valid_from")
    price = Window.partitionBy("name", "item_code", "price_list").orderBy(F.col("from_snapshot").asc_nulls_first())
    repeats = F.lag("rate").over(price).eqNullSafe(F.col("rate")) & (F.row_number().over(price) > 1)
    spans = stored.unionByName(set_).withColumn("_repeats", repeats).where(~F.col("_repeats"))
    return spans.select("name", F.row_number().over(price).cast("bigint").alias("version"), "item_code", "price_list",
                        F.col("rate").alias("price_list_rate"), "from_snapshot",
                        F.lead("from_snapshot").over(price).alias("to_snapshot"), "valid_from")
