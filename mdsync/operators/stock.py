"""Stock on hand: sums of usable stock rows, matched to items and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdsync.functions.rows import bounded
from mdsync.functions.text import SUM_MONEY
from mdsync.operators.setups import active_main_stores
from mdsync.sources.feeds import typed_stock_feed
from mdsync.sources.tables import master_rows


def usable_stock(stock_feed: DataFrame) -> DataFrame:
    """Distinct stock rows whose Quantity is a number; QuantityDis defaults to 0."""
    return typed_stock_feed(stock_feed).where("is_valid").withColumn(
        "QuantityDis", F.coalesce(F.col("QuantityDis"), F.lit(0).cast("decimal(21,9)")))


def stock_sums(stock_feed: DataFrame, sync_setup: DataFrame) -> DataFrame:
    """Per snapshot and item: sums over rows of the active setups' main stores.
    Partial sums are combined map-side, so a hot item costs one row per task."""
    stores = bounded(active_main_stores(sync_setup).select(F.col("store_id").alias("Warehouse")),
                     sync_setup)
    rows = usable_stock(stock_feed).join(stores, "Warehouse", "left_semi")
    return rows.groupBy("snapshot_id", "IdItem").agg(
        F.sum("Quantity").cast(SUM_MONEY).alias("_q"),
        F.sum("QuantityDis").cast(SUM_MONEY).alias("_qd"))


def stock_on_hand(item_master: DataFrame, sums: DataFrame) -> DataFrame:
    """Every catalog item with its stock for one run (`sums` of one snapshot)."""
    zero = F.lit(0).cast(SUM_MONEY)
    x = item_master.select("name").join(
        sums.select(F.col("IdItem").alias("name"), "_q", "_qd"), "name", "left")
    return x.select("name", F.coalesce("_q", zero).alias("quantity"),
                    F.coalesce("_qd", zero).alias("quantity_dis"))


def order_line_stock(order_line: DataFrame, sums: DataFrame) -> DataFrame:
    """Every order line for one run: its own figures win, else the item's sums, else 0."""
    zero = F.lit(0).cast(SUM_MONEY)
    x = order_line.select("name", "item_code", "quantity", "quantity_dis").join(
        sums.select(F.col("IdItem").alias("item_code"), "_q", "_qd"), "item_code", "left")
    return x.select("name", "item_code",
                    F.coalesce(F.col("quantity").cast(SUM_MONEY), "_q", zero).alias("quantity"),
                    F.coalesce(F.col("quantity_dis").cast(SUM_MONEY), "_qd", zero)
                    .alias("quantity_dis"))


def store_stock_totals(stock_feed: DataFrame) -> DataFrame:
    """Rows and sums per snapshot, store and item, in scope or not."""
    return usable_stock(stock_feed).groupBy(
        "snapshot_id", F.col("Warehouse").alias("warehouse"), F.col("IdItem").alias("item")
    ).agg(F.count("*").alias("rows"), F.sum("Quantity").cast(SUM_MONEY).alias("quantity"),
          F.sum("QuantityDis").cast(SUM_MONEY).alias("quantity_dis"))


def order_line_status(order_line: DataFrame, master_row: DataFrame) -> DataFrame:
    """Status title and colour copied onto every order line."""
    statuses = master_rows(master_row, "confirm_status").groupBy(
        F.col("name").alias("confirm_status")
    ).agg(F.min("title").alias("status_title"), F.min("detail").alias("status_color"))
    return order_line.select("name", "confirm_status").join(
        bounded(statuses, master_row), "confirm_status", "left"
    ).select("name", "confirm_status", "status_title", "status_color")
