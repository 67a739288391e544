"""Order lines: stock shared out among them, and their prices."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdsync.functions.rows import bounded
from mdsync.functions.text import SUM_MONEY
from mdsync.operators.setups import effective_price_list
from mdsync.sources.tables import master_rows

# Lines of one item beyond this number are added up in several tasks.
PART_LINES = 200_000


def in_parts(lines: DataFrame, part_lines: int = PART_LINES) -> DataFrame:
    """Number the time spans (`_part`) of about `part_lines` lines into which an
    item's lines fall. An item with fewer lines has only part 0.

    Lines of one creation time stay together.
    """
    hot = lines.groupBy("item_code").count().where(F.col("count") > part_lines)
    most = hot.agg(F.max("count")).first()[0]
    if most is None:
        return lines.withColumn("_part", F.lit(0))
    parts = math.ceil(most / part_lines)
    time = F.unix_micros("creation")
    borders = lines.join(F.broadcast(hot.select("item_code")), "item_code", "left_semi").groupBy("item_code").agg(
        F.array_distinct(F.percentile_approx(time, [k / parts for k in range(1, parts)], 100 * parts)).alias("_borders"))
    part = F.coalesce(F.size(F.filter("_borders", lambda border: border < time)), F.lit(0))
    return lines.join(F.broadcast(borders), "item_code", "left") \
        .withColumn("_part", F.when(F.col("_borders").isNull(), F.lit(0)).otherwise(part)).drop("_borders")


def wanted_before(lines: DataFrame, items: DataFrame, part_lines: int = PART_LINES) -> DataFrame:
    """Add `before`, what the item's earlier lines ask for, by creation and name, and
    the columns that `items` has for the item.

    Each part of an item has its own running total, to which the totals of the
    item's earlier parts are added. These and the item's columns come to a part in
    one join, so the lines of an item never meet in one task.
    """
    lines = in_parts(lines, part_lines)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(SUM_MONEY)
    totals = lines.groupBy("item_code", "_part").agg(F.sum("wanted").alias("_total"))
    offsets = totals.withColumn("_offset", F.sum("_total").over(
        earlier.partitionBy("item_code").orderBy("_part"))).join(items, "item_code", "left").drop("_total")
    within = F.sum("wanted").over(earlier.partitionBy("item_code", "_part").orderBy("creation", "name"))
    return lines.withColumn("_within", within).join(offsets, ["item_code", "_part"], "left").withColumn(
        "before", (F.coalesce("_within", zero) + F.coalesce("_offset", zero)).cast(SUM_MONEY)) \
        .drop("_part", "_within", "_offset")


def allocate_stock(order_line: DataFrame, sums: DataFrame, snapshots: Sequence[int],
                   statuses: Sequence[str] = ("C",), part_lines: int = PART_LINES) -> DataFrame:
    """Share each snapshot's stock of an item among its lines, oldest first.

    `sums` holds the stock on hand by snapshot and item. What earlier lines ask
    for is the same in every snapshot, so it is added up once.
    """
    zero = F.lit(0).cast(SUM_MONEY)
    lines = order_line.where(F.col("confirm_status").isin(*statuses)).select(
        "name", "item_code", "creation", F.greatest(F.col("qty").cast(SUM_MONEY), zero).alias("wanted"))
    stock = sums.groupBy(F.col("IdItem").alias("item_code")).agg(
        F.map_from_entries(F.collect_list(F.struct("snapshot_id", "_q"))).alias("_stock"))
    shared = wanted_before(lines, stock, part_lines).withColumn(
        "snapshot_id", F.explode(F.array(*(F.lit(s).cast("bigint") for s in snapshots)).cast("array<bigint>")))
    left = F.coalesce(F.try_element_at("_stock", F.col("snapshot_id")), zero) - F.col("before")
    allocated = F.greatest(F.least(F.col("wanted"), left), zero).cast(SUM_MONEY)
    return shared.withColumn("allocated", allocated).select(
        "snapshot_id", "name", "item_code", "allocated",
        (F.col("wanted") - F.col("allocated")).cast(SUM_MONEY).alias("short"))


def price_versions(item_price: DataFrame) -> DataFrame:
    """Each item's rates in each list, the latest `valid_from` first. Of rates
    valid from one date that of the smallest name counts."""
    dated = item_price.groupBy("item_code", "price_list", "valid_from").agg(
        F.min_by("price_list_rate", "name").alias("rate"))
    return dated.where(F.col("valid_from").isNotNull()).groupBy("item_code", "price_list").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "rate")), asc=False).alias("_rates"))


def price_order_lines(order_line: DataFrame, customer_master: DataFrame, item_master: DataFrame,
                      item_price: DataFrame, master_row: DataFrame, default_list: str) -> DataFrame:
    """Every order line with its customer's price list, the item's rate on the
    order's date, and the discount of the customer's group for the item's class."""
    customers = effective_price_list(customer_master, default_list).join(
        customer_master.select("name", "customer_group"), "name").withColumnRenamed("name", "customer")
    levels = master_rows(master_row, "level").groupBy(
        F.col("detail").alias("customer_group"), F.col("parent_name").alias("item_class")
    ).agg(F.min_by("amount", "name").alias("discount"))
    items = item_master.select(F.col("name").alias("item_code"), "item_class")
    lines = order_line.select("name", "customer", "item_code", "qty", F.to_date("creation").alias("_day")) \
        .join(customers, "customer", "left").join(items, "item_code", "left") \
        .join(bounded(levels, master_row), ["customer_group", "item_class"], "left") \
        .withColumn("price_list", F.coalesce("price_list", F.lit(default_list))) \
        .join(price_versions(item_price), ["item_code", "price_list"], "left")
    valid = F.filter("_rates", lambda rate: rate["valid_from"] <= F.col("_day"))
    discount = F.coalesce("discount", F.lit(0)).cast("decimal(21,9)")
    # Exact up to the rounding: a hundredth of a product rounded to 4 decimals has 6.
    share = (F.lit(100).cast("decimal(16,9)") - discount).cast("decimal(16,9)")
    net = F.round(F.col("rate") * share, 4) * F.lit("0.01").cast("decimal(3,2)")
    return lines.withColumn("rate", F.get(valid, F.lit(0))["rate"]).select(
        "name", "price_list", "rate", discount.alias("discount"), net.cast("decimal(27,6)").alias("net_rate"), "qty"
    ).withColumn("amount", (F.col("qty") * F.col("net_rate")).cast("decimal(38,6)")).drop("qty")
