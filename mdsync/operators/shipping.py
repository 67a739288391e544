"""Customer shipping methods: validate pairs and replace lists run by run.

A run is a maximal sequence of consecutive valid pairs of one customer in
feed order; each customer's last run becomes their list. Finding runs needs
the previous valid row across the whole feed, which a global window would
do in one task. Instead rows are cut into buckets of `_ord`: `lag` runs
inside each bucket, and the first row of a bucket takes its predecessor
from a small table with the last customer of every bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdsync.functions.rows import bounded, distinct_rows
from mdsync.sources.feeds import shipping_rows
from mdsync.sources.tables import master_rows

ORD_BUCKET = 1 << 20


def validate_shipping(shipping_feed: DataFrame, customer_master: DataFrame,
                      master_row: DataFrame) -> DataFrame:
    """Each distinct pair, valid when both its customer and its method exist."""
    rows = distinct_rows(shipping_rows(shipping_feed),
                         ["snapshot_id", "_ord", "CustomerNumber", "ShippingMethods"])
    customers = customer_master.select(F.col("name").alias("CustomerNumber"),
                                       F.lit(True).alias("_cust"))
    methods = master_rows(master_row, "shipping_type").select(
        F.col("name").alias("ShippingMethods"), F.lit(True).alias("_method")).distinct()
    x = rows.join(customers, "CustomerNumber", "left") \
        .join(bounded(methods, master_row), "ShippingMethods", "left")
    valid = F.col("_cust").isNotNull() & F.col("_method").isNotNull()
    return x.select("snapshot_id", "_ord", "CustomerNumber", "ShippingMethods",
                    valid.alias("is_valid"),
                    F.when(~valid, F.concat_ws(":", "CustomerNumber", "ShippingMethods"))
                    .alias("reject_text"))


def run_starts(validated: DataFrame, bucket: int = ORD_BUCKET) -> DataFrame:
    """Valid rows with `pos` (their position among the snapshot's valid rows)
    and `is_start` (the row opens a run)."""
    v = validated.where("is_valid").select(
        "snapshot_id", "_ord", F.col("CustomerNumber").alias("customer"),
        F.col("ShippingMethods").alias("shipping_method"),
        F.expr(f"_ord div {bucket}").alias("_bucket"))
    in_bucket = Window.partitionBy("snapshot_id", "_bucket").orderBy("_ord")
    v = v.select("*", F.lag("customer").over(in_bucket).alias("_prev"),
                 F.row_number().over(in_bucket).alias("_pos_in_bucket"))
    # One row per non-empty bucket: its last customer and its row count. It
    # reads the windowed rows, which are already partitioned by bucket.
    buckets = v.groupBy("snapshot_id", "_bucket").agg(
        F.max_by("customer", "_pos_in_bucket").alias("_last"), F.count("*").alias("_n"))
    order = Window.partitionBy("snapshot_id").orderBy("_bucket")
    buckets = buckets.select(
        "snapshot_id", "_bucket", F.lag("_last").over(order).alias("_before"),
        F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    x = v.join(buckets, ["snapshot_id", "_bucket"])
    prev = F.when(F.col("_pos_in_bucket") == 1, F.col("_before")).otherwise(F.col("_prev"))
    return x.select("snapshot_id", "_ord", "customer", "shipping_method",
                    (F.col("_offset") + F.col("_pos_in_bucket")).alias("pos"),
                    (prev.isNull() | (prev != F.col("customer"))).alias("is_start"))


def replace_shipping(starts: DataFrame) -> DataFrame:
    """Each customer's last run, one row per position idx = 1, 2, ..."""
    last_start = starts.groupBy("snapshot_id", "customer").agg(
        F.max(F.when(F.col("is_start"), F.col("pos"))).alias("_start"))
    x = starts.join(last_start, ["snapshot_id", "customer"]).where(F.col("pos") >= F.col("_start"))
    return x.select("snapshot_id", "customer",
                    (F.col("pos") - F.col("_start") + 1).cast("int").alias("idx"),
                    "shipping_method")


def run_counts(starts: DataFrame) -> DataFrame:
    return starts.groupBy("snapshot_id").agg(F.count_if("is_start").alias("count_cust_upd"))


def shipping_lists(replaced: DataFrame) -> DataFrame:
    """Replaced lists as arrays in idx order, one row per customer."""
    return replaced.groupBy("snapshot_id", "customer").agg(
        F.array_sort(F.collect_list(F.struct("idx", "shipping_method"))).alias("_l")) \
        .select("snapshot_id", F.col("customer").alias("name"),
                F.col("_l.shipping_method").alias("new_methods"))


def customer_shipping_after_sync(customer_master: DataFrame, lists: DataFrame) -> DataFrame:
    """Every stored customer's list after one run: replaced, or as stored.
    `lists` holds one run's rows (name, new_methods)."""
    x = customer_master.select("name", "shipping_methods").join(lists.select("name", "new_methods"),
                                                                "name", "left")
    return x.select("name", F.when(F.col("new_methods").isNotNull(), F.col("new_methods"))
                    .otherwise(F.col("shipping_methods")).alias("shipping_methods"))
