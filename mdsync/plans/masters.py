"""Syncs of the small master feeds: levels, carriers, shipping methods and
the store / option configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mdsync.functions.rows import distinct_rows
from mdsync.operators import carriers as CA
from mdsync.operators import levels as L
from mdsync.operators import setups as S
from mdsync.operators import shipping as SH
from mdsync.plans.result import (SyncResult, count_per_run, land_summary, read_written,
                                 with_counts, write_changes)
from mdsync.plans.runs import run_ids, write_per_run
from mdsync.sources.feeds import decode_small_feed
from mdsync.sources.tables import master_rows

REJECT_TEXT_LIMIT = 100


def run_level_sync(spark: SparkSession, small_feed: DataFrame, master_row: DataFrame,
                   root: str) -> DataFrame:
    """Scope, upsert and group-insert discount levels; count per snapshot."""
    scoped = L.scope_levels(small_feed, master_row).persist()
    upserts = L.upsert_levels(scoped, master_row)
    result = SyncResult(
        changes={"level": upserts, "level_group": L.new_level_groups(scoped, master_row),
                 "scoped_level": scoped},
        rejects={"level_name": L.level_name_collisions(small_feed, master_row)
                 .withColumn("snapshot_id", F.lit(None).cast("bigint"))})
    paths = write_changes(result, root)
    runs = distinct_rows(small_feed.where(F.col("envelope") == "Levels"), ["snapshot_id"])
    level = read_written(spark, paths["level"])
    updated_rows = level.where("action = 'update'").groupBy("snapshot_id") \
        .agg(F.sum("_rows").alias("count_updated_rows"))
    out = with_counts(runs, [
        count_per_run(spark, paths["scoped_level"], "total"),
        count_per_run(spark, paths["level"], "count_created", "action = 'insert'"),
        count_per_run(spark, paths["level"], "count_updated", "action = 'update'"),
        updated_rows,
        count_per_run(spark, paths["level_group"], "count_group_created"),
    ]).select("snapshot_id", "total", "count_created", "count_updated", "count_updated_rows",
              "count_group_created")
    return land_summary(spark, out, root, [scoped])


def run_carrier_sync(spark: SparkSession, small_feed: DataFrame, master_row: DataFrame,
                     root: str) -> DataFrame:
    """Insert new carriers and merge every fed carrier's weekly schedule."""
    carriers = CA.carrier_rows(small_feed).persist()
    result = SyncResult(changes={
        "shipping_type": CA.new_carriers(carriers, master_row),
        "weekly_schedule": CA.merge_weekly_schedule(carriers, master_row)})
    paths = write_changes(result, root)
    totals = carriers.groupBy("snapshot_id").agg(F.count("*").alias("total_conveyor"))
    out = with_counts(totals, [count_per_run(spark, paths["shipping_type"], "count_conveyor_add")])
    out = out.select("snapshot_id", F.col("total_conveyor").cast("bigint"), "count_conveyor_add",
                     (F.col("total_conveyor") - F.col("count_conveyor_add")).cast("bigint")
                     .alias("count_conveyor_update"))
    return land_summary(spark, out, root, [carriers])


def first_rejects(checked: DataFrame, limit: int = REJECT_TEXT_LIMIT) -> DataFrame:
    """The reject texts of the first `limit` invalid rows per snapshot, joined by ','.
    The rank filter plans a per-task limit before the shuffle."""
    w = Window.partitionBy("snapshot_id").orderBy("_ord")
    first = checked.where(~F.col("is_valid")).withColumn("_rank", F.row_number().over(w)) \
        .where(F.col("_rank") <= limit)
    return first.groupBy("snapshot_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_rank", "reject_text"))),
                                 lambda x: x["reject_text"]), ",").alias("mess_error"))


def run_shipping_sync(spark: SparkSession, shipping_feed: DataFrame, customer_master: DataFrame,
                      master_row: DataFrame, root: str) -> DataFrame:
    """Validate pairs, replace each customer's list by its last run, and report."""
    checked = SH.validate_shipping(shipping_feed, customer_master, master_row).persist()
    starts = SH.run_starts(checked).persist()
    replaced = SH.replace_shipping(starts)
    result = SyncResult(changes={"customer_shipping": replaced},
                        rejects={"shipping_feed": checked.where(~F.col("is_valid"))})
    paths = write_changes(result, root)
    lists = SH.shipping_lists(read_written(spark, paths["customer_shipping"])).persist()
    write_per_run(spark, run_ids(checked), lambda sid: SH.customer_shipping_after_sync(
        customer_master, lists.where(F.col("snapshot_id") == sid)), f"{root}/customer")
    totals = checked.groupBy("snapshot_id").agg(F.count("*").alias("total_items"))
    out = with_counts(totals, [SH.run_counts(starts),
                               count_per_run(spark, paths["shipping_feed"], "reject_count")])
    out = out.join(first_rejects(checked), "snapshot_id", "left")
    out = out.select("snapshot_id", F.col("total_items").cast("bigint"), "count_cust_upd",
                     "reject_count", F.coalesce("mess_error", F.lit("")).alias("mess_error"))
    return land_summary(spark, out, root, [checked, starts, lists])


def run_master_config_sync(spark: SparkSession, small_feed: DataFrame, master_row: DataFrame,
                           root: str) -> DataFrame:
    """Soft-delete store snapshot plus form options, counted per snapshot."""
    decoded = decode_small_feed(small_feed).persist()
    stored = master_rows(master_row, "store")
    fed = S.fed_stores(small_feed).persist()
    ids = run_ids(decoded)
    stores = write_per_run(spark, ids, lambda sid: S.sync_stores(
        stored, fed.where(F.col("snapshot_id") == sid)), f"{root}/store")
    options = S.config_options(small_feed)
    result = SyncResult(changes={"config_option": options},
                        rejects={"small_feed": decoded.where("status = 'bad_json'")})
    paths = write_changes(result, root)
    runs = decoded.select("snapshot_id").distinct()
    store_counts = stores.groupBy("snapshot_id").agg(
        F.count_if(~F.col("was_stored")).alias("stores_added"),
        F.count_if(F.col("is_deleted")).alias("stores_deleted"),
        F.count_if(F.col("was_stored") & F.col("was_deleted") & ~F.col("is_deleted"))
        .alias("stores_revived"))
    kinds = [("store", "store_options"), ("price_level", "price_level_options"),
             ("order", "order_options"), ("customer_class", "class_options")]
    counts = [store_counts.select("snapshot_id", c) for c in
              ["stores_added", "stores_deleted", "stores_revived"]]
    counts += [count_per_run(spark, paths["config_option"], alias, f"kind = '{kind}'")
               for kind, alias in kinds]
    counts.append(count_per_run(spark, paths["small_feed"], "bad_bodies"))
    return land_summary(spark, with_counts(runs, counts), root, [decoded, fed])
