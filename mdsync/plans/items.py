"""Item syncs: the nightly dialect A sync, the per-company dialect B sync,
the catalog refresh, and the run log they append to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdsync.functions.rows import bounded, per_snapshot
from mdsync.operators import catalog as C
from mdsync.operators import items as I
from mdsync.operators import keys as K
from mdsync.operators import prices as P
from mdsync.operators import setups as S
from mdsync.plans.result import (SyncResult, Written, count_per_run, land_summary, read_written,
                                 with_counts, write_changes)
from mdsync.plans.runs import DEFAULT_USER, run_date, run_ids, write_per_run


def feed_of_dialect(item_feed: DataFrame, sync_setup: DataFrame, dialect: str) -> DataFrame:
    """Item feed rows of the snapshots whose setup has `dialect`."""
    setups = bounded(sync_setup.where(F.col("dialect") == dialect).select("setup_name"), sync_setup)
    return item_feed.join(setups, "setup_name", "left_semi")


def _stamp(df: DataFrame, as_of: dt.datetime, user: str) -> DataFrame:
    ts = F.lit(as_of).cast("timestamp")
    return df.select("*", ts.alias("creation"), ts.alias("modified"), F.lit(user).alias("owner"),
                     F.lit(user).alias("modified_by"))


def created_price_lists(feed: I.ItemFeed, sync_setup: DataFrame, master_row: DataFrame,
                        lists: DataFrame | None = None) -> DataFrame:
    """Selling lists each snapshot's setup needs and the stored tables lack."""
    lists = lists if lists is not None else S.ensure_price_lists(sync_setup, master_row)
    return feed.runs.select("snapshot_id", "setup_name") \
        .join(bounded(lists.where("created"), lists), "setup_name") \
        .select("snapshot_id", F.col("price_list").alias("name"), "currency",
                F.lit(True).alias("enabled"), F.lit(True).alias("selling"))


def item_sync(feed: I.ItemFeed, item_master: DataFrame, item_price: DataFrame,
              item_child: DataFrame, master_row: DataFrame, sync_setup: DataFrame,
              as_of: dt.datetime, user: str = DEFAULT_USER) -> SyncResult:
    """All change sets of the item sync, for every snapshot of `feed`.

    Snapshots without a non-blank id change nothing. Prices compare with the
    stored prices as they were before the run.
    """
    live = per_snapshot(feed.runs.where("has_ids").select("snapshot_id"))

    def only_live(df: DataFrame) -> DataFrame:
        return df.join(live, "snapshot_id", "left_semi")

    lists = S.ensure_price_lists(sync_setup, master_row)
    rates = P.item_rates(feed, lists)
    stored_items = item_master.select(F.col("name").alias("item_code"),
                                      F.lit(True).alias("stored_item"))
    diff = P.price_diff(rates, item_price, lists).persist()
    new_rows = I.new_item_rows(feed, item_master, master_row).persist()
    created_lists = created_price_lists(feed, sync_setup, master_row, lists)
    changes = {
        "price_list": created_lists,
        "uom": I.new_uoms(feed, master_row),
        "item_group": I.new_item_groups(feed, master_row),
        "warehouse": I.new_warehouses(feed, master_row),
        "item": _stamp(new_rows.select(*I.NEW_ITEM_COLUMNS), as_of, user),
        "uom_conversion": I.uom_conversions(new_rows),
        "item_attribute": I.item_attributes(new_rows),
        "item_default": I.item_defaults(feed, item_master, item_child),
        "item_price_insert": P.price_inserts(rates, item_price, lists, run_date(as_of), diff)
        .join(stored_items, "item_code", "left")
        .withColumn("stored_item", F.coalesce("stored_item", F.lit(False))),
        "item_price_update": P.price_updates(rates, item_price, lists, diff),
    }
    changes = {name: only_live(df) for name, df in changes.items()}
    return SyncResult(changes=changes, rejects={"item_feed": I.item_feed_rejects(feed)},
                      cached=[new_rows, diff])


def write_price_tables(spark: SparkSession, item_price: DataFrame, paths: dict[str, Written],
                       snapshots: list[int], as_of: dt.datetime, root: str) -> None:
    """Write the whole price table as each snapshot's sync leaves it.

    The stored prices meet the updates of all snapshots in one join, so the
    table is shuffled once, however many snapshots there are.
    """
    inserts, updates = (read_written(spark, paths[f"item_price_{k}"]) for k in ("insert", "update"))
    rates = updates.groupBy("name").agg(F.collect_list(F.struct("snapshot_id", "new_rate")).alias("_rates"))
    stored = item_price.join(rates, "name", "left").persist()

    def version(sid: int) -> DataFrame:
        own = F.filter("_rates", lambda r: r["snapshot_id"] == sid)
        prices = stored.select("*", F.explode_outer(own).alias("_new")).select(
            *(P.updated_column(c, F.col("_new").isNotNull(), F.col("_new.new_rate"), as_of) for c in item_price.columns))
        return prices.unionByName(P.added_prices(inserts.where(F.col("snapshot_id") == sid), item_price, as_of))

    write_per_run(spark, snapshots, version, f"{root}/tables/item_price")
    stored.unpersist()


def run_item_sync(spark: SparkSession, item_feed: DataFrame, item_master: DataFrame,
                  item_price: DataFrame, item_child: DataFrame, master_row: DataFrame,
                  sync_setup: DataFrame, as_of: dt.datetime, root: str,
                  user: str = DEFAULT_USER) -> DataFrame:
    """Run the item sync, write its changes and log, and return the summary
    (one row per snapshot, both dialects' counters)."""
    started = dt.datetime.now(dt.timezone.utc)
    feed = I.ItemFeed(item_feed, sync_setup).persist()
    result = item_sync(feed, item_master, item_price, item_child, master_row, sync_setup, as_of,
                       user)
    paths = write_changes(result, root)
    write_price_tables(spark, item_price, paths, run_ids(feed.runs.where("has_ids")), as_of, root)
    stats = K.key_stats(feed.rows, "IdItem", "item_feed").select(
        "snapshot_id", F.col("rows").alias("count_items"),
        F.col("count_repeat").alias("item_duplicate"))
    counts = [
        count_per_run(spark, paths["item"], "item_add"),
        count_per_run(spark, paths["item_price_insert"], "item_price_add"),
        count_per_run(spark, paths["item_price_update"], "item_price_update"),
        count_per_run(spark, paths["price_list"], "is_price_list_new"),
        count_per_run(spark, paths["item_price_insert"], "insert_item_price", "stored_item"),
        count_per_run(spark, paths["item_default"], "insert_default_item_price", "NOT is_new"),
    ]
    zero = I.zero_price_rule(feed).select("snapshot_id", "item_price_zero")
    runs = feed.runs.select("snapshot_id", "setup_name", "dialect",
                            F.col("has_ids").alias("is_sync"))
    summary = with_counts(runs.join(stats, "snapshot_id", "left"), counts + [zero])
    # A snapshot with no usable id writes nothing and reports only its rows.
    for c in ["item_duplicate", "item_price_zero"]:
        summary = summary.withColumn(c, F.when(F.col("is_sync"), F.col(c)).otherwise(F.lit(0))
                                     .cast("bigint"))
    summary = summary.withColumn("is_price_list_new", F.col("is_price_list_new").cast("int"))
    summary = summary.persist()
    finished = dt.datetime.now(dt.timezone.utc)
    log = summary.select(
        "snapshot_id", "setup_name",
        F.when(F.col("dialect") == "A", F.lit("item")).otherwise(F.lit("item_company"))
        .alias("kind"), "is_sync", F.lit(True).alias("is_complete"), "item_add", "item_price_add",
        "item_price_update", F.lit(started).cast("timestamp").alias("sync_date"),
        F.lit(finished).cast("timestamp").alias("sync_finish"),
        F.to_json(F.struct(*[c for c in summary.columns if c not in ("dialect",)])).alias("note"))
    log.write.mode("overwrite").parquet(f"{root}/sync_log")
    return land_summary(spark, summary, root, [summary, feed.runs, feed.first, *result.cached])


SYNC_ITEMS_COLUMNS = ["snapshot_id", "setup_name", "is_sync", "count_items", "item_duplicate",
                      "item_add", "item_price_add", "item_price_update", "is_price_list_new"]
SYNC_ITEMS_COMPANY_COLUMNS = SYNC_ITEMS_COLUMNS + ["item_price_zero", "insert_item_price",
                                                   "insert_default_item_price"]
RUN_LOG_COLUMNS = ["snapshot_id", "setup_name", "kind", "is_sync", "is_complete", "item_add",
                   "item_price_add", "item_price_update", "sync_date", "sync_finish"]


CATALOG_STEPS = ("descriptions", "price_groups", "attributes")


def catalog_refresh(feed: I.ItemFeed, item_master: DataFrame, item_child: DataFrame,
                    master_row: DataFrame, sync_setup: DataFrame, steps=CATALOG_STEPS
                    ) -> SyncResult:
    """Change sets of the selected catalog refresh steps.

    descriptions and price_groups first create missing price lists;
    descriptions: new units, description overwrites and INQT upserts;
    price_groups: price group reassignment; attributes: attribute codes and
    renamed legacy attributes (stored tables only, not keyed by snapshot).
    """
    live = per_snapshot(feed.runs.where("has_ids").select("snapshot_id"))
    changes: dict[str, DataFrame] = {}
    if "descriptions" in steps or "price_groups" in steps:
        changes["price_list"] = created_price_lists(feed, sync_setup, master_row)
    if "descriptions" in steps:
        changes["uom"] = I.new_uoms(feed, master_row)
        changes["item_description"] = C.refresh_descriptions(feed, item_master) \
            .where("changed")
        changes["uom_conversion"] = C.refresh_conversions(feed, item_child)
    if "price_groups" in steps:
        changes["item_price_group"] = C.assign_price_groups(feed, item_master).where("changed")
    changes = {n: df.join(live, "snapshot_id", "left_semi") for n, df in changes.items()}
    tables: dict[str, DataFrame] = {}
    if "attributes" in steps:
        codes = C.attribute_codes(item_child, item_master).select(
            "name", "code_id", F.lit(True).alias("_has_parent"))
        renamed = C.rename_attributes(item_child)
        stored = C.attribute_rows(item_child).drop("attribute").withColumnRenamed(
            "code_id", "stored_code_id")
        tables["item_attribute"] = stored.join(renamed, "name").join(codes, "name", "left") \
            .withColumn("code_id", F.when(F.col("_has_parent"), F.col("code_id"))
                        .otherwise(F.col("stored_code_id"))) \
            .drop("stored_code_id", "_has_parent")
    return SyncResult(changes=changes, tables=tables)


def run_catalog_refresh(spark: SparkSession, item_feed: DataFrame, item_master: DataFrame,
                        item_child: DataFrame, master_row: DataFrame, sync_setup: DataFrame,
                        root: str, steps=CATALOG_STEPS) -> DataFrame:
    """Run the selected refresh steps, write their changes, and return the
    rows changed per step, one row per snapshot."""
    feed = I.ItemFeed(item_feed, sync_setup)
    feed.runs.persist()
    result = catalog_refresh(feed, item_master, item_child, master_row, sync_setup, steps)
    paths = write_changes(result, root)
    counts = []
    if "uom" in paths:
        counts.append(count_per_run(spark, paths["uom"], "uoms_added"))
        counts.append(count_per_run(spark, paths["item_description"], "descriptions_changed"))
        counts.append(count_per_run(spark, paths["uom_conversion"], "conversions_inserted",
                                    "action = 'insert'"))
        counts.append(count_per_run(spark, paths["uom_conversion"], "conversions_updated",
                                    "action = 'update'"))
    if "item_price_group" in paths:
        counts.append(count_per_run(spark, paths["item_price_group"], "price_groups_changed"))
    runs = feed.runs.select("snapshot_id", F.col("has_ids").alias("is_sync"))
    out = with_counts(runs, counts)
    for c in ["uoms_added", "descriptions_changed", "conversions_inserted",
              "conversions_updated", "price_groups_changed"]:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(0).cast("bigint"))
    return land_summary(spark, out, root, [feed.runs])
