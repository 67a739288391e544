"""The nightly run: all syncs in turn, each on the tables that the earlier ones left.

Every step takes all snapshots of its feed at once (see `mdsync.plans.ordered`)
and writes the tables it changes, so the next step reads written tables and the
plan never grows with the number of snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdsync.functions.rows import pick_per_key
from mdsync.operators import carriers as CA
from mdsync.operators import catalog as C
from mdsync.operators import customers as CU
from mdsync.operators import items as I
from mdsync.operators import levels as L
from mdsync.operators import setups as S
from mdsync.operators import shipping as SH
from mdsync.plans.ordered import first_accepted, first_time, item_changes
from mdsync.plans.result import SyncResult, write_changes
from mdsync.sources.feeds import decode_small_feed
from mdsync.sources.schemas import SCHEMAS
from mdsync.sources.tables import master_rows
from mdsync.streaming.incremental import rows_added

STORED = ["master_row", "item_master", "item_price", "item_child", "customer_master"]
REPORTED = ["item_master", "item_price", "customer_master", "master_row"]
# Columns that say when a row was written, not what it holds.
STAMPS = ("creation", "modified")
# Feed positions stay below this, so snapshots can be read one after the other as one.
SNAPSHOT_STRIDE = 1 << 40


class NightlyRun:
    """The stored tables as the steps so far left them, and the run's folder."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], root: str, as_of: dt.datetime):
        self.spark, self.root, self.as_of = spark, root, as_of
        self.start, self.tables = dict(tables), dict(tables)
        self.steps: list[tuple] = []
        self.began = dt.datetime.now(dt.timezone.utc)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def finish(self, step: str, changed: dict[str, DataFrame], result: SyncResult | None = None) -> None:
        """Write a step's tables and what it reports, and go on from them."""
        for name, df in changed.items():
            path = f"{self.root}/steps/{step}/{name}.parquet"
            df.select(SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(path)
            self.tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        if result:
            write_changes(result, f"{self.root}/steps/{step}")
        now = dt.datetime.now(dt.timezone.utc)
        self.steps.append((step, self.began, now))
        self.began = now


def with_masters(run: NightlyRun, doctype: str, rows: DataFrame, values: dict[str, str],
                 keys: tuple[str, ...] = ("name",)) -> DataFrame:
    """The configuration rows with one kind's rows set: those with equal `keys` take
    the given columns (`values` maps stored columns to those of `rows`), others are
    added. Rows that would not change keep their time stamp."""
    stored = run["master_row"]
    own, others = master_rows(stored, doctype), stored.where(F.col("doctype") != doctype)
    new = rows.select(*(F.col(source).cast(SCHEMAS["master_row"][column].dataType).alias(f"_{column}")
                        for column, source in values.items()), F.lit(True).alias("_set"))
    match = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    both = own.withColumn("_stored", F.lit(True)).join(new, match, "full_outer")
    is_set, is_stored = F.col("_set").isNotNull(), F.col("_stored").isNotNull()
    kept = {"name"} if keys != ("name",) else set()
    out = {column: F.when(is_set & ~(is_stored & F.lit(column in kept)), F.col(f"_{column}")).otherwise(F.col(column))
           for column in values}
    changed = F.lit(False)
    for column, value in out.items():
        changed = changed | ~value.eqNullSafe(F.col(column))
    out |= {"doctype": F.lit(doctype),
            "modified": F.when(changed, F.lit(run.as_of).cast("timestamp")).otherwise(F.col("modified"))}
    return others.unionByName(both.select(*(out.get(c, F.col(c)).alias(c) for c in stored.columns)))


def as_one_snapshot(rows: DataFrame) -> DataFrame:
    """Snapshots read one after the other, as if they were a single one."""
    return rows.withColumn("_ord", F.col("snapshot_id") * SNAPSHOT_STRIDE + F.col("_ord")) \
        .withColumn("snapshot_id", F.lit(0).cast("bigint"))


def sync_stores(run: NightlyRun, small_feed: DataFrame) -> None:
    """Stores of any snapshot are added; only the last one says which are deleted."""
    last = small_feed.agg(F.max("snapshot_id")).first()[0]
    stored, fed = master_rows(run["master_row"], "store"), S.fed_stores(small_feed)
    now = fed.where(F.col("snapshot_id") == last).select("IdWarehouse")
    every = S.sync_stores(stored, first_time(fed, "IdWarehouse")).drop("is_deleted") \
        .join(now.select(F.col("IdWarehouse").alias("store_id"), F.lit(False).alias("is_deleted")), "store_id", "left") \
        .withColumn("is_deleted", F.coalesce("is_deleted", F.lit(True)))
    table = with_masters(run, "store", every, {
        "name": "store_id", "title": "store_name", "detail": "store_description", "flag": "is_deleted"})
    run.finish("stores", {"master_row": table if last is not None else run["master_row"]}, SyncResult(
        changes={}, rejects={"small_feed": decode_small_feed(small_feed).where("status = 'bad_json'")}))


def sync_items(run: NightlyRun, feed: I.ItemFeed) -> None:
    changes, prices, new_rows = item_changes(feed, run["item_master"], run["item_price"], run["item_child"], run["master_row"],
                                             feed.sync_setup, run.as_of)
    tables = {name: run[name].unionByName(df) for name, df in rows_added(changes, run.as_of).items()}
    run.finish("items", tables | {"item_price": prices},
               SyncResult(changes={}, rejects={"item_feed": I.item_feed_rejects(feed)}))
    new_rows.unpersist()


def conversions_over_time(feed: I.ItemFeed, item_child: DataFrame) -> DataFrame:
    """Each item's INQT factor after all snapshots; one that a snapshot adds is
    stored for the next."""
    added = first_time(C.refresh_conversions(feed, item_child).where("action = 'insert'"), "name")
    known = item_child.select("name", "parentfield").union(added.select("name", F.lit("uoms")))
    updates = C.refresh_conversions(feed, known).where("action = 'update'") \
        .join(added.select("name", F.col("snapshot_id").alias("_added")), "name", "left") \
        .where(F.col("_added").isNull() | (F.col("snapshot_id") > F.col("_added"))).drop("_added")
    return pick_per_key(added.unionByName(updates), ["name"], order="snapshot_id", last=True)


def refresh_catalog(run: NightlyRun, feed: I.ItemFeed) -> None:
    """Descriptions, price groups and conversions as the last snapshot of each item
    leaves them, and the attribute rows' names and codes."""
    items = run["item_master"]
    texts = pick_per_key(C.refresh_descriptions(feed, items), ["name"], order="snapshot_id", last=True) \
        .select("name", F.struct("full_description", "short_description").alias("_texts"))
    groups = pick_per_key(C.assign_price_groups(feed, items), ["name"], order="snapshot_id", last=True) \
        .select("name", F.struct("price_group").alias("_group"))
    set_ = {"full_description": "_texts", "short_description": "_texts", "price_group": "_group"}
    refreshed = items.join(texts, "name", "left").join(groups, "name", "left").select(
        *(F.when(F.col(set_[c]).isNotNull(), F.col(f"{set_[c]}.{c}")).otherwise(F.col(c)).alias(c) if c in set_ else c
          for c in items.columns))
    children = run["item_child"]
    factors = conversions_over_time(feed, children).select("name", "parent", F.col("conversion_factor").alias("_factor"))
    is_unit = F.col("parentfield") == "uoms"
    codes = C.attribute_codes(children, items).select("name", F.col("code_id").alias("_code"))
    names = C.rename_attributes(children).select("name", F.col("attribute").alias("_attribute"))
    renewed = children.join(factors.select("name", "_factor"), "name", "left").join(codes, "name", "left") \
        .join(names, "name", "left") \
        .withColumn("conversion_factor", F.when(is_unit, F.coalesce("_factor", "conversion_factor")).otherwise(F.col("conversion_factor"))) \
        .withColumn("code_id", F.coalesce("_code", "code_id")).withColumn("attribute", F.coalesce("_attribute", "attribute"))
    units = factors.join(children.where(is_unit).select("name"), "name", "left_anti").select(
        "name", "parent", F.lit("uoms").alias("parentfield"), F.lit(1).alias("idx"), F.lit(I.DEFAULT_UOM).alias("uom"),
        F.col("_factor").alias("conversion_factor"))
    run.finish("catalog", {"item_master": refreshed, "item_child": renewed.select(children.columns)
                           .unionByName(units, allowMissingColumns=True)})


def sync_customers(run: NightlyRun, customer_feed: DataFrame, sync_setup: DataFrame) -> None:
    rows = CU.distinct_customer_rows(customer_feed)
    accepted, unnamed = first_accepted(rows, run["customer_master"])
    accepted.persist()
    groups = first_time(CU.new_customer_groups(rows, sync_setup, run["master_row"]), "name")
    added = CU.new_customers(accepted).withColumn("creation", F.lit(run.as_of).cast("timestamp")) \
        .withColumn("default_price_list", F.lit(None).cast("string")) \
        .withColumn("shipping_methods", F.array().cast("array<string>"))
    addresses, contacts = CU.customer_addresses(accepted, sync_setup), CU.customer_contacts(accepted)
    run.finish("customers", {
        "customer_master": run["customer_master"].unionByName(added.select(run["customer_master"].columns)),
        "master_row": with_masters(run, "customer_group", groups, {
            "name": "name", "parent_name": "parent_customer_group", "flag": "is_sync"})},
        SyncResult(changes={"address": addresses, "contact": contacts, "contact_email": CU.contact_emails(accepted),
                            "dynamic_link": CU.customer_links(addresses, contacts)},
                   rejects={"customer_feed": unnamed.unionByName(rows.where(F.col("CustomerNumber") == ""))}))
    accepted.unpersist()


def sync_carriers(run: NightlyRun, small_feed: DataFrame) -> None:
    carriers = as_one_snapshot(CA.carrier_rows(small_feed))
    schedule = CA.merge_weekly_schedule(carriers, run["master_row"])
    run.tables["master_row"] = with_masters(run, "shipping_type", CA.new_carriers(carriers, run["master_row"]), {
        "name": "name", "title": "shipment_method", "detail": "conveyor"})
    run.finish("carriers", {"master_row": with_masters(run, "weekly_schedule", schedule, {
        "name": "name", "parent_name": "shipment_method", "title": "day", "flag": "enabled", "detail": "delivery_time",
        "amount": "cut_off"}, ("parent_name", "title"))})


def sync_levels(run: NightlyRun, small_feed: DataFrame) -> None:
    scoped = L.scope_levels(small_feed, run["master_row"])
    rejected = scoped.where(F.col("DiscountPercentage").isNull())
    scoped = as_one_snapshot(scoped)
    levels, groups = L.upsert_levels(scoped, run["master_row"]), L.new_level_groups(scoped, run["master_row"])
    run.tables["master_row"] = with_masters(run, "level_group", groups, {"name": "name", "title": "title"})
    run.finish("levels", {"master_row": with_masters(run, "level", levels, {
        "name": "name", "title": "level", "parent_name": "group_type", "currency": "currency", "detail": "idlevel",
        "amount": "discountpercentage"}, ("detail", "parent_name"))},
        SyncResult(changes={}, rejects={"level": rejected}))


def sync_shipping(run: NightlyRun, shipping_feed: DataFrame) -> None:
    """Each customer's list is the last run of the last snapshot that has one."""
    checked = SH.validate_shipping(shipping_feed, run["customer_master"], run["master_row"]).persist()
    lists = pick_per_key(SH.shipping_lists(SH.replace_shipping(SH.run_starts(checked))), ["name"], order="snapshot_id", last=True)
    after = run["customer_master"].join(lists.select("name", "new_methods"), "name", "left") \
        .withColumn("shipping_methods", F.coalesce("new_methods", "shipping_methods"))
    run.finish("shipping", {"customer_master": after},
               SyncResult(changes={}, rejects={"shipping_feed": checked.where(~F.col("is_valid"))}))
    checked.unpersist()


def roll_up_classes(run: NightlyRun) -> None:
    classes = L.class_rollup(run["master_row"], run["item_master"]).withColumn("parent", F.col("code"))
    run.finish("classes", {"master_row": with_masters(run, "class_sync", classes, {
        "name": "code", "parent_name": "parent", "title": "title", "detail": "class"})})


def net_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Stored rows that are new or hold other values than at the start."""
    parts = []
    for name in REPORTED:
        values = [c for c in SCHEMAS[name].fieldNames() if c not in STAMPS]
        kind = F.col("doctype") if name == "master_row" else F.lit(name)

        def held(df: DataFrame, alias: str) -> DataFrame:
            # A name may stand for several rows, such as levels whose joined names are equal.
            return df.groupBy(kind.alias("table_name"), "name").agg(
                F.sort_array(F.collect_set(F.to_json(F.struct(*values)))).alias(alias))

        both = held(after[name], "_after").join(held(before[name], "_before"), ["table_name", "name"], "left")
        parts.append(both.where(F.col("_before").isNull() | (F.col("_before") != F.col("_after"))).select(
            "table_name", "name", F.when(F.col("_before").isNull(), "inserted").otherwise("updated").alias("change")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_nightly(spark: SparkSession, stored: dict[str, DataFrame], item_feed: DataFrame, customer_feed: DataFrame,
                shipping_feed: DataFrame, small_feed: DataFrame, sync_setup: DataFrame, root: str,
                as_of: dt.datetime) -> DataFrame:
    """Run all syncs in turn on the `stored` tables. The tables they leave are in
    `{root}/stored`, from which a later run can start. Returns the net changes."""
    run = NightlyRun(spark, stored, root, as_of)
    active = item_feed.join(F.broadcast(sync_setup.where("is_active").select("setup_name")), "setup_name", "left_semi")
    feed = I.ItemFeed(active, sync_setup).persist()
    sync_stores(run, small_feed)
    sync_items(run, feed)
    refresh_catalog(run, feed)
    sync_customers(run, customer_feed, sync_setup)
    sync_carriers(run, small_feed)
    sync_levels(run, small_feed)
    sync_shipping(run, shipping_feed)
    roll_up_classes(run)
    for df in (feed.runs, feed.first):
        df.unpersist()
    for name in STORED:
        run[name].write.mode("overwrite").parquet(f"{root}/stored/{name}.parquet")
    spark.createDataFrame(run.steps, "step string, sync_date timestamp, sync_finish timestamp").coalesce(1) \
        .write.mode("overwrite").parquet(f"{root}/sync_log")
    changes = net_changes(run.start, run.tables)
    changes.write.mode("overwrite").parquet(f"{root}/net_changes")
    return spark.read.schema(changes.schema).parquet(f"{root}/net_changes")
