"""Job entry points: each reads the tables of a data folder and returns one result.

Every function takes a SparkSession and the folder holding the Parquet
tables (`<dir>/<table>.parquet`). Functions that write (the syncs and table
updates) put their outputs in a fresh folder under the session's checkpoint
root and return what the run wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdsync.operators import carriers as CA
from mdsync.operators import catalog as C
from mdsync.operators import customers as CU
from mdsync.operators import items as I
from mdsync.operators import keys as K
from mdsync.operators import prices as P
from mdsync.operators import publishing as PB
from mdsync.operators import rules as R
from mdsync.operators import levels as L
from mdsync.operators import orders as O
from mdsync.operators import setups as S
from mdsync.operators import shipping as SH
from mdsync.operators import stock as ST
from mdsync.plans import customers as PC
from mdsync.plans import items as PI
from mdsync.plans import masters as PM
from mdsync.plans import nightly as PN
from mdsync.plans import responses as PR
from mdsync.plans.runs import (DEFAULT_AS_OF, DEFAULT_USER, run_date, run_ids, write_per_run)
from mdsync.session import new_run_root
from mdsync.sources import feeds as FD
from mdsync.streaming import incremental as INC
from mdsync.streaming import stock as SST
from mdsync.sources.tables import Tables, master_rows


def _feed(t: Tables) -> I.ItemFeed:
    return I.ItemFeed(t["item_feed"], t["sync_setup"])


# ---------------------------------------------------------------- feeds

def typed_item_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item feed rows once each, with MulCant and prices typed as decimals."""
    return FD.typed_item_feed(Tables(spark, data_dir)["item_feed"])


def typed_stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows once each, quantities as decimals, flagged when unusable."""
    return FD.typed_stock_feed(Tables(spark, data_dir)["stock_feed"])


def first_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first row of every non-blank item id in each snapshot."""
    return I.first_item_rows(_feed(Tables(spark, data_dir)))


def last_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last row of every non-blank item id in each snapshot."""
    return I.last_item_rows(_feed(Tables(spark, data_dir)))


def feed_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys, repeats and blank-key flag of item and customer snapshots."""
    t = Tables(spark, data_dir)
    return K.key_stats(t["item_feed"], "IdItem", "item_feed").unionByName(
        K.key_stats(t["customer_feed"], "CustomerNumber", "customer_feed"))


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, per feed and snapshot."""
    t = Tables(spark, data_dir)
    parts = [K.redelivered(t[name], ["snapshot_id", "_ord"], name)
             for name in ["item_feed", "stock_feed", "customer_feed", "shipping_feed"]]
    parts.append(K.redelivered(t["small_feed"], ["snapshot_id", "envelope", "_ord"], "small_feed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def item_key_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-blank item ids per snapshot, new or already stored."""
    t = Tables(spark, data_dir)
    return I.item_key_classes(_feed(t), t["item_master"])


def item_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows a sync cannot use: blank ids and unreadable prices."""
    return I.item_feed_rejects(_feed(Tables(spark, data_dir)))


def item_feed_late_rows(spark: SparkSession, data_dir: str,
                        allowed_lateness: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Item rows that landed after their snapshot was applied, and whether
    counting them can change the sync."""
    t = Tables(spark, data_dir)
    return I.late_rows(t["item_feed"], t["sync_setup"], allowed_lateness)


def item_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed from each item snapshot of a setup to the next."""
    return I.snapshot_diff(Tables(spark, data_dir)["item_feed"])


# ---------------------------------------------------------------- prices

def ensure_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling lists each active setup syncs into, found or to be created."""
    t = Tables(spark, data_dir)
    return S.ensure_price_lists(t["sync_setup"], t["master_row"]).drop("dialect")


def _rates(t: Tables):
    feed = _feed(t)
    lists = S.ensure_price_lists(t["sync_setup"], t["master_row"])
    return feed, lists, P.item_rates(feed, lists)


def price_inserts(spark: SparkSession, data_dir: str,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Prices to insert: feed items with no stored price in a run list."""
    t = Tables(spark, data_dir)
    _, lists, rates = _rates(t)
    return P.price_inserts(rates, t["item_price"], lists, run_date(as_of))


def price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prices whose rate differs from the item's first feed row."""
    t = Tables(spark, data_dir)
    _, lists, rates = _rates(t)
    return P.price_updates(rates, t["item_price"], lists)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price inserts and updates per snapshot, with old and new rates."""
    t = Tables(spark, data_dir)
    _, lists, rates = _rates(t)
    return P.price_changes(P.price_diff(rates, t["item_price"], lists))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rate held for every price, set and replaced by which snapshot."""
    t = Tables(spark, data_dir)
    _, _, rates = _rates(t)
    landed = t["item_feed"].groupBy("snapshot_id").agg(F.min("landed_at").alias("landed_at"))
    return P.price_history(rates, t["item_price"], landed)


def feed_price_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prices in the run lists whose item occurs in the snapshot."""
    t = Tables(spark, data_dir)
    feed = _feed(t)
    lists = S.ensure_price_lists(t["sync_setup"], t["master_row"])
    return P.feed_price_scan(feed, t["item_price"], lists)


def apply_updates(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """The price table after each snapshot's updates, written as a new version
    per snapshot; returns name, rate, updated flag and modified time."""
    t = Tables(spark, data_dir)
    feed, lists, rates = _rates(t)
    updates = P.price_updates(rates, t["item_price"], lists).persist()
    root = out_dir or new_run_root(spark, "apply-updates")

    def version(sid: int) -> DataFrame:
        return P.apply_updates(t["item_price"], updates.where(F.col("snapshot_id") == sid), as_of)

    table = write_per_run(spark, run_ids(feed.runs), version, f"{root}/item_price")
    updates.unpersist()
    return table.select("snapshot_id", "name", "price_list_rate", "updated", "modified")


# ---------------------------------------------------------------- items

def new_uoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to insert: upper-cased base units plus INQT, unmatched ignoring case."""
    t = Tables(spark, data_dir)
    return I.new_uoms(_feed(t), t["master_row"])


def new_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item groups to insert under the root group."""
    t = Tables(spark, data_dir)
    return I.new_item_groups(_feed(t), t["master_row"])


def new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items to insert, from the first row of each new id."""
    t = Tables(spark, data_dir)
    return I.new_items(_feed(t), t["item_master"], t["master_row"])


def uom_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """INQT and stock-unit conversions of new items."""
    t = Tables(spark, data_dir)
    return I.uom_conversions(I.new_item_rows(_feed(t), t["item_master"], t["master_row"]))


def item_attributes(spark: SparkSession, data_dir: str,
                    write_attributes: bool | None = None) -> DataFrame:
    """Category and subcategory rows of new items: of dialect B only, or of all
    or no setups when `write_attributes` says so."""
    t = Tables(spark, data_dir)
    return I.item_attributes(I.new_item_rows(_feed(t), t["item_master"], t["master_row"]),
                             write_attributes)


def append_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                user: str = DEFAULT_USER, out_dir: str | None = None) -> DataFrame:
    """Stamp new items with audit columns and append them to a new item table."""
    t = Tables(spark, data_dir)
    new = I.new_items(_feed(t), t["item_master"], t["master_row"])
    stamped = new.select("*", F.lit(as_of).cast("timestamp").alias("creation"),
                         F.lit(as_of).cast("timestamp").alias("modified"),
                         F.lit(user).alias("owner"), F.lit(user).alias("modified_by"))
    root = out_dir or new_run_root(spark, "append-rows")
    # A repeated run replaces its rows, also those of snapshots that now add nothing.
    stamped.write.mode("overwrite").partitionBy("snapshot_id").parquet(f"{root}/item_appends")
    written = spark.read.schema(stamped.schema).parquet(f"{root}/item_appends")
    return written.select("snapshot_id", "name", "creation", "modified", "owner", "modified_by")


def zero_price_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dialect B: rows priced at most zero, and zero prices turned into one."""
    return I.zero_price_rule(_feed(Tables(spark, data_dir)))


def new_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dialect B warehouses to insert for snapshots led by a Clase."""
    t = Tables(spark, data_dir)
    return I.new_warehouses(_feed(t), t["master_row"])


def item_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dialect B per-company default warehouse and price list rows."""
    t = Tables(spark, data_dir)
    return I.item_defaults(_feed(t), t["item_master"], t["item_child"]).drop("is_new")


# ---------------------------------------------------------------- catalog

def refresh_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions of stored items from each item's last feed row (dialect A)."""
    t = Tables(spark, data_dir)
    return C.refresh_descriptions(_feed(t), t["item_master"])


def refresh_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """INQT conversion factors to update or insert (dialect A)."""
    t = Tables(spark, data_dir)
    return C.refresh_conversions(_feed(t), t["item_child"])


def assign_price_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored item's price group after a snapshot (dialect A)."""
    t = Tables(spark, data_dir)
    return C.assign_price_groups(_feed(t), t["item_master"])


def attribute_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed codes of attribute rows whose item exists."""
    t = Tables(spark, data_dir)
    return C.attribute_codes(t["item_child"], t["item_master"])


def rename_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute rows with legacy names recoded."""
    return C.rename_attributes(Tables(spark, data_dir)["item_child"])


def publish_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One document for each enabled item: attributes, units, prices and latest stock."""
    t = Tables(spark, data_dir)
    latest = t["stock_feed"].agg(F.max("snapshot_id")).first()[0]
    sums = ST.stock_sums(t["stock_feed"].where(F.col("snapshot_id") == F.lit(latest)), t["sync_setup"])
    documents = PB.catalogue(t["item_master"], t["item_child"], t["item_price"], t["master_row"], sums)
    path = f"{out_dir or new_run_root(spark, 'publish-catalog')}/catalogue"
    documents.write.mode("overwrite").parquet(path)
    return spark.read.schema(documents.schema).parquet(path)


# ---------------------------------------------------------------- customers

def _screened(t: Tables):
    rows = CU.distinct_customer_rows(t["customer_feed"])
    return rows, CU.screen_customers(rows, t["customer_master"])


def new_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer groups to insert, from the classes on all feed rows."""
    t = Tables(spark, data_dir)
    rows = CU.distinct_customer_rows(t["customer_feed"])
    return CU.new_customer_groups(rows, t["sync_setup"], t["master_row"])


def screen_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every row of a new customer number."""
    _, screened = _screened(Tables(spark, data_dir))
    return screened.select("snapshot_id", "_ord", "CustomerNumber", "CustomerName", "outcome")


def new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers to insert from the accepted rows."""
    _, screened = _screened(Tables(spark, data_dir))
    return CU.new_customers(CU.accepted(screened))


def customer_addresses(spark: SparkSession, data_dir: str,
                       suffix: str = CU.ADDRESS_SUFFIX) -> DataFrame:
    """Shipping addresses of new customers."""
    t = Tables(spark, data_dir)
    _, screened = _screened(t)
    return CU.customer_addresses(CU.accepted(screened), t["sync_setup"], suffix)


def customer_contacts(spark: SparkSession, data_dir: str,
                      suffix: str = CU.CONTACT_SUFFIX) -> DataFrame:
    """Contacts of new customers."""
    _, screened = _screened(Tables(spark, data_dir))
    return CU.customer_contacts(CU.accepted(screened), suffix)


def contact_emails(spark: SparkSession, data_dir: str,
                   suffix: str = CU.CONTACT_SUFFIX) -> DataFrame:
    """Primary e-mail rows of new contacts with a valid e-mail."""
    _, screened = _screened(Tables(spark, data_dir))
    return CU.contact_emails(CU.accepted(screened), suffix)


def customer_links(spark: SparkSession, data_dir: str,
                   address_suffix: str = CU.ADDRESS_SUFFIX,
                   contact_suffix: str = CU.CONTACT_SUFFIX) -> DataFrame:
    """Links from new addresses and contacts to their customers."""
    t = Tables(spark, data_dir)
    _, screened = _screened(t)
    ok = CU.accepted(screened)
    return CU.customer_links(CU.customer_addresses(ok, t["sync_setup"], address_suffix),
                             CU.customer_contacts(ok, contact_suffix))


def customer_sync_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows rejected for a blank number or a blank name."""
    rows, screened = _screened(Tables(spark, data_dir))
    return CU.customer_sync_rejects(rows, screened)


DEFAULT_PRICE_LIST = "Standard Selling"


def effective_price_list(spark: SparkSession, data_dir: str,
                         default_list: str = DEFAULT_PRICE_LIST) -> DataFrame:
    """Each customer's price list, or the global default list."""
    return S.effective_price_list(Tables(spark, data_dir)["customer_master"], default_list)


# ---------------------------------------------------------------- setups, config

def setup_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores in scope for each active setup."""
    return S.setup_scope(Tables(spark, data_dir)["sync_setup"])


def decode_small_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small-feed bodies decoded, with bad JSON and bad discounts marked."""
    return FD.decode_small_feed(Tables(spark, data_dir)["small_feed"])


def config_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Setup-form option labels in feed order."""
    return S.config_options(Tables(spark, data_dir)["small_feed"])


def _small_runs(t: Tables) -> list[int]:
    return run_ids(t["small_feed"].select("snapshot_id"))


def sync_stores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The store table after each warehouse snapshot, written per snapshot."""
    t = Tables(spark, data_dir)
    stored = master_rows(t["master_row"], "store")
    fed = S.fed_stores(t["small_feed"]).persist()
    root = out_dir or new_run_root(spark, "sync-stores")

    def version(sid: int) -> DataFrame:
        return S.sync_stores(stored, fed.where(F.col("snapshot_id") == sid))

    table = write_per_run(spark, _small_runs(t), version, f"{root}/store")
    fed.unpersist()
    return table.select("snapshot_id", "store_id", "store_name", "store_description",
                        "is_deleted")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that break the declared carrier, schedule and link rules."""
    t = Tables(spark, data_dir)
    return K.constraint_violations(t["master_row"], t["customer_master"])


def declared_rule_violations(spark: SparkSession, data_dir: str, rules: Sequence[tuple] = R.DEFAULT_RULES) -> DataFrame:
    """Values of stored rows that break link, unique, required or enum rules given as data."""
    t = Tables(spark, data_dir)
    stored = {name: t[name] for name in ("item_master", "item_price", "item_child", "customer_master", "order_line")}
    return R.rule_violations(stored, t["master_row"], rules)


# ---------------------------------------------------------------- levels

def scope_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level rows of customer groups flagged for sync."""
    t = Tables(spark, data_dir)
    return L.scope_levels(t["small_feed"], t["master_row"])


def upsert_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level pairs to insert or update."""
    t = Tables(spark, data_dir)
    return L.upsert_levels(L.scope_levels(t["small_feed"], t["master_row"]),
                           t["master_row"]).drop("_rows")


def new_level_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level groups to insert."""
    t = Tables(spark, data_dir)
    return L.new_level_groups(L.scope_levels(t["small_feed"], t["master_row"]), t["master_row"])


def class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU rollups of level groups not rolled up yet."""
    t = Tables(spark, data_dir)
    return L.class_rollup(t["master_row"], t["item_master"])


def level_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level pairs whose concatenated names collide."""
    t = Tables(spark, data_dir)
    return L.level_name_collisions(t["small_feed"], t["master_row"])


# ---------------------------------------------------------------- carriers, shipping

def new_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers to insert."""
    t = Tables(spark, data_dir)
    return CA.new_carriers(CA.carrier_rows(t["small_feed"]), t["master_row"])


def merge_weekly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly schedules of fed carriers after the merge."""
    t = Tables(spark, data_dir)
    return CA.merge_weekly_schedule(CA.carrier_rows(t["small_feed"]), t["master_row"])


def validate_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipping pair, checked against customers and shipping types."""
    t = Tables(spark, data_dir)
    return SH.validate_shipping(t["shipping_feed"], t["customer_master"], t["master_row"])


def _shipping_starts(spark: SparkSession, t: Tables) -> DataFrame:
    """Valid pairs and the runs they open. Finding runs reads the pairs several
    times, so the checked pairs are written first."""
    checked = SH.validate_shipping(t["shipping_feed"], t["customer_master"], t["master_row"])
    path = new_run_root(spark, "shipping-pairs")
    checked.where("is_valid").write.parquet(path)
    return SH.run_starts(spark.read.schema(checked.schema).parquet(path))


def replace_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's new list: their last run of valid pairs."""
    return SH.replace_shipping(_shipping_starts(spark, Tables(spark, data_dir)))


def customer_shipping_after_sync(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Every stored customer's shipping list after each snapshot, written per snapshot."""
    t = Tables(spark, data_dir)
    lists = SH.shipping_lists(SH.replace_shipping(_shipping_starts(spark, t))).persist()
    root = out_dir or new_run_root(spark, "customer-shipping")

    def version(sid: int) -> DataFrame:
        return SH.customer_shipping_after_sync(t["customer_master"],
                                               lists.where(F.col("snapshot_id") == sid))

    table = write_per_run(spark, run_ids(t["shipping_feed"].select("snapshot_id")), version,
                          f"{root}/customer_shipping")
    lists.unpersist()
    return table.select("snapshot_id", "name", "shipping_methods")


# ---------------------------------------------------------------- stock

def _stock_runs(spark: SparkSession, t: Tables, table: str, label: str, out_dir, build):
    sums = ST.stock_sums(t["stock_feed"], t["sync_setup"]).persist()
    root = out_dir or new_run_root(spark, label)

    def version(sid: int) -> DataFrame:
        return build(sums.where(F.col("snapshot_id") == sid))

    out = write_per_run(spark, run_ids(t["stock_feed"].select("snapshot_id")), version,
                        f"{root}/{table}")
    sums.unpersist()
    return out


def stock_on_hand(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stock on hand of every catalog item per stock snapshot."""
    t = Tables(spark, data_dir)
    table = _stock_runs(spark, t, "stock_on_hand", "stock-on-hand", out_dir,
                        lambda sums: ST.stock_on_hand(t["item_master"], sums))
    return table.select("snapshot_id", "name", "quantity", "quantity_dis")


def order_line_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Stock figures on every order line per stock snapshot."""
    t = Tables(spark, data_dir)
    table = _stock_runs(spark, t, "order_line_stock", "order-line-stock", out_dir,
                        lambda sums: ST.order_line_stock(t["order_line"], sums))
    return table.select("snapshot_id", "name", "item_code", "quantity", "quantity_dis")


def store_stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows and sums per snapshot, store and item."""
    return ST.store_stock_totals(Tables(spark, data_dir)["stock_feed"])


def order_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmation status title and colour on every order line."""
    t = Tables(spark, data_dir)
    return ST.order_line_status(t["order_line"], t["master_row"])


def allocate_stock(spark: SparkSession, data_dir: str, statuses: Sequence[str] = ("C",)) -> DataFrame:
    """What each confirmed order line gets of each snapshot's stock, oldest lines first."""
    t = Tables(spark, data_dir)
    return O.allocate_stock(t["order_line"], ST.stock_sums(t["stock_feed"], t["sync_setup"]),
                            run_ids(t["stock_feed"]), statuses)


DEFAULT_ORDER_LIST = "DETAL"


def price_order_lines(spark: SparkSession, data_dir: str, default_list: str = DEFAULT_ORDER_LIST) -> DataFrame:
    """Rate, discount and amount of every order line on the day of the order."""
    t = Tables(spark, data_dir)
    return O.price_order_lines(t["order_line"], t["customer_master"], t["item_master"], t["item_price"],
                               t["master_row"], default_list)


# ---------------------------------------------------------------- syncs

def _item_sync(spark: SparkSession, data_dir: str, dialect: str | None, as_of: dt.datetime,
               out_dir: str | None, label: str):
    t = Tables(spark, data_dir)
    feed = t["item_feed"] if dialect is None else \
        PI.feed_of_dialect(t["item_feed"], t["sync_setup"], dialect)
    root = out_dir or new_run_root(spark, label)
    summary = PI.run_item_sync(spark, feed, t["item_master"], t["item_price"], t["item_child"],
                               t["master_row"], t["sync_setup"], as_of, root)
    return summary, root


def sync_items(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
               out_dir: str | None = None) -> DataFrame:
    """Nightly item sync of dialect A snapshots; returns the run summary."""
    summary, _ = _item_sync(spark, data_dir, "A", as_of, out_dir, "sync-items")
    return summary.select(*PI.SYNC_ITEMS_COLUMNS)


def sync_items_company(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Per-company item sync of dialect B snapshots; returns the run summary."""
    summary, _ = _item_sync(spark, data_dir, "B", as_of, out_dir, "sync-items-company")
    return summary.select(*PI.SYNC_ITEMS_COMPANY_COLUMNS)


def sync_run_log(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 out_dir: str | None = None) -> DataFrame:
    """Item syncs of every snapshot; returns the log rows they appended."""
    _, root = _item_sync(spark, data_dir, None, as_of, out_dir, "sync-run-log")
    return spark.read.parquet(f"{root}/sync_log").select(*PI.RUN_LOG_COLUMNS)


def refresh_catalog(spark: SparkSession, data_dir: str, steps=PI.CATALOG_STEPS,
                    out_dir: str | None = None) -> DataFrame:
    """Catalog refresh of dialect A snapshots; rows changed per step."""
    t = Tables(spark, data_dir)
    feed = PI.feed_of_dialect(t["item_feed"], t["sync_setup"], "A")
    root = out_dir or new_run_root(spark, "refresh-catalog")
    return PI.run_catalog_refresh(spark, feed, t["item_master"], t["item_child"], t["master_row"],
                                  t["sync_setup"], root, steps)


def sync_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert-only customer sync; returns its counters per snapshot."""
    t = Tables(spark, data_dir)
    root = out_dir or new_run_root(spark, "sync-customers")
    return PC.run_customer_sync(spark, t["customer_feed"], t["customer_master"], t["master_row"],
                                t["sync_setup"], root)


def sync_customers_company(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert-only customer sync of the dialect B setups; returns its counters per company."""
    t = Tables(spark, data_dir)
    return PC.run_company_customer_sync(spark, t["customer_feed"], t["customer_master"], t["master_row"], t["sync_setup"],
                                        out_dir or new_run_root(spark, "sync-customers-company"))


def sync_item_responses(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Sync raw item responses; returns every price with what became of it."""
    t = Tables(spark, data_dir)
    root = out_dir or new_run_root(spark, "sync-item-responses")
    prices = PR.run_item_responses(spark, t["landed_response"], t["sync_setup"], t["item_master"], t["item_price"],
                                   t["item_child"], t["master_row"], as_of, root)
    return prices.select("name", "item_code", "price_list", "price_list_rate", "change")


def sync_customer_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sync raw customer responses; returns the customers added and by which response."""
    t = Tables(spark, data_dir)
    root = out_dir or new_run_root(spark, "sync-customer-responses")
    added = PR.run_customer_responses(spark, t["landed_response"], t["sync_setup"], t["customer_master"], t["master_row"], root)
    return added.select("name", "customer_name", "disabled", "customer_group", "territory", "type_id", "response_id")


def sync_levels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Discount level sync; returns its counters per snapshot."""
    t = Tables(spark, data_dir)
    root = out_dir or new_run_root(spark, "sync-levels")
    return PM.run_level_sync(spark, t["small_feed"], t["master_row"], root)


def sync_carriers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Carrier and weekly schedule sync; returns its counters per snapshot."""
    t = Tables(spark, data_dir)
    root = out_dir or new_run_root(spark, "sync-carriers")
    return PM.run_carrier_sync(spark, t["small_feed"], t["master_row"], root)


def sync_shipping(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer shipping method sync; returns runs and rejects per snapshot."""
    t = Tables(spark, data_dir)
    root = out_dir or new_run_root(spark, "sync-shipping")
    return PM.run_shipping_sync(spark, t["shipping_feed"], t["customer_master"], t["master_row"],
                                root)


def sync_master_config(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Store snapshot and setup-form options; returns counts per snapshot."""
    t = Tables(spark, data_dir)
    root = out_dir or new_run_root(spark, "sync-master-config")
    return PM.run_master_config_sync(spark, t["small_feed"], t["master_row"], root)


def nightly_master_sync(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        stored_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """All syncs in turn, each on what the earlier ones left; returns the stored
    rows added or changed. `stored_dir` names the tables to start from, such as
    the `stored` folder of an earlier run; the feeds' folder if not given."""
    t, stored = Tables(spark, data_dir), Tables(spark, stored_dir or data_dir)
    return PN.run_nightly(spark, {name: stored[name] for name in PN.STORED}, t["item_feed"], t["customer_feed"],
                          t["shipping_feed"], t["small_feed"], t["sync_setup"],
                          out_dir or new_run_root(spark, "nightly-master-sync"), as_of)


# ---------------------------------------------------------------- streaming

def incremental_item_sync(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          out_dir: str | None = None,
                          allowed_lateness: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Stream the landed item feed, applying each snapshot once, oldest first;
    returns the final price table. Snapshots stay open for `allowed_lateness`
    after their last row; rows landing later replay from their snapshot."""
    t = Tables(spark, data_dir)
    root = out_dir or new_run_root(spark, "incremental-item-sync")
    base = {name: t[name] for name in INC.STATE_TABLES}
    prices = INC.incremental_item_sync(spark, f"{data_dir.rstrip('/')}/item_feed*.parquet", base,
                                       t["sync_setup"], root, as_of, allowed_lateness)
    return prices.select("name", "item_code", "price_list", "price_list_rate")


def incremental_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed stock rows; returns the current stock of each store and item."""
    return SST.incremental_stock(spark, f"{data_dir.rstrip('/')}/stock_feed*.parquet",
                                 out_dir or new_run_root(spark, "incremental-stock"))
