"""Item feed operators: first and last rows, units, groups, new items and their children.

Every item feed snapshot is one run against the stored tables. All
operators key their output by `snapshot_id`, so one job reconciles any
number of snapshots side by side.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdsync.functions.rows import bounded, distinct_rows, per_snapshot, pick_per_key
from mdsync.functions.text import text, to_decimal
from mdsync.operators.setups import setup_info
from mdsync.sources.feeds import item_rows
from mdsync.sources.schemas import ITEM_FEED_TEXT
from mdsync.sources.tables import master_rows

# Deployment defaults for new items.
DEFAULT_UOM = "INQT"
DEFAULT_GROUP_A = "Productos"
DEFAULT_GROUP_B = "Products"
ROOT_ITEM_GROUP = "All Item Groups"


def snapshot_runs(rows: DataFrame, sync_setup: DataFrame) -> DataFrame:
    """One row per snapshot: its setup, dialect, the first row's Clase, and
    whether any row has a non-blank id."""
    stats = rows.groupBy("snapshot_id").agg(
        F.min("_ord").alias("head_ord"), F.max(F.col("IdItem") != "").alias("has_ids"))
    heads = rows.select("snapshot_id", "setup_name", "_ord", "Clase") \
        .join(per_snapshot(stats), "snapshot_id").where(F.col("_ord") == F.col("head_ord")) \
        .select("snapshot_id", "setup_name", F.col("Clase").alias("head_clase"), "has_ids") \
        .dropDuplicates(["snapshot_id"])
    return heads.join(setup_lookup(sync_setup), "setup_name", "left")


def setup_lookup(sync_setup: DataFrame) -> DataFrame:
    """The setup columns that feed rows are joined with."""
    return bounded(setup_info(sync_setup).drop("store_secundary", "is_active"), sync_setup)


class ItemFeed:
    """An item feed, normalised.

    `first` and `last` hold one row per snapshot and non-blank id, with the
    columns of the row's setup; pipelines persist them because many operators
    share them. `runs` holds facts of whole snapshots, for which the feed is
    read once more: use it only where they are needed.
    """

    def __init__(self, item_feed: DataFrame, sync_setup: DataFrame):
        self.rows = item_rows(item_feed)
        self.sync_setup = sync_setup

    @cached_property
    def runs(self) -> DataFrame:
        return snapshot_runs(self.rows, self.sync_setup)

    def with_setup(self, df: DataFrame) -> DataFrame:
        """Attach the setup's columns to feed rows."""
        return df.join(setup_lookup(self.sync_setup), "setup_name", "left")

    @cached_property
    def keyed(self) -> DataFrame:
        return self.rows.where(F.col("IdItem") != "")

    @cached_property
    def first(self) -> DataFrame:
        return self.with_setup(pick_per_key(self.keyed, ["snapshot_id", "IdItem"]))

    @cached_property
    def last(self) -> DataFrame:
        return self.with_setup(pick_per_key(self.keyed, ["snapshot_id", "IdItem"], last=True))

    def persist(self) -> "ItemFeed":
        self.runs.persist()
        self.first.persist()
        return self


def first_item_rows(feed: ItemFeed) -> DataFrame:
    return feed.first.select("snapshot_id", "IdItem", "_ord", "Description", "BaseUnit",
                             "Warehouse", "Price", "PriceGroup")


def last_item_rows(feed: ItemFeed) -> DataFrame:
    return feed.last.select("snapshot_id", "IdItem", "_ord", "FullDescription",
                            "ShortDescription", "MulCant", "PriceGroup")


def item_key_classes(feed: ItemFeed, item_master: DataFrame) -> DataFrame:
    """Distinct non-blank ids per snapshot, split into new and existing (exact match)."""
    keys = feed.keyed.select("snapshot_id", "IdItem").distinct()
    stored = item_master.select(F.col("name").alias("IdItem"), F.lit(True).alias("_stored"))
    return keys.join(stored, "IdItem", "left").select(
        "snapshot_id", "IdItem", F.col("_stored").isNull().alias("is_new"))


def item_feed_rejects(feed: ItemFeed) -> DataFrame:
    """Rows a sync cannot use: blank ids, and first rows whose price is not a number."""
    blank_ids = distinct_rows(feed.rows.where(F.col("IdItem") == ""),
                              ["snapshot_id", "_ord", "IdItem"]) \
        .withColumn("reason", F.lit("blank_id"))
    first = feed.first
    checks = F.array(
        F.when(to_decimal("Price").isNull(), F.lit("bad_Price")),
        F.when((F.col("dialect") == "A") & to_decimal("PriceUSD").isNull(), F.lit("bad_PriceUSD")),
        F.when((F.col("dialect") == "A") & to_decimal("PriceEU").isNull(), F.lit("bad_PriceEU")))
    bad = first.select("snapshot_id", "_ord", "IdItem", F.explode(checks).alias("reason")) \
        .where(F.col("reason").isNotNull())
    return blank_ids.unionByName(bad)


def new_uoms(feed: ItemFeed, master_row: DataFrame) -> DataFrame:
    """Upper-cased base units of each snapshot, plus INQT, that no stored unit
    matches ignoring case."""
    fed = feed.rows.select("snapshot_id", F.upper("BaseUnit").alias("name")) \
        .where(F.col("name") != "")
    defaults = feed.runs.select("snapshot_id", F.lit(DEFAULT_UOM).alias("name"))
    candidates = fed.unionByName(defaults).distinct()
    stored = master_rows(master_row, "uom").select(F.upper("name").alias("name")).distinct()
    return candidates.join(bounded(stored, master_row), "name", "left_anti") \
        .select("snapshot_id", "name", F.col("name").alias("uom_name"))


def group_values(feed: ItemFeed) -> DataFrame:
    """The item group a row names: Warehouse in A; in B, Clase when the
    snapshot's first row has one, otherwise Warehouse."""
    heads = feed.runs.select("snapshot_id", "dialect", "head_clase")
    rows = feed.rows.select("snapshot_id", "Warehouse", "Clase").join(per_snapshot(heads), "snapshot_id")
    use_clase = (F.col("dialect") == "B") & (F.col("head_clase") != "")
    return rows.select("snapshot_id", F.when(use_clase, F.col("Clase"))
                       .otherwise(F.col("Warehouse")).alias("name"))


def new_item_groups(feed: ItemFeed, master_row: DataFrame) -> DataFrame:
    values = group_values(feed).where(F.col("name") != "").distinct()
    stored = master_rows(master_row, "item_group").select("name").distinct()
    return values.join(bounded(stored, master_row), "name", "left_anti").select(
        "snapshot_id", "name", F.col("name").alias("item_group_name"),
        F.lit(False).alias("is_group"), F.lit(ROOT_ITEM_GROUP).alias("parent_item_group"))


def stored_uom_spellings(master_row: DataFrame) -> DataFrame:
    """Stored unit spelling per upper-cased unit; the smallest when several."""
    return master_rows(master_row, "uom").groupBy(F.upper("name").alias("_unit")) \
        .agg(F.min("name").alias("_stored_uom"))


def new_item_rows(feed: ItemFeed, item_master: DataFrame, master_row: DataFrame) -> DataFrame:
    """First rows of new ids, shaped as items, with the feed fields kept for
    the child rows (conversions, attributes, defaults)."""
    stored = item_master.select(F.col("name").alias("IdItem"))
    new = feed.first.join(stored, "IdItem", "left_anti")
    new = new.join(bounded(stored_uom_spellings(master_row), master_row),
                   F.upper(F.col("BaseUnit")) == F.col("_unit"), "left")
    is_a = F.col("dialect") == "A"
    group = F.when(is_a, F.when(F.col("Warehouse") != "", F.col("Warehouse"))
                   .otherwise(F.lit(DEFAULT_GROUP_A))) \
        .otherwise(F.when(F.col("Clase") != "", F.col("Clase"))
                   .when(F.col("Warehouse") != "", F.col("Warehouse"))
                   .otherwise(F.lit(DEFAULT_GROUP_B)))
    uom = F.when(F.col("BaseUnit") == "", F.lit(DEFAULT_UOM)) \
        .otherwise(F.coalesce(F.col("_stored_uom"), F.upper("BaseUnit")))

    def a_only(c: str) -> F.Column:
        return F.when(is_a, F.col(c))

    return new.select(
        "snapshot_id", F.col("IdItem").alias("name"), F.col("IdItem").alias("item_code"),
        F.col("Description").alias("item_name"), group.alias("item_group"),
        uom.alias("stock_uom"), F.lit(False).alias("is_stock_item"),
        F.lit(True).alias("disabled"), a_only("Sku").alias("sku"),
        a_only("Class").alias("item_class"), a_only("PriceGroup").alias("price_group"),
        a_only("FullDescription").alias("full_description"),
        a_only("ShortDescription").alias("short_description"),
        "MulCant", "Categoria", "DescCat", "SubCategoria", "DescSubCat", "Clase", "Warehouse",
        "dialect", "company", "abbr", "price_level", "main_store", "setup_name")


NEW_ITEM_COLUMNS = ["snapshot_id", "name", "item_code", "item_name", "item_group", "stock_uom",
                    "is_stock_item", "disabled", "sku", "item_class", "price_group",
                    "full_description", "short_description"]


def new_items(feed: ItemFeed, item_master: DataFrame, master_row: DataFrame) -> DataFrame:
    return new_item_rows(feed, item_master, master_row).select(*NEW_ITEM_COLUMNS)


def uom_conversions(new_rows: DataFrame) -> DataFrame:
    """Two conversions per new item: INQT with factor MulCant (1 when not a
    number or zero) and the stock unit with factor 1, unless it is INQT."""
    factor = to_decimal("MulCant")
    inqt = F.struct(F.lit(DEFAULT_UOM).alias("uom"),
                    F.when(factor.isNull() | (factor == 0), F.lit(1).cast("decimal(21,9)"))
                    .otherwise(factor).alias("conversion_factor"))
    stock = F.struct(F.col("stock_uom").alias("uom"),
                     F.lit(1).cast("decimal(21,9)").alias("conversion_factor"))
    pairs = F.when(F.col("stock_uom") == DEFAULT_UOM, F.array(inqt)).otherwise(F.array(inqt, stock))
    return new_rows.select("snapshot_id", F.col("name").alias("parent"), F.inline(pairs)) \
        .select("snapshot_id", F.concat_ws(":", "parent", "uom").alias("name"), "parent", "uom",
                "conversion_factor")


def item_attributes(new_rows: DataFrame, write_attributes: bool | None = None) -> DataFrame:
    """Categoria and SubCategoria rows for new items, each only when its code and
    description are both non-blank. By default only dialect B writes them."""
    if write_attributes is None:
        rows = new_rows.where(F.col("dialect") == "B")
    elif write_attributes:
        rows = new_rows
    else:
        rows = new_rows.where(F.lit(False))

    def attribute(name: str, code: str, value: str) -> F.Column:
        return F.when((F.col(code) != "") & (F.col(value) != ""), F.struct(
            F.lit(name).alias("attribute"), F.col(code).alias("code"),
            F.col(value).alias("value")))

    pairs = F.array(attribute("Categoria", "Categoria", "DescCat"),
                    attribute("SubCategoria", "SubCategoria", "DescSubCat"))
    return rows.select("snapshot_id", F.col("name").alias("parent"),
                       F.explode(pairs).alias("a")).where(F.col("a").isNotNull()) \
        .select("snapshot_id", F.concat_ws(":", "parent", "a.attribute").alias("name"), "parent",
                "a.attribute", "a.code", "a.value")


def zero_price_rule(feed: ItemFeed) -> DataFrame:
    """Dialect B price screen per snapshot: rows priced at most zero, and zero
    prices that become one. Rows are counted once each; none is dropped."""
    rows = distinct_rows(feed.rows, ["snapshot_id", "_ord", "Price"])
    price = to_decimal("Price")
    counts = rows.groupBy("snapshot_id").agg(
        F.count_if(price <= 0).alias("item_price_zero"),
        F.count_if(price == 0).alias("zero_to_one"))
    b_runs = feed.runs.where(F.col("dialect") == "B").select("snapshot_id")
    return b_runs.join(counts, "snapshot_id", "left").select(
        "snapshot_id", F.coalesce("item_price_zero", F.lit(0)).alias("item_price_zero"),
        F.coalesce("zero_to_one", F.lit(0)).alias("zero_to_one"))


def new_warehouses(feed: ItemFeed, master_row: DataFrame) -> DataFrame:
    """Dialect B: '{Warehouse} - {abbr}' names not yet stored, for snapshots
    whose first row carries a Clase."""
    runs = feed.runs.where((F.col("dialect") == "B") & (F.col("head_clase") != ""))
    rows = feed.rows.where(F.col("Warehouse") != "").select("snapshot_id", "Warehouse")
    names = rows.join(per_snapshot(runs.select("snapshot_id", "abbr", "company")), "snapshot_id") \
        .select("snapshot_id", F.concat_ws(" - ", "Warehouse", "abbr").alias("name"), "abbr",
                "company").distinct()
    stored = master_rows(master_row, "warehouse").select("name").distinct()
    return names.join(bounded(stored, master_row), "name", "left_anti").select(
        "snapshot_id", "name", F.substring_index("name", " - ", 1).alias("warehouse_name"),
        F.lit(False).alias("is_group"),
        F.concat(F.lit("All Warehouses - "), F.col("abbr")).alias("parent_warehouse"), "company")


def item_defaults(feed: ItemFeed, item_master: DataFrame, item_child: DataFrame) -> DataFrame:
    """Dialect B per-company defaults: for new items with a Clase, and for
    stored items with no default for the setup's company."""
    first = feed.first.where(F.col("dialect") == "B")
    stored = item_master.select(F.col("name").alias("IdItem"), F.lit(True).alias("_stored"))
    defaults = item_child.where(F.col("parentfield") == "item_defaults") \
        .select(F.col("parent").alias("IdItem"), F.col("company").alias("_dcompany"),
                F.lit(True).alias("_has_default")).distinct()
    x = first.join(stored, "IdItem", "left") \
        .join(defaults, (first.IdItem == defaults.IdItem) & (first.company == defaults._dcompany),
              "left").drop(defaults.IdItem)
    is_new = F.col("_stored").isNull()
    keep = (is_new & (F.col("Clase") != "")) | (~is_new & F.col("_has_default").isNull())
    return x.where(keep).select(
        "snapshot_id", F.concat_ws(":", "IdItem", "main_store", "abbr").alias("name"),
        F.col("IdItem").alias("parent"), "company",
        F.concat(F.col("Warehouse"), F.lit(" - "), F.col("abbr")).alias("default_warehouse"),
        F.concat(F.col("price_level"), F.lit(" - "), F.col("abbr")).alias("default_price_list"),
        is_new.alias("is_new"))


def late_rows(item_feed: DataFrame, sync_setup: DataFrame, allowed_lateness: dt.timedelta) -> DataFrame:
    """Rows that landed after their snapshot was applied, which is
    `allowed_lateness` after its first landing, with their delay. `wins` marks
    rows that a new sync would take as their item's first row.

    Snapshots of inactive setups are never applied and have no late rows.
    """
    active = bounded(sync_setup.where("is_active").select("setup_name"), sync_setup)
    rows = item_feed.join(active, "setup_name", "left_semi").select(
        "snapshot_id", "_ord", "setup_name", text("IdItem").alias("IdItem"), "landed_at")
    applied = rows.groupBy("snapshot_id").agg((F.min("landed_at") + F.lit(allowed_lateness)).alias("applied_at"))
    late = rows.join(per_snapshot(applied), "snapshot_id").where("landed_at > applied_at").distinct()
    firsts = rows.where(F.col("IdItem") != "").groupBy("snapshot_id", "IdItem").agg(F.min("_ord").alias("_first"))
    return late.join(firsts, ["snapshot_id", "IdItem"], "left").select(
        "snapshot_id", "_ord", "setup_name", "IdItem", "landed_at", "applied_at",
        F.expr("(unix_micros(landed_at) - unix_micros(applied_at)) div 1000000").alias("delay_seconds"),
        F.coalesce(F.col("_ord") == F.col("_first"), F.lit(False)).alias("wins"))


# Fields compared between snapshots, in table order; some are equal as numbers too.
COMPARED_FIELDS = [c for c in ITEM_FEED_TEXT if c != "IdItem"]
NUMBER_FIELDS = ("MulCant", "Price", "PriceUSD", "PriceEU")
LONG_FIELDS = ("FullDescription", "ShortDescription")


def snapshot_diff(item_feed: DataFrame) -> DataFrame:
    """Items added, removed and changed between each snapshot and the one before it
    of the same setup, with the names of the changed fields.

    An item's snapshots lie side by side in one window, so every snapshot is read
    once for both of its comparisons. Long texts are compared by their digests.
    """
    rows = item_rows(item_feed)
    order = Window.partitionBy("setup_name").orderBy("snapshot_id")
    runs = rows.select("setup_name", "snapshot_id").distinct().select(
        "snapshot_id", F.lag("snapshot_id").over(order).alias("_previous"), F.lead("snapshot_id").over(order).alias("_next"))

    def comparable(name: str) -> F.Column:
        if name in NUMBER_FIELDS:
            return F.coalesce(to_decimal(name).cast("string"), F.col(name))
        return F.sha2(name, 256) if name in LONG_FIELDS else F.col(name)

    first = pick_per_key(rows.where(F.col("IdItem") != "").select(
        "snapshot_id", "setup_name", "_ord", "IdItem", F.array(*map(comparable, COMPARED_FIELDS)).alias("_fields")),
        ["snapshot_id", "IdItem"]).join(per_snapshot(runs), "snapshot_id")
    item = Window.partitionBy("setup_name", "IdItem").orderBy("snapshot_id")
    x = first.withColumns({"_before": F.lag(F.struct("snapshot_id", "_fields")).over(item),
                           "_after": F.lead("snapshot_id").over(item)})
    is_new = F.col("_before").isNull() | (F.col("_before.snapshot_id") != F.col("_previous"))
    names = F.array(*map(F.lit, COMPARED_FIELDS))
    differing = F.filter(names, lambda name: F.get(F.col("_fields"), F.array_position(names, name).cast("int") - 1)
                         != F.get(F.col("_before._fields"), F.array_position(names, name).cast("int") - 1))
    none = F.array().cast("array<string>")

    def row(snapshot: str, previous: str, change: F.Column, fields: F.Column) -> F.Column:
        return F.struct(F.col(snapshot).alias("snapshot_id"), F.col(previous).alias("previous_id"), change.alias("change"),
                        fields.alias("changed_fields"))

    arrived = F.when(F.col("_previous").isNotNull(), row("snapshot_id", "_previous", F.when(is_new, "added").otherwise("changed"),
                                                         F.when(is_new, none).otherwise(differing)))
    gone = F.when(F.col("_next").isNotNull() & ~F.col("_after").eqNullSafe(F.col("_next")),
                  row("_next", "snapshot_id", F.lit("removed"), none))
    return x.select("setup_name", "IdItem", F.inline(F.filter(F.array(arrived, gone), lambda r: r.isNotNull()))) \
        .where((F.col("change") != "changed") | (F.size("changed_fields") > 0)) \
        .select("snapshot_id", "previous_id", "setup_name", "IdItem", "change", "changed_fields")
