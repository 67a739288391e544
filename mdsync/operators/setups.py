"""Setups, store scope, price lists, customer price lists and form options."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdsync.functions.rows import bounded, pick_per_key
from mdsync.functions.text import before_first, blank
from mdsync.sources.feeds import decoded_small_feed, envelope_rows, field
from mdsync.sources.tables import master_rows

# Dialect A syncs three selling lists per price level: the list-name suffix,
# its currency, and the feed column that carries the rate in that currency.
DIALECT_A_LISTS = [("", "COP", "Price"), (" USD", "USD", "PriceUSD"), (" EUR", "EUR", "PriceEU")]


def setup_info(sync_setup: DataFrame) -> DataFrame:
    """Setup columns the syncs use, with the main store id split off its label."""
    return sync_setup.select(
        "setup_name", "dialect", "company", F.col("company_abbr").alias("abbr"),
        "default_currency", "country", "price_level", "is_active",
        before_first("store_main", "|").alias("main_store"), "store_secundary")


def setup_scope(sync_setup: DataFrame) -> DataFrame:
    """Stores in scope per active setup: the main id, plus B's secondary stores."""
    s = setup_info(sync_setup).where(F.col("is_active"))
    main = s.select("setup_name", F.col("main_store").alias("store_id"),
                    F.lit(True).alias("is_main"), "company", "price_level")
    secondary = s.where(F.col("dialect") == "B").select(
        "setup_name", F.explode("store_secundary").alias("store_id"),
        F.lit(False).alias("is_main"), "company", "price_level") \
        .where(F.col("store_id").isNotNull() & ~blank("store_id"))
    both = main.unionByName(secondary)
    # One row per (setup, store); the main entry wins over a repeated secondary id.
    return both.groupBy("setup_name", "store_id").agg(
        F.max("is_main").alias("is_main"), F.first("company").alias("company"),
        F.first("price_level").alias("price_level"))


def active_main_stores(sync_setup: DataFrame) -> DataFrame:
    """Distinct main store ids of active setups (stock is read from these)."""
    return setup_info(sync_setup).where(F.col("is_active")) \
        .select(F.col("main_store").alias("store_id")).distinct()


def wanted_price_lists(sync_setup: DataFrame) -> DataFrame:
    """The lists each active setup syncs into, with the currency it would create."""
    s = setup_info(sync_setup).where(F.col("is_active"))
    a_lists = F.array(*[F.struct(F.concat(F.col("price_level"), F.lit(suffix)).alias("price_list"),
                                 F.lit(cur).alias("currency"))
                        for suffix, cur, _ in DIALECT_A_LISTS])
    b_lists = F.array(F.struct(F.concat_ws(" - ", "price_level", "abbr").alias("price_list"),
                               F.col("default_currency").alias("currency")))
    return s.select("setup_name", "dialect", F.inline(
        F.when(F.col("dialect") == "A", a_lists).otherwise(b_lists)))


def ensure_price_lists(sync_setup: DataFrame, master_row: DataFrame) -> DataFrame:
    """Find or create each active setup's selling lists.

    A stored list (matched by exact name, enabled or not) keeps its stored
    currency and is not created again.
    """
    stored = master_rows(master_row, "price_list").select(
        F.col("name").alias("price_list"), F.col("currency").alias("stored_currency"),
        F.lit(True).alias("is_stored"))
    stored = pick_per_key(stored, ["price_list"], order="price_list")
    wanted = wanted_price_lists(sync_setup)
    joined = wanted.join(bounded(stored, master_row), "price_list", "left")
    created = F.col("is_stored").isNull()
    return joined.select(
        "setup_name", "price_list",
        F.when(created, F.col("currency")).otherwise(F.col("stored_currency")).alias("currency"),
        created.alias("created"), "dialect")


def effective_price_list(customer_master: DataFrame, default_list: str) -> DataFrame:
    """Each customer's own default list, or `default_list` when theirs is NULL or ''."""
    own = F.col("default_price_list")
    return customer_master.select(
        "name", F.when(own.isNull() | (own == ""), F.lit(default_list)).otherwise(own)
        .alias("price_list"))


# Option lists for the setup form: envelope, option kind, and the fields
# joined with '|' into the label.
CONFIG_OPTIONS = [
    ("Warehouses", "store", ["IdWarehouse", "WarehouseName"]),
    ("Orders", "order", ["IdOrder", "OrderType"]),
    ("CustomerClass", "customer_class", ["IdClass", "ClassDescription"]),
    ("PriceLevels", "price_level", ["IdPriceLevel"]),
]


def config_options(small_feed: DataFrame) -> DataFrame:
    """Labels per snapshot, kind and feed position; repeats are kept."""
    decoded = decoded_small_feed(small_feed).where(F.col("is_object"))
    kind = F.lit(None).cast("string")
    label = F.lit(None).cast("string")
    for envelope, name, fields in CONFIG_OPTIONS:
        is_env = F.col("envelope") == envelope
        kind = F.when(is_env, F.lit(name)).otherwise(kind)
        label = F.when(is_env, F.concat_ws("|", *[field(f) for f in fields])).otherwise(label)
    return decoded.select("snapshot_id", kind.alias("kind"), "_ord", label.alias("label")) \
        .where(F.col("kind").isNotNull())


def fed_stores(small_feed: DataFrame) -> DataFrame:
    """First row of each non-blank warehouse id per snapshot."""
    rows = envelope_rows(small_feed, "Warehouses", ["IdWarehouse", "WarehouseName"]) \
        .where(F.col("IdWarehouse") != "")
    return pick_per_key(rows, ["snapshot_id", "IdWarehouse"])


def sync_stores(stored_stores: DataFrame, fed: DataFrame) -> DataFrame:
    """Soft-delete snapshot for one run: stores missing from the feed are
    deleted, fed stored ones revived with their old name, new ones inserted.
    `fed` holds one run's first rows (IdWarehouse, WarehouseName)."""
    stored = stored_stores.select(F.col("name").alias("store_id"),
                                  F.col("title").alias("_name"), F.col("detail").alias("_desc"),
                                  F.col("flag").alias("was_deleted"), F.lit(True).alias("_stored"))
    new = fed.select(F.col("IdWarehouse").alias("store_id"), "WarehouseName",
                     F.lit(True).alias("_fed"))
    x = stored.join(new, "store_id", "full_outer")
    is_stored = F.col("_stored").isNotNull()
    return x.select(
        "store_id",
        F.when(is_stored, F.col("_name")).otherwise(F.col("WarehouseName")).alias("store_name"),
        F.when(is_stored, F.col("_desc")).otherwise(
            F.concat_ws("|", "store_id", "WarehouseName")).alias("store_description"),
        F.col("_fed").isNull().alias("is_deleted"),
        is_stored.alias("was_stored"), F.coalesce("was_deleted", F.lit(False)).alias("was_deleted"))
