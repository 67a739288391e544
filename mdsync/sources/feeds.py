"""Normalise landed feeds: NULL text read as '', numbers typed, envelopes decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdsync.functions.rows import distinct_rows
from mdsync.functions.text import text, to_decimal
from mdsync.sources.schemas import (CUSTOMER_FEED_TEXT, ITEM_FEED_TEXT, SHIPPING_FEED_TEXT,
                                    STOCK_FEED_TEXT)


def _normalise(df: DataFrame, head: list[str], fields: list[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in head], *[text(c).alias(c) for c in fields])


def item_rows(item_feed: DataFrame) -> DataFrame:
    """Item feed rows with every text field non-NULL. Copies stay."""
    return _normalise(item_feed, ["snapshot_id", "setup_name", "_ord"], ITEM_FEED_TEXT)


def stock_rows(stock_feed: DataFrame) -> DataFrame:
    return _normalise(stock_feed, ["snapshot_id", "_ord"], STOCK_FEED_TEXT)


def customer_rows(customer_feed: DataFrame) -> DataFrame:
    return _normalise(customer_feed, ["snapshot_id", "setup_name", "_ord"], CUSTOMER_FEED_TEXT)


def shipping_rows(shipping_feed: DataFrame) -> DataFrame:
    return _normalise(shipping_feed, ["snapshot_id", "_ord"], SHIPPING_FEED_TEXT)


def typed_item_feed(item_feed: DataFrame) -> DataFrame:
    """One row per delivered item row with MulCant and the prices as decimals."""
    rows = distinct_rows(item_feed, ["snapshot_id", "_ord", "IdItem", "MulCant", "Price",
                                     "PriceUSD", "PriceEU"])
    return rows.select("snapshot_id", "_ord", text("IdItem").alias("IdItem"),
                       *[to_decimal(c).alias(c) for c in ["MulCant", "Price", "PriceUSD",
                                                         "PriceEU"]])


def typed_stock_feed(stock_feed: DataFrame) -> DataFrame:
    """One row per delivered stock row with decimal quantities and a validity flag."""
    rows = distinct_rows(stock_feed, ["snapshot_id", "_ord", "IdItem", "Warehouse", "Quantity",
                                      "QuantityDis"])
    return rows.select(
        "snapshot_id", "_ord", text("IdItem").alias("IdItem"),
        text("Warehouse").alias("Warehouse"), to_decimal("Quantity").alias("Quantity"),
        to_decimal("QuantityDis").alias("QuantityDis"),
    ).withColumn("is_valid", F.col("Quantity").isNotNull())


# Key field of each small-feed envelope.
ENVELOPE_KEYS = {
    "Levels": "IdLevel",
    "Conveyors": "ShipmentMethod",
    "Warehouses": "IdWarehouse",
    "PriceLevels": "IdPriceLevel",
    "Orders": "IdOrder",
    "CustomerClass": "IdClass",
}

BODY = "map<string,string>"


def decoded_small_feed(small_feed: DataFrame) -> DataFrame:
    """Distinct small-feed rows with the body parsed into a text map.

    A JSON number becomes its digits; a body that is not exactly one JSON
    object gives a NULL map and `is_object` false. The body is parsed as the
    only element of a list, which rejects text after the object.
    """
    rows = distinct_rows(small_feed, ["snapshot_id", "envelope", "_ord", "body"])
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    only = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    return rows.withColumn("fields", F.when(only, F.try_variant_get(listed, "$[0]", BODY))) \
        .withColumn("is_object", F.col("fields").isNotNull())


def field(name: str) -> F.Column:
    """A decoded body field as text, '' when NULL or missing."""
    return text(F.col("fields").getItem(name))


def envelope_rows(small_feed: DataFrame, envelope: str, names: list[str]) -> DataFrame:
    """JSON-object bodies of one envelope, with the named fields as text columns."""
    decoded = decoded_small_feed(small_feed)
    return decoded.where((F.col("envelope") == envelope) & F.col("is_object")) \
        .select("snapshot_id", "_ord", *[field(n).alias(n) for n in names])


def decode_small_feed(small_feed: DataFrame) -> DataFrame:
    """Every distinct small-feed row with its status and key text.

    status is 'bad_json' for a body that is not a JSON object, 'bad_number'
    for a level row whose DiscountPercentage is not a number, else 'ok'.
    """
    decoded = decoded_small_feed(small_feed)
    key_field = F.lit(None).cast("string")
    for env, key in ENVELOPE_KEYS.items():
        key_field = F.when(F.col("envelope") == env, field(key)).otherwise(key_field)
    discount = to_decimal(F.col("fields").getItem("DiscountPercentage"))
    status = (F.when(~F.col("is_object"), F.lit("bad_json"))
              .when((F.col("envelope") == "Levels") & discount.isNull(), F.lit("bad_number"))
              .otherwise(F.lit("ok")))
    return decoded.select(
        "snapshot_id", "envelope", "_ord", status.alias("status"),
        F.when(F.col("is_object"), key_field).alias("key_text"))
