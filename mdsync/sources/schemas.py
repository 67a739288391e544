"""Declared schemas of the landed feeds and the stored tables.

Feed fields are raw text as the upstream sends them; numbers are typed
later with `to_decimal`. Nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(21, 9)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _texts(*names: str) -> list[tuple[str, object]]:
    return [(n, StringType()) for n in names]


FEED_HEAD = [("snapshot_id", LongType()), ("landed_at", TimestampType()), ("_ord", LongType())]

ITEM_FEED_TEXT = ["IdItem", "Description", "BaseUnit", "Warehouse", "MulCant", "Price",
                  "PriceUSD", "PriceEU", "Sku", "Class", "PriceGroup", "FullDescription",
                  "ShortDescription", "Categoria", "DescCat", "SubCategoria", "DescSubCat", "Clase"]
STOCK_FEED_TEXT = ["IdItem", "Warehouse", "Quantity", "QuantityDis"]
CUSTOMER_FEED_TEXT = ["CustomerNumber", "CustomerName", "CustomerClass", "Email", "ContactPerson",
                      "Address1", "Address2", "City", "State", "Zip", "Country", "Phone1", "Fax",
                      "Hold", "Inactive"]
SHIPPING_FEED_TEXT = ["CustomerNumber", "ShippingMethods"]

SCHEMAS: dict[str, StructType] = {
    "item_feed": _struct(("snapshot_id", LongType()), ("setup_name", StringType()),
                         ("landed_at", TimestampType()), ("_ord", LongType()),
                         *_texts(*ITEM_FEED_TEXT)),
    "stock_feed": _struct(*FEED_HEAD, *_texts(*STOCK_FEED_TEXT)),
    "customer_feed": _struct(("snapshot_id", LongType()), ("setup_name", StringType()),
                             ("landed_at", TimestampType()), ("_ord", LongType()),
                             *_texts(*CUSTOMER_FEED_TEXT)),
    "shipping_feed": _struct(*FEED_HEAD, *_texts(*SHIPPING_FEED_TEXT)),
    "small_feed": _struct(("snapshot_id", LongType()), ("envelope", StringType()),
                          ("landed_at", TimestampType()), ("_ord", LongType()),
                          ("body", StringType())),
    "sync_setup": _struct(*_texts("setup_name", "company", "company_abbr", "default_currency",
                                  "country", "dialect", "store_main"),
                          ("store_secundary", ArrayType(StringType())),
                          *_texts("price_level", "customer_class", "order_id"),
                          ("is_active", BooleanType())),
    "master_row": _struct(*_texts("doctype", "name", "title", "parent_name", "currency"),
                          ("flag", BooleanType()), ("detail", StringType()), ("amount", MONEY),
                          ("modified", TimestampType())),
    "item_master": _struct(*_texts("name", "item_code", "item_name", "item_group", "stock_uom"),
                           ("is_stock_item", BooleanType()), ("disabled", BooleanType()),
                           *_texts("sku", "item_class", "price_group", "full_description",
                                   "short_description"),
                           ("creation", TimestampType()), ("modified", TimestampType())),
    "item_price": _struct(*_texts("name", "item_code", "item_name", "item_description",
                                  "price_list"),
                          ("price_list_rate", MONEY), ("valid_from", DateType()),
                          ("modified", TimestampType())),
    "item_child": _struct(*_texts("name", "parent", "parentfield"), ("idx", IntegerType()),
                          ("uom", StringType()), ("conversion_factor", MONEY),
                          *_texts("attribute", "code", "value", "code_id", "company",
                                  "default_warehouse", "default_price_list")),
    "customer_master": _struct(*_texts("name", "customer_name", "customer_group", "territory"),
                               ("disabled", BooleanType()), ("default_price_list", StringType()),
                               ("shipping_methods", ArrayType(StringType())),
                               ("creation", TimestampType())),
    "order_line": _struct(*_texts("name", "parent", "customer"), ("idx", IntegerType()),
                          *_texts("item_code", "warehouse"), ("qty", MONEY),
                          ("confirm_status", StringType()), ("quantity", MONEY),
                          ("quantity_dis", MONEY), ("creation", TimestampType())),
    "landed_response": _struct(("response_id", LongType()), *_texts("endpoint", "setup_name"),
                               ("landed_at", TimestampType()), ("body", StringType())),
}
