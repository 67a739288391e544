"""The shop catalogue: one document for each item on sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdsync.functions.rows import bounded
from mdsync.operators.catalog import current_attribute
from mdsync.operators.stock import stock_on_hand
from mdsync.sources.tables import master_rows


def _listed(order: list[str], fields: dict[str, F.Column | str], where: F.Column | None = None) -> F.Column:
    """The group's rows as a list of structs with `fields`, sorted by `order`."""
    values = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]
    entry = F.struct(*order, F.struct(*values).alias("_entry"))
    rows = F.collect_list(entry if where is None else F.when(where, entry))
    return F.transform(F.array_sort(rows), lambda row: row["_entry"])


def item_details(item_child: DataFrame) -> DataFrame:
    """Attributes and units of each item, in the order of its child rows."""
    kind = F.col("parentfield")
    return item_child.where(kind.isin("item_attributes", "uoms")).groupBy(F.col("parent").alias("name")).agg(
        _listed(["idx", "name"], {"attribute": current_attribute("attribute"), "value": "value"},
                kind == "item_attributes").alias("attributes"),
        _listed(["idx", "name"], {"uom": "uom", "conversion_factor": "conversion_factor"}, kind == "uoms").alias("units"))


def listed_prices(item_price: DataFrame, master_row: DataFrame) -> DataFrame:
    """Each item's price in every enabled list. Of several, the one valid from the
    latest date holds, then the one with the smallest name."""
    lists = master_rows(master_row, "price_list").where("flag").groupBy(F.col("name").alias("price_list")) \
        .agg(F.min("currency").alias("currency"))
    latest_first = F.struct(-F.unix_date("valid_from"), "name")
    rates = item_price.join(bounded(lists, master_row), "price_list").groupBy("item_code", "price_list", "currency") \
        .agg(F.min_by("price_list_rate", latest_first).alias("rate"))
    return rates.groupBy(F.col("item_code").alias("name")).agg(
        _listed(["price_list"], {"price_list": "price_list", "currency": "currency", "rate": "rate"}).alias("prices"))


def catalogue(item_master: DataFrame, item_child: DataFrame, item_price: DataFrame, master_row: DataFrame,
              sums: DataFrame) -> DataFrame:
    """Every enabled item with its attributes, units, prices and stock (`sums` of
    one stock snapshot). What an item lacks is an empty list, or no stock."""
    items = item_master.where(~F.col("disabled"))
    parts = items.select("name", "item_name", "item_group", "sku", "full_description") \
        .join(item_details(item_child), "name", "left").join(listed_prices(item_price, master_row), "name", "left") \
        .join(stock_on_hand(items, sums).select("name", "quantity"), "name")
    lists = [F.coalesce(c, F.array()).alias(c) for c in ("attributes", "units", "prices")]
    return parts.select("name", "item_name", "item_group", "sku", "full_description", *lists, "quantity")
