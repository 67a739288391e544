"""Integrity rules given as data, checked on all stored tables.

All rules of a table are checked in one pass over it. A new rule is a new entry
of the list and needs no code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mdsync.functions.rows import bounded
from mdsync.functions.text import WEEKDAYS
from mdsync.sources.tables import master_rows


class Rule(NamedTuple):
    """`kind` is link, unique, required or enum. `table` is a stored table or a kind
    of configuration row. `target` is the table that a link leads to, or the list of
    an enum's values."""

    kind: str
    table: str
    column: str
    target: str | tuple[str, ...] | None = None


DEFAULT_RULES = (
    Rule("link", "item_master", "item_group", "item_group"),
    Rule("link", "item_master", "stock_uom", "uom"),
    Rule("link", "item_price", "item_code", "item_master"),
    Rule("link", "item_price", "price_list", "price_list"),
    Rule("link", "item_child", "parent", "item_master"),
    Rule("link", "item_child", "uom", "uom"),
    Rule("link", "item_child", "default_warehouse", "warehouse"),
    Rule("link", "item_child", "default_price_list", "price_list"),
    Rule("link", "customer_master", "customer_group", "customer_group"),
    Rule("link", "customer_master", "default_price_list", "price_list"),
    Rule("link", "customer_master", "shipping_methods", "shipping_type"),
    Rule("link", "order_line", "customer", "customer_master"),
    Rule("link", "order_line", "item_code", "item_master"),
    Rule("link", "order_line", "confirm_status", "confirm_status"),
    Rule("link", "weekly_schedule", "parent_name", "shipping_type"),
    Rule("unique", "item_master", "item_code"),
    Rule("required", "customer_master", "shipping_methods"),
    Rule("required", "weekly_schedule", "title"),
    Rule("enum", "weekly_schedule", "title", tuple(WEEKDAYS)),
)


def rule_values(table: DataFrame, rules: list[tuple[int, Rule]]) -> DataFrame:
    """One row for each rule, row and value: name, rule, value. The elements of a
    list are values of their row; a list that is NULL or empty has none."""
    def values(at: int, column: str) -> F.Column:
        own = F.col(column)
        listed = F.coalesce(own.cast("array<string>"), F.array().cast("array<string>")) \
            if isinstance(table.schema[column].dataType, ArrayType) else F.array(own.cast("string"))
        return F.transform(listed, lambda value: F.struct(F.lit(at).alias("rule"), value.alias("value")))

    return table.select("name", F.inline(F.flatten(F.array(*(values(at, rule.column) for at, rule in rules)))))


def broken_in(table: DataFrame, rules: list[tuple[int, Rule]], names: Mapping[str, DataFrame]) -> DataFrame:
    """The values of one table that break its rules: rule, name, value."""
    def of(kind: str) -> list[tuple[int, Rule]]:
        return [(at, rule) for at, rule in rules if rule.kind == kind]

    local = F.lit(False)
    blank = F.coalesce(F.col("value"), F.lit("")) == ""
    for at, rule in of("required"):
        local = local | ((F.col("rule") == at) & blank)
    for at, rule in of("enum"):
        local = local | ((F.col("rule") == at) & ~blank & ~F.col("value").isin(*rule.target))
    checked = rule_values(table, rules)
    broken = [checked.where(local)]
    for target in sorted({rule.target for _, rule in of("link")}):
        own = F.col("rule").isin([at for at, rule in of("link") if rule.target == target])
        broken.append(checked.where(own & ~blank).join(names[target], "value", "left_anti").select("name", "rule", "value"))
    if of("unique"):
        own = checked.where(F.col("rule").isin([at for at, _ in of("unique")]) & ~blank)
        often = own.groupBy("rule", "value").count().where("count > 1").drop("count")
        broken.append(own.join(often, ["rule", "value"], "left_semi").select("name", "rule", "value"))
    out = broken[0]
    for part in broken[1:]:
        out = out.unionByName(part)
    return out


def rule_violations(tables: Mapping[str, DataFrame], master_row: DataFrame, rules: Iterable[tuple] = DEFAULT_RULES) -> DataFrame:
    """One row for each rule, row and distinct value that breaks it.

    NULL and '' break only `required`. `tables` are the stored tables by name; any
    other name in a rule is a kind of configuration row.
    """
    numbered = list(enumerate(Rule(*rule) for rule in rules))
    spark = master_row.sparkSession
    listed = spark.createDataFrame([(at, rule.kind, rule.table, rule.column) for at, rule in numbered],
                                   "rule int, kind string, table_name string, column_name string")

    def table(name: str) -> DataFrame:
        return tables[name] if name in tables else master_rows(master_row, name)

    names = {}
    for target in {rule.target for _, rule in numbered if rule.kind == "link"}:
        own = table(target).select(F.col("name").alias("value")).distinct()
        names[target] = own if target in tables else bounded(own, master_row)
    out = None
    for name in sorted({rule.table for _, rule in numbered}):
        part = broken_in(table(name), [(at, rule) for at, rule in numbered if rule.table == name], names)
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], "name string, rule int, value string")
    return out.withColumn("value", F.coalesce("value", F.lit(""))).distinct().join(F.broadcast(listed), "rule") \
        .select("kind", "table_name", "column_name", "name", "value")
