"""Hand-traced catalogue documents."""

from __future__ import annotations

import datetime as dt

from mdsync.operators.publishing import catalogue

from tests.build import D, masters, table


def test_documents_hold_all_parts_in_order(spark):
    items = table(spark, "item_master", [{"name": n, "disabled": n == "off"} for n in ("full", "bare", "off")])
    children = table(spark, "item_child", [
        {"name": "c", "parent": "full", "parentfield": "item_attributes", "idx": 2, "attribute": "Brand", "value": None},
        {"name": "b", "parent": "full", "parentfield": "item_attributes", "idx": 1, "attribute": "type", "value": "t"},
        {"name": "a", "parent": "full", "parentfield": "item_attributes", "idx": 1, "attribute": "Color", "value": "red"},
        {"name": "u", "parent": "full", "parentfield": "uoms", "idx": 1, "uom": "BOX", "conversion_factor": D(6)},
        {"name": "d", "parent": "full", "parentfield": "item_defaults", "idx": 1}])
    lists = masters(spark, *({"doctype": "price_list", "name": n, "currency": c, "flag": f}
                             for n, c, f in (("Z", "USD", True), ("Z", "USD", True), ("B", "COP", True), ("Off", "COP", False))))
    prices = table(spark, "item_price", [
        {"name": n, "item_code": "full", "price_list": pl, "price_list_rate": D(r), "valid_from": dt.date(2026, 1, day)}
        for n, pl, r, day in (("p1", "Z", 1, 1), ("p3", "Z", 3, 5), ("p2", "Z", 2, 5), ("p4", "B", 4, 1), ("p5", "Off", 5, 1))])
    sums = spark.createDataFrame([("full", D(8), D(0))], "IdItem string, _q decimal(31,9), _qd decimal(31,9)")
    got = {r["name"]: r for r in catalogue(items, children, prices, lists, sums).collect()}
    assert set(got) == {"full", "bare"}
    full, bare = got["full"], got["bare"]
    assert [tuple(a) for a in full["attributes"]] == [("Color", "red"), ("Categoria", "t"), ("Brand", None)]
    assert [tuple(u) for u in full["units"]] == [("BOX", D(6))]
    assert [tuple(p) for p in full["prices"]] == [("B", "COP", D(4)), ("Z", "USD", D(2))]
    assert full["quantity"] == 8
    assert (bare["attributes"], bare["units"], bare["prices"], bare["quantity"]) == ([], [], [], 0)
