"""Stock shares and order prices against plain versions on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from mdsync.operators import orders

from tests.build import D, masters, table

START = dt.datetime(2026, 1, 10, 12, tzinfo=dt.timezone.utc)


def test_allocation_of_a_hot_item_over_parts(spark):
    random.seed(7)
    rows = [{"name": f"O{k}", "item_code": "GEN" if k % 4 else f"I{k % 7}", "qty": D(random.choice([-2, 0, 1, 2.5, 7])),
             "creation": START + dt.timedelta(minutes=random.randrange(90)), "confirm_status": random.choice(["C", "C", "P", None])}
            for k in range(600)]
    stock = {(1, "GEN"): D(300), (1, "I0"): D(9), (2, "GEN"): D(-4), (2, "I4"): D(10_000)}
    sums = spark.createDataFrame([(*key, q) for key, q in stock.items()], "snapshot_id long, IdItem string, _q decimal(31,9)")
    want = {}
    for snapshot in (1, 2):
        left = {item: q for (s, item), q in stock.items() if s == snapshot}
        for row in sorted((r for r in rows if r["confirm_status"] == "C"), key=lambda r: (r["creation"], r["name"])):
            asked = max(row["qty"], Decimal(0))
            given = max(min(asked, left.get(row["item_code"], Decimal(0))), Decimal(0))
            left[row["item_code"]] = left.get(row["item_code"], Decimal(0)) - given
            want[snapshot, row["name"]] = given, asked - given
    for part_lines in (10, 10_000):
        found = orders.allocate_stock(table(spark, "order_line", rows), sums, [1, 2], part_lines=part_lines).collect()
        assert {(r.snapshot_id, r.name): (r.allocated, r.short) for r in found} == want and len(found) == len(want)
    lines = table(spark, "order_line", rows).selectExpr("name", "item_code", "creation", "qty as wanted")
    sizes = orders.in_parts(lines, 10).where("item_code = 'GEN'").groupBy("_part").count().collect()
    assert len(sizes) > 30 and max(r["count"] for r in sizes) < 30
    # Nothing deals the lines out by item alone once they are in parts.
    lines = table(spark, "order_line", rows)
    plan = orders.allocate_stock(lines, sums, [1, 2], part_lines=10)._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("Window")]
    assert "hashpartitioning(item_code" not in above


def test_latest_rate_on_the_order_date(spark):
    day = START.date()

    def rate(name: str, item: str, days: int | None, value: float) -> dict:
        valid = None if days is None else day + dt.timedelta(days=days)
        return {"name": name, "item_code": item, "price_list": "BASE", "price_list_rate": D(value), "valid_from": valid}

    prices = table(spark, "item_price", [
        rate("p1", "X", -9, 1), rate("p3", "X", 0, 33), rate("p2", "X", 0, 10.0000005), rate("p4", "X", 1, 99),
        rate("q", "Y", 1, 5), rate("r", "Z", None, 5)])
    lines = table(spark, "order_line", [
        {"name": f"L{k}", "item_code": item, "customer": who, "qty": D(2), "creation": START + dt.timedelta(days=days)}
        for k, (item, who, days) in enumerate([("X", "c", 0), ("X", "c", -1), ("X", "c", -10), ("Y", "c", 0), ("Z", "c", 0),
                                               ("X", "nobody", 0), ("X", "plain", 5)])])
    customers = table(spark, "customer_master", [
        {"name": "c", "customer_group": "G", "default_price_list": "BASE"},
        {"name": "plain", "customer_group": None, "default_price_list": ""}])
    items = table(spark, "item_master", [{"name": "X", "item_class": "K"}])
    levels = masters(spark, {"doctype": "level", "name": "b", "detail": "G", "parent_name": "K", "amount": D(50)},
                     {"doctype": "level", "name": "a", "detail": "G", "parent_name": "K", "amount": D(10)})
    found = {r.name: r for r in orders.price_order_lines(lines, customers, items, prices, levels, "BASE").collect()}
    assert {name: r.rate and float(r.rate) for name, r in found.items()} == {
        "L0": 10.0000005, "L1": 1, "L2": None, "L3": None, "L4": None, "L5": 10.0000005, "L6": 99}
    assert (found["L0"].discount, found["L0"].net_rate, found["L0"].amount) == (10, D("9.000000"), D("18.000000"))
    assert (found["L5"].discount, found["L5"].net_rate, found["L5"].amount) == (0, D("10.000001"), D("20.000002"))
    assert found["L2"].net_rate is None and found["L2"].amount is None
