"""Hand-traced cases: small invented rows with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from mdsync.operators import carriers as CA
from mdsync.operators import customers as CU
from mdsync.operators import items as I
from mdsync.operators import keys as K
from mdsync.operators import levels as L
from mdsync.operators import prices as P
from mdsync.operators import setups as S
from mdsync.operators import shipping as SH
from mdsync.operators import stock as ST
from mdsync import jobs
from mdsync.sources import feeds as FD
from mdsync.sources.feeds import item_rows

from tests.build import D, feed, masters, setups, small, table

AS_OF = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)


def items_feed(spark, rows, setup="SA"):
    return feed(spark, "item_feed", rows, setup_name=setup)


def test_key_stats_and_classes(spark):
    rows = items_feed(spark, [{"IdItem": k} for k in ["A", "B", "B", "", None]])
    stats = K.key_stats(rows, "IdItem", "item_feed").collect()[0]
    assert (stats.rows, stats.distinct_keys, stats.count_repeat, stats.count_whitespace) == \
        (5, 3, 2, 1)
    stored = table(spark, "item_master", [{"name": "A"}])
    classes = {r.IdItem: r.is_new for r in
               K.classify_keys(item_rows(rows), "IdItem", stored).collect()}
    assert classes == {"A": False, "B": True}


def test_units_and_stock_units(spark):
    sa = setups(spark, {"setup_name": "SA", "dialect": "A"})
    mr = masters(spark, {"doctype": "uom", "name": "Box", "title": "Box"})
    fd = I.ItemFeed(items_feed(spark, [{"IdItem": "A", "BaseUnit": "box"},
                                       {"IdItem": "B", "BaseUnit": "kg"},
                                       {"IdItem": "C", "BaseUnit": ""}]), sa)
    assert sorted(r.name for r in I.new_uoms(fd, mr).collect()) == ["INQT", "KG"]
    new = I.new_items(fd, table(spark, "item_master", []), mr)
    assert {r.name: r.stock_uom for r in new.collect()} == {"A": "Box", "B": "KG", "C": "INQT"}


def test_uom_conversions(spark):
    sa = setups(spark, {"setup_name": "SA", "dialect": "A"})
    fd = I.ItemFeed(items_feed(spark, [{"IdItem": "A", "BaseUnit": "kg", "MulCant": "12"},
                                       {"IdItem": "B", "BaseUnit": "kg", "MulCant": "0"},
                                       {"IdItem": "C", "BaseUnit": "", "MulCant": " 6"}]), sa)
    rows = I.new_item_rows(fd, table(spark, "item_master", []), masters(spark))
    got = {r.name: r.conversion_factor for r in I.uom_conversions(rows).collect()}
    assert got == {"A:INQT": D(12), "A:KG": D(1), "B:INQT": D(1), "B:KG": D(1),
                   "C:INQT": D(6)}


def test_price_inserts_and_updates(spark):
    sa = setups(spark, {"setup_name": "SB", "dialect": "B"})
    mr = masters(spark, {"doctype": "price_list", "name": "BASE - CO", "currency": "COP"})
    stored = table(spark, "item_price", [
        {"name": "A:BASE - CO", "item_code": "A", "price_list": "BASE - CO",
         "price_list_rate": D(10)},
        {"name": "B:BASE - CO", "item_code": "B", "price_list": "BASE - CO",
         "price_list_rate": D(5)}])
    fd = I.ItemFeed(items_feed(spark, [{"IdItem": i, "Price": p} for i, p in
                                       [("A", "10"), ("B", "6"), ("B", "7"), ("C", "3"),
                                        ("C", "4")]], setup="SB"), sa)
    lists = S.ensure_price_lists(sa, mr)
    rates = P.item_rates(fd, lists)
    ins = P.price_inserts(rates, stored, lists, AS_OF.date()).collect()
    upd = P.price_updates(rates, stored, lists).collect()
    assert [(r.item_code, r.price_list_rate) for r in ins] == [("C", D(3))]
    assert [(r.item_code, r.old_rate, r.new_rate) for r in upd] == [("B", D(5), D(6))]


def test_zero_price_rule(spark):
    sa = setups(spark, {"setup_name": "SB", "dialect": "B"})
    fd = I.ItemFeed(items_feed(spark, [{"IdItem": i, "Price": p} for i, p in
                                       [("A", "0"), ("B", "-2"), ("C", "5")]], setup="SB"), sa)
    z = I.zero_price_rule(fd).collect()[0]
    assert (z.item_price_zero, z.zero_to_one) == (2, 1)
    lists = S.ensure_price_lists(sa, masters(spark))
    rates = {r.item_code: r.rate for r in P.item_rates(fd, lists).collect()}
    assert rates == {"A": D(1), "B": D(-2), "C": D(5)}


def test_item_defaults_new_and_stored(spark):
    sa = setups(spark, {"setup_name": "SB", "dialect": "B"})
    fd = I.ItemFeed(items_feed(spark, [{"IdItem": "A", "Clase": ""},
                                       {"IdItem": "B", "Clase": ""}], setup="SB"), sa)
    stored = table(spark, "item_master", [{"name": "A"}])
    got = I.item_defaults(fd, stored, table(spark, "item_child", [])).collect()
    assert [r.parent for r in got] == ["A"]


def test_customer_screening_and_counts(spark):
    rows = CU.distinct_customer_rows(feed(spark, "customer_feed", [
        {"CustomerNumber": n, "CustomerName": m} for n, m in
        [("1", "Old"), ("2", ""), ("2", "<Bo>"), ("2", "Cy"), ("3", ""), ("", "Di")]],
        setup_name="SA"))
    stored = table(spark, "customer_master", [{"name": "1"}])
    screened = CU.screen_customers(rows, stored)
    outcome = {(r.CustomerNumber, r.CustomerName): r.outcome for r in screened.collect()}
    assert outcome == {("2", ""): "rejected", ("2", "<Bo>"): "accepted", ("2", "Cy"): "repeat",
                       ("3", ""): "rejected"}
    new = CU.new_customers(CU.accepted(screened)).collect()
    assert [(r.name, r.customer_name) for r in new] == [("2", "Bo")]
    stats = K.key_stats(rows, "CustomerNumber", "customer_feed").collect()[0]
    assert (stats.rows, stats.count_repeat, stats.count_whitespace) == (6, 2, 1)


def test_level_upsert(spark):
    mr = masters(spark,
                 {"doctype": "customer_group", "name": "R", "flag": True},
                 {"doctype": "level", "name": "RG1", "title": "old", "parent_name": "G1",
                  "detail": "R", "amount": D(5)})
    sf = small(spark, "Levels", [
        {"IdLevel": "R", "Group": "G1", "Level": "new", "Currency": "COP",
         "DiscountPercentage": 7},
        {"IdLevel": "R", "Group": "G2", "Level": "x", "Currency": "COP",
         "DiscountPercentage": "3"}])
    got = {r.name: (r.level, r.discountpercentage, r.action) for r in
           L.upsert_levels(L.scope_levels(sf, mr), mr).collect()}
    assert got == {"RG1": ("old", D(7), "update"), "RG2": ("x", D(3), "insert")}


def test_class_rollup(spark):
    mr = masters(spark,
                 {"doctype": "level_group", "name": "G1", "title": "Group 1"},
                 {"doctype": "level", "name": "RG1", "parent_name": "G1", "detail": "R"},
                 {"doctype": "level", "name": "WG1", "parent_name": "G1", "detail": "W"})
    items = table(spark, "item_master", [{"name": str(i), "item_class": "G1", "sku": s}
                                         for i, s in enumerate(["b", "a,c", "b", None])])
    got = L.class_rollup(mr, items).collect()
    assert [(r.code, r.idlevel, r["class"]) for r in got] == [("G1", "R", "a c b")]


def test_weekly_schedule_merge(spark):
    mr = masters(spark, *[{"doctype": "weekly_schedule", "name": f"M:{d}", "parent_name": "M",
                           "title": d, "flag": True, "detail": "14:00:00", "amount": D(2)}
                          for d in ["Monday", "Tuesday"]])
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    first = {"ShipmentMethod": "M", "Conveyor": "c", **{d: "1" for d in days}, "Monday": "0"}
    second = {"ShipmentMethod": "M", "Conveyor": "c", **{d: 1 for d in days}}
    got = {r.day: (r.enabled, r.delivery_time, r.cut_off) for r in
           CA.merge_weekly_schedule(CA.carrier_rows(small(spark, "Conveyors", [first, second])),
                                    mr).collect()}
    assert got["Monday"] == (True, "23:59:59", 0)
    assert got["Tuesday"] == (True, "14:00:00", 2)
    assert all(got[d] == (True, "23:59:59", 0) for d in days[2:])


@pytest.mark.parametrize("bucket", [1, 2, 3, 1 << 20])
def test_shipping_runs(spark, bucket):
    customers = table(spark, "customer_master", [{"name": "A"}, {"name": "B"}])
    mr = masters(spark, *[{"doctype": "shipping_type", "name": m} for m in ["m1", "m2", "m3"]])
    sf = feed(spark, "shipping_feed", [{"CustomerNumber": c, "ShippingMethods": m} for c, m in
                                       [("A", "m1"), ("B", "m1"), ("A", "m2"), ("Z", "m1"),
                                        ("A", "m3"), ("A", "m3")]])
    checked = SH.validate_shipping(sf, customers, mr)
    assert [r.reject_text for r in checked.where("NOT is_valid").collect()] == ["Z:m1"]
    starts = SH.run_starts(checked, bucket)
    lists = {r.name: r.new_methods for r in
             SH.shipping_lists(SH.replace_shipping(starts)).collect()}
    assert lists == {"A": ["m2", "m3", "m3"], "B": ["m1"]}
    assert SH.run_counts(starts).collect()[0].count_cust_upd == 3


def test_store_snapshot(spark):
    stored = masters(spark,
                     {"doctype": "store", "name": "S1", "title": "one", "detail": "S1|one",
                      "flag": False},
                     {"doctype": "store", "name": "S2", "title": "old", "detail": "S2|old",
                      "flag": True}).where("doctype = 'store'")
    fed = S.fed_stores(small(spark, "Warehouses", [{"IdWarehouse": "S2", "WarehouseName": "new"},
                                                   {"IdWarehouse": "S3", "WarehouseName": "x"}]))
    got = {r.store_id: (r.store_name, r.store_description, r.is_deleted)
           for r in S.sync_stores(stored, fed).collect()}
    assert got == {"S1": ("one", "S1|one", True), "S2": ("old", "S2|old", False),
                   "S3": ("x", "S3|x", False)}


def test_stock_on_lines(spark):
    sa = setups(spark, {"setup_name": "SA", "dialect": "A"})
    stock = feed(spark, "stock_feed", [
        {"IdItem": "A", "Warehouse": "B01", "Quantity": "2", "QuantityDis": "1"},
        {"IdItem": "A", "Warehouse": "B01", "Quantity": "3"},
        {"IdItem": "C", "Warehouse": "B01", "Quantity": "4", "QuantityDis": "2"},
        {"IdItem": "C", "Warehouse": "B99", "Quantity": "100"},
        {"IdItem": "A", "Warehouse": "B01", "Quantity": "NaN"}])
    lines = table(spark, "order_line", [{"name": "1", "item_code": "A"},
                                        {"name": "2", "item_code": "B"},
                                        {"name": "3", "item_code": "C", "quantity": D(9)}])
    got = {r.name: (r.quantity, r.quantity_dis) for r in
           ST.order_line_stock(lines, ST.stock_sums(stock, sa)).collect()}
    assert got == {"1": (D(5), D(1)), "2": (D(0), D(0)), "3": (D(9), D(2))}


def test_number_text(spark):
    from mdsync.functions.text import to_decimal
    texts = ["0.000", " 6", "1.5", "x12", "", "N/A", "1.234,50", "-2", "+3", None, "NaN", "1,5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(to_decimal("t").alias("v")).collect()]
    assert got == [D(0), D(6), D("1.5"), None, None, None, None, D(-2), D(3), None, None, None]


def test_email_check(spark):
    from mdsync.functions.text import email_is_valid
    # Made-up addresses for the test.
    cases = {"a@b.co": True, "josé@x.co": False, "a@b": False, "a.b@c-d.e.f": True,
             "a@b.co\n": False, "": False}
    df = spark.createDataFrame([(k,) for k in cases], "e string")
    got = {r.e: r.ok for r in df.select("e", email_is_valid("e").alias("ok")).collect()}
    assert got == cases


def test_snapshot_without_ids_writes_nothing(spark, tmp_path):
    from mdsync.plans.items import run_item_sync

    sa = setups(spark, {"setup_name": "SA", "dialect": "A"})
    rows = items_feed(spark, [{"IdItem": "", "BaseUnit": "kg", "Warehouse": "G", "Price": "5"},
                              {"IdItem": None, "BaseUnit": "kg", "Warehouse": "G"},
                              {"IdItem": None, "BaseUnit": "kg", "Warehouse": "G"}])
    empty = {n: table(spark, n, []) for n in ["item_master", "item_price", "item_child"]}
    summary = run_item_sync(spark, rows, empty["item_master"], empty["item_price"],
                            empty["item_child"], masters(spark), sa, AS_OF,
                            str(tmp_path)).collect()[0]
    assert summary.is_sync is False and summary.count_items == 3
    assert (summary.item_duplicate, summary.item_add, summary.item_price_add,
            summary.item_price_update, summary.is_price_list_new) == (0, 0, 0, 0, 0)
    for name in ["uom", "item_group", "price_list", "item_price_insert"]:
        assert not list((tmp_path / "changes" / name).rglob("*.parquet")), name


def test_scan_table_columns_predicate_and_keys(spark, sf0001):
    from mdsync.sources.tables import scan_table

    keys = spark.createDataFrame([("A000000001",), ("A000000002",), ("missing",)], "name string")
    df = scan_table(spark, sf0001, "item_master", ["name", "item_group"],
                    where="disabled = false", keys=keys)
    assert df.columns == ["name", "item_group"]
    got = {r.name for r in df.collect()}
    assert got <= {"A000000001", "A000000002"}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "full_description" not in plan


def test_small_feed_bodies_are_read_exactly(spark):
    # Invented bodies: a tiny and a large fraction, text after the object, two objects, a list.
    rows = small(spark, "Levels", [
        '{"IdLevel": "1", "DiscountPercentage": 0.0005}',
        '{"IdLevel": "2", "DiscountPercentage": 12345678.5}',
        '{"IdLevel": "3", "DiscountPercentage": 1} xyz',
        '{"IdLevel": "4"}, {"IdLevel": "5"}', '[1]', ""])
    found = [(r.status, r.key_text) for r in FD.decode_small_feed(rows).orderBy("_ord").collect()]
    assert found == [("ok", "1"), ("ok", "2"), *[("bad_json", None)] * 4]
    levels = FD.envelope_rows(rows, "Levels", ["DiscountPercentage"]).orderBy("_ord").collect()
    assert [r.DiscountPercentage for r in levels] == ["0.0005", "12345678.5"]


def test_appending_again_adds_no_rows(spark, sf0001, tmp_path):
    counts = [jobs.append_rows(spark, sf0001, out_dir=str(tmp_path)).count() for _ in range(2)]
    assert counts[0] == counts[1] > 0


def test_item_sync_writes_the_whole_price_table(spark, tmp_path):
    from mdsync.plans.items import run_item_sync

    sb = setups(spark, {"setup_name": "SB", "dialect": "B"})
    mr = masters(spark, {"doctype": "price_list", "name": "BASE - CO", "currency": "COP"})
    stored = table(spark, "item_price", [
        {"name": f"{i}:{pl}", "item_code": i, "price_list": pl, "price_list_rate": D(10)}
        for i, pl in [("A", "BASE - CO"), ("B", "BASE - CO"), ("A", "Other")]])
    rows = items_feed(spark, [{"IdItem": i, "Price": p} for i, p in
                              [("A", "12"), ("A", "99"), ("C", "3"), ("", "5")]], setup="SB")
    blank = feed(spark, "item_feed", [{"IdItem": ""}], snapshot_id=2, setup_name="SB")
    run_item_sync(spark, rows.unionByName(blank), table(spark, "item_master", []), stored,
                  table(spark, "item_child", []), mr, sb, AS_OF, str(tmp_path))
    prices = spark.read.parquet(f"{tmp_path}/tables/item_price").collect()
    assert {(r.snapshot_id, r.name, r.price_list_rate) for r in prices} == {
        (1, "A:BASE - CO", D(12)), (1, "B:BASE - CO", D(10)), (1, "A:Other", D(10)), (1, "C:BASE - CO", D(3))}
    assert len(prices) == 4


def test_late_rows(spark):
    sa = setups(spark, {"setup_name": "SA", "dialect": "A"}, {"setup_name": "SX", "dialect": "A", "is_active": False})
    first = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
    landed = [("A", 0), ("B", 3600), ("A", 3601), ("C", 3661), ("C", 3600), ("", 9000), ("C", 3661)]
    rows = [{"IdItem": i, "landed_at": first + dt.timedelta(seconds=s)} for i, s in landed]
    rows[-1]["_ord"] = 3  # the same row, delivered twice
    fed = items_feed(spark, rows).unionByName(items_feed(spark, [{**r, "snapshot_id": 2} for r in rows], "SX"))
    got = I.late_rows(fed, sa, dt.timedelta(hours=1)).collect()
    assert sorted((r.snapshot_id, r._ord, r.delay_seconds, r.wins) for r in got) == [
        (1, 2, 1, False), (1, 3, 61, True), (1, 5, 5400, False)]
