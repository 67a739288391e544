"""Hand-traced runs of the per-company customer sync."""

from __future__ import annotations

from mdsync.plans.customers import COMPANY_COUNTS, run_company_customer_sync

from tests.build import feed, masters, setups, table


def test_companies_share_stored_customers(spark, tmp_path):
    # Customers and companies are made up for the test.
    own = setups(spark, {"setup_name": "n1", "company": "North", "dialect": "B", "country": "Chile"},
                 {"setup_name": "n2", "company": "North", "dialect": "B", "is_active": False, "country": "Peru"},
                 {"setup_name": "n3", "company": "North", "dialect": "A"},
                 {"setup_name": "s1", "company": "South", "dialect": "B"}, {"setup_name": "e1", "company": "East", "dialect": "B"})

    def landed(sid, setup, *rows):
        return feed(spark, "customer_feed", [dict(zip(["CustomerNumber", "CustomerName", "CustomerClass", "Address1"], r)) for r in rows],
                    sid, setup_name=setup)

    rows = landed(1, "n1", ("1", "", "new", ""), ("2", "Two", "new", "Street 2"), ("2", "Two again", "", ""), (None, "None", "", "")) \
        .union(landed(2, "s1", ("1", "One", "new", "Street 1"), ("2", "Two", "other", ""), ("9", "Stored", "", ""))) \
        .union(landed(3, "n2", ("1", "", "", ""), ("3", "", "", ""), ("3", "Three", "other", "Street 3"))) \
        .union(landed(4, "n3", ("4", "Four", "more", "")))
    stored = table(spark, "customer_master", [{"name": "9"}])
    out = run_company_customer_sync(spark, rows.union(rows), stored, masters(spark, {"doctype": "customer_group", "name": "old"}),
                                    own, str(tmp_path / "run"))
    got = {r["company"]: (r["is_sync"], *(r[c] for c in COMPANY_COUNTS)) for r in out.collect()}
    # is_sync, total, new, added, repeats, invalid, groups
    assert got == {"North": (True, 7, 3, 2, 2, 3, 1), "South": (True, 3, 1, 1, 0, 0, 1), "East": (False, 0, 0, 0, 0, 0, 0)}
    written = {name: spark.read.parquet(f"{tmp_path}/run/changes/{name}") for name in ("address", "customer_group")}
    assert {(r["customer"], r["country"]) for r in written["address"].collect()} == {("2", "Chile"), ("1", "Colombia"), ("3", "Peru")}
    assert {(r["name"], r["is_sync"]) for r in written["customer_group"].collect()} == {("new", False), ("other", False)}
