"""Syncs from raw responses against plain versions that apply them one by one."""

from __future__ import annotations

import json
import os
import re
from decimal import Decimal

import pytest

from mdsync import jobs
from mdsync.sources.responses import CUSTOMER_ENVELOPES, DIALECT_B_ITEM_FIELDS, ITEM_ENVELOPES
from mdsync.sources.tables import Tables

from tests.build import D, LANDED, masters, setups, table
from tests.conftest import data_root

FOLDERS = [name for name in ("sf0.01", "odd") if os.path.isdir(os.path.join(os.environ.get("TEST_DATA_DIR", ""), name))]


def number(text: str) -> Decimal | None:
    found = re.fullmatch(r"\s*([+-]?[0-9]+(\.[0-9]+)?)\s*", text, re.ASCII)
    return Decimal(found[1]) if found else None


def responses(t: Tables, endpoint: str, envelopes: dict, dialects: dict) -> list[tuple]:
    """Each response once, by id: id, setup and the objects of its list as text."""
    out = {}
    for row in t["landed_response"].where(f"endpoint = '{endpoint}'").collect():
        if row.setup_name in dialects:
            try:
                body = json.loads(row.body, parse_float=str, parse_int=str)
            except ValueError:
                continue
            listed = body.get(envelopes[dialects[row.setup_name]]) if isinstance(body, dict) else None
            if isinstance(listed, list):
                out[row.response_id] = row.setup_name, [{k: "" if v is None else v for k, v in e.items()}
                                                        for e in listed if isinstance(e, dict)]
    return [(rid, *out[rid]) for rid in sorted(out)]


@pytest.mark.parametrize("where", FOLDERS)
def test_item_responses_one_by_one(spark, where, tmp_path):
    folder = os.path.join(data_root(), where)
    t = Tables(spark, folder)
    dialects = {r.setup_name: r.dialect for r in t["sync_setup"].where("is_active").collect()}
    lists: dict[str, list] = {}
    for r in jobs.ensure_price_lists(spark, folder).collect():
        lists.setdefault(r.setup_name, []).append((r.price_list, r.currency))
    stored = t["item_price"].collect()
    final: dict[tuple, Decimal] = {}
    for _, setup, rows in responses(t, "items", ITEM_ENVELOPES, dialects):
        seen = set()
        for row in rows:
            if dialects[setup] == "B":
                row = {DIALECT_B_ITEM_FIELDS.get(k, k): v for k, v in row.items()}
            item = row.get("IdItem", "")
            if not item or item in seen:
                continue
            seen.add(item)
            for price_list, currency in lists[setup]:
                column = {"COP": "Price", "USD": "PriceUSD", "EUR": "PriceEU"}.get(currency) if dialects[setup] == "A" else "Price"
                rate = number(row.get(column, "")) if column else None
                if rate is not None:
                    final[item, price_list] = Decimal(1) if dialects[setup] == "B" and rate == 0 else rate
    want = {r.name: (r.item_code, r.price_list, final.get((r.item_code, r.price_list), r.price_list_rate),
                     "updated" if final.get((r.item_code, r.price_list), r.price_list_rate) != r.price_list_rate else "kept")
            for r in stored}
    known = {(r.item_code, r.price_list) for r in stored}
    want |= {f"{i}:{p}": (i, p, rate, "inserted") for (i, p), rate in final.items() if (i, p) not in known}
    root = str(tmp_path / "run")
    found = jobs.sync_item_responses(spark, folder, out_dir=root).collect()
    assert {r.name: tuple(r)[1:] for r in found} == want and len(found) == len(want)
    logged = spark.read.parquet(f"{root}/sync_log").count()
    active = t["landed_response"].where("endpoint = 'items'").where(t["landed_response"].setup_name.isin(*dialects))
    assert logged == active.select("response_id").distinct().count()
    assert spark.read.parquet(f"{root}/changes/item").groupBy("name").count().where("count > 1").count() == 0
    again = jobs.sync_item_responses(spark, folder, out_dir=root).collect()
    assert sorted(again) == sorted(found) and spark.read.parquet(f"{root}/sync_log").count() == logged


@pytest.mark.parametrize("where", FOLDERS)
def test_customer_responses_one_by_one(spark, where):
    folder = os.path.join(data_root(), where)
    t = Tables(spark, folder)
    dialects = {r.setup_name: r.dialect for r in t["sync_setup"].collect()}
    known = {r.name for r in t["customer_master"].collect()}
    want = {}
    for rid, _, rows in responses(t, "customers", CUSTOMER_ENVELOPES, dialects):
        for row in rows:
            key, name = row.get("CustomerNumber", ""), row.get("CustomerName", "")
            if key and name and key not in known:
                known.add(key)
                want[key] = (name.replace("<", "").replace(">", ""), row.get("Hold") == "Yes" or row.get("Inactive") == "Yes",
                             row.get("CustomerClass") or "All Customer Groups", "All Territories", "CC", rid)
    found = jobs.sync_customer_responses(spark, folder).collect()
    assert {r.name: tuple(r)[1:] for r in found} == want and len(found) == len(want)


def test_odd_bodies_are_set_aside(spark, tmp_path):
    """Made-up bodies: cut off, wrapped, repeated, followed by text, with odd entries."""
    good = json.dumps({"ItemsInfo": [None, "x", {"IdItem": "N", "Price": 5, "PriceUSD": "no"}, {"IdItem": "N", "Price": "7"}]})
    bodies = [(1, good), (1, good), (2, good[:-5]), (3, f"[{good}]"), (4, good + " ok"), (5, ""), (6, '{"ItemsInfo": []}'),
              (7, '{"ItemsInfo": [{"IdItem": "N", "Price": "none"}, {"IdItem": "M", "Price": 2.50}]}')]
    rows = [{"response_id": k, "endpoint": "items", "setup_name": "S", "landed_at": LANDED, "body": body} for k, body in bodies]
    named = {"landed_response": table(spark, "landed_response", rows), "sync_setup": setups(spark, {"setup_name": "S", "dialect": "A"}),
             "item_master": table(spark, "item_master", []), "item_child": table(spark, "item_child", []),
             "item_price": table(spark, "item_price", [{"name": "old", "item_code": "M", "price_list": "BASE", "price_list_rate": D(2.5)}]),
             "master_row": masters(spark, {"doctype": "uom", "name": "UND"})}
    for name, df in named.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    root = str(tmp_path / "run")
    found = {tuple(r) for r in jobs.sync_item_responses(spark, str(tmp_path), out_dir=root).collect()}
    assert found == {("old", "M", "BASE", D(2.5), "kept"), ("N:BASE", "N", "BASE", D(5), "inserted")}
    aside = spark.read.parquet(f"{root}/rejects/landed_response").collect()
    assert sorted((r.snapshot_id, r.reason, r._ord if r._ord is not None else -1) for r in aside) == [
        (1, "bad_entry", 0), (1, "bad_entry", 1), *((k, "bad_body", -1) for k in (2, 3, 4, 5))]
    assert {(r.snapshot_id, r.name) for r in spark.read.parquet(f"{root}/changes/item").collect()} == {(1, "N"), (7, "M")}
