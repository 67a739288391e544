"""Landed JSON responses read back into exactly the rows they were built from."""

from __future__ import annotations

import json
import os
import tempfile

from mdsync.sources.responses import PART_STRIDE, read_item_responses
from mdsync.sources.schemas import ITEM_FEED_TEXT
from mdsync.sources.tables import read_table


def _land(folder: str, sid: int, part: int, key: str, rows: list[dict]) -> None:
    target = os.path.join(folder, f"snapshot_id={sid}")
    os.makedirs(target, exist_ok=True)
    with open(os.path.join(target, f"part-{part}.json"), "w", encoding="utf-8") as fh:
        json.dump({key: rows}, fh, ensure_ascii=False, indent=1)


def test_item_responses_round_trip(spark, sf0001):
    feed = read_table(spark, sf0001, "item_feed").where("setup_name = 'SETUP-NORTE'")
    source = sorted((r.asDict() for r in feed.collect()), key=lambda r: (r["snapshot_id"],
                                                                          r["_ord"]))
    folder = tempfile.mkdtemp(prefix="responses-")
    by_snapshot: dict[int, list[dict]] = {}
    for r in source:
        by_snapshot.setdefault(r["snapshot_id"], []).append(r)
    fields = [f for f in ITEM_FEED_TEXT if f != "Clase"]
    for sid, rows in by_snapshot.items():
        half = len(rows) // 2
        # Two landed parts per snapshot; the second part restarts its positions.
        _land(folder, sid, 0, "ItemsInfo", [{f: r[f] for f in fields} for r in rows[:half]])
        _land(folder, sid, 1, "ItemsInfo", [{f: r[f] for f in fields} for r in rows[half:]])
    got = read_item_responses(spark, folder, "A", "SETUP-NORTE").collect()
    got = sorted(got, key=lambda r: (r.snapshot_id, r._ord))
    assert len(got) == len(source)
    for sid, rows in by_snapshot.items():
        mine = [g for g in got if g.snapshot_id == sid]
        assert [g._ord for g in mine] == list(range(len(rows) // 2)) + [
            PART_STRIDE + i for i in range(len(rows) - len(rows) // 2)]
        assert [[g[f] for f in fields] for g in mine] == [[r[f] for f in fields] for r in rows]


def test_dialect_b_fields_are_renamed(spark):
    folder = tempfile.mkdtemp(prefix="responses-b-")
    # Made-up response rows for the test.
    _land(folder, 7, 0, "Articulos", [
        {"IdArticulo": "X1", "Desc_Articulo": "Caja", "UndBase": "und", "Bodega": "B",
         "Precio": 12.5, "Clase": "C1", "MulCant": "6"},
        {"IdArticulo": None, "Precio": "0"}])
    rows = read_item_responses(spark, folder, "B", "SETUP-B").orderBy("_ord").collect()
    assert [(r.IdItem, r.Description, r.BaseUnit, r.Warehouse, r.Price, r.Clase, r.MulCant)
            for r in rows] == [("X1", "Caja", "und", "B", "12.5", "C1", "6"),
                               (None, None, None, None, "0", None, None)]
    assert [r.snapshot_id for r in rows] == [7, 7]


def test_customer_responses_keep_order_and_fields(spark):
    from mdsync.sources.responses import read_customer_responses

    folder = tempfile.mkdtemp(prefix="responses-c-")
    # Made-up customers for the test.
    rows = [{"CustomerNumber": "10", "CustomerName": "<Tienda Uno>", "Email": "a@b.co",
             "Hold": "Yes"},
            {"CustomerNumber": "", "CustomerName": "Sin numero"},
            {"CustomerNumber": "11", "CustomerName": " Dos", "Zip": 110111}]
    _land(folder, 3, 0, "Customers", rows)
    got = read_customer_responses(spark, folder, "B", "SETUP-B").orderBy("_ord").collect()
    assert [(r._ord, r.CustomerNumber, r.CustomerName, r.Zip, r.Hold) for r in got] == [
        (0, "10", "<Tienda Uno>", None, "Yes"), (1, "", "Sin numero", None, None),
        (2, "11", " Dos", "110111", None)]
    assert {r.setup_name for r in got} == {"SETUP-B"} and {r.snapshot_id for r in got} == {3}
