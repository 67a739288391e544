"""The streamed stock is the same in whatever order and however often rows land."""

from __future__ import annotations

import random

import pytest

from mdsync.streaming.stock import incremental_stock

from tests.build import D, table

ROWS = [
    (1, 0, "A", "B01", "5", "1"), (1, 1, "A", "B02", "7", None), (1, 2, "B", "B01", "3", "x"),
    (2, 0, "A", "B01", " 2 ", "1"), (2, 1, "A", "B01", "-1.5", ""), (2, 2, "A", None, "4", "0"),
    (2, 3, "", "B01", "9", "9"), (2, 4, None, "B01", "9", "9"), (3, 0, "A", "B01", "NaN", "1"), (3, 1, "B ", "B01", "1", "1"),
]
CURRENT = {
    ("B01", "A", 2, D("0.5"), D(1)), ("", "A", 2, D(4), D(0)), ("B01", "B", 1, D(3), D(0)), ("B01", "B ", 3, D(1), D(1)),
}
NAMES = ["snapshot_id", "_ord", "IdItem", "Warehouse", "Quantity", "QuantityDis"]


def land(spark, folder, number, rows):
    table(spark, "stock_feed", [dict(zip(NAMES, r)) for r in rows]).coalesce(1).write.parquet(f"{folder}/landing/{number:03d}")


def current(spark, folder, **options):
    out = incremental_stock(spark, f"{folder}/landing/*/*.parquet", f"{folder}/state", **options)
    rows = [tuple(r) for r in out.select("warehouse", "item", "snapshot_id", "quantity", "quantity_dis").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_landing_order_and_repeats_change_nothing(spark, tmp_path, seed):
    rows = ROWS + random.Random(seed).sample(ROWS, 5)
    random.Random(seed).shuffle(rows)
    for number in range(0, len(rows), 4):
        land(spark, tmp_path, number, rows[number:number + 4])
    assert current(spark, tmp_path, files_per_batch=1) == CURRENT


def test_late_rows_correct_their_snapshot_until_a_newer_one(spark, tmp_path):
    land(spark, tmp_path, 0, ROWS)
    assert current(spark, tmp_path) == CURRENT
    assert current(spark, tmp_path) == CURRENT
    land(spark, tmp_path, 1, [(1, 9, "A", "B09", "100", "0"), (1, 8, "B", "B01", "10", "2")])
    corrected = {("B01", "B", 1, D(13), D(2))}
    assert current(spark, tmp_path) == CURRENT - {("B01", "B", 1, D(3), D(0))} | corrected


def test_no_rows(spark, tmp_path):
    land(spark, tmp_path, 0, [])
    assert current(spark, tmp_path) == set()
