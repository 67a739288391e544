"""Build small tables with the declared schemas from a few dicts per test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from mdsync.sources.schemas import SCHEMAS

LANDED = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def feed(spark, name: str, rows: list[dict], snapshot_id: int = 1, **common):
    out = []
    for i, r in enumerate(rows):
        row = {"snapshot_id": snapshot_id, "landed_at": LANDED, "_ord": i}
        row.update(common)
        row.update(r)
        out.append(row)
    return table(spark, name, out)


def small(spark, envelope: str, bodies: list[dict | str], snapshot_id: int = 1):
    return feed(spark, "small_feed", [
        {"envelope": envelope, "body": b if isinstance(b, str) else json.dumps(b)}
        for b in bodies], snapshot_id)


def setups(spark, *rows: dict):
    base = {"company": "Co", "company_abbr": "CO", "default_currency": "COP",
            "country": "Colombia", "store_main": "B01|Main", "store_secundary": [],
            "price_level": "BASE", "customer_class": "RETAIL", "order_id": "SO",
            "is_active": True}
    return table(spark, "sync_setup", [{**base, **r} for r in rows])


def masters(spark, *rows: dict):
    return table(spark, "master_row", [{"modified": LANDED, **r} for r in rows])


def D(x) -> Decimal:
    return Decimal(str(x))
