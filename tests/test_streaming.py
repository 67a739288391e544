"""The streamed item sync equals applying the snapshots one by one, and a
restart adds nothing."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from mdsync.operators.sql import reference_sql

from tests.compare import _norm, duck


def sequential_prices(data_dir: str):
    """Brute-force model: run the reference price SQL once per snapshot, in
    order, each time against the prices the earlier snapshots left."""
    con = duck(data_dir)
    sql = reference_sql()
    con.execute("CREATE TABLE all_feed AS SELECT * FROM item_feed")
    con.execute("CREATE TABLE cur_price AS SELECT * FROM item_price")
    ids = [r[0] for r in con.sql("SELECT DISTINCT snapshot_id FROM all_feed ORDER BY 1")
           .fetchall()]
    for sid in ids:
        con.execute(f"CREATE OR REPLACE VIEW item_feed AS SELECT * FROM all_feed "
                    f"WHERE snapshot_id = {sid}")
        con.execute("CREATE OR REPLACE VIEW item_price AS SELECT * FROM cur_price")
        con.execute(f"CREATE OR REPLACE TABLE ins AS {sql['price_inserts']}")
        con.execute(f"CREATE OR REPLACE TABLE upd AS {sql['price_updates']}")
        con.execute("""CREATE OR REPLACE TABLE nxt AS
            SELECT p.* REPLACE (coalesce(u.new_rate, p.price_list_rate) AS price_list_rate)
            FROM cur_price p LEFT JOIN upd u ON u.name = p.name
            UNION ALL BY NAME
            SELECT name, item_code, item_name, item_description, price_list, price_list_rate,
                   valid_from FROM ins""")
        con.execute("DROP VIEW item_price")
        con.execute("CREATE OR REPLACE TABLE cur_price AS SELECT * FROM nxt")
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(
        "SELECT name, item_code, price_list, price_list_rate FROM cur_price").fetchall())


def test_compacted_versions_read_the_same(spark, sf0001, tmp_path):
    import datetime as dt

    from mdsync.sources.tables import Tables
    from mdsync.streaming import incremental as INC

    t = Tables(spark, sf0001)
    base = {n: t[n] for n in INC.STATE_TABLES}
    root = str(tmp_path / "state")
    as_of = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)
    store = INC.VersionedItemTables(spark, root, base)
    INC.stage(spark, root, t["item_feed"], 0)
    INC.apply_closed(spark, store, t["sync_setup"], as_of, dt.timedelta(days=7), finish=True,
                     compact_every=2)
    applied = store.applied()
    assert len(applied) >= 3
    assert (tmp_path / "state" / "versions" / str(applied[1]) / "full-1").exists()

    def rows(tables):
        return {n: Counter(tuple(r) for r in tables[n].collect()) for n in INC.APPEND_ONLY}

    compacted = rows(store.tables(applied))
    parts = {}
    for name in INC.APPEND_ONLY:
        df = base[name]
        for sid in applied:
            df = df.unionByName(spark.read.parquet(f"{root}/versions/{sid}/{name}"))
        parts[name] = Counter(tuple(r) for r in df.select(*base[name].columns).collect())
    assert compacted == parts


def landing_stream(spark, data_dir, tmp_path):
    """A landing folder, and a function that lands rows there and runs the sync."""
    import datetime as dt

    from mdsync.sources.tables import Tables
    from mdsync.streaming import incremental as INC

    t = Tables(spark, data_dir)
    root, landing = str(tmp_path / "state"), tmp_path / "landing"
    base = {n: t[n] for n in INC.STATE_TABLES}
    as_of = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)
    store = INC.VersionedItemTables(spark, root, base)

    def land(rows, setups=None):
        rows.coalesce(1).write.parquet(str(landing / f"part-{len(list(tmp_path.glob('landing/*')))}"))
        final = INC.incremental_item_sync(spark, f"{landing}/*/*.parquet", base,
                                          setups or t["sync_setup"], root, as_of)
        return Counter(tuple(_norm(v) for v in r) for r in final.select(
            "name", "item_code", "price_list", "price_list_rate").collect())

    return t, store, land


def test_a_batch_that_runs_again_keeps_one_log_row_for_each_snapshot(spark, sf0001, tmp_path):
    import shutil

    t, store, land = landing_stream(spark, sf0001, tmp_path)
    before = land(t["item_feed"])
    ids = store.applied()
    # As after a stop between the last snapshot and the batch's commit.
    shutil.rmtree(tmp_path / "state" / "checkpoint" / "commits")
    assert land(t["item_feed"].limit(0)) == before
    log = spark.read.parquet(str(tmp_path / "state" / "sync_log"))
    assert sorted(r.snapshot_id for r in log.collect()) == ids
    assert store.generation() == 1


def test_an_inactive_setup_changes_nothing(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    t, store, land = landing_stream(spark, sf0001, tmp_path)
    land(t["item_feed"], t["sync_setup"].withColumn("is_active", F.lit(False)))
    assert store.applied() == []


def test_a_snapshot_reads_the_stored_prices_once(spark, sf0001):
    from mdsync.operators import items as I
    from mdsync.plans.runs import DEFAULT_AS_OF as AS_OF
    from mdsync.sources.tables import Tables
    from mdsync.streaming import incremental as INC

    t = Tables(spark, sf0001)
    state = {name: t[name] for name in INC.STATE_TABLES}
    feed = I.ItemFeed(t["item_feed"].where("snapshot_id = 1"), t["sync_setup"])
    prices = INC.snapshot_outputs(feed, state, t["sync_setup"], AS_OF)[1]
    assert {r.change for r in prices.select("change").distinct().collect()} == {"inserted", "updated", "kept"}
    leaves = prices._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert sum("valid_from" in leaves.apply(i).toString() for i in range(leaves.size())) == 1
