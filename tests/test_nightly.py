"""The nightly run equals its steps taken one snapshot at a time, and settles."""

from __future__ import annotations

import pytest

from mdsync import jobs
from mdsync.operators.items import ItemFeed
from mdsync.plans import nightly
from mdsync.plans.runs import DEFAULT_AS_OF, run_ids
from mdsync.sources.tables import Tables


@pytest.fixture(scope="module")
def first_run(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("nightly"))
    return root, jobs.nightly_master_sync(spark, sf0001, out_dir=root)


def test_equals_one_snapshot_at_a_time(spark, sf0001, first_run, tmp_path):
    t = Tables(spark, sf0001)
    run = nightly.NightlyRun(spark, {name: t[name] for name in nightly.STORED}, str(tmp_path), DEFAULT_AS_OF)
    active = t["item_feed"].join(t["sync_setup"].where("is_active").select("setup_name"), "setup_name", "left_semi")
    steps = [
        (nightly.sync_stores, t["small_feed"], ()), (nightly.sync_items, active, ()), (nightly.refresh_catalog, active, ()),
        (nightly.sync_customers, t["customer_feed"], (t["sync_setup"],)), (nightly.sync_carriers, t["small_feed"], ()),
        (nightly.sync_levels, t["small_feed"], ()), (nightly.sync_shipping, t["shipping_feed"], ())]
    for step, rows, more in steps:
        for k, snapshot in enumerate(run_ids(rows)):
            one = rows.where(rows.snapshot_id == snapshot)
            # Each turn gets its own folder, as the tables it reads lie in the last one's.
            run.root = str(tmp_path / f"{step.__name__}-{k}")
            step(run, ItemFeed(one, t["sync_setup"]) if rows is active else one, *more)
    nightly.roll_up_classes(run)
    for name in nightly.STORED:
        columns = [c for c in run[name].columns if c not in nightly.STAMPS]
        at_once = spark.read.schema(run[name].schema).parquet(f"{first_run[0]}/stored/{name}.parquet").select(columns)
        one_by_one = run[name].select(columns)
        assert at_once.exceptAll(one_by_one).take(3) == [] and one_by_one.exceptAll(at_once).take(3) == [], name


def test_second_run_changes_nothing(spark, sf0001, first_run, tmp_path):
    root, changes = first_run
    assert changes.count() > 0 and changes.groupBy("table_name", "name").count().where("count > 1").isEmpty()
    again = jobs.nightly_master_sync(spark, sf0001, stored_dir=f"{root}/stored", out_dir=str(tmp_path))
    assert again.isEmpty()
    assert spark.read.parquet(f"{root}/sync_log").count() == 8
