"""Plan shape: no Python UDFs, filters and projections reach the scans, and
per-key picks limit rows before the shuffle."""

from __future__ import annotations

import pytest

from mdsync import jobs

PLAN_CHECKED = ["price_changes", "new_items", "screen_customers", "order_line_status",
                "replace_shipping", "store_stock_totals", "refresh_conversions",
                "feed_key_stats", "class_rollup", "merge_weekly_schedule"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_no_python_udfs(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonUDF"]:
        assert node not in plan


def test_first_rows_limit_before_shuffle(spark, sf0001):
    plan = plan_of(jobs.first_item_rows(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = plan_of(jobs.item_key_classes(spark, sf0001))
    scan = [line for line in plan.splitlines() if "item_feed" in line and "Scan" in line]
    assert scan and "FullDescription" not in scan[0]


def test_first_rejects_limit_before_shuffle(spark, sf0001):
    from mdsync.operators import shipping as SH
    from mdsync.plans.masters import first_rejects
    from mdsync.sources.tables import Tables

    t = Tables(spark, sf0001)
    checked = SH.validate_shipping(t["shipping_feed"], t["customer_master"], t["master_row"])
    plan = plan_of(first_rejects(checked))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stock_sums_combine_map_side(spark, sf0001):
    from mdsync.operators import stock as ST
    from mdsync.sources.tables import Tables

    t = Tables(spark, sf0001)
    plan = plan_of(ST.stock_sums(t["stock_feed"], t["sync_setup"]))
    assert "partial_sum" in plan


@pytest.mark.parametrize("name", ["first_item_rows", "last_item_rows", "price_changes", "new_items",
                                  "refresh_descriptions"])
def test_item_feed_is_read_once(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Relation" in line and "landed_at" in line]) == 1


def test_price_lists_are_broadcast(spark, sf0001):
    plan = jobs.price_changes(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "setup_name" in line]
    assert joins and all("broadcast" in line for line in joins)


def test_price_groups_are_broadcast_and_only_wanted_skus_collected(spark, sf0001):
    groups = jobs.assign_price_groups(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert all("broadcast" in line for line in groups.splitlines() if "Join" in line and "PriceGroup" in line)
    skus = jobs.class_rollup(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in skus[skus.index("collect_list"):]


def test_shipping_pairs_are_checked_once(spark, sf0001):
    plan = jobs.replace_shipping(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "landed_at" not in plan


def test_size_proof_follows_rewritten_table(spark, tmp_path):
    from mdsync.functions import rows as R

    path = str(tmp_path / "lookup")

    def broadcast_hinted(df) -> bool:
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    spark.range(10).write.parquet(path)
    assert broadcast_hinted(R.bounded(spark.read.parquet(path), limit=20))
    spark.range(100).write.mode("overwrite").parquet(path)
    assert not broadcast_hinted(R.bounded(spark.read.parquet(path), limit=20))
    assert not broadcast_hinted(R.bounded(spark.read.parquet(path).crossJoin(
        spark.read.parquet(path)), limit=20))
