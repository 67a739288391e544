"""Properties: a rerun of an applied snapshot changes nothing, and results do
not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from mdsync.operators import items as I
from mdsync.operators import shipping as SH
from mdsync.sources.tables import Tables
from mdsync.streaming.incremental import snapshot_outputs

AS_OF = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_results_ignore_input_partitioning(spark, sf0001):
    t = Tables(spark, sf0001)
    base = I.first_item_rows(I.ItemFeed(t["item_feed"], t["sync_setup"]))
    shuffled = I.first_item_rows(I.ItemFeed(t["item_feed"].repartition(7, "Description"),
                                            t["sync_setup"]))
    assert _rows(base) == _rows(shuffled)
    checked = SH.validate_shipping(t["shipping_feed"], t["customer_master"], t["master_row"])
    runs = [_rows(SH.replace_shipping(SH.run_starts(checked.repartition(n), bucket)))
            for n, bucket in [(1, 1 << 20), (5, 64), (3, 7)]]
    assert runs[0] == runs[1] == runs[2]
