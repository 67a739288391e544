"""Row selection helpers: one row per key, distinct feed rows, bounded broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lookup tables (setups, stored configuration rows, price lists) are broadcast up to this size.
BROADCAST_ROW_LIMIT = 200_000


def pick_per_key(df: DataFrame, keys: Sequence[str], order: str = "_ord",
                 last: bool = False) -> DataFrame:
    """Keep one whole row per key: the first by `order`, or the last.

    `row_number() == 1` plans a partial WindowGroupLimit before the shuffle,
    so a hot key contributes at most one row per map task.
    """
    ordering = F.col(order).desc() if last else F.col(order).asc()
    w = Window.partitionBy(*keys).orderBy(ordering)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Feed rows once each, projected to `columns`.

    Copies of a delivered row are equal in every column, so grouping on the
    projected columns (which include the row identity) drops exactly the
    copies. It plans a hash aggregate with no buffers.
    """
    return df.select(*columns).distinct()


_SMALL: dict[tuple, bool] = {}


def bounded(df: DataFrame, source: DataFrame | None = None, limit: int = BROADCAST_ROW_LIMIT
            ) -> DataFrame:
    """Broadcast `df` when it has at most `limit` rows, else leave the join to AQE.

    Give as `source` the table that `df` takes its rows from, at most one for
    each: it is counted instead, once for all lookups into it. A count stops
    after `limit + 1` rows and is repeated when the table has other files.
    """
    counted = df if source is None else source
    key = (limit, counted.semanticHash(), *counted.inputFiles())
    if key not in _SMALL:
        _SMALL[key] = counted.limit(limit + 1).count() <= limit
    return F.broadcast(df) if _SMALL[key] else df


def per_snapshot(df: DataFrame) -> DataFrame:
    """Broadcast a table that holds at most one row per snapshot id.

    Snapshots are landed responses, a few per day; their number does not
    grow with the size of the data, so no count is needed.
    """
    return F.broadcast(df)
