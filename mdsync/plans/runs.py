"""Run parameters and per-run table versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default run time of jobs started without one, so that reruns are
# reproducible; callers pass the real run time.
DEFAULT_AS_OF = dt.datetime(2026, 2, 10, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_USER = "Administrator"


def run_date(as_of: dt.datetime) -> dt.date:
    return as_of.astimezone(dt.timezone.utc).date()


def run_ids(runs: DataFrame) -> list[int]:
    """The snapshot ids of a runs table (one small row per snapshot)."""
    return sorted(r[0] for r in runs.select("snapshot_id").distinct().collect())


def write_per_run(spark: SparkSession, ids: list[int], build: Callable[[int], DataFrame],
                  path: str) -> DataFrame:
    """Write one table version per run under `path/snapshot_id=N` and read
    them back as one table keyed by snapshot_id.

    Each version is a complete table, so a later reader never depends on the
    lineage of the run that produced it.
    """
    paths = []
    for sid in ids:
        target = f"{path}/snapshot_id={sid}"
        build(sid).write.mode("overwrite").parquet(target)
        paths.append(target)
    if not paths:
        return build(-1).where(F.lit(False)).withColumn("snapshot_id", F.lit(None).cast("bigint"))
    out = spark.read.option("basePath", path).parquet(*paths)
    return out.withColumn("snapshot_id", F.col("snapshot_id").cast("bigint"))
