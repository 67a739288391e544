"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mdsync.session import new_run_root


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps never repeat the work behind `df`, and
    a lost executor costs only the tasks that it ran.
    """
    path = new_run_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
