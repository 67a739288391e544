"""Read stored tables and landed feeds from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdsync.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (column pruning and filter
    pushdown then reach the Parquet scan)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def master_rows(master_row: DataFrame, doctype: str) -> DataFrame:
    """Stored configuration rows of one kind (uom, item_group, level, ...)."""
    return master_row.where(F.col("doctype") == F.lit(doctype))


class Tables:
    """Lazy access to the tables of one data folder, by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def scan_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               where: str | F.Column | None = None, keys: DataFrame | None = None,
               key_column: str = "name") -> DataFrame:
    """Chosen columns of a stored table under a predicate and/or a key set.

    The predicate and the column list reach the Parquet scan; a key set (a
    DataFrame with a `key_column` column) is applied as a left semi join, so
    it can be of any size.
    """
    df = read_table(spark, data_dir, name)
    if where is not None:
        df = df.where(where)
    if keys is not None:
        df = df.join(keys.select(key_column).distinct(), key_column, "left_semi")
    return df.select(*columns) if columns else df
