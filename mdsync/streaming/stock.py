"""Current stock: what each item's newest snapshot says, kept up to date as rows land.

Every micro-batch merges its rows with those that still count, the rows of each
item's newest snapshot. So a row that lands late corrects the sums of its snapshot,
one that lands again changes nothing, and what is kept grows with the stock, not
with its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdsync.functions.rows import distinct_rows
from mdsync.functions.text import MONEY, SUM_MONEY, blank, to_decimal
from mdsync.sources.feeds import stock_rows
from mdsync.sources.schemas import SCHEMAS


def counting_rows(rows: DataFrame) -> DataFrame:
    """Usable stock rows once each, of every item's newest snapshot only.

    Copies go first, grouped by whole rows, so an item on many rows is spread
    over all tasks; the join that follows can be split by AQE.
    """
    usable = rows.where(~blank("IdItem") & to_decimal("Quantity").isNotNull())
    newest = usable.groupBy("IdItem").agg(F.max("snapshot_id").alias("snapshot_id"))
    return distinct_rows(usable, rows.columns).join(newest, ["IdItem", "snapshot_id"], "left_semi").select(rows.columns)


def stock_levels(rows: DataFrame) -> DataFrame:
    """Sums per store and item of the rows that count."""
    dis = F.coalesce(to_decimal("QuantityDis"), F.lit(0).cast(MONEY))
    return rows.groupBy(F.col("Warehouse").alias("warehouse"), F.col("IdItem").alias("item"), "snapshot_id").agg(
        F.sum(to_decimal("Quantity")).cast(SUM_MONEY).alias("quantity"), F.sum(dis).cast(SUM_MONEY).alias("quantity_dis"))


def incremental_stock(spark: SparkSession, feed_path: str, root: str, files_per_batch: int = 1000) -> DataFrame:
    """Drain the stock rows landed at `feed_path` and return the current stock.

    `root` holds the stock table, the rows behind it and the stream's checkpoint,
    so another run with the same folder reads only what has landed since.
    """
    levels = f"{root}/stock"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Two folders in turn: a batch that runs again finds what the one before it left.
        rows = stock_rows(batch)
        own, before = (f"{root}/rows-{n % 2}" for n in (batch_id, batch_id - 1))
        if batch_id > 0:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(before))
        counting_rows(rows).write.mode("overwrite").parquet(own)
        stock_levels(spark.read.schema(rows.schema).parquet(own)).write.mode("overwrite").parquet(levels)

    stream = spark.readStream.schema(SCHEMAS["stock_feed"]).option("maxFilesPerTrigger", files_per_batch).parquet(feed_path)
    stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(levels)
