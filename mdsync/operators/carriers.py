"""Carriers and their weekly delivery schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdsync.functions.rows import bounded, pick_per_key
from mdsync.functions.text import WEEKDAYS, flag_on
from mdsync.sources.feeds import envelope_rows
from mdsync.sources.tables import master_rows

# A day that is disabled, or not stored yet, gets these values.
DEFAULT_DELIVERY_TIME = "23:59:59"
DEFAULT_CUT_OFF = 0

CARRIER_FIELDS = ["ShipmentMethod", "Conveyor", *WEEKDAYS]


def carrier_rows(small_feed: DataFrame) -> DataFrame:
    return envelope_rows(small_feed, "Conveyors", CARRIER_FIELDS)


def new_carriers(carriers: DataFrame, master_row: DataFrame) -> DataFrame:
    """Unseen non-blank shipment methods, from their first row. Stored carriers
    are never updated."""
    stored = master_rows(master_row, "shipping_type").select(F.col("name").alias("ShipmentMethod"))
    fed = carriers.where(F.col("ShipmentMethod") != "")
    first = pick_per_key(fed, ["snapshot_id", "ShipmentMethod"])
    return first.join(bounded(stored.distinct(), master_row), "ShipmentMethod", "left_anti").select(
        "snapshot_id", F.col("ShipmentMethod").alias("name"),
        F.col("ShipmentMethod").alias("shipment_method"), F.col("Conveyor").alias("conveyor"))


def merge_weekly_schedule(carriers: DataFrame, master_row: DataFrame) -> DataFrame:
    """Seven rows per fed method: enabled from the last row; time and cut-off
    reset when any row disables the day, else kept (or defaulted when new)."""
    days = F.array(*[F.struct(F.lit(d).alias("day"), flag_on(d).alias("on")) for d in WEEKDAYS])
    flags = carriers.where(F.col("ShipmentMethod") != "").select(
        "snapshot_id", "ShipmentMethod", "_ord", F.inline(days))
    per_day = flags.groupBy("snapshot_id", "ShipmentMethod", "day").agg(
        F.max_by("on", "_ord").alias("enabled"), F.bool_or(~F.col("on")).alias("any_off"))
    stored = master_rows(master_row, "weekly_schedule").groupBy(
        F.col("parent_name").alias("ShipmentMethod"), F.col("title").alias("day")
    ).agg(F.min("name").alias("stored_name"), F.min("detail").alias("stored_time"),
          F.min("amount").alias("stored_cut_off"))
    x = per_day.join(bounded(stored, master_row), ["ShipmentMethod", "day"], "left")
    keep = ~F.col("any_off") & F.col("stored_name").isNotNull()
    return x.select(
        "snapshot_id",
        F.coalesce("stored_name", F.concat_ws(":", "ShipmentMethod", "day")).alias("name"),
        F.col("ShipmentMethod").alias("shipment_method"), "day", "enabled",
        F.when(keep, F.col("stored_time")).otherwise(F.lit(DEFAULT_DELIVERY_TIME))
        .alias("delivery_time"),
        F.when(keep, F.col("stored_cut_off").cast("int")).otherwise(F.lit(DEFAULT_CUT_OFF))
        .alias("cut_off"))
