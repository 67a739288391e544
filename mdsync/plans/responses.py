"""Item and customer syncs that start from raw responses.

The responses are applied in the order of their ids, each to the tables that the
earlier ones left (see `mdsync.plans.ordered`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdsync.operators import customers as CU
from mdsync.operators import items as I
from mdsync.plans.ordered import first_accepted, first_time, item_changes
from mdsync.plans.result import SyncResult, read_written, write_changes
from mdsync.plans.runs import DEFAULT_USER
from mdsync.sources.responses import (CUSTOMER_ENVELOPES, DIALECT_B_ITEM_FIELDS, ITEM_ENVELOPES, feed_rows, response_entries,
                                      unusable_entries)
from mdsync.sources.schemas import CUSTOMER_FEED_TEXT, ITEM_FEED_TEXT


def landed_entries(spark: SparkSession, landed_response: DataFrame, setups: DataFrame, endpoint: str,
                   envelopes: dict[str, str], root: str) -> DataFrame:
    """Decode the responses once, into a table of the run's folder."""
    entries = response_entries(landed_response, setups, endpoint, envelopes)
    entries.write.mode("overwrite").parquet(f"{root}/decoded")
    return spark.read.schema(entries.schema).parquet(f"{root}/decoded")


def run_item_responses(spark: SparkSession, landed_response: DataFrame, sync_setup: DataFrame, item_master: DataFrame,
                       item_price: DataFrame, item_child: DataFrame, master_row: DataFrame, as_of: dt.datetime, root: str,
                       user: str = DEFAULT_USER) -> DataFrame:
    """Sync the item responses of the active setups: write what they add, the new
    price table, what was unusable and a log row for each response. Returns the
    price table."""
    started = dt.datetime.now(dt.timezone.utc)
    entries = landed_entries(spark, landed_response, sync_setup.where("is_active"), "items", ITEM_ENVELOPES, root)
    feed = I.ItemFeed(feed_rows(entries, ITEM_FEED_TEXT, DIALECT_B_ITEM_FIELDS), sync_setup).persist()
    changes, prices, new_rows = item_changes(feed, item_master, item_price, item_child, master_row, sync_setup, as_of, user)
    result = SyncResult(changes=changes, tables={"item_price": prices}, rejects={
        "landed_response": unusable_entries(entries), "item_feed": I.item_feed_rejects(feed)})
    paths = write_changes(result, root, by_snapshot=False)
    prices = read_written(spark, paths["item_price"])
    counts = prices.groupBy(F.col("set_by").alias("response_id")).agg(
        F.count_if(F.col("change") == "inserted").alias("item_price_add"),
        F.count_if(F.col("change") == "updated").alias("item_price_update"))
    added = read_written(spark, paths["item"]).groupBy(F.col("snapshot_id").alias("response_id")).agg(F.count("*").alias("item_add"))
    runs = entries.groupBy("response_id", "setup_name").agg(
        F.max(F.col("fields").isNotNull()).alias("is_sync"), F.max("is_list").alias("is_complete"))
    log = runs.join(added, "response_id", "left").join(counts, "response_id", "left").fillna(0).select(
        F.col("response_id").alias("snapshot_id"), "setup_name", F.lit("item_response").alias("kind"), "is_sync", "is_complete",
        "item_add", "item_price_add", "item_price_update", F.lit(started).cast("timestamp").alias("sync_date"),
        F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("sync_finish"))
    log.write.mode("overwrite").parquet(f"{root}/sync_log")
    for df in (feed.runs, feed.first, new_rows):
        df.unpersist()
    return prices


def run_customer_responses(spark: SparkSession, landed_response: DataFrame, sync_setup: DataFrame, customer_master: DataFrame,
                           master_row: DataFrame, root: str) -> DataFrame:
    """Sync the customer responses of all setups: write new groups and customers
    with their addresses, contacts, e-mails and links, and what was rejected or
    unusable. Returns the new customers with the response of each."""
    entries = landed_entries(spark, landed_response, sync_setup, "customers", CUSTOMER_ENVELOPES, root)
    rows = feed_rows(entries, CUSTOMER_FEED_TEXT)
    accepted, unnamed = first_accepted(rows, customer_master)
    accepted.persist()
    addresses, contacts = CU.customer_addresses(accepted, sync_setup), CU.customer_contacts(accepted)
    rejects = [df.select("snapshot_id", "_ord", "CustomerNumber", F.lit(reason).alias("reason"))
               for df, reason in ((rows.where(F.col("CustomerNumber") == ""), "blank_number"), (unnamed, "blank_name"))]
    result = SyncResult(changes={
        "customer_group": first_time(CU.new_customer_groups(rows, sync_setup, master_row), "name"),
        "customer": CU.new_customers(accepted), "address": addresses, "contact": contacts,
        "contact_email": CU.contact_emails(accepted), "dynamic_link": CU.customer_links(addresses, contacts),
    }, rejects={"landed_response": unusable_entries(entries), "customer_feed": rejects[0].unionByName(rejects[1])})
    paths = write_changes(result, root, by_snapshot=False)
    accepted.unpersist()
    return read_written(spark, paths["customer"]).withColumnRenamed("snapshot_id", "response_id")
