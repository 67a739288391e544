"""Customer syncs: insert-only, with counters per snapshot or per company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdsync.functions.rows import bounded, per_snapshot
from mdsync.operators import customers as CU
from mdsync.operators import keys as K
from mdsync.plans.ordered import first_accepted, first_time
from mdsync.plans.result import (SyncResult, count_per_run, land_summary, read_written,
                                 with_counts, write_changes)


def customer_sync(customer_feed: DataFrame, customer_master: DataFrame, master_row: DataFrame,
                  sync_setup: DataFrame) -> tuple[SyncResult, DataFrame]:
    """Change sets of the customer sync and the screened rows they come from."""
    rows = CU.distinct_customer_rows(customer_feed).persist()
    screened = CU.screen_customers(rows, customer_master).persist()
    ok = CU.accepted(screened)
    addresses = CU.customer_addresses(ok, sync_setup)
    contacts = CU.customer_contacts(ok)
    changes = {
        "customer_group": CU.new_customer_groups(rows, sync_setup, master_row),
        "customer": CU.new_customers(ok),
        "address": addresses,
        "contact": contacts,
        "contact_email": CU.contact_emails(ok),
        "dynamic_link": CU.customer_links(addresses, contacts),
        "screened": screened.select("snapshot_id", "_ord", "CustomerNumber", "outcome"),
    }
    rejects = {"customer_feed": CU.customer_sync_rejects(rows, screened)}
    return SyncResult(changes=changes, rejects=rejects, cached=[rows, screened]), rows


def run_customer_sync(spark: SparkSession, customer_feed: DataFrame, customer_master: DataFrame,
                      master_row: DataFrame, sync_setup: DataFrame, root: str) -> DataFrame:
    result, rows = customer_sync(customer_feed, customer_master, master_row, sync_setup)
    paths = write_changes(result, root)
    stats = K.key_stats(rows, "CustomerNumber", "customer_feed").select(
        "snapshot_id", F.col("rows").alias("customer_total"),
        F.col("count_repeat").alias("customer_repeat"), "count_whitespace")
    screened = read_written(spark, paths["screened"])
    new_numbers = screened.groupBy("snapshot_id").agg(
        F.count_distinct("CustomerNumber").alias("customer_new"))
    counts = [new_numbers,
              count_per_run(spark, paths["customer"], "customer_add"),
              count_per_run(spark, paths["screened"], "_rejected", "outcome = 'rejected'"),
              count_per_run(spark, paths["customer_group"], "customer_group_add")]
    out = with_counts(stats, counts)
    out = out.select("snapshot_id", "customer_total", "customer_new", "customer_add",
                      "customer_repeat",
                      (F.col("_rejected") + F.col("count_whitespace")).cast("bigint")
                      .alias("customer_invalid"), "customer_group_add")
    return land_summary(spark, out, root, result.cached)


COMPANY_COUNTS = ["customer_total", "customer_new", "customer_add", "customer_repeat", "customer_invalid", "customer_group_add"]


def run_company_customer_sync(spark: SparkSession, customer_feed: DataFrame, customer_master: DataFrame, master_row: DataFrame,
                              sync_setup: DataFrame, root: str) -> DataFrame:
    """Sync the customers of every company with a dialect B setup. The snapshots
    apply in order over all companies, which share the stored customers: a number
    added for one is stored for the next. Returns the counters of each company."""
    setups = sync_setup.where("dialect = 'B'").select("setup_name", "company")
    own = customer_feed.join(bounded(setups.select("setup_name"), sync_setup), "setup_name", "left_semi")
    rows = CU.distinct_customer_rows(own).persist()
    accepted, unnamed = (df.persist() for df in first_accepted(rows, customer_master))
    addresses, contacts = CU.customer_addresses(accepted, sync_setup), CU.customer_contacts(accepted)
    result = SyncResult(changes={
        "customer_group": first_time(CU.new_customer_groups(rows, sync_setup, master_row), "name"),
        "customer": CU.new_customers(accepted), "address": addresses, "contact": contacts,
        "contact_email": CU.contact_emails(accepted), "dynamic_link": CU.customer_links(addresses, contacts),
    }, rejects={"customer_feed": CU.customer_sync_rejects(rows, unnamed.withColumn("outcome", F.lit("rejected")))},
        cached=[rows, accepted, unnamed])
    paths = write_changes(result, root)
    stats = K.key_stats(rows, "CustomerNumber", "customer_feed").select(
        "snapshot_id", F.col("rows").alias("customer_total"), F.col("count_repeat").alias("customer_repeat"), "count_whitespace")
    # A number is new to a snapshot if it is added there or has had no usable name so far.
    open_numbers = accepted.select("snapshot_id", "CustomerNumber").union(unnamed.select("snapshot_id", "CustomerNumber"))
    runs = with_counts(stats, [
        open_numbers.groupBy("snapshot_id").agg(F.count_distinct("CustomerNumber").alias("customer_new")),
        count_per_run(spark, paths["customer"], "customer_add"),
        unnamed.groupBy("snapshot_id").agg(F.count("*").alias("_unnamed")),
        count_per_run(spark, paths["customer_group"], "customer_group_add"),
    ]).withColumn("customer_invalid", F.col("_unnamed") + F.col("count_whitespace"))
    companies = rows.select("snapshot_id", "setup_name").distinct().join(setups, "setup_name").select("snapshot_id", "company")
    counts = companies.distinct().join(per_snapshot(runs), "snapshot_id").groupBy("company") \
        .agg(*(F.sum(c).cast("bigint").alias(c) for c in COMPANY_COUNTS))
    out = setups.select("company").distinct().join(counts, "company", "left").select(
        "company", F.col("customer_total").isNotNull().alias("is_sync"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COMPANY_COUNTS))
    return land_summary(spark, out, root, result.cached)
