"""Customer sync operators: groups, screening, and the rows a new customer needs.

The customer sync only inserts. Rows of new customer numbers are screened
once (reject blank names, accept the first remaining row per number) and
the accepted rows feed five projections with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdsync.functions.rows import bounded, distinct_rows
from mdsync.functions.text import EMAIL_PATTERN, email_is_valid
from mdsync.operators.setups import setup_info
from mdsync.sources.feeds import customer_rows
from mdsync.sources.schemas import CUSTOMER_FEED_TEXT
from mdsync.sources.tables import master_rows

ROOT_CUSTOMER_GROUP = "All Customer Groups"
ROOT_TERRITORY = "All Territories"
CUSTOMER_TYPE_ID = "CC"
ADDRESS_SUFFIX = "- Address"
CONTACT_SUFFIX = "- Contact"


def distinct_customer_rows(customer_feed: DataFrame) -> DataFrame:
    """Customer rows once each, text NULL read as ''."""
    return distinct_rows(customer_rows(customer_feed),
                         ["snapshot_id", "setup_name", "_ord", *CUSTOMER_FEED_TEXT])


def new_customer_groups(rows: DataFrame, sync_setup: DataFrame, master_row: DataFrame
                        ) -> DataFrame:
    """Distinct non-blank classes of all rows (rejected ones too) with no stored group."""
    classes = rows.where(F.col("CustomerClass") != "") \
        .select("snapshot_id", "setup_name", F.col("CustomerClass").alias("name")).distinct()
    stored = master_rows(master_row, "customer_group").select("name").distinct()
    dialects = bounded(setup_info(sync_setup).select("setup_name", "dialect"), sync_setup)
    return classes.join(bounded(stored, master_row), "name", "left_anti") \
        .join(dialects, "setup_name", "left").select("snapshot_id", "name", F.col("name").alias("customer_group_name"),
                F.lit(ROOT_CUSTOMER_GROUP).alias("parent_customer_group"),
                F.coalesce(F.col("dialect") == "A", F.lit(False)).alias("is_sync"))


def screen_customers(rows: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Outcome of every distinct row with a new number: 'rejected' for a blank
    name, 'accepted' for the first remaining row of its number, else 'repeat'.

    The first accepted row comes from a hash aggregation per number joined
    back, rather than a window, so a number with many rows is combined
    map-side and the join can be split by AQE.
    """
    stored = customer_master.select(F.col("name").alias("CustomerNumber"))
    new = rows.where(F.col("CustomerNumber") != "").join(stored, "CustomerNumber", "left_anti")
    rejected = F.col("CustomerName") == ""
    firsts = new.where(~rejected).groupBy("snapshot_id", "CustomerNumber") \
        .agg(F.min("_ord").alias("_first"))
    x = new.join(firsts, ["snapshot_id", "CustomerNumber"], "left")
    outcome = F.when(rejected, F.lit("rejected")) \
        .when(F.col("_ord") == F.col("_first"), F.lit("accepted")).otherwise(F.lit("repeat"))
    return x.withColumn("outcome", outcome).drop("_first")


def accepted(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("outcome") == "accepted")


def new_customers(accepted_rows: DataFrame) -> DataFrame:
    disabled = (F.col("Hold") == "Yes") | (F.col("Inactive") == "Yes")
    group = F.when(F.col("CustomerClass") == "", F.lit(ROOT_CUSTOMER_GROUP)) \
        .otherwise(F.col("CustomerClass"))
    return accepted_rows.select(
        "snapshot_id", F.col("CustomerNumber").alias("name"),
        F.translate("CustomerName", "<>", "").alias("customer_name"), disabled.alias("disabled"),
        group.alias("customer_group"), F.lit(ROOT_TERRITORY).alias("territory"),
        F.lit(CUSTOMER_TYPE_ID).alias("type_id"))


def _email(pattern: str) -> F.Column:
    return F.when(email_is_valid("Email", pattern), F.col("Email")).otherwise(F.lit(""))


def customer_addresses(accepted_rows: DataFrame, sync_setup: DataFrame,
                       suffix: str = ADDRESS_SUFFIX, email_pattern: str = EMAIL_PATTERN
                       ) -> DataFrame:
    """One shipping address per accepted row with an address line; keyed and
    titled by the unstripped name; country falls back to the setup's."""
    countries = bounded(setup_info(sync_setup).select("setup_name",
                                                      F.col("country").alias("_country")),
                        sync_setup)
    x = accepted_rows.where(F.col("Address1") != "").join(countries, "setup_name", "left")
    return x.select(
        "snapshot_id",
        F.concat(F.col("CustomerNumber"), F.lit(":"), F.col("CustomerName"), F.lit(suffix))
        .alias("name"),
        F.col("CustomerNumber").alias("customer"), F.col("CustomerName").alias("address_title"),
        F.lit("Shipping").alias("address_type"), F.col("Address1").alias("address_line1"),
        F.col("Address2").alias("address_line2"), F.col("City").alias("city"),
        F.col("State").alias("state"), F.col("Zip").alias("pincode"),
        F.col("Phone1").alias("phone"), F.col("Fax").alias("fax"),
        F.when(F.col("Country") == "", F.col("_country")).otherwise(F.col("Country"))
        .alias("country"),
        _email(email_pattern).alias("email_id"))


def contact_rows(accepted_rows: DataFrame, suffix: str = CONTACT_SUFFIX) -> DataFrame:
    return accepted_rows.where(F.col("ContactPerson") != "").withColumn(
        "contact_name",
        F.concat(F.col("CustomerNumber"), F.lit(":"), F.col("ContactPerson"), F.lit(suffix)))


def customer_contacts(accepted_rows: DataFrame, suffix: str = CONTACT_SUFFIX,
                      email_pattern: str = EMAIL_PATTERN) -> DataFrame:
    """One contact per accepted row whose contact person is not ''."""
    return contact_rows(accepted_rows, suffix).select(
        "snapshot_id", F.col("contact_name").alias("name"),
        F.col("CustomerNumber").alias("customer"), F.col("ContactPerson").alias("first_name"),
        _email(email_pattern).alias("email_id"))


def contact_emails(accepted_rows: DataFrame, suffix: str = CONTACT_SUFFIX,
                   email_pattern: str = EMAIL_PATTERN) -> DataFrame:
    """One primary e-mail row per new contact with a valid e-mail."""
    c = contact_rows(accepted_rows, suffix).where(email_is_valid("Email", email_pattern))
    return c.select("snapshot_id",
                    F.concat(F.col("Email"), F.lit("-"), F.col("contact_name")).alias("name"),
                    F.col("contact_name").alias("parent"), F.col("Email").alias("email_id"),
                    F.lit(True).alias("is_primary"))


def customer_links(addresses: DataFrame, contacts: DataFrame) -> DataFrame:
    """Bridge rows from each new address and contact to its customer."""
    def link(df: DataFrame, parenttype: str) -> DataFrame:
        return df.select("snapshot_id",
                         F.concat(F.col("customer"), F.lit("-"), F.col("name")).alias("name"),
                         F.col("name").alias("parent"), F.lit(parenttype).alias("parenttype"),
                         F.lit("Customer").alias("link_doctype"),
                         F.col("customer").alias("link_name"),
                         F.col("customer").alias("link_title"))
    return link(addresses, "Address").unionByName(link(contacts, "Contact"))


def customer_sync_rejects(rows: DataFrame, screened: DataFrame) -> DataFrame:
    blank = rows.where(F.col("CustomerNumber") == "").select(
        "snapshot_id", "_ord", "CustomerNumber", F.lit("blank_number").alias("reason"))
    named = screened.where(F.col("outcome") == "rejected").select(
        "snapshot_id", "_ord", "CustomerNumber", F.lit("blank_name").alias("reason"))
    return blank.unionByName(named)
