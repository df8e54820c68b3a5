"""Match email addresses to CRM records.

Each email resolves to its earliest record in each table. Null timestamps sort first and ties are
broken by the smallest ID, so the match is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.contacts import crm_email_key
from leadspring.operators.joins import salted_join, skew_join, union_all
from leadspring.operators.rows import first_per_key, filter_not_null
from leadspring.sources.warehouse import Source, read_table

CRM_ID_COLUMNS = ("sfdc_lead_id", "sfdc_contact_id")


def union_crm_records(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Union the CRM leads and contacts that have an email. Supports batch and streaming inputs."""
    return union_all(
        records.filter("email != ''").select(
            F.lit(record_type).alias("source"),
            F.lower("email").alias("email_key"),
            F.col(f"{record_type}_id").alias("record_id"),
            "created_at",
        )
        for record_type, records in (("lead", leads), ("contact", contacts))
    )


def build_crm_lookup(records: DataFrame) -> DataFrame:
    """Return one row per ``email_key`` with both CRM IDs, so a single join can attach them."""

    def earliest_record_id(record_type: str) -> Column:
        record = F.when(
            F.col("source") == record_type, F.struct("created_at", "record_id")
        )
        return F.min(record)["record_id"].alias(f"sfdc_{record_type}_id")

    return records.groupBy("email_key").agg(
        earliest_record_id("lead"), earliest_record_id("contact")
    )


def read_crm_records(spark: SparkSession, source: Source) -> DataFrame:
    return union_crm_records(
        *(read_table(spark, source, name) for name in ("crm_leads", "crm_contacts"))
    )


def with_crm_ids(
    df: DataFrame, records: DataFrame, rows_repeat: bool = False
) -> DataFrame:
    """Add CRM IDs by ``email`` without dropping or duplicating rows."""
    keyed = df.withColumn("email_key", crm_email_key())
    join_fn = salted_join if rows_repeat else skew_join
    return join_fn(keyed, build_crm_lookup(records), "email_key", "left").drop(
        "email_key"
    )


def first_crm_record_per_email(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate leads and contacts to the earliest record per email, with a record count.

    Outreach leads link to the retained record. A ``records`` count above 1 means the CRM has
    duplicates to merge into it.
    """
    records = read_crm_records(spark, source).distinct()
    earliest_records = first_per_key(
        records, ["source", "email_key"], ["created_at"], F.count("*").alias("records")
    )
    return earliest_records.select(*records.columns, "records")


def account_crm_match(spark: SparkSession, source: Source) -> DataFrame:
    """Attach CRM lead and contact IDs to every account email, including internal accounts.

    Unmatched accounts are retained, so the result also shows CRM coverage.
    """
    accounts = filter_not_null(read_table(spark, source, "accounts"), "account_id")
    account_emails = accounts.select("account_id", "email").distinct()
    return with_crm_ids(account_emails, read_crm_records(spark, source))
