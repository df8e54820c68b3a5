"""Routine ledger maintenance: appends, compaction and CRM ID backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.operators.rows import filter_not_null
from leadspring.plans.leads.crm import CRM_ID_COLUMNS, read_crm_records, with_crm_ids
from leadspring.plans.outreach.dispatch import WorkingCopy
from leadspring.plans.outreach.run import prepare_run, run_outreach
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.receivers import Receiver
from leadspring.sources.scratch import materialize, get_work_folder
from leadspring.sources.tables import renew
from leadspring.sources.warehouse import Source, read_table


def sent_ledger_append(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Deliver and record new leads, then return the updated ledger.

    Existing rows are unchanged, and ``is_new`` flags the rows added by this run.
    """
    source, working_copy = prepare_run(spark, source, output, rules)
    report = run_outreach(
        spark, source, rules, working_copy.ledger, receiver or working_copy.outbox
    )
    is_new = F.isnotnull("batch_id") & F.col("batch_id").isin(list(report.batch_ids))
    return (
        working_copy.ledger.read()
        .withColumn("is_new", is_new)
        .drop("batch_id", "sent_at")
    )


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """Aggregate to one row per account, dropping null account IDs as they suppress no leads."""
    return (
        filter_not_null(ledger, "account_id")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct("workspace_id").alias("workspaces"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def sent_ledger_compaction(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a table with one row per sent account that suppresses the same leads as the ledger.

    It is cheaper to query for consumers that only need who was contacted, how often and when.
    The ledger itself is not modified.
    """
    compacted = compact_ledger(read_table(spark, source, "sent_leads"))
    return renew(
        get_work_folder(spark, output, "compaction") / "sent_accounts", compacted
    )


def fill_crm_ids(ledger: DataFrame, crm_records: DataFrame) -> DataFrame:
    """Backfill null CRM IDs using each row's email and flag updated rows as ``changed``.

    Existing IDs are preserved even if the email now matches a different CRM record.
    """
    sent_aliases = {name: f"_sent_{name}" for name in CRM_ID_COLUMNS}
    matched = with_crm_ids(
        ledger.withColumnsRenamed(sent_aliases), crm_records, rows_repeat=True
    )
    filled = matched.withColumns(
        {name: F.coalesce(alias, name) for name, alias in sent_aliases.items()}
    )
    changed = F.array(*CRM_ID_COLUMNS) != F.array(*sent_aliases.values())
    return filled.select(*ledger.columns, changed.alias("changed"))


def sent_ledger_crm_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill the ledger's CRM IDs for leads added to the CRM after they were sent.

    This lets sales trace past outreach to a CRM record. The result has one row per ledger row.
    The refresh is idempotent.
    """
    ledger = WorkingCopy.open(spark, source, output).ledger
    crm_records = read_crm_records(spark, source)
    refreshed = ledger.revise(
        lambda df: materialize(fill_crm_ids(df, crm_records)), only_if_any="changed"
    )
    return refreshed.select(
        "account_id", "workspace_id", "email", "sent_at", *CRM_ID_COLUMNS, "changed"
    )
