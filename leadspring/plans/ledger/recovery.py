"""Recover from failed deliveries and failed ledger writes."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.operators.joins import union_all
from leadspring.operators.rows import first_per_key, last_per_key, filter_not_null
from leadspring.plans.leads.candidates import lead_columns, exclude_sent_accounts
from leadspring.plans.ledger.posts import (
    LEDGER_FIELDS,
    POSTING_ORDER,
    is_accepted,
    extract_posted_leads,
)
from leadspring.plans.outreach.dispatch import WorkingCopy
from leadspring.plans.outreach.payload import build_ledger_rows
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.ledger import Ledger
from leadspring.sources.receivers import Receiver
from leadspring.sources.scratch import materialize, materialize_with_count
from leadspring.sources.warehouse import Source, open_tables, read_table


def repair_ledger(ledger: Ledger, posts: DataFrame, rules: OutreachRules) -> DataFrame:
    """Append and return the earliest accepted version of each lead missing from ``ledger``."""
    accepted = extract_posted_leads(posts.filter(is_accepted()), rules, LEDGER_FIELDS)
    unrecorded = exclude_sent_accounts(
        filter_not_null(accepted, "account_id"), ledger.read()
    )
    earliest = first_per_key(unrecorded, ["account_id", "workspace_id"], POSTING_ORDER)
    new_rows, row_count = materialize_with_count(
        build_ledger_rows(earliest, F.col("batch_id"), F.col("posted_at"))
    )
    if row_count:
        ledger.append(f"repair-{uuid4()}", new_rows)
    return new_rows


def get_undelivered_leads(
    posts: DataFrame, ledger: DataFrame, rules: OutreachRules
) -> DataFrame:
    """Return the latest posted lead for each account with no ledger row or successful delivery."""
    failed = extract_posted_leads(
        posts.filter(~is_accepted()), rules, list(lead_columns(rules))
    )
    delivered = extract_posted_leads(posts.filter(is_accepted()), rules, ["account_id"])
    sent_accounts = union_all(df.select("account_id") for df in (delivered, ledger))
    undelivered = exclude_sent_accounts(
        filter_not_null(failed, "account_id"), sent_accounts
    )
    deduplicated = last_per_key(undelivered, ["account_id", "post_id"], ["item_no"])
    failure_count = F.count("*").alias("failed_posts")
    return last_per_key(deduplicated, ["account_id"], POSTING_ORDER, failure_count)


def sent_ledger_repair(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Backfill and return ledger rows for leads that were delivered but never recorded.

    This prevents the next run from contacting them again. Rows are rebuilt from the bodies of
    accepted posts. The repair is idempotent.
    """
    ledger = WorkingCopy.open(spark, source, output).ledger
    return repair_ledger(ledger, read_table(spark, source, "webhook_posts"), rules)


def undelivered_leads_redrive(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Resend undelivered leads as a new batch, even if they no longer qualify.

    Each account is sent with its latest payload and is recorded in the ledger only after the batch
    is accepted. The result shows each account's latest failed post and its failure count.
    """
    source = open_tables(spark, source, ["webhook_posts"], every_file=True)
    posts = read_table(spark, source, "webhook_posts")
    working_copy = WorkingCopy.open(spark, source, output)
    leads = materialize(get_undelivered_leads(posts, working_copy.ledger.read(), rules))
    working_copy.send(
        leads.select(*lead_columns(rules)), f"redrive-{rules.run_id}", receiver
    )
    return leads.select(
        "account_id",
        "workspace_id",
        "email",
        "batch_id",
        "http_status",
        "posted_at",
        "failed_posts",
    )
