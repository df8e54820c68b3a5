"""Outreach eligibility checks for workspaces and accounts. Null values fail every check."""

from __future__ import annotations

from datetime import datetime, time
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.product import is_free_plan
from leadspring.operators.rows import last_per_key, filter_not_null
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.warehouse import Source, read_table

WORKSPACE_DETAIL_COLUMNS = (
    "workspace_name",
    "plan_name",
    "workspace_created_at",
    "billable_accounts",
)
CONTACT_DETAIL_COLUMNS = ("email", "first_name", "last_name", "phone", "domain")


def is_new_workspace(rules: OutreachRules) -> Column:
    cutoff = datetime.combine(rules.created_since, time.min).isoformat()
    return F.col("workspace_created_at") >= F.lit(cutoff).cast("timestamp_ntz")


def workspace_checks(rules: OutreachRules) -> dict[str, Column]:
    """Return the ordered workspace eligibility predicates, keyed by failure reason."""
    return {
        "internal_workspace": ~F.col("is_internal_workspace"),
        "other_plan": is_free_plan(rules),
        "old_workspace": is_new_workspace(rules),
    }


def account_checks(rules: OutreachRules) -> dict[str, Column]:
    """Return the account eligibility predicates. An empty email passes; a null email fails."""
    email = F.lower("email")
    exclusion_checks = (
        ~email.contains(part.lower()) for part in rules.excluded_email_parts
    )
    return {
        "internal_account": ~F.col("is_internal_account"),
        "excluded_email": reduce(and_, exclusion_checks, F.col("email").isNotNull()),
    }


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Keep the last row per account when sorted in column order, preferring non-null values."""
    return last_per_key(accounts, ["account_id"], order=[])


def read_eligible_workspace_rows(
    spark: SparkSession, source: Source, rules: OutreachRules
) -> DataFrame:
    workspaces = filter_not_null(
        read_table(spark, source, "workspaces"), "workspace_id"
    )
    return workspaces.filter(reduce(and_, workspace_checks(rules).values()))


def eligible_workspaces(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    details: tuple[str, ...] = WORKSPACE_DETAIL_COLUMNS,
) -> DataFrame:
    """Return distinct rows for recently created customer workspaces on the free plan.

    Eligibility does not take usage into account.
    """
    return (
        read_eligible_workspace_rows(spark, source, rules)
        .select("workspace_id", *details)
        .distinct()
    )


def eligible_accounts(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    details: tuple[str, ...] = CONTACT_DETAIL_COLUMNS,
) -> DataFrame:
    """Return distinct account rows, excluding internal and test accounts.

    Eligibility does not take usage into account.
    """
    accounts = filter_not_null(read_table(spark, source, "accounts"), "account_id")
    eligible = accounts.filter(reduce(and_, account_checks(rules).values()))
    return eligible.select("account_id", *details).distinct()
