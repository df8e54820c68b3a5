"""Core lead query: select users of high-usage workspaces on the free plan.

Usage is scanned and shuffled once to aggregate it per user. Workspace totals are computed from
those rows before filtering accounts, so internal and anonymous usage count towards the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.credits import to_credits
from leadspring.operators.joins import anti_join, flag_matches, skew_join, union_all
from leadspring.operators.rows import shared
from leadspring.plans.leads.crm import CRM_ID_COLUMNS, read_crm_records, with_crm_ids
from leadspring.plans.leads.eligibility import (
    CONTACT_DETAIL_COLUMNS,
    WORKSPACE_DETAIL_COLUMNS,
    eligible_accounts,
    read_eligible_workspace_rows,
)
from leadspring.plans.leads.usage import (
    USER_KEYS,
    profile_measures,
    read_recent_usage,
    aggregate_user_usage,
)
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.warehouse import Source, open_tables, read_table

LEAD_TABLES = ("credit_usage", "workspaces", "accounts", "crm_leads", "crm_contacts")


def lead_order() -> list[Column]:
    """Return the lead sort order: workspace credits, then user credits, both descending."""
    credits_desc = [F.desc("workspace_total_credits"), F.desc("user_credits")]
    return [*credits_desc, F.asc("workspace_id"), F.asc("account_id")]


def lead_columns(rules: OutreachRules) -> dict[str, str]:
    """Return the lead schema as an ordered mapping of column name to type."""
    prefixes = ["user", *(prefix for _, prefix in rules.capabilities)]
    measures = {"credits": "double", "actions": "bigint"}
    return {
        "workspace_id": "string",
        "workspace_name": "string",
        "account_id": "string",
        "plan_name": "string",
        "workspace_created_at": "timestamp_ntz",
        "billable_accounts": "bigint",
        "workspace_total_credits": "double",
        **{
            f"{prefix}_{name}": dtype
            for prefix in prefixes
            for name, dtype in measures.items()
        },
        **dict.fromkeys((*CONTACT_DETAIL_COLUMNS, *CRM_ID_COLUMNS), "string"),
    }


def get_qualifying_users(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules,
    details: tuple[str, ...] = (),
    measures: Iterable[Column] = (),
) -> DataFrame:
    """Return users who meet the usage and workspace rules, without checking account eligibility.

    Rows include ``user_credits``, ``workspace_total_credits`` and any additional ``measures``. Each
    user appears once per distinct combination of the workspace's ``details`` values.
    """
    users = shared(
        aggregate_user_usage(read_recent_usage(spark, source, rules), *measures)
    )
    variant = F.struct("workspace_id", *details).alias("variant")
    variants = read_eligible_workspace_rows(spark, source, rules).select(
        "workspace_id", variant
    )
    # Union and aggregate to sum usage, deduplicate workspace rows and combine them in one shuffle.
    high_usage_workspaces = (
        union_all([users.select("workspace_id", "user_micro"), variants])
        .groupBy("workspace_id")
        .agg(
            F.sum("user_micro").alias("workspace_micro"),
            F.collect_set("variant").alias("rows"),
        )
        .filter(F.col("workspace_micro") > rules.limit)
        .select("workspace_micro", F.inline("rows"))
    )
    active_users = users.filter("account_id IS NOT NULL AND user_micro > 0")
    credit_columns = {
        "user_credits": to_credits("user_micro"),
        "workspace_total_credits": to_credits("workspace_micro"),
    }
    return skew_join(active_users, high_usage_workspaces, "workspace_id").withColumns(
        credit_columns
    )


def get_candidate_users(
    spark: SparkSession, source: Source, rules: OutreachRules
) -> DataFrame:
    """Return one row per qualifying user with an eligible account."""
    accounts = eligible_accounts(spark, source, rules, details=())
    users = skew_join(
        get_qualifying_users(spark, source, rules), accounts, "account_id"
    )
    return users.select(*USER_KEYS, "workspace_total_credits", "user_credits")


def candidate_leads(
    spark: SparkSession, source: Source, rules: OutreachRules
) -> DataFrame:
    """Return unsorted candidate leads with all lead columns.

    Conflicting workspace or account rows yield one lead per variant. Exact duplicates are dropped.
    """
    source = open_tables(spark, source, LEAD_TABLES)
    users = get_qualifying_users(
        spark, source, rules, WORKSPACE_DETAIL_COLUMNS, profile_measures(rules)
    )
    leads = skew_join(users, eligible_accounts(spark, source, rules), "account_id")
    return with_crm_ids(leads, read_crm_records(spark, source)).selectExpr(
        *lead_columns(rules)
    )


def exclude_sent_accounts(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop accounts already in the ledger, regardless of the workspace they were sent for."""
    return anti_join(df, ledger, "account_id")


def outreach_candidates(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Return all candidate leads by descending usage, including those already sent.

    This is a dry run of the daily job: it does not deliver leads or read the ledger.
    """
    return candidate_leads(spark, source, rules).orderBy(*lead_order())


def outreach_run_preview(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Count the leads that a run would send and skip, without delivering or writing anything.

    Use this before changing a rule, since a delivered batch cannot be recalled.
    """
    users = get_qualifying_users(spark, source, rules, WORKSPACE_DETAIL_COLUMNS)
    leads = skew_join(users, eligible_accounts(spark, source, rules), "account_id")
    leads = flag_matches(
        leads, read_table(spark, source, "sent_leads"), "account_id", "was_sent"
    )
    return leads.agg(
        F.count_if(~F.col("was_sent")).alias("sent"),
        F.count_if("was_sent").alias("skipped"),
        F.count("*").alias("total"),
    )
