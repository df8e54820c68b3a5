"""Reports on expansion opportunities: multi-workspace companies and seat overages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.contacts import normalize_key
from leadspring.functions.credits import sum_micro_credits, to_credits, total_credits
from leadspring.operators.joins import flag_matches, skew_join
from leadspring.operators.rows import filter_not_null
from leadspring.plans.leads.usage import (
    USER_KEYS,
    read_recent_usage,
    aggregate_user_usage,
)
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.warehouse import Source, read_table


def domain_usage_rollup(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate recent usage by email domain to find companies that span multiple workspaces.

    Such a company may not exceed the threshold in any single workspace. ``top_account_id`` is the
    highest-usage account, the one to contact; ``sent_accounts`` counts those already contacted.
    """
    account_domains = read_table(spark, source, "accounts").select(
        "account_id", normalize_key("domain").alias("domain_key")
    )
    account_domains = filter_not_null(
        account_domains, "account_id", "domain_key"
    ).distinct()
    account_domains = flag_matches(
        account_domains, read_table(spark, source, "sent_leads"), "account_id", "sent"
    )
    usage = filter_not_null(read_recent_usage(spark, source, rules), "account_id")
    user_usage = usage.groupBy(*USER_KEYS).agg(sum_micro_credits().alias("micro"))
    # Aggregate by (domain, account) and by (domain, workspace) in a single pass.
    subtotals = (
        skew_join(user_usage, account_domains, "account_id")
        .groupingSets(
            [["domain_key", key] for key in USER_KEYS], "domain_key", *USER_KEYS
        )
        .agg(F.sum("micro").alias("micro"), F.max("sent").alias("sent"))
    )
    is_account = F.isnotnull("account_id")
    usage_desc_key = F.struct((-F.col("micro")).alias("rank"), "account_id")
    return subtotals.groupBy("domain_key").agg(
        F.count("account_id").alias("active_accounts"),
        F.count("workspace_id").alias("workspaces"),
        total_credits(F.when(is_account, F.col("micro"))).alias("credits"),
        F.min(F.when(is_account, usage_desc_key))["account_id"].alias("top_account_id"),
        F.count_if(is_account & F.col("sent")).alias("sent_accounts"),
    )


def seat_overage(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Find customer workspaces with more recently active users than billable seats.

    These are seat upsell leads, regardless of plan. If a workspace has conflicting seat counts,
    the maximum is used.
    """
    seats = (
        read_table(spark, source, "workspaces")
        .filter(~F.col("is_internal_workspace"))
        .groupBy("workspace_id")
        .agg(F.max("billable_accounts").alias("seats"))
    )
    activity = (
        aggregate_user_usage(read_recent_usage(spark, source, rules))
        .groupBy("workspace_id")
        .agg(
            F.count("account_id").alias("active_accounts"),
            sum_micro_credits("user_micro").alias("micro"),
        )
    )
    return (
        activity.join(seats, "workspace_id")
        .filter("active_accounts > seats")
        .select(
            "workspace_id",
            "seats",
            "active_accounts",
            (F.col("active_accounts") - F.col("seats")).alias("extra_seats"),
            to_credits("micro").alias("credits"),
        )
    )
