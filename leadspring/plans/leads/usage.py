"""Aggregate recent usage by workspace, user and capability.

A user is one account within one workspace. Duplicate usage rows are counted to match billing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions import sql_text
from leadspring.functions.credits import to_credits
from leadspring.operators.joins import skew_join
from leadspring.operators.rows import filter_not_null, shared
from leadspring.rules import DEFAULT_RULES, MICRO_PER_CREDIT, OutreachRules
from leadspring.sources.warehouse import Source, read_usage

USER_KEYS = ("workspace_id", "account_id")


def is_recent(rules: OutreachRules) -> Column:
    """Return a predicate for the lookback window, open-ended unless ``rules.until`` is set."""
    since_start = F.col("created_at") >= rules.window_start
    return (
        since_start & (F.col("created_at") < rules.until)
        if rules.until
        else since_start
    )


def read_recent_usage(
    spark: SparkSession, source: Source, rules: OutreachRules
) -> DataFrame:
    return read_usage(spark, source, rules.window_start, rules.until)


def aggregate_user_usage(usage: DataFrame, *measures: Column) -> DataFrame:
    """Compute ``user_micro`` and any additional ``measures`` per non-null workspace and account.

    Usage with a null account is retained because it counts towards the workspace total.
    """
    by_user = filter_not_null(usage, "workspace_id").groupBy(*USER_KEYS)
    return by_user.agg(F.sum("micro_credits").alias("user_micro"), *measures)


def aggregate_workspace_usage(usage: DataFrame, micro_column: str) -> DataFrame:
    return usage.groupBy("workspace_id").agg(
        F.sum(micro_column).alias("workspace_micro")
    )


def get_high_usage_workspaces(
    usage: DataFrame, micro_column: str, rules: OutreachRules
) -> DataFrame:
    """Return workspaces whose ``workspace_micro`` is strictly above the threshold."""
    return aggregate_workspace_usage(usage, micro_column).filter(
        F.col("workspace_micro") > rules.limit
    )


def profile_measures(rules: OutreachRules) -> list[Column]:
    """Build credit and action aggregates for total usage and for each configured capability."""
    measures = _credit_and_action_measures("user", "true")
    for name, prefix in rules.capabilities:
        measures += _credit_and_action_measures(
            prefix, f"capability = {sql_text(name)}"
        )
    return measures


def _credit_and_action_measures(prefix: str, condition: str) -> list[Column]:
    """Build aggregates over rows matching a SQL ``condition``. No matches yields null, not 0."""
    micro_sum = f"sum(IF({condition}, micro_credits, NULL))"
    return [
        F.expr(f"{micro_sum} / {MICRO_PER_CREDIT}D AS {prefix}_credits"),
        F.expr(f"sum(IF({condition}, 1, NULL)) AS {prefix}_actions"),
    ]


def workspace_credit_totals(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Return credit totals for workspaces above the threshold, regardless of plan.

    Usage with a null workspace is grouped into its own row.
    """
    workspaces = get_high_usage_workspaces(
        read_recent_usage(spark, source, rules), "micro_credits", rules
    )
    return workspaces.select(
        "workspace_id", to_credits("workspace_micro").alias("workspace_total_credits")
    )


def user_credit_totals(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Return credit totals for users with positive net usage in workspaces above the threshold.

    ``workspace_share`` distinguishes primary users from occasional ones. It can exceed 1 when other
    users have refunds.
    """
    usage = read_recent_usage(spark, source, rules)
    users = shared(aggregate_user_usage(usage, F.count("*").alias("user_actions")))
    active_users = filter_not_null(users, "account_id").filter("user_micro > 0")
    return skew_join(
        active_users,
        get_high_usage_workspaces(users, "user_micro", rules),
        "workspace_id",
    ).select(
        *USER_KEYS,
        to_credits("workspace_micro").alias("workspace_total_credits"),
        to_credits("user_micro").alias("user_credits"),
        "user_actions",
        F.try_divide("user_micro", "workspace_micro").alias("workspace_share"),
    )


def capability_usage(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate usage by account and exact capability for each workspace above the threshold.

    Null accounts and capabilities form their own groups, so a workspace's rows sum to its total
    and show how it exceeded the threshold.
    """
    usage = filter_not_null(read_recent_usage(spark, source, rules), "workspace_id")
    totals = shared(
        usage.groupBy(*USER_KEYS, "capability").agg(
            F.sum("micro_credits").alias("micro"), F.count("*").alias("actions")
        )
    )
    return skew_join(
        totals, get_high_usage_workspaces(totals, "micro", rules), "workspace_id"
    ).select(*USER_KEYS, "capability", to_credits("micro").alias("credits"), "actions")


def user_capability_pivot(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Pivot each user's recent usage by capability, without threshold or eligibility filters.

    Null and unconfigured capabilities go to ``other``, so action columns sum to ``user_actions``.
    Measures are null for capabilities the user has not used.
    """
    capability_list = ", ".join(map(sql_text, rules.capability_names))
    is_other = f"capability IS NULL OR capability NOT IN ({capability_list})"
    measures = profile_measures(rules) + _credit_and_action_measures("other", is_other)
    usage = filter_not_null(read_recent_usage(spark, source, rules), *USER_KEYS)
    return usage.groupBy(*USER_KEYS).agg(*measures)
