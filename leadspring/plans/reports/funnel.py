"""Reports on how each rule of the daily run affects audience size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions import explode_range, coalesce_zero
from leadspring.functions.credits import to_credits, sum_micro_credits_wide
from leadspring.functions.times import DAY
from leadspring.operators.joins import flag_matches, skew_join, union_all
from leadspring.operators.rows import filter_not_null, shared
from leadspring.plans.leads.eligibility import (
    account_checks,
    eligible_accounts,
    eligible_workspaces,
    workspace_checks,
)
from leadspring.plans.leads.usage import (
    USER_KEYS,
    read_recent_usage,
    aggregate_user_usage,
    aggregate_workspace_usage,
)
from leadspring.rules import DEFAULT_RULES, OutreachRules, threshold_to_micro_credits
from leadspring.sources.literals import create_literal_df
from leadspring.sources.warehouse import Source, read_table

# Funnel stages, each mapped to the reasons a user stops at that stage.
STAGES = {
    "active": ("below_threshold",),
    "over_threshold": ("no_net_usage",),
    "positive_usage": (
        "unknown_workspace",
        "internal_workspace",
        "other_plan",
        "old_workspace",
    ),
    "eligible_workspace": ("unknown_account", "internal_account", "excluded_email"),
    "eligible_account": ("already_sent",),
    "not_sent": ("send",),
}


def classify_users(
    spark: SparkSession, source: Source, rules: OutreachRules
) -> DataFrame:
    """Return active users with ``user_micro`` and ``reason`` (first failed check, or ``send``)."""
    users = shared(aggregate_user_usage(read_recent_usage(spark, source, rules)))
    workspaces, accounts, sent_leads = (
        read_table(spark, source, name)
        for name in ("workspaces", "accounts", "sent_leads")
    )
    workspaces = _get_failure_reason_per_id(
        workspaces, "workspace", workspace_checks(rules)
    )
    workspaces = aggregate_workspace_usage(users, "user_micro").join(
        workspaces, "workspace_id", "left"
    )
    accounts = _get_failure_reason_per_id(accounts, "account", account_checks(rules))
    accounts = flag_matches(accounts, sent_leads, "account_id", "sent")

    enriched_users = skew_join(
        filter_not_null(users, "account_id"), workspaces, "workspace_id"
    )
    enriched_users = skew_join(enriched_users, accounts, "account_id", "left")
    reason = F.coalesce(
        _when_not_true(F.col("workspace_micro") > rules.limit, "below_threshold"),
        _when_not_true(F.col("user_micro") > 0, "no_net_usage"),
        _when_not_true(F.col("workspace_is_known"), "unknown_workspace"),
        "workspace_failure",
        _when_not_true(F.col("account_is_known"), "unknown_account"),
        "account_failure",
        F.when(F.col("sent"), "already_sent").otherwise("send"),
    )
    return enriched_users.select(*USER_KEYS, reason.alias("reason"), "user_micro")


def _when_not_true(condition: Column, value: str | int) -> Column:
    """Return ``value`` where ``condition`` is false or null, otherwise null."""
    return F.when(condition, None).otherwise(value)


def _get_failure_reason_per_id(
    df: DataFrame, entity: str, checks: dict[str, Column]
) -> DataFrame:
    """Return the first failed check of each ID's last-failing row, or null if any row passes all."""
    failed_indices = (
        _when_not_true(check, index) for index, check in enumerate(checks.values())
    )
    max_checks_passed = F.max(F.coalesce(*failed_indices, F.lit(len(checks))))
    return df.groupBy(f"{entity}_id").agg(
        F.lit(True).alias(f"{entity}_is_known"),
        F.get(F.lit(list(checks)), max_checks_passed).alias(f"{entity}_failure"),
    )


def _count_audience_by_level(
    users: DataFrame, grid: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Count the audience at or above the ``level`` of each row in ``grid``.

    Levels are nested, so a workspace or account counts at every level up to its users' maximum.
    This replaces a distinct count per level with a single pass. ``users`` must also have the
    ``is_new`` and ``micro`` columns.
    """
    max_levels = (
        users.withColumn("reached", F.col("level"))
        .groupingSets(
            [[*group_keys, key] for key in ("level", *USER_KEYS)],
            *group_keys,
            "level",
            *USER_KEYS,
        )
        .agg(
            F.max("reached").alias("reached"),
            F.max("is_new").alias("is_new"),
            F.count("*").alias("users"),
            sum_micro_credits_wide("micro").alias("micro"),
        )
    )
    measures = {
        "users": F.sum(F.when(F.isnotnull("level"), F.col("users"))),
        "micro": F.sum(F.when(F.isnotnull("level"), F.col("micro"))),
        "workspaces": F.count("workspace_id"),
        "accounts": F.count("account_id"),
        "new_accounts": F.count_if(F.isnotnull("account_id") & F.col("is_new")),
    }
    level_counts = (
        max_levels.groupBy(*group_keys, "reached")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumn("level", explode_range(F.lit(1), "reached"))
    )
    return (
        union_all([level_counts, grid])
        .groupBy(*group_keys, "level")
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in measures))
    )


def exclusion_reasons(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Report why the daily run includes or excludes each active user.

    This answers "why was this customer never contacted?". The ``reason`` is the first rule that the
    user fails, or ``send``.
    """
    classified_users = classify_users(spark, source, rules)
    return classified_users.select(
        *USER_KEYS, "reason", to_credits("user_micro").alias("user_credits")
    )


def candidate_funnel(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Count the users, workspaces, accounts and credits remaining after each rule of the run.

    Each stage is a subset of the previous one, so the largest drop shows the most restrictive rule.
    """
    reasons_by_level = dict(enumerate(STAGES.values(), start=1))
    level = F.coalesce(
        *(
            F.when(F.col("reason").isin(*reasons), n)
            for n, reasons in reasons_by_level.items()
        )
    )
    users = classify_users(spark, source, rules).withColumns(
        {
            "level": level,
            "micro": F.col("user_micro"),
            "is_new": F.col("reason") == "send",
        }
    )
    grid = create_literal_df(
        spark, ({"level": n} for n in reasons_by_level), "level int"
    )
    return _count_audience_by_level(users, grid, []).select(
        F.col("level").alias("stage_no"),
        F.element_at(F.lit(list(STAGES)), F.col("level")).alias("stage"),
        F.col("users").alias("pairs"),
        "workspaces",
        "accounts",
        to_credits("micro").alias("credits"),
    )


def threshold_sweep(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    lookbacks: Iterable[int] = (1, 7, 14, 28),
    thresholds: Iterable[int] = (15, 30, 60, 120, 240, 480),
) -> DataFrame:
    """Compute audience sizes for a grid of lookbacks and thresholds in a single usage scan.

    ``new_accounts`` is the number of accounts a run with those settings would add, which must fit
    within the team's capacity.
    """
    sum_cols, thresholds = {days: f"micro_{days}" for days in lookbacks}, sorted(
        set(thresholds)
    )
    usage = read_recent_usage(
        spark, source, replace(rules, lookback_days=max(sum_cols))
    )

    def sum_recent_usage(days: int) -> Column:
        is_recent = F.col("created_at") >= rules.as_of - days * DAY
        return F.sum(F.when(is_recent, F.col("micro_credits"))).alias(sum_cols[days])

    def count_thresholds_exceeded(days: int) -> Column:
        exceeded = (
            (F.sum(sum_cols[days]) > threshold_to_micro_credits(limit)).cast("int")
            for limit in thresholds
        )
        return sum(exceeded, F.lit(0)).alias(f"level_{days}")

    def build_level_struct(days: int) -> Column:
        level = F.when(F.col(sum_cols[days]) > 0, F.col(f"level_{days}"))
        return F.struct(F.lit(days).alias("lookback_days"), level.alias("level"))

    users = shared(
        filter_not_null(usage, "workspace_id")
        .groupBy(*USER_KEYS)
        .agg(*map(sum_recent_usage, sum_cols))
    )
    workspaces = users.groupBy("workspace_id").agg(
        *map(count_thresholds_exceeded, sum_cols)
    )
    workspaces = workspaces.join(
        eligible_workspaces(spark, source, rules, ()), "workspace_id"
    )
    accounts = eligible_accounts(spark, source, rules, details=())
    accounts = flag_matches(
        accounts, read_table(spark, source, "sent_leads"), "account_id", "sent"
    )
    candidates = (
        skew_join(skew_join(users, workspaces, "workspace_id"), accounts, "account_id")
        .select(
            *USER_KEYS,
            (~F.col("sent")).alias("is_new"),
            F.inline(F.array(*map(build_level_struct, sum_cols))),
        )
        .filter("level > 0")
        .withColumn("micro", F.lit(None))
    )
    levels = range(1, len(thresholds) + 1)
    grid_rows = (
        {"lookback_days": days, "level": level} for days in sum_cols for level in levels
    )
    grid = create_literal_df(spark, grid_rows, "lookback_days int, level int")
    return _count_audience_by_level(candidates, grid, ["lookback_days"]).select(
        "lookback_days",
        F.element_at(F.lit(thresholds), F.col("level")).alias("threshold"),
        F.col("users").alias("candidates"),
        "workspaces",
        "accounts",
        "new_accounts",
    )
