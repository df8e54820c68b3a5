"""Reports on workspace usage trends.

Usage is aggregated by day before any window function runs, so the rows one task holds for a
workspace are bounded by the number of days, regardless of the workspace's size.
"""

from __future__ import annotations

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspring.functions import explode_range, coalesce_zero
from leadspring.functions.credits import sum_micro_credits, to_credits
from leadspring.functions.times import (
    DAY,
    EPOCH,
    WEEK,
    as_utc,
    date_after,
    period_no,
    utc_week_start,
)
from leadspring.operators.joins import salted_join
from leadspring.operators.rows import filter_not_null, shared
from leadspring.plans.leads.eligibility import is_new_workspace
from leadspring.plans.leads.usage import USER_KEYS
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.warehouse import Source, read_table, read_usage


def trailing_week_credits(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    runs: int = 71,
) -> DataFrame:
    """Report each workspace's daily rolling total, prior-window total and over-threshold streak.

    Runs are indexed by day offset from ``rules.as_of``; a row's ``day`` is the last run before it.
    """
    first_run = 1 - runs
    lookback_days = rules.lookback_days
    usage = read_usage(
        spark, source, rules.as_of + (first_run - 2 * lookback_days) * DAY, rules.as_of
    )
    day, run = F.col("day"), F.col("run")
    # Count each account only through its latest active day before a run, so the distinct account
    # count for a lookback window reduces to a sum.
    next_active_day = F.lead(day).over(Window.partitionBy(*USER_KEYS).orderBy(day))
    daily_usage = (
        filter_not_null(usage, "workspace_id")
        .groupBy(*USER_KEYS, period_no("created_at", DAY, rules.as_of).alias("day"))
        .agg(sum_micro_credits().alias("micro"))
        .withColumn("stands_until", F.least(next_active_day, day + lookback_days))
        .groupBy("workspace_id", "day", "stands_until")
        .agg(F.sum("micro").alias("micro"), F.count("account_id").alias("accounts"))
    )
    distinct_accounts = F.when(run <= F.col("stands_until"), F.col("accounts"))
    rolling_totals = (
        daily_usage.repartition("workspace_id")
        .withColumn(
            "run", explode_range(day + 1, F.least(day + lookback_days, F.lit(0)))
        )
        .groupBy("workspace_id", "run")
        .agg(
            F.sum("micro").alias("micro"),
            F.sum(distinct_accounts).alias("active_accounts"),
        )
    )

    workspace_window = Window.partitionBy("workspace_id").orderBy(run)
    is_over = F.col("micro") > rules.limit
    was_over = F.lag(F.when(is_over, run)).over(workspace_window).eqNullSafe(run - 1)
    streak_start = F.max(F.when(is_over & ~was_over, F.greatest(run, F.lit(first_run))))
    prior_micro = coalesce_zero(
        F.sum("micro").over(
            workspace_window.rangeBetween(-lookback_days, -lookback_days)
        )
    )
    days_over = F.when(
        is_over, run - streak_start.over(workspace_window) + 1
    ).otherwise(0)
    return (
        rolling_totals.withColumns(
            {"prior_micro": prior_micro, "days_over": days_over.cast("int")}
        )
        .filter(run >= first_run)
        .select(
            date_after(rules.as_of, run).alias("run_date"),
            "workspace_id",
            to_credits("micro").alias("credits"),
            to_credits("prior_micro").alias("prior_week_credits"),
            "active_accounts",
            "days_over",
        )
    )


def usage_spikes(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    baseline_days: int = 14,
    factor: int = 5,
) -> DataFrame:
    """Find days when a workspace's usage exceeded both the threshold and ``factor`` times its mean.

    A spike is either a buying signal or a metering error. The mean covers the preceding
    ``baseline_days`` calendar days, including inactive days, and must be positive.
    """
    baseline_window = (
        Window.partitionBy("workspace_id")
        .orderBy("day")
        .rangeBetween(-baseline_days, -1)
    )
    daily_usage = (
        filter_not_null(
            read_table(spark, source, "credit_usage"), "workspace_id", "created_at"
        )
        .groupBy("workspace_id", period_no("created_at", DAY).alias("day"))
        .agg(sum_micro_credits().alias("micro"))
        .withColumn("earlier", F.sum("micro").over(baseline_window))
    )
    daily_micro, prior_micro = (
        F.col(name).cast("decimal(20, 0)") for name in ("micro", "earlier")
    )
    is_spike = (
        (daily_micro > rules.limit)
        & (prior_micro > 0)
        & (daily_micro * baseline_days > prior_micro * factor)
    )
    credits = to_credits("micro")
    baseline = to_credits("earlier") / baseline_days
    return daily_usage.filter(is_spike).select(
        "workspace_id",
        date_after(EPOCH, "day").alias("usage_date"),
        credits.alias("credits"),
        baseline.alias("baseline_credits"),
        (credits / baseline).alias("ratio"),
    )


def signup_cohort_retention(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Report weekly retention and over-threshold counts for signup cohorts of new workspaces.

    Weeks are counted from each workspace's creation time, so cohorts can be compared at the same
    age and show when workspaces tend to qualify for outreach.
    """
    signups = shared(
        filter_not_null(read_table(spark, source, "workspaces"), "workspace_id")
        .filter(~F.col("is_internal_workspace") & is_new_workspace(rules))
        .groupBy("workspace_id")
        .agg(as_utc(F.min("workspace_created_at")).alias("started_at"))
        .withColumn("cohort_week", utc_week_start("started_at"))
    )
    usage = read_usage(
        spark, source, datetime.combine(rules.created_since, time.min, UTC)
    )
    week_no = period_no("created_at", WEEK, "started_at").cast("int")
    weekly_activity = (
        salted_join(usage, signups, "workspace_id")
        .filter("created_at >= started_at")
        .groupBy("workspace_id", "cohort_week", week_no.alias("week_no"))
        .agg(sum_micro_credits().alias("micro"))
        .groupBy("cohort_week", "week_no")
        .agg(
            F.count("*").alias("active_workspaces"),
            F.count_if(F.col("micro") > rules.limit).alias("over_threshold"),
        )
    )
    cohort_sizes = signups.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    return weekly_activity.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "week_no",
        "cohort_size",
        "active_workspaces",
        "over_threshold",
        (F.col("active_workspaces") / F.col("cohort_size")).alias("retention"),
    )
