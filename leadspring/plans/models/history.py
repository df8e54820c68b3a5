"""Point-in-time workspace features for the models.

Time is measured in days from an origin chosen by the model. A ``cutoff`` is the start of one such
day, and features use only data from before it to prevent leakage. Training and scoring share this
code and differ only in their cutoffs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions import coalesce_zero
from leadspring.functions.credits import log_credits, sum_micro_credits
from leadspring.functions.product import is_free_plan, is_paid_change
from leadspring.functions.times import DAY, period_no, period_start
from leadspring.operators.rows import filter_not_null
from leadspring.rules import OutreachRules
from leadspring.sources.warehouse import Source, read_usage

HISTORY_WEEKS = 4
HISTORY_DAYS = 7 * HISTORY_WEEKS
SNAPSHOT_KEYS = ["workspace_id", "cutoff"]


def aggregate_daily_usage(
    spark: SparkSession, source: Source, origin: datetime, first_cutoff: int, end: int
) -> DataFrame:
    """Aggregate usage by workspace and ``day``, from ``first_cutoff``'s lookback up to day ``end``."""
    start = origin + (first_cutoff - HISTORY_DAYS) * DAY
    return (
        filter_not_null(
            read_usage(spark, source, start, origin + end * DAY), "workspace_id"
        )
        .groupBy("workspace_id", period_no("created_at", DAY, origin).alias("day"))
        .agg(sum_micro_credits().alias("micro"), F.count("*").alias("actions"))
    )


def build_usage_history(daily_usage: DataFrame, cutoffs: Column) -> DataFrame:
    """Aggregate each workspace's ``daily_usage`` around each cutoff in the ``cutoffs`` array.

    ``week_1_micro`` covers the week before the cutoff. ``week_0_micro`` covers the week after it,
    so it is a label rather than a feature.
    """
    days_ago = F.col("cutoff") - F.col("day")
    in_history = days_ago > 0

    def in_week(week: int) -> Column:
        return days_ago.between(7 * week - 6, 7 * week)

    weekly_sums = (
        sum_micro_credits(F.when(in_week(week), F.col("micro"))).alias(
            f"week_{week}_micro"
        )
        for week in range(HISTORY_WEEKS + 1)
    )
    return (
        daily_usage.repartition("workspace_id")
        .withColumn("cutoff", F.explode(cutoffs))
        .filter(days_ago.between(-6, HISTORY_DAYS))
        .groupBy(SNAPSHOT_KEYS)
        .agg(
            *weekly_sums,
            sum_micro_credits(F.when(in_history, F.col("micro"))).alias(
                "history_micro"
            ),
            F.sum(F.when(in_history, F.col("actions"))).alias("actions"),
            F.count_if(in_history).alias("active_days"),
            F.count_if(in_week(1)).alias("recent_active_days"),
            F.min(F.when(in_history, days_ago)).alias("days_since_last_use"),
            F.max(F.when(in_history, days_ago)).alias("days_since_first_use"),
        )
    )


def get_free_workspaces(
    changes: DataFrame, cutoffs: Column, origin: datetime, rules: OutreachRules
) -> DataFrame:
    """Return the free-plan workspaces at each cutoff, with ``age_days`` and any later ``paid_at``."""
    cutoff_at = period_start("cutoff", DAY, origin)
    is_before_cutoff = F.col("changed_at") < cutoff_at
    is_free = ~F.col("is_deleted") & is_free_plan(rules)
    latest = F.max(
        F.when(
            is_before_cutoff,
            F.struct("changed_at", "change_id", is_free.alias("is_free")),
        )
    )
    return (
        changes.withColumn("cutoff", F.explode(cutoffs))
        .groupBy(SNAPSHOT_KEYS)
        .agg(
            latest["is_free"].alias("is_free"),
            period_no(cutoff_at, DAY, F.min("changed_at")).alias("age_days"),
            F.min(
                F.when(~is_before_cutoff & is_paid_change(), F.col("changed_at"))
            ).alias("paid_at"),
        )
        .filter("is_free")
        .drop("is_free")
    )


def upgrade_features() -> dict[str, Column]:
    """Return features for ``get_free_workspaces`` left-joined to ``build_usage_history``."""
    return {
        "credits": log_credits("history_micro"),
        "recent_credits": log_credits("week_1_micro"),
        "actions": F.log1p(coalesce_zero("actions")),
        "active_days": F.log1p(coalesce_zero("active_days")),
        "age": F.log1p(F.least("age_days", F.lit(HISTORY_DAYS))),
    }
