"""Find the exact timestamp at which each workspace first exceeded the threshold.

A sliding window over individual actions would sort each workspace's full history in one task. Daily
aggregates give upper and lower bounds on the rolling total, which narrows the first crossing to one
or two candidate days per workspace. Only those days are evaluated at action granularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspring.functions import coalesce_zero
from leadspring.functions.credits import sum_micro_credits, to_credits
from leadspring.functions.times import DAY, MICROSECOND, period_no, shift_timestamp
from leadspring.operators.joins import salted_join
from leadspring.operators.rows import first_per_key, filter_not_null
from leadspring.operators.running import RunningAggregate, with_running_aggregates
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.scratch import materialize
from leadspring.sources.warehouse import Source, read_table


def first_threshold_crossing(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Find when each workspace first exceeded the threshold within one lookback window.

    The time from ``first_used_at`` to ``crossed_at`` measures how fast free users become leads.
    Actions with the same timestamp are summed together, and later refunds do not undo a crossing.
    """
    usage = filter_not_null(
        read_table(spark, source, "credit_usage"), "workspace_id", "created_at"
    )
    usage = usage.withColumn("day", period_no("created_at", DAY))
    deltas = materialize(
        _compute_candidate_deltas(
            usage, materialize(_aggregate_daily_totals(usage)), rules
        )
    )
    running_aggs = {
        "micro": RunningAggregate(F.sum, "micro"),
        "actions": RunningAggregate(F.sum, "actions"),
    }
    rolling_micro = F.col("opening_micro") + F.col("micro")
    crossings = (
        with_running_aggregates(
            deltas, ["workspace_id", "suspect_day"], "moment", running_aggs
        )
        .filter(F.col("has_action") & (rolling_micro > rules.limit))
        .select(
            "workspace_id",
            F.col("moment").alias("crossed_at"),
            to_credits(rolling_micro).alias("credits"),
            (F.col("opening_actions") + F.col("actions")).alias("actions"),
            "first_used_at",
        )
    )
    return first_per_key(crossings, ["workspace_id"], ["crossed_at"])


def _aggregate_daily_totals(usage: DataFrame) -> DataFrame:
    return usage.groupBy("workspace_id", "day").agg(
        sum_micro_credits().alias("net"),
        sum_micro_credits(F.greatest("micro_credits", F.lit(0))).alias("charged"),
        F.count("*").alias("actions"),
        F.min("created_at").alias("first_at"),
    )


def _find_candidate_days(daily_totals: DataFrame, rules: OutreachRules) -> DataFrame:
    """Return the days that may contain the first crossing, with their opening rolling totals."""
    workspace_window = Window.partitionBy("workspace_id").orderBy("day")

    def lookback_sum(measure: Column | str, end_offset: int) -> Column:
        return coalesce_zero(
            F.sum(measure).over(
                workspace_window.rangeBetween(-rules.lookback_days, end_offset)
            )
        )

    # During each day, that day's rows enter the lookback window and the oldest day's rows expire.
    net = F.col("net")
    charged = F.col("charged")
    opening_micro = lookback_sum("net", -1)
    daily_bounds = daily_totals.select(
        "workspace_id",
        "day",
        opening_micro.alias("opening_micro"),
        lookback_sum("actions", -1).alias("opening_actions"),
        F.min("first_at").over(workspace_window).alias("first_used_at"),
        (
            opening_micro + charged + lookback_sum(charged - net, -rules.lookback_days)
        ).alias("at_most"),
        (opening_micro + net - lookback_sum(charged, -rules.lookback_days)).alias(
            "at_least"
        ),
    )
    max_prior_lower_bound = F.max("at_least").over(
        workspace_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_bounds.withColumn(
            "settled", F.coalesce(max_prior_lower_bound > rules.limit, F.lit(False))
        )
        .filter((F.col("at_most") > rules.limit) & ~F.col("settled"))
        .drop("at_most", "at_least", "settled")
        .withColumnRenamed("day", "suspect_day")
    )


def _compute_candidate_deltas(
    usage: DataFrame, daily_totals: DataFrame, rules: OutreachRules
) -> DataFrame:
    """Compute the change in the rolling totals at each ``moment`` of the candidate days."""
    candidates = _find_candidate_days(daily_totals, rules)
    candidate_day = F.col("suspect_day")
    boundary_days = F.explode(
        F.array(candidate_day, candidate_day - rules.lookback_days)
    )
    join_keys = ["workspace_id", "day"]
    key_counts = daily_totals.withColumnRenamed("actions", "count")
    enters_window = F.col("day") == candidate_day
    sign = F.when(enters_window, 1).otherwise(-1)
    expires_at = shift_timestamp("created_at", rules.lookback + MICROSECOND)
    effective_at = F.when(enters_window, F.col("created_at")).otherwise(expires_at)
    return (
        salted_join(
            usage,
            candidates.withColumn("day", boundary_days),
            join_keys,
            counts=key_counts,
        )
        .groupBy(*candidates.columns, effective_at.alias("moment"))
        .agg(
            sum_micro_credits(sign * F.col("micro_credits")).alias("micro"),
            F.sum(sign).alias("actions"),
            F.bool_or(enters_window).alias("has_action"),
        )
    )
