"""Estimate the effect of outreach from a randomised holdout experiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions import coalesce_zero
from leadspring.functions.product import is_paid_change
from leadspring.functions.times import DAY, shift_timestamp, utc_week_start
from leadspring.operators.joins import union_all
from leadspring.operators.rows import first_per_key, filter_not_null, shared
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.warehouse import Source, read_table

ARMS = ("send", "control")


def get_trial_outcomes(
    spark: SparkSession, source: Source, rules: OutreachRules, horizon_days: int
) -> DataFrame:
    """Return each trial workspace with its ``arm``, ``assigned_at`` and ``upgraded`` flag.

    Uses each workspace's first assignment. A workspace is included only if it was unpaid at
    assignment and its horizon has ended.
    """
    assignments = filter_not_null(
        read_table(spark, source, "holdout_arms"), "workspace_id"
    )
    first_assignments = first_per_key(
        assignments, ["workspace_id"], ["assigned_at", "assignment_id"]
    )
    paid_changes = read_table(spark, source, "workspace_changes").filter(
        is_paid_change()
    )
    first_payments = paid_changes.groupBy("workspace_id").agg(
        F.min("changed_at").alias("paid_at")
    )
    horizon_end = shift_timestamp("assigned_at", horizon_days * DAY)
    return (
        first_assignments.filter(
            F.col("arm").isin(*ARMS) & (horizon_end <= rules.as_of)
        )
        .join(first_payments, "workspace_id", "left")
        .filter("paid_at IS NULL OR paid_at > assigned_at")
        .withColumn(
            "upgraded", F.coalesce(F.col("paid_at") <= horizon_end, F.lit(False))
        )
        .select("workspace_id", "arm", "assigned_at", "upgraded")
    )


def holdout_lift(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    horizon_days: int = 14,
    z: float = 1.96,
) -> DataFrame:
    """Compare the upgrade rates of the two holdout arms, per week and overall.

    This is an intention-to-treat analysis: workspaces count in their assigned arm whether or not
    they were contacted, which preserves randomisation. The confidence interval for ``lift`` uses
    Newcombe's method, which remains valid for weeks with small samples.
    """
    in_arm = {arm: F.col("arm") == arm for arm in ARMS}
    count_conditions = {f"{arm}_workspaces": in_arm[arm] for arm in ARMS}
    count_conditions |= {
        f"{arm}_upgraded": in_arm[arm] & F.col("upgraded") for arm in ARMS
    }
    weekly_counts = shared(
        get_trial_outcomes(spark, source, rules, horizon_days)
        .groupBy(utc_week_start("assigned_at").alias("assigned_week"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    overall_counts = weekly_counts.agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in count_conditions)
    )

    send_rate, control_rate = (_upgrade_rate(arm) for arm in ARMS)
    (send_low, send_high), (control_low, control_high) = (
        _wilson_bounds(arm, z) for arm in ARMS
    )
    lift = send_rate - control_rate
    rates = union_all([weekly_counts, overall_counts]).withColumns(
        {f"{arm}_rate": _upgrade_rate(arm) for arm in ARMS}
    )
    return rates.select(
        "assigned_week",
        *(
            f"{arm}_{measure}"
            for arm in ARMS
            for measure in ("workspaces", "upgraded", "rate")
        ),
        lift.alias("lift"),
        (lift - F.hypot(send_rate - send_low, control_high - control_rate)).alias(
            "ci_low"
        ),
        (lift + F.hypot(send_high - send_rate, control_rate - control_low)).alias(
            "ci_high"
        ),
    )


def _upgrade_rate(arm: str) -> Column:
    return F.try_divide(f"{arm}_upgraded", f"{arm}_workspaces")


def _wilson_bounds(arm: str, z: float) -> tuple[Column, Column]:
    rate = _upgrade_rate(arm)
    z2_over_n = F.try_divide(F.lit(z * z), f"{arm}_workspaces")
    centre = rate + z2_over_n / 2
    margin = F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4)
    return (centre - margin) / (1 + z2_over_n), (centre + margin) / (1 + z2_over_n)
