"""Forecast next week's credit usage per workspace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.credits import log_credits, to_credits
from leadspring.functions.times import WEEK
from leadspring.operators.regression import fit_least_squares
from leadspring.plans.models.history import (
    HISTORY_WEEKS,
    aggregate_daily_usage,
    build_usage_history,
)
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.scratch import materialize
from leadspring.sources.warehouse import Source


def workspace_credit_forecast(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    training_weeks: int = 3,
    backtest: bool = True,
) -> DataFrame:
    """Forecast each recently active workspace's credits for the coming week.

    A single log-scale linear model is trained on all workspaces over the preceding
    ``training_weeks``. The forecast covers the week after the run or, with ``backtest``, the week
    before it, so that ``actual_credits`` holds the observed usage.
    """
    origin = rules.as_of - WEEK if backtest else rules.as_of
    cutoffs = list(range(-7 * training_weeks, 1, 7))
    daily_usage = aggregate_daily_usage(spark, source, origin, cutoffs[0], end=7)
    snapshots = materialize(
        build_usage_history(daily_usage, F.lit(cutoffs)).filter("active_days > 0")
    )
    features = _forecast_features()
    model = fit_least_squares(
        snapshots.filter("cutoff < 0"), features, log_credits("week_0_micro")
    )
    # Without training data, fall back to last week's usage, a better baseline than a constant.
    forecast = model.predictor(features) if model.weights else features["week_1"]
    return snapshots.filter("cutoff = 0").select(
        "workspace_id",
        to_credits("week_1_micro").alias("last_week_credits"),
        to_credits("week_0_micro").alias("actual_credits"),
        F.expm1(F.greatest(forecast, F.lit(0.0))).alias("forecast_credits"),
    )


def _forecast_features() -> dict[str, Column]:
    weeks = (f"week_{week}" for week in range(1, HISTORY_WEEKS + 1))
    count_cols = (
        "active_days",
        "recent_active_days",
        "days_since_last_use",
        "days_since_first_use",
    )
    return {
        **{period: log_credits(f"{period}_micro") for period in (*weeks, "history")},
        **{name: F.log1p(name) for name in count_cols},
    }
