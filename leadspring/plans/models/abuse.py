"""Detect likely bots and accounts that farm free credits.

The score is built from interpretable signals. Each scales linearly from 0 at its ``ordinary``
threshold to its full weight at its ``blatant`` threshold. If staff reviews are available, two more
signals are trained on the verdicts to catch subtler cases. Signals combine as independent
probabilities (noisy-OR), so one strong signal or several weak ones can flag an account.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions import coalesce_zero
from leadspring.functions.contacts import normalize_email
from leadspring.functions.credits import (
    log_credits,
    sum_micro_credits,
    to_credits,
    sum_micro_credits_wide,
)
from leadspring.functions.product import is_free_plan
from leadspring.functions.times import EPOCH_MONDAY, DAY, HOUR, MINUTE, WEEK, period_no
from leadspring.operators.graphs import with_component_totals
from leadspring.operators.joins import semi_join
from leadspring.operators.regression import fit_log_odds
from leadspring.operators.rows import last_per_key, filter_not_null
from leadspring.plans.leads.usage import aggregate_user_usage
from leadspring.plans.networks.people import extract_contact_links
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.scratch import materialize, materialize_with_metrics
from leadspring.sources.warehouse import Source, has_table, read_table


class Signal(NamedTuple):
    measure: str
    ordinary: float
    blatant: float
    weight: float

    def strength(self) -> Column:
        scaled = (coalesce_zero(self.measure) - self.ordinary) / (
            self.blatant - self.ordinary
        )
        return F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)) * self.weight


# High volume also indicates a good lead, so it cannot flag an account on its own. Shared contact
# details are normal in an office, so they are scored only by the number of drained free workspaces.
SIGNALS = {
    "never_sleeps": Signal("longest_day_hours", ordinary=14, blatant=22, weight=0.6),
    "never_pauses": Signal("busiest_hour_minutes", ordinary=40, blatant=58, weight=0.4),
    "clockwork": Signal("regularity", ordinary=0.5, blatant=0.9, weight=0.7),
    "extreme_volume": Signal("volume_deviation", ordinary=2, blatant=4, weight=0.4),
    "many_free_workspaces": Signal(
        "free_workspaces", ordinary=4, blatant=12, weight=0.6
    ),
    "shared_contact": Signal("drained_workspaces", ordinary=2, blatant=7, weight=0.7),
}
_MIN_REPORTED_SIGNAL = 0.1
_MIN_HOURS_FOR_REGULARITY = 12
_TIME_SHARES = ("night_share", "weekend_share", "off_hours_share")


def compute_timing_metrics(usage: DataFrame) -> DataFrame:
    """Compute each account's activity timing (UTC), duration, density and regularity.

    Active minutes are stored as one bitmask per hour. Duplicate rows do not affect the result, and
    the number of masks is bounded by the time range rather than the account's action count.
    """
    minute = F.pmod(period_no("created_at", MINUTE), F.lit(60)).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), minute))
    minutes = F.col("minutes")
    hour_of_week = F.pmod("hour", F.lit(WEEK // HOUR))
    is_night = hour_of_week % 24 < 6
    is_weekend = hour_of_week >= 5 * 24
    period_flags = dict(
        zip(_TIME_SHARES, (is_night, is_weekend, is_night | is_weekend), strict=True)
    )
    daily_activity = (
        filter_not_null(usage, "account_id", "created_at")
        .groupBy(
            "account_id", period_no("created_at", HOUR, EPOCH_MONDAY).alias("hour")
        )
        .agg(F.bit_count(mask).alias("minutes"))
        .repartition("account_id")
        .groupBy("account_id", F.floor(F.col("hour") / (DAY / HOUR)))
        .agg(
            F.count("*").alias("hours"),
            F.max(minutes).alias("most"),
            F.sum(minutes).alias("minutes"),
            F.sum(minutes * minutes).alias("squares"),
            *(
                F.sum(minutes * flag.cast("int")).alias(name)
                for name, flag in period_flags.items()
            ),
        )
    )
    # Variance-to-mean ratio of active minutes per hour: 0 for a fixed schedule, above 1 for humans.
    dispersion = F.sum("squares") / F.sum(minutes) - F.sum(minutes) / F.sum("hours")
    has_enough_hours = F.sum("hours") >= _MIN_HOURS_FOR_REGULARITY
    # Sparse activity also has low variance, so only sustained activity is scored.
    is_sustained = F.sum("hours") / F.count("*") >= _MIN_HOURS_FOR_REGULARITY / 2
    regularity = F.when(
        has_enough_hours & is_sustained, F.greatest(1 - dispersion, F.lit(0.0))
    )
    return daily_activity.groupBy("account_id").agg(
        F.max("hours").alias("longest_day_hours"),
        F.max("most").alias("busiest_hour_minutes"),
        regularity.alias("regularity"),
        F.sum(minutes).alias("active_minutes"),
        *((F.sum(name) / F.sum(minutes)).alias(name) for name in _TIME_SHARES),
    )


def compute_linked_account_metrics(
    accounts: DataFrame, volumes: DataFrame, rules: OutreachRules
) -> DataFrame:
    """Count the accounts linked to each by shared emails and phones, and total their free usage.

    Connected components catch farms that never share one contact detail across more than two
    accounts. An account's main free workspace counts as drained if the account's free credit usage
    exceeds the threshold.
    """
    nodes = filter_not_null(accounts, "account_id").select("account_id").distinct()
    drained_workspace = F.when(
        F.col("free_micro") > rules.limit, F.col("main_workspace")
    )
    return with_component_totals(
        nodes.join(volumes, "account_id", "left").withColumnRenamed(
            "account_id", "node"
        ),
        extract_contact_links(accounts, normalize_email()).toDF("node", "link"),
        (F.count("*") - 1).alias("linked_accounts"),
        F.count("free_micro").alias("linked_free_users"),
        to_credits(sum_micro_credits_wide("free_micro")).alias("linked_credits"),
        F.count_distinct(drained_workspace).alias("drained_workspaces"),
    ).withColumnRenamed("node", "account_id")


def compute_free_usage_metrics(
    usage: DataFrame, workspaces: DataFrame, rules: OutreachRules
) -> DataFrame:
    """Compute each account's free workspace count, free credit usage and its log-scale deviation."""
    user_usage = aggregate_user_usage(filter_not_null(usage, "account_id"))
    free_usage = semi_join(
        user_usage, workspaces.filter(is_free_plan(rules)), "workspace_id"
    )
    volumes = free_usage.groupBy("account_id").agg(
        F.count("*").alias("free_workspaces"),
        sum_micro_credits("user_micro").alias("free_micro"),
        F.max(F.struct("user_micro", "workspace_id"))["workspace_id"].alias(
            "main_workspace"
        ),
    )
    log_volume = log_credits("free_micro")
    volumes, stats = materialize_with_metrics(
        volumes, mean=F.avg(log_volume), spread=F.stddev(log_volume)
    )
    deviation = (log_volume - F.lit(stats["mean"])) / max(stats["spread"] or 0.0, 1.0)
    return volumes.withColumn("volume_deviation", F.round(deviation, 6))


def fit_abuse_signals(
    metrics: DataFrame, reviews: DataFrame, rules: OutreachRules
) -> dict[str, Column]:
    """Fit bot and farm classifiers on each account's latest verdict and return their probabilities."""
    is_decided = F.col("verdict").isin("bot", "farm", "cleared")
    prior_reviews = reviews.filter(is_decided & (F.col("reviewed_at") < rules.as_of))
    verdicts = last_per_key(prior_reviews, ["account_id"], ["reviewed_at", "review_id"])
    training_data = materialize(metrics.join(verdicts, "account_id"))
    signals = {}
    for verdict, features in (("bot", _bot_features()), ("farm", _farm_features())):
        model = fit_log_odds(
            training_data, features, F.col("verdict") == verdict, prior_examples=1
        )
        if model.weights:
            signals[f"like_reviewed_{verdict}s"] = 1 / (
                1 + F.exp(-model.predictor(features))
            )
    return signals


def _bot_features() -> dict[str, Column]:
    count_cols = "active_minutes", "longest_day_hours", "busiest_hour_minutes"
    return {
        **{name: F.log1p(name) for name in count_cols},
        **{name: F.col(name) for name in (*_TIME_SHARES, "regularity")},
        "minutes_squared": F.log1p("active_minutes") ** 2,
    }


def _farm_features() -> dict[str, Column]:
    is_pooled = (F.col("linked_free_users") > 1).cast("int")
    pooled_credits = is_pooled * F.log1p(F.greatest("linked_credits", F.lit(0.0)))
    count_cols = "linked_accounts", "linked_free_users", "drained_workspaces"
    return {
        **{name: F.log1p(name) for name in count_cols},
        "is_pooled": is_pooled,
        "pooled_credits": pooled_credits,
    }


def free_credit_abuse_detection(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    suspect_from: float = 0.5,
    signals: Mapping[str, Signal] = SIGNALS,
) -> DataFrame:
    """Score each user of free workspaces from 0 to 1 for abuse, with reasons and metrics.

    Bots and farms easily exceed the usage threshold but never convert, so accounts flagged
    ``is_suspect`` should be excluded from outreach. Training uses only reviews from before the run.
    """
    usage = read_table(spark, source, "credit_usage")
    volumes = compute_free_usage_metrics(
        usage, read_table(spark, source, "workspaces"), rules
    )
    linked_metrics = compute_linked_account_metrics(
        read_table(spark, source, "accounts"), volumes, rules
    )
    metrics = materialize(
        volumes.join(compute_timing_metrics(usage), "account_id", "left")
        .join(linked_metrics, "account_id", "left")
        .withColumn("free_credits", to_credits("free_micro"))
        .drop("free_micro", "main_workspace")
        .fillna(0)
    )
    strengths = {name: signal.strength() for name, signal in signals.items()}
    if has_table(spark, source, "abuse_reviews"):
        strengths |= fit_abuse_signals(
            metrics, read_table(spark, source, "abuse_reviews"), rules
        )
    score = 1 - math.prod(1 - strength for strength in strengths.values())
    reasons = (
        F.when(strength >= _MIN_REPORTED_SIGNAL, name)
        for name, strength in strengths.items()
    )
    return metrics.select(
        "account_id",
        score.alias("abuse_score"),
        (score >= suspect_from).alias("is_suspect"),
        F.concat_ws(",", *reasons).alias("reasons"),
        *metrics.drop("account_id").columns,
    )
