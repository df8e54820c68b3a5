"""Upgrade propensity and outreach uplift models for free workspaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions import coalesce_zero
from leadspring.functions.credits import log_credits, to_credits
from leadspring.functions.times import (
    DAY,
    to_micros,
    micros_between,
    period_no,
    period_start,
)
from leadspring.operators.joins import salted_join
from leadspring.operators.regression import LinearModel, fit_log_odds, fit_log_rate
from leadspring.plans.models.history import (
    SNAPSHOT_KEYS,
    aggregate_daily_usage,
    get_free_workspaces,
    upgrade_features,
    build_usage_history,
)
from leadspring.plans.reports.outcomes import get_first_contacts
from leadspring.plans.reports.trial import ARMS, get_trial_outcomes
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.scratch import materialize, materialize_with_metrics
from leadspring.sources.warehouse import Source, has_table, read_table

_MIN_ARM_SIZE = 100
# Strong regularisation would misattribute part of the usage effect to contact.
_UPLIFT_PRIOR = 2


def upgrade_propensity(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    horizon_days: int = 21,
    backtest: bool = True,
) -> DataFrame:
    """Score each free workspace's probability of upgrading within the horizon.

    A logistic regression is trained on the horizon ending at the scoring time. That time is the
    start of the run date or, with ``backtest``, one horizon earlier, so that ``upgraded`` holds the
    observed outcome.
    """
    origin = rules.midnight - horizon_days * DAY if backtest else rules.midnight
    cutoffs = F.lit([-horizon_days, 0])
    daily_usage = aggregate_daily_usage(spark, source, origin, -horizon_days, 0)
    free_workspaces = get_free_workspaces(
        read_table(spark, source, "workspace_changes"), cutoffs, origin, rules
    )
    paid_in_horizon = F.col("paid_at") < period_start(
        F.col("cutoff") + horizon_days, DAY, origin
    )
    snapshots = materialize(
        free_workspaces.join(
            build_usage_history(daily_usage, cutoffs), SNAPSHOT_KEYS, "left"
        ).withColumn("upgraded", F.coalesce(paid_in_horizon, F.lit(False)))
    )
    features = upgrade_features()
    model = fit_log_odds(snapshots.filter("cutoff < 0"), features, F.col("upgraded"))
    return snapshots.filter("cutoff = 0").select(
        "workspace_id",
        to_credits(coalesce_zero("history_micro")).alias("prior_credits"),
        "upgraded",
        (1 / (1 + F.exp(-model.predictor(features)))).alias("score"),
    )


def outreach_uplift(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    horizon_days: int = 14,
    training_weeks: int = 8,
) -> DataFrame:
    """Estimate the uplift in each free workspace's upgrade probability from contacting it now.

    A single model of the daily upgrade rate predicts the probability with and without contact. Its
    ``basis`` is the randomised ``trial`` in ``holdout_arms``, if that has enough workspaces.
    Otherwise it is the observational contact ``history``, which is adjusted only for confounders
    captured by the features.
    """
    model = _fit_on_trial(spark, source, rules, horizon_days)
    snapshots = materialize(
        _build_uplift_snapshots(spark, source, rules, 0 if model else training_weeks)
    )
    basis = "trial" if model else "history"
    model = model or _fit_on_history(snapshots, rules, horizon_days)

    def predict_probability(contacted: bool) -> Column:
        return -F.expm1(
            -F.exp(model.predictor(_uplift_features(F.lit(contacted), rules)))
        )

    return snapshots.filter("cutoff = 0").select(
        "workspace_id",
        F.isnotnull("contacted_at").alias("already_contacted"),
        predict_probability(True).alias("chance_if_contacted"),
        predict_probability(False).alias("chance_if_left_alone"),
        (predict_probability(True) - predict_probability(False)).alias("uplift"),
        F.lit(basis).alias("basis"),
    )


def _fit_on_trial(
    spark: SparkSession, source: Source, rules: OutreachRules, horizon_days: int
) -> LinearModel | None:
    """Fit the uplift model on trial data, using features as of each workspace's assignment day."""
    if not has_table(spark, source, "holdout_arms"):
        return None
    origin = rules.as_of
    horizon_micros = to_micros(horizon_days * DAY)
    assignment_day = period_no("assigned_at", DAY, origin).cast("int")
    trial, stats = materialize_with_metrics(
        get_trial_outcomes(spark, source, rules, horizon_days),
        first_day=F.min(assignment_day),
        smaller_arm=F.least(*(F.count_if(F.col("arm") == arm) for arm in ARMS)),
    )
    if stats["smaller_arm"] < _MIN_ARM_SIZE:
        return None
    daily_usage = aggregate_daily_usage(
        spark, source, origin, stats["first_day"], 0
    ).join(trial, "workspace_id")
    changes = salted_join(
        read_table(spark, source, "workspace_changes"), trial, "workspace_id"
    )
    return fit_log_rate(
        get_free_workspaces(changes, F.array(assignment_day), origin, rules)
        .join(
            build_usage_history(daily_usage, F.array(assignment_day)),
            SNAPSHOT_KEYS,
            "left",
        )
        .join(trial, "workspace_id"),
        _uplift_features(F.col("arm") == "send", rules),
        happened=F.col("upgraded"),
        exposure=F.least(
            micros_between("assigned_at", "paid_at"), F.lit(horizon_micros)
        )
        / horizon_micros,
        prior_examples=_UPLIFT_PRIOR,
    )


def _fit_on_history(
    snapshots: DataFrame, rules: OutreachRules, horizon_days: int
) -> LinearModel:
    """Fit on treated intervals starting at first contact and weekly controls censored at contact."""
    origin = rules.as_of
    cutoff_at = period_start("cutoff", DAY, origin)
    is_contact_day = period_no("contacted_at", DAY, origin).eqNullSafe(F.col("cutoff"))
    # A contact day that falls on a weekly cutoff yields both a treated and a control interval.
    treatment_flags = F.array(
        F.when(is_contact_day, True), F.when(F.col("cutoff") % 7 == 0, False)
    )
    treated = F.col("treated")
    start = F.when(treated, F.col("contacted_at")).otherwise(cutoff_at)
    horizon_end = F.timestamp_micros(
        F.unix_micros(start) + to_micros(horizon_days * DAY)
    )
    end = F.least(
        "paid_at", horizon_end, F.lit(origin), F.when(~treated, F.col("contacted_at"))
    )
    return fit_log_rate(
        snapshots.withColumn(
            "treated", F.explode(F.array_compact(treatment_flags))
        ).filter(start < end),
        _uplift_features(treated, rules),
        happened=end.eqNullSafe(F.col("paid_at")),
        exposure=micros_between(start, end) / to_micros(horizon_days * DAY),
        prior_examples=_UPLIFT_PRIOR,
    )


def _build_uplift_snapshots(
    spark: SparkSession, source: Source, rules: OutreachRules, training_weeks: int
) -> DataFrame:
    """Snapshot free customer workspaces at run time, weekly before it, and on first contact day."""
    origin = rules.as_of
    first_cutoff = -7 * training_weeks
    weekly_cutoffs = F.lit(list(range(first_cutoff, 1, 7)))
    contact_day = period_no("contacted_at", DAY, origin).cast("int")
    contact_cutoff = F.array(
        F.when(contact_day.between(first_cutoff, 0), contact_day).otherwise(0)
    )
    contacts = get_first_contacts(
        read_table(spark, source, "sent_leads"), "workspace_id"
    )
    customers = materialize(
        read_table(spark, source, "workspaces")
        .filter(~F.col("is_internal_workspace"))
        .select("workspace_id")
        .distinct()
        .join(contacts, "workspace_id", "left")
    )
    cutoffs = F.array_union(weekly_cutoffs, contact_cutoff)
    daily_usage = aggregate_daily_usage(spark, source, origin, first_cutoff, 0)
    changes = salted_join(
        read_table(spark, source, "workspace_changes"), customers, "workspace_id"
    )
    return (
        get_free_workspaces(changes, cutoffs, origin, rules)
        .join(
            build_usage_history(daily_usage.join(customers, "workspace_id"), cutoffs),
            SNAPSHOT_KEYS,
            "left",
        )
        .join(customers, "workspace_id")
    )


def _uplift_features(contacted: Column, rules: OutreachRules) -> dict[str, Column]:
    """Build features that let the contact effect vary non-monotonically with recent usage."""
    log_usage_ratio = log_credits("week_1_micro") - log_credits(F.lit(rules.limit))
    indicators = {
        "active": (coalesce_zero("week_1_micro") > 0).cast("int"),
        "over_threshold": (log_usage_ratio > 0).cast("int"),
    }
    modifiers = {"": F.lit(1), "_by_usage": log_usage_ratio}
    modifiers |= {f"_if_{name}": indicator for name, indicator in indicators.items()}
    interactions = {
        f"contacted{suffix}": contacted.cast("int") * term
        for suffix, term in modifiers.items()
    }
    return upgrade_features() | indicators | interactions
