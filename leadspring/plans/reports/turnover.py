"""Report changes to the candidate list since a previous run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.credits import sum_micro_credits, to_credits
from leadspring.functions.times import DAY
from leadspring.operators.joins import semi_join, skew_join
from leadspring.operators.rows import filter_not_null, shared
from leadspring.plans.leads.eligibility import eligible_accounts, eligible_workspaces
from leadspring.plans.leads.usage import USER_KEYS, is_recent
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.warehouse import Source, read_usage


def candidate_turnover(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    days_ago: int = 1,
) -> DataFrame:
    """List users who entered or left the candidate list since the run ``days_ago``, with the cause.

    The previous run includes only usage received by its run time. The ``cause`` is ``workspace``
    if the workspace crossed the threshold between the runs, and ``user`` if the change is due only
    to the user's own usage.
    """
    previous_run_at = rules.as_of - days_ago * DAY
    usage = read_usage(spark, source, previous_run_at - rules.lookback, rules.until)
    run_filters = {
        "before": F.col("received_at") <= previous_run_at,
        "now": is_recent(rules),
    }
    micro_credits = F.col("micro_credits")
    users = shared(
        filter_not_null(usage, "workspace_id")
        .groupBy(*USER_KEYS)
        .agg(
            *(
                sum_micro_credits(F.when(condition, micro_credits)).alias(run)
                for run, condition in run_filters.items()
            )
        )
    )
    workspaces = (
        users.groupBy("workspace_id")
        .agg(*((F.sum(run) > rules.limit).alias(f"heavy_{run}") for run in run_filters))
        .filter("heavy_before OR heavy_now")
        .join(eligible_workspaces(spark, source, rules, details=()), "workspace_id")
    )

    def qualifies(run: str) -> Column:
        return F.col(f"heavy_{run}") & (F.col(run) > 0)

    changed_users = skew_join(
        filter_not_null(users, "account_id"), workspaces, "workspace_id"
    )
    changed_users = changed_users.filter(qualifies("before") != qualifies("now"))
    accounts = eligible_accounts(spark, source, rules, details=())
    return semi_join(changed_users, accounts, "account_id").select(
        *USER_KEYS,
        F.when(qualifies("now"), "entered").otherwise("left").alias("movement"),
        F.when(F.expr("heavy_before = heavy_now"), "user")
        .otherwise("workspace")
        .alias("cause"),
        to_credits("before").alias("credits_before"),
        to_credits("now").alias("credits_now"),
    )
