"""Data quality checks for the impact of orphaned, late and duplicate usage rows on the daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions import explode_range, coalesce_zero
from leadspring.functions.credits import sum_micro_credits, to_credits
from leadspring.functions.times import (
    DAY,
    HOUR,
    WEEK,
    date_after,
    first_period_from,
    to_micros,
    micros_between,
    period_no,
    utc_date,
)
from leadspring.operators.joins import union_all
from leadspring.operators.rows import filter_not_null
from leadspring.plans.leads.usage import read_recent_usage
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.warehouse import Source, read_table, read_usage


def orphan_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Find usage whose workspace or account is missing from its dimension table.

    Orphaned usage produces no leads. Returns one row per missing ID with its total credits, so the
    largest gaps can be fixed first.
    """
    entity_types = ["workspace", "account"]
    join_keys = ["id_kind", "missing_id"]
    usage_by_id = (
        read_table(spark, source, "credit_usage")
        .withColumnsRenamed({f"{entity}_id": entity for entity in entity_types})
        .unpivot(["micro_credits", "created_at"], entity_types, *join_keys)
        .filter("missing_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("actions"),
            to_credits(F.sum("micro_credits")).alias("credits"),
            F.max("created_at").alias("last_used_at"),
        )
    )
    known_ids = union_all(
        read_table(spark, source, f"{entity}s")
        .select(F.lit(entity), f"{entity}_id")
        .toDF(*join_keys)
        for entity in entity_types
    )
    return usage_by_id.join(known_ids.distinct(), join_keys, "left_anti")


def usage_arrival_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Report the daily fraction of usage rows that arrived within an hour, a day and a week.

    Shows how complete the lookback window is when a run starts, and on which days ingestion lagged.
    """
    delay = micros_between("created_at", "received_at")
    arrival_fractions = (
        (F.count_if(delay <= to_micros(duration)) / F.count("*")).alias(
            f"within_{name}"
        )
        for name, duration in {"hour": HOUR, "day": DAY, "week": WEEK}.items()
    )
    max_delay_hours = (F.max(delay) / to_micros(HOUR)).alias("longest_hours")
    return (
        filter_not_null(read_table(spark, source, "credit_usage"), "created_at")
        .groupBy(utc_date("created_at").alias("usage_date"))
        .agg(F.count("*").alias("actions"), *arrival_fractions, max_delay_hours)
    )


def late_usage_misses(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    runs: int = 56,
) -> DataFrame:
    """Find past runs that misclassified a workspace because of late-arriving usage.

    Runs are indexed by day offset from ``rules.as_of``; a row's ``day`` is the last run before it.
    """
    first_run = 1 - runs
    usage = read_usage(spark, source, rules.window_start + first_run * DAY, rules.as_of)
    day = F.col("day")
    arrival_run = first_period_from("received_at", DAY, rules.as_of)
    daily_usage = (
        filter_not_null(usage, "workspace_id")
        .withColumn("day", period_no("created_at", DAY, rules.as_of))
        .groupBy(
            "workspace_id", "day", F.greatest(arrival_run, day + 1).alias("seen_from")
        )
        .agg(sum_micro_credits().alias("micro"), F.count("*").alias("actions"))
    )
    covering_runs = explode_range(
        F.greatest(day + 1, F.lit(first_run)),
        F.least(day + rules.lookback_days, F.lit(0)),
    )
    is_late = F.col("run") < F.col("seen_from")
    totals = (
        daily_usage.repartition("workspace_id")
        .withColumn("run", covering_runs)
        .groupBy("workspace_id", "run")
        .agg(
            sum_micro_credits(F.when(~is_late, F.col("micro"))).alias("seen"),
            sum_micro_credits("micro").alias("final"),
            coalesce_zero(F.sum(F.when(is_late, F.col("actions")))).alias(
                "late_actions"
            ),
        )
    )
    should_pass = F.col("final") > rules.limit
    return totals.filter(should_pass != (F.col("seen") > rules.limit)).select(
        date_after(rules.as_of, "run").alias("run_date"),
        "workspace_id",
        F.when(should_pass, "missed").otherwise("wrongly_passed").alias("verdict"),
        to_credits("seen").alias("seen_credits"),
        to_credits("final").alias("final_credits"),
        "late_actions",
    )


def repeated_usage_impact(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Compare raw and deduplicated usage, flagging workspaces that pass only due to duplicates.

    The daily run does not deduplicate usage. Only workspaces with duplicate rows in the lookback
    window are returned.
    """
    deduplicated_usage = (
        filter_not_null(read_recent_usage(spark, source, rules), "workspace_id")
        .groupBy("usage_id", "workspace_id", "micro_credits")
        .agg(F.count("*").alias("copies"))
    )
    totals = deduplicated_usage.groupBy("workspace_id").agg(
        F.sum(F.col("copies") - 1).alias("surplus_rows"),
        sum_micro_credits(F.col("micro_credits") * F.col("copies")).alias("loaded"),
        sum_micro_credits().alias("once"),
    )
    passes_due_to_duplicates = (F.col("loaded") > rules.limit) & (
        F.col("once") <= rules.limit
    )
    return totals.filter("surplus_rows > 0").select(
        "workspace_id",
        "surplus_rows",
        to_credits("loaded").alias("loaded_credits"),
        to_credits("once").alias("true_credits"),
        passes_due_to_duplicates.alias("passes_by_repeats"),
    )
