"""Approximate distinct counts, percentiles, heavy hitters and set membership, with error bounds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspring.functions.credits import sum_micro_credits, to_credits
from leadspring.functions.product import is_named_capability
from leadspring.functions.times import utc_date, utc_week_start
from leadspring.operators.bloom import build_bloom_filter, probe_bloom_filter
from leadspring.operators.rows import filter_not_null
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.scratch import get_work_folder
from leadspring.sources.tables import renew
from leadspring.sources.warehouse import Source, read_table

# 2 ** 14 registers give a standard error of 0.8% in at most 16 kB per sketch.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Pre-merge sketches in this many groups, so no task receives a sketch from every input split.
_MERGE_GROUPS = 512
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_account_sketches(usage: DataFrame) -> DataFrame:
    """Return the action count and a HyperLogLog sketch of the accounts per date and capability."""
    return (
        filter_not_null(usage, "account_id", "capability", "created_at")
        .groupBy(utc_date("created_at").alias("usage_date"), "capability")
        .agg(
            F.count("*").alias("actions"),
            # Hash the ID first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("account_id"), _HLL_PRECISION).alias("summary"),
        )
    )


def approx_active_accounts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate daily and rolling 7-day active accounts per capability from persisted sketches.

    For any other date range, run ``hll_sketch_estimate(hll_union_agg(summary))`` on the same table.
    """
    sketches = daily_account_sketches(read_table(spark, source, "credit_usage"))
    sketches = renew(
        get_work_folder(spark, output, "active-accounts") / "summaries", sketches
    )
    week_window = (
        Window.partitionBy("capability")
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "usage_date",
        "capability",
        "actions",
        F.hll_sketch_estimate("summary").alias("daily_accounts"),
        F.hll_sketch_estimate(F.hll_union_agg("summary").over(week_window)).alias(
            "weekly_accounts"
        ),
    )


def approx_credit_percentiles(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate percentiles of weekly credits per workspace, for comparison with the threshold.

    Both counts are exact. Each percentile is an actual workspace total, with a rank error of at
    most 0.05% of the week's workspaces.
    """
    estimates = F.percentile_approx(
        "micro", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        filter_not_null(
            read_table(spark, source, "credit_usage"), "workspace_id", "created_at"
        )
        .groupBy(utc_week_start("created_at").alias("week_start"), "workspace_id")
        .agg(sum_micro_credits().alias("micro"))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("workspaces"),
            F.count_if(F.col("micro") > rules.limit).alias("over_threshold"),
            *(
                to_credits(estimates[i]).alias(name)
                for i, name in enumerate(_PERCENTILES)
            ),
        )
    )


def approx_heavy_workspaces(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    share: float = 0.01,
) -> DataFrame:
    """Find the workspaces that account for at least ``share`` of a named capability's actions.

    Each task keeps one frequent-items sketch per capability, and only the sketches are shuffled.
    Their error is below ``share / 10``, so a reporting threshold of ``0.75 * share`` gives no false
    negatives and no false positives below ``share / 2``.
    """
    report_threshold = 0.75 * share
    max_items_tracked = F.lit(math.ceil(40 / share))
    k = F.lit(math.ceil(2 / share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("workspace_id"), max_items_tracked
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    top_k = F.call_function("approx_top_k_estimate", merged, k)
    return (
        filter_not_null(read_table(spark, source, "credit_usage"), "workspace_id")
        .filter(is_named_capability(rules))
        .groupBy("capability", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.count("*").alias("actions"), sketch.alias("sketch"))
        .groupBy("capability")
        .agg(F.sum("actions").alias("capability_actions"), top_k.alias("top"))
        .select("capability", "capability_actions", F.inline("top"))
        .filter(F.col("count") >= F.col("capability_actions") * report_threshold)
        .select(
            "capability",
            F.col("item").alias("workspace_id"),
            "capability_actions",
            F.col("count").alias("estimated_actions"),
        )
    )


def approx_do_not_contact(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish a Bloom filter of the accounts in ``sent_leads`` and check all accounts against it.

    Other senders can use it as a suppression list without receiving the account IDs. At 2.5 bytes
    per account, the filter has no false negatives and a false positive rate of about 1 in 500.
    """
    sent_accounts = filter_not_null(
        read_table(spark, source, "sent_leads"), "account_id"
    ).select("account_id")
    bloom_filter = build_bloom_filter(
        sent_accounts, "account_id", capacity=sent_accounts.distinct().count()
    )
    bloom_filter = renew(
        get_work_folder(spark, output, "do-not-contact") / "summary", bloom_filter
    )
    accounts = filter_not_null(read_table(spark, source, "accounts"), "account_id")
    return probe_bloom_filter(
        accounts.select("account_id").distinct(),
        "account_id",
        bloom_filter,
        "maybe_sent",
    )
