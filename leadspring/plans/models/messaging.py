"""Account segmentation and capability recommendations for targeted messaging."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.product import is_named_capability
from leadspring.functions.times import DAY
from leadspring.operators.kmeans import cluster_shares
from leadspring.operators.rows import filter_not_null
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.scratch import materialize
from leadspring.sources.warehouse import Source, read_table


def _read_named_capability_usage(
    spark: SparkSession, source: Source, rules: OutreachRules
) -> DataFrame:
    usage = filter_not_null(read_table(spark, source, "credit_usage"), "account_id")
    return usage.filter(is_named_capability(rules))


def _actions_by_capability(rules: OutreachRules, condition: Column) -> Column:
    """Return an array with the count of rows matching ``condition`` for each named capability."""
    capability = F.col("capability")
    return F.array(
        *(
            F.count_if(condition & (capability == name))
            for name in rules.capability_names
        )
    )


def usage_segments(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    segments: int = 5,
    fewest_actions: int = 10,
) -> DataFrame:
    """Cluster accounts into segments by their share of actions per named capability.

    Each segment can then get its own message. ``distance`` is measured from the account's action
    shares to its segment's centroid. Accounts with fewer than ``fewest_actions`` are excluded.
    """
    share_cols = [f"{prefix}_share" for _, prefix in rules.capabilities]
    profiles = (
        _read_named_capability_usage(spark, source, rules)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("actions"),
            _actions_by_capability(rules, F.lit(True)).alias("mix"),
        )
        .filter(F.col("actions") >= fewest_actions)
        .withColumns(
            {
                name: F.col("mix")[i] / F.col("actions")
                for i, name in enumerate(share_cols)
            }
        )
        .drop("mix")
    )
    clustered = cluster_shares(materialize(profiles), share_cols, segments)
    return clustered.select(
        "account_id", "actions", F.col("cluster").alias("segment"), "distance"
    )


def next_capability_recommendation(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    choices: int = 3,
    held_out_days: int = 14,
) -> DataFrame:
    """Recommend to each account the untried capabilities that similar accounts use most.

    Candidates are scored by their affinity to each capability the account uses, weighted by its
    action counts. The last ``held_out_days`` full days and the run date are held out from training,
    so that ``adopted`` holds the observed outcome.
    """
    in_history = F.col("created_at") < rules.midnight - held_out_days * DAY
    accounts = materialize(
        filter_not_null(
            _read_named_capability_usage(spark, source, rules), "created_at"
        )
        .groupBy("account_id")
        .agg(
            F.count_if(in_history).alias("actions"),
            _actions_by_capability(rules, in_history).alias("before"),
            _actions_by_capability(rules, ~in_history).alias("after"),
        )
        .filter("actions > 0")
    )
    affinity = _compute_affinity_matrix(accounts, len(rules.capabilities))

    def build_candidate(index: int, name: str) -> Column:
        weights = enumerate(affinity[:, index].tolist())
        score = F.expr(
            " + ".join(f"before[{i}] * {weight!r}D" for i, weight in weights)
        )
        adopted = F.col("after")[index] > 0
        candidate = F.struct(
            (-score).alias("rank"),
            F.lit(name).alias("capability"),
            adopted.alias("adopted"),
        )
        return F.when(F.col("before")[index] == 0, candidate)

    candidates = (
        build_candidate(index, name)
        for index, name in enumerate(rules.capability_names)
    )
    untried = F.array_compact(F.array(*candidates))
    top_candidates = F.posexplode(F.slice(F.sort_array(untried), 1, choices)).alias(
        "place", "offer"
    )
    return accounts.select("account_id", top_candidates).select(
        "account_id",
        (F.col("place") + 1).alias("choice_no"),
        "offer.capability",
        "offer.adopted",
    )


def _compute_affinity_matrix(accounts: DataFrame, size: int) -> np.ndarray:
    """Return a matrix whose row ``i`` averages action shares, weighted by use of capability ``i``."""
    weight = F.col("uses") / F.col("actions")
    mean_shares = F.array(
        *(F.sum(F.col("before")[i] * weight) / F.sum("uses") for i in range(size))
    )
    usage_counts = accounts.select(
        "*", F.posexplode("before").alias("used", "uses")
    ).filter("uses > 0")
    affinity = np.zeros((size, size))
    for index, shares in usage_counts.groupBy("used").agg(mean_shares).collect():
        affinity[index] = shares
    # Round so that floating-point error from summation order cannot break ties.
    return affinity.round(9)
