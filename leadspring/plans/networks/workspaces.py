"""Graph analysis of workspaces and the accounts that have ever been active in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.credits import (
    sum_micro_credits,
    total_credits,
    sum_micro_credits_wide,
)
from leadspring.functions.product import is_paid_plan
from leadspring.operators.graphs import (
    find_nearest_origins,
    page_rank,
    with_component_totals,
)
from leadspring.operators.rows import filter_not_null
from leadspring.plans.leads.usage import USER_KEYS, is_recent
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.scratch import materialize
from leadspring.sources.warehouse import Source, read_table

_GRAPH_COLUMN_MAPPING = {"workspace_id": "node", "account_id": "link"}


def workspace_networks(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Group workspaces that share users into connected components and total their recent credits.

    Flags components that exceed the threshold although none of their workspaces does, since the
    daily run misses teams whose usage is split this way. Each component is identified by its
    smallest workspace id.
    """
    user_credits = materialize(
        filter_not_null(read_table(spark, source, "credit_usage"), "workspace_id")
        .groupBy(*USER_KEYS)
        .agg(
            sum_micro_credits(F.when(is_recent(rules), F.col("micro_credits"))).alias(
                "micro"
            )
        )
        .withColumnsRenamed(_GRAPH_COLUMN_MAPPING)
    )
    only_total_exceeds_limit = (sum_micro_credits_wide("micro") > rules.limit) & (
        F.max("micro") <= rules.limit
    )
    return with_component_totals(
        user_credits.groupBy("node").agg(F.sum("micro").alias("micro")),
        filter_not_null(user_credits, "link").select("node", "link"),
        F.min("node").alias("network_id"),
        F.count("*").alias("network_size"),
        total_credits("micro").alias("network_credits"),
        only_total_exceeds_limit.alias("passes_only_together"),
    ).withColumnRenamed("node", "workspace_id")


def hops_to_paid_workspace(spark: SparkSession, source: Source) -> DataFrame:
    """Find each unpaid workspace's shortest path to a paid workspace through shared users.

    The path is a route for a warm introduction. ``hops`` and ``nearest_paid_id`` are null if no
    paid workspace is reachable.
    """
    usage = filter_not_null(read_table(spark, source, "credit_usage"), "workspace_id")
    edges = materialize(
        usage.select(*USER_KEYS).distinct().withColumnsRenamed(_GRAPH_COLUMN_MAPPING)
    )
    paid_workspaces = filter_not_null(
        read_table(spark, source, "workspaces"), "workspace_id"
    ).filter(is_paid_plan())
    paid_workspaces = paid_workspaces.select(
        F.col("workspace_id").alias("node")
    ).distinct()
    return (
        edges.select("node")
        .distinct()
        .join(
            find_nearest_origins(filter_not_null(edges, "link"), paid_workspaces),
            "node",
            "left",
        )
        .filter("hops IS NULL OR hops > 0")
        .select(
            F.col("node").alias("workspace_id"),
            "hops",
            F.col("origin").alias("nearest_paid_id"),
        )
    )


def account_influence(
    spark: SparkSession, source: Source, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Score accounts by PageRank on the account-workspace graph, weighted by distinct usage events.

    Accounts that are active in many busy workspaces score highest and are worth contacting first.
    ``tolerance`` bounds the relative error of every score.
    """
    usage = filter_not_null(read_table(spark, source, "credit_usage"), *USER_KEYS)
    weighted_edges = usage.groupBy("account_id", "workspace_id").agg(
        F.count_distinct("usage_id")
    )
    ranks = page_rank(weighted_edges.toDF("node", "link", "weight"), damping, tolerance)
    return ranks.toDF("account_id", "workspaces", "influence")
