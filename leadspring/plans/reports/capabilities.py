"""Reports on capability usage by plan and co-usage between capabilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspring.functions.credits import total_credits
from leadspring.functions.product import (
    capability_index,
    capability_name,
    is_named_capability,
)
from leadspring.operators.periods import sum_by_state
from leadspring.operators.rows import filter_not_null
from leadspring.plans.loading.changes import build_plan_history
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.warehouse import Source, read_table

# Aggregation levels of the cube over plan and capability, indexed by grouping ID.
_LEVELS = ["both", "plan", "capability", "total"]


def credits_by_plan_capability(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate usage by point-in-time plan and capability, with subtotals.

    Grouping by current plan would hide the free-plan cost of users who have since upgraded.
    ``grouped_by`` distinguishes a subtotal from a group whose plan or capability is null.
    """
    plan_history = build_plan_history(read_table(spark, source, "workspace_changes"))
    plan_history = plan_history.withColumnRenamed("changed_at", "created_at")
    usage = read_table(spark, source, "credit_usage").selectExpr(
        "workspace_id",
        "created_at",
        "capability",
        "micro_credits AS micro",
        "1 AS actions",
    )
    return (
        sum_by_state(
            usage,
            plan_history,
            "workspace_id",
            "created_at",
            "plan_name",
            ["micro", "actions"],
        )
        .cube("plan_name", "capability")
        .agg(
            F.get(F.lit(_LEVELS), F.grouping_id().cast("int")).alias("grouped_by"),
            total_credits("micro").alias("credits"),
            F.sum("actions").alias("actions"),
            F.count_distinct("workspace_id").alias("workspaces"),
        )
        .select(
            "grouped_by", "plan_name", "capability", "credits", "actions", "workspaces"
        )
    )


def capability_co_usage(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Compute confidence and lift for pairs of named capabilities used by the same accounts.

    Accounts are first counted by a bitmask of the capabilities they use. Later steps process only
    those few hundred bitmasks, regardless of input size.
    """

    def to_bitmask(index: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), index)

    bitmask_counts = (
        filter_not_null(read_table(spark, source, "credit_usage"), "account_id")
        .filter(is_named_capability(rules))
        .groupBy("account_id")
        .agg(F.bit_or(to_bitmask(capability_index(rules))).alias("used"))
        .groupBy("used")
        .count()
    )
    # Add a wildcard to every capability set so one aggregation yields both totals and pair counts.
    wildcard_index = len(rules.capabilities)
    capability_indices = F.filter(
        F.sequence(F.lit(0), F.lit(wildcard_index)),
        lambda index: (index == wildcard_index) | (F.bit_get("used", index) == 1),
    )
    a = F.col("a")
    b = F.col("b")
    pair_count = F.col("both_accounts")

    def partition_max_if(
        partition_col: str, condition: Column, value: Column
    ) -> Column:
        return F.max(F.when(condition, value)).over(Window.partitionBy(partition_col))

    return (
        bitmask_counts.withColumn("a", F.explode(capability_indices))
        .withColumn("b", F.explode(capability_indices))
        .groupBy(a, b)
        .agg(F.sum("count").alias("both_accounts"))
        .withColumn(
            "confidence",
            pair_count / partition_max_if("a", b == wildcard_index, pair_count),
        )
        .withColumn(
            "lift",
            F.col("confidence")
            / partition_max_if("b", a == wildcard_index, F.col("confidence")),
        )
        .filter((a != b) & (F.greatest(a, b) < wildcard_index))
        .select(
            capability_name(rules, a).alias("capability_a"),
            capability_name(rules, b).alias("capability_b"),
            "both_accounts",
            "confidence",
            "lift",
        )
    )
