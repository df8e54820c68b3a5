"""Derive current state and plan history from the workspace change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.product import is_free_plan, is_paid_plan
from leadspring.operators.joins import flag_matches
from leadspring.operators.periods import to_periods
from leadspring.operators.rows import first_per_key, last_per_key, filter_not_null
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.schemas import WORKSPACES
from leadspring.sources.scratch import materialize_with_count, get_work_folder
from leadspring.sources.tables import DELETED, KeyedTable, renew
from leadspring.sources.warehouse import Source, read_table

_CHANGE_LOG_COLUMNS = ("plan_name", "billable_accounts")


def get_latest_changes(changes: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest change per workspace, breaking ties by the highest ``change_id``."""
    return last_per_key(
        changes, ["workspace_id"], ["changed_at", "change_id"], *aggregates
    )


def build_plan_history(changes: DataFrame) -> DataFrame:
    """Return one row per workspace and timestamp with the lowercased plan, or null if deleted."""
    plan = F.when(~F.col("is_deleted"), F.lower("plan_name"))
    states = changes.select(
        "workspace_id", "changed_at", "change_id", plan.alias("plan_name"), "is_deleted"
    )
    return last_per_key(states, ["workspace_id", "changed_at"], ["change_id"]).drop(
        "change_id"
    )


def deduplicate_workspaces(workspaces: DataFrame) -> DataFrame:
    """Keep the first row per workspace when sorted in column order, with nulls last."""
    sort_keys = [key for name in WORKSPACES.names[1:] for key in (F.isnull(name), name)]
    return first_per_key(
        filter_not_null(workspaces, "workspace_id"), ["workspace_id"], sort_keys
    )


def build_workspace_upserts(
    workspaces: DataFrame, changes: DataFrame, rules: OutreachRules
) -> DataFrame:
    """Return the inserts, updates and deletes that sync ``workspaces`` with the change log."""
    existing = workspaces.withColumn("stored", F.struct(*_CHANGE_LOG_COLUMNS)).drop(
        *_CHANGE_LOG_COLUMNS
    )
    has_changed = ~F.struct(*_CHANGE_LOG_COLUMNS).eqNullSafe(F.col("stored"))
    return (
        get_latest_changes(changes)
        .join(existing, "workspace_id", "left")
        .filter(
            F.when(F.col("is_deleted"), F.isnotnull("stored")).otherwise(has_changed)
        )
        .select(
            *WORKSPACES.names,
            F.col("is_deleted").alias(DELETED),
            (is_free_plan(rules, "stored.plan_name") & is_paid_plan()).alias(
                "became_paid"
            ),
        )
    )


def workspace_snapshot_merge(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Merge the change log into a working copy of the stale workspace table and return the copy.

    ``became_paid`` flags workspaces that this merge moved from the free plan to a paid plan.
    With the stale table, they would still have been targeted for outreach.
    """
    folder = get_work_folder(spark, output, "workspace-merge")
    table = KeyedTable(folder / "workspaces", WORKSPACES, ["workspace_id"])
    table.merge(0, deduplicate_workspaces(read_table(spark, source, "workspaces")))
    changes = read_table(spark, source, "workspace_changes")
    version = table.next_version()
    upserts, row_count = materialize_with_count(
        build_workspace_upserts(table.read(version), changes, rules)
    )
    if row_count:
        table.merge_next(version, upserts)
    return flag_matches(
        table.read(), upserts.filter("became_paid"), "workspace_id", "became_paid"
    )


def workspace_plan_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each workspace's plan history as contiguous validity periods (SCD Type 2).

    The workspace table holds only the current plan, so historical reports join to these periods.
    A seat count change alone does not start a period, and the latest period is open-ended.
    """
    states = build_plan_history(read_table(spark, source, "workspace_changes"))
    history = to_periods(
        states, "workspace_id", "changed_at", ["plan_name", "is_deleted"]
    )
    return renew(
        get_work_folder(spark, output, "plan-history") / "plan_history", history
    )
