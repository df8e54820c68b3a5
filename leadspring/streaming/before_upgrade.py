"""Aggregate workspace usage in the hours before an upgrade to a paid plan.

A stream-stream join is unsuitable: it emits a plan change with no usage only after the watermark
passes, and holds all of a workspace's rows in one task. Instead, both sides are stored, and each
batch recomputes totals for the plan changes that are new or affected by new usage.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions import coalesce_zero
from leadspring.functions.credits import sum_micro_credits, to_credits
from leadspring.functions.product import is_paid_change
from leadspring.functions.times import (
    HOUR,
    MICROSECOND,
    WEEK,
    period_no,
    shift_timestamp,
    utc_week_start,
)
from leadspring.operators.joins import semi_join, salted_join, skew_join, union_all
from leadspring.operators.rows import filter_not_null
from leadspring.operators.running import RunningAggregate, with_running_aggregates
from leadspring.sources.scratch import materialize, get_work_folder
from leadspring.sources.tables import KeyedTable
from leadspring.sources.warehouse import Source
from leadspring.streaming.batches import CATCH_UP, Pace, weekly_partition_spec

_RESULT_SCHEMA = (
    "change_id bigint, workspace_id string, changed_at timestamp, actions bigint, "
    "credits double, last_capability string"
)
_CHANGE_KEYS = ["workspace_id", "changed_at"]


def stream_usage_before_upgrade(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    lead_hours: int = 24,
) -> DataFrame:
    """Maintain a table of paid-plan changes with the workspace's usage in the hours before each.

    The table shows what drives conversion. Either side may arrive first, and a change with no
    usage gets zero totals.
    """
    folder = get_work_folder(spark, output, "before-upgrade")
    lookback = lead_hours * HOUR
    folder.reserve_for(f"usage in the {lead_hours} hours before upgrades")
    usage = filter_not_null(
        pace.read(spark, source, "credit_usage"), "workspace_id", "created_at"
    )
    usage = usage.drop("account_id", "received_at")
    changes = pace.read(spark, source, "workspace_changes").filter(is_paid_change())
    changes = changes.select("change_id", *_CHANGE_KEYS)
    usage_log = KeyedTable(
        folder / "usage", usage.schema, partition_by=weekly_partition_spec("created_at")
    )
    result_folder = folder / "usage_before_upgrade"
    result_table = KeyedTable(
        result_folder,
        _RESULT_SCHEMA,
        ["change_id"],
        weekly_partition_spec("changed_at"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Log usage as is. Only the small subset that precedes a plan change is deduplicated.
        new_usage = filter_not_null(batch_df, "usage_id")
        usage_log.merge(batch_id, new_usage)
        affected = [filter_not_null(batch_df, "change_id")]
        if batch_id:
            existing = result_table.read(
                batch_id, _get_weeks_in_range(new_usage, "created_at", lookback)
            )
            existing = _explode_lookback_periods(existing, lookback)
            periods = _with_period(new_usage, lookback)
            affected.append(semi_join(existing, periods, "workspace_id", "period"))
        affected = materialize(union_all(affected).select(*changes.columns).distinct())
        lookback_usage = usage_log.read(
            batch_id + 1, _get_weeks_in_range(affected, "changed_at", -lookback)
        )
        result_table.merge(
            batch_id, with_prior_usage(affected, lookback_usage, lookback)
        )

    pace.run(union_all([usage, changes]), folder, process_batch)
    return result_table.read()


def with_prior_usage(
    changes: DataFrame, usage: DataFrame, lookback: timedelta
) -> DataFrame:
    """Add the workspace's deduplicated usage totals for the ``lookback`` window before each change.

    Totals are differences of running totals, which avoids a range join between changes and usage.
    """
    periods = (
        _explode_lookback_periods(changes, lookback)
        .select("workspace_id", "period")
        .distinct()
    )
    usage_by_time = materialize(
        salted_join(_with_period(usage, lookback), periods, periods.columns)
        .distinct()
        .groupBy("workspace_id", F.col("created_at").alias("moment"))
        .agg(
            F.count("*").alias("actions"),
            sum_micro_credits().alias("micro"),
            F.max(F.struct("created_at", "usage_id", "capability")).alias("latest"),
        )
    )
    change_times = changes.select(_CHANGE_KEYS).distinct()
    boundaries = (
        change_times.withColumns(
            {"sign": F.lit(sign), "moment": shift_timestamp("changed_at", -offset)}
        )
        for sign, offset in ((1, MICROSECOND), (-1, lookback + MICROSECOND))
    )
    aggregates = {
        "actions": RunningAggregate(F.sum, "actions"),
        "micro": RunningAggregate(F.sum, "micro"),
        "latest": RunningAggregate(F.max, "latest"),
    }
    timeline = with_running_aggregates(
        union_all([usage_by_time, *boundaries]), ["workspace_id"], "moment", aggregates
    )
    action_count = coalesce_zero(F.sum(F.col("sign") * F.col("actions")))
    totals = (
        filter_not_null(timeline, "sign")
        .groupBy(_CHANGE_KEYS)
        .agg(
            action_count.alias("actions"),
            to_credits(sum_micro_credits(F.col("sign") * F.col("micro"))).alias(
                "credits"
            ),
            F.when(action_count > 0, F.max("latest")["capability"]).alias(
                "last_capability"
            ),
        )
    )
    return skew_join(changes, totals, _CHANGE_KEYS)


def _get_weeks_in_range(df: DataFrame, time_col: str, offset: timedelta) -> list[date]:
    """Return the weeks between each row's ``time_col`` and that time plus ``offset``.

    Only distinct week ranges are collected, so the size is bounded by the date span, not row count.
    """
    bounds = utc_week_start(time_col), utc_week_start(shift_timestamp(time_col, offset))
    week_ranges = df.select(
        F.least(*bounds).alias("first"), F.greatest(*bounds).alias("last")
    ).distinct()
    return [
        first + week * WEEK
        for first, last in week_ranges.collect()
        for week in range((last - first) // WEEK + 1)
    ]


def _with_period(usage: DataFrame, lookback: timedelta) -> DataFrame:
    return usage.withColumn("period", period_no("created_at", lookback))


def _explode_lookback_periods(changes: DataFrame, lookback: timedelta) -> DataFrame:
    """Explode each change into two rows, one per period that its lookback window overlaps."""
    period = period_no("changed_at", lookback)
    return changes.withColumn("period", F.explode(F.array(period - 1, period)))
