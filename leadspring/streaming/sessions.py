"""Streaming sessionization of user activity.

Spark's session windows emit a session only once a watermark has closed it, and drop late data.
This module stores sessions in a table, so a late action can still extend a session or merge two.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspring.functions.credits import sum_micro_credits
from leadspring.functions.times import (
    MINUTE,
    period_no,
    shift_timestamp,
    utc_week_start,
)
from leadspring.operators.joins import union_all
from leadspring.operators.rows import filter_not_null, shared
from leadspring.plans.leads.usage import USER_KEYS
from leadspring.sources.scratch import materialize_with_metrics, get_work_folder
from leadspring.sources.tables import DELETED, KeyedTable
from leadspring.sources.warehouse import Source
from leadspring.streaming.batches import (
    CATCH_UP,
    Pace,
    weekly_partition_spec,
    deduplicate_across_batches,
)
from leadspring.streaming.metering import with_credits

_SESSIONS_SCHEMA = (
    "workspace_id string, account_id string, started_at timestamp, ended_at timestamp, "
    "actions bigint, micro bigint"
)


def stream_usage_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    gap_minutes: int = 30,
) -> DataFrame:
    """Maintain a table of user sessions: sequences of actions at most ``gap_minutes`` apart.

    This lets outreach follow up promptly on a high-usage session. Open sessions are included and
    extended by later batches.
    """
    folder = get_work_folder(spark, output, "sessions")
    gap = gap_minutes * MINUTE
    folder.reserve_for(f"sessions with gaps of {gap_minutes} minutes")
    stream = filter_not_null(
        pace.read(spark, source, "credit_usage"), *USER_KEYS, "created_at"
    )
    stream = stream.select("usage_id", *USER_KEYS, "created_at", "micro_credits")
    sessions = KeyedTable(
        folder / "sessions",
        _SESSIONS_SCHEMA,
        [*USER_KEYS, "ended_at"],
        weekly_partition_spec("ended_at"),
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = _pieces(
            deduplicate_across_batches(batch_df, folder, batch_id, "usage_id"), gap
        )
        if batch_id:
            changes = _build_session_upserts(
                partial_sessions, sessions.read_partitioned(before=batch_id), gap
            )
        else:
            changes = _merge_sessions(_with_session_start(partial_sessions, gap))
        sessions.merge(batch_id, changes)

    pace.run(stream, folder, upsert_sessions)
    return with_credits(sessions.read())


def _pieces(actions: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate actions into partial sessions, using tumbling windows of length ``gap``.

    Actions in one window always share a session, so even the busiest user needs only one row for it.
    """
    return actions.groupBy(
        *USER_KEYS, period_no("created_at", gap).alias("period")
    ).agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.count("*").alias("actions"),
        sum_micro_credits().alias("micro"),
    )


def _build_session_upserts(
    partial_sessions: DataFrame, stored_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return upserts for new or extended sessions, and tombstones for rows whose end time changed."""
    since = shift_timestamp(F.min("started_at"), -gap)
    until = shift_timestamp(F.max("ended_at"), gap)
    partial_sessions, metrics = materialize_with_metrics(
        partial_sessions, since=F.unix_micros(since)
    )
    user_bounds = partial_sessions.groupBy(*USER_KEYS).agg(
        since.alias("since"), until.alias("until")
    )
    earliest = F.timestamp_micros(F.lit(metrics["since"]))
    recent = stored_sessions.filter(
        (F.col("week") >= utc_week_start(earliest)) & (F.col("ended_at") >= earliest)
    )
    merge_candidates = recent.join(user_bounds, list(USER_KEYS)).filter(
        "ended_at >= since AND started_at <= until"
    )
    merge_candidates = merge_candidates.select(
        *stored_sessions.columns, F.lit(True).alias("is_stored")
    )
    session_end = F.max("ended_at").over(
        Window.partitionBy(*USER_KEYS, "session_start")
    )
    sessionized = _with_session_start(
        union_all([partial_sessions, merge_candidates]), gap
    )
    sessionized = shared(sessionized.withColumn("session_end", session_end))
    superseded = sessionized.filter("is_stored AND ended_at != session_end")
    return union_all(
        [
            _merge_sessions(sessionized).withColumn(DELETED, F.lit(False)),
            superseded.select(*USER_KEYS, "ended_at", F.lit(True).alias(DELETED)),
        ]
    )


def _with_session_start(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy(*USER_KEYS).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("started_at") <= shift_timestamp(prev_max_end, gap)
    new_session_start = F.when(is_within_gap, None).otherwise(F.col("started_at"))
    return partial_sessions.withColumn(
        "session_start", F.max(new_session_start).over(user_window)
    )


def _merge_sessions(sessionized: DataFrame) -> DataFrame:
    return sessionized.groupBy(
        *USER_KEYS, F.col("session_start").alias("started_at")
    ).agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("actions").alias("actions"),
        F.sum("micro").alias("micro"),
    )
