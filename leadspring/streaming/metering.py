"""Ingest and meter usage as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.credits import (
    sum_micro_credits,
    to_credits,
    sum_micro_credits_wide,
)
from leadspring.functions.times import HOUR, shift_timestamp, utc_hour
from leadspring.operators.rows import filter_not_null
from leadspring.plans.loading.feed import (
    select_invalid_lines,
    select_valid_lines,
    parse_lines,
)
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.schemas import CREDIT_USAGE, FED_USAGE, QUARANTINED_LINES
from leadspring.sources.scratch import get_work_folder
from leadspring.sources.tables import DELETED, AppendTable, KeyedTable
from leadspring.sources.warehouse import Source
from leadspring.streaming.batches import (
    CATCH_UP,
    Pace,
    weekly_partition_spec,
    deduplicate_across_batches,
)

_LOAD_COUNTS_SCHEMA = (
    "hour_start timestamp, good_lines bigint, bad_lines bigint, micro decimal(38, 0)"
)
_HOURLY_USAGE_SCHEMA = (
    "hour_start timestamp, capability string, actions bigint, micro decimal(38, 0), "
    "late_actions bigint"
)


def with_credits(df: DataFrame) -> DataFrame:
    """Convert the exact micro-credit column ``micro`` to ``credits``."""
    return df.withColumn("micro", to_credits("micro")).withColumnRenamed(
        "micro", "credits"
    )


def stream_usage_feed_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest each raw line exactly once into a typed or quarantine table, and count lines per hour.

    The tables are ``usage`` and ``quarantine`` in ``output``. A rise in ``bad_lines`` is the first
    sign that a producer has changed its format.
    """
    folder = get_work_folder(spark, output, "feed-ingest")
    usage = AppendTable(folder / "usage", FED_USAGE)
    quarantine = AppendTable(folder / "quarantine", QUARANTINED_LINES)
    load_counts = KeyedTable(
        folder / "load_counts", _LOAD_COUNTS_SCHEMA, ["hour_start"]
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = deduplicate_across_batches(
            parse_lines(batch_df), folder, batch_id, "line_id"
        )
        usage.append(batch_id, select_valid_lines(parsed))
        quarantine.append(batch_id, select_invalid_lines(parsed))
        counts = parsed.groupBy(utc_hour("received_at").alias("hour_start")).agg(
            F.count("usage_id").alias("good_lines"),
            F.count_if(F.isnull("usage_id")).alias("bad_lines"),
            sum_micro_credits_wide().alias("micro"),
        )
        load_counts.add_up(batch_id, counts)

    pace.run(pace.read(spark, source, "usage_feed"), folder, ingest_batch)
    return with_credits(load_counts.read())


def stream_hourly_usage(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    late_after_hours: int = 24,
) -> DataFrame:
    """Aggregate deduplicated usage by hour and capability, and store late rows separately.

    Lateness depends only on a row's own ``created_at`` and ``received_at``, so a future-dated row
    cannot make other rows late.
    """
    folder = get_work_folder(spark, output, "hourly-usage")
    folder.reserve_for(f"hourly usage that is late after {late_after_hours} hours")
    is_late = F.col("received_at") > shift_timestamp(
        "created_at", late_after_hours * HOUR
    )
    # Null out IDs for on-time rows: they dominate row size and are only output for late rows.
    id_columns = {
        name: F.when(is_late, F.col(name)) for name in ("workspace_id", "account_id")
    }
    stream = filter_not_null(
        pace.read(spark, source, "credit_usage"), "created_at"
    ).withColumns(id_columns)
    late_usage = AppendTable(folder / "late", CREDIT_USAGE)
    hourly_usage = KeyedTable(
        folder / "hourly", _HOURLY_USAGE_SCHEMA, ["hour_start", "capability"]
    )

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        actions = deduplicate_across_batches(batch_df, folder, batch_id, "usage_id")
        late_usage.append(batch_id, actions.filter(is_late))
        hourly_totals = actions.groupBy(
            utc_hour("created_at").alias("hour_start"), "capability"
        ).agg(
            F.count_if(~is_late).alias("actions"),
            sum_micro_credits_wide(F.when(~is_late, F.col("micro_credits"))).alias(
                "micro"
            ),
            F.count_if(is_late).alias("late_actions"),
        )
        hourly_usage.add_up(batch_id, hourly_totals)

    pace.run(stream, folder, aggregate_batch)
    return with_credits(hourly_usage.read())


def stream_trailing_week_alerts(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    run_hour: int = 9,
) -> DataFrame:
    """Maintain a table of workspaces above the credit threshold in each day's lookback window.

    Windows end daily at ``run_hour`` UTC. An alert is retracted if a refund brings the total back
    to or below the threshold.
    """
    folder = get_work_folder(spark, output, "week-alerts")
    time_of_day = f"{run_hour} hours"
    folder.reserve_for(
        f"{rules.threshold} credits in {rules.lookback_days} days to {time_of_day}"
    )
    window = F.window("created_at", f"{rules.lookback_days} days", "1 day", time_of_day)
    window_totals = (
        filter_not_null(
            pace.read(spark, source, "credit_usage"), "workspace_id", "created_at"
        )
        .groupBy("workspace_id", window)
        .agg(
            sum_micro_credits().alias("micro"),
            sum_micro_credits(F.greatest("micro_credits", F.lit(0))).alias("charged"),
            F.count("*").alias("actions"),
        )
        # A window with gross charges within the limit never alerted, so there is nothing to retract.
        .filter(F.col("charged") > rules.limit)
        .select(
            "workspace_id",
            F.col("window.end").alias("window_end"),
            F.col("window.start").alias("window_start"),
            to_credits("micro").alias("credits"),
            "actions",
            (F.col("micro") <= rules.limit).alias(DELETED),
        )
    )
    schema = window_totals.drop(DELETED).schema
    keys = ["workspace_id", "window_end"]
    alerts = KeyedTable(
        folder / "alerts", schema, keys, weekly_partition_spec("window_end")
    )
    pace.keep_current(window_totals, folder, alerts)
    return alerts.read()
