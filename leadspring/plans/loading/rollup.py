"""An incrementally maintained daily usage rollup."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.times import DAY, EPOCH, MICROSECOND, utc_date
from leadspring.operators.joins import union_all
from leadspring.operators.rows import filter_not_null
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.folders import Folder
from leadspring.sources.scratch import materialize, get_work_folder
from leadspring.sources.tables import DailyTable
from leadspring.sources.warehouse import Source, read_table

_KEYS = ("usage_date", "workspace_id", "account_id")
_MEASURES = ("micro_credits", "actions")
_ROLLUP_SCHEMA = (
    "usage_date date, workspace_id string, account_id string, "
    "micro_credits bigint, actions bigint, last_load int"
)


def daily_usage_table(folder: Folder) -> DailyTable:
    return DailyTable(folder, _ROLLUP_SCHEMA, "usage_date")


def apply_load(
    table: DailyTable, usage: DataFrame, until: datetime | None = None
) -> None:
    """Add unprocessed usage to the rollup, limited to rows received before ``until`` if given.

    Only the date partitions in the load are read and rewritten. The watermark is committed with the
    data, which makes loads idempotent. The count of usage rows before the watermark is also stored.
    If it differs on the next load, rows have arrived behind the watermark, and they are recovered
    by reconciling the rollup with ``usage``.
    """
    version = table.next_version()
    metadata = table.last_note()
    watermark = datetime.fromisoformat(metadata["until"]) if metadata else None
    if watermark and until and until <= watermark:
        return
    usage_date = F.when(F.isnotnull("workspace_id"), utc_date("created_at"))
    usage = usage.withColumn("usage_date", usage_date)
    is_new = F.col("received_at") >= watermark if watermark else F.lit(True)
    is_due = F.col("received_at") < until if until else F.lit(True)
    # Safe to collect: the set of distinct dates stays small regardless of load size.
    arrival_stats = usage.filter(is_new).agg(
        F.collect_set(F.when(is_due, F.col("usage_date"))),
        F.unix_micros(F.max("received_at")),
        F.count("*"),
        F.count_if(is_due),
    )
    dates, max_received_micros, new_count, due_count = arrival_stats.first()
    # An unfiltered count is served from Parquet footers, so this does not scan earlier rows.
    prior_count = usage.count() - new_count if watermark else 0
    deltas = [_actions(usage.filter(is_new & is_due))]
    if watermark and prior_count != metadata["rows"]:
        deltas.append(
            materialize(
                _compute_late_usage_deltas(usage.filter(~is_new), table.read(version))
            )
        )
        dates += deltas[-1].agg(F.collect_set("usage_date")).first()[0]
    elif not until and not new_count:
        return

    until = until or (
        EPOCH + (max_received_micros + 1) * MICROSECOND if new_count else watermark
    )
    batch = union_all(deltas).withColumn("last_load", F.lit(version))
    daily_totals = (
        union_all([batch, table.read(before=version, dates=dates)])
        .groupBy(*_KEYS)
        .agg(
            F.sum("micro_credits").alias("micro_credits"),
            F.sum("actions").alias("actions"),
            F.max("last_load").alias("last_load"),
        )
        .hint("rebalance", "usage_date")
    )
    new_metadata = {"until": until.isoformat(), "rows": prior_count + due_count}
    table.replace(version, dates, daily_totals, new_metadata)


def _actions(usage: DataFrame) -> DataFrame:
    return filter_not_null(usage, "usage_date").select(
        *_KEYS, "micro_credits", F.lit(1).alias("actions")
    )


def _compute_late_usage_deltas(usage: DataFrame, rollup: DataFrame) -> DataFrame:
    """Return usage totals missing from ``rollup``. Dates with matching counts are not shuffled."""
    negated_totals = rollup.select(
        *_KEYS, *(F.negate(name).alias(name) for name in _MEASURES)
    )
    deltas = union_all([_actions(usage), negated_totals])
    sums = [F.sum(name).alias(name) for name in _MEASURES]
    stale_dates = (
        deltas.groupBy("usage_date")
        .agg(*sums)
        .filter("actions > 0")
        .select("usage_date")
    )
    stale_date_deltas = deltas.filter(
        F.col("usage_date").isin([day for [day] in stale_dates.collect()])
    )
    return stale_date_deltas.groupBy(*_KEYS).agg(*sums).filter("actions > 0")


def daily_usage_rollup_refresh(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
    daily_loads: int = 4,
) -> DataFrame:
    """Incrementally refresh the daily usage rollup, updating past dates with late-arriving rows.

    Each of the last ``daily_loads`` UTC arrival dates is one load, and the final load has no upper
    bound. All earlier arrivals form one more load. Later calls with the same ``output`` add only
    new rows.
    """
    table = daily_usage_table(
        get_work_folder(spark, output, "daily-usage") / "daily_usage"
    )
    usage = read_table(spark, source, "credit_usage")
    for days_ago in reversed(range(daily_loads)):
        apply_load(table, usage, until=rules.midnight - days_ago * DAY)
    apply_load(table, usage)
    return table.read()
