"""The physical layout of the usage table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.credits import total_credits
from leadspring.functions.times import utc_date
from leadspring.plans.leads.usage import USER_KEYS
from leadspring.sources.schemas import CREDIT_USAGE, USAGE_PARTITION
from leadspring.sources.scratch import materialize, get_work_folder
from leadspring.sources.tables import DailyTable
from leadspring.sources.warehouse import Source, read_table

# Rebalancing uses compressed size, so without a salt many duplicate rows would land in one task.
_SALTS_PER_DAY = 16


def usage_partition_by_date(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain a date-partitioned copy of the usage table and return daily totals.

    With ``output`` as its source, the daily run reads eight partitions instead of the full history.
    All rows are kept; those with a null timestamp get their own partition. Later calls rewrite only
    partitions whose checksum changed. Large partitions are split across multiple files, and each
    file is sorted by user to improve compression.
    """
    usage = read_table(spark, source, "credit_usage")
    usage = usage.withColumn(USAGE_PARTITION, utc_date("created_at"))
    folder = get_work_folder(spark, output, "usage-by-date") / "credit_usage"
    table = DailyTable(folder, usage.schema, USAGE_PARTITION)
    row_hash = F.xxhash64(*(F.xxhash64(name) for name in CREDIT_USAGE.names))
    daily_totals = materialize(
        usage.groupBy(F.col(USAGE_PARTITION).alias("usage_date")).agg(
            F.count("*").alias("actions"),
            total_credits().alias("credits"),
            F.sum(row_hash.cast("decimal(28, 0)")).cast("string").alias("checksum"),
        )
    )
    # Safe to collect: there is one row per date, regardless of table size.
    checksums = dict(
        daily_totals.select(F.col("usage_date").cast("string"), "checksum").collect()
    )
    version = table.next_version()
    stored_checksums = dict(table.last_note().get("checksums", []))
    changed_dates = {day for day, _ in checksums.items() ^ stored_checksums.items()}
    if changed_dates or not version:
        is_changed = (
            F.col(USAGE_PARTITION).cast("string").isin(list(changed_dates - {None}))
        )
        rows = usage.filter(
            F.when(F.isnull(USAGE_PARTITION), None in changed_dates).otherwise(
                is_changed
            )
        )
        table.replace(
            version,
            changed_dates,
            _rebalance_for_write(rows),
            {"checksums": list(checksums.items())},
        )
    return daily_totals.drop("checksum")


def _rebalance_for_write(usage: DataFrame) -> DataFrame:
    return (
        usage.withColumn("salt", F.spark_partition_id() % _SALTS_PER_DAY)
        .hint("rebalance", USAGE_PARTITION, "salt")
        .drop("salt")
        .sortWithinPartitions(USAGE_PARTITION, *USER_KEYS)
    )
