"""Read the warehouse tables by name.

Every read validates the stored schema against the declared one, raising ``SchemaMismatch`` on failure.
Otherwise Spark would fill a renamed column with nulls, and a run would contact everybody or nobody.

For multi-file tables, only the first and latest files are validated by default. Validating every
file costs two scans, so it is opt-in, except for the ledger: a duplicate delivery cannot be undone.
Runs that deliver leads enable it for all their tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField, StructType

from leadspring.session import run_concurrently
from leadspring.sources.folders import Folder
from leadspring.sources.literals import create_empty_df
from leadspring.sources.schemas import (
    CREDIT_USAGE,
    SCHEMAS,
    USAGE_PARTITION,
    ColumnMismatch,
    SchemaMismatch,
    find_schema_mismatches,
)
from leadspring.sources.tables import read_stored


@dataclass(frozen=True)
class Warehouse:
    """Table locations for sources that are not just a single folder of Parquet files.

    Attributes:
        folder: Location of every table not listed in ``tables``, stored as ``<name>.parquet``, or
            as ``<name>`` if a job in this library manages it.
        tables: Catalog table names or DataFrames, keyed by table name.
    """

    folder: str | None = None
    tables: Mapping[str, str | DataFrame] = field(default_factory=dict)


# Every job takes its input as a source: a folder of ``<name>.parquet`` tables, or a Warehouse.
Source = str | Warehouse


def open_tables(
    spark: SparkSession,
    source: Source,
    table_names: Sequence[str],
    every_file: bool = False,
    days: Column | None = None,
) -> Warehouse:
    """Resolve and validate tables concurrently, and return a source that holds their DataFrames.

    For date-partitioned usage, ``days`` limits the ``every_file`` check to matching partitions.
    """
    source = source if isinstance(source, Warehouse) else Warehouse(source)
    scans = [
        partial(_scan, spark, source, name, every_file, days) for name in table_names
    ]
    tables = run_concurrently(spark, scans)
    return Warehouse(
        source.folder, {**source.tables, **dict(zip(table_names, tables, strict=True))}
    )


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its declared columns and types."""
    return _conform_to_schema(_scan(spark, source, name), SCHEMAS[name])


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether an optional table exists in the source."""
    source = source if isinstance(source, Warehouse) else Warehouse(source)
    in_folder = (
        source.folder is not None
        and Folder(spark, _get_table_path(source, name)).exists()
    )
    return name in source.tables or in_folder


def read_usage(
    spark: SparkSession, source: Source, since: datetime, until: datetime | None = None
) -> DataFrame:
    """Read usage with ``since <= created_at < until``.

    If the table is partitioned by date, partitions outside that range are pruned.
    """
    usage = _scan(spark, source, "credit_usage").filter(F.col("created_at") >= since)
    if until:
        usage = usage.filter(F.col("created_at") < until)
    if USAGE_PARTITION in usage.columns:
        usage = usage.filter(usage_partition_filter(since, until))
    return _conform_to_schema(usage, CREDIT_USAGE)


def usage_partition_filter(since: datetime, until: datetime | None = None) -> Column:
    """Build a filter for date partitions that may hold usage with ``since <= created_at < until``."""
    last_day = until.astimezone(UTC).date() if until else date.max
    return F.col(USAGE_PARTITION).between(since.astimezone(UTC).date(), last_day)


def read_raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table as stored, without schema validation, for data quality checks."""
    if isinstance(source, Warehouse) and name in source.tables:
        table = source.tables[name]
        return spark.table(table) if isinstance(table, str) else table
    path = _get_table_path(source, name)
    managed_folder = Folder(spark, path.removesuffix(".parquet"))
    if managed_folder.exists() and not Folder(spark, path).exists():
        return read_stored(spark, managed_folder.path)
    return spark.read.parquet(path)


def stream_table(
    spark: SparkSession, source: Source, name: str, **options: object
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    schema = SCHEMAS[name]
    _scan(spark, source, name)
    # By default, a file that is moved into place with an old modification time would be ignored.
    reader = spark.readStream.options(maxFileAge="36500d", **options)
    if isinstance(source, Warehouse) and name in source.tables:
        table = source.tables[name]
        return _conform_to_schema(
            reader.table(table) if isinstance(table, str) else table, schema
        )
    path = _get_table_path(source, name)
    if Folder(spark, path).is_file():
        # A file stream requires a directory or glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.schema(schema).parquet(path).select(*schema.names)


def _scan(
    spark: SparkSession,
    source: Source,
    name: str,
    every_file: bool = False,
    days: Column | None = None,
) -> DataFrame:
    try:
        table = read_raw_table(spark, source, name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # The table's folder exists but has no files yet.
        return create_empty_df(spark, SCHEMAS[name])
    expected_schema = SCHEMAS[name]
    mismatches = find_schema_mismatches(expected_schema, table.schema)
    if (
        not mismatches
        and (latest_file_df := _read_latest_file(spark, source, name)) is not None
    ):
        mismatches = find_schema_mismatches(expected_schema, latest_file_df.schema)
        if not mismatches and (every_file or name == "sent_leads"):
            mismatches = _find_missing_file_columns(
                table, _get_table_path(source, name), expected_schema, days
            )
    if mismatches:
        raise SchemaMismatch(name, mismatches)
    return table


def _read_latest_file(
    spark: SparkSession, source: Source, name: str
) -> DataFrame | None:
    """Read the latest file to detect schema drift, since Spark infers the schema from the first."""
    if isinstance(source, Warehouse) and name in source.tables:
        return None
    folder = Folder(spark, _get_table_path(source, name))
    latest_file = folder.newest_file()
    return (
        spark.read.option("basePath", folder.path).parquet(latest_file.path)
        if latest_file
        else None
    )


def _find_missing_file_columns(
    table: DataFrame, path: str, expected_schema: StructType, days: Column | None
) -> list[ColumnMismatch]:
    """Find columns missing from any file. Spark itself raises on a type mismatch, naming the column.

    A column default applies only to files that lack the column and does not replace stored nulls.
    So a column is missing from a file if and only if a default increases its non-null count.
    """
    typed_columns = (column for column in table.schema if column.dataType != NullType())
    schema = StructType(
        [
            _with_default(col)
            for col in typed_columns
            if col.name.lower() in expected_schema.names
        ]
    )
    if not schema.names:
        return []
    spark = table.sparkSession
    count_exprs = [F.count(name).alias(name) for name in schema.names]
    scans = table, spark.read.schema(schema).parquet(path)
    if days is not None and USAGE_PARTITION in scans[1].columns:
        scans = [df.filter(days) for df in scans]
    stored_counts, filled_counts = run_concurrently(
        spark, [df.agg(*count_exprs).first for df in scans]
    )
    missing_columns = (
        name.lower()
        for name in schema.names
        if filled_counts[name] > stored_counts[name]
    )
    return [ColumnMismatch(name, "missing from some files") for name in missing_columns]


def _with_default(column: StructField) -> StructField:
    dtype = column.dataType.simpleString()
    default_value = "'1970-01-01'" if dtype.startswith("timestamp") else "0"
    metadata = {"EXISTS_DEFAULT": f"CAST({default_value} AS {dtype})"}
    return StructField(column.name, column.dataType, metadata=metadata)


def _conform_to_schema(table: DataFrame, schema: StructType) -> DataFrame:
    """Project to ``schema``, skipping redundant casts, whose aliases can prevent shuffle reuse."""
    if table.schema == schema:
        return table
    actual_types = dict(table.dtypes)
    expected_types = ((field.name, field.dataType.simpleString()) for field in schema)
    return table.selectExpr(
        [
            name if actual_types.get(name) == dtype else f"CAST({name} AS {dtype})"
            for name, dtype in expected_types
        ]
    )


def _get_table_path(source: Source, name: str) -> str:
    folder = source.folder if isinstance(source, Warehouse) else source
    if folder is None:
        raise LookupError(f"no location is known for table {name}")
    return f"{folder}/{name}.parquet"
