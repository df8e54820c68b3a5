"""Helpers for building small test warehouses. All people, addresses and IDs are synthetic."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadspring.rules import DEFAULT_RULES, MICRO_PER_CREDIT
from leadspring.sources.schemas import SCHEMAS

NOW = DEFAULT_RULES.as_of
YESTERDAY = NOW - timedelta(days=1)
_id_counter = itertools.count(1)


def action(
    workspace_id: str | None, account_id: str | None, credits: int | None, **more
) -> dict:
    return {
        "usage_id": next(_id_counter),
        "workspace_id": workspace_id,
        "account_id": account_id,
        "capability": "edit",
        "micro_credits": None if credits is None else credits * MICRO_PER_CREDIT,
        "created_at": YESTERDAY,
        "received_at": more.get("created_at") or YESTERDAY,
    } | more


def workspace(workspace_id: str | None, **more) -> dict:
    """Build a workspace row that is eligible by default. ``more`` overrides its fields."""
    return {
        "workspace_id": workspace_id,
        "workspace_name": f"Studio {workspace_id}",
        "plan_name": "basic",
        "workspace_created_at": datetime(2026, 4, 1),
        "billable_accounts": 1,
        "is_internal_workspace": False,
    } | more


def account(account_id: str | None, **more) -> dict:
    """Build an account row that is eligible by default. ``more`` overrides its fields."""
    return {
        "account_id": account_id,
        "email": f"{account_id}@firm.example",
        "domain": "firm.example",
        "is_internal_account": False,
    } | more


def change(
    workspace_id: str, plan_name: str | None, changed_at: datetime, **more
) -> dict:
    return {
        "change_id": next(_id_counter),
        "workspace_id": workspace_id,
        "plan_name": plan_name,
        "billable_accounts": 1,
        "is_deleted": False,
        "changed_at": changed_at,
    } | more


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(warehouse_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every table in ``SCHEMAS`` to Parquet, leaving unspecified tables empty."""
    assert tables.keys() <= SCHEMAS.keys()
    warehouse_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        _write_parquet(
            warehouse_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(warehouse_dir)


def append_file(warehouse_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a table directory, with a later mtime than previous appends."""
    table_dir = warehouse_dir / f"{table_name}.parquet"
    file_id = next(_id_counter)
    table_dir.mkdir(parents=True, exist_ok=True)
    _write_parquet(table_dir / f"{file_id}.parquet", table_name, rows)
    os.utime(table_dir / f"{file_id}.parquet", (file_id, file_id))


def _write_parquet(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )
