"""Tests for source table reads, schema validation and data quality checks."""

from __future__ import annotations

import os
from datetime import date, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadspring.plans.leads.candidates import outreach_candidates
from leadspring.plans.loading.feed import usage_feed_merge
from leadspring.plans.loading.layout import usage_partition_by_date
from leadspring.plans.outreach.run import (
    daily_outreach_run,
    outreach_payload,
    run_outreach,
)
from leadspring.plans.quality.tables import (
    PROBED_TABLES,
    source_quality_audit,
    table_probe,
)
from leadspring.rules import DEFAULT_RULES
from leadspring.sources.ledger import Ledger
from leadspring.sources.receivers import Outbox
from leadspring.sources.schemas import SchemaMismatch
from leadspring.sources.warehouse import Warehouse, read_table, read_usage
from leadspring.streaming.outreach import stream_outreach_run
from tests.awkward import make_edge_case_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    to_records,
    to_sorted_tuples,
)
from tests.tables import NOW, account, action, append_file, workspace, write_tables


def test_warehouse_accepts_catalog_tables_and_dataframes(spark, awkward):
    read_table(spark, awkward, "accounts").withColumn(
        "extra", F.lit(1)
    ).write.saveAsTable("people")
    workspaces_df = read_table(spark, awkward, "workspaces")
    downcast_df = workspaces_df.withColumn(
        "billable_accounts", F.col("billable_accounts").cast("int")
    )
    source = Warehouse(awkward, {"accounts": "people", "workspaces": downcast_df})
    assert_matches_sql(
        outreach_candidates(spark, source), "outreach_candidates", awkward
    )


def test_missing_location_error_includes_table_name(spark):
    with pytest.raises(LookupError, match="accounts"):
        read_table(spark, Warehouse(), "accounts")


def test_detects_column_missing_only_from_latest_file(spark, tmp_path):
    (tmp_path / "accounts.parquet").mkdir()
    assert read_table(spark, str(tmp_path), "accounts").isEmpty()
    append_file(tmp_path, "accounts", [account("a")])
    drifted_df = read_table(spark, str(tmp_path), "accounts").withColumnRenamed(
        "email", "address"
    )
    drifted_df.write.mode("append").parquet(f"{tmp_path}/accounts.parquet")
    with pytest.raises(ValueError, match="accounts.email is missing"):
        read_table(spark, str(tmp_path), "accounts")


def write_tables_with_schema_drift(folder: Path, table: str, *columns: str) -> str:
    """Write three files per table, populating only the second; rename its ``columns`` in ``table``."""
    populated_rows = {
        "credit_usage": action("w", "a", 61),
        "workspaces": workspace("w"),
        "accounts": account("a"),
        "crm_leads": {},
        "crm_contacts": {},
        "sent_leads": {"account_id": "a"},
    }
    for name, row in populated_rows.items():
        for rows in ([{}], [row], [{}]):
            append_file(folder, name, rows)
    first_file, middle_file, _ = sorted(
        (folder / f"{table}.parquet").iterdir(), key=os.path.getmtime
    )
    first_file.rename(first_file.with_name("0.parquet"))
    mtime = middle_file.stat().st_mtime
    rows = pq.read_table(middle_file)
    pq.write_table(
        rows.rename_columns({name: f"old_{name}" for name in columns}), middle_file
    )
    os.utime(middle_file, (mtime, mtime))
    return str(folder)


def test_ledger_file_missing_account_id_fails_run_before_any_write(
    spark, tmp_path, output
):
    source = write_tables_with_schema_drift(tmp_path, "sent_leads", "account_id")
    with pytest.raises(
        SchemaMismatch, match="^sent_leads.account_id is missing from some files$"
    ):
        daily_outreach_run(spark, source, output=output)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("credit_usage", "micro_credits"),
        ("workspaces", "plan_name"),
        ("accounts", "email"),
    ],
)
def test_column_missing_from_middle_file_fails_delivery(
    spark, tmp_path, output, table, column
):
    source = write_tables_with_schema_drift(tmp_path, table, column)
    message = f"^{table}.{column} is missing from some files$"
    for job in (daily_outreach_run, outreach_payload, stream_outreach_run):
        with pytest.raises(SchemaMismatch, match=message):
            job(spark, source, output=output)
    with pytest.raises(SchemaMismatch, match=message):
        run_outreach(
            spark, source, DEFAULT_RULES, Ledger(spark, output), Outbox(spark, output)
        )
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("workspaces", "plan_name"),
        ("crm_contacts", "created_at"),
        ("sent_leads", "account_id"),
    ],
)
def test_schema_mismatch_fails_run_before_usage_is_scanned(
    spark, tmp_path, output, table, column
):
    folder = write_tables_with_schema_drift(tmp_path, "credit_usage")
    _, middle_file, _ = sorted(
        (tmp_path / "credit_usage.parquet").iterdir(), key=os.path.getmtime
    )
    mtime = middle_file.stat().st_mtime
    # Deliberately corrupt the file so that any scan of the usage table would fail.
    middle_file.write_text("deliberately ruined by the test")
    os.utime(middle_file, (mtime, mtime))
    source = Warehouse(folder, {table: read_table(spark, folder, table).drop(column)})
    with pytest.raises(SchemaMismatch, match=f"^{table}.{column} is missing$"):
        daily_outreach_run(spark, source, output=output)
    assert not Path(output).exists()


def test_multi_file_edge_cases_are_sent_once_and_only_first_run_needs_sent_leads(
    spark, tmp_path, output
):
    for name, rows in make_edge_case_tables(seed=1).items():
        for chunk in (rows[::2], [], rows[1::2]):
            append_file(tmp_path, name, chunk)
    sent_df = daily_outreach_run(spark, str(tmp_path), output=output)
    assert_matches_sql(sent_df, "daily_outreach_run", tmp_path)
    without_sent_leads = Warehouse(str(tmp_path), {"sent_leads": "no_such_table"})
    assert daily_outreach_run(spark, without_sent_leads, output=output).isEmpty()


def test_run_validates_only_usage_partitions_it_reads(spark, tmp_path, output):
    source = write_tables_with_schema_drift(tmp_path, "credit_usage", "micro_credits")
    usage_dir = tmp_path / "credit_usage.parquet"
    partitions = [
        usage_dir / f"created_utc_date=2026-05-{day}" for day in ("01", "02", "18")
    ]
    for file, partition in zip(
        sorted(usage_dir.iterdir(), key=os.path.getmtime), partitions
    ):
        partition.mkdir()
        file.rename(partition / file.name)
    assert daily_outreach_run(spark, source, output=output).isEmpty()
    partitions[1].rename(usage_dir / "created_utc_date=2026-05-17")
    with pytest.raises(
        SchemaMismatch, match="micro_credits is missing from some files"
    ):
        daily_outreach_run(spark, source, output=output)


@pytest.mark.parametrize(
    ("table", "columns"),
    [
        ("credit_usage", ["micro_credits", "created_at"]),
        ("workspaces", ["plan_name", "workspace_created_at", "is_internal_workspace"]),
        ("sent_leads", ["total_credits"]),
    ],
)
def test_audit_reports_columns_missing_from_any_file(spark, tmp_path, table, columns):
    with pytest.raises(SchemaMismatch) as exc_info:
        source_quality_audit(
            spark, write_tables_with_schema_drift(tmp_path, table, *columns)
        )
    assert (
        exc_info.value.table,
        [fault.column for fault in exc_info.value.faults],
    ) == (table, columns)


def test_all_null_column_is_not_reported_as_missing(spark, tmp_path, output):
    source = write_tables_with_schema_drift(tmp_path, "sent_leads")
    assert {
        row["total_rows"] for row in to_records(source_quality_audit(spark, source))
    } == {3}
    assert daily_outreach_run(spark, source, output=output).isEmpty()


def corrupt_partitions_outside(output: str, start_date: str, end_date: str) -> None:
    files = Path(output, "credit_usage").glob("*/*=*/*.parquet")
    out_of_range = [
        file
        for file in files
        if not start_date <= file.parent.name.partition("=")[2] <= end_date
    ]
    assert out_of_range
    for file in out_of_range:
        file.write_text("deliberately ruined by the test")


def test_usage_by_date_preserves_rows_and_enables_partition_pruning(
    spark, awkward, output
):
    usage_partition_by_date(spark, awkward, output)
    assert_same_rows(
        *(read_table(spark, source, "credit_usage") for source in (output, awkward))
    )

    corrupt_partitions_outside(output, "2026-05-11", "2026-05-18")
    end_time = NOW.astimezone(timezone(timedelta(hours=-11)))
    week = end_time - timedelta(days=7), end_time
    assert_same_rows(
        *(read_usage(spark, source, *week) for source in (output, awkward))
    )


def test_usage_by_date_rewrites_only_changed_partitions(spark, tmp_path, output):
    append_file(
        tmp_path,
        "credit_usage",
        [action("w", "a", 1), action("w", "a", 2, created_at=NOW)],
    )
    usage_partition_by_date(spark, str(tmp_path), output)
    append_file(tmp_path, "credit_usage", [action("w", "b", 4, created_at=NOW)])
    for _ in range(2):
        daily_df = usage_partition_by_date(spark, str(tmp_path), output)
    assert to_sorted_tuples(daily_df) == [
        (date(2026, 5, 17), 1, 1.0),
        (date(2026, 5, 18), 2, 6.0),
    ]
    rewritten = {
        path.relative_to(output).as_posix()
        for path in Path(output).glob("*/*=[!0]/*=*")
    }
    assert rewritten == {"credit_usage/version=1/created_utc_date=2026-05-18"}
    assert read_table(spark, output, "credit_usage").count() == 3


def test_merged_usage_is_readable_as_source_with_partition_pruning(
    spark, awkward, output
):
    merged_df = usage_feed_merge(spark, awkward, output).drop("outcome")
    week = NOW - timedelta(days=7), NOW
    expected = merged_df.filter(
        (merged_df.created_at >= week[0]) & (merged_df.created_at < NOW)
    ).toArrow()
    corrupt_partitions_outside(output, "2026-05-11", "2026-05-18")
    assert_same_rows(read_usage(spark, output, *week).drop("received_at"), expected)


def test_probe_counts_all_rows_and_continues_after_missing_table(spark, awkward):
    probes = to_records(table_probe(spark, awkward))
    assert [(p["probe_no"], p["table_name"]) for p in probes] == list(
        enumerate(PROBED_TABLES, 1)
    )
    for probe in probes:
        if probe["table_name"] == "analytics_crm_leads":
            assert (probe["ok"], probe["cnt"]) == (False, None) and probe["error"]
        else:
            [(row_count,)] = to_sorted_tuples(
                run_duckdb_query(awkward, f"SELECT count(*) FROM {probe['table_name']}")
            )
            assert (probe["ok"], probe["cnt"], probe["error"]) == (
                True,
                row_count,
                None,
            )


def test_probe_distinguishes_corrupt_from_empty_table(spark, tmp_path):
    source = write_tables(tmp_path, accounts=[{}, account("a")])
    (tmp_path / "workspaces.parquet").write_text("deliberately ruined by the test")
    probes_df = table_probe(spark, source, ["workspaces", "crm_leads", "accounts"])
    assert [(p["ok"], p["cnt"]) for p in to_records(probes_df)] == [
        (False, None),
        (True, 0),
        (True, 2),
    ]


def test_audit_reports_missing_columns_and_type_mismatches(spark, awkward):
    drifted_df = (
        read_table(spark, awkward, "accounts")
        .drop("phone")
        .withColumn("email", F.lit(1))
    )
    with pytest.raises(
        ValueError, match="email is int instead of string; accounts.phone is miss"
    ):
        source_quality_audit(spark, Warehouse(awkward, {"accounts": drifted_df}))
