"""Test stateful batch jobs by interrupting them after every write and rerunning them once complete."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest

from leadspring.functions.times import DAY, MICROSECOND
from leadspring.jobs import JOBS
from leadspring.plans.loading.rollup import daily_usage_rollup_refresh
from leadspring.plans.outreach.backfill import daily_run_backfill
from leadspring.plans.outreach.dispatch import WorkingCopy
from leadspring.rules import DEFAULT_RULES
from leadspring.sources.folders import Folder
from leadspring.sources.ledger import Ledger
from leadspring.sources.warehouse import read_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    column,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.outages import failing_storage
from tests.tables import NOW, YESTERDAY, action, append_file

RESTARTABLE_JOBS = (
    "contact_data_purge",
    "daily_outreach_run",
    "daily_run_backfill",
    "daily_usage_rollup_refresh",
    "outreach_holdout",
    "sent_ledger_crm_refresh",
    "sent_ledger_repair",
    "undelivered_leads_redrive",
    "usage_feed_merge",
    "workspace_snapshot_merge",
)


class RestartResult(NamedTuple):
    """A job's output path and interruption count, plus the result and new files from a final rerun."""

    output: str
    stops: int
    repeated: pa.Table
    new_files: set[Path]


@pytest.fixture(scope="module")
def after(spark, awkward, tmp_path_factory) -> dict[str, RestartResult]:
    root = tmp_path_factory.mktemp("restarts")

    def run_with_restarts(name: str) -> RestartResult:
        output = str(root / name)
        outages.restart_until_done(
            lambda: JOBS[name](spark, awkward, output=output), output
        )
        existing_files = set(Path(output).rglob("*"))
        rerun_result = JOBS[name](spark, awkward, output=output).toArrow()
        new_files = set(Path(output).rglob("*")) - existing_files
        return RestartResult(output, outages.stops[output], rerun_result, new_files)

    with failing_storage() as outages, ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                RESTARTABLE_JOBS,
                pool.map(run_with_restarts, RESTARTABLE_JOBS),
                strict=True,
            )
        )


@pytest.mark.parametrize("name", RESTARTABLE_JOBS)
def test_rerunning_completed_job_writes_no_new_files(after, name):
    assert after[name].stops >= 2
    assert not after[name].new_files


@pytest.mark.parametrize("name", ["daily_outreach_run", "undelivered_leads_redrive"])
def test_each_lead_is_delivered_and_recorded_once(spark, awkward, after, name):
    working_copy = WorkingCopy.open(spark, awkward, after[name].output)
    expected = run_reference_sql(awkward, name).select(["workspace_id", "account_id"])
    for sent_df in (working_copy.outbox.read(), working_copy.ledger.read_batches()):
        assert_same_rows(sent_df.select("workspace_id", "account_id"), expected)
    assert after[name].repeated.num_rows == 0


@pytest.mark.parametrize("name", ["daily_run_backfill", "daily_usage_rollup_refresh"])
def test_restarts_do_not_change_result(awkward, after, name):
    assert_matches_sql(after[name].repeated, name, awkward)


def test_backfill_writes_ledger_and_rejects_changed_settings(spark, awkward, after):
    result = after["daily_run_backfill"]
    ledger_df = Ledger(spark, f"{result.output}/ledger").read()
    expected = result.repeated.select(["workspace_id", "account_id", "user_credits"])
    assert_same_rows(
        ledger_df.select("workspace_id", "account_id", "total_credits"), expected
    )
    assert None not in column(ledger_df, "email")
    with pytest.raises(ValueError, match="is in use"):
        daily_run_backfill(spark, awkward, output=result.output, runs_per_step=7)


def test_repair_adds_missing_rows_and_preserves_existing_rows(spark, awkward, after):
    ledger_df = Ledger(spark, f"{after['sent_ledger_repair'].output}/ledger").read()
    restored_df = spark.createDataFrame(
        run_reference_sql(awkward, "sent_ledger_repair")
    )
    assert_same_rows(
        ledger_df, read_table(spark, awkward, "sent_leads").union(restored_df)
    )


def test_crm_refresh_updates_ids_and_preserves_other_columns(spark, awkward, after):
    result = after["sent_ledger_crm_refresh"]
    id_cols = ("sfdc_lead_id", "sfdc_contact_id")
    ledger_df = Ledger(spark, f"{result.output}/ledger").read()
    expected = run_reference_sql(awkward, "sent_ledger_crm_refresh").drop_columns(
        "changed"
    )
    assert_same_rows(ledger_df.select(*expected.column_names), expected)
    assert_same_rows(
        ledger_df.drop(*id_cols),
        read_table(spark, awkward, "sent_leads").drop(*id_cols),
    )
    assert not any(column(result.repeated, "changed"))


@pytest.mark.parametrize(
    ("name", "mark", "nothing"),
    [
        ("usage_feed_merge", "outcome", "unchanged"),
        ("workspace_snapshot_merge", "became_paid", 0),
    ],
)
def test_merge_is_persisted_and_idempotent(awkward, after, name, mark, nothing):
    expected = run_reference_sql(awkward, name)
    assert_same_rows(
        after[name].repeated.drop_columns(mark), expected.drop_columns(mark)
    )
    assert set(column(after[name].repeated, mark)) == {nothing}


def test_feed_merge_quarantines_each_invalid_line_once(spark, awkward, after):
    quarantine_df = spark.read.parquet(f"{after['usage_feed_merge'].output}/quarantine")
    assert_same_rows(
        quarantine_df.drop("version"), run_reference_sql(awkward, "rejected_feed_lines")
    )


def test_incremental_refresh_writes_only_affected_date_partitions(
    spark, tmp_path, output
):
    def refresh(as_of):
        rules = replace(DEFAULT_RULES, as_of=as_of)
        rollup_df = daily_usage_rollup_refresh(
            spark, str(tmp_path), rules, output, daily_loads=0
        )
        return [row[3:] for row in to_sorted_tuples(rollup_df)]

    append_file(
        tmp_path,
        "credit_usage",
        [action("w", "a", 1), action("w", "a", 2, created_at=NOW)],
    )
    assert refresh(NOW) == [(1_000_000, 1, 0), (2_000_000, 1, 0)]
    append_file(
        tmp_path, "credit_usage", [action("w", "a", 4, received_at=NOW + MICROSECOND)]
    )
    assert refresh(NOW + DAY) == [(5_000_000, 2, 1), (2_000_000, 1, 0)]
    written_partitions = Folder(spark, f"{output}/daily_usage/version=1").names()
    assert written_partitions == [f"usage_date={YESTERDAY.date()}"]


def test_daily_rollup_includes_late_rows_behind_load_watermark(spark, tmp_path, output):
    def refresh() -> list[tuple]:
        rollup_df = daily_usage_rollup_refresh(
            spark, str(tmp_path), output=output, daily_loads=0
        )
        return [row[2:] for row in to_sorted_tuples(rollup_df)]

    append_file(
        tmp_path,
        "credit_usage",
        [action("w", "a", 1, received_at=NOW), action("w", "b", None)],
    )
    assert refresh() == [("a", 1_000_000, 1, 0), ("b", None, 1, 0)]
    append_file(tmp_path, "credit_usage", [action("w", "a", 2, received_at=NOW)])
    assert refresh() == [("a", 3_000_000, 2, 1), ("b", None, 1, 0)]
    older = action("w", "c", 8, created_at=NOW - 9 * DAY)
    newer = action("w", "b", 4)
    append_file(tmp_path, "credit_usage", [older, newer | {"received_at": NOW + DAY}])
    assert refresh() == [
        ("c", 8_000_000, 1, 2),
        ("a", 3_000_000, 2, 1),
        ("b", 4_000_000, 2, 2),
    ]
