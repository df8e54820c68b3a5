"""Tests for streams over many small files, with a failure after each write of one micro-batch."""

from __future__ import annotations

import json
import random
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from leadspring.functions.times import MINUTE, WEEK
from leadspring.jobs import JOBS
from leadspring.plans.outreach.dispatch import WorkingCopy
from leadspring.plans.outreach.drills import SimulatedRejection, FailingReceiver
from leadspring.sources.tables import read_stored
from leadspring.streaming.batches import Pace
from leadspring.streaming.metering import (
    stream_hourly_usage,
    stream_trailing_week_alerts,
)
from leadspring.streaming.outreach import stream_outreach_run
from leadspring.streaming.sessions import stream_usage_sessions
from tests.awkward import make_edge_case_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    column,
    run_duckdb_query,
    get_executed_plan,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.outages import failing_storage
from tests.tables import (
    NOW,
    YESTERDAY,
    account,
    action,
    append_file,
    workspace,
    write_tables,
)

STREAMS = [name for name in JOBS if name.startswith("stream_")]
STATIC_TABLES = ("workspaces", "accounts", "sent_leads")
NUM_FILES = 4


class StreamResult(NamedTuple):
    source: str
    output: str
    stops: int
    rows: pa.Table


def append_input_files(
    source: Path, tables: dict[str, list[dict]], file_index: int
) -> None:
    for name, rows in tables.items():
        if name not in STATIC_TABLES:
            start, end = (
                len(rows) * i // NUM_FILES for i in (file_index, file_index + 1)
            )
            append_file(source, name, rows[start:end])
        elif file_index == 0:
            append_file(source, name, rows)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> dict[str, StreamResult]:
    root = tmp_path_factory.mktemp("streams")

    def run_stream(name: str) -> StreamResult:
        source = root / name / "source"
        output = str(root / name / "out")
        tables = make_edge_case_tables(2)
        run_incremental = run_final = partial(
            JOBS[name], spark, str(source), output=output, pace=Pace(1)
        )
        if name == "stream_outreach_run":
            run_incremental = partial(run_final, input_is_complete=False)
            # The job ignores older rows, so keeping them would make the first files no-ops.
            recent = (
                row
                for row in tables["credit_usage"]
                if (NOW - row["received_at"]).days < 10
            )
            tables["credit_usage"] = sorted(recent, key=lambda row: row["received_at"])

        append_input_files(source, tables, 0)
        run_incremental()
        append_input_files(source, tables, 1)
        outages.restart_until_done(run_incremental, output)
        for file_index in range(2, NUM_FILES):
            append_input_files(source, tables, file_index)
        return StreamResult(
            str(source), output, outages.stops[output], run_final().toArrow()
        )

    with failing_storage() as outages, ThreadPoolExecutor(len(STREAMS)) as pool:
        return dict(zip(STREAMS, pool.map(run_stream, STREAMS), strict=True))


@pytest.mark.parametrize("name", STREAMS)
def test_batching_and_restarts_do_not_change_result(finished, name):
    assert finished[name].stops and finished[name].rows.num_rows
    assert_matches_sql(finished[name].rows, name, finished[name].source)


def test_leads_are_incrementally_delivered_and_recorded_exactly_once(spark, finished):
    result = finished["stream_outreach_run"]
    working_copy = WorkingCopy.open(spark, result.source, result.output)
    assert len(working_copy.outbox.batch_ids()) > 1
    for sink_df in (working_copy.outbox.read(), working_copy.ledger.read_batches()):
        assert_same_rows(
            sink_df.select("account_id"), result.rows.select(["account_id"])
        )


def test_each_feed_line_is_stored_once_in_usage_or_quarantine(spark, finished):
    result = finished["stream_usage_feed_ingest"]
    usage_df, quarantine_df = (
        spark.read.parquet(f"{result.output}/{name}")
        for name in ("usage", "quarantine")
    )
    stored_df = usage_df.select("line_id").union(quarantine_df.select("line_id"))
    assert_same_rows(
        stored_df,
        run_duckdb_query(result.source, "SELECT DISTINCT line_id FROM usage_feed"),
    )


def test_late_rows_are_written_to_late_table_with_all_columns(spark, finished):
    result = finished["stream_hourly_usage"]
    late_df = spark.read.parquet(f"{result.output}/late").drop("version")
    assert_same_rows(late_df, run_reference_sql(result.source, "late_usage_rows"))


def test_stream_rejects_restart_with_different_settings(spark, finished):
    result = finished["stream_hourly_usage"]
    with pytest.raises(ValueError, match="is in use"):
        stream_hourly_usage(spark, result.source, result.output, late_after_hours=1)


def test_refund_retracts_alert(spark, tmp_path, output):
    for credits, expected_count in [(61, 7), (-1, 0)]:
        append_file(tmp_path, "credit_usage", [action("w", "a", credits)])
        assert (
            stream_trailing_week_alerts(spark, str(tmp_path), output=output).count()
            == expected_count
        )


def test_late_action_merges_two_sessions(spark, tmp_path, output):
    for minutes, expected_counts in [([0, 60], [1, 1]), ([30], [3])]:
        timestamps = (NOW + minute * MINUTE for minute in minutes)
        append_file(
            tmp_path,
            "credit_usage",
            [action("w", "a", 1, created_at=ts) for ts in timestamps],
        )
        assert (
            column(stream_usage_sessions(spark, str(tmp_path), output), "actions")
            == expected_counts
        )


def test_rows_with_same_timestamp_are_aggregated_across_batches(
    spark, tmp_path, output
):
    append_file(tmp_path, "workspaces", [workspace("refunded"), workspace("kept")])
    append_file(tmp_path, "accounts", [account("a"), account("b")])
    append_file(tmp_path, "sent_leads", [])
    append_file(
        tmp_path, "credit_usage", [action("refunded", "a", 61), action("kept", "b", 61)]
    )
    append_file(tmp_path, "credit_usage", [action("refunded", "a", -1)])
    sent_df = stream_outreach_run(
        spark, str(tmp_path), output=output, pace=Pace(files_per_batch=1)
    )
    assert to_sorted_tuples(
        sent_df.select("account_id", "workspace_total_credits")
    ) == [("b", 61)]
    [payload] = column(
        WorkingCopy.open(spark, str(tmp_path), output).outbox.read(), "payload"
    )
    assert json.loads(payload)["email"] == "b@firm.example"


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_leads_are_independent_of_batch_size_when_files_overlap_in_time(
    spark, tmp_path, files_per_batch
):
    tables = make_edge_case_tables(3)
    rng = random.Random(3)
    for name in STATIC_TABLES:
        append_file(tmp_path, name, tables[name])
    files = [[], [], []]
    for row in tables["credit_usage"]:
        # The last file gets only the latest rows, so the first two finalize some results without it.
        rng.choice(files if row["received_at"] > YESTERDAY else files[:2]).append(row)
    for rows in files:
        append_file(tmp_path, "credit_usage", rows)
    sent_df = stream_outreach_run(spark, str(tmp_path), pace=Pace(files_per_batch))
    assert_matches_sql(sent_df, "stream_outreach_run", tmp_path)


def test_row_behind_watermark_is_reported_and_counted(spark, tmp_path, output, caplog):
    append_file(tmp_path, "workspaces", [workspace("w")])
    append_file(tmp_path, "accounts", [account("a")])
    append_file(tmp_path, "sent_leads", [])
    for credits, received_at in [(60, NOW), (1, YESTERDAY)]:
        append_file(
            tmp_path,
            "credit_usage",
            [action("w", "a", credits, received_at=received_at)],
        )
        sent_df = stream_outreach_run(spark, str(tmp_path), output=output)
    assert to_sorted_tuples(sent_df) == [("a", "w", NOW, 61, 61)]
    [overdue_path] = Path(output).glob("stream-*/overdue")
    assert str(overdue_path) in caplog.text
    assert column(spark.read.parquet(str(overdue_path)), "moment") == [YESTERDAY]


def test_only_pending_steps_are_staged(spark, tmp_path, output):
    append_file(tmp_path, "workspaces", [workspace("w")])
    append_file(tmp_path, "accounts", [account("a")])
    append_file(tmp_path, "sent_leads", [])
    timestamps = [NOW + minute * MINUTE for minute in range(6)]
    for batch in (timestamps[:3], timestamps[3:]):
        append_file(
            tmp_path,
            "credit_usage",
            [action("w", "a", 25, received_at=ts) for ts in batch],
        )
        sent_df = stream_outreach_run(
            spark, str(tmp_path), output=output, input_is_complete=False
        )
    assert to_sorted_tuples(sent_df) == [("a", "w", timestamps[2], 75, 75)]
    [staging_path] = Path(output).glob("stream-*/steps")
    assert sorted(column(read_stored(spark, str(staging_path)), "moment")) == [
        timestamps[2],
        timestamps[5],
    ]


def test_nulls_duplicates_and_empty_files_match_single_batch_result(
    spark, tmp_path, output
):
    append_file(
        tmp_path, "workspaces", [workspace("w"), workspace("w"), workspace(None)]
    )
    append_file(
        tmp_path,
        "accounts",
        [account("a"), account("a"), account("idle"), account(None)],
    )
    append_file(tmp_path, "sent_leads", [{}])
    rows_with_nulls = [
        action("w", None, 58),
        action(None, "a", 99),
        action("w", "idle", None),
    ]
    duplicates = [action("w", "a", 1, received_at=NOW)] * 2
    for rows in ([], [*rows_with_nulls, action("w", "unknown", 1)], [], duplicates):
        append_file(tmp_path, "credit_usage", rows)
        sent_df = stream_outreach_run(
            spark, str(tmp_path), output=output, input_is_complete=rows is duplicates
        )
    assert to_sorted_tuples(sent_df) == [("a", "w", NOW, 61, 2)]


@contextmanager
def written_plans() -> Iterator[list[str]]:
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def test_accounts_are_semi_joined_once_and_only_eligible_ones_are_sent(spark, tmp_path):
    account_ids = ("a", "staff", "no address", "unknown", None)
    usage = [action("w", id_, 20) for id_ in account_ids] + [
        action("w", "a", 1, received_at=NOW)
    ]
    accounts = [
        account("a"),
        account("a"),
        account("a", first_name="Ada"),
        account(None),
    ]
    accounts += [
        account("staff", is_internal_account=True),
        account("no address", email=None),
    ]
    source = write_tables(
        tmp_path, credit_usage=usage, workspaces=[workspace("w")], accounts=accounts
    )
    with written_plans() as plans:
        sent_df = stream_outreach_run(spark, source, input_is_complete=False)
    assert to_sorted_tuples(sent_df) == [("a", "w", YESTERDAY, 100, 20)]
    assert len(re.findall(r"Join .*account_id.* LeftSemi", "\n".join(plans))) == 1


def test_lead_search_is_skipped_when_only_paying_workspaces_have_usage(spark, tmp_path):
    usage = [action("w", "a", 61)]
    paying_workspaces = [workspace("w", plan_name="pro")]
    source = write_tables(
        tmp_path,
        credit_usage=usage,
        workspaces=paying_workspaces,
        accounts=[account("a")],
    )
    with written_plans() as plans:
        assert stream_outreach_run(spark, source).isEmpty()
    assert not re.search(r"accounts\.parquet|Window", "".join(plans))


def test_rejected_batch_is_retried_even_if_leads_no_longer_qualify(
    spark, tmp_path, output
):
    tables = {"credit_usage": [action("w", "a", 61)], "accounts": [account("a")]}
    source = write_tables(tmp_path, workspaces=[workspace("w")], **tables)
    working_copy = WorkingCopy.open(spark, source, output)
    with pytest.raises(SimulatedRejection):
        stream_outreach_run(
            spark, source, output=output, receiver=FailingReceiver(working_copy.outbox)
        )
    write_tables(tmp_path, workspaces=[workspace("w", plan_name="pro")], **tables)
    stream_outreach_run(spark, source, output=output)
    for sink_df in (working_copy.outbox.read(), working_copy.ledger.read_batches()):
        assert column(sink_df, "account_id") == ["a"]


def test_small_batches_preserve_old_week_partitions_and_bound_file_count(
    spark, tmp_path, output
):
    append_file(
        tmp_path, "credit_usage", [action("w", "a", 1, created_at=NOW - 5 * WEEK)]
    )
    for minute in range(17):
        append_file(
            tmp_path,
            "credit_usage",
            [action("w", "a", 1, created_at=NOW + minute * MINUTE)],
        )
    sessions_df = stream_usage_sessions(
        spark, str(tmp_path), output, Pace(files_per_batch=1)
    )
    assert sorted(column(sessions_df, "actions")) == [1, 17]
    assert len(list(Path(output).glob("sessions/*/week=2026-04-13"))) == 1
    for df in (sessions_df, read_stored(spark, f"{output}/seen_usage_ids")):
        assert len(df.inputFiles()) <= 12
