"""Test the order and number of side effects in an outreach run."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadspring.plans.ledger.recovery import undelivered_leads_redrive
from leadspring.plans.outreach import dispatch, run
from leadspring.plans.outreach.audiences import assign_holdout_arm, outreach_holdout
from leadspring.plans.outreach.dispatch import WorkingCopy, run_with_retry
from leadspring.plans.outreach.drills import overlapping_runs_send_once
from leadspring.plans.outreach.run import (
    daily_outreach_run,
    outreach_payload,
    run_on_demand,
    run_outreach,
)
from leadspring.rules import DEFAULT_RULES
from leadspring.sources import claims
from leadspring.sources.receivers import Outbox
from leadspring.sources.schemas import SchemaMismatch
from leadspring.streaming.outreach import stream_outreach_run
from tests.compare import (
    assert_same_rows,
    column,
    to_records,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.tables import NOW, account, action, workspace, write_tables


@pytest.fixture
def source(tmp_path) -> str:
    """Write three leads: one account in two workspaces, and one already sent for another workspace."""
    return write_tables(
        tmp_path / "tables",
        credit_usage=[
            action("w1", "new", 70),
            action("w2", "new", 300),
            action("w1", "old", 5),
        ],
        workspaces=[workspace("w1"), workspace("w2")],
        accounts=[account("new", first_name="Nia"), account("old")],
        sent_leads=[
            {"account_id": "old", "workspace_id": "elsewhere"},
            {"account_id": None},
        ],
    )


@pytest.fixture
def copy(spark, source, output) -> WorkingCopy:
    return WorkingCopy.open(spark, source, output)


@pytest.fixture
def start(spark, source, copy):
    def start_run(**overrides) -> tuple[int, int, int, int]:
        rules = replace(DEFAULT_RULES, **overrides)
        report = run_outreach(spark, source, rules, copy.ledger, copy.outbox)
        return report.sent, report.skipped, report.total, report.resumed

    return start_run


def inject_failures(monkeypatch, target, method_name: str, times: int) -> list[tuple]:
    """Patch a method to fail its first `times` calls and return a list that records every call."""
    original, calls = getattr(target, method_name), []

    def flaky_method(*args):
        calls.append(args)
        if len(calls) <= times:
            raise OSError(f"{method_name} failed")
        return original(*args)

    monkeypatch.setattr(target, method_name, flaky_method)
    return calls


def test_account_is_sent_for_all_workspaces_and_skipped_in_later_runs(start, copy):
    assert start() == (2, 1, 3, 0)
    assert start(as_of=NOW + timedelta(days=1)) == (0, 3, 3, 0)
    [batch_id] = copy.outbox.batch_ids()
    recorded_df = copy.ledger.read().filter("sent_at IS NOT NULL")
    assert to_sorted_tuples(
        recorded_df.select("workspace_id", "first_name", "total_credits", "batch_id")
    ) == [
        ("w1", "Nia", 70, batch_id),
        ("w2", "Nia", 300, batch_id),
    ]


def test_run_without_leads_delivers_and_records_nothing(start, copy):
    assert start(threshold=1000) == (0, 0, 0, 0)
    assert copy.outbox.batch_ids() == copy.ledger.batch_ids() == []


def test_missing_destination_fails_before_any_read():
    with pytest.raises(ValueError, match="no destination"):
        run_outreach(
            spark=None, source="", rules=DEFAULT_RULES, ledger=None, receiver=None
        )


def test_each_step_recovers_from_one_transient_failure(monkeypatch, start, copy):
    inject_failures(monkeypatch, run, "candidate_leads", times=1)
    inject_failures(monkeypatch, copy.ledger, "read", times=1)
    inject_failures(monkeypatch, copy.ledger, "append", times=1)
    deliver_calls = inject_failures(monkeypatch, copy.outbox, "deliver", times=1)
    assert start() == (2, 1, 3, 0)
    assert len(deliver_calls) == 2


def test_retry_waits_for_configured_delay(monkeypatch):
    events = []
    monkeypatch.setattr(dispatch.time, "sleep", events.append)
    with pytest.raises(ZeroDivisionError):
        run_with_retry(
            "step", lambda: events.append("try") or 1 / 0, timedelta(minutes=5)
        )
    assert events == ["try", 300, "try"]


def test_later_run_resumes_failed_batch_unchanged(monkeypatch, start, copy):
    deliver_calls = inject_failures(monkeypatch, copy.outbox, "deliver", times=2)
    with pytest.raises(OSError, match="deliver failed"):
        start()
    assert copy.ledger.batch_ids() == []
    assert start(as_of=NOW + timedelta(days=30)) == (0, 0, 0, 2)
    assert [batch_id for batch_id, *_ in deliver_calls] == copy.ledger.batch_ids() * 3


def test_failed_ledger_write_does_not_cause_duplicate_delivery(
    monkeypatch, start, copy
):
    inject_failures(monkeypatch, copy.ledger, "append", times=2)
    deliver_calls = inject_failures(monkeypatch, copy.outbox, "deliver", times=0)
    with pytest.raises(OSError, match="append failed"):
        start()
    start()
    assert len(deliver_calls) == 1 and copy.ledger.read().count() == 4


def test_concurrent_run_skips_in_flight_leads(monkeypatch, start, copy):
    original_deliver = copy.outbox.deliver
    concurrent_results = []

    def deliver_with_concurrent_run(*args):
        concurrent_results.append(start(threshold=100))
        original_deliver(*args)

    monkeypatch.setattr(copy.outbox, "deliver", deliver_with_concurrent_run)
    assert start() == (2, 1, 3, 0)
    assert concurrent_results == [(0, 1, 1, 0)]


def test_failed_on_demand_run_returns_error_response(spark, monkeypatch, source, copy):
    inject_failures(monkeypatch, copy.outbox, "deliver", times=2)
    expected_responses = {
        "x": {"error": "the threshold must be a number, not 'x'"},
        "": {"error": "deliver failed", "sent_accounts": 1, "skipped": 1, "net_new": 2},
    }
    for raw_threshold, expected in expected_responses.items():
        response = run_on_demand(
            spark, source, DEFAULT_RULES, copy.ledger, copy.outbox, raw_threshold
        )
        assert response == {"success": False, **expected}


def test_concurrent_attempts_of_same_run_deliver_once(monkeypatch, start, copy):
    monkeypatch.setattr(claims, "LEASE", timedelta(seconds=8))
    original_deliver = copy.outbox.deliver
    concurrent_results = []

    def deliver_with_concurrent_run(*args):
        concurrent_results.append(None)
        if len(concurrent_results) == 1:
            concurrent_results[0] = start()
        original_deliver(*args)

    monkeypatch.setattr(copy.outbox, "deliver", deliver_with_concurrent_run)
    assert start() == (2, 1, 3, 0)
    assert concurrent_results == [(0, 3, 3, 0)]


def test_failed_batch_is_redelivered_only_to_original_receiver(
    spark, monkeypatch, source, copy, tmp_path
):
    custom_outbox = Outbox(spark, str(tmp_path / "elsewhere"))
    inject_failures(monkeypatch, custom_outbox, "deliver", times=2)
    with pytest.raises(OSError, match="deliver failed"):
        daily_outreach_run(
            spark, source, output=copy.folder.path, receiver=custom_outbox
        )
    undelivered_leads_redrive(spark, source, output=copy.folder.path)
    assert copy.outbox.batch_ids() == copy.ledger.batch_ids() == []
    daily_outreach_run(spark, source, output=copy.folder.path, receiver=custom_outbox)
    assert column(custom_outbox.read(), "account_id") == ["new", "new"]


@pytest.mark.parametrize(
    "job", [outreach_holdout, undelivered_leads_redrive, stream_outreach_run]
)
def test_delivery_jobs_accept_custom_receiver(spark, awkward, tmp_path, output, job):
    custom_outbox = Outbox(spark, str(tmp_path / "elsewhere"))
    job(spark, awkward, output=output, receiver=custom_outbox)
    copy = WorkingCopy.open(spark, awkward, output)
    assert (
        custom_outbox.batch_ids()
        == copy.ledger.batch_ids()
        != copy.outbox.batch_ids()
        == []
    )


@pytest.mark.parametrize("fault", ["missing", "array<int> instead of"])
@pytest.mark.parametrize(
    "place",
    [
        "credit_usage.micro_credits",
        "workspaces.plan_name",
        "accounts.email",
        "crm_leads.lead_id",
        "crm_contacts.created_at",
        "sent_leads.account_id",
    ],
)
def test_schema_mismatch_fails_run_before_any_write(
    spark, source, output, place, fault
):
    table_name, col_name = place.split(".")
    table = pq.read_table(f"{source}/{table_name}.parquet")
    array_col = pa.nulls(len(table), pa.list_(pa.int32()))
    table = table.drop_columns(col_name).append_column(
        "x" if fault == "missing" else col_name, array_col
    )
    pq.write_table(table, f"{source}/{table_name}.parquet")
    for job in (daily_outreach_run, stream_outreach_run)[
        : 1 if table_name.startswith("crm") else 2
    ]:
        with pytest.raises(SchemaMismatch, match=f"{place} is {fault}"):
            job(spark, source, output=output)
    assert not Path(output).exists()


def user(row: dict) -> tuple[str, str]:
    return row["workspace_id"], row["account_id"]


def get_expected_leads(source: str) -> list[dict]:
    return to_records(run_reference_sql(source, "daily_outreach_run"))


@pytest.mark.parametrize("warehouse", ["awkward", "realistic"])
def test_payloads_deserialize_to_new_leads_in_order(spark, sources, warehouse):
    rows = to_records(outreach_payload(spark, sources[warehouse]))
    expected = get_expected_leads(sources[warehouse])
    leads = json.loads(f"[{','.join(row['payload'] for row in rows)}]")
    for lead in leads:
        lead["workspace_created_at"] = datetime.fromisoformat(
            lead["workspace_created_at"]
        )
    assert sorted(map(repr, leads)) == sorted(map(repr, expected))
    assert [row["seq_no"] for row in rows] == list(range(1, len(expected) + 1))
    assert list(map(user, rows)) == list(map(user, leads))
    sort_keys = [
        (-lead["workspace_total_credits"], -lead["user_credits"], *user(lead))
        for lead in leads
    ]
    assert sort_keys == sorted(sort_keys)


def test_no_payload_batch_is_written_without_new_leads(spark, sources, output):
    assert outreach_payload(spark, sources["empty"], output=output).isEmpty()
    assert Outbox(spark, output).batch_ids() == []


@pytest.mark.parametrize("warehouse", ["awkward", "realistic"])
def test_overlapping_runs_send_each_new_account_once(spark, sources, warehouse):
    expected = get_expected_leads(sources[warehouse])
    rows = to_sorted_tuples(overlapping_runs_send_once(spark, sources[warehouse]))
    assert [row[:3] for row in rows] == sorted(
        {(lead["account_id"], 1, 1) for lead in expected}
    )
    high_usage_ids = {
        lead["account_id"]
        for lead in expected
        if lead["workspace_total_credits"] > 250.5
    }
    assert all(threshold == 60 or id_ in high_usage_ids for id_, *_, threshold in rows)


def test_only_send_arm_is_delivered_and_recorded_across_runs(spark, awkward, output):
    arms_df = outreach_holdout(spark, awkward, output=output, control_share=0.5)
    expected_users = sorted(set(map(user, get_expected_leads(awkward))))
    assert to_sorted_tuples(arms_df.drop("arm")) == expected_users
    assert set(column(arms_df, "arm")) == {"control", "send"}
    assert daily_outreach_run(spark, awkward, output=output).isEmpty()
    copy = WorkingCopy.open(spark, awkward, output)
    for sent_df in (copy.outbox.read(), copy.ledger.read_batches()):
        sent_users_df = sent_df.select("workspace_id", "account_id").distinct()
        assert_same_rows(sent_users_df, arms_df.filter("arm = 'send'").drop("arm"))


def test_ten_percent_holdout_is_deterministic_and_independent_across_salts(spark):
    def get_control_ids(num_workspaces: int, salt: str) -> set[str]:
        ids_df = spark.range(num_workspaces).selectExpr(
            "CAST(id AS string) AS workspace_id"
        )
        return set(
            column(
                ids_df.filter(assign_holdout_arm(0.1, salt) == "control"),
                "workspace_id",
            )
        )

    control_ids = get_control_ids(10_000, "spring")
    assert abs(len(control_ids) - 1000) <= 120
    assert abs(len(control_ids & get_control_ids(10_000, "autumn")) - 100) <= 40
    assert get_control_ids(500, "spring") == {
        id_ for id_ in control_ids if int(id_) < 500
    }
