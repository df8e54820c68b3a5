"""Tests for jobs on small inputs with hand-computed results. All personal data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leadspring.functions.times import DAY, HOUR, MICROSECOND, WEEK
from leadspring.jobs import JOBS
from leadspring.sources.tables import read_stored
from tests.compare import column, to_sorted_tuples
from tests.tables import (
    NOW,
    YESTERDAY,
    account,
    action,
    change,
    workspace,
    write_tables,
)


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns the selected columns."""

    def run_job(name: str, columns: str, **tables) -> list[tuple]:
        return to_sorted_tuples(
            JOBS[name](spark, write_tables(tmp_path, **tables)).select(columns.split())
        )

    return run_job


def post(post_id: int, batch_id: str, account_ids: str, **overrides) -> dict:
    body = json.dumps([{"account_id": account_id} for account_id in account_ids])
    defaults = {
        "post_id": post_id,
        "batch_id": batch_id,
        "attempt": 1,
        "posted_at": NOW,
    }
    return defaults | {"http_status": 200, "body": body} | overrides


def make_candidate_tables(account_ids: str) -> dict[str, list[dict]]:
    """Build tables in which each account qualifies in a workspace with the same ID."""
    return {
        "credit_usage": [action(id_, id_, 61) for id_ in account_ids],
        "workspaces": [workspace(id_) for id_ in account_ids],
        "accounts": [account(id_) for id_ in account_ids],
    }


def test_duplicate_delivery_cause_is_derived_from_ledger(result):
    posts = [post(1, "first", "abcde", posted_at=YESTERDAY), post(2, "second", "abcd")]
    posts += [post(3, "first", "e"), post(4, "third", "e", http_status=300)]
    sent_times = [
        ("a", NOW - MICROSECOND),
        ("a", None),
        ("b", NOW),
        ("c", None),
        ("c", NOW),
    ]
    ledger = [{"account_id": id_, "sent_at": ts} for id_, ts in sent_times]
    tables = {"webhook_posts": posts, "sent_leads": ledger}
    assert result("duplicate_deliveries", "account_id cause", **tables) == [
        ("a", "ledger_ignored"),
        ("b", "not_recorded"),
        ("c", "undated_record"),
        ("d", "not_recorded"),
    ]


def test_reconciliation_classifies_each_batch_discrepancy(result):
    ledger_counts = {"even": 2, "lost": 0, "half": 1, "twice": 4}
    posts = [post(i, batch_id, "ab") for i, batch_id in enumerate(ledger_counts)] + [
        post(8, "even", "ab")
    ]
    posts.append(post(9, "ghost", "a", http_status=None))
    ledger = [
        {"batch_id": batch_id}
        for batch_id, n in (ledger_counts | {"ghost": 1}).items()
        for _ in range(n)
    ]
    assert result(
        "ledger_batch_reconciliation", "*", webhook_posts=posts, sent_leads=ledger
    ) == [
        ("ghost", 0, 1, "unconfirmed"),
        ("half", 2, 1, "short"),
        ("lost", 2, 0, "unrecorded"),
        ("twice", 2, 4, "surplus"),
    ]


def test_preview_counts_leads_not_accounts(result):
    tables = make_candidate_tables("ab")
    tables["credit_usage"].append(action("b", "a", 1))
    ledger = [{"account_id": "a"}, {"account_id": None}]
    assert result("outreach_run_preview", "*", **tables, sent_leads=ledger) == [
        (1, 2, 3)
    ]


def test_credit_share_uses_workspace_total_net_of_refunds(result):
    usage = [action("w", "a", 100), action("w", None, 20), action("w", "b", -40)]
    usage.append(action("at the threshold", "a", 60))
    assert result("user_credit_totals", "*", credit_usage=usage) == [
        ("w", "a", 80, 100, 1, 1.25)
    ]


def test_eligibility_boundary_conditions(result):
    cutoff = datetime(2026, 3, 23)
    workspaces = [
        *[workspace("on the day", workspace_created_at=cutoff, plan_name="BASIC")] * 2,
        workspace("just before", workspace_created_at=cutoff - MICROSECOND),
        workspace("padded", plan_name="basic "),
        workspace("unflagged", is_internal_workspace=None),
    ]
    assert result("eligible_workspaces", "workspace_id", workspaces=workspaces) == [
        ("on the day",)
    ]
    emails = {
        "empty": "",
        "none": None,
        "test": "a+TEST@b",
        "staff": "a@Staff.example.org",
    }
    accounts = [account(id_, email=email) for id_, email in emails.items()]
    assert result("eligible_accounts", "account_id", accounts=accounts) == [("empty",)]


def test_stale_plan_check_uses_latest_change_as_of_run_time(result):
    changes = [
        change("a", "Team", NOW),
        change("b", "basic", YESTERDAY, is_deleted=True),
    ]
    changes += [change("c", "team", NOW + MICROSECOND)]
    changes += [change("d", "team", YESTERDAY), change("d", "basic", YESTERDAY)]
    tables = make_candidate_tables("abcd") | {"workspace_changes": changes}
    rows = result("stale_plan_leads", "account_id status", **tables)
    assert rows == [("a", "paying"), ("b", "closed")]


def test_import_list_deduplicates_new_mailboxes_by_highest_usage(result):
    emails = {
        "a": "Ann+x@firm.example",
        "b": " ann@firm.example",
        "c": "cy@firm.example",
        "d": "",
    }
    tables = make_candidate_tables("abcd") | {
        "accounts": [account(k, email=v) for k, v in emails.items()]
    }
    tables["credit_usage"].append(action("b", "b", 1))
    contacts = [{"contact_id": "r", "email": "CY+old@firm.example "}]
    rows = result(
        "crm_import_list", "mailbox account_id", **tables, crm_contacts=contacts
    )
    assert rows == [("ann@firm.example", "b")]


def test_turnover_distinguishes_workspace_threshold_crossing_from_newly_active_user(
    result,
):
    week_ago = NOW - WEEK
    after_previous_run = YESTERDAY + MICROSECOND
    usage = [
        action("a", "a", 61, created_at=week_ago),
        action("a", "d", 1, received_at=after_previous_run),
    ]
    usage += [action("b", "b", 61, created_at=week_ago - MICROSECOND)]
    usage += [action("c", "c", 60), action("c", "c", 1, received_at=after_previous_run)]
    assert result(
        "candidate_turnover",
        "*",
        **make_candidate_tables("abcd") | {"credit_usage": usage},
    ) == [
        ("a", "d", "entered", "user", 0, 1),
        ("b", "b", "left", "workspace", 61, 0),
        ("c", "c", "entered", "workspace", 60, 61),
    ]


def test_arrival_delay_thresholds_are_inclusive(result):
    delays = [-HOUR, HOUR, HOUR + MICROSECOND, WEEK, WEEK + HOUR]
    usage = [action("w", "a", 1, received_at=YESTERDAY + delay) for delay in delays]
    rows = result("usage_arrival_delays", "*", credit_usage=usage)
    assert rows == [(date(2026, 5, 17), 5, 0.4, 0.6, 0.8, 169)]


def test_conversion_requires_upgrade_within_two_weeks_after_contact(result):
    delays = {"a": 0 * HOUR, "b": 2 * HOUR, "c": 2 * WEEK, "d": 2 * WEEK + MICROSECOND}
    ledger = [
        {"workspace_id": id_, "sent_at": ts}
        for id_ in "abcde"
        for ts in (YESTERDAY, NOW)
    ]
    changes = [change(id_, "team", YESTERDAY + delay) for id_, delay in delays.items()]
    rows = result(
        "outreach_conversion", "*", sent_leads=ledger, workspace_changes=changes
    )
    assert rows == [(date(2026, 5, 11), 5, 1, 2, 0.5, 169)]


def test_spike_requires_baseline_and_strictly_exceeds_both_thresholds(result):
    cases = {"spike": (280, 14, 101), "fivefold": (280, 14, 100), "small": (1, 1, 60)}
    usage = []
    for id_, (prior_credits, days_ago, current_credits) in (
        cases | {"too long ago": (14, 15, 900)}
    ).items():
        usage.append(action(id_, "a", prior_credits, created_at=NOW - days_ago * DAY))
        usage.append(action(id_, "a", current_credits, created_at=NOW))
    assert result("usage_spikes", "*", credit_usage=usage) == [
        ("spike", NOW.date(), 101, 20, 5.05)
    ]


def test_seat_overage_counts_distinct_accounts_regardless_of_credits(result):
    usage = [
        action(id_, user, None)
        for id_ in ("over", "full")
        for user in ("a", "a", "b", None)
    ]
    seats = [("over", 1), ("over", 1), ("full", 1), ("full", 2)]
    workspaces = [workspace(id_, billable_accounts=count) for id_, count in seats]
    rows = result("seat_overage", "*", credit_usage=usage, workspaces=workspaces)
    assert rows == [("over", 1, 2, 1, 0)]


def test_threshold_crossing_includes_window_start_and_same_timestamp_refund(result):
    first_usage_times = {
        "in": NOW - WEEK,
        "out": NOW - WEEK - MICROSECOND,
        "refunded": NOW,
    }
    usage = [
        action(id_, "a", 60, created_at=ts) for id_, ts in first_usage_times.items()
    ]
    usage += [action(id_, "a", 1, created_at=NOW) for id_ in first_usage_times]
    usage.append(action("refunded", "b", -1, created_at=NOW))
    rows = result("first_threshold_crossing", "*", credit_usage=usage)
    assert rows == [("in", NOW, 61, 2, NOW - WEEK)]


def test_lift_and_confidence_interval_match_published_example(result):
    start = NOW - 2 * WEEK
    assignments, changes = [], []
    for arm, num_upgraded, size in [
        ("send", 56, 70),
        ("control", 48, 80),
        ("pending", 1, 1),
    ]:
        for i in range(size):
            row = {"workspace_id": f"{arm}{i}", "arm": arm, "assigned_at": start}
            assignments += [row | {"assignment_id": len(assignments)}]
            assignments += [row | {"assignment_id": len(assignments), "arm": "send"}]
            paid_at = NOW + MICROSECOND * (i >= num_upgraded)
            changes.append(change(row["workspace_id"], "Team", paid_at))
    assigned_late = {
        "workspace_id": "late",
        "assigned_at": start + MICROSECOND,
        "assignment_id": -1,
    }
    already_paying = {"workspace_id": "paid", "assigned_at": start, "assignment_id": -2}
    assignments += [row | {"arm": "send"} for row in (assigned_late, already_paying)]
    changes.append(change("paid", "team", start))
    rows = result(
        "holdout_lift", "*", holdout_arms=assignments, workspace_changes=changes
    )
    assert [row[0] for row in rows] == [None, date(2026, 5, 4)]
    # Newcombe (1998), Statistics in Medicine 17, example (a), method 10.
    expected = pytest.approx((70, 56, 0.8, 80, 48, 0.6, 0.2, 0.0524, 0.3339), abs=5e-5)
    assert [row[1:] for row in rows] == [expected, expected]


def test_purge_redacts_only_contact_fields_and_removes_them_from_all_files(
    spark, tmp_path, output
):
    cutoff = NOW - 30 * DAY
    body_template = (
        '[ {"account_id":"here", "email": %s, "n": 1.50, "x": {"email": "[nested,"}},\n'
        '{"ph\\u006fne":%s,"account_id":"gone","last_name" :%s} ]'
    )
    body = body_template % (
        '"kept@firm.example"',
        '{"secret": [1, "}"]}',
        ' "Secret \\" ,"',
    )
    posts = [
        post(1, "b", "", posted_at=cutoff, body=body),
        post(2, "b", "", body=body[:-1]),
    ]
    sent_times = [
        ("here", cutoff),
        ("here", None),
        ("here", cutoff - MICROSECOND),
        (None, NOW),
    ]
    ledger = [
        {
            "account_id": id_,
            "sent_at": ts,
            "email": "secret" if i > 1 else "kept",
            "domain": "d",
        }
        for i, (id_, ts) in enumerate(sent_times)
    ]
    accounts = [account("here")]
    source = write_tables(
        tmp_path, webhook_posts=posts, sent_leads=ledger, accounts=accounts
    )

    def run_purge(**settings) -> list[str | None]:
        JOBS["contact_data_purge"](spark, source, output=output, **settings)
        return column(
            read_stored(spark, f"{output}/webhook_posts").orderBy("post_id"), "body"
        )

    assert run_purge() == [
        body_template % ('"kept@firm.example"', "null", "null"),
        None,
    ]
    files = Path(output).rglob("*.parquet")
    assert (
        "secret"
        not in str([pq.ParquetFile(file).read().to_pylist() for file in files]).lower()
    )
    stored_df = read_stored(spark, f"{output}/ledger").select(
        "account_id", "email", "domain"
    )
    assert to_sorted_tuples(stored_df) == [
        (None, None, "d"),
        ("here", None, "d"),
        *[("here", "kept", "d")] * 2,
    ]

    redacted_bodies = [
        (body_template % ("null", "null", "null")).replace(" null", "null"),
        None,
    ]
    assert run_purge(cutoff=cutoff + HOUR) == run_purge() == redacted_bodies
