"""Tests for the lead query rules, using one hand-crafted workspace per rule."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime

import pytest

from leadspring.functions.times import DAY, MICROSECOND
from leadspring.plans.leads.candidates import outreach_candidates
from leadspring.rules import DEFAULT_RULES
from tests.compare import column, get_executed_plan, to_records
from tests.tables import NOW, YESTERDAY, account, action, workspace, write_tables

CUTOFF = datetime(2026, 3, 23)
TOO_OLD = {"workspace_created_at": CUTOFF - MICROSECOND}
PASSING_WORKSPACES = [{"plan_name": "BASIC"}, {"workspace_created_at": CUTOFF}]
FAILING_WORKSPACES = [
    *({"plan_name": plan} for plan in ("team", "basic ", None)),
    *({"is_internal_workspace": flag} for flag in (True, None)),
    {"workspace_created_at": None},
    TOO_OLD,
]
PASSING_ACCOUNTS = [{"email": ""}, {"email": "test@internal-example"}]
FAILING_ACCOUNTS = [
    *(
        {"email": email}
        for email in ("a@Internal.example", "a@staff.example", "a+TEST@b", None)
    ),
    *({"is_internal_account": flag} for flag in (True, None)),
]


def make_crm_lead(lead_id, email, created_at=YESTERDAY):
    return {"lead_id": lead_id, "email": email, "created_at": created_at}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    edge_case_workspaces = [
        workspace(str(case), **case) for case in PASSING_WORKSPACES + FAILING_WORKSPACES
    ]
    edge_case_accounts = [
        account(str(case), **case) for case in PASSING_ACCOUNTS + FAILING_ACCOUNTS
    ]
    usage = [
        action("helped", "a", 1),
        action("helped", None, 30),
        action("helped", str({"is_internal_account": True}), 30),
        action("at threshold", "a", 60),
        action("just above", "a", 0, micro_credits=60_000_001),
        action("week old", "a", 61, created_at=NOW - 7 * DAY),
        action("older", "a", 61, created_at=NOW - 7 * DAY - MICROSECOND),
        action("future", "a", 61, created_at=NOW + DAY),
        action("undated", "a", 61, created_at=None),
        *[action("loaded twice", "a", 31)] * 2,
        action("refunds", "a", 61),
        action("refunds", "unknown", 5),
        action("refunds", "b", 0, micro_credits=100_000),
        action("refunds", "b", 0, micro_credits=200_000, capability="upscale"),
        action("refunds", "b", 0, micro_credits=-300_000, capability="generate"),
        action("mixed", "a", 40, capability="imageToVideo"),
        action("mixed", "a", None, capability="upscale"),
        *(
            action("mixed", "a", 10, capability=name)
            for name in ("Edit", "edit ", None)
        ),
        action("renamed", "a", 61),
        *(action("crm", id_, 20) for id_ in ("both", "undated", "tied", "padded")),
        *(action("people", row["account_id"], 20) for row in edge_case_accounts),
    ]
    workspaces = [
        workspace(row["workspace_id"]) for row in usage
    ] + edge_case_workspaces
    usage += [action(row["workspace_id"], "a", 61) for row in edge_case_workspaces]
    return write_tables(
        tmp_path_factory.mktemp("rules"),
        credit_usage=[*usage, action(None, "a", 61), action("unlisted", "a", 61)],
        workspaces=[
            *workspaces,
            workspace(None),
            workspace("renamed", workspace_name=None),
        ],
        accounts=[
            *map(account, ["a", "a", "b", "both", "undated", "tied", "padded", None])
        ]
        + edge_case_accounts,
        crm_leads=[
            make_crm_lead("L1", "both@firm.example", NOW),
            make_crm_lead("L2", "BOTH@firm.example"),
            make_crm_lead("L3", "undated@firm.example"),
            make_crm_lead("L4", "undated@firm.example", None),
            make_crm_lead("L6", "tied@firm.example"),
            make_crm_lead("L5", "tied@firm.example"),
            make_crm_lead("L7", " padded@firm.example"),
            make_crm_lead("L8", ""),
        ],
        crm_contacts=[{"contact_id": "C1", "email": "both@firm.example"}],
    )


@pytest.fixture(scope="module")
def ordered(spark, source):
    return to_records(outreach_candidates(spark, source))


@pytest.fixture(scope="module")
def leads(ordered):
    """Return the leads grouped by workspace ID."""
    leads_by_workspace = defaultdict(list)
    for row in ordered:
        leads_by_workspace[row["workspace_id"]].append(row)
    return leads_by_workspace


def test_anonymous_and_internal_usage_counts_towards_threshold(leads):
    [lead] = leads["helped"]
    assert (lead["workspace_total_credits"], lead["user_credits"]) == (61, 1)


def test_threshold_is_exclusive(leads):
    assert leads["just above"] and not leads["at threshold"]


def test_lookback_window_has_inclusive_start_and_no_upper_bound(leads):
    assert leads["week old"] and leads["future"]
    assert not leads["older"] and not leads["undated"]


def test_duplicate_usage_rows_are_counted(leads):
    assert [lead["user_actions"] for lead in leads["loaded twice"]] == [2]


def test_excludes_fully_refunded_and_unknown_users(leads):
    assert [lead["account_id"] for lead in leads["refunds"]] == ["a"]
    assert not leads[None] and not leads["unlisted"]


def test_capability_columns_require_exact_match_but_totals_include_all_usage(leads):
    [lead] = leads["mixed"]
    for prefix, expected in {
        "user": (70, 5),
        "i2v": (40, 1),
        "upscale": (None, 1),
    }.items():
        assert (lead[f"{prefix}_credits"], lead[f"{prefix}_actions"]) == expected
    assert lead["edit_credits"] is None and lead["edit_actions"] is None


@pytest.mark.parametrize("odd", PASSING_WORKSPACES + FAILING_WORKSPACES, ids=str)
def test_workspace_eligibility(leads, odd):
    assert len(leads[str(odd)]) == (odd in PASSING_WORKSPACES)


def test_account_eligibility_and_empty_email_has_no_crm_match(leads):
    crm_lead_ids = {row["account_id"]: row["sfdc_lead_id"] for row in leads["people"]}
    assert crm_lead_ids == dict.fromkeys(map(str, PASSING_ACCOUNTS))


def test_conflicting_workspace_rows_each_produce_a_lead_with_same_totals(leads):
    variants = {
        (lead["workspace_name"], lead["user_credits"]) for lead in leads["renamed"]
    }
    assert variants == {("Studio renamed", 61), (None, 61)}


def test_crm_ids_come_from_earliest_record(leads):
    assert {
        r["account_id"]: (r["sfdc_lead_id"], r["sfdc_contact_id"]) for r in leads["crm"]
    } == {
        "both": ("L2", "C1"),
        "undated": ("L4", None),
        "tied": ("L5", None),
        "padded": (None, None),
    }


def test_sorts_by_workspace_then_user_credits_descending(ordered):
    sort_keys = [
        (lead["workspace_total_credits"], lead["user_credits"]) for lead in ordered
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


@pytest.mark.parametrize(
    ("settings", "gained", "lost"),
    [
        ({"lookback_days": 8, "until": NOW}, "older", "future"),
        ({"plan": "Team"}, str({"plan_name": "team"}), "helped"),
        (
            {"created_since": date(2026, 3, 22), "threshold": 60.5},
            str(TOO_OLD),
            "just above",
        ),
    ],
)
def test_rules_are_configurable(spark, source, settings, gained, lost):
    rules = replace(DEFAULT_RULES, **settings)
    workspace_ids = column(outreach_candidates(spark, source, rules), "workspace_id")
    assert gained in workspace_ids and lost not in workspace_ids


def test_capabilities_and_email_exclusions_are_configurable(spark, source):
    rules = replace(
        DEFAULT_RULES, capabilities=(("Edit", "big"),), excluded_email_parts=("TIED",)
    )
    result = outreach_candidates(spark, source, rules).toArrow()
    assert set(column(result, "big_credits")) == {10, None}
    assert "tied" not in column(result, "account_id") and "a+TEST@b" in column(
        result, "email"
    )


def test_usage_is_scanned_once_with_lookback_filter_pushed_down(spark, sources):
    candidates_df = outreach_candidates(spark, sources["realistic"])
    candidates_df.collect()
    [scan] = (
        line
        for line in get_executed_plan(candidates_df).splitlines()
        if "credit_usage" in line
    )
    assert "GreaterThanOrEqual(created_at" in scan
    assert "usage_id" not in scan and "received_at" not in scan
