"""Tests for the persisted output of full-refresh jobs."""

from __future__ import annotations

import pytest

from leadspring.jobs import JOBS
from leadspring.plans.leads.candidates import lead_columns
from leadspring.plans.ledger.posts import posted_leads_parse
from leadspring.plans.loading.feed import usage_feed_normalize
from leadspring.plans.outreach.run import outreach_payload
from leadspring.rules import DEFAULT_RULES
from leadspring.sources.schemas import (
    CREDIT_USAGE,
    QUARANTINED_LINES,
    find_schema_mismatches,
)
from leadspring.sources.tables import read_stored
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    column,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.tables import NOW, write_tables

OVERWRITTEN_TABLES = {
    "usage_feed_normalize": "normalized",
    "posted_leads_parse": "posted",
    "sent_ledger_compaction": "sent_accounts",
    "workspace_plan_history": "plan_history",
    "approx_active_accounts": "summaries",
    "approx_do_not_contact": "summary",
}


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("sent_ledger_compaction", "sent_accounts"),
        ("workspace_plan_history", "plan_history"),
    ],
)
def test_stored_result_matches_reference_sql(spark, awkward, output, name, table):
    JOBS[name](spark, awkward, output=output)
    assert_matches_sql(read_stored(spark, f"{output}/{table}"), name, awkward)


@pytest.mark.parametrize(("name", "table"), OVERWRITTEN_TABLES.items())
def test_rerun_overwrites_output_table(spark, sources, output, name, table):
    JOBS[name](spark, sources["empty"], output=output)
    before = read_stored(spark, f"{output}/{table}").toArrow()
    result_df = JOBS[name](spark, sources["awkward"], output=output)
    assert read_stored(spark, f"{output}/{table}").toArrow() != before
    assert_same_rows(JOBS[name](spark, sources["awkward"], output=output), result_df)


def test_feed_is_split_into_typed_usage_and_quarantined_raw_lines(
    spark, awkward, output
):
    usage_feed_normalize(spark, awkward, output)
    usage_df = spark.read.parquet(f"{output}/normalized/version=0/kind=usage")
    assert not find_schema_mismatches(CREDIT_USAGE, usage_df.schema)
    quarantine_df = read_stored(spark, f"{output}/normalized").filter(
        "kind = 'quarantine'"
    )
    assert_same_rows(
        quarantine_df.to(QUARANTINED_LINES),
        run_reference_sql(awkward, "rejected_feed_lines"),
    )


def test_edge_case_feed_lines_get_expected_validation_status(spark, tmp_path):
    # The malformed values are synthetic.
    cases = {
        '"micro_credits": "{\\"value\\":\\"7\\"} junk"': ("bad_credits", None),
        f'"micro_credits": {"9" * 1200}': ("bad_credits", None),
        f'"extra": {"9" * 1200}, "micro_credits": {{"value": "7"}}': ("ok", 7),
        f'"{"n" * 60_000}": 1, "micro_credits": {{"value": "8"}}': ("ok", 8),
    }
    lines = [
        {"line_id": i, "received_at": NOW, "raw_line": f'{{"usage_id": 1, {fragment}}}'}
        for i, fragment in enumerate(cases)
    ]
    result_df = usage_feed_normalize(spark, write_tables(tmp_path, usage_feed=lines))
    actual = to_sorted_tuples(result_df.select("line_id", "status", "micro_credits"))
    assert [row[1:] for row in actual] == list(cases.values())


def test_posted_batch_round_trips_to_sent_leads(spark, awkward, tmp_path, output):
    body = f"[{','.join(column(outreach_payload(spark, awkward), 'payload'))}]"
    # The unparseable bodies are synthetic.
    bodies = [body, "[]", body[:-1], None]
    posts = [
        {"post_id": i, "batch_id": "b", "attempt": 1, "posted_at": NOW, "body": text}
        for i, text in enumerate(bodies)
    ]
    posted_leads_parse(
        spark, write_tables(tmp_path, webhook_posts=posts * 2), output=output
    )
    stored_df = read_stored(spark, f"{output}/posted")
    leads_df = stored_df.filter("kind = 'lead'").select(*lead_columns(DEFAULT_RULES))
    assert_matches_sql(leads_df, "daily_outreach_run", awkward)
    quarantine_df = stored_df.filter("kind = 'quarantine'")
    assert to_sorted_tuples(quarantine_df.select("post_id", "body")) == [
        (2, body[:-1]),
        (3, None),
    ]
