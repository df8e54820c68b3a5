"""Test jobs with a non-default threshold and lookback against reference SQL adjusted to match."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import pytest

from leadspring.expected_sql import load_expected_sql
from leadspring.jobs import JOBS
from leadspring.rules import DEFAULT_RULES
from leadspring.session import run_concurrently
from tests.compare import assert_same_rows, run_duckdb_query

RULES = replace(DEFAULT_RULES, threshold=20, lookback_days=3)
SQL_REPLACEMENTS = {
    "> 60": "> 20",
    "<= 60": "<= 20",
    "168 HOUR": "72 HOUR",
    "336 HOUR": "144 HOUR",
    "604800000000": "259200000000",
    "2026-05-11 09": "2026-05-15 09",
    "2026-05-10 09": "2026-05-14 09",
}
JOB_NAMES = (
    "candidate_funnel",
    "candidate_turnover",
    "daily_run_backfill",
    "first_threshold_crossing",
    "late_usage_misses",
    "repeated_usage_impact",
    "trailing_week_credits",
    "usage_spikes",
)


@pytest.fixture(scope="module")
def results(spark, awkward):
    def run_job(name: str):
        return JOBS[name](spark, awkward, RULES).toArrow()

    return dict(
        zip(
            JOB_NAMES,
            run_concurrently(spark, [partial(run_job, n) for n in JOB_NAMES]),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql_with_custom_rules(name, results, awkward):
    query = load_expected_sql(name)
    for original, replacement in SQL_REPLACEMENTS.items():
        query = query.replace(original, replacement)
    assert results[name].num_rows
    assert_same_rows(results[name], run_duckdb_query(awkward, query))
