"""Tests that compare each approximate result with the exact result."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from leadspring.plans.estimates.sketches import (
    approx_active_accounts,
    approx_credit_percentiles,
    approx_do_not_contact,
    approx_heavy_workspaces,
)
from leadspring.sources.schemas import CREDIT_USAGE
from leadspring.sources.warehouse import Warehouse
from leadspring.sources.tables import read_stored
from tests.compare import (
    column,
    run_duckdb_query,
    to_records,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.tables import account, write_tables


@pytest.fixture(params=["awkward", "large"])
def source(request, sources) -> str:
    return sources[request.param]


def test_active_accounts_are_within_five_percent(spark, source, output):
    estimates = to_sorted_tuples(approx_active_accounts(spark, source, output))
    for actual, expected in zip(
        estimates,
        to_sorted_tuples(run_reference_sql(source, "exact_active_accounts")),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)

    edit_sketches_df = read_stored(spark, f"{output}/summaries").filter(
        "capability = 'edit'"
    )
    [all_time_estimate] = edit_sketches_df.agg(
        F.hll_sketch_estimate(F.hll_union_agg("summary"))
    ).first()
    actions = to_records(run_reference_sql(source, "named_actions"))
    expected = {
        action["account_id"] for action in actions if action["capability"] == "edit"
    }
    assert all_time_estimate == pytest.approx(len(expected), rel=0.05)


def test_percentile_rank_error_is_within_half_a_percent(spark, source):
    estimates = to_sorted_tuples(approx_credit_percentiles(spark, source))
    weekly_totals = to_sorted_tuples(run_reference_sql(source, "sorted_weekly_totals"))
    for actual, (week, totals) in zip(estimates, weekly_totals, strict=True):
        count = len(totals)
        assert actual[:3] == (week, count, sum(total > 60 for total in totals))
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert totals[min_rank - 1] <= estimate <= totals[max_rank - 1]


def test_finds_all_heavy_hitters_and_excludes_low_usage_workspaces(spark, source):
    exact_counts = run_reference_sql(source, "workspace_actions_per_capability")
    expected = {row[:2]: row[2:] for row in to_sorted_tuples(exact_counts)}
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(approx_heavy_workspaces(spark, source))
    }
    assert actual.keys() >= {
        key for key, (total, count) in expected.items() if count >= total / 100
    }
    for key, estimates in actual.items():
        total, count = expected[key]
        assert count >= total / 200
        assert estimates == (total, pytest.approx(count, abs=total / 200))


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    workspace_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 210 = 1 THEN 'light' ELSE string(id) END"
    usage_df = spark.range(300_000).selectExpr(
        f"{workspace_expr} AS workspace_id", "'edit' AS capability"
    )
    source = Warehouse(tables={"credit_usage": usage_df.to(CREDIT_USAGE)})
    heavy_hitters = to_sorted_tuples(approx_heavy_workspaces(spark, source))
    assert heavy_hitters == [("edit", "heavy", 300_000, pytest.approx(3000, abs=300))]


def test_do_not_contact_bloom_filter_is_compact_with_no_false_negatives(
    spark, source, output
):
    def get_account_ids(table: str) -> set[str]:
        return set(column(run_duckdb_query(source, f"FROM {table}"), "account_id")) - {
            None
        }

    results = to_sorted_tuples(approx_do_not_contact(spark, source, output))
    sent_ids = get_account_ids("sent_leads")
    assert [id_ for id_, _ in results] == sorted(get_account_ids("accounts"))
    assert all(is_flagged for id_, is_flagged in results if id_ in sent_ids)
    unsent_flags = [is_flagged for id_, is_flagged in results if id_ not in sent_ids]
    assert sum(unsent_flags) <= 0.01 * len(unsent_flags) + 5
    shards = column(read_stored(spark, f"{output}/summary"), "words")
    assert 8 * sum(map(len, shards)) <= 4 * len(sent_ids) + 1024


def test_empty_ledger_flags_no_accounts(spark, tmp_path):
    source = write_tables(
        tmp_path, accounts=[account("a"), account("")], sent_leads=[{}]
    )
    assert to_sorted_tuples(approx_do_not_contact(spark, source)) == [
        ("", False),
        ("a", False),
    ]
