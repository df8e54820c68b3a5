"""Tests for the usage feed merge: table scans, shuffle size and output file layout."""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from leadspring.operators.bloom import sift
from leadspring.plans.loading.feed import usage_feed_merge
from tests.compare import (
    assert_matches_sql,
    get_executed_plan,
    to_records,
    to_sorted_tuples,
)
from tests.tables import NOW, YESTERDAY, action, write_tables

ACTIONS, ID_LENGTH = 10_000, 200
UNITS = {"B": 1, "KiB": 2**10, "MiB": 2**20}
SHUFFLE_SIZE = re.compile(
    r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)"
)


def make_feed_lines(records: list[dict]) -> list[dict]:
    json_lines = (json.dumps(row, default=lambda ts: ts.isoformat()) for row in records)
    return [
        {"line_id": i, "received_at": NOW, "raw_line": line}
        for i, line in enumerate(json_lines)
    ]


@pytest.fixture
def source(tmp_path) -> str:
    """Write synthetic usage with a few duplicates, and a feed of updates, replays and an insert."""
    usage = [
        action(str(i % 7) * ID_LENGTH, str(i % 9) * ID_LENGTH, 1, created_at=day)
        for i in range(ACTIONS // 2)
        for day in (YESTERDAY, NOW)
    ]
    updates = [row | {"micro_credits": 5, "created_at": NOW} for row in usage[::101]]
    feed_records = [*updates, *usage[1::500], action("new", "new", 2)]
    lines = make_feed_lines(feed_records)
    return write_tables(
        tmp_path / "source", credit_usage=usage + usage[::100], usage_feed=lines
    )


def test_table_is_shuffled_once_when_feed_is_too_large_to_broadcast(
    spark, source, capsys
):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_and_explain(df: DataFrame) -> None:
        df.toArrow()
        df.explain("formatted")

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        run_and_explain(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        merged_df = usage_feed_merge(session, source)
    run_and_explain(merged_df)
    sizes = SHUFFLE_SIZE.findall(capsys.readouterr().out)
    shuffle_bytes = sum(float(size) * UNITS[unit] for size, unit in sizes)
    id_bytes = ACTIONS * 2 * ID_LENGTH
    assert_matches_sql(merged_df, "usage_feed_merge", source)
    assert 0 < shuffle_bytes < 2 * id_bytes


def test_merge_result_scans_output_table_once(spark, source, output):
    merged_df = usage_feed_merge(spark, source, output)
    assert_matches_sql(merged_df, "usage_feed_merge", source)
    scans = [
        line
        for line in get_executed_plan(merged_df).splitlines()
        if f"{output}/credit_usage" in line
    ]
    assert len(scans) == 1


@pytest.mark.parametrize("words", [1, 8, 2**20])
def test_edge_case_rows_are_not_lost_or_duplicated_at_any_bloom_filter_size(
    spark, tmp_path, words
):
    def make_row(usage_id: int | None, micro_credits: int | None) -> dict:
        return action(
            None,
            "a",
            None,
            usage_id=usage_id,
            micro_credits=micro_credits,
            created_at=None,
        )

    updated_ids = range(100, 300, 2)
    usage = [make_row(id_, 1) for id_ in (*range(400), 0, 100, 101, None, None)]
    usage += [make_row(None, 2), make_row(100, None), make_row(101, 2)]
    feed_records = [
        *(make_row(id_, None) for id_ in updated_ids),
        make_row(103, 1),
        make_row(None, 3),
    ]
    source = write_tables(
        tmp_path, credit_usage=usage, usage_feed=make_feed_lines(feed_records) * 2
    )
    with patch("leadspring.plans.loading.feed.sift", partial(sift, size=words)):
        merged_df = usage_feed_merge(spark, source).select(
            "usage_id", "micro_credits", "outcome"
        )
    expected = [(id_, None, "updated") for id_ in updated_ids]
    expected += [
        (id_, 1, "unchanged") for id_ in (*range(400), None) if id_ not in updated_ids
    ]
    expected += [(None, 2, "unchanged"), (101, 2, "unchanged")]
    assert Counter(to_sorted_tuples(merged_df)) == Counter(expected)


def test_feed_with_no_valid_lines_leaves_rows_unchanged(spark, tmp_path):
    source = write_tables(
        tmp_path, credit_usage=[action("w", "a", 1)], usage_feed=make_feed_lines([{}])
    )
    assert to_sorted_tuples(usage_feed_merge(spark, source).select("outcome")) == [
        ("unchanged",)
    ]


def test_each_output_file_is_sorted_by_workspace_and_account(spark, source, output):
    usage_feed_merge(spark, source, output)
    files = list(Path(output, "credit_usage").rglob("*.parquet"))
    assert files
    for file in files:
        rows = (row for row in to_records(pq.read_table(file)) if row["workspace_id"])
        sort_keys = [(row["workspace_id"], row["account_id"]) for row in rows]
        assert sort_keys == sorted(sort_keys)
