from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadspring.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def byte_size(text: str | None) -> int:
    return len((text or "").encode()) + 1


def get_shard_sizes(sharded_rows: list) -> list[int]:
    shard_sizes = Counter()
    for row in sharded_rows:
        shard_sizes[row.shard] += byte_size(row.text)
    return sorted(shard_sizes.values())


def compute_reference_shard_sizes(rows: list[tuple], num_shards: int) -> list[int]:
    text_counts = Counter(row[1] or "" for row in rows)
    shard_sizes = [0] * num_shards
    for size in sorted(
        (byte_size(text) * count for text, count in text_counts.items()), reverse=True
    ):
        shard_sizes[shard_sizes.index(min(shard_sizes))] += size
    return sorted(shard_sizes)


def make_corpus() -> list[tuple]:
    rng = random.Random(2)
    seeds = [rng.randrange(700) for _ in range(800)]
    return [
        (n, generate_text(seed, 1 + seed % 90), "web") for n, seed in enumerate(seeds)
    ]


def test_single_lane_matches_sequential_greedy_scheduling(spark):
    rows = make_corpus() + make_edge_case_rows()
    docs = with_clashing_columns(make_documents_df(spark, rows))
    sharded_rows = assign_shards(docs, 5, leading_per_shard=2).collect()
    assert to_multiset(row[:3] for row in sharded_rows) == to_multiset(rows)
    assert get_shard_sizes(sharded_rows) == compute_reference_shard_sizes(rows, 5)

    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        shards_by_text[row.text or ""].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert sorted(slots_by_shard) == list(range(5))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_multiple_lanes_isolate_oversized_group_and_balance_other_shards(spark):
    rows = make_corpus() + [
        (1000 + n, generate_text(-1, 80), "web") for n in range(400)
    ]
    docs = make_documents_df(spark, rows)
    sharded_rows = assign_shards(docs, 4, lane_length=60).collect()
    *other_sizes, largest_size = get_shard_sizes(sharded_rows)
    assert largest_size == 400 * byte_size(generate_text(-1, 80))
    assert max(other_sizes) <= 1.005 * min(other_sizes)
    assert to_multiset(
        assign_shards(docs.repartition(7, "text"), 4, lane_length=60)
    ) == to_multiset(sharded_rows)


@pytest.mark.parametrize("spread", [1, 500], ids=["equal", "varied"])
def test_many_large_groups_match_sequential_greedy_scheduling(spark, spread):
    rng = random.Random(3)
    sizes = [7_000 + rng.randrange(spread) for _ in range(45_000)] + [0] * 20
    sizes += [1_000_000 + 100 * rng.randrange(spread) for _ in range(200)]
    expected = [0] * 8
    for size in sorted(sizes, reverse=True):
        expected[expected.index(min(expected))] += size
    docs = make_documents_df(
        spark, [(n, str(n), str(size)) for n, size in enumerate(sizes)]
    )
    size = F.col("source").cast("long")
    shard_sizes = (
        assign_shards(docs, 8, size=size).groupBy("shard").agg(F.sum(size)).collect()
    )
    assert sorted(shard_size for _, shard_size in shard_sizes) == sorted(expected)


def test_lane_length_does_not_affect_result(spark):
    docs = make_documents_df(
        spark, make_corpus() + [(1000 + n, f"{n:040}", "web") for n in range(300)]
    )
    assert to_multiset(assign_shards(docs, 3, lane_length=20)) == to_multiset(
        assign_shards(docs, 3)
    )


def test_custom_group_key_and_size_with_more_shards_than_groups(spark):
    docs = make_documents_df(
        spark, [(n, str(n), (None, "", "web")[n % 3]) for n in range(9)]
    )
    sharded_rows = assign_shards(
        docs, 8, group=F.col("source"), size=F.lit(1)
    ).collect()
    assert (
        len({(row.source, row.shard) for row in sharded_rows})
        == len({r.shard for r in sharded_rows})
        == 3
    )


def test_shard_files_are_sorted_by_slot(spark, output):
    written_df = write_shards(
        assign_shards(make_documents_df(spark, make_corpus()), 3), output
    )
    assert written_df.count() == len(make_corpus())
    for shard in range(3):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 8).isEmpty()
