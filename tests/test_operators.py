"""Test operators against brute-force implementations on small random datasets."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadspring.functions import floor_div
from leadspring.functions.times import MINUTE
from leadspring.operators.bloom import (
    build_bloom_filter,
    drop_duplicate_rows,
    probe_bloom_filter,
    sift,
)
from leadspring.operators.joins import (
    anti_join,
    flag_matches,
    semi_join,
    salted_join,
    skew_join,
)
from leadspring.operators.kmeans import cluster_shares
from leadspring.operators.near_text import one_edit_join
from leadspring.operators.numbering import number_rows
from leadspring.operators.periods import sum_by_state, to_periods
from leadspring.operators.regression import fit_least_squares, fit_log_odds
from leadspring.operators.rows import first_per_key, last_per_key, shared
from leadspring.operators.running import (
    RunningAggregate,
    exact_median,
    with_running_aggregates,
)
from tests.compare import assert_same_rows, column, get_executed_plan, to_sorted_tuples
from tests.tables import NOW, make_df


@pytest.fixture
def cluster(spark):
    """Return a session configured to produce cluster-scale query plans for small inputs."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.shuffle.partitions": "32",
    }.items():
        session.conf.set(name, value)
    return session


def test_null_join_keys_never_match_and_duplicate_keys_do_not_fan_out(spark):
    df = make_df(spark, "id string", [("a",), ("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "id string", [("a",), ("a",), (None,)])
    assert to_sorted_tuples(semi_join(df, lookup_df, "id")) == [("a",), ("a",)]
    assert to_sorted_tuples(anti_join(df, lookup_df, "id")) == [(None,), ("b",)]
    expected_flags = [(None, False), ("a", True), ("a", True), ("b", False)]
    assert (
        to_sorted_tuples(flag_matches(df, lookup_df, "id", "known")) == expected_flags
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_spreads_hot_key_across_partitions(cluster, how):
    num_rows = 60_000
    df = cluster.range(num_rows, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS ballast"
    )
    joined_df = skew_join(df, df.groupBy("key").count(), "key", how)
    stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max("ballast")
    )
    partition_sizes = column(stats_df, "n")
    assert sum(partition_sizes) == num_rows
    assert max(partition_sizes) < num_rows / 10


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_identical_rows_and_matches_plain_join(cluster, how):
    cluster.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    df = cluster.range(60_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = cluster.range(30_000).selectExpr(
        "CAST(id AS int) AS key", "-id AS value"
    )
    joined_df = salted_join(df, lookup_df, "key", how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert (
        max(column(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 6000
    )


def test_shared_aggregate_scans_source_once(spark, awkward):
    usage_df = spark.read.parquet(f"{awkward}/credit_usage.parquet")
    agg_df = shared(
        usage_df.groupBy("account_id").agg(F.count("*").alias("n"), F.max("usage_id"))
    )
    union_df = (
        agg_df.filter("account_id < 'a3'")
        .select("n")
        .union(agg_df.select("max(usage_id)"))
    )
    union_df.collect()
    assert get_executed_plan(union_df).count("FileScan") == 1


def test_first_and_last_per_key_sort_nulls_first(spark):
    rows = [("a", 2, "x"), ("a", None, "z"), ("a", 2, "y"), (None, 1, None)]
    rows = make_df(spark, "key string, rank int, value string", rows)
    assert to_sorted_tuples(first_per_key(rows, ["key"], ["rank"])) == [
        (None, 1, None),
        ("a", None, "z"),
    ]
    assert to_sorted_tuples(last_per_key(rows, ["key"], ["rank"])) == [
        (None, 1, None),
        ("a", 2, "y"),
    ]


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_rows_are_numbered_without_gaps_across_partitions(cluster, size):
    numbered_df = number_rows(cluster.range(size), [F.desc("id")], "n")
    assert column(numbered_df, "n") == list(range(1, size + 1))
    assert column(numbered_df, "id") == list(reversed(range(size)))
    assert size < 5000 or numbered_df.rdd.getNumPartitions() == 32


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("exclusive", [False, True])
def test_running_sums_accumulate_across_buckets(spark, backwards, exclusive):
    rng = random.Random(1)
    positions = (
        rng.sample(range(-99, 99), 120)
        if exclusive
        else rng.choices(range(-30, 30), k=120)
    )
    rows = [
        (rng.choice(["a", "b", None]), pos, rng.choice([None, -2, 1, 5]))
        for pos in positions
    ]

    def compute_running_sum(key, current_pos):
        offsets = (
            (pos - current_pos if backwards else current_pos - pos, n)
            for k, pos, n in rows
            if k == key
        )
        values = [n for offset, n in offsets if n is not None and offset >= exclusive]
        return sum(values) if values else None

    result_df = with_running_aggregates(
        make_df(spark, "key string, place int, n int", rows),
        ["key"],
        "place",
        {"total": RunningAggregate(F.sum, "n")},
        bucket=floor_div("place", 7),
        backwards=backwards,
        exclusive=exclusive,
    )
    expected = [(*row, compute_running_sum(*row[:2])) for row in rows]
    assert_same_rows(
        result_df, make_df(spark, "key string, place int, n int, total long", expected)
    )


def test_exact_median(spark):
    rng = random.Random(2)
    groups = {size: rng.choices(range(-20, 20), k=size) for size in (1, 2, 3, 50, 51)}
    rows = [(key, n) for key, values in groups.items() for n in [*values, None]]
    medians_df = exact_median(
        make_df(spark, "key int, n int", rows), ["key"], "n", floor_div("n", 6)
    )
    assert dict(to_sorted_tuples(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_to_periods_merges_consecutive_states_with_null_safe_equality(spark):
    times = [NOW + step * 7 * MINUTE for step in range(6)]
    states = zip(itertools.repeat("k"), times, [None, None, "a", "a", None, "b"])
    states = make_df(spark, "key string, time timestamp, state string", states)
    assert to_sorted_tuples(to_periods(states, "key", "time", ["state"])) == [
        ("k", times[0], times[2], None),
        ("k", times[2], times[4], "a"),
        ("k", times[4], times[5], None),
        ("k", times[5], None, "b"),
    ]


@pytest.mark.parametrize("direct_join_states", [0, 5, 100])
def test_sum_by_state_is_independent_of_join_strategy(spark, direct_join_states):
    rng = random.Random(3)
    times = [NOW + step * 4 * MINUTE for step in range(40)]
    states = [
        (key, time, rng.choice(["x", "y", None]))
        for key, count in (("few", 3), ("many", 25))
        for time in sorted(rng.sample(times[5:], count))
    ]
    rows = list(itertools.product(["few", "many", "none", None], [*times, None])) * 2

    def get_state_as_of(key, time):
        return [
            None,
            *(
                state
                for k, valid_from, state in states
                if k == key and time and valid_from <= time
            ),
        ][-1]

    expected = Counter()
    for weight, (key, time) in enumerate(rows):
        expected[key, get_state_as_of(key, time)] += weight
    partial_sums_df = sum_by_state(
        make_df(
            spark,
            "key string, time timestamp, n int",
            ((*r, n) for n, r in enumerate(rows)),
        ),
        make_df(spark, "key string, time timestamp, state string", states),
        *("key", "time", "state", ["n"], direct_join_states),
    )
    totals = to_sorted_tuples(partial_sums_df.groupBy("key", "state").sum("n"))
    assert {(key, state): total for key, state, total in totals} == expected


def levenshtein_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = levenshtein_distance(left[1:], right[1:]) + (
        left[0] != right[0]
    )
    return min(
        substitution_cost,
        levenshtein_distance(left[1:], right) + 1,
        levenshtein_distance(left, right[1:]) + 1,
    )


def test_one_edit_join_finds_all_fuzzy_matches_within_scope(spark):
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product("aé🙂", repeat=size)
    ]
    rows = [(scope, text, scope + text) for scope in "12" for text in texts]
    left_df, right_df = (
        make_df(spark, f"scope string, text string, {side} string", rows)
        for side in "lr"
    )
    assert to_sorted_tuples(
        one_edit_join(left_df, right_df, "scope", "text")
    ) == sorted(
        (scope + a, scope + b, levenshtein_distance(a, b))
        for scope, a, b in itertools.product("12", texts, texts)
        if levenshtein_distance(a, b) <= 1
    )


def test_one_edit_join_handles_very_long_strings(spark):
    long_text = "".join(random.Random(7).choices("abé", k=300_000))
    left_df = make_df(
        spark,
        "scope string, text string, l int",
        [("", long_text, 1), ("", long_text[:9000], 2)],
    )
    right_rows = [
        ("", f"x{long_text}x", 1),
        ("", f"{long_text[:5000]}{long_text[5001:9000]}", 2),
    ]
    right_df = make_df(spark, "scope string, text string, r int", right_rows)
    assert to_sorted_tuples(one_edit_join(left_df, right_df, "scope", "text")) == [
        (2, 2, 1)
    ]


def test_sharded_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(60_000).select("id", F.col("id").cast("string").alias("name"))
    bloom_df = build_bloom_filter(ids_df.filter("id < 30000"), "name", capacity=30_000)
    assert bloom_df.count() > 1
    candidates_df = probe_bloom_filter(ids_df, "name", bloom_df, "maybe").filter(
        "maybe"
    )
    counts = dict(to_sorted_tuples(candidates_df.groupBy(F.col("id") < 30_000).count()))
    assert counts[True] == 30_000
    assert counts[False] < 150


def test_kmeans_recovers_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(3, size=600)
    points = [
        (int(label), *rng.dirichlet(1 + 40 * np.eye(3)[label])) for label in labels
    ]
    df = make_df(spark, "kind int, a double, b double, c double", points)
    results = [
        to_sorted_tuples(cluster_shares(df.repartition(num_partitions), "abc", 3))
        for num_partitions in (1, 7)
    ]
    assert results[0] == results[1]
    assert len({(label, cluster_id) for label, *_, cluster_id, _ in results[0]}) == 3


@pytest.mark.parametrize("distinct", [2, 5])
def test_kmeans_uses_every_cluster_given_enough_distinct_points(spark, distinct):
    points = [(0.51 + step / 5000, 0.49 - step / 5000) for step in range(distinct)] * 3
    clustered_df = cluster_shares(make_df(spark, "a double, b double", points), "ab", 5)
    assert len(set(column(clustered_df, "cluster"))) == distinct
    assert max(column(clustered_df, "distance")) < 1e-6


def test_least_squares_recovers_linear_coefficients(spark):
    df = spark.range(20_000).select((F.col("id") % 100).alias("x"))
    model = fit_least_squares(
        df, {"x": F.col("x"), "flat": F.lit(1)}, 3 * F.col("x") + 7
    )
    assert model.weights == pytest.approx({"x": 3, "flat": 0}, abs=0.01)


@pytest.mark.parametrize("size", [0, 50])
def test_log_odds_are_finite_without_positive_examples(spark, size):
    model = fit_log_odds(spark.range(size), {"x": F.col("id")}, F.lit(False))
    assert -10 < model.intercept < 0 and not model.weights


@pytest.mark.parametrize(
    ("size", "most_passing"), [(1, 20_000), (200, 1_400), (2**20, 1_010)]
)
def test_bloom_split_preserves_rows_and_matches_at_any_saturation(
    cluster, size, most_passing
):
    df = cluster.range(20_000).selectExpr("nullif(id, 0) AS id")
    ids_df = cluster.range(0, 20_000, 20).selectExpr("int(nullif(id, 0)) AS id")
    candidate_ids, unmatched_ids = (
        column(split_df, "id") for split_df in sift(df, "id", ids_df, size)
    )
    assert Counter(candidate_ids + unmatched_ids) == Counter(column(df, "id"))
    assert set(column(ids_df, "id")) <= set(candidate_ids)
    assert len(candidate_ids) <= most_passing


def test_deduplication_keeps_distinct_rows_with_same_id(cluster):
    distinct_rows = [
        (1, "a"),
        (1, "b"),
        (2, None),
        (None, "a"),
        (None, None),
        (3, "a"),
        (4, "a"),
    ]
    df = make_df(
        cluster, "id bigint, text string", distinct_rows + distinct_rows[1:4] * 2
    )
    assert Counter(to_sorted_tuples(drop_duplicate_rows(df, "id"))) == Counter(
        distinct_rows
    )
