from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from leadspring.operators.graphs import (
    find_nearest_origins,
    page_rank,
    with_component_totals,
)
from leadspring.plans.networks.workspaces import account_influence
from tests.compare import run_reference_sql, to_sorted_tuples
from tests.tables import make_df


def solve_exact_pagerank(edges: list[tuple]) -> dict:
    """Solve the linear system for each node's PageRank, given ``(node, link, weight)`` edges."""
    bipartite_edges = [
        (("node", node), ("link", link), weight) for node, link, weight in edges
    ]
    indices = {
        vertex: i
        for i, vertex in enumerate(
            {vertex for edge in bipartite_edges for vertex in edge[:2]}
        )
    }
    weights = np.zeros((len(indices), len(indices)))
    for node, link, weight in bipartite_edges:
        weights[indices[node], indices[link]] = weights[
            indices[link], indices[node]
        ] = weight
    coefficients = np.eye(len(indices)) - 0.85 * weights / weights.sum(axis=0)
    ranks = np.linalg.solve(coefficients, np.full(len(indices), 0.15))
    return {
        vertex_id: ranks[i]
        for (vertex_type, vertex_id), i in indices.items()
        if vertex_type == "node"
    }


def test_connected_components_span_long_chains_and_high_degree_links(spark):
    chain = random.Random(1).sample(range(400), 400)
    memberships = [
        (node, link) for link in range(399) for node in chain[link : link + 2]
    ]
    memberships += [(node, -1) for node in range(400, 1000)] + [(1000, -2)]
    components_df = with_component_totals(
        spark.range(1002).toDF("node"),
        make_df(spark, "node long, link long", memberships),
        F.min("node"),
        F.count("*"),
    )
    expected = [(0, 400)] * 400 + [(400, 600)] * 600 + [(1000, 1), (1001, 1)]
    assert to_sorted_tuples(components_df) == [
        (node, *totals) for node, totals in enumerate(expected)
    ]


def test_finds_nearest_origin_and_breaks_ties_by_smallest_id(spark):
    path = [(node, link) for link in range(18) for node in (link, link + 1)]
    memberships_df = make_df(spark, "node int, link int", [*path, (20, 20), (21, 20)])
    nearest_df = find_nearest_origins(
        memberships_df, make_df(spark, "node int", [(18,), (0,)])
    )
    assert to_sorted_tuples(nearest_df) == [
        (n, 0, n) if n <= 9 else (n, 18, 18 - n) for n in range(19)
    ]


def test_high_diameter_graph_needs_far_fewer_iterations_than_hops(spark, monkeypatch):
    rng = random.Random(2)
    groups = [(node, node + 1) for node in range(600)]
    groups += [(node, node + 1, 1000 + node) for node in rng.sample(range(600), 60)]
    groups += [(node, node + 3) for node in rng.sample(range(590), 20)] + [
        range(2000, 2050)
    ]
    groups.append((290, *range(3000, 3050)))
    expected, hops = {0: (0, 0), 600: (600, 0)}, 0
    while frontier := sorted(
        (expected[neighbor][0], node)
        for group in groups
        for neighbor, node in permutations(group, 2)
        if neighbor in expected and node not in expected
    ):
        hops += 1
        expected |= {node: (origin, hops) for origin, node in reversed(frontier)}

    writes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(original_write(*args))
    )
    memberships = [(node, link) for link, group in enumerate(groups) for node in group]
    origins_df = make_df(spark, "node int", [(600,), (0,)])
    nearest_df = find_nearest_origins(
        make_df(spark, "node int, link int", memberships), origins_df
    )
    assert to_sorted_tuples(nearest_df) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )
    assert hops > 250 and len(writes) < hops / 8


def test_page_rank_meets_tight_tolerance_on_skewed_graph(spark):
    edges = [(node, 0, 1) for node in range(300)] + [
        (0, link, 10**link) for link in range(1, 5)
    ]
    edges += [(400, 4, 1), (400, 5, 1000), (500, 9, 3)]
    ranks_df = page_rank(
        make_df(spark, "node int, link int, weight long", edges), 0.85, 1e-4
    )
    actual = {node: rank for node, _, rank in to_sorted_tuples(ranks_df)}
    assert actual == pytest.approx(solve_exact_pagerank(edges), rel=1e-4)


@pytest.mark.parametrize("warehouse", ["awkward", "realistic"])
def test_account_influence_is_within_one_percent_of_exact_pagerank(
    spark, sources, warehouse
):
    edges = to_sorted_tuples(
        run_reference_sql(sources[warehouse], "membership_weights")
    )
    scores = to_sorted_tuples(account_influence(spark, sources[warehouse]))
    assert [row[:2] for row in scores] == sorted(
        Counter(edge[0] for edge in edges).items()
    )
    assert {id_: rank for id_, _, rank in scores} == pytest.approx(
        solve_exact_pagerank(edges), rel=0.01
    )
