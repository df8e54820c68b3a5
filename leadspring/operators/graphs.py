"""Graph algorithms on memberships: rows of a ``node`` and a ``link`` it shares with other nodes.

The nodes of a link are never joined pairwise, so the cost stays linear even for a link with
millions of nodes. Every iteration is materialized to shared storage, which truncates the lineage
and lets the loop survive executor loss.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspring.functions import coalesce_zero
from leadspring.operators.joins import anti_join, skew_join, union_all
from leadspring.operators.rows import filter_not_null, shared
from leadspring.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_EXTRA_WALK_STEPS = 3
_MAX_BFS_HOPS = 8
# Contracting a vertex of at most this degree never increases the edge count.
_MAX_CONTRACTION_DEGREE = 3


def with_component_totals(
    nodes: DataFrame, memberships: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each node with ``aggregates`` computed over its connected component."""
    labelled = nodes.join(connected_components(memberships), "node", "left")
    labelled = shared(labelled.withColumn("label", F.coalesce("label", "node")))
    component_totals = labelled.groupBy("label").agg(*aggregates)
    return skew_join(labelled.select("node", "label"), component_totals, "label").drop(
        "label"
    )


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign each non-isolated node a ``label``: the representative node of its component.

    As in Boruvka's algorithm, each iteration merges every node with a neighbour and continues on
    the contracted graph. A star takes one iteration, and a chain takes O(log n).
    """
    memberships = shared(memberships)
    hubs = memberships.groupBy("link").agg(
        F.min("node").alias("other"), F.count("*").alias("size")
    )
    hub_edges = skew_join(memberships, hubs.filter("size > 1"), "link")
    edges, edge_count = materialize_with_count(_normalize_edges(hub_edges))
    merge_history = []
    while edge_count:
        merge_history.append(
            materialize(_compute_merge_labels(edges, seed=len(merge_history)))
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node", merge_history[-1]), "other", merge_history[-1]
        )
        edges, edge_count = materialize_with_count(_normalize_edges(relabelled))

    labels = merge_history.pop() if merge_history else edges.toDF("node", "label")
    for previous_labels in reversed(merge_history):
        labels = _relabel_nodes(previous_labels, "label", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter("node != other").select(*endpoints).distinct()


def _compute_merge_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node by repeatedly following the neighbour with the lowest random rank.

    The walk soon oscillates on a single edge, whose smaller endpoint becomes the label.
    """
    both_directions = F.array(
        F.struct("node", "other"), F.expr("struct(other AS node, node AS other)")
    )
    min_neighbour = F.min(F.struct(F.xxhash64(F.lit(seed), "other"), "other"))["other"]
    pointers = shared(
        edges.select(F.inline(both_directions))
        .groupBy("node")
        .agg(min_neighbour.alias("label"))
    )
    walks = pointers
    for _ in range(_EXTRA_WALK_STEPS):
        walks = _relabel_nodes(
            walks.withColumn("before", F.col("label")), "label", pointers
        )
    return walks.select("node", F.least("before", "label").alias("label"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = skew_join(df, labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def find_nearest_origins(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for each reachable node.

    Runs a multi-source breadth-first search from ``origins``. If it has not finished after a few
    hops, the graph has long chains, and the search continues with shortcut edges and no depth
    limit. Ties are broken by the smallest origin.
    """
    memberships = shared(memberships)
    shared_links = (
        memberships.groupBy("link").count().filter("count > 1").select("link")
    )
    memberships = materialize(skew_join(memberships, shared_links, "link"))

    def propagate(messages: DataFrame, join_key: str, group_key: str) -> DataFrame:
        return (
            skew_join(memberships, messages, join_key)
            .groupBy(group_key)
            .agg(F.min("origin").alias("origin"))
        )

    frontier, frontier_size = materialize_with_count(
        origins.selectExpr("node", "node AS origin", "0 AS hops")
    )
    levels = [frontier]
    while frontier_size and len(levels) <= _MAX_BFS_HOPS:
        neighbours = propagate(propagate(frontier, "node", "link"), "link", "node")
        # The graph is undirected, so a visited neighbour must be in this level or the previous one.
        unvisited = neighbours.join(union_all(levels[-2:]), "node", "left_anti")
        frontier, frontier_size = materialize_with_count(
            unvisited.withColumn("hops", F.lit(len(levels)))
        )
        levels.append(frontier)
    if frontier_size:
        remaining = anti_join(memberships, union_all(levels[:-1]), "node")
        levels[-1] = _search_with_shortcuts(remaining, frontier)
    return union_all(levels)


def _search_with_shortcuts(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    """Run Bellman-Ford with vertex contraction on the bipartite graph of nodes and links.

    Each iteration relaxes the ``best`` label of every ``vertex`` from the ``other`` end of its
    edges and contracts a third of the vertices on chains, so a path of length n takes O(log n)
    iterations. Edges and labels are materialized as one table, where only labels have ``best`` set.
    """
    typed_nulls = {
        field.name: F.lit(None).cast(field.dataType) for field in memberships.schema
    }
    node = F.struct("node", typed_nulls["link"].alias("link"))
    link = F.struct(typed_nulls["node"].alias("node"), "link")
    edge_structs = (
        F.struct(src.alias("vertex"), dst.alias("other"))
        for src, dst in ((node, link), (link, node))
    )
    edges = materialize(
        memberships.select(F.inline(F.array(*edge_structs)), F.lit(1).alias("steps"))
    )
    initial_label = F.struct((2 * F.col("hops")).alias("steps"), "origin")
    labels = frontier.select(node.alias("vertex"), initial_label.alias("best"))
    candidate_label = F.col("best").withField(
        "steps", F.col("best.steps") + F.col("steps")
    )
    for seed in itertools.count():
        messages = skew_join(edges, labels.toDF("other", "best"), "other").withColumn(
            "best", candidate_label
        )
        candidates = union_all(
            [messages, labels.withColumn("was", F.col("best"))]
        ).groupBy("vertex")
        state, metrics = materialize_with_metrics(
            union_all(
                [
                    candidates.agg(*map(_min_of, ("best", "was"))),
                    _add_shortcut_edges(edges, seed),
                ]
            ),
            better=F.count_if(F.expr("best IS DISTINCT FROM was")),
        )
        labels = filter_not_null(state, "best").select("vertex", "best")
        edges = filter_not_null(state, "other").select("vertex", "other", "steps")
        if not metrics["better"]:
            hops_expr = "CAST(best.steps DIV 2 AS int) AS hops"
            return filter_not_null(
                labels.selectExpr("vertex.node", "best.origin", hops_expr), "node"
            )


def _add_shortcut_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Contract some low-degree vertices by redirecting their incoming edges to their neighbours.

    Adjacent vertices are never both contracted. A contracted vertex keeps its outgoing edges so
    that it can still receive a label.
    """
    rank, other_rank = (
        F.xxhash64(F.lit(seed), F.to_json(endpoint)) for endpoint in ("vertex", "other")
    )
    is_bypassed = (F.count("*") <= _MAX_CONTRACTION_DEGREE) & (rank < F.min(other_rank))
    bypassed = (
        edges.groupBy("vertex")
        .agg(is_bypassed.alias("is_bypassed"))
        .filter("is_bypassed")
    )
    outgoing = skew_join(edges, bypassed, "vertex", "left_semi").toDF(
        "other", "next", "more"
    )
    redirected = skew_join(edges, outgoing, "other", "left").select(
        "vertex",
        F.coalesce("next", "other").alias("other"),
        (F.col("steps") + coalesce_zero("more")).alias("steps"),
    )
    return (
        redirected.filter("vertex != other")
        .groupBy("vertex", "other")
        .agg(_min_of("steps"))
    )


def _min_of(column: str) -> Column:
    return F.min(column).alias(column)


def page_rank(memberships: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute the PageRank ``value`` and number of ``neighbours`` of each node.

    Nodes and links form a bipartite graph whose edges have a ``weight``; values average 1 over
    both sides. Only the link values are iterated, as ``x = base + M x``. All eigenvalues of ``M``
    lie between 0 and ``damping`` squared, which determines the optimal step size and momentum and
    saves about two thirds of the iterations. As ``M`` is non-negative, a residual within
    ``tolerance`` relative to ``base`` guarantees that every value is within ``tolerance`` of its
    fixed point.
    """
    if not 0 <= damping < 1 or tolerance < 1e-9:
        raise ValueError(
            "damping must be from 0 to below 1, and tolerance at least 1e-9"
        )
    spectral_radius = damping**2
    sqrt_gap = math.sqrt(1 - spectral_radius)
    step_size = 4 / (1 + sqrt_gap) ** 2
    momentum = ((1 - sqrt_gap) / (1 + sqrt_gap)) ** 2

    edges = materialize(_with_weight_shares(materialize(memberships)))
    # A single-link node returns all it receives to that link, so iterate only on multi-link nodes.
    bridge_edges = edges.filter("is_bridge")
    base = (1 - damping) * (1 + damping * F.sum("share"))
    leaf_weight = F.when(F.col("is_bridge"), 0).otherwise(F.col("weight"))
    links = materialize(
        edges.groupBy("link").agg(
            F.sum("weight").alias("strength"),
            (F.sum(leaf_weight) / F.sum("weight")).alias("kept"),
            base.alias("base"),
            (base / (1 - spectral_radius)).alias("value"),
            F.lit(0.0).alias("move"),
        )
    )
    value = F.col("value")
    residual = (
        F.col("base")
        + spectral_radius * (F.col("kept") * value + coalesce_zero("returned"))
        - value
    )
    delta = step_size * residual + momentum * F.col("move")
    updates = {
        "error": F.abs(residual) / F.col("base"),
        "value": value + delta,
        "move": delta,
    }
    while True:
        contributions = (
            skew_join(
                bridge_edges, _sum_link_contributions(bridge_edges, links), "node"
            )
            .groupBy("link")
            .agg(F.sum(F.col("share") * F.col("received")).alias("returned"))
        )
        updated_links = (
            links.join(contributions, "link", "left")
            .withColumns(updates)
            .drop("returned")
        )
        updated_links, metrics = materialize_with_metrics(
            updated_links, error=F.max("error")
        )
        if (metrics["error"] or 0.0) <= tolerance:
            node_value = (1 - damping + damping * F.col("received")).alias("value")
            return _sum_link_contributions(edges, links).select(
                "node", "neighbours", node_value
            )
        links = updated_links


def _with_weight_shares(memberships: DataFrame) -> DataFrame:
    """Add each edge's ``share`` of its node's weight, and whether that node has other edges."""
    node_totals = memberships.groupBy("node").agg(
        F.sum("weight").alias("total"), (F.count("*") > 1).alias("is_bridge")
    )
    edges = skew_join(memberships, node_totals, "node")
    return edges.withColumn("share", F.col("weight") / F.col("total")).drop("total")


def _sum_link_contributions(edges: DataFrame, links: DataFrame) -> DataFrame:
    """Distribute each link's value over its edges by weight and sum the contributions per node."""
    rates = links.select("link", (F.col("value") / F.col("strength")).alias("rate"))
    received = F.sum(F.col("weight") * F.col("rate")).alias("received")
    contributions = skew_join(edges, rates, "link")
    return contributions.groupBy("node").agg(received, F.count("*").alias("neighbours"))
