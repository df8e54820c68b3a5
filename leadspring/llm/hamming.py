"""Link all 64-bit values within a Hamming radius using exact, tiled comparisons.

A tile is a bounded array of values with the same popcount. Two tiles are compared exhaustively
using XOR and bit count, unless their popcounts differ by more than the radius.

Popcount pruning alone still compares a constant fraction of all pairs, so large inputs are first
partitioned into cells of roughly constant size, and tiles are compared only within a cell. Values
within the radius differ in at most ``radius`` bit blocks, so partitioning once per combination of
blocks that could match finds every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspring.operators.joins import skew_join
from leadspring.sources.scratch import materialize

_MAX_MATCHING_BLOCKS = 4
_COMPARISON_BATCH_SIZE = 1 << 16
_MAX_BUFFERED_LINKS = 1 << 19


@dataclass(frozen=True)
class TileSettings:
    """Target values per cell and approximate maximum per tile. Neither affects connectivity."""

    cell_size: int = 16_384
    tile_size: int = 2_048


def find_hamming_links(
    values: DataFrame, size: int, radius: int, settings: TileSettings
) -> DataFrame:
    """Return (``node``, ``link``) edges with the same connected components as all matching pairs.

    Args:
        values: Materialized DataFrame of distinct longs in the column ``node``.
        size: Number of rows in ``values``.
        radius: Maximum Hamming distance between linked values.
        settings: Controls how comparisons are distributed across tasks.
    """
    tiles = materialize(_build_tiles(values, size, radius, settings))
    left_tiles = tiles.select(
        "tile", F.explode(F.lit(list(range(radius + 1)))).alias("gap")
    )
    right_tiles = tiles.select(F.col("tile").alias("other"))
    join_condition = F.expr(
        "tile.cell = other.cell AND tile.ones + gap = other.ones"
        " AND (gap > 0 OR tile.part <= other.part)"
    )
    # Pair tiles by key only. Joining the values back in then spreads the pairs across tasks.
    pairs = left_tiles.join(right_tiles, join_condition).join(tiles, "tile")
    pairs = pairs.join(tiles.toDF("other", "other_nodes"), "other").select(
        "nodes", "other_nodes"
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in batches:
            for left, right in zip(*batch.columns):
                for links in find_close_pairs(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                ):
                    buffer.append(links)
                    num_buffered += links.shape[1]
                    if num_buffered > _MAX_BUFFERED_LINKS:
                        yield _to_star_edges(np.hstack(buffer))
                        buffer, num_buffered = [], 0
        if buffer:
            yield _to_star_edges(np.hstack(buffer))

    return pairs.mapInArrow(compare_tiles, "node long, link long")


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield (2, n) arrays of pairs from two tiles at a Hamming distance of 1 to ``radius``."""
    batch_size = max(1, _COMPARISON_BATCH_SIZE // len(right))
    for start in range(0, len(left), batch_size):
        batch = left[start : start + batch_size]
        distances = np.bitwise_count((batch[:, None] ^ right).view(np.uint64)).ravel()
        match_indices = np.flatnonzero(distances <= radius)
        rows, columns = np.divmod(
            match_indices[distances[match_indices] > 0], len(right)
        )
        if len(rows):
            yield np.stack([batch[rows], right[columns]])


def cell_masks(num_cells: int, radius: int) -> list[int]:
    """Return bit masks wide enough to partition values into ``num_cells`` cells.

    Any two values within ``radius`` are equal under at least one mask.
    """
    if num_cells == 1:
        return [0]
    num_matching = 1
    while (
        num_matching < _MAX_MATCHING_BLOCKS
        and 2 ** (64 * num_matching // (radius + num_matching)) < num_cells
    ):
        num_matching += 1
    num_blocks = radius + num_matching
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, num_matching)]


def _build_tiles(
    values: DataFrame, size: int, radius: int, settings: TileSettings
) -> DataFrame:
    """Collect the ``nodes`` of each ``tile``, salting oversized (cell, popcount) groups."""
    num_cells = max(1, math.ceil(size / settings.cell_size))
    masks = np.array(cell_masks(num_cells, radius), np.uint64).view(np.int64).tolist()
    with_masks = values.select("node", F.posexplode(F.lit(masks)).alias("cut", "mask"))
    bucket = F.pmod(F.xxhash64(F.col("node").bitwiseAND(F.col("mask"))), num_cells)
    cell = bucket * len(masks) + F.col("cut")
    with_cells = with_masks.select(
        "node", cell.alias("cell"), F.bit_count("node").alias("ones")
    )
    num_tiles = F.ceil(F.count("*") / settings.tile_size).alias("parts")
    oversized_groups = (
        with_cells.groupBy("cell", "ones").agg(num_tiles).filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))).alias("part")
    with_tile_counts = skew_join(
        with_cells, materialize(oversized_groups), ["cell", "ones"], "left"
    )
    tile = F.struct("cell", "ones", salt).alias("tile")
    return with_tile_counts.groupBy(tile).agg(F.collect_list("node").alias("nodes"))


def _to_star_edges(links: np.ndarray) -> pa.RecordBatch:
    """Reduce links to one edge per node, pointing to the minimum of its connected component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    left, right = endpoints.reshape(2, -1)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return pa.record_batch({"node": nodes, "link": nodes[roots]})
