"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of co-located rows are assigned, largest first, to the least loaded shard using a min-heap.
The sorted groups are split into bounded ranges, called lanes, that are scheduled in parallel. Each
lane's initial shard loads are derived from a histogram of group sizes, so the result matches a
sequential run with a single heap. Tasks process one lane at a time, and only the histogram is
collected to the driver: groups totalling n bytes have at most about sqrt(2n) distinct sizes.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspring.llm.documents import AnnotatedRows, hash_range_bucket, text_bytes
from leadspring.operators.joins import skew_join
from leadspring.operators.running import RunningAggregate, with_running_aggregates
from leadspring.sources.folders import Folder
from leadspring.sources.scratch import materialize, materialize_with_count

# Target a minimum lane count, provided each lane has enough groups to justify the UDF overhead.
_FEWEST_LANES, _ENOUGH_PER_SHARD = 256, 64


def stored_size() -> Column:
    """Return the UTF-8 byte length of the text, plus one for the trailing separator."""
    return F.octet_length(text_bytes()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    size: Column | None = None,
    group: Column | None = None,
    leading_per_shard: int = 16,
    lane_length: int = 50_000,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous shuffled index in its shard.

    Rows with the same ID within a group, including null IDs, get consecutive slots. Ties in group
    size are broken by hash. Other columns are preserved unless they have one of these two names.

    Args:
        docs: The rows to shard. Empty input produces empty output.
        num_shards: The number of shards. Some stay empty if there are fewer groups than shards.
        size: Each row's load. Defaults to ``stored_size``; nulls count as 0.
        group: Co-location key. Rows with equal values, including nulls, share a shard. Defaults to
            the text, treating null as empty. A group above the mean shard size gets its own shard.
        leading_per_shard: Approximate groups per shard in the first lane, which holds the largest.
        lane_length: Approximate maximum number of groups per lane. Lanes do not affect the result.
    """
    if min(num_shards, leading_per_shard, lane_length) < 1:
        raise ValueError("shards, leading_per_shard and lane_length must be at least 1")
    size = stored_size() if size is None else F.coalesce(size.cast("long"), F.lit(0))
    group_value = (
        text_bytes() if group is None else F.to_json(F.struct(group.alias("value")))
    )
    key = F.struct(
        F.unhex(F.sha2(group_value, 256)).alias("group"), F.col("doc_id").alias("id")
    )
    doc_stats = materialize(
        docs.select(key.alias("key"), size.alias("size"))
        .groupBy("key")
        .agg(F.sum("size").alias("size"), F.count("*").alias("repeats"))
    ).withColumn("group", F.col("key.group"))
    groups = doc_stats.groupBy("group").agg(F.sum("size").alias("size"))
    group_shards = _schedule_groups(
        groups, num_shards, num_shards * leading_per_shard, lane_length
    )

    sort_hash = F.xxhash64("key")
    doc_shards = materialize(
        skew_join(doc_stats, group_shards, "group").select("key", "repeats", "shard")
    )
    slots = with_running_aggregates(
        doc_shards.withColumn("place", F.struct(sort_hash.alias("lot"), "key")),
        ["shard"],
        "place",
        {"before": RunningAggregate(F.sum, "repeats")},
        bucket=hash_range_bucket(docs, sort_hash),
        exclusive=True,
    )
    rows = AnnotatedRows(docs, slots.select("key", "shard", "before"), key, doc_stats)
    return rows.add(
        "shard", slot=F.coalesce(rows["before"], F.lit(0)) + rows.occurrence
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one ``shard=N`` partition per shard. Reading its files by name yields slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return Folder(sharded.sparkSession, path).save(ordered, partition_by=["shard"])


def assign_to_least_loaded(sizes: Iterable[int], loads: Sequence[int]) -> list[int]:
    """Greedily assign each size to the least loaded shard and return the shard IDs."""
    heap = _ShardHeap(loads)
    return [heap.add(size) for size in sizes]


class _ShardHeap:
    """Min-heap of shards keyed by load, with ties broken by the lowest shard ID."""

    def __init__(self, loads: Sequence[int]) -> None:
        self._entries = sorted((load, shard) for shard, load in enumerate(loads))

    def loads(self) -> list[int]:
        return [load for load, _ in sorted(self._entries, key=lambda entry: entry[1])]

    def add(self, size: int) -> int:
        load, shard = self._entries[0]
        heapq.heapreplace(self._entries, (load + size, shard))
        return shard

    def add_many(self, size: int, count: int) -> None:
        """Apply ``count`` calls to ``add`` in bulk, in time nearly independent of ``count``."""
        if size <= 0:
            self.add(size * count)
            return
        if count > len(self._entries):
            min_load = self._entries[0][0]
            start_levels = [(load - min_load) // size for load, _ in self._entries]

            def allocate(level: int) -> list[int]:
                """Return how many groups each shard needs to reach ``min_load + level * size``."""
                return [max(0, level - start_level) for start_level in start_levels]

            allocations = allocate(
                bisect_right(range(count + 1), count, key=lambda n: sum(allocate(n)))
                - 1
            )
            entry_allocations = zip(self._entries, allocations)
            self._entries = sorted(
                (load + n * size, shard) for (load, shard), n in entry_allocations
            )
            count -= sum(allocations)
        for _ in range(count):
            self.add(size)


def _schedule_groups(
    groups: DataFrame, num_shards: int, first_lane_length: int, lane_length: int
) -> DataFrame:
    groups, num_groups = materialize_with_count(groups)
    capacity = min(
        lane_length, max(num_shards * _ENOUGH_PER_SHARD, num_groups // _FEWEST_LANES)
    )
    groups = _split_oversized_lanes(groups, capacity)
    histogram = groups.groupBy("size", "part").count().orderBy(F.desc("size"), "part")
    heap = _ShardHeap([0] * num_shards)
    lane_starts = []
    start_loads = []
    remaining = 0
    for size, part, group_count in histogram.toLocalIterator(prefetchPartitions=True):
        if group_count > remaining:
            remaining = capacity if lane_starts else min(first_lane_length, capacity)
            lane_starts.append((-size, part))
            start_loads.append(heap.loads())
        heap.add_many(size, group_count)
        remaining -= group_count

    @F.arrow_udf("int")
    def find_lane(sizes: pa.Array, parts: pa.Array) -> pa.Array:
        sort_keys = (
            (-size, part) for size, part in zip(sizes.to_pylist(), parts.to_pylist())
        )
        return pa.array(
            [bisect_right(lane_starts, key) - 1 for key in sort_keys], pa.int32()
        )

    def schedule_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("size", "descending"), ("group", "ascending")])
        shard_ids = assign_to_least_loaded(
            lane["size"].to_pylist(), start_loads[lane["lane"][0].as_py()]
        )
        return pa.table(
            {"group": lane["group"], "shard": pa.array(shard_ids, pa.int32())}
        )

    lanes = groups.select(
        "group", "size", find_lane("size", "part").alias("lane")
    ).groupBy("lane")
    return lanes.applyInArrow(schedule_lane, "group binary, shard int")


def _split_oversized_lanes(groups: DataFrame, capacity: int) -> DataFrame:
    """Split same-size groups into numbered hash ranges when their count exceeds lane capacity."""
    skewed_sizes = groups.groupBy("size").agg(
        F.ceil(F.count("*") / capacity).alias("parts")
    )
    skewed_sizes = materialize(skewed_sizes.filter("parts > 1"))
    hash_prefix = F.conv(F.hex(F.substring("group", 1, 4)), 16, 10).cast("long")
    part = F.coalesce(F.shiftright(F.col("parts") * hash_prefix, 32), F.lit(0))
    return (
        groups.join(F.broadcast(skewed_sizes), "size", "left")
        .withColumn("part", part)
        .drop("parts")
    )
