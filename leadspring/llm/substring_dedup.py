"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Sample the suffixes to detect hot keys and choose the splitters (range boundaries) of the buckets.
2. Each task sorts its suffixes and emits a front-coded run for each bucket.
3. A loser tree merges each bucket's runs into its range of the suffix array and of the longest
   common prefix (LCP) array, which identify the repeated windows.
4. Remove the spans of those windows from their documents.

The suffix array is sparse: it indexes only the anchors from ``leadspring.llm.anchors``, about one
position in ninety. Detection is still exact for every window, because each suffix also carries its
left context (``lead``), the bytes before its anchor.

Texts are treated as UTF-8 bytes, and nulls as empty. A window never crosses a document boundary.
Every occurrence is removed, including overlapping ones, repeats within a document and the text of
duplicate rows. Texts are never truncated, and empty input gives empty output. Other columns are
preserved unless an output column has the same name. The input must be materialized so that a
retried task reads the rows in the same order.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspring.llm.anchors import LEVELS, AnchorSelector
from leadspring.llm.batches import each_value
from leadspring.llm.documents import AnnotatedRows, document_key, text_bytes
from leadspring.llm.suffix_runs import compute_lcp_array, front_coded, merge_runs
from leadspring.operators.numbering import number_rows
from leadspring.sources.scratch import materialize, materialize_with_count

_SAMPLES_PER_BUCKET = 128
_MAX_BUCKETS = 1 << 20
_MARKS_PER_CROWDED_KEY = 1024
_MOST_MARKS = 1 << 26
_SPAN_COLUMNS = "id", "mark", "start", "end"


@dataclass(frozen=True)
class SortSettings:
    """Number of suffixes per in-memory sort block and per bucket. Neither affects the results."""

    block: int = 160_000
    bucket: int = 100_000


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, settings: SortSettings = SortSettings()
) -> DataFrame:
    """Remove every byte covered by a window of ``length`` bytes that occurs more than once.

    Adds ``removed_spans``, the ``start`` and ``end`` of each maximal removed span, and the remaining
    content as ``kept_bytes`` and ``kept_text``. In ``kept_text``, a partially removed character
    becomes U+FFFD.
    """
    if min(length, settings.block, settings.bucket) < 1:
        raise ValueError("the length of a passage and the sizes must be at least 1")
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text")).select(
        "key.*", "text"
    )
    anchoring, splitters = _plan_buckets(texts, length, settings.bucket)
    build_runs = partial(
        _build_sorted_runs,
        anchoring=anchoring,
        splitters=splitters,
        block_size=settings.block,
    )
    runs = texts.mapInArrow(build_runs, "bucket int, run binary, settled binary")
    spans = runs.groupBy("bucket").applyInArrow(
        lambda bucket: _find_repeated_spans(bucket, length),
        "id long, mark long, start long, end long",
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    spans_by_doc = materialize(
        spans.groupBy(F.struct("id", "mark").alias("key")).agg(sorted_spans)
    )

    @F.arrow_udf("spans array<struct<start long, end long>>, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = map(_remove_spans, each_value(texts), each_value(spans))
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.array(
            results, pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})
        )

    annotated = AnnotatedRows(docs, spans_by_doc, document_key())
    result = remove_spans_udf(text_bytes(), annotated["spans"])
    kept_text = F.make_valid_utf8(result.kept.cast("string"))
    return annotated.add(
        removed_spans=result.spans, kept_bytes=result.kept, kept_text=kept_text
    )


def _plan_buckets(
    texts: DataFrame, length: int, bucket_size: int
) -> tuple[AnchorSelector, list[bytes]]:
    """Return an anchor selector tuned so that each key fits in a bucket, and the bucket splitters."""
    rate = max(1, bucket_size // _SAMPLES_PER_BUCKET)
    anchoring = AnchorSelector(length)
    for level in range(LEVELS):
        sample_partition = partial(_sample_keys, anchoring=anchoring, rate=rate)
        sampled_keys = texts.mapInArrow(sample_partition, "key binary, lot long")
        sample, sample_size = materialize_with_count(sampled_keys.distinct())
        hot_keys = (
            sample.groupBy("key").count().filter(F.col("count") * rate > bucket_size)
        )
        if level + 1 == LEVELS or not (num_hot_keys := hot_keys.count()):
            break
        bitmap = np.zeros(min(_MOST_MARKS, num_hot_keys * _MARKS_PER_CROWDED_KEY), bool)
        bitmap[
            hot_keys.select(F.crc32("key") % len(bitmap))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        ] = True
        anchoring = replace(anchoring, crowded=(*anchoring.crowded, bitmap.tobytes()))

    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        _MAX_BUCKETS, max(num_partitions, sample_size * rate // bucket_size)
    )
    ranked = number_rows(sample.select("key"), ["key"], "rank")
    splitters = ranked.filter(
        F.col("rank") % max(1, math.ceil(sample_size / num_buckets)) == 0
    )
    return anchoring, sorted(set(splitters.toArrow()["key"].to_pylist()))


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorSelector
) -> Iterator[tuple]:
    """Yield ``(suffix, left_context)`` and its location ``(doc_id, mark, anchor)`` for each anchor."""
    for batch in batches:
        for doc_id, mark, text in zip(*map(each_value, batch.columns)):
            for suffix, left_context, anchor in anchoring.suffixes(text):
                yield (suffix, left_context), (doc_id, mark, anchor)


def _sample_keys(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorSelector, rate: int
) -> Iterator[pa.RecordBatch]:
    """Sample the keys of one in ``rate`` suffixes, by content hash so that duplicates count once."""
    schema = pa.schema({"key": pa.binary(), "lot": pa.int64()})
    for batch in batches:
        sampled_keys = {
            (anchoring.key(suffix), content_hash)
            for (suffix, left_context), _ in _iter_suffixes([batch], anchoring)
            if (content_hash := crc32(suffix, crc32(left_context))) % rate == 0
        }
        if sampled_keys:
            yield pa.record_batch(list(zip(*sampled_keys)), schema)


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch],
    anchoring: AnchorSelector,
    splitters: Sequence[bytes],
    block_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one sorted ``run`` per block and bucket.

    Duplicates within a block are already known to be repeats. Only one representative is sorted, to
    match against other blocks, and their spans are emitted with the runs in the ``settled`` column.
    """
    occurrences = _iter_suffixes(batches, anchoring)
    for first in occurrences:
        locations, duplicate_spans = {}, []
        for entry, location in chain([first], islice(occurrences, block_size - 1)):
            if (
                first_location := locations.setdefault(entry, location)
            ) is not location:
                after, before = len(entry[0]) - 1, len(entry[1])
                duplicate_spans += [
                    (*loc[:2], loc[2] - before, loc[2] + after)
                    for loc in (first_location, location)
                ]
        entries, bounds = sorted(locations), {}
        start = 0
        while start < len(entries):
            bucket = bisect_right(splitters, entries[start][0])
            is_last = bucket == len(splitters)
            end = (
                len(entries)
                if is_last
                else bisect_left(entries, (splitters[bucket],), start)
            )
            bounds[bucket], start = slice(start, end), end
        span_chunks = np.array_split(
            _merge_spans(np.array(duplicate_spans, np.int64).reshape(-1, 4)),
            len(bounds),
        )
        for (bucket, bucket_slice), span_chunk in zip(bounds.items(), span_chunks):
            run = _serialize_run(entries[bucket_slice], locations)
            row = {
                "bucket": np.int32([bucket]),
                "run": [run],
                "settled": [span_chunk.tobytes()],
            }
            yield pa.record_batch(row)


def _serialize_run(entries: list[tuple[bytes, bytes]], locations: dict) -> bytes:
    suffixes, left_contexts = zip(*entries)
    lcp, tails = front_coded(suffixes)
    location_columns = np.array([locations[entry] for entry in entries], np.int64).T
    names = "shared", "tail", "lead", "id", "mark", "anchor"
    run = pa.record_batch([lcp, tails, left_contexts, *location_columns], names)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 4), use_threads=False)
    with pa.ipc.new_stream(sink, run.schema, options=options) as writer:
        writer.write_batch(run)
    return sink.getvalue().to_pybytes()


def _find_repeated_spans(bucket: pa.Table, length: int) -> pa.Table:
    runs = [pa.ipc.open_stream(run).read_all() for run in each_value(bucket["run"])]
    encoded_runs = [
        zip(run["shared"].to_pylist(), run["tail"].to_pylist()) for run in runs
    ]
    run_ids, lcp = np.fromiter(merge_runs(encoded_runs), (np.int32, 2)).T
    suffixes = pa.concat_tables(runs).drop_columns("tail")
    suffixes = suffixes.take(np.argsort(np.argsort(run_ids, kind="stable")))

    # Subtract the byte that encodes the suffix's level, which is not part of the text.
    rows, min_offsets, max_offsets = _find_repeated_offsets(
        lcp - 1, suffixes["lead"], length
    )
    doc_id, mark, anchor = (
        suffixes[name].to_numpy()[rows] for name in ("id", "mark", "anchor")
    )
    spans = np.stack(
        [doc_id, mark, anchor - max_offsets, anchor - min_offsets + length], axis=1
    )
    duplicate_spans = np.frombuffer(
        b"".join(each_value(bucket["settled"])), np.int64
    ).reshape(-1, 4)
    return pa.table(
        list(_merge_spans(np.vstack([spans, duplicate_spans])).T), _SPAN_COLUMNS
    )


def _find_repeated_offsets(
    lcp: np.ndarray, left_contexts: pa.Array, length: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of sorted suffixes with repeated windows, and their min and max offsets.

    The window that starts ``offset`` bytes before an anchor is repeated if another suffix shares its
    first ``length - offset`` bytes with the anchor's suffix, and their left contexts end in the same
    ``offset`` bytes.
    """
    rows = np.flatnonzero(
        _max_neighbour_lcp(lcp) + pc.binary_length(left_contexts).to_numpy() >= length
    )
    if not len(rows):
        return rows, rows, rows
    suffix_lcp = np.minimum.reduceat(lcp[: rows[-1] + 1], np.r_[0, rows[:-1] + 1])
    reversed_contexts = [
        context[::-1] for context in left_contexts.take(rows).to_pylist()
    ]
    order = sorted(range(len(rows)), key=reversed_contexts.__getitem__)
    context_lcp = compute_lcp_array([reversed_contexts[row] for row in order])
    rank = np.argsort(order)

    lower_bounds = length - _max_neighbour_lcp(suffix_lcp)
    upper_bounds = _max_neighbour_lcp(context_lcp)[rank]
    min_offsets = np.full(len(rows), length)
    max_offsets = np.full(len(rows), -1)
    for offset in range(max(0, lower_bounds.min()), upper_bounds.max() + 1):
        candidates = np.flatnonzero((lower_bounds <= offset) & (offset <= upper_bounds))
        suffix_groups = np.cumsum(suffix_lcp < length - offset)[candidates]
        context_groups = np.cumsum(context_lcp < offset)[rank[candidates]]
        _, _, window_ids, counts = np.unique_all(suffix_groups << 32 | context_groups)
        repeated = candidates[counts[window_ids] > 1]
        min_offsets[repeated], max_offsets[repeated] = (
            np.minimum(min_offsets[repeated], offset),
            offset,
        )
    return (
        rows[max_offsets >= 0],
        min_offsets[max_offsets >= 0],
        max_offsets[max_offsets >= 0],
    )


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return each sorted string's maximum LCP with any other; only its neighbours need checking."""
    return np.maximum(lcp, np.r_[lcp[1:], 0])


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ``(id, mark, start, end)`` spans within each document."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort(spans.T[::-1])]
    # Offset each document into its own range so that one running maximum works across all of them.
    doc_offsets = (
        np.cumsum(np.r_[False, (spans[1:, :2] != spans[:-1, :2]).any(1)]) << 32
    )
    max_ends = np.maximum.accumulate(doc_offsets + spans[:, 3])
    is_new_span = np.r_[True, (doc_offsets + spans[:, 2])[1:] > max_ends[:-1]]
    return np.column_stack(
        [spans[is_new_span, :3], (max_ends - doc_offsets)[np.roll(is_new_span, -1)]]
    )


def _remove_spans(text: bytes, spans: list[dict] | None) -> dict:
    removed_spans, kept_chunks, position = [], [], 0
    for span in spans or ():
        if not removed_spans or span["start"] > position:
            kept_chunks.append(text[position : span["start"]])
            removed_spans.append(span)
        position = removed_spans[-1]["end"] = max(position, span["end"])
    return {"spans": removed_spans, "kept": b"".join([*kept_chunks, text[position:]])}
