from __future__ import annotations

import hashlib
import os.path
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from leadspring.llm import suffix_runs
from leadspring.llm.anchors import AnchorSelector
from leadspring.llm.queries import repeated_passages
from leadspring.llm.substring_dedup import SortSettings, remove_repeated_passages
from leadspring.llm.suffix_runs import front_coded, merge_runs
from leadspring.sources.warehouse import Warehouse
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\0ab"), max_size=7).map(bytes), min_size=1
)


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return the expected (document ID, removed spans, retained bytes) for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    expected = []
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        expected.append(
            (
                row[0],
                spans,
                bytes(b for b, is_removed in zip(text, removal_mask) if not is_removed),
            )
        )
    return expected


def front_code_runs(runs: list[list[bytes]]) -> list:
    return [
        zip(prefix_lengths.tolist(), suffixes)
        for prefix_lengths, suffixes in map(front_coded, runs)
    ]


@given(st.lists(STRINGS.map(sorted), max_size=9))
def test_loser_tree_merges_in_order_with_correct_prefix_lengths(runs):
    readers = [iter(run) for run in runs]
    merged = [
        (next(readers[run_index]), prefix_length)
        for run_index, prefix_length in merge_runs(front_code_runs(runs))
    ]
    strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    assert merged == list(zip(strings, prefix_lengths))


def test_loser_tree_does_not_recompare_known_prefixes(monkeypatch):
    match_lengths = []
    original_compare = suffix_runs.first_difference

    def spy_first_difference(left: bytes, right: bytes, start: int) -> int:
        match_lengths.append(original_compare(left, right, start) - start)
        return start + match_lengths[-1]

    monkeypatch.setattr(suffix_runs, "first_difference", spy_first_difference)
    runs = [
        sorted(b"x" * 99 + word.encode() for word in generate_text(n, 200).split())
        for n in range(7)
    ]
    known_prefix_bytes = sum(front_coded(run)[0].sum() for run in runs)
    assert sum(
        prefix_length for _, prefix_length in merge_runs(front_code_runs(runs))
    ) - known_prefix_bytes == sum(match_lengths)


@pytest.mark.parametrize("crowded", [(), (b"\1\0",), (b"\1", b"\0\1\1")])
@pytest.mark.parametrize("length", [1, 5, 40])
def test_suffixes_cover_each_window_once_with_consistent_anchors(length, crowded):
    text = (generate_text(1, 6000) + "a" * 90 + generate_text(1, 300)).encode()
    selector = AnchorSelector(length, crowded)
    window_starts = []
    anchors_by_window = {}
    for suffix, left_context, anchor in selector.suffixes(text):
        segment = left_context + suffix[1:]
        segment_start = anchor - len(left_context)
        assert text[segment_start : segment_start + len(segment)] == segment
        for start in range(len(segment) - length + 1):
            key_and_offset = selector.key(suffix), len(left_context) - start
            assert (
                anchors_by_window.setdefault(
                    segment[start : start + length], key_and_offset
                )
                == key_and_offset
            )
            window_starts.append(segment_start + start)
    assert sorted(window_starts) == list(range(len(text) - length + 1))


def test_report_matches_brute_force_dedup(spark):
    rows = make_edge_case_rows() + [
        (1, "a" * 200),
        (2, "b" * 201),
        (3, "xy" * 150 + "é"),
    ]
    for size in range(196, 420, 2):
        passage = generate_text(size, 200).replace("é", "e")[:size]
        rows += [
            (size + n, f"{generate_text(n - size, 9)}{n}{passage}{n}") for n in (0, 1)
        ]
    lengths = [len((row[1] or "").encode()) for row in rows]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (doc_id, spans, kept_bytes) in zip(
            lengths, brute_force_substring_dedup(rows, 200)
        )
    ]
    report = repeated_passages(
        spark, Warehouse(tables={"documents": make_documents_df(spark, rows)})
    )
    assert to_multiset(report) == to_multiset(expected)


@pytest.mark.parametrize("sizes", [SortSettings(), SortSettings(block=300, bucket=12)])
def test_hot_keys_and_small_blocks_do_not_affect_result(spark, sizes):
    rng = random.Random(4)
    common_text = "a line that a third of all texts has, é"
    noise = ["".join(rng.choices("ab\0", k=rng.randrange(40))) for _ in range(600)]
    rows = [
        (n, noise[n] + common_text[: rng.randrange(60)] + noise[-n]) for n in range(300)
    ]
    deduped_df = remove_repeated_passages(
        with_clashing_columns(make_documents_df(spark, rows)), 24, sizes
    )
    actual = [
        (r.doc_id, tuple(map(tuple, r.removed_spans)), r.kept_bytes)
        for r in deduped_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(brute_force_substring_dedup(rows, 24))


def test_split_multibyte_character_becomes_replacement_character(spark):
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, [(1, "1 same é"), (2, "2 same è")]), 5
    )
    assert to_multiset(deduped_df.select("kept_text")) == to_multiset(
        [("1�",), ("2�",)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
