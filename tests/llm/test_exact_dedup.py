from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from leadspring.llm.exact_dedup import (
    ChunkHasher,
    FingerprintSettings,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from leadspring.llm.queries import exact_duplicates
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected += [
            (doc_id, text, ids[0], len(ids), n == 0) for n, doc_id in enumerate(ids)
        ]
    return expected


def run_exact_dedup(docs, settings: FingerprintSettings):
    marked_df = mark_exact_duplicates(docs, settings).fillna("", "text")
    return to_multiset(
        marked_df.select("doc_id", "text", "keep_id", "group_size", "kept")
    )


@given(st.binary(max_size=60), st.integers(1, 9))
def test_chunk_terms_sum_to_full_polynomial_hash(text, chunk_bytes):
    settings = FingerprintSettings(chunk_bytes)
    base = settings.base(0)
    hasher = ChunkHasher(settings, base)
    offsets = range(0, len(text), chunk_bytes)
    combined_hash = sum(
        hasher.term(text[offset : offset + chunk_bytes], offset) for offset in offsets
    )
    expected_hash = sum(byte * base**position for position, byte in enumerate(text))
    assert combined_hash % settings.modulus == expected_hash % settings.modulus


@pytest.mark.parametrize("chunk_bytes", [1000, 1 << 16])
def test_groups_documents_by_identical_text(spark, chunk_bytes):
    long_text = generate_text(908, 60_000)
    variants = [
        long_text,
        long_text[:-1] + "#",
        "#" + long_text[1:],
        long_text + " ",
        long_text.upper(),
        "x\0",
        "x",
        "X",
    ]
    rows = [(n, text, "web") for n, text in enumerate(variants)] + make_edge_case_rows()
    assert run_exact_dedup(
        make_documents_df(spark, rows), FingerprintSettings(chunk_bytes)
    ) == to_multiset(brute_force_dedup(rows))


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    rows = [(n, f"same start {n * 7919 % 150:04d}", "web") for n in range(260)]
    settings = FingerprintSettings(chunk_bytes=4, modulus=1009)
    hasher = ChunkHasher(FingerprintSettings(20, 1009), settings.base(0))
    assert len({hasher.term(text.encode(), 0) for _, text, _ in rows}) < 150
    assert run_exact_dedup(make_documents_df(spark, rows), settings) == to_multiset(
        brute_force_dedup(rows)
    )


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark):
    docs = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    deduped_rows = drop_exact_duplicates(docs).collect()
    assert to_multiset(deduped_rows) <= to_multiset(docs)
    expected = [
        (doc_id, text)
        for doc_id, text, _, _, is_kept in brute_force_dedup(make_edge_case_rows())
        if is_kept
    ]
    assert to_multiset(
        (row.doc_id, row.text or "") for row in deduped_rows
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    assert_matches_sql(
        exact_duplicates(spark, str(corpus_dir)).toArrow(),
        "exact_duplicates",
        corpus_dir,
    )
