from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from leadspring.llm.hamming import TileSettings, cell_masks, find_hamming_links
from leadspring.llm.queries import near_duplicates
from leadspring.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from leadspring.sources.warehouse import Warehouse
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    tokenize,
)


def compute_reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = tokenize(text)
    shingles = [
        tokens[n : n + shingle_size]
        for n in range(max(1, len(tokens) - shingle_size + 1))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in shingles
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def find_pairs_within_radius(values, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_near_duplicates() -> list[tuple]:
    rows = []
    for cluster in range(6):
        words = generate_text(cluster, 300).split()
        for step in range(12):
            words[step * 23] = f"Edit{step}"
            rows.append((100 - 12 * cluster - step, " ".join(words), "web"))
    return rows


@pytest.mark.parametrize("width", [1, 4])
@pytest.mark.parametrize(
    "text", ["a", "A b  c", "a b c d", "a b c d e", "y" * 300_000], ids=len
)
def test_fingerprint_matches_reference_for_texts_with_few_tokens(text, width):
    assert SimHashSettings(width).fingerprint(
        text.encode()
    ) % 2**64 == compute_reference_simhash(text, width)


def test_report_matches_all_pairs_comparison(spark):
    rows = make_near_duplicates() + make_edge_case_rows()
    fingerprints = [compute_reference_simhash(text) for _, text, _ in rows]
    expected = []
    for component in find_connected_components(
        fingerprints, find_pairs_within_radius(set(fingerprints), 4)
    ):
        members = [
            (row[0], value)
            for row, value in zip(rows, fingerprints)
            if value in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members]
    assert len({row[2] for row in expected}) < len(set(fingerprints)) - 20

    report = near_duplicates(
        spark, Warehouse(tables={"documents": make_documents_df(spark, rows)})
    )
    assert to_multiset(report.drop("kept")) == to_multiset(expected)


@pytest.mark.parametrize(
    ("radius", "tiling"),
    [
        (4, TileSettings()),
        (4, TileSettings(100, 3)),
        (12, TileSettings(20, 8)),
        (0, TileSettings(9)),
    ],
)
def test_tiled_search_matches_all_pairs_connected_components(spark, radius, tiling):
    rng = random.Random(radius)
    values = {0, 2**64 - 1}
    for _ in range(60):
        value = rng.choice([rng.getrandbits(64), *sorted(values)[:2]])
        for _ in range(rng.randrange(20)):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            values.add(value)
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()
    nodes_df = make_df(spark, zip(signed), pa.schema({"node": pa.int64()}))
    edges = find_hamming_links(nodes_df, len(signed), radius, tiling).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_pairs_within_radius(signed, radius)
    )


@pytest.mark.parametrize("cells", [1, 2, 5_000, 3_000_000, 10**9])
def test_any_four_bit_flips_leave_at_least_one_mask_unaffected(cells):
    rng = random.Random(cells)
    masks = cell_masks(cells, 4)
    assert all(2 ** mask.bit_count() >= cells for mask in masks)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*make_edge_case_rows(), (7, generate_text(903, 60).title())]
        )
    )
    deduped_rows = drop_near_duplicates(docs).collect()
    assert to_multiset(deduped_rows) <= to_multiset(docs)
    assert to_multiset(row[:1] for row in deduped_rows) == to_multiset(
        zip([900, 7, None, 905, 905, -907, 2**62, 909])
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(make_documents_df(spark, [])).isEmpty()
