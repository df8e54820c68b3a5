from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from leadspring.llm.mixing import MixtureSettings, mix_sources, plan_mix
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    tokenize,
)

MIXTURE = MixtureSettings((5, 2, 1))


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["web", "Books", "books", "code", None], [60, 1, 20, 3, 16], k=600
    )
    rows = [
        (n, generate_text(n, rng.choice([3, 40, 41, 900])), source)
        for n, source in enumerate(sources)
    ]
    return [*rows, *make_edge_case_rows(), (999, "", "silent")]


def compute_reference_targets(sizes: dict, weights: dict, total: Fraction) -> dict:
    targets = {}
    while remaining_sources := [source for source in sizes if source not in targets]:
        size_per_weight = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_targets = {
            s: 3 * sizes[s]
            for s in remaining_sources
            if size_per_weight * weights[s] > 3 * sizes[s]
        }
        targets |= capped_targets or {
            source: size_per_weight * weights[source] for source in remaining_sources
        }
    return targets


@pytest.mark.parametrize("share", [0.25, 1.0, 4.0])
def test_each_source_is_within_one_document_of_redistributed_target(spark, share):
    rows = make_corpus()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = compute_reference_targets(sizes, weights, Fraction(share) * sizes.total())

    plan = plan_mix(
        make_documents_df(spark, rows), MixtureSettings((5, 2, 1), share)
    ).collect()
    assert to_multiset(row[:3] for row in plan) == to_multiset(rows)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        sampling_rate = target / sizes[source] if sizes[source] else 0
        for row in source_rows:
            assert (row.size, row.source_size) == (
                len(tokenize(row.text)),
                sizes[source],
            )
            assert row.target == pytest.approx(float(target))
            assert (
                math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 3
            )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def test_mix_matches_plan_regardless_of_partitioning_and_extra_columns(spark):
    docs = make_documents_df(spark, make_corpus())
    planned_copies = Counter()
    for row in plan_mix(docs, MIXTURE).collect():
        planned_copies[row[:3]] += row.copies
    input_df = with_clashing_columns(docs.repartition(5, "text"))
    mixed_df = mix_sources(input_df, MIXTURE)
    assert mixed_df.columns == input_df.columns
    extra_values = input_df.first()[3:]
    assert to_multiset(mixed_df) == +Counter(
        {row + extra_values: copies for row, copies in planned_copies.items()}
    )


def test_supports_named_weights_with_custom_size_and_seed(spark):
    docs = make_documents_df(
        spark, [(n, "ab", ("web", None, "spam")[n % 3]) for n in range(300)]
    )

    def run_mix(seed: int) -> Counter:
        settings = MixtureSettings({"web": 1, None: 4}, share=0.5, seed=seed)
        return to_multiset(mix_sources(docs, settings, F.length("text")))

    first_mix = run_mix(seed=1)
    assert Counter(source for _, _, source in first_mix.elements()) == {
        "web": 30,
        None: 120,
    }
    assert first_mix != run_mix(seed=2)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents_df(spark, []), MIXTURE).isEmpty()


@pytest.mark.parametrize("weights", [(), (1, -1), {"web": -2}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureSettings(weights)
