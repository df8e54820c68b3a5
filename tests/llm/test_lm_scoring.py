from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from leadspring.llm.lm_scoring import fit_unigrams, score_texts
from leadspring.llm.ppm import fit_ppm, grams_of, log10_p, build_trie_levels
from leadspring.llm.queries import language_model_scores
from leadspring.sources.warehouse import Warehouse
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    tokenize,
)


class ReferencePpm:
    """Byte-by-byte reference implementation of prediction by partial matching (PPM)."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for (context, byte), count in Counter(
            s for t in texts for s in self.steps(t)
        ).items():
            for backoff in range(order + 1):
                self.followers[context[backoff:]][byte] += count

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        data = (
            b" " * self.order
            + "".join(f"{word} " for word in tokenize(text)).encode()
            + b"\xff"
        )
        return [
            (data[n - self.order : n], data[n]) for n in range(self.order, len(data))
        ]

    def probability(self, context: bytes, byte: int) -> float:
        prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            counts = {
                b: n
                for b, n in self.followers[context[backoff:]].items()
                if b not in excluded
            }
            if counts:
                prob *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if byte in counts:
                return prob
            excluded |= counts.keys()
        return prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        ngram_counts = Counter(self.steps(text)).items()
        return sum(
            count * math.log10(self.probability(*ngram))
            for ngram, count in ngram_counts
        )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[1:]))


def test_probabilities_sum_to_one_in_each_context():
    ngrams = grams_of(pa.array([generate_text(1, 500), "aaaaab", ""]), 3).values
    counts = pa.Table.from_struct_array(ngrams.value_counts()).rename_columns(
        ["token", "count"]
    )
    levels = build_trie_levels(counts, 3)
    for context in (b"   ", b" ba", b"aaa", b"?ba", b"??a", b"???"):
        candidate_ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert (10 ** log10_p(levels, candidate_ngrams)).sum() == pytest.approx(1)


def test_report_matches_reference_models(spark):
    rows = [
        (n, generate_text(n % 50, 40) + f" Word{n}") for n in range(80)
    ] + make_edge_case_rows()
    held_out = [
        row[0] is not None and crc32(str(row[0]).encode()) % 10 == 0 for row in rows
    ]
    train_texts = [
        row[1] for row, is_held_out in zip(rows, held_out) if not is_held_out
    ]
    counts = Counter(token for text in train_texts for token in [*tokenize(text), None])
    ppm = ReferencePpm(train_texts, 4)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for row, is_held_out in zip(rows, held_out):
        token_counts = [counts[token] for token in [*tokenize(row[1]), None]]
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        token_stats = len(token_counts), sum(map(bool, token_counts)), counts.total()
        expected.append(
            (row[0], is_held_out, *token_stats, unigram_score, ppm.score(row[1]))
        )

    report = language_model_scores(
        spark, Warehouse(tables={"documents": make_documents_df(spark, rows)})
    )
    assert any(held_out)
    assert sort_rows(report.drop("bits_per_byte").collect()) == [
        pytest.approx(row, abs=1e-7) for row in sort_rows(expected)
    ]


@pytest.mark.parametrize("carried", [0, 40])
def test_scores_match_reference_for_tokens_outside_task_local_lookup(spark, carried):
    train_texts = [generate_text(n, 60) for n in range(30)]
    in_domain_text = generate_text(99, 60)
    shuffled_text = "".join(
        random.Random(5).sample(in_domain_text, len(in_domain_text))
    )
    rows = [
        (1, in_domain_text),
        (1, shuffled_text),
        (None, None),
        (None, "Ω"),
        (None, "Ω"),
    ]
    model = fit_ppm(make_documents_df(spark, enumerate(train_texts)), order=2)
    docs = with_clashing_columns(make_documents_df(spark, rows))
    scored_df = score_texts(docs, score=model, carried=carried)
    assert scored_df.columns == docs.drop("text").columns

    reference = ReferencePpm(train_texts, 2)
    assert reference.score(in_domain_text) > reference.score(shuffled_text) / 2
    assert sort_rows(scored_df.select("doc_id", "score.log10_p").collect()) == [
        pytest.approx(row)
        for row in sort_rows((doc_id, reference.score(text)) for doc_id, text in rows)
    ]


def test_models_fit_on_empty_corpus_are_uniform(spark):
    empty_df = make_documents_df(spark, [])
    models = {"words": fit_unigrams(empty_df), "ppm": fit_ppm(empty_df)}
    [row] = score_texts(make_documents_df(spark, [(1, "ab")]), **models).collect()
    assert tuple(row.words) == (2, 0, 0.0)
    assert tuple(row.ppm) == (4, 0, pytest.approx(-4 * math.log10(256)))
    assert score_texts(empty_df, **models).isEmpty()
