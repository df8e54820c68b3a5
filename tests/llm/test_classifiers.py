"""Tests for the quality and toxicity classifiers. All toxic and low-quality text is synthetic."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadspring.llm.labelled import (
    LabelledSample,
    SampleLimits,
    collect_labelled_sample,
)
from leadspring.llm.quality import QualitySettings, calibrate, train_quality
from leadspring.llm.queries import quality_scores, toxicity_scores
from leadspring.llm.recurrent import ForwardPass, Weights, init_weights
from leadspring.llm.toxicity import ToxicitySettings, drop_toxic, train_toxicity
from leadspring.llm.word_windows import WordWindows
from leadspring.sources.warehouse import Warehouse, read_raw_table
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LABELS = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
INSULTS = "dimwit nitwit blockhead numbskull".split()


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 90).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity():
    clean = [generate_text(n, 90) for n in range(300)]
    toxic = [generate_toxic_text(n) for n in range(300, 360)]
    return train_toxicity(LabelledSample(clean, toxic, prior=1 / 6), ToxicitySettings())


def test_sample_respects_limits_deduplicates_and_ignores_invalid_labels(spark):
    rows = [(n, generate_text(n % 40, 20)) for n in range(120)] + make_edge_case_rows()
    labels = [(n, n % 2) for n in range(120)]
    labels += [(1, 1), (None, 1), (900, None), (901, 7), (2**62, 0)]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    labels = make_df(spark, labels, LABELS)
    sample = collect_labelled_sample(docs, labels, SampleLimits(texts=30, bytes=10_000))
    assert sorted(sample.positives) == sorted(
        generate_text(n, 20) for n in range(1, 40, 2)
    )
    assert sorted(sample.negatives) == sorted(
        generate_text(n, 20) for n in range(0, 40, 2)
    )
    assert sample.prior == pytest.approx(60.5 / 122)
    smaller_sample = collect_labelled_sample(
        docs.repartition(5), labels, SampleLimits(texts=6)
    )
    assert smaller_sample.positives == sample.positives[:6]


@pytest.mark.parametrize(
    ("report", "label", "threshold"),
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, report, label, threshold
):
    corpus_path = str(data_dir / "sf0.1")
    labels = read_raw_table(spark, corpus_path, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_labels = labels.withColumn(
        label, F.col(label).bitwiseXOR(is_held_out.cast("int"))
    )
    scores = report(
        spark, Warehouse(corpus_path, {"labels": flipped_labels})
    ).toPandas()
    assert len(scores) == read_raw_table(spark, corpus_path, "documents").count()
    assert list(scores.held_out) == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= threshold)).all()

    test_set = scores[scores.held_out].merge(labels.toPandas())
    assert (test_set.predicted == test_set[label]).mean() > 0.97
    assert (test_set.predicted == test_set[label]).groupby(
        test_set[label]
    ).mean().min() > 0.85
    assert test_set.score.mean() == pytest.approx(test_set[label].mean(), abs=0.02)


@pytest.mark.parametrize("report", [quality_scores, toxicity_scores])
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_scores_are_constant_without_labels(spark, report, rows):
    labels = make_df(spark, [], LABELS).selectExpr(
        "doc_id", "label AS quality", "label AS toxic"
    )
    tables = {
        "documents": with_clashing_columns(make_documents_df(spark, rows)),
        "labels": labels,
    }
    scores = report(spark, Warehouse(tables=tables)).select("doc_id", "score")
    assert to_multiset(scores) == to_multiset(
        (row[0], 0.5 * (report is quality_scores)) for row in rows
    )


@pytest.mark.parametrize("examples", [2, 150])
def test_quality_model_separates_classes_and_handles_edge_cases(spark, examples):
    def generate_low_quality_text(seed: int) -> str:
        return "!! ".join(generate_text(seed, 90).upper().split())

    seeds = range(examples)
    sample = LabelledSample(
        [generate_low_quality_text(1000 + seed) for seed in seeds],
        [generate_text(seed, 90) for seed in seeds],
        0.5,
    )
    score_col = train_quality(sample, QualitySettings()).score(F.col("text"))
    docs = make_documents_df(
        spark,
        [
            (1, generate_low_quality_text(777)),
            (2, generate_text(777, 90)),
            *make_edge_case_rows(),
        ],
    )
    scores = docs.select("doc_id", score_col).collect()
    assert all(0 <= value <= 1 for _, value in scores)
    scores = dict(scores)
    assert scores[1] < 0.3 < 0.7 < scores[2] and scores[900] == scores[901]


def test_quality_score_of_long_mixed_text_follows_majority_regardless_of_order():
    def generate_low_quality_text(seed: int, num_words: int) -> str:
        # Reverse the text to create a synthetic low-quality example.
        return generate_text(seed, num_words)[::-1]

    sample = LabelledSample(
        [generate_low_quality_text(-n, 90) for n in range(150)],
        [generate_text(n, 90) for n in range(150)],
        0.5,
    )
    model = train_quality(sample, QualitySettings())
    for num_good_words, num_bad_words in [(40_000, 200_000), (200_000, 40_000)]:
        good_text = generate_text(777, num_good_words).encode()
        bad_text = generate_low_quality_text(778, num_bad_words).encode()
        good_first_score, bad_first_score = model.scores(
            [good_text + bad_text, bad_text + good_text]
        )
        assert good_first_score == pytest.approx(bad_first_score, abs=0.02)
        assert (
            (good_first_score > 0.5)
            == (bad_first_score > 0.5)
            == (num_good_words > num_bad_words)
        )


def test_calibration_recovers_probabilities_under_true_class_prior():
    rng = np.random.default_rng(6)
    margins = np.linspace(-1.5, 1.5, 7)
    calibration_curve = calibrate(
        rng.normal(-1, 1, 8000), rng.normal(1, 1, 8000), prior=0.8
    )
    assert calibration_curve(margins) == pytest.approx(
        1 / (1 + np.exp(-2 * margins) / 4), abs=0.04
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(7)
    weights = Weights(
        *(rng.normal(0, 0.7, param.shape) for param in init_weights(3, 2, rng))
    )
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, for_training=True
    ).gradients(logit_grads)
    baseline = ForwardPass(weights, inputs).logits @ logit_grads
    for values, gradient in zip(
        [*weights, inputs], [*weight_grads, input_grads], strict=True
    ):
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            delta = ForwardPass(weights, inputs).logits @ logit_grads - baseline
            values[index] -= 1e-7
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-5)


def test_sliding_windows_overlap_and_cover_end_of_each_text():
    word_windows = WordWindows(
        pa.array(["A b, c—d e f g H", None, "é"]), window=4, stride=3
    )
    [token_ids] = word_windows.all_windows()
    decoded = [
        "".join(word_windows.distinct.take(window).to_pylist())
        for window in token_ids.T
    ]
    assert decoded == ["abcd", "defg", "efgh", "", "é"]


def test_detects_insults_anywhere_in_long_text_and_in_unseen_variants(toxicity):
    clean_text = generate_text(500, 20_000)
    toxic_phrase = "you DIMWIT, you blockhead and numbskull!"
    texts = [
        f"{toxic_phrase} {clean_text}",
        f"{clean_text} {toxic_phrase} {clean_text}",
        f"{clean_text} {toxic_phrase}",
    ]
    texts.append(
        f"{generate_text(501, 40)} dimwits ka blockheads mi numbskulled {generate_text(502, 40)}"
    )
    assert (toxicity.scores(pa.array(texts)) > 0.5).all()
    assert (toxicity.scores(pa.array([clean_text, "", None, "?!"])) < 0.5).all()


def test_drop_toxic_leaves_clean_rows_unchanged(spark, toxicity):
    toxic_rows = [
        (None, generate_toxic_text(600)),
        (905, generate_toxic_text(601)),
        (905, generate_toxic_text(601)),
    ]
    clean_df = drop_toxic(
        with_clashing_columns(
            make_documents_df(spark, make_edge_case_rows() + toxic_rows)
        ),
        toxicity,
    )
    assert to_multiset(clean_df) == to_multiset(
        with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    )
