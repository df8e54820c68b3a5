"""Compression-based quality scoring: good text compresses better with a good-text dictionary.

Separate Zstandard dictionaries are trained on texts labelled good and bad. A text's margin is the
number of bytes the good dictionary saves over the bad one, divided by the square root of its length
because random differences grow at that rate. Isotonic regression calibrates the margin to a
probability. Calibration uses out-of-fold margins: several dictionary pairs are trained, each on a
different half of the sample. Scoring averages over all pairs.

As compression proceeds, the text's own history displaces the dictionary. Long texts are therefore
split into even chunks that are compressed independently, and get the length-weighted mean margin.

Null text is treated as empty and has margin 0. With fewer than two examples of either label, every
score equals the positive class prior. A row's score depends only on its full text, so identical
texts get identical scores and other columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspring.llm.batches import each_value
from leadspring.llm.labelled import (
    LabelledSample,
    SampleLimits,
    collect_labelled_sample,
)

_SNIPPET_BYTES = 2048
# Dictionary training fails with fewer snippets, so the raw text is used as the dictionary instead.
_MIN_SNIPPETS = 16
# Small relative to the dictionary, so that it still affects compression at the end of a chunk.
_CHUNK_BYTES = 8192


@dataclass(frozen=True)
class QualitySettings:
    """Model settings. ``sample`` caps the labelled texts collected for training and calibration."""

    dictionary_bytes: int = 1 << 16
    level: int = 3
    folds: int = 6
    sample: SampleLimits = SampleLimits(texts=2_000, bytes=6 << 20)

    def __post_init__(self) -> None:
        if self.folds < 2 or self.dictionary_bytes < 1024:
            raise ValueError(
                "at least two folds and dictionaries of 1,024 bytes are needed"
            )


class CompressionDictionaries(NamedTuple):
    bad: bytes
    good: bytes


class CalibrationCurve(NamedTuple):
    """An increasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


@dataclass(frozen=True)
class QualityModel:
    """One dictionary pair per fold and a calibration curve, shipped to tasks in the UDF closure."""

    pairs: Sequence[CompressionDictionaries]
    level: int
    calibration: CalibrationCurve

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that ``text`` is of good quality."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(text or b"" for text in each_value(texts)))

        return quality(text.cast("binary"))

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        return self.calibration(margins(texts, self.pairs, self.level))


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model on a bounded sample of labelled documents, where ``label`` 1 means good."""
    return train_quality(
        collect_labelled_sample(docs, labels, settings.sample), settings
    )


def train_quality(sample: LabelledSample, settings: QualitySettings) -> QualityModel:
    texts_by_label = [
        [text.encode() for text in texts]
        for texts in (sample.negatives, sample.positives)
    ]
    folds = min(settings.folds, *map(len, texts_by_label))
    if folds < 2:
        return QualityModel(
            [], settings.level, CalibrationCurve(np.zeros(1), np.full(1, sample.prior))
        )

    def in_train_split(pair_index: int, text_index: int) -> bool:
        return (text_index - pair_index) % folds < folds // 2

    pairs, held_out_margins = [], []
    for pair_index in range(folds):
        train_texts = [
            [text for i, text in enumerate(texts) if in_train_split(pair_index, i)]
            for texts in texts_by_label
        ]
        # Use the same size for both dictionaries; a larger one would bias the margin.
        size = min(
            settings.dictionary_bytes,
            *(sum(map(len, texts)) // 2 for texts in train_texts),
        )
        pairs.append(
            CompressionDictionaries(
                *(
                    _train_dictionary(texts, size, settings.level)
                    for texts in train_texts
                )
            )
        )
    for fold in range(folds):
        eval_pairs = [
            pair for i, pair in enumerate(pairs) if not in_train_split(i, fold)
        ]
        held_out_margins.append(
            [
                margins(texts[fold::folds], eval_pairs, settings.level)
                for texts in texts_by_label
            ]
        )
    bad_margins, good_margins = map(np.hstack, zip(*held_out_margins))
    return QualityModel(
        pairs, settings.level, calibrate(bad_margins, good_margins, sample.prior)
    )


def margins(
    texts: Iterable[bytes], pairs: Sequence[CompressionDictionaries], level: int
) -> np.ndarray:
    def make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return zstandard.ZstdCompressor(level, zstd_dict, write_dict_id=False)

    compressors = [
        (make_compressor(pair.bad), make_compressor(pair.good)) for pair in pairs
    ]

    def chunk_margin(chunk: bytes) -> float:
        bytes_saved = sum(
            len(bad.compress(chunk)) - len(good.compress(chunk))
            for bad, good in compressors
        )
        return bytes_saved / max(1, len(compressors) * len(chunk) ** 0.5)

    def text_margin(text: bytes) -> float:
        return sum(
            len(chunk) / len(text) * chunk_margin(chunk)
            for chunk in _split_chunks(text)
        )

    return np.fromiter(map(text_margin, texts), np.float64)


def calibrate(
    bad_margins: np.ndarray, good_margins: np.ndarray, prior: float
) -> CalibrationCurve:
    """Fit an isotonic curve by pooling adjacent violators, reweighting classes to ``prior``."""
    values, indices = np.unique(
        np.hstack([bad_margins, good_margins]), return_inverse=True
    )
    bad_weights, good_weights = (
        np.bincount(class_indices, minlength=len(values))
        * class_prior
        / len(class_indices)
        for class_indices, class_prior in zip(
            np.split(indices, [len(bad_margins)]), (1 - prior, prior)
        )
    )
    weights = bad_weights + good_weights
    pools = []
    for pool in np.stack([weights, good_weights, weights * values], axis=1):
        while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    weights, good_weights, weighted_sums = np.array(pools).T
    # Smooth for the finite sample: approach 0 and 1 only far outside the observed margin range.
    smoothing = 1 / (len(indices) + 2)
    margin_bound = 10 * np.abs(values).max() + 1
    probs = smoothing + (1 - 2 * smoothing) * good_weights / weights
    return CalibrationCurve(
        np.r_[-margin_bound, weighted_sums / weights, margin_bound], np.r_[0, probs, 1]
    )


def _split_chunks(text: bytes) -> Iterator[bytes]:
    count = math.ceil(len(text) / _CHUNK_BYTES)
    return (
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    )


def _train_dictionary(texts: list[bytes], size: int, level: int) -> bytes:
    joined = b"\n".join(texts)
    starts = range(0, len(joined), _SNIPPET_BYTES)
    if len(starts) < _MIN_SNIPPETS or size < _SNIPPET_BYTES:
        return joined[:size]
    snippets = [joined[start : start + _SNIPPET_BYTES] for start in starts]
    return zstandard.train_dictionary(
        size, snippets, k=200, d=8, level=level
    ).as_bytes()
