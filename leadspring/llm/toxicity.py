"""Toxicity scores from a bidirectional recurrent network over the words of a text.

Each word enters the network as the vector of the word and the maximum over the vectors of its
character n-grams, which lets unseen spellings resemble known ones. The network reads all
overlapping windows of a text, and the text scores as its worst window, so insults count however
much surrounds them. Training has only the labels of whole texts: it pushes up the worst window of a
toxic text, and pushes down the worst and random windows of a clean one.

A null or blank text is one window of padding and is scored like any other. Without examples of both
labels nothing can be learned, and every text scores 0. Each row is scored by its text alone. Equal
texts score alike, other columns play no part, and no rows give no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspring.llm.batches import block_slices
from leadspring.llm.labelled import (
    LabelledSample,
    SampleLimits,
    collect_labelled_sample,
)
from leadspring.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from leadspring.llm.word_windows import SubwordNgrams, WordWindows

_BATCH_SIZE = 24
_STEPS_PER_SEARCH = 100
_NETWORK_RATE, _VECTOR_RATE = 0.02, 0.5
_WORD_DROPOUT = 0.2
# A likelihood ratio statistic that few words of a large vocabulary reach by chance.
_SIGNIFICANCE_THRESHOLD = 15.0


@dataclass(frozen=True)
class ToxicitySettings:
    """The shape and the training of the network.

    Attributes:
        window: The words in a window.
        stride: A window starts every so many words.
        vocabulary: At most so many words, and so many n-grams, get vectors of their own.
        vector_size: The length of each of those vectors.
        hidden: The size of the state in each reading direction.
        steps: The number of training steps.
        sample: Bounds the labelled texts that are collected for training.
        seed: Decides the first weights and the order of the examples.
    """

    window: int = 128
    stride: int = 96
    vocabulary: int = 30_000
    vector_size: int = 6
    hidden: int = 12
    steps: int = 200
    sample: SampleLimits = SampleLimits(texts=2_000, bytes=5 << 20)
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.window:
            raise ValueError("the stride must be from 1 to the length of a window")


@dataclass(frozen=True)
class Embedding:
    """A vector for each of ``keys``, and a last one for all other values."""

    keys: pa.Array
    vectors: np.ndarray

    def rows(self, values: pa.Array | np.ndarray) -> np.ndarray:
        return pc.index_in(values, self.keys).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network. Its settings fix its size, and tasks carry it with them."""

    settings: ToxicitySettings
    words: Embedding
    ngrams: Embedding
    weights: Weights

    def score(self, text: Column) -> Column:
        """The chance, from 0 to 1, that ``text`` is toxic."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.hstack([self.scores(texts[rows]) for rows in block_slices(texts)])
            )

        return toxicity(F.make_valid_utf8(text))

    def scores(self, texts: pa.Array) -> np.ndarray:
        windows = WordWindows(texts, self.settings.window, self.settings.stride)
        return sigmoid(windows.highest(self.logits(windows)).astype(np.float64))

    def logits(self, windows: WordWindows) -> np.ndarray:
        vectors = _InputLayer(self, windows.distinct).vectors
        readings = (
            ForwardPass(self.weights, vectors[codes].mT)
            for codes in windows.all_windows()
        )
        return np.hstack([reading.logits for reading in readings])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on a bounded sample of the documents that have a ``label``, 1 for toxic."""
    return train_toxicity(
        collect_labelled_sample(docs, labels, settings.sample), settings
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows that score below ``threshold``."""
    return docs.filter(model.score(F.col("text")) < threshold)


def train_toxicity(sample: LabelledSample, settings: ToxicitySettings) -> ToxicityModel:
    rng = np.random.default_rng(settings.seed)
    # The empty text serves as one more clean example.
    texts = pa.array(["", *sample.negatives, *sample.positives])
    clean, toxic = np.split(np.arange(len(texts)), [1 + len(sample.negatives)])
    examples = WordWindows(texts, settings.window, settings.stride)
    weights = init_weights(2 * settings.vector_size, settings.hidden, rng)
    model = ToxicityModel(
        settings, *_init_embeddings(examples, len(clean), settings), weights
    )
    if not (sample.negatives and sample.positives):
        weights.offset[:] = -np.inf
        return model

    leanings = _InputLayer(model, examples.distinct).vectors.sum(1)
    logits = np.hstack([leanings[codes].sum(0) for codes in examples.all_windows()])
    worst = examples.starts_of_highest(logits)
    optimiser = Adam(weights)
    labels = np.repeat(np.float32([1, 0, 0]), _BATCH_SIZE)
    for step in range(settings.steps):
        if step and step % _STEPS_PER_SEARCH == 0:
            worst = examples.starts_of_highest(model.logits(examples))
        drawn = np.hstack(
            [rng.choice(kind, _BATCH_SIZE) for kind in (toxic, clean, clean)]
        )
        starts = worst[drawn]
        starts[-_BATCH_SIZE:] = rng.integers(1 + examples.lengths[drawn[-_BATCH_SIZE:]])
        codes, places = np.unique(examples.windows(drawn, starts), return_inverse=True)
        dropped = rng.random(len(codes)) < _WORD_DROPOUT
        inputs = _InputLayer(model, examples.distinct.take(codes), dropped)

        reading = ForwardPass(weights, inputs.vectors[places].mT, for_training=True)
        by_weights, by_inputs = reading.gradients(
            (sigmoid(reading.logits) - labels) / len(labels)
        )
        by_features = by_inputs.swapaxes(0, 1).reshape(by_inputs.shape[1], -1)
        by_vectors = np.stack(
            [np.bincount(places.ravel(), own) for own in by_features], axis=1
        )
        pace = 1 - step / settings.steps
        optimiser.step(by_weights, pace * _NETWORK_RATE)
        inputs.move(-pace * _VECTOR_RATE * by_vectors.astype(np.float32))
    # Training saw the worst windows of both labels equally often.
    weights.offset[:] += np.log(sample.prior / (1 - sample.prior))
    return model


class _InputLayer:
    """The input ``vectors`` of some words. Those that are ``dropped`` count as unknown."""

    def __init__(
        self, model: ToxicityModel, words: pa.Array, dropped: np.ndarray | bool = False
    ):
        self._model = model
        self._spellings = SubwordNgrams(words)
        self._word_rows = np.where(dropped, -1, model.words.rows(words))
        self._ngram_rows = model.ngrams.rows(self._spellings.ngrams)
        self._ngram_features = model.ngrams.vectors.T.take(self._ngram_rows, axis=1)
        self._pooled = np.maximum.reduceat(
            self._ngram_features, self._spellings.firsts, axis=1
        )
        self.vectors = np.hstack([model.words.vectors[self._word_rows], self._pooled.T])

    def move(self, changes: np.ndarray) -> None:
        """Pass changes of the vectors on to the words, and to the n-grams that hold a maximum."""
        of_words, of_pooled = np.hsplit(changes, 2)
        np.add.at(self._model.words.vectors, self._word_rows, of_words)
        counts = self._spellings.counts
        firsts = self._spellings.firsts
        holds = self._ngram_features == self._pooled.repeat(counts, axis=1)
        shares = of_pooled.T / np.add.reduceat(holds, firsts, axis=1, dtype=np.float32)
        for feature, change in zip(
            self._model.ngrams.vectors.T, holds * shares.repeat(counts, 1)
        ):
            np.add.at(feature, self._ngram_rows, change)


def _init_embeddings(
    examples: WordWindows, clean_texts: int, settings: ToxicitySettings
) -> tuple[Embedding, Embedding]:
    """Start the vector of each word and n-gram from how far it leans to toxic texts.

    From random vectors and few labels, the network would learn its examples' rare words by heart.
    """
    texts, codes = examples.independent_uses()
    kinds = texts < clean_texts, texts >= clean_texts
    word_uses = [
        np.bincount(codes[kind], minlength=len(examples.distinct)) for kind in kinds
    ]
    spellings = SubwordNgrams(examples.distinct)
    ngrams = pa.array(spellings.ngrams).dictionary_encode()
    ngram_uses = [
        np.bincount(ngrams.indices, uses.repeat(spellings.counts)) for uses in word_uses
    ]

    def embedding(values: pa.Array, clean: np.ndarray, toxic: np.ndarray) -> Embedding:
        leaning = _significant_log_odds(clean, toxic)
        chosen = np.lexsort((-clean - toxic, -leaning))[: settings.vocabulary]
        chosen = chosen[(clean + toxic)[chosen] > 1]
        vectors = np.zeros((len(chosen) + 1, settings.vector_size), np.float32)
        vectors[:-1, 0] = leaning[chosen]
        return Embedding(values.take(chosen), vectors)

    return embedding(examples.distinct, *word_uses), embedding(
        ngrams.dictionary, *ngram_uses
    )


def _significant_log_odds(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The log odds ratio of each value for toxic texts, or 0 where chance could explain it."""
    usual = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    share = (toxic + usual) / (toxic + clean + 1)
    gain = np.log(share / usual)
    loss = np.log((1 - share) / (1 - usual))
    return np.where(
        (gain > 0) & (2 * (toxic * gain + clean * loss) > _SIGNIFICANCE_THRESHOLD),
        gain - loss,
        0,
    )
