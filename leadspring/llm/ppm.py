"""Prediction by partial matching (PPM): a byte-level language model pretrained on a full corpus.

Each byte is predicted from the longest context, up to ``order`` bytes, in which it was observed.
Backing off from a longer context incurs an escape, weighted by the number of distinct bytes seen
in that context (method C), and those bytes are excluded from shorter contexts. Below the empty
context, the model is uniform over all bytes not yet excluded. A text is encoded as its words, each
followed by one space, and an end-of-text byte.

Contexts form a trie, where dropping a context's oldest byte gives its parent. The top two levels
hold at most 65,792 counts and are shipped to every task. Each branch below them is built and
traversed in a single task; at order 4 it holds at most 256**3 counts, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspring.llm.batches import leading_bytes
from leadspring.llm.lm_scoring import (
    TokenModel,
    TokenBatch,
    count_tokens,
    tokenise_words,
)

# This byte never occurs in valid UTF-8.
END = b"\xff"
_GRAMS_PER_BATCH = 1 << 18


def fit_ppm(docs: DataFrame, order: int = 4) -> TokenModel:
    """Fit a PPM model from byte n-gram counts. Each token is a context plus the following byte."""
    if not 2 <= order <= 6:
        raise ValueError("the order must be from 2 to 6")
    tokenise = partial(grams_of, order=order)
    counts, total, num_distinct = count_tokens(docs, tokenise, "long")
    bigram = F.col("token").bitwiseAND(_mask(1)).alias("token")
    top_levels = build_trie_levels(
        counts.groupBy(bigram).agg(F.sum("count").alias("count")).toArrow(), 1
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(num_partitions, math.ceil(num_distinct / _GRAMS_PER_BATCH))
    branch_key = F.shiftright("token", 8).bitwiseAND(_mask(1))

    def score_bucket(branch_counts: pa.Table, queries: pa.Table) -> pa.Table:
        levels = build_trie_levels(branch_counts, order, top_levels)
        ngrams = queries["token"].to_numpy()
        is_known = levels[-1].count(ngrams) > 0
        return pa.table(
            {"token": ngrams, "log10_p": log10_p(levels, ngrams), "known": is_known}
        )

    def score_tokens(tokens: DataFrame) -> DataFrame:
        grouped_counts, grouped_queries = (
            df.withColumn(
                "bundle", F.pmod(F.xxhash64(branch_key), num_buckets)
            ).groupBy("bundle")
            for df in (counts, tokens.select(F.col("token").alias("token")))
        )
        cogrouped = grouped_counts.cogroup(grouped_queries)
        return cogrouped.applyInArrow(
            score_bucket, "token long, log10_p double, known boolean"
        )

    return TokenModel(tokenise, counts, total, score_tokens)


def grams_of(texts: pa.Array, order: int) -> TokenBatch:
    """Pack each byte and its ``order``-byte context into an integer, left-padding with spaces."""
    normalised = pc.binary_join(tokenise_words(texts), pa.scalar(" ", texts.type)).cast(
        pa.binary()
    )
    padded = pc.binary_join_element_wise(b" " * order, normalised, END, b"")
    lengths = pc.binary_length(padded).to_numpy()
    end_offsets = np.cumsum(lengths)
    is_valid_start = np.ones(end_offsets[-1], bool)
    is_valid_start[end_offsets[:, None] - np.arange(1, order + 1)] = False
    ngrams = leading_bytes(padded.buffers()[2][: end_offsets[-1]].to_pybytes()) >> 8 * (
        7 - order
    )
    return TokenBatch(pa.array(ngrams[is_valid_start].view(np.int64)), lengths - order)


class TrieLevel:
    """One level of the trie: all contexts of ``order`` bytes and their next-byte counts."""

    def __init__(
        self,
        order: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        parent: TrieLevel | None,
    ):
        self._mask = _mask(order)
        self._grams, ngram_ids = np.unique(ngrams & self._mask, return_inverse=True)
        self._contexts, node_ids = np.unique(self._grams >> 8, return_inverse=True)
        # Each lookup table ends with a zero sentinel for unseen keys (index -1).
        self._counts = np.bincount(ngram_ids, counts, len(self._grams) + 1)
        parent_counts = parent.count(self._grams) if parent else None
        bin_weights = self._counts[:-1], None, parent_counts
        self._nodes = np.stack(
            [np.bincount(node_ids, w, len(self._contexts) + 1) for w in bin_weights]
        )

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        """Return how often each n-gram's last byte followed its context."""
        return self._counts[_find_sorted_indices(self._grams, ngrams & self._mask)]

    def node(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each context's total, distinct byte count and those bytes' total in its parent."""
        return self._nodes[
            :, _find_sorted_indices(self._contexts, (ngrams & self._mask) >> 8)
        ]


def build_trie_levels(
    counts: pa.Table, order: int, top_levels: Sequence[TrieLevel] = ()
) -> list[TrieLevel]:
    """Return levels 0 to ``order``, extending ``top_levels`` with levels built from ``counts``."""
    levels = list(top_levels)
    columns = (counts["token"].to_numpy(), counts["count"].to_numpy())
    for depth in range(len(top_levels), order + 1):
        levels.append(TrieLevel(depth, *columns, parent=levels[-1] if levels else None))
    return levels


def log10_p(levels: Sequence[TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte given its context."""
    log_probs = np.zeros(len(ngrams))
    unmatched = np.ones(len(ngrams), bool)
    excluded_total = excluded_bytes = np.zeros(len(ngrams))
    for level in reversed(levels):
        (total, num_distinct, parent_total), count = level.node(ngrams), level.count(
            ngrams
        )
        escape = num_distinct - excluded_bytes
        weight = np.where(count > 0, count, escape)
        total_weight = total - excluded_total + escape
        # Skip contexts with no bytes left after exclusion; they incur no escape penalty.
        active = unmatched & (escape > 0)
        log_probs[active] += np.log10(weight[active] / total_weight[active])
        unmatched &= count == 0
        excluded_total = parent_total
        excluded_bytes = num_distinct
    log_probs[unmatched] -= np.log10(256 - excluded_bytes[unmatched])
    return log_probs


def _mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _find_sorted_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is missing."""
    indices = np.searchsorted(keys, values)
    return np.where(np.append(keys, -1)[indices] == values, indices, -1)
