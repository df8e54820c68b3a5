"""Score texts with token-level language models that are too large to broadcast.

A model is a table of token counts over its entire corpus. A bounded set of its most frequent tokens
is shipped with each task and scored map-side. The remaining tokens are looked up with a join, which
is then free of high-frequency keys. The vocabulary is not pruned, and texts are never shuffled.

Texts are split on ASCII whitespace, with ASCII letters lowercased and an end-of-text token
appended. Null text is treated as empty, so it has only that token. Duplicate rows are counted in
training and scored individually. A model fitted on an empty corpus is uniform. Texts are never
truncated, and empty input produces empty output. Other columns are preserved unless a model has the
same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspring.functions import coalesce_zero
from leadspring.llm.batches import block_slices, iter_blocks
from leadspring.llm.documents import text_or_empty
from leadspring.operators.joins import skew_join
from leadspring.sources.scratch import materialize, materialize_with_metrics

_MAX_BUFFERED_COUNTS = 1 << 21
_MAX_BROADCAST_TOKEN_LENGTH = 32


class TokenBatch(NamedTuple):
    """Flattened tokens for a batch of texts, with each text's token count (always at least one)."""

    values: pa.Array
    lengths: np.ndarray


@dataclass(frozen=True)
class TokenModel:
    """A fitted language model.

    Attributes:
        tokenise: Splits texts into tokens.
        counts: The ``count`` of each ``token`` in the training texts.
        total: Total number of training tokens.
        look_up: Adds ``log10_p`` and a ``known`` flag to a DataFrame of distinct tokens.
    """

    tokenise: Callable[[pa.Array], TokenBatch]
    counts: DataFrame
    total: int
    look_up: Callable[[DataFrame], DataFrame]


def tokenise_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, appending an empty string as the end-of-text token."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), space, empty)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def fit_unigrams(docs: DataFrame, smoothing: float = 0.1) -> TokenModel:
    """Fit a baseline unigram model with additive smoothing."""

    def tokenise(texts: pa.Array) -> TokenBatch:
        words = tokenise_words(texts)
        return TokenBatch(words.flatten(), words.value_lengths().to_numpy())

    counts, total, vocab_size = count_tokens(docs, tokenise, "string")

    def look_up(tokens: DataFrame) -> DataFrame:
        probability = (coalesce_zero("count") + smoothing) / (
            total + smoothing * (vocab_size + 1)
        )
        columns = F.log10(probability).alias("log10_p"), F.isnotnull("count").alias(
            "known"
        )
        return tokens.join(counts, "token", "left").select("token", *columns)

    return TokenModel(tokenise, counts, total, look_up)


def count_tokens(
    docs: DataFrame, tokenise: Callable[[pa.Array], TokenBatch], token_type: str
) -> tuple[DataFrame, int, int]:
    """Return the materialized ``count`` per ``token``, total token count and vocabulary size."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("values", use_threads=False)
        sums = groups.aggregate([("counts", "sum")]).select(["values", "counts_sum"])
        return sums.rename_columns(["token", "count"]).to_batches()

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in iter_blocks(batches):
            buffer.append(
                pa.Table.from_struct_array(
                    tokenise(block["text"]).values.value_counts()
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition_tokens, f"token {token_type}, count long"
    )
    counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    counts, metrics = materialize_with_metrics(
        counts, total=F.sum("count"), distinct=F.count("*")
    )
    return counts, metrics["total"] or 0, metrics["distinct"]


def score_texts(
    docs: DataFrame, *, carried: int = 1 << 20, **models: TokenModel
) -> DataFrame:
    """Replace ``text`` with one struct of ``n_tokens``, ``n_known`` and ``log10_p`` per model.

    ``carried`` limits the tokens per model that are shipped to tasks. It does not affect scores.
    """
    sums = [
        _score_frequent_tokens(model, carried).alias(f"sums_{name}")
        for name, model in models.items()
    ]
    passthrough = F.struct(F.expr("* EXCEPT (text)")).alias("row")
    # Once materialized, the generated ids identify rows even if document ids are null or repeated.
    with_row_ids = docs.select(passthrough, *sums).withColumn(
        "number", F.monotonically_increasing_id()
    )
    rows = materialize(with_row_ids)
    sum_cols = [f"sums_{name}" for name in models]
    scored = rows.withColumns(
        {name: F.col(name).dropFields("left_over") for name in sum_cols}
    )
    scores = {}
    for name, model in models.items():
        frequent = F.col(f"sums_{name}")
        remaining = F.col(f"rest_{name}")
        unscored = rows.select("number", F.explode(frequent.left_over).alias("token"))
        token_scores = skew_join(
            unscored, model.look_up(unscored.select("token").distinct()), "token"
        )
        totals = F.struct(
            F.count_if("known").alias("n_known"), _deterministic_sum("log10_p")
        )
        remaining_scores = token_scores.groupBy("number").agg(
            totals.alias(f"rest_{name}")
        )
        scored = scored.join(remaining_scores, "number", "left")
        scores[name] = F.struct(
            frequent.n_tokens.alias("n_tokens"),
            (frequent.n_known + coalesce_zero(remaining.n_known)).alias("n_known"),
            (frequent.log10_p + coalesce_zero(remaining.log10_p)).alias("log10_p"),
        )
    row = F.col("row")
    for name, score in scores.items():
        row = row.withField(name, score)
    return scored.select(row.alias("row")).select("row.*")


def _deterministic_sum(column: str) -> Column:
    """Sum as decimals so that the result is independent of row order."""
    return F.sum(F.col(column).cast("decimal(18, 14)")).cast("double").alias(column)


def _score_frequent_tokens(model: TokenModel, carried: int) -> Column:
    """Score each text's frequent tokens and return the unscored tokens in ``left_over``."""
    frequent = model.look_up(_select_frequent_tokens(model.counts, carried)).toArrow()
    vocab = frequent["token"].combine_chunks()
    tokenise = model.tokenise
    log10_p = np.append(frequent["log10_p"].to_numpy(), 0.0)

    def score_block(texts: pa.Array) -> pa.StructArray:
        tokens, lengths = tokenise(texts)
        indices = pc.index_in(tokens, vocab).fill_null(-1).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        miss_counts = np.add.reduceat(indices < 0, offsets, dtype=np.int64)
        unscored = pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(miss_counts)], tokens.filter(indices < 0)
        )
        sums = (
            lengths.astype(np.int64),
            lengths - miss_counts,
            np.add.reduceat(log10_p[indices], offsets),
        )
        field_names = "n_tokens", "n_known", "log10_p", "left_over"
        return pa.StructArray.from_arrays([*sums, unscored], field_names)

    token_type = model.counts.schema["token"].dataType.simpleString()

    @F.arrow_udf(
        f"n_tokens long, n_known long, log10_p double, left_over array<{token_type}>"
    )
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_block(texts[block_slice]) for block_slice in block_slices(texts)]
        )

    return score_batch(text_or_empty())


def _select_frequent_tokens(counts: DataFrame, token_budget: int) -> DataFrame:
    """Select up to ``token_budget`` of the most frequent short tokens via a log-count histogram."""
    short_tokens = counts.filter(
        F.octet_length(F.col("token").cast("string")) <= _MAX_BROADCAST_TOKEN_LENGTH
    )
    bucketed = short_tokens.withColumn("grade", F.floor(4 * F.log2("count")))
    min_bucket = None
    for bucket, bucket_size in sorted(
        bucketed.groupBy("grade").count().collect(), reverse=True
    ):
        token_budget -= bucket_size
        if token_budget >= 0:
            min_bucket = bucket
    return bucketed.filter(F.col("grade") >= min_bucket).select("token")
