"""Exact deduplication using composable polynomial fingerprints and byte-level verification.

The fingerprint of the bytes ``b[0], b[1], ...`` is the sum of ``b[i] * base**i`` modulo a prime.
Each chunk therefore contributes its own fingerprint times ``base**offset``, so the chunks of a
large text can be hashed by separate tasks and summed.

Texts with equal fingerprints are then compared chunk by chunk. If any differ, all texts with that
fingerprint are rehashed with a different base, so results are correct even if fingerprints collide.

Texts are compared without normalization, and null is treated as empty. The row with the largest id
in each duplicate group is kept, with null ids ordered first. Identical rows also count as
duplicates. Texts are never truncated, and empty input produces empty output. Other columns are
preserved unless an output column has the same name.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspring.llm.batches import each_value
from leadspring.llm.documents import AnnotatedRows, document_key, text_bytes
from leadspring.operators.joins import (
    anti_join,
    semi_join,
    salted_join,
    skew_join,
    union_all,
)
from leadspring.sources.scratch import materialize, materialize_with_count

# Split powers into high and low halves of this width so that per-chunk sums fit in 64 bits.
_HALF_BITS = 31
_MAX_CHUNK_BYTES = 1 << 24


@dataclass(frozen=True)
class FingerprintSettings:
    """Text hashing settings. These do not affect deduplication results."""

    chunk_bytes: int = 1 << 16
    modulus: int = 2**61 - 1

    def __post_init__(self) -> None:
        if not (
            1 <= self.chunk_bytes <= _MAX_CHUNK_BYTES and 256 < self.modulus < 2**62
        ):
            raise ValueError(
                "chunks must have 1 to 2**24 bytes, and the prime 9 to 62 bits"
            )

    def base(self, attempt: int) -> int:
        return random.Random(attempt).randrange(2, self.modulus - 1)


class ChunkHasher:
    def __init__(self, settings: FingerprintSettings, base: int) -> None:
        self._base, self._modulus = base, settings.modulus
        steps = range(settings.chunk_bytes - 1)
        powers = accumulate(
            steps, lambda power, _: power * base % settings.modulus, initial=1
        )
        self._halves = np.stack(
            np.divmod(np.fromiter(powers, np.uint64), 1 << _HALF_BITS)
        )

    def term(self, chunk: bytes, offset: int) -> int:
        """Return the contribution of the chunk at byte ``offset`` to its text's fingerprint."""
        high, low = (
            self._halves[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
        ).tolist()
        shift = pow(self._base, offset, self._modulus)
        return ((high << _HALF_BITS) + low) * shift % self._modulus


def mark_exact_duplicates(
    docs: DataFrame, settings: FingerprintSettings = FingerprintSettings()
) -> DataFrame:
    """Add the duplicate group's ``keep_id`` and ``group_size`` and a ``kept`` flag to each row."""
    rows = _annotate_duplicate_groups(docs, settings)
    return rows.add("keep_id", "group_size", kept=_is_kept(rows))


def drop_exact_duplicates(
    docs: DataFrame, settings: FingerprintSettings = FingerprintSettings()
) -> DataFrame:
    """Deduplicate documents, keeping one row per distinct text."""
    rows = _annotate_duplicate_groups(docs, settings)
    return rows.keep(_is_kept(rows))


def _is_kept(rows: AnnotatedRows) -> Column:
    return rows["leads"] & (rows.occurrence == 0)


def _annotate_duplicate_groups(
    docs: DataFrame, settings: FingerprintSettings
) -> AnnotatedRows:
    texts = pending = docs.select(
        document_key().alias("key"), "doc_id", text_bytes().alias("text")
    )
    verified = []
    for attempt in count():
        fingerprints = materialize(_compute_fingerprints(pending, settings, attempt))
        collisions, num_collisions = materialize_with_count(
            _find_hash_collisions(pending, fingerprints, settings)
        )
        verified.append(
            anti_join(fingerprints, collisions, "fingerprint")
            if num_collisions
            else fingerprints
        )
        if not num_collisions:
            break
        pending = semi_join(
            texts, semi_join(fingerprints, collisions, "fingerprint"), "key"
        )

    fingerprints = union_all(verified)
    groups = fingerprints.groupBy("fingerprint").agg(
        F.max(F.struct("doc_id", "key")).alias("leader"),
        F.sum("repeats").alias("group_size"),
    )
    group_info = skew_join(fingerprints, groups, "fingerprint").selectExpr(
        "key", "group_size", "leader.doc_id AS keep_id", "key = leader.key AS leads"
    )
    return AnnotatedRows(docs, group_info, document_key(), fingerprints)


def _compute_fingerprints(
    texts: DataFrame, settings: FingerprintSettings, attempt: int
) -> DataFrame:
    """Compute the ``fingerprint`` and row count (``repeats``) for each document key."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ChunkHasher(settings, settings.base(attempt))
        for batch in batches:
            terms = map(
                hasher.term, each_value(batch["chunk"]), batch["offset"].to_pylist()
            )
            yield batch.drop_columns("chunk").append_column(
                "term", pa.array(terms, pa.int64())
            )

    is_large = F.length("text") > settings.chunk_bytes
    # Include the source partition id in the shuffle key to spread duplicate rows across tasks.
    large_text_chunks = _explode_chunks(texts.filter(is_large), settings).withColumn(
        "origin", F.spark_partition_id()
    )
    repartitioned = large_text_chunks.repartition("key", "offset", "origin").drop(
        "origin"
    )
    chunks = _explode_chunks(texts.filter(~is_large), settings).unionByName(
        repartitioned
    )
    hashed_schema = (
        chunks.drop("chunk").withColumn("term", F.lit(None).cast("long")).schema
    )
    terms = chunks.mapInArrow(hash_chunks, hashed_schema)
    sums = terms.groupBy("key", "doc_id", "length").agg(
        F.sum(F.col("term").cast("decimal(28, 0)")).alias("total"),
        F.count_if(F.col("offset") == 0).alias("repeats"),
    )
    # A row that occurs n times contributes each term n times, so divide by the row count.
    hash_value = F.expr(f"total % (repeats * {settings.modulus}BD) DIV repeats").alias(
        "value"
    )
    fingerprint = F.struct(hash_value, "length", F.lit(attempt).alias("attempt"))
    return sums.select("key", "doc_id", "repeats", fingerprint.alias("fingerprint"))


def _find_hash_collisions(
    texts: DataFrame, fingerprints: DataFrame, settings: FingerprintSettings
) -> DataFrame:
    """Return fingerprints shared by different texts.

    Chunks at each offset are compared using min and max, which support partial aggregation.
    Regardless of the number of duplicates, each task holds two chunks and emits one row per group.
    """
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1")
    )
    candidates = semi_join(fingerprints, shared_fingerprints, "fingerprint").select(
        "key", "fingerprint"
    )
    counts = fingerprints.select("key", F.col("repeats").alias("count"))
    candidate_texts = salted_join(texts, candidates, "key", counts=counts)
    chunks = _explode_chunks(candidate_texts.select("fingerprint", "text"), settings)
    differs = (F.min("chunk") != F.max("chunk")).alias("differs")
    compared = chunks.groupBy("fingerprint", "offset").agg(differs)
    return compared.filter("differs").select("fingerprint")


def _explode_chunks(texts: DataFrame, settings: FingerprintSettings) -> DataFrame:
    """Replace ``text`` with one or more rows of ``chunk``, ``offset`` and total text ``length``."""
    length = F.length("text")
    offsets = F.sequence(
        F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(settings.chunk_bytes)
    )
    exploded = texts.select(
        "*", length.alias("length"), F.explode(offsets).alias("offset")
    )
    chunk = F.substring("text", F.col("offset") + 1, F.lit(settings.chunk_bytes))
    return exploded.withColumn("chunk", chunk).drop("text")
