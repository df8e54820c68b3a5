"""SimHash near-duplicate detection: cluster documents linked by similar 64-bit fingerprints.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. Shingles are word
n-grams joined by spaces; a text with fewer than n words forms a single shingle. A fingerprint bit
is set if it is set in the XXH64 hash of more than half the shingles.

Null or blank text has fingerprint 0 and is matched like any other. Each cluster is identified by
its smallest ID, and the row with that ID is kept; a null ID is used only if the cluster has no
other. At most one copy of a duplicate row is kept. Texts are never truncated, and empty input
produces empty output. Other columns are preserved unless an added column has the same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspring.llm.batches import each_value
from leadspring.llm.documents import AnnotatedRows, document_key, text_bytes
from leadspring.llm.hamming import TileSettings, find_hamming_links
from leadspring.operators.graphs import with_component_totals
from leadspring.operators.joins import skew_join
from leadspring.sources.scratch import materialize, materialize_with_count

# Match up to 256 KiB, extended to the next whitespace so that words are never split.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings: ``shingle_words`` per shingle, and max Hamming distance ``radius``."""

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    tiling: TileSettings = TileSettings()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < 32:
            raise ValueError(
                "a shingle needs a word, and the radius must be from 0 to 31"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash fingerprint as a signed 64-bit integer."""
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for shingles in self._shingles(text):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), ">u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.int32)
            )
            num_shingles += len(hashes)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
        )

    def _shingles(self, text: bytes) -> Iterator[Iterator[bytes]]:
        """Yield shingles one chunk at a time to limit memory use on long texts."""
        words, num_words = [], 0
        for chunk in _CHUNK_PATTERN.finditer(text):
            chunk_words = chunk[0].lower().split()
            num_words += len(chunk_words)
            words = words[max(0, len(words) - self.shingle_words + 1) :] + chunk_words
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(self.shingle_words))),
            )
        if 0 < num_words < self.shingle_words:
            yield iter([b" ".join(words)])


def mark_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add each row's ``fingerprint``, its cluster's ``component_id`` and a ``kept`` flag."""
    rows = _annotate_components(docs, settings)
    return rows.add("fingerprint", "component_id", kept=_is_kept(rows))


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per near-duplicate cluster."""
    rows = _annotate_components(docs, settings)
    return rows.keep(_is_kept(rows))


def _is_kept(rows: AnnotatedRows) -> Column:
    return rows["leads"] & (rows.occurrence == 0)


def _annotate_components(docs: DataFrame, settings: SimHashSettings) -> AnnotatedRows:
    """Find connected components over distinct fingerprints, so duplicates add no comparisons."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(map(settings.fingerprint, each_value(texts)), pa.int64())

    fingerprints = docs.select(
        document_key().alias("key"), "doc_id", fingerprint(text_bytes()).alias("node")
    )
    fingerprints = materialize(
        fingerprints.groupBy(*fingerprints.columns).agg(F.count("*").alias("repeats"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    nodes, num_nodes = materialize_with_count(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    edges = materialize(
        find_hamming_links(
            nodes.select("node"), num_nodes, settings.radius, settings.tiling
        )
    )
    representatives = with_component_totals(
        nodes, edges, F.min("first").alias("leader")
    )
    doc_components = skew_join(fingerprints, representatives, "node").selectExpr(
        "key",
        "node AS fingerprint",
        "leader.doc_id AS component_id",
        "key = leader.key AS leads",
    )
    return AnnotatedRows(docs, doc_components, document_key(), fingerprints)
