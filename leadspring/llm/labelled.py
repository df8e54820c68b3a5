"""Collect a bounded sample of labelled texts for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspring.llm.documents import text_or_empty
from leadspring.sources.literals import create_literal_df
from leadspring.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on distinct texts and total bytes. Texts are never truncated."""

    texts: int = 2_000
    bytes: int = 6 << 20


class LabelledSample(NamedTuple):
    """Sampled negative (0) and positive (1) texts, and the positive rate over all labelled rows."""

    negatives: list[str]
    positives: list[str]
    prior: float


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> LabelledSample:
    """Sample documents with a ``label`` of 0 or 1, joining to ``labels`` on ``doc_id``.

    Texts are sampled by hash, so the sample is independent of ids and partitioning, and duplicates
    count once. Null ids and other labels are ignored, and null text is treated as empty.
    """
    text = text_or_empty()
    texts = docs.select("doc_id", F.xxhash64(text).alias("lot"), text.alias("text"))
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    text_sizes = texts.select("doc_id", "lot", F.octet_length("text").alias("size"))
    candidates, metrics = materialize_with_metrics(
        text_sizes.join(valid_labels, "doc_id").groupBy("label", "lot", "size").count(),
        labelled=F.sum("count"),
        positives=F.expr("sum(count * label)"),
    )
    hashes = [
        _select_sample_hashes(candidates.filter(F.col("label") == label), limits)
        for label in (0, 1)
    ]
    hashes_df = create_literal_df(
        docs.sparkSession, ({"lot": h} for h in hashes[0] + hashes[1]), "lot long"
    )
    sampled = (
        texts.join(F.broadcast(hashes_df), "lot", "left_semi")
        .select("lot", "text")
        .distinct()
    )
    text_by_hash = dict(sampled.collect())
    prior = ((metrics["positives"] or 0) + 0.5) / ((metrics["labelled"] or 0) + 1)
    return LabelledSample(
        *([text_by_hash[h] for h in label_hashes] for label_hashes in hashes), prior
    )


def _select_sample_hashes(candidates: DataFrame, limits: SampleLimits) -> list[int]:
    hashes, remaining_bytes = [], limits.bytes
    for row in candidates.orderBy("lot").limit(limits.texts).collect():
        if row.size <= remaining_bytes:
            hashes.append(row.lot)
            remaining_bytes -= row.size
    return hashes
