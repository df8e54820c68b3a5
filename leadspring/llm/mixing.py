"""Mix sources to target weights with systematic sampling, using only Spark expressions.

Each document's expected copy count is ``target / source_size``. The cumulative sum of these counts,
shifted by one random offset per source, assigns each document an interval. A document is emitted
once per integer its interval crosses, so its copy count is the expected count rounded down or up.
Documents are ordered by size, which keeps each source within about one document of its target.

A null source is treated as a separate source, and null text has size 0. A source with zero size or
weight has target 0 and is excluded. Duplicate rows are counted and sampled individually. Ties in
size are broken by hash. Texts are never truncated, and empty input produces empty output. Other
columns are preserved unless an added column has the same name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspring.llm.documents import (
    AnnotatedRows,
    hash_range_bucket,
    document_key,
    word_count,
)
from leadspring.operators.joins import skew_join
from leadspring.operators.numbering import number_rows
from leadspring.operators.running import RunningAggregate, with_running_aggregates
from leadspring.sources.literals import create_literal_df
from leadspring.sources.scratch import materialize

# Sum expected copies as exact decimals so that results do not depend on summation order.
_EXACT = "decimal(18, 12)"
_EXACT_SUM = "decimal(30, 12)"
_OFFSET_STEPS = 10**9
_CLASSES_PER_DOUBLING = 16
_SIZE_CLASS_KEYS = "origin", "size_class"


@dataclass(frozen=True)
class MixtureSettings:
    """Target composition and size of a data mixture.

    Attributes:
        weights: Either a mapping from source name to weight, where unlisted sources get 0, or a
            sequence of weights cycled over the sources in code point order, nulls last.
        share: The mixture size, as a multiple of the total size of all sources.
        max_epochs: Caps each target at this multiple of its source's size. Any shortfall is
            redistributed among the other sources by weight.
        seed: Seed for the sampling offsets and the ordering of similarly sized documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mixture needs weights and a share from 0, and at least one epoch"
            )


def mix_sources(
    docs: DataFrame, settings: MixtureSettings, size: Column | None = None
) -> DataFrame:
    """Return each row repeated by its sampled copy count. ``size`` defaults to the word count."""
    annotated, copies = _allocate_copies(docs, settings, size)
    return annotated.repeat(copies)


def plan_mix(
    docs: DataFrame, settings: MixtureSettings, size: Column | None = None
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` without resampling the rows."""
    annotated, copies = _allocate_copies(docs, settings, size)
    return annotated.add("size", "source_size", "target", copies=copies)


def _allocate_copies(
    docs: DataFrame, settings: MixtureSettings, size: Column | None
) -> tuple[AnnotatedRows, Column]:
    size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct(F.col("source").cast("string").alias("name")).alias("origin")
    key = F.struct(document_key().alias("document"), source_key)
    doc_stats = materialize(
        docs.select(key.alias("key"), source_key, size.alias("size"))
        .groupBy("key", "origin")
        .agg(F.max("size").alias("size"), F.count("*").alias("repeats"))
    )
    source_sizes = doc_stats.groupBy("origin").agg(
        F.expr("sum(size * repeats) AS source_size")
    )
    targets = _with_targets(
        materialize(_with_weights(source_sizes, settings.weights)), settings
    )
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    offset = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "origin"), _OFFSET_STEPS)
        / _OFFSET_STEPS
    )
    sources = targets.withColumns(
        {"expected": expected.cast(_EXACT), "start": offset.cast(_EXACT)}
    )

    binned_docs = doc_stats.withColumn("size_class", _size_class(F.col("size")))
    sort_hash = F.xxhash64(F.lit(settings.seed), "key")
    keyed_docs = binned_docs.withColumn(
        "place", F.struct(sort_hash.alias("lot"), "key")
    )
    cumulative = with_running_aggregates(
        skew_join(
            keyed_docs,
            materialize(_compute_class_offsets(binned_docs, sources)),
            _SIZE_CLASS_KEYS,
        ),
        _SIZE_CLASS_KEYS,
        "place",
        {"before": RunningAggregate(F.sum, _expected_copies())},
        bucket=hash_range_bucket(docs, sort_hash),
        exclusive=True,
    )
    start = F.coalesce(F.col("before").cast(_EXACT_SUM), F.lit(0)) + F.col("start")
    columns = "key", "size", "source_size", "target", "expected"
    annotated = AnnotatedRows(
        docs, cumulative.select(*columns, start.alias("start")), key, doc_stats
    )
    row_start = annotated["start"] + annotated.occurrence * annotated["expected"]
    return annotated, (
        F.floor(row_start + annotated["expected"]) - F.floor(row_start)
    ).cast("long")


def _compute_class_offsets(binned_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each size class with its source's columns and its first document's ``start`` offset.

    A source has at most about a thousand size classes, regardless of its size.
    """
    classes = binned_docs.groupBy(*_SIZE_CLASS_KEYS).agg(
        F.sum("repeats").alias("repeats")
    )
    window = Window.partitionBy("origin").orderBy("size_class")
    prefix_sum = F.sum(_expected_copies()).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.coalesce(prefix_sum.cast(_EXACT_SUM), F.lit(0)) + F.col("start")
    return classes.join(sources, "origin").withColumn("start", start).drop("repeats")


def _expected_copies() -> Column:
    """Return the total expected copy count for ``repeats`` rows."""
    return F.col("expected") * F.col("repeats").cast("decimal(12, 0)")


def _with_weights(sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = (
            {"origin": {"name": name}, "weight": weight}
            for name, weight in weights.items()
        )
        weights_df = create_literal_df(
            sizes.sparkSession, rows, "origin struct<name string>, weight double"
        )
        return sizes.join(weights_df, "origin", "left").fillna(0.0, "weight")
    numbered = number_rows(sizes, [F.asc_nulls_last("origin.name")], "number")
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn("weight", weight_array[weight_index]).drop("number")


def _with_targets(sources: DataFrame, settings: MixtureSettings) -> DataFrame:
    """Add ``target = min(limit, level * weight)``, water-filling up to the requested mixture size.

    Sources saturate in order of ``limit / weight``. Each source yields a candidate level, assuming
    that only the preceding sources are saturated. The solution is the maximum candidate.
    """
    limit = F.col("source_size") * settings.max_epochs
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weighted = sources.filter("weight > 0").withColumn(
        "full_at", limit / F.col("weight")
    )
    breakpoints = weighted.groupBy("full_at").agg(
        F.sum(limit).alias("limit"), F.sum("weight").alias("weight")
    )
    breakpoints = with_running_aggregates(
        breakpoints,
        [],
        "full_at",
        {
            "supplied": RunningAggregate(F.sum, "limit"),
            "spent": RunningAggregate(F.sum, "weight"),
        },
        bucket=_size_class(F.col("full_at")),
        exclusive=True,
    ).fillna(0)
    shortfall = settings.share * (total_size or 0) - F.col("supplied")
    [level] = breakpoints.agg(
        F.max(F.try_divide(shortfall, (total_weight or 0) - F.col("spent")))
    ).first()
    return sources.withColumn(
        "target", F.least(limit, (level or 0.0) * F.col("weight"))
    )


def _size_class(size: Column) -> Column:
    return F.floor(F.log2(size + 1) * _CLASSES_PER_DOUBLING)
