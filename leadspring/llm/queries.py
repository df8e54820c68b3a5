"""Queries that run each operator on a full corpus with its production settings.

A corpus is a source with the tables ``documents``, ``labels``, ``benchmark`` and ``conversations``.
These reports have one row per document and omit the text; call the operators directly to get it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.llm.decontamination import mark_contaminated
from leadspring.llm.documents import text_bytes
from leadspring.llm.exact_dedup import mark_exact_duplicates
from leadspring.llm.lm_scoring import fit_unigrams, score_texts
from leadspring.llm.mixing import MixtureSettings, plan_mix
from leadspring.llm.ppm import fit_ppm
from leadspring.llm.quality import fit_quality
from leadspring.llm.sharding import assign_shards, stored_size
from leadspring.llm.simhash import SimHashSettings, mark_near_duplicates
from leadspring.llm.substring_dedup import remove_repeated_passages
from leadspring.llm.toxicity import ToxicityModel, fit_toxicity
from leadspring.sources.warehouse import Source, read_raw_table

MIXTURE = MixtureSettings(weights=(5, 2, 1), share=1.0, max_epochs=3)
SIMHASH = SimHashSettings(shingle_words=4, radius=4)
SHARDS = 8
PASSAGE_BYTES = 200
GOOD_FROM, TOXIC_FROM = 0.3, 0.5
# Hold out one in N documents from the classifiers and the language models, respectively.
LABEL_FOLDS, TEXT_FOLDS = 5, 10


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or re-parameterised."""
    benchmark = read_raw_table(spark, source, "benchmark")
    return mark_contaminated(_texts(spark, source), benchmark).drop("text")


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    mix_plan = plan_mix(read_raw_table(spark, source, "documents"), MIXTURE)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def balanced_shards(spark: SparkSession, source: Source) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    metrics = {"size": stored_size(), "text_crc32": F.crc32(text_bytes())}
    return assign_shards(_texts(spark, source).withColumns(metrics), SHARDS).select(
        "doc_id",
        *metrics,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which document is kept."""
    docs = _texts(spark, source).withColumn("text_sha256", F.sha2(text_bytes(), 256))
    marked = mark_exact_duplicates(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate cluster."""
    marked = mark_near_duplicates(_texts(spark, source), SIMHASH)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return marked.select("doc_id", fingerprint_hex, "component_id", "kept")


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much of each document is dropped when all repeated passages are removed."""
    deduplicated = remove_repeated_passages(_texts(spark, source), PASSAGE_BYTES)
    n_bytes = F.length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's probability of being good with the compression-based quality model."""
    docs = _texts(spark, source)
    model = fit_quality(docs, _read_training_labels(spark, source, "quality"))
    return _predict(docs, model.score(F.col("text")), GOOD_FROM)


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's probability of being toxic from its highest-scoring word window."""
    score = toxicity_model(spark, source).score(F.col("text"))
    return _predict(_texts(spark, source), score, TOXIC_FROM)


def toxicity_model(spark: SparkSession, source: Source) -> ToxicityModel:
    return fit_toxicity(
        _texts(spark, source), _read_training_labels(spark, source, "toxic")
    )


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's log probability under a PPM model and a word unigram model."""
    docs = _texts(spark, source).withColumn("held_out", _is_held_out(TEXT_FOLDS))
    train_docs = docs.filter("NOT held_out")
    unigram_model = fit_unigrams(train_docs)
    return score_texts(docs, words=unigram_model, ppm=fit_ppm(train_docs)).select(
        "doc_id",
        "held_out",
        "words.n_tokens",
        "words.n_known",
        F.lit(unigram_model.total).cast("long").alias("train_tokens"),
        F.col("words.log10_p").alias("base_score"),
        F.col("ppm.log10_p").alias("score"),
        (-F.col("ppm.log10_p") / F.col("ppm.n_tokens") / math.log10(2)).alias(
            "bits_per_byte"
        ),
    )


def _is_held_out(folds: int) -> Column:
    """Flag about one in ``folds`` documents by ID hash. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        0
    )


def _read_training_labels(
    spark: SparkSession, source: Source, label_col: str
) -> DataFrame:
    labels = read_raw_table(spark, source, "labels").filter(~_is_held_out(LABEL_FOLDS))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    held_out = _is_held_out(LABEL_FOLDS).alias("held_out")
    scored = docs.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _texts(spark: SparkSession, source: Source) -> DataFrame:
    return read_raw_table(spark, source, "documents").select("doc_id", "text")
