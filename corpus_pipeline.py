"""Pipeline that turns raw documents into training shards.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory. All
stages but the last leave row contents unchanged, including extra columns. See the underlying
operators for how nulls, empty texts and duplicate rows are handled. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadspring.llm.decontamination import drop_contaminated
from leadspring.llm.mixing import mix_sources
from leadspring.llm.queries import MIXTURE, SHARDS, SIMHASH, TOXIC_FROM, toxicity_model
from leadspring.llm.sharding import assign_shards
from leadspring.llm.simhash import drop_near_duplicates
from leadspring.llm.toxicity import drop_toxic
from leadspring.sources.scratch import materialize
from leadspring.sources.warehouse import read_raw_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled data."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXIC_FROM)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, SIMHASH)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark."""
    return drop_contaminated(docs, read_raw_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. A document appears up to three times, with the same id."""
    return mix_sources(docs, MIXTURE)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing them if they already exist."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read_raw_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
