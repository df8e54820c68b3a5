"""Data skew tests for tables dominated by duplicate rows with the same ID and text."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from leadspring.llm.decontamination import mark_contaminated
from leadspring.llm.exact_dedup import FingerprintSettings, mark_exact_duplicates
from leadspring.llm.mixing import MixtureSettings, plan_mix
from leadspring.llm.sharding import assign_shards
from leadspring.llm.simhash import drop_near_duplicates, mark_near_duplicates
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

COPIES = 24_000
TEXT = generate_text(1, 12)
OTHERS = [
    (3, TEXT, "web"),
    (8, generate_text(8, 12), "web"),
    (8, generate_text(8, 12), "web"),
    (9, "x", "books"),
]


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    """Build two hot-key groups (one all-null) across 16 partitions, plus a few other rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    is_non_null = F.col("id") % 2 == 0
    skewed_df = session.range(2 * COPIES, numPartitions=16).select(
        F.when(is_non_null, F.lit(7).cast("long")),
        F.when(is_non_null, TEXT),
        F.when(is_non_null, "web"),
    )
    return with_clashing_columns(make_documents_df(session, OTHERS).union(skewed_df))


def collect_and_assert_no_skew(df: DataFrame) -> list[Row]:
    """Collect rows, asserting that none are lost and no partition has most of a hot key's rows."""
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.doc_id for row in rows) == {
        7: COPIES,
        None: COPIES,
        3: 1,
        8: 2,
        9: 1,
    }
    assert max(Counter((row.doc_id, row.task) for row in rows).values()) < COPIES / 2
    assert {(row["_part"], row["_before"]) for row in rows} == {
        ("my _part", "my _before")
    }
    return rows


def test_exact_deduplication_keeps_one_copy(docs):
    rows = collect_and_assert_no_skew(
        mark_exact_duplicates(docs, FingerprintSettings(chunk_bytes=32))
    )
    deduped_rows = [(row.doc_id, row.group_size) for row in rows if row.kept]
    assert to_multiset(deduped_rows) == to_multiset(
        [(7, COPIES + 1), (None, COPIES), (8, 2), (9, 1)]
    )


def test_near_deduplication_keeps_one_copy(docs):
    rows = collect_and_assert_no_skew(mark_near_duplicates(docs))
    assert Counter(row.doc_id for row in rows if row.kept) == Counter([3, None, 8, 9])
    expected_df = make_documents_df(docs.sparkSession, {*OTHERS, (None, None, None)})
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        with_clashing_columns(expected_df)
    )


def test_shard_slots_are_contiguous(docs):
    rows = collect_and_assert_no_skew(assign_shards(docs, 3))
    rows_per_shard = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(3) for slot in range(rows_per_shard[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert sorted(rows_per_shard.values()) == [3, COPIES, COPIES + 1]


def test_mix_meets_target_size(docs):
    rows = collect_and_assert_no_skew(
        plan_mix(docs, MixtureSettings({"web": 1}, share=0.3337))
    )
    [target] = {row.target for row in rows if row.source == "web"}
    assert sum(row.copies * row.size for row in rows) == pytest.approx(target, abs=12)


def test_marks_every_copy_of_contaminated_document(docs):
    benchmark_df = docs.sparkSession.range(1).select(
        F.col("id").alias("item_id"), F.lit(TEXT)
    )
    contaminated_df = mark_contaminated(
        docs, benchmark_df.toDF("item_id", "text")
    ).filter("contaminated")
    assert to_multiset(contaminated_df.select("doc_id", "coverage")) == {
        (7, 1.0): COPIES,
        (3, 1.0): 1,
    }
