from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from leadspring.sources.warehouse import read_raw_table
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


def test_each_stage_processes_full_output_of_previous_stage(spark, corpus, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def run_stage(spark, docs, corpus_dir):
            if not stage_inputs:
                edge_cases_df = make_documents_df(spark, make_edge_case_rows())
                docs = with_clashing_columns(
                    docs.unionByName(edge_cases_df, allowMissingColumns=True)
                )
            stage_inputs.append(docs.collect())
            return stage(spark, docs, corpus_dir)

        return run_stage

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    sharded = corpus_pipeline.run(spark, corpus).collect()
    raw, non_toxic, deduped, decontaminated, mixed = stage_inputs

    assert (
        to_multiset(raw)
        > to_multiset(non_toxic)
        > to_multiset(deduped)
        > to_multiset(decontaminated)
    )
    labels = dict(
        read_raw_table(spark, corpus, "labels").select("doc_id", "toxic").collect()
    )
    counts_before, counts_after = (
        Counter(labels.get(row.doc_id) for row in rows) for rows in (raw, non_toxic)
    )
    assert (
        counts_after[1] < 0.2 * counts_before[1]
        and counts_after[0] > 0.98 * counts_before[0]
    )

    assert (
        len({row.text or "" for row in deduped}) == len(deduped) > 0.85 * len(non_toxic)
    )
    items = [row.text for row in read_raw_table(spark, corpus, "benchmark").collect()]
    assert not any(item in (row.text or "") for row in decontaminated for item in items)
    assert len(decontaminated) > 0.95 * len(deduped)

    assert (
        to_multiset(mixed).keys() < to_multiset(decontaminated).keys()
        and 1 < max(to_multiset(mixed).values()) <= 3
    )
    assert to_multiset(row[:5] for row in sharded) == to_multiset(
        row[:5] for row in mixed
    )
    rows_per_shard = Counter(row.shard for row in sharded)
    expected_slots = [
        (shard, slot) for shard in range(8) for slot in range(rows_per_shard[shard])
    ]
    assert (
        len(rows_per_shard) == 8
        and sorted((row.shard, row.slot) for row in sharded) == expected_slots
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    result = stage(spark, make_documents_df(spark, []), str(data_dir / "sf0.001"))
    assert result.isEmpty() and result.columns[:3] == ["doc_id", "text", "source"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_stage_shuffles_text_column_only_once(spark, data_dir, name, stage):
    session = spark.newSession()
    corpus_dir = str(data_dir / "sf0.001")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = stage(
        session, read_raw_table(session, corpus_dir, "documents"), corpus_dir
    )
    plan = session._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == 1
