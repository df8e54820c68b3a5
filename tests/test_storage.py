"""Tests for folders, scratch storage, versioned tables, the ledger and ledger claims."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from leadspring.operators.numbering import with_row_ids
from leadspring.sources.claims import ClaimLost, Claims, ClaimOwner
from leadspring.sources.folders import Folder
from leadspring.sources.ledger import Ledger
from leadspring.sources.schemas import SENT_LEADS
from leadspring.sources.scratch import materialize, scratch_scope, get_shared_folder
from leadspring.sources.tables import (
    DELETED,
    AppendTable,
    DailyTable,
    KeyedTable,
    read_stored,
)
from tests.compare import column, to_sorted_tuples
from tests.tables import make_df

KEY_VALUE_SCHEMA = "key string, n bigint"


@pytest.fixture
def folder(spark, output) -> Folder:
    return Folder(spark, output)


def sent(spark, *account_ids):
    return make_df(spark, "account_id string", ((id_,) for id_ in account_ids)).to(
        SENT_LEADS
    )


@pytest.fixture
def ledger(spark, output) -> Ledger:
    ledger = Ledger(spark, output)
    ledger.start_from(sent(spark, "old"))
    return ledger


def test_save_does_not_overwrite_existing_table(spark, folder):
    folder.save(spark.range(2))
    with pytest.raises(FileExistsError):
        folder.save(spark.range(5))
    assert folder.read("id long").count() == 2


def test_failed_write_leaves_no_partial_output(spark, folder, tmp_path):
    failing_df = spark.range(4).filter(
        F.raise_error(F.lit("broken row")).cast("boolean")
    )
    with pytest.raises(Exception, match="broken row"):
        folder.save(failing_df)
    assert not any(tmp_path.iterdir())


def test_exactly_one_concurrent_writer_succeeds(folder):
    with ThreadPoolExecutor(8) as pool:
        for trial in range(10):
            target = folder / trial
            results = list(
                pool.map(target.note_once, ({"writer": i} for i in range(8)))
            )
            assert [i for i, ok in enumerate(results) if ok] == [
                target.read_note()["writer"]
            ]
    assert not any(Path(folder.path).rglob("_draft*"))


def test_reserved_folder_rejects_different_purpose(folder):
    folder.reserve_for("this")
    folder.reserve_for("this")
    with pytest.raises(ValueError, match="in use for this"):
        folder.reserve_for("that")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_append_is_idempotent_per_version_and_readable_as_plain_parquet(spark, folder):
    table = AppendTable(folder, KEY_VALUE_SCHEMA)
    for version, n in [(9, 1), (10, 2), (10, 3)]:
        table.append(version, make_df(spark, KEY_VALUE_SCHEMA, [("a", n)]))
    assert to_sorted_tuples(table.read(before=10)) == [("a", 1)]
    assert to_sorted_tuples(spark.read.parquet(folder.path)) == [
        ("a", 1, 9),
        ("a", 2, 10),
    ]


def test_replace_overwrites_only_given_date_partitions(spark, folder):
    schema, (day1, day2, day3) = "day date, n bigint", (
        date(2026, 5, n) for n in (1, 2, 3)
    )
    table = DailyTable(folder, schema, "day")
    rows = [(day1, 1), (day2, 2), (day2, 3), (None, 4)]
    assert table.replace(0, [day1, day2, None], make_df(spark, schema, rows))
    assert table.replace(1, [day2], make_df(spark, schema, [(day2, 5)]))
    assert table.replace(2, [None], make_df(spark, schema, []))
    assert not table.replace(1, [day1], make_df(spark, schema, [(day1, 6)]))
    assert to_sorted_tuples(table.read(before=2, dates=[None])) == [(None, 4)]
    assert to_sorted_tuples(table.read()) == [(day1, 1), (day2, 5)]
    assert to_sorted_tuples(table.read(before=1, dates=[day2, day3])) == [
        (day2, 2),
        (day2, 3),
    ]
    assert to_sorted_tuples(read_stored(spark, folder.path)) == [(day1, 1), (day2, 5)]
    assert table.obsolete_paths() == [f"{folder.path}/version=0/day={day2}"]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, folder):
    table, expected = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], most_pieces=3), {}
    batches = [
        {"a": 1, None: 2, "c": 0},
        {"a": 0, "b": 3},
        {"a": 4, None: 5},
        {"b": 0},
        {None: 0},
    ]
    for version, batch in enumerate(batches):
        changes_df = make_df(spark, KEY_VALUE_SCHEMA, batch.items()).withColumn(
            DELETED, F.col("n") == 0
        )
        assert table.merge(version, changes_df)
        assert not table.merge(version, changes_df.withColumn("n", F.lit(99)))
        assert dict(to_sorted_tuples(table.read(before=version))) == expected
        expected = {key: n for key, n in (expected | batch).items() if n}
        assert sorted(to_sorted_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert table.obsolete_paths() == [
        f"{folder.path}/version={n}/part=0" for n in "012"
    ]


@pytest.mark.parametrize("keys", [["n"], []], ids=["keyed", "log"])
def test_small_merges_preserve_base_files_and_bound_file_count(spark, folder, keys):
    table = KeyedTable(
        folder, KEY_VALUE_SCHEMA, keys, ("half", F.col("n") % 2), most_pieces=4
    )
    table.merge(0, spark.range(50_000).selectExpr("sha1(string(id)) AS key", "id AS n"))
    base_files = set(table.read().inputFiles())
    for version in range(1, 20):
        table.merge(version, make_df(spark, KEY_VALUE_SCHEMA, [("new", 2 * version)]))
        assert len(table.read().inputFiles()) <= 1 + 4
    assert base_files < set(table.read().inputFiles())
    assert set(table.read(partitions=[1]).inputFiles()) < base_files
    stored_df = read_stored(spark, folder.path)
    assert (stored_df.count(), stored_df.filter("key = 'new'").count()) == (
        50_000 + 19 * (not keys),
        19,
    )


def test_incremental_totals_are_idempotent_and_reject_out_of_order_versions(
    spark, folder
):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    table.add_up(
        0, make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 7), (None, None)])
    )
    for _ in range(2):
        table.add_up(2, make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), (None, 3)]))
    assert to_sorted_tuples(read_stored(spark, folder.path)) == [
        (None, 3),
        ("a", 3),
        ("b", 7),
    ]
    with pytest.raises(ValueError, match="already past"):
        table.add_up(1, make_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]))


def test_reading_missing_ledger_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        Ledger(spark, output).read()


def test_revision_preserves_concurrently_appended_batch(spark, ledger):
    def append_batch_and_uppercase_ids(df):
        ledger.append("second", sent(spark, "meanwhile"))
        return df.withColumn("account_id", F.upper("account_id"))

    assert not ledger.start_from(sent(spark, "other"))
    assert ledger.append("first", sent(spark, "new"))
    ledger.revise(append_batch_and_uppercase_ids)
    assert not ledger.append("first", sent(spark, "new"))
    assert sorted(column(ledger.read(), "account_id")) == ["NEW", "OLD", "meanwhile"]
    assert to_sorted_tuples(read_stored(spark, ledger.folder.path)) == to_sorted_tuples(
        ledger.read()
    )


def test_small_batches_are_compacted_into_one_revision(spark, ledger):
    for batch_id in "abc":
        assert (ledger.folder / "revisions").numbers() == [0]
        ledger.append(batch_id, sent(spark, batch_id))
        ledger.consolidate(from_batches=3)
    assert len(ledger.read().inputFiles()) == 1
    assert sorted(column(ledger.read(), "account_id")) == ["a", "b", "c", "old"]


def test_second_concurrent_claim_raises_claim_lost(spark, ledger):
    first = Claims(ledger)
    second = Claims(ledger)
    leads_df = with_row_ids(sent(spark, "a"))
    first.claim(leads_df, ClaimOwner("one run", "here"))
    with pytest.raises(ClaimLost):
        second.claim(leads_df, ClaimOwner("another run", "here"))


def test_batch_takeover_requires_released_or_expired_lease(spark, ledger):
    first = ClaimOwner("first", "here")
    third = ClaimOwner("third", "here")
    second = ClaimOwner("second", "here", lease=timedelta(seconds=2))
    batch = Claims(ledger).claim(with_row_ids(sent(spark, "a")), first)
    assert batch.is_held_by(first) and not batch.take_over(second)
    batch.give_up(first)
    assert not batch.take_over(ClaimOwner("first", "elsewhere"))
    assert batch.take_over(second)
    with batch.kept_by(second):
        time.sleep(2)
        assert not batch.take_over(third) and not batch.take_over(first)
    time.sleep(2)
    assert batch.take_over(third) and not batch.renew(second)
