"""Run a stream as a series of idempotent micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.times import utc_week_start
from leadspring.sources.folders import Folder
from leadspring.sources.scratch import materialize, scratch_scope
from leadspring.sources.tables import KeyedTable
from leadspring.sources.warehouse import Source, stream_table

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings. They do not affect results.

    Attributes:
        files_per_batch: Maximum number of files per table in a batch; defaults to all available.
        every: Processing-time trigger interval, such as ``"10 minutes"``. By default the job
            processes all available data and returns.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, source: Source, name: str) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return stream_table(spark, source, name, **options)

    def run(
        self,
        stream: DataFrame,
        folder: Folder,
        handler: BatchHandler,
        mode: str = "append",
    ) -> None:
        """Call ``handler(batch_df, batch_id)`` for each batch. A restart may replay the last one."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(folder.spark):
                handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .option("checkpointLocation", (folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self, aggregate: DataFrame, folder: Folder, table: KeyedTable
    ) -> None:
        """Upsert the updated rows of a streaming aggregate into ``table`` on each batch."""

        def upsert(changes: DataFrame, batch_id: int) -> None:
            if not table.merge(batch_id, changes):
                # Spark commits the state of a replayed batch only if its rows are consumed.
                changes.write.format("noop").mode("append").save()

        self.run(aggregate, folder, upsert, mode="update")


CATCH_UP = Pace()


def weekly_partition_spec(time_col: str) -> tuple[str, Column]:
    """Return a weekly partition spec, so a batch touches only the weeks it has rows for."""
    return "week", utc_week_start(time_col)


def deduplicate_across_batches(
    batch_df: DataFrame, folder: Folder, batch_id: int, id_col: str
) -> DataFrame:
    """Return distinct rows whose IDs were not in an earlier batch. IDs are logged in ``folder``.

    A streaming ``dropDuplicates`` would keep every ID in executor state indefinitely and send all
    duplicates of a row to one task. Here rows are deduplicated before the shuffle, and the log's
    file statistics limit the lookup to the batch's ID range.
    """
    ids = batch_df.select(id_col)
    new_rows = batch_df.distinct()
    id_log = KeyedTable(folder / f"seen_{id_col}s", ids.schema)
    if batch_id:
        in_range = F.col(id_col).between(*ids.agg(F.min(id_col), F.max(id_col)).first())
        seen_ids = id_log.read(before=batch_id).filter(in_range)
        duplicate_ids = seen_ids.join(ids.distinct(), id_col, "left_semi")
        new_rows = new_rows.join(duplicate_ids, id_col, "left_anti")
    new_rows = materialize(new_rows)
    id_log.merge(batch_id, new_rows)
    return new_rows
