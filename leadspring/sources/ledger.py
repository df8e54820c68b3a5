"""The ledger of sent leads, which later runs exclude.

    revisions/<n>/     a full snapshot of the ledger, with metadata listing the included batches
    batches/<id>/      the rows of one delivered batch
    claims/<n>/        in-flight batches, see ``claims``
    holdouts/<run>/    the arms of a holdout; no run sends to its control workspaces

The current ledger is the latest revision plus any batches not yet compacted into it. Appends modify
no shared files, so concurrent runs cannot overwrite each other's rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadspring.sources.folders import Folder
from leadspring.sources.schemas import HOLDOUT_ARMS, SENT_LEADS

MAX_UNCOMPACTED_BATCHES = 200
_ARMS_SCHEMA = StructType([HOLDOUT_ARMS["workspace_id"], HOLDOUT_ARMS["arm"]])


class Ledger:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        self._revisions = self.folder / "revisions"
        self._batches = self.folder / "batches"
        self.holdouts = self.folder / "holdouts"

    def exists(self) -> bool:
        return bool(self._revisions.numbers())

    def start_from(self, df: DataFrame) -> bool:
        """Initialize the ledger from ``df``. Return False without writing if it already exists."""
        return (self._revisions / 0).save_once(
            df.select(*SENT_LEADS.names), note={"batches": []}
        )

    def batch_ids(self) -> list[str]:
        return self._batches.names()

    def read(self) -> DataFrame:
        return self._read(self._newest_revision(), self.batch_ids())

    def read_batches(self) -> DataFrame:
        """Return all rows appended since initialization, as originally written."""
        return self._batches.read_entries(self.batch_ids(), SENT_LEADS)

    def append(self, batch_id: str, df: DataFrame) -> bool:
        """Record a batch. Return False without writing if it is already recorded."""
        return (self._batches / batch_id).save_once(df.select(*SENT_LEADS.names))

    def revise(
        self,
        transform: Callable[[DataFrame], DataFrame],
        only_if_any: str | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to the ledger, write the result as a new revision and return it.

        Concurrent appends are preserved. The write is skipped if no result row matches the
        ``only_if_any`` predicate.
        """
        while True:
            revision = self._newest_revision()
            batch_ids = self.batch_ids()
            revised_df = transform(self._read(revision, batch_ids))
            if only_if_any and revised_df.filter(only_if_any).isEmpty():
                return revised_df
            target = self._revisions / (revision + 1)
            if target.save_once(
                revised_df.select(*SENT_LEADS.names), note={"batches": batch_ids}
            ):
                return revised_df

    def consolidate(self, from_batches: int = MAX_UNCOMPACTED_BATCHES) -> None:
        """Compact batches into a revision once ``from_batches`` accumulate, to keep reads fast."""
        if len(self._loose(self._newest_revision(), self.batch_ids())) >= from_batches:
            self.revise(lambda df: df.hint("rebalance"))

    def held_out_workspaces(self) -> DataFrame:
        """Return the control workspaces of all holdouts. To end a holdout, move its folder out."""
        arms = self.holdouts.read_entries(self.holdouts.names(), _ARMS_SCHEMA)
        return arms.filter("arm = 'control'").select("workspace_id")

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded revisions and of compacted batches and their claims.

        A retention job may delete the Parquet files under these paths but must keep everything else.
        """
        *superseded, latest = self._revisions.numbers()
        compacted_ids = (self._revisions / latest).read_note()["batches"]
        claim_numbers = (batch_id.partition("-")[0] for batch_id in compacted_ids)
        folders = [
            *(self._revisions / revision for revision in superseded),
            *(self._batches / batch_id for batch_id in compacted_ids),
            *(
                self.folder / "claims" / int(number)
                for number in claim_numbers
                if number.isdigit()
            ),
        ]
        return [folder.path for folder in folders]

    def _newest_revision(self) -> int:
        revisions = self._revisions.numbers()
        if not revisions:
            # Treating a mistyped path as an empty ledger would resend every lead.
            raise FileNotFoundError(f"there is no ledger at {self.folder.path}")
        return revisions[-1]

    def _read(self, revision: int, batch_ids: list[str]) -> DataFrame:
        folders = [self._revisions / revision, *self._loose(revision, batch_ids)]
        return self.folder.spark.read.schema(SENT_LEADS).parquet(
            *(entry.path for entry in folders)
        )

    def _loose(self, revision: int, batch_ids: list[str]) -> list[Folder]:
        compacted_ids = set((self._revisions / revision).read_note()["batches"])
        return [
            self._batches / batch_id
            for batch_id in batch_ids
            if batch_id not in compacted_ids
        ]
