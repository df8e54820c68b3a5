"""Batches that a run has reserved but not yet recorded in the ledger.

Claims use optimistic concurrency control to isolate overlapping runs without a lock. A run claims
its leads by publishing them under the next sequence number. If another run takes that number
first, the claim fails and the run retries, excluding the other run's accounts.

A claim stores the ordered leads and their destination. A restart therefore delivers exactly the
interrupted batch, with the same id and destination, regardless of later warehouse changes. Only one
run attempt owns a claim at a time, through a short renewable lease.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from leadspring.operators.numbering import (
    ROW_ID_COLUMN,
    first_numbers,
    number_rows_from_offsets,
)
from leadspring.sources.folders import Folder
from leadspring.sources.ledger import Ledger

log = logging.getLogger(__name__)

# A batch's owner is presumed dead after this long without a heartbeat.
LEASE = timedelta(seconds=60)
_RENEWALS_PER_LEASE = 4


@dataclass(frozen=True)
class ClaimOwner:
    """A single run attempt that delivers to one destination."""

    run_id: str
    destination: str
    lease: timedelta | None = None
    token: str = field(default_factory=lambda: uuid4().hex)

    @property
    def lease_seconds(self) -> float:
        return (LEASE if self.lease is None else self.lease).total_seconds()

    def terms(self) -> dict:
        return {"token": self.token, "until": time.time() + self.lease_seconds}


class ClaimLost(Exception):
    """Another run attempt claimed a batch after this attempt's snapshot, or took over its lease."""


@dataclass(frozen=True)
class Batch:
    folder: Folder
    batch_id: str
    claimed_by: str
    destination: str
    schema: StructType
    first_numbers: tuple[int, ...]

    @classmethod
    def open(cls, folder: Folder) -> Batch:
        meta = folder.read_note()
        schema = StructType.fromJson(meta["schema"])
        offsets = tuple(meta["first_numbers"])
        return cls(
            folder,
            meta["batch_id"],
            meta["run_id"],
            meta["destination"],
            schema,
            offsets,
        )

    @property
    def size(self) -> int:
        return self.first_numbers[-1] - 1

    def leads(self) -> DataFrame:
        return (self.folder / "leads").read(self.schema).drop(ROW_ID_COLUMN)

    def numbered_leads(self) -> DataFrame:
        """Return the leads with a 1-based sequence number in ``seq_no``."""
        return number_rows_from_offsets(
            (self.folder / "leads").read(self.schema), self.first_numbers, "seq_no"
        )

    def accepted_at(self) -> datetime | None:
        """Return the time the receiver accepted the batch, or None if it has not."""
        receipt = self.folder / "accepted"
        return (
            datetime.fromtimestamp(receipt.read_note()["at"], UTC)
            if receipt.exists()
            else None
        )

    def mark_accepted(self) -> None:
        (self.folder / "accepted").note_once({"at": time.time()})

    def is_held_by(self, owner: ClaimOwner) -> bool:
        return self._terms()[1]["token"] == owner.token

    def take_over(self, owner: ClaimOwner) -> bool:
        """Acquire the lease if the destination matches and the current lease has expired.

        A new attempt of the claiming run waits until the lease is renewed or expires, so that a
        restart right after a crash still completes the batch.
        """
        if owner.destination != self.destination:
            return False
        version, lease = self._terms()
        while owner.run_id == self.claimed_by and time.time() < lease["until"]:
            time.sleep(min(1.0, max(0.0, lease["until"] - time.time())))
            if self._terms()[0] != version:
                version, lease = self._terms()
                break
        return time.time() >= lease["until"] and self._hand_on(version, owner.terms())

    def renew(self, owner: ClaimOwner) -> bool:
        version, lease = self._terms()
        return lease["token"] == owner.token and self._hand_on(version, owner.terms())

    def give_up(self, owner: ClaimOwner) -> None:
        """Release the lease so the next run attempt for this destination can resume the batch."""
        version, lease = self._terms()
        if lease["token"] == owner.token:
            self._hand_on(version, {"token": None, "until": 0})

    @contextmanager
    def kept_by(self, owner: ClaimOwner) -> Iterator[None]:
        """Renew the lease in a background thread until the context exits."""
        stop_event = threading.Event()

        def run_heartbeat() -> None:
            interval = owner.lease_seconds / _RENEWALS_PER_LEASE
            while interval and not stop_event.wait(interval):
                try:
                    self.renew(owner)
                except Exception as error:
                    log.warning(
                        "could not renew the lease on batch %s: %s",
                        self.batch_id,
                        error,
                    )

        heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()

    def _terms(self) -> tuple[int, dict]:
        leases_folder = self.folder / "holders"
        version = max(leases_folder.numbers(), default=0)
        return (
            version,
            (leases_folder / version if version else self.folder).read_note(),
        )

    def _hand_on(self, turn: int, lease: dict) -> bool:
        """Compare-and-swap the lease at version ``turn``. Exactly one concurrent update succeeds."""
        return (self.folder / "holders" / (turn + 1)).note_once(lease)


@dataclass(frozen=True)
class Receipts:
    """Tracks which pages of a batch the receiver has accepted, across all delivery attempts."""

    batch: Batch
    holder: ClaimOwner

    def page_size(self, requested_size: int) -> int:
        """Return the batch's page size, which is fixed by the first delivery attempt."""
        paging_folder = self.batch.folder / "paging"
        paging_folder.note_once({"page_size": requested_size})
        return paging_folder.read_note()["page_size"]

    def pages(self) -> set[int]:
        folder = self.batch.folder / "receipts"
        return {
            page
            for name in folder.names()
            for page in (folder / name).read_note()["pages"]
        }

    def add(self, pages: Iterable[int]) -> None:
        """Record ``pages`` as accepted, then raise ``ClaimLost`` if this attempt lost the lease."""
        (self.batch.folder / "receipts" / uuid4().hex).note_once(
            {"pages": sorted(pages)}
        )
        if not self.batch.is_held_by(self.holder):
            raise ClaimLost(self.batch.folder.path)


class Claims:
    """A snapshot of a ledger's claims, taken at construction.

    Create it before reading the ledger: a batch recorded in between then appears in both, whereas
    in the reverse order it would appear in neither.
    """

    def __init__(self, ledger: Ledger) -> None:
        self._folder = ledger.folder / "claims"
        numbers = self._folder.numbers()
        recorded = {batch_id.partition("-")[0] for batch_id in ledger.batch_ids()}
        self._next = max(numbers, default=0) + 1
        self.unfinished = [
            Batch.open(self._folder / number)
            for number in numbers
            if str(number) not in recorded
        ]

    def leads_of(self, run_id: str, schema: StructType) -> DataFrame:
        """Return the leads of all batches claimed by ``run_id``."""
        batches = (
            Batch.open(self._folder / number) for number in self._folder.numbers()
        )
        paths = [
            f"{batch.folder.name}/leads"
            for batch in batches
            if batch.claimed_by == run_id
        ]
        return self._folder.read_entries(paths, schema)

    def claim(self, sorted_leads: DataFrame, owner: ClaimOwner) -> Batch | None:
        """Reserve sorted leads from ``with_row_ids`` as the next batch. Return None if empty."""
        target = self._folder / self._next
        with target.draft() as staging:
            sorted_leads.write.parquet((staging / "leads").path)
            offsets = first_numbers((staging / "leads").read(sorted_leads.schema))
            if offsets[-1] == 1:
                return None
            staging.write_note(
                {
                    "batch_id": f"{self._next}-{uuid4()}",
                    "first_numbers": offsets,
                    "schema": sorted_leads.schema.jsonValue(),
                    "run_id": owner.run_id,
                    "destination": owner.destination,
                    **owner.terms(),
                }
            )
            if not target.publish(staging):
                raise ClaimLost(target.path)
        return Batch.open(target)
