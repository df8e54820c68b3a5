"""Deliver leads to the receiver and record them in the ledger, once per account.

Every sender follows the same three steps: claim the new leads, deliver them, and record them. Each
step persists its result in the ledger's folder, so an interrupted sender can resume from any point
on restart, and concurrent senders skip each other's accounts.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.operators.joins import flag_matches, union_all
from leadspring.operators.numbering import with_row_ids
from leadspring.operators.rows import filter_not_null
from leadspring.plans.leads.candidates import lead_order
from leadspring.plans.outreach.payload import encode_batch, build_ledger_rows
from leadspring.session import run_concurrently
from leadspring.sources.claims import Batch, ClaimLost, Claims, ClaimOwner, Receipts
from leadspring.sources.folders import Folder
from leadspring.sources.ledger import Ledger
from leadspring.sources.receivers import Outbox, Receiver
from leadspring.sources.schemas import SchemaMismatch
from leadspring.sources.scratch import observe_metrics, get_work_folder
from leadspring.sources.warehouse import Source, read_table

log = logging.getLogger(__name__)
Result = TypeVar("Result")


def run_with_retry(
    step: str, action: Callable[[], Result], retry_pause: timedelta
) -> Result:
    """Run ``action``, retrying once after ``retry_pause``. A second failure propagates.

    A schema mismatch is not transient, so it is raised without a retry.
    """
    try:
        return action()
    except SchemaMismatch:
        raise
    except Exception as error:
        log.warning(
            "%s failed and will be tried again in %s: %s", step, retry_pause, error
        )
    time.sleep(retry_pause.total_seconds())
    return action()


class DispatchCounts(NamedTuple):
    """Pre-delivery counts of accounts already in the ledger, skipped leads and new leads."""

    sent_accounts: int
    skipped: int
    net_new: int


class DispatchResult(NamedTuple):
    """The outcome of a dispatch: the resumed batches, the counts, and the new batch, if any."""

    resumed: list[Batch]
    counts: DispatchCounts
    batch: Batch | None


class Dispatcher:
    """Sends leads for one attempt of a run. All attempts of a run must share a ``run_id``."""

    def __init__(
        self,
        ledger: Ledger,
        receiver: Receiver,
        run_id: str,
        retry_pause: timedelta = timedelta(0),
        lease: timedelta | None = None,
    ) -> None:
        self._ledger = ledger
        self._receiver = receiver
        self._retry_pause = retry_pause
        self._holder = ClaimOwner(run_id, receiver.destination, lease)

    def send(
        self,
        leads: DataFrame,
        before_delivery: Callable[[DispatchCounts], None] | None = None,
    ) -> DispatchResult:
        """Resume this receiver's unfinished batches, then send the new leads.

        A resumed batch that fails again does not block the new leads; its error is raised after
        they are sent. If there are no new leads, no new batch is written.
        """
        resumed, errors = self._resume()
        batch, counts = self._attempt("claim", lambda: self._claim(leads))
        log.info(
            "%d accounts were sent before; %d leads are skipped and %d are new", *counts
        )
        if before_delivery:
            before_delivery(counts)
        if batch:
            self._finish(batch)
        if errors:
            raise errors[0]
        return DispatchResult(resumed, counts, batch)

    def _resume(self) -> tuple[list[Batch], list[Exception]]:
        resumed, errors = [], []
        for batch in self._attempt(
            "ledger read", lambda: Claims(self._ledger).unfinished
        ):
            if not batch.take_over(self._holder):
                log.info(
                    "batch %s is left to a sender for %s",
                    batch.batch_id,
                    batch.destination,
                )
            elif batch.batch_id not in self._ledger.batch_ids():
                log.info("resuming batch %s of %d leads", batch.batch_id, batch.size)
                try:
                    self._finish(batch)
                    resumed.append(batch)
                except Exception as error:
                    errors.append(error)
        return resumed, errors

    def _claim(self, leads: DataFrame) -> tuple[Batch | None, DispatchCounts]:
        while True:
            claims = Claims(self._ledger)
            sent_ids = filter_not_null(self._ledger.read(), "account_id").select(
                "account_id"
            )
            try:
                actions = (
                    partial(self._claim_new, leads, claims, sent_ids),
                    sent_ids.distinct().count,
                )
                (batch, total), sent_account_count = run_concurrently(
                    leads.sparkSession, actions
                )
            except ClaimLost:
                log.info("another run claimed leads first; looking again")
                continue
            net_new = batch.size if batch else 0
            return batch, DispatchCounts(sent_account_count, total - net_new, net_new)

    def _claim_new(
        self, leads: DataFrame, claims: Claims, sent_ids: DataFrame
    ) -> tuple[Batch | None, int]:
        """Claim the new leads and count all leads in a single pass. Return the batch and count."""
        for batch in claims.unfinished:
            # A failed attempt may still have committed its claim.
            if batch.is_held_by(self._holder):
                return batch, leads.count()
        claimed_ids = (
            batch.leads().select("account_id") for batch in claims.unfinished
        )
        flagged_leads = flag_matches(
            leads, union_all([sent_ids, *claimed_ids]), "account_id", "_is_taken"
        )
        holdout_workspaces = self._ledger.held_out_workspaces()
        flagged_leads = flag_matches(
            flagged_leads, holdout_workspaces, "workspace_id", "_is_held"
        )
        # Observe after the sort; otherwise its sampling pass would double-count the rows.
        observed_leads, observation = observe_metrics(
            flagged_leads.orderBy(*lead_order()), total=F.count("*")
        )
        new_leads = observed_leads.filter("NOT (_is_taken OR _is_held)").select(
            *leads.columns
        )
        return (
            claims.claim(with_row_ids(new_leads), self._holder),
            observation.get["total"],
        )

    def _finish(self, batch: Batch) -> None:
        try:
            with batch.kept_by(self._holder):
                self._attempt("delivery", lambda: self._deliver(batch))
                self._attempt("ledger write", lambda: self._record(batch))
        except Exception:
            batch.give_up(self._holder)
            raise
        # Release the claim on success too: another attempt of this run may be waiting on the batch.
        batch.give_up(self._holder)

    def _deliver(self, batch: Batch) -> None:
        if batch.accepted_at() is not None:
            return
        if not batch.is_held_by(self._holder):
            raise ClaimLost(batch.folder.path)
        payloads = encode_batch(batch.numbered_leads())
        self._receiver.deliver(batch.batch_id, payloads, Receipts(batch, self._holder))
        batch.mark_accepted()

    def _record(self, batch: Batch) -> None:
        ledger_rows = build_ledger_rows(
            batch.leads(), F.lit(batch.batch_id), F.lit(batch.accepted_at())
        )
        self._ledger.append(batch.batch_id, ledger_rows)
        self._ledger.consolidate()

    def _attempt(self, step: str, action: Callable[[], Result]) -> Result:
        return run_with_retry(step, action, self._retry_pause)


@dataclass(frozen=True)
class WorkingCopy:
    """A folder containing an outbox and a ledger initialized from ``sent_leads``."""

    folder: Folder
    ledger: Ledger
    outbox: Outbox

    @staticmethod
    def exists(spark: SparkSession, output: str | None) -> bool:
        """Return whether ``output`` has a working copy. If so, ``sent_leads`` is not needed."""
        return (
            bool(output)
            and Ledger(spark, (Folder(spark, output) / "ledger").path).exists()
        )

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, output: str | None
    ) -> WorkingCopy:
        """Open the working copy in ``output``, creating it if it does not exist."""
        folder = get_work_folder(spark, output, "outreach")
        ledger = Ledger(spark, (folder / "ledger").path)
        if not ledger.exists():
            ledger.start_from(read_table(spark, source, "sent_leads"))
        return cls(folder, ledger, Outbox(spark, (folder / "outbox").path))

    def send(
        self, leads: DataFrame, run_id: str, receiver: Receiver | None = None
    ) -> DispatchResult:
        """Call ``Dispatcher.send`` with this ledger. ``receiver`` defaults to the outbox."""
        return Dispatcher(self.ledger, receiver or self.outbox, run_id).send(leads)
