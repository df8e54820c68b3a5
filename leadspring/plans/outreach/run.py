"""The outreach run: find the leads, skip those already sent, then deliver and record the rest."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from leadspring.operators.joins import union_all
from leadspring.operators.numbering import number_rows
from leadspring.plans.leads.candidates import (
    LEAD_TABLES,
    candidate_leads,
    lead_order,
    exclude_sent_accounts,
)
from leadspring.plans.outreach.dispatch import (
    DispatchCounts,
    Dispatcher,
    WorkingCopy,
    run_with_retry,
)
from leadspring.plans.outreach.payload import encode_batch
from leadspring.rules import DEFAULT_RULES, OutreachRules, parse_threshold
from leadspring.sources.ledger import Ledger
from leadspring.sources.literals import create_literal_df, create_empty_df
from leadspring.sources.receivers import Outbox, Receiver
from leadspring.sources.scratch import get_work_folder
from leadspring.sources.warehouse import (
    Source,
    open_tables,
    read_table,
    usage_partition_filter,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Summary of one run attempt. Counts refer to leads, not accounts.

    Attributes:
        total: Number of qualifying leads.
        sent: Number of qualifying leads that were new and were sent.
        resumed: Number of leads in earlier unfinished batches, which were completed first.
        leads: The rows counted in ``sent`` and ``resumed``.
        batch_ids: Ids of the batches that delivered those rows.
    """

    total: int
    sent: int
    resumed: int
    leads: DataFrame
    batch_ids: tuple[str, ...]

    @property
    def skipped(self) -> int:
        return self.total - self.sent

    def counts(self) -> dict[str, int]:
        return {
            name: getattr(self, name)
            for name in ("sent", "skipped", "total", "resumed")
        }


def run_outreach(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules,
    ledger: Ledger,
    receiver: Receiver | None,
    retry_pause: timedelta = timedelta(0),
    *,
    before_delivery: Callable[[DispatchCounts], None] | None = None,
    lease: timedelta | None = None,
) -> RunReport:
    """Run the job once. This is the scheduler entry point and is safe to rerun after a failure.

    A missing column or changed type fails the run before any write. Any other failed step is
    retried once after ``retry_pause``; a second failure propagates. The counts are logged and
    passed to ``before_delivery`` before the batch is sent. The ledger is written only after the
    receiver has accepted the batch.
    """
    if receiver is None:
        raise ValueError("no destination is set for the leads")

    def find_leads() -> DataFrame:
        return candidate_leads(spark, _validate_source(spark, source, rules), rules)

    candidates = run_with_retry("lead query", find_leads, retry_pause)
    dispatcher = Dispatcher(ledger, receiver, rules.run_id, retry_pause, lease)
    resumed_batches, counts, new_batch = dispatcher.send(candidates, before_delivery)
    completed_batches = [*resumed_batches, new_batch] if new_batch else resumed_batches
    leads = union_all(
        [
            create_empty_df(spark, candidates.schema),
            *(batch.leads() for batch in completed_batches),
        ]
    )
    report = RunReport(
        total=counts.skipped + counts.net_new,
        sent=counts.net_new,
        resumed=sum(batch.size for batch in resumed_batches),
        leads=leads,
        batch_ids=tuple(batch.batch_id for batch in completed_batches),
    )
    log.info("run %s is done: %s", rules.run_id, report.counts())
    return report


def prepare_run(
    spark: SparkSession,
    source: Source,
    output: str | None,
    rules: OutreachRules = DEFAULT_RULES,
) -> tuple[Source, WorkingCopy]:
    """Validate the source before opening the working copy in ``output``, and return both."""
    source = _validate_source(
        spark, source, rules, starts_ledger=not WorkingCopy.exists(spark, output)
    )
    return source, WorkingCopy.open(spark, source, output)


def _validate_source(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules,
    starts_ledger: bool = False,
) -> Source:
    """Validate the schema of every input file, since a missing column would silently drop leads.

    Per-file validation requires scans, so table-level schemas are checked first to fail fast.
    """
    open_tables(spark, source, LEAD_TABLES)
    if starts_ledger:
        source = open_tables(spark, source, ["sent_leads"])
    partition_filter = usage_partition_filter(rules.window_start, rules.until)
    return open_tables(
        spark, source, LEAD_TABLES, every_file=True, days=partition_filter
    )


def run_on_demand(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules,
    ledger: Ledger,
    receiver: Receiver | None,
    threshold_text: str | None = None,
    retry_pause: timedelta = timedelta(0),
) -> dict:
    """Run the job with a user-entered threshold and return its counts or its error message.

    If delivery fails, the result also includes the pre-delivery counts.
    """
    pre_delivery_counts = {}

    def capture_counts(counts: DispatchCounts) -> None:
        pre_delivery_counts.update(counts._asdict())

    try:
        rules = replace(rules, threshold=parse_threshold(threshold_text))
        report = run_outreach(
            spark,
            source,
            rules,
            ledger,
            receiver,
            retry_pause,
            before_delivery=capture_counts,
        )
    except Exception as error:
        log.exception("the run failed")
        return {"success": False, "error": str(error), **pre_delivery_counts}
    return {"success": True, "threshold": rules.threshold, **report.counts()}


def daily_outreach_run(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Run the daily job on a working copy of the ledger, and return the leads it sent.

    The copy is stored in ``output`` alongside the outbox, which is the default ``receiver``. Reuse
    the folder across runs to skip accounts already sent. Use ``run_outreach`` for any other ledger.
    """
    source, working_copy = prepare_run(spark, source, output, rules)
    report = run_outreach(
        spark, source, rules, working_copy.ledger, receiver or working_copy.outbox
    )
    return report.leads.orderBy(*lead_order())


def manual_run_summary(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
    thresholds: Sequence[str | None] = ("1e12", "250.5", "", None),
    receiver: Receiver | None = None,
) -> DataFrame:
    """Run the job on demand once per threshold, on the same working copy, and return the counts.

    Decreasing thresholds send the highest-usage workspaces first, one batch at a time.
    """
    source, working_copy = prepare_run(spark, source, output, rules)
    results = []
    for run_no, threshold_text in enumerate(thresholds, start=1):
        result = run_on_demand(
            spark,
            source,
            rules,
            working_copy.ledger,
            receiver or working_copy.outbox,
            threshold_text,
        )
        if not result["success"]:
            raise RuntimeError(f"run {run_no} failed: {result['error']}")
        results.append({"run_no": run_no, **result})
    schema = "run_no int, threshold double, sent bigint, skipped bigint, total bigint"
    return create_literal_df(spark, results, schema)


def outreach_payload(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write the new leads to an outbox as one ordered JSON batch, without updating the ledger.

    Returns the batch for testing a receiver: joined with commas in ``seq_no`` order, the payloads
    form the array that a webhook receives.
    """
    outbox = Outbox(spark, get_work_folder(spark, output, "outbox").path)
    ledger = read_table(spark, source, "sent_leads")
    leads = exclude_sent_accounts(
        candidate_leads(spark, _validate_source(spark, source, rules), rules), ledger
    )
    payloads = encode_batch(number_rows(leads, lead_order(), "seq_no"))
    if not payloads.isEmpty():
        outbox.deliver(rules.run_id, payloads)
    return payloads
