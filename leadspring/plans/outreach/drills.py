"""Drills for a run's two failure modes: interruption, and overlap with a concurrent run.

They run the real job on real data against a working copy of the ledger. Run them on the file system
that will store the ledger to verify that it provides the guarantees the job relies on.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.operators.joins import union_all
from leadspring.plans.outreach.run import prepare_run, run_outreach
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.session import run_concurrently
from leadspring.sources.claims import Receipts
from leadspring.sources.ledger import Ledger
from leadspring.sources.receivers import Outbox, Receiver
from leadspring.sources.warehouse import Source


class SimulatedRejection(Exception):
    """Simulates a receiver rejecting a batch."""


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends ``BaseException`` to bypass the job's error handlers."""


class FailingReceiver:
    """Simulates an unavailable receiver by rejecting every batch."""

    def __init__(self, receiver: Receiver) -> None:
        self.destination = receiver.destination

    def deliver(self, batch_id: str, payloads: DataFrame, receipts: Receipts) -> None:
        raise SimulatedRejection(f"batch {batch_id} was refused as part of a drill")


class CrashAfterDelivery:
    """Delivers a batch, then crashes the run before it can record the delivery."""

    def __init__(self, receiver: Receiver) -> None:
        self._receiver = receiver
        self.destination = receiver.destination

    def deliver(self, batch_id: str, payloads: DataFrame, receipts: Receipts) -> None:
        self._receiver.deliver(batch_id, payloads, receipts)
        raise SimulatedCrash


def outreach_run_restart(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Attempt the same run four times and report outbox and ledger counts after each attempt.

    The first attempt is rejected, the second crashes between delivery and the ledger write, the
    third succeeds, and the fourth checks idempotency. The folder is their only shared state.
    """
    source, working_copy = prepare_run(spark, source, output, rules)
    outbox = working_copy.outbox
    receivers = (FailingReceiver(outbox), CrashAfterDelivery(outbox), outbox, outbox)
    snapshots = []
    for attempt, receiver in enumerate(receivers, start=1):
        ledger = Ledger(spark, working_copy.ledger.folder.path)
        with suppress(SimulatedRejection, SimulatedCrash):
            # Use a zero-length lease so the attempt after the crash need not wait for it to expire.
            run_outreach(spark, source, rules, ledger, receiver, lease=timedelta(0))
        # Both reads are snapshots: files are listed eagerly, and committed files are immutable.
        delivered = working_copy.outbox.read().select("seq_no")
        recorded = working_copy.ledger.read().select(
            "account_id", F.lit(True).alias("is_recorded")
        )
        snapshots.append(
            union_all([delivered, recorded]).agg(
                F.lit(attempt).alias("start_no"),
                F.count("seq_no").alias("accepted_rows"),
                F.count("is_recorded").alias("ledger_rows"),
                F.count_distinct("account_id").alias("ledger_accounts"),
            )
        )
    return union_all(snapshots)


def overlapping_runs_send_once(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
    manual_threshold: float = 250.5,
) -> DataFrame:
    """Count deliveries and ledger writes per account for concurrent scheduled and manual runs.

    Both counts must be 1 for every account. ``run_threshold`` identifies the run that claimed it.
    """
    source, working_copy = prepare_run(spark, source, output, rules)
    rules_by_run = {
        "scheduled": rules,
        "manual": replace(rules, threshold=manual_threshold),
    }
    outboxes = {
        name: Outbox(spark, (working_copy.folder / f"outbox-{name}").path)
        for name in rules_by_run
    }
    start_run = partial(run_outreach, spark, source)
    run_concurrently(
        spark,
        [
            partial(start_run, rules_by_run[name], working_copy.ledger, outboxes[name])
            for name in rules_by_run
        ],
    )

    deliveries = (
        outboxes[name]
        .read()
        .select(
            "account_id",
            F.col("batch_id").alias("delivered_in"),
            F.lit(run_rules.threshold).alias("threshold"),
        )
        for name, run_rules in rules_by_run.items()
    )
    ledger_rows = working_copy.ledger.read_batches().selectExpr(
        "account_id", "batch_id AS recorded_in"
    )
    events = union_all([*deliveries, ledger_rows]).distinct()
    return events.groupBy("account_id").agg(
        F.count("delivered_in").cast("int").alias("times_delivered"),
        F.count("recorded_in").cast("int").alias("times_recorded"),
        F.min("threshold").alias("run_threshold"),
    )
