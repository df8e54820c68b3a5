"""Streaming outreach that sends each lead as soon as incoming usage qualifies the user."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadspring.functions.credits import sum_micro_credits, to_credits
from leadspring.functions.times import EPOCH, MICROSECOND, utc_week_start
from leadspring.operators.joins import semi_join, skew_join, union_all
from leadspring.operators.rows import first_per_key, filter_not_null, shared
from leadspring.operators.running import RunningAggregate, with_running_aggregates
from leadspring.plans.leads.eligibility import (
    eligible_accounts,
    eligible_workspaces,
    deduplicate_accounts,
)
from leadspring.plans.leads.usage import USER_KEYS, is_recent
from leadspring.plans.outreach.dispatch import WorkingCopy
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.claims import Claims
from leadspring.sources.receivers import Receiver
from leadspring.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from leadspring.sources.tables import AppendTable, KeyedTable
from leadspring.sources.warehouse import (
    Source,
    open_tables,
    read_table,
    usage_partition_filter,
)
from leadspring.streaming.batches import CATCH_UP, Pace, weekly_partition_spec

log = logging.getLogger(__name__)

# Totals are bucketed by workspace, so a batch reads and updates only the buckets it affects.
_NUM_BUCKETS = 16
_DELTAS_SCHEMA = "workspace_id string, account_id string, moment timestamp, micro bigint, actions bigint"
_TOTALS_SCHEMA = "workspace_id string, account_id string, micro bigint"
_QUALIFIED_SCHEMA = (
    "account_id string, workspace_id string, qualified_at timestamp, "
    "workspace_total_credits double, user_credits double"
)


def find_first_qualifications(deltas: DataFrame, rules: OutreachRules) -> DataFrame:
    """Return each user's first qualifying timestamp, with the workspace and user totals then.

    ``deltas`` holds changes in ``micro`` per user and ``moment``. Refunds make totals non-monotonic.
    A user's total matters only while the workspace is above the threshold, so each delta is deferred
    to the next such timestamp. The user qualifies at the first of those with a positive total.
    """
    workspace_deltas = shared(
        deltas.groupBy("workspace_id", "moment").agg(F.sum("micro").alias("micro"))
    )
    running_sum = {"total": RunningAggregate(F.sum, "micro")}
    totals = materialize(
        with_running_aggregates(
            workspace_deltas, ["workspace_id"], "moment", running_sum
        ).drop("micro")
    )
    above_threshold = F.when(F.col("total") > rules.limit, F.struct("moment", "total"))
    next_above_threshold = with_running_aggregates(
        totals,
        ["workspace_id"],
        "moment",
        {"next": RunningAggregate(F.min, above_threshold)},
        backwards=True,
    )
    user_deltas = filter_not_null(deltas, "account_id")
    deferred_deltas = shared(
        skew_join(
            user_deltas,
            filter_not_null(next_above_threshold, "next"),
            ["workspace_id", "moment"],
        )
        .groupBy(
            *USER_KEYS,
            F.col("next.moment").alias("qualified_at"),
            to_credits("next.total").alias("workspace_total_credits"),
        )
        .agg(F.sum("micro").alias("micro"))
    )
    qualified = with_running_aggregates(
        deferred_deltas, USER_KEYS, "qualified_at", running_sum
    ).filter("total > 0")
    qualified = qualified.withColumn("user_credits", to_credits("total")).drop(
        "micro", "total"
    )
    return first_per_key(qualified, USER_KEYS, ["qualified_at"])


class _DeltaBatch(NamedTuple):
    """The materialized deltas of one micro-batch, with their buckets and min and max timestamps."""

    steps: DataFrame
    buckets: list[int]
    first: datetime
    last: datetime

    def split(self, watermark: datetime) -> tuple[DataFrame, DataFrame]:
        """Split the deltas into those before ``watermark`` and those at or after it."""
        is_before = F.col("counts_from") < F.unix_micros(F.lit(watermark))
        return self.steps.filter(is_before), self.steps.filter(~is_before)


class _CampaignState:
    """The state of one streaming run: user totals up to a watermark, and the deltas beyond it.

    Files may overlap in time, and rows with the same timestamp may span several files. A batch
    therefore finalizes only timestamps before its watermark (horizon): the latest timestamp read,
    or the earliest that still has rows in an unread file. Later deltas are staged for future batches.
    """

    def __init__(
        self,
        source: Source,
        rules: OutreachRules,
        pace: Pace,
        working_copy: WorkingCopy,
        receiver: Receiver | None,
    ) -> None:
        self._spark = working_copy.folder.spark
        self._source = source
        self._rules = rules
        self._pace = pace
        self._copy = working_copy
        self._receiver = receiver
        self._run_id = f"stream-{rules.run_id}"
        self.folder = working_copy.folder / self._run_id
        self._totals = KeyedTable(
            self.folder / "totals",
            _TOTALS_SCHEMA,
            USER_KEYS,
            ("bucket", _workspace_bucket()),
        )
        self._staged = KeyedTable(
            self.folder / "steps",
            _DELTAS_SCHEMA,
            partition_by=weekly_partition_spec("moment"),
        )
        self._overdue = AppendTable(self.folder / "overdue", _DELTAS_SCHEMA)
        self._horizons = self.folder / "horizons"

    def advance(self, usage: DataFrame, batch_id: int) -> None:
        prev_watermark = self._horizon(batch_id - 1)
        batch = self._take_in(usage, batch_id, prev_watermark)
        pending_deltas = self._staged_from(prev_watermark, batch_id - 1)
        if not (self._horizons / batch_id).exists():
            self._note_horizon(batch_id, batch, pending_deltas, prev_watermark)
        watermark = self._horizon(batch_id)
        ready_incoming, deferred_deltas = batch.split(watermark)
        self._staged.merge(batch_id, deferred_deltas)
        ready_staged, buckets = _materialize_with_buckets(
            pending_deltas.filter(F.col("moment") < watermark)
        )
        if batch.first < watermark:
            buckets = sorted({*buckets, *batch.buckets})
        ready_deltas = union_all([ready_staged, ready_incoming])
        increments = ready_deltas.groupBy(*USER_KEYS).agg(F.sum("micro").alias("micro"))
        if buckets:
            self._totals.add_up(batch_id, increments, buckets)
            self._send(
                ready_deltas, self._totals.read(batch_id, buckets), prev_watermark
            )

    def send_undecided(self) -> None:
        """Treat the input as complete and send the leads that qualify at its final timestamp."""
        if batch_ids := self._horizons.numbers():
            watermark = self._horizon(batch_ids[-1])
            pending_deltas, buckets = _materialize_with_buckets(
                self._staged_from(watermark, batch_ids[-1])
            )
            self._send(pending_deltas, self._totals.read(partitions=buckets), watermark)

    def sent(self) -> DataFrame:
        return Claims(self._copy.ledger).leads_of(
            self._run_id, StructType.fromDDL(_QUALIFIED_SCHEMA)
        )

    def _horizon(self, batch_id: int) -> datetime:
        micros = (
            (self._horizons / batch_id).read_note()["micros"] if batch_id >= 0 else 0
        )
        return EPOCH + micros * MICROSECOND

    def _take_in(
        self, usage: DataFrame, batch_id: int, prev_watermark: datetime
    ) -> _DeltaBatch:
        """Ingest a batch in one scan. Late deltas are recorded and counted from ``prev_watermark``."""
        is_late = F.col("moment") < prev_watermark
        start_micros = F.unix_micros(F.lit(prev_watermark))
        # Integers have file statistics regardless of timestamp encoding, which enables data skipping.
        effective_micros = F.greatest(F.unix_micros("moment"), start_micros)
        deltas, metrics = materialize_with_metrics(
            _compute_usage_deltas(usage).withColumn("counts_from", effective_micros),
            overdue=F.count_if(is_late),
            buckets=F.collect_set(_workspace_bucket()),
            first=F.coalesce(F.min("counts_from"), start_micros),
            last=F.coalesce(F.max("counts_from"), start_micros),
        )
        if batch_id and metrics["overdue"]:
            self._overdue.append(batch_id, deltas.filter(is_late))
            log.warning(
                "usage came after its instant was decided: %s",
                self._overdue.folder.path,
            )
        # ``actions`` counts the rows read for a timestamp, so it excludes late rows shifted onto it.
        adjusted_columns = {"moment": F.timestamp_micros("counts_from")}
        adjusted_columns["actions"] = F.when(is_late, 0).otherwise(F.col("actions"))
        min_timestamp, max_timestamp = (
            EPOCH + metrics[bound] * MICROSECOND for bound in ("first", "last")
        )
        return _DeltaBatch(
            deltas.withColumns(adjusted_columns),
            metrics["buckets"],
            min_timestamp,
            max_timestamp,
        )

    def _note_horizon(
        self,
        batch_id: int,
        batch: _DeltaBatch,
        pending_deltas: DataFrame,
        prev_watermark: datetime,
    ) -> None:
        read_count_exprs = "moment", "-actions AS unread"
        unread_counts = pending_deltas.selectExpr(*read_count_exprs)
        # Without a per-batch file limit, no files are left unread.
        if self._pace.files_per_batch:
            available_usage = _filter_eligible_usage(
                read_table(self._spark, self._source, "credit_usage"), self._rules
            )
            available_usage = available_usage.filter(
                F.col("received_at") >= prev_watermark
            )
            count_dfs = [unread_counts, batch.steps.selectExpr(*read_count_exprs)]
            count_dfs.append(
                available_usage.selectExpr("received_at AS moment", "1 AS unread")
            )
            unread_counts = (
                union_all(count_dfs)
                .groupBy("moment")
                .agg(F.sum("unread").alias("unread"))
            )
        first_unread = F.min(F.when(F.col("unread") > 0, F.col("moment")))
        watermark = F.coalesce(
            first_unread, F.greatest(F.max("moment"), F.lit(batch.last))
        )
        [micros] = unread_counts.agg(F.unix_micros(watermark)).first()
        (self._horizons / batch_id).note_once({"micros": micros})

    def _staged_from(self, since: datetime, batch_id: int) -> DataFrame:
        staged = self._staged.read_partitioned(before=batch_id + 1)
        recent = staged.filter(F.col("week") >= utc_week_start(F.lit(since)))
        return recent.filter(F.col("moment") >= since)

    def _send(self, deltas: DataFrame, totals: DataFrame, since: datetime) -> None:
        """Send each account that qualifies when ``deltas`` are added to the ``totals`` before ``since``."""
        opening_totals = semi_join(totals, deltas, "workspace_id").withColumn(
            "moment", F.lit(since)
        )
        workspaces = eligible_workspaces(
            self._spark, self._source, self._rules, details=()
        )
        deltas = union_all([deltas, opening_totals]).select(*opening_totals.columns)
        deltas, row_count = materialize_with_count(
            semi_join(deltas, workspaces, "workspace_id")
        )
        # Sending also completes unfinished batches, even when there are no new leads.
        if not row_count and not Claims(self._copy.ledger).unfinished:
            return
        qualified_users = find_first_qualifications(deltas, self._rules)
        earliest_per_account = materialize(
            first_per_key(
                qualified_users, ["account_id"], ["qualified_at", "workspace_id"]
            )
        )
        # When few users qualify, Spark applies this semi join before shuffling the accounts.
        accounts = eligible_accounts(self._spark, self._source, self._rules)
        accounts = deduplicate_accounts(
            semi_join(accounts, earliest_per_account, "account_id")
        )
        self._copy.send(
            earliest_per_account.join(accounts, "account_id"),
            self._run_id,
            self._receiver,
        )


def _filter_eligible_usage(usage: DataFrame, rules: OutreachRules) -> DataFrame:
    return filter_not_null(usage, "workspace_id").filter(is_recent(rules))


def _compute_usage_deltas(usage: DataFrame) -> DataFrame:
    grouped = usage.groupBy(*USER_KEYS, F.col("received_at").alias("moment"))
    return grouped.agg(
        sum_micro_credits().alias("micro"), F.count("*").alias("actions")
    )


def _workspace_bucket() -> Column:
    return F.pmod(F.hash("workspace_id"), _NUM_BUCKETS)


def _materialize_with_buckets(deltas: DataFrame) -> tuple[DataFrame, list[int]]:
    deltas, metrics = materialize_with_metrics(
        deltas, buckets=F.collect_set(_workspace_bucket())
    )
    return deltas, metrics["buckets"]


def stream_outreach_run(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    input_is_complete: bool = True,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Send each new account once, as soon as incoming usage qualifies it, and return all sent leads.

    Usage is counted from the start of the rules' lookback window in ``received_at`` order, however
    it is split across the available files. A late row, whose file lands after its timestamp has been
    finalized, is logged, recorded in the ``overdue`` table, and counted from the current watermark.

    The same rules resume a stopped run; different rules start new totals but share the ledger.
    Set ``input_is_complete=False`` if a later call may add rows at this call's final timestamp.
    """
    usage = _filter_eligible_usage(pace.read(spark, source, "credit_usage"), rules)
    partition_filter = usage_partition_filter(rules.window_start, rules.until)
    tables = ["credit_usage", "workspaces", "accounts"]
    open_tables(spark, source, tables, every_file=True, days=partition_filter)
    campaign = _CampaignState(
        source, rules, pace, WorkingCopy.open(spark, source, output), receiver
    )
    pace.run(
        usage.select(*USER_KEYS, "received_at", "micro_credits"),
        campaign.folder,
        campaign.advance,
    )
    if input_is_complete:
        with scratch_scope(spark):
            campaign.send_undecided()
    return campaign.sent()
