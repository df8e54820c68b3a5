"""Backfill the ledger by replaying past daily runs.

Runs are numbered by day offset from the run in the rules, which is run 0. Instead of repeating the
daily query per run, each step scans usage once and computes the range of runs that include each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions import explode_range
from leadspring.functions.credits import to_credits
from leadspring.functions.times import (
    DAY,
    first_period_from,
    period_no,
    period_start,
    utc_date,
)
from leadspring.operators.joins import skew_join
from leadspring.operators.rows import filter_not_null, shared
from leadspring.plans.leads.candidates import exclude_sent_accounts
from leadspring.plans.leads.eligibility import (
    eligible_accounts,
    eligible_workspaces,
    deduplicate_accounts,
)
from leadspring.plans.leads.usage import USER_KEYS
from leadspring.plans.outreach.payload import build_ledger_rows
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.ledger import Ledger
from leadspring.sources.scratch import materialize, scratch_scope, get_work_folder
from leadspring.sources.tables import AppendTable
from leadspring.sources.warehouse import Source, read_usage

_SENT_SCHEMA = (
    "run_at timestamp, workspace_id string, account_id string, "
    "user_credits double, workspace_total_credits double"
)


def replay_runs(
    usage: DataFrame,
    workspaces: DataFrame,
    accounts: DataFrame,
    rules: OutreachRules,
    runs: range,
) -> DataFrame:
    """Return the users that ``runs`` would have sent, given the eligible, not yet sent ids."""
    usage_ranges = shared(_aggregate_usage_by_run_range(usage, rules, runs))
    # Keep each workspace's qualifying runs in one small array, so user usage is exploded only
    # after the join, and only for runs in which the workspace qualifies.
    qualifying_runs = _find_qualifying_runs(usage_ranges, rules).join(
        workspaces, "workspace_id", "left_semi"
    )
    usage_by_run = (
        skew_join(
            filter_not_null(usage_ranges, "account_id"), qualifying_runs, "workspace_id"
        )
        .select(*USER_KEYS, "first_run", "last_run", "micro", F.inline("passing_runs"))
        .filter("run BETWEEN first_run AND last_run")
    )
    # The number of runs bounds the rows per user, and both aggregations reuse one shuffle.
    first_run_per_user = materialize(
        usage_by_run.repartition(*USER_KEYS)
        .groupBy(*USER_KEYS, "run", "workspace_micro")
        .agg(F.sum("micro").alias("user_micro"))
        .filter("user_micro > 0")
        .groupBy(*USER_KEYS)
        .agg(
            F.min("run").alias("run"),
            to_credits(F.min_by("user_micro", "run")).alias("user_credits"),
            to_credits(F.min_by("workspace_micro", "run")).alias(
                "workspace_total_credits"
            ),
        )
    )
    first_run_per_account = first_run_per_user.groupBy("account_id").agg(
        F.min("run").alias("run")
    )
    first_run_per_account = first_run_per_account.join(
        accounts, "account_id", "left_semi"
    )
    sent_leads = skew_join(
        first_run_per_user, first_run_per_account, ["account_id", "run"]
    )
    return sent_leads.withColumn("run_at", period_start("run", DAY, rules.as_of))


def _aggregate_usage_by_run_range(
    usage: DataFrame, rules: OutreachRules, runs: range
) -> DataFrame:
    """Sum micro-credits per user and range of runs that include the usage.

    A row counts from the first run after it is received until it leaves the lookback window.
    """
    received_usage = usage.filter(F.col("received_at") <= rules.as_of + runs[-1] * DAY)
    first_run = F.greatest(
        first_period_from("received_at", DAY, rules.as_of), F.lit(runs[0])
    )
    last_run = F.least(
        period_no("created_at", DAY, rules.window_start), F.lit(runs[-1])
    )
    return (
        filter_not_null(received_usage, "workspace_id")
        .filter(first_run <= last_run)
        .groupBy(*USER_KEYS, first_run.alias("first_run"), last_run.alias("last_run"))
        .agg(F.sum("micro_credits").alias("micro"))
    )


def _find_qualifying_runs(usage_ranges: DataFrame, rules: OutreachRules) -> DataFrame:
    return (
        usage_ranges.groupBy("workspace_id", "first_run", "last_run")
        .agg(F.sum("micro").alias("micro"))
        .repartition("workspace_id")
        .withColumn("run", explode_range("first_run", "last_run"))
        .groupBy("workspace_id", "run")
        .agg(F.sum("micro").alias("workspace_micro"))
        .filter(F.col("workspace_micro") > rules.limit)
        .groupBy("workspace_id")
        .agg(F.collect_list(F.struct("run", "workspace_micro")).alias("passing_runs"))
    )


def daily_run_backfill(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
    runs: int = 56,
    runs_per_step: int = 28,
) -> DataFrame:
    """Replay the last ``runs`` daily runs into a new ledger and return the leads each one sent.

    Progress is checkpointed every ``runs_per_step`` runs. After an interruption, the same call with
    the same ``output`` resumes from the first incomplete step. The ledger uses current contact
    details; run ``sent_ledger_crm_refresh`` on the same folder to add the CRM ids.
    """
    folder = get_work_folder(spark, output, "backfill")
    folder.reserve_for(f"{runs} runs up to {rules.run_id}, {runs_per_step} at a time")
    sent_table = AppendTable(folder / "steps", _SENT_SCHEMA)
    workspaces = eligible_workspaces(spark, source, rules, details=())
    accounts = eligible_accounts(spark, source, rules, details=())
    run_offsets = range(1 - runs, 1)
    for step, start in enumerate(range(0, runs, runs_per_step)):
        if not sent_table.has(step):
            unsent_accounts = exclude_sent_accounts(
                accounts, sent_table.read(before=step)
            )
            step_runs = run_offsets[start : start + runs_per_step]
            usage = read_usage(spark, source, rules.window_start + step_runs[0] * DAY)
            with scratch_scope(spark):
                sent_table.append(
                    step,
                    replay_runs(usage, workspaces, unsent_accounts, rules, step_runs),
                )

    history = sent_table.read().withColumn("run_date", utc_date("run_at"))
    account_details = deduplicate_accounts(eligible_accounts(spark, source, rules))
    batch_id = F.concat(F.lit("backfill-"), "run_date")
    ledger_rows = build_ledger_rows(
        skew_join(history, account_details, "account_id"), batch_id, F.col("run_at")
    )
    Ledger(spark, (folder / "ledger").path).start_from(ledger_rows)
    return history.select(
        "run_date", *USER_KEYS, "user_credits", "workspace_total_credits"
    )
