"""Audience selection: alternatives to sending every new candidate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspring.functions.contacts import normalize_key
from leadspring.functions.product import is_paid_plan
from leadspring.functions.times import DAY, period_no
from leadspring.operators.joins import semi_join, skew_join
from leadspring.operators.rows import filter_not_null
from leadspring.plans.leads.candidates import (
    candidate_leads,
    get_candidate_users,
    lead_order,
    exclude_sent_accounts,
    get_qualifying_users,
)
from leadspring.plans.leads.eligibility import eligible_accounts
from leadspring.plans.leads.usage import USER_KEYS
from leadspring.plans.loading.changes import get_latest_changes
from leadspring.plans.outreach.run import prepare_run
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.receivers import Receiver
from leadspring.sources.scratch import materialize, scratch_scope
from leadspring.sources.warehouse import Source, read_table


def repeat_contacts_by_email(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Find new candidates whose email address was already contacted under another account id.

    Leads are deduplicated against the ledger by account id only, so these people would be
    contacted again.
    """
    ledger = read_table(spark, source, "sent_leads")
    email_key = normalize_key("email").alias("email_key")
    accounts = eligible_accounts(spark, source, rules, details=("email",))
    candidates = semi_join(
        accounts, get_qualifying_users(spark, source, rules), "account_id"
    )
    candidate_emails = exclude_sent_accounts(
        candidates.select("account_id", email_key).distinct(), ledger
    )
    contacted_emails = ledger.groupBy(email_key).agg(
        F.count_distinct("account_id").alias("earlier_accounts"),
        F.max("sent_at").alias("last_sent_at"),
    )
    return skew_join(candidate_emails, contacted_emails, "email_key")


def reengagement_candidates(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    quiet_days: int = 21,
) -> DataFrame:
    """Find users who still qualify at least ``quiet_days`` after they were last contacted.

    The daily run never resends an account, so this lists the ones worth a follow-up.
    """
    accounts_past_cooldown = (
        read_table(spark, source, "sent_leads")
        .groupBy("account_id")
        .agg(F.max("sent_at").alias("last_sent_at"))
        .withColumn(
            "days_since", period_no(rules.as_of, DAY, "last_sent_at").cast("int")
        )
        .filter(F.col("days_since") >= quiet_days)
    )
    candidates = get_candidate_users(spark, source, rules).select(
        *USER_KEYS, "user_credits"
    )
    return skew_join(candidates, accounts_past_cooldown, "account_id")


def stale_plan_leads(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Find new candidates whose workspace is already paid or closed according to the change log.

    The workspace table lags the log by days, so the run would contact them based on stale data.
    """
    changes = read_table(spark, source, "workspace_changes").filter(
        F.col("changed_at") <= rules.as_of
    )
    status = (
        F.when(F.col("is_deleted"), "closed")
        .when(is_paid_plan(), "paying")
        .alias("status")
    )
    latest_status = get_latest_changes(changes).select(
        "workspace_id", status, "changed_at"
    )
    candidates = get_candidate_users(spark, source, rules).select(
        *USER_KEYS, "user_credits"
    )
    stale_leads = skew_join(
        candidates, filter_not_null(latest_status, "status"), "workspace_id"
    )
    return exclude_sent_accounts(stale_leads, read_table(spark, source, "sent_leads"))


def capped_outreach_queue(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    capacity: int = 100,
    per_workspace: int = 3,
) -> DataFrame:
    """Build a ranked queue of new leads for a team with limited capacity.

    Using the daily batch's sort order, deduplicate each account to its top workspace, keep the top
    ``per_workspace`` accounts in each workspace, then limit the result to ``capacity`` rows.
    """
    ledger = read_table(spark, source, "sent_leads")
    unsent = exclude_sent_accounts(get_candidate_users(spark, source, rules), ledger)
    shortlist = _top_n_per_group(
        _top_n_per_group(unsent, "account_id", 1), "workspace_id", per_workspace
    )
    queue = shortlist.orderBy(*lead_order()).limit(capacity)
    return queue.select(
        F.row_number().over(Window.orderBy(*lead_order())).alias("queue_no"), "*"
    )


def _top_n_per_group(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the first ``n`` rows per ``key`` in lead order.

    Spark also applies a small rank limit before the shuffle, so a large group does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*lead_order()))
    return df.withColumn("place", row_number).filter(F.col("place") <= n).drop("place")


def assign_holdout_arm(control_share: float, salt: str) -> Column:
    """Assign ``control`` or ``send`` deterministically from a salted hash of the workspace id."""
    hash_fraction = (
        F.pmod(F.xxhash64(F.lit(salt), "workspace_id"), F.lit(2**32)) / 2**32
    )
    return F.when(hash_fraction < control_share, "control").otherwise("send")


def outreach_holdout(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
    control_share: float = 0.1,
    salt: str = "holdout",
    receiver: Receiver | None = None,
) -> DataFrame:
    """Send new leads, excluding a deterministic control group, and save the arm assignments.

    Comparing the arms later measures the effect of outreach. Assignment is per workspace because
    upgrades happen at that level. Assignments are stored under the ledger's ``holdouts``, and every
    sender skips the control group as long as they exist. Change ``salt`` to sample a new group.
    """
    source, working_copy = prepare_run(spark, source, output, rules)
    holdout_folder = working_copy.ledger.holdouts / rules.run_id
    with scratch_scope(spark):
        leads = materialize(
            exclude_sent_accounts(
                candidate_leads(spark, source, rules), working_copy.ledger.read()
            )
        )
        arms = leads.select(
            *USER_KEYS, assign_holdout_arm(control_share, salt).alias("arm")
        ).distinct()
        holdout_folder.save_once(arms)
        assignments = holdout_folder.read(arms.schema)
        working_copy.send(
            semi_join(leads, assignments, *USER_KEYS),
            f"holdout-{rules.run_id}",
            receiver,
        )
    return assignments
