"""Every job, by subject. A job takes a session and a source and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leadspring.plans.estimates import sketches
from leadspring.plans.leads import (
    candidates,
    crm,
    crm_gaps,
    eligibility,
    near_matches,
    usage,
)
from leadspring.plans.ledger import posts, purge, recovery, upkeep
from leadspring.plans.loading import changes, feed, layout, rollup
from leadspring.plans.models import abuse, forecast, messaging, upgrades
from leadspring.plans.networks import people, workspaces
from leadspring.plans.outreach import audiences, backfill, drills, run
from leadspring.plans.quality import tables, usage_faults
from leadspring.plans.reports import (
    capabilities,
    crossing,
    expansion,
    funnel,
    outcomes,
    trends,
    trial,
    turnover,
)
from leadspring.streaming import before_upgrade, lookup, metering, outreach, sessions

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Finding leads": (
        candidates.outreach_candidates,
        candidates.outreach_run_preview,
        usage.workspace_credit_totals,
        usage.user_credit_totals,
        usage.capability_usage,
        usage.user_capability_pivot,
        eligibility.eligible_workspaces,
        eligibility.eligible_accounts,
        crm.first_crm_record_per_email,
        crm.account_crm_match,
        near_matches.crm_near_matches,
        crm_gaps.crm_import_list,
    ),
    "Sending leads": (
        run.daily_outreach_run,
        run.manual_run_summary,
        run.outreach_payload,
        drills.outreach_run_restart,
        drills.overlapping_runs_send_once,
        backfill.daily_run_backfill,
        audiences.repeat_contacts_by_email,
        audiences.reengagement_candidates,
        audiences.stale_plan_leads,
        audiences.capped_outreach_queue,
        audiences.outreach_holdout,
    ),
    "The ledger": (
        upkeep.sent_ledger_append,
        upkeep.sent_ledger_compaction,
        upkeep.sent_ledger_crm_refresh,
        recovery.sent_ledger_repair,
        recovery.undelivered_leads_redrive,
        posts.posted_leads_parse,
        posts.delivery_daily_health,
        posts.duplicate_deliveries,
        posts.ledger_batch_reconciliation,
        purge.contact_data_purge,
    ),
    "Loading": (
        feed.usage_feed_normalize,
        feed.usage_feed_merge,
        layout.usage_partition_by_date,
        rollup.daily_usage_rollup_refresh,
        changes.workspace_snapshot_merge,
        changes.workspace_plan_history,
    ),
    "Data quality": (
        tables.table_probe,
        tables.source_quality_audit,
        tables.dimension_conflicts,
        usage_faults.orphan_usage,
        usage_faults.usage_arrival_delays,
        usage_faults.late_usage_misses,
        usage_faults.repeated_usage_impact,
    ),
    "Reports": (
        funnel.candidate_funnel,
        funnel.exclusion_reasons,
        funnel.threshold_sweep,
        turnover.candidate_turnover,
        trends.trailing_week_credits,
        trends.usage_spikes,
        trends.signup_cohort_retention,
        crossing.first_threshold_crossing,
        expansion.domain_usage_rollup,
        expansion.seat_overage,
        outcomes.outreach_conversion,
        outcomes.usage_around_outreach,
        trial.holdout_lift,
        capabilities.credits_by_plan_capability,
        capabilities.capability_co_usage,
    ),
    "Networks": (
        people.account_identity_clusters,
        workspaces.workspace_networks,
        workspaces.hops_to_paid_workspace,
        workspaces.account_influence,
    ),
    "Estimates": (
        sketches.approx_active_accounts,
        sketches.approx_credit_percentiles,
        sketches.approx_heavy_workspaces,
        sketches.approx_do_not_contact,
    ),
    "Models": (
        upgrades.upgrade_propensity,
        upgrades.outreach_uplift,
        forecast.workspace_credit_forecast,
        messaging.usage_segments,
        messaging.next_capability_recommendation,
        abuse.free_credit_abuse_detection,
    ),
    "Streams": (
        outreach.stream_outreach_run,
        metering.stream_usage_feed_ingest,
        metering.stream_hourly_usage,
        metering.stream_trailing_week_alerts,
        sessions.stream_usage_sessions,
        lookup.stream_crm_lookup,
        before_upgrade.stream_usage_before_upgrade,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}


def get_job_description(job: Job) -> str:
    """The first line of the job's documentation."""
    return inspect.getdoc(job).splitlines()[0]
