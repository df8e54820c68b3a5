"""Tests that run every job against realistic, edge-case and empty tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from leadspring.expected_sql import has_expected_sql
from leadspring.jobs import JOBS
from leadspring.sources.schemas import SCHEMAS
from tests.compare import assert_matches_sql, get_executed_plan

WAREHOUSES = ("realistic", "awkward", "empty")
# Jobs that scan a table twice, each time with a different column projection.
SCANNED_TWICE = {
    "crm_near_matches": ["crm_leads"],
    "repeat_contacts_by_email": ["sent_leads"],
    "source_quality_audit": list(SCHEMAS),
}
# Jobs that re-read the usage table for a subset identified by an earlier pass.
ACTIONS_ON_USAGE = {
    "daily_run_backfill": 2,
    "daily_usage_rollup_refresh": 14,
    "first_threshold_crossing": 2,
    "free_credit_abuse_detection": 2,
    "outreach_uplift": 2,
    "usage_partition_by_date": 2,
    # These count the join keys first in order to salt the join.
    "credits_by_plan_capability": 2,
    "signup_cohort_retention": 2,
    "usage_around_outreach": 2,
    # These trigger the daily run several times.
    "manual_run_summary": 4,
    "outreach_run_restart": 4,
    "overlapping_runs_send_once": 3,
}
JOB_SETTING = "leadspring.tests.job"


class JobResult(NamedTuple):
    """A job's output rows, their executed plan, and the plans of all its Spark actions."""

    rows: pa.Table
    plan: str
    all_plans: list[str]


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[dict[str, list[str]]]:
    """Record the plan of every write and collect action, keyed by its session's ``JOB_SETTING``.

    Streaming micro-batches run in a clone of the session, so they are recorded too.
    """
    plans = defaultdict(list)
    df_class = type(spark.range(0))

    def patch_action(target_class: type, action: str):
        original = getattr(target_class, action)

        def record_plan(self, *args, **kwargs):
            df = self._df if target_class is DataFrameWriter else self
            if job := df.sparkSession.conf.get(JOB_SETTING, None):
                plans[job].append(get_executed_plan(df))
            return original(self, *args, **kwargs)

        return patch.object(target_class, action, record_plan)

    with patch_action(DataFrameWriter, "parquet"), ExitStack() as stack:
        for action in ("collect", "count", "isEmpty", "toArrow", "checkpoint"):
            stack.enter_context(patch_action(df_class, action))
        yield plans


@pytest.fixture(scope="module")
def outcomes(
    request, spark, sources
) -> Iterator[dict[tuple[str, str], Future[JobResult]]]:
    """Run the selected jobs concurrently, since a single small job leaves most cores idle.

    Automatic broadcast joins are disabled for the edge-case tables to mimic production scale.
    """

    def run_job(name: str, warehouse: str) -> JobResult:
        session = spark.newSession()
        if warehouse == "awkward":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        elif warehouse == "realistic":
            session.conf.set(JOB_SETTING, name)
        result_df = JOBS[name](session, sources[warehouse])
        return JobResult(result_df.toArrow(), get_executed_plan(result_df), plans[name])

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with recorded_plans(spark) as plans:
        pool = ThreadPoolExecutor(5)
        yield {
            (name, warehouse): pool.submit(run_job, name, warehouse)
            for name in job_names
            for warehouse in WAREHOUSES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("warehouse", WAREHOUSES)
@pytest.mark.parametrize("name", list(filter(has_expected_sql, JOBS)))
def test_result_matches_reference_sql(name, warehouse, outcomes, sources):
    rows = outcomes[name, warehouse].result().rows
    assert_matches_sql(rows, name, sources[warehouse])
    assert rows.num_rows > 0 or warehouse == "empty"


@pytest.mark.parametrize("name", JOBS)
def test_output_schema_is_independent_of_input_data(name, outcomes):
    schemas = (
        outcomes[name, warehouse].result().rows.schema for warehouse in WAREHOUSES
    )
    assert (
        len({tuple((field.name, field.type) for field in schema) for schema in schemas})
        == 1
    )


@pytest.mark.parametrize("name", JOBS)
def test_plans_have_no_cross_joins_or_unexpected_python_udfs(name, outcomes):
    plans = "".join(outcomes[name, "realistic"].result().all_plans)
    # The recorded plans must include the source scan. A streaming micro-batch appears as an RDD.
    assert ("ExistingRDD" if name.startswith("stream_") else ".parquet") in plans
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plans
    assert ("ArrowEvalPython" in plans) == (name == "contact_data_purge")


@pytest.mark.parametrize("name", JOBS)
def test_actions_scanning_usage_do_not_exceed_limit(name, outcomes, sources):
    usage_path = f"{sources['realistic']}/credit_usage.parquet"
    action_count = sum(
        usage_path in plan for plan in outcomes[name, "realistic"].result().all_plans
    )
    assert action_count <= ACTIONS_ON_USAGE.get(name, 1)


@pytest.mark.parametrize("name", JOBS)
def test_plan_branches_reuse_table_scans(name, outcomes, sources):
    for warehouse in ("realistic", "awkward"):
        plan = outcomes[name, warehouse].result().plan
        for table in SCHEMAS:
            scan_count = plan.count(f"{sources[warehouse]}/{table}.parquet")
            assert scan_count <= 1 + (table in SCANNED_TWICE.get(name, ())), (
                warehouse,
                table,
            )
