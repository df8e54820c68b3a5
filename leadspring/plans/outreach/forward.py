"""Forward pending outbox batches to an endpoint.

Every endpoint response is logged in the outbox's folder, and later passes resume from that log alone.
Batches are processed as DataFrame rows, so this scales to any number of them. Run only one pass at a
time per outbox.
"""

from __future__ import annotations

import time
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspring.functions import coalesce_zero
from leadspring.functions.strict_json import parse_json_array
from leadspring.operators.joins import anti_join, skew_join
from leadspring.plans.ledger.posts import LEDGER_FIELDS, parse_lead_bodies
from leadspring.plans.outreach.payload import build_ledger_rows
from leadspring.sources.ledger import Ledger
from leadspring.sources.receivers import Endpoint, Outbox, Webhook
from leadspring.sources.scratch import materialize, materialize_with_count
from leadspring.sources.tables import AppendTable

_PAGE_KEYS = ["batch_id", "page"]
_RESPONSE_SCHEMA = (
    "batch_id string, page int, refusal string, answered_at timestamp, turn bigint"
)


def forward_outbox(
    outbox: Outbox,
    ledger: Ledger,
    endpoint: Endpoint,
    page_size: int = Webhook.page_size,
    retry_pause: timedelta = timedelta(0),
) -> DataFrame:
    """Post each pending page, retrying once if it is rejected, and record fully delivered batches.

    A rejected or unreadable batch stays in the outbox without blocking the others. A batch already
    in the ledger, such as one written by a run, is not recorded again.

    Returns one row per ``batch_id`` with its ``requests`` in this pass, its ``ledger_rows`` and its
    ``state``: ``unreadable``, ``empty``, ``waiting`` or ``recorded``.
    """
    recorded = ledger.read()
    response_log = AppendTable(outbox.folder / "_answers", _RESPONSE_SCHEMA)
    response_log.folder.reserve_for(f"pages of {page_size} leads")
    start_version = response_log.next_version()
    parsed_body = parse_json_array("body", fields=[])
    pages = materialize(
        outbox.pages(page_size).withColumn("leads", F.array_size(parsed_body))
    )
    for attempt, delay in enumerate((timedelta(0), retry_pause), start=1):
        accepted_pages = response_log.read().filter("refusal IS NULL")
        pending_pages = pages.filter("leads > 0").join(
            accepted_pages, _PAGE_KEYS, "left_anti"
        )
        if pending_pages.isEmpty():
            break
        time.sleep(delay.total_seconds())
        version = response_log.next_version()
        audit_columns = {"answered_at": F.current_timestamp(), "turn": F.lit(version)}
        response_log.append(
            version,
            endpoint.post_each(pending_pages, attempt).withColumns(audit_columns),
        )

    batches = materialize(_batches(pages, response_log.read(), start_version))
    batches_to_record = anti_join(
        batches.filter("state = 'recorded'"), recorded, "batch_id"
    )
    bodies = skew_join(pages, batches_to_record, "batch_id").select(
        "batch_id", "accepted_at", "body"
    )
    leads = parse_lead_bodies(bodies, LEDGER_FIELDS)
    ledger_rows, row_count = materialize_with_count(
        build_ledger_rows(leads, F.col("batch_id"), F.col("accepted_at"))
    )
    if row_count:
        ledger.append(f"forward-{uuid4()}", ledger_rows)
    return batches.join(
        ledger.read().groupBy("batch_id").count(), "batch_id", "left"
    ).select(
        "batch_id", "state", "requests", coalesce_zero("count").alias("ledger_rows")
    )


def _batches(pages: DataFrame, responses: DataFrame, start_version: int) -> DataFrame:
    page_stats = responses.groupBy(_PAGE_KEYS).agg(
        F.count_if(F.col("turn") >= start_version).alias("requests"),
        F.min(F.when(F.isnull("refusal"), F.col("answered_at"))).alias("accepted_at"),
    )
    state = (
        F.when(F.bool_or(F.isnull("leads")), "unreadable")
        .when(F.sum("leads") == 0, "empty")
        .when(F.bool_or(F.isnull("accepted_at")), "waiting")
        .otherwise("recorded")
    )
    return (
        pages.join(page_stats, _PAGE_KEYS, "left")
        .groupBy("batch_id")
        .agg(
            state.alias("state"),
            coalesce_zero(F.sum("requests")).cast("int").alias("requests"),
            F.max("accepted_at").alias("accepted_at"),
        )
    )
