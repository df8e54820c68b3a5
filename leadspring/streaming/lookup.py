"""Maintain the email-to-CRM lookup table from streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadspring.plans.leads.crm import build_crm_lookup, union_crm_records
from leadspring.sources.scratch import get_work_folder
from leadspring.sources.tables import KeyedTable
from leadspring.sources.warehouse import Source
from leadspring.streaming.batches import CATCH_UP, Pace


def stream_crm_lookup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the earliest lead and contact per email address, regardless of arrival order.

    An earlier record that arrives late replaces the stored one, so the table always has the IDs
    that the daily run would attach.
    """
    folder = get_work_folder(spark, output, "crm-lookup")
    leads, contacts = (
        pace.read(spark, source, name) for name in ("crm_leads", "crm_contacts")
    )
    earliest_records = build_crm_lookup(union_crm_records(leads, contacts))
    lookup = KeyedTable(folder / "lookup", earliest_records.schema, ["email_key"])
    pace.keep_current(earliest_records, folder, lookup)
    return lookup.read()
