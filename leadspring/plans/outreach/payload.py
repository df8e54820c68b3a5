"""Convert leads to receiver payloads and ledger rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspring.sources.schemas import SENT_LEADS

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode_batch(numbered_leads: DataFrame) -> DataFrame:
    """Return each lead's ``seq_no``, ids and JSON ``payload``, with null fields included."""
    lead_struct = F.struct(*numbered_leads.drop("seq_no").columns)
    payload = F.to_json(lead_struct, _JSON_OPTIONS).alias("payload")
    return numbered_leads.select("seq_no", "workspace_id", "account_id", payload)


def build_ledger_rows(leads: DataFrame, batch_id: Column, sent_at: Column) -> DataFrame:
    """Conform leads to the ledger schema, filling missing columns with nulls."""
    missing_columns = {
        name: F.lit(None) for name in SENT_LEADS.names if name not in leads.columns
    }
    ledger_columns = {
        "total_credits": F.col("user_credits"),
        "batch_id": batch_id,
        "sent_at": sent_at,
    }
    return leads.withColumns(missing_columns | ledger_columns).to(SENT_LEADS)
