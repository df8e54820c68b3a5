"""Declared warehouse table schemas. All columns are nullable and tables may contain duplicates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CREDIT_USAGE = _build_schema(
    usage_id=LONG,
    workspace_id=TEXT,
    account_id=TEXT,
    capability=TEXT,
    micro_credits=LONG,
    created_at=INSTANT,
    received_at=INSTANT,
)
WORKSPACES = _build_schema(
    workspace_id=TEXT,
    workspace_name=TEXT,
    plan_name=TEXT,
    workspace_created_at=TimestampNTZType(),
    billable_accounts=LONG,
    is_internal_workspace=BooleanType(),
)
ACCOUNTS = _build_schema(
    account_id=TEXT,
    email=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    phone=TEXT,
    domain=TEXT,
    is_internal_account=BooleanType(),
)
CRM_LEADS = _build_schema(lead_id=TEXT, email=TEXT, created_at=INSTANT)
CRM_CONTACTS = _build_schema(contact_id=TEXT, email=TEXT, created_at=INSTANT)
SENT_LEADS = _build_schema(
    account_id=TEXT,
    workspace_id=TEXT,
    email=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    domain=TEXT,
    total_credits=DoubleType(),
    sfdc_lead_id=TEXT,
    sfdc_contact_id=TEXT,
    batch_id=TEXT,
    sent_at=INSTANT,
)
WEBHOOK_POSTS = _build_schema(
    post_id=LONG,
    batch_id=TEXT,
    attempt=IntegerType(),
    posted_at=INSTANT,
    http_status=IntegerType(),
    body=TEXT,
)
USAGE_FEED = _build_schema(line_id=LONG, received_at=INSTANT, raw_line=TEXT)
WORKSPACE_CHANGES = _build_schema(
    change_id=LONG,
    workspace_id=TEXT,
    plan_name=TEXT,
    billable_accounts=LONG,
    is_deleted=BooleanType(),
    changed_at=INSTANT,
)
HOLDOUT_ARMS = _build_schema(
    assignment_id=LONG, workspace_id=TEXT, arm=TEXT, assigned_at=INSTANT
)
ABUSE_REVIEWS = _build_schema(
    review_id=LONG, account_id=TEXT, verdict=TEXT, reviewed_at=INSTANT
)

# Optional partition column of the usage table: the UTC date of ``created_at``.
USAGE_PARTITION = "created_utc_date"

# Output schemas for parsed and quarantined feed lines.
FED_USAGE = StructType([*CREDIT_USAGE.fields, StructField("line_id", LONG)])
QUARANTINED_LINES = _build_schema(
    line_id=LONG, received_at=INSTANT, status=TEXT, raw_line=TEXT
)

SCHEMAS = {
    "credit_usage": CREDIT_USAGE,
    "workspaces": WORKSPACES,
    "accounts": ACCOUNTS,
    "crm_leads": CRM_LEADS,
    "crm_contacts": CRM_CONTACTS,
    "sent_leads": SENT_LEADS,
    "webhook_posts": WEBHOOK_POSTS,
    "usage_feed": USAGE_FEED,
    "workspace_changes": WORKSPACE_CHANGES,
    "holdout_arms": HOLDOUT_ARMS,
    "abuse_reviews": ABUSE_REVIEWS,
}

# Deduplication key per table: rows that share this column's value are exact duplicates.
RECORD_IDS = {
    "credit_usage": "usage_id",
    "crm_leads": "lead_id",
    "crm_contacts": "contact_id",
    "webhook_posts": "post_id",
    "usage_feed": "line_id",
    "workspace_changes": "change_id",
    "holdout_arms": "assignment_id",
    "abuse_reviews": "review_id",
}

_NARROWER_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("float",),
}


class ColumnMismatch(NamedTuple):
    column: str
    problem: str


class SchemaMismatch(ValueError):
    """A stored table is missing declared columns or has incompatible column types."""

    def __init__(self, table: str, mismatches: list[ColumnMismatch]) -> None:
        super().__init__(table, mismatches)
        self.table, self.faults = table, mismatches

    def __str__(self) -> str:
        return "; ".join(
            f"{self.table}.{column} is {problem}" for column, problem in self.faults
        )


def find_schema_mismatches(
    expected: StructType, actual: StructType
) -> list[ColumnMismatch]:
    """Return expected columns that are missing from ``actual`` or cannot be widened to match."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    mismatches = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type not in (
            expected_type,
            "void",
            *_NARROWER_TYPES.get(expected_type, ()),
        ):
            problem = (
                f"{actual_type} instead of {expected_type}"
                if actual_type
                else "missing"
            )
            mismatches.append(ColumnMismatch(field.name, problem))
    return mismatches
