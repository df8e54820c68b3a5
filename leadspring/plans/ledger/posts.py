"""Parse and audit the log of delivery requests.

Request bodies come in two formats. The legacy format stores user usage in ``total_credits`` and
``total_actions``, and includes a few fields that were later removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.strict_json import parse_json_array
from leadspring.functions.times import utc_date
from leadspring.operators.joins import flag_matches
from leadspring.operators.rows import filter_not_null
from leadspring.plans.leads.candidates import lead_columns
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.schemas import SENT_LEADS
from leadspring.sources.scratch import get_work_folder
from leadspring.sources.tables import renew
from leadspring.sources.warehouse import Source, read_table

POST_COLUMNS = ("post_id", "batch_id", "posted_at", "http_status")
# Sort keys that order occurrences of a lead chronologically.
POSTING_ORDER = ("posted_at", "post_id", "item_no")
# Lead fields needed to build a ledger row.
LEDGER_FIELDS = (
    "user_credits",
    *sorted(lead_columns(DEFAULT_RULES).keys() & SENT_LEADS.names),
)

_LEGACY_FIELD_NAMES = {"user_credits": "total_credits", "user_actions": "total_actions"}
_LEGACY_ONLY_FIELDS = (
    "workspace_creator_account_id",
    "sfdc_account_id",
    "sfdc_account_name",
    "crm_status",
)


def is_accepted() -> Column:
    """Return whether a post received a 2xx response. A missing response counts as a failure."""
    return F.col("http_status").isNotNull() & F.col("http_status").between(200, 299)


def extract_posted_leads(
    posts: DataFrame, rules: OutreachRules, fields: Sequence[str]
) -> DataFrame:
    """Return one row per lead in each parseable post, with ``item_no`` and typed ``fields``."""
    # Deduplicate after parsing to avoid shuffling valid request bodies.
    return parse_lead_bodies(
        posts.select(*POST_COLUMNS, "body"), fields, rules
    ).distinct()


def parse_lead_bodies(
    bodies: DataFrame, fields: Sequence[str], rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Explode each valid ``body`` into one row per lead, with ``item_no`` and typed ``fields``."""
    return (
        _parse_leads_with_rejects(bodies, rules, fields)
        .filter("item_no IS NOT NULL")
        .drop("body")
    )


def _parse_leads_with_rejects(
    posts: DataFrame, rules: OutreachRules, fields: Sequence[str]
) -> DataFrame:
    """Parse leads, keeping each malformed post as a row with its ``body`` and null ``item_no``."""
    field_types = lead_columns(rules) | dict.fromkeys(_LEGACY_ONLY_FIELDS, "string")

    def parse_field(name: str) -> Column:
        aliases = (
            [name, _LEGACY_FIELD_NAMES[name]] if name in _LEGACY_FIELD_NAMES else [name]
        )
        raw_value = F.coalesce(*(f"lead.{alias}" for alias in aliases))
        if field_types[name] == "bigint":
            raw_value = F.regexp_replace(raw_value, r"\.0+\z", "")
        return raw_value.try_cast(field_types[name]).alias(name)

    parsed = posts.withColumn(
        "leads", parse_json_array("body", [*fields, *_LEGACY_FIELD_NAMES.values()])
    )
    return (
        parsed.withColumn("is_readable", F.col("leads").isNotNull())
        .withColumn("body", F.when(~F.col("is_readable"), F.col("body")))
        .select("*", F.posexplode_outer("leads").alias("place", "lead"))
        .filter("place IS NOT NULL OR NOT is_readable")
        .select(
            *posts.columns,
            (F.col("place") + 1).alias("item_no"),
            F.col("lead.total_credits").isNotNull().alias("is_old_format"),
            *map(parse_field, fields),
        )
    )


def posted_leads_parse(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write posted leads from both formats to one table and quarantine malformed bodies.

    The ``posted`` table is partitioned into ``kind=lead`` (all fields) and ``kind=quarantine``.
    The result contains each lead's identifiers and main usage metrics.
    """
    posts = read_table(spark, source, "webhook_posts").select(*POST_COLUMNS, "body")
    parsed = _parse_leads_with_rejects(
        posts, rules, [*lead_columns(rules), *_LEGACY_ONLY_FIELDS]
    ).distinct()
    parsed = parsed.withColumn(
        "kind", F.when(F.isnull("item_no"), "quarantine").otherwise("lead")
    )
    stored = renew(
        get_work_folder(spark, output, "posted-leads") / "posted", parsed, ["kind"]
    )
    return stored.filter("kind = 'lead'").select(
        "post_id",
        "item_no",
        "is_old_format",
        "workspace_id",
        "account_id",
        "email",
        "user_credits",
        "user_actions",
        "edit_credits",
        "sfdc_lead_id",
        "crm_status",
    )


def delivery_daily_health(spark: SparkSession, source: Source) -> DataFrame:
    """Count batches per day: accepted on the first attempt or on retry, failed, and unrecorded.

    A batch is assigned to the UTC date of its first post. Recover ``failed`` batches with
    ``undelivered_leads_redrive`` and ``unrecorded`` batches with ``sent_ledger_repair``.
    """
    batches = (
        read_table(spark, source, "webhook_posts")
        .groupBy("batch_id")
        .agg(
            utc_date(F.min("posted_at")).alias("run_date"),
            F.bool_or(is_accepted()).alias("accepted"),
            F.bool_or(is_accepted() & (F.col("attempt") == 1)).alias("at_once"),
            F.max(F.octet_length("body")).cast("long").alias("body_bytes"),
        )
    )
    batches = flag_matches(
        batches, read_table(spark, source, "sent_leads"), "batch_id", "recorded"
    )
    accepted = F.col("accepted")
    return batches.groupBy("run_date").agg(
        F.count("*").alias("batches"),
        F.count_if("at_once").alias("first_try"),
        F.count_if(accepted & ~F.col("at_once")).alias("after_retry"),
        F.count_if(~accepted).alias("failed"),
        F.count_if(accepted & ~F.col("recorded")).alias("unrecorded"),
        F.max("body_bytes").alias("max_body_bytes"),
    )


def duplicate_deliveries(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Find accounts that the receiver accepted in more than one batch, with the likely cause.

    ``cause`` is ``ledger_ignored`` if the account was in the ledger before its last batch was
    accepted, ``not_recorded`` if it was not, and ``undated_record`` if a null ``sent_at`` makes
    this impossible to determine.
    """
    posts = read_table(spark, source, "webhook_posts").filter(is_accepted())
    duplicates = (
        filter_not_null(
            extract_posted_leads(posts, rules, ["account_id"]), "account_id"
        )
        .groupBy("account_id", "batch_id")
        .agg(F.min("posted_at").alias("accepted_at"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("batches"),
            F.min("accepted_at").alias("first_accepted_at"),
            F.max("accepted_at").alias("last_accepted_at"),
        )
        .filter("batches > 1")
    )
    ledger = read_table(spark, source, "sent_leads")
    recorded = ledger.groupBy("account_id").agg(
        F.min("sent_at").alias("recorded_at"),
        F.bool_or(F.isnull("sent_at")).alias("is_undated"),
    )
    cause = (
        F.when(F.col("recorded_at") < F.col("last_accepted_at"), "ledger_ignored")
        .when(F.col("is_undated"), "undated_record")
        .otherwise("not_recorded")
        .alias("cause")
    )
    return duplicates.join(recorded, "account_id", "left").select(
        *duplicates.columns, cause
    )


def ledger_batch_reconciliation(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Return batches whose ledger row count differs from the number of accepted leads.

    ``short`` and ``unrecorded`` batches risk duplicate outreach, and ``surplus`` batches inflate
    contact counts. An ``unconfirmed`` batch has no parseable accepted post.
    """
    posts = read_table(spark, source, "webhook_posts").filter(is_accepted())
    accepted = (
        extract_posted_leads(posts, rules, fields=[])
        .groupBy("batch_id", "post_id")
        .count()
    )
    accepted = accepted.groupBy("batch_id").agg(F.max("count").alias("accepted_leads"))
    ledger = filter_not_null(read_table(spark, source, "sent_leads"), "batch_id")
    recorded = ledger.groupBy("batch_id").agg(F.count("*").alias("ledger_rows"))
    accepted_count = F.col("accepted_leads")
    ledger_count = F.col("ledger_rows")
    mismatch_type = (
        F.when(accepted_count == 0, "unconfirmed")
        .when(ledger_count == 0, "unrecorded")
        .when(ledger_count < accepted_count, "short")
        .otherwise("surplus")
    )
    batches = accepted.join(recorded, "batch_id", "full").fillna(0)
    return batches.filter(accepted_count != ledger_count).withColumn(
        "fault", mismatch_type
    )
