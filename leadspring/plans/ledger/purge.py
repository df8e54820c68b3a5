"""Purge PII that may no longer be retained, preserving the IDs of contacted accounts."""

from __future__ import annotations

import json
import logging
import re
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.strict_json import parse_json_array
from leadspring.functions.times import DAY
from leadspring.operators.joins import flag_matches, union_all
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.ledger import Ledger
from leadspring.sources.schemas import WEBHOOK_POSTS
from leadspring.sources.scratch import (
    materialize,
    materialize_with_metrics,
    get_work_folder,
)
from leadspring.sources.tables import SnapshotTable
from leadspring.sources.warehouse import Source, open_tables, read_table

log = logging.getLogger(__name__)

PII_COLUMNS = ("email", "first_name", "last_name", "phone")
_OUTPUT_COLUMNS = ("account_id", "workspace_id", *PII_COLUMNS)


def contact_data_purge(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    output: str | None = None,
    keep_days: int = 30,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Redact expired and orphaned PII from the ledger and posts, and return all leads.

    A lead is ``purged`` if it was sent before ``cutoff`` (default: ``keep_days`` before the run)
    or its account no longer exists. IDs are retained so later runs skip the same accounts.

    The ``ledger`` and ``webhook_posts`` working copies in ``output`` are purged before their first
    write. If they already exist and need further redaction, new versions are published and the
    superseded folders are logged. Your retention job must then delete those folders.
    """
    source = open_tables(spark, source, ["sent_leads", "webhook_posts", "accounts"])
    cutoff = cutoff or rules.as_of - keep_days * DAY
    accounts = read_table(spark, source, "accounts")
    folder = get_work_folder(spark, output, "purge")

    def purge_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(purge_ledger(df, accounts, cutoff))

    ledger = Ledger(spark, (folder / "ledger").path)
    if ledger.exists():
        ledger_rows = ledger.revise(purge_and_materialize, only_if_any="changed")
    else:
        ledger_rows = purge_and_materialize(read_table(spark, source, "sent_leads"))
        ledger.start_from(ledger_rows)

    table = SnapshotTable(folder / "webhook_posts", WEBHOOK_POSTS)
    new_posts = read_table(spark, source, "webhook_posts").join(
        table.read(), "post_id", "left_anti"
    )
    posts = union_all(
        [table.read(), new_posts.distinct().withColumn("is_new", F.lit(True))]
    )
    posts, metrics = materialize_with_metrics(
        purge_posts(posts, accounts, cutoff), news=F.expr("bool_or(changed OR is_new)")
    )
    if metrics["news"] or not table.versions():
        table.replace(posts.select(*WEBHOOK_POSTS.names))
    if superseded := [*ledger.obsolete_paths(), *table.obsolete_paths()]:
        log.warning(
            "erased details remain in these superseded folders: %s",
            ", ".join(superseded),
        )

    posted_leads = posts.select(
        "*",
        F.posexplode(parse_json_array("body", _OUTPUT_COLUMNS)).alias("place", "lead"),
    )
    posted_leads = posted_leads.selectExpr(
        "'post' AS source",
        "post_id",
        "place + 1 AS item_no",
        *(f"lead.{name}" for name in _OUTPUT_COLUMNS),
        "coalesce(array_contains(purged_places, place), false) AS purged",
    )
    leads = union_all([posted_leads, ledger_rows.withColumn("source", F.lit("ledger"))])
    return leads.select(posted_leads.columns)


def purge_ledger(ledger: DataFrame, accounts: DataFrame, cutoff: datetime) -> DataFrame:
    """Null out PII in expired or orphaned rows, adding ``purged`` and ``changed`` flags."""
    pii_columns = [name for name in PII_COLUMNS if name in ledger.columns]
    redacted_columns = {
        name: F.when(~F.col("purged"), F.col(name)) for name in pii_columns
    }
    changed = F.col("purged") & F.coalesce(*pii_columns).isNotNull()
    flagged = _with_purge_flag(ledger, "sent_at", accounts, cutoff)
    return flagged.withColumns({**redacted_columns, "changed": changed})


def purge_posts(posts: DataFrame, accounts: DataFrame, cutoff: datetime) -> DataFrame:
    """Redact expired or orphaned PII in distinct posts, adding ``purged_places`` and ``changed``.

    Malformed bodies are set to null because they could contain anyone's PII.
    """
    account_ids = parse_json_array("body", ["account_id"]).account_id
    parsed = materialize(posts.withColumn("owners", account_ids))
    leads = parsed.select("*", F.posexplode("owners").alias("place", "account_id"))
    purged = _with_purge_flag(leads, "posted_at", accounts, cutoff).filter("purged")
    positions = purged.groupBy("post_id").agg(
        F.collect_list("place").alias("purged_places")
    )
    redacted_body = F.when(
        F.isnotnull("owners"), _redact_pii(F.col("body"), F.col("purged_places"))
    )
    redacted = parsed.join(positions, "post_id", "left").withColumn(
        "new_body", redacted_body
    )
    redacted = redacted.withColumn("changed", F.expr("new_body IS DISTINCT FROM body"))
    return redacted.drop("body", "owners").withColumnRenamed("new_body", "body")


def _with_purge_flag(
    leads: DataFrame, time_column: str, accounts: DataFrame, cutoff: datetime
) -> DataFrame:
    flagged = flag_matches(leads, accounts, "account_id", "has_account")
    is_expired = F.coalesce(F.col(time_column) < cutoff, F.lit(False))
    return flagged.withColumn("purged", is_expired | ~F.col("has_account")).drop(
        "has_account"
    )


def _redact_pii(body: Column, positions: Column) -> Column:
    """Set PII fields to null in the JSON array elements at ``positions``.

    Parsing and reserializing would reformat numbers and unknown fields, so values are replaced
    directly in the text and all other characters are preserved.
    """
    token_pattern = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}:,]')

    def redact_body(text: str | None, targets: set[int]) -> str | None:
        chunks = []
        resume_at = 0
        depth = 0
        position = 0
        redacting = False
        prev_token = ""
        for match in token_pattern.finditer(text) if targets else ():
            token = match[0]
            if depth == 2 and token == ":" and position in targets:
                if redacting := json.loads(prev_token) in PII_COLUMNS:
                    chunks += [text[resume_at : match.end()], "null"]
            elif depth == 2 and redacting and token in (",", "}"):
                resume_at, redacting = match.start(), False
            position += depth == 1 and token == ","
            depth += (token in ("[", "{")) - (token in ("]", "}"))
            prev_token = token
        return "".join([*chunks, text[resume_at:]]) if chunks else text

    @F.arrow_udf("string")
    def redact_bodies(bodies: pa.Array, positions: pa.Array) -> pa.Array:
        targets = (set(row_positions or ()) for row_positions in positions.to_pylist())
        return pa.array(map(redact_body, bodies.to_pylist(), targets), pa.string())

    return redact_bodies(body, positions)
