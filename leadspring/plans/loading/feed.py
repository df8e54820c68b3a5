"""Parse raw JSON usage lines and load them into the usage table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.strict_json import (
    iso_instant,
    parse_json_object,
    unwrap_value,
    whole_number,
)
from leadspring.functions.times import EPOCH, utc_date
from leadspring.operators.bloom import drop_duplicate_rows, sift
from leadspring.operators.joins import anti_join, union_all
from leadspring.operators.rows import last_per_key
from leadspring.plans.leads.usage import USER_KEYS
from leadspring.sources.schemas import (
    CREDIT_USAGE,
    FED_USAGE,
    QUARANTINED_LINES,
    USAGE_PARTITION,
)
from leadspring.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    get_work_folder,
)
from leadspring.sources.tables import DELETED, AppendTable, KeyedTable, renew
from leadspring.sources.warehouse import Source, read_table

USAGE_VALUE_FIELDS = (
    "workspace_id",
    "account_id",
    "capability",
    "micro_credits",
    "created_at",
)
USAGE_FIELDS = ("usage_id", *USAGE_VALUE_FIELDS)

_FIELD_PARSERS = {
    "usage_id": whole_number,
    "micro_credits": whole_number,
    "created_at": iso_instant,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each feed line without raising on invalid input.

    ``status`` is ``ok`` or the first failed validation rule. Valid lines have typed usage fields
    and a null ``raw_line``; invalid lines keep ``raw_line`` and have null usage fields. Numbers and
    timestamps may be plain, quoted or wrapped as ``{"value": ...}``.
    """
    parsed = lines.withColumn("object", parse_json_object("raw_line", USAGE_FIELDS))
    unwrapped = parsed.withColumns(
        {
            f"{name}_text": unwrap_value("raw_line", name, f"object.{name}")
            for name in _FIELD_PARSERS
        }
    )
    typed = unwrapped.withColumns(
        {name: F.col(f"object.{name}") for name in USAGE_FIELDS}
        | {name: parser(f"{name}_text") for name, parser in _FIELD_PARSERS.items()}
    )
    status = (
        F.when(F.isnull("object"), "malformed")
        .when(F.isnull("usage_id"), "bad_id")
        .when(
            F.isnull("micro_credits") & F.isnotnull("micro_credits_text"), "bad_credits"
        )
        .when(F.isnull("created_at") & F.isnotnull("created_at_text"), "bad_time")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return typed.withColumn("status", status).select(
        "line_id",
        "received_at",
        "status",
        *(F.when(is_valid, F.col(name)).alias(name) for name in USAGE_FIELDS),
        F.when(~is_valid, F.col("raw_line")).alias("raw_line"),
    )


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status = 'ok'").select(*FED_USAGE.names)


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status != 'ok'").select(*QUARANTINED_LINES.names)


def usage_feed_normalize(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write valid feed lines as typed usage and quarantine invalid lines with the failure reason.

    Invalid lines never fail the job, and their raw text is kept so they can be fixed and replayed.
    Output goes to the ``kind=usage`` and ``kind=quarantine`` partitions of the ``normalized``
    table. The result has one row per line.
    """
    kind = F.when(F.col("status") == "ok", "usage").otherwise("quarantine")
    lines = (
        parse_lines(read_table(spark, source, "usage_feed"))
        .distinct()
        .withColumn("kind", kind)
    )
    normalized = renew(
        get_work_folder(spark, output, "feed") / "normalized", lines, ["kind"]
    )
    return normalized.select("line_id", "status", *USAGE_FIELDS)


def build_usage_upserts(usage: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the inserts and updates to ``usage``, using the latest of the valid ``lines`` per id.

    Updated rows keep their original ``received_at``, the time the action first arrived. ``usage``
    must be unique by id and may omit rows whose ids are not in ``lines``.
    """
    existing = usage.select(
        "usage_id",
        F.struct(*USAGE_VALUE_FIELDS).alias("stored"),
        F.col("received_at").alias("stored_at"),
    )
    latest = last_per_key(
        lines, ["usage_id"], ["line_id"], F.min("received_at").alias("fed_at")
    )
    return (
        latest.join(existing, "usage_id", "left")
        .filter(~F.struct(*USAGE_VALUE_FIELDS).eqNullSafe(F.col("stored")))
        .select(
            *USAGE_FIELDS,
            F.coalesce("stored_at", "fed_at").alias("received_at"),
            F.when(F.isnull("stored"), "inserted")
            .otherwise("updated")
            .alias("outcome"),
            F.col("stored.created_at").alias("was_created_at"),
        )
    )


def usage_feed_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the feed into a working copy of the usage table, and return the merged table.

    The copy is created once and partitioned by day, so a daily run with ``output`` as its source
    reads only eight partitions. Later merges write only changed rows, and ``outcome`` records this
    merge's effect on each row. The initial copy shuffles the table once into files sorted by user;
    only rows that may match a feed id are joined with the feed.
    """
    usage, feed = (
        read_table(spark, source, name) for name in ("credit_usage", "usage_feed")
    )
    folder = get_work_folder(spark, output, "usage-merge")
    partition_spec = USAGE_PARTITION, _partition_date("created_at")
    table = KeyedTable(
        folder / "credit_usage",
        CREDIT_USAGE,
        ["usage_id"],
        partition_spec,
        sort_by=USER_KEYS,
    )
    quarantine = AppendTable(folder / "quarantine", QUARANTINED_LINES)
    table.merge(0, drop_duplicate_rows(usage, "usage_id"))

    parsed, id_bounds = materialize_with_metrics(
        parse_lines(feed).distinct(),
        least=F.min("usage_id"),
        greatest=F.max("usage_id"),
    )
    new_invalid_lines = anti_join(
        select_invalid_lines(parsed), quarantine.read(), "line_id"
    )
    if not new_invalid_lines.isEmpty():
        quarantine.append(quarantine.next_version(), new_invalid_lines)
    version = table.next_version()
    existing = table.read(before=version)
    valid_lines = select_valid_lines(parsed)
    in_range = F.col("usage_id").between(id_bounds["least"], id_bounds["greatest"])
    # Prefilter: a join alone would shuffle the whole table once the feed is too large to broadcast.
    match_candidates, _ = sift(existing, "usage_id", valid_lines, among=in_range)
    match_candidates = materialize(match_candidates)
    upserts, upsert_count = materialize_with_count(
        build_usage_upserts(match_candidates, valid_lines)
    )
    updates = upserts.filter("outcome = 'updated'")
    if upsert_count:
        changes = [
            upserts.withColumn(DELETED, F.lit(False)),
            _build_partition_move_deletes(updates),
        ]
        table.merge_next(version, union_all(changes))
    # Only ids in the feed can be updated, so reuse the candidates to avoid another table scan.
    update_candidates, _ = sift(match_candidates, "usage_id", updates)
    _, unmatched = sift(existing, "usage_id", updates, among=in_range)
    unchanged = unmatched.unionByName(
        update_candidates.join(updates, "usage_id", "left_anti")
    )
    merged = union_all([unchanged.withColumn("outcome", F.lit("unchanged")), upserts])
    return merged.select(*USAGE_FIELDS, "outcome")


def _partition_date(timestamp_col: str) -> Column:
    """Return the UTC partition date, defaulting to 1970-01-01 for null timestamps."""
    return F.coalesce(utc_date(timestamp_col), F.lit(EPOCH.date()))


def _build_partition_move_deletes(updates: DataFrame) -> DataFrame:
    """Build a tombstone in the old partition for each row whose partition date changed."""
    moved = updates.filter(
        _partition_date("created_at") != _partition_date("was_created_at")
    )
    return moved.selectExpr(
        "usage_id", "was_created_at AS created_at", f"true AS {DELETED}"
    )
