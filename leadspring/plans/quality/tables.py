"""Read-access checks and row-level data quality checks for the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions import coalesce_zero
from leadspring.functions.product import is_named_capability
from leadspring.operators.joins import union_all
from leadspring.operators.rows import filter_not_null
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.session import run_concurrently
from leadspring.sources.literals import create_literal_df
from leadspring.sources.schemas import RECORD_IDS
from leadspring.sources.warehouse import Source, open_tables, read_raw_table, read_table

# The CRM leads table may exist under either of two names, so probe both.
PROBED_TABLES = (
    "credit_usage",
    "accounts",
    "workspaces",
    "crm_leads",
    "analytics_crm_leads",
    "crm_contacts",
)


def table_probe(
    spark: SparkSession, source: Source, names: Sequence[str] = PROBED_TABLES
) -> DataFrame:
    """Count the rows of each table, reporting read errors instead of raising them.

    Run it after moving a table or changing permissions to find all broken locations at once.
    """

    def probe(probe_no: int, name: str) -> dict:
        try:
            result = {"ok": True, "cnt": read_raw_table(spark, source, name).count()}
        except Exception as error:
            result = {"ok": False, "error": _format_error(error)}
        return {"table_name": name, "probe_no": probe_no, **result}

    rows = run_concurrently(
        spark,
        [
            partial(probe, probe_no, name)
            for probe_no, name in enumerate(names, start=1)
        ],
    )
    schema = "table_name string, probe_no int, ok boolean, cnt bigint, error string"
    return create_literal_df(spark, rows, schema)


def _format_error(error: Exception) -> str:
    message = str(error).partition("\n\tat ")[0]
    return f"{type(error).__name__}: {message}"


def build_row_checks(rules: OutreachRules) -> dict[str, dict[str, Column]]:
    """Return the row-level failure conditions for each input table of the daily run."""
    has_padded_email = F.col("email") != F.trim("email")
    crm_checks = {
        "no_email": F.isnull("email") | (F.col("email") == ""),
        "null_time": F.isnull("created_at"),
        "padded_email": has_padded_email,
    }
    return {
        "credit_usage": {
            "null_id": F.isnull("workspace_id") | F.isnull("account_id"),
            "null_credits": F.isnull("micro_credits"),
            "negative_credits": F.col("micro_credits") < 0,
            "null_time": F.isnull("created_at"),
            "future_time": F.col("created_at") > F.col("received_at"),
            "unnamed_capability": F.isnull("capability") | ~is_named_capability(rules),
        },
        "workspaces": {
            "null_id": F.isnull("workspace_id"),
            "null_rule_input": F.isnull("plan_name")
            | F.isnull("workspace_created_at")
            | F.isnull("is_internal_workspace"),
        },
        "accounts": {
            "null_id": F.isnull("account_id"),
            "null_rule_input": F.isnull("email") | F.isnull("is_internal_account"),
            "padded_email": has_padded_email,
        },
        "crm_leads": crm_checks,
        "crm_contacts": crm_checks,
        "sent_leads": {"null_id": F.isnull("account_id")},
    }


def source_quality_audit(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Validate the input schemas, then count the rows that would drop, duplicate or misdate leads.

    Returns one row per table and check, including zero counts. A schema mismatch, even in a single
    file, raises an error because the table's counts would be meaningless.
    """
    checks = build_row_checks(rules)
    source = open_tables(spark, source, list(checks), every_file=True)
    reports = []
    for name, table_checks in checks.items():
        table = read_table(spark, source, name)
        key_columns = [RECORD_IDS[name]] if name in RECORD_IDS else table.columns
        for report in (
            _count_failures(table, table_checks),
            _count_duplicates(table, key_columns),
        ):
            reports.append(report.select(F.lit(name).alias("table_name"), "*"))
    return union_all(reports)


def _count_failures(table: DataFrame, checks: dict[str, Column]) -> DataFrame:
    failure_counts = (
        F.count_if(condition).alias(name) for name, condition in checks.items()
    )
    return (
        table.agg(F.count("*").alias("total_rows"), *failure_counts)
        .unpivot("total_rows", list(checks), "check_name", "failing_rows")
        .select("check_name", "failing_rows", "total_rows")
    )


def _count_duplicates(table: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count duplicates separately from the other checks, so only the key columns are shuffled."""
    key_counts = table.groupBy(*key_columns).count()
    return key_counts.agg(
        F.lit("repeated_row").alias("check_name"),
        coalesce_zero(F.sum(F.col("count") - 1)).alias("failing_rows"),
        coalesce_zero(F.sum("count")).alias("total_rows"),
    )


def find_conflicting_rows(table: DataFrame, key: str) -> DataFrame:
    """Return the keys that have multiple distinct rows, and the columns in which they differ."""

    def get_name_if_conflicting(name: str) -> Column:
        # Wrap the value in a struct so that min and max do not ignore nulls.
        return F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)

    attributes = [name for name in table.columns if name != key]
    variants = filter_not_null(table, key).groupBy(*table.columns).count()
    return (
        variants.groupBy(F.col(key).alias("entity_id"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("variants"),
            F.concat_ws(",", *map(get_name_if_conflicting, attributes)).alias(
                "differing_columns"
            ),
        )
        .filter("variants > 1")
    )


def dimension_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List workspaces and accounts with conflicting rows, which produce one lead per variant.

    Exact duplicates are not conflicts. ``differing_columns`` lists the columns to fix at the source.
    """
    return union_all(
        find_conflicting_rows(read_table(spark, source, name), key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in (("workspaces", "workspace_id"), ("accounts", "account_id"))
    )
