"""Fuzzy-match accounts to CRM leads when there is no exact email match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.contacts import normalize_email
from leadspring.operators.joins import anti_join
from leadspring.operators.near_text import one_edit_join
from leadspring.operators.rows import filter_not_null
from leadspring.sources.warehouse import Source, read_table


def crm_near_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest leads for unmatched accounts whose email differs by whitespace, a tag or one typo.

    All near matches are returned for manual review. ``distance`` is 0 when the normalized emails
    are equal and 1 when their local parts differ by one edit.
    """

    def read_emails(table: str, id_column: str) -> DataFrame:
        df = filter_not_null(read_table(spark, source, table), id_column, "email")
        return df.select(id_column, F.lower("email").alias("email"))

    leads = read_emails("crm_leads", "lead_id")
    unmatched = anti_join(read_emails("accounts", "account_id"), leads, "email")
    matches = one_edit_join(
        _extract_email_parts(unmatched),
        _extract_email_parts(leads),
        scope="host",
        text="name",
    )
    return matches.groupBy("account_id", "lead_id").agg(
        F.min("distance").alias("distance")
    )


def _extract_email_parts(df: DataFrame) -> DataFrame:
    normalized = filter_not_null(df.withColumn("email", normalize_email()), "email")
    local_part = F.substring_index("email", "@", 1)
    domain = F.substring_index("email", "@", -1)
    return (
        normalized.withColumns({"name": local_part, "host": domain})
        .drop("email")
        .distinct()
    )
