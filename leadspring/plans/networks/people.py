"""Identity resolution: group accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.contacts import normalize_phone, normalize_key
from leadspring.operators.graphs import with_component_totals
from leadspring.operators.joins import flag_matches
from leadspring.operators.rows import filter_not_null
from leadspring.sources.warehouse import Source, read_table


def extract_contact_links(accounts: DataFrame, email: Column) -> DataFrame:
    """Return each account's distinct emails and phone numbers as ``link``, prefixed by type."""
    contact_keys = F.array(
        F.concat(F.lit("mail:"), email), F.concat(F.lit("tel:"), normalize_phone())
    )
    links = accounts.select("account_id", F.explode(contact_keys).alias("link"))
    return filter_not_null(links, "account_id", "link").distinct()


def account_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts by person using connected components over shared emails and phone numbers.

    ``person_sent`` indicates whether any of the person's accounts is in ``sent_leads``, to avoid
    contacting the same person through several accounts. ``person_id`` is their smallest account id.
    """
    accounts = filter_not_null(read_table(spark, source, "accounts"), "account_id")
    sent_leads = read_table(spark, source, "sent_leads")
    nodes = flag_matches(
        accounts.select("account_id").distinct(), sent_leads, "account_id", "sent"
    )
    return with_component_totals(
        nodes.withColumnRenamed("account_id", "node"),
        extract_contact_links(accounts, normalize_key("email")).withColumnRenamed(
            "account_id", "node"
        ),
        F.min("node").alias("person_id"),
        F.count("*").alias("person_accounts"),
        F.max("sent").alias("person_sent"),
    ).withColumnRenamed("node", "account_id")
