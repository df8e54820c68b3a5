"""Find candidates missing from the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions.contacts import normalize_email
from leadspring.operators.joins import anti_join, skew_join
from leadspring.operators.rows import first_per_key, filter_not_null
from leadspring.plans.leads.candidates import get_qualifying_users
from leadspring.plans.leads.crm import read_crm_records
from leadspring.plans.leads.eligibility import eligible_accounts
from leadspring.plans.leads.usage import USER_KEYS
from leadspring.rules import DEFAULT_RULES, OutreachRules
from leadspring.sources.warehouse import Source

_NAME_COLUMNS = ("first_name", "last_name")


def crm_import_list(
    spark: SparkSession, source: Source, rules: OutreachRules = DEFAULT_RULES
) -> DataFrame:
    """Return one record to import per normalized candidate email missing from the CRM.

    Matching ignores case, surrounding whitespace and tags, so the import does not duplicate records
    that differ only in formatting. Details come from the user with the most credits for each email.
    """
    credits_desc = [-F.col("user_credits")]
    users = get_qualifying_users(spark, source, rules).select(
        *USER_KEYS, "user_credits"
    )
    accounts = eligible_accounts(
        spark, source, rules, details=("email", *_NAME_COLUMNS)
    )
    candidates = skew_join(
        accounts, first_per_key(users, ["account_id"], credits_desc), "account_id"
    ).select(
        normalize_email().alias("mailbox"), *USER_KEYS, *_NAME_COLUMNS, "user_credits"
    )
    top_candidates = first_per_key(
        filter_not_null(candidates, "mailbox"), ["mailbox"], credits_desc
    )
    crm_emails = read_crm_records(spark, source).select(
        normalize_email("email_key").alias("mailbox")
    )
    return anti_join(top_candidates, crm_emails, "mailbox")
