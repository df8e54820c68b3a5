"""Reports on outreach outcomes: conversion rates and usage around first contact."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.functions import explode_range, floor_div, coalesce_zero
from leadspring.functions.credits import sum_micro_credits, total_credits
from leadspring.functions.product import is_paid_change
from leadspring.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    first_period_from,
    to_micros,
    micros_between,
    period_no,
    utc_week_start,
)
from leadspring.operators.joins import salted_join, union_all
from leadspring.operators.rows import filter_not_null, shared
from leadspring.operators.running import exact_median
from leadspring.rules import DEFAULT_RULES, METERED_SINCE, OutreachRules
from leadspring.sources.warehouse import Source, read_table, read_usage


def get_first_contacts(sent_leads: DataFrame, key: str) -> DataFrame:
    """Return the earliest ``sent_at`` per workspace or account as ``contacted_at``."""
    return (
        filter_not_null(sent_leads, key, "sent_at")
        .groupBy(key)
        .agg(F.min("sent_at").alias("contacted_at"))
    )


def outreach_conversion(
    spark: SparkSession, source: Source, horizon_days: int = 14
) -> DataFrame:
    """Measure how many workspaces converted to paid within the horizon, by week of first contact.

    Workspaces that had paid before the contact are excluded from the rate. ``median_hours`` is the
    exact median time to conversion among those that converted.
    """
    first_payments = (
        read_table(spark, source, "workspace_changes")
        .filter(is_paid_change())
        .groupBy("workspace_id")
        .agg(F.min("changed_at").alias("paid_at"))
    )
    time_to_convert = micros_between("contacted_at", "paid_at")
    workspaces = shared(
        get_first_contacts(read_table(spark, source, "sent_leads"), "workspace_id")
        .join(first_payments, "workspace_id", "left")
        .select(
            utc_week_start("contacted_at").alias("contact_week"),
            (time_to_convert <= 0).alias("paid_before"),
            F.when(
                time_to_convert.between(1, to_micros(horizon_days * DAY)),
                time_to_convert,
            ).alias("wait"),
        )
    )
    weekly_counts = workspaces.groupBy("contact_week").agg(
        F.count("*").alias("workspaces"),
        F.count_if("paid_before").alias("already_paid"),
        F.count("wait").alias("converted"),
    )
    medians = exact_median(
        workspaces, ["contact_week"], "wait", floor_div("wait", to_micros(MINUTE))
    )
    unpaid_count = F.col("workspaces") - F.col("already_paid")
    return weekly_counts.join(medians, "contact_week", "left").select(
        *weekly_counts.columns,
        F.try_divide("converted", unpaid_count).alias("conversion_rate"),
        (F.col("median") / to_micros(HOUR)).alias("median_hours"),
    )


def usage_around_outreach(
    spark: SparkSession,
    source: Source,
    rules: OutreachRules = DEFAULT_RULES,
    days: int = 14,
    metered_since: datetime = METERED_SINCE,
) -> DataFrame:
    """Report contacted users' activity on each of the ``days`` before and after first contact.

    An account counts on a day only if the full day falls between ``metered_since`` and the run.
    """
    first_offset = F.greatest(
        first_period_from(metered_since, DAY, "contacted_at"), F.lit(-days)
    )
    last_offset = F.least(period_no(rules.as_of, DAY, "contacted_at"), F.lit(days)) - 1
    contacts = get_first_contacts(read_table(spark, source, "sent_leads"), "account_id")
    contacts = shared(
        contacts.withColumns({"first": first_offset, "last": last_offset})
    )
    observed_counts = (
        contacts.groupBy("first", "last")
        .count()
        .select(explode_range("first", "last").alias("day_offset"), "count")
    )
    daily_activity = (
        salted_join(
            read_usage(spark, source, metered_since, rules.as_of),
            contacts,
            "account_id",
        )
        .withColumn("day_offset", period_no("created_at", DAY, "contacted_at"))
        .filter(F.col("day_offset").between(F.col("first"), F.col("last")))
        .groupBy("day_offset", "account_id")
        .agg(F.count("*").alias("actions"), sum_micro_credits().alias("micro"))
    )
    day_spine = spark.range(-days, days, numPartitions=1).toDF("day_offset")
    return (
        union_all([day_spine, observed_counts, daily_activity])
        .groupBy(F.col("day_offset").cast("int").alias("day_offset"))
        .agg(
            coalesce_zero(F.sum("count")).alias("observed_accounts"),
            F.count("account_id").alias("active_accounts"),
            coalesce_zero(F.sum("actions")).alias("actions"),
            total_credits("micro").alias("credits"),
        )
    )
