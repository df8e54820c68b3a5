"""Predicates and lookups for plans and capabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadspring.functions import ColumnOrName
from leadspring.rules import PAID_PLANS, OutreachRules


def is_paid_plan(plan: ColumnOrName = "plan_name") -> Column:
    return F.lower(plan).isin(*PAID_PLANS)


def is_free_plan(rules: OutreachRules, plan: ColumnOrName = "plan_name") -> Column:
    return F.lower(plan) == rules.plan.lower()


def is_paid_change() -> Column:
    """Check whether a change log row leaves its workspace on a paid plan and not deleted."""
    return ~F.col("is_deleted") & is_paid_plan()


def is_named_capability(rules: OutreachRules) -> Column:
    return F.col("capability").isin(rules.capability_names)


def capability_index(rules: OutreachRules) -> Column:
    """Return the zero-based index of ``capability`` in ``rules.capability_names``."""
    return (
        F.array_position(F.lit(rules.capability_names), F.col("capability")) - 1
    ).cast("int")


def capability_name(rules: OutreachRules, index: ColumnOrName) -> Column:
    return F.get(F.lit(rules.capability_names), index)
