"""Credit arithmetic: sum integer micro-credits, and divide only once at the end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadspring.functions import ColumnOrName, as_column, coalesce_zero
from leadspring.rules import MICRO_PER_CREDIT


def to_credits(micro_credits: ColumnOrName) -> Column:
    """Convert micro-credits to credits, preserving nulls."""
    return as_column(micro_credits).cast("double") / MICRO_PER_CREDIT


def log_credits(micro_credits: ColumnOrName) -> Column:
    """Compute ``ln(1 + credits)``, treating nulls and net refunds as 0."""
    return F.log1p(to_credits(F.greatest(micro_credits, F.lit(0))))


def sum_micro_credits(micro_credits: ColumnOrName = "micro_credits") -> Column:
    """Sum micro-credits within one workspace or account, treating nulls and empty input as 0."""
    return coalesce_zero(F.sum(micro_credits))


def sum_micro_credits_wide(micro_credits: ColumnOrName = "micro_credits") -> Column:
    """Like ``sum_micro_credits``, but for cross-workspace totals, which can overflow 64 bits."""
    return coalesce_zero(F.sum(as_column(micro_credits).cast("decimal(28, 0)")))


def total_credits(micro_credits: ColumnOrName = "micro_credits") -> Column:
    """Return ``sum_micro_credits_wide`` converted to credits."""
    return to_credits(sum_micro_credits_wide(micro_credits))
