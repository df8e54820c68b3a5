"""Column expressions. All use only built-in Spark functions and run inside the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sql_text(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, also preventing variable substitution."""
    escaped = re.sub(r"['\\{]", r"\\\g<0>", text)
    return f"'{escaped}'"


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    dividend = as_column(dividend)
    divisor_col = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor_col), divisor_col)


def explode_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per integer from ``start`` to ``end`` inclusive; none if ``start > end``."""
    return F.explode(F.when(as_column(start) <= as_column(end), F.sequence(start, end)))
