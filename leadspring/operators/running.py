"""Running aggregates and exact medians for keys with too many rows for one task.

A window partitioned by key sorts all of a key's rows in one task. Here each window covers one
bucket of the ordering column, such as ten minutes, and starts with a carry-over row that aggregates
the preceding buckets. No task holds more than one bucket of a key, or one row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspring.functions import ColumnOrName, as_column
from leadspring.functions.times import MINUTE, period_no
from leadspring.operators.joins import skew_join, union_all
from leadspring.operators.rows import filter_not_null, shared

TIME_BUCKET = 10 * MINUTE


class RunningAggregate(NamedTuple):
    """A cumulative ``F.sum``, ``F.min`` or ``F.max`` of a value per key."""

    function: Callable[[ColumnOrName], Column]
    value: ColumnOrName


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    bucket: Column | None = None,
    backwards: bool = False,
    exclusive: bool = False,
) -> DataFrame:
    """Add a column for each running aggregate.

    Args:
        df: Read twice, so pass a materialized table or a ``shared`` aggregate.
        keys: Columns to partition by.
        order: Non-null column to order by. Tied rows are aggregated together.
        aggregates: Running aggregates, keyed by output column name.
        bucket: Bucket expression, non-decreasing in ``order``. The default suits a timestamp.
        backwards: Accumulate in descending order.
        exclusive: Exclude the current row. Requires ``order`` to be unique per key.
    """
    direction = F.desc_nulls_first if backwards else F.asc_nulls_first
    across_buckets = Window.partitionBy(*keys).orderBy(direction("_bucket"))
    across_buckets = across_buckets.rowsBetween(Window.unboundedPreceding, -1)
    within_bucket = Window.partitionBy(*keys, "_bucket").orderBy(direction(order))
    if exclusive:
        within_bucket = within_bucket.rowsBetween(Window.unboundedPreceding, -1)

    bucket = period_no(order, TIME_BUCKET) if bucket is None else bucket
    inputs = {name: as_column(value) for name, (_, value) in aggregates.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    bucketed = df.withColumns({"_bucket": bucket, **inputs})
    # A carry-over row has a null order, which sorts it first in its bucket and marks it for removal.
    carry_over = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(across_buckets) for name, expr in agg_exprs.items()}
        )
    )
    combined = union_all([bucketed, carry_over])
    combined = combined.withColumns(
        {name: expr.over(within_bucket) for name, expr in agg_exprs.items()}
    )
    return filter_not_null(combined, order).drop("_bucket")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Return the exact ``median`` of ``value_col`` per key, ignoring nulls.

    For an even count, the two middle values are averaged. Spark's built-in exact median is avoided
    because it holds all of a group's values in one task's memory.
    """
    counts = shared(
        filter_not_null(df, value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_n"))
    )
    ranked = with_running_aggregates(
        counts, keys, value_col, {"_rank": RunningAggregate(F.sum, "_n")}, bucket=bucket
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("_n").alias("_size"))
    is_middle_value = "_rank >= (_size + 1) DIV 2 AND _rank - _n <= _size DIV 2"
    middle_values = skew_join(ranked, group_sizes, keys).filter(is_middle_value)
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))
