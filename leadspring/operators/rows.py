"""Single-DataFrame helpers for filtering, shuffle reuse and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspring.functions import ColumnOrName, as_column


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def shared(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so an aggregate read by several query branches is computed once.

    Spark reuses a shuffle only between identical subplans, and each branch would push its own
    filters and column pruning into its copy, causing another scan of the source. This filter
    blocks all pushdown: it keeps every row but references every column.
    """
    return df.filter((F.spark_partition_id() >= 0) | (F.hash("*") == 0))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key by ``order``, nulls first, along with ``extra_aggs``.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the
    shuffle. Ties are broken by the remaining columns.
    """
    return _extreme_per_key(F.min, df, keys, order, extra_aggs)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the last row per key by ``order``. See ``first_per_key``."""
    return _extreme_per_key(F.max, df, keys, order, extra_aggs)


def _extreme_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    sort_keys = [
        as_column(sort_key).alias(f"_rank_{i}") for i, sort_key in enumerate(order)
    ]
    value_cols = [column for column in df.columns if column not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*sort_keys, *value_cols)).alias("_row"), *extra_aggs
    )
    return deduplicated.withColumns(
        {column: F.col("_row")[column] for column in value_cols}
    ).drop("_row")
