"""Consecutive global row numbers, without shuffling the table into a single partition.

Each sorted partition numbers its own rows, offset by the sizes of the preceding partitions; only
those sizes are collected. The sorted rows must be materialized first, because recomputing the sort
could produce different partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspring.functions import ColumnOrName
from leadspring.sources.scratch import checkpoint_rows

ROW_ID_COLUMN = "_place"
# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort ``df`` and add row numbers starting from 1."""
    checkpointed = checkpoint_rows(with_row_ids(df.orderBy(*order)))
    return number_rows_from_offsets(
        checkpointed, first_numbers(checkpointed), output_col
    )


def with_row_ids(sorted_df: DataFrame) -> DataFrame:
    return sorted_df.withColumn(ROW_ID_COLUMN, F.monotonically_increasing_id())


def first_numbers(materialized: DataFrame) -> list[int]:
    """Return each partition's first row number, followed by the number after the last row."""
    sizes = dict(
        materialized.groupBy(F.shiftright(ROW_ID_COLUMN, _ROW_OFFSET_BITS))
        .count()
        .collect()
    )
    partitions = range(max(sizes, default=-1) + 1)
    return list(
        accumulate((sizes.get(partition, 0) for partition in partitions), initial=1)
    )


def number_rows_from_offsets(
    materialized: DataFrame, offsets: Sequence[int], output_col: str
) -> DataFrame:
    offset = F.get(
        F.lit(list(offsets)), F.shiftright(ROW_ID_COLUMN, _ROW_OFFSET_BITS).cast("int")
    )
    return materialized.select(
        (offset + F.col(ROW_ID_COLUMN) % 2**_ROW_OFFSET_BITS).alias(output_col), "*"
    ).drop(ROW_ID_COLUMN)
