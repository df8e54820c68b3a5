"""Joins and unions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_BUCKETS = 256


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` that may be skewed in ``rows``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    their own shuffle and nothing downstream relies on the join's partitioning. That fails in the
    most common case, a lookup that was just aggregated by the join key. Also joining on a hash of
    the key meets both conditions without changing the result. A lookup that Spark measures to be
    small is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.expr(f"hash(CAST({keys[0]} AS string))")
    aliases = {key: f"_lookup_{key}" for key in ("_spread", *keys)}
    left = rows.withColumn("_spread", key_hash)
    right = lookup.withColumn("_spread", key_hash).withColumnsRenamed(aliases)
    keys_match = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in aliases.items())
    )
    joined = left.join(
        right, keys_match if condition is None else keys_match & condition, how
    )
    return joined.drop("_spread", *aliases.values())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted ``skew_join`` on unaggregated rows, a third of which may be identical.

    AQE detects skew by compressed partition size, and duplicates compress to almost nothing, so an
    extra scan of the keys first counts the rows per hash bucket. A bucket with n times the average
    row count is split across n salts, and its part of ``lookup`` is replicated n times. This at
    most doubles a uniformly distributed lookup. To skip the scan, pass precomputed ``counts``: the
    keys with their row ``count``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    num_buckets = max(
        _MIN_BUCKETS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucket = F.pmod(
        F.xxhash64(*(F.col(key).cast("string") for key in keys)), num_buckets
    ).cast("int")
    counts = rows.select(*keys, F.lit(1).alias("count")) if counts is None else counts
    bucket_sizes = Counter(dict(counts.groupBy(bucket).sum("count").collect()))
    avg_size = max(1, bucket_sizes.total() // num_buckets)
    salts_by_bucket = [max(1, bucket_sizes[i] // avg_size) for i in range(num_buckets)]
    if max(salts_by_bucket) == 1:
        return skew_join(rows, lookup, keys, how, condition)
    num_salts = F.from_json(F.lit(str(salts_by_bucket)), "array<int>")[bucket]
    # Salt by partition ID: unlike a random number, it is stable across task retries.
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return skew_join(salted, replicated, [*keys, "_salt"], how, condition).drop("_salt")


def semi_join(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in ``lookup``. Null keys never match."""
    return skew_join(rows, _distinct_keys(lookup, keys), keys, "left_semi")


def anti_join(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key does not exist in ``lookup``. Null keys never match."""
    return skew_join(rows, _distinct_keys(lookup, keys), keys, "left_anti")


def flag_matches(
    rows: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key exists in ``lookup``. Null keys never match."""
    lookup_keys = _distinct_keys(lookup, [key]).withColumn(flag_col, F.lit(True))
    return skew_join(rows, lookup_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _distinct_keys(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup.select(*keys).distinct()
