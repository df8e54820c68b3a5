"""Document column expressions and helpers for joining annotations back to input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspring.sources.scratch import materialize, checkpoint_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Keys with more rows than this are treated as hot and split across tasks.
_HOT_KEY_THRESHOLD = 10_000
# Cap on broadcast hot keys. Any key left out has less than 1 / _MAX_HOT_KEYS of all rows.
_MAX_HOT_KEYS = 50_000


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def word_count() -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Build a non-null join key shared by rows with the same id and text."""
    doc_id = F.col("doc_id").cast("long")
    doc_hash = F.xxhash64(doc_id, "text")
    return F.struct(F.coalesce(doc_id, F.lit(0)).alias("id"), doc_hash.alias("mark"))


def hash_range_bucket(rows: DataFrame, hash_col: Column) -> Column:
    """Bucket a 64-bit hash by leading bits into ordered ranges, about one per shuffle partition."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.shiftright(hash_col, 64 - num_partitions.bit_length())


class AnnotatedRows:
    """Input rows left-joined with the annotations computed by an operator.

    Operators work on narrow tables so that text is shuffled at most once, in this join.
    ``annotations`` must have at most one row per ``key``. Its other columns are accessed by
    subscript, are null for unmatched rows, and never collide with the columns of ``rows``.

    Adaptive query execution cannot split a hot key if ``occurrence`` follows the join. Operators
    that use it pass ``counts``, the row count (``repeats``) per ``key``, so hot keys can be salted.
    """

    def __init__(
        self,
        rows: DataFrame,
        annotations: DataFrame,
        key: Column,
        counts: DataFrame | None = None,
    ) -> None:
        self._helpers = [
            _unique_column_name(rows, name)
            for name in ("key", "facts", "part", "before")
        ]
        self._key, self._facts, salt_col, offset_col = self._helpers
        packed = annotations.select("key", F.struct(*annotations.drop("key").columns))
        packed = packed.toDF(self._key, self._facts)
        # Casting in the join condition would prevent ``occurrence`` from reusing its partitioning.
        keyed = rows.withColumn(self._key, key.cast(annotations.schema["key"].dataType))
        self._joined_on = [self._key]
        self._before = F.lit(0)
        if counts is not None and (hot_keys := _find_hot_keys(counts)) is not None:
            keyed, offsets = _split_hot_keys(
                keyed, hot_keys.toDF(self._key), salt_col, offset_col
            )
            packed = packed.join(offsets, self._key, "left").fillna(
                0, [salt_col, offset_col]
            )
            self._joined_on = [self._key, salt_col]
            self._before = F.col(offset_col)
        self._rows = keyed.join(packed, self._joined_on, "left")

    def __getitem__(self, name: str) -> Column:
        return F.col(self._facts)[name]

    @property
    def occurrence(self) -> Column:
        """Zero-based row number within each key."""
        window = Window.partitionBy(*self._joined_on).orderBy(*self._joined_on)
        return self._before + F.row_number().over(window) - 1

    def add(self, *annotation_names: str, **columns: Column) -> DataFrame:
        """Return the input rows with the named annotations and extra columns added."""
        new_columns = {name: self[name] for name in annotation_names} | columns
        return self._without_helpers(self._rows.withColumns(new_columns))

    def keep(self, condition: Column) -> DataFrame:
        """Filter the input rows by ``condition``, returning only their original columns."""
        flagged = self._rows.withColumn(self._facts, condition)
        return self._without_helpers(flagged.filter(self._facts))

    def repeat(self, num_copies: Column) -> DataFrame:
        """Repeat each input row ``num_copies`` times, returning only its original columns."""
        with_counts = self._rows.withColumn(self._facts, num_copies.cast("int"))
        exploded = F.explode(F.array_repeat(F.lit(0), F.col(self._facts)))
        return self._without_helpers(with_counts.withColumn(self._key, exploded))

    def _without_helpers(self, rows: DataFrame) -> DataFrame:
        return rows.drop(*self._helpers)


def _find_hot_keys(counts: DataFrame) -> DataFrame | None:
    hot_keys = counts.filter(F.col("repeats") > _HOT_KEY_THRESHOLD)
    if not hot_keys.count():
        return None
    return materialize(
        hot_keys.orderBy(F.desc("repeats")).limit(_MAX_HOT_KEYS).select("key")
    )


def _split_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, salt_col: str, offset_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the salted rows and the starting row offset of each (hot key, salt) pair.

    Duplicate rows differ only in location, so the partition id serves as the salt. Hot-key rows
    are checkpointed with their salt because a second scan might partition them differently.
    """
    [key], hot_keys = hot_keys.columns, F.broadcast(hot_keys)
    hot_rows = checkpoint_rows(
        rows.join(hot_keys, key, "semi").withColumn(salt_col, F.spark_partition_id())
    )
    other_rows = rows.join(hot_keys, key, "anti").withColumn(salt_col, F.lit(0))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy(salt_col)) - F.col(
        "count"
    )
    offsets = (
        hot_rows.groupBy(key, salt_col)
        .count()
        .select(key, salt_col, offset.alias(offset_col))
    )
    return other_rows.union(hot_rows), offsets


def _unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name
