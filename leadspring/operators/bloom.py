"""A blocked Bloom filter stored as a table, so that it never has to fit on a single machine.

The filter is a sequence of 64-bit words, stored in order as rows of ``shard`` and ``words``. An id
maps to word ``xxhash64(id) mod size``, and sets the bits indexed by the seven lowest 6-bit groups
of ``xxhash64(id, 1)``. Because all of an id's bits are in one word, probing takes a single
equi-join. At 20 bits per id, the false positive rate is about 1 in 500.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspring.functions import floor_div
from leadspring.operators.joins import skew_join

_BITS_PER_ID = 20
_NUM_HASHES = 7
_MIN_WORDS = 8
_WORDS_PER_SHARD = 4096
_MAX_BROADCAST_WORDS = 2**20


def build_bloom_filter(ids: DataFrame, column: str, capacity: int) -> DataFrame:
    """Build a Bloom filter of ``ids``, sized for ``capacity`` distinct values."""
    size = max(_MIN_WORDS, capacity * _BITS_PER_ID // 64)
    bit_masks = ids.select(_word_index(column, size), _bit_mask(column).alias("word"))
    zero_words = ids.sparkSession.range(size).select("id", F.lit(0))
    sorted_words = F.sort_array(F.collect_list(F.struct("word_no", "word")))
    return (
        bit_masks.union(zero_words)
        .groupBy("word_no")
        .agg(F.bit_or("word").alias("word"))
        .groupBy(floor_div("word_no", _WORDS_PER_SHARD).alias("shard"))
        .agg(sorted_words["word"].alias("words"))
    )


def probe_bloom_filter(
    rows: DataFrame, column: str, bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true for every id in the filter and for rare false positives."""
    size = bloom_filter.agg(F.sum(F.size("words"))).first()[0]
    words = bloom_filter.select(
        "shard", F.posexplode("words").alias("place", "word")
    ).select(
        (F.col("shard") * _WORDS_PER_SHARD + F.col("place")).alias("word_no"), "word"
    )
    missing_bits = _bit_mask(column).bitwiseAND(F.bitwise_not("word"))
    joined = skew_join(rows.select("*", _word_index(column, size)), words, "word_no")
    return joined.select(*rows.columns, (missing_bits == 0).alias(flag_column))


def sift(
    rows: DataFrame,
    column: str,
    ids: DataFrame,
    size: int = _MAX_BROADCAST_WORDS,
    among: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate matches for ``ids`` and non-matches, without shuffling ``rows``.

    Only the candidates then need an exact join. Null is treated as a regular id. The filter is
    broadcast, so it is capped at ``size`` words regardless of the number of ids. At five ids per
    word, the false positive rate is about 1%. A fuller filter has more false positives, but never
    false negatives. For a fixed ``size``, a candidate for a subset of ``ids`` is also a candidate
    for the full set. Rows that do not satisfy the ``among`` predicate are returned as non-matches.
    """
    # Cast to the same type, because equal numbers of different widths hash differently.
    cast_ids = ids.select(
        F.col(column).try_cast(rows.schema[column].dataType).alias(column)
    )
    bit_masks = cast_ids.groupBy(_word_index(column, size)).agg(
        F.bit_or(_bit_mask(column))
    )
    words = F.broadcast(bit_masks.toDF("_word_no", "_word"))
    missing_bits = _bit_mask(column).bitwiseAND(F.bitwise_not("_word"))
    is_candidate = (_word_index(column, size) == F.col("_word_no")) & (
        missing_bits == 0
    )
    if among is not None:
        is_candidate &= among
    return rows.join(words, is_candidate, "left_semi"), rows.join(
        words, is_candidate, "left_anti"
    )


def drop_duplicate_rows(rows: DataFrame, column: str) -> DataFrame:
    """Deduplicate like ``distinct``, optimized for ids that rarely repeat.

    For rows the Bloom filter identifies as unique, only the id column is shuffled.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("_rows"))
    possible_duplicates, unique_rows = sift(rows, column, counts.filter("_rows > 1"))
    return unique_rows.unionByName(possible_duplicates.distinct())


def _word_index(column: str, size: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(size)).alias("word_no")


def _bit_mask(column: str) -> Column:
    id_hash = F.xxhash64(column, F.lit(1))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(id_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_NUM_HASHES)
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
