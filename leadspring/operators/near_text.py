"""An exact similarity join on strings with a Levenshtein distance of at most 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadspring.operators.joins import skew_join
from leadspring.operators.rows import shared


def one_edit_join(
    left: DataFrame, right: DataFrame, scope: str, text: str
) -> DataFrame:
    """Join rows with the same ``scope`` whose ``text`` differs by at most one code point.

    The result has the remaining columns of both sides and the edit ``distance``, 0 or 1. Each
    distinct string is indexed by itself and by each of its single-character deletions. Two strings
    match if and only if they share an index key, either with the same position deleted or with one
    of them unmodified. The cost is therefore linear in the total string length and the output size,
    however large a scope is.
    """
    fingerprint = F.xxhash64(scope, text)
    left = shared(left.withColumn("_left", fingerprint))
    right = shared(right.withColumn("_right", fingerprint))
    within_one_edit = F.expr(
        "_left_gap = _right_gap OR _left_gap = 0 OR _right_gap = 0"
    )
    left_index = _build_deletion_index(left, scope, text, "_left")
    right_index = _build_deletion_index(right, scope, text, "_right")
    index_matches = left_index.join(right_index, "_filed_as").filter(within_one_edit)
    candidate_pairs = index_matches.select("_left", "_right").distinct()

    # Candidates were matched on hashes only, so compare the strings to rule out collisions.
    aliases = {scope: "_right_scope", text: "_right_text"}
    right_candidates = skew_join(
        right.withColumnsRenamed(aliases), candidate_pairs, "_right"
    )
    return (
        skew_join(
            left,
            right_candidates,
            "_left",
            condition=F.col(scope) == F.col("_right_scope"),
        )
        .withColumn("distance", F.levenshtein(text, "_right_text", threshold=1))
        .filter("distance >= 0")
        .drop("_left", "_right", *aliases, *aliases.values())
    )


def _build_deletion_index(
    df: DataFrame, scope: str, text: str, fingerprint_col: str
) -> DataFrame:
    """Return one row per string and 1-based deletion position; position 0 means no deletion.

    The index key is the XOR of one hash per (position, character) pair. Deleting a character keeps
    the hashes before it and shifts the characters after it left by one position, so all keys can be
    derived from two running XORs over the characters.
    """
    position_col = f"{fingerprint_col}_gap"
    characters = F.array_prepend(
        F.array_remove(F.split(text, ""), ""), F.lit(None).cast("string")
    )
    char_hash, shifted_hash = (
        F.when(
            F.col(position_col) > 0,
            F.xxhash64(F.col(position_col) - shift, "_character"),
        ).otherwise(0)
        for shift in (0, 1)
    )
    text_window = Window.partitionBy(fingerprint_col, "_check")
    prefix_window = text_window.orderBy(position_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_correction = (
        F.bit_xor(char_hash.bitwiseXOR(shifted_hash))
        .over(prefix_window)
        .bitwiseXOR(char_hash)
    )
    variant_hash = F.when(
        F.col(position_col) == 0, F.bit_xor(char_hash).over(text_window)
    )
    variant_hash = variant_hash.otherwise(
        prefix_correction.bitwiseXOR(F.bit_xor(shifted_hash).over(text_window))
    )
    return (
        df.select(scope, text, fingerprint_col)
        .distinct()
        .repartition(fingerprint_col)
        .select(
            fingerprint_col,
            text,
            F.xxhash64(scope).alias("_scope"),
            F.hash(text).alias("_check"),
        )
        .select("*", F.posexplode(characters).alias(position_col, "_character"))
        .select(
            variant_hash.bitwiseXOR(F.col("_scope")).alias("_filed_as"),
            position_col,
            fingerprint_col,
        )
    )
