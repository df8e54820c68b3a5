"""Strict parsers for JSON text and its values that return null on invalid input.

``from_json`` is too lenient for a data feed: it accepts single quotes, accepts a single object as
an array and ignores anything after the first value. Here the text is parsed as the first of two
array elements. The second, a sentinel containing the text's hash, is reached only if the text was
exactly one complete value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadspring.functions import ColumnOrName, as_column

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[Tt]\d\d:\d\d(:\d\d([.,]\d+)?)?([Zz]|[+-]\d\d(:?\d\d)?)\z"
)
_MINUTE_PREFIX_LENGTH = len("2000-01-01T00:00")

# The parser rejects numbers over 1,000 digits and field names over 50,000 characters.
_LONG_DIGITS, _LONG_NAME = 300, 50_000
_STRING_CHAR_PATTERN = r'[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}'
# The groups capture what to keep: a long name's quotes, any other string, a number's first digits.
_OVERSIZED_TOKEN_PATTERN = (
    rf'(")(?:{_STRING_CHAR_PATTERN}){{{_LONG_NAME},}}+(")(?=\s*+:)'
    r'|("(?:[^"\\]++|\\.)*+"?)'
    rf"|(\d{{{_LONG_DIGITS}}})\d++"
)


def parse_json_object(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse ``text`` into a struct of string ``fields``; null unless exactly one JSON object."""
    return _parse_with_sentinel(
        text, _struct_ddl(fields), "%s", lambda pair: F.get(pair, 1)
    )


def parse_json_array(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse ``text`` into an array of structs; null unless exactly one JSON array of objects."""

    def get_sentinel(pair: Column) -> Column:
        has_only_objects = F.forall(F.get(pair, 0), lambda item: item.isNotNull())
        return F.when(has_only_objects, F.get(F.get(pair, 1), 0))

    return _parse_with_sentinel(
        text, f"array<{_struct_ddl(fields)}>", "[%s]", get_sentinel
    )


def unwrap_value(text: ColumnOrName, field: str, value: ColumnOrName) -> Column:
    """Return a JSON field's ``value``, unwrapping it if it is an object with a ``value`` key.

    The raw ``text`` is needed to distinguish such an object from a string that looks like one.
    """
    value = as_column(value)
    nested_value = F.get_json_object(
        _truncate_oversized_tokens(text), f"$.{field}.value"
    )
    return F.coalesce(F.when(value.startswith("{"), nested_value), value)


def whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer; return null for non-numeric text, fractions and overflow."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def iso_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp; return null if it is invalid or has no time zone."""
    text = as_column(text)
    separator_pos = _MINUTE_PREFIX_LENGTH + 1
    has_seconds = F.substring(text, separator_pos, 1) == ":"
    with_seconds = F.when(has_seconds, text).otherwise(
        F.overlay(text, F.lit(":00"), separator_pos, 0)
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.translate(with_seconds, "tz,", "TZ.").try_cast("timestamp"),
    )


def _truncate_oversized_tokens(text: ColumnOrName) -> Column:
    """Truncate oversized numbers and field names without changing whether the JSON is valid."""
    text = as_column(text)
    num_bytes = F.octet_length(text)
    has_long_number = (num_bytes > _LONG_DIGITS) & text.rlike(rf"\d{{{_LONG_DIGITS}}}")
    truncated = F.regexp_replace(text, _OVERSIZED_TOKEN_PATTERN, "$1$2$3$4")
    return F.when((num_bytes > _LONG_NAME) | has_long_number, truncated).otherwise(text)


def _struct_ddl(fields: Sequence[str]) -> str:
    return (
        f"struct<{', '.join(f'{name}: string' for name in (*fields, _SENTINEL_FIELD))}>"
    )


def _parse_with_sentinel(
    text: ColumnOrName,
    schema: str,
    sentinel_format: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    sentinel = F.xxhash64(text).cast("string")
    prefix, suffix = sentinel_format.split("%s")
    trailer = F.lit(f',{prefix}{{"{_SENTINEL_FIELD}":'), sentinel, F.lit(f"}}{suffix}]")
    wrapped_json = F.concat(F.lit("["), _truncate_oversized_tokens(text), *trailer)

    def extract_if_valid(pair: Column) -> Column:
        return F.when(
            (F.size(pair) == 2) & (get_sentinel(pair)[_SENTINEL_FIELD] == sentinel),
            F.get(pair, 0),
        )

    # The single-element transform binds the parsed pair to a variable, so it is parsed only once.
    return F.transform(
        F.array(F.from_json(wrapped_json, f"array<{schema}>", _STRICT)),
        extract_if_valid,
    )[0]
