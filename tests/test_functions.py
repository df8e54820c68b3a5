"""Tests for column expressions. All emails, phone numbers and malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

from leadspring.functions import explode_range, floor_div, sql_text
from leadspring.functions.contacts import (
    crm_email_key,
    normalize_email,
    normalize_phone,
    normalize_key,
)
from leadspring.functions.credits import to_credits, total_credits
from leadspring.functions.strict_json import (
    iso_instant,
    parse_json_object,
    parse_json_array,
    unwrap_value,
    whole_number,
)
from leadspring.functions.times import (
    DAY,
    MICROSECOND,
    as_utc,
    first_period_from,
    period_no,
    shift_timestamp,
    utc_date,
    utc_hour,
    utc_week_start,
)
from tests.compare import column
from tests.tables import NOW, make_df


def assert_maps(spark, expression, cases: dict, data_type: str = "string") -> None:
    """Assert that ``expression`` over column ``x`` maps each key in ``cases`` to its value."""
    input_df = make_df(spark, f"x {data_type}", ((value,) for value in cases))
    actual = column(input_df.select(expression.alias("y")), "y")
    assert dict(zip(cases, actual, strict=True)) == cases


def test_crm_email_key_lowercases_without_trimming(spark):
    cases = {
        "ÉVA@A.example": "éva@a.example",
        " a@b ": " a@b ",
        " ": " ",
        "": None,
        None: None,
    }
    assert_maps(spark, crm_email_key("x"), cases)


def test_normalize_key_trims_only_spaces(spark):
    assert_maps(
        spark, normalize_key("x"), {" A@b ": "a@b", "\ta@b": "\ta@b", " ": None}
    )


def test_normalize_email_requires_local_part_and_domain(spark):
    cases = {" Ann+x+y@B.example ": "ann@b.example", "a@b+c": "a@b+c", "a+@b": "a@b"}
    invalid = dict.fromkeys(["+x@b", "@b", "a@", "a@b@c", "a+x@b@c", "ab", "", None])
    assert_maps(spark, normalize_email("x"), cases | invalid)


def test_normalize_phone_strips_formatting_and_rejects_placeholders(spark):
    cases = {
        "+1 (555) 010-0": "15550100",
        "٣07": "07",
        "000-000": None,
        "n/a": None,
        None: None,
    }
    assert_maps(spark, normalize_phone("x"), cases)


def test_to_credits_returns_correctly_rounded_quotient(spark):
    assert_maps(
        spark, to_credits("x"), {123_456_789: 123.456789, -1: -1e-6, None: None}, "long"
    )


def test_total_credits_does_not_overflow_beyond_64_bits(spark):
    df = make_df(spark, "micro_credits long", [(2**62,)] * 4)
    assert df.agg(total_credits()).first()[0] == 2**64 / 1e6


def test_sql_text_round_trips_special_characters(spark):
    strings = ["", "it's", "back\\", "\\'; --", "${env:HOME}", "é\n\\u0041%_"]
    assert list(spark.range(1).selectExpr(*map(sql_text, strings)).first()) == strings


def test_floor_div_is_exact_and_rounds_down(spark):
    cases = {number: number // 7 for number in (-8, -7, -1, 0, 6, 7, 2**62 + 5)}
    assert_maps(spark, floor_div("x", 7), cases, "long")


def test_explode_range_skips_reversed_and_null_bounds(spark):
    ranges_df = make_df(spark, "low int, high int", [(1, 3), (5, 5), (9, 8), (None, 1)])
    assert column(ranges_df.select(explode_range("low", "high").alias("n")), "n") == [
        1,
        2,
        3,
        5,
    ]


def test_parse_json_object_accepts_exactly_one_object(spark):
    valid = {
        '{"a": "1"}': "1",
        ' {"b": [{"a": 2}], "a": 3}\n': "3",
        '{"a": "\\u00e9\\n"}': "é\n",
    }
    assert_maps(spark, parse_json_object("x", ["a"])["a"], valid)
    invalid = [
        "",
        "null",
        "7",
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
        '{"a": 1,}',
        None,
    ]
    invalid += [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1},{"_seal": 1}]',
    ]
    is_parsed = parse_json_object("x", ["a"]).isNotNull()
    assert_maps(spark, is_parsed, {"{}": True} | dict.fromkeys(invalid, False))


def test_parse_json_array_accepts_exactly_one_array_of_objects(spark):
    valid = {"[]": [], '[{"a": 1}, {}]': ["1", None]}
    invalid = [
        '{"a": 1}',
        "[1]",
        "[null]",
        '[{"a": 1}, 2]',
        "[[]]",
        '[{"a": 1}',
        "[] []",
        "null",
        None,
    ]
    assert_maps(
        spark, parse_json_array("x", ["a"])["a"], valid | dict.fromkeys(invalid)
    )


def test_unwrap_value_only_unwraps_value_objects(spark):
    cases = {
        '{"value":"12"}': "12",
        "12": "12",
        '{"other":1}': '{"other":1}',
        "null": None,
    }
    cases |= {
        json.dumps(text): text for text in ('{"value":"7"}', '{"value":"7"} junk')
    }
    lines = {f'{{"a":{value}}}': expected for value, expected in cases.items()}
    assert_maps(
        spark, unwrap_value("x", "a", parse_json_object("x", ["a"])["a"]), lines
    )


def test_oversized_numbers_and_field_names_do_not_affect_json_validity(spark):
    digits, name = "9" * 1200, "n" * 60_000
    valid = [
        f'"b": {digits}',
        f'"b": [-{digits}.{digits}e{digits}]',
        f'"{name}\\"": {{}}',
    ]
    invalid = [f'"b": 0{digits}', f'"{name}\\x": 1', f'"{name}\n": 1', f'"{name}']
    cases = dict.fromkeys(valid, digits) | dict.fromkeys(invalid)
    lines = {f'{{{field}, "a": "{digits}"}}': value for field, value in cases.items()}
    assert_maps(spark, parse_json_object("x", ["a"])["a"], lines)


def test_whole_number_accepts_only_64_bit_integers(spark):
    valid = {str(number): number for number in (0, -5, 2**63 - 1, -(2**63))}
    invalid = [str(2**63), "1.5", "1e3", "ten", " 1", "1\n", "", None]
    assert_maps(spark, whole_number("x"), valid | dict.fromkeys(invalid))


def test_iso_instant_requires_time_zone_and_valid_date(spark):
    time_strings = [
        "09:00:00Z",
        "09:00Z",
        "11:00:00+02:00",
        "03:30:00.000-0530",
        "10:00:00+01",
    ]
    valid = {f"2026-05-18T{time}": NOW for time in time_strings}
    valid["2026-05-18T09:00:00,000001Z"] = NOW + MICROSECOND
    invalid = [
        "2026-05-18T09:00:00",
        "2026-02-30T00:00:00Z",
        "2026-05-18T25:00:00Z",
        "now",
        "",
        None,
    ]
    assert_maps(spark, iso_instant("x"), valid | dict.fromkeys(invalid))


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    monday = datetime(2026, 5, 18, tzinfo=UTC)
    before = monday - MICROSECOND
    for expression, expected_monday, expected_before in [
        (utc_date("x"), monday.date(), date(2026, 5, 17)),
        (utc_week_start("x"), monday.date(), date(2026, 5, 11)),
        (utc_hour("x"), monday, datetime(2026, 5, 17, 23, tzinfo=UTC)),
    ]:
        assert_maps(
            spark,
            expression,
            {monday: expected_monday, before: expected_before},
            "timestamp",
        )
    assert_maps(spark, as_utc("x"), {datetime(2026, 5, 18): monday}, "timestamp_ntz")


def test_shift_timestamp_adds_24_hours_across_dst_transition(spark):
    before_dst = datetime(2026, 3, 7, 12, tzinfo=UTC)
    assert_maps(
        spark, shift_timestamp("x", DAY), {before_dst: before_dst + DAY}, "timestamp"
    )


def test_period_start_is_inclusive(spark):
    timestamps = (NOW - MICROSECOND, NOW, NOW + MICROSECOND)
    for period_fn, expected in (
        (period_no, (-1, 0, 0)),
        (first_period_from, (0, 0, 1)),
    ):
        cases = dict(zip(timestamps, expected, strict=True))
        assert_maps(spark, period_fn("x", DAY, NOW), cases, "timestamp")
