from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest

from leadspring.rules import DEFAULT_RULES, threshold_to_micro_credits, parse_threshold


@pytest.mark.parametrize(
    ("text", "threshold"),
    [(None, 60), ("", 60), ("  ", 60), ("0", 0), (" 250.5 ", 250.5), ("1e12", 1e12)],
)
def test_parse_threshold_handles_numeric_and_blank_input(text, threshold):
    assert parse_threshold(text) == threshold


def test_parse_threshold_rejects_non_numeric_input():
    with pytest.raises(ValueError, match="must be a number"):
        parse_threshold("60 credits")


@pytest.mark.parametrize(
    ("threshold", "limit"),
    [
        (60, 60_000_000),
        (8.2, 8_200_000),
        (0.0000015, 1),
        (-0.0000015, -2),
        (1e300, 2**63 - 1),
    ],
)
def test_threshold_to_micro_credits_avoids_floating_point_error(threshold, limit):
    assert threshold_to_micro_credits(threshold) == limit


@pytest.mark.parametrize(
    "fault",
    [
        {"as_of": datetime(2026, 5, 18)},
        {"until": datetime(2026, 5, 18)},
        {"threshold": float("nan")},
        {"lookback_days": 0},
        {"capabilities": (("edit", "same"), ("upscale", "same"))},
        {"capabilities": (("edit", "two words"),)},
        {"capabilities": (("edit", "user"),)},
    ],
)
def test_invalid_rules_are_rejected(fault):
    with pytest.raises(ValueError):
        replace(DEFAULT_RULES, **fault)


def test_run_id_matches_only_for_equivalent_rules():
    non_utc_as_of = DEFAULT_RULES.as_of.astimezone(timezone(timedelta(hours=5)))
    bounded_rules = replace(DEFAULT_RULES, until=DEFAULT_RULES.as_of)
    assert (
        replace(
            bounded_rules, as_of=non_utc_as_of, until=non_utc_as_of, threshold=60
        ).run_id
        == bounded_rules.run_id
    )
    assert replace(DEFAULT_RULES, threshold=61).run_id != DEFAULT_RULES.run_id
