"""Business rules that determine outreach eligibility."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

MICRO_PER_CREDIT = 1_000_000
DEFAULT_THRESHOLD = 60.0
PAID_PLANS = ("starter", "team", "enterprise")
# No usage was recorded before this time, so earlier days must not be treated as inactive.
METERED_SINCE = datetime(2026, 3, 2, tzinfo=UTC)

# Metered capabilities with dedicated columns, as (name, column prefix) pairs.
CAPABILITIES = (
    ("edit", "edit"),
    ("imageToVideo", "i2v"),
    ("outpaint", "outpaint"),
    ("generate", "generate"),
    ("removeObject", "removeobj"),
    ("removeBackground", "removebg"),
    ("upscale", "upscale"),
    ("textToVideo", "t2v"),
    ("vectorize", "vectorize"),
)

# Substrings that identify staff or test email addresses.
EXCLUDED_EMAIL_PARTS = ("@internal.example", "@staff.example", "+test")

_RESERVED_PREFIXES = ("user", "other", "workspace_total")
_MAX_LONG = 2**63 - 1


def parse_threshold(text: str | None) -> float:
    """Parse a user-supplied threshold, returning the default if it is unset or blank."""
    if text is None or not text.strip():
        return DEFAULT_THRESHOLD
    try:
        return float(text)
    except ValueError:
        raise ValueError(f"the threshold must be a number, not {text!r}") from None


def threshold_to_micro_credits(threshold: float) -> int:
    """Convert ``threshold`` credits to micro-credits, rounded down and clamped to fit a long.

    Comparing integer sums with this limit is exact, whereas a floating-point total could fall on
    either side of the threshold depending on the order of addition.
    """
    limit = math.floor(Decimal(str(threshold)) * MICRO_PER_CREDIT)
    return max(-_MAX_LONG, min(_MAX_LONG, limit))


@dataclass(frozen=True)
class OutreachRules:
    """Configuration for a single outreach run.

    Attributes:
        as_of: Timezone-aware run timestamp. Queries never read the system clock.
        threshold: Credits that a workspace must exceed within the lookback window.
        lookback_days: Length of the lookback window, in 24-hour periods.
        until: Optional exclusive end of the window. Set it when ``as_of`` is in the past, so
            that later usage does not leak in.
        plan: Name of the free plan, matched case-insensitively.
        created_since: Workspaces created before this date are excluded.
        excluded_email_parts: Email addresses containing any of these substrings are excluded.
        capabilities: Pairs of an exact capability name and its column prefix.
    """

    as_of: datetime
    threshold: float = DEFAULT_THRESHOLD
    lookback_days: int = 7
    until: datetime | None = None
    plan: str = "basic"
    created_since: date = date(2026, 3, 23)
    excluded_email_parts: tuple[str, ...] = EXCLUDED_EMAIL_PARTS
    capabilities: tuple[tuple[str, str], ...] = CAPABILITIES

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None or (self.until and self.until.tzinfo is None):
            raise ValueError("as_of and until need a time zone")
        if not math.isfinite(self.threshold):
            raise ValueError(f"the threshold must be finite, not {self.threshold}")
        if self.lookback_days < 1:
            raise ValueError("the look-back must be at least one day")
        prefixes = [*_RESERVED_PREFIXES, *(prefix for _, prefix in self.capabilities)]
        if len(set(prefixes)) < len(prefixes) or not all(
            map(str.isidentifier, prefixes)
        ):
            raise ValueError(
                f"prefixes must be distinct identifiers other than {_RESERVED_PREFIXES}"
            )
        object.__setattr__(self, "as_of", self.as_of.astimezone(UTC))
        object.__setattr__(self, "until", self.until and self.until.astimezone(UTC))
        object.__setattr__(self, "threshold", float(self.threshold))

    @property
    def lookback(self) -> timedelta:
        return timedelta(days=self.lookback_days)

    @property
    def window_start(self) -> datetime:
        return self.as_of - self.lookback

    @property
    def midnight(self) -> datetime:
        """The start of the UTC day of the run."""
        return self.as_of.replace(hour=0, minute=0, second=0, microsecond=0)

    @property
    def limit(self) -> int:
        """The threshold in micro-credits."""
        return threshold_to_micro_credits(self.threshold)

    @property
    def capability_names(self) -> list[str]:
        return [name for name, _ in self.capabilities]

    @property
    def run_id(self) -> str:
        """A deterministic ID that is unique to this run and stable across retries."""
        digest = hashlib.sha256(repr(self).encode()).hexdigest()[:12]
        return f"{self.as_of:%Y%m%dT%H%M%SZ}-{digest}"


# Jobs called without rules use this fixed run time so their results are reproducible.
# The CLI uses the current time instead.
DEFAULT_RULES = OutreachRules(as_of=datetime(2026, 5, 18, 9, tzinfo=UTC))
