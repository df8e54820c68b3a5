"""Turn metered product usage into outreach leads, on Apache Spark."""

from leadspring.rules import DEFAULT_RULES, OutreachRules

__all__ = ["DEFAULT_RULES", "OutreachRules"]
