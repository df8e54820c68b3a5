"""Reference SQL queries that define the expected output of the jobs.

A job whose result can be expressed in SQL has a ``<job>.sql`` file next to its module. The query
targets DuckDB, assumes the default rules and favours clarity over scalability; the tests compare
the job's output against it. Other files define shared subqueries, or the exact values used to
validate an estimate. Within a query, ``{{name}}`` expands to the query in ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_expected_sql(name: str) -> str:
    statement = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_expected_sql(match[1])})", statement
    )
