"""Reference SQL kept beside the jobs as their own check.

Each ``sql/<job>.sql`` file states, in plain SQL over the raw tables, what
one job returns.  ``reference_sql()`` maps job names to that text; the test
suite runs it in DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
