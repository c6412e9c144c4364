"""Plain-SQL statements of what the jobs return, for checking them.

Each ``<job>.sql`` file in this folder is the body of one statement; it is
appended to ``star_tables.sql``, which builds the star of ``order_lines``
as common table expressions. The SQL is written for DuckDB over the raw
tables registered as views under their own names, so a job's output can
be compared with an independent engine on the same input.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PREFIX = "star_tables"


def expected_names() -> list[str]:
    """Jobs whose result has a plain-SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _PREFIX)


def expected_sql(name: str) -> str:
    """The full plain-SQL statement of job ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    prefix = (_HERE / f"{_PREFIX}.sql").read_text()
    if not body.lstrip().startswith(","):
        body = ", _body_marker AS (SELECT 1)\n" + body
    return prefix.rstrip() + "\n" + body
