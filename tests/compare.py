"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["order_lines", "line_logistics", "stock_levels", "supply_partners", "order_csv", "events"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def _key(row):
    return tuple((k, round(x, 6) if k == "f" and x is not None and not math.isnan(x) else
                  (x if x is not None else "")) if True else None
                 for k, x in (_norm(v) for v in row))


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both are equal as multisets (doubles within ``rel``), else a message."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} != {len(right)}"

    def sort_key(row):
        return tuple(str(_norm(v)[1]) if not isinstance(v, float) else f"{v:.6g}" for v in row)

    a = sorted(left, key=sort_key)
    b = sorted(right, key=sort_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if x is not None or y is not None:
                    return f"null mismatch: {ra} vs {rb}"
                continue
            if isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"value mismatch: {ra} vs {rb}"
            elif _norm(x)[1] != _norm(y)[1]:
                return f"value mismatch: {ra} vs {rb}"
    return None
