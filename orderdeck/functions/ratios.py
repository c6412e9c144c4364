"""Percentages that never divide by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def ratio(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))

