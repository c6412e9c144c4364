"""Standing in for wide rows when they are compared or counted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_flags(columns: list[str]) -> Column:
    """A bigint whose bit ``i`` is set where ``columns[i]`` is NULL (at most 63 columns)."""
    if len(columns) > 63:
        raise ValueError("a bigint has room for 63 columns")
    bits = [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, c in enumerate(columns)]
    return reduce(Column.bitwiseOR, bits)


def row_digest(columns: list[str]) -> Column:
    """128 bits that are equal for rows equal in all ``columns``, NULL equal to NULL.

    Spark's hashes skip NULLs, so the digest covers which columns are NULL too.
    """
    nulls = null_flags(columns)
    return F.struct(F.xxhash64(nulls, *columns).alias("h1"), F.xxhash64(F.lit(1), nulls, *columns).alias("h2"))
