"""Looking up rows by a key that a large share of them may have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 1_000_000  # rows of one key that may meet in one join task


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark expects ``table`` to be small enough to broadcast."""
    limit = table.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def join_spread(rows: DataFrame, lookup: DataFrame, keys: list[str], hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``lookup`` has for each key.

    A small lookup is left to Spark, which broadcasts it. With a larger one,
    keys that have more than ``hot_rows`` rows are joined apart: their lookup
    rows are broadcast, at most one for every ``hot_rows`` rows, so that the
    rows stay spread over tasks instead of meeting in one.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, keys)
    hot = rows.groupBy(keys).count().where(F.col("count") > hot_rows).select(keys)
    known = lookup.join(F.broadcast(hot), keys)
    return rows.join(F.broadcast(hot), keys, "left_anti").join(lookup, keys).unionByName(rows.join(F.broadcast(known), keys))
