"""Picking one row per key.

The helpers use ``row_number`` over a window partitioned by the key and keep
row 1. Catalyst turns that into a ``WindowGroupLimit`` on both sides of the
shuffle, so each map task keeps one row per key before anything moves: a key
holding a third of the data still ships one row per task. That takes a sort of
the whole input before the shuffle, which helpers for long tables avoid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.sources.storage import persist_table

SENT_IDS = 4_000_000  # ids that every task may be given, about 200 MB


def _pick(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pick", F.row_number().over(w))
              .where(F.col("_pick") == 1)
              .drop("_pick"))


def latest_per_key(df: DataFrame, keys: str | list[str], version: str) -> DataFrame:
    """Per key, the row with the greatest ``version`` (NULL versions last)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick(df, keys, [F.col(version).desc_nulls_last()])


def first_per_key(df: DataFrame, keys: str | list[str], order: str) -> DataFrame:
    """Per key, the whole row with the smallest ``order`` value.

    Rows that differ in ``order`` alone are first reduced to one by hashing,
    so only the few different rows of a key are sorted.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    different = df.groupBy(*[c for c in df.columns if c != order]).agg(F.min(order).alias(order))
    return _pick(different.select(df.columns), keys, [F.col(order).asc_nulls_last()])


def latest_line_versions(order_lines: DataFrame) -> DataFrame:
    """Per ``OrderItemId``, the version from the newest extract.

    Rows that agree on ``OrderItemId`` and ``extracted_at`` are copies, so
    whichever survives is the same line. A line has few versions, so all rows
    are moved first and sorted once, in the small parts that the shuffle makes.
    """
    return latest_per_key(order_lines.repartition("OrderItemId"), "OrderItemId", "extracted_at")


def latest_of_repeated(order_lines: DataFrame, location: str) -> DataFrame:
    """The rows of :func:`latest_line_versions`, moving only lines that have several.

    Most lines are never corrected. The ids of those with several rows are
    stored at ``location`` and sent to every task, so all other rows stay where
    they are read. If there are more than ``SENT_IDS``, all rows are moved.
    """
    repeated = persist_table(order_lines.groupBy("OrderItemId").count().where("count > 1").select("OrderItemId"), location)
    count = repeated.count()
    if count == 0:
        return order_lines
    if count > SENT_IDS:
        return latest_line_versions(order_lines)
    known = F.broadcast(repeated)
    # Rows without an id equal no id, but are versions of one line all the same.
    several = order_lines.join(known, "OrderItemId", "left_semi").unionByName(order_lines.where("OrderItemId is null"))
    single = order_lines.where("OrderItemId is not null").join(known, "OrderItemId", "left_anti")
    return single.unionByName(latest_line_versions(several))
