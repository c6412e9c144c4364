"""Numbering the rows of each group in order, whatever the sizes of the groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

_LOCAL_BITS = 33  # monotonically_increasing_id holds the partition above these


def sorted_groups(rows: DataFrame, group: str, order: list[Column]) -> tuple[DataFrame, DataFrame]:
    """Store ``rows`` sorted by group and ``order``, cut into tasks anywhere, also inside a group.

    Returns the stored rows and a small table with one row for each group
    and task it touches; :func:`with_places` puts them together. A null group
    is a group. Rows that are equal in ``order`` may come in any order.
    """
    by = [F.col(group).asc_nulls_first(), *order]
    stored = persist_table(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()),
                           fresh_location(rows.sparkSession, "sorted-groups"))
    spans = stored.groupBy(F.col(group).alias("_group"), F.shiftright("_row", _LOCAL_BITS).alias("_task")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    own = Window.partitionBy("_group")
    earlier = own.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    return stored, spans.withColumns({"_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)), "group_rows": F.sum("_rows").over(own)}).drop("_rows")


def with_places(stored: DataFrame, spans: DataFrame, group: str) -> DataFrame:
    """Add ``place`` (from 0 in each group) and the other columns of ``spans``, such as ``group_rows``."""
    here = F.col(group).eqNullSafe(F.col("_group")) & (F.shiftright("_row", _LOCAL_BITS) == F.col("_task"))
    return (stored.join(spans, here).withColumn("place", F.col("_before") + F.col("_row") - F.col("_first"))
                  .drop("_group", "_task", "_first", "_before", "_row"))
