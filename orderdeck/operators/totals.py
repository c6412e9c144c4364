"""Joining one-row aggregates without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    Each column becomes a scalar subquery: Spark computes the aggregate
    once and uses its value like a literal, so no join is planned
    (subqueries over the same aggregate are merged by the optimizer).
    """
    for name in totals.columns:
        df = df.withColumn(name, totals.select(name).scalar())
    return df
