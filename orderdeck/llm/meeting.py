"""Letting every two rows of a group meet in a task of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_tasks(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Deal the rows of each ``key`` into tasks of at most about ``2 * most`` rows.

    Adds ``part`` (a row's share of its group), ``part_a`` and ``part_b``.
    A group of up to ``most`` rows is one task. A larger one is cut into
    shares by ``spread`` (a column of evenly spread longs), and each two
    shares are a task of their own, so any two rows of a group share exactly
    one task, if rows of the same share count only where ``part_a`` equals
    ``part_b``. Rows of a large group are copied once per share; pairs
    themselves are never rows.
    """
    large = (rows.groupBy(key).count().where(F.col("count") > most)
                 .select(key, F.ceil(F.col("count") / most).cast("int").alias("parts")))
    return (rows.join(large, key, "left")
                .withColumn("parts", F.coalesce("parts", F.lit(1)))
                .withColumn("part", F.pmod("spread", F.col("parts")).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .withColumns({"part_a": F.least("part", "other"), "part_b": F.greatest("part", "other")})
                .drop("parts", "other"))
