"""Surrogate keys for dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.operators.positions import global_positions


def number_members(members: DataFrame, order: list, name: str) -> DataFrame:
    """Number distinct dimension members 1..n in ``order`` (a total order).

    The numbering runs over the members only, never over fact rows, and is
    distributed (range partitions plus per-partition offsets), so a
    dimension of any size is numbered without a single-partition window.
    """
    return global_positions(members, list(order), name).withColumn(name, F.col(name).cast("int"))

