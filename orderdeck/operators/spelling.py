"""Merging spellings that differ only in case or accents.

For each text column the distinct spellings are gathered first (a partial
aggregation, so each map task ships one row per spelling it saw), folded
with :func:`orderdeck.functions.text.fold_spelling`, and grouped into
classes. The canonical spelling of a class is the one on the lowest
``OrderItemId``. The result is a small lookup table (one row per distinct
spelling) that later joins back to the lines by exact string equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.functions.text import fold_spelling


def spelling_map(lines: DataFrame, columns: list[str], id_col: str = "OrderItemId") -> DataFrame:
    """One row per (ColumnName, Spelling) of ``columns`` over ``lines``.

    Columns: ColumnName, Spelling, Fold, Canonical, FirstId (lowest id with
    this exact spelling), Lines (rows with it), Variants (exact spellings
    in its class), ClassLines (rows in its class).
    """
    long = (lines.select(id_col, *columns)
                 .unpivot([id_col], columns, "ColumnName", "Spelling")
                 .where(F.col("Spelling").isNotNull()))
    spellings = (long.groupBy("ColumnName", "Spelling")
                     .agg(F.min(id_col).alias("FirstId"),
                          F.count(F.lit(1)).alias("Lines"))
                     .withColumn("Fold", fold_spelling("Spelling")))
    cls = Window.partitionBy("ColumnName", "Fold")
    first = cls.orderBy("FirstId", "Spelling").rowsBetween(Window.unboundedPreceding,
                                                           Window.unboundedFollowing)
    return (spellings.withColumn("Canonical", F.first("Spelling").over(first))
                     .withColumn("Variants", F.count(F.lit(1)).over(cls))
                     .withColumn("ClassLines", F.sum("Lines").over(cls)))


def column_lookup(mapping: DataFrame, column: str) -> DataFrame:
    """The rows of a spelling map for one column: Spelling -> Fold, Canonical."""
    return (mapping.where(F.col("ColumnName") == column)
                   .select(F.col("Spelling").alias(column),
                           F.col("Fold").alias(f"{column}__fold"),
                           F.col("Canonical").alias(f"{column}__canonical")))
