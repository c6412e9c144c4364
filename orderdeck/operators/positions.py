"""Global positions and equal-count buckets without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. :func:`global_positions` instead range-partitions the rows on the sort
order, numbers rows inside each partition, and adds the row counts of all
earlier partitions (a table with one row per partition). Every step is
distributed; only the per-partition counts are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.operators.totals import attach_totals
from orderdeck.session import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_positions(df: DataFrame, order: list[Column], name: str = "Position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key). The rows
    are checkpointed to the shared folder once (an action), so retried
    tasks and later reads see the same positions.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # The range bounds come from a sample of the input, and the input's
    # order inside a task can differ between two evaluations after a
    # shuffle. The tagged rows are therefore checkpointed once, so the
    # per-partition counts and the rows they offset come from the same
    # evaluation.
    tagged = (ranged.withColumn("_mid", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
                    .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS))
                    .checkpoint())
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per range partition.
    return (tagged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                  .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
                  .drop("_mid", "_part", "_local", "_offset"))


def equal_count_bucket(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based position, as ``ntile`` assigns it.

    With ``q = total div buckets`` and ``r = total mod buckets`` the first
    ``r`` buckets hold ``q + 1`` rows and the rest ``q``.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return (F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
             .otherwise(r + F.floor((position - 1 - big) / q) + 1)).cast("int")


def ntile_over(df: DataFrame, order: list[Column], buckets: int, name: str) -> DataFrame:
    """``ntile(buckets)`` over the whole table, computed without one big task."""
    positioned = global_positions(df, order, "_pos")
    total = positioned.agg(F.count(F.lit(1)).alias("_total"))
    return (attach_totals(positioned, total)
                      .withColumn(name, equal_count_bucket(F.col("_pos"), F.col("_total"), buckets))
                      .drop("_pos", "_total"))
