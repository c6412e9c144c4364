"""Lines, orders and late deliveries per order day, from the stream.

A line counts once, by its first version with a readable order date, in the
day of that date, and only if that version's extract was cut at most 30 days
after the end of the day. Spark drops what it knows of a day, and versions
that still arrive for it, once newer extracts are past that limit. Versions
that come too late are logged apart: a line that begins with one never counts,
whatever later versions say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderdeck.functions.dates import parse_us_datetime
from orderdeck.streaming.line_state import read_log, start_log

LATE_LIMIT_DAYS = 30
FIRST_VERSIONS = "OrderItemId long, OrderDay date, extracted_at timestamp, OrderId long, LateDeliveryRisk int"


def _dated_versions(lines: DataFrame) -> DataFrame:
    """Versions with a readable order date, in the columns of ``FIRST_VERSIONS``, and their time of order."""
    return (lines.withColumn("_ordered", parse_us_datetime("OrderDate")).where(F.col("_ordered").isNotNull() & F.col("OrderItemId").isNotNull())
                 .select("OrderItemId", F.to_date("_ordered").alias("OrderDay"), F.col("extracted_at").cast("timestamp").alias("extracted_at"), "OrderId",
                         F.col("LateDeliveryRisk").cast("int").alias("LateDeliveryRisk"), F.col("_ordered").cast("timestamp").alias("_ordered")))


def _timely(limit_days: int) -> Column:
    return F.col("extracted_at") <= F.date_add("OrderDay", limit_days + 1).cast("timestamp")


def first_versions(lines: DataFrame, limit_days: int = LATE_LIMIT_DAYS) -> DataFrame:
    """A stream of each line's first timely version in each day its order date names, and of all versions that are late."""
    versions = _dated_versions(lines)
    late = versions.where(~_timely(limit_days)).drop("_ordered")
    events = (versions.select("OrderItemId", "OrderDay",
                              # An order date after its extract must not make other days late.
                              F.least("_ordered", "extracted_at").alias("_event"),
                              F.struct("extracted_at", "OrderId", "LateDeliveryRisk").alias("_version"), F.current_timestamp().alias("_arrived"))
                      # A day more than the limit, for extracts whose files come in several batches.
                      .withWatermark("_event", f"{limit_days + 1} days"))
    first = (events.groupBy(F.window("_event", "1 day"), "OrderItemId", "OrderDay")
                   .agg(F.min("_version").alias("_first"), F.min("_arrived").alias("_from"), F.max("_arrived").alias("_to"))
                   .where("_from = _to")  # the first batch that brings the line
                   .select("OrderItemId", "OrderDay", "_first.*"))
    return first.unionByName(late)


def start_day_counts(lines: DataFrame, path: str, checkpoint: str):
    """Log the first version of every line, and late ones, in ``path``."""
    return start_log(first_versions(lines), path, checkpoint)


def day_counts(spark: SparkSession, path: str, limit_days: int = LATE_LIMIT_DAYS) -> DataFrame:
    """Per order day: counted lines, distinct orders and late deliveries, from the log in ``path``."""
    order = Window.partitionBy("OrderItemId").orderBy("extracted_at", "OrderDay")
    first = read_log(spark, path, FIRST_VERSIONS).withColumn("_n", F.row_number().over(order)).where("_n = 1")
    return (first.where(_timely(limit_days)).groupBy("OrderDay")
                  .agg(F.count(F.lit(1)).alias("Lines"),
                       F.countDistinct("OrderId").alias("Orders"),
                       F.count_if(F.col("LateDeliveryRisk") == 1).alias("LateDeliveries"))
                  .orderBy("OrderDay"))
