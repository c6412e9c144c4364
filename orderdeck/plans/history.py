"""Histories over time: customer attribute periods, product prices, extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdeck import schema as S
from orderdeck.functions.dates import parse_us_datetime
from orderdeck.operators.positions import global_positions
from orderdeck.plans.lines import ORDER_TS


def fact_lines(prepared: DataFrame) -> DataFrame:
    """Prepared latest versions that load into the fact, with all their text."""
    return prepared.where(F.col("Reason").isNull())


def _attribute_changes(lines: DataFrame, attrs: list[str]) -> DataFrame:
    """Each customer's first line, and the lines whose ``attrs`` differ from the line before.

    Lines are compared within a month of a customer, which spreads a customer
    with a large share of all lines over many tasks. What a month begins with
    is then compared with what the customer's month before ended with.
    """
    now = F.struct(*attrs)
    lines = lines.withColumn("_month", F.year(ORDER_TS) * 12 + F.month(ORDER_TS))
    in_month = Window.partitionBy("CustomerId", "_month").orderBy(ORDER_TS, "OrderItemId")
    inside = (lines.withColumn("_before", F.lag(now).over(in_month))
                   .where(F.col("_before").isNotNull() & ~now.eqNullSafe(F.col("_before")))
                   .select("CustomerId", ORDER_TS, "OrderItemId", *attrs))
    at = F.struct(ORDER_TS, "OrderItemId")
    months = lines.groupBy("CustomerId", "_month").agg(
        F.min(at).alias("_at"), F.min_by(now, at).alias("_first"), F.max_by(now, at).alias("_last"))
    by_month = Window.partitionBy("CustomerId").orderBy("_month")
    borders = (months.withColumn("_before", F.lag("_last").over(by_month))
                     .where(~F.col("_first").eqNullSafe(F.col("_before")))
                     .select("CustomerId", "_at.*", "_first.*"))
    return inside.unionByName(borders)


def customer_history(prepared: DataFrame) -> DataFrame:
    """Periods of unchanged customer attributes (slowly changing dimension).

    A period starts at the lines of :func:`_attribute_changes`. Periods are
    numbered over a global order, as one customer may have very many.
    """
    attrs = S.CUSTOMER_ATTRIBUTES
    starts = _attribute_changes(fact_lines(prepared).select("CustomerId", ORDER_TS, "OrderItemId", *attrs), attrs)
    starts = starts.withColumnRenamed(ORDER_TS, "ValidFrom")
    numbered = global_positions(starts, [F.col("CustomerId"), F.col("ValidFrom"),
                                         F.col("OrderItemId")], "_p")
    firsts = numbered.groupBy("CustomerId").agg(F.min("_p").alias("_p0"))
    nxt = numbered.select((F.col("_p") - 1).alias("_p"), F.col("CustomerId").alias("_next_c"),
                          F.col("ValidFrom").alias("_next_from"))
    out = (numbered.join(firsts, "CustomerId")
                   .join(nxt, "_p", "left")
                   .withColumn("_same_next", F.col("_next_c").eqNullSafe(F.col("CustomerId"))))
    valid_to = F.when(F.col("_same_next"), F.col("_next_from"))
    return out.select(
        "CustomerId", (F.col("_p") - F.col("_p0") + 1).cast("int").alias("Version"), *attrs,
        F.col("ValidFrom").cast("timestamp").alias("ValidFrom"),
        valid_to.cast("timestamp").alias("ValidTo"),
        (~F.col("_same_next")).alias("IsCurrent"))


def product_price_history(prepared: DataFrame) -> DataFrame:
    """Each price a product sold at, when it was first and last seen, and usage."""
    lines = fact_lines(prepared)
    return (lines.groupBy("ProductCardId", "ProductPrice")
                 .agg(F.min(ORDER_TS).cast("timestamp").alias("FirstSeen"),
                      F.max(ORDER_TS).cast("timestamp").alias("LastSeen"),
                      F.count(F.lit(1)).alias("LineCount"),
                      F.sum("OrderItemQuantity").alias("UnitsSold"))
                 .orderBy("ProductCardId", "FirstSeen"))


LATE_ARRIVAL_DAYS = 30


def extract_arrival_lag(order_lines: DataFrame) -> DataFrame:
    """Per extract file: rows, new lines, corrections and late arrivals."""
    rows = order_lines.select("extract_file", "extracted_at", "OrderItemId",
                              parse_us_datetime("OrderDate").cast("date").alias("_od"))
    # One row per file and line first: the shuffle by line serves both steps.
    tagged = rows.withColumn("_first", F.min("extracted_at").over(Window.partitionBy("OrderItemId")))
    earlier = F.col("_first") < F.col("extracted_at")
    late = F.datediff(F.col("extracted_at").cast("date"), F.col("_od")) > LATE_ARRIVAL_DAYS
    per_line = (tagged.groupBy("extract_file", "OrderItemId")
                      .agg(F.count(F.lit(1)).alias("_rows"), F.bool_or(~earlier).alias("_new"),
                           F.bool_or(earlier).alias("_again"), F.bool_or(late).alias("_late"), F.min("_od").alias("_od")))
    return (per_line.groupBy("extract_file")
                  .agg(F.sum("_rows").alias("Rows"),
                       F.count_if("_new").alias("NewLines"),
                       F.count_if("_again").alias("Corrections"),
                       F.count_if("_late").alias("LateArrivals"),
                       F.min("_od").alias("OldestOrderDate"))
                  .orderBy("extract_file"))
