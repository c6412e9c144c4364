"""Orders on their way: what was open on each day, and what was known when freight was booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.functions.dates import key_to_date
from orderdeck.operators.asof import as_of
from orderdeck.plans.star import Star


def status_when_booked(order_lines: DataFrame, line_logistics: DataFrame) -> DataFrame:
    """Each freight record with the order and delivery status known when it was booked, and the latest status.

    The status comes from the last version of the line extracted up to that
    moment. It is null if there was none yet, or if the line is unknown.
    """
    versions = order_lines.select("OrderItemId", "extracted_at", "OrderStatus", "DeliveryStatus")
    records = line_logistics.select("OrderItemId", "RecordedAt", "ShippingCost")
    found = as_of(records, versions, "OrderItemId", at="RecordedAt", since="extracted_at", latest=["OrderStatus"])
    return found.select(
        "OrderItemId", F.col("RecordedAt").cast("timestamp").alias("RecordedAt"), "ShippingCost",
        F.col("version.extracted_at").cast("timestamp").alias("KnownSince"), F.col("version.OrderStatus").alias("StatusWhenBooked"),
        F.col("version.DeliveryStatus").alias("DeliveryWhenBooked"), F.col("latest.OrderStatus").alias("LatestStatus"))


def _open_periods(lines: DataFrame) -> DataFrame:
    """Stretches of days on which an order has an open line, without overlaps."""
    # Few order dates per order are left before rows of an order meet.
    starts = lines.groupBy("OrderId", "OrderDateKey").agg(F.max("ShipDateKey").alias("ShipDateKey"))
    by_day = Window.partitionBy("OrderId").orderBy("OrderDateKey")
    until = F.max("ShipDateKey").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = starts.withColumn("_until", until).withColumn("_new", (F.col("_until").isNull() | (F.col("OrderDateKey") > F.col("_until"))).cast("int"))
    return (begins.withColumn("_period", F.sum("_new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
                  .groupBy("OrderId", "_period").agg(F.min("OrderDateKey").alias("OrderDateKey"), F.max("ShipDateKey").alias("ShipDateKey")))


def _changes(periods: DataFrame, **amounts) -> DataFrame:
    """What a day adds to what is open: periods that begin, less those that end."""
    ends = F.explode(F.array(F.struct(F.col("OrderDateKey").alias("DateKey"), F.lit(1).alias("sign")),
                             F.struct(F.col("ShipDateKey").alias("DateKey"), F.lit(-1).alias("sign"))))
    rows = periods.select("*", ends.alias("end"))
    return rows.groupBy("end.DateKey").agg(*[F.sum(amount * F.col("end.sign")).alias(name) for name, amount in amounts.items()])


def open_orders_by_day(star: Star) -> DataFrame:
    """Lines, orders and sales placed but not yet shipped, on every day of the calendar.

    A line is open from its order date until the day before its ship date.
    Only the days on which lines become open or stop being so are counted; a
    running sum over the calendar gives the rest.
    """
    lines = star.fact.where("ShipDateKey > OrderDateKey").select("OrderId", "OrderDateKey", "ShipDateKey", F.coalesce("Sales", F.lit(0)).alias("Sales"))
    by_line = _changes(lines, lines=F.lit(1), sales=F.col("Sales"))
    by_order = _changes(_open_periods(lines), orders=F.lit(1))
    # One row per calendar day.
    upto = Window.orderBy("DateKey").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name, kind: F.coalesce(F.sum(name).over(upto), F.lit(0)).cast(kind)
    return (star.dim_date.select("DateKey").join(by_line, "DateKey", "left").join(by_order, "DateKey", "left")
                .select(key_to_date("DateKey").alias("Day"), total("lines", "long").alias("OpenLines"), total("orders", "long").alias("OpenOrders"),
                        total("sales", "decimal(22,2)").alias("OpenSales"))
                .orderBy("Day"))
