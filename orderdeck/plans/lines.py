"""Preparing staged order lines for the star.

The load works on *latest versions*: per ``OrderItemId`` the row from the
newest extract. Parsed dates and the first reason a line cannot load are
added as columns, so dimensions, fact and rejects all read one prepared
table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdeck import schema as S
from orderdeck.functions.dates import date_key, parse_us_datetime
from orderdeck.operators.versions import latest_line_versions

ORDER_TS = "OrderTimestamp"
SHIP_TS = "ShipTimestamp"


def with_date_keys(lines: DataFrame) -> DataFrame:
    """Add the parsed order and ship timestamps and their yyyymmdd keys."""
    return (lines.withColumn(ORDER_TS, parse_us_datetime("OrderDate"))
                 .withColumn(SHIP_TS, parse_us_datetime("ShippingDate"))
                 .withColumn("OrderDateKey", date_key(ORDER_TS))
                 .withColumn("ShipDateKey", date_key(SHIP_TS)))


def reject_reason(start: dt.date = S.CALENDAR_START, end: dt.date = S.CALENDAR_END) -> Column:
    """The first reason a prepared line cannot become a fact line, or NULL."""
    lo = int(start.strftime("%Y%m%d"))
    hi = int(end.strftime("%Y%m%d"))
    geo_missing = F.lit(False)
    for c in S.GEO_COLUMNS:
        geo_missing = geo_missing | F.col(c).isNull()

    def outside(key: str) -> Column:
        return (F.col(key) < lo) | (F.col(key) > hi)

    return (F.when(F.col("CustomerId").isNull(), "customer")
             .when(F.col("ProductCardId").isNull(), "product")
             .when(F.col("ShippingMode").isNull(), "mode")
             .when(geo_missing, "geography")
             .when(F.col("OrderDateKey").isNull(), "order_date")
             .when(F.col("ShipDateKey").isNull(), "ship_date")
             .when(outside("OrderDateKey") | outside("ShipDateKey"), "calendar")
             .when(F.col("OrderId").isNull(), "order"))


def prepare_lines(order_lines: DataFrame, start: dt.date = S.CALENDAR_START,
                  end: dt.date = S.CALENDAR_END) -> DataFrame:
    """Latest line versions with parsed dates and a ``Reason`` column."""
    return with_reasons(latest_line_versions(order_lines), start, end)


def with_reasons(latest: DataFrame, start: dt.date = S.CALENDAR_START,
                 end: dt.date = S.CALENDAR_END) -> DataFrame:
    """Add parsed dates and a ``Reason`` column to the latest line versions."""
    return with_date_keys(latest).withColumn("Reason", reject_reason(start, end))
