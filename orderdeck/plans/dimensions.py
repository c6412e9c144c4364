"""The five dimensions of the star.

Customer and product members take *all* their attributes from one line: the
lowest ``OrderItemId`` of the member. Region and shipping-mode members are
classes of spellings (case and accents ignored) and get surrogate keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck import schema as S
from orderdeck.functions.dates import date_key
from orderdeck.operators.keys import number_members
from orderdeck.operators.spelling import column_lookup
from orderdeck.operators.versions import first_per_key


def dim_date(spark: SparkSession, start: dt.date = S.CALENDAR_START,
             end: dt.date = S.CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included."""
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("FullDate"))
    d = F.col("FullDate")
    weekday = F.weekday(d)
    return days.select(
        date_key(d).alias("DateKey"),
        d,
        F.year(d).cast("short").alias("Year_Num"),
        F.quarter(d).cast("byte").alias("Quarter_Num"),
        F.concat(F.lit("Q"), F.quarter(d)).alias("QuarterName"),
        F.month(d).cast("byte").alias("Month_Num"),
        F.date_format(d, "MMMM").alias("MonthName_Val"),
        F.date_format(d, "yyyy-MM").alias("YearMonth"),
        F.dayofmonth(d).cast("byte").alias("Day_Num"),
        weekday.cast("byte").alias("Weekday_Num"),
        F.date_format(d, "EEEE").alias("WeekdayName"),
        F.when(weekday.isin(5, 6), 1).otherwise(0).cast("byte").alias("IsWeekend"),
    )


def dim_customer(lines: DataFrame) -> DataFrame:
    """One row per non-null ``CustomerId``, attributes of its earliest line."""
    first = first_per_key(
        lines.select("CustomerId", "OrderItemId", *S.CUSTOMER_ATTRIBUTES)
             .where(F.col("CustomerId").isNotNull()),
        "CustomerId", "OrderItemId")
    return first.select("CustomerId", *S.CUSTOMER_ATTRIBUTES)


def dim_product(lines: DataFrame) -> DataFrame:
    """One row per non-null ``ProductCardId``, attributes of its earliest line."""
    first = first_per_key(
        lines.select("ProductCardId", "OrderItemId", *S.PRODUCT_ATTRIBUTES)
             .where(F.col("ProductCardId").isNotNull()),
        "ProductCardId", "OrderItemId")
    return first.select("ProductCardId", *S.PRODUCT_ATTRIBUTES)


def _fold(c: str) -> str:
    return f"{c}__fold"


def _canon(c: str) -> str:
    return f"{c}__canonical"


def region_members(lines: DataFrame, mapping: DataFrame):
    """Region members and the lookup from raw geography text to ``RegionKey``.

    Returns ``(members, lookup)``. ``members`` holds the five folded parts,
    their canonical spellings and ``RegionKey``; ``lookup`` maps every raw
    five-part tuple seen on the lines to its ``RegionKey``. Both are as small
    as the set of distinct geography tuples, never as large as the lines.
    """
    geo = S.GEO_COLUMNS
    tuples = lines.groupBy(*geo).agg(F.min("OrderItemId").alias("_first"))
    for c in geo:
        lk = column_lookup(mapping, c)
        tuples = tuples.join(lk, on=c, how="left")
    folds = [_fold(c) for c in geo]
    members = tuples.select(*folds, *[_canon(c) for c in geo]).distinct()
    members = number_members(members, [F.col(f).asc_nulls_first() for f in folds], "RegionKey")
    keyed = members.select(*[F.col(f).alias("_m_" + f) for f in folds], "RegionKey")
    cond = [tuples[f].eqNullSafe(keyed["_m_" + f]) for f in folds]
    lookup = tuples.join(keyed, cond).select(*geo, "RegionKey")
    return members, lookup


def dim_region_from(members: DataFrame) -> DataFrame:
    return members.select("RegionKey", *[F.col(_canon(c)).alias(c) for c in S.GEO_COLUMNS])


def shipping_members(mapping: DataFrame):
    """Shipping-mode members and the lookup from raw mode text to its key.

    Returns ``(dim_shipping, lookup)``. NULL modes form no member.
    """
    modes = (mapping.where(F.col("ColumnName") == "ShippingMode")
                    .select("Spelling", "Fold", "Canonical"))
    members = number_members(modes.select("Fold", "Canonical").distinct(),
                             [F.col("Fold")], "ShippingModeKey")
    dim = members.select("ShippingModeKey", F.col("Canonical").alias("ShippingMode"))
    lookup = (modes.join(members.select("Fold", "ShippingModeKey"), "Fold")
                   .select(F.col("Spelling").alias("ShippingMode"), "ShippingModeKey"))
    return dim, lookup
