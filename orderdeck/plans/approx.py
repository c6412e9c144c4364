"""Approximate and heavy-hitter measures for cheap dashboard tiles.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
Greenwald-Khanna summaries; both merge partial sketches across tasks, so
no group's rows ever meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.functions.dates import key_month, month_label
from orderdeck.operators.totals import attach_totals
from orderdeck.plans.star import Star

# Relative standard deviation of the distinct-customer sketch: 1%, so a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: a rank error of at most n / 10000.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_customers(star: Star) -> DataFrame:
    """Per order month, the approximate number of distinct customers."""
    return (star.fact.groupBy(key_month("OrderDateKey").alias("_ym"))
                .agg(F.approx_count_distinct("CustomerId", DISTINCT_RSD).cast("double")
                     .alias("ApproxCustomers"))
                .select(month_label("_ym").alias("YearMonth"), "ApproxCustomers")
                .orderBy("YearMonth"))


def approx_sales_quantiles(star: Star) -> DataFrame:
    """Per market: line count, approximate median and 90th percentile of sales."""
    lines = (star.fact.where(F.col("Sales").isNotNull()).select("RegionKey", "Sales")
                 .join(star.dim_region.select("RegionKey", "Market"), "RegionKey"))
    q = F.percentile_approx("Sales", [0.5, 0.9], QUANTILE_ACCURACY)
    return (lines.groupBy("Market")
                 .agg(F.count(F.lit(1)).alias("Lines"), q.alias("_q"))
                 .select("Market", "Lines", F.col("_q")[0].cast("double").alias("MedianSales"),
                         F.col("_q")[1].cast("double").alias("P90Sales"))
                 .orderBy("Market"))


def approx_top_products(star: Star, share: float = HEAVY_SHARE) -> DataFrame:
    """Products holding more than ``share`` of all fact lines.

    Line counts per product are exact: the aggregation combines on the map
    side (one partial count per product per task), which costs no more
    than a sketch and leaves no estimation error.
    """
    per = star.fact.groupBy("ProductCardId").agg(F.count(F.lit(1)).alias("_n"))
    total = star.fact.agg(F.count(F.lit(1)).alias("_all"))
    return (attach_totals(per, total)
            .where(F.col("_n") > F.col("_all") * F.lit(share))
            .select("ProductCardId", F.col("_n").cast("double").alias("ApproxLines"))
            .orderBy(F.desc("ApproxLines"), "ProductCardId"))
