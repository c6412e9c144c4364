"""The ten dashboard reports over the star.

Each takes a :class:`~orderdeck.plans.star.Star` and returns a DataFrame.
Every order status counts, cancelled lines included. Money stays decimal
through every sum; ratios are doubles. Where a report joins a dimension
only to label its groups, the fact is reduced by the dimension key first,
so the join sees one row per member instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.functions.dates import key_month, month_label
from orderdeck.functions.ratios import percent
from orderdeck.operators.positions import ntile_over
from orderdeck.plans.star import Star

TOP_N = 20
# Type of a money total: sums of decimal(12,2) widen to decimal(22,2).
MONEY_SUM = "decimal(22,2)"


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Per order month: sales, profit and distinct orders."""
    per_month = (fact.select(key_month("OrderDateKey").alias("_ym"),
                             "Sales", "OrderProfitPerOrder", "OrderId")
                     .groupBy("_ym")
                     .agg(F.sum("Sales").alias("TotalSales"),
                          F.sum("OrderProfitPerOrder").alias("TotalProfit"),
                          F.countDistinct("OrderId").alias("OrderCount")))
    return per_month.select(month_label("_ym").alias("YearMonth"), "TotalSales", "TotalProfit",
                            "OrderCount")


def sales_by_month(star: Star) -> DataFrame:
    """Sales, profit and distinct orders per order month, oldest first."""
    return monthly_totals(star.fact).orderBy("YearMonth")


def late_deliveries(star: Star) -> DataFrame:
    """Lines, late lines and late share per delivery status, most lines first."""
    out = (star.fact.groupBy("DeliveryStatus")
               .agg(F.count(F.lit(1)).alias("OrderLineCount"),
                    F.coalesce(F.sum("IsLateDelivery"), F.lit(0)).cast("long").alias("LateCount")))
    return (out.withColumn("LateDeliveryPct", percent("LateCount", "OrderLineCount"))
               .orderBy(F.desc("OrderLineCount"), F.asc_nulls_first("DeliveryStatus")))


def avg_shipping_days(star: Star) -> DataFrame:
    """Mean actual, scheduled and over-schedule days per shipping mode."""
    per_key = (star.fact.groupBy("ShippingModeKey")
                   .agg(F.avg("DaysForShippingReal").alias("AvgActualShippingDays"),
                        F.avg("DaysForShipmentScheduled").alias("AvgScheduledShippingDays"),
                        F.avg(F.col("DaysForShippingReal") - F.col("DaysForShipmentScheduled"))
                         .alias("AvgDaysOverSchedule")))
    return (per_key.join(star.dim_shipping, "ShippingModeKey")
                   .select("ShippingMode", "AvgActualShippingDays",
                           "AvgScheduledShippingDays", "AvgDaysOverSchedule")
                   .orderBy(F.desc_nulls_last("AvgActualShippingDays"), "ShippingMode"))


def top_customers(star: Star, n: int = TOP_N) -> DataFrame:
    """The ``n`` customers with the highest sales, ties sharing a rank.

    The top ``n`` are cut first (a distributed top-k) and ranked after:
    a prefix of the sales order carries the same ranks as the full list.
    """
    totals = (star.fact.groupBy("CustomerId")
                  .agg(F.sum("Sales").alias("TotalSales"),
                       F.sum("OrderProfitPerOrder").alias("TotalProfit")))
    top = totals.orderBy(F.desc_nulls_last("TotalSales"), F.asc("CustomerId")).limit(n)
    ranked = top.withColumn(
        "SalesRank", F.rank().over(Window.orderBy(F.desc_nulls_last("TotalSales"))).cast("int"))
    customers = star.dim_customer.select(
        "CustomerId",
        F.concat(F.col("CustomerFname"), F.lit(" "), F.col("CustomerLname")).alias("CustomerName"),
        "CustomerSegment")
    return (ranked.join(customers, "CustomerId")
                  .select("CustomerId", "CustomerName", "CustomerSegment",
                          "TotalSales", "TotalProfit", "SalesRank")
                  .orderBy("SalesRank", "CustomerId"))


def top_products(star: Star, n: int = TOP_N) -> DataFrame:
    """The ``n`` products with the highest sales, numbered without ties."""
    totals = (star.fact.groupBy("ProductCardId")
                  .agg(F.sum("Sales").alias("TotalSales"),
                       F.sum("OrderItemQuantity").alias("TotalUnitsSold")))
    order = [F.desc_nulls_last("TotalSales"), F.asc("ProductCardId")]
    top = totals.orderBy(*order).limit(n)
    numbered = top.withColumn("SalesRowNum", F.row_number().over(Window.orderBy(*order)).cast("int"))
    products = star.dim_product.select("ProductCardId", "ProductName", "CategoryName")
    return (numbered.join(products, "ProductCardId")
                    .select("ProductCardId", "ProductName", "CategoryName",
                            "TotalSales", "TotalUnitsSold", "SalesRowNum")
                    .orderBy("SalesRowNum"))


def profit_by_region(star: Star) -> DataFrame:
    """Totals, distinct orders and margin per market and order region."""
    regions = star.dim_region.select("RegionKey", "Market", "OrderRegion")
    out = (star.fact.select("RegionKey", "Sales", "OrderProfitPerOrder", "OrderId")
               .join(regions, "RegionKey")
               .groupBy("Market", "OrderRegion")
               .agg(F.sum("Sales").alias("TotalSales"),
                    F.sum("OrderProfitPerOrder").alias("TotalProfit"),
                    F.countDistinct("OrderId").alias("OrderCount")))
    return (out.withColumn("ProfitMarginPct", percent("TotalProfit", "TotalSales"))
               .orderBy(F.desc_nulls_last("TotalProfit"), "Market", "OrderRegion"))


def product_totals(fact: DataFrame) -> DataFrame:
    """Per product: sales, profit and units (reduced before any label join)."""
    return (fact.groupBy("ProductCardId")
                .agg(F.sum("Sales").alias("TotalSales"),
                     F.sum("OrderProfitPerOrder").alias("TotalProfit"),
                     F.sum("OrderItemQuantity").alias("TotalUnitsSold")))


def sales_by_category(star: Star) -> DataFrame:
    """Sales, profit and units per category and department name."""
    labelled = product_totals(star.fact).join(
        star.dim_product.select("ProductCardId", "CategoryName", "DepartmentName"), "ProductCardId")
    return (labelled.groupBy("CategoryName", "DepartmentName")
                    .agg(F.sum("TotalSales").cast(MONEY_SUM).alias("TotalSales"),
                         F.sum("TotalProfit").cast(MONEY_SUM).alias("TotalProfit"),
                         F.sum("TotalUnitsSold").alias("TotalUnitsSold"))
                    .orderBy(F.desc_nulls_last("TotalSales"), "CategoryName", "DepartmentName"))


def running_sales(star: Star) -> DataFrame:
    """Monthly sales and their running total (one row per month)."""
    months = monthly_totals(star.fact).select("YearMonth", F.col("TotalSales").alias("MonthSales"))
    w = Window.orderBy("YearMonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (months.withColumn("RunningTotalSales", F.sum("MonthSales").over(w).cast(MONEY_SUM))
                  .orderBy("YearMonth"))


def sales_growth(star: Star) -> DataFrame:
    """Growth against the month 1 and 12 *rows* earlier."""
    months = monthly_totals(star.fact).select("YearMonth", F.col("TotalSales").alias("MonthSales"))
    w = Window.orderBy("YearMonth")
    out = (months.withColumn("PriorMonthSales", F.lag("MonthSales", 1).over(w))
                 .withColumn("SameMonthPriorYearSales", F.lag("MonthSales", 12).over(w)))
    return (out.withColumn("MoMGrowthPct", percent(F.col("MonthSales") - F.col("PriorMonthSales"),
                                                  "PriorMonthSales"))
               .withColumn("YoYGrowthPct", percent(F.col("MonthSales") - F.col("SameMonthPriorYearSales"),
                                                  "SameMonthPriorYearSales"))
               .orderBy("YearMonth"))


def product_velocity(star: Star) -> DataFrame:
    """Products in four equal-count groups by units sold, fastest first."""
    units = (star.fact.groupBy("ProductCardId")
                 .agg(F.sum("OrderItemQuantity").alias("TotalUnitsSold")))
    bucketed = ntile_over(units, [F.desc_nulls_last("TotalUnitsSold"), F.asc("ProductCardId")],
                          4, "VelocityQuartile")
    segment = (F.when(F.col("VelocityQuartile") == 1, "Fast-moving")
                .when(F.col("VelocityQuartile") == 4, "Slow-moving")
                .otherwise("Moderate"))
    return (bucketed.join(star.dim_product.select("ProductCardId", "ProductName"), "ProductCardId")
                    .select("ProductCardId", "ProductName", "TotalUnitsSold",
                            "VelocityQuartile", segment.alias("VelocitySegment"))
                    .orderBy("VelocityQuartile", F.desc_nulls_last("TotalUnitsSold"), "ProductCardId"))


REPORTS = {
    "sales_by_month": sales_by_month,
    "late_deliveries": late_deliveries,
    "avg_shipping_days": avg_shipping_days,
    "top_customers": top_customers,
    "top_products": top_products,
    "profit_by_region": profit_by_region,
    "sales_by_category": sales_by_category,
    "running_sales": running_sales,
    "sales_growth": sales_growth,
    "product_velocity": product_velocity,
}
