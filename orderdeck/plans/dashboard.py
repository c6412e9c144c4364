"""Dashboard measures beyond the ten reports.

Headline tiles, trends, breakdowns, logistics and stock views. As in the
reports, the fact is reduced by a dimension key before a dimension is
joined only for labels,
and shares are computed against one-row totals or small per-group totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderdeck import schema as S
from orderdeck.functions.dates import (key_month, key_to_date, key_year, key_year_month, month_index,
                                       month_label)
from orderdeck.functions.ratios import percent, ratio
from orderdeck.functions.text import fold_spelling, fold_text
from orderdeck.operators.spread import join_spread
from orderdeck.operators.totals import attach_totals
from orderdeck.operators.versions import latest_per_key
from orderdeck.plans.reports import MONEY_SUM, monthly_totals
from orderdeck.plans.star import Star



def _late() -> Column:
    return F.col("IsLateDelivery") == 1


def _over_schedule() -> Column:
    return F.col("DaysForShippingReal") - F.col("DaysForShipmentScheduled")


def _lines() -> Column:
    return F.count(F.lit(1))


def executive_kpis(star: Star) -> DataFrame:
    """One row: sales, profit, margin, orders, mean delivery days, late share."""
    out = star.fact.agg(
        F.sum("Sales").alias("TotalSales"),
        F.sum("OrderProfitPerOrder").alias("TotalProfit"),
        F.countDistinct("OrderId").alias("OrderCount"),
        F.avg("DeliveryDays").alias("AvgDeliveryDays"),
        F.count_if(_late()).alias("_late"), _lines().alias("_lines"))
    return out.select("TotalSales", "TotalProfit",
                      percent("TotalProfit", "TotalSales").alias("ProfitMarginPct"),
                      "OrderCount", "AvgDeliveryDays",
                      percent("_late", "_lines").alias("LatePct"))


def delivery_time_trend(star: Star) -> DataFrame:
    """Per order month: lines, mean actual and scheduled days, late share."""
    out = (star.fact.groupBy(key_month("OrderDateKey").alias("_ym"))
               .agg(_lines().alias("OrderLineCount"),
                    F.avg("DaysForShippingReal").alias("AvgActualShippingDays"),
                    F.avg("DaysForShipmentScheduled").alias("AvgScheduledShippingDays"),
                    F.count_if(_late()).alias("_late")))
    return (out.select(month_label("_ym").alias("YearMonth"), "OrderLineCount", "AvgActualShippingDays",
                       "AvgScheduledShippingDays",
                       percent("_late", "OrderLineCount").alias("LateDeliveryPct"))
               .orderBy("YearMonth"))


def profit_margin_trend(star: Star) -> DataFrame:
    """Per order month: margin and its change in points from the previous month."""
    months = monthly_totals(star.fact).select("YearMonth", "TotalSales", "TotalProfit")
    margin = months.withColumn("ProfitMarginPct", percent("TotalProfit", "TotalSales"))
    prev = F.lag("ProfitMarginPct", 1).over(Window.orderBy("YearMonth"))
    return (margin.withColumn("MarginChangePts", F.col("ProfitMarginPct") - prev)
                  .orderBy("YearMonth"))


def order_status_breakdown(star: Star) -> DataFrame:
    """Lines, orders, sales and share of lines per order status."""
    per = (star.fact.groupBy("OrderStatus")
               .agg(_lines().alias("OrderLineCount"),
                    F.countDistinct("OrderId").alias("OrderCount"),
                    F.sum("Sales").alias("TotalSales")))
    total = star.fact.agg(_lines().alias("_all"))
    return (attach_totals(per, total)
            .select("OrderStatus", "OrderLineCount", "OrderCount", "TotalSales",
                    percent("OrderLineCount", "_all").alias("LineSharePct"))
            .orderBy(F.desc("OrderLineCount"), "OrderStatus"))


def shipping_mode_efficiency(star: Star) -> DataFrame:
    """Shipping modes ranked by on-time share, with mean days over schedule."""
    per = (star.fact.groupBy("ShippingModeKey")
               .agg(_lines().alias("OrderLineCount"),
                    F.count_if(F.col("IsLateDelivery") == 0).alias("_on_time"),
                    F.count("IsLateDelivery").alias("_flagged"),
                    F.avg(_over_schedule()).alias("AvgDaysOverSchedule")))
    out = (per.join(star.dim_shipping, "ShippingModeKey")
              .withColumn("OnTimePct", percent("_on_time", "_flagged")))
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("OnTimePct"))).cast("int")
    return (out.select("ShippingMode", "OrderLineCount", "OnTimePct", "AvgDaysOverSchedule",
                       rank.alias("EfficiencyRank"))
               .orderBy("EfficiencyRank", "ShippingMode"))


def _with_region(star: Star, fact: DataFrame | None = None) -> DataFrame:
    fact = star.fact if fact is None else fact
    return fact.join(star.dim_region, "RegionKey")


def regional_sales(star: Star) -> DataFrame:
    """Sales, profit, orders and margin at every geography level.

    The fact is reduced to one row per region and order. One ``rollup`` over
    the five parts then gives every level's paths in a single aggregation;
    ``grouping_id`` names the level.
    """
    geo = S.GEO_COLUMNS
    orders = (star.fact.groupBy("RegionKey", "OrderId")
                       .agg(F.sum("Sales").alias("Sales"), F.sum("OrderProfitPerOrder").alias("OrderProfitPerOrder")))
    rolled = (_with_region(star, orders)
              .rollup(*geo)
              .agg(F.grouping_id().alias("_gid"),
                   F.sum("Sales").cast(MONEY_SUM).alias("TotalSales"),
                   F.sum("OrderProfitPerOrder").cast(MONEY_SUM).alias("TotalProfit"),
                   F.countDistinct("OrderId").alias("OrderCount")))
    # grouping_id sets one bit per rolled-up part, the last part lowest.
    levels = {(1 << (len(geo) - i - 1)) - 1: name for i, name in enumerate(S.GEO_LEVELS)}
    level = F.lit(None).cast("string")
    for gid, name in levels.items():
        level = F.when(F.col("_gid") == gid, name).otherwise(level)
    return (rolled.where(F.col("_gid") != (1 << len(geo)) - 1)
                  .select(level.alias("GeoLevel"), *geo, "TotalSales", "TotalProfit", "OrderCount",
                          percent("TotalProfit", "TotalSales").alias("ProfitMarginPct"))
                  .orderBy("GeoLevel", *geo))


def _matching_members(dim: DataFrame, key: str, column: str, value) -> DataFrame:
    """Keys of ``dim`` whose ``column`` equals ``value``.

    Text compares ignoring case and accents; the fold runs over the
    distinct values of the column only.
    """
    if isinstance(value, str):
        wanted = fold_text(value)
        values = (dim.select(column).distinct()
                     .where(fold_spelling(column) == F.lit(wanted)))
        return dim.join(values, column, "left_semi").select(key)
    return dim.where(F.col(column) == F.lit(value)).select(key)


def _dimension_of(star: Star, column: str) -> tuple[DataFrame, str]:
    for dim, key in [(star.dim_region, "RegionKey"), (star.dim_shipping, "ShippingModeKey"),
                     (star.dim_product, "ProductCardId"), (star.dim_customer, "CustomerId")]:
        if column in dim.columns:
            return dim, key
    raise ValueError(f"no dimension has a column {column!r}")


def slice_star(star: Star, **equals) -> Star:
    """The star with its fact restricted to lines whose dimension attributes
    equal the given values, e.g. ``slice_star(star, Market="Europe",
    CustomerSegment="Corporate")``.

    Each filter selects members of its dimension, and the fact keeps its
    lines with a semi-join on the dimension key. Reports run unchanged on the sliced star.
    """
    fact = star.fact
    for column, value in equals.items():
        dim, key = _dimension_of(star, column)
        fact = fact.join(_matching_members(dim, key, column, value), key, "left_semi")
    return star.replace(fact=fact)


def sliced_sales_by_month(star: Star, market: str = "Europe",
                          segment: str = "Corporate") -> DataFrame:
    """Monthly sales of one customer segment's orders in one market."""
    sliced = slice_star(star, Market=market, CustomerSegment=segment)
    return monthly_totals(sliced.fact).orderBy("YearMonth")


def latest_logistics(logistics: DataFrame) -> DataFrame:
    """One logistics record per order line: the most recently booked."""
    return latest_per_key(logistics, "OrderItemId", "RecordedAt")


def supplier_performance(star: Star, logistics: DataFrame, partners: DataFrame) -> DataFrame:
    """Suppliers rated on on-time delivery, fulfilment and lead time."""
    supplied = (latest_logistics(logistics).where(F.col("SupplierId").isNotNull())
                .select("OrderItemId", "SupplierId"))
    lines = star.fact.select("OrderItemId", "IsLateDelivery", "DeliveryStatus",
                             "DaysForShippingReal").join(supplied, "OrderItemId")
    per = (lines.groupBy("SupplierId")
                .agg(_lines().alias("LineCount"),
                     F.count_if(F.col("IsLateDelivery") == 0).alias("_on_time"),
                     F.count_if(~F.col("DeliveryStatus").eqNullSafe("Shipping canceled")).alias("_kept"),
                     F.avg("DaysForShippingReal").alias("AvgLeadTimeDays")))
    names = partners.select("SupplierId", "PartnerName").dropDuplicates(["SupplierId"])
    out = (per.join(names, "SupplierId", "left")
              .withColumn("OnTimePct", percent("_on_time", "LineCount"))
              .withColumn("FulfilmentPct", percent("_kept", "LineCount")))
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("OnTimePct"))).cast("int")
    return (out.select("SupplierId", "PartnerName", "LineCount", "OnTimePct", "FulfilmentPct",
                       "AvgLeadTimeDays", rank.alias("SupplierRank"))
               .orderBy("SupplierRank", "SupplierId"))


def shipping_cost(star: Star, logistics: DataFrame) -> DataFrame:
    """Freight cost per shipping mode: total, per line and as a share of sales."""
    costed = (latest_logistics(logistics).where(F.col("ShippingCost").isNotNull())
              .select("OrderItemId", "ShippingCost"))
    per = (star.fact.select("OrderItemId", "ShippingModeKey", "Sales").join(costed, "OrderItemId")
               .groupBy("ShippingModeKey")
               .agg(_lines().alias("CostedLines"),
                    F.sum("ShippingCost").alias("TotalShippingCost"),
                    F.sum("Sales").alias("_sales")))
    return (per.join(star.dim_shipping, "ShippingModeKey")
               .select("ShippingMode", "CostedLines", "TotalShippingCost",
                       ratio("TotalShippingCost", "CostedLines").alias("CostPerLine"),
                       percent("TotalShippingCost", "_sales").alias("CostPctOfSales"))
               .orderBy(F.desc_nulls_last("TotalShippingCost"), "ShippingMode"))


def current_stock(stock: DataFrame) -> DataFrame:
    """Per product: units on hand and reorder points of the latest counts.

    The latest count per (product, warehouse) is kept, then summed per
    product; sums skip NULLs and are NULL when every count is NULL.
    """
    latest = latest_per_key(stock, ["ProductCardId", "WarehouseCode"], "CountedAt")
    return (latest.groupBy("ProductCardId")
                  .agg(F.sum("OnHand").cast("long").alias("OnHand"),
                       F.sum("ReorderPoint").cast("long").alias("ReorderPoint")))


def inventory_status(star: Star, stock: DataFrame) -> DataFrame:
    """Per product: stock on hand, units sold and Out / Low / Available."""
    sold = star.fact.groupBy("ProductCardId").agg(F.sum("OrderItemQuantity").alias("_sold"))
    out = (star.dim_product.select("ProductCardId", "ProductName")
               .join(current_stock(stock), "ProductCardId", "left")
               .join(sold, "ProductCardId", "left"))
    status = (F.when(F.col("OnHand").isNull(), None)
               .when(F.col("OnHand") <= 0, "Out")
               .when(F.col("OnHand") <= F.col("ReorderPoint"), "Low")
               .otherwise("Available"))
    return out.select("ProductCardId", "ProductName", "OnHand", "ReorderPoint",
                      F.coalesce(F.col("_sold"), F.lit(0)).cast("long").alias("UnitsSold"),
                      status.alias("StockStatus")).orderBy("ProductCardId")


def inventory_distribution(star: Star, stock: DataFrame) -> DataFrame:
    """Stock on hand and its value per department and category, with unit shares."""
    stocked = (star.dim_product.select("ProductCardId", "DepartmentName", "CategoryName", "ProductPrice")
                   .join(current_stock(stock).where(F.col("OnHand").isNotNull()), "ProductCardId"))
    per = (stocked.groupBy("DepartmentName", "CategoryName")
                  .agg(F.sum("OnHand").cast("long").alias("UnitsOnHand"),
                       F.sum(F.col("OnHand") * F.col("ProductPrice")).cast("decimal(38,2)").alias("StockValue")))
    total = per.agg(F.sum("UnitsOnHand").alias("_all"))
    return (attach_totals(per, total)
            .select("DepartmentName", "CategoryName", "UnitsOnHand", "StockValue",
                    percent("UnitsOnHand", "_all").alias("UnitSharePct"))
            .orderBy(F.desc("UnitsOnHand"), "DepartmentName", "CategoryName"))


def order_details(star: Star) -> DataFrame:
    """Each fact line with customer, product, geography, mode and both dates.

    A customer with a large share of all lines stays spread over tasks, also
    when there are too many customers to broadcast.
    """
    customers = star.dim_customer.select("CustomerId", "CustomerFname", "CustomerLname",
                                         "CustomerSegment")
    products = star.dim_product.select("ProductCardId", "ProductName", "CategoryName",
                                       "DepartmentName")
    f = star.fact
    joined = join_spread(f.join(products, "ProductCardId")
                          .join(star.dim_region, "RegionKey")
                          .join(star.dim_shipping, "ShippingModeKey"), customers, ["CustomerId"])
    return joined.select(
        "OrderItemId", "OrderId", key_to_date("OrderDateKey").alias("OrderDate"),
        key_to_date("ShipDateKey").alias("ShipDate"), "CustomerId", "CustomerFname",
        "CustomerLname", "CustomerSegment", "ProductCardId", "ProductName", "CategoryName",
        "DepartmentName", *S.GEO_COLUMNS, "ShippingMode", "OrderStatus", "DeliveryStatus",
        "IsLateDelivery", "OrderItemQuantity", "Sales", "OrderProfitPerOrder")


def order_summary(star: Star) -> DataFrame:
    """Fact lines rolled up to whole orders."""
    return (star.fact.groupBy("OrderId")
                .agg(F.min("CustomerId").alias("CustomerId"),
                     F.min("OrderDateKey").alias("OrderDateKey"),
                     _lines().alias("LineCount"),
                     F.sum("OrderItemQuantity").alias("TotalUnits"),
                     F.sum("Sales").alias("TotalSales"),
                     F.sum("OrderProfitPerOrder").alias("TotalProfit"),
                     F.max(F.coalesce(_late(), F.lit(False))).alias("AnyLate")))


def customer_value_summary(star: Star) -> DataFrame:
    """Per customer: first and last order, orders, lines, sales, profit, order value."""
    per = (star.fact.groupBy("CustomerId")
               .agg(F.min("OrderDateKey").alias("_first"), F.max("OrderDateKey").alias("_last"),
                    F.countDistinct("OrderId").alias("OrderCount"),
                    _lines().alias("LineCount"),
                    F.sum("Sales").alias("TotalSales"),
                    F.sum("OrderProfitPerOrder").alias("TotalProfit")))
    return per.select("CustomerId", key_to_date("_first").alias("FirstOrderDate"),
                      key_to_date("_last").alias("LastOrderDate"), "OrderCount", "LineCount",
                      "TotalSales", "TotalProfit",
                      ratio("TotalSales", "OrderCount").alias("AvgOrderSales"))


def payment_type_mix(star: Star) -> DataFrame:
    """Per order year and payment type: lines, orders, sales, share of the year."""
    per = (star.fact.groupBy(key_year("OrderDateKey").alias("OrderYear"), "PaymentType")
               .agg(_lines().alias("OrderLineCount"),
                    F.countDistinct("OrderId").alias("OrderCount"),
                    F.sum("Sales").alias("TotalSales")))
    year_total = F.sum("TotalSales").over(Window.partitionBy("OrderYear"))
    return (per.withColumn("SalesSharePct", percent("TotalSales", year_total))
               .orderBy("OrderYear", F.desc_nulls_last("TotalSales"), "PaymentType"))


def market_month_sales(star: Star) -> DataFrame:
    """Monthly sales, profit and orders per market."""
    f = star.fact.select("RegionKey", "OrderDateKey", "OrderId", "Sales", "OrderProfitPerOrder")
    return (_with_region(star, f)
            .groupBy("Market", key_month("OrderDateKey").alias("_ym"))
            .agg(F.sum("Sales").alias("TotalSales"),
                 F.sum("OrderProfitPerOrder").alias("TotalProfit"),
                 F.countDistinct("OrderId").alias("OrderCount"))
            .select("Market", month_label("_ym").alias("YearMonth"), "TotalSales", "TotalProfit",
                    "OrderCount")
            .orderBy("Market", "YearMonth"))


def late_rate_by_market_mode(star: Star) -> DataFrame:
    """Late-delivery rate for each market and shipping mode."""
    per = (star.fact.groupBy("RegionKey", "ShippingModeKey")
               .agg(_lines().alias("_n"), F.count_if(_late()).alias("_late")))
    labelled = (per.join(star.dim_region.select("RegionKey", "Market"), "RegionKey")
                   .join(star.dim_shipping, "ShippingModeKey"))
    out = (labelled.groupBy("Market", "ShippingMode")
                   .agg(F.sum("_n").alias("OrderLineCount"), F.sum("_late").alias("LateCount")))
    return (out.withColumn("LatePct", percent("LateCount", "OrderLineCount"))
               .orderBy("Market", "ShippingMode"))


def category_share_by_market(star: Star) -> DataFrame:
    """Each category's share of sales within each market, with its rank there."""
    per = star.fact.groupBy("RegionKey", "ProductCardId").agg(F.sum("Sales").alias("_sales"))
    labelled = (per.join(star.dim_region.select("RegionKey", "Market"), "RegionKey")
                   .join(star.dim_product.select("ProductCardId", "CategoryName"), "ProductCardId"))
    out = (labelled.groupBy("Market", "CategoryName")
                   .agg(F.sum("_sales").cast(MONEY_SUM).alias("TotalSales")))
    market = Window.partitionBy("Market")
    rank = F.rank().over(market.orderBy(F.desc_nulls_last("TotalSales"))).cast("int")
    return (out.withColumn("MarketSharePct", percent("TotalSales", F.sum("TotalSales").over(market)))
               .withColumn("CategoryRank", rank)
               .orderBy("Market", "CategoryRank", "CategoryName"))


def discount_rate_profit(star: Star) -> DataFrame:
    """Sales, discount, profit and margin per discount rate."""
    per = (star.fact.groupBy("OrderItemDiscountRate")
               .agg(_lines().alias("OrderLineCount"),
                    F.sum("Sales").alias("TotalSales"),
                    F.sum("OrderItemDiscount").alias("TotalDiscount"),
                    F.sum("OrderProfitPerOrder").alias("TotalProfit")))
    return (per.withColumn("ProfitMarginPct", percent("TotalProfit", "TotalSales"))
               .orderBy("OrderItemDiscountRate"))


def late_delivery_by_category(star: Star) -> DataFrame:
    """Late share and mean days over schedule per department and category."""
    per = (star.fact.groupBy("ProductCardId")
               .agg(_lines().alias("_n"), F.count_if(_late()).alias("_late"),
                    F.sum(_over_schedule()).alias("_over"), F.count(_over_schedule()).alias("_timed")))
    labelled = per.join(star.dim_product.select("ProductCardId", "DepartmentName", "CategoryName"),
                        "ProductCardId")
    out = (labelled.groupBy("DepartmentName", "CategoryName")
                   .agg(F.sum("_n").alias("OrderLineCount"), F.sum("_late").alias("LateCount"),
                        F.sum("_over").alias("_over"), F.sum("_timed").alias("_timed")))
    return (out.select("DepartmentName", "CategoryName", "OrderLineCount", "LateCount",
                       percent("LateCount", "OrderLineCount").alias("LatePct"),
                       ratio("_over", "_timed").alias("AvgDaysOverSchedule"))
               .orderBy("DepartmentName", "CategoryName"))


def shipping_delay_distribution(star: Star) -> DataFrame:
    """Distribution of days over (or under) schedule per shipping mode."""
    timed = star.fact.where(F.col("DaysForShippingReal").isNotNull()
                            & F.col("DaysForShipmentScheduled").isNotNull())
    per = (timed.groupBy("ShippingModeKey", _over_schedule().cast("int").alias("DaysOverSchedule"))
                .agg(_lines().alias("LineCount")))
    labelled = per.join(star.dim_shipping, "ShippingModeKey")
    mode = Window.partitionBy("ShippingMode")
    running = mode.orderBy("DaysOverSchedule").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = percent("LineCount", F.sum("LineCount").over(mode))
    return (labelled.withColumn("SharePct", share)
                    .withColumn("CumulativePct", percent(F.sum("LineCount").over(running),
                                                         F.sum("LineCount").over(mode)))
                    .select("ShippingMode", "DaysOverSchedule", "LineCount", "SharePct", "CumulativePct")
                    .orderBy("ShippingMode", "DaysOverSchedule"))


def sales_growth_calendar(star: Star) -> DataFrame:
    """Growth against the true calendar month 1 and 12 months earlier."""
    months = (monthly_totals(star.fact)
              .select("YearMonth", F.col("TotalSales").alias("MonthSales"))
              .withColumn("_m", month_index("YearMonth")))
    prior = months.select((F.col("_m") + 1).alias("_m"), F.col("MonthSales").alias("PriorMonthSales"))
    year = months.select((F.col("_m") + 12).alias("_m"),
                         F.col("MonthSales").alias("SameMonthPriorYearSales"))
    out = months.join(prior, "_m", "left").join(year, "_m", "left")
    return (out.select("YearMonth", "MonthSales", "PriorMonthSales", "SameMonthPriorYearSales",
                       percent(F.col("MonthSales") - F.col("PriorMonthSales"), "PriorMonthSales")
                       .alias("MoMGrowthPct"),
                       percent(F.col("MonthSales") - F.col("SameMonthPriorYearSales"),
                               "SameMonthPriorYearSales").alias("YoYGrowthPct"))
               .orderBy("YearMonth"))


def customer_cohort_retention(star: Star) -> DataFrame:
    """Customers of each first-order month active again N months later."""
    active = (star.fact.where(F.col("CustomerId").isNotNull())
                  .select("CustomerId", key_year_month("OrderDateKey").alias("_ym"))
                  .distinct()
                  .withColumn("_m", month_index("_ym")))
    cohort = active.groupBy("CustomerId").agg(F.min("_m").alias("_c"), F.min("_ym").alias("CohortMonth"))
    sizes = cohort.groupBy("CohortMonth").agg(F.count(F.lit(1)).alias("CohortSize"))
    per = (active.join(cohort, "CustomerId")
                 .groupBy("CohortMonth", (F.col("_m") - F.col("_c")).cast("int").alias("MonthsSince"))
                 .agg(F.count(F.lit(1)).alias("ActiveCustomers")))
    return (per.join(sizes, "CohortMonth")
               .select("CohortMonth", "MonthsSince", "ActiveCustomers", "CohortSize",
                       percent("ActiveCustomers", "CohortSize").alias("RetentionPct"))
               .orderBy("CohortMonth", "MonthsSince"))


def sales_by_weekday(star: Star) -> DataFrame:
    """Sales, profit, lines and orders per order weekday, Monday first.

    The fact is reduced to one row per order date key first; only those
    day totals meet the calendar, whose weekday names and weekend flag
    label them.
    """
    per_day = (star.fact.groupBy("OrderDateKey")
                   .agg(F.sum("Sales").alias("_sales"), F.sum("OrderProfitPerOrder").alias("_profit"),
                        _lines().alias("_lines")))
    calendar = star.dim_date.select(
        F.col("DateKey").alias("OrderDateKey"), "Weekday_Num", "WeekdayName", "IsWeekend")
    days = per_day.join(calendar, "OrderDateKey")
    orders = (star.fact.select("OrderDateKey", "OrderId").join(calendar, "OrderDateKey")
                  .groupBy("Weekday_Num").agg(F.countDistinct("OrderId").alias("OrderCount")))
    out = (days.groupBy("Weekday_Num", "WeekdayName", "IsWeekend")
               .agg(F.sum("_sales").cast(MONEY_SUM).alias("TotalSales"),
                    F.sum("_profit").cast(MONEY_SUM).alias("TotalProfit"),
                    F.sum("_lines").alias("OrderLineCount"))
               .join(orders, "Weekday_Num"))
    return out.select("Weekday_Num", "WeekdayName", "IsWeekend", "OrderLineCount", "OrderCount",
                      "TotalSales", "TotalProfit").orderBy("Weekday_Num")


def sales_by_quarter(star: Star) -> DataFrame:
    """Sales, profit and orders per calendar year and quarter of the order date."""
    calendar = star.dim_date.select(
        F.col("DateKey").alias("OrderDateKey"), "Year_Num", "Quarter_Num", "QuarterName")
    out = (star.fact.select("OrderDateKey", "OrderId", "Sales", "OrderProfitPerOrder")
               .join(calendar, "OrderDateKey")
               .groupBy("Year_Num", "Quarter_Num", "QuarterName")
               .agg(F.sum("Sales").alias("TotalSales"),
                    F.sum("OrderProfitPerOrder").alias("TotalProfit"),
                    F.countDistinct("OrderId").alias("OrderCount")))
    return out.orderBy("Year_Num", "Quarter_Num")


def sales_by_segment(star: Star) -> DataFrame:
    """Customers, orders, lines, sales, profit and margin per customer segment.

    Lines are first reduced to one row per (customer, order), so the join
    with the customer dimension carries orders rather than lines.
    """
    per_order = (star.fact.groupBy("CustomerId", "OrderId")
                     .agg(_lines().alias("_lines"), F.sum("Sales").alias("_sales"),
                          F.sum("OrderProfitPerOrder").alias("_profit")))
    labelled = per_order.join(star.dim_customer.select("CustomerId", "CustomerSegment"), "CustomerId")
    out = (labelled.groupBy("CustomerSegment")
                   .agg(F.countDistinct("CustomerId").alias("Customers"),
                        F.countDistinct("OrderId").alias("OrderCount"),
                        F.sum("_lines").alias("OrderLineCount"),
                        F.sum("_sales").cast(MONEY_SUM).alias("TotalSales"),
                        F.sum("_profit").cast(MONEY_SUM).alias("TotalProfit")))
    return (out.withColumn("ProfitMarginPct", percent("TotalProfit", "TotalSales"))
               .orderBy(F.desc_nulls_last("TotalSales"), "CustomerSegment"))


def ship_days_check(star: Star) -> DataFrame:
    """Per shipping mode: whether the reported shipping days agree with the
    calendar days between order date and ship date."""
    days = F.datediff(key_to_date("ShipDateKey"), key_to_date("OrderDateKey"))
    per = (star.fact.select("ShippingModeKey", (days - F.col("DaysForShippingReal")).alias("_gap"))
               .groupBy("ShippingModeKey")
               .agg(_lines().alias("OrderLineCount"),
                    F.count_if(F.col("_gap") == 0).alias("MatchingLines"),
                    F.count_if(F.col("_gap") != 0).alias("MismatchedLines"),
                    F.avg("_gap").alias("AvgGapDays")))
    return (per.join(star.dim_shipping, "ShippingModeKey")
               .select("ShippingMode", "OrderLineCount", "MatchingLines", "MismatchedLines", "AvgGapDays")
               .orderBy("ShippingMode"))


def named_fact(star: Star) -> DataFrame:
    """Fact lines with the segment, product, geography and mode names of their dimension members."""
    return (star.fact.join(star.dim_customer.select("CustomerId", "CustomerSegment"), "CustomerId")
                .join(star.dim_product.select("ProductCardId", "ProductName"), "ProductCardId")
                .join(star.dim_region.select("RegionKey", *S.GEO_COLUMNS), "RegionKey")
                .join(star.dim_shipping.select("ShippingModeKey", "ShippingMode"), "ShippingModeKey")
                .select("OrderItemId", "OrderId", "OrderDateKey", "ShipDateKey", "CustomerId", "CustomerSegment",
                        "ProductCardId", "ProductName", "Market", "OrderRegion", "OrderCountry", "OrderState", "OrderCity",
                        "ShippingMode", "OrderStatus", "PaymentType", "DeliveryStatus", "IsLateDelivery",
                        "OrderItemQuantity", "Sales", "OrderItemTotal", "OrderProfitPerOrder"))
