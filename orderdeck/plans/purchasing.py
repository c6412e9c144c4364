"""Planning purchases from stock, recent demand and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.functions.dates import date_key, key_to_date
from orderdeck.operators.totals import attach_totals
from orderdeck.plans.dashboard import current_stock, latest_logistics
from orderdeck.plans.star import Star

DEMAND_DAYS = 90
STOCK_DAYS = 30


def replenishment_plan(star: Star, stock: DataFrame, logistics: DataFrame, partners: DataFrame) -> DataFrame:
    """Per stocked product: how long its stock lasts, what to order, and its main supplier.

    Demand is that of the 90 days up to the newest order. An order lifts the
    stock to the reorder point plus 30 days' demand. The main supplier is the
    one of most of the product's lines, the smallest id on a tie.
    """
    newest = star.fact.agg(F.max("OrderDateKey").alias("_newest"))
    since = date_key(F.date_sub(key_to_date("_newest"), DEMAND_DAYS - 1))
    sold = (attach_totals(star.fact.select("ProductCardId", "OrderDateKey", "OrderItemQuantity"), newest.select(since.alias("_since")))
            .where(F.col("OrderDateKey") >= F.col("_since"))
            .groupBy("ProductCardId").agg(F.sum("OrderItemQuantity").alias("_sold")))
    supplied = latest_logistics(logistics).where(F.col("SupplierId").isNotNull()).select("OrderItemId", "SupplierId")
    main = (star.fact.select("OrderItemId", "ProductCardId").join(supplied, "OrderItemId")
                .groupBy("ProductCardId", "SupplierId").agg(F.count(F.lit(1)).alias("_lines"))
                .groupBy("ProductCardId").agg(F.max_by("SupplierId", F.struct("_lines", -F.col("SupplierId"))).alias("SupplierId")))
    names = partners.select("SupplierId", "PartnerName").dropDuplicates(["SupplierId"])
    plan = (star.dim_product.select("ProductCardId")
                .join(current_stock(stock).where(F.col("OnHand").isNotNull()), "ProductCardId")
                .join(sold, "ProductCardId", "left").join(main, "ProductCardId", "left").join(names, "SupplierId", "left")
                .withColumn("UnitsSold", F.coalesce("_sold", F.lit(0)).cast("long")))
    # In whole numbers, so that a third of the units sold is exact.
    months = DEMAND_DAYS // STOCK_DAYS
    short = (F.coalesce("ReorderPoint", F.lit(0)) - F.col("OnHand")) * months + F.col("UnitsSold")
    return plan.withColumn("_short", F.greatest(short, F.lit(0))).select(
        "ProductCardId", "OnHand", "ReorderPoint", "UnitsSold",
        F.when(F.col("UnitsSold") > 0, F.col("OnHand") * DEMAND_DAYS / F.col("UnitsSold")).alias("DaysOfCover"),
        F.expr(f"(_short + {months - 1}) div {months}").alias("OrderUnits"), "SupplierId", "PartnerName")
