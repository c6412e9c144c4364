"""Order lines made up for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck import schema as S


def order_lines(spark: SparkSession, count: int) -> DataFrame:
    """``count`` lines that all load: two to an order, orders spread over the months of 2016."""
    order = F.floor(F.col("id") / 2)
    day = F.concat((order % 12 + 1).cast("string"), F.lit("/9/2016 8:00"))
    values = {"OrderItemId": F.col("id"), "OrderId": order, "CustomerId": order % 7, "ProductCardId": F.col("id") % 5, "OrderDate": day, "ShippingDate": day,
              "ShippingMode": F.lit("First Class"), "Sales": F.lit(3), "OrderProfitPerOrder": F.lit(1), "CustomerCity": (F.col("id") % 3).cast("string"),
              "ProductPrice": F.col("id") % 2, "extract_file": F.lit("orders_20170101.csv"), "extracted_at": F.lit("2017-01-01"), **{c: F.lit("x") for c in S.GEO_COLUMNS}}
    return spark.range(count).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in S.ORDER_LINES_SCHEMA])
