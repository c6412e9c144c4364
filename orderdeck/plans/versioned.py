"""A warehouse that keeps history: members in versions, order lines tied to those valid when they were ordered."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdeck import schema as S
from orderdeck.operators.spread import join_spread
from orderdeck.plans.history import fact_lines
from orderdeck.plans.lines import ORDER_TS
from orderdeck.plans.load import LoadAuditError, publish_version
from orderdeck.plans.star import build_parts, star_from_parts
from orderdeck.sources.storage import persist_table, remove_own_folder


def number_versions(lines: DataFrame, key: str, attributes: list[str], name: str) -> DataFrame:
    """Add ``name``: the version of its ``key`` that each line belongs to, from 1.

    Lines are taken by order time, then id; one whose ``attributes`` differ
    from the line before starts a version (text compared exactly, null equal
    to null). They are compared within a month of a key, and months then
    joined up, so a product with a tenth of all lines is spread over tasks.
    """
    now, at = F.struct(*attributes), F.struct(ORDER_TS, "OrderItemId")
    in_month = Window.partitionBy(key, "_month").orderBy(ORDER_TS, "OrderItemId")
    upto = in_month.rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("_month", F.year(ORDER_TS) * 12 + F.month(ORDER_TS)).withColumn("_before", F.lag(now).over(in_month))
    lines = (lines.withColumn("_change", (F.col("_before").isNotNull() & ~now.eqNullSafe(F.col("_before"))).cast("int"))
                  .withColumn("_changes", F.sum("_change").over(upto)))
    months = lines.groupBy(key, "_month").agg(F.min_by(now, at).alias("_first"), F.max_by(now, at).alias("_last"), F.sum("_change").alias("_inside"))
    by_month = Window.partitionBy(key).orderBy("_month")
    new = (~F.col("_first").eqNullSafe(F.lag("_last").over(by_month))).cast("int")
    begun = F.sum(F.col("_inside") + F.col("_new")).over(by_month.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_inside")
    months = months.withColumn("_new", new).select(key, "_month", begun.alias("_begun"))
    return (lines.join(months, [key, "_month"]).withColumn(name, (F.col("_begun") + F.col("_changes")).cast("int"))
                 .drop("_month", "_before", "_change", "_changes", "_begun"))


def versions_table(lines: DataFrame, key: str, attributes: list[str], name: str) -> DataFrame:
    """One row per version with its attributes, ``ValidFrom`` and ``ValidTo`` (null for the current one)."""
    # All lines of a version have the same attributes.
    starts = lines.groupBy(key, name).agg(F.min(ORDER_TS).alias("ValidFrom"), *[F.first(a).alias(a) for a in attributes])
    ends = starts.select(key, (F.col(name) - 1).alias(name), F.col("ValidFrom").alias("ValidTo"))
    return (starts.join(ends, [key, name], "left")
                  .select(key, name, *attributes, F.col("ValidFrom").cast("timestamp").alias("ValidFrom"), F.col("ValidTo").cast("timestamp").alias("ValidTo")))


def load_versioned_warehouse(order_lines: DataFrame, location: str) -> DataFrame:
    """Load the star with ``CustomerVersions`` and ``ProductVersions`` in place of plain dimensions.

    The fact names the version of its customer and product. A fact line whose
    version is missing stops the load before it is published. Returns the
    order lines with the attributes of their versions.
    """
    spark = order_lines.sparkSession
    version = uuid.uuid4().hex
    target = f"{location}/{version}"
    parts = build_parts(order_lines, workdir=f"{target}/_work")
    star = star_from_parts(parts)
    lines = fact_lines(parts.prepared)

    def versions(key: str, attributes: list[str], name: str) -> tuple[DataFrame, DataFrame]:
        """The version number of each line, and the stored versions. Lines carry no attributes of other members."""
        own = lines.select("OrderItemId", key, ORDER_TS, *attributes)
        own = persist_table(number_versions(own, key, attributes, name), f"{target}/_work/{name}")
        return own.select("OrderItemId", name), persist_table(versions_table(own, key, attributes, name), f"{target}/{name}s")

    of_customer, customers = versions("CustomerId", S.CUSTOMER_ATTRIBUTES, "CustomerVersion")
    of_product, products = versions("ProductCardId", S.PRODUCT_ATTRIBUTES, "ProductVersion")
    numbered = star.fact.select(*S.FACT_COLUMNS).join(of_customer, "OrderItemId", "left").join(of_product, "OrderItemId", "left")
    fact = persist_table(numbered, f"{target}/FactOrders")
    for name, table in [("DimDate", star.dim_date), ("DimRegion", star.dim_region), ("DimShipping", star.dim_shipping), ("Rejects", star.rejects)]:
        table.write.parquet(f"{target}/{name}")
    named = join_spread(join_spread(fact, customers.drop("ValidFrom", "ValidTo"), ["CustomerId", "CustomerVersion"]),
                        products.drop("ValidFrom", "ValidTo"), ["ProductCardId", "ProductVersion"])
    if named.count() != fact.count():
        raise LoadAuditError("order lines name versions that do not exist")
    remove_own_folder(spark, f"{target}/_work")
    publish_version(spark, location, version)
    return named.select("OrderItemId", "CustomerId", "CustomerVersion", "CustomerSegment", "CustomerCity", "ProductCardId", "ProductVersion",
                        "ProductName", "ProductPrice", "CategoryName")
