"""What each extract changed, and what it would have needed.

Reports are restated when lines are corrected or arrive late, and a load can
only resolve members that its dimensions already hold. These audits replay
the extracts in order of time, in one pass over all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdeck import schema as S
from orderdeck.functions.dates import key_month, month_label
from orderdeck.functions.text import fold_spelling
from orderdeck.plans.lines import reject_reason, with_date_keys
from orderdeck.plans.reports import MONEY_SUM
from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table


def sales_restatements(order_lines: DataFrame) -> DataFrame:
    """Per extract and month it changed: lines added, removed and revalued, and the totals around it.

    Every version of a line is compared with the version before it. A version
    that does not load counts as no line.
    """
    loads = with_date_keys(order_lines).withColumn("Reason", reject_reason())
    state = F.struct(F.when(F.col("Reason").isNull(), key_month("OrderDateKey")).alias("month"),
                     F.col("Sales").alias("sales"), F.col("OrderProfitPerOrder").alias("profit"))
    in_time = Window.partitionBy("OrderItemId").orderBy("extracted_at")
    steps = (loads.select("OrderItemId", "extracted_at", state.alias("new"))
                  .withColumn("old", F.lag("new").over(in_time)))
    old, new = F.col("old"), F.col("new")
    moved = ~old["month"].eqNullSafe(new["month"])

    def amount(value):
        return F.coalesce(value, F.lit(0)).cast(MONEY_SUM)

    def change(month, added, removed, revalued, sales, profit):
        return F.struct(month.alias("_month"), F.lit(added).alias("added"), F.lit(removed).alias("removed"),
                        F.lit(revalued).alias("revalued"), sales.cast(MONEY_SUM).alias("sales"), profit.cast(MONEY_SUM).alias("profit"))

    revalued = ~moved & ~(old["sales"].eqNullSafe(new["sales"]) & old["profit"].eqNullSafe(new["profit"]))
    changes = F.array_compact(F.array(
        F.when(moved & old["month"].isNotNull(), change(old["month"], 0, 1, 0, -amount(old["sales"]), -amount(old["profit"]))),
        F.when(moved & new["month"].isNotNull(), change(new["month"], 1, 0, 0, amount(new["sales"]), amount(new["profit"]))),
        F.when(revalued & new["month"].isNotNull(), change(
            new["month"], 0, 0, 1, amount(new["sales"]) - amount(old["sales"]), amount(new["profit"]) - amount(old["profit"])))))
    per_month = (steps.select("extracted_at", F.inline(changes)).groupBy("extracted_at", "_month")
                      .agg(*[F.sum(c).alias(c) for c in ("added", "removed", "revalued", "sales", "profit")]))
    # One row per extract and month is left: totals run over those of one month.
    so_far = Window.partitionBy("_month").orderBy("extracted_at")
    after = {c: F.sum(c).over(so_far) for c in ("sales", "profit")}
    return per_month.select(
        F.col("extracted_at").cast("timestamp").alias("extracted_at"), month_label("_month").alias("YearMonth"),
        F.col("added").alias("LinesAdded"), F.col("removed").alias("LinesRemoved"), F.col("revalued").alias("LinesRevalued"),
        (after["sales"] - F.col("sales")).cast(MONEY_SUM).alias("SalesBefore"), after["sales"].cast(MONEY_SUM).alias("SalesAfter"),
        (after["profit"] - F.col("profit")).cast(MONEY_SUM).alias("ProfitBefore"), after["profit"].cast(MONEY_SUM).alias("ProfitAfter"))


_TEXT_MEMBERS = ["region", "shipping_mode"]
_DATES = ["order_date", "ship_date"]
_PART_END = "\x1f"  # between the parts of a geography


def check_extract_keys(order_lines: DataFrame, start: dt.date = S.CALENDAR_START, end: dt.date = S.CALENDAR_END) -> DataFrame:
    """Per extract and relationship: complete lines naming members that no earlier extract named.

    Each line is reduced to the members it names, counted per extract where
    the lines are. Case and accents of names are compared on these counts.
    """
    geography = F.when(~F.greatest(*[F.col(c).isNull() for c in S.GEO_COLUMNS]), F.concat_ws(_PART_END, *S.GEO_COLUMNS))
    lines = with_date_keys(order_lines).select(
        "OrderItemId", "extracted_at", "OrderDateKey", "ShipDateKey", F.col("CustomerId").cast("string").alias("customer"),
        F.col("ProductCardId").cast("string").alias("product"), geography.alias("region"), F.col("ShippingMode").alias("shipping_mode"))
    lines = lines.dropDuplicates(["OrderItemId", "extracted_at"])
    members = ["customer", "product", *_TEXT_MEMBERS]
    complete = ~F.greatest(*[F.col(c).isNull() for c in [*members, "OrderDateKey", "ShipDateKey"]])

    def outside(key: str):
        return F.when(~F.col(key).between(int(f"{start:%Y%m%d}"), int(f"{end:%Y%m%d}")), F.col(key).cast("string"))

    named = [*[(c, F.col(c)) for c in members], ("order_date", outside("OrderDateKey")), ("ship_date", outside("ShipDateKey"))]
    per_member = (lines.select("extracted_at", complete.cast("long").alias("_checked"), F.inline(F.array(*[
                          F.struct(F.lit(label).alias("Relationship"), value.alias("_member")) for label, value in named])))
                       .where(F.col("_member").isNotNull())
                       .groupBy("Relationship", "_member", "extracted_at").agg(F.sum("_checked").alias("_lines")))
    per_member = persist_table(per_member, fresh_location(order_lines.sparkSession, "extract-members"))
    is_text = F.col("Relationship").isin(_TEXT_MEMBERS)
    folded = (per_member.where(is_text).withColumn("_member", fold_spelling("_member"))
                        .groupBy("Relationship", "_member", "extracted_at").agg(F.sum("_lines").alias("_lines")))
    first = F.min("extracted_at").over(Window.partitionBy("Relationship", "_member"))
    missing = (per_member.where(~is_text).unionByName(folded).withColumn("_first", first)
                         .where((F.col("_lines") > 0) & (F.col("Relationship").isin(_DATES) | (F.col("extracted_at") == F.col("_first"))))
                         .groupBy("extracted_at", "Relationship").agg(F.sum("_lines").alias("_lines"), F.count(F.lit(1)).alias("_members")))
    every = (order_lines.select("extracted_at").distinct()
                        .withColumn("Relationship", F.explode(F.array(*[F.lit(label) for label, _ in named]))))
    return every.join(missing, ["extracted_at", "Relationship"], "left").select(
        F.col("extracted_at").cast("timestamp").alias("extracted_at"), "Relationship",
        F.coalesce("_lines", F.lit(0)).alias("Violations"), F.coalesce("_members", F.lit(0)).alias("MissingMembers"))
