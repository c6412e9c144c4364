"""Monthly sales, profit and order counts kept current from the stream.

When a newer version of a line arrives, what the old one added to its month
is taken back and the new one is added. Totals are kept per order, as an
order counts once in a month however many lines it has. A month's orders lie
in parts, by ranges of their ids, and a micro-batch reads and writes only the
parts it touches. Months keep counting lines that arrive long after their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.functions.dates import key_month, month_label
from orderdeck.plans.lines import reject_reason, with_date_keys
from orderdeck.plans.reports import MONEY_SUM
from orderdeck.session import state_on_disk
from orderdeck.sources.storage import folder_names, path_exists, persist_table
from orderdeck.streaming.line_state import changed_lines

_SUMS = ["Lines", "Sales", "SalesValues", "Profit", "ProfitValues"]
_PART = ["OrderMonth", "Part"]
_ORDERS = f"OrderId long, Lines long, Sales {MONEY_SUM}, SalesValues long, Profit {MONEY_SUM}, ProfitValues long, OrderMonth int, Part long"
_PARTS = (f"OrderMonth int, Part long, Sales {MONEY_SUM}, SalesValues long, Profit {MONEY_SUM}, ProfitValues long, "
          "Orders long, orders_in int")
ORDERS_PER_PART = 1_000_000  # order ids in one part; some 40 MB at most


def month_changes(lines: DataFrame) -> DataFrame:
    """A stream of what to add to the totals of a month and order, one or two rows per changed line."""
    loads = with_date_keys(lines).withColumn("Reason", reject_reason())
    month = F.when(F.col("Reason").isNull(), key_month("OrderDateKey"))
    columns = ["OrderMonth", "OrderId", "Sales", "OrderProfitPerOrder"]
    touched = changed_lines(loads.withColumn("OrderMonth", month), columns)
    newest = {name: F.try_element_at(name, F.lit(-1)) for name in ("before", "now")}
    value = {name: F.struct(*[v[c].alias(c) for c in columns]) for name, v in newest.items()}

    def signed(name: str, sign: int):
        v, s = newest[name], F.lit(sign)
        return F.struct(
            v["OrderMonth"].alias("OrderMonth"), v["OrderId"].alias("OrderId"), s.cast("long").alias("Lines"),
            (v["Sales"] * s).cast(MONEY_SUM).alias("Sales"), (v["Sales"].isNotNull().cast("long") * s).alias("SalesValues"),
            (v["OrderProfitPerOrder"] * s).cast(MONEY_SUM).alias("Profit"), (v["OrderProfitPerOrder"].isNotNull().cast("long") * s).alias("ProfitValues"))

    return (touched.where(~value["before"].eqNullSafe(value["now"]))
                   .select(F.inline(F.array(signed("before", -1), signed("now", 1))))
                   .where(F.col("OrderMonth").isNotNull()))


def _per_order(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_PART, "OrderId").agg(*[_total(c) for c in _SUMS])


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast(MONEY_SUM if name in ("Sales", "Profit") else "long").alias(name)


def start_month_totals(lines: DataFrame, location: str, checkpoint: str, part_ids: int = ORDERS_PER_PART):
    """Keep the totals under ``location`` current with ``lines``.

    Batch ``n`` writes ``changes``, ``orders`` (the parts it touched) and
    ``parts`` (the totals of all parts, each naming the batch that holds its
    orders). ``part_ids`` order ids make a part; it must not change later.
    """
    spark = lines.sparkSession

    def fold_in(batch: DataFrame, number: int) -> None:
        placed = batch.withColumn("Part", F.floor(F.col("OrderId") / part_ids))
        changes = persist_table(_per_order(placed), f"{location}/changes/batch={number}")
        touched = changes.select(_PART).distinct()
        parts = _parts(spark, location, number - 1)
        held = [f"{location}/orders/batch={r.orders_in}/OrderMonth={r.OrderMonth}/Part={r.Part}"
                for r in parts.join(touched, _PART).collect()]
        rows = changes
        if held:
            rows = rows.unionByName(spark.read.schema(_ORDERS).option("basePath", f"{location}/orders").parquet(*held).select(changes.columns))
        place = f"{location}/orders/batch={number}"
        # A part meets in one task and becomes one file. Micro-batches ignore hints to rebalance.
        (_per_order(rows.repartition(*_PART)).where("Lines != 0")
             .write.mode("overwrite").partitionBy(_PART).parquet(place))
        fresh = (spark.read.schema(_ORDERS).parquet(place).groupBy(_PART)
                      .agg(*[_total(c) for c in _SUMS if c != "Lines"], F.count("OrderId").alias("Orders"))
                      .withColumn("orders_in", F.lit(number)))
        (parts.join(touched, _PART, "left_anti").unionByName(fresh).coalesce(1)
              .write.mode("overwrite").parquet(f"{location}/parts/batch={number}"))

    with state_on_disk(spark):
        return (month_changes(lines).writeStream.outputMode("update").foreachBatch(fold_in)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _parts(spark: SparkSession, location: str, number: int) -> DataFrame:
    """The parts as batch ``number`` left them."""
    path = f"{location}/parts/batch={number}"
    return spark.read.schema(_PARTS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _PARTS)


def read_month_totals(spark: SparkSession, location: str) -> DataFrame:
    """The current monthly totals written by :func:`start_month_totals`."""
    batches = sorted((int(name.partition("=")[2]) for name in folder_names(spark, f"{location}/parts") if name.startswith("batch=")), reverse=True)
    finished = next((n for n in batches if path_exists(spark, f"{location}/parts/batch={n}/_SUCCESS")), -1)
    return (_parts(spark, location, finished).groupBy("OrderMonth")
            .agg(F.when(F.sum("SalesValues") > 0, F.sum("Sales")).cast(MONEY_SUM).alias("TotalSales"),
                 F.when(F.sum("ProfitValues") > 0, F.sum("Profit")).cast(MONEY_SUM).alias("TotalProfit"),
                 F.sum("Orders").alias("OrderCount"))
            .select(month_label("OrderMonth").alias("YearMonth"), "TotalSales", "TotalProfit", "OrderCount").orderBy("YearMonth"))
