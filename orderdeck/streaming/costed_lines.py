"""Order lines matched with their freight costs while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.session import state_on_disk
from orderdeck.streaming.line_state import read_log

MATCH_DAYS = 30
COSTED = ("OrderItemId long, extracted_at timestamp, RecordedAt timestamp, OrderProfitPerOrder decimal(12,2), "
          "ShippingCost decimal(12,2), ProfitAfterFreight decimal(13,2)")


def costed_lines(lines: DataFrame, costs: DataFrame, match_days: int = MATCH_DAYS) -> DataFrame:
    """A stream of line versions and freight records of one line, at most ``match_days`` apart.

    Each stream must come in order of its own time, give or take a day. Spark
    waits for the slower of the two, and drops rows of either once the other
    is too far on to match them.
    """
    reach = F.expr(f"interval {24 * match_days} hours")
    left = (lines.where("OrderItemId is not null").select("OrderItemId", F.col("extracted_at").cast("timestamp").alias("extracted_at"), "OrderProfitPerOrder")
                 .withWatermark("extracted_at", "1 day"))
    right = (costs.where("OrderItemId is not null").select(F.col("OrderItemId").alias("_item"), F.col("RecordedAt").cast("timestamp").alias("RecordedAt"), "ShippingCost")
                  .withWatermark("RecordedAt", "1 day"))
    near = (F.col("OrderItemId") == F.col("_item")) & (F.col("RecordedAt") >= F.col("extracted_at") - reach) & (F.col("RecordedAt") <= F.col("extracted_at") + reach)
    return left.join(right, near).select("OrderItemId", "extracted_at", "RecordedAt", "OrderProfitPerOrder", "ShippingCost",
                                         (F.col("OrderProfitPerOrder") - F.col("ShippingCost")).cast("decimal(13,2)").alias("ProfitAfterFreight"))


def start_costed_lines(lines: DataFrame, costs: DataFrame, path: str, checkpoint: str):
    """Add the matches that each micro-batch finds to ``path``, a folder per batch; a batch run again replaces its own."""
    def store(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={number}")

    with state_on_disk(lines.sparkSession):
        return (costed_lines(lines, costs).writeStream.outputMode("append").foreachBatch(store)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_costed_lines(spark: SparkSession, path: str) -> DataFrame:
    """All matches in ``path``, once each: rows sent again match again."""
    return read_log(spark, path, COSTED).dropDuplicates(["OrderItemId", "extracted_at", "RecordedAt"]).drop("batch")
