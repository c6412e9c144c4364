"""What each micro-batch changes about the order lines it brings versions of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.session import state_on_disk
from orderdeck.sources.storage import path_exists


def changed_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """A stream of the lines each micro-batch touches, with their versions before and after it.

    Returns ``OrderItemId`` and the arrays ``before`` and ``now``: ``columns``
    and ``extracted_at`` of every version seen, oldest extract first. The
    state of a line is its versions, a few values for each time it was sent.
    Versions may arrive in any order; a repeated one changes nothing.
    """
    # Spark takes this time once for a micro-batch, and again the same for a replayed one.
    version = F.struct("extracted_at", *columns, F.current_timestamp().alias("arrived"))
    seen = (lines.where(F.col("OrderItemId").isNotNull()).select("OrderItemId", version.alias("version"))
                 .groupBy("OrderItemId").agg(F.array_sort(F.collect_set("version")).alias("now")))
    last = F.array_max(F.transform("now", lambda v: v["arrived"]))
    return (seen.withColumn("_last", last)
                .select("OrderItemId", F.filter("now", lambda v: v["arrived"] < F.col("_last")).alias("before"), "now"))


def start_log(changes: DataFrame, path: str, checkpoint: str):
    """Write what each micro-batch of ``changes`` updates to ``path``, a folder per batch."""
    def store(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={number}")

    with state_on_disk(changes.sparkSession):
        return (changes.writeStream.outputMode("update").foreachBatch(store)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that :func:`start_log` wrote to ``path``; none if no batch has run yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
