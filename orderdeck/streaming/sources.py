"""Streaming reads of landed extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderdeck import schema as S


def _landed(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema)
                 .option("maxFilesPerTrigger", files_per_trigger)
                 .option("latestFirst", "false")
                 .option("recursiveFileLookup", "true")
                 .parquet(folder))


def order_line_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Order lines from Parquet extract files landing in ``folder``.

    Files are taken oldest first, at most ``files_per_trigger`` per
    micro-batch, from the folder and those in it; the schema is declared,
    never inferred.
    """
    return _landed(spark, folder, S.ORDER_LINES_SCHEMA, files_per_trigger)


def freight_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Freight records from Parquet files landing in ``folder``, like :func:`order_line_stream`."""
    return _landed(spark, folder, S.LINE_LOGISTICS_SCHEMA, files_per_trigger)


def run_until_drained(query) -> None:
    """Block until an available-now query has processed everything, then stop it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
