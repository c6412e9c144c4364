"""Reading the raw inputs with their declared schemas.

Every read names its schema, so a file with drifted types fails loudly
instead of being re-inferred, and Parquet scans prune to the columns a job
selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck import schema as S

_TABLES = {
    "order_lines": S.ORDER_LINES_SCHEMA,
    "order_csv": S.ORDER_CSV_SCHEMA,
    "line_logistics": S.LINE_LOGISTICS_SCHEMA,
    "stock_levels": S.STOCK_LEVELS_SCHEMA,
    "supply_partners": S.SUPPLY_PARTNERS_SCHEMA,
    "events": S.EVENTS_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


FILE_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of the table at ``path`` with their sizes and times of change, without opening any."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .select(*[F.col(f"_metadata.{c}") for c in FILE_COLUMNS]))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw input ``name`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(_TABLES[name]).parquet(table_path(source_dir, name))


def read_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_lines")


def read_line_logistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "line_logistics")


def read_stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "stock_levels")


def read_supply_partners(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "supply_partners")


def read_order_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_csv")


def read_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "events")
