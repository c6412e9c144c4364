"""Writing intermediate tables to the shared folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def persist_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Used to cut lineage where several outputs read one expensive input: the
    stored copy survives lost executors, and readers scan only the columns
    they need.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def put_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all."""
    target, fs = _fs(spark, path)
    draft, _ = _fs(spark, f"{path.rpartition('/')[0]}/.{path.rpartition('/')[2]}")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(draft, target):
        raise OSError(f"can't write {path}")


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``, by one listing; none if it doesn't exist."""
    p, fs = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def move_into_place(spark: SparkSession, built: str, target: str) -> bool:
    """Rename a finished folder to ``target``; False if ``target`` already exists."""
    src, _ = _fs(spark, built)
    dst, fs = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst):
        return False
    return bool(fs.rename(src, dst))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
