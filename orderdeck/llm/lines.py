"""Removing lines that many documents share, such as menus, licences and notices."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

WHITE = " \t\n\x0b\f\r"
NO_ID = -2 ** 63


def _key(line: Column, min_chars: int) -> Column:
    """128 bits that stand for a line's normal form; null for a line too short to count."""
    normal = F.translate(F.btrim(line, F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.char_length(normal) >= min_chars, F.struct(F.xxhash64(normal).alias("h1"), F.xxhash64(F.lit(1), normal).alias("h2")))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more, except in the document of the largest id.

    Lines end at line feeds. They are compared without white space at their
    ends and with A-Z in lower case; lines under ``min_chars`` characters stay.
    Other lines stay as they are and in order. All columns are kept, ``text``
    with the result (null becomes empty), and ``n_lines`` (before) and
    ``n_dropped`` are added, replacing columns of these names. Rows that share
    an id are one document; rows without an id are one with the smallest id.
    """
    spark = docs.sparkSession
    whole = F.coalesce("text", F.lit(""))
    split = F.split(whole, "\n", -1)
    # Rows that share an id can hold different texts, so positions belong to both.
    docs = docs.drop("n_lines", "n_dropped").withColumns({"_doc": F.coalesce("doc_id", F.lit(NO_ID)), "_content": F.xxhash64("text")})
    lines = persist_table(
        docs.select("_doc", "_content", F.posexplode(split).alias("at", "line")).select("_doc", "_content", "at", _key(F.col("line"), min_chars).alias("key"))
            .where("key is not null").select("_doc", "_content", "at", "key.*"), fresh_location(spark, "lines"))
    # Stored, so that the join below reads two plain tables: small ones are
    # broadcast, and a line that most documents have can be split over tasks.
    common = persist_table(
        lines.groupBy("h1", "h2").agg(F.count_distinct("_doc").alias("docs"), F.max("_doc").alias("keeper"))
             .where(F.col("docs") >= min_docs).select("h1", "h2", "keeper"), fresh_location(spark, "common-lines"))
    drops = (lines.join(common, ["h1", "h2"]).where("_doc != keeper")
                  .groupBy("_doc", "_content").agg(F.collect_set("at").alias("_drops")))
    # One pass over the positions, however many lines a document has and loses.
    stay = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_drops"))
    kept = F.array_join(F.transform(stay, lambda at: F.get("_lines", at)), "\n")
    return (docs.join(drops, ["_doc", "_content"], "left")
                .withColumn("_lines", split)
                .withColumns({"text": F.when(F.col("_drops").isNull(), whole).otherwise(kept), "n_lines": F.size("_lines").cast("long"),
                              "n_dropped": F.coalesce(F.size("_drops"), F.lit(0)).cast("long")})
                .drop("_doc", "_content", "_drops", "_lines"))
