"""The operators applied to the tables of a source folder, with production parameters.

Every function takes the session and a folder with ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.llm.contamination import contained_items
from orderdeck.llm.extraction import extract_text
from orderdeck.llm.language import LanguageModel, fit_language_model, identify_language
from orderdeck.llm.lines import drop_common_lines
from orderdeck.llm.mixing import plan_mix, with_copies
from orderdeck.llm.passages import without_repeated_passages
from orderdeck.llm.quality import fit_quality_model
from orderdeck.llm.sharding import assign_shards
from orderdeck.llm.simhash import near_duplicate_groups
from orderdeck.llm.vectors import near_duplicate_vectors
from orderdeck.llm.warc import read_bundles, write_bundles
from orderdeck.session import fresh_location
from orderdeck.sources.tables import table_path

SHARDS = 24


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def held_out() -> Column:
    """A fifth of the documents, by id, which no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def language_model(spark: SparkSession, source_dir: str) -> LanguageModel:
    return fit_language_model(read(spark, source_dir, "documents").where(~held_out()))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, with its calibrated probability and whether it is rejected."""
    docs = read(spark, source_dir, "documents").select("doc_id", held_out().alias("held_out"), "text")
    return identify_language(docs, language_model(spark, source_dir)).drop("text")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality; learned from ``labels``."""
    docs = read(spark, source_dir, "documents")
    model = fit_quality_model(docs, read(spark, source_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, source_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it found."""
    return contained_items(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """A shard and slot for every document; shards differ by one document at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def documents_without_common_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines before, lines dropped and a digest of what is left of every document."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs, min_chars=40, min_docs=5).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every vector; the first vector of each group is kept."""
    found = near_duplicate_vectors(read(spark, source_dir, "embeddings"), min_cosine=0.9)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC bundles in the shared folder and list what the bundles hold."""
    index = write_bundles(read(spark, source_dir, "pages"), fresh_location(spark, "warc"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes, at weights 5, 2, 1 and at most three epochs."""
    docs = read(spark, source_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs, plan_mix(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, source_dir, "pages")
    return (pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
                 .withColumn("n_chars", F.char_length("text").cast("long")))


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes removed from every document because 100 bytes or more occurred before, and a digest of what is left."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs, min_bytes=100).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
