"""From raw documents to training shards, stage by stage.

Each stage takes the documents that the one before it kept and returns those
it keeps itself, with the same columns; the last one adds where each goes.
Columns that a stage doesn't know stay as they are, whatever their names; those
named ``shard`` and ``slot`` are replaced by the last stage. Null and empty texts
have no language and go at the first stage, rows repeated in full at the second.
An empty table stays empty. ``run`` stores the result of every stage in the shared folder, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.llm import queries
from orderdeck.llm.contamination import clean_documents
from orderdeck.llm.language import identify_language
from orderdeck.llm.mixing import mix_documents
from orderdeck.llm.sharding import assign_shards
from orderdeck.llm.simhash import one_per_group
from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or no language likely enough."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return identify_language(rows, queries.language_model(spark, sf_dir)).where("not rejected").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs, shingle_words=4, max_bits=4)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return clean_documents(docs, queries.read(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share."""
    return mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a shard and a slot in it; copies of a document go to different places."""
    return assign_shards(docs, queries.SHARDS, copies_apart=True)


STAGES = [
    ("language", known_language),
    ("near-duplicates", distinct_documents),
    ("benchmark", without_benchmark_items),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = persist_table(stage(spark, docs, sf_dir), fresh_location(spark, "pipeline", name))
    return docs
