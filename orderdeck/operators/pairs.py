"""Pairs of items that occur together in the same baskets.

Items in fewer baskets than the support threshold are dropped first. The
pairs of ordinary baskets are enumerated by a self-join on the basket. A large
basket has far too many pairs for that, and most occur nowhere else. So only
items that several large baskets hold are paired up inside them. Any other
pair needs an ordinary basket to reach the threshold; it is known from there,
and one lookup tells if the large basket holds it too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

CHUNK = 64  # items of an ordinary basket, and of a chunk of a larger one


def _pairs_within(held: DataFrame) -> DataFrame:
    """Every pair (ItemA < ItemB) of each basket of ``held`` (basket, item).

    Baskets are cut into chunks by a hash of the item, and each two chunks
    meet on their own, which spreads a basket's pairs over many tasks.
    """
    sizes = held.groupBy("basket").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    chunked = held.join(sizes, "basket").withColumn("own", F.pmod(F.xxhash64("item"), F.col("chunks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    left = chunked.select("basket", F.col("own").alias("chunk_a"), every.alias("chunk_b"), F.col("item").alias("ItemA"))
    right = chunked.select("basket", every.alias("chunk_a"), F.col("own").alias("chunk_b"), F.col("item").alias("ItemB"))
    return left.join(right, ["basket", "chunk_a", "chunk_b"]).where("ItemA < ItemB").select("ItemA", "ItemB")


def co_occurring_pairs(incidence: DataFrame, basket: str, item: str, min_support: int = 2) -> DataFrame:
    """Unordered item pairs (ItemA < ItemB) sharing at least ``min_support`` baskets.

    Returns ItemA, ItemB, Baskets (distinct baskets holding both).
    """
    spark = incidence.sparkSession
    held = (incidence.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
                     .where("basket is not null and item is not null").distinct())
    frequent = held.groupBy("item").count().where(F.col("count") >= min_support).select("item")
    held = held.join(frequent, "item", "left_semi")
    sizes = held.groupBy("basket").agg(F.count("*").alias("items")).where("items > 1")
    held = persist_table(held.join(sizes, "basket"), fresh_location(spark, "baskets"))
    large = held.where(F.col("items") > CHUNK).select("basket", "item")

    holders = large.groupBy("item").agg(F.count("*").alias("baskets"), F.min("basket").alias("basket"))
    several = F.col("baskets") >= min(2, min_support)
    found = (_pairs_within(held.where(F.col("items") <= CHUNK).select("basket", "item"))
             .unionByName(_pairs_within(large.join(holders.where(several).select("item"), "item", "left_semi")))
             .groupBy("ItemA", "ItemB").agg(F.count("*").alias("found")))
    # A pair with an item that one large basket holds can be in that basket only.
    alone = holders.where(~several).select("item", "basket")
    placed = (found.join(alone.toDF("ItemA", "basket_a"), "ItemA", "left").join(alone.toDF("ItemB", "basket_b"), "ItemB", "left")
                   .withColumn("basket", F.coalesce("basket_a", "basket_b"))
                   .withColumn("item", F.when(F.col("basket_a").isNotNull(), F.col("ItemB")).otherwise(F.col("ItemA"))))
    return (placed.join(large.withColumn("also", F.lit(1)), ["basket", "item"], "left")
                  .select("ItemA", "ItemB", (F.col("found") + F.coalesce("also", F.lit(0))).alias("Baskets"))
                  .where(F.col("Baskets") >= min_support))
