"""Products bought together, and the bundles they form."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.functions.ratios import percent
from orderdeck.operators.components import connected_components
from orderdeck.operators.pairs import co_occurring_pairs
from orderdeck.operators.totals import attach_totals
from orderdeck.plans.star import Star
from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

MIN_SHARED_ORDERS = 2
TREE_BASKETS = 50_000  # baskets that one task turns into frequent-pattern trees


def product_pairs(star: Star, min_orders: int = MIN_SHARED_ORDERS) -> DataFrame:
    """Pairs of distinct products sharing at least ``min_orders`` orders."""
    pairs = co_occurring_pairs(star.fact, "OrderId", "ProductCardId", min_orders)
    orders = star.fact.agg(F.countDistinct("OrderId").alias("_orders"))
    return (attach_totals(pairs, orders)
            .select(F.col("ItemA").alias("ProductA"), F.col("ItemB").alias("ProductB"),
                    F.col("Baskets").alias("OrderCount"),
                    percent("Baskets", "_orders").alias("SupportPct"))
            .orderBy(F.desc("OrderCount"), "ProductA", "ProductB"))


def product_bundle_components(star: Star, min_orders: int = MIN_SHARED_ORDERS) -> DataFrame:
    """Each product's bundle: the connected group of products linked by shared orders."""
    links = co_occurring_pairs(star.fact, "OrderId", "ProductCardId", min_orders)
    nodes = star.fact.select(F.col("ProductCardId").alias("node")).where(F.col("node").isNotNull())
    comp = connected_components(nodes, links.select(F.col("ItemA").alias("a"),
                                                    F.col("ItemB").alias("b")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("ComponentSize"))
    return (comp.join(sizes, "component")
                .select(F.col("node").alias("ProductCardId"), F.col("component").alias("ComponentId"),
                        "ComponentSize")
                .orderBy("ProductCardId"))


def product_itemsets(star: Star, min_orders: int = MIN_SHARED_ORDERS) -> DataFrame:
    """For every set of three or more products bought together, how likely each of them joins the others.

    Sets are found by growing frequent-pattern trees, which Spark builds per
    group of products. Baskets and groups are as many as the orders ask for, as
    stored baskets are small and would else meet in a few tasks.
    """
    spark = star.fact.sparkSession
    held = star.fact.where("OrderId is not null and ProductCardId is not null").select("OrderId", "ProductCardId").distinct()
    baskets = persist_table(held.groupBy("OrderId").agg(F.collect_list("ProductCardId").alias("items")).select("items"), fresh_location(spark, "baskets"))
    orders = baskets.count()
    if orders < min_orders:
        return spark.createDataFrame([], "Others string, NextProduct long, OrderCount long, SupportPct double, ConfidencePct double, Lift double")
    # Half an order below the limit, so that rounding can't exclude sets that just reach it.
    parts = -(-orders // TREE_BASKETS)
    found = FPGrowth(itemsCol="items", minSupport=(min_orders - 0.5) / orders, numPartitions=parts).fit(baskets.repartition(parts)).freqItemsets
    name = lambda items: F.array_join(F.sort_array(items), ",")
    sets = persist_table(found.select(F.sort_array("items").alias("items"), "freq"), fresh_location(spark, "itemsets"))
    rules = (sets.where(F.size("items") >= 3).select("items", "freq", F.explode("items").alias("NextProduct"))
                 .withColumn("Others", name(F.array_remove("items", F.col("NextProduct")))))
    others = sets.where(F.size("items") >= 2).select(name(F.col("items")).alias("Others"), F.col("freq").alias("without"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("NextProduct"), F.col("freq").alias("alone"))
    confidence = percent("freq", "without")
    return (rules.join(others, "Others").join(single, "NextProduct")
                 .select("Others", "NextProduct", F.col("freq").alias("OrderCount"), percent("freq", F.lit(orders)).alias("SupportPct"),
                         confidence.alias("ConfidencePct"), (confidence / percent("alone", F.lit(orders))).alias("Lift"))
                 .orderBy(F.desc("OrderCount"), "Others", "NextProduct"))


def product_rank(star: Star, min_orders: int = MIN_SHARED_ORDERS, damping: float = 0.85, accuracy: float = 1e-7) -> DataFrame:
    """How central each product is to what customers buy together (PageRank over shared orders).

    Starts from each product's share of all links, which is near the solution
    for links that count both ways, and repeats until no rank can be further
    off than ``accuracy`` of the lowest possible rank. Each round is stored.
    """
    spark = star.fact.sparkSession
    pairs = persist_table(co_occurring_pairs(star.fact, "OrderId", "ProductCardId", min_orders), fresh_location(spark, "product-pairs"))
    links = pairs.select(F.explode(F.array(F.struct(F.col("ItemA").alias("p"), F.col("ItemB").alias("q"), "Baskets"),
                                           F.struct(F.col("ItemB").alias("p"), F.col("ItemA").alias("q"), "Baskets"))).alias("l")).select("l.*")
    weights = links.groupBy(F.col("p").alias("q")).agg(F.sum("Baskets").alias("weight"), F.count("*").alias("Links"))
    links = persist_table(links.join(weights, "q").select("p", "q", (F.col("Baskets") / F.col("weight")).alias("share")), fresh_location(spark, "product-links"))
    products = star.fact.where("ProductCardId is not null").select(F.col("ProductCardId").alias("q")).distinct()
    nodes = persist_table(products.join(weights, "q", "left").na.fill(0), fresh_location(spark, "products"))
    count, total = nodes.agg(F.count("*"), F.sum("weight")).first()
    if not count:
        return nodes.select(F.col("q").alias("ProductCardId"), "Links", F.lit(0.0).alias("Rank"))
    ranks = nodes.select("q", "Links", ((1 - damping) / count + damping * F.col("weight") / max(total, 1)).alias("Rank"))
    far = 1.0
    while far > accuracy * (1 - damping) / count:
        received = links.join(ranks, "q").groupBy("p").agg(F.sum(F.col("Rank") * F.col("share")).alias("received"))
        alone = ranks.agg(F.coalesce(F.sum(F.when(F.col("Links") == 0, F.col("Rank"))), F.lit(0.0))).first()[0]
        new = (1 - damping) / count + damping * (F.coalesce("received", F.lit(0.0)) + alone / count)
        stored = persist_table(ranks.join(received.withColumnRenamed("p", "q"), "q", "left").select("q", "Links", new.alias("Rank"), F.abs(new - F.col("Rank")).alias("moved")),
                               fresh_location(spark, "product-ranks"))
        # All further rounds together move the ranks by no more than this.
        far = stored.agg(F.sum("moved")).first()[0] * damping / (1 - damping)
        ranks = stored.drop("moved")
    return ranks.select(F.col("q").alias("ProductCardId"), "Links", "Rank").orderBy(F.desc("Rank"), "ProductCardId")
