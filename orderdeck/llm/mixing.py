"""Mixing sources to target weights by capped water-filling.

The words to take are shared out by the weight of each source. No source gives
more than a number of epochs of its own words; what it can't give goes to the
others in proportion to their weights. Documents are then repeated as often
as their source's target asks: whole repetitions for all, and one more for a
seeded sample that makes up the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

SPOT_BITS = 40  # a document's seeded place among those of its source
CELL_BITS = 10
LARGE = 0.01  # a document with more of its source's words than this is large


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def _spot(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - SPOT_BITS)


def fill_targets(sources: DataFrame, weights: Sequence[float], epochs: float, share: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    ``weights`` repeat over the sources in order of name, a null name last.
    The level at which all sources together give ``share`` of all words is
    found from the sources sorted by when they reach their cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = (sources.withColumn("weight", F.element_at(F.lit(list(map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1))
                      .withColumn("cap", epochs * F.col("source_size"))
                      .withColumn("full_at", F.col("cap") / F.col("weight")))
    order = [F.col("full_at"), F.col("source").asc_nulls_last()]
    before, onwards = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1), Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    total = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(total) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    # The first source that isn't full at the level it would set is the one that sets it.
    return (weighed.withColumn("level", level)
                   .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(total))
                   .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
                   .select("source", "source_size", "target"))


def _key(source: Column) -> Column:
    """A source's name for joins: never null, and different for a null and an empty name."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _limits(docs: DataFrame, goals: DataFrame) -> DataFrame:
    """Per source, the spot below which documents add up to ``goal`` words, to the nearest document.

    ``docs`` has ``key``, ``size`` and ``spot``, ``goals`` has ``key`` and
    ``goal``; returns ``key``, ``limit`` and ``words`` (those below the limit).
    Only the cell of spots in which the goal falls is put in order.
    """
    cell = F.shiftright("spot", SPOT_BITS - CELL_BITS)
    cells = docs.groupBy("key", cell.alias("cell")).agg(F.sum("size").alias("words"))
    by_cell, by_spot = Window.partitionBy("key").orderBy("cell"), Window.partitionBy("key").orderBy("spot")
    sums = cells.withColumn("upto", F.sum("words").over(by_cell)).join(goals, "key")
    # The last cell that begins under the goal; it may end under it if all documents do.
    border = sums.where(F.col("upto") - F.col("words") < F.col("goal")).groupBy("key").agg(
        F.max("cell").alias("cell"), F.max(F.col("upto")).alias("upto"), F.max_by("words", "cell").alias("words"), F.first("goal").alias("goal"))
    inside = (docs.withColumn("cell", cell).join(border.withColumn("before", F.col("upto") - F.col("words")).select("key", "cell", "before", "goal"), ["key", "cell"])
                  .withColumn("upto", F.col("before") + F.sum("size").over(by_spot)))
    near = F.col("upto") - F.col("size") / 2 <= F.col("goal")
    return (inside.groupBy("key").agg(F.max(F.when(near, F.col("spot") + 1)).alias("last"), F.max(F.when(near, F.col("upto"))).alias("upto"),
                                      F.first("cell").alias("cell"), F.first("before").alias("before"))
                  .select("key", F.coalesce("last", F.shiftleft("cell", SPOT_BITS - CELL_BITS)).alias("limit"),
                          F.coalesce("upto", "before").alias("words")))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), epochs: int = 3, share: float = 1.0, seed: int = 11) -> DataFrame:
    """One row per source: its size, its target and which of its documents are taken how often.

    The sample for the last repetition takes large documents first and lets
    small ones fill up to the target, so one long text can't miss it by much.
    """
    spark = docs.sparkSession
    sized = persist_table(docs.select("source", _key(F.col("source")).alias("key"), count_words(F.col("text")).alias("size"), _spot(seed).alias("spot")),
                          fresh_location(spark, "sizes"))
    sources = fill_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, epochs, share)
    sources = persist_table(
        sources.withColumn("key", _key(F.col("source")))
               .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), fresh_location(spark, "sources"))
    sized = sized.join(sources.select("key", "source_size", "rest"), "key")
    is_large = F.col("size") > LARGE * F.col("source_size")
    large, small = sized.where(is_large), sized.where(~is_large)
    goals = large.groupBy("key").agg((F.first("rest") * F.sum("size") / F.first("source_size")).alias("goal"))
    first = persist_table(_limits(large, goals), fresh_location(spark, "large-limits")).select("key", F.col("limit").alias("large_limit"), F.col("words").alias("taken"))
    left = sources.join(first, "key", "left").withColumn("goal", F.col("rest") - F.coalesce("taken", F.lit(0)))
    second = _limits(small, left.select("key", "goal")).select("key", F.col("limit").alias("small_limit"))
    return persist_table(
        left.join(second, "key", "left").select("key", "source_size", "target", "whole", F.coalesce("large_limit", F.lit(0)).alias("large_limit"),
                                                F.coalesce("small_limit", F.lit(0)).alias("small_limit")), fresh_location(spark, "mix"))


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 11) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes a row) to every row.

    Rows that share an id and source are taken alike; a null source is a
    source of its own. Existing columns of these names are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*added)
    extra = F.col("_spot") < F.when(F.col("size") > LARGE * F.col("source_size"), F.col("large_limit")).otherwise(F.col("small_limit"))
    return (docs.withColumns({"size": count_words(F.col("text")), "_spot": _spot(seed), "_key": _key(F.col("source"))})
                .join(plan.withColumnRenamed("key", "_key"), "_key")
                .withColumn("copies", F.col("whole") + extra.cast("long"))
                .select(*docs.columns, *added))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), epochs: int = 3, share: float = 1.0, seed: int = 11) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with all its columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    taken = with_copies(rows, plan_mix(docs, weights, epochs, share, seed), seed)
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")
