"""How customers behave over time, and which of them may be the same person."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.functions.dates import key_to_date
from orderdeck.functions.text import fold_spelling
from orderdeck.operators.totals import attach_totals
from orderdeck.plans.star import Star
from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

# HyperLogLog registers of a daily summary (2 ** 14): a standard error of 0.8 %.
SKETCH_BITS = 14


def time_to_next_order(star: Star) -> DataFrame:
    """Share of customers still waiting for their next order, by days since the last one and by segment.

    Every day on which a customer orders starts a wait. Waits that have not
    ended count as at risk for as long as they have lasted (the estimator of
    Kaplan and Meier).
    """
    days = star.fact.where("CustomerId is not null").select("CustomerId", "OrderDateKey").distinct().withColumn("day", key_to_date("OrderDateKey"))
    following = F.lead("day").over(Window.partitionBy("CustomerId").orderBy("day"))
    waits = attach_totals(days.withColumn("next", following), star.fact.agg(F.max(key_to_date("OrderDateKey")).alias("last")))
    waits = waits.select("CustomerId", F.datediff(F.coalesce("next", "last"), "day").alias("Days"), F.col("next").isNotNull().alias("ended"))
    counts = (waits.join(star.dim_customer.select("CustomerId", "CustomerSegment"), "CustomerId")
                   .groupBy("CustomerSegment", "Days").agg(F.count_if("ended").alias("Returned"), F.count("*").alias("waits")))
    # From here on a row per segment and length of wait.
    segment = Window.partitionBy("CustomerSegment")
    longer = segment.orderBy(F.desc("Days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = segment.orderBy("Days").rowsBetween(Window.unboundedPreceding, 0)
    left = 1 - F.col("Returned") / F.col("AtRisk")
    return (counts.withColumn("AtRisk", F.sum("waits").over(longer)).where("Returned > 0")
                  .withColumn("steps", F.collect_list(left).over(shorter))
                  .select("CustomerSegment", "Days", "Returned", "AtRisk",
                          (100 * F.aggregate("steps", F.lit(1.0), lambda share, step: share * step)).alias("WaitingPct"))
                  .orderBy("CustomerSegment", "Days"))


def daily_customer_sketches(star: Star, path: str) -> DataFrame:
    """Store one summary of the customers of each order day and market in ``path``.

    Summaries are sketches, which can be merged: no customer counts twice for
    buying on several days or in several markets.
    """
    lines = star.fact.where("CustomerId is not null").groupBy("OrderDateKey", "RegionKey").agg(F.hll_sketch_agg("CustomerId", SKETCH_BITS).alias("sketch"))
    markets = lines.join(star.dim_region.select("RegionKey", "Market"), "RegionKey")
    return persist_table(markets.groupBy(key_to_date("OrderDateKey").alias("Day"), "Market").agg(F.hll_union_agg("sketch").alias("Customers")), path)


def active_customers(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Approximate distinct customers of each period and market, from daily summaries alone.

    ``periods`` has ``Period``, ``FirstDay`` and ``LastDay``. Returns a row per
    period and market, and one per period with a null ``Market`` for all.
    """
    days = periods.select("Period", F.explode(F.sequence("FirstDay", "LastDay")).alias("Day"))
    found = sketches.join(days, "Day").groupBy("Period", "Market").agg(F.hll_union_agg("Customers").alias("Customers"))
    both = found.unionByName(found.groupBy("Period").agg(F.hll_union_agg("Customers").alias("Customers")), allowMissingColumns=True)
    counts = both.select("Period", "Market", F.hll_sketch_estimate("Customers").cast("double").alias("ApproxCustomers"))
    # A period without sales still has a row for every market.
    markets = F.array_append(F.collect_set("Market"), F.lit(None).cast("string"))
    every = attach_totals(periods.select("Period"), sketches.agg(markets.alias("markets"))).select("Period", F.explode("markets").alias("_market"))
    here = (every["Period"] == counts["Period"]) & every["_market"].eqNullSafe(counts["Market"])
    return every.join(counts, here, "left").select(every["Period"], F.col("_market").alias("Market"), F.coalesce("ApproxCustomers", F.lit(0.0)).alias("ApproxCustomers"))


def rolling_active_customers(star: Star, days: int = 365) -> DataFrame:
    """Customers active in the ``days`` up to the end of each month, per market and in all."""
    sketches = daily_customer_sketches(star, fresh_location(star.fact.sparkSession, "daily-customers"))
    span = sketches.agg(F.trunc(F.min("Day"), "month").alias("first"), F.max("Day").alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")).withColumn("LastDay", F.last_day("month"))
    periods = months.select(F.date_format("month", "yyyy-MM").alias("Period"), F.date_sub("LastDay", days - 1).alias("FirstDay"), "LastDay")
    return active_customers(sketches, periods).withColumnRenamed("Period", "YearMonth").orderBy("YearMonth", F.col("Market").asc_nulls_first())


# --- customers recorded twice ------------------------------------------------------

BLOCK_ROWS = 2000  # texts that share a key and are compared in one task
TASK_TEXTS = 5000  # texts whose keys one task makes


def _keys(text: Column, limit: int, cut: int, own: bool) -> Column:
    """Keys under which texts within ``limit`` edits meet.

    If a text is cut in two (after ``cut`` eighths), one part at least has no
    more than half of the edits. Two such parts become equal when each loses
    that many characters, so the keys of a part are what is left of it. The
    ``own`` parts of a text are looked up among the beginnings and ends of
    texts as long or up to ``limit`` longer.
    """
    few = limit // 2

    @F.arrow_udf("array<string>")
    def keys(texts: pa.Array) -> pa.Array:
        def shortened(part: str, found: set[str]) -> set[str]:
            found, last = found | {part}, {part}
            for _ in range(few):
                last = {p[:i] + p[i + 1:] for p in last for i in range(len(p))}
                found |= last
            return found

        def of(text: str) -> list[str]:
            size = len(text)
            parts = [(n * cut // 8, n - n * cut // 8) for n in ([size] if own else range(max(0, size - limit), size + 1))]
            spare = range(0, 1) if own else range(-few, few + 1)
            starts = {n + more for n, _ in parts for more in spare if 0 <= n + more <= size}
            ends = {n + more for _, n in parts for more in spare if 0 <= n + more <= size}
            first, second = set(), set()
            for n in starts:
                first = shortened(text[:n], first)
            for n in ends:
                second = shortened(text[size - n:], second)
            return ["<" + k for k in first] + [">" + k for k in second]

        return pa.array([of(t.as_py()) for t in texts], pa.list_(pa.string()))

    return keys(text)


def _best_cut(texts: DataFrame) -> int:
    """After how many eighths to cut ``texts``, so that the fewest pairs share a part."""
    size = F.length("text")
    parts = []
    for cut in range(2, 7):
        at = F.floor(size * cut / 8).cast("int")
        parts += [F.struct(F.lit(cut).alias("cut"), F.xxhash64(F.lit(side), part).alias("part"))
                  for side, part in (("<", F.substring("text", 1, at)), (">", F.substring("text", at + 1, size)))]
    pairs = texts.select(F.inline(F.array(*parts))).groupBy("cut", "part").count().groupBy("cut").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs"))
    best = pairs.orderBy("pairs", "cut").first()
    return best["cut"] if best else 4


def compared_texts(texts: DataFrame, limit: int) -> DataFrame:
    """Pairs of texts, ``a`` and ``b``, that may be within ``limit`` edits, some of them repeated.

    Keys that very many texts share are cut into shares, so that no task compares more than
    about ``BLOCK_ROWS`` of them with each text that asks.
    """
    # Each text has many keys, so a small table is worth many tasks.
    texts, cut = texts.repartition(texts.count() // TASK_TEXTS + 1), _best_cut(texts)

    def keyed(own: bool, name: str) -> DataFrame:
        return texts.select(F.col("text").alias(name), F.explode(_keys(F.col("text"), limit, cut, own)).alias("key")).select(F.xxhash64("key").alias("key"), name)

    held = persist_table(keyed(True, "a"), fresh_location(texts.sparkSession, "text-keys"))
    # Few keys are so common; all others have one share.
    common = held.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("shares")).where("shares > 1")
    shares = F.coalesce("shares", F.lit(1))
    held = held.join(common, "key", "left").select("key", F.pmod(F.xxhash64("a"), shares).cast("int").alias("share"), "a")
    asked = keyed(False, "b").join(common, "key", "left").select("key", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"), "b")
    # Stored texts take far less room than texts in memory, so their size is no reason to broadcast them.
    return held.hint("merge").join(asked, ["key", "share"]).where("a != b").select("a", "b")


def close_texts(texts: DataFrame, limit: int) -> DataFrame:
    """Pairs of different texts within ``limit`` edits: ``a``, ``b`` (a < b) and ``distance``.

    ``texts`` has one column ``text`` without nulls or repeats.
    """
    near = compared_texts(texts, limit).withColumn("distance", F.levenshtein("a", "b", limit)).where("distance >= 0")
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance").distinct()


def similar_customers(dim_customer: DataFrame, limit: int = 3) -> DataFrame:
    """Pairs of customers whose name, city and zip code differ in at most ``limit`` characters.

    Case, accents and extra blanks don't count. Customers with a missing part
    are left out.
    """
    parts = ["CustomerFname", "CustomerLname", "CustomerCity", "CustomerZipcode"]
    known = dim_customer.select("CustomerId", F.concat_ws(" ", *parts).alias("raw"), *parts).dropna(subset=parts)
    spark = dim_customer.sparkSession
    named = known.select("CustomerId", F.btrim(F.regexp_replace(fold_spelling("raw"), r"(?U)\s+", " ")).alias("text"))
    named = persist_table(named, fresh_location(spark, "customer-texts"))
    same = named.select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(0).alias("distance")).groupBy("a", "b", "distance").count().where("count > 1").drop("count")
    near = close_texts(named.select("text").distinct(), limit).unionByName(same)
    one, two = named.select(F.col("CustomerId").alias("one"), F.col("text").alias("a")), named.select(F.col("CustomerId").alias("two"), F.col("text").alias("b"))
    pairs = near.join(one.hint("merge"), "a").join(two.hint("merge"), "b").where("one != two")
    return (pairs.select(F.least("one", "two").alias("CustomerA"), F.greatest("one", "two").alias("CustomerB"), F.col("distance").alias("Distance"))
                 .distinct().orderBy("CustomerA", "CustomerB"))
