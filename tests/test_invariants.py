"""Invariants that hold on any input: totals agree across reports, quartiles
are balanced, and results do not depend on the number of shuffle partitions."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from orderdeck import jobs
from orderdeck.plans import reports
from orderdeck.plans.star import build_star
from orderdeck.sources.tables import read_order_lines


def test_sales_agree_across_reports(spark, sf001):
    star = jobs.star_of(spark, sf001)
    total = star.fact.agg(F.sum("Sales")).first()[0]
    assert reports.sales_by_month(star).agg(F.sum("TotalSales")).first()[0] == total
    assert reports.profit_by_region(star).agg(F.sum("TotalSales")).first()[0] == total
    assert reports.sales_by_category(star).agg(F.sum("TotalSales")).first()[0] == total
    assert reports.running_sales(star).orderBy(F.desc("YearMonth")).first()["RunningTotalSales"] == total
    levels = jobs.regional_sales(spark, sf001).groupBy("GeoLevel").agg(F.sum("TotalSales").alias("s"))
    assert {r["s"] for r in levels.collect()} == {total}


def test_quartiles_balanced(spark, sf001):
    sizes = Counter(r["VelocityQuartile"] for r in jobs.product_velocity(spark, sf001).collect())
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_results_independent_of_partitioning(spark, odd):
    lines = read_order_lines(spark, odd)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            star = build_star(lines.repartition(int(n)))
            out.append((sorted(map(tuple, reports.product_velocity(star).collect())),
                        sorted(map(tuple, star.dim_region.collect())),
                        sorted(map(tuple, reports.top_customers(star).collect()))))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
