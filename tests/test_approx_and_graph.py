"""Approximate measures against exact answers, bundles against a union-find."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderdeck import jobs
from orderdeck.functions.dates import key_year_month


def test_distinct_customers_within_five_percent(spark, sf001):
    approx = {r["YearMonth"]: r["ApproxCustomers"]
              for r in jobs.approx_distinct_customers(spark, sf001).collect()}
    fact = jobs.star_of(spark, sf001).fact
    exact = {r["ym"]: r["n"] for r in fact.groupBy(key_year_month("OrderDateKey").alias("ym"))
             .agg(F.countDistinct("CustomerId").alias("n")).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_sales_quantiles_rank_bounds(spark, sf001):
    star = jobs.star_of(spark, sf001)
    rows = jobs.approx_sales_quantiles(spark, sf001).collect()
    lines = (star.fact.where(F.col("Sales").isNotNull())
             .join(star.dim_region, "RegionKey").select("Market", "Sales").collect())
    by_market: dict[str, list[float]] = {}
    for r in lines:
        by_market.setdefault(r["Market"], []).append(float(r["Sales"]))
    for r in rows:
        values = sorted(by_market[r["Market"]])
        n = len(values)
        assert r["Lines"] == n
        for p, v in [(0.5, r["MedianSales"]), (0.9, r["P90Sales"])]:
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any((p - 0.01) * n <= k <= (p + 0.01) * n for k in ranks)


def test_top_products_share(spark, sf001):
    fact = jobs.star_of(spark, sf001).fact
    n = fact.count()
    exact = {r["ProductCardId"]: r["count"] for r in fact.groupBy("ProductCardId").count().collect()}
    got = {r["ProductCardId"]: r["ApproxLines"] for r in jobs.approx_top_products(spark, sf001).collect()}
    for pid, c in exact.items():
        if c > 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n


def test_bundles_match_union_find(spark, odd):
    star = jobs.star_of(spark, odd)
    got = {r["ProductCardId"]: (r["ComponentId"], r["ComponentSize"])
           for r in jobs.product_bundle_components(spark, odd).collect()}
    orders: dict[int, set[int]] = {}
    products = set()
    for r in star.fact.select("OrderId", "ProductCardId").collect():
        products.add(r["ProductCardId"])
        if r["OrderId"] is not None:
            orders.setdefault(r["OrderId"], set()).add(r["ProductCardId"])
    shared: dict[tuple[int, int], int] = {}
    for items in orders.values():
        items = sorted(items)
        for i, a in enumerate(items):
            for b in items[i + 1:]:
                shared[(a, b)] = shared.get((a, b), 0) + 1
    parent = {p: p for p in products}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), k in shared.items():
        if k >= 2:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list[int]] = {}
    for p in products:
        members.setdefault(find(p), []).append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    assert got == expected
