"""Jobs that SQL can't state plainly, against brute-force versions; names and texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderdeck import jobs
from orderdeck.plans import baskets, customers


@pytest.fixture(scope="module")
def held(spark, odd) -> dict[int, set[int]]:
    """Products of each order."""
    found = defaultdict(set)
    for order, product in jobs.star_of(spark, odd).fact.select("OrderId", "ProductCardId").collect():
        found[order].add(product)
    return found


def test_itemsets_match_plain_counting(spark, odd, held):
    count = Counter(items for products in held.values() for size in range(1, len(products) + 1) for items in itertools.combinations(sorted(products), size))
    total = len(held)
    want = {}
    for items, orders in count.items():
        if len(items) > 2 and orders > 1:
            for product in items:
                others = tuple(i for i in items if i != product)
                confidence = orders / count[others] * 100
                want[",".join(map(str, others)), product] = (orders, orders / total * 100, confidence, confidence / (count[product,] / total * 100))
    found = {(r.Others, r.NextProduct): tuple(r)[2:] for r in jobs.product_itemsets(spark, odd).collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_rank_solves_its_equation(spark, odd, held):
    products = sorted(set().union(*held.values()))
    place = {product: i for i, product in enumerate(products)}
    links = np.zeros((len(products), len(products)))
    for (a, b), orders in Counter(pair for items in held.values() for pair in itertools.combinations(sorted(items), 2)).items():
        if orders >= baskets.MIN_SHARED_ORDERS:
            links[place[a], place[b]] = links[place[b], place[a]] = orders
    weight, n = links.sum(0), len(products)
    step = np.where(weight > 0, links / np.maximum(weight, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    found = {r.ProductCardId: (r.Links, r.Rank) for r in jobs.product_rank(spark, odd).collect()}
    assert {p: k for p, (k, _) in found.items()} == {p: int((links[place[p]] > 0).sum()) for p in products}
    assert [found[p][1] for p in products] == pytest.approx(exact, rel=1e-6)
    assert sum(rank for _, rank in found.values()) == pytest.approx(1)


def test_active_customers_are_close_to_exact_counts(spark, sf001):
    star = jobs.star_of(spark, sf001)
    lines = star.fact.join(star.dim_region, "RegionKey").select("OrderDateKey", "Market", "CustomerId").toPandas()
    lines["day"] = np.array([f"{k // 10000}-{k // 100 % 100:02d}-{k % 100:02d}" for k in lines.OrderDateKey], "datetime64[D]")
    found = jobs.rolling_active_customers(spark, sf001).collect()
    months = np.arange(lines.day.min().to_numpy().astype("datetime64[M]"), lines.day.max().to_numpy().astype("datetime64[M]") + 1)
    assert {(r.YearMonth, r.Market) for r in found} == {(str(m), market) for m in months for market in [None, *lines.Market.unique()]}
    for r in found:
        last = (np.datetime64(r.YearMonth) + 1).astype("datetime64[D]") - 1
        rows = lines[(lines.day > last - 365) & (lines.day <= last)]
        exact = rows[(rows.Market == r.Market) | (r.Market is None)].CustomerId.nunique()
        assert abs(r.ApproxCustomers - exact) <= 0.05 * exact


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("block", [2, 2000])
def test_all_close_texts_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(customers, "BLOCK_ROWS", block)
    rng = random.Random(8)
    texts = {"", "a", "abcd"}
    for _ in range(40):
        text = "".join(rng.choices("abcdeé", k=rng.randint(0, 14)))
        for _ in range(4):  # a text and what a few typing errors make of it
            texts.add(text)
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(["", "x", "é"]) + text[at + rng.randint(0, 1):]
    want = {(*sorted(pair, key=str.encode), d) for pair in itertools.combinations(texts, 2) if (d := distance(*pair)) <= 3}
    found = customers.close_texts(spark.createDataFrame([(t,) for t in texts], "text string"), 3)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_similar_customers(spark):
    people = [(1, "José", "Ruiz", "Leon", "12345"), (2, "JOSE ", "Ruíz", "Leon", "12345"), (3, "Jose", "Ruis", "Leon", "12346"),
              (4, "Maria", "Ruiz", "Leon", "12345"), (5, "Jose", "Ruiz", "Leon", None)]
    names = ["CustomerId", "CustomerFname", "CustomerLname", "CustomerCity", "CustomerZipcode"]
    found = customers.similar_customers(spark.createDataFrame(people, "CustomerId long, " + ", ".join(f"{n} string" for n in names[1:])))
    assert list(map(tuple, found.collect())) == [(1, 2, 0), (1, 3, 2), (2, 3, 2)]


def test_few_texts_are_compared_though_many_share_names(spark):
    rng = random.Random(3)
    texts = {f"maria ruiz-{rng.choice(['leon', 'lima', 'jaen'])} {rng.randrange(10 ** 8):08d}" for _ in range(1500)}
    compared = customers.compared_texts(spark.createDataFrame([(t,) for t in texts], "text string"), 3)
    assert compared.count() < len(texts) ** 2 / 4


def test_itemset_trees_are_spread_by_orders(spark, odd, held, monkeypatch):
    used = []
    grow = baskets.FPGrowth

    def watched(**settings):
        used.append(settings.get("numPartitions", 1))
        return grow(**settings)

    want = set(map(tuple, jobs.product_itemsets(spark, odd).collect()))
    monkeypatch.setattr(baskets, "FPGrowth", watched)
    monkeypatch.setattr(baskets, "TREE_BASKETS", 100)
    assert set(map(tuple, jobs.product_itemsets(spark, odd).collect())) == want
    assert used == [-(-len(held) // 100)] and used[0] > 1
