"""Connected components on hand-built graphs: a long path, a star, isolated
nodes and several separate pieces."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from orderdeck.operators import pairs
from orderdeck.operators.components import connected_components
from orderdeck.operators.pairs import co_occurring_pairs


def test_components_of_paths_stars_and_singletons(spark):
    edges = [(i, i + 1) for i in range(100, 160)]          # a long path, listed in order
    edges += [(500, k) for k in range(501, 520)]           # a star around its smallest node
    edges += [(905, 903), (903, 901), (901, 902)]          # edges given in both directions
    nodes = sorted({n for e in edges for n in e} | {7, 8})  # 7 and 8 have no edges
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {n: (100 if 100 <= n <= 160 else 500 if 500 <= n < 520 else 901 if n > 900 else n)
            for n in nodes}
    assert got == want


def test_pairs_in_a_large_basket_are_counted_once(spark):
    # One basket of 150 items (split into chunks) and a second basket
    # sharing a few of them; pairs need two shared baskets.
    rows = [(1, i) for i in range(150)] + [(2, i) for i in (3, 5, 140)] + [(3, 5), (3, 140), (3, 3)]
    df = spark.createDataFrame(rows + rows[:10], "basket long, item long")  # repeated rows on purpose
    got = {(r["ItemA"], r["ItemB"]): r["Baskets"] for r in
           co_occurring_pairs(df, "basket", "item", 2).collect()}
    assert got == {(3, 5): 3, (3, 140): 3, (5, 140): 3}


@pytest.mark.parametrize("min_support", [1, 2, 3])
def test_pairs_of_many_large_baskets_match_plain_counting(spark, monkeypatch, min_support):
    monkeypatch.setattr(pairs, "CHUNK", 6)
    rng = random.Random(4)
    baskets = {b: rng.sample(range(40 + b), rng.choice([1, 2, 4, 6, 7, 15, 30])) for b in range(30)}
    df = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items] + [(None, 1), (None, 2), (3, None)],
                               "basket long, item long")
    counts = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    got = {(r["ItemA"], r["ItemB"]): r["Baskets"] for r in co_occurring_pairs(df, "basket", "item", min_support).collect()}
    assert got == {pair: n for pair, n in counts.items() if n >= min_support}


def test_a_huge_basket_alone_yields_no_pairs(spark):
    rows = [(1, i) for i in range(3000)] + [(10 + i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "basket long, item long")
    assert co_occurring_pairs(df, "basket", "item", 2).count() == 0
