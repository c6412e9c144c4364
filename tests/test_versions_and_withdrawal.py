"""Loads that keep history or take an extract back, against plain Python over the same lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderdeck import jobs
from orderdeck import schema as S
from orderdeck.operators.spread import join_spread
from orderdeck.plans import versioned
from orderdeck.plans.dashboard import order_details
from orderdeck.plans.lines import ORDER_TS, prepare_lines
from orderdeck.session import fresh_location
from orderdeck.sources.tables import read_order_lines
from tests.made_up import order_lines


def test_lines_belong_to_the_versions_valid_when_ordered(spark, odd):
    lines = prepare_lines(read_order_lines(spark, odd)).where(F.col("Reason").isNull()).collect()
    number = {}
    for key, attributes in (("CustomerId", S.CUSTOMER_ATTRIBUTES), ("ProductCardId", S.PRODUCT_ATTRIBUTES)):
        last = {}
        for r in sorted(lines, key=lambda r: (r[ORDER_TS], r["OrderItemId"])):
            now = tuple(r[a] for a in attributes)
            version, before = last.get(r[key], (0, None))
            last[r[key]] = (version + (now != before), now)
            number[key, r["OrderItemId"]] = last[r[key]][0]
    want = {(r["OrderItemId"], r["CustomerId"], number["CustomerId", r["OrderItemId"]], r["CustomerSegment"], r["CustomerCity"], r["ProductCardId"],
             number["ProductCardId", r["OrderItemId"]], r["ProductName"], r["ProductPrice"], r["CategoryName"]) for r in lines}
    found = jobs.load_versioned_warehouse(spark, odd).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_lines_move_with_the_attributes_of_one_member_at_a_time(spark, monkeypatch):
    moved, number = {}, versioned.number_versions

    def watched(lines, key, *rest):
        moved[key] = set(lines.columns)
        return number(lines, key, *rest)

    monkeypatch.setattr(versioned, "number_versions", watched)
    found = versioned.load_versioned_warehouse(order_lines(spark, 60), fresh_location(spark, "test-versions"))
    assert found.count() == 60 and found.agg(F.max("ProductVersion")).first()[0] > 1
    assert not moved["CustomerId"] & set(S.PRODUCT_ATTRIBUTES) and not moved["ProductCardId"] & set(S.CUSTOMER_ATTRIBUTES)


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_hot_key_is_joined_apart(spark, odd, no_broadcast):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key"), "id")
    lookup = spark.range(1000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    found = join_spread(rows, lookup, ["key"], hot_rows=100)
    assert found.exceptAll(rows.join(lookup, "key")).isEmpty() and found.count() == 1000
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    star = jobs.star_of(spark, odd)
    assert order_details(star).count() == star.fact.count()
