"""Column functions and small operators on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderdeck.functions.dates import date_key, parse_us_datetime
from orderdeck.functions.text import fold_spelling, fold_text
from orderdeck.operators import versions
from orderdeck.operators.positions import equal_count_bucket, global_positions, ntile_over
from orderdeck.operators.versions import first_per_key, latest_line_versions
from orderdeck.session import fresh_location


def test_parse_us_datetime(spark):
    cases = {
        "1/6/2015 20:04": dt.datetime(2015, 1, 6, 20, 4),
        "01/06/2015 20:04": dt.datetime(2015, 1, 6, 20, 4),
        "2/29/2016 0:00": dt.datetime(2016, 2, 29, 0, 0),
        "2/30/2016 4:10": None, "n/a": None, "": None, "2016-07-04 10:15": None,
        "13/1/2016 1:00": None, "1/1/2016 24:00": None, "1/1/2016 23:60": None,
        "1/1/2016 23:5": None, " 1/1/2016 2:00": None, "1/1/20161 2:00": None, None: None,
        "1/1/2016 2:00\n": None, "1/1/2016 2:00 ": None, "0/1/2016 2:00": None, "2/29/2015 2:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_us_datetime("s").alias("t")).collect()}
    assert got == cases
    key = df.select(date_key(parse_us_datetime("s")).alias("k")).where("k is not null")
    assert sorted(r["k"] for r in key.collect()) == [20150106, 20150106, 20160229]


def test_fold_ignores_case_and_accents_only():
    assert fold_text("México") == fold_text("MEXICO") == fold_text("mexico")
    assert fold_text("Fiver ") != fold_text("Fiver")
    assert fold_text("Standard Class\r") != fold_text("Standard Class")
    assert fold_text("Ñaña") == fold_text("nana")
    assert fold_text(None) is None


def test_fold_spelling_matches_python(spark):
    words = ["México", "MEXICO", "Panamá", "Ñaña", "Fiver ", "Straße", None, "Standard Class\r"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["f"] for r in df.select("w", fold_spelling("w").alias("f")).collect()}
    assert got == {w: fold_text(w) for w in words}


def test_global_positions_and_ntile_match_window(spark):
    rows = [(i, (i * 7919) % 13) for i in range(1, 203)]  # ties on purpose
    df = spark.createDataFrame(rows, "id long, v long")
    order = [F.desc("v"), F.asc("id")]
    pos = {r["id"]: r["Position"] for r in global_positions(df, order, partitions=5).collect()}
    ref = {r["id"]: r["p"] for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert pos == ref
    for n in [1, 2, 3, 4, 5, 7, 9, 61]:
        small = df.where(F.col("id") <= n)
        got = {r["id"]: r["q"] for r in ntile_over(small, order, 4, "q").collect()}
        want = {r["id"]: r["q"] for r in small.withColumn("q", F.ntile(4).over(Window.orderBy(*order))).collect()}
        assert got == want


def test_equal_count_bucket_sizes(spark):
    df = spark.range(1, 24).select(F.col("id").alias("pos"))
    got = [r["b"] for r in df.select(equal_count_bucket(F.col("pos"), F.lit(23), 4).alias("b"))
           .orderBy("pos").collect()]
    assert got == [1] * 6 + [2] * 6 + [3] * 6 + [4] * 5


def test_rows_per_key_are_picked_with_one_sort(spark):
    lines = spark.createDataFrame([(1, 10, 7, "a"), (1, 20, 7, "b"), (2, 10, 7, "b"), (2, 10, 7, "b"), (3, 5, 8, None)],
                                  "OrderItemId long, extracted_at long, member long, name string")
    latest = latest_line_versions(lines)
    first = first_per_key(lines.select("member", "name", "OrderItemId"), "member", "OrderItemId")
    assert sorted(tuple(r)[:2] for r in latest.collect()) == [(1, 20), (2, 10), (3, 5)]
    assert {r.member: r.OrderItemId for r in first.collect()} == {7: 1, 8: 3}

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines()

    assert sum("Sort [" in step for step in plan(latest)) == 1
    # All rows of the table are hashed first; only what differs is sorted.
    steps = plan(first)
    assert max(i for i, step in enumerate(steps) if "HashAggregate" in step) > max(i for i, step in enumerate(steps) if "Sort [" in step)


def test_only_lines_with_several_rows_are_moved(spark, monkeypatch):
    lines = spark.createDataFrame([(1, 10), (1, 20), (2, 10), (3, 5), (3, 5), (4, 7), (None, 1), (None, 2)], "OrderItemId long, extracted_at long")
    pick, moved = versions.latest_line_versions, []

    def watched(rows):
        moved.append(rows.count())
        return pick(rows)

    monkeypatch.setattr(versions, "latest_line_versions", watched)
    want = [(1, 20), (2, 10), (3, 5), (4, 7), (None, 2)]
    for limit in (versions.SENT_IDS, 0):
        monkeypatch.setattr(versions, "SENT_IDS", limit)
        found = versions.latest_of_repeated(lines, fresh_location(spark, "test-repeated"))
        assert sorted(map(tuple, found.collect()), key=str) == want
    assert moved == [6, 8]
