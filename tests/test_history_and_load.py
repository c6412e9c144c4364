"""Histories, loads and incremental merges against brute-force versions."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderdeck import jobs
from orderdeck import schema as S
from orderdeck.plans.lines import ORDER_TS, prepare_lines, reject_reason, with_date_keys
from orderdeck.plans.merge import FactStore, merge_extract_files, merge_extracts
from orderdeck.plans.star import load_star, read_star
from orderdeck.session import fresh_location
from orderdeck.sources.tables import read_order_lines
from tests.made_up import order_lines


def _fresh(spark, name):
    root = spark.conf.get("spark.checkpoint.dir")
    return os.path.join(root, "tests", name + "-" + next(tempfile._get_candidate_names()))


def test_customer_history_matches_python(spark, odd):
    lines = (prepare_lines(read_order_lines(spark, odd)).where(F.col("Reason").isNull())
             .select("CustomerId", ORDER_TS, "OrderItemId", *S.CUSTOMER_ATTRIBUTES).collect())
    by_customer: dict[int, list] = {}
    for r in sorted(lines, key=lambda r: (r["CustomerId"], r[ORDER_TS], r["OrderItemId"])):
        by_customer.setdefault(r["CustomerId"], []).append(r)
    expected = set()
    for cid, rows in by_customer.items():
        periods = []
        for r in rows:
            attrs = tuple(r[a] for a in S.CUSTOMER_ATTRIBUTES)
            if not periods or periods[-1][0] != attrs:
                periods.append((attrs, r[ORDER_TS]))
        for i, (attrs, start) in enumerate(periods):
            end = periods[i + 1][1] if i + 1 < len(periods) else None
            expected.add((cid, i + 1, *attrs, start, end, end is None))
    got = {tuple(r) for r in jobs.customer_history(spark, odd).collect()}
    assert got == expected


def _same_fact(a, b):
    cols = [c for c in S.FACT_COLUMNS if c not in ("RegionKey", "ShippingModeKey")]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0
    for key in ("RegionKey", "ShippingModeKey"):
        pairs = a.select("OrderItemId", F.col(key).alias("x")).join(
            b.select("OrderItemId", F.col(key).alias("y")), "OrderItemId")
        n = pairs.select("x", "y").distinct().count()
        assert n == pairs.select("x").distinct().count() == pairs.select("y").distinct().count()


def test_incremental_merge_survives_stops_and_late_extracts(spark, odd, monkeypatch):
    lines = read_order_lines(spark, odd)
    location = _fresh(spark, "merge")
    stamps = [r[0] for r in lines.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    late, half = stamps[3], stamps[len(stamps) // 2]
    merge_extracts(lines.where((F.col("extracted_at") < half) & (F.col("extracted_at") != late)), location)
    # A run that stops after each of its writes in turn leaves nothing behind.
    append = FactStore._append
    for writes in range(1, 5):
        left = iter(range(writes))

        def stops(self, *args):
            append(self, *args)
            if next(left) == writes - 1:
                raise InterruptedError

        monkeypatch.setattr(FactStore, "_append", stops)
        with pytest.raises(InterruptedError):
            merge_extracts(lines, location)
    monkeypatch.setattr(FactStore, "_append", append)
    merged = merge_extracts(lines, location)
    _same_fact(merged, jobs.fact_orders(spark, odd))
    store = FactStore(spark, location)
    assert len(store.applied()) == len(stamps)
    # Applying an extract again changes nothing.
    store.apply(lines.where(F.col("extracted_at") == stamps[0]), sorted(store.applied())[:1])
    _same_fact(store.fact(), jobs.fact_orders(spark, odd))


def test_changed_extracts_are_applied_again(spark, odd):
    lines = read_order_lines(spark, odd)
    location = _fresh(spark, "merge")
    stamps = [r[0] for r in lines.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    # Part of every extract is there at first, with other sales.
    merge_extracts(lines.where("OrderItemId % 3 > 0").withColumn("Sales", F.col("OrderItemId").cast(lines.schema["Sales"].dataType)), location)
    _same_fact(merge_extracts(lines, location), jobs.fact_orders(spark, odd))
    assert len(FactStore(spark, location).applied()) == len(stamps)
    # Lines that newer extracts take back are again as older ones have them.
    least = lines.groupBy("extracted_at").agg(F.min("OrderItemId").alias("least"))
    fewer = (lines.join(least, "extracted_at").where((F.col("OrderItemId") % 3 > 0) | (F.col("OrderItemId") == F.col("least"))
                                                     | (F.col("extracted_at") < stamps[len(stamps) // 2])).select(lines.columns))
    _same_fact(merge_extracts(fewer, location), merge_extracts(fewer, _fresh(spark, "merge")))


def test_create_warehouse_registers_tables(spark, odd):
    out = {r["TableName"] for r in jobs.create_warehouse(spark, odd, "wh_test").collect()}
    assert out == {"DimDate", "DimCustomer", "DimProduct", "DimRegion", "DimShipping",
                   "FactOrders", "Rejects"}
    fact = spark.sql("SELECT count(*) FROM wh_test.FactOrders").first()[0]
    assert fact == jobs.fact_orders(spark, odd).count()


def test_slice_star_by_any_attribute(spark, odd):
    from orderdeck.plans.dashboard import slice_star
    star = jobs.star_of(spark, odd)
    sliced = slice_star(star, ShippingMode="same day", DepartmentName="FOOTWEAR")
    modes = star.dim_shipping.where(F.lower("ShippingMode") == "same day").select("ShippingModeKey")
    products = star.dim_product.where(F.lower("DepartmentName") == "footwear").select("ProductCardId")
    want = star.fact.join(modes, "ShippingModeKey", "left_semi").join(products, "ProductCardId", "left_semi")
    assert sliced.fact.count() == want.count() > 0


def test_a_merge_reads_new_files_and_writes_touched_years(spark, odd):
    folder, location = _fresh(spark, "landing"), _fresh(spark, "merge")
    lines = read_order_lines(spark, odd).where("extracted_at IS NOT NULL")
    last = lines.agg(F.max("extracted_at")).first()[0]
    lines.where(F.col("extracted_at") != last).repartitionByRange(12, "extracted_at").write.parquet(folder)
    merge_extract_files(spark, folder, location)
    store = FactStore(spark, location)
    files, years = store.known_files().select("file_path").distinct().count(), store._stored()[1]
    assert len(years) > 2 and files > 10
    # Nothing new: nothing is read or written.
    merge_extract_files(spark, folder, location)
    assert store.known_files().select("file_path").distinct().count() == files and store._stored()[1] == years

    lines.where(F.col("extracted_at") == last).coalesce(1).write.mode("append").parquet(folder)
    merged = merge_extract_files(spark, folder, location)
    assert store.known_files().select("file_path").distinct().count() == files + 1
    _same_fact(merged, merge_extracts(lines, _fresh(spark, "merge")))
    _same_fact(merged, store.fact())
    kept = {year for year, place in store._stored()[1].items() if years.get(year) == place}
    assert "2015" in kept and "2018" not in kept
    assert merged.count() + store.rejects().count() == lines.select("OrderItemId").distinct().count()


def test_a_line_that_changes_its_year_is_kept_once(spark, odd):
    location = _fresh(spark, "merge")
    line = read_order_lines(spark, odd)
    loads = with_date_keys(line).where(reject_reason().isNull() & F.col("OrderDateKey").between(20160101, 20161231))
    first = spark.createDataFrame(loads.select(line.columns).dropDuplicates(["OrderItemId"]).orderBy("OrderItemId").limit(5).collect(), line.schema).coalesce(1)
    later = first.limit(2).withColumn("OrderDate", F.lit("3/4/2017 5:06")).withColumn("extracted_at", F.expr("extracted_at + interval 700 days"))
    broken = first.limit(1).withColumn("OrderDate", F.lit("n/a")).withColumn("extracted_at", F.expr("extracted_at + interval 800 days"))
    grown = first
    for newer in (later, broken):
        merge_extracts(grown, location)
        grown = grown.unionByName(newer)
    merged = merge_extracts(grown, location)
    _same_fact(merged, merge_extracts(grown, _fresh(spark, "merge")))
    assert merged.count() == len(first.collect()) - 1
    assert FactStore(spark, location).rejects().count() == 1


def test_a_batch_without_rows_counts_as_applied(spark, odd):
    lines, store = read_order_lines(spark, odd), FactStore(spark, _fresh(spark, "merge"))
    store.apply(lines.limit(0), ["nothing"])
    assert store.compact().isEmpty() and store.rejects().isEmpty() and set(store.applied()) == {"nothing"}
    store.apply(lines, ["all"])
    _same_fact(store.compact(), jobs.fact_orders(spark, odd))
    store.apply(lines.limit(0), ["nothing again"])
    _same_fact(store.compact(), jobs.fact_orders(spark, odd))
    assert set(FactStore(spark, store.location).applied()) == {"nothing", "all", "nothing again"}


def test_fact_rows_are_stored_by_day_without_moving(spark):
    location = fresh_location(spark, "test-layout")
    load_star(order_lines(spark, 400).repartitionByRange(4, "OrderItemId"), location)
    files = {}
    for row in read_star(spark, location).fact.select("OrderItemId", "OrderDateKey", F.input_file_name().alias("file")).collect():
        files.setdefault(row.file, []).append((row.OrderDateKey, row.OrderItemId))
    assert len(files) > 1 and sum(map(len, files.values())) == 400
    for rows in files.values():
        ids = [i for _, i in rows]
        assert rows == sorted(rows) and max(ids) - min(ids) + 1 == len(ids)
