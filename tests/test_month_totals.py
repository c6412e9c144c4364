"""Monthly totals of a stream, with small parts, against plain Python over the same lines."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from orderdeck.plans.lines import prepare_lines
from orderdeck.session import STATE_STORE, fresh_location
from orderdeck.sources.tables import read_order_lines
from orderdeck.streaming.month_totals import read_month_totals, start_month_totals
from orderdeck.streaming.sources import order_line_stream, run_until_drained
from tests.made_up import order_lines


def _by_month(lines) -> list[tuple]:
    months = defaultdict(list)
    for r in prepare_lines(lines).where(F.col("Reason").isNull()).collect():
        months[f"{r['OrderDateKey'] // 10000}-{r['OrderDateKey'] // 100 % 100:02}"].append(r)

    def total(rows: list, name: str):
        values = [r[name] for r in rows if r[name] is not None]
        return sum(values) if values else None

    return [(month, total(rows, "Sales"), total(rows, "OrderProfitPerOrder"), len({r["OrderId"] for r in rows})) for month, rows in sorted(months.items())]


def test_a_correction_writes_only_the_parts_it_touches(spark, odd):
    lines, place = read_order_lines(spark, odd), fresh_location(spark, "month-totals")

    def arrive(name: str, rows) -> None:
        rows.coalesce(1).write.parquet(f"{place}/landed/{name}")
        run_until_drained(start_month_totals(order_line_stream(spark, f"{place}/landed"), place, f"{place}/checkpoint", part_ids=500))

    assert read_month_totals(spark, place).isEmpty()
    arrive("first", lines)
    assert [tuple(r) for r in read_month_totals(spark, place).collect()] == _by_month(lines)

    loaded = prepare_lines(lines).where(F.col("Reason").isNull()).orderBy("OrderItemId").first()
    # The line moves to another month, so two parts change.
    newer = (lines.where((F.col("OrderItemId") == loaded["OrderItemId"]) & (F.col("extracted_at") == F.lit(loaded["extracted_at"]))).limit(1)
                  .withColumn("extracted_at", F.expr("extracted_at + interval 2000 days"))
                  .withColumn("OrderDate", F.lit("1/9/2018 8:00" if loaded["OrderDateKey"] < 20180101 else "1/9/2017 8:00")))
    arrive("second", newer)
    assert [tuple(r) for r in read_month_totals(spark, place).collect()] == _by_month(lines.unionByName(newer))
    parts = spark.read.parquet(f"{place}/parts/batch=1")
    assert parts.where("orders_in = 1").count() in (1, 2) and parts.where("orders_in = 0").count() > 50


def test_each_part_is_one_file_and_state_is_on_disk(spark):
    plain = spark.newSession()
    plain.conf.unset(STATE_STORE)
    place = fresh_location(spark, "month-files")
    order_lines(plain, 2400).coalesce(1).write.parquet(f"{place}/landed")
    run_until_drained(start_month_totals(order_line_stream(plain, f"{place}/landed"), place, f"{place}/checkpoint", part_ids=400))
    files = spark.read.parquet(f"{place}/orders/batch=0").select("OrderMonth", "Part", F.input_file_name().alias("file")).distinct()
    assert files.count() == files.select("OrderMonth", "Part").distinct().count() == 36
    assert plain.conf.get(STATE_STORE, None) is None
    assert "RocksDB" in "".join(r.value for r in spark.read.text(f"{place}/checkpoint/offsets").collect())
