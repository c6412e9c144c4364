"""Day counts of a stream that is stopped and goes on; the order lines are made up for the test."""

from __future__ import annotations

import datetime as dt

from orderdeck import schema as S
from orderdeck.session import fresh_location
from orderdeck.streaming.day_counts import day_counts, start_day_counts
from orderdeck.streaming.sources import order_line_stream, run_until_drained


def test_a_line_that_begins_too_late_never_counts(spark):
    place = fresh_location(spark, "day-counts")

    def arrive(extracted: str, *lines: tuple[int, str]) -> None:
        """An extract lands, and the stream reads it and stops."""
        values = {"extracted_at": dt.datetime.fromisoformat(extracted), "extract_file": extracted, "OrderId": 7, "LateDeliveryRisk": 1}
        rows = [tuple({**values, "OrderItemId": item, "OrderDate": ordered}.get(name) for name in S.ORDER_LINES_SCHEMA.names) for item, ordered in lines]
        spark.createDataFrame(rows, S.ORDER_LINES_SCHEMA).coalesce(1).write.parquet(f"{place}/landed/{extracted}")
        run_until_drained(start_day_counts(order_line_stream(spark, f"{place}/landed"), f"{place}/log", f"{place}/checkpoint"))

    arrive("2016-01-03", (1, "1/2/2016 10:00"))
    arrive("2016-06-01", (2, "5/30/2016 10:00"), (3, "1/2/2016 9:00"), (4, "n/a"))
    arrive("2016-06-08", (3, "6/5/2016 9:00"), (5, "1/2/2016 9:00"), (2, "6/6/2016 9:00"), (4, "6/5/2016 9:00"))
    arrive("2016-06-15", (5, "6/14/2016 9:00"), (3, "6/14/2016 9:00"))
    assert [tuple(r) for r in day_counts(spark, f"{place}/log").collect()] == [
        (dt.date(2016, 1, 2), 1, 1, 1), (dt.date(2016, 5, 30), 1, 1, 1), (dt.date(2016, 6, 5), 1, 1, 1)]
