"""Restatements and missing members, extract by extract, against a replay in plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from orderdeck import jobs
from orderdeck import schema as S
from orderdeck.functions.text import fold_text
from orderdeck.plans.lines import reject_reason, with_date_keys
from orderdeck.sources.tables import read_order_lines


def _extracts(spark, folder):
    """Rows of each extract, in order of time, a line once."""
    rows = with_date_keys(read_order_lines(spark, folder)).withColumn("Reason", reject_reason()).select(
        "OrderItemId", F.col("extracted_at").cast("timestamp").alias("at"), "CustomerId", "ProductCardId", "ShippingMode",
        *S.GEO_COLUMNS, "OrderDateKey", "ShipDateKey", "Sales", "OrderProfitPerOrder", "Reason").collect()
    found = defaultdict(dict)
    for r in rows:
        found[r["at"]][r["OrderItemId"]] = r
    return sorted(found.items())


def test_restatements_equal_a_replay(spark, odd):
    fact, totals, want = {}, defaultdict(lambda: [Decimal(0), Decimal(0)]), set()
    for at, lines in _extracts(spark, odd):
        before = {m: tuple(t) for m, t in totals.items()}
        counts = defaultdict(lambda: [0, 0, 0])
        for number, r in lines.items():
            old = fact.get(number)
            new = None if r["Reason"] else (f"{r['OrderDateKey'] // 10000}-{r['OrderDateKey'] // 100 % 100:02}", r["Sales"], r["OrderProfitPerOrder"])
            if old == new:
                continue
            if old and new and old[0] == new[0]:
                counts[new[0]][2] += 1
            else:
                if new:
                    counts[new[0]][0] += 1
                if old:
                    counts[old[0]][1] += 1
            for state, sign in ((old, -1), (new, 1)):
                if state:
                    totals[state[0]][0] += sign * (state[1] or 0)
                    totals[state[0]][1] += sign * (state[2] or 0)
            fact[number] = new
        for month, (added, removed, revalued) in counts.items():
            old = before.get(month, (Decimal(0), Decimal(0)))
            want.add((at, month, added, removed, revalued, old[0], totals[month][0], old[1], totals[month][1]))
    got = [tuple(r) for r in jobs.sales_restatements(spark, odd).collect()]
    assert len(got) == len(want) and set(got) == want


def test_missing_members_equal_a_replay(spark, odd):
    known, want = defaultdict(set), set()
    for at, lines in _extracts(spark, odd):
        seen, counts = defaultdict(set), defaultdict(list)
        for r in lines.values():
            geography = tuple(fold_text(r[c]) for c in S.GEO_COLUMNS)
            members = {"customer": r["CustomerId"], "product": r["ProductCardId"], "shipping_mode": fold_text(r["ShippingMode"]),
                       "region": None if None in geography else geography}
            for name, member in members.items():
                seen[name].add(member)
            if None in members.values() or r["OrderDateKey"] is None or r["ShipDateKey"] is None:
                continue
            for name, member in members.items():
                if member not in known[name]:
                    counts[name].append(member)
            for name, key in (("order_date", r["OrderDateKey"]), ("ship_date", r["ShipDateKey"])):
                if not 20150101 <= key <= 20180228:
                    counts[name].append(key)
        for name in ("order_date", "ship_date", "customer", "product", "region", "shipping_mode"):
            want.add((at, name, len(counts[name]), len(set(counts[name]))))
        for name, members in seen.items():
            known[name] |= members
    got = [tuple(r) for r in jobs.check_extract_keys(spark, odd).collect()]
    assert len(got) == len(want) and set(got) == want


def test_calendar_columns(spark):
    import datetime as dt

    from orderdeck.plans.dimensions import dim_date
    days = dim_date(spark).orderBy("DateKey").collect()
    assert len(days) == 1155 and days[0]["FullDate"] == dt.date(2015, 1, 1) and days[-1]["FullDate"] == dt.date(2018, 2, 28)
    for row in days:
        d = row["FullDate"]
        quarter = (d.month + 2) // 3
        assert tuple(row) == (int(f"{d:%Y%m%d}"), d, d.year, quarter, f"Q{quarter}", d.month, f"{d:%B}", f"{d:%Y-%m}",
                              d.day, d.weekday(), f"{d:%A}", int(d.weekday() > 4))
