"""A hand-sized load with nulls, accents, rank ties, zero sales and missing
months, checked row by row (order included) against values worked out by
hand. All names and figures are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderdeck import schema as S
from orderdeck.plans import audits, reports
from orderdeck.plans.star import build_star

# item, order, order date, customer, first, last, product, product name,
# market, region, country, city, mode, actual, planned, late, status, qty, sales, profit
LINES = [
    (1, 100, "1/5/2015 9:05", 1, "Ana", "Ruiz", 10, "Ball", "LATAM", "Central", "México", "Leon",
     "Standard", 3, 4, 0, "Early", 2, "100.00", "20.00"),
    (2, 100, "1/5/2015 9:05", 1, "Ana", "Ruiz", 20, "Net", "LATAM", "Central", "México", "Leon",
     "Standard", 3, 4, 0, "Early", 1, "50.00", "-5.00"),
    (3, 101, "1/31/2015 23:59", 2, "Bo", None, 10, "Ball v2", "LATAM", "Central", "MEXICO", "Leon",
     "Express", 2, 1, 1, "Late", 3, "150.00", "30.00"),
    (4, 102, "2/1/2015 0:00", 1, "Anna", "Ruiz", 30, "Cap", "Europe", "West", "France", "Lille",
     "Standard", 5, 4, 1, "Late", 3, "0.00", "-10.00"),
    (5, 103, "4/10/2015 12:30", 3, "Cy", "Lee", 40, "Bag", "Africa", "North", "Egypt", "Cairo",
     "Standard", 4, 4, 0, "Canceled", 1, "90.00", "9.00"),
    (6, 104, "10/2/2015 8:00", 3, "Cy", "Lee", 50, "Mat", "Africa", "North", "Egypt", "Cairo",
     "Express", 1, 1, 0, "On time", 1, "45.00", "4.50"),
    (7, 105, "10/3/2015 8:00", 4, "Di", "Fox", 60, "Tee", "Europe", "West", "France", None,
     "Standard", 4, 4, 0, "On time", 9, "999.00", "99.00"),
]


def _us(ts: dt.datetime) -> str:
    return f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02d}"


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for (item, order, od, cust, first, last, prod, pname, market, region, country, city, mode,
         actual, planned, late, status, qty, sales, profit) in LINES:
        ordered = dt.datetime.strptime(od, "%m/%d/%Y %H:%M")
        row = {name: None for name in S.STAGING_NAMES}
        row.update({
            "Type": "CASH", "DaysForShippingReal": actual, "DaysForShipmentScheduled": planned,
            "DeliveryStatus": status, "LateDeliveryRisk": late, "CategoryId": 1, "CategoryName": "Toys",
            "CustomerId": cust, "CustomerFname": first, "CustomerLname": last, "CustomerSegment": "Consumer",
            "DepartmentId": 1, "DepartmentName": "Play", "Market": market, "OrderRegion": region,
            "OrderCountry": country, "OrderState": "S", "OrderCity": city, "OrderDate": od, "OrderId": order,
            "OrderItemId": item, "OrderItemQuantity": qty, "Sales": Decimal(sales),
            "OrderProfitPerOrder": Decimal(profit), "ProductCardId": prod, "ProductName": pname,
            "ShippingDate": _us(ordered + dt.timedelta(days=actual)), "ShippingMode": mode,
            "extract_file": "orders_20151010.csv", "extracted_at": dt.datetime(2015, 10, 10, 6, 0),
        })
        rows.append(tuple(row[f.name] for f in S.ORDER_LINES_SCHEMA.fields))
    lines = spark.createDataFrame(rows, S.ORDER_LINES_SCHEMA)
    return lines, build_star(lines)


def _t(df):
    return [tuple(r) for r in df.collect()]


def test_counts_and_members(spark, golden):
    lines, star = golden
    counts = audits.row_counts(lines, star).first().asDict()
    assert counts == {"StagingRows": 7, "DistinctLines": 7, "FactRows": 6, "RejectedRows": 1,
                      "Customers": 4, "Products": 6, "Regions": 4, "Modes": 2}
    assert _t(audits.geo_cardinality(lines)) == [(3, 3, 3, 1, 3)]
    assert _t(audits.date_range(lines).select("MinOrderDate", "MaxOrderDate")) == [
        (dt.date(2015, 1, 5), dt.date(2015, 10, 3))]
    assert star.dim_customer.where("CustomerId = 1").first()["CustomerFname"] == "Ana"
    assert star.dim_product.where("ProductCardId = 10").first()["ProductName"] == "Ball"
    assert _t(star.rejects.select("OrderItemId", "Reason")) == [(7, "geography")]


def test_monthly_reports(golden):
    _, star = golden
    d = Decimal
    assert _t(reports.sales_by_month(star)) == [
        ("2015-01", d("300.00"), d("45.00"), 2), ("2015-02", d("0.00"), d("-10.00"), 1),
        ("2015-04", d("90.00"), d("9.00"), 1), ("2015-10", d("45.00"), d("4.50"), 1)]
    assert [r[2] for r in _t(reports.running_sales(star))] == [d("300.00"), d("300.00"), d("390.00"), d("435.00")]
    growth = _t(reports.sales_growth(star))
    assert [r[4] for r in growth] == [None, -100.0, None, -50.0]
    assert [r[5] for r in growth] == [None] * 4


def test_delivery_reports(golden):
    _, star = golden
    assert _t(reports.late_deliveries(star)) == [
        ("Early", 2, 0, 0.0), ("Late", 2, 2, 100.0), ("Canceled", 1, 0, 0.0), ("On time", 1, 0, 0.0)]
    assert _t(reports.avg_shipping_days(star)) == [("Standard", 3.75, 4.0, -0.25), ("Express", 1.5, 1.0, 0.5)]


def test_rankings(golden):
    _, star = golden
    top = _t(reports.top_customers(star).select("CustomerId", "CustomerName", "TotalSales", "SalesRank"))
    assert top == [(1, "Ana Ruiz", Decimal("150.00"), 1), (2, None, Decimal("150.00"), 1),
                   (3, "Cy Lee", Decimal("135.00"), 3)]
    assert [r[0] for r in _t(reports.top_products(star))] == [10, 40, 20, 50, 30]
    velocity = _t(reports.product_velocity(star).select("ProductCardId", "VelocityQuartile"))
    assert velocity == [(10, 1), (30, 1), (20, 2), (40, 3), (50, 4)]


def test_region_and_category(golden):
    _, star = golden
    margins = {r["Market"]: r["ProfitMarginPct"] for r in reports.profit_by_region(star).collect()}
    assert margins == {"LATAM": 15.0, "Africa": 10.0, "Europe": None}
    assert _t(reports.sales_by_category(star).select("TotalSales", "TotalProfit", "TotalUnitsSold")) == [
        (Decimal("435.00"), Decimal("48.50"), 11)]
    mexico = star.dim_region.where(F.col("Market") == "LATAM").first()["OrderCountry"]
    assert mexico == "México"
