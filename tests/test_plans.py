"""Physical plans of the report jobs: no cartesian products, no row-at-a-time
Python, and Python only where spellings are folded."""

from __future__ import annotations

import pytest

from orderdeck import jobs

REPORTS = [
    "sales_by_month", "late_deliveries", "avg_shipping_days", "top_customers", "top_products",
    "profit_by_region", "sales_by_category", "running_sales", "sales_growth", "product_velocity",
    "fact_orders", "order_details", "executive_kpis", "delivery_time_trend", "profit_margin_trend",
    "order_status_breakdown", "shipping_mode_efficiency", "regional_sales", "supplier_performance",
    "shipping_cost", "inventory_status", "inventory_distribution", "order_summary",
    "customer_value_summary", "payment_type_mix", "market_month_sales", "late_rate_by_market_mode",
    "category_share_by_market", "discount_rate_profit", "late_delivery_by_category",
    "shipping_delay_distribution", "sales_growth_calendar", "customer_cohort_retention",
    "sales_by_weekday", "sales_by_quarter", "sales_by_segment", "ship_days_check", "check_unique", "duplicate_lines", "conflicting_versions",
    "null_profile", "date_keys", "extract_arrival_lag", "product_pairs", "approx_top_products",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_cartesian_or_row_python(spark, odd, name):
    plan = _plan(getattr(jobs, name)(spark, odd))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_reports_scan_only_needed_columns(spark, odd):
    plan = _plan(jobs.sales_by_month(spark, odd))
    assert "ReadSchema: struct<OrderId:bigint,OrderDateKey:int,Sales:decimal(12,2),OrderProfitPerOrder:decimal(12,2)>" in plan


def test_fact_joins_lookups_by_broadcast(spark, odd):
    from orderdeck.plans.star import build_star
    from orderdeck.sources.tables import read_order_lines
    plan = _plan(build_star(read_order_lines(spark, odd)).fact)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
