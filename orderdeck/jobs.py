"""Runnable jobs: each takes a session and the folder of raw input tables.

These are the entry points a scheduler or notebook calls. Each reads the raw
tables it needs from ``source_dir`` (Parquet, one file or folder per table),
reuses the stored star of that input when one exists (building and storing
it on first use), and returns the result as a DataFrame without collecting
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderdeck.plans import audits, backlog, customers, dashboard, events, extracts, history, purchasing, reports
from orderdeck.plans.star import LoadParts, Star, parts_from_prepared, stored_lines, stored_star
from orderdeck.session import fresh_location
from orderdeck.sources.tables import (read_events, read_line_logistics, read_order_lines,
                                      read_stock_levels, read_supply_partners)


def star_of(spark: SparkSession, source_dir: str) -> Star:
    """The stored star of ``source_dir``, built on first use."""
    return stored_star(spark, source_dir)


def lines_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared latest line versions stored with the star of ``source_dir``."""
    return stored_lines(spark, source_dir)


def parts_of(spark: SparkSession, source_dir: str) -> LoadParts:
    """Prepared lines, spelling classes and key lookups of ``source_dir``."""
    return parts_from_prepared(lines_of(spark, source_dir))


# --- the ten reports -------------------------------------------------------

def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_month(star_of(spark, source_dir))


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_deliveries(star_of(spark, source_dir))


def avg_shipping_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_shipping_days(star_of(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers(star_of(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products(star_of(spark, source_dir))


def profit_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_region(star_of(spark, source_dir))


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_category(star_of(spark, source_dir))


def running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.running_sales(star_of(spark, source_dir))


def sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_growth(star_of(spark, source_dir))


def product_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_velocity(star_of(spark, source_dir))


# --- star tables -----------------------------------------------------------

def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck import schema as S
    return star_of(spark, source_dir).fact.select(*S.FACT_COLUMNS)


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).dim_region


def dim_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).dim_shipping


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).dim_customer


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).dim_product


def date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.date_keys(read_order_lines(spark, source_dir))


def reject_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.reject_lines(star_of(spark, source_dir))


def order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.order_details(star_of(spark, source_dir))


# --- audits ------------------------------------------------------------------

def geo_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.geo_cardinality(read_order_lines(spark, source_dir))


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.row_counts(read_order_lines(spark, source_dir), star_of(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_unique(read_order_lines(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_not_null(lines_of(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_foreign_keys(parts_of(spark, source_dir), star_of(spark, source_dir))


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_domains(read_order_lines(spark, source_dir))


def date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.date_range(read_order_lines(spark, source_dir))


def duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_lines(read_order_lines(spark, source_dir))


def conflicting_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.conflicting_versions(read_order_lines(spark, source_dir))


def logistics_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.logistics_orphans(read_order_lines(spark, source_dir),
                                    star_of(spark, source_dir).fact,
                                    read_line_logistics(spark, source_dir),
                                    read_supply_partners(spark, source_dir))


def canonical_spelling(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.canonical_spelling(parts_of(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.null_profile(read_order_lines(spark, source_dir))


# --- dashboard ---------------------------------------------------------------

def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.executive_kpis(star_of(spark, source_dir))


def delivery_time_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.delivery_time_trend(star_of(spark, source_dir))


def profit_margin_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.profit_margin_trend(star_of(spark, source_dir))


def order_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.order_status_breakdown(star_of(spark, source_dir))


def shipping_mode_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.shipping_mode_efficiency(star_of(spark, source_dir))


def regional_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.regional_sales(star_of(spark, source_dir))


def sliced_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.sliced_sales_by_month(star_of(spark, source_dir), "Europe", "Corporate")


def supplier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.supplier_performance(star_of(spark, source_dir),
                                          read_line_logistics(spark, source_dir),
                                          read_supply_partners(spark, source_dir))


def shipping_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.shipping_cost(star_of(spark, source_dir), read_line_logistics(spark, source_dir))


def inventory_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.inventory_status(star_of(spark, source_dir), read_stock_levels(spark, source_dir))


def inventory_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.inventory_distribution(star_of(spark, source_dir),
                                            read_stock_levels(spark, source_dir))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.order_summary(star_of(spark, source_dir))


def customer_value_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.customer_value_summary(star_of(spark, source_dir))


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.payment_type_mix(star_of(spark, source_dir))


def market_month_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.market_month_sales(star_of(spark, source_dir))


def late_rate_by_market_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.late_rate_by_market_mode(star_of(spark, source_dir))


def category_share_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.category_share_by_market(star_of(spark, source_dir))


def discount_rate_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.discount_rate_profit(star_of(spark, source_dir))


def late_delivery_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.late_delivery_by_category(star_of(spark, source_dir))


def shipping_delay_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.shipping_delay_distribution(star_of(spark, source_dir))


def sales_growth_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.sales_growth_calendar(star_of(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.customer_cohort_retention(star_of(spark, source_dir))


# --- histories ---------------------------------------------------------------

def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer attribute periods, written as a table and read back."""
    from orderdeck.sources.storage import persist_table
    path = _source_location(spark, source_dir, "customer_history")
    return persist_table(history.customer_history(lines_of(spark, source_dir)), path)


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.product_price_history(lines_of(spark, source_dir))


def extract_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.extract_arrival_lag(read_order_lines(spark, source_dir))


# --- storage -------------------------------------------------------------------

def _source_location(spark: SparkSession, source_dir: str, kind: str) -> str:
    """A stable folder under the shared root for outputs derived from ``source_dir``."""
    from orderdeck.plans.star import input_signature
    from orderdeck.session import shared_root
    from orderdeck.sources.tables import table_path
    sig = input_signature(spark, [table_path(source_dir, "order_lines")], {})
    return f"{shared_root(spark)}/orderdeck/{kind}/{sig}"


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans.load import load_warehouse as load
    return load(read_order_lines(spark, source_dir), _source_location(spark, source_dir, "warehouse"))


def create_warehouse(spark: SparkSession, source_dir: str,
                     database: str = "orderdeck_warehouse") -> DataFrame:
    """Load ``source_dir`` (unless a load is already published) and register
    its tables in the session catalog under ``database``."""
    from orderdeck.plans.load import current_version, load_warehouse as load, register_warehouse
    location = _source_location(spark, source_dir, "warehouse")
    if current_version(spark, location) is None:
        load(read_order_lines(spark, source_dir), location)
    return register_warehouse(spark, location, database)


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans.load import publish_reports as publish
    return publish(star_of(spark, source_dir), _source_location(spark, source_dir, "reports"))


def fact_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans.load import fact_partitioned_write as write
    return write(star_of(spark, source_dir).fact,
                 _source_location(spark, source_dir, "fact_by_year"))


def csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The uploaded CSV lines as typed staging rows; each run has a folder of its own, so earlier results stay readable."""
    from orderdeck.sources.csv_lines import ingest_csv_lines
    from orderdeck.sources.tables import read_order_csv
    base = fresh_location(spark, "csv_ingest")
    return ingest_csv_lines(read_order_csv(spark, source_dir), f"{base}/staging", f"{base}/quarantine")


def csv_to_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse from the uploaded CSV lines alone; the loaded fact with its members' names."""
    from orderdeck.plans.load import current_version, load_warehouse as load
    from orderdeck.plans.star import read_star
    from orderdeck.sources.csv_lines import newest_staged_lines
    location = fresh_location(spark, "csv_warehouse")
    load(newest_staged_lines(csv_ingest(spark, source_dir)), location)
    star = read_star(spark, f"{location}/{current_version(spark, location)}")
    return dashboard.named_fact(star)


def load_versioned_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a warehouse with versioned customers and products; the lines with the attributes valid when ordered."""
    from orderdeck.plans import versioned
    return versioned.load_versioned_warehouse(read_order_lines(spark, source_dir), fresh_location(spark, "versioned_warehouse"))


def withdraw_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a warehouse and take its largest extract back out; what changed for the lines of that extract."""
    from orderdeck.plans import load
    lines, location = read_order_lines(spark, source_dir), fresh_location(spark, "withdrawals")
    load.load_warehouse(lines, location)
    return load.withdraw_extract(lines, location, load.largest_extract(lines))


# --- restatements, extract audits and purchases ------------------------------------

def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.sales_restatements(read_order_lines(spark, source_dir))


def check_extract_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.check_extract_keys(read_order_lines(spark, source_dir))


def replenishment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.replenishment_plan(
        star_of(spark, source_dir), read_stock_levels(spark, source_dir),
        read_line_logistics(spark, source_dir), read_supply_partners(spark, source_dir))


# --- approximate measures and baskets -------------------------------------------

def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans import approx
    return approx.approx_distinct_customers(star_of(spark, source_dir))


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans import approx
    return approx.approx_sales_quantiles(star_of(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans import approx
    return approx.approx_top_products(star_of(spark, source_dir))


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans import baskets
    return baskets.product_pairs(star_of(spark, source_dir))


def product_bundle_components(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans import baskets
    return baskets.product_bundle_components(star_of(spark, source_dir))


def product_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans import baskets
    return baskets.product_itemsets(star_of(spark, source_dir))


def product_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans import baskets
    return baskets.product_rank(star_of(spark, source_dir))


# --- backlog, customers and events ------------------------------------------------

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored calendar, with the order and ship dates it lacks stored beside it."""
    from orderdeck.plans.load import write_calendar
    return write_calendar(read_order_lines(spark, source_dir), fresh_location(spark, "calendar"))


def status_when_booked(spark: SparkSession, source_dir: str) -> DataFrame:
    return backlog.status_when_booked(read_order_lines(spark, source_dir), read_line_logistics(spark, source_dir))


def open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return backlog.open_orders_by_day(star_of(spark, source_dir))


def time_to_next_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.time_to_next_order(star_of(spark, source_dir))


def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.rolling_active_customers(star_of(spark, source_dir))


def similar_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.similar_customers(star_of(spark, source_dir).dim_customer)


def event_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.event_sessions(read_events(spark, source_dir))


def event_funnels(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.event_funnels(read_events(spark, source_dir))


# --- models --------------------------------------------------------------------

def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans import models
    return models.customer_segments(star_of(spark, source_dir))


def late_delivery_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans import models
    return models.late_delivery_classifier(star_of(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from orderdeck.plans import models
    return models.demand_forecast(star_of(spark, source_dir))


# --- incremental loading ---------------------------------------------------------

def incremental_fact_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after all extracts of ``source_dir``; only those that are new since the last run are applied."""
    from hashlib import sha256
    from orderdeck.plans.merge import merge_extract_files
    from orderdeck.session import shared_root
    from orderdeck.sources.tables import table_path
    store = f"{shared_root(spark)}/orderdeck/fact_by_year/{sha256(source_dir.rstrip('/').encode()).hexdigest()[:24]}"
    return merge_extract_files(spark, table_path(source_dir, "order_lines"), store)


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.sales_by_weekday(star_of(spark, source_dir))


def sales_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.sales_by_quarter(star_of(spark, source_dir))


def sales_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.sales_by_segment(star_of(spark, source_dir))


def ship_days_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.ship_days_check(star_of(spark, source_dir))
