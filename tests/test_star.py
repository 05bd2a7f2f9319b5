"""Star schema rules on hand-written feeds, and every KPI query against SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import diff, duckdb_connection
from frames import T0, customer, feeds, line, order, product
from salesmart import jobs
from salesmart.operators import analytics, contracts, expected_sql, star


def _star(spark, **kw):
    return star.build_star(spark, contracts.validated_feeds(feeds(spark, **kw)))


def test_category_spellings_merge(spark):
    s = _star(spark, products=[product(pid="1", category="Toys"), product(pid="2", category=" toys "),
                               product(pid="3", category="TOYS"), product(pid="4", category="  ")])
    assert [r["name"] for r in s.dim_category.collect()] == ["TOYS"]


def test_blank_category_product_is_in_dimension_but_its_lines_are_rejected(spark):
    s = _star(spark, customers=[customer()], products=[product(category=" ")], orders=[order()],
              order_lines=[line()])
    assert s.dim_product.count() == 1
    assert [r["reason"] for r in s.fact_rejections.collect()] == ["no_category"]


def test_first_insertable_row_wins(spark):
    later = T0 + dt.timedelta(days=1)
    s = _star(spark, customers=[
        customer(city="x" * 101, received_at=T0),
        customer(city="Quito", received_at=later, source_file="c2.csv"),
        customer(city="Cusco", received_at=later + dt.timedelta(days=1), source_file="c3.csv")])
    assert [r["city"] for r in s.dim_customer.collect()] == ["Quito"]


def test_full_name_trims_spaces_only(spark):
    s = _star(spark, customers=[customer(first=" ", last="Lee"), customer(cid="2", first="\tAna ", last=" Paz")])
    names = sorted(r["full_name"] for r in s.dim_customer.collect())
    assert names == ["\tAna Paz", " Lee"]


def test_repeated_lines_all_enter_and_repeated_headers_do_not_multiply(spark):
    s = _star(spark, customers=[customer()], products=[product()],
              orders=[order(), order(status="Shipped", source_file="o2.csv",
                                     received_at=T0 + dt.timedelta(hours=1))],
              order_lines=[line(), line(source_file="l2.csv")])
    facts = s.facts.collect()
    assert len(facts) == 2 and {r["status"] for r in facts} == {"Completed"}


@pytest.mark.parametrize("date,reason", [("2024-02-30", "bad_date"), ("2022-12-31", "outside_calendar"),
                                         ("05/03/2024", "bad_date")])
def test_unreadable_or_outside_dates_are_rejected(spark, date, reason):
    s = _star(spark, customers=[customer()], products=[product()], orders=[order(date=date)],
              order_lines=[line()])
    assert [r["reason"] for r in s.fact_rejections.collect()] == [reason]


def test_rejection_reasons_in_order(spark):
    s = _star(spark, customers=[customer()], products=[product()],
              orders=[order(oid="100"), order(oid="101", cid="9")],
              order_lines=[line(oid="999"), line(oid="101"), line(oid="100", pid="77")])
    assert sorted(r["reason"] for r in s.fact_rejections.collect()) == [
        "no_header", "unknown_customer", "unknown_product"]


def test_unit_price_is_supplied_or_derived_half_up(spark):
    s = _star(spark, customers=[customer()], products=[product(pid="10"), product(pid="11")],
              orders=[order()], order_lines=[line(total="10.01", qty="2"), line(pid="11", unit="4.00")])
    prices = sorted(str(r["unit_price"]) for r in s.facts.collect())
    assert prices == ["4.00", "5.01"]


def test_empty_fact_gives_zero_kpis_and_empty_reports(spark):
    s = _star(spark, customers=[customer()])
    row = analytics.kpi_summary(s.facts).first()
    assert tuple(row) == (0, 0, 0, 0, 0.0, 0)
    assert analytics.sales_by_month(s.facts, s.dim_date).count() == 0


def test_fact_keys_are_unique(spark, small):
    fact = jobs.fact_sales(spark, small)
    assert fact.select("fact_key").distinct().count() == fact.count()


def test_revenue_agrees_across_queries(spark, small):
    total = jobs.kpi_summary(spark, small).first()["revenue"]
    for name in ["sales_by_month", "sales_by_category", "sales_by_quarter", "sales_by_day_type"]:
        assert sum(r["revenue"] for r in getattr(jobs, name)(spark, small).collect()) == total


KPI_ORACLES = [
    "kpi_summary", "sales_by_month", "sales_by_category", "top_customers", "sales_by_quarter",
    "top_products", "sales_by_day_type", "monthly_kpis", "top_customers_by_segment", "category_kpis",
    "quarterly_kpis", "top_products_with_price", "sales_by_country", "sales_by_segment",
    "order_status_summary", "monthly_order_value", "monthly_revenue_growth", "customer_cohorts",
    "customer_rfm", "top_customers_per_country", "category_share_by_month", "product_price_realization",
    "weekly_sales", "rolling_revenue_28d", "frequent_products", "fact_rejections", "sales_by_weekday",
]


@pytest.mark.parametrize("name", KPI_ORACLES)
def test_query_matches_sql(spark, small, name):
    con = duckdb_connection(small)
    assert diff(getattr(jobs, name)(spark, small), con, getattr(expected_sql, name.upper())) == []


@pytest.mark.parametrize("name", ["dim_category", "dim_customer", "dim_product", "fact_sales"])
def test_star_tables_match_sql_apart_from_keys(spark, medium, name):
    con = duckdb_connection(medium)
    df = getattr(jobs, name)(spark, medium)
    assert diff(df.drop(df.columns[0]), con, getattr(expected_sql, name.upper())) == []


OTHER_ORACLES = [
    "stage_customers", "stage_products", "stage_orders", "stage_order_lines", "load_customers",
    "load_products", "load_orders", "load_order_lines", "stock_value_by_category", "repeated_order_lines",
    "late_lines", "route_by_source", "pending_batches", "revenue_reconciliation", "rest_fetch_outcomes",
    "annual_report", "fact_customer_history", "revenue_restatement", "stock_runout", "strict_file_load",
]


@pytest.mark.parametrize("name", OTHER_ORACLES)
def test_load_and_report_queries_match_sql(spark, small, name):
    con = duckdb_connection(small)
    assert diff(getattr(jobs, name)(spark, small), con, getattr(expected_sql, name.upper())) == []
