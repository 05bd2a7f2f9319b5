"""Demand forecasts and merged customers on the test tables and small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from salesmart import jobs
from salesmart.operators import forecast, merging

START = dt.date(2026, 1, 5)


def _sold(spark, rows):
    return spark.createDataFrame(rows, "category string, date date, units long")


def test_forecast_beats_last_year_and_ignores_later_sales(spark, medium):
    rows = jobs.demand_forecast(spark, medium).collect()
    facts = [(r.category, dt.datetime.strptime(str(r.date_key), "%Y%m%d").date(), r.quantity) for r in jobs.fact_sales(spark, medium).collect()]
    latest = max(date for _, date, _ in facts)
    start = latest - dt.timedelta(days=90)
    weeks = defaultdict(int)
    for category, date, units in facts:
        weeks[category, (date - start).days // 7] += units
    assert len(rows) == 13 * len({category for category, _, _ in facts})
    for r in rows:
        week = (r.week_start - start).days // 7
        assert (r.actual, r.naive) == (weeks.get((r.category, week), 0), weeks.get((r.category, week - 52), 0))
    assert sum(abs(r.forecast - r.actual) for r in rows) < sum(abs(r.naive - r.actual) for r in rows)
    changed = _sold(spark, [(c, d, n * 100 if d >= start else n) for c, d, n in facts])
    again = {(r.category, r.week_start): r.forecast for r in forecast.forecast_check(changed, start).collect()}
    assert again == pytest.approx({(r.category, r.week_start): r.forecast for r in rows})


def test_steady_sales_are_forecast_exactly(spark):
    """Two categories with 3 and 1 units a day, and one that only began in the test period."""
    for days in (1200, 100, 0):
        sold = [(c, START - dt.timedelta(days=i), n) for i in range(1, days + 1) for c, n in (("a", 3), ("b", 1))]
        got = forecast.forecast_units(_sold(spark, sold + [("new", START, 5)]), START).collect()
        assert {(r.category, r.week) for r in got} == {(c, w) for c in (["a", "b"] if days else []) + ["new"] for w in range(13)}
        for r in got:
            assert r.forecast == pytest.approx({"a": 21, "b": 7, "new": 0}[r.category])
    assert forecast.forecast_check(_sold(spark, []), START).collect() == []


def test_each_value_comes_from_the_first_customer_that_has_one(spark):
    columns = "customer_id long, full_name string, email string, phone string, city string, country string, segment string"
    # Made-up customers; 2 and 5 are one person.
    dim = spark.createDataFrame([(5, "Bo Ek", "bo@x.test", "1", "Lima", " ", "B"), (2, "B Ek", " ", "", "Cusco", "\t", "A"),
                                 (3, "Cy Ro", "cy@x.test", "2", "Ica", "Perú", "A")], columns)
    ids = spark.createDataFrame([(2, 2), (5, 2), (3, 3)], "customer_id long, cluster_id long")
    facts = spark.createDataFrame([(7, 2, "1.50"), (7, 2, "1.50"), (8, 5, "4.00")], "order_id long, customer_id long, line_total string")
    facts = facts.withColumn("line_total", facts.line_total.cast("decimal(12,2)"))
    got = merging.revenue_per_person(merging.merged_dimension(dim, ids), merging.merged_facts(facts, ids)).orderBy("cluster_id").collect()
    assert [(*r[:-1], float(r.revenue)) for r in got] == [
        (2, [2, 5], "B Ek", "bo@x.test", "1", "Cusco", "", "A", 2, 7.0), (3, [3], "Cy Ro", "cy@x.test", "2", "Ica", "Perú", "A", 0, 0.0)]


def test_merging_keeps_every_customer_and_all_revenue(spark, small):
    rows = jobs.merged_customers(spark, small).collect()
    ids = [i for r in rows for i in r.customer_ids]
    assert sorted(ids) == sorted(r.customer_id for r in jobs.dim_customer(spark, small).collect()) and len(rows) < len(ids)
    assert all(r.customer_ids == sorted(r.customer_ids) and r.cluster_id == r.customer_ids[0] for r in rows)
    facts = jobs.fact_sales(spark, small).collect()
    assert sum(r.revenue for r in rows) == sum(f.line_total for f in facts)
    assert sum(r.orders for r in rows) == len({f.order_id for f in facts})
