"""Headline figures kept from batch to batch, and reports that read single years."""

from __future__ import annotations

import datetime as dt

from frames import T0, customer, feeds, line, order, product

from salesmart.operators import analytics
from salesmart.plans import figures, warehouse
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.tables import read_feeds


def test_figures_grow_with_each_day(spark, scratch_dir):
    day = [T0 + dt.timedelta(days=i) for i in range(4)]
    # The second day only repeats the customer, and the fourth sells again to the same one.
    rows = feeds(spark, [customer(), customer(received_at=day[1], line_no=9)], [product(), product("11")],
                 [order(), order("101", received_at=day[2]), order("102", received_at=day[3])],
                 [line(), line(pid="11", total="5.00"), line("101", received_at=day[2]), line("102", received_at=day[3], total="7.50")])
    assert warehouse.incremental_load(spark, rows, scratch_dir, max_batches=2)
    assert figures.update_figures(spark, scratch_dir) == 1 and figures.update_figures(spark, scratch_dir) == 0
    warehouse.incremental_load(spark, rows, scratch_dir)
    assert figures.update_figures(spark, scratch_dir) == 1
    got = [(r.lines, r.customers, r.products, float(r.revenue), r.avg_line, r.units)
           for r in figures.figures_by_batch(spark, scratch_dir).orderBy("batch_date").collect()]
    assert got == [(2, 1, 2, 15.0, 7.5, 4), (2, 1, 2, 15.0, 7.5, 4), (3, 1, 2, 25.0, 25 / 3, 6), (4, 1, 2, 32.5, 8.125, 8)]
    # The second update knew all ids, so it stored none again.
    assert Warehouse(spark, scratch_dir).read(figures.FIRST_SEEN).count() == 3


def test_days_without_sales_have_zeros(spark, scratch_dir):
    warehouse.incremental_load(spark, feeds(spark, [customer()]), scratch_dir)
    figures.update_figures(spark, scratch_dir)
    assert tuple(figures.figures_by_batch(spark, scratch_dir).first())[1:] == (0, 0, 0, 0, 0.0, 0)


def test_an_interrupted_update_is_redone(spark, scratch_dir, monkeypatch):
    warehouse.incremental_load(spark, feeds(spark, [customer()], [product()], [order()], [line()]), scratch_dir)
    write = Warehouse.write

    def fail_at_sums(wh, df, table, *args):
        if table == figures.SUMS:
            raise OSError("disk full")
        return write(wh, df, table, *args)

    monkeypatch.setattr(Warehouse, "write", fail_at_sums)
    try:
        figures.update_figures(spark, scratch_dir)
    except OSError:
        pass
    monkeypatch.undo()
    assert figures.update_figures(spark, scratch_dir) == 1
    assert tuple(figures.figures_by_batch(spark, scratch_dir).first())[1:4] == (1, 1, 1)


def test_last_day_equals_the_whole_fact(spark, small, scratch_dir):
    rows = read_feeds(spark, small)
    for batches in (300, None):
        warehouse.incremental_load(spark, rows, scratch_dir, max_batches=batches)
        figures.update_figures(spark, scratch_dir)
    got = figures.figures_by_batch(spark, scratch_dir).orderBy("batch_date").collect()
    assert tuple(got[-1])[1:] == tuple(analytics.kpi_summary(warehouse.published_fact(spark, scratch_dir)).first())
    assert all(a[1:5] <= b[1:5] and all(x <= y for x, y in zip(a[1:5], b[1:5])) for a, b in zip(got, got[1:]))


def test_only_the_years_asked_for_are_read(spark, scratch_dir):
    rows = feeds(spark, [customer()], [product()], [order(str(y), date=f"{y}-05-01") for y in (2023, 2024, 2025, 2026)],
                 [line(str(y)) for y in (2023, 2024, 2025, 2026)])
    warehouse.warehouse_load(spark, rows, scratch_dir, with_store=False)
    sales = warehouse.sales_of_years(spark, scratch_dir, 2024, 2025)
    assert sorted(r.order_id for r in sales.collect()) == [2024, 2025]
    scan = sales._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters" in scan and "sale_year" in scan.split("PartitionFilters")[1].splitlines()[0]
    report = analytics.annual_report(sales, Warehouse(spark, scratch_dir).published("dim_customer"), 2025)
    total = report.filter("quarter is null and category is null and country is null").first()
    assert (total.lines, total.customers, float(total.revenue), total.growth) == (1, 1, 10.0, 0.0)
    assert analytics.annual_report(sales, Warehouse(spark, scratch_dir).published("dim_customer"), 2030).count() == 0
