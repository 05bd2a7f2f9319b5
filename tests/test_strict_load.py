"""Loads that refuse an order file whole."""

from __future__ import annotations

from frames import customer, feeds, line, order, product

from salesmart.operators import contracts
from salesmart.plans.strict_load import strict_load
from salesmart.plans.warehouse import Warehouse


def test_one_bad_date_refuses_its_file(spark, scratch_dir):
    # Order 101 comes in both files, and a row without a valid id is only quarantined.
    rows = feeds(spark, [customer()], [product()], [
        order("100", source_file="a.csv", line_no=2), order("101", source_file="a.csv", line_no=3),
        order("101", source_file="b.csv", line_no=2), order("x", date="?", source_file="b.csv", line_no=3),
        order("102", source_file="a.csv", line_no=5, date="2024-02-30"), order("103", source_file="a.csv", line_no=4, date="5/1/2024"),
        order("104", source_file="b.csv", line_no=4, date="1999-01-01")], [line("100"), line("101"), line("104")])
    report = {r.source_file: tuple(r)[1:6] + (float(r.revenue),) for r in strict_load(spark, rows, scratch_dir).collect()}
    assert report == {"a.csv": (4, 2, True, 4, 0, 0.0), "b.csv": (2, 0, False, None, 1, 10.0)}
    wh = Warehouse(spark, scratch_dir)
    assert [r.order_id for r in wh.published("fact_sales").collect()] == [101]
    assert {r.order_id for r in wh.published("staging/stg_orders").collect()} == {"101", "104"}
    refused = {(r.source_file, r.line_no): (r.order_date, r.reasons) for r in contracts.rejected(wh.published("checked/orders"), "orders").collect()}
    assert refused == {("a.csv", 2): ("2024-01-05", ["source_file"]), ("a.csv", 3): ("2024-01-05", ["source_file"]),
                       ("a.csv", 4): ("5/1/2024", ["order_date"]), ("a.csv", 5): ("2024-02-30", ["order_date"]),
                       ("b.csv", 3): ("?", ["order_id"])}


def test_a_corrected_file_enters_later(spark, scratch_dir):
    parts = [customer()], [product()]
    strict_load(spark, feeds(spark, *parts, [order(date="soon"), order("101")], [line(), line("101")]), scratch_dir)
    assert Warehouse(spark, scratch_dir).published("fact_sales") is None
    for _ in range(2):
        strict_load(spark, feeds(spark, *parts, [order(), order("101")], [line(), line("101")]), scratch_dir)
    assert Warehouse(spark, scratch_dir).published("fact_sales").count() == 2
