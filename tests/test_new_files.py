"""Loads by the ledger of files against loads that read everything anew."""

from __future__ import annotations

import datetime as dt

from frames import T0, customer, feeds, line, order, product
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import new_files
from salesmart.plans.warehouse import Warehouse


def test_only_new_files_are_checked(spark, scratch_dir):
    later = T0 + dt.timedelta(days=1)
    first = feeds(spark, [customer()], [product()], [order()], [line(), line("200"), line("300")])
    assert new_files.load_new_files(spark, first, scratch_dir) == 4
    assert new_files.load_new_files(spark, first, scratch_dir) == 0
    # A header for a waiting line comes in a new file, and the file of the lines stays as it is.
    more = feeds(spark, [customer()], [product()], [order(), order("200", source_file="orders_b.csv", received_at=later)],
                 [line(), line("200"), line("300")])
    assert new_files.load_new_files(spark, more, scratch_dir) == 1
    wh = Warehouse(spark, scratch_dir)
    checked = [wh.read(f"checked/{feed}") for feed in ("customers", "products", "orders", "order_lines")]
    assert [df.count() for df in checked] == [1, 1, 2, 3]
    assert sorted(r.order_id for r in wh.published("fact_sales").collect()) == [100, 200]
    report = {r.source_file: (r.status, r.rows, r.entered_1, r.entered_2) for r in new_files.ledger_report(spark, scratch_dir).collect()}
    assert report["order_lines_a.csv"] == ("unchanged", 3, 1, 1) and report["orders_b.csv"] == ("new", 1, 0, 0)


def test_changed_files_are_loaded_again(spark, scratch_dir):
    first = feeds(spark, [customer()], [product()], [order()], [line()])
    new_files.load_new_files(spark, first, scratch_dir)
    more = feeds(spark, [customer()], [product()], [order(), order("101")], [line(), line("101"), line("101")])
    assert new_files.load_new_files(spark, more, scratch_dir) == 2
    report = {r.source_file: (r.status, r.rows, r.entered_1, r.entered_2) for r in new_files.ledger_report(spark, scratch_dir).collect()}
    assert report["order_lines_a.csv"] == ("changed", 3, 1, 2) and report["customers_a.csv"] == ("unchanged", 1, 0, 0)


def test_fact_equals_a_full_reread(spark, small):
    got = jobs.new_files_load(spark, small)
    reread = jobs.warehouse_rerun(spark, small).groupBy("source_file").agg(
        F.count_if(F.col("run") == 1).alias("entered_1"), F.count_if(F.col("run") == 2).alias("entered_2"))
    entered = got.filter("entered_1 + entered_2 > 0").select("source_file", "entered_1", "entered_2")
    assert sorted(entered.collect()) == sorted(reread.collect())
    assert {r.status for r in got.select("status").distinct().collect()} >= {"new", "unchanged"}
