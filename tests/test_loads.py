"""Load plans: per-target reports, reruns, failure isolation and day-by-day loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import T0, customer, feeds, line, order, product
from salesmart.plans import store as store_plan
from salesmart.plans import warehouse as wp
from salesmart.sources.tables import read_feeds


def _rows(report):
    return {r[0]: tuple(r[1:]) for r in report.collect()}


def test_report_balances_and_rerun_adds_nothing(spark, small, scratch_dir):
    raw = read_feeds(spark, small)
    first = _rows(wp.warehouse_load(spark, raw, scratch_dir))
    for rows_in, inserted, skipped, rejected in first.values():
        assert rows_in == inserted + skipped + rejected
    fact_rows = wp.Warehouse(spark, scratch_dir).published("fact_sales").count()
    assert first["fact_sales"][1] == fact_rows
    again = _rows(wp.warehouse_load(spark, raw, scratch_dir))
    assert all(inserted == 0 and skipped == rows_in for rows_in, inserted, skipped, _ in again.values())
    assert wp.Warehouse(spark, scratch_dir).published("fact_sales").count() == fact_rows


def test_failed_load_publishes_nothing_and_retry_succeeds(spark, small, scratch_dir, monkeypatch):
    raw = read_feeds(spark, small)
    real_write = wp.Warehouse.write

    def failing_write(self, df, table, run_id, *partitions):
        if table == "fact_sales":
            raise RuntimeError("simulated failure after the dimensions were written")
        return real_write(self, df, table, run_id, *partitions)

    monkeypatch.setattr(wp.Warehouse, "write", failing_write)
    with pytest.raises(RuntimeError):
        wp.warehouse_load(spark, raw, scratch_dir)
    wh = wp.Warehouse(spark, scratch_dir)
    assert wh.logged_batches() == []
    assert wh.published("dim_customer") is None
    monkeypatch.setattr(wp.Warehouse, "write", real_write)
    report = _rows(wp.warehouse_load(spark, raw, scratch_dir))
    assert report["dim_customer"][1] == wh.published("dim_customer").count()


def test_incremental_restart_gives_the_same_rows(spark, small, scratch_dir):
    raw = read_feeds(spark, small)
    once = f"{scratch_dir}/once"
    wp.incremental_load(spark, raw, once)
    twice = f"{scratch_dir}/twice"
    first = wp.incremental_load(spark, raw, twice, max_batches=25)
    rest = wp.incremental_load(spark, raw, twice)
    assert len(first) == 25 and rest and not set(first) & set(rest)
    assert wp.incremental_load(spark, raw, twice) == []
    cols = [c for c in wp.published_fact(spark, once).columns if c != "fact_key"]
    a = wp.published_fact(spark, once).select(cols)
    b = wp.published_fact(spark, twice).select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    keys = wp.published_fact(spark, twice).select("fact_key")
    assert keys.distinct().count() == keys.count()


def test_incremental_lines_match_only_their_own_batch(spark, scratch_dir):
    day2 = T0 + dt.timedelta(days=1)
    raw = feeds(spark, customers=[customer()], products=[product()],
                orders=[order(oid="100"), order(oid="101")],
                order_lines=[line(oid="100"), line(oid="100", source_file="l2.csv", received_at=day2),
                             line(oid="101", pid="10", source_file="l3.csv", received_at=day2)])
    wp.incremental_load(spark, raw, scratch_dir)
    fact = wp.published_fact(spark, scratch_dir)
    assert [(r["order_id"], r["source_file"]) for r in fact.collect()] == [(100, "order_lines_a.csv")]
    outcomes = wp.Warehouse(spark, scratch_dir).published("line_outcomes")
    assert sorted(r["reason"] for r in outcomes.filter(F.col("outcome") == "rejected").collect()) == [
        "no_header", "no_header"]


def test_pairs_loaded_in_an_earlier_batch_are_skipped(spark, scratch_dir):
    day2 = T0 + dt.timedelta(days=1)
    raw = feeds(spark, customers=[customer()], products=[product()],
                orders=[order(), order(source_file="o2.csv", received_at=day2)],
                order_lines=[line(), line(source_file="l1b.csv"),
                             line(source_file="l2.csv", received_at=day2)])
    wp.incremental_load(spark, raw, scratch_dir)
    assert wp.published_fact(spark, scratch_dir).count() == 2
    outcomes = wp.Warehouse(spark, scratch_dir).published("line_outcomes")
    assert outcomes.filter(F.col("outcome") == "skipped").count() == 1


def test_store_rerun_skips_everything(spark, small, scratch_dir):
    raw = read_feeds(spark, small)
    first = _rows(store_plan.normalized_load(spark, raw, scratch_dir))
    again = _rows(store_plan.normalized_load(spark, raw, scratch_dir))
    for table, (rows_in, inserted, skipped, rejected) in again.items():
        assert inserted == 0
        assert skipped == first[table][1] + first[table][2]


def test_rerun_adds_only_new_rows(spark, scratch_dir):
    wp.warehouse_load(spark, feeds(spark, [customer()], [product()], [order()], [line()]), scratch_dir)
    more = feeds(spark, [customer(), customer("2", "Bo")], [product()], [order(), order("101", "2")], [line(), line("101")])
    report = _rows(wp.warehouse_load(spark, more, scratch_dir))
    assert report["dim_customer"] == (2, 1, 1, 0) and report["fact_sales"] == (2, 1, 1, 0)
    fact = wp.Warehouse(spark, scratch_dir).published("fact_sales")
    assert sorted(r.order_id for r in fact.collect()) == [100, 101]
    again = _rows(wp.warehouse_load(spark, more, scratch_dir))
    assert all(inserted == 0 and skipped == rows_in for rows_in, inserted, skipped, _ in again.values())
