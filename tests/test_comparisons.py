"""Change history, baskets and store differences on small made-up feeds, and loads followed by day."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

from frames import T0, customer, feeds, line, order, product

from salesmart import jobs, session
from salesmart.operators import comparisons, contracts
from salesmart.plans import store as store_plan
from salesmart.plans import warehouse as wp

DAYS = [T0 + dt.timedelta(days=i) for i in range(5)]


def test_customer_changes(spark):
    rows = [customer(), customer(source_file="b", received_at=DAYS[1]),
            customer(city="Cusco", source_file="c", received_at=DAYS[2]),
            customer(city="Cusco", source_file="c", line_no=4, received_at=DAYS[2]),
            customer(phone="", email="Ann@example.test", source_file="d", received_at=DAYS[3]),
            customer(city="x" * 101, source_file="e", received_at=DAYS[4]), customer("2")]
    got = comparisons.customer_changes(contracts.validate_customers(feeds(spark, customers=rows).customers)).collect()
    assert sorted((r.source_file, r.changed, r.old_city, r.city, r.changed_at, r.valid_until) for r in got) == [
        ("c", ["city"], "Lima", "Cusco", DAYS[2], DAYS[3]), ("d", ["city", "email", "phone"], "Cusco", "Lima", DAYS[3], None)]


def test_bought_together_equals_counting_pairs(spark, small):
    orders = {}
    for r in jobs.fact_sales(spark, small).collect():
        orders.setdefault(r.order_id, set()).add(r.product_id)
    single = Counter(p for basket in orders.values() for p in basket)
    pairs = Counter(p for basket in orders.values() for p in combinations(sorted(basket), 2))
    got = {(r.product_a, r.product_b): r for r in jobs.bought_together(spark, small).collect()}
    assert {k: (r.orders, r.orders_a, r.orders_b) for k, r in got.items()} == {
        (a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert all(abs(r.lift - r.orders * len(orders) / (r.orders_a * r.orders_b)) < 1e-9 * r.lift for r in got.values())


def test_more_baskets_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    baskets = spark.range(1370).selectExpr("id div 2 as order_id", "id % 7 as product_id")
    plan = comparisons.bought_together(baskets)._jdf.queryExecution().toString()
    assert "hashpartitioning(order_id" in plan and ", 137)" in plan


def test_more_store_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    lines = spark.range(1370).selectExpr("id as order_id", "id % 7 as product_id", "1 as quantity", "2.50 as line_total")
    differences = comparisons.store_warehouse_differences(lines, lines)
    plan = differences._jdf.queryExecution().toString()
    assert "hashpartitioning(order_id" in plan and ", 137)" in plan
    assert differences.isEmpty()


def test_store_differences_explain_the_revenue_gap(spark, small):
    rows = jobs.store_warehouse_differences(spark, small).collect()
    gap = sum((r.fact_amount or 0) - (r.store_amount or 0) for r in rows)
    fact = sum(r.line_total for r in jobs.fact_sales(spark, small).collect())
    assert rows and gap == fact - sum(r.line_total for r in jobs.load_order_lines(spark, small).collect())


def test_days_account_for_every_line(spark, small):
    rows = jobs.fact_by_batch_report(spark, small).collect()
    assert all(r.lines_in == sum(r[2:]) for r in rows)
    assert sum(r.entered for r in rows) == jobs.warehouse_incremental_load(spark, small).count()
    assert sum(r.lines_in for r in rows) == jobs.validate_order_lines(spark, small).count()


def test_late_lines_count_as_skipped_whatever_else_holds(spark, scratch_dir):
    raw = feeds(spark, [customer()], [product()], [order()],
                [line(), line(source_file="b", received_at=DAYS[1]), line("7", source_file="c", received_at=DAYS[1])])
    wp.incremental_load(spark, raw, scratch_dir)
    got = [(r.lines_in, r.entered, r.skipped, r.no_header) for r in wp.batch_outcomes(spark, scratch_dir).orderBy("batch_date").collect()]
    assert got == [(1, 1, 0, 0), (2, 0, 1, 1)]


def test_rerun_after_more_files(spark, small):
    rows = jobs.warehouse_rerun(spark, small).collect()
    keys = [r.fact_key for r in rows]
    early = {(r.order_id, r.product_id) for r in rows if r.run == 1}
    assert {r.run for r in rows} == {1, 2} and len(keys) == len(set(keys))
    once = Counter((r.order_id, r.product_id) for r in jobs.fact_sales(spark, small).collect())
    late = Counter((r.order_id, r.product_id) for r in rows if r.run == 2)
    assert not early & set(late) and early | set(late) == set(once)
    assert all(once[pair] == n for pair, n in late.items())


def test_children_only_see_earlier_parents(spark, scratch_dir):
    raw = feeds(spark, [customer(received_at=DAYS[1])], [product()], [order(), order(source_file="b", received_at=DAYS[2])],
                [line(source_file=f, received_at=DAYS[i]) for i, f in enumerate("abcd")])
    store_plan.incremental_store_load(spark, raw, scratch_dir)
    got = {(r[0].day, r[1]): tuple(r[2:]) for r in store_plan.published_store_report(spark, scratch_dir).collect()}
    assert [got[day, "orders"] for day in (1, 2, 3, 4)] == [(1, 0, 0, 1), (0, 0, 0, 0), (1, 1, 0, 0), (0, 0, 0, 0)]
    assert [got[day, "order_lines"] for day in (1, 2, 3, 4)] == [(1, 0, 0, 1), (1, 0, 0, 1), (1, 1, 0, 0), (1, 0, 1, 0)]
    reasons = wp.Warehouse(spark, scratch_dir).published("store_rows/order_lines").filter("reason IS NOT NULL")
    assert [r.reason for r in reasons.collect()] == ["unknown_order"] * 2
