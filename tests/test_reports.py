"""Approximate reports within their stated error, and data-quality reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import contracts, quality, star
from salesmart.sources.tables import read_feeds


def test_approx_distinct_within_five_percent(spark, medium):
    s = star.build_star(spark, contracts.validated_feeds(read_feeds(spark, medium)))
    exact = {(r[0], r[1]): r[2] for r in s.facts.join(s.dim_date, "date_key")
             .groupBy("year", "month").agg(F.count_distinct("customer_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_customers_by_month(spark, medium).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_one_percent(spark, medium):
    facts = jobs.fact_sales(spark, medium).select("category", F.col("line_total").cast("double").alias("v"))
    values = {}
    for r in facts.collect():
        values.setdefault(r["category"], []).append(r["v"])
    for r in jobs.approx_line_total_quantiles(spark, medium).collect():
        data = sorted(values[r["category"]])
        assert r["lines"] == len(data)
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            exact = next(v for i, v in enumerate(data) if (i + 1) >= q * len(data))
            assert abs(got - exact) <= 0.01 * abs(exact)


def test_frequent_products_are_exact(spark, small):
    facts = jobs.fact_sales(spark, small)
    total = facts.count()
    expected = {r[0]: r[1] / total for r in facts.groupBy("product_id").count().collect() if r[1] / total >= 0.01}
    got = {r[0]: r[1] for r in jobs.frequent_products(spark, small).collect()}
    assert got.keys() == expected.keys()


def test_profile_counts_every_row(spark, small):
    feeds = read_feeds(spark, small)
    profile = {(r["feed"], r["column"]): r for r in quality.data_quality_profile(feeds).collect()}
    for feed in contracts.FEEDS:
        df = feeds.feed(feed)
        total = df.count()
        for field in contracts.rules(feed):
            row = profile[(feed, field.name)]
            assert row["rows"] == total
            assert row["nulls"] == df.filter(F.col(field.name).isNull()).count()
            assert row["distinct_values"] == df.select(field.name).dropna().distinct().count()


def test_reconciliation_laws(spark, small):
    rows = {r["stage"]: r for r in jobs.revenue_reconciliation(spark, small).collect()}
    assert rows["valid"]["lines"] == rows["fact"]["lines"] + rows["rejected"]["lines"]
    assert rows["valid"]["revenue"] == rows["fact"]["revenue"] + rows["rejected"]["revenue"]
    assert rows["fact"]["revenue"] == jobs.kpi_summary(spark, small).first()["revenue"]


def test_route_rule(spark):
    df = spark.createDataFrame([("Order_Details_x.csv",), ("customers_2.csv",), ("orders.csv",),
                                ("notes.csv",), ("product_list.csv",)], "source_file string")
    got = [r[0] for r in df.select(quality.route_of(F.col("source_file"))).collect()]
    assert got == ["order_detail", "customer", "order", "unknown", "product"]


def test_duplicate_conflicts_report_changed_later_rows_only(spark):
    import datetime as dt

    from frames import T0, customer, feeds
    later = T0 + dt.timedelta(days=1)
    validated = contracts.validated_feeds(feeds(spark, customers=[
        customer(), customer(source_file="c2.csv", received_at=later),
        customer(city="Cusco", source_file="c3.csv", received_at=later)]))
    rows = quality.duplicate_key_conflicts(validated).collect()
    assert [(r["feed"], r["id"], r["source_file"], r["winner_file"]) for r in rows] == [
        ("customers", 1, "c3.csv", "customers_a.csv")]
