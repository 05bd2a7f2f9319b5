"""Feed contracts: boundary cases and the accepted/rejected partition of the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import diff, duckdb_connection
from frames import customer, line, order, product, raw
from salesmart.functions.numbers import parse_int, parse_money
from salesmart.operators import contracts, expected_sql
from salesmart.sources.tables import read_feeds


def _accepted(spark, feed, rows):
    return [r["line_no"] for r in contracts.validate(raw(spark, feed, rows), feed).collect()]


def test_customer_ids_and_names(spark):
    rows = [customer(cid=v) for v in ["0", "-1", "abc", "1.5", "", " 7 ", "7.0"]]
    rows += [customer(first=""), customer(first=" "), customer(email="nope"), customer(country=None),
             customer(segment=None)]
    assert _accepted(spark, "customers", rows) == [7, 8, 10, 11, 13]


def test_product_prices_and_stock(spark):
    rows = [product(price=v) for v in ["0", "-0.01", "nan", "12,50", "$15.00", "1e3"]]
    rows += [product(stock=v) for v in ["-1", "2.0", "3.5", "x", ""]]
    rows += [product(category=""), product(category=None), product(name="")]
    assert _accepted(spark, "products", rows) == [2, 7, 9, 13]


def test_order_dates_are_unchecked_but_present(spark):
    rows = [order(date="2024-02-30"), order(date=""), order(date=None), order(status=None),
            order(cid="0")]
    assert _accepted(spark, "orders", rows) == [2, 3]


def test_order_line_rules(spark):
    rows = [line(qty=v) for v in ["0", "-2", "1.5", "2.0", "two", ""]]
    rows += [line(total=v) for v in ["-5.00", "NaN", "1e3", "12.345", "1,250.00", "abc", ""]]
    rows += [line(unit="-1.00"), line(unit="2.50")]
    assert _accepted(spark, "order_lines", rows) == [5, 10, 11, 16]
    parsed = contracts.validate(raw(spark, "order_lines", [line(total="12.345")]), "order_lines").first()
    assert str(parsed["total_price"]) == "12.35"


def test_odd_spellings_follow_the_number_rules(spark):
    texts = ["7", "+7", "07", "7.0", "7.", " 7 ", "\u20037", "\x7f7", "7d", "-7", "-0", "0", "1e3", "12.3", "12.30", "12.345", "-0.001", "-0.00",
             "99999999.995", "2147483648", "NaN", "", None]
    df = raw(spark, "order_lines", [line(qty=t, total=t, unit=t) for t in texts])
    got = [(r.quantity, r.total_price, r.unit_price) for r in contracts.check(df, "order_lines").orderBy("line_no").collect()]
    rules = df.orderBy("line_no").select(parse_int(F.col("quantity")), parse_money(F.col("total_price"), 12), parse_money(F.col("unit_price"), 10))
    assert got == [tuple(r) for r in rules.collect()]


def test_checks_stay_in_generated_code(spark, small):
    lines = spark.read.parquet(f"{small}/raw_order_lines.parquet")
    plan = contracts.judge(lines, "order_lines")._jdf.queryExecution().executedPlan().toString()
    steps = [step for step in plan.splitlines() if "Project" in step]
    assert steps and all("*(" in step for step in steps)


def test_rejected_reasons_are_sorted_column_names(spark):
    rows = [line(oid="x", qty="0", total="bad")]
    out = contracts.quarantine(raw(spark, "order_lines", rows), "order_lines").first()
    assert out["reasons"] == ["order_id", "quantity", "total_price"]


def test_every_row_accepted_or_rejected_once(spark, small):
    feeds = read_feeds(spark, small)
    rejected = contracts.rejected_rows(feeds).groupBy("feed").count().collect()
    by_feed = {r["feed"]: r["count"] for r in rejected}
    for feed in contracts.FEEDS:
        total = feeds.feed(feed).count()
        accepted = contracts.validate(feeds.feed(feed), feed).count()
        assert accepted + by_feed.get(feed, 0) == total


def test_validation_matches_sql(spark, medium):
    con = duckdb_connection(medium)
    feeds = read_feeds(spark, medium)
    for feed, sql in [("customers", expected_sql.VALIDATE_CUSTOMERS), ("products", expected_sql.VALIDATE_PRODUCTS),
                      ("orders", expected_sql.VALIDATE_ORDERS), ("order_lines", expected_sql.VALIDATE_ORDER_LINES)]:
        assert diff(contracts.validate(feeds.feed(feed), feed), con, sql) == []


def test_validation_adds_no_shuffle_and_no_python(spark, small):
    lines = spark.read.parquet(f"{small}/raw_order_lines.parquet")
    for df in [contracts.validate(lines, "order_lines"), contracts.quarantine(lines, "order_lines")]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan
    assert F is not None
