"""A product on a third of all lines, or a customer with a third of all orders, is spread over tasks."""

from __future__ import annotations

import re

import pytest

from frames import customer, order, product, raw
from pyspark.sql import functions as F

from salesmart.operators import contracts, quality, star
from salesmart.sources.tables import RAW_COLUMNS, RawFeeds

# Limits lowered so that small tables stand for large ones.
LARGE_TABLES = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}


@pytest.fixture()
def large_tables(spark):
    before = {k: spark.conf.get(k, None) for k in LARGE_TABLES}
    for k, v in LARGE_TABLES.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _rows(spark, n: int, feed: str, values: dict):
    """``n`` raw rows of a feed with values computed from their number, ``id``."""
    return spark.range(0, n, 1, 8).select(
        *[values[c].cast("string").alias(c) for c in RAW_COLUMNS[feed]], F.lit(f"{feed}.csv").alias("source_file"),
        F.col("id").cast("int").alias("line_no"), F.lit("2024-01-01").cast("timestamp").alias("received_at"))


def _often_one(others: int):
    return F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % others + 1)


def _lines(spark, n: int):
    return _rows(spark, n, "order_lines", {"order_id": F.col("id") % 500 + 1, "product_id": _often_one(200), "quantity": F.lit(1),
                                           "total_price": F.lit("2.50"), "unit_price": F.lit(None)})


def _final_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def _splits(df) -> int:
    return _final_plan(df).count("skew=true")


def test_join_on_a_frequent_product_is_split(spark, scratch_dir, large_tables):
    n = 40_000
    feeds = RawFeeds(raw(spark, "customers", [customer()]), raw(spark, "products", [product(str(i)) for i in range(1, 201)]),
                     raw(spark, "orders", [order(str(i)) for i in range(1, 501)]), _lines(spark, n))
    validated = contracts.validated_feeds(feeds)
    facts = star.with_written_dimensions(star.build_star(spark, validated), validated, f"{scratch_dir}/star").facts
    assert len(facts.collect()) == n
    assert _splits(facts)


def test_reference_checks_of_frequent_ids_are_split(spark, scratch_dir, large_tables):
    n = 40_000
    orders = _rows(spark, n, "orders", {"order_id": F.col("id") + 1, "customer_id": _often_one(200), "order_date": F.lit("2024-01-05"),
                                        "status": F.lit("Completed")})
    validated = contracts.validated_feeds(RawFeeds(raw(spark, "customers", [customer()]), raw(spark, "products", [product("1")]),
                                                   orders, _lines(spark, n)))
    ids = {}
    for key, rows in quality.reference_ids(validated).items():
        rows.write.parquet(f"{scratch_dir}/{key}")
        ids[key] = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/{key}")
    broken = quality.check_constraints(validated, ids)
    unknown = sum(i % 3 != 0 and i % 200 != 0 for i in range(n))
    rules = [r.rule for r in broken.collect()]
    assert rules.count("customer_ref") == rules.count("product_ref") == unknown == len(rules) / 2
    assert _splits(broken) >= 2


@pytest.mark.parametrize("many_batches", [True, False])
def test_lines_are_dealt_by_order_once(spark, scratch_dir, large_tables, many_batches):
    feeds = RawFeeds(raw(spark, "customers", [customer()]), raw(spark, "products", [product(str(i)) for i in range(1, 201)]),
                     raw(spark, "orders", [order(str(i)) for i in range(1, 501)]), _lines(spark, 4_000))
    spark.createDataFrame([(1, 1), (2, 2), (2, 2)], "order_id long, product_id long").write.parquet(f"{scratch_dir}/pairs")
    existing = None if many_batches else spark.read.parquet(f"{scratch_dir}/pairs")
    validated = contracts.validated_feeds(feeds)
    empty = star.build_star(spark, validated)
    lines = star.classify_lines(validated.order_lines, star.order_headers(validated.orders), empty.dim_customer, empty.dim_product,
                                empty.dim_category, loaded_pairs=existing, many_batches=many_batches)
    outcomes = [(r.order_id, r.product_id, r.outcome) for r in lines.collect()]
    assert len(outcomes) == 4_000
    done = set() if many_batches else {(1, 1), (2, 2)}
    assert all((outcome == "skipped") == ((o, p) in done) for o, p, outcome in outcomes)
    assert not re.search(r"hashpartitioning\(order_id#\d+L?, product_id", _final_plan(lines))
