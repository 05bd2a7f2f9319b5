"""Data-quality reports over the raw and validated feeds.

Profiles, constraint checks, duplicate conflicts, late lines and the revenue
reconciliation. Each is a handful of aggregations and joins; wide profiles are
unpivoted first so that every column is counted in the same two shuffles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.text import fits, is_blank, strip_ws
from salesmart.operators import contracts
from salesmart.operators.first_wins import SOURCE_ORDER, first_per_key
from salesmart.sources.tables import LINEAGE, RAW_COLUMNS, RawFeeds

REVENUE = DecimalType(22, 2)


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def data_quality_profile(feeds: RawFeeds) -> DataFrame:
    """Rows, nulls, blanks, rule failures and distinct values per raw column.

    Each feed is unpivoted to (column, value, failing) and reduced by
    (column, value) first, which combines map-side even when one value is very
    common; the second aggregate then sees one row per distinct value.
    """
    profiles = []
    for feed in contracts.FEEDS:
        checked = contracts.check(feeds.feed(feed), feed, keep_raw=True, keep_flags=True)
        cells = []
        for field in contracts.rules(feed):
            value = F.col(f"raw_{field.name}")
            failing = value.isNotNull() & ~F.col(f"_ok_{field.name}")
            cells.append(F.struct(F.lit(field.name).alias("column"), value.alias("value"),
                                  failing.alias("failing")))
        df = checked
        long = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
        per_value = long.groupBy("column", "value").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("failing").alias("fails"))
        profile = per_value.groupBy("column").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.sum(F.when(is_blank(F.col("value")), F.col("n")).otherwise(0)).alias("blanks"),
            F.sum("fails").alias("failing"),
            F.count("value").alias("distinct_values"))
        profiles.append(profile.select(F.lit(feed).alias("feed"), "column",
                                       *[F.col(c).cast("bigint").alias(c) for c in
                                         ["rows", "nulls", "blanks", "failing", "distinct_values"]]))
    return _union(profiles)


def repeated_order_lines(lines_v: DataFrame) -> DataFrame:
    """(order, product) pairs on more than one validated line.

    Lines are first reduced to one row per file line (copies of a line are
    identical), so the pair aggregate counts distinct lines with a plain count.
    """
    per_line = lines_v.groupBy("order_id", "product_id", "source_file", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("total_price").alias("a"))
    out = per_line.groupBy("order_id", "product_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct("source_file").alias("files"),
        F.sum("q").cast("bigint").alias("units"),
        F.sum("a").cast(REVENUE).alias("amount"))
    return (out.filter(F.col("rows") >= 2)
               .select("order_id", "product_id", "rows",
                       (F.col("rows") - F.col("_lines")).cast("bigint").alias("exact_repeats"),
                       F.col("files").cast("bigint"), "units", "amount"))


def late_lines(orders_v: DataFrame, lines_v: DataFrame) -> DataFrame:
    """Validated lines that arrived on another day than their order's first header."""
    heads = first_per_key(orders_v.select("order_id", *SOURCE_ORDER), ["order_id"]).select(
        "order_id", F.to_date("received_at").alias("header_day"))
    joined = lines_v.select("order_id", "product_id", "source_file", "line_no",
                            F.to_date("received_at").alias("line_day")).join(heads, "order_id")
    return (joined.filter(F.col("line_day") != F.col("header_day"))
                  .select("order_id", "product_id", "source_file", "line_no",
                          F.datediff("line_day", "header_day").cast("int").alias("lag_days")))


DUPLICATE_FEEDS = {"customers": "customer_id", "products": "product_id", "orders": "order_id"}


def duplicate_key_conflicts(validated: RawFeeds) -> DataFrame:
    """Later validated rows that repeat an id with different values than its first row."""
    parts = []
    for feed, key in DUPLICATE_FEEDS.items():
        df = validated.feed(feed)
        attrs = [c for c in df.columns if c not in LINEAGE and c != key]
        winners = first_per_key(df, [key]).select(
            key, F.col("source_file").alias("winner_file"), F.col("line_no").alias("winner_line"),
            *[F.col(c).alias(f"_w_{c}") for c in attrs])
        differs = F.lit(False)
        for c in attrs:
            differs = differs | ~F.col(c).eqNullSafe(F.col(f"_w_{c}"))
        parts.append(df.join(winners, key)
                       .filter(differs)
                       .select(F.lit(feed).alias("feed"), F.col(key).alias("id"), "source_file",
                               "line_no", "winner_file", "winner_line"))
    return _union(parts)


WIDTH_RULES = {
    "customers": [("first_name", 100), ("last_name", 100), ("city", 100), ("country", 100),
                  ("email", 200), ("phone", 50), ("segment", 50)],
    "products": [("product_name", 200)],
    "orders": [("status", 50)],
    "order_lines": [],
}


def reference_ids(validated: RawFeeds) -> dict[str, DataFrame]:
    """The distinct ids that other feeds refer to, each in a column named for it."""
    return {f"{name}_id": validated.feed(f"{name}s").select(f"{name}_id").distinct() for name in ("customer", "order", "product")}


def check_constraints(validated: RawFeeds, ids: dict[str, DataFrame]) -> DataFrame:
    """One row per validated row and store constraint it breaks: column widths,
    the line total's decimal(12,2) range, and the three references.

    ``ids`` are the ``reference_ids``. Pass them written: then the lines of a very frequent
    product and the orders of a very frequent customer are split over tasks. Lines meet
    products first, since an order has few lines.
    """
    def violations(df: DataFrame, feed: str, checks: list[tuple[str, Column]]) -> DataFrame:
        tagged = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(rule))
                                           for rule, ok in checks]))
        return (df.select("source_file", "line_no", F.explode(tagged).alias("rule"))
                  .select(F.lit(feed).alias("feed"), "source_file", "line_no", "rule"))

    parts = []
    for feed in ["customers", "products"]:
        checks = [(name, fits(F.col(name), width)) for name, width in WIDTH_RULES[feed]]
        if feed == "products":
            checks.append(("category", fits(strip_ws(F.col("category")), 100)))
        parts.append(violations(validated.feed(feed), feed, checks))

    found = {key: rows.withColumn(f"_{key}", F.lit(True)) for key, rows in ids.items()}
    orders = validated.orders.join(found["customer_id"], "customer_id", "left")
    parts.append(violations(orders, "orders", [
        ("status", fits(F.col("status"), 50)), ("customer_ref", F.col("_customer_id").isNotNull())]))

    lines = validated.order_lines.join(found["product_id"], "product_id", "left").join(found["order_id"], "order_id", "left")
    in_range = F.col("total_price").try_cast(DecimalType(12, 2)).isNotNull()
    parts.append(violations(lines, "order_lines", [
        ("line_total", in_range), ("order_ref", F.col("_order_id").isNotNull()),
        ("product_ref", F.col("_product_id").isNotNull())]))
    return _union(parts)


ROUTES = ["customer", "product", "order_detail", "order"]


def route_of(source_file: Column) -> Column:
    """The first of customer, product, order_detail, order found in the lower-cased
    file name, else 'unknown'."""
    name = F.lower(source_file)
    out = F.when(name.contains(ROUTES[0]), F.lit(ROUTES[0]))
    for route in ROUTES[1:]:
        out = out.when(name.contains(route), F.lit(route))
    return out.otherwise(F.lit("unknown"))


def route_by_source(feeds: RawFeeds) -> DataFrame:
    """Each source file with its route and its row count across the four feeds."""
    files = _union(feeds.feed(f).select("source_file") for f in contracts.FEEDS)
    return (files.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
                 .select("source_file", route_of(F.col("source_file")).alias("route"), "rows"))


def pending_batches(validated: RawFeeds, logged: Iterable[dt.date] = ()) -> DataFrame:
    """Arrival days not in the load log, with validated row counts per feed."""
    tagged = _union(
        validated.feed(f).select(F.to_date("received_at").alias("batch_date"),
                                 *[(F.lit(1 if g == f else 0)).alias(g) for g in contracts.FEEDS])
        for f in contracts.FEEDS)
    logged = list(logged)
    if logged:
        tagged = tagged.filter(~F.col("batch_date").isin(*[F.lit(d) for d in logged]))
    return tagged.groupBy("batch_date").agg(*[F.sum(f).cast("bigint").alias(f) for f in contracts.FEEDS])


def revenue_reconciliation(spark: SparkSession, raw_lines: DataFrame, lines_v: DataFrame,
                           facts: DataFrame, rejected_lines: DataFrame) -> DataFrame:
    """Line counts and revenue from raw lines through validation to the fact.

    ``rejected_lines`` are the validated lines left out of the fact, with their
    ``line_total``."""
    def stage(name: str, df: DataFrame, amount: str | None) -> DataFrame:
        revenue = F.sum(amount).cast(REVENUE) if amount else F.lit(None).cast(REVENUE)
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("lines"), revenue.alias("revenue")) \
                 .select(F.lit(name).alias("stage"), "lines", "revenue")
    return _union([
        stage("read", raw_lines, None),
        stage("valid", lines_v, "total_price"),
        stage("fact", facts, "line_total"),
        stage("rejected", rejected_lines, "line_total"),
    ])
