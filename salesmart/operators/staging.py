"""Staging: validated rows appended as text, without deduplication.

Parsed integers are written as plain decimal digits ('7.0' and ' 7 ' give '7'),
money with exactly two decimals, other text exactly as given. Each row gains a
source label; the load plans add the batch id and load time when appending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import cents_text, unit_price_from_total

DEFAULT_SEGMENT = "General"
# Columns carried through unchanged when present (the load plans tag rows with a batch).
PASSTHROUGH = ["batch_id"]


def _extra(df: DataFrame) -> list[str]:
    return [c for c in PASSTHROUGH if c in df.columns]


def _text(name: str):
    return F.col(name).cast("string").alias(name)


def stage_customers(customers_v: DataFrame, source: str = "CSV") -> DataFrame:
    return customers_v.select(
        _text("customer_id"), "first_name", "last_name", "email", "phone", "city", "country",
        F.coalesce("segment", F.lit(DEFAULT_SEGMENT)).alias("segment"),
        F.lit(source).alias("source"), "source_file", "line_no", *_extra(customers_v))


def stage_products(products_v: DataFrame, source: str = "CSV") -> DataFrame:
    return products_v.select(
        _text("product_id"), F.col("product_name").alias("name"), "category",
        cents_text(F.col("price")).alias("price"), _text("stock"),
        F.lit(source).alias("source"), "source_file", "line_no", *_extra(products_v))


def stage_orders(orders_v: DataFrame, source: str = "CSV") -> DataFrame:
    return orders_v.select(
        _text("order_id"), _text("customer_id"), "order_date", "status",
        F.lit(source).alias("source"), "source_file", "line_no", *_extra(orders_v))


def stage_order_lines(lines_v: DataFrame, source: str = "CSV") -> DataFrame:
    unit = F.coalesce(F.col("unit_price"),
                      unit_price_from_total(F.col("total_price"), F.col("quantity")))
    return lines_v.select(
        _text("order_id"), _text("product_id"), _text("quantity"),
        cents_text(unit).alias("unit_price"), cents_text(F.col("total_price")).alias("line_total"),
        F.lit(source).alias("source"), "source_file", "line_no", *_extra(lines_v))


def stage_comments(comments_v: DataFrame) -> DataFrame:
    """Validated REST comments as text; the source is always 'API'."""
    return comments_v.select(
        F.col("post_id").cast("string").alias("post_id"),
        F.col("id").cast("string").alias("comment_id"),
        "name", "email", "body", F.lit("API").alias("source"), "response_id", "pos",
        *_extra(comments_v))


STAGE_FUNCTIONS = {
    "customers": stage_customers,
    "products": stage_products,
    "orders": stage_orders,
    "order_lines": stage_order_lines,
}
