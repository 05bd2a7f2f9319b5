"""Builders of small raw feed frames for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.tables import LINEAGE, RAW_COLUMNS, RawFeeds

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def raw(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    """A raw feed frame; missing text fields are null, lineage gets defaults."""
    cols = RAW_COLUMNS[feed]
    data = []
    for i, row in enumerate(rows):
        data.append(tuple(row.get(c) for c in cols) + (
            row.get("source_file", f"{feed}_a.csv"), row.get("line_no", i + 2), row.get("received_at", T0)))
    schema = ", ".join([f"{c} string" for c in cols] + ["source_file string", "line_no int", "received_at timestamp"])
    return spark.createDataFrame(data, schema)


def feeds(spark: SparkSession, customers=(), products=(), orders=(), order_lines=()) -> RawFeeds:
    return RawFeeds(raw(spark, "customers", list(customers)), raw(spark, "products", list(products)),
                    raw(spark, "orders", list(orders)), raw(spark, "order_lines", list(order_lines)))


def customer(cid="1", first="Ann", last="Lee", **kw) -> dict:
    # A made-up customer; the address and phone number are reserved test values.
    row = {"customer_id": cid, "first_name": first, "last_name": last, "email": "ann@example.test",
           "phone": "555-0100", "city": "Lima", "country": "Perú", "segment": "Consumer"}
    row.update(kw)
    return row


def product(pid="10", name="Mug", category="Home", price="5.00", stock="3", **kw) -> dict:
    row = {"product_id": pid, "product_name": name, "category": category, "price": price, "stock": stock}
    row.update(kw)
    return row


def order(oid="100", cid="1", date="2024-01-05", status="Completed", **kw) -> dict:
    row = {"order_id": oid, "customer_id": cid, "order_date": date, "status": status}
    row.update(kw)
    return row


def line(oid="100", pid="10", qty="2", total="10.00", unit=None, **kw) -> dict:
    row = {"order_id": oid, "product_id": pid, "quantity": qty, "total_price": total, "unit_price": unit}
    row.update(kw)
    return row


__all__ = ["LINEAGE", "T0", "raw", "feeds", "customer", "product", "order", "line"]
