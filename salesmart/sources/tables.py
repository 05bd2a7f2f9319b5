"""Raw feed tables as the loader receives them.

Every CSV field is text exactly as written; lineage is (source_file, line_no)
and the arrival time of the file is received_at. Source order, which decides
every "first row wins" rule, is (received_at, source_file, line_no).
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

LINEAGE = ["source_file", "line_no", "received_at"]

RAW_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "phone", "city",
                  "country", "segment"],
    "products": ["product_id", "product_name", "category", "price", "stock"],
    "orders": ["order_id", "customer_id", "order_date", "status"],
    "order_lines": ["order_id", "product_id", "quantity", "total_price", "unit_price"],
}

RAW_TABLES = {
    "customers": "raw_customers",
    "products": "raw_products",
    "orders": "raw_orders",
    "order_lines": "raw_order_lines",
}

API_TABLE = "api_responses"
API_COLUMNS = ["response_id", "fetch_id", "endpoint", "attempt", "status", "requested_at", "body"]


@dataclass(frozen=True)
class RawFeeds:
    """The four CSV feeds, one DataFrame each."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_lines: DataFrame

    def feed(self, name: str) -> DataFrame:
        return getattr(self, name)


def _read(spark: SparkSession, folder: str, table: str, columns: list[str]) -> DataFrame:
    """Read a table's columns. A table stored as fewer splits than the cluster has
    cores (one file with one row group gives one task) is first spread by a hash
    of its row identity, because parsing and validation are CPU-bound narrow
    steps that would otherwise run in that single task; well-split tables are
    left as they are."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*columns)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        identity = [c for c in ("source_file", "line_no", "response_id") if c in columns] or columns[:1]
        df = df.repartition(cores, *identity)
    return df


def read_feeds(spark: SparkSession, folder: str) -> RawFeeds:
    """Read the four raw CSV feed tables from a folder of Parquet tables."""
    return RawFeeds(**{
        feed: _read(spark, folder, table, RAW_COLUMNS[feed] + LINEAGE)
        for feed, table in RAW_TABLES.items()
    })


API_SCHEMA = ("response_id long, fetch_id long, endpoint string, attempt int, status int, requested_at timestamp, "
              "body string")


def read_available(spark: SparkSession, folder: str) -> tuple[RawFeeds, DataFrame, DataFrame]:
    """The raw feeds and the REST log, with an empty table for each one that is missing or unreadable.

    Also returns the failures, one row each: source and error.
    """
    tables, failures = {}, []
    for source, table in {**RAW_TABLES, "api": API_TABLE}.items():
        columns = API_COLUMNS if source == "api" else RAW_COLUMNS[source] + LINEAGE
        try:
            tables[source] = _read(spark, folder, table, columns)
        except (PySparkException, Py4JJavaError) as err:  # the latter for files that are no tables
            failures.append((table, " ".join(str(err).splitlines()[:2])))
            tables[source] = spark.createDataFrame([], API_SCHEMA if source == "api" else ", ".join(
                [*(f"{c} string" for c in RAW_COLUMNS[source]), "source_file string, line_no int, received_at timestamp"]))
    return RawFeeds(*(tables[feed] for feed in RAW_TABLES)), tables["api"], spark.createDataFrame(failures, "source string, error string")


def read_api_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the REST attempt log."""
    return _read(spark, folder, API_TABLE, API_COLUMNS)
