"""One record per person: customers that share an email or phone, merged.

A cluster of customer ids becomes one customer, named by the smallest id. Each attribute is the
value of the smallest id that has one, so a record may combine several customers' data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import is_blank

ATTRIBUTES = ["full_name", "email", "phone", "city", "country", "segment"]


def merged_dimension(dim_customer: DataFrame, customer_map: DataFrame) -> DataFrame:
    """One row per ``cluster_id`` with its ``customer_ids`` in order and its attributes, '' where all are blank."""
    first = lambda c: F.min(F.when(~is_blank(F.col(c)), F.struct("customer_id", c)))[c]
    return dim_customer.join(customer_map, "customer_id").groupBy("cluster_id").agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        *[F.coalesce(first(c), F.lit("")).alias(c) for c in ATTRIBUTES])


def merged_facts(facts: DataFrame, customer_map: DataFrame) -> DataFrame:
    """The fact with each sale moved to the merged customer; pass a written map, so that a frequent customer is split."""
    return facts.join(customer_map, "customer_id").drop("customer_id").withColumnRenamed("cluster_id", "customer_id").select(*facts.columns)


def revenue_per_person(merged: DataFrame, facts: DataFrame) -> DataFrame:
    """Merged customers with the orders and revenue of all their ids; 0 without sales.

    Sales are summed per order first, which spreads a customer with very many orders over tasks.
    """
    per_order = facts.groupBy("customer_id", "order_id").agg(F.sum("line_total").alias("amount"))
    sold = per_order.groupBy(F.col("customer_id").alias("cluster_id")).agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    return merged.join(sold, "cluster_id", "left").select(
        *merged.columns, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))
