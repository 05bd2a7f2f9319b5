"""Identity clusters: customers linked by a shared email or phone, transitively.

The links form a bipartite graph between customers and contact keys. Connected
components are found by iterated min-label propagation over that graph
(customer → key → customer) with pointer jumping (a customer takes the label of
its label), which needs a number of rounds logarithmic in the component
diameter in practice. Each round is two aggregations and three joins; nothing
enumerates the pairs of customers that share a key, so a key shared by a third
of all customers costs one partial aggregate per map task. Every step of a round
is written to the shared checkpoint folder and read back. That cuts the lineage,
and the join on a key or label that very many customers share can be split over
tasks, since neither side is grouped by it in the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import strip_ws
from salesmart.session import new_work_dir

MIN_PHONE_DIGITS = 7


def contact_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) for every usable email and phone of a customer."""
    email = F.lower(strip_ws(F.col("email")))
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    emails = (customers.select("customer_id", email.alias("v")).filter(F.col("v").contains("@"))
              .select("customer_id", F.concat(F.lit("e:"), "v").alias("key")))
    phones = (customers.select("customer_id", digits.alias("v"))
              .filter(F.length("v") >= MIN_PHONE_DIGITS)
              .select("customer_id", F.concat(F.lit("p:"), "v").alias("key")))
    return emails.unionByName(phones).distinct()


def connected_labels(nodes: DataFrame, members: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(customer_id, label) where label is the smallest customer id of its component."""
    spark, path = nodes.sparkSession, new_work_dir(nodes.sparkSession, "identity")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    members = write(members, "members")
    labels = write(nodes.select("customer_id", F.col("customer_id").alias("label")), "labels")
    for i in range(max_rounds):
        key_label = write(members.join(labels, "customer_id")
                          .groupBy("key").agg(F.min("label").alias("key_label")), f"{i}/keys")
        offered = (members.join(key_label, "key")
                   .groupBy("customer_id").agg(F.min("key_label").alias("offered")))
        step = write(labels.join(offered, "customer_id", "left")
                     .select("customer_id", F.least("label", F.coalesce("offered", "label")).alias("label")), f"{i}/step")
        parent = step.select(F.col("customer_id").alias("label"), F.col("label").alias("parent_label"))
        jumped = write(step.join(parent, "label")
                       .select("customer_id", F.least("label", "parent_label").alias("label")), f"{i}/labels")
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "customer_id")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"identity clusters did not converge in {max_rounds} rounds")


def customer_identity_clusters(dim_customer: DataFrame) -> DataFrame:
    """One row per customer: its cluster id (smallest member id) and cluster size."""
    nodes = dim_customer.select("customer_id").distinct()
    labels = connected_labels(nodes, contact_keys(dim_customer))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
                  .select("customer_id", F.col("label").alias("cluster_id"),
                          F.col("cluster_size").cast("bigint")))
