"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two long columns ``a`` and ``b``; repeated links and links from a node to
    itself are allowed. Returns ``node`` and ``root`` for every node except the roots. Links
    are rewritten in turns, to a node's smallest neighbour from its larger ones and from its
    smaller ones, until each component is a star around its root; this takes about as many
    turns as the logarithm of the longest chain. Each turn is written, so that lost
    executors don't undo earlier ones, and a node with very many links can be split over tasks.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "0")
    state, turn = None, 0
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, turn = now, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), f"{turn}-large")
        edges = written(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), f"{turn}-up")
        least = written(edges.groupBy("a").agg(F.min("b").alias("m")), f"{turn}-small")
        down = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        edges = written(down.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), f"{turn}-down")
