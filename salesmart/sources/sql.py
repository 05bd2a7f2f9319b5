"""Named read-only queries against a relational source, tagged with their name.

A source is either the session catalog (views over tables the job registers)
or a JDBC connection. JDBC queries are read in parallel when a numeric
partition column and its bounds are given. Only SELECT and WITH statements
are accepted, so a scan can never change the source.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READ_ONLY = re.compile(r"^\s*(select|with)\b", re.IGNORECASE)


def _check(name: str, sql: str) -> str:
    text = sql.strip().rstrip(";")
    if not READ_ONLY.match(text) or ";" in text:
        raise ValueError(f"query {name!r} is not a single read-only SELECT")
    return text


def sql_scan(spark: SparkSession, queries: Mapping[str, str], jdbc_url: str | None = None,
             jdbc_properties: Mapping[str, str] | None = None,
             partitioning: Mapping[str, tuple[str, int, int, int]] | None = None) -> DataFrame:
    """Run every named query and union the results by column name, tagging each
    row with ``_source`` (its query name). Columns a query lacks are null.

    ``partitioning`` maps a query name to (column, lower bound, upper bound,
    partitions) for a parallel JDBC read.
    """
    results = []
    for name, sql in queries.items():
        text = _check(name, sql)
        if jdbc_url is None:
            df = spark.sql(text)
        else:
            reader = spark.read.format("jdbc").option("url", jdbc_url)
            for key, value in (jdbc_properties or {}).items():
                reader = reader.option(key, value)
            if partitioning and name in partitioning:
                column, lower, upper, parts = partitioning[name]
                reader = (reader.option("dbtable", f"({text}) q").option("partitionColumn", column)
                          .option("lowerBound", lower).option("upperBound", upper)
                          .option("numPartitions", parts))
            else:
                reader = reader.option("query", text)
            df = reader.load()
        results.append(df.withColumn("_source", F.lit(name)))
    if not results:
        raise ValueError("no queries given")
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
