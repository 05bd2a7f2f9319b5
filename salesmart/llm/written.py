"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that lost executors don't undo earlier steps."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with underscores before it until ``df`` has no such column."""
    while name.lower() in (c.lower() for c in df.columns):
        name = f"_{name}"
    return name
