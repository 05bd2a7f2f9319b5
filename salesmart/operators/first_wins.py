"""First row per key in source order, without sorting whole groups.

The winner of a key is the minimum of a struct that starts with the order
columns. That is an ordinary hash aggregate: each map task keeps one partial
winner per key before the shuffle, so a key holding a third of all rows still
moves only one row per map task and is never gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_ORDER = ["received_at", "source_file", "line_no"]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = SOURCE_ORDER,
                  extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per key: the row that comes first in ``order``.

    ``extra`` adds named aggregates over the whole group (for example a count of
    deliveries). Rows that tie on every order column must be identical copies
    (the feeds promise that a (source_file, line_no) pair always carries the
    same values), so the result does not depend on evaluation order.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c not in order]
    winner = F.min(F.struct(*[F.col(c) for c in [*order, *payload]])).alias("_first")
    extra = dict(extra or {})
    aggs = [winner, *[agg.alias(name) for name, agg in extra.items()]]
    return (df.groupBy(*keys)
              .agg(*aggs)
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *payload]],
                      *extra.keys()))
