"""Surrogate keys.

A key is ``start + monotonically_increasing_id()``: unique within one write
without a shuffle or a global sort, and above every key already in the target
when ``start`` is one more than its maximum. Keys carry no meaning and may have
gaps. They are written once and read back, never recomputed, so a re-run task
(which re-numbers only its own partition) cannot change a published key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def next_key(existing: DataFrame | None, key: str) -> Column:
    """One more than the largest key in ``existing`` (1 for an empty or absent table),
    as a scalar subquery."""
    if existing is None:
        return F.lit(1).cast("bigint")
    return existing.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint") + 1).scalar()


def with_surrogate_key(df: DataFrame, name: str, start: Column | int = 1) -> DataFrame:
    """Prepend a unique bigint key column ``name`` whose values are >= ``start``."""
    begin = start if isinstance(start, Column) else F.lit(start).cast("bigint")
    return df.select((begin + F.monotonically_increasing_id()).alias(name), *df.columns)
