"""A day whose files still arrive is left for a later load."""

from __future__ import annotations

import datetime as dt

from frames import T0, customer, feeds, line, order, product

from salesmart.plans import warehouse


def test_a_day_loads_once_it_has_ended(spark, scratch_dir):
    later = T0 + dt.timedelta(days=1)
    raw = feeds(spark, [customer()], [product()], [order(), order("101", received_at=later)],
                [line(), line("101", received_at=later)])
    assert warehouse.incremental_load(spark, raw, scratch_dir, before=later.date()) == ["2024-01-01"]
    assert warehouse.published_fact(spark, scratch_dir).count() == 1
    assert warehouse.incremental_load(spark, raw, scratch_dir) == ["2024-01-02"]
    assert warehouse.published_fact(spark, scratch_dir).count() == 2
