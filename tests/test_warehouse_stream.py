"""The star loaded from streams, in several steps and runs, against one load of the same files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from frames import T0, customer, feeds, line, order, product, raw

from salesmart.operators import contracts, star
from salesmart.streaming import warehouse

# Made-up arrivals per day. Lines come days before their header, customer or product; keys repeat with other values.
DAYS = [
    {"order_lines": [line(), line(), line("101", "11"), line("102"), line("103", "12"), line("999")]},
    {"orders": [order(), order("102", "2", "not a date"), order("103")], "order_lines": [line("100", "11")]},
    {"products": [product(category="home"), product("12", category=" ")], "orders": [order(cid="2", status="Late"), order("102", "1")]},
    {"customers": [customer()], "orders": [order("101", "2")]},
    {"customers": [customer("2"), customer(city="Cusco")], "products": [product("11", category="HOME "), product(name="Cup", category="Toys")],
     "order_lines": [line("101", "10", qty="3"), line("101", "10", qty="x")]},
]


def _stamped(day: int, feed: str) -> list[dict]:
    at = {"source_file": f"{feed}_{day}.csv", "received_at": T0 + dt.timedelta(days=day)}
    return [{**row, "line_no": i + 2, **at} for i, row in enumerate(DAYS[day].get(feed, []))]


def _rows(fact) -> Counter:
    return Counter(tuple(r) for r in fact.select(*star.FACT_COLUMNS).collect())


def _all_at_once(spark) -> Counter:
    everything = {feed: [row for day in range(len(DAYS)) for row in _stamped(day, feed)] for feed in contracts.FEEDS}
    return _rows(star.build_star(spark, contracts.validated_feeds(feeds(spark, **everything))).fact_sales)


def _land(spark, folder, day: int) -> dict[str, str]:
    for feed in contracts.FEEDS:
        raw(spark, feed, _stamped(day, feed)).coalesce(1).write.mode("append").parquet(f"{folder}/{feed}")
    return {feed: f"{folder}/{feed}" for feed in contracts.FEEDS}


def test_lines_enter_once_all_they_need_is_there(spark, scratch_dir):
    """Three runs, each resuming the one before."""
    keys, customers = {}, {}
    for days in ([0], [1, 2, 3], [4]):
        landing = [_land(spark, f"{scratch_dir}/in", day) for day in days][0]
        fact = warehouse.warehouse_stream(spark, landing, f"{scratch_dir}/out", files_per_trigger=3)
        now = {r.fact_key: r[1:5] for r in fact.collect()}
        assert keys.items() <= now.items() and len(now) == fact.count()
        keys = now
        known = {r.customer_id: r.customer_key for r in spark.read.parquet(f"{scratch_dir}/out/dim_customer").collect()} if days[0] else {}
        assert customers.items() <= known.items()
        customers = known
    assert _rows(fact) == _all_at_once(spark)
    assert {r.category for r in fact.collect()} == {"HOME"} and len(keys) == 5


def test_a_stopped_step_is_done_again(spark, scratch_dir, monkeypatch):
    for day in range(len(DAYS)):
        landing = _land(spark, f"{scratch_dir}/in", day)
    write = warehouse.write_epoch

    def stop(df, path, step):
        if path.endswith("/steps") and step == 1:
            raise RuntimeError("stopped for the test")
        write(df, path, step)

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "write_epoch", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            warehouse.warehouse_stream(spark, landing, f"{scratch_dir}/out", files_per_trigger=2)
    assert _rows(warehouse.streamed_fact(spark, f"{scratch_dir}/out")) != _all_at_once(spark)
    fact = warehouse.warehouse_stream(spark, landing, f"{scratch_dir}/out", files_per_trigger=2)
    assert _rows(fact) == _all_at_once(spark)
