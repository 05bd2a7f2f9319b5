"""Streams over files that the tests land themselves, out of order and in two runs."""

from __future__ import annotations

import datetime as dt

from frames import T0, customer, line, order, product, raw

from salesmart.operators import contracts
from salesmart.streaming import jobs


def test_late_and_repeated_lines_are_staged_once_over_two_runs(spark, scratch_dir):
    landing = {feed: f"{scratch_dir}/{feed}" for feed in contracts.FEEDS}
    make = {"customers": customer, "products": product, "orders": order, "order_lines": line}

    def land(*days):
        for feed, path in landing.items():
            for day in days:
                # Each file holds a good line and one with a blank id, made up to be rejected.
                bad = {"customers": "cid", "products": "pid", "orders": "oid", "order_lines": "oid"}[feed]
                at = {"received_at": T0 + dt.timedelta(days=day), "source_file": f"{feed}_{day}.csv"}
                rows = [make[feed](**at, line_no=2), make[feed](**{bad: ""}, **at, line_no=3)]
                raw(spark, feed, rows).coalesce(1).write.mode("append").parquet(path)

    def counts():
        report = jobs.csv_stream_ingest(spark, landing, f"{scratch_dir}/out")
        return {(r.delivered, r.staged, r.rejected) for r in report.collect()}

    land(90, 0)  # the older file lands last
    assert counts() == {(4, 2, 2)}
    land(90, 40)  # one file comes again, another for the first time
    assert counts() == {(8, 3, 3)}
    assert counts() == {(8, 3, 3)}


def test_lines_wait_for_headers_that_land_long_after_them(spark, scratch_dir):
    paths = {feed: f"{scratch_dir}/{feed}" for feed in ("orders", "order_lines")}

    def land(feed, *rows):
        raw(spark, feed, rows).coalesce(1).write.mode("append").parquet(paths[feed])

    def at(day, name):
        return {"received_at": T0 + dt.timedelta(days=day), "source_file": name}

    def lines_by_date():
        totals = jobs.daily_revenue_stream(spark, paths["orders"], paths["order_lines"], f"{scratch_dir}/out")
        return {str(r.order_date): (r.lines, r.units) for r in totals.collect()}

    land("orders", order(oid="1", date="2024-01-01", **at(0, "o0")))
    # Order 1: a line in time, its copy, and a late one. Order 2: its header is still to land.
    early = [line(oid="1", **at(30, "l30"), line_no=2)] * 2
    land("order_lines", *early, line(oid="1", **at(31, "l31")), line(oid="2", **at(1, "l1")), line(oid="3", **at(200, "l200")))
    assert lines_by_date() == {"2024-01-01": (1, 2)}
    land("orders", order(oid="2", date="2024-01-02", **at(2, "o2")), order(oid="1", date="2024-01-09", **at(3, "o3")))
    land("order_lines", *early)
    assert lines_by_date() == {"2024-01-01": (1, 2), "2024-01-02": (1, 2)}
    assert lines_by_date() == {"2024-01-01": (1, 2), "2024-01-02": (1, 2)}
