"""CSV folder reader, CSV export round trip and grouped JSON snapshots."""

from __future__ import annotations

import csv
import io
import json
import os
from dataclasses import replace

from frames import customer, feeds, raw
from salesmart.sources.csv_files import read_csv_folder
from salesmart.sources.tables import read_available

COLUMNS = ["order_id", "product_id", "quantity", "total_price", "unit_price"]


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_reader_binds_by_header_and_keeps_text(spark, scratch_dir):
    _write(scratch_dir, "order_details_a.csv",
           'product_id,order_id,quantity,total_price,unit_price\n'
           '10, 7 ,2,"1,250.00",\n'
           '11,8,"say ""two""",5.00,2.50\n')
    _write(scratch_dir, "order_details_b.csv",
           'order_id,product_id,quantity,total_price\n'
           '9,12,1,Crème\n'
           '9,12,1\n'
           '9,12,1,2,3\n')
    scan = read_csv_folder(spark, scratch_dir, COLUMNS)
    rows = sorted((r["source_file"], r["line_no"], r["order_id"], r["product_id"], r["quantity"],
                   r["total_price"], r["unit_price"]) for r in scan.rows.collect())
    assert rows == [
        ("order_details_a.csv", 2, " 7 ", "10", "2", "1,250.00", ""),
        ("order_details_a.csv", 3, "8", "11", 'say "two"', "5.00", "2.50"),
        ("order_details_b.csv", 2, "9", "12", "1", "Crème", None),
    ]
    rejected = sorted((r["source_file"], r["line_no"]) for r in scan.rejected_lines.collect())
    assert rejected == [("order_details_b.csv", 3), ("order_details_b.csv", 4)]


def test_line_numbers_span_blocks(spark, scratch_dir):
    body = "".join(f"{i},{i},1,1.00,\n" for i in range(1, 30001))
    _write(scratch_dir, "big.csv", "order_id,product_id,quantity,total_price,unit_price\n" + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_csv_folder(spark, scratch_dir, COLUMNS).rows.select("order_id", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert all(int(r["order_id"]) + 1 == r["line_no"] for r in rows) and len(rows) == 30000


def test_quoted_line_breaks_span_blocks(spark, scratch_dir):
    # Made-up records; every third city has line breaks, commas or quotes, and blocks of 4 KB cut some of them.
    cities = ["Lima", 'Lima\nCentro, "alto"\n\n', 'a ""\n"b', "", "x" * 3000 + "\n" + "y" * 3000]
    text = io.StringIO()
    writer = csv.writer(text, lineterminator="\n")
    expected = [(str(i), cities[i % 5]) for i in range(400)]
    writer.writerows([("id", "city"), *expected])
    _write(scratch_dir, "cities.csv", text.getvalue())
    _write(scratch_dir, "windows.csv", 'city,id\r\n"a\r\nb",1\r\nc,2\r\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scan = read_csv_folder(spark, scratch_dir, ["id", "city"])
        rows = sorted((r.source_file, r.line_no, r.id, r.city) for r in scan.rows.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == [*(("cities.csv", i + 2, *row) for i, row in enumerate(expected)),
                    ("windows.csv", 2, "1", "a\r\nb"), ("windows.csv", 3, "2", "c")]


def test_damaged_files_are_named_and_left_out(spark, scratch_dir):
    _write(scratch_dir, "good.csv", "a,b\n1,2\n")
    _write(scratch_dir, "open.csv", 'a,b\n1,"2\n3,4\n')
    with open(os.path.join(scratch_dir, "bytes.csv"), "wb") as fh:
        fh.write(b"a,b\n1,2\n\xff")
    scan = read_csv_folder(spark, scratch_dir, ["a", "b"])
    assert [(r.a, r.b, r.source_file) for r in scan.rows.collect()] == [("1", "2", "good.csv")]
    assert {r.source_file: r.damage for r in scan.files.collect()} == {
        "good.csv": None, "open.csv": "ends inside quotes", "bytes.csv": "not valid UTF-8"}


def test_unreadable_tables_are_named_and_empty(spark, scratch_dir):
    raw(spark, "customers", [customer()]).write.parquet(f"{scratch_dir}/raw_customers.parquet")
    _write(scratch_dir, "raw_products.parquet", "not a table")
    feeds, log, failures = read_available(spark, scratch_dir)
    assert (feeds.customers.count(), feeds.products.count(), feeds.order_lines.count(), log.count()) == (1, 0, 0, 0)
    assert {r.source for r in failures.collect()} == {"raw_products", "raw_orders", "raw_order_lines", "api_responses"}


def test_csv_lines_are_not_shuffled_to_find_their_file(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/csv")
    with open(f"{scratch_dir}/csv/a.csv", "w") as f:
        f.write("a,b\n1,2\n3\n")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to broadcast by themselves
    try:
        scan = read_csv_folder(spark, f"{scratch_dir}/csv", ["a", "b"])
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (scan.rows, scan.rejected_lines)]
    finally:
        spark.conf.set(threshold, before)
    assert all("BroadcastHashJoin" in plan for plan in plans)
    # Each other join is between blocks and files, which have a row each, and feeds one of the broadcasts.
    assert all(plan.count("SortMergeJoin") < plan.count("BroadcastHashJoin") for plan in plans)
    assert [tuple(r)[:2] for r in scan.rows.collect()] == [("1", "2")]
    assert [r.text for r in scan.rejected_lines.collect()] == ["3"]
