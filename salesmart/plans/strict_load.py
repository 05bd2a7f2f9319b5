"""A warehouse load that takes each order file whole or not at all.

One header with an unreadable date refuses its file: none of the file's rows is staged or
reaches the fact, and all of them are quarantined in ``checked/orders``, bad headers with the
reason ``order_date`` and the others with ``source_file``. Everything else loads as usual.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_iso_date
from salesmart.operators import contracts, star
from salesmart.operators.first_wins import first_per_key
from salesmart.operators.star import Calendar
from salesmart.plans.warehouse import Warehouse, check_and_stage, load_star, new_run_id, now
from salesmart.sources.tables import RawFeeds


def order_files(orders: DataFrame) -> DataFrame:
    """Valid headers of every raw order file, those without a readable date, and the first such line."""
    bad = parse_iso_date(F.col("order_date")).isNull()
    return contracts.validate(orders, "orders").groupBy("source_file").agg(
        F.count("*").alias("headers"), F.count_if(bad).alias("bad_headers"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"))


def strict_load(spark: SparkSession, feeds: RawFeeds, path: str, calendar: Calendar = Calendar(),
                loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load all feeds except refused order files into the warehouse in ``path``; report every order file.

    ``fact_lines`` and ``revenue`` count the sales whose order has its header in the file. A
    corrected file can be loaded by a later call, which skips what is in the fact already.
    """
    wh, run_id = Warehouse(spark, path), new_run_id()
    files = wh.write(order_files(feeds.orders), "order_files", run_id)
    refused = files.filter("bad_headers > 0").select("source_file", F.lit(True).alias("refused"))
    reason = F.when(parse_iso_date(F.col("order_date")).isNull(), F.lit("order_date")).otherwise(F.lit("source_file"))
    orders = (feeds.orders.join(refused, "source_file", "left")
              .withColumn("refusal", F.when(F.col("refused"), F.array(reason))).drop("refused"))
    feeds = RawFeeds(feeds.customers, feeds.products, orders, feeds.order_lines)
    tagged = RawFeeds(**{f: star.with_batch(feeds.feed(f), F.lit(run_id)) for f in contracts.FEEDS})
    validated = check_and_stage(wh, tagged, loaded_at or now(), run_id)
    fact = load_star(wh, validated, run_id, calendar, many_batches=False)["fact_sales"]
    headers = first_per_key(validated.orders, ["order_id"]).select("order_id", "source_file")
    sales = (fact.groupBy("order_id").agg(F.count("*").alias("fact_lines"), F.sum("line_total").alias("revenue"))
             .join(headers, "order_id").groupBy("source_file").agg(F.sum("fact_lines").alias("fact_lines"), F.sum("revenue").alias("revenue")))
    report = files.join(sales, "source_file", "left").select(
        "source_file", "headers", "bad_headers", (F.col("bad_headers") > 0).alias("refused"), "first_bad_line",
        F.coalesce("fact_lines", F.lit(0)).cast("bigint").alias("fact_lines"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    report = wh.write(report, "file_report", run_id)
    wh.log([run_id], run_id, "strict", loaded_at or now())
    return report
