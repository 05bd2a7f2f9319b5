"""Warehouse loads that read only new and changed files, by a ledger of loaded files.

A file is a feed and a source_file; its content is its rows, in any order. The ledger has an
entry for every file and run that loaded it, with the number of rows and the sum of their
hashes. It lies beside the warehouse's tables and is published with them, through the same
load log: either a run's files and its rows count, or neither.

What earlier runs could not enter may enter now: their headers come from the warehouse's own
checked rows, and the lines that were rejected last time are judged again. Thus a run gives
the fact that reading all files anew would give.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import contracts, star
from salesmart.operators.star import BATCH, Calendar
from salesmart.plans.warehouse import LOG_TABLE, RUN, Warehouse, check_and_stage, load_star, new_run_id, now
from salesmart.sources.tables import RawFeeds

LEDGER = "file_ledger"
FILE = ["feed", "source_file"]


def file_contents(feeds: RawFeeds) -> DataFrame:
    """Number of rows and order-free content hash of every file: feed, source_file, rows, content."""
    parts = []
    for feed in contracts.FEEDS:
        df = feeds.feed(feed)
        row = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in sorted(df.columns)])
        parts.append(df.groupBy("source_file").agg(F.count("*").alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("content")).select(
            F.lit(feed).alias("feed"), "source_file", "rows", "content"))
    return reduce(DataFrame.unionByName, parts)


def published_ledger(wh: Warehouse) -> DataFrame | None:
    """The last published entry of every file, with its ``run_id``."""
    entries, log = wh.read(LEDGER), wh.read(LOG_TABLE)
    if entries is None or log is None:
        return None
    runs = log.groupBy(RUN).agg(F.max("loaded_at").alias("loaded_at"))
    last = F.max_by(F.struct("rows", "content", "status", RUN), F.struct("loaded_at", RUN)).alias("e")
    return entries.join(runs, RUN).groupBy(*FILE).agg(last).select(*FILE, "e.*")


def _of_other_files(wh: Warehouse, feed: str, ledger: DataFrame, fresh: DataFrame) -> DataFrame:
    """Accepted rows of a feed as last loaded, without the files that are loaded now."""
    files = ledger.join(fresh, FILE, "left_anti").filter(F.col("feed") == feed).select("source_file", RUN)
    return contracts.accepted(wh.read(f"checked/{feed}").join(files, ["source_file", RUN])).drop(RUN)


def _waiting_lines(wh: Warehouse, like: DataFrame, fresh: DataFrame) -> DataFrame:
    """Lines that the last run rejected, from files that aren't loaded now."""
    last = wh.read(LOG_TABLE).orderBy(F.desc("loaded_at"), F.desc(RUN)).first()[RUN]
    changed = fresh.filter("feed = 'order_lines'").select("source_file")
    lines = wh.of_run("line_outcomes", last).filter("outcome = 'rejected'").withColumnRenamed("line_total", "total_price")
    return lines.join(changed, "source_file", "left_anti").select(*[c for c in like.columns if c != BATCH])


def load_new_files(spark: SparkSession, feeds: RawFeeds, path: str, calendar: Calendar = Calendar(),
                   loaded_at: dt.datetime | None = None) -> int:
    """Load the files that the ledger below ``path`` lacks or has with other content; returns their number.

    Only their rows are checked and staged. Without such files nothing is written. All loads of
    this warehouse must go through this function, so that the last run knows all waiting lines.
    """
    wh, run_id, loaded_at = Warehouse(spark, path), new_run_id(), loaded_at or now()
    ledger, contents = published_ledger(wh), file_contents(feeds)
    if ledger is None:
        contents = contents.withColumn("status", F.lit("new"))
    else:
        known = ledger.select(*FILE, F.struct("rows", "content").alias("known"))
        contents = contents.join(known, FILE, "left").filter(
            "known is null or known.rows != rows or known.content != content").withColumn(
            "status", F.when(F.col("known").isNull(), "new").otherwise("changed")).drop("known")
    fresh = wh.write(contents, LEDGER, run_id).select(*FILE)
    files = fresh.count()
    if not files:
        return 0
    batch = F.lit(run_id)
    picked = {f: feeds.feed(f).join(fresh.filter(F.col("feed") == f).select("source_file"), "source_file", "left_semi") for f in contracts.FEEDS}
    validated = check_and_stage(wh, RawFeeds(**{f: star.with_batch(df, batch) for f, df in picked.items()}), loaded_at, run_id)
    if ledger is not None:
        orders = star.with_batch(_of_other_files(wh, "orders", ledger, fresh).drop(BATCH), batch)
        lines = star.with_batch(_waiting_lines(wh, validated.order_lines, fresh), batch)
        validated = RawFeeds(validated.customers, validated.products, validated.orders.unionByName(orders),
                             validated.order_lines.unionByName(lines))
    load_star(wh, validated, run_id, calendar, many_batches=False)
    wh.log([run_id], run_id, "warehouse", loaded_at)
    return files


def ledger_report(spark: SparkSession, path: str) -> DataFrame:
    """Every file as the ledger stands: feed, source_file, status, rows, and the fact rows that each run entered from it.

    ``status`` is 'new' or 'changed' for files that the last run loaded, else 'unchanged'. The
    runs' columns are ``entered_1``, ``entered_2`` and so on.
    """
    wh = Warehouse(spark, path)
    runs = [r[0] for r in wh.read(LOG_TABLE).groupBy(RUN).agg(F.min("loaded_at").alias("at")).orderBy("at", RUN).collect()]
    entered = [F.count_if(F.col(RUN) == run).alias(f"entered_{i}") for i, run in enumerate(runs, 1)]
    fact = wh.read("fact_sales").groupBy("source_file").agg(*entered).withColumn("feed", F.lit("order_lines"))
    return published_ledger(wh).join(fact, FILE, "left").select(
        *FILE, F.when(F.col(RUN) == runs[-1], F.col("status")).otherwise("unchanged").alias("status"), "rows",
        *[F.coalesce(f"entered_{i}", F.lit(0)).alias(f"entered_{i}") for i in range(1, len(runs) + 1)])
