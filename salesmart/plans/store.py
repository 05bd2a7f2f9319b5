"""The normalised store load as a job that writes its five tables.

Customers, categories, products, orders and order lines are loaded in that
order into the store below a warehouse folder, insert-if-absent against the
published store, and published through the same load log as the star (see
``salesmart.plans.warehouse``). ``store/<table>`` holds the stored rows and
``store_rows/<table>`` every candidate row with the reason of those refused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import contracts, normalized, star
from salesmart.operators.star import BATCH
from salesmart.plans.warehouse import Warehouse, batch_days, new_run_id, now, pending_days, store_results
from salesmart.sources.tables import RawFeeds

REPORT = "store_report"


def _write_validated(wh: Warehouse, feeds: RawFeeds, run_id: str) -> RawFeeds:
    return RawFeeds(**{feed: wh.write(contracts.validate(feeds.feed(feed), feed), f"store_input/{feed}", run_id)
                       for feed in contracts.FEEDS})


def normalized_load(spark: SparkSession, feeds: RawFeeds, path: str,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Validate the feeds, load the store, publish it and return the per-table report.

    A rerun on the same input inserts nothing: previously inserted keys are skipped.
    """
    wh, run_id = Warehouse(spark, path), new_run_id()
    batch = F.lit(run_id)
    validated = _write_validated(wh, RawFeeds(**{f: star.with_batch(feeds.feed(f), batch) for f in contracts.FEEDS}), run_id)
    report = normalized.store_report(spark, store_results(wh, validated, run_id), run_id)
    report = spark.createDataFrame(report.collect(), report.schema)
    wh.log([run_id], run_id, "store", loaded_at or now())
    return report


def incremental_store_load(spark: SparkSession, feeds: RawFeeds, path: str, max_batches: int | None = None,
                           loaded_at: dt.datetime | None = None, before: dt.date | None = None) -> list[str]:
    """Load pending arrival days into the store in date order, resuming after the last logged day.

    All pending days (or the first ``max_batches``) take one set-based pass that equals loading them
    one after another. Pass the current day as ``before`` while its files still arrive. The report of
    each published day is read with ``published_store_report``. Returns the days published by this call.
    """
    wh, run_id = Warehouse(spark, path), new_run_id()
    pending = pending_days(wh, feeds, max_batches, before)
    if not pending:
        return []
    validated = _write_validated(wh, batch_days(feeds, pending), run_id)
    results = store_results(wh, validated, run_id)
    days = validated.customers.select(BATCH)
    for feed in contracts.FEEDS[1:]:
        days = days.unionByName(validated.feed(feed).select(BATCH))
    wh.write(normalized.batch_report(results, days.distinct()), REPORT, run_id)
    wh.log(pending, run_id, "store", loaded_at or now())
    return pending


def published_store_report(spark: SparkSession, path: str) -> DataFrame:
    """Rows in, inserted, skipped and rejected per published day and table."""
    report = Warehouse(spark, path).published(REPORT)
    if report is None:
        raise ValueError(f"no published store load in {path}")
    return report.select(F.to_date(BATCH).alias("batch_date"), "table", "rows_in", "inserted", "skipped", "rejected")
