"""Warehouse loads that write tables: one all-or-nothing load, or day by day.

Layout below the warehouse folder (all Parquet, partitioned by the ``run_id``
of the load that wrote them; every row also carries its ``batch_id``):

- ``checked/<feed>``: every feed row, parsed once and partitioned by ``verdict``: accepted rows
  with parsed values, which every later step reads back, and rejected ones with all original
  fields and the reasons;
- ``staging/stg_<feed>``: accepted rows as text with source and load time;
- ``dim_date`` (written once), ``dim_category``, ``dim_customer``, ``dim_product``;
- ``line_outcomes``: every validated line with its outcome (fact, skipped,
  rejected) and reason, partitioned by batch and outcome;
- ``fact_sales``: accepted lines with their fact key, also partitioned by ``sale_year``, so that a
  report on a year reads only that year's files;
- ``store/<table>``: the normalised store (single loads only), and ``store_rows/<table>``:
  its candidate rows with the reason of those refused;
- ``load_report``: rows in, inserted, skipped and rejected per target (single loads only);
- ``load_log``: one row per finished batch, appended last.

Publishing. Readers see the rows of a run only once its batches are in
``load_log``; the log rows are appended after every table of the run is
written. A run that fails midway leaves a partition that no log row names, so
it stays invisible and its batches stay pending; the retry is a new run. A
batch is therefore published completely or not at all, and a logged batch is
never loaded again. Partitioning by run rather than by batch keeps the file
count proportional to the number of runs, even when one run loads a thousand
daily batches. Surrogate keys are written once and read back. This assumes
one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import contracts, normalized, staging, star
from salesmart.operators.star import BATCH, Calendar
from salesmart.session import files_kept_open
from salesmart.sources.tables import RawFeeds

LOG_TABLE = "load_log"
RUN = "run_id"
YEAR = "sale_year"


@dataclass(frozen=True)
class Warehouse:
    """A warehouse folder and the tables in it."""

    spark: SparkSession
    path: str

    def location(self, table: str) -> str:
        return f"{self.path.rstrip('/')}/{table}"

    def read(self, table: str) -> DataFrame | None:
        """All rows of a table, published or not; None when it was never written."""
        try:
            df = self.spark.read.parquet(self.location(table))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        # Partition values are read back as text whatever type discovery infers.
        for col in (RUN, BATCH, "outcome"):
            if col in df.columns:
                df = df.withColumn(col, F.col(col).cast("string"))
        return df

    def _log_rows(self) -> list[tuple[str, str]]:
        """(batch_id, run_id) of the load log, one row per published batch, so small."""
        log = self.read(LOG_TABLE)
        if log is None:
            return []
        return [(r[0], r[1]) for r in log.select(BATCH, RUN).distinct().collect()]

    def logged_batches(self) -> list[str]:
        return sorted({batch for batch, _ in self._log_rows()})

    def logged_runs(self) -> list[str]:
        return sorted({run for _, run in self._log_rows()})

    def published(self, table: str) -> DataFrame | None:
        """Rows written by runs whose batches are logged."""
        df, runs = self.read(table), self.logged_runs()
        if df is None or not runs:
            return None
        return df.filter(F.col(RUN).isin(runs)).drop(RUN, YEAR)

    def of_run(self, table: str, run_id: str, like: DataFrame | None = None) -> DataFrame:
        """Rows this run wrote to a table (not yet published); empty with the
        schema of ``like`` when the run wrote no rows there."""
        df = self.read(table)
        if df is None or RUN not in df.columns:
            if like is None:
                raise ValueError(f"table {table} has no rows")
            return self.spark.createDataFrame([], like.schema).drop(YEAR)
        return df.filter(F.col(RUN) == run_id).drop(RUN, YEAR)

    def checked_rows(self, feeds: RawFeeds, run_id: str) -> RawFeeds:
        """The accepted rows of ``feeds`` as this run, which loaded them, has written them."""
        def rows(feed: str) -> DataFrame:
            judged = contracts.judge(star.with_batch(feeds.feed(feed)), feed)
            return contracts.accepted(self.of_run(f"checked/{feed}", run_id, like=judged)).drop(BATCH)
        return RawFeeds(**{feed: rows(feed) for feed in contracts.FEEDS})

    def write(self, df: DataFrame, table: str, run_id: str, *partitions: str) -> DataFrame:
        """Write a run's rows, replacing only that run's partition; return them read back.

        ``partitions`` have few values, so a task keeps a file open for each instead of sorting its rows by them.
        """
        with files_kept_open(self.spark, 16):
            (df.withColumn(RUN, F.lit(run_id)).write.mode("overwrite")
               .option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
               .partitionBy(RUN, *partitions).parquet(self.location(table)))
        return self.of_run(table, run_id, like=df)

    def log(self, batches: list[str], run_id: str, kind: str, loaded_at: dt.datetime) -> None:
        rows = [(b, run_id, kind, loaded_at) for b in batches]
        if not rows:
            return
        schema = f"{BATCH} string, {RUN} string, kind string, loaded_at timestamp"
        self.spark.createDataFrame(rows, schema).write.mode("append").parquet(self.location(LOG_TABLE))


def _stage(validated: RawFeeds, loaded_at: dt.datetime) -> dict[str, DataFrame]:
    out = {}
    for feed, fn in staging.STAGE_FUNCTIONS.items():
        df = validated.feed(feed)
        out[feed] = fn(df).withColumn("loaded_at", F.lit(loaded_at))
    return out


Tallies = dict[str, Observation]


def _tallied(df: DataFrame, tallies: Tallies | None, name: str, **counts: Column) -> DataFrame:
    """Count all ``rows`` and those that meet each condition while ``df`` is written; nothing without ``tallies``."""
    if tallies is None:
        return df
    tallies[name] = Observation()
    return df.observe(tallies[name], F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(n) for n, c in counts.items()])


def check_and_stage(wh: Warehouse, feeds: RawFeeds, loaded_at: dt.datetime, run_id: str,
                    tallies: Tallies | None = None) -> RawFeeds:
    """Check and stage feeds that carry their batch; return the accepted rows read back.

    ``tallies`` gets the customers and products staged, and how many don't fit their dimension.
    """
    validated = RawFeeds(**{feed: contracts.accepted(wh.write(
        contracts.judge(feeds.feed(feed), feed), f"checked/{feed}", run_id, "verdict")) for feed in contracts.FEEDS})
    counted = replace(validated, customers=_tallied(validated.customers, tallies, "customers", unfit=~star.customer_fits()),
                      products=_tallied(validated.products, tallies, "products", unfit=~star.product_fits()))
    for feed, df in _stage(counted, loaded_at).items():
        wh.write(df, f"staging/stg_{feed}", run_id)
    return validated


DIMENSIONS = ["dim_category", "dim_customer", "dim_product"]


def load_star(wh: Warehouse, validated: RawFeeds, run_id: str, calendar: Calendar,
              many_batches: bool, tallies: Tallies | None = None) -> dict[str, DataFrame]:
    """Write the run's dimension deltas, line outcomes and fact rows; ``tallies`` gets their numbers."""
    spark = wh.spark
    if wh.read("dim_date") is None:
        star.dim_date(spark, calendar).write.mode("overwrite").parquet(wh.location("dim_date"))
    existing = {name: wh.published(name) for name in DIMENSIONS + ["fact_sales"]}
    existing = {k: v for k, v in existing.items() if v is not None}
    delta = star.build_star(spark, validated, calendar, existing, many_batches=many_batches)
    new_dims = {name: wh.write(_tallied(getattr(delta, name), tallies, name), name, run_id) for name in DIMENSIONS}
    full = {name: star.all_rows(existing.get(name), new_dims[name]) for name in DIMENSIONS}
    classified = star.classify_lines(
        validated.order_lines, star.order_headers(validated.orders), full["dim_customer"],
        full["dim_product"], full["dim_category"], calendar, loaded_pairs=existing.get("fact_sales"),
        many_batches=many_batches)
    classified = _tallied(classified, tallies, "line_outcomes", fact=F.col("outcome") == "fact",
                          rejected=F.col("outcome") == "rejected")
    outcomes = wh.write(classified, "line_outcomes", run_id, "outcome")
    fact = star.fact_sales(outcomes, existing.get("fact_sales"))
    fact = wh.write(fact.withColumn(YEAR, F.expr("date_key div 10000")), "fact_sales", run_id, YEAR)
    return {**new_dims, "line_outcomes": outcomes, "fact_sales": fact}


def _count(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def _report_row(spark: SparkSession, target: str, rows_in, inserted, rejected) -> DataFrame:
    return spark.range(1).select(
        F.lit(target).alias("target"), rows_in.cast("bigint").alias("rows_in"),
        inserted.cast("bigint").alias("inserted"),
        (rows_in - inserted - rejected).cast("bigint").alias("skipped"),
        rejected.cast("bigint").alias("rejected"))


def _star_report(spark: SparkSession, validated: RawFeeds, tallies: Tallies) -> DataFrame:
    """Rows in, inserted, skipped and rejected per table, as counted while writing.

    Only the number of distinct categories needs a query, which reads one column of the products.
    """
    n = {name: {k: F.lit(v) for k, v in tally.get.items()} for name, tally in tallies.items()}
    rows = [
        _report_row(spark, "dim_category", _count(star.category_groups(validated.products)), n["dim_category"]["rows"], F.lit(0)),
        _report_row(spark, "dim_customer", n["customers"]["rows"], n["dim_customer"]["rows"], n["customers"]["unfit"]),
        _report_row(spark, "dim_product", n["products"]["rows"], n["dim_product"]["rows"], n["products"]["unfit"]),
        _report_row(spark, "fact_sales", n["line_outcomes"]["rows"], n["line_outcomes"]["fact"], n["line_outcomes"]["rejected"]),
    ]
    return reduce(DataFrame.unionByName, rows)


def _skipped_report(spark: SparkSession, feeds: RawFeeds) -> DataFrame:
    """The report of a batch that is already logged: every row is skipped."""
    validated = contracts.validated_feeds(feeds)
    zero = F.lit(0)
    rows = [
        _report_row(spark, "dim_category", _count(star.category_groups(validated.products)), zero, zero),
        _report_row(spark, "dim_customer", _count(validated.customers), zero, zero),
        _report_row(spark, "dim_product", _count(validated.products), zero, zero),
        _report_row(spark, "fact_sales", _count(validated.order_lines), zero, zero),
    ]
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


def _has_new_lines(wh: Warehouse, feeds: RawFeeds) -> bool:
    """Whether a feed has file lines that no published run has accepted or quarantined."""
    line = ["source_file", "line_no"]
    for feed in contracts.FEEDS:
        new, seen = feeds.feed(feed).select(*line), wh.published(f"checked/{feed}")
        if seen is not None:
            new = new.join(seen.select(*line), line, "left_anti")
        if not new.isEmpty():
            return True
    return False


def warehouse_load(spark: SparkSession, feeds: RawFeeds, path: str, batch_id: str = star.SINGLE_BATCH,
                   calendar: Calendar = Calendar(), loaded_at: dt.datetime | None = None,
                   with_store: bool = True) -> DataFrame:
    """Load all feeds as one batch: validate, quarantine, stage, load the star and
    the normalised store, then publish the batch. Returns the per-target report.

    A rerun under a batch id that is already logged looks for file lines that no
    published run has seen. If there are any, all feeds are loaded anew as a further
    batch, which adds what is missing: new dimension rows, and lines whose order and
    product aren't in the fact yet. If there are none, nothing is written and every
    row is reported as skipped.
    """
    wh = Warehouse(spark, path)
    loaded_at = loaded_at or now()
    run_id = new_run_id()
    if batch_id in wh.logged_batches():
        if not _has_new_lines(wh, feeds):
            return _skipped_report(spark, feeds)
        batch_id = f"{batch_id}-{run_id}"
    tagged = RawFeeds(**{f: star.with_batch(feeds.feed(f), F.lit(batch_id)) for f in contracts.FEEDS})
    tallies: Tallies = {}
    validated = check_and_stage(wh, tagged, loaded_at, run_id, tallies)
    load_star(wh, validated, run_id, calendar, many_batches=False, tallies=tallies)
    if with_store:
        store_results(wh, validated, run_id)
    report = _star_report(spark, validated, tallies)
    report = spark.createDataFrame(report.collect(), report.schema)
    wh.write(report, "load_report", run_id)
    wh.log([batch_id], run_id, "warehouse", loaded_at)
    return report


def store_results(wh: Warehouse, validated: RawFeeds, run_id: str) -> dict[str, normalized.LoadResult]:
    """Load and write the normalised store from a run's validated rows."""
    existing = {t: wh.published(f"store/{t}") for t in normalized.STORE_TABLES}
    existing = {t: df for t, df in existing.items() if df is not None}
    return normalized.load_store(validated, existing, lambda df, table: wh.write(df, table, run_id))


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def incremental_load(spark: SparkSession, feeds: RawFeeds, path: str, max_batches: int | None = None,
                     calendar: Calendar = Calendar(), loaded_at: dt.datetime | None = None,
                     before: dt.date | None = None) -> list[str]:
    """Load pending arrival days in date order, resuming after the last logged day.

    All pending days (or the first ``max_batches`` of them) are loaded in one
    set-based pass that equals loading them one after another. A logged day is never
    loaded again, so while files still arrive, pass the current day as ``before``:
    only earlier days are loaded. Returns the batch ids published by this call.
    """
    wh = Warehouse(spark, path)
    loaded_at = loaded_at or now()
    pending = pending_days(wh, feeds, max_batches, before)
    if not pending:
        return []
    run_id = new_run_id()
    validated = check_and_stage(wh, batch_days(feeds, pending), loaded_at, run_id)
    load_star(wh, validated, run_id, calendar, many_batches=True)
    wh.log(pending, run_id, "warehouse", loaded_at)
    return pending


def pending_days(wh: Warehouse, feeds: RawFeeds, max_batches: int | None, before: dt.date | None) -> list[str]:
    """Arrival days that aren't logged, in order; one value per day, so small."""
    days = reduce(DataFrame.unionByName, [feeds.feed(f).select(star.arrival_batch().alias(BATCH)) for f in contracts.FEEDS])
    logged = set(wh.logged_batches())
    pending = sorted(r[0] for r in days.distinct().collect() if r[0] not in logged)
    if before is not None:
        pending = [day for day in pending if day < before.isoformat()]
    return pending[:max_batches]


def batch_days(feeds: RawFeeds, days: list[str]) -> RawFeeds:
    """The rows that arrived on ``days`` (sorted), tagged with their day.

    The range of arrival times reaches the scan, so a daily load reads little of the history.
    """
    first, end = dt.datetime.fromisoformat(days[0]), dt.datetime.fromisoformat(days[-1]) + dt.timedelta(days=1)

    def pick(df: DataFrame) -> DataFrame:
        at = F.col("received_at")
        in_range = df.filter((at >= F.lit(first.isoformat(" ")).cast(df.schema["received_at"].dataType))
                             & (at < F.lit(end.isoformat(" ")).cast(df.schema["received_at"].dataType)))
        return star.with_batch(in_range, star.arrival_batch()).filter(F.col(BATCH).isin(days))
    return RawFeeds(**{f: pick(feeds.feed(f)) for f in contracts.FEEDS})


def fact_by_run(spark: SparkSession, path: str) -> DataFrame:
    """The fact rows of every published run, with ``run``: 1 for the first run that was logged, and so on."""
    wh = Warehouse(spark, path)
    log = wh.read(LOG_TABLE)
    if log is None:
        raise ValueError(f"no published load in {path}")
    order = [r[0] for r in log.groupBy(RUN).agg(F.min("loaded_at").alias("at")).orderBy("at", RUN).collect()]
    run = F.array_position(F.array(*[F.lit(r) for r in order]), F.col(RUN)).cast("int")
    return wh.read("fact_sales").filter(F.col(RUN).isin(order)).withColumn("run", run).drop(RUN, BATCH, YEAR)


def batch_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Order lines in, entered, skipped and rejected by reason, per published arrival day.

    A line whose order and product were entered by an earlier day counts as skipped, whatever else
    holds. Days with validated rows of other feeds only have zeros.
    """
    wh = Warehouse(spark, path)
    lines = wh.published("line_outcomes").select("order_id", "product_id", BATCH, "outcome", "reason")
    entered = lines.filter("outcome = 'fact'").groupBy("order_id", "product_id").agg(F.min(BATCH).alias("entered_on"))
    late = F.coalesce(F.col(BATCH) > F.col("entered_on"), F.lit(False))
    judged = lines.join(entered, ["order_id", "product_id"], "left").select(
        BATCH, F.when(late | (F.col("outcome") == "skipped"), F.lit("skipped"))
        .when(F.col("outcome") == "fact", F.lit("entered")).otherwise(F.col("reason")).alias("result"))
    days = [wh.published(f"checked/{feed}") for feed in contracts.FEEDS]
    days = reduce(DataFrame.unionByName, [contracts.accepted(df).select(BATCH) for df in days if df is not None]).distinct()
    rows = judged.unionByName(days.withColumn("result", F.lit(None).cast("string")))
    return rows.groupBy(F.to_date(BATCH).alias("batch_date")).agg(
        F.count("result").alias("lines_in"),
        *[F.count_if(F.col("result") == r).alias(r) for r in ["entered", "skipped", *star.FACT_REASONS]])


def published_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact rows of every published batch, with the batch date."""
    fact = Warehouse(spark, path).published("fact_sales")
    if fact is None:
        raise ValueError(f"no published fact in {path}")
    return fact.withColumn("batch_date", F.to_date(F.col(BATCH))).drop(BATCH)


def sales_of_years(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The published fact rows with a sale date from year ``first`` to ``last``; other years' files stay unread."""
    wh = Warehouse(spark, path)
    fact = wh.read("fact_sales")
    if fact is None:
        raise ValueError(f"no sales in {path}")
    return fact.filter(F.col(RUN).isin(wh.logged_runs()) & F.col(YEAR).between(first, last)).drop(RUN, BATCH, YEAR)
