"""Runnable jobs: each takes a session and a folder of raw tables.

The folder holds the raw feeds as Parquet tables (raw_customers, raw_products,
raw_orders, raw_order_lines, api_responses). Each job reads what it needs,
derives the rest with Spark, and returns a lazy DataFrame; jobs that load
tables write them below the session's checkpoint folder and return a report.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import (analytics, api, comparisons, contracts, forecast, identity, merging, normalized, quality,
                                 runs, staging, star)
from salesmart.plans import exports, figures
from salesmart.plans import full_run as full_run_plan
from salesmart.plans import new_files
from salesmart.plans import store as store_plan
from salesmart.plans import strict_load
from salesmart.plans import warehouse as warehouse_plan
from salesmart.session import new_work_dir
from salesmart.sinks import files
from salesmart.sources import sql
from salesmart.sources.tables import API_TABLE, RAW_TABLES, RawFeeds, read_api_log, read_available, read_feeds


def _new_star(spark: SparkSession, folder: str) -> star.Star:
    return star.build_star(spark, contracts.validated_feeds(read_feeds(spark, folder)))


def _star(spark: SparkSession, folder: str) -> star.Star:
    """The star with its dimensions written first, so that a frequent product or customer is split over tasks."""
    validated = contracts.validated_feeds(read_feeds(spark, folder))
    return star.with_written_dimensions(star.build_star(spark, validated), validated, new_work_dir(spark, "star"))


# Validation ---------------------------------------------------------------

def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.validate_customers(read_feeds(spark, folder).customers)


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.validate_products(read_feeds(spark, folder).products)


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.validate_orders(read_feeds(spark, folder).orders)


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.validate_order_lines(read_feeds(spark, folder).order_lines)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write each feed's rejected rows with all their fields to a quarantine table, and list them."""
    path, feeds, listed = new_work_dir(spark, "quarantine"), read_feeds(spark, folder), []
    for feed in contracts.FEEDS:
        rejected = contracts.quarantine(feeds.feed(feed), feed)
        rejected.write.parquet(f"{path}/{feed}")
        listed.append(spark.read.schema(rejected.schema).parquet(f"{path}/{feed}").select(
            F.lit(feed).alias("feed"), "source_file", "line_no", "reasons"))
    return reduce(DataFrame.unionByName, listed)


# Star schema --------------------------------------------------------------

def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return _new_star(spark, folder).dim_category.drop(star.BATCH)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _new_star(spark, folder).dim_customer.drop(star.BATCH)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _new_star(spark, folder).dim_product.drop(star.BATCH)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_sales


def fact_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_rejections


# Analytics ----------------------------------------------------------------

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.kpi_summary(_star(spark, folder).facts)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.sales_by_month(s.facts, s.dim_date)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_category(_star(spark, folder).facts)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.top_customers(s.facts, s.dim_customer)


def sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.sales_by_quarter(s.facts, s.dim_date)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.top_products(s.facts, s.dim_product)


def sales_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.sales_by_day_type(s.facts, s.dim_date)


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.sales_by_weekday(s.facts, s.dim_date)


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.monthly_kpis(s.facts, s.dim_date)


def top_customers_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.top_customers_by_segment(s.facts, s.dim_customer)


def category_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_kpis(_star(spark, folder).facts)


def quarterly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.quarterly_kpis(s.facts, s.dim_date)


def top_products_with_price(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.top_products_with_price(s.facts, s.dim_product)


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.sales_by_country(s.facts, s.dim_customer)


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.sales_by_segment(s.facts, s.dim_customer)


def order_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_status_summary(_star(spark, folder).facts)


def monthly_order_value(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.monthly_order_value(s.facts, s.dim_date)


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.monthly_revenue_growth(s.facts, s.dim_date)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.customer_cohorts(s.facts, s.dim_date)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.customer_rfm(s.facts, s.dim_date)


def top_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.top_customers_per_country(s.facts, s.dim_customer)


def category_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.category_share_by_month(s.facts, s.dim_date)


def product_price_realization(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.product_price_realization(s.facts, s.dim_product)


def weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.weekly_sales(s.facts, s.dim_date)


def rolling_revenue_28d(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.rolling_revenue_28d(s.facts, s.dim_date)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.approx_distinct_customers_by_month(s.facts, s.dim_date)


def approx_line_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_line_total_quantiles(_star(spark, folder).facts)


def frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.frequent_products(_star(spark, folder).facts)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought in the same order, and how much more often than chance."""
    baskets, path = comparisons.baskets(_star(spark, folder).facts), new_work_dir(spark, "baskets") + "/baskets"
    baskets.write.parquet(path)
    return comparisons.bought_together(spark.read.schema(baskets.schema).parquet(path))


def customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Later changes of city, email and phone, which the insert-only dimension ignores."""
    return comparisons.customer_changes(validate_customers(spark, folder))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several steps read into a fresh folder and read it back."""
    path = f"{new_work_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fact_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of customers' contact data and tie each sale to what was known on its date."""
    s = _star(spark, folder)
    history = comparisons.customer_history(s.dim_customer, customer_changes(spark, folder))
    return comparisons.sales_with_contacts(s.facts, _written(history, "customer_history"))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.revenue_restatement(_star(spark, folder).facts, validate_orders(spark, folder))


def stock_runout(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    s = _star(spark, folder)
    sold = _written(analytics.units_per_day(s.facts), "units_per_day")
    return analytics.stock_runout(sold, s.dim_product, validate_products(spark, folder), days)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Write the forecast of the 13 weeks after the latest sale; return that of the 13 weeks before, to check it by."""
    sold = _written(forecast.units_per_category_day(_star(spark, folder).facts), "units_per_category_day")
    latest = sold.agg(F.max("date")).first()[0] or dt.date.today()
    _written(forecast.forecast_units(sold, latest + dt.timedelta(days=1)), "next_quarter")
    return forecast.forecast_check(sold, latest - dt.timedelta(days=7 * forecast.WEEKS - 1))


def merged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the map of duplicate customers, the merged dimension and the fact moved to it; return revenue per person."""
    s = _star(spark, folder)
    clusters = identity.customer_identity_clusters(s.dim_customer).select("customer_id", "cluster_id")
    customer_map = _written(clusters, "customer_map")
    merged = _written(merging.merged_dimension(s.dim_customer, customer_map), "merged_customers")
    return merging.revenue_per_person(merged, _written(merging.merged_facts(s.facts, customer_map), "merged_sales"))


def store_warehouse_differences(spark: SparkSession, folder: str) -> DataFrame:
    """What an order bought by the store's lines against the sales fact."""
    return comparisons.store_warehouse_differences(load_order_lines(spark, folder), _star(spark, folder).facts)


# Normalised store ---------------------------------------------------------

def _store_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the store, loaded after the parents it needs; all are written."""
    path = new_work_dir(spark, "store")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    validated = contracts.validated_feeds(read_feeds(spark, folder))
    return normalized.load_store(validated, write=write, tables=[table])[table].rows


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _store_table(spark, folder, "customers")


def load_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _store_table(spark, folder, "categories")


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    return _store_table(spark, folder, "products")


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _store_table(spark, folder, "orders")


def load_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _store_table(spark, folder, "order_lines")


def stock_value_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stock_value_by_category(load_products(spark, folder))


# Staging ------------------------------------------------------------------

def _staged(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append rows to a staging table under a new batch id and read that batch back."""
    path, batch = f"{new_work_dir(spark, 'staging')}/{table}", warehouse_plan.new_run_id()
    tagged = rows.withColumn("batch_id", F.lit(batch))
    tagged.write.mode("append").partitionBy("batch_id").parquet(path)
    stored = spark.read.schema(tagged.schema).parquet(path)
    return stored.filter(F.col("batch_id") == batch).select(*rows.columns)


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, staging.stage_customers(validate_customers(spark, folder)), "stg_customers")


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, staging.stage_products(validate_products(spark, folder)), "stg_products")


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, staging.stage_orders(validate_orders(spark, folder)), "stg_orders")


def stage_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, staging.stage_order_lines(validate_order_lines(spark, folder)), "stg_order_lines")


def stage_comments(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, staging.stage_comments(api.validate_comments(read_api_log(spark, folder))), "stg_comments")


# Data quality -------------------------------------------------------------

def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_profile(read_feeds(spark, folder))


def repeated_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_order_lines(validate_order_lines(spark, folder))


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_lines(validate_orders(spark, folder), validate_order_lines(spark, folder))


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_conflicts(contracts.validated_feeds(read_feeds(spark, folder)))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids that rows may refer to, then list every broken constraint."""
    validated = contracts.validated_feeds(read_feeds(spark, folder))
    return quality.check_constraints(validated, {key: _written(ids, key) for key, ids in quality.reference_ids(validated).items()})


def route_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return quality.route_by_source(read_feeds(spark, folder))


def pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.pending_batches(contracts.validated_feeds(read_feeds(spark, folder)))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    feeds, s = read_feeds(spark, folder), _star(spark, folder)
    validated = contracts.validated_feeds(feeds)
    rejected = s.classified.filter("reason IS NOT NULL")
    return quality.revenue_reconciliation(spark, feeds.order_lines, validated.order_lines,
                                          s.facts, rejected)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.customer_identity_clusters(_star(spark, folder).dim_customer)


# REST records -------------------------------------------------------------

def rest_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return api.rest_fetch_outcomes(read_api_log(spark, folder))


def json_records(spark: SparkSession, folder: str) -> DataFrame:
    return api.json_records(read_api_log(spark, folder))


def validate_users(spark: SparkSession, folder: str) -> DataFrame:
    return api.validate_users(read_api_log(spark, folder))


def validate_posts(spark: SparkSession, folder: str) -> DataFrame:
    return api.validate_posts(read_api_log(spark, folder))


def validate_comments(spark: SparkSession, folder: str) -> DataFrame:
    return api.validate_comments(read_api_log(spark, folder))


def api_snapshot_latest(spark: SparkSession, folder: str) -> DataFrame:
    return api.api_snapshot_latest(read_api_log(spark, folder))


# Run statistics -----------------------------------------------------------

def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return runs.load_row_counts(read_feeds(spark, folder), read_api_log(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the run's record counts as a JSON snapshot and return them."""
    summary = runs.run_summary(spark, read_feeds(spark, folder), read_api_log(spark, folder))
    path = new_work_dir(spark, "summary") + "/run_summary"
    files.save_json(summary, path)
    return spark.read.schema(summary.schema).json(path)


# Loads that write tables --------------------------------------------------

def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything as one batch into a fresh warehouse below the checkpoint
    folder and return the per-target report."""
    path = new_work_dir(spark, "warehouse")
    return warehouse_plan.warehouse_load(spark, read_feeds(spark, folder), path)


def warehouse_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every arrival day in order into a fresh warehouse and return the
    published fact rows with their batch date."""
    path = new_work_dir(spark, "warehouse")
    warehouse_plan.incremental_load(spark, read_feeds(spark, folder), path)
    return warehouse_plan.published_fact(spark, path)


def fact_by_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load every arrival day into a fresh warehouse and report what became of each day's lines."""
    path = new_work_dir(spark, "warehouse")
    warehouse_plan.incremental_load(spark, read_feeds(spark, folder), path)
    return warehouse_plan.batch_outcomes(spark, path)


def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load every arrival day into a fresh warehouse and show how the headline figures grew from day to day."""
    path = new_work_dir(spark, "warehouse")
    warehouse_plan.incremental_load(spark, read_feeds(spark, folder), path)
    figures.update_figures(spark, path)
    return figures.figures_by_batch(spark, path)


def annual_report(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Load a fresh warehouse and compare ``year`` with the year before, reading only their sales."""
    path = new_work_dir(spark, "warehouse")
    warehouse_plan.warehouse_load(spark, read_feeds(spark, folder), path, with_store=False)
    customers = warehouse_plan.Warehouse(spark, path).published("dim_customer")
    return analytics.annual_report(warehouse_plan.sales_of_years(spark, path, year - 1, year), customers, year)


def strict_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a fresh warehouse without the order files that have an unreadable date; report every order file."""
    return strict_load.strict_load(spark, read_feeds(spark, folder), new_work_dir(spark, "warehouse"))


def warehouse_rerun(spark: SparkSession, folder: str, cut: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Load the files that arrived before ``cut``, then all files, into one fresh warehouse;
    return the fact rows with the run that wrote them."""
    path, feeds = new_work_dir(spark, "warehouse"), read_feeds(spark, folder)
    early = RawFeeds(**{f: feeds.feed(f).filter(F.col("received_at") < F.lit(cut)) for f in contracts.FEEDS})
    for rows in (early, feeds):
        warehouse_plan.warehouse_load(spark, rows, path, with_store=False)
    return warehouse_plan.fact_by_run(spark, path)


def new_files_load(spark: SparkSession, folder: str, cut: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Load the files that arrived before ``cut`` into a fresh warehouse, then those that are new or
    changed among all files; return what became of each file."""
    path, feeds = new_work_dir(spark, "warehouse"), read_feeds(spark, folder)
    early = RawFeeds(**{f: feeds.feed(f).filter(F.col("received_at") < F.lit(cut)) for f in contracts.FEEDS})
    for rows in (early, feeds):
        new_files.load_new_files(spark, rows, path)
    return new_files.ledger_report(spark, path)


def incremental_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every arrival day into a fresh normalised store and report each day and table."""
    path = new_work_dir(spark, "store")
    store_plan.incremental_store_load(spark, read_feeds(spark, folder), path)
    return store_plan.published_store_report(spark, path)


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write snapshots, summary, store, staging and star in one run; return the rows of each target.

    A table that can't be read counts as empty and is named in ``failed_sources``; the others load.
    """
    path, (feeds, log, failures) = new_work_dir(spark, "run"), read_available(spark, folder)
    failures.write.json(f"{path}/failed_sources")
    return full_run_plan.full_run(spark, feeds, log, path)


def normalized_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the normalised store into a fresh folder and return the per-table report."""
    path = new_work_dir(spark, "store")
    return store_plan.normalized_load(spark, read_feeds(spark, folder), path)


# Exports and sources ------------------------------------------------------

def snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write JSON snapshots of validated CSV records per source file into a fresh
    folder and return the snapshot names with their record counts."""
    path = new_work_dir(spark, "snapshots")
    return exports.snapshot_export(spark, read_feeds(spark, folder), read_api_log(spark, folder), path)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write validated customers as CSV into a fresh folder and read them back."""
    path = new_work_dir(spark, "csv-export")
    return exports.csv_export(spark, validate_customers(spark, folder), path)


def api_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and snapshot the REST records, stage comments, report per endpoint."""
    path = new_work_dir(spark, "api")
    return exports.api_ingest(spark, read_api_log(spark, folder), path)


# Named read-only queries over the raw tables, run by ``sql_scan``.
RAW_TABLE_QUERIES = {
    "customers_by_country": "SELECT country, count(*) AS rows FROM raw_customers GROUP BY country",
    "orders_by_status": "SELECT status, count(*) AS rows FROM raw_orders GROUP BY status",
    "lines_by_file": "SELECT source_file, count(*) AS rows, min(received_at) AS received_at "
                     "FROM raw_order_lines GROUP BY source_file",
    "responses_by_endpoint": "SELECT endpoint, status AS http_status, count(*) AS rows "
                             "FROM api_responses GROUP BY endpoint, status",
}


def sql_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Run the named read-only queries over the raw tables, tagging rows by query."""
    for table in [*RAW_TABLES.values(), API_TABLE]:
        spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").createOrReplaceTempView(table)
    return sql.sql_scan(spark, RAW_TABLE_QUERIES)
