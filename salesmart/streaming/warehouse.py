"""The star schema kept current while customers, products, orders and order lines stream in.

One query reads the files of all four feeds, so that a step sees everything that landed since
the last one. A step adds the new dimension rows and order headers, then judges its lines
together with those that still wait for a header, customer or product, however long ago they
came. Each feed must land in source order; one may run far ahead of another. Then the first
row of a key to arrive is also its first in source order, and the fact equals that of one load
of all files, however these are cut into steps.

Tables below the output folder are partitioned by step (``epoch_id``):

- ``dim_customer``, ``dim_product``, ``dim_category``, ``order_headers``: the rows each step added;
- ``category_spellings``: the smallest spelling of each category that the step saw, since a
  category may get a smaller name later while its key stays;
- ``order_lines``: lines with their ``outcome``: fact, rejected or waiting. The next step judges
  waiting lines again and writes those that still wait into its own partition, so the waiting
  lines of older steps aren't read again;
- ``steps``: one row per finished step, written last.

Readers see finished steps only. A step that was stopped midway is done again as a whole, and a
finished one never is, so lines are neither lost nor doubled and published keys don't change.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.operators import contracts, star
from salesmart.operators.keys import next_key, with_surrogate_key
from salesmart.operators.star import BATCH, Calendar
from salesmart.sources.tables import LINEAGE, RAW_COLUMNS, RawFeeds
from salesmart.streaming.common import EPOCH, file_stream, read_table, run_available, write_epoch
from salesmart.streaming.jobs import raw_schema

# What a line lacks while it waits; all other reasons are final, since the first header and product count.
WAITING_REASONS = ["no_header", "unknown_customer", "unknown_product"]


def _until(like: DataFrame, out: str, table: str, step: int) -> DataFrame:
    """Rows that steps up to ``step`` wrote to a table with the columns of ``like``."""
    schema = StructType([*like.schema.fields, StructField(EPOCH, LongType())])
    return read_table(like.sparkSession, f"{out}/{table}", schema).filter(F.col(EPOCH) <= step)


def _add(df: DataFrame, out: str, table: str, step: int) -> DataFrame:
    """Write a step's rows; return all rows of the table with them."""
    write_epoch(df, f"{out}/{table}", step)
    return _until(df, out, table, step).select(*df.columns)


def _last_step(spark: SparkSession, out: str) -> int:
    steps = read_table(spark, f"{out}/steps", StructType([StructField(EPOCH, LongType())]))
    return steps.agg(F.coalesce(F.max(EPOCH), F.lit(-1))).first()[0]


def load_step(feeds: RawFeeds, out: str, step: int, calendar: Calendar = Calendar()) -> None:
    """Add the rows that arrived in one step to the tables below ``out``."""
    spark = feeds.orders.sparkSession
    if step <= _last_step(spark, out):
        return
    validated, dims = contracts.validated_feeds(feeds), {}
    for name, build, rows in (("dim_customer", star.dim_customer, validated.customers),
                              ("dim_product", star.dim_product, validated.products),
                              ("dim_category", star.dim_category, validated.products)):
        dims[name] = _add(build(rows, _until(build(rows), out, name, step - 1)), out, name, step)
    write_epoch(star.category_groups(validated.products).select("category_lc", "name"), f"{out}/category_spellings", step)
    headers = star.order_headers(validated.orders)
    known = _until(headers, out, "order_headers", step - 1).select("order_id")
    headers = _add(headers.join(known, "order_id", "left_anti").select(*headers.columns), out, "order_headers", step)

    def judge(lines: DataFrame) -> DataFrame:
        judged = star.classify_lines(lines, headers, dims["dim_customer"], dims["dim_product"], dims["dim_category"], calendar)
        waits = F.col("reason").isin(WAITING_REASONS)
        return judged.withColumn("outcome", F.when(waits, F.lit("waiting")).otherwise(F.col("outcome")))

    lines = star.with_batch(validated.order_lines)
    earlier = _until(with_surrogate_key(judge(lines), "fact_key"), out, "order_lines", step - 1)
    waiting = earlier.filter((F.col(EPOCH) == step - 1) & (F.col("outcome") == "waiting")).withColumnRenamed("line_total", "total_price")
    judged = judge(lines.unionByName(waiting.select(*lines.columns)))
    numbered = with_surrogate_key(judged, "fact_key", next_key(earlier, "fact_key")).withColumn(EPOCH, F.lit(step))
    (numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(EPOCH, "outcome").parquet(f"{out}/order_lines"))
    write_epoch(spark.range(1).select(F.current_timestamp().alias("finished_at")), f"{out}/steps", step)


def warehouse_stream(spark: SparkSession, landing: Mapping[str, str], out: str, files_per_trigger: int = 1,
                     calendar: Calendar = Calendar()) -> DataFrame:
    """Load what has landed since the last call, ``files_per_trigger`` files of each feed a step; return the fact."""
    arrivals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        file_stream(spark, landing[feed], raw_schema(feed), files_per_trigger).withColumn("feed", F.lit(feed))
        for feed in contracts.FEEDS])

    def load(df: DataFrame, step: int) -> None:
        df = df.persist()
        load_step(RawFeeds(**{feed: df.filter(F.col("feed") == feed).select(*RAW_COLUMNS[feed], *LINEAGE)
                              for feed in contracts.FEEDS}), out, step, calendar)
        df.unpersist()

    run_available(arrivals.writeStream.foreachBatch(load).option("checkpointLocation", f"{out}/_checkpoints/warehouse")
                  .trigger(availableNow=True).start())
    return streamed_fact(spark, out)


FACT_SCHEMA = ("fact_key bigint, order_id bigint, customer_id bigint, product_id bigint, date_key int, category string, "
               "quantity int, unit_price decimal(10,2), line_total decimal(12,2), status string, source_file string, line_no int")


def streamed_fact(spark: SparkSession, out: str) -> DataFrame:
    """The sales fact as of the last finished step, with today's category names."""
    last = _last_step(spark, out)
    empty = spark.createDataFrame([], f"{FACT_SCHEMA}, outcome string, {EPOCH} bigint").schema
    fact = read_table(spark, f"{out}/order_lines", empty).filter((F.col("outcome") == "fact") & (F.col(EPOCH) <= last))
    spellings = read_table(spark, f"{out}/category_spellings", spark.createDataFrame(
        [], f"category_lc string, name string, {EPOCH} bigint").schema).filter(F.col(EPOCH) <= last)
    names = spellings.groupBy("category_lc").agg(F.min("name").alias("name"))
    columns = [F.col("name").alias(c) if c == "category" else F.col(c) for c in ["fact_key", *star.FACT_COLUMNS]]
    return fact.withColumn("category_lc", F.lower("category")).join(names, "category_lc").select(*columns)
