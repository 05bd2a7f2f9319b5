"""The streaming jobs.

csv_stream_ingest: validates and stages the four CSV feeds as their files land.
A file line, (source_file, line_no), is staged or quarantined exactly once, however
often and however late it is delivered: each batch leaves out the lines that earlier
batches took in. Copies of a line share their arrival time, so only earlier lines of
the batch's own range of arrival times are read for this.

order_dedup_stream: keeps the first validated header of every order in source
order. A streaming aggregation holds, per order, the minimum of
(received_at, source_file, line_no, values) and the delivery count; each epoch
writes the updated orders, and the current table is the latest version of
every order.

daily_revenue_stream: joins every validated line to the first validated header
of its order, whichever arrives first, when their arrival times are at most
30 days apart, and keeps revenue per order date. Each step joins its new lines,
and those that still wait for a header, to the first headers known by then. A
line stops waiting once the headers have moved past its join window, however far
the lines run ahead. ``events`` holds what each step took in, so that a line that
comes again is left out, ``first_headers`` and ``waiting`` what the next step needs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from salesmart.functions.dates import parse_iso_date
from salesmart.operators import contracts, staging
from salesmart.operators.first_wins import SOURCE_ORDER, first_per_key
from salesmart.sources.tables import RAW_COLUMNS
from salesmart.streaming.common import (EPOCH, file_stream, read_table, run_available,
                                        use_rocksdb_state, write_epoch)


def raw_schema(feed: str) -> StructType:
    """Schema of a raw feed: text fields plus lineage."""
    return StructType([StructField(c, StringType()) for c in RAW_COLUMNS[feed]] + [
        StructField("source_file", StringType()), StructField("line_no", IntegerType()),
        StructField("received_at", TimestampType())])


def _start(stream_writer, checkpoint: str):
    return stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# csv_stream_ingest --------------------------------------------------------

LINE = ["source_file", "line_no"]


def _new_lines(df: DataFrame, taken: str, epoch: int) -> DataFrame:
    """The batch's lines, each once, that no earlier epoch has written to ``taken``."""
    schema = StructType([*[f for f in df.schema if f.name in (*LINE, "received_at")], StructField(EPOCH, LongType())])
    first, last = df.agg(F.min("received_at"), F.max("received_at")).first()
    earlier = read_table(df.sparkSession, taken, schema).filter(
        (F.col(EPOCH) < epoch) & F.col("received_at").between(F.lit(first), F.lit(last)))
    return df.dropDuplicates(LINE).join(earlier.select(*LINE), LINE, "left_anti").select(*df.columns)


def csv_stream_ingest(spark: SparkSession, landing: Mapping[str, str], out: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Stage every landed CSV line once; return delivered, staged and rejected per feed."""
    use_rocksdb_state(spark)
    for feed in contracts.FEEDS:
        stream = file_stream(spark, landing[feed], raw_schema(feed), files_per_trigger)

        def count_deliveries(df: DataFrame, epoch: int, feed=feed) -> None:
            write_epoch(df.agg(F.count(F.lit(1)).alias("delivered")), f"{out}/deliveries/{feed}", epoch)

        run_available(_start(stream.writeStream.foreachBatch(count_deliveries),
                             f"{out}/_checkpoints/deliveries_{feed}"))

        def stage_batch(df: DataFrame, epoch: int, feed=feed) -> None:
            df = _new_lines(df, f"{out}/lines/{feed}", epoch).persist()
            accepted = contracts.validate(df, feed)
            write_epoch(staging.STAGE_FUNCTIONS[feed](accepted), f"{out}/staging/stg_{feed}", epoch)
            write_epoch(contracts.quarantine(df, feed), f"{out}/quarantine/{feed}", epoch)
            write_epoch(df.select(*LINE, "received_at"), f"{out}/lines/{feed}", epoch)
            df.unpersist()

        run_available(_start(stream.writeStream.foreachBatch(stage_batch), f"{out}/_checkpoints/stage_{feed}"))
    return ingest_report(spark, out)


def ingest_report(spark: SparkSession, out: str) -> DataFrame:
    parts = []
    for feed in contracts.FEEDS:
        delivered = read_table(spark, f"{out}/deliveries/{feed}", StructType([StructField("delivered", LongType())]))
        staged = read_table(spark, f"{out}/staging/stg_{feed}", StructType([StructField("source", StringType())]))
        rejected = read_table(spark, f"{out}/quarantine/{feed}", StructType([StructField("feed", StringType())]))
        parts.append(spark.range(1).select(
            F.lit(feed).alias("feed"),
            delivered.select(F.coalesce(F.sum("delivered"), F.lit(0))).scalar().cast("bigint").alias("delivered"),
            staged.select(F.count(F.lit(1))).scalar().cast("bigint").alias("staged"),
            rejected.select(F.count(F.lit(1))).scalar().cast("bigint").alias("rejected")))
    out_df = parts[0]
    for part in parts[1:]:
        out_df = out_df.unionByName(part)
    return out_df


# order_dedup_stream -------------------------------------------------------

ORDER_FIELDS = ["customer_id", "order_date", "status"]


def order_dedup_stream(spark: SparkSession, landing: str, out: str, files_per_trigger: int = 1) -> DataFrame:
    """Track the first validated header of every order; return the current table."""
    use_rocksdb_state(spark)
    stream = file_stream(spark, landing, raw_schema("orders"), files_per_trigger)
    orders = contracts.validate(stream, "orders")
    first = F.min(F.struct(*[F.col(c) for c in [*SOURCE_ORDER, *ORDER_FIELDS]])).alias("first")
    state = orders.groupBy("order_id").agg(first, F.count(F.lit(1)).alias("deliveries"))

    def write_changes(df: DataFrame, epoch: int) -> None:
        write_epoch(df.select("order_id", "first.*", "deliveries"), f"{out}/changes", epoch)

    run_available(_start(state.writeStream.outputMode("update").foreachBatch(write_changes),
                         f"{out}/_checkpoints/orders"))
    return current_orders(spark, out)


def current_orders(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of every order in the change table."""
    changes = spark.read.parquet(f"{out}/changes")
    cols = ["customer_id", "order_date", "status", "source_file", "line_no", "received_at", "deliveries"]
    latest = F.max(F.struct(F.col(EPOCH), *[F.col(c) for c in cols])).alias("v")
    return changes.groupBy("order_id").agg(latest).select("order_id", *[F.col(f"v.{c}").alias(c) for c in cols])


# daily_revenue_stream -----------------------------------------------------

JOIN_WINDOW = "30 days"


def _events(headers: DataFrame, lines: DataFrame) -> DataFrame:
    common = ["order_id", "received_at", *LINE]
    return headers.select(F.lit("header").alias("kind"), *common, "order_date").unionByName(
        lines.select(F.lit("line").alias("kind"), *common, "quantity", "total_price"), allowMissingColumns=True)


def _new_headers(events: DataFrame, out: str, epoch: int) -> DataFrame:
    """The step's first header of every order that had none before."""
    first = first_per_key(events.filter((F.col(EPOCH) == epoch) & (F.col("kind") == "header"))
                          .select("order_id", *SOURCE_ORDER, "order_date"), ["order_id"])
    first = first.select("order_id", F.col("received_at").alias("header_at"), parse_iso_date(F.col("order_date")).alias("order_date"))
    known = read_table(events.sparkSession, f"{out}/first_headers", StructType([*first.schema, StructField(EPOCH, LongType())]))
    return first.join(known.filter(F.col(EPOCH) < epoch).select("order_id"), "order_id", "left_anti")


def _lines_to_join(events: DataFrame, out: str, epoch: int) -> DataFrame:
    """The step's lines, each once and only if no earlier step took it in, and those that wait.

    Lines are dealt by order once, for this and for the join with the headers.
    """
    lines, values = events.filter("kind = 'line'"), ["received_at", "quantity", "total_price"]
    new = lines.filter(F.col(EPOCH) == epoch)
    first, last = new.agg(F.min("received_at"), F.max("received_at")).first()
    # Copies of a line share their arrival time.
    earlier = lines.filter((F.col(EPOCH) < epoch) & F.col("received_at").between(F.lit(first), F.lit(last)))
    once = (new.unionByName(earlier).repartition("order_id").groupBy("order_id", *LINE)
            .agg(F.min(EPOCH).alias("taken"), F.min(F.struct(*values)).alias("v"))
            .filter(F.col("taken") == epoch).select("order_id", "v.*"))
    waiting = read_table(events.sparkSession, f"{out}/waiting", StructType([*once.schema, StructField(EPOCH, LongType())]))
    return once.unionByName(waiting.filter(F.col(EPOCH) == epoch - 1).select(*once.columns).repartition("order_id"))


def daily_revenue_stream(spark: SparkSession, headers_landing: str, lines_landing: str, out: str,
                         files_per_trigger: int = 1, lateness: str = "30 days") -> DataFrame:
    """Keep revenue per order date as headers and lines land; return the totals.

    Headers may land up to ``lateness`` after later ones.
    """
    headers = contracts.validate(file_stream(spark, headers_landing, raw_schema("orders"), files_per_trigger), "orders")
    lines = contracts.validate(file_stream(spark, lines_landing, raw_schema("order_lines"), files_per_trigger),
                               "order_lines")
    window, slack = F.expr(f"interval {JOIN_WINDOW}"), F.expr(f"interval {lateness}")

    def add_step(df: DataFrame, epoch: int) -> None:
        write_epoch(df, f"{out}/events", epoch, "kind")
        events = read_table(df.sparkSession, f"{out}/events", StructType([*df.schema, StructField(EPOCH, LongType())]))
        new = _new_headers(events, out, epoch)
        write_epoch(new, f"{out}/first_headers", epoch)
        known = read_table(df.sparkSession, f"{out}/first_headers", StructType([*new.schema, StructField(EPOCH, LongType())]))
        known = known.filter(F.col(EPOCH) <= epoch).drop(EPOCH)
        newest = known.agg(F.max("header_at")).first()[0]
        joined = _lines_to_join(events, out, epoch).join(known.withColumn("found", F.lit(True)), "order_id", "left")
        expired = F.coalesce(F.col("received_at") + window + slack < F.lit(newest), F.lit(False))
        in_time = F.col("received_at").between(F.col("header_at") - window, F.col("header_at") + window)
        outcome = F.when(F.col("found") & in_time & F.col("order_date").isNotNull(), "sold").when(F.col("found").isNull() & ~expired, "waiting")
        judged = joined.withColumn("outcome", outcome).filter("outcome is not null").persist()
        write_epoch(judged.filter("outcome = 'waiting'").select("order_id", "received_at", "quantity", "total_price"), f"{out}/waiting", epoch)
        write_epoch(judged.filter("outcome = 'sold'").groupBy("order_date").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")),
            f"{out}/daily_deltas", epoch)
        judged.unpersist()

    run_available(_start(_events(headers, lines).writeStream.foreachBatch(add_step), f"{out}/_checkpoints/daily"))
    return daily_totals(spark, out)


def daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current revenue per order date: the sum of every epoch's changes."""
    deltas = read_table(spark, f"{out}/daily_deltas", StructType([
        StructField("order_date", DateType()), StructField("lines", LongType()), StructField("units", LongType()),
        StructField("revenue", DecimalType(22, 2))]))
    return deltas.groupBy("order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(DecimalType(22, 2)).alias("revenue"))
