"""A folder of CSV exports read by header name, with file and record lineage.

Files are read as text lines, so every file splits into blocks like any text file, and
each line is read once. A line break inside double quotes doesn't end a record, so
where a record begins depends on the quotes before it, back to the file's start. One
pass numbers the lines of each block and counts the quotes before them as if the block
began a record; the quotes of earlier blocks, summed up per file, then tell which of the
two ways to read the block is right. Only records of several lines are put together in a
shuffle, also when they reach over a block's end. What is known of a block or file (a row
each, as in Spark's own list of the files to read) is broadcast, so lines stay where they are.

The first record of a file is its header. Every other record is split into fields on commas
outside quotes, unquoted (a doubled quote is one quote) and bound to columns by the header's
names, so files may order or omit columns freely. An empty field is '' and a column the file
lacks is null. A record whose field count differs from its header's is not returned;
``rejected_lines`` lists it. ``line_no`` counts records, the header being 1.

A file that is not valid UTF-8, or that ends inside quotes, is damaged: ``files`` names it
with the reason, and nothing of it is returned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.session import new_work_dir

# Fields of a record that has a comma before its first one; possessive, so long fields take linear time.
FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


@dataclass(frozen=True)
class CsvScan:
    rows: DataFrame
    rejected_lines: DataFrame
    """source_file, line_no, text, fields and expected (their number, and the header's)."""
    files: DataFrame
    """source_file and damage: why the file was left out, or null."""


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's place in its block, its quotes, and the lines so far with an even number of quotes before them."""
    last, place, quotes, outside = None, 0, 0, 0
    for batch in batches:
        files, blocks = batch.column("source_file"), batch.column("block_start")
        n, new = len(batch), np.zeros(len(batch), bool)
        new[1:] = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(blocks[1:], blocks[:-1])).to_numpy(zero_copy_only=False)
        new[:1] = n > 0 and (files[0], blocks[0]) != last
        own = pc.count_substring(batch.column("text"), '"').to_numpy().astype(np.int64)
        start = np.maximum.accumulate(np.where(new, np.arange(n), -1))  # -1: the block began in an earlier batch
        before = np.concatenate([[0], np.cumsum(own)])
        quotes_before = before[:-1] - np.where(start < 0, -quotes, before[start])
        even = np.concatenate([[0], np.cumsum(quotes_before % 2 == 0)])
        outside_by = even[1:] - np.where(start < 0, -outside, even[start])
        places = np.arange(1, n + 1) - np.where(start < 0, -place, start)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *map(pa.array, (places, own, quotes_before % 2 == 0, outside_by))],
            [*batch.schema.names, "place", "quotes", "outside", "outside_by"])
        if n:
            last, place, quotes, outside = (files[n - 1], blocks[n - 1]), int(places[-1]), int(quotes_before[-1] + own[-1]), int(outside_by[-1])


def read_records(spark: SparkSession, folder: str, pattern: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """The records (source_file, line_no, text, modified_at) of every matching file, and its damage.

    Lines are written below the session's checkpoint folder once and read back from there.
    """
    raw = spark.read.format("text").option("pathGlobFilter", pattern).option("lineSep", "\n").load(folder).select(
        F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("modified_at"), F.col("value").alias("text"))
    schema = "source_file string, block_start long, modified_at timestamp, text string, place long, quotes long, outside boolean, outside_by long"
    path = new_work_dir(spark, "csv-lines") + "/lines"
    raw.mapInArrow(_number_lines, schema).withColumn("valid", F.is_valid_utf8("text")).write.parquet(path)
    lines = spark.read.schema(f"{schema}, valid boolean").parquet(path)

    # One row per block, so windows over a file's blocks stay small.
    earlier = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("source_file", "block_start").agg(
        F.count("*").alias("lines"), F.sum("quotes").alias("quotes"), F.count_if("outside").alias("outside"), F.min("valid").alias("valid"))
    blocks = blocks.withColumn("inside_quotes", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    begun = F.when(F.col("inside_quotes"), F.col("lines") - F.col("outside")).otherwise(F.col("outside"))
    blocks = blocks.withColumn("before", F.coalesce(F.sum(begun).over(earlier), F.lit(0)))
    files = blocks.groupBy("source_file").agg(
        F.when(~F.min("valid"), F.lit("not valid UTF-8")).when(F.sum("quotes") % 2 == 1, F.lit("ends inside quotes")).alias("damage"))

    sound = blocks.join(files.filter("damage is null"), "source_file").select("source_file", "block_start", "inside_quotes", "before")
    lines = lines.join(F.broadcast(sound), ["source_file", "block_start"]).withColumns({
        "begins": F.col("outside") != F.col("inside_quotes"),
        "line_no": (F.col("before") + F.when(F.col("inside_quotes"), F.col("place") - F.col("outside_by")).otherwise(F.col("outside_by"))).cast("int")})
    whole = F.col("begins") & (F.col("quotes") % 2 == 0)
    parts = lines.filter(~whole).groupBy("source_file", "line_no").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("block_start", "place", "text")))["text"], "\n").alias("text"),
        F.min("modified_at").alias("modified_at"))
    columns = ["source_file", "line_no", "text", "modified_at"]
    records = lines.filter(whole).select(*columns).unionByName(parts.select(*columns))
    return records.withColumn("text", F.regexp_replace("text", r"\r\z", "")), files


def split_fields(text: Column) -> Column:
    """Split one CSV record into unquoted fields."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1))
    return F.transform(fields, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def read_csv_folder(spark: SparkSession, folder: str, columns: Sequence[str],
                    arrivals: DataFrame | None = None, pattern: str = "*.csv") -> CsvScan:
    """Rows of every CSV file in ``folder`` bound by header name to ``columns``.

    ``arrivals`` (source_file, received_at, and line_no if lines of a file differ) gives arrival
    times; without it the file's modification time is used.
    """
    records, files = read_records(spark, folder, pattern)
    records = records.withColumn("fields", split_fields(F.col("text")))
    headers = records.filter(F.col("line_no") == 1).select("source_file", F.transform("fields", lambda f: F.trim(f)).alias("header"))
    data = records.filter(F.col("line_no") > 1).join(F.broadcast(headers), "source_file")
    good = F.size("fields") == F.size("header")
    rejected = data.filter(~good).select("source_file", "line_no", "text", F.size("fields").alias("fields"),
                                         F.size("header").alias("expected"))
    data = data.filter(good).drop("text")
    if arrivals is not None:
        data = data.join(arrivals, [c for c in ("source_file", "line_no") if c in arrivals.columns], "left")
    else:
        data = data.withColumn("received_at", F.col("modified_at"))

    def field(name: str) -> Column:
        at = F.array_position(F.col("header"), name)
        return F.when(at > 0, F.element_at(F.col("fields"), at.cast("int"))).alias(name)

    rows = data.select(*[field(c) for c in columns], "source_file", "line_no",
                          F.col("received_at").cast("timestamp").alias("received_at"))
    return CsvScan(rows, rejected, files)
