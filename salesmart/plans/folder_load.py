"""Loading whole folders of CSV files, one per feed, with a report of every file."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import contracts
from salesmart.sources.csv_files import read_csv_folder
from salesmart.sources.tables import RAW_COLUMNS

REPORT = "feed string, source_file string, status string, records long, accepted long, rejected long"


def load_folders(spark: SparkSession, folders: Mapping[str, str], path: str) -> DataFrame:
    """Check the CSV files of each feed's folder and write their records below ``path``.

    ``<feed>/verdict=accepted`` and ``verdict=rejected`` hold the records with as many fields as
    their header, parsed once; ``<feed>_malformed`` the others with their text. A damaged file is
    refused whole, and a missing folder is reported; neither stops the others.

    Returns a row per feed and file: ``status`` is 'loaded', 'refused' (see ``<feed>_files`` for the
    reason), or 'missing' for a folder, which has no source_file; ``records`` counts its data records.
    """
    reports = []
    for feed, folder in folders.items():
        try:
            scan = read_csv_folder(spark, folder, RAW_COLUMNS[feed])
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            reports.append(spark.createDataFrame([(feed, None, "missing", 0, 0, 0)], REPORT))
            continue
        written = {}
        for name, df, parts in ((feed, contracts.judge(scan.rows, feed), ["verdict"]), (f"{feed}_malformed", scan.rejected_lines, []),
                                (f"{feed}_files", scan.files, [])):
            df.write.partitionBy(*parts).parquet(f"{path}/{name}")
            written[name] = spark.read.schema(df.schema).parquet(f"{path}/{name}")
        verdicts = written[feed].select("source_file", "verdict").unionByName(
            written[f"{feed}_malformed"].select("source_file", F.lit("rejected").alias("verdict")))
        counts = verdicts.groupBy("source_file").agg(F.count("*").alias("records"), F.count_if(F.col("verdict") == "accepted").alias("accepted"))
        zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
        reports.append(written[f"{feed}_files"].join(counts, "source_file", "left").select(
            F.lit(feed).alias("feed"), "source_file", F.when(F.col("damage").isNull(), "loaded").otherwise("refused").alias("status"),
            zero(F.col("records")).alias("records"), zero(F.col("accepted")).alias("accepted"),
            zero(F.col("records") - F.col("accepted")).alias("rejected")))
    return reduce(DataFrame.unionByName, reports)
