"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

EPOCH = "epoch_id"


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """A Parquet file stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false").parquet(path))


def write_epoch(df: DataFrame, path: str, epoch_id: int, *partitions: str) -> None:
    """Write one micro-batch into its own epoch partition (idempotent on retry)."""
    (df.withColumn(EPOCH, F.lit(epoch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH, *partitions).parquet(path))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows written so far, or an empty frame with ``schema`` before the first epoch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_available(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep operator state in RocksDB, off the JVM heap, so large state spills to disk."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
