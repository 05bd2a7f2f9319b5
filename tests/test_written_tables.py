"""Jobs that write a table, a snapshot or files leave what they return."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans.warehouse import Warehouse


def written(spark, pattern):
    found = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/{pattern}")
    return max(found, key=os.path.getmtime)


def test_staged_rows_carry_their_batch(spark, small):
    rows = jobs.stage_customers(spark, small)
    table = spark.read.parquet(written(spark, "staging-*/stg_customers"))
    assert table.select("batch_id").distinct().count() == 1
    assert table.count() == rows.count() == jobs.validate_customers(spark, small).count()


def test_rejected_rows_are_quarantined_whole(spark, small):
    listed = jobs.rejected_rows(spark, small)
    table = spark.read.parquet(written(spark, "quarantine-*/orders"))
    assert {"order_id", "order_date", "reasons"} <= set(table.columns)
    assert table.count() == listed.filter("feed = 'orders'").count() > 0


def test_run_summary_is_a_snapshot(spark, small):
    row = jobs.run_summary(spark, small).first().asDict()
    (line,) = spark.read.text(written(spark, "summary-*") + "/run_summary").collect()
    assert json.loads(line.value) == row


def _last_plan(spark) -> str:
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    return runs.apply(runs.size() - 1).physicalPlanDescription()


def test_partitioned_tables_are_written_without_sorting(spark, scratch_dir):
    rows = spark.range(0, 1000, 1, 2).select("id", (F.col("id") % 3).cast("string").alias("outcome"))
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    written = Warehouse(spark, scratch_dir).write(rows, "outcomes", "r1", "outcome")
    assert "Sort" not in _last_plan(spark)
    assert spark.conf.get(setting) == before
    assert sorted(map(tuple, written.select("id", "outcome").collect())) == [(i, str(i % 3)) for i in range(1000)]
