"""Headline figures per loaded batch, kept current from stored partial results.

Two tables beside a warehouse's own hold what the next batch needs: ``figures/sums`` has the
lines, units and revenue that each batch brought, ``figures/first_seen`` the batch in which each
customer and product first sold. An update reads the fact rows of newly published runs only.
Distinct counts stay exact, since a known id is never counted again. ``sums`` is written last:
an update that fails midway has no row there, so its ids don't count and the next one redoes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators import contracts
from salesmart.operators.star import BATCH
from salesmart.plans.warehouse import RUN, Warehouse, new_run_id

SUMS = "figures/sums"
FIRST_SEEN = "figures/first_seen"
EMPTY_FACT = f"{RUN} string, {BATCH} string, customer_id long, product_id long, quantity int, line_total decimal(12,2)"


def _first_seen(wh: Warehouse, sums: DataFrame | None) -> DataFrame | None:
    """The first batch of every known id: kind, id, batch_id."""
    seen = wh.read(FIRST_SEEN)
    if seen is None or sums is None:
        return None
    finished = [r[0] for r in sums.select(RUN).distinct().collect()]
    return seen.filter(F.col(RUN).isin(finished)).groupBy("kind", "id").agg(F.min(BATCH).alias(BATCH))


def update_figures(spark: SparkSession, path: str) -> int:
    """Add the runs published since the last update of the warehouse in ``path``; returns their number.

    Runs that were added before change nothing. Days with accepted rows but no sale get zeros.
    """
    wh = Warehouse(spark, path)
    sums = wh.read(SUMS)
    done = set() if sums is None else {r[0] for r in sums.select("load_run").distinct().collect()}
    runs = [run for run in wh.logged_runs() if run not in done]
    if not runs:
        return 0
    update, fact = new_run_id(), wh.read("fact_sales")
    fact = spark.createDataFrame([], EMPTY_FACT) if fact is None else fact.filter(F.col(RUN).isin(runs))
    ids = fact.select(BATCH, F.inline(F.array(
        F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("id")),
        F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("id")))))
    ids, known = ids.groupBy("kind", "id").agg(F.min(BATCH).alias(BATCH)), _first_seen(wh, sums)
    if known is not None:
        ids = (ids.join(known.withColumnRenamed(BATCH, "known"), ["kind", "id"], "left")
               .filter(F.col("known").isNull() | (F.col(BATCH) < F.col("known"))).drop("known"))
    wh.write(ids, FIRST_SEEN, update)
    checked = [wh.read(f"checked/{feed}") for feed in contracts.FEEDS]
    days = reduce(DataFrame.unionByName, [
        contracts.accepted(df.filter(F.col(RUN).isin(runs))).select(RUN, BATCH) for df in checked if df is not None]).distinct()
    brought = fact.groupBy(RUN, BATCH).agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("line_total").cast("decimal(22,2)").alias("revenue"))
    wh.write(days.join(brought, [RUN, BATCH], "left").fillna(0, ["lines", "units", "revenue"])
             .withColumnRenamed(RUN, "load_run"), SUMS, update)
    return len(runs)


def figures_by_batch(spark: SparkSession, path: str) -> DataFrame:
    """The headline figures of a day-by-day load as they stood after each arrival day.

    Reads the stored partial results only. The running totals have one row per day, so they
    fit one task.
    """
    wh = Warehouse(spark, path)
    sums = wh.read(SUMS)
    if sums is None:
        raise ValueError(f"no figures in {path}; call update_figures first")
    new = sums.select(BATCH, "lines", "units", "revenue", F.lit(0).alias("customers"), F.lit(0).alias("products"))
    seen = _first_seen(wh, sums)
    if seen is not None:
        counts = seen.groupBy(BATCH).agg(*[F.count_if(F.col("kind") == k).alias(f"{k}s") for k in ("customer", "product")])
        new = new.drop("customers", "products").join(counts, BATCH, "left")
    until = Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c, to="bigint": F.coalesce(F.sum(c).over(until), F.lit(0)).cast(to).alias(c)
    totals = new.select(BATCH, *[total(c) for c in ("lines", "customers", "products", "units")], total("revenue", "decimal(22,2)"))
    average = F.try_divide(F.col("revenue").cast("double"), F.col("lines").cast("double"))
    return totals.select(F.to_date(BATCH).alias("batch_date"), "lines", "customers", "products", "revenue",
                         F.coalesce(average, F.lit(0.0)).alias("avg_line"), "units")
