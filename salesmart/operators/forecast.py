"""Weekly demand per category for a quarter ahead.

The forecast is a seasonal curve times a share. The curve is the average number of units that
all categories together sold in the same season of up to three years before: the week itself and
two weeks on either side, which evens out single large orders. The share is what the category
had of the last year's units. Both rest on far more sales than a category's own week a year ago.
A year is 52 weeks, so that weeks compare by the same days.

The input is units per category and sale date, a table that stays small however many sales
there are; pass it written, since it is read several times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 13
YEAR = 52
YEARS = 3
SPREAD = 2


def units_per_category_day(facts: DataFrame) -> DataFrame:
    """Units sold per category and sale date."""
    date = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return facts.groupBy("category", date.alias("date")).agg(F.sum("quantity").cast("bigint").alias("units"))


def _by_week(sold: DataFrame, start: dt.date) -> DataFrame:
    """``sold`` with ``week``: 0 for the seven days from ``start``, negative before."""
    return sold.withColumn("week", F.floor(F.datediff("date", F.lit(start)) / 7).cast("int"))


def forecast_units(sold: DataFrame, start: dt.date) -> DataFrame:
    """category, week (from 0), week_start and forecast for the 13 weeks from ``start``, learnt from earlier sales only.

    Without a full season on record the average week stands in. A category that didn't sell in the year before gets 0.
    """
    past = _by_week(sold, start).filter("week < 0")
    first = past.agg(F.min("date")).first()[0] or start
    begun = (first - start).days
    recorded = lambda week, year: (week - YEAR * year - SPREAD) * 7 >= begun
    season = (past.groupBy("week").agg(F.sum("units").alias("units"))
              .withColumn("year", F.explode(F.sequence(F.lit(1), F.lit(YEARS))))
              .withColumn("near", F.explode(F.sequence(F.lit(-SPREAD), F.lit(SPREAD))))
              .select((F.col("week") + YEAR * F.col("year") + F.col("near")).alias("week"), "year", "units")
              .filter(F.col("week").between(0, WEEKS - 1) & recorded(F.col("week"), F.col("year")))
              .groupBy("week").agg(F.sum("units").alias("season_units")))
    last_year = F.when(F.col("week") >= -YEAR, F.col("units"))
    shares = past.groupBy("category").agg(F.coalesce(F.sum(last_year), F.lit(0)).alias("own"))
    totals = past.agg(F.sum("units").alias("all_units"), F.sum(last_year).alias("year_units"))
    rows = (sold.select("category").distinct().join(shares, "category", "left")
            .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1)))).join(season, "week", "left"))
    years = F.size(F.filter(F.sequence(F.lit(1), F.lit(YEARS)), lambda year: recorded(F.col("week"), year)))
    average = totals.select("all_units").scalar() / F.lit(max(-begun / 7, 1.0))
    curve = F.when(years > 0, F.coalesce("season_units", F.lit(0)) / (years * (2 * SPREAD + 1))).otherwise(average)
    share = F.try_divide(F.col("own").cast("double"), totals.select("year_units").scalar().cast("double"))
    return rows.select("category", "week", F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
                       F.coalesce(curve * share, F.lit(0.0)).alias("forecast"))


def forecast_check(sold: DataFrame, start: dt.date) -> DataFrame:
    """The forecast from ``start`` beside the units that were sold, and those of the same week a year before (``naive``)."""
    weeks = _by_week(sold, start).filter(F.col("week").between(-YEAR, WEEKS - YEAR - 1) | F.col("week").between(0, WEEKS - 1))
    units = lambda now: F.sum(F.when((F.col("week") >= 0) == now, F.col("units")))
    known = (weeks.groupBy("category", F.pmod("week", F.lit(YEAR)).alias("of"))
             .agg(units(True).alias("actual"), units(False).alias("naive")))
    forecast = forecast_units(sold, start).withColumnRenamed("week", "of")
    return forecast.join(known, ["category", "of"], "left").select(
        "category", "week_start", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("actual", "naive")], "forecast")
