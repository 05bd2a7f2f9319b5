"""Date rules and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Default calendar of the date dimension.
DEFAULT_CALENDAR_START = dt.date(2023, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2026, 12, 31)


def parse_iso_date(col: Column) -> Column:
    """A date written exactly as yyyy-MM-dd that names a real day; else null."""
    return F.when(col.rlike(ISO_DATE_PATTERN), col.try_cast("date"))


def date_key(col: Column) -> Column:
    """The yyyymmdd integer key of a date."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def sunday_week(col: Column) -> Column:
    """Week of the year with weeks starting on Sunday and week 1 holding
    1 January; a week that crosses New Year is split between the two years."""
    first_weekday = F.dayofweek(F.trunc(col, "year"))
    return (F.floor((F.dayofyear(col) + first_weekday - 2) / 7) + 1).cast("int")
