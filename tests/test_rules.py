"""Integer, money, date and week rules on hand-written values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_iso_date, sunday_week
from salesmart.functions.numbers import money_at_least_zero, parse_integer, parse_money
from salesmart.functions.text import strip_ws


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_rule(spark):
    values = ["7", " 7 ", "7.0", "7.", "+7", "-3", "0", "1.5", "1e3", "", "abc", None, "12.50",
              "99999999999999999999", "\t42\n"]
    assert _eval(spark, values, parse_integer) == [7, 7, 7, 7, 7, -3, 0, None, None, None, None, None,
                                                   None, None, 42]


def test_money_rule_rounds_half_away_from_zero(spark):
    values = ["12.345", "12.355", "0.005", "1e3", "5", "NaN", "1,250.00", "$5", "", "-5.00", "12,50"]
    got = _eval(spark, values, lambda c: parse_money(c, 12))
    assert got == [Decimal("12.35"), Decimal("12.36"), Decimal("0.01"), Decimal("1000.00"),
                   Decimal("5.00"), None, None, None, None, Decimal("-5.00"), None]


def test_money_sign_uses_unrounded_value(spark):
    values = ["0", "-0.01", "-0.001", "-0", "nan", "N/A", "0.00"]
    assert _eval(spark, values, lambda c: money_at_least_zero(c, 10)) == [
        True, False, False, True, False, False, True]


def test_money_must_fit_the_column(spark):
    assert _eval(spark, ["99999999.99", "100000000.00"], lambda c: parse_money(c, 10)) == [
        Decimal("99999999.99"), None]


def test_iso_dates(spark):
    values = ["2024-02-29", "2024-02-30", "2023-13-01", "05/03/2024", "2024/03/05", "2025-6-7",
              "2024-01-01T10:00:00", "yesterday", ""]
    assert _eval(spark, values, parse_iso_date) == [dt.date(2024, 2, 29)] + [None] * 8


@pytest.mark.parametrize("day,week", [("2023-01-01", 1), ("2024-01-06", 1), ("2024-01-07", 2),
                                      ("2000-12-31", 54), ("2023-12-31", 53)])
def test_sunday_start_weeks(spark, day, week):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    assert df.select(sunday_week(F.col("d"))).first()[0] == week


def test_sunday_week_matches_day_by_day_count(spark):
    start, end = dt.date(2023, 1, 1), dt.date(2026, 12, 31)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    expected = {}
    for d in days:
        jan1 = dt.date(d.year, 1, 1)
        # Week n holds the days after the (n-1)-th Saturday of the year.
        saturdays = sum(1 for i in range((d - jan1).days) if (jan1 + dt.timedelta(days=i)).weekday() == 5)
        expected[d] = saturdays + 1
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r[0]: r[1] for r in df.select("d", sunday_week(F.col("d"))).collect()}
    assert got == expected


def test_strip_removes_unicode_white_space(spark):
    assert _eval(spark, ["  toys\t\n", " a b "], strip_ws) == ["toys", "a b"]
