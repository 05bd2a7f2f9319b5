"""Number rules for text fields.

Integer rule: after stripping white space, an optional sign, digits, and
optionally a point followed only by zeros ('7.0' and ' 7 ' are 7); the value
must fit the target type. Money rule: an optional sign, digits with an optional
fraction and an optional exponent ('1e3' is 1000); the sign is judged on the
unrounded value, which is then rounded half away from zero to cents and must
fit the target decimal. Anything else ('1.5' as an integer, 'NaN', '1,250.00',
'$5', blank) fails and parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType

from salesmart.functions.text import strip_ws

INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
MONEY_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_integer(col: Column, to: DataType = LongType()) -> Column:
    """Parse text under the integer rule; null when it fails or overflows ``to``."""
    text = strip_ws(col)
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(INTEGER_PATTERN), digits.try_cast(to))


def parse_int(col: Column) -> Column:
    return parse_integer(col, IntegerType())


def parse_money(col: Column, precision: int, scale: int = 2) -> Column:
    """Parse text under the money rule into ``decimal(precision, scale)``.

    The cast rounds half up (away from zero) and yields null when the rounded
    value does not fit.
    """
    text = strip_ws(col)
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(DecimalType(precision, scale)))


def money_is_negative(col: Column) -> Column:
    """True when the unrounded money text is below zero: a minus sign and a
    non-zero digit in the mantissa ('-0.001' is negative, '-0' is not)."""
    text = strip_ws(col)
    mantissa = F.regexp_extract(text, r"^[+-]?([0-9.]*)", 1)
    return text.startswith("-") & mantissa.rlike("[1-9]")


def money_at_least_zero(col: Column, precision: int, scale: int = 2) -> Column:
    """True when the money text parses, fits and is not negative."""
    return parse_money(col, precision, scale).isNotNull() & ~money_is_negative(col)


def unit_price_from_total(total: Column, quantity: Column) -> Column:
    """total / quantity rounded half up to cents, as decimal(10,2); null for a
    zero or missing quantity."""
    return F.round(F.try_divide(total, quantity), 2).try_cast(DecimalType(10, 2))


def cents_text(col: Column) -> Column:
    """A decimal written with exactly two decimals ('1000.00'), no grouping."""
    return col.cast(DecimalType(38, 2)).cast("string")
