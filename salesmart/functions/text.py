"""Text rules: white-space stripping, space trimming, width checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when a value is stripped: the ASCII
# controls tab, line feed, vertical tab, form feed, carriage return, the file,
# group, record and unit separators, the space, and the Unicode spaces
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITESPACE_CHARS = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (a character-set trim,
    no regular expression)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and inner spaces stay."""
    return F.trim(col)


def is_blank(col: Column) -> Column:
    """True for '' and for values made only of white space."""
    return strip_ws(col) == F.lit("")


def fits(col: Column, width: int) -> Column:
    """True when a value is null or at most ``width`` characters long."""
    return F.coalesce(F.length(col) <= width, F.lit(True))
