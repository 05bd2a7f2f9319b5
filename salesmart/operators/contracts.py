"""Feed contracts for the four CSV feeds.

Customers: customer_id integer > 0; first_name and last_name at least one
character (untrimmed); email, phone, city, country present, may be empty;
segment optional. Products: product_id integer > 0; product_name non-empty;
category present; price money >= 0 as decimal(10,2); stock integer >= 0.
Orders: order_id and customer_id integers > 0; order_date and status present
but unchecked. Order lines: order_id, product_id integers > 0; quantity integer
> 0; total_price money >= 0 as decimal(12,2); unit_price null or money >= 0 as
decimal(10,2).

A row is accepted when every rule passes; otherwise it is rejected with the
sorted list of failing column names, so accepted and rejected rows together
hold every input row exactly once. Checking is stacked projections that stay in
one code-generated stage: cast every numeric field, strip those whose text isn't
just how the cast value is written, parse these by the number rules, then derive
the rule flags and the reason list from the parsed values. Nearly all fields are
plain numbers, which so need no stripping and no regular expressions. Keeping the
layers apart stops the optimizer from inlining them into every place that uses a
parsed value.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, IntegerType, LongType, StringType

from salesmart.functions.numbers import INTEGER_PATTERN, MONEY_PATTERN
from salesmart.functions.text import strip_ws
from salesmart.sources.tables import LINEAGE, RawFeeds

FEEDS = ["customers", "products", "orders", "order_lines"]


@dataclass(frozen=True)
class Field:
    """One contract column: ``kind`` is id (integer > 0), int (integer with a
    lower bound), money (decimal with a lower bound of zero), text (non-empty),
    present (not null), or optional (anything)."""

    name: str
    kind: str
    precision: int = 0
    minimum: int = 0
    optional: bool = False


CONTRACTS = {
    "customers": [Field("customer_id", "id"), Field("first_name", "text"), Field("last_name", "text"),
                  Field("email", "present"), Field("phone", "present"), Field("city", "present"),
                  Field("country", "present"), Field("segment", "optional")],
    "products": [Field("product_id", "id"), Field("product_name", "text"), Field("category", "present"),
                 Field("price", "money", precision=10), Field("stock", "int", minimum=0)],
    "orders": [Field("order_id", "id"), Field("customer_id", "id"), Field("order_date", "present"),
               Field("status", "present")],
    "order_lines": [Field("order_id", "id"), Field("product_id", "id"), Field("quantity", "int", minimum=1),
                    Field("total_price", "money", precision=12),
                    Field("unit_price", "money", precision=10, optional=True)],
}

NUMERIC = ("id", "int", "money")


def _cast(f: Field) -> str:
    return f"_c_{f.name}"


def _stripped(f: Field) -> str:
    return f"_t_{f.name}"


def _negative(f: Field) -> str:
    return f"_neg_{f.name}"


def _ok(f: Field) -> str:
    return f"_ok_{f.name}"


def _type(f: Field) -> DataType:
    return DecimalType(f.precision, 2) if f.kind == "money" else LongType() if f.kind == "id" else IntegerType()


def _unless_plain(f: Field) -> Column:
    """The stripped text of a numeric field; null if the field is null or a plain number, which its cast value stands for."""
    text, written = F.col(f.name), F.col(_cast(f)).cast("string")
    plain = written == text
    if f.kind == "money":
        plain = plain | (written == F.concat(text, F.lit("0"))) | (written == F.concat(text, F.lit(".00")))
    return F.when(plain, F.lit(None)).otherwise(strip_ws(text)).alias(_stripped(f))


def _parse(f: Field) -> list[Column]:
    """Parsed value (and the money sign flag) from the cast value or the stripped text."""
    if f.kind not in NUMERIC:
        return [F.col(f.name)]
    t, plain = F.col(_stripped(f)), F.col(_cast(f))
    if f.kind == "money":
        value = F.when(t.rlike(MONEY_PATTERN), t.try_cast(_type(f)))
        mantissa = F.regexp_extract(t, r"^[+-]?([0-9.]*)", 1)
        negative = F.when(t.isNull(), plain < 0).otherwise(t.startswith("-") & mantissa.rlike("[1-9]"))
        return [F.when(t.isNull(), plain).otherwise(value).alias(f.name), negative.alias(_negative(f))]
    value = F.when(t.rlike(INTEGER_PATTERN), F.substring_index(t, ".", 1).try_cast(_type(f)))
    return [F.when(t.isNull(), plain).otherwise(value).alias(f.name)]


def _passes(f: Field) -> Column:
    value = F.col(f.name)
    if f.kind == "id":
        ok = value > 0
    elif f.kind == "int":
        ok = value >= f.minimum
    elif f.kind == "money":
        ok = value.isNotNull() & ~F.col(_negative(f))
    elif f.kind == "text":
        ok = F.length(value) >= 1
    elif f.kind == "present":
        ok = value.isNotNull()
    else:
        ok = F.lit(True)
    if f.optional:
        ok = (F.col(_stripped(f)).isNull() & value.isNull()) | ok
    return F.coalesce(ok, F.lit(False))


def check(df: DataFrame, feed: str, keep_raw: bool = False, keep_flags: bool = False) -> DataFrame:
    """Parsed contract columns, lineage, and ``reasons`` for every row.

    ``keep_raw`` adds the original text of every field as ``raw_<name>``;
    ``keep_flags`` adds one ``_ok_<name>`` flag per field. Columns that are not
    part of the contract (for example a batch id) are carried through.
    """
    fields = CONTRACTS[feed]
    names = [f.name for f in fields]
    extra = [c for c in df.columns if c not in names]
    numeric = [f for f in fields if f.kind in NUMERIC]
    raw = [F.col(n).alias(f"raw_{n}") for n in names] if keep_raw else []
    cast = df.select(*df.columns, *[F.col(f.name).try_cast(_type(f)).alias(_cast(f)) for f in numeric], *raw)
    stripped = cast.select(*cast.columns, *[_unless_plain(f) for f in numeric])
    parsed_cols = [c for f in fields for c in _parse(f)]
    keep = [f"raw_{n}" for n in names] if keep_raw else []
    parsed = stripped.select(*parsed_cols, *extra, *[_stripped(f) for f in fields if f.optional], *keep)
    flags = [_passes(f).alias(_ok(f)) for f in fields]
    flagged = parsed.select(*names, *extra, *keep, *flags)
    # Text functions, since a lambda over an array would take the step out of generated code.
    failing = F.concat_ws(",", *[F.when(~F.col(_ok(f)), F.lit(f.name)) for f in sorted(fields, key=lambda f: f.name)])
    reasons = F.when(reduce(and_, [F.col(_ok(f)) for f in fields]), F.array().cast(ArrayType(StringType(), False))).otherwise(F.split(failing, ","))
    out = flagged.select(*names, *extra, *keep, *([_ok(f) for f in fields] if keep_flags else []),
                         reasons.alias("reasons"))
    return out


def rules(feed: str) -> list[Field]:
    return CONTRACTS[feed]


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds.

    Written as an explode of a zero- or one-element array instead of a filter: a
    filter would be pushed below the parsing projections with every parsing
    expression inlined into its condition, and the parsing would run twice.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    kept = df.select(F.explode(F.when(condition, F.array(row))).alias("_row"))
    return kept.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns])


def validate(df: DataFrame, feed: str) -> DataFrame:
    """Rows that pass every rule, with parsed values; repeated rows are kept."""
    checked = check(df, feed)
    return keep_where(checked, F.size("reasons") == 0).drop("reasons")


def validate_customers(df: DataFrame) -> DataFrame:
    return validate(df, "customers")


def validate_products(df: DataFrame) -> DataFrame:
    return validate(df, "products")


def validate_orders(df: DataFrame) -> DataFrame:
    return validate(df, "orders")


def validate_order_lines(df: DataFrame) -> DataFrame:
    return validate(df, "order_lines")


def quarantine(df: DataFrame, feed: str) -> DataFrame:
    """Failing rows with every original field, the feed name and the reasons."""
    names = [f.name for f in CONTRACTS[feed]]
    checked = check(df, feed, keep_raw=True)
    checked = keep_where(checked, F.size("reasons") > 0)
    extra = [c for c in df.columns if c not in names]
    return checked.select(*[F.col(f"raw_{n}").alias(n) for n in names], *extra, "reasons",
                          F.lit(feed).alias("feed"))


def judge(df: DataFrame, feed: str) -> DataFrame:
    """Every row with its ``verdict``, parsed once: ``accepted`` and ``rejected`` take the two sides apart.

    Rejected rows also keep each original field as ``raw_<name>``. Written with a partition
    per verdict, either side can be read without the other. A column ``refusal`` (array of
    strings, or null) gives further reasons to reject a row, for rules that look beyond it.
    """
    names = [f.name for f in CONTRACTS[feed]]
    failed = F.size("reasons") > 0
    checked = check(df, feed, keep_raw=True)
    if "refusal" in df.columns:
        reasons = F.array_union("reasons", F.coalesce("refusal", F.array().cast("array<string>")))
        checked = checked.withColumn("reasons", reasons).drop("refusal")
    return checked.select(*[c for c in checked.columns if not c.startswith("raw_")],
                          *[F.when(failed, F.col(f"raw_{n}")).alias(f"raw_{n}") for n in names],
                          F.when(failed, F.lit("rejected")).otherwise(F.lit("accepted")).alias("verdict"))


def accepted(judged: DataFrame) -> DataFrame:
    """The accepted rows of ``judge``, as ``validate`` gives them."""
    columns = [c for c in judged.columns if c not in ("reasons", "verdict") and not c.startswith("raw_")]
    return judged.filter(F.col("verdict") == "accepted").select(*columns)


def rejected(judged: DataFrame, feed: str) -> DataFrame:
    """The rejected rows of ``judge``, as ``quarantine`` gives them."""
    names = [f.name for f in CONTRACTS[feed]]
    extra = [c for c in accepted(judged).columns if c not in names]
    return judged.filter(F.col("verdict") == "rejected").select(
        *[F.col(f"raw_{n}").alias(n) for n in names], *extra, "reasons", F.lit(feed).alias("feed"))


def rejected_rows(feeds: RawFeeds) -> DataFrame:
    """One row per failing input row of the four feeds: feed, file, line, reasons."""
    parts = [quarantine(feeds.feed(feed), feed).select("feed", "source_file", "line_no", "reasons")
             for feed in FEEDS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validated_feeds(feeds: RawFeeds) -> RawFeeds:
    """The accepted rows of each feed."""
    return RawFeeds(**{feed: validate(feeds.feed(feed), feed) for feed in FEEDS})


__all__ = ["FEEDS", "CONTRACTS", "Field", "LINEAGE", "check", "validate", "quarantine", "judge", "accepted",
           "rejected", "rejected_rows", "validated_feeds", "rules"]
