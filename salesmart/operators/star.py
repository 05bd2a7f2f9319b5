"""Star schema: date, category, customer and product dimensions and the sales fact.

Dimensions are insert-only. The first insertable row of a natural key (in source
order) becomes the dimension row; later changes of the same key are ignored.
The fact holds every validated order line that reaches a first header with a
readable in-calendar date, a known customer, a known product and a category;
every other line is reported with the first reason that applies.

Batches. Every input row carries a ``batch_id`` (one constant for a single
all-or-nothing load, or the arrival date for a day-by-day load); batch ids sort
in arrival order, consistent with source order. Loading many batches is
computed in one set-based pass that gives exactly what loading them one after
another would give: a dimension row belongs to the batch of its winning row; a
line sees only the header chosen within its own batch and only dimension rows
of its own or earlier batches; a line whose (order, product) pair entered the
fact in an earlier batch is skipped, while repeats within one batch all enter.
Rows already published by earlier runs (``existing``) count as earlier batches.

Join strategy: the date dimension's size is fixed by its calendar, so it is
broadcast explicitly. Customers and products grow with the data and are left to
adaptive execution, which broadcasts them when the runtime size is small and
otherwise sort-merge joins with skewed partitions split (one product sits on a
tenth of all lines, one customer places a large share of orders). It can only
split a join whose sides aren't aggregated on the join key in the same stage, so
``with_written_dimensions`` writes the dimensions before lines are joined to them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import (DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, date_key,
                                       parse_iso_date, sunday_week)
from salesmart.functions.numbers import unit_price_from_total
from salesmart.functions.text import fits, trim_spaces
from salesmart.operators.first_wins import first_per_key
from salesmart.operators.keys import next_key, with_surrogate_key
from salesmart.sources.tables import RawFeeds

CATEGORY_DESCRIPTION = "Categoría importada desde staging"
PRODUCT_STATUS = "Activo"
DEFAULT_SEGMENT = "General"
BATCH = "batch_id"
SINGLE_BATCH = "all"
# Batch id given to rows published by earlier runs; sorts before every real batch id.
EARLIER = ""

# Reasons a validated line does not reach the fact, in the order they are judged.
FACT_REASONS = ["no_header", "bad_date", "outside_calendar", "unknown_customer",
                "unknown_product", "no_category"]


@dataclass(frozen=True)
class Calendar:
    start: dt.date = DEFAULT_CALENDAR_START
    end: dt.date = DEFAULT_CALENDAR_END

    def contains(self, col: Column) -> Column:
        return col.between(F.lit(self.start), F.lit(self.end))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


def with_batch(df: DataFrame, batch: Column | None = None) -> DataFrame:
    """Tag rows with a batch id (a single constant batch when none is given)."""
    if BATCH in df.columns and batch is None:
        return df
    return df.withColumn(BATCH, (batch if batch is not None else F.lit(SINGLE_BATCH)).cast("string"))


def arrival_batch(received_at: str = "received_at") -> Column:
    """The day-by-day batch id: the calendar date of arrival as yyyy-MM-dd."""
    return F.date_format(F.col(received_at), "yyyy-MM-dd")


def dim_date(spark: SparkSession, calendar: Calendar = Calendar()) -> DataFrame:
    """One row per calendar day with its year, month, quarter, week and names.

    Weeks start on Sunday (weekday 1) and week 1 holds 1 January; Saturday and
    Sunday are weekend days. The day count is fixed by the calendar, so the
    sequence is generated in one small task.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(calendar.start),
                                                      F.lit(calendar.end))).alias("date"))
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("weekday"),
        F.date_format(d, "EEEE").alias("day_name"),
        sunday_week(d).alias("week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def _new_keys(rows: DataFrame, key: str, existing: DataFrame | None) -> DataFrame:
    return with_surrogate_key(rows, key, next_key(existing, key))


def category_groups(products_v: DataFrame) -> DataFrame:
    """One row per category group (lower-cased trimmed name) with the batch it
    first appears in and the smallest trimmed spelling within that batch."""
    products_v = with_batch(products_v)
    trimmed = trim_spaces(F.col("category"))
    spellings = (products_v.select(trimmed.alias("spelling"), BATCH)
                 .filter(F.col("spelling") != "")
                 .select(F.lower("spelling").alias("category_lc"), BATCH, "spelling"))
    first = F.min(F.struct(F.col(BATCH), F.col("spelling"))).alias("_f")
    return (spellings.groupBy("category_lc").agg(first)
            .select("category_lc", F.col("_f.spelling").alias("name"), F.col(f"_f.{BATCH}").alias(BATCH)))


def dim_category(products_v: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New category rows: spellings that differ only in case or outer spaces are
    one category, named by the smallest trimmed spelling in code-point order."""
    groups = category_groups(products_v)
    if existing is not None:
        groups = groups.join(existing.select(F.lower("name").alias("category_lc")), "category_lc",
                             "left_anti")
    rows = groups.select("name", F.lit(CATEGORY_DESCRIPTION).alias("description"), BATCH)
    return _new_keys(rows, "category_key", existing)


def _full_name() -> Column:
    return F.concat(trim_spaces(F.col("first_name")), F.lit(" "), trim_spaces(F.col("last_name")))


def customer_fits() -> Column:
    """Whether a validated customer fits the dimension's column widths."""
    return (fits(_full_name(), 200) & fits(F.col("email"), 200) & fits(F.col("phone"), 100) & fits(F.col("city"), 100)
            & fits(F.col("country"), 100) & fits(F.col("segment"), 50))


def customer_candidates(customers_v: DataFrame) -> DataFrame:
    """Validated customers shaped as dimension rows, with an ``insertable`` flag
    for the dimension's column widths."""
    segment = F.coalesce(F.col("segment"), F.lit(DEFAULT_SEGMENT))
    return with_batch(customers_v).select(
        "customer_id", _full_name().alias("full_name"), "email", "phone", "city", "country",
        segment.alias("segment"), "received_at", "source_file", "line_no", BATCH, customer_fits().alias("insertable"))


DIM_CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "phone", "city", "country",
                        "segment", "active"]


def dim_customer(customers_v: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New customer rows, one per id, from the id's first insertable row."""
    rows = customer_candidates(customers_v).filter("insertable").drop("insertable")
    if existing is not None:
        rows = rows.join(existing.select("customer_id"), "customer_id", "left_anti")
    first = first_per_key(rows, ["customer_id"]).withColumn("active", F.lit(True))
    return _new_keys(first.select(*DIM_CUSTOMER_COLUMNS, BATCH), "customer_key", existing)


def product_fits() -> Column:
    """Whether a validated product fits the dimension's column widths."""
    return fits(trim_spaces(F.col("product_name")), 200) & fits(trim_spaces(F.col("category")), 100)


def product_candidates(products_v: DataFrame) -> DataFrame:
    """Validated products shaped as dimension rows, with an ``insertable`` flag."""
    return with_batch(products_v).select(
        "product_id", trim_spaces(F.col("product_name")).alias("name"),
        trim_spaces(F.col("category")).alias("category"), "price",
        "received_at", "source_file", "line_no", BATCH, product_fits().alias("insertable"))


DIM_PRODUCT_COLUMNS = ["product_id", "name", "category", "price", "status"]


def dim_product(products_v: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New product rows, one per id, from the id's first insertable row; stock is
    not kept."""
    rows = product_candidates(products_v).filter("insertable").drop("insertable")
    if existing is not None:
        rows = rows.join(existing.select("product_id"), "product_id", "left_anti")
    first = first_per_key(rows, ["product_id"]).withColumn("status", F.lit(PRODUCT_STATUS))
    return _new_keys(first.select(*DIM_PRODUCT_COLUMNS, BATCH), "product_key", existing)


def order_headers(orders_v: DataFrame) -> DataFrame:
    """The first validated header of every order within each batch, in source order."""
    return first_per_key(with_batch(orders_v), ["order_id", BATCH]).select(
        "order_id", BATCH, "customer_id", "order_date", "status",
        F.col("received_at").alias("header_received_at"))


def _as_of(df: DataFrame, *cols: str, batch_alias: str) -> DataFrame:
    return df.select(*cols, F.col(BATCH).alias(batch_alias))


def classify_lines(lines_v: DataFrame, headers: DataFrame, customers: DataFrame,
                   products: DataFrame, categories: DataFrame, calendar: Calendar = Calendar(),
                   loaded_pairs: DataFrame | None = None, many_batches: bool = False) -> DataFrame:
    """Every validated line with its fact columns and its ``outcome``.

    ``customers``, ``products`` and ``categories`` are the full dimensions
    (earlier rows with batch id '' and this run's rows with their batch).
    Without ``many_batches`` all headers and lines are of one batch.
    ``outcome`` is 'fact', 'skipped' (its pair is already in the fact) or
    'rejected', in which case ``reason`` says why.
    """
    lines_v, batch = with_batch(lines_v), F.col(BATCH)
    cust = _as_of(customers, "customer_id", batch_alias="customer_batch")
    heads = headers.join(cust, "customer_id", "left").select("order_id", BATCH, F.struct(
        "customer_id", "status", parse_iso_date(F.col("order_date")).alias("sale_date"), "customer_batch").alias("header"))
    if many_batches:
        # Lines then meet their header by order alone, which leaves all lines of an order and product together.
        heads = heads.groupBy("order_id").agg(F.map_from_entries(F.collect_list(F.struct(BATCH, "header"))).alias("headers"))
        header = F.try_element_at("headers", batch)
    else:
        heads, header = heads.drop(BATCH), F.col("header")
    cats = categories.select(F.lower("name").alias("category_lc"), F.col("name").alias("category_name"),
                             F.col(BATCH).alias("category_batch"))
    prods = (products.select("product_id", F.lower("category").alias("category_lc"),
                             F.col(BATCH).alias("product_batch"))
             .join(cats, "category_lc", "left").drop("category_lc"))
    product_reason = (F.when(F.col("product_batch").isNull() | (F.col("product_batch") > batch), F.lit("unknown_product"))
                      .when(F.col("category_name").isNull() | (F.col("category_batch") > batch), F.lit("no_category")))
    # Orders come last: what is grouped by product above is then dealt anew, and a frequent product stays split.
    lines = (lines_v.join(prods, "product_id", "left").withColumn("product_reason", product_reason)
             .drop("product_batch", "category_batch").withColumn("_loaded", F.lit(False)))
    if loaded_pairs is not None:
        # Pairs in the fact travel with the lines as rows of their own, so that lines are dealt by order only once.
        loaded = loaded_pairs.select("order_id", "product_id", F.lit(True).alias("_loaded"))
        lines = lines.unionByName(loaded, allowMissingColumns=True)
    joined = lines.join(heads, "order_id", "left").withColumn("header", header)
    reason = (F.when(F.col("header").isNull(), F.lit("no_header"))
               .when(F.col("header.sale_date").isNull(), F.lit("bad_date"))
               .when(~calendar.contains(F.col("header.sale_date")), F.lit("outside_calendar"))
               .when(F.col("header.customer_batch").isNull() | (F.col("header.customer_batch") > batch),
                     F.lit("unknown_customer"))
               .otherwise(F.col("product_reason")))
    unit_price = F.coalesce(F.col("unit_price"),
                            unit_price_from_total(F.col("total_price"), F.col("quantity")))
    classified = joined.select(
        "order_id",
        F.col("header.customer_id").alias("customer_id"),
        "product_id",
        date_key(F.col("header.sale_date")).alias("date_key"),
        F.col("category_name").alias("category"),
        "quantity",
        unit_price.alias("unit_price"),
        F.col("total_price").alias("line_total"),
        F.col("header.status").alias("status"),
        "source_file",
        "line_no",
        "received_at",
        BATCH,
        reason.alias("reason"),
        "_loaded",
    )
    skipped = F.lit(False)
    if many_batches or loaded_pairs is not None:
        # The earliest batch that enters the pair; pairs in the fact come before all batches.
        entered = F.when(F.col("_loaded"), F.lit(EARLIER)).when(F.col("reason").isNull(), batch)
        pair = Window.partitionBy("order_id", "product_id")
        classified = classified.withColumn("_entered", F.min(entered).over(pair)).filter(~F.col("_loaded"))
        skipped = F.coalesce(batch > F.col("_entered"), F.lit(False))
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
                .when(skipped, F.lit("skipped")).otherwise(F.lit("fact")))
    return classified.withColumn("outcome", outcome).drop("_loaded", "_entered")


FACT_COLUMNS = ["order_id", "customer_id", "product_id", "date_key", "category", "quantity",
                "unit_price", "line_total", "status", "source_file", "line_no"]


def fact_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == "fact").select(*FACT_COLUMNS, BATCH)


def fact_sales(classified: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Accepted lines with a unique fact key; repeated lines all enter."""
    return with_surrogate_key(fact_rows(classified), "fact_key", next_key(existing, "fact_key"))


def fact_rejections(classified: DataFrame) -> DataFrame:
    """Validated lines left out of the fact, with the first reason."""
    return (classified.filter(F.col("outcome") == "rejected")
                      .select("order_id", "product_id", "source_file", "line_no", "reason"))


@dataclass(frozen=True)
class Star:
    """The star schema of one load as lazily computed DataFrames."""

    dim_date: DataFrame
    dim_category: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    classified: DataFrame
    existing_fact: DataFrame | None = field(default=None)

    @property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self.classified, self.existing_fact).drop(BATCH)

    @property
    def facts(self) -> DataFrame:
        """Fact rows without the surrogate key, for aggregations."""
        return fact_rows(self.classified).drop(BATCH)

    @property
    def fact_rejections(self) -> DataFrame:
        return fact_rejections(self.classified)


def all_rows(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """Published rows (as the earliest batch) together with this run's new rows."""
    if existing is None:
        return new
    return existing.withColumn(BATCH, F.lit(EARLIER)).select(*new.columns).unionByName(new)


def build_star(spark: SparkSession, validated: RawFeeds, calendar: Calendar = Calendar(),
               existing: dict[str, DataFrame] | None = None, many_batches: bool = False) -> Star:
    """Build the star's new rows from validated feeds.

    ``existing`` holds the published dim_category, dim_customer, dim_product and
    fact_sales tables of earlier runs (absent for an empty warehouse); the
    returned dimensions contain only new rows.
    """
    existing = existing or {}
    categories = dim_category(validated.products, existing.get("dim_category"))
    customers = dim_customer(validated.customers, existing.get("dim_customer"))
    products = dim_product(validated.products, existing.get("dim_product"))
    fact = existing.get("fact_sales")
    classified = classify_lines(
        validated.order_lines, order_headers(validated.orders),
        all_rows(existing.get("dim_customer"), customers), all_rows(existing.get("dim_product"), products),
        all_rows(existing.get("dim_category"), categories), calendar,
        loaded_pairs=fact, many_batches=many_batches)
    return Star(dim_date(spark, calendar), categories, customers, products, classified, fact)


def with_written_dimensions(star: Star, validated: RawFeeds, path: str, calendar: Calendar = Calendar()) -> Star:
    """The star of an empty warehouse with its dimensions written below ``path`` and lines joined to those."""
    spark, dims = star.dim_date.sparkSession, {}
    for name in ("dim_category", "dim_customer", "dim_product"):
        new = getattr(star, name)
        new.write.parquet(f"{path}/{name}")
        dims[name] = spark.read.schema(new.schema).parquet(f"{path}/{name}")
    classified = classify_lines(validated.order_lines, order_headers(validated.orders), dims["dim_customer"],
                                dims["dim_product"], dims["dim_category"], calendar)
    return replace(star, classified=classified, **dims)
