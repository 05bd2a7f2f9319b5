"""KPI queries over the sales fact.

Every count and average is per fact row (order line) unless a query counts
orders or customers explicitly. Queries that need customer or product
attributes aggregate the fact by customer_id or product_id first and join the
dimension afterwards: the join then sees one row per customer or product, so a
hot key costs one row instead of a tenth of the fact. The date dimension is
bounded by its calendar and broadcast. Top-N results sort with a total order
(measure, then the grouping columns) so ties are stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

REVENUE = DecimalType(22, 2)
WEEKEND = "Fin de Semana"
WEEKDAY = "Día Laboral"


def _revenue(col: str = "line_total") -> Column:
    return F.sum(col).cast(REVENUE).alias("revenue")


def _lines() -> Column:
    return F.count(F.lit(1)).alias("lines")


def _units() -> Column:
    return F.sum("quantity").cast("bigint").alias("units")


def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def _dated(facts: DataFrame, dim_date: DataFrame, *cols: str) -> DataFrame:
    """Fact rows with the named calendar attributes of their sale date."""
    dates = dim_date.select("date_key", *cols)
    return facts.join(F.broadcast(dates), "date_key")


def kpi_summary(facts: DataFrame) -> DataFrame:
    """One row of headline figures; zeros on an empty fact."""
    agg = facts.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
        F.sum("line_total").alias("_revenue"),
        F.sum("quantity").alias("_units"),
    )
    return agg.select(
        F.col("lines").cast("bigint"),
        F.col("customers").cast("bigint"),
        F.col("products").cast("bigint"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(REVENUE).alias("revenue"),
        F.coalesce(_ratio("_revenue", "lines"), F.lit(0.0)).alias("avg_line"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("units"),
    )


def sales_by_month(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines and revenue per calendar month, labelled like 'January 2024'."""
    out = (_dated(facts, dim_date, "year", "month", "month_name")
           .groupBy("year", "month", "month_name").agg(_lines(), _revenue()))
    return (out.select("year", "month", "month_name", "lines", "revenue",
                       F.concat_ws(" ", "month_name", F.col("year").cast("string")).alias("period"))
               .orderBy("year", "month"))


def sales_by_category(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("category").agg(_lines(), _revenue())
    return (out.withColumn("avg_line", _ratio("revenue", "lines"))
               .orderBy(F.desc("revenue"), F.asc("category")))


def _per_customer(facts: DataFrame) -> DataFrame:
    return facts.groupBy("customer_id").agg(_lines(), _revenue())


def top_customers(facts: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The k (name, country) groups with the most revenue."""
    names = dim_customer.select("customer_id", F.col("full_name").alias("customer"), "country")
    out = (_per_customer(facts).join(names, "customer_id")
           .groupBy("customer", "country")
           .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast(REVENUE).alias("revenue")))
    return out.orderBy(F.desc("revenue"), "customer", "country").limit(k)


def top_customers_by_segment(facts: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """One overall top k of (name, country, segment) groups by revenue."""
    names = dim_customer.select("customer_id", F.col("full_name").alias("customer"), "country",
                                "segment")
    out = (_per_customer(facts).join(names, "customer_id")
           .groupBy("customer", "country", "segment")
           .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast(REVENUE).alias("revenue")))
    return out.orderBy(F.desc("revenue"), "customer", "country", "segment").limit(k)


def sales_by_quarter(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines and revenue per calendar quarter, labelled like 'Q1 2024'."""
    out = _dated(facts, dim_date, "year", "quarter").groupBy("year", "quarter").agg(_lines(), _revenue())
    return (out.withColumn("period", F.format_string("Q%d %d", F.col("quarter"), F.col("year")))
               .orderBy("year", "quarter"))


def _per_product(facts: DataFrame) -> DataFrame:
    return facts.groupBy("product_id").agg(_units(), _revenue())


def top_products(facts: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The k (name, category) groups that sold the most units."""
    names = dim_product.select("product_id", F.col("name").alias("product"), "category")
    out = (_per_product(facts).join(names, "product_id")
           .groupBy("product", "category")
           .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(REVENUE).alias("revenue")))
    return out.orderBy(F.desc("units"), "product", "category").limit(k)


def top_products_with_price(facts: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The k (name, category, list price) groups that sold the most units."""
    names = dim_product.select("product_id", F.col("name").alias("product"), "category", "price")
    out = (_per_product(facts).join(names, "product_id")
           .groupBy("product", "category", "price")
           .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(REVENUE).alias("revenue")))
    return out.orderBy(F.desc("units"), "product", "category", "price").limit(k)


def sales_by_day_type(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines and revenue on weekend days against weekdays."""
    day_type = F.when(F.col("is_weekend"), F.lit(WEEKEND)).otherwise(F.lit(WEEKDAY))
    return (_dated(facts, dim_date, "is_weekend").groupBy(day_type.alias("day_type"))
            .agg(_lines(), _revenue()))


def sales_by_weekday(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines, units and revenue per day of the week, Sunday (1) to Saturday (7)."""
    out = (_dated(facts, dim_date, "weekday", "day_name").groupBy("weekday", "day_name")
           .agg(_lines(), _units(), _revenue()))
    return out.orderBy("weekday")


def monthly_kpis(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    out = (_dated(facts, dim_date, "year", "month", "month_name")
           .groupBy("year", "month", "month_name").agg(_lines(), _units(), _revenue()))
    return out.withColumn("avg_line", _ratio("revenue", "lines")).orderBy("year", "month")


def category_kpis(facts: DataFrame) -> DataFrame:
    """Lines, units, revenue and the plain mean unit price per category."""
    out = facts.groupBy("category").agg(
        _lines(), _units(), _revenue(),
        F.sum("unit_price").alias("_unit_sum"), F.count("unit_price").alias("_unit_n"))
    return (out.select("category", "lines", "units", "revenue",
                       _ratio("_unit_sum", "_unit_n").alias("avg_unit_price"))
               .orderBy(F.desc("revenue"), "category"))


def quarterly_kpis(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    out = _dated(facts, dim_date, "year", "quarter").groupBy("year", "quarter").agg(_revenue(), _units())
    return out.orderBy("year", "quarter")


def _customer_groups(facts: DataFrame, dim_customer: DataFrame, attribute: str) -> DataFrame:
    attrs = dim_customer.select("customer_id", attribute)
    return (_per_customer(facts).join(attrs, "customer_id")
            .groupBy(attribute)
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("revenue").cast(REVENUE).alias("revenue"))
            .orderBy(F.desc("revenue"), attribute))


def sales_by_country(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers with sales, lines and revenue per customer country (exact text)."""
    return _customer_groups(facts, dim_customer, "country")


def sales_by_segment(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers with sales, lines and revenue per market segment (exact text)."""
    return _customer_groups(facts, dim_customer, "segment")


def order_status_summary(facts: DataFrame) -> DataFrame:
    """Orders, lines and revenue per header status (exact text)."""
    out = facts.groupBy("status").agg(F.count_distinct("order_id").alias("orders"), _lines(), _revenue())
    return out.orderBy(F.desc("revenue"), "status")


def monthly_order_value(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct orders and revenue per order per month."""
    out = (_dated(facts, dim_date, "year", "month").groupBy("year", "month")
           .agg(F.count_distinct("order_id").alias("orders"), _revenue()))
    return out.withColumn("avg_order_value", _ratio("revenue", "orders")).orderBy("year", "month")


def _monthly_revenue(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    return (_dated(facts, dim_date, "year", "month").groupBy("year", "month").agg(_revenue())
            .withColumn("month_index", F.col("year") * 12 + F.col("month") - 1))


def monthly_revenue_growth(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue against the calendar month just before (null when it had no sales)."""
    monthly = _monthly_revenue(facts, dim_date)
    previous = monthly.select((F.col("month_index") + 1).alias("month_index"),
                              F.col("revenue").alias("prev_revenue"))
    out = monthly.join(previous, "month_index", "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")).cast("double")
                    / F.col("prev_revenue").cast("double"))
    return (out.select("year", "month", "revenue", "prev_revenue", growth.alias("growth"))
               .orderBy("year", "month"))


def customer_cohorts(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Active customers and revenue by first-purchase month and months since.

    The fact is first reduced to one row per (customer, month); the cohort is
    the minimum month of a customer over those rows, a group bounded by the
    number of calendar months.
    """
    monthly = (_dated(facts, dim_date, "year", "month")
               .groupBy("customer_id", "year", "month").agg(_revenue())
               .withColumn("month_index", F.col("year") * 12 + F.col("month")))
    cohort_index = F.min("month_index").over(Window.partitionBy("customer_id"))
    with_cohort = monthly.withColumn("cohort_index", cohort_index)
    cohort = F.format_string("%04d-%02d", F.floor((F.col("cohort_index") - 1) / 12).cast("int"),
                             (F.pmod(F.col("cohort_index") - 1, F.lit(12)) + 1).cast("int"))
    return (with_cohort.groupBy(cohort.alias("cohort"),
                                (F.col("month_index") - F.col("cohort_index")).cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(REVENUE).alias("revenue"))
            .orderBy("cohort", "months_since"))


def customer_rfm(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer with sales.

    Recency counts days back from the latest sale date of all customers. The
    per-customer rows are checkpointed first (one row per customer, far fewer
    than the fact), so that latest date and the output read them instead of
    each evaluating the fact again.
    """
    per = (_dated(facts, dim_date, "date").groupBy("customer_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("order_id").alias("orders"), _lines(), _revenue())).checkpoint()
    latest = per.select(F.max("last_date")).scalar()
    return per.select("customer_id", "first_date", "last_date",
                      F.datediff(latest, F.col("last_date")).cast("int").alias("recency_days"),
                      "orders", "lines", "revenue")


def top_customers_per_country(facts: DataFrame, dim_customer: DataFrame, k: int = 3,
                              salt_buckets: int = 256) -> DataFrame:
    """The k customers (by id) with the most revenue in each country.

    Ranking runs in two steps so that no country is ranked in a single task:
    first within (country, hash bucket of the customer), keeping k per bucket,
    then within the country over at most k × buckets candidates.
    """
    attrs = dim_customer.select("customer_id", "full_name", "country")
    per = _per_customer(facts).join(attrs, "customer_id").select(
        "country", "customer_id", "full_name", "revenue",
        F.pmod(F.xxhash64("customer_id"), F.lit(salt_buckets)).alias("_bucket"))
    order = [F.desc("revenue"), F.asc("customer_id")]
    local = per.withColumn("_r", F.row_number().over(
        Window.partitionBy("country", "_bucket").orderBy(*order))).filter(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("country").orderBy(*order))).filter(F.col("rank") <= k)
    return (ranked.select("country", F.col("rank").cast("int"), "customer_id", "full_name", "revenue")
                  .orderBy("country", "rank"))


def category_share_by_month(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each category's share of its month's revenue."""
    per = _dated(facts, dim_date, "year", "month").groupBy("year", "month", "category").agg(_revenue())
    total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return (per.withColumn("share", share)
               .orderBy("year", "month", F.desc("revenue"), "category"))


def product_price_realization(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """List price against the realised price (revenue per unit) per product."""
    prices = dim_product.select("product_id", F.col("price").alias("list_price"))
    out = _per_product(facts).join(prices, "product_id")
    realized = _ratio("revenue", "units")
    discount = F.when(F.col("list_price") != 0,
                      F.lit(1.0) - F.col("realized_price") / F.col("list_price").cast("double"))
    return (out.select("product_id", "list_price", "units", "revenue", realized.alias("realized_price"))
               .withColumn("discount", discount))


def weekly_sales(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines and revenue per Sunday-start week of the year."""
    out = _dated(facts, dim_date, "year", "week").groupBy("year", "week").agg(_lines(), _revenue())
    return out.orderBy("year", "week")


def rolling_revenue_28d(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily revenue and the trailing 28-day revenue and line count.

    Every day from the first to the last sale date appears, with zeros on days
    without sales. The window runs over one row per day, bounded by the calendar.
    """
    daily = (_dated(facts, dim_date, "date").groupBy("date")
             .agg(F.sum("line_total").alias("_day_revenue"), F.count(F.lit(1)).alias("_day_lines")))
    filled = dim_date.select("date").join(daily, "date", "left").select(
        "date",
        F.coalesce("_day_revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
        F.coalesce("_day_lines", F.lit(0)).cast("bigint").alias("_day_lines"),
        F.unix_date("date").alias("_day"))
    window = Window.orderBy("_day").rangeBetween(-27, 0)
    # Lines sold on or before / on or after each day: both positive between the
    # first and the last sale date, so the calendar is trimmed in the same pass.
    before = F.sum("_day_lines").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0))
    after = F.sum("_day_lines").over(Window.orderBy("_day").rowsBetween(0, Window.unboundedFollowing))
    return (filled.select("date", "revenue",
                          F.sum("revenue").over(window).cast(REVENUE).alias("revenue_28d"),
                          F.sum("_day_lines").over(window).cast("bigint").alias("lines_28d"),
                          before.alias("_before"), after.alias("_after"))
                  .filter((F.col("_before") > 0) & (F.col("_after") > 0))
                  .drop("_before", "_after")
                  .orderBy("date"))


def approx_distinct_customers_by_month(facts: DataFrame, dim_date: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month.

    With a relative standard deviation of 1%, a 5% error is five standard
    deviations away; small months are counted exactly by the sparse sketch.
    """
    out = (_dated(facts, dim_date, "year", "month").groupBy("year", "month")
           .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")))
    return out.orderBy("year", "month")


def approx_line_total_quantiles(facts: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts per category from a
    mergeable quantile summary (rank error at most 1/accuracy)."""
    q = F.percentile_approx(F.col("line_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = facts.groupBy("category").agg(_lines(), q.alias("_q"))
    return out.select("category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99")).orderBy("category")


def frequent_products(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of fact lines, with their share.

    One aggregation pass (map-side combined) gives exact per-product counts,
    checkpointed once (one row per product); the total is the sum of those
    counts, so the shares are exact and the fact is evaluated only once.
    """
    per = facts.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = per.select(F.sum("_n")).scalar()
    share = (F.col("_n").cast("double") / total.cast("double"))
    return per.select("product_id", share.alias("share")).filter(F.col("share") >= min_share)


def stock_value_by_category(store_products: DataFrame) -> DataFrame:
    """Products, units in stock and stock value per store category."""
    out = store_products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("stock").cast("bigint").alias("stock_units"),
        F.sum(F.col("price") * F.col("stock")).cast(REVENUE).alias("stock_value"))
    return out.orderBy(F.desc("stock_value"), "category")


def annual_report(facts: DataFrame, dim_customer: DataFrame, year: int) -> DataFrame:
    """Sales of ``year`` against the year before by quarter, category and country, with every subtotal.

    Null stands for all quarters, categories or countries. The fact is summed per customer first,
    so the subtotals are made of far fewer rows. ``growth`` is null where the year before had no revenue.
    """
    sold, quarter = F.expr("date_key div 10000"), F.expr("cast((date_key div 100 % 100 + 2) div 3 as int)")
    rows = (facts.filter(sold.between(year - 1, year))
            .groupBy("customer_id", "category", quarter.alias("quarter"), (sold == year).alias("now"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("line_total").cast(REVENUE).alias("amount")))
    cube = rows.join(dim_customer.select("customer_id", "country"), "customer_id").cube("quarter", "category", "country")
    of = lambda value, now=True: F.when(F.col("now") == now, F.col(value))
    revenue = lambda now: F.coalesce(F.sum(of("amount", now)), F.lit(0)).cast(REVENUE)
    out = cube.agg(F.coalesce(F.sum(of("n")), F.lit(0)).cast("bigint").alias("lines"),
                   F.count_distinct(of("customer_id")).alias("customers"),
                   revenue(True).alias("revenue"), revenue(False).alias("revenue_before"))
    return out.withColumn("growth", _ratio("revenue", "revenue_before") - 1)


def units_per_day(facts: DataFrame) -> DataFrame:
    """Units sold per product and sale date."""
    return facts.groupBy("product_id", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("date")).agg(_units())


def stock_runout(sold: DataFrame, dim_product: DataFrame, products_v: DataFrame, days: int = 90) -> DataFrame:
    """What is left of each product's last stock count after later sales, and for how many days.

    ``sold`` is the result of ``units_per_day``; pass it written, since it is read twice. The pace is
    that of the last ``days`` days up to the latest sale of any product. ``days_left`` is 0 without
    stock, and null for stock that didn't sell in that time.
    """
    last = F.max_by(F.struct("stock", F.to_date("received_at").alias("counted_on")), F.struct("received_at", "source_file", "line_no"))
    counts = (dim_product.select("product_id").join(products_v.groupBy("product_id").agg(last.alias("c")), "product_id")
              .select("product_id", "c.*"))
    recent = F.col("date") > F.date_sub(sold.select(F.max("date")).scalar(), days)
    after = F.col("date") > F.col("counted_on")
    units = counts.join(sold, "product_id", "left").groupBy("product_id", "counted_on", "stock").agg(
        F.coalesce(F.sum(F.when(after, F.col("units"))), F.lit(0)).cast("bigint").alias("sold_since"),
        (F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0)).cast("double") / days).alias("daily_units"))
    left = units.withColumn("remaining", F.col("stock") - F.col("sold_since"))
    return left.select("product_id", "counted_on", "stock", "sold_since", "remaining", "daily_units",
                       F.when(F.col("remaining") <= 0, F.lit(0.0)).otherwise(_ratio("remaining", "daily_units")).alias("days_left"))
