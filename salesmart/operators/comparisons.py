"""Reports that relate rows to each other: change history, baskets, and store against fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_iso_date
from salesmart.operators.first_wins import SOURCE_ORDER
from salesmart.operators.star import customer_candidates
from salesmart.session import deal

CONTACT_COLUMNS = ["city", "email", "phone"]


def customer_changes(customers_v: DataFrame) -> DataFrame:
    """Each later customer row that changes city, email or phone against the row before it.

    Only rows that fit the customer dimension count. Values are compared exactly; a change
    back to an earlier value is a change. ``valid_until`` is the time of the next change.
    """
    by_customer = Window.partitionBy("customer_id")
    rows = customer_candidates(customers_v).filter("insertable").select("customer_id", *CONTACT_COLUMNS, *SOURCE_ORDER)
    before = F.lag(F.struct(*CONTACT_COLUMNS)).over(by_customer.orderBy(*SOURCE_ORDER))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in CONTACT_COLUMNS]))
    changes = (rows.withColumn("before", before).filter("before IS NOT NULL")
               .withColumn("changed", changed).filter(F.size("changed") > 0))
    until = F.lead("received_at").over(by_customer.orderBy(*SOURCE_ORDER))
    return changes.select(
        "customer_id", F.col("received_at").alias("changed_at"), until.alias("valid_until"), "changed",
        *[F.col(f"before.{c}").alias(f"old_{c}") for c in CONTACT_COLUMNS], *CONTACT_COLUMNS, "source_file", "line_no")


def customer_history(dim_customer: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of a customer's contact data with its period: known from one date until before another.

    Version 1 is the dimension's row and is known from the start; each of the ``customer_changes``
    gives the next. A version that was replaced on its first day has an empty period.
    """
    known_from = F.to_date("changed_at").alias("known_from")
    order = ["changed_at", "source_file", "line_no"]
    first = dim_customer.select("customer_id", *CONTACT_COLUMNS, F.lit(None).cast("date").alias("known_from"),
                                F.struct(*[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in order]).alias("place"))
    later = changes.select("customer_id", *CONTACT_COLUMNS, known_from, F.struct(*order).alias("place"))
    by_customer = Window.partitionBy("customer_id").orderBy("place")
    return first.unionByName(later).select(
        "customer_id", F.row_number().over(by_customer).alias("version"), *CONTACT_COLUMNS, "known_from",
        F.lead("known_from").over(by_customer).alias("known_until"))


def sales_with_contacts(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Every fact row with its customer's contact data as known on the sale date.

    Pass a written ``history``, so that the sales of a frequent customer can be split over tasks.
    """
    date = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    known = ((F.col("known_from").isNull() | (F.col("known_from") <= F.col("sale_date")))
             & (F.col("known_until").isNull() | (F.col("known_until") > F.col("sale_date"))))
    return facts.withColumn("sale_date", date).join(history, "customer_id").filter(known).select(
        "order_id", "product_id", "customer_id", "sale_date", "version", *CONTACT_COLUMNS, "line_total", "source_file", "line_no")


def revenue_restatement(facts: DataFrame, orders_v: DataFrame) -> DataFrame:
    """Revenue per month and status as loaded, and as it would be with each order's last readable header.

    Customers and amounts stay as the fact has them, so both sides have the same totals.
    """
    amount = "decimal(22,2)"
    last = orders_v.filter(parse_iso_date(F.col("order_date")).isNotNull()).groupBy("order_id").agg(
        F.max_by(F.struct(F.substring("order_date", 1, 7).alias("month"), "status"), F.struct(*SOURCE_ORDER)).alias("restated"))
    month = F.format_string("%04d-%02d", F.expr("date_key div 10000"), F.expr("date_key div 100 % 100"))
    orders = facts.groupBy("order_id", F.struct(month.alias("month"), "status").alias("loaded")).agg(
        F.count("*").alias("lines"), F.sum("line_total").cast(amount).alias("revenue")).join(last, "order_id")
    sides = orders.select("lines", "revenue", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), f"{side}.month", f"{side}.status") for side in ("loaded", "restated")])))
    total = lambda side, c, to: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(c))), F.lit(0)).cast(to).alias(f"{side}_{c}")
    return sides.groupBy("month", "status").agg(*[
        total(side, c, to) for c, to in (("lines", "bigint"), ("revenue", amount)) for side in ("loaded", "restated")])


def baskets(facts: DataFrame) -> DataFrame:
    """The distinct products of every order."""
    return facts.select("order_id", "product_id").distinct()


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often than chance they do.

    Pass written baskets, since they are read several times. Pairs are made within an order only,
    which has few products, and are counted before the shuffle. Since most pairs are rare, a task
    has to hold nearly all that it makes, so the orders of a task are bounded.
    """
    dealt = deal(baskets, baskets.count(), "order_id")
    pairs = (dealt.select("order_id", F.col("product_id").alias("product_a"))
             .join(dealt.select("order_id", F.col("product_id").alias("product_b")), "order_id")
             .filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders")))
    products = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    total = baskets.select(F.count_distinct("order_id")).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(products.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def store_warehouse_differences(store_lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Orders and products that only the store or only the fact has, or whose units or amounts differ.

    Pass written ``store_lines``, since they are counted first; the fact has about as many rows.
    """
    n = store_lines.count()

    def sums(rows: DataFrame, side: str) -> DataFrame:
        return deal(rows, n, "order_id", "product_id").groupBy("order_id", "product_id").agg(
            F.sum("quantity").alias(f"{side}_units"), F.sum("line_total").cast("decimal(22,2)").alias(f"{side}_amount"))

    both = sums(store_lines, "store").join(sums(facts, "fact"), ["order_id", "product_id"], "full")
    difference = (F.when(F.col("fact_units").isNull(), F.lit("store_only"))
                  .when(F.col("store_units").isNull(), F.lit("fact_only"))
                  .when((F.col("store_units") != F.col("fact_units")) | (F.col("store_amount") != F.col("fact_amount")),
                        F.lit("values")))
    return both.withColumn("difference", difference).filter("difference IS NOT NULL").select(
        "order_id", "product_id", "difference", "store_units", "fact_units", "store_amount", "fact_amount")
