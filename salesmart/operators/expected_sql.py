"""DuckDB statements that state what the jobs return, over the raw tables.

Each constant is one SELECT over views named like the raw tables
(raw_customers, raw_products, raw_orders, raw_order_lines). They restate the
feed contracts, the first-wins rules and the star schema in plain SQL, written
for clarity rather than speed, and serve as an independent check of the Spark
jobs on small data.
"""

from __future__ import annotations

# White space stripped by the integer, money and category rules (see
# salesmart.functions.text.WHITESPACE_CLASS).
_WS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int(x: str, to: str = "BIGINT") -> str:
    s = _strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({s}, '^[+-]?[0-9]+', 0) AS {to}) END)")


def _money(x: str, precision: int) -> str:
    s = _strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DECIMAL({precision},2)) END)")


def _money_ok(x: str, precision: int) -> str:
    s = _strip(x)
    negative = f"(starts_with({s}, '-') AND regexp_matches(regexp_extract({s}, '^[+-]?([0-9.]*)', 1), '[1-9]'))"
    return f"({_money(x, precision)} IS NOT NULL AND NOT {negative})"


def _iso_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(TRY_STRPTIME({x}, '%Y-%m-%d') AS DATE) END)")


SOURCE_ORDER = "received_at, source_file, line_no"

VALIDATED = f"""
v_customers AS (
  SELECT * FROM (
    SELECT {_int('customer_id')} AS customer_id, first_name, last_name, email, phone, city,
           country, segment, source_file, line_no, received_at
    FROM raw_customers)
  WHERE customer_id > 0 AND length(first_name) >= 1 AND length(last_name) >= 1
    AND email IS NOT NULL AND phone IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
),
v_products AS (
  SELECT product_id, product_name, category, price, stock, source_file, line_no, received_at FROM (
    SELECT {_int('product_id')} AS product_id, product_name, category,
           {_money('price', 10)} AS price, {_money_ok('price', 10)} AS price_ok,
           {_int('stock', 'INTEGER')} AS stock, source_file, line_no, received_at
    FROM raw_products)
  WHERE product_id > 0 AND length(product_name) >= 1 AND category IS NOT NULL
    AND price_ok AND stock >= 0
),
v_orders AS (
  SELECT * FROM (
    SELECT {_int('order_id')} AS order_id, {_int('customer_id')} AS customer_id, order_date,
           status, source_file, line_no, received_at
    FROM raw_orders)
  WHERE order_id > 0 AND customer_id > 0 AND order_date IS NOT NULL AND status IS NOT NULL
),
v_order_lines AS (
  SELECT order_id, product_id, quantity, total_price, unit_price, source_file, line_no, received_at
  FROM (
    SELECT {_int('order_id')} AS order_id, {_int('product_id')} AS product_id,
           {_int('quantity', 'INTEGER')} AS quantity,
           {_money('total_price', 12)} AS total_price, {_money_ok('total_price', 12)} AS total_ok,
           {_money('unit_price', 10)} AS unit_price,
           (unit_price IS NULL OR {_money_ok('unit_price', 10)}) AS unit_ok,
           source_file, line_no, received_at
    FROM raw_order_lines)
  WHERE order_id > 0 AND product_id > 0 AND quantity > 0 AND total_ok AND unit_ok
)"""

STAR = VALIDATED + f""",
d_category AS (
  SELECT min(trim(category)) AS name, 'Categoría importada desde staging' AS description
  FROM v_products WHERE trim(category) <> '' GROUP BY lower(trim(category))
),
d_customer AS (
  SELECT customer_id, full_name, email, phone, city, country, segment, true AS active FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {SOURCE_ORDER}) AS rn FROM (
      SELECT customer_id, trim(first_name) || ' ' || trim(last_name) AS full_name, email, phone,
             city, country, coalesce(segment, 'General') AS segment, {SOURCE_ORDER}
      FROM v_customers)
    WHERE length(full_name) <= 200 AND length(email) <= 200 AND length(phone) <= 100
      AND length(city) <= 100 AND length(country) <= 100 AND length(segment) <= 50)
  WHERE rn = 1
),
d_product AS (
  SELECT product_id, name, category, price, 'Activo' AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {SOURCE_ORDER}) AS rn FROM (
      SELECT product_id, trim(product_name) AS name, trim(category) AS category, price,
             {SOURCE_ORDER}
      FROM v_products)
    WHERE length(name) <= 200 AND length(category) <= 100)
  WHERE rn = 1
),
d_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, year(d) AS year,
         month(d) AS month, strftime(d, '%B') AS month_name, quarter(d) AS quarter,
         day(d) AS day, dayofweek(d) + 1 AS weekday, strftime(d, '%A') AS day_name,
         CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS INTEGER) AS week,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
),
headers AS (
  SELECT order_id, customer_id, order_date, status, received_at AS header_received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {SOURCE_ORDER}) AS rn FROM v_orders)
  WHERE rn = 1
),
classified AS (
  SELECT l.order_id, h.customer_id, l.product_id,
         CAST(strftime({_iso_date('h.order_date')}, '%Y%m%d') AS INTEGER) AS date_key,
         c.name AS category, l.quantity,
         coalesce(l.unit_price, CAST(CAST((CAST(l.total_price * 100 AS BIGINT) * 2 + l.quantity) // (2 * l.quantity) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))) AS unit_price,
         l.total_price AS line_total, h.status, l.source_file, l.line_no, l.received_at,
         CASE WHEN h.order_id IS NULL THEN 'no_header'
              WHEN {_iso_date('h.order_date')} IS NULL THEN 'bad_date'
              WHEN {_iso_date('h.order_date')} NOT BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
                   THEN 'outside_calendar'
              WHEN dc.customer_id IS NULL THEN 'unknown_customer'
              WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN c.name IS NULL THEN 'no_category' END AS reason
  FROM v_order_lines l
  LEFT JOIN headers h ON h.order_id = l.order_id
  LEFT JOIN d_customer dc ON dc.customer_id = h.customer_id
  LEFT JOIN d_product p ON p.product_id = l.product_id
  LEFT JOIN d_category c ON lower(c.name) = lower(p.category)
),
facts AS (SELECT * FROM classified WHERE reason IS NULL)"""


def with_star(select: str) -> str:
    return f"WITH {STAR}\n{select}"


def with_validated(select: str) -> str:
    return f"WITH {VALIDATED}\n{select}"


VALIDATE_CUSTOMERS = with_validated("SELECT * FROM v_customers")
VALIDATE_PRODUCTS = with_validated("SELECT * FROM v_products")
VALIDATE_ORDERS = with_validated("SELECT * FROM v_orders")
VALIDATE_ORDER_LINES = with_validated("SELECT * FROM v_order_lines")

DIM_CATEGORY = with_star("SELECT name, description FROM d_category")
DIM_CUSTOMER = with_star("SELECT * FROM d_customer")
DIM_PRODUCT = with_star("SELECT * FROM d_product")
FACT_SALES = with_star(
    "SELECT order_id, customer_id, product_id, date_key, category, quantity, unit_price, "
    "line_total, status, source_file, line_no FROM facts")
FACT_REJECTIONS = with_star(
    "SELECT order_id, product_id, source_file, line_no, reason FROM classified WHERE reason IS NOT NULL")

_REV = "CAST(sum(line_total) AS DECIMAL(22,2))"

KPI_SUMMARY = with_star(f"""
SELECT count(*) AS lines, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products, CAST(coalesce(sum(line_total), 0) AS DECIMAL(22,2)) AS revenue,
       coalesce(CAST(sum(line_total) AS DOUBLE) / nullif(count(*), 0), 0) AS avg_line,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM facts""")

SALES_BY_MONTH = with_star(f"""
SELECT d.year, d.month, d.month_name, count(*) AS lines, {_REV} AS revenue,
       d.month_name || ' ' || CAST(d.year AS VARCHAR) AS period
FROM facts f JOIN d_date d USING (date_key)
GROUP BY d.year, d.month, d.month_name ORDER BY d.year, d.month""")

SALES_BY_CATEGORY = with_star(f"""
SELECT category, count(*) AS lines, {_REV} AS revenue,
       CAST(sum(line_total) AS DOUBLE) / count(*) AS avg_line
FROM facts GROUP BY category ORDER BY revenue DESC, category""")

TOP_CUSTOMERS = with_star(f"""
SELECT c.full_name AS customer, c.country, count(*) AS lines, {_REV} AS revenue
FROM facts f JOIN d_customer c USING (customer_id)
GROUP BY c.full_name, c.country ORDER BY revenue DESC, customer, country LIMIT 10""")

SALES_BY_QUARTER = with_star(f"""
SELECT d.year, d.quarter, count(*) AS lines, {_REV} AS revenue,
       'Q' || CAST(d.quarter AS VARCHAR) || ' ' || CAST(d.year AS VARCHAR) AS period
FROM facts f JOIN d_date d USING (date_key)
GROUP BY d.year, d.quarter ORDER BY d.year, d.quarter""")

TOP_PRODUCTS = with_star(f"""
SELECT p.name AS product, p.category, CAST(sum(quantity) AS BIGINT) AS units, {_REV} AS revenue
FROM facts f JOIN d_product p USING (product_id)
GROUP BY p.name, p.category ORDER BY units DESC, product, p.category LIMIT 10""")

SALES_BY_DAY_TYPE = with_star(f"""
SELECT CASE WHEN d.is_weekend THEN 'Fin de Semana' ELSE 'Día Laboral' END AS day_type,
       count(*) AS lines, {_REV} AS revenue
FROM facts f JOIN d_date d USING (date_key) GROUP BY 1""")

MONTHLY_KPIS = with_star(f"""
SELECT d.year, d.month, d.month_name, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       {_REV} AS revenue, CAST(sum(line_total) AS DOUBLE) / count(*) AS avg_line
FROM facts f JOIN d_date d USING (date_key)
GROUP BY d.year, d.month, d.month_name ORDER BY d.year, d.month""")

TOP_CUSTOMERS_BY_SEGMENT = with_star(f"""
SELECT c.full_name AS customer, c.country, c.segment, count(*) AS lines, {_REV} AS revenue
FROM facts f JOIN d_customer c USING (customer_id)
GROUP BY c.full_name, c.country, c.segment
ORDER BY revenue DESC, customer, country, segment LIMIT 10""")

CATEGORY_KPIS = with_star(f"""
SELECT category, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, {_REV} AS revenue,
       avg(CAST(unit_price AS DOUBLE)) AS avg_unit_price
FROM facts GROUP BY category ORDER BY revenue DESC, category""")

QUARTERLY_KPIS = with_star(f"""
SELECT d.year, d.quarter, {_REV} AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM facts f JOIN d_date d USING (date_key)
GROUP BY d.year, d.quarter ORDER BY d.year, d.quarter""")

TOP_PRODUCTS_WITH_PRICE = with_star(f"""
SELECT p.name AS product, p.category, p.price, CAST(sum(quantity) AS BIGINT) AS units,
       {_REV} AS revenue
FROM facts f JOIN d_product p USING (product_id)
GROUP BY p.name, p.category, p.price ORDER BY units DESC, product, p.category, p.price LIMIT 10""")

SALES_BY_COUNTRY = with_star(f"""
SELECT c.country, count(DISTINCT f.customer_id) AS customers, count(*) AS lines, {_REV} AS revenue
FROM facts f JOIN d_customer c USING (customer_id)
GROUP BY c.country ORDER BY revenue DESC, c.country""")

SALES_BY_SEGMENT = with_star(f"""
SELECT c.segment, count(DISTINCT f.customer_id) AS customers, count(*) AS lines, {_REV} AS revenue
FROM facts f JOIN d_customer c USING (customer_id)
GROUP BY c.segment ORDER BY revenue DESC, c.segment""")

ORDER_STATUS_SUMMARY = with_star(f"""
SELECT status, count(DISTINCT order_id) AS orders, count(*) AS lines, {_REV} AS revenue
FROM facts GROUP BY status ORDER BY revenue DESC, status""")

MONTHLY_ORDER_VALUE = with_star(f"""
SELECT d.year, d.month, count(DISTINCT order_id) AS orders, {_REV} AS revenue,
       CAST(sum(line_total) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM facts f JOIN d_date d USING (date_key)
GROUP BY d.year, d.month ORDER BY d.year, d.month""")

MONTHLY_REVENUE_GROWTH = with_star(f"""
, m AS (
  SELECT d.year, d.month, d.year * 12 + d.month AS idx, {_REV} AS revenue
  FROM facts f JOIN d_date d USING (date_key) GROUP BY d.year, d.month)
SELECT m.year, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM m LEFT JOIN m p ON p.idx = m.idx - 1 ORDER BY m.year, m.month""")

CUSTOMER_COHORTS = with_star(f"""
, s AS (
  SELECT f.customer_id, d.year * 12 + d.month AS idx, f.line_total
  FROM facts f JOIN d_date d USING (date_key)),
c AS (SELECT customer_id, min(idx) AS cidx FROM s GROUP BY customer_id)
SELECT printf('%04d-%02d', (c.cidx - 1) // 12, (c.cidx - 1) % 12 + 1) AS cohort,
       CAST(s.idx - c.cidx AS INTEGER) AS months_since, count(DISTINCT s.customer_id) AS customers,
       CAST(sum(s.line_total) AS DECIMAL(22,2)) AS revenue
FROM s JOIN c USING (customer_id) GROUP BY 1, 2 ORDER BY 1, 2""")

CUSTOMER_RFM = with_star(f"""
, per AS (
  SELECT f.customer_id, min(d.date) AS first_date, max(d.date) AS last_date,
         count(DISTINCT f.order_id) AS orders, count(*) AS lines, {_REV} AS revenue
  FROM facts f JOIN d_date d USING (date_key) GROUP BY f.customer_id)
SELECT customer_id, first_date, last_date,
       CAST(date_diff('day', last_date, (SELECT max(last_date) FROM per)) AS INTEGER) AS recency_days,
       orders, lines, revenue
FROM per""")

TOP_CUSTOMERS_PER_COUNTRY = with_star(f"""
, per AS (
  SELECT c.country, f.customer_id, c.full_name, {_REV} AS revenue
  FROM facts f JOIN d_customer c USING (customer_id) GROUP BY c.country, f.customer_id, c.full_name)
SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, full_name, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id) AS rank FROM per)
WHERE rank <= 3 ORDER BY country, rank""")

CATEGORY_SHARE_BY_MONTH = with_star(f"""
, per AS (
  SELECT d.year, d.month, f.category, {_REV} AS revenue
  FROM facts f JOIN d_date d USING (date_key) GROUP BY d.year, d.month, f.category)
SELECT year, month, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY year, month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year, month) AS DOUBLE) END AS share
FROM per ORDER BY year, month, revenue DESC, category""")

PRODUCT_PRICE_REALIZATION = with_star(f"""
, per AS (
  SELECT f.product_id, p.price AS list_price, CAST(sum(quantity) AS BIGINT) AS units, {_REV} AS revenue
  FROM facts f JOIN d_product p USING (product_id) GROUP BY f.product_id, p.price)
SELECT product_id, list_price, units, revenue, CAST(revenue AS DOUBLE) / units AS realized_price,
       CASE WHEN list_price <> 0 THEN 1 - (CAST(revenue AS DOUBLE) / units) / CAST(list_price AS DOUBLE) END AS discount
FROM per""")

WEEKLY_SALES = with_star(f"""
SELECT d.year, d.week, count(*) AS lines, {_REV} AS revenue
FROM facts f JOIN d_date d USING (date_key) GROUP BY d.year, d.week ORDER BY d.year, d.week""")

ROLLING_REVENUE_28D = with_star(f"""
, daily AS (
  SELECT d.date, sum(f.line_total) AS revenue, count(*) AS lines
  FROM facts f JOIN d_date d USING (date_key) GROUP BY d.date),
days AS (
  SELECT d.date, CAST(coalesce(daily.revenue, 0) AS DECIMAL(22,2)) AS revenue, coalesce(daily.lines, 0) AS lines
  FROM d_date d LEFT JOIN daily USING (date)
  WHERE d.date BETWEEN (SELECT min(date) FROM daily) AND (SELECT max(date) FROM daily))
SELECT a.date, a.revenue, CAST(sum(b.revenue) AS DECIMAL(22,2)) AS revenue_28d, CAST(sum(b.lines) AS BIGINT) AS lines_28d
FROM days a JOIN days b ON b.date BETWEEN a.date - 27 AND a.date
GROUP BY a.date, a.revenue ORDER BY a.date""")

FREQUENT_PRODUCTS = with_star("""
SELECT product_id, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM facts) AS share
FROM facts GROUP BY product_id HAVING CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM facts) >= 0.01""")

_UNIT = ("CAST(CAST((CAST(total_price * 100 AS BIGINT) * 2 + quantity) // (2 * quantity) AS DECIMAL(18,0)) "
         "* 0.01 AS DECIMAL(10,2))")

STAGE_CUSTOMERS = with_validated("""
SELECT CAST(customer_id AS VARCHAR) AS customer_id, first_name, last_name, email, phone, city, country,
       coalesce(segment, 'General') AS segment, 'CSV' AS source, source_file, line_no
FROM v_customers""")

STAGE_PRODUCTS = with_validated("""
SELECT CAST(product_id AS VARCHAR) AS product_id, product_name AS name, category,
       CAST(price AS VARCHAR) AS price, CAST(stock AS VARCHAR) AS stock, 'CSV' AS source, source_file, line_no
FROM v_products""")

STAGE_ORDERS = with_validated("""
SELECT CAST(order_id AS VARCHAR) AS order_id, CAST(customer_id AS VARCHAR) AS customer_id, order_date, status,
       'CSV' AS source, source_file, line_no
FROM v_orders""")

STAGE_ORDER_LINES = with_validated(f"""
SELECT CAST(order_id AS VARCHAR) AS order_id, CAST(product_id AS VARCHAR) AS product_id,
       CAST(quantity AS VARCHAR) AS quantity, CAST(coalesce(unit_price, {_UNIT}) AS VARCHAR) AS unit_price,
       CAST(total_price AS VARCHAR) AS line_total, 'CSV' AS source, source_file, line_no
FROM v_order_lines""")

STORE = VALIDATED + f""",
s_customers AS (
  SELECT customer_id, first_name, last_name, email, phone, city, country,
         coalesce(segment, 'General') AS segment, true AS active FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {SOURCE_ORDER}) AS rn FROM v_customers
    WHERE length(first_name) <= 100 AND length(last_name) <= 100 AND length(city) <= 100
      AND length(country) <= 100 AND length(email) <= 200 AND length(phone) <= 50
      AND coalesce(length(segment), 0) <= 50)
  WHERE rn = 1
),
s_categories AS (
  SELECT lower({_strip('category')}) AS name_lc, min({_strip('category')}) AS name
  FROM v_products WHERE {_strip('category')} <> '' GROUP BY 1
),
s_products AS (
  SELECT product_id, name, category, price, stock, 'Activo' AS status FROM (
    SELECT p.product_id, p.product_name AS name, c.name AS category, p.price, p.stock,
           row_number() OVER (PARTITION BY p.product_id ORDER BY p.received_at, p.source_file, p.line_no) AS rn
    FROM v_products p JOIN s_categories c ON c.name_lc = lower({_strip('p.category')})
    WHERE length(p.product_name) <= 200)
  WHERE rn = 1
),
s_orders AS (
  SELECT order_id, customer_id, order_date, status FROM (
    SELECT o.order_id, o.customer_id, {_iso_date('o.order_date')} AS order_date, o.status,
           row_number() OVER (PARTITION BY o.order_id ORDER BY o.received_at, o.source_file, o.line_no) AS rn
    FROM v_orders o JOIN s_customers c ON c.customer_id = o.customer_id
    WHERE {_iso_date('o.order_date')} IS NOT NULL AND length(o.status) <= 50)
  WHERE rn = 1
),
s_order_lines AS (
  SELECT order_id, product_id, quantity, unit_price, line_total FROM (
    SELECT l.order_id, l.product_id, l.quantity, {_UNIT.replace('total_price', 'l.total_price').replace('quantity', 'l.quantity')} AS unit_price,
           l.total_price AS line_total,
           row_number() OVER (PARTITION BY l.order_id, l.product_id
                              ORDER BY l.received_at, l.source_file, l.line_no) AS rn
    FROM v_order_lines l
    WHERE l.order_id IN (SELECT order_id FROM s_orders) AND l.product_id IN (SELECT product_id FROM s_products))
  WHERE rn = 1
)"""


def with_store(select: str) -> str:
    return f"WITH {STORE}\n{select}"


LOAD_CUSTOMERS = with_store("SELECT * FROM s_customers")
LOAD_PRODUCTS = with_store("SELECT * FROM s_products")
LOAD_ORDERS = with_store("SELECT * FROM s_orders")
LOAD_ORDER_LINES = with_store("SELECT * FROM s_order_lines")
STOCK_VALUE_BY_CATEGORY = with_store("""
SELECT category, count(*) AS products, CAST(sum(stock) AS BIGINT) AS stock_units,
       CAST(sum(price * stock) AS DECIMAL(22,2)) AS stock_value
FROM s_products GROUP BY category ORDER BY stock_value DESC, category""")

REPEATED_ORDER_LINES = with_validated("""
SELECT order_id, product_id, count(*) AS rows,
       count(*) - count(DISTINCT (source_file, line_no)) AS exact_repeats,
       count(DISTINCT source_file) AS files, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS amount
FROM v_order_lines GROUP BY order_id, product_id HAVING count(*) >= 2""")

LATE_LINES = with_validated(f"""
, h AS (
  SELECT order_id, CAST(received_at AS DATE) AS header_day FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {SOURCE_ORDER}) AS rn FROM v_orders)
  WHERE rn = 1)
SELECT l.order_id, l.product_id, l.source_file, l.line_no,
       CAST(date_diff('day', h.header_day, CAST(l.received_at AS DATE)) AS INTEGER) AS lag_days
FROM v_order_lines l JOIN h USING (order_id)
WHERE CAST(l.received_at AS DATE) <> h.header_day""")

ROUTE_BY_SOURCE = """
SELECT source_file,
       CASE WHEN contains(lower(source_file), 'customer') THEN 'customer'
            WHEN contains(lower(source_file), 'product') THEN 'product'
            WHEN contains(lower(source_file), 'order_detail') THEN 'order_detail'
            WHEN contains(lower(source_file), 'order') THEN 'order'
            ELSE 'unknown' END AS route,
       count(*) AS rows
FROM (SELECT source_file FROM raw_customers UNION ALL SELECT source_file FROM raw_products
      UNION ALL SELECT source_file FROM raw_orders UNION ALL SELECT source_file FROM raw_order_lines)
GROUP BY source_file"""

PENDING_BATCHES = with_validated("""
, tagged AS (
  SELECT CAST(received_at AS DATE) AS batch_date, 1 AS c, 0 AS p, 0 AS o, 0 AS l FROM v_customers
  UNION ALL SELECT CAST(received_at AS DATE), 0, 1, 0, 0 FROM v_products
  UNION ALL SELECT CAST(received_at AS DATE), 0, 0, 1, 0 FROM v_orders
  UNION ALL SELECT CAST(received_at AS DATE), 0, 0, 0, 1 FROM v_order_lines)
SELECT batch_date, CAST(sum(c) AS BIGINT) AS customers, CAST(sum(p) AS BIGINT) AS products,
       CAST(sum(o) AS BIGINT) AS orders, CAST(sum(l) AS BIGINT) AS order_lines
FROM tagged GROUP BY batch_date""")

REVENUE_RECONCILIATION = with_star("""
SELECT 'read' AS stage, (SELECT count(*) FROM raw_order_lines) AS lines, CAST(NULL AS DECIMAL(22,2)) AS revenue
UNION ALL SELECT 'valid', count(*), CAST(sum(total_price) AS DECIMAL(22,2)) FROM v_order_lines
UNION ALL SELECT 'fact', count(*), CAST(sum(line_total) AS DECIMAL(22,2)) FROM facts
UNION ALL SELECT 'rejected', count(*), CAST(sum(line_total) AS DECIMAL(22,2)) FROM classified WHERE reason IS NOT NULL""")

REST_FETCH_OUTCOMES = """
SELECT fetch_id, min(endpoint) AS endpoint, CAST(count(*) AS INTEGER) AS attempts,
       coalesce(bool_or(status = 200), false) AS ok, arg_max(status, attempt) AS final_status,
       min(CASE WHEN status = 200 THEN response_id END) AS response_id
FROM api_responses GROUP BY fetch_id"""

SALES_BY_WEEKDAY = with_star(f"""
SELECT d.weekday, d.day_name, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, {_REV} AS revenue
FROM facts f JOIN d_date d USING (date_key) GROUP BY d.weekday, d.day_name ORDER BY d.weekday""")

ANNUAL_REPORT = with_star("""
SELECT CAST(quarter AS INTEGER) AS quarter, category, country, count(*) FILTER (year = 2025) AS lines,
       count(DISTINCT customer_id) FILTER (year = 2025) AS customers,
       CAST(coalesce(sum(line_total) FILTER (year = 2025), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(line_total) FILTER (year = 2024), 0) AS DECIMAL(22,2)) AS revenue_before,
       CAST(coalesce(sum(line_total) FILTER (year = 2025), 0) AS DOUBLE)
         / nullif(CAST(sum(line_total) FILTER (year = 2024) AS DOUBLE), 0) - 1 AS growth
FROM facts JOIN d_date USING (date_key) JOIN d_customer USING (customer_id)
WHERE year IN (2024, 2025) GROUP BY CUBE (quarter, category, country) HAVING count(*) > 0""")

# Each sale takes the newest customer row up to its date, or else the customer's first row.
FACT_CUSTOMER_HISTORY = with_star(f"""
, rows AS (
  SELECT customer_id, city, email, phone, CAST(received_at AS DATE) AS known_from,
         row_number() OVER w AS place, lag((city, email, phone)) OVER w AS before
  FROM v_customers
  WHERE length(trim(first_name) || ' ' || trim(last_name)) <= 200 AND length(email) <= 200 AND length(phone) <= 100
    AND length(city) <= 100 AND length(country) <= 100 AND length(coalesce(segment, 'General')) <= 50
  WINDOW w AS (PARTITION BY customer_id ORDER BY {SOURCE_ORDER})),
versions AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY place) AS INTEGER) AS version
  FROM rows WHERE place = 1 OR (city, email, phone) IS DISTINCT FROM before),
sales AS (SELECT f.*, d.date AS sale_date, row_number() OVER () AS sale FROM facts f JOIN d_date d USING (date_key))
SELECT order_id, product_id, customer_id, sale_date, version, city, email, phone, line_total, source_file, line_no
FROM sales JOIN versions USING (customer_id)
WHERE version = 1 OR known_from <= sale_date
QUALIFY row_number() OVER (PARTITION BY sale ORDER BY version DESC) = 1""".lstrip())

REVENUE_RESTATEMENT = with_star(f"""
, latest AS (
  SELECT order_id, order_date[:7] AS month, status FROM v_orders WHERE {_iso_date('order_date')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1),
sides AS (
  SELECT strftime(d.date, '%Y-%m') AS month, status, line_total AS loaded, NULL AS restated FROM facts JOIN d_date d USING (date_key)
  UNION ALL SELECT l.month, l.status, NULL, line_total FROM facts JOIN latest l USING (order_id))
SELECT month, status, count(loaded) AS loaded_lines, count(restated) AS restated_lines,
       CAST(coalesce(sum(loaded), 0) AS DECIMAL(22,2)) AS loaded_revenue,
       CAST(coalesce(sum(restated), 0) AS DECIMAL(22,2)) AS restated_revenue
FROM sides GROUP BY month, status""".lstrip())

STOCK_RUNOUT = with_star("""
, counted AS (
  SELECT product_id, CAST(received_at AS DATE) AS counted_on, stock FROM v_products SEMI JOIN d_product USING (product_id)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1),
sales AS (SELECT product_id, date, quantity, max(date) OVER () AS latest FROM facts JOIN d_date USING (date_key)),
units AS (
  SELECT product_id, counted_on, stock, CAST(coalesce(sum(quantity) FILTER (date > counted_on), 0) AS BIGINT) AS sold_since,
         coalesce(sum(quantity) FILTER (date > latest - 90), 0) / 90 AS daily_units
  FROM counted LEFT JOIN sales USING (product_id) GROUP BY ALL)
SELECT product_id, counted_on, stock, sold_since, stock - sold_since AS remaining, daily_units,
       CASE WHEN stock <= sold_since THEN 0 ELSE (stock - sold_since) / nullif(daily_units, 0) END AS days_left
FROM units""".lstrip())

# The star as above, but headers come only from files whose dates can all be read.
_READABLE = f"source_file NOT IN (SELECT source_file FROM v_orders WHERE {_iso_date('order_date')} IS NULL)"
STRICT_FILE_LOAD = with_star(f"""
, chosen AS (
  SELECT order_id, source_file FROM v_orders WHERE {_READABLE}
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {SOURCE_ORDER}) = 1),
sales AS (
  SELECT c.source_file, count(*) AS fact_lines, {_REV} AS revenue FROM facts JOIN chosen c USING (order_id) GROUP BY c.source_file),
files AS (
  SELECT source_file, count(*) AS headers, count(*) FILTER (bad) AS bad_headers, min(line_no) FILTER (bad) AS first_bad_line
  FROM (SELECT source_file, line_no, {_iso_date('order_date')} IS NULL AS bad FROM v_orders) GROUP BY source_file)
SELECT source_file, headers, bad_headers, bad_headers > 0 AS refused, first_bad_line,
       coalesce(fact_lines, 0) AS fact_lines, CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM files LEFT JOIN sales USING (source_file)""".lstrip()).replace("AS rn FROM v_orders)", f"AS rn FROM v_orders WHERE {_READABLE})")
