"""DuckDB SQL stating what the order-line jobs return, over a view named ``order_lines``.

Lines are priced as the report prices them: total = price x quantity, a 10% discount when the
total is strictly above 100, final price rounded to cents from the exact binary double
(``printf('%.2f')`` rounds the exact value, halves to even).
"""

from stratus.plans.sales_sql import AMOUNT, COMPLETE, STRICT_DATE

PRICED = """
SELECT *, CASE WHEN total IS NULL THEN NULL WHEN total > 100 THEN 0.1 ELSE 0.0 END AS discount,
       CAST(printf('%.2f', total * (1.0 - CASE WHEN total > 100 THEN 0.1 ELSE 0.0 END)) AS DOUBLE) AS final_price
FROM (SELECT *, CAST(price AS DOUBLE) * CAST(quantity AS DOUBLE) AS total FROM {source})
"""

UNIQUE_LINES = "(SELECT DISTINCT ON (order_id, line_no) * FROM order_lines)"

SALES_REPORT = "SELECT customer, product, quantity, total, discount, final_price FROM (" + \
    PRICED.format(source="order_lines") + ")"

ORDER_TOTALS = f"""
SELECT order_id, arg_min_null(customer, line_no) AS customer, MIN(ordered_at) AS ordered_at,
       COUNT(*) AS lines, COUNT(*) FILTER (WHERE discount > 0) AS discounted_lines,
       SUM(total) AS gross, SUM(final_price) AS net
FROM ({PRICED.format(source=UNIQUE_LINES)}) GROUP BY order_id
"""

CUSTOMER_ORDER_SUMMARY = rf"""
SELECT upper(replace(regexp_replace(customer, '^\s+|\s+$', '', 'g'), 'ß', 'SS')) AS customer,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines, SUM(total) AS gross,
       SUM(final_price) AS net, SUM(total) - SUM(final_price) AS discount_given
FROM ({PRICED.format(source=UNIQUE_LINES)}) GROUP BY 1
"""

PRODUCT_DISCOUNT_IMPACT = f"""
SELECT product, COUNT(*) AS lines, SUM(quantity) AS units,
       COUNT(*) FILTER (WHERE discount > 0) AS discounted_lines, SUM(total) AS gross,
       SUM(final_price) AS net,
       CASE WHEN SUM(total) IS NOT NULL AND SUM(total) <> 0
            THEN (SUM(total) - SUM(final_price)) / SUM(total) END AS discount_share
FROM ({PRICED.format(source=UNIQUE_LINES)}) GROUP BY product
"""

TOP_PRODUCTS = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY net DESC, product ASC) AS INTEGER) AS rank, product, net, lines
FROM (SELECT product, SUM(final_price) AS net, COUNT(*) AS lines
      FROM ({PRICED.format(source=UNIQUE_LINES)}) WHERE product IS NOT NULL GROUP BY product
      HAVING SUM(final_price) IS NOT NULL)
QUALIFY rank <= 20
"""

DAILY_ORDER_VALUE = f"""
SELECT CAST(timezone('UTC', ordered_at) AS DATE) AS order_date, COUNT(DISTINCT order_id) AS orders,
       COUNT(*) AS lines, SUM(total) AS gross, SUM(final_price) AS net
FROM ({PRICED.format(source=UNIQUE_LINES)}) GROUP BY 1
"""

ORDER_LINES_DEDUP = "SELECT * FROM " + UNIQUE_LINES

ORDER_LINES_QUARANTINE = r"""
SELECT order_id, line_no, price, quantity, reason FROM (
  SELECT *, CASE
    WHEN price IS NULL THEN 'missing_price'
    WHEN quantity IS NULL THEN 'missing_quantity'
    WHEN customer IS NULL OR regexp_full_match(customer, '\s*') THEN 'missing_customer'
    WHEN product IS NULL OR regexp_full_match(product, '\s*') THEN 'missing_product'
    WHEN quantity <= 0 THEN 'non_positive_quantity'
    WHEN price < 0 THEN 'negative_price' END AS reason
  FROM order_lines) WHERE reason IS NOT NULL
"""

DAILY_ORDER_VALUE_STREAM = f"""
SELECT CAST(CAST(timezone('UTC', ordered_at) AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start,
       (CAST(CAST(timezone('UTC', ordered_at) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS window_end,
       COUNT(*) AS lines, SUM(total) AS gross, SUM(final_price) AS net
FROM ({PRICED.format(source=UNIQUE_LINES)}) GROUP BY 1, 2
"""

SALES_REPORT_STREAM = "SELECT order_id, line_no, customer, product, quantity, total, discount, final_price FROM (" + \
    PRICED.format(source="order_lines") + ")"

NET_PRICE = "SELECT order_id, line_no, total, discount, final_price FROM (" + PRICED.format(source="order_lines") + ")"

LINE_TOTAL = "SELECT order_id, line_no, price, quantity, CAST(price AS DOUBLE) * CAST(quantity AS DOUBLE) AS total FROM order_lines"

THRESHOLD_DISCOUNT = "SELECT order_id, line_no, total, discount FROM (" + PRICED.format(source="order_lines") + ")"

ROUND_EXACT = """
SELECT order_id, line_no, x, CAST(printf('%.2f', x) AS DOUBLE) AS rounded
FROM (SELECT order_id, line_no, CAST(price AS DOUBLE) * CAST(quantity AS DOUBLE) * 0.9::DOUBLE AS x FROM order_lines)
"""

PRODUCT_PAIRS = """
WITH b AS (SELECT DISTINCT order_id, product FROM order_lines WHERE product IS NOT NULL),
n AS (SELECT product, COUNT(*) AS orders FROM b GROUP BY product)
SELECT x.product AS product_a, y.product AS product_b, COUNT(*) AS orders_together,
       ANY_VALUE(p.orders) AS orders_a, ANY_VALUE(q.orders) AS orders_b,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (ANY_VALUE(p.orders) * ANY_VALUE(q.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product < y.product
JOIN n p ON p.product = x.product JOIN n q ON q.product = y.product GROUP BY 1, 2
"""

_CUSTOMER = r"upper(replace(regexp_replace({name}, '^\s+|\s+$', '', 'g'), 'ß', 'SS'))"

SALES_ORDER_RECONCILIATION = f"""
WITH s AS (SELECT {_CUSTOMER.format(name='customer_name')} AS customer, date_trunc('month', d)::DATE AS month, COUNT(*) AS n, SUM(a) AS v
           FROM (SELECT DISTINCT ON (file_name, line_no) customer_name, {STRICT_DATE} AS d, {AMOUNT} AS a FROM sale_records WHERE {COMPLETE})
           WHERE d IS NOT NULL GROUP BY 1, 2),
o AS (SELECT {_CUSTOMER.format(name='customer')} AS customer, date_trunc('month', timezone('UTC', ordered_at))::DATE AS month,
             COUNT(*) AS n, SUM(final_price) AS v FROM ({PRICED.format(source=UNIQUE_LINES)}) GROUP BY 1, 2)
SELECT customer, month, COALESCE(s.n, 0) AS sales_lines, COALESCE(o.n, 0) AS ordered_lines, s.v AS sales_revenue,
       o.v AS ordered_net, COALESCE(s.v, 0) - COALESCE(o.v, 0) AS difference
FROM s FULL JOIN o USING (customer, month) WHERE customer <> ''
"""
