r"""DuckDB SQL stating what the sales-line jobs return, over a view named ``sale_records``.

Used by the test-suite as an independent statement of each job's result.  Conventions: an amount
is the number a trimmed text denotes (sign, digits, fraction, exponent, one d/D/f/F suffix);
a sale date counts only as strict yyyy-MM-dd naming a real date; customers are upper-cased with
``ß`` spelled ``SS`` (DuckDB's ``upper`` keeps ``ß``).
"""

# Building blocks shared by the statements below.
TRIMMED = r"regexp_replace(total_amount, '^\s+|\s+$', '', 'g')"
AMOUNT = (rf"CASE WHEN regexp_full_match({TRIMMED}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') "
          rf"THEN CAST(regexp_replace({TRIMMED}, '[dDfF]$', '') AS DOUBLE) END")
STRICT_DATE = ("CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
               "THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END")
CUSTOMER = "upper(replace(customer_name, 'ß', 'SS'))"
COMPLETE = ("customer_name IS NOT NULL AND region IS NOT NULL AND sale_date IS NOT NULL "
            "AND total_amount IS NOT NULL")

REGION_REVENUE = f"""
SELECT region, SUM({AMOUNT}) AS region_revenue
FROM sale_records WHERE {COMPLETE} GROUP BY region
"""

CLEAN_SALES = f"""
SELECT file_name, line_no, {CUSTOMER} AS customer_name, region, {STRICT_DATE} AS sale_date,
       {AMOUNT} AS total_amount, landed_at
FROM sale_records WHERE {COMPLETE}
"""

REGION_DAILY_REVENUE = f"""
SELECT region, d AS sale_date, SUM(a) AS revenue, COUNT(*) AS lines
FROM (SELECT region, {STRICT_DATE} AS d, {AMOUNT} AS a FROM sale_records WHERE {COMPLETE})
WHERE d IS NOT NULL GROUP BY region, d
"""

REGION_MONTHLY_ROLLUP = f"""
WITH k AS (SELECT region, date_trunc('month', d)::DATE AS month, a
           FROM (SELECT region, {STRICT_DATE} AS d, {AMOUNT} AS a FROM sale_records WHERE {COMPLETE})
           WHERE d IS NOT NULL)
SELECT 'month' AS level, region, month, SUM(a) AS revenue, COUNT(*) AS lines FROM k GROUP BY region, month
UNION ALL
SELECT 'region', region, NULL, SUM(a), COUNT(*) FROM k GROUP BY region
UNION ALL
SELECT 'all', NULL, NULL, SUM(a), COUNT(*) FROM k
"""

REGION_RUNNING_REVENUE = f"""
WITH daily AS (
  SELECT region, d AS sale_date, SUM(a) AS daily_revenue
  FROM (SELECT region, {STRICT_DATE} AS d, {AMOUNT} AS a FROM sale_records WHERE {COMPLETE})
  WHERE d IS NOT NULL GROUP BY region, d)
SELECT region, sale_date, daily_revenue,
       SUM(daily_revenue) OVER (PARTITION BY region ORDER BY sale_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM daily
"""

REGION_REVENUE_SHARE = f"""
WITH r AS (SELECT region, SUM({AMOUNT}) AS revenue FROM sale_records WHERE {COMPLETE} GROUP BY region),
     t AS (SELECT SUM(revenue) AS total FROM r)
SELECT region, revenue, CASE WHEN revenue IS NOT NULL AND total <> 0 THEN revenue / total END AS share
FROM r, t
"""

CUSTOMER_REVENUE = f"""
SELECT {CUSTOMER} AS customer, SUM({AMOUNT}) AS revenue, COUNT(*) AS lines,
       COUNT(DISTINCT region) AS regions, MIN({STRICT_DATE}) AS first_sale_date,
       MAX({STRICT_DATE}) AS last_sale_date
FROM sale_records WHERE {COMPLETE} GROUP BY 1
"""

TOP_CUSTOMERS_PER_REGION = f"""
WITH p AS (SELECT region, {CUSTOMER} AS customer, SUM({AMOUNT}) AS revenue
           FROM sale_records WHERE {COMPLETE} GROUP BY 1, 2 HAVING SUM({AMOUNT}) IS NOT NULL),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY revenue DESC, customer ASC) AS rank FROM p)
SELECT region, CAST(rank AS INTEGER) AS rank, customer, revenue FROM r WHERE rank <= 10
"""

DISTINCT_CUSTOMERS_PER_REGION = f"""
SELECT region, COUNT(DISTINCT {CUSTOMER}) AS customers, COUNT(*) AS lines
FROM sale_records WHERE {COMPLETE} GROUP BY region
"""

CUSTOMER_NAME_VARIANTS = r"""
WITH s AS (SELECT customer_name AS spelling, COUNT(*) AS lines,
                  upper(replace(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'), 'ß', 'SS')) AS name_key
           FROM sale_records WHERE customer_name IS NOT NULL GROUP BY customer_name)
SELECT name_key, spelling, lines FROM s
WHERE name_key <> '' AND name_key IN (SELECT name_key FROM s GROUP BY name_key HAVING COUNT(*) >= 2)
"""

SALES_DEDUP = """
SELECT DISTINCT ON (file_name, line_no) * FROM sale_records
"""

SALES_QUALITY_REPORT = f"""
SELECT file_name, MAX(landed_at) AS landed_at, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE NOT ({COMPLETE})) AS incomplete_lines,
       COUNT(*) FILTER (WHERE {COMPLETE} AND {STRICT_DATE} IS NULL) AS bad_date_lines,
       COUNT(*) FILTER (WHERE {COMPLETE} AND {AMOUNT} IS NULL) AS bad_amount_lines,
       COUNT(*) - COUNT(DISTINCT line_no) AS duplicate_lines
FROM sale_records GROUP BY file_name
"""

LATE_SALES = f"""
SELECT DISTINCT file_name, line_no, region, total_amount, d AS sale_date, landed_at,
       CAST(datediff('day', d, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS lag_days
FROM (SELECT *, {STRICT_DATE} AS d FROM sale_records)
WHERE d IS NOT NULL AND datediff('day', d, CAST(timezone('UTC', landed_at) AS DATE)) > 7
"""

REGION_REVENUE_INCREMENTAL = f"""
SELECT region, d AS sale_date, SUM(a) AS revenue, COUNT(*) AS lines
FROM (SELECT DISTINCT ON (file_name, line_no) region, {STRICT_DATE} AS d, {AMOUNT} AS a
      FROM sale_records WHERE {COMPLETE})
WHERE d IS NOT NULL GROUP BY region, d
"""

DROP_INCOMPLETE = f"SELECT * FROM sale_records WHERE {COMPLETE}"

PARSE_AMOUNT = f"SELECT file_name, line_no, total_amount, {AMOUNT} AS amount FROM sale_records"

UPPER_NAME = f"SELECT file_name, line_no, customer_name, {CUSTOMER} AS upper_name FROM sale_records"

REVENUE_RESTATEMENTS = f"""
WITH k AS (SELECT DISTINCT ON (file_name, line_no) region, {STRICT_DATE} AS d, {AMOUNT} AS a,
                  CAST(timezone('UTC', landed_at) AS DATE) AS landed FROM sale_records WHERE {COMPLETE})
SELECT r.region, r.d AS sale_date, r.landed AS landed_date,
       COUNT(*) FILTER (k.landed = r.landed) AS lines, SUM(k.a) FILTER (k.landed = r.landed) AS revenue_change, SUM(k.a) AS revenue
FROM (SELECT DISTINCT region, d, landed FROM k WHERE d IS NOT NULL) r
JOIN k ON k.region = r.region AND k.d = r.d AND k.landed <= r.landed GROUP BY 1, 2, 3
"""

#: Sale days closed a week after them, with the lines that had landed in time.
DAILY_REVENUE_CLOSE = f"""
WITH k AS (SELECT DISTINCT ON (file_name, line_no) region, {STRICT_DATE} AS d, {AMOUNT} AS a,
                  CAST(timezone('UTC', landed_at) AS DATE) AS landed FROM sale_records WHERE {COMPLETE})
SELECT region, d AS sale_date, COUNT(*) AS lines, SUM(a) AS revenue
FROM k WHERE landed - d <= 7 AND d + 7 < (SELECT MAX(CAST(timezone('UTC', landed_at) AS DATE)) FROM sale_records)
GROUP BY 1, 2
"""
