"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one self-contained query over the input tables registered as views
under their own names (``order_docs``, ``rate_quotes``, ``dw_order`` ...). The tests run
them in DuckDB and compare with the Spark jobs. They are a second, independent
statement of the rules, written in plain SQL without any of the Spark-side machinery
(staging, run folders, size checks).
"""

# Parsing of created_at: date, T or space, clock, fraction cut to microseconds; any
# offset is ignored.
_ISO = r"'^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$'"

_PARSED_DOCS = f"""
parsed AS (
  SELECT d.*,
    TRY_CAST(regexp_extract(created_at, {_ISO}, 1) || ' ' || regexp_extract(created_at, {_ISO}, 2)
         || ':' || regexp_extract(created_at, {_ISO}, 3) || ':' || regexp_extract(created_at, {_ISO}, 4)
         || '.' || rpad(substr(regexp_extract(created_at, {_ISO}, 5), 1, 6), 6, '0') AS TIMESTAMP)
      AS order_datetime
  FROM order_docs d
),
timed AS (
  SELECT p.*, CAST(strftime(order_datetime, '%Y%m%d') AS INTEGER) AS date_key,
         CAST(order_datetime AS DATE) AS order_date
  FROM parsed p
)"""

_OFFERED = """
off_customer AS (
  SELECT DISTINCT customer.id AS customer_id, customer.name AS customer_name,
         customer.email AS customer_email
  FROM order_docs
),
off_product AS (
  SELECT DISTINCT li.product_id AS product_id, li.product_sku AS product_sku,
         li.product_name AS product_name
  FROM (SELECT unnest(line_items) AS li FROM order_docs) x
),
off_order AS (
  SELECT DISTINCT id AS order_id, customer.id AS customer_id, total_price, order_datetime,
         date_key, 2 AS currency_key
  FROM timed
),
off_detail AS (
  SELECT DISTINCT li.id AS product_order_id, order_id, li.product_id AS product_id,
         li.price AS sale_price, date_key, 2 AS currency_key
  FROM (SELECT id AS order_id, date_key, unnest(line_items) AS li FROM timed) x
),
off_days AS (
  SELECT DISTINCT date_key, 2 AS currency_key, order_date FROM timed
),
cad_quotes AS (
  SELECT DISTINCT rate_date, rate FROM rate_quotes WHERE base = 'USD' AND symbol = 'CAD'
),
off_rate AS (
  SELECT d.date_key, d.currency_key, d.order_date,
         (SELECT q.rate FROM cad_quotes q WHERE q.rate_date <= d.order_date
          ORDER BY q.rate_date DESC LIMIT 1) AS exchange_rate
  FROM off_days d
)"""

_LOADED = """
new_customer AS (
  SELECT * FROM off_customer o
  WHERE NOT EXISTS (SELECT 1 FROM dw_customer s WHERE s.customer_id = o.customer_id)
),
new_product AS (
  SELECT * FROM off_product o
  WHERE NOT EXISTS (SELECT 1 FROM dw_product s WHERE s.product_id = o.product_id)
),
new_rate AS (
  SELECT * FROM off_rate o
  WHERE NOT EXISTS (SELECT 1 FROM dw_exchange_rate s
                    WHERE s.date_key = o.date_key AND s.currency_key = o.currency_key)
),
new_order AS (
  SELECT * FROM off_order o
  WHERE NOT EXISTS (SELECT 1 FROM dw_order s WHERE s.order_id = o.order_id)
),
new_detail AS (
  SELECT * FROM off_detail o
  WHERE NOT EXISTS (SELECT 1 FROM dw_order_detail s
                    WHERE s.order_id = o.order_id AND s.product_id = o.product_id)
),
dim_customer AS (
  SELECT customer_id, customer_name, customer_email FROM dw_customer
  UNION ALL SELECT customer_id, customer_name, customer_email FROM new_customer
),
dim_product AS (
  SELECT product_id, product_sku, product_name FROM dw_product
  UNION ALL SELECT product_id, product_sku, product_name FROM new_product
),
fact_exchange_rate AS (
  SELECT date_key, currency_key, order_date, exchange_rate FROM dw_exchange_rate
  UNION ALL SELECT date_key, currency_key, order_date, exchange_rate FROM new_rate
),
fact_order AS (
  SELECT order_id, customer_id, total_price, order_datetime, date_key, currency_key FROM dw_order
  UNION ALL
  SELECT order_id, customer_id, total_price, order_datetime, date_key, currency_key FROM new_order
),
fact_order_detail AS (
  SELECT order_detail_id, order_id, product_order_id, product_id, sale_price, date_key, currency_key
  FROM dw_order_detail
  UNION ALL
  SELECT (SELECT coalesce(max(order_detail_id), 0) FROM dw_order_detail) + row_number() OVER (),
         order_id, product_order_id, product_id, sale_price, date_key, currency_key
  FROM new_detail
)"""

#: Prefix of every query over the loaded warehouse: parse, offer, load.
LOADED_WAREHOUSE_CTES = "WITH " + _PARSED_DOCS + "," + _OFFERED + "," + _LOADED

#: Prefix of every query over the offered rows of all order documents.
OFFERED_CTES = "WITH " + _PARSED_DOCS + "," + _OFFERED

MONTHLY_REVENUE_USD_CAD_SQL = LOADED_WAREHOUSE_CTES + """,
m AS (
  SELECT date_key // 100 AS month, count(*) AS orders, sum(total_price) AS usd
  FROM fact_order GROUP BY 1
),
c AS (
  SELECT o.date_key // 100 AS month, round(sum(o.total_price * r.exchange_rate), 2) AS cad
  FROM fact_order o JOIN fact_exchange_rate r USING (date_key, currency_key) GROUP BY 1
)
SELECT CAST(m.month AS INTEGER) AS month, CAST(m.orders AS BIGINT) AS orders,
       CAST(m.usd AS DECIMAL(38,2)) AS revenue_usd, CAST(c.cad AS DECIMAL(38,2)) AS revenue_cad
FROM m LEFT JOIN c USING (month)
"""

DAILY_REVENUE_CAD_SQL = LOADED_WAREHOUSE_CTES + """,
m AS (
  SELECT date_key, count(*) AS orders, sum(total_price) AS usd FROM fact_order GROUP BY 1
),
c AS (
  SELECT o.date_key, round(sum(o.total_price * r.exchange_rate), 2) AS cad
  FROM fact_order o JOIN fact_exchange_rate r USING (date_key, currency_key) GROUP BY 1
),
r AS (
  SELECT date_key, max(exchange_rate) AS rate FROM fact_exchange_rate WHERE currency_key = 2
  GROUP BY 1
)
SELECT CAST(m.date_key AS INTEGER) AS date_key, CAST(m.orders AS BIGINT) AS orders,
       CAST(m.usd AS DECIMAL(38,2)) AS revenue_usd, CAST(r.rate AS DECIMAL(18,10)) AS exchange_rate,
       CAST(c.cad AS DECIMAL(38,2)) AS revenue_cad
FROM m LEFT JOIN r USING (date_key) LEFT JOIN c USING (date_key)
"""

BUILD_DIM_CUSTOMER_SQL = OFFERED_CTES + "\nSELECT * FROM off_customer"
BUILD_DIM_PRODUCT_SQL = OFFERED_CTES + "\nSELECT * FROM off_product"
BUILD_FACT_ORDER_SQL = OFFERED_CTES + "\nSELECT * FROM off_order"
BUILD_FACT_ORDER_DETAIL_SQL = OFFERED_CTES + "\nSELECT * FROM off_detail"
BUILD_FACT_EXCHANGE_RATE_SQL = OFFERED_CTES + "\nSELECT * FROM off_rate"
ORDER_DAYS_SQL = OFFERED_CTES + "\nSELECT * FROM off_days"

REVENUE_BY_WEEKDAY_HOUR_SQL = LOADED_WAREHOUSE_CTES + """
SELECT CAST(isodow(order_datetime) AS INTEGER) AS weekday, CAST(hour(order_datetime) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue_usd
FROM fact_order GROUP BY 1, 2
"""

ROLLING_7DAY_REVENUE_SQL = LOADED_WAREHOUSE_CTES + """,
daily AS (
  SELECT CAST(order_datetime AS DATE) AS day, sum(total_price) AS revenue FROM fact_order GROUP BY 1
),
cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
),
series AS (
  SELECT cal.day, coalesce(daily.revenue, 0) AS revenue FROM cal LEFT JOIN daily USING (day)
)
SELECT a.day, CAST(a.revenue AS DECIMAL(38,2)) AS revenue_usd,
       CAST((SELECT sum(b.revenue) FROM series b WHERE b.day BETWEEN a.day - 6 AND a.day)
            AS DECIMAL(38,2)) AS revenue_7d
FROM series a
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = LOADED_WAREHOUSE_CTES + """,
per AS (
  SELECT customer_id, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue_usd
  FROM fact_order WHERE customer_id IS NOT NULL GROUP BY 1
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
         customer_id, CAST(orders AS BIGINT) AS orders, revenue_usd FROM per
)
SELECT * FROM ranked WHERE rank <= 100
"""

TOP_PRODUCTS_BY_REVENUE_SQL = LOADED_WAREHOUSE_CTES + """,
per AS (
  SELECT product_id, count(*) AS lines, CAST(sum(sale_price) AS DECIMAL(38,2)) AS revenue_usd
  FROM fact_order_detail WHERE product_id IS NOT NULL GROUP BY 1
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC NULLS LAST, product_id) AS INTEGER) AS rank,
         product_id, CAST(lines AS BIGINT) AS lines, revenue_usd FROM per
)
SELECT * FROM ranked WHERE rank <= 100
"""

PRODUCT_MONTHLY_SALES_SQL = LOADED_WAREHOUSE_CTES + """
SELECT product_id, CAST(date_key // 100 AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(sale_price) AS DECIMAL(38,2)) AS revenue_usd
FROM fact_order_detail GROUP BY 1, 2
"""

AVERAGE_SELLING_PRICE_MONTHLY_SQL = LOADED_WAREHOUSE_CTES + """
SELECT product_id, CAST(date_key // 100 AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(CAST(sign(sum(sale_price)) * ((2 * abs(sum(CAST(sale_price * 100 AS HUGEINT))) + count(*))
                 // (2 * count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price,
       min(sale_price) AS min_price, max(sale_price) AS max_price
FROM fact_order_detail WHERE product_id IS NOT NULL AND sale_price IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_PRICE_HISTORY_SQL = LOADED_WAREHOUSE_CTES + """
SELECT product_id, sale_price, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
       CAST(count(*) AS BIGINT) AS lines
FROM fact_order_detail WHERE product_id IS NOT NULL AND sale_price IS NOT NULL GROUP BY 1, 2
"""

BASKET_SIZE_HISTOGRAM_SQL = LOADED_WAREHOUSE_CTES + """,
ids AS (SELECT DISTINCT order_id FROM fact_order WHERE order_id IS NOT NULL),
sized AS (
  SELECT i.order_id, (SELECT count(*) FROM fact_order_detail d WHERE d.order_id = i.order_id) AS lines
  FROM ids i
)
SELECT CAST(lines AS INTEGER) AS lines, CAST(count(*) AS BIGINT) AS orders FROM sized GROUP BY 1
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = LOADED_WAREHOUSE_CTES + """,
base AS (
  SELECT customer_id, min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at,
         CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
         CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue_usd
  FROM fact_order WHERE customer_id IS NOT NULL GROUP BY 1
),
prods AS (
  SELECT o.customer_id, count(DISTINCT d.product_id) AS n
  FROM (SELECT DISTINCT customer_id, order_id FROM fact_order WHERE customer_id IS NOT NULL) o
  JOIN fact_order_detail d ON d.order_id = o.order_id
  GROUP BY 1
)
SELECT b.*, CAST(coalesce(p.n, 0) AS BIGINT) AS distinct_products
FROM base b LEFT JOIN prods p USING (customer_id)
"""

CUSTOMER_RFM_SQL = LOADED_WAREHOUSE_CTES + """
SELECT customer_id, CAST(max(order_datetime) AS DATE) AS last_order_date,
       CAST(DATE '2023-01-02' - CAST(max(order_datetime) AS DATE) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS monetary
FROM fact_order WHERE customer_id IS NOT NULL GROUP BY 1
"""

NEW_VS_RETURNING_REVENUE_SQL = LOADED_WAREHOUSE_CTES + """,
rows AS (SELECT customer_id, date_key // 100 AS month, total_price FROM fact_order
         WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS first_month FROM rows GROUP BY 1)
SELECT CAST(month AS INTEGER) AS month,
       CAST(count(DISTINCT CASE WHEN month = first_month THEN customer_id END) AS BIGINT) AS new_customers,
       CAST(sum(CASE WHEN month = first_month THEN total_price END) AS DECIMAL(38,2)) AS new_revenue,
       CAST(count(DISTINCT CASE WHEN month <> first_month THEN customer_id END) AS BIGINT)
         AS returning_customers,
       CAST(sum(CASE WHEN month <> first_month THEN total_price END) AS DECIMAL(38,2)) AS returning_revenue
FROM rows JOIN firsts USING (customer_id) GROUP BY 1
"""

CUSTOMER_COHORT_RETENTION_SQL = LOADED_WAREHOUSE_CTES + """,
active AS (SELECT DISTINCT customer_id, date_key // 100 AS month FROM fact_order
           WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT CAST(f.cohort_month AS INTEGER) AS cohort_month,
       CAST((a.month // 100 * 12 + a.month % 100) - (f.cohort_month // 100 * 12 + f.cohort_month % 100)
            AS INTEGER) AS months_since,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active
FROM active a JOIN firsts f USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 3
"""

ORPHAN_FACT_ROWS_SQL = LOADED_WAREHOUSE_CTES + """
SELECT 'order_customer' AS check_name, CAST(count(*) AS BIGINT) AS rows FROM fact_order o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'detail_product', count(*) FROM fact_order_detail d
WHERE d.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = d.product_id)
UNION ALL
SELECT 'detail_order', count(*) FROM fact_order_detail d
WHERE NOT EXISTS (SELECT 1 FROM fact_order o WHERE o.order_id = d.order_id)
UNION ALL
SELECT 'order_rate', count(*) FROM fact_order o
WHERE NOT EXISTS (SELECT 1 FROM fact_exchange_rate r
                  WHERE r.date_key = o.date_key AND r.currency_key = o.currency_key)
"""

ORDER_TOTALS_IN_CURRENCIES_SQL = LOADED_WAREHOUSE_CTES + """,
orders AS (
  SELECT DISTINCT order_id, date_key, total_price,
         make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) AS day
  FROM fact_order
),
syms AS (SELECT DISTINCT symbol FROM rate_quotes WHERE base = 'USD'),
q AS (SELECT DISTINCT symbol, rate_date, rate FROM rate_quotes WHERE base = 'USD')
SELECT o.order_id, o.date_key, o.total_price, s.symbol,
       CAST(round(o.total_price * (SELECT q.rate FROM q WHERE q.symbol = s.symbol AND q.rate_date <= o.day
                                   ORDER BY q.rate_date DESC LIMIT 1), 2) AS DECIMAL(38,2))
         AS total_converted
FROM orders o CROSS JOIN syms s
"""

_DOCS_ONLY = "WITH " + _PARSED_DOCS

FLATTEN_ORDERS_SQL = _DOCS_ONLY + """
SELECT id AS order_id, customer.id AS customer_id, customer.name AS customer_name,
       customer.email AS customer_email, total_price, created_at, order_datetime, date_key,
       2 AS currency_key, batch_no
FROM timed
"""

EXPLODE_LINE_ITEMS_SQL = _DOCS_ONLY + """
SELECT order_id, total_price, created_at, li.id AS line_id, li.product_id AS product_id,
       li.product_sku AS product_sku, li.product_name AS product_name, li.price AS price,
       order_datetime, date_key, 2 AS currency_key
FROM (SELECT id AS order_id, total_price, created_at, order_datetime, date_key,
             unnest(line_items) AS li FROM timed) x
"""

PARSE_ORDER_TIMES_SQL = _DOCS_ONLY + """
SELECT DISTINCT created_at, order_datetime, order_date, date_key FROM timed
WHERE created_at IS NOT NULL
"""

PREVIEW_TABLES_SQL = OFFERED_CTES + """,
p AS (
  SELECT 'dim_customer' AS table_name, customer_id AS key_value,
         row_number() OVER (ORDER BY customer_id NULLS LAST, customer_name NULLS LAST,
                            customer_email NULLS LAST) AS position FROM off_customer
  UNION ALL
  SELECT 'dim_product', product_id, row_number() OVER (ORDER BY product_id NULLS LAST,
         product_sku NULLS LAST, product_name NULLS LAST) FROM off_product
  UNION ALL
  SELECT 'fact_exchange_rate', date_key, row_number() OVER (ORDER BY date_key NULLS LAST,
         currency_key NULLS LAST, order_date NULLS LAST, exchange_rate NULLS LAST) FROM off_rate
  UNION ALL
  SELECT 'fact_order', order_id, row_number() OVER (ORDER BY order_id NULLS LAST,
         customer_id NULLS LAST, total_price NULLS LAST, order_datetime NULLS LAST,
         date_key NULLS LAST, currency_key NULLS LAST) FROM off_order
  UNION ALL
  SELECT 'fact_order_detail', order_id, row_number() OVER (ORDER BY order_id NULLS LAST,
         product_order_id NULLS LAST, product_id NULLS LAST, sale_price NULLS LAST,
         date_key NULLS LAST, currency_key NULLS LAST) FROM off_detail
)
SELECT table_name, CAST(position AS INTEGER) AS position, CAST(key_value AS BIGINT) AS key_value
FROM p WHERE position <= 2
"""

RATE_REQUEST_URLS_SQL = _DOCS_ONLY + """
SELECT DISTINCT order_date,
       'https://fx.ratesvc.example/api/' || strftime(order_date, '%Y-%m-%d') || '?symbols=CAD&base=USD'
         AS request_url
FROM timed WHERE order_date IS NOT NULL
"""

RATES_ASOF_SQL = OFFERED_CTES + """
SELECT d.order_date,
       (SELECT max(q.rate_date) FROM cad_quotes q WHERE q.rate_date <= d.order_date) AS rate_date,
       d.exchange_rate
FROM off_rate d
"""

RATES_EXACT_SQL = OFFERED_CTES + """
SELECT d.order_date, q.rate AS exchange_rate
FROM off_days d LEFT JOIN cad_quotes q ON q.rate_date = d.order_date
WHERE d.order_date IS NOT NULL
"""

WEEKEND_RATE_CARRY_SQL = OFFERED_CTES + """,
per_day AS (SELECT order_date, count(*) AS documents FROM timed WHERE order_date IS NOT NULL GROUP BY 1)
SELECT p.order_date,
       (SELECT max(q.rate_date) FROM cad_quotes q WHERE q.rate_date < p.order_date) AS rate_date,
       CAST(p.order_date - (SELECT max(q.rate_date) FROM cad_quotes q WHERE q.rate_date < p.order_date)
            AS INTEGER) AS days_carried,
       CAST(p.documents AS BIGINT) AS documents
FROM per_day p
WHERE NOT EXISTS (SELECT 1 FROM cad_quotes q WHERE q.rate_date = p.order_date)
"""

LATE_DOCUMENTS_SQL = _DOCS_ONLY + """,
w AS (
  SELECT DISTINCT id AS order_id, created_at, batch_no,
         CAST(floor((order_date - DATE '2019-01-07') / 7) + 1 AS INTEGER) AS order_week
  FROM timed
)
SELECT order_id, created_at, batch_no, order_week, CAST(batch_no - order_week AS INTEGER) AS weeks_late
FROM w WHERE batch_no - order_week >= 2
"""

UTC_DAY_SHIFT_ORDERS_SQL = _DOCS_ONLY + """,
o AS (
  SELECT DISTINCT id AS order_id, created_at, order_datetime,
         regexp_extract(created_at, '([+-])(\\d{2}):(\\d{2})$', 1) AS sgn,
         CAST(regexp_extract(created_at, '([+-])(\\d{2}):(\\d{2})$', 2) AS INTEGER) AS hh,
         CAST(regexp_extract(created_at, '([+-])(\\d{2}):(\\d{2})$', 3) AS INTEGER) AS mm
  FROM timed WHERE regexp_matches(created_at, '[+-]\\d{2}:\\d{2}$')
),
u AS (
  SELECT order_id, created_at, CAST(order_datetime AS DATE) AS written_date,
         CAST(order_datetime - (CASE WHEN sgn = '-' THEN -1 ELSE 1 END) * (hh * 60 + mm)
              * INTERVAL 1 MINUTE AS DATE) AS utc_date
  FROM o
)
SELECT * FROM u WHERE written_date <> utc_date
"""

ORDERS_WITHOUT_LINES_SQL = _DOCS_ONLY + """
SELECT CAST(date_key // 100 AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS documents,
       CAST(count(*) FILTER (WHERE line_items IS NULL) AS BIGINT) AS null_lines,
       CAST(count(*) FILTER (WHERE len(line_items) = 0) AS BIGINT) AS empty_lines
FROM timed GROUP BY 1
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH d AS (
  SELECT DISTINCT id, customer, total_price, created_at, line_items FROM order_docs
  WHERE id IS NOT NULL
)
SELECT id AS order_id, total_price, CAST(coalesce(len(line_items), 0) AS INTEGER) AS lines,
       CAST(coalesce((SELECT sum(x.price) FROM (SELECT unnest(line_items) AS x) t), 0)
            AS DECIMAL(38,2)) AS line_total,
       CAST(total_price - coalesce((SELECT sum(x.price) FROM (SELECT unnest(line_items) AS x) t), 0)
            AS DECIMAL(38,2)) AS difference
FROM d
"""

DUPLICATE_DOCUMENTS_SQL = """
WITH d AS (
  SELECT id, batch_no, row(customer, total_price, created_at, line_items) AS doc FROM order_docs
  WHERE id IS NOT NULL
)
SELECT id AS order_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT doc) AS BIGINT) AS versions,
       CAST(count(DISTINCT batch_no) AS BIGINT) AS batches,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM d GROUP BY id HAVING count(*) > 1
"""

SKU_SHARED_BY_PRODUCTS_SQL = """
WITH l AS (SELECT unnest(line_items) AS li FROM order_docs)
SELECT li.product_sku AS product_sku, CAST(count(DISTINCT li.product_id) AS BIGINT) AS product_ids,
       CAST(count(*) AS BIGINT) AS lines
FROM l WHERE li.product_sku IS NOT NULL GROUP BY 1 HAVING count(DISTINCT li.product_id) >= 2
"""

CUSTOMER_EMAIL_VERSIONS_SQL = """
WITH r AS (
  SELECT customer.id AS customer_id, customer.email AS email FROM order_docs
  WHERE customer.id IS NOT NULL AND customer.email IS NOT NULL
)
SELECT customer_id, CAST(count(DISTINCT email) AS BIGINT) AS exact_emails,
       CAST(count(DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) AS BIGINT)
         AS normalized_emails
FROM r GROUP BY 1 HAVING count(DISTINCT email) >= 2
"""

PRODUCT_NAME_HISTORY_SQL = _DOCS_ONLY + """,
l AS (SELECT order_datetime, unnest(line_items) AS li FROM timed)
SELECT li.product_id AS product_id, li.product_name AS product_name,
       min(order_datetime) AS first_seen, max(order_datetime) AS last_seen,
       CAST(count(*) AS BIGINT) AS lines
FROM l WHERE li.product_id IS NOT NULL AND li.product_name IS NOT NULL GROUP BY 1, 2
"""

IGNORED_CUSTOMER_CHANGES_SQL = OFFERED_CTES + """
SELECT o.customer_id, o.customer_name AS offered_name, o.customer_email AS offered_email,
       CAST((SELECT count(*) FROM dw_customer s WHERE s.customer_id = o.customer_id) AS BIGINT)
         AS stored_versions
FROM off_customer o
WHERE o.customer_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM dw_customer s WHERE s.customer_id = o.customer_id)
  AND NOT EXISTS (SELECT 1 FROM dw_customer s WHERE s.customer_id = o.customer_id
                  AND s.customer_name IS NOT DISTINCT FROM o.customer_name
                  AND s.customer_email IS NOT DISTINCT FROM o.customer_email)
"""

IGNORED_PRODUCT_RENAMES_SQL = OFFERED_CTES + """
SELECT o.product_id, o.product_sku AS offered_sku, o.product_name AS offered_name
FROM off_product o
WHERE o.product_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM dw_product s WHERE s.product_id = o.product_id)
  AND NOT EXISTS (SELECT 1 FROM dw_product s WHERE s.product_id = o.product_id
                  AND s.product_sku IS NOT DISTINCT FROM o.product_sku
                  AND s.product_name IS NOT DISTINCT FROM o.product_name)
"""

ORDER_VERSIONS_IN_BATCH_SQL = OFFERED_CTES + """
SELECT order_id, CAST(count(*) AS BIGINT) AS versions,
       NOT EXISTS (SELECT 1 FROM dw_order s WHERE s.order_id = o.order_id) AS all_inserted
FROM off_order o WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

LOST_DETAIL_LINES_SQL = OFFERED_CTES + """
SELECT o.product_order_id, o.order_id, o.product_id, o.sale_price
FROM off_detail o
WHERE NOT EXISTS (SELECT 1 FROM dw_order_detail s WHERE s.product_order_id = o.product_order_id)
  AND EXISTS (SELECT 1 FROM dw_order_detail s
              WHERE s.order_id = o.order_id AND s.product_id = o.product_id)
"""

RATE_REVISION_REPORT_SQL = """
WITH q AS (SELECT DISTINCT rate_date, rate FROM rate_quotes WHERE base = 'USD' AND symbol = 'CAD'),
s AS (
  SELECT date_key, exchange_rate AS stored_rate,
         (SELECT q.rate FROM q WHERE q.rate_date <= r.order_date ORDER BY q.rate_date DESC LIMIT 1)
           AS quoted_rate
  FROM dw_exchange_rate r WHERE currency_key = 2
)
SELECT date_key, stored_rate, quoted_rate,
       CAST(stored_rate - quoted_rate AS DECIMAL(19,10)) AS difference
FROM s WHERE quoted_rate IS NULL OR stored_rate <> quoted_rate
"""

RATE_FEED_GAPS_SQL = """
WITH spans AS (SELECT base, symbol, min(rate_date) AS lo, max(rate_date) AS hi FROM rate_quotes
               GROUP BY 1, 2),
cal AS (
  SELECT base, symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date
  FROM spans
)
SELECT c.base, c.symbol, c.missing_date FROM cal c
WHERE isodow(c.missing_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM rate_quotes q WHERE q.base = c.base AND q.symbol = c.symbol
                  AND q.rate_date = c.missing_date)
"""

LOAD_CUSTOMERS_SQL = LOADED_WAREHOUSE_CTES + "\nSELECT * FROM new_customer"
LOAD_PRODUCTS_SQL = LOADED_WAREHOUSE_CTES + "\nSELECT * FROM new_product"
LOAD_EXCHANGE_RATES_SQL = LOADED_WAREHOUSE_CTES + "\nSELECT * FROM new_rate"
LOAD_ORDERS_SQL = LOADED_WAREHOUSE_CTES + "\nSELECT * FROM new_order"

LOAD_WAREHOUSE_SQL = LOADED_WAREHOUSE_CTES + """
SELECT 'dim_customer' AS table_name, CAST((SELECT count(*) FROM off_customer) AS BIGINT) AS offered,
       CAST((SELECT count(*) FROM new_customer) AS BIGINT) AS inserted
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM off_product), (SELECT count(*) FROM new_product)
UNION ALL SELECT 'fact_exchange_rate', (SELECT count(*) FROM off_rate), (SELECT count(*) FROM new_rate)
UNION ALL SELECT 'fact_order', (SELECT count(*) FROM off_order), (SELECT count(*) FROM new_order)
UNION ALL SELECT 'fact_order_detail', (SELECT count(*) FROM off_detail), (SELECT count(*) FROM new_detail)
"""

RELOAD_SAME_BATCH_NOOP_SQL = OFFERED_CTES + """
SELECT 'dim_customer' AS table_name,
       CAST((SELECT count(*) FROM off_customer WHERE customer_id IS NULL) AS BIGINT) AS second_inserted
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM off_product WHERE product_id IS NULL)
UNION ALL SELECT 'fact_exchange_rate',
          (SELECT count(*) FROM off_rate WHERE date_key IS NULL OR currency_key IS NULL)
UNION ALL SELECT 'fact_order', (SELECT count(*) FROM off_order WHERE order_id IS NULL)
UNION ALL SELECT 'fact_order_detail',
          (SELECT count(*) FROM off_detail WHERE order_id IS NULL OR product_id IS NULL)
"""

RESUME_INTERRUPTED_LOAD_SQL = LOADED_WAREHOUSE_CTES + """
SELECT 'dim_customer' AS table_name, CAST((SELECT count(*) FROM dim_customer) AS BIGINT) AS final_rows
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'fact_exchange_rate', (SELECT count(*) FROM fact_exchange_rate)
UNION ALL SELECT 'fact_order', (SELECT count(*) FROM fact_order)
UNION ALL SELECT 'fact_order_detail', (SELECT count(*) FROM fact_order_detail)
"""

LOAD_BATCHES_IN_ORDER_SQL = "WITH " + _PARSED_DOCS + """,
b_customer AS (SELECT DISTINCT customer.id AS k1, NULL AS k2, customer.name, customer.email, batch_no
               FROM order_docs),
b_product AS (SELECT DISTINCT li.product_id AS k1, NULL AS k2, li.product_sku, li.product_name, batch_no
              FROM (SELECT batch_no, unnest(line_items) AS li FROM order_docs) x),
b_rate AS (SELECT DISTINCT date_key AS k1, 2 AS k2, order_date, batch_no FROM timed),
b_order AS (SELECT DISTINCT id AS k1, NULL AS k2, customer.id, total_price, order_datetime,
                            date_key, batch_no FROM timed),
b_detail AS (SELECT DISTINCT order_id AS k1, li.product_id AS k2, li.id, li.price, date_key, batch_no
             FROM (SELECT id AS order_id, date_key, batch_no, unnest(line_items) AS li FROM timed) x),
flags AS (
  SELECT 'dim_customer' AS table_name, batch_no,
         k1 IS NULL OR (NOT EXISTS (SELECT 1 FROM dw_customer s WHERE s.customer_id = b.k1)
                        AND batch_no = (SELECT min(c.batch_no) FROM b_customer c WHERE c.k1 = b.k1)) AS ins
  FROM b_customer b
  UNION ALL
  SELECT 'dim_product', batch_no,
         k1 IS NULL OR (NOT EXISTS (SELECT 1 FROM dw_product s WHERE s.product_id = b.k1)
                        AND batch_no = (SELECT min(c.batch_no) FROM b_product c WHERE c.k1 = b.k1))
  FROM b_product b
  UNION ALL
  SELECT 'fact_exchange_rate', batch_no,
         k1 IS NULL OR (NOT EXISTS (SELECT 1 FROM dw_exchange_rate s
                                    WHERE s.date_key = b.k1 AND s.currency_key = b.k2)
                        AND batch_no = (SELECT min(c.batch_no) FROM b_rate c WHERE c.k1 = b.k1))
  FROM b_rate b
  UNION ALL
  SELECT 'fact_order', batch_no,
         k1 IS NULL OR (NOT EXISTS (SELECT 1 FROM dw_order s WHERE s.order_id = b.k1)
                        AND batch_no = (SELECT min(c.batch_no) FROM b_order c WHERE c.k1 = b.k1))
  FROM b_order b
  UNION ALL
  SELECT 'fact_order_detail', batch_no,
         k1 IS NULL OR k2 IS NULL
         OR (NOT EXISTS (SELECT 1 FROM dw_order_detail s WHERE s.order_id = b.k1 AND s.product_id = b.k2)
             AND batch_no = (SELECT min(c.batch_no) FROM b_detail c WHERE c.k1 = b.k1 AND c.k2 = b.k2))
  FROM b_detail b
),
grid AS (
  SELECT b.batch_no, t.table_name
  FROM (SELECT DISTINCT batch_no FROM order_docs) b,
       (VALUES ('dim_customer'), ('dim_product'), ('fact_exchange_rate'), ('fact_order'),
               ('fact_order_detail')) t(table_name)
)
SELECT CAST(g.batch_no AS INTEGER) AS batch_no, g.table_name,
       CAST((SELECT count(*) FROM flags f WHERE f.table_name = g.table_name AND f.batch_no = g.batch_no
             AND f.ins) AS BIGINT) AS inserted
FROM grid g
"""

_ANSWERS = """
answers AS (
  SELECT request_url, arg_max(body, attempt) AS body FROM rate_responses GROUP BY 1
),
answered AS (
  SELECT request_url,
         CASE WHEN json_valid(body)
                   AND json_type(body, '$.rates') = 'OBJECT'
                   AND json_type(body, '$.rates.CAD') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(body, '$.rates.CAD') AS DECIMAL(18,10)) END AS rate
  FROM answers
)"""

EXTRACT_RATES_SQL = """
SELECT request_url, attempt, status,
       CASE WHEN json_valid(body) AND json_type(body, '$.rates') = 'OBJECT'
                 AND json_type(body, '$.rates.CAD') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(body, '$.rates.CAD') AS DECIMAL(18,10)) END AS rate,
       CASE WHEN json_valid(body) AND json_type(body, '$.date') = 'VARCHAR'
            THEN TRY_CAST(json_extract_string(body, '$.date') AS DATE) END AS quote_date
FROM rate_responses
"""

RATES_FROM_SERVICE_SQL = OFFERED_CTES + "," + _ANSWERS + """
SELECT d.date_key, d.currency_key, d.order_date, a.rate AS exchange_rate
FROM off_days d
LEFT JOIN answered a
  ON a.request_url = 'https://fx.ratesvc.example/api/' || strftime(d.order_date, '%Y-%m-%d')
                     || '?symbols=CAD&base=USD'
WHERE d.order_date IS NOT NULL
"""

LOAD_WAREHOUSE_FROM_SERVICE_SQL = LOAD_WAREHOUSE_SQL

LOAD_WAREHOUSE_WITH_KEY_BUCKETS_SQL = LOAD_WAREHOUSE_SQL

UPSERT_CUSTOMERS_LATEST_SQL = _DOCS_ONLY + """,
v AS (
  SELECT customer_id, customer_name, customer_email, 0 AS batch_no,
         CAST(NULL AS TIMESTAMP) AS order_datetime FROM dw_customer
  UNION ALL
  SELECT customer.id, customer.name, customer.email, batch_no, order_datetime FROM timed
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC,
             order_datetime DESC NULLS LAST, customer_email DESC NULLS FIRST,
             customer_name DESC NULLS FIRST) AS rn
  FROM v WHERE customer_id IS NOT NULL
)
SELECT customer_id, customer_name, customer_email FROM r WHERE rn = 1
"""

UPSERT_PRODUCTS_LATEST_SQL = _DOCS_ONLY + """,
v AS (
  SELECT product_id, product_sku, product_name, 0 AS batch_no,
         CAST(NULL AS TIMESTAMP) AS order_datetime FROM dw_product
  UNION ALL
  SELECT li.product_id, li.product_sku, li.product_name, batch_no, order_datetime
  FROM (SELECT batch_no, order_datetime, unnest(line_items) AS li FROM timed) x
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_no DESC,
             order_datetime DESC NULLS LAST, product_name DESC NULLS FIRST,
             product_sku DESC NULLS FIRST) AS rn
  FROM v WHERE product_id IS NOT NULL
)
SELECT product_id, product_sku, product_name FROM r WHERE rn = 1
"""

UPSERT_ORDERS_LATEST_SQL = _DOCS_ONLY + """,
v AS (
  SELECT order_id, customer_id, total_price, order_datetime, date_key, currency_key, 0 AS batch_no
  FROM dw_order
  UNION ALL
  SELECT DISTINCT id, customer.id, total_price, order_datetime, date_key, 2, batch_no FROM timed
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC,
             total_price DESC NULLS FIRST, order_datetime DESC NULLS LAST,
             customer_id DESC NULLS LAST) AS rn
  FROM v WHERE order_id IS NOT NULL
)
SELECT order_id, customer_id, total_price, order_datetime, date_key, currency_key FROM r WHERE rn = 1
"""

CUSTOMER_HISTORY_SCD2_SQL = _DOCS_ONLY + """,
o AS (
  SELECT customer.id AS customer_id, customer.name AS customer_name,
         customer.email AS customer_email, order_datetime, batch_no,
         lag(customer.name) OVER w AS prev_name, lag(customer.email) OVER w AS prev_email,
         row_number() OVER w AS rn
  FROM timed WHERE customer.id IS NOT NULL
  WINDOW w AS (PARTITION BY customer.id ORDER BY order_datetime NULLS LAST, batch_no,
               customer.name NULLS LAST, customer.email NULLS LAST)
),
s AS (
  SELECT customer_id, customer_name, customer_email, order_datetime AS valid_from, batch_no
  FROM o
  WHERE rn = 1 OR prev_name IS DISTINCT FROM customer_name OR prev_email IS DISTINCT FROM customer_email
)
SELECT customer_id, customer_name, customer_email, valid_from,
       lead(valid_from) OVER w2 AS valid_to, lead(valid_from) OVER w2 IS NULL AS is_current
FROM s
WINDOW w2 AS (PARTITION BY customer_id ORDER BY valid_from NULLS LAST, batch_no,
              customer_name NULLS LAST, customer_email NULLS LAST)
"""

CUSTOMER_ORDER_SEQUENCE_SQL = LOADED_WAREHOUSE_CTES + """,
d AS (SELECT DISTINCT customer_id, order_id, order_datetime FROM fact_order
      WHERE customer_id IS NOT NULL AND order_id IS NOT NULL)
SELECT customer_id, order_id, order_datetime,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       CAST(CAST(order_datetime AS DATE) - CAST(lag(order_datetime) OVER w AS DATE) AS INTEGER)
         AS days_since_previous
FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY order_datetime, order_id)
"""

BACKFILL_EXCHANGE_RATES_SQL = """
WITH used AS (
  SELECT date_key, currency_key FROM dw_order WHERE currency_key = 2
  UNION SELECT date_key, currency_key FROM dw_order_detail WHERE currency_key = 2
),
needed AS (
  SELECT u.date_key, u.currency_key,
         make_date(u.date_key // 10000, u.date_key // 100 % 100, u.date_key % 100) AS order_date
  FROM used u
  WHERE NOT EXISTS (SELECT 1 FROM dw_exchange_rate s
                    WHERE s.date_key = u.date_key AND s.currency_key = u.currency_key)
),
q AS (SELECT DISTINCT rate_date, rate FROM rate_quotes WHERE base = 'USD' AND symbol = 'CAD')
SELECT date_key, currency_key, order_date,
       (SELECT q.rate FROM q WHERE q.rate_date <= n.order_date ORDER BY q.rate_date DESC LIMIT 1)
         AS exchange_rate
FROM needed n
"""

EXPORT_STAR_SCHEMA_SQL = LOADED_WAREHOUSE_CTES + """
SELECT 'fact_order' AS table_name, CAST(date_key // 100 AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS rows FROM fact_order GROUP BY 2
UNION ALL
SELECT 'fact_order_detail', CAST(date_key // 100 AS INTEGER), count(*) FROM fact_order_detail GROUP BY 2
UNION ALL
SELECT 'fact_exchange_rate', CAST(date_key // 100 AS INTEGER), count(*) FROM fact_exchange_rate GROUP BY 2
"""

FREQUENT_PRODUCT_PAIRS_SQL = LOADED_WAREHOUSE_CTES + """,
b AS (SELECT DISTINCT order_id, product_id FROM fact_order_detail
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.product_a, p.product_b, CAST(p.together AS BIGINT) AS orders_together,
       CAST(sa.n AS BIGINT) AS orders_a, CAST(sb.n AS BIGINT) AS orders_b
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b
"""

APPROX_TOP_PRODUCTS_SQL = LOADED_WAREHOUSE_CTES + """
SELECT product_id, CAST(count(*) AS BIGINT) AS lines_est FROM fact_order_detail
WHERE product_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""

VALIDATE_ORDER_BATCH_SQL = _DOCS_ONLY + """,
l AS (SELECT unnest(line_items) AS li FROM order_docs),
c AS (
  SELECT count(*) FILTER (WHERE created_at IS NULL) AS created_at_null,
         count(*) FILTER (WHERE created_at IS NOT NULL AND order_datetime IS NULL) AS created_at_unparseable,
         count(*) FILTER (WHERE id IS NULL) AS id_null,
         count(*) FILTER (WHERE customer IS NULL) AS customer_null,
         count(*) FILTER (WHERE customer IS NOT NULL AND customer.id IS NULL) AS customer_id_null,
         count(*) FILTER (WHERE total_price IS NULL) AS total_price_null,
         count(*) FILTER (WHERE line_items IS NULL) AS line_items_null
  FROM timed
),
lc AS (
  SELECT count(*) FILTER (WHERE li.id IS NULL) AS line_id_null,
         count(*) FILTER (WHERE li.product_id IS NULL) AS product_id_null,
         count(*) FILTER (WHERE li.price IS NULL) AS price_null,
         count(*) FILTER (WHERE li.price < 0) AS price_negative
  FROM l
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'created_at_null' AS rule, created_at_null AS rows FROM c
  UNION ALL SELECT 'created_at_unparseable', created_at_unparseable FROM c
  UNION ALL SELECT 'id_null', id_null FROM c
  UNION ALL SELECT 'customer_null', customer_null FROM c
  UNION ALL SELECT 'customer_id_null', customer_id_null FROM c
  UNION ALL SELECT 'total_price_null', total_price_null FROM c
  UNION ALL SELECT 'line_items_null', line_items_null FROM c
  UNION ALL SELECT 'line_id_null', line_id_null FROM lc
  UNION ALL SELECT 'product_id_null', product_id_null FROM lc
  UNION ALL SELECT 'price_null', price_null FROM lc
  UNION ALL SELECT 'price_negative', price_negative FROM lc
) t
"""

PAGES_WITHOUT_USABLE_RESPONSE_SQL = """
SELECT DISTINCT url FROM doc_fetches f
WHERE NOT EXISTS (SELECT 1 FROM doc_fetches g
                  WHERE g.url = f.url AND g.status = 200 AND json_valid(g.body)
                    AND json_type(g.body) = 'ARRAY')
"""

CUSTOMER_IDENTITY_RESOLUTION_SQL = """
WITH RECURSIVE seen AS (
  SELECT customer.id AS id, customer.email AS email FROM order_docs WHERE customer.id IS NOT NULL
  UNION ALL
  SELECT customer_id, customer_email FROM dw_customer WHERE customer_id IS NOT NULL
),
links AS (
  SELECT DISTINCT id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS link FROM seen
  WHERE email IS NOT NULL AND lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) <> ''
),
pairs AS (
  SELECT DISTINCT a.id AS src, b.id AS dst FROM links a JOIN links b USING (link)
),
reach(src, dst) AS (
  SELECT id, id FROM (SELECT DISTINCT id FROM seen) n
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst
),
clusters AS (SELECT src AS customer_id, min(dst) AS cluster_id FROM reach GROUP BY 1)
SELECT customer_id, cluster_id,
       CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM clusters
"""

WAREHOUSE_KEY_CONFLICTS_SQL = LOADED_WAREHOUSE_CTES + """,
k AS (
  SELECT 'dim_customer' AS table_name, CAST(customer_id AS VARCHAR) AS k, customer_id IS NULL AS null_key
  FROM dim_customer
  UNION ALL SELECT 'dim_product', CAST(product_id AS VARCHAR), product_id IS NULL FROM dim_product
  UNION ALL SELECT 'fact_exchange_rate', date_key || '/' || currency_key,
                   date_key IS NULL OR currency_key IS NULL FROM fact_exchange_rate
  UNION ALL SELECT 'fact_order', CAST(order_id AS VARCHAR), order_id IS NULL FROM fact_order
  UNION ALL SELECT 'fact_order_detail', order_id || '/' || product_id,
                   order_id IS NULL OR product_id IS NULL FROM fact_order_detail
),
g AS (SELECT table_name, k, count(*) AS n FROM k WHERE NOT null_key GROUP BY 1, 2)
SELECT t.table_name,
       CAST((SELECT count(*) FROM g WHERE g.table_name = t.table_name AND n > 1) AS BIGINT) AS repeated_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM g WHERE g.table_name = t.table_name AND n > 1) AS BIGINT)
         AS rows_of_repeated_keys,
       CAST((SELECT count(*) FROM k WHERE k.table_name = t.table_name AND null_key) AS BIGINT) AS null_key_rows
FROM (VALUES ('dim_customer'), ('dim_product'), ('fact_exchange_rate'), ('fact_order'),
             ('fact_order_detail')) t(table_name)
"""

_INT = "('NULL', 'UBIGINT', 'BIGINT')"
_NUM = "('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')"
_STR = "('NULL', 'VARCHAR')"

QUARANTINE_ORDER_JSON_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, body FROM order_json_text WHERE NOT regexp_full_match(body, '\\s*')
),
t AS (
  SELECT l.*, json_valid(body) AS ok_json,
         CASE WHEN json_valid(body) THEN json_type(body) END AS top
  FROM l
),
typed AS (
  SELECT t.*,
    CASE WHEN ok_json AND top = 'OBJECT' THEN
      coalesce(json_type(body, '$.id') IN {_INT}, true)
      AND coalesce(json_type(body, '$.total_price') IN {_NUM}, true)
      AND coalesce(json_type(body, '$.created_at') IN {_STR}, true)
      AND coalesce(json_type(body, '$.customer') = 'NULL' OR (json_type(body, '$.customer') = 'OBJECT'
            AND coalesce(json_type(body, '$.customer.id') IN {_INT}, true)
            AND coalesce(json_type(body, '$.customer.name') IN {_STR}, true)
            AND coalesce(json_type(body, '$.customer.email') IN {_STR}, true)), true)
      AND coalesce(json_type(body, '$.line_items') = 'NULL' OR (json_type(body, '$.line_items') = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(body, '$.line_items[*]'), lambda x:
                  json_type(x) = 'OBJECT'
                  AND coalesce(json_type(x, '$.id') IN {_INT}, true)
                  AND coalesce(json_type(x, '$.product_id') IN {_INT}, true)
                  AND coalesce(json_type(x, '$.product_sku') IN {_STR}, true)
                  AND coalesce(json_type(x, '$.product_name') IN {_STR}, true)
                  AND coalesce(json_type(x, '$.price') IN {_NUM}, true))), true)), true)
    END AS ok_types,
    CASE WHEN ok_json AND top = 'OBJECT' THEN json_extract_string(body, '$.created_at') END AS created
  FROM t
),
r AS (
  SELECT file_name, line_no, body,
    CASE WHEN NOT ok_json THEN 'not_json'
         WHEN top <> 'OBJECT' THEN 'not_object'
         WHEN NOT ok_types THEN 'bad_type'
         WHEN created IS NULL
              OR NOT regexp_full_match(created, {_ISO.replace("'^", "'").replace("$'", "'")})
              OR TRY_CAST(regexp_extract(created, {_ISO}, 1) || ' ' || regexp_extract(created, {_ISO}, 2)
                          || ':' || regexp_extract(created, {_ISO}, 3) || ':'
                          || regexp_extract(created, {_ISO}, 4) AS TIMESTAMP) IS NULL
           THEN 'bad_created_at'
    END AS reason
  FROM typed
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_DOCUMENT_STRUCTURE = (
    '{"id": "BIGINT", "customer": {"id": "BIGINT", "name": "VARCHAR", "email": "VARCHAR"}, '
    '"total_price": "DECIMAL(18,2)", "created_at": "VARCHAR", "line_items": [{"id": "BIGINT", '
    '"product_id": "BIGINT", "product_sku": "VARCHAR", "product_name": "VARCHAR", '
    '"price": "DECIMAL(18,2)"}]}')

INGEST_ORDER_JSON_LINES_SQL = QUARANTINE_ORDER_JSON_SQL.replace(
    "SELECT * FROM r WHERE reason IS NOT NULL", f"""
, good AS (
  SELECT file_name, line_no, json_transform(body, '{_DOCUMENT_STRUCTURE}') AS d FROM r
  WHERE reason IS NULL
)
SELECT file_name, line_no, d.id AS id, d.customer AS customer, d.total_price AS total_price,
       d.created_at AS created_at, d.line_items AS line_items
FROM good""")

INGEST_FETCHED_PAGES_SQL = f"""
WITH usable AS (
  SELECT url, arg_max(body, fetched_at) AS body FROM doc_fetches
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
  GROUP BY url
),
arrays AS (SELECT url, json_extract(body, '$[*]') AS arr FROM usable),
elements AS (
  SELECT url, unnest(range(1, len(arr) + 1)) AS element_no, unnest(arr) AS e FROM arrays
),
typed AS (
  SELECT url, CAST(element_no AS INTEGER) AS element_no, json_transform(e, '{_DOCUMENT_STRUCTURE}') AS d
  FROM elements WHERE json_type(e) = 'OBJECT'
)
SELECT url, element_no, d.id AS id, d.customer AS customer, d.total_price AS total_price,
       d.created_at AS created_at, d.line_items AS line_items
FROM typed
"""

# Which rows are new does not depend on where the rates come from.
REPLAY_BATCHES_FROM_SERVICE_SQL = LOAD_BATCHES_IN_ORDER_SQL

ORDER_LINE_MART_SQL = LOADED_WAREHOUSE_CTES + """,
buyer AS (SELECT order_id, min(customer_id) AS customer_id FROM fact_order GROUP BY 1),
named AS (SELECT customer_id, min(customer_name) AS customer_name FROM dim_customer GROUP BY 1),
product AS (
  SELECT * FROM dim_product
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST, product_sku NULLS LAST) = 1
),
day_rate AS (SELECT date_key, currency_key, max(exchange_rate) AS rate FROM fact_exchange_rate GROUP BY 1, 2)
SELECT d.order_id, d.product_order_id, d.date_key, b.customer_id, n.customer_name, d.product_id,
       p.product_sku, p.product_name, d.sale_price, CAST(round(d.sale_price * r.rate, 2) AS DECIMAL(38,2)) AS sale_price_cad
FROM fact_order_detail d LEFT JOIN buyer b ON b.order_id = d.order_id
LEFT JOIN named n ON n.customer_id = b.customer_id LEFT JOIN product p ON p.product_id = d.product_id
LEFT JOIN day_rate r ON r.date_key = d.date_key AND r.currency_key = d.currency_key
"""


def _unique(table: str, offered: str, new: str, key: str) -> str:
    """Counts for a table with a primary key; ``key`` is null where any part of the key is."""
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {offered}) AS offered,
       count(*) FILTER (WHERE k IS NOT NULL AND n = 1) AS inserted,
       count(*) FILTER (WHERE k IS NULL) AS null_keys, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS conflicts
FROM (SELECT {key} AS k, count(*) OVER (PARTITION BY {key}) AS n FROM {new}) x"""


LOAD_WAREHOUSE_WITH_UNIQUE_KEYS_SQL = LOADED_WAREHOUSE_CTES + " UNION ALL ".join([
    _unique("dim_customer", "off_customer", "new_customer", "customer_id"),
    _unique("dim_product", "off_product", "new_product", "product_id"),
    _unique("fact_exchange_rate", "off_rate", "new_rate", "CAST(date_key AS BIGINT) * 1000 + currency_key"),
    _unique("fact_order", "off_order", "new_order", "order_id"),
    " SELECT 'fact_order_detail', (SELECT count(*) FROM off_detail), (SELECT count(*) FROM new_detail), 0, 0"])

# The lines' rules also hold for the elements of usable pages; good ones stand in for order_docs.
LOAD_WAREHOUSE_FROM_RAW_FEEDS_SQL = INGEST_ORDER_JSON_LINES_SQL.replace("WITH l AS (", """WITH usable AS (
  SELECT url, arg_max(body, fetched_at) AS body FROM doc_fetches
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' GROUP BY url
),
l AS (
  SELECT url AS file_name, 0 AS line_no, CAST(unnest(json_extract(body, '$[*]')) AS VARCHAR) AS body FROM usable
  UNION ALL""").partition("SELECT file_name, line_no, d.id AS id")[0] + """,
order_docs AS (
  SELECT d.id AS id, d.customer AS customer, d.total_price AS total_price, d.created_at AS created_at,
         d.line_items AS line_items FROM good
),""" + LOAD_WAREHOUSE_SQL.removeprefix("WITH ")
