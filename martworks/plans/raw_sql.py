"""Reference SQL for the jobs over raw tables, customer history and raw-table generators.

DuckDB queries over the raw tables registered as views.  Keyed draws use the
same MD5-based construction as the Spark jobs, so generated and sampled rows
match value by value.
"""

from __future__ import annotations

from martworks.functions.draws import duckdb_row_text, duckdb_stable_hash, duckdb_uniform
from martworks.plans.shop_sql import key_problems_sql

PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    key_problems_sql(t, k)
    for t, k in [
        ("raw_orders", "order_id"), ("raw_payments", "payment_id"), ("raw_sessions", "session_id"),
        ("raw_customers", "user_id"), ("raw_products", "product_id"),
    ]
)

SURROGATE_KEYS_ORDERED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY session_id NULLS FIRST, user_id NULLS FIRST,
              session_start_ts NULLS FIRST, session_end_ts NULLS FIRST, product_views NULLS FIRST,
              add_to_carts NULLS FIRST, device_type NULLS FIRST, ingested_at NULLS FIRST) AS BIGINT) AS row_key,
       session_id, user_id, session_start_ts, session_end_ts, product_views, add_to_carts, device_type, ingested_at
FROM raw_sessions
"""

_PAYMENT_ROW = duckdb_row_text([
    ("payment_id", "val"), ("order_id", "val"), ("user_id", "val"), ("payment_ts", "ts"),
    ("payment_amount", "val"), ("payment_method", "val"), ("payment_status", "val"),
    ("discount_amount", "val"), ("ingested_at", "ts"),
])

KEYED_SAMPLE_SQL = f"""
SELECT * FROM raw_payments WHERE {duckdb_uniform(1, 'sample', _PAYMENT_ROW)} < 0.8
"""

GEN_RAW_CUSTOMERS_SQL = f"""
SELECT user_id,
       DATE '2026-01-31' - CAST(floor(60.0 + {duckdb_uniform(1, 'registration', 'user_id')} * 300 + 0.5) AS INTEGER)
           AS registration_date,
       ['Kyiv', 'Lviv', 'Odesa'][CAST(floor({duckdb_uniform(1, 'city', 'user_id')} * 3) AS INTEGER) + 1] AS city,
       ['active', 'inactive', 'banned'][CAST(floor({duckdb_uniform(1, 'account_status', 'user_id')} * 3) AS INTEGER) + 1]
           AS account_status
FROM (SELECT DISTINCT user_id FROM raw_orders) u
"""

GEN_RAW_PRODUCTS_SQL = f"""
SELECT product_id,
       CASE WHEN product_id IS NOT NULL THEN 'm_' || CAST(1 + {duckdb_stable_hash('product_id')} % 30 AS VARCHAR) END
           AS merchant_id,
       CASE WHEN product_id IS NOT NULL THEN 'Product ' || product_id END AS product_name,
       ['BrandA', 'BrandB', 'BrandC'][CAST(floor({duckdb_uniform(1, 'brand', 'product_id')} * 3) AS INTEGER) + 1] AS brand,
       CASE WHEN product_id IS NOT NULL THEN CAST(10 + {duckdb_stable_hash('product_id')} % 15 AS BIGINT) END
           AS current_price
FROM (SELECT DISTINCT product_id FROM raw_orders) p
"""

_HISTORY = """
WITH s AS (
  SELECT DISTINCT user_id, registration_date, city, account_status, extracted_at
  FROM raw_customers WHERE user_id IS NOT NULL),
o AS (
  SELECT *, row_number() OVER w = 1 AS is_first,
         row_number() OVER w = 1
           OR registration_date IS DISTINCT FROM lag(registration_date) OVER w
           OR city IS DISTINCT FROM lag(city) OVER w
           OR account_status IS DISTINCT FROM lag(account_status) OVER w AS opens
  FROM s WINDOW w AS (PARTITION BY user_id ORDER BY extracted_at)),
v AS (
  SELECT *, CASE WHEN is_first
                 THEN coalesce(registration_date, CAST(timezone('UTC', extracted_at) AS DATE))
                 ELSE CAST(timezone('UTC', extracted_at) AS DATE) END AS valid_from
  FROM o WHERE opens),
k AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY user_id, valid_from ORDER BY extracted_at DESC) = 1)
SELECT user_id, CAST(row_number() OVER w AS BIGINT) AS version_no, registration_date, city, account_status,
       valid_from, lead(valid_from) OVER w - 1 AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM k WINDOW w AS (PARTITION BY user_id ORDER BY extracted_at)
"""

CUSTOMER_HISTORY_MERGE_SQL = _HISTORY

POINT_IN_TIME_LOOKUP_SQL = f"""
SELECT s.session_id, s.user_id, s.session_start_ts, h.version_no, h.city, h.account_status
FROM raw_sessions s
LEFT JOIN ({_HISTORY}) h
  ON s.user_id = h.user_id
 AND CAST(timezone('UTC', s.session_start_ts) AS DATE) BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '2026-01-31')
"""
