"""Reference SQL for the shop jobs, for checking them in DuckDB.

The generators' draws are MD5-based, so DuckDB repeats them exactly and the
generated tables can be compared value by value.
"""

from __future__ import annotations

from martworks.functions.draws import duckdb_uniform

HINTED_JOIN_SQL = """
SELECT c.customer_id, CAST(t.s AS DECIMAL(20,2)) AS total_spent
FROM shop_customers c
LEFT JOIN (SELECT customer_id, sum(total_amount) AS s FROM shop_orders GROUP BY customer_id) t
  ON c.customer_id = t.customer_id
"""

BUCKETED_LAYOUT_SQL = "SELECT order_id, customer_id, order_date, total_amount FROM shop_orders"

PARTITIONED_LAYOUT_SQL = """
SELECT product_id, product_name, category FROM shop_products WHERE category = 'Електроніка'
"""

GEN_REVIEWS_SQL = f"""
WITH b AS (SELECT (SELECT max(customer_id) FROM shop_customers) AS c,
                  (SELECT max(product_id) FROM shop_products) AS p)
SELECT i AS review_id,
       CAST(1 + floor({duckdb_uniform(1, 'review_customer', 'i')} * CAST(c AS DOUBLE)) AS BIGINT) AS customer_id,
       CAST(1 + floor({duckdb_uniform(1, 'review_product', 'i')} * CAST(p AS DOUBLE)) AS BIGINT) AS product_id,
       CAST(1 + floor({duckdb_uniform(1, 'rating', 'i')} * 5.0) AS INTEGER) AS rating
FROM range(1, 2000001) t(i), b
"""

GEN_ORDERS_SQL = f"""
WITH b AS (SELECT (SELECT max(customer_id) FROM shop_customers) AS c,
                  coalesce((SELECT max(order_id) FROM shop_orders), 0) AS m)
SELECT m + s AS order_id,
       CAST(1 + floor({duckdb_uniform(1, 'order_customer', 's')} * CAST(c AS DOUBLE)) AS BIGINT) AS customer_id,
       DATE '2026-01-31' - CAST(floor({duckdb_uniform(1, 'order_days', 's')} * 365.0) AS INTEGER) AS order_date,
       CAST((5000 + floor({duckdb_uniform(1, 'amount', 's')} * 100000.0 + 0.5)) / 100 AS DECIMAL(10,2)) AS total_amount
FROM range(1, 1000001) t(s), b
WHERE c >= 1
"""

GEN_CUSTOMERS_SQL = f"""
SELECT i AS customer_id, 'Customer_' || CAST(i AS VARCHAR) AS customer_name,
       DATE '2026-01-31' - CAST(floor({duckdb_uniform(1, 'join_days', 'i')} * 1825.0) AS INTEGER) AS join_date,
       ['Північ', 'Південь', 'Схід', 'Захід', 'Центр'][CAST(floor({duckdb_uniform(1, 'region', 'i')} * 5) AS INTEGER) + 1]
           AS region
FROM range(1, (SELECT count(*) FROM shop_customers) + 1) t(i)
"""


def key_problems_sql(table: str, key: str) -> str:
    """NULL or repeated keys of one table with their row and distinct-row counts."""
    return f"""
SELECT '{table}' AS table_name, CAST(a.k AS VARCHAR) AS key_value, a.n AS row_count, d.n AS distinct_rows
FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY 1) a
JOIN (SELECT {key} AS k, count(*) AS n FROM (SELECT DISTINCT * FROM {table}) x GROUP BY 1) d
  ON a.k IS NOT DISTINCT FROM d.k
WHERE a.k IS NULL OR a.n > 1
"""

