"""Reference SQL for the warehouse checks and reports, for checking the Spark jobs in DuckDB."""

from __future__ import annotations

from martworks.plans.warehouse_sql import (
    STAGE_ORDERS_SQL,
    STAGE_PAYMENTS_SQL,
    STAGE_SESSIONS_SQL,
)

PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS (
  SELECT order_id,
         CASE WHEN count(*) = count(quantity * item_price - discount_amount)
               AND min(quantity * item_price - discount_amount) = max(quantity * item_price - discount_amount)
              THEN min(quantity * item_price - discount_amount) END AS order_amount
  FROM ({STAGE_ORDERS_SQL}) so WHERE order_id IS NOT NULL GROUP BY order_id),
p AS (
  SELECT order_id, count(*) AS paid_count, sum(payment_amount) AS paid_total
  FROM (SELECT DISTINCT * FROM ({STAGE_PAYMENTS_SQL}) sp) d GROUP BY order_id)
SELECT o.order_id, CAST(o.order_amount AS BIGINT) AS order_amount,
       CAST(coalesce(p.paid_count, 0) AS BIGINT) AS paid_count,
       CAST(p.paid_total AS BIGINT) AS paid_total,
       CAST(p.paid_total - o.order_amount AS BIGINT) AS balance
FROM o LEFT JOIN p ON o.order_id = p.order_id
"""

SESSION_ACTIVITY_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', session_start_ts) AS DATE) AS activity_date, device_type,
       count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
       CAST(sum(product_views) AS BIGINT) AS product_views, CAST(sum(add_to_carts) AS BIGINT) AS add_to_carts,
       avg(session_duration_sec) AS avg_duration_sec,
       CASE WHEN sum(product_views) > 0 THEN CAST(sum(add_to_carts) AS DOUBLE) / sum(product_views) END AS cart_rate
FROM (SELECT DISTINCT * FROM ({STAGE_SESSIONS_SQL}) s) d
GROUP BY 1, 2
"""
