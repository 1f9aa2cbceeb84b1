"""Plain DuckDB statements of what the customer reports return."""

CUSTOMER_TIERS_SQL = """
WITH orders AS (
  SELECT *, quantity * item_price - discount_amount AS amount
  FROM raw_orders WHERE order_status IN ('paid', 'delivered')
), once AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id ORDER BY ingested_at DESC, amount DESC NULLS LAST, encode(user_id) NULLS LAST) AS place
  FROM orders
), spend AS (
  SELECT c.user_id, CAST(coalesce(sum(o.amount), 0) AS DECIMAL(18, 2)) AS lifetime_spend
  FROM (SELECT DISTINCT user_id FROM raw_customers) c
  LEFT JOIN once o ON o.user_id = c.user_id AND o.place = 1
  GROUP BY c.user_id
), ranked AS (
  SELECT *, (rank() OVER (ORDER BY lifetime_spend) - 1) / count(*) OVER () AS below FROM spend
)
SELECT user_id, lifetime_spend, CASE WHEN below < 0.25 THEN 'Standard' WHEN below < 0.5 THEN 'Gold'
  WHEN below < 0.75 THEN 'Diamond' ELSE 'VIP' END AS customer_tier
FROM ranked
"""

ORDER_SESSION_ATTRIBUTION_SQL = """
WITH orders AS (
  SELECT *, row_number() OVER () AS place FROM raw_orders WHERE order_status IN ('paid', 'delivered')
), sessions AS (
  SELECT DISTINCT session_id, user_id, session_start_ts, device_type
  FROM raw_sessions WHERE session_end_ts > session_start_ts
), pairs AS (
  SELECT o.*, s.session_id, s.device_type, s.session_start_ts, row_number() OVER (
    PARTITION BY o.place ORDER BY s.session_start_ts DESC NULLS LAST, encode(s.session_id) DESC NULLS LAST) AS choice
  FROM orders o LEFT JOIN sessions s ON s.user_id = o.user_id AND s.session_start_ts <= o.order_timestamp
)
SELECT order_id, user_id, order_timestamp, traffic_source,
  quantity * item_price - discount_amount AS order_amount, session_id, device_type,
  (epoch_us(order_timestamp) - epoch_us(session_start_ts)) // 1000000 AS seconds_since_start
FROM pairs WHERE choice = 1
"""

ORDER_COHORTS_SQL = """
WITH orders AS (
  SELECT order_id, user_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS month
  FROM raw_orders
  WHERE order_status IN ('paid', 'delivered') AND user_id IS NOT NULL AND order_timestamp IS NOT NULL
), firsts AS (
  SELECT user_id, min(month) AS cohort_month FROM orders GROUP BY user_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_users FROM firsts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(cohort_users) AS cohort_users,
  count(DISTINCT user_id) AS active_users, count(DISTINCT order_id) AS orders,
  count(DISTINCT user_id) / any_value(cohort_users) AS retention
FROM orders JOIN firsts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
"""

MERCHANT_MONTHLY_PAYMENTS_SQL = """
WITH payments AS (
  SELECT payment_id, any_value(order_id) AS order_id, any_value(payment_status) AS status,
    any_value(payment_amount) AS amount, CAST(date_trunc('month', any_value(payment_ts)) AS DATE) AS payment_month
  FROM raw_payments WHERE payment_status IN ('paid', 'refunded') GROUP BY payment_id
), products AS (
  SELECT order_id, min(product_id) AS product_id FROM raw_orders GROUP BY order_id
), merchants AS (
  SELECT product_id, min(merchant_id) AS merchant_id FROM raw_products GROUP BY product_id
)
SELECT merchant_id, payment_month,
  count(*) FILTER (status = 'paid') AS paid_payments,
  coalesce(sum(amount) FILTER (status = 'paid'), 0)::BIGINT AS paid_amount,
  count(*) FILTER (status = 'refunded') AS refunded_payments,
  coalesce(sum(amount) FILTER (status = 'refunded'), 0)::BIGINT AS refunded_amount
FROM payments LEFT JOIN products USING (order_id) LEFT JOIN merchants USING (product_id)
GROUP BY merchant_id, payment_month
"""

VISIT_TO_PAYMENT_FUNNEL_SQL = """
WITH sessions AS (
  SELECT DISTINCT session_id, user_id, session_start_ts, device_type, product_views, add_to_carts
  FROM raw_sessions WHERE session_end_ts > session_start_ts
), orders AS (
  SELECT DISTINCT order_id, user_id, order_timestamp FROM raw_orders
), pairs AS (
  SELECT o.order_id, s.session_id, row_number() OVER (
    PARTITION BY o.order_id, o.user_id, o.order_timestamp
    ORDER BY s.session_start_ts DESC, encode(s.session_id) DESC) AS choice
  FROM orders o JOIN sessions s ON s.user_id = o.user_id AND s.session_start_ts <= o.order_timestamp
), visits AS (
  SELECT session_id, bool_or(order_id IN (SELECT order_id FROM raw_payments WHERE payment_status = 'paid' AND order_id IS NOT NULL)) AS paid
  FROM pairs WHERE choice = 1 GROUP BY session_id
)
SELECT CAST(date_trunc('month', session_start_ts) AS DATE) AS session_month, device_type, count(*) AS sessions,
  count(*) FILTER (product_views > 0) AS viewed, count(*) FILTER (add_to_carts > 0) AS carted,
  count(v.session_id) AS ordered, count(*) FILTER (v.paid) AS paid
FROM sessions s LEFT JOIN visits v USING (session_id)
GROUP BY ALL
"""
