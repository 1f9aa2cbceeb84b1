"""Reference SQL for the single-operator queries, for checking them in DuckDB."""

from __future__ import annotations

TABLE_SCAN_SQL = "SELECT * FROM raw_orders"

FILTER_COMPARE_SQL = """
SELECT order_id, quantity, order_status FROM raw_orders WHERE quantity > 2 AND order_status = 'paid'
"""

FILTER_IN_LIST_SQL = """
SELECT payment_id, order_id, payment_method FROM raw_payments WHERE payment_method IN ('card', 'apple_pay')
"""

FILTER_NOT_NULL_SQL = "SELECT session_id, user_id FROM raw_sessions WHERE user_id IS NOT NULL"

FILTER_BETWEEN_SQL = "SELECT order_id, item_price FROM raw_orders WHERE item_price BETWEEN 10 AND 20"

CASE_SEARCHED_SQL = """
SELECT session_id,
       CASE WHEN add_to_carts > 0 THEN 'cart' WHEN product_views > 0 THEN 'browse' ELSE 'bounce' END AS outcome
FROM raw_sessions
"""

CASE_SIMPLE_SQL = """
SELECT payment_id, payment_status,
       CASE payment_status WHEN 'paid' THEN 'settled' WHEN 'refunded' THEN 'returned' ELSE 'other' END
           AS status_label
FROM raw_payments
"""

IF_ELSE_SQL = """
SELECT order_id, CASE WHEN discount_amount > 0 THEN 'discounted' END AS discount_flag FROM raw_orders
"""

COALESCE_DEFAULT_SQL = "SELECT order_id, coalesce(promo_code, 'none') AS promo FROM raw_orders"

CAST_TYPES_SQL = """
SELECT session_id,
       TRY_CAST(user_id AS BIGINT) AS user_number,
       CAST(product_views AS VARCHAR) AS views_text,
       CAST(add_to_carts AS DECIMAL(18,2)) AS carts_decimal,
       CAST(round(CAST(epoch_us(session_end_ts) - epoch_us(session_start_ts) AS DOUBLE) / 60000000.0) AS BIGINT)
           AS minutes
FROM raw_sessions
"""

SCALAR_SUBQUERY_SQL = """
SELECT order_id, item_price FROM raw_orders WHERE item_price > (SELECT avg(item_price) FROM raw_orders)
"""

JOIN_SEMI_SQL = """
SELECT s.session_id, s.user_id FROM raw_sessions s
WHERE EXISTS (SELECT 1 FROM raw_orders o WHERE o.user_id = s.user_id)
"""

AGG_MIN_MAX_SQL = "SELECT min(order_timestamp) AS first_order, max(order_timestamp) AS last_order FROM raw_orders"

DISTINCT_ROWS_SQL = "SELECT DISTINCT city_name, district_name, region FROM raw_orders"

UNION_ALL_SQL = """
SELECT user_id, 'order' AS seen_in FROM raw_orders
UNION ALL
SELECT user_id, 'session' AS seen_in FROM raw_sessions
"""

STR_CONCAT_SQL = "SELECT order_id, 'user:' || user_id || '/' || product_id AS label FROM raw_orders"

HASH_MD5_SQL = "SELECT order_id, unhex(md5('addr_' || order_id)) AS address_digest FROM raw_orders"

MATH_ARITHMETIC_SQL = """
SELECT order_id, quantity * item_price - discount_amount AS amount,
       (quantity * item_price - discount_amount) / 2 AS half_amount
FROM raw_orders
"""

MATH_MOD_ABS_SQL = """
SELECT order_id, TRY_CAST(order_id AS BIGINT) % 67 AS user_cycle, abs(item_price - discount_amount) AS price_gap
FROM raw_orders
"""

MATH_FLOOR_ROUND_SQL = """
SELECT appid, x.recommendationid AS review_id,
       CAST(floor(CAST(x.author.playtime_forever AS DOUBLE) / 60) AS BIGINT) AS hours_floor,
       CAST(round(CAST(x.author.playtime_forever AS DOUBLE) / 60) AS BIGINT) AS hours_round
FROM (SELECT d.appid, unnest(d.review_data.reviews) AS x FROM review_docs d WHERE d.review_data.success = 1) t
"""

MATH_SAFE_DIVIDE_SQL = """
SELECT session_id,
       CASE WHEN product_views <> 0 THEN CAST(add_to_carts AS DOUBLE) / product_views END AS cart_rate
FROM raw_sessions
"""

DATE_SUBTRACT_SQL = """
SELECT user_id, registration_date, registration_date - 30 AS lookback_start FROM raw_customers
"""

TIMESTAMP_SHIFT_SQL = """
SELECT payment_id, payment_ts + INTERVAL 2 HOUR AS plus_two_hours, payment_ts - INTERVAL 1 DAY AS minus_one_day
FROM raw_payments
"""

TIMESTAMP_TO_DATE_SQL = """
SELECT order_id, CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date FROM raw_orders
"""

DATE_EXTRACT_SQL = """
SELECT order_id,
       CAST(year(CAST(timezone('UTC', order_timestamp) AS DATE)) AS BIGINT) AS year_number,
       CAST(month(CAST(timezone('UTC', order_timestamp) AS DATE)) AS BIGINT) AS month_number,
       CAST(day(CAST(timezone('UTC', order_timestamp) AS DATE)) AS BIGINT) AS day_of_month
FROM raw_orders
"""

ARRAY_SEQUENCE_SQL = """
SELECT user_id, registration_date,
       CASE WHEN registration_date IS NOT NULL
            THEN [registration_date, registration_date + 1, registration_date + 2] END AS first_days
FROM raw_customers
"""

ARRAY_TRANSFORM_SQL = """
SELECT g.appid, list_transform(g.app_details.data.genres, lambda x: x.description) AS genre_names
FROM game_docs g
"""

ARRAY_EXPLODE_SQL = """
SELECT g.appid, unnest(g.app_details.data.developers) AS developer FROM game_docs g
"""

STRUCT_PATH_SQL = """
SELECT g.appid, g.app_details.data.price_overview."final" AS price,
       g.app_details.data.price_overview.currency AS currency
FROM game_docs g
"""
