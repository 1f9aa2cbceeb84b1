"""Declared schemas of the raw tables, fetched documents and flat tables.

Reading with a declared schema saves a pass over the data and makes a job fail
loudly when a producer changes its output.  Schemas are DDL strings, which
``DataFrameReader.schema`` and ``DataStreamReader.schema`` accept as they are.
"""

from __future__ import annotations

RAW_ORDERS = (
    "order_id string, user_id string, product_id string, order_timestamp timestamp, "
    "quantity bigint, item_price bigint, discount_amount bigint, traffic_source string, "
    "promo_code string, order_status string, address_hash binary, city_name string, "
    "district_name string, region string, ingested_at timestamp"
)

RAW_PAYMENTS = (
    "payment_id string, order_id string, user_id string, payment_ts timestamp, "
    "payment_amount bigint, payment_method string, payment_status string, "
    "discount_amount bigint, ingested_at timestamp"
)

RAW_SESSIONS = (
    "session_id string, user_id string, session_start_ts timestamp, session_end_ts timestamp, "
    "product_views bigint, add_to_carts bigint, device_type string, ingested_at timestamp"
)

RAW_CUSTOMERS = (
    "user_id string, registration_date date, city string, account_status string, "
    "extracted_at timestamp"
)

RAW_PRODUCTS = (
    "product_id string, merchant_id string, product_name string, brand string, "
    "current_price bigint"
)

SHOP_CUSTOMERS = (
    "customer_id bigint, customer_name string, join_date date, region string"
)
SHOP_PRODUCTS = ("product_id bigint, product_name string, category string")
SHOP_ORDERS = (
    "order_id bigint, customer_id bigint, order_date date, total_amount decimal(10,2)"
)
SHOP_REVIEWS = (
    "review_id bigint, customer_id bigint, product_id bigint, rating int"
)

GAME_DOC = (
    "appid bigint, name_from_applist string, app_details struct<success: boolean, "
    "data: struct<name: string, type: string, is_free: boolean, "
    "release_date: struct<coming_soon: boolean, date: string>, "
    "price_overview: struct<final: bigint, currency: string, discount_percent: bigint>, "
    "short_description: string, website: string, header_image: string, "
    "developers: array<string>, genres: array<struct<id: string, description: string>>>>"
)

REVIEW_DOC = (
    "appid bigint, review_data struct<success: bigint, reviews: array<struct<"
    "recommendationid: string, review: string, language: string, voted_up: boolean, "
    "votes_up: bigint, timestamp_created: bigint, author: struct<steamid: string, "
    "playtime_forever: bigint, num_games_owned: bigint>>>>"
)

FLAT_GAMES = (
    "appid bigint, original_name string, name string, type string, is_free boolean, "
    "release_date string, price bigint, currency string, discount bigint, description string, "
    "website string, image_url string, developers string, genres string"
)

FLAT_REVIEWS = (
    "appid bigint, review_id string, review_text string, language string, is_positive boolean, "
    "helpful_votes bigint, created_at timestamp, author_id string, "
    "playtime_hours_total double, author_games_count bigint"
)

# League tables; strings are VARCHAR(50) and game results VARCHAR(1) in the declared model.
LEAGUE_PLAYERS = ("player string, team string")
LEAGUE_LAST_FIVE = (
    "team string, game1 string, game2 string, game3 string, game4 string, game5 string"
)
LEAGUE_PLAYER_STATS = (
    "player string, avg_points decimal(4,1), fg decimal(4,1)"
)
LEAGUE_TEAM_STATS = ("team string, ppg decimal(4,1), fg decimal(4,1)")
LEAGUE_TEAM_PROFIT = ("team string, profit int")

TABLE_SCHEMAS: dict[str, str] = {
    "raw_orders": RAW_ORDERS,
    "raw_payments": RAW_PAYMENTS,
    "raw_sessions": RAW_SESSIONS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "shop_reviews": SHOP_REVIEWS,
    "game_docs": GAME_DOC,
    "review_docs": REVIEW_DOC,
}
