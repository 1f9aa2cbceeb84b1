"""Small queries over the shop and catalog tables, one SQL operator each.

The warehouse, catalog and shop jobs are built from these operators; each
query here isolates one of them on whole source tables so its exact semantics
(NULL handling, rounding, time zones, list edges) can be checked on its own.
All are plain DataFrame expressions that stay inside whole-stage code
generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.dates import utc_date
from martworks.sources.tables import SourceTables

AS_OF = dt.date(2026, 1, 31)


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return SourceTables(spark, source_dir).read(name)


def table_scan(spark, source_dir):
    """Every row and column of the raw orders."""
    return _t(spark, source_dir, "raw_orders")


def filter_compare(spark, source_dir):
    """Paid orders of more than two items; a NULL comparison drops the row."""
    o = _t(spark, source_dir, "raw_orders")
    return o.where((F.col("quantity") > 2) & (F.col("order_status") == "paid")).select("order_id", "quantity", "order_status")


def filter_in_list(spark, source_dir):
    """Payments made by card or Apple Pay."""
    p = _t(spark, source_dir, "raw_payments")
    return p.where(F.col("payment_method").isin("card", "apple_pay")).select("payment_id", "order_id", "payment_method")


def filter_not_null(spark, source_dir):
    """Sessions of known users."""
    s = _t(spark, source_dir, "raw_sessions")
    return s.where(F.col("user_id").isNotNull()).select("session_id", "user_id")


def filter_between(spark, source_dir):
    """Orders priced 10 to 20, both ends included."""
    o = _t(spark, source_dir, "raw_orders")
    return o.where(F.col("item_price").between(10, 20)).select("order_id", "item_price")


def case_searched(spark, source_dir):
    """Session outcome: the first true branch wins and NULL falls through to the default."""
    s = _t(spark, source_dir, "raw_sessions")
    outcome = (
        F.when(F.col("add_to_carts") > 0, "cart")
        .when(F.col("product_views") > 0, "browse")
        .otherwise("bounce")
    )
    return s.select("session_id", outcome.alias("outcome"))


def case_simple(spark, source_dir):
    """Payment status codes mapped to labels, with a default for anything else."""
    p = _t(spark, source_dir, "raw_payments")
    status = F.col("payment_status")
    label = F.when(status == "paid", "settled").when(status == "refunded", "returned").otherwise("other")
    return p.select("payment_id", "payment_status", label.alias("status_label"))


def if_else(spark, source_dir):
    """A discount marker that is NULL for full-price orders."""
    o = _t(spark, source_dir, "raw_orders")
    return o.select("order_id", F.when(F.col("discount_amount") > 0, F.lit("discounted")).alias("discount_flag"))


def coalesce_default(spark, source_dir):
    """The promo code, or 'none' when there is none."""
    o = _t(spark, source_dir, "raw_orders")
    return o.select("order_id", F.coalesce(F.col("promo_code"), F.lit("none")).alias("promo"))


def cast_types(spark, source_dir):
    """Text ids to numbers (NULL when not numeric), prices to money, and session
    length in minutes rounded half away from zero before the integer cast."""
    s = _t(spark, source_dir, "raw_sessions")
    seconds = F.unix_micros("session_end_ts") - F.unix_micros("session_start_ts")
    return s.select(
        "session_id",
        F.col("user_id").try_cast("bigint").alias("user_number"),
        F.col("product_views").cast("string").alias("views_text"),
        F.col("add_to_carts").cast("decimal(18,2)").alias("carts_decimal"),
        F.round(seconds / F.lit(60_000_000.0)).cast("bigint").alias("minutes"),
    )


def scalar_subquery(spark, source_dir):
    """Orders priced above the average price of all orders (one aggregate, used by every row)."""
    o = _t(spark, source_dir, "raw_orders")
    average = o.select(F.avg("item_price")).scalar()
    return o.where(F.col("item_price") > average).select("order_id", "item_price")


def join_semi(spark, source_dir):
    """Sessions of users who placed an order; NULL users never match."""
    s = _t(spark, source_dir, "raw_sessions")
    o = _t(spark, source_dir, "raw_orders")
    return s.join(o.select("user_id").distinct(), "user_id", "left_semi").select("session_id", "user_id")


def agg_min_max(spark, source_dir):
    """First and last order time of the whole table: one row, NULL when empty."""
    o = _t(spark, source_dir, "raw_orders")
    return o.agg(F.min("order_timestamp").alias("first_order"), F.max("order_timestamp").alias("last_order"))


def distinct_rows(spark, source_dir):
    """Distinct delivery places; NULL equals NULL."""
    o = _t(spark, source_dir, "raw_orders")
    return o.select("city_name", "district_name", "region").distinct()


def union_all(spark, source_dir):
    """Users seen in orders followed by users seen in sessions, repeats kept."""
    o = _t(spark, source_dir, "raw_orders").select("user_id", F.lit("order").alias("seen_in"))
    s = _t(spark, source_dir, "raw_sessions").select("user_id", F.lit("session").alias("seen_in"))
    return o.union(s)


def str_concat(spark, source_dir):
    """A user/product label; a NULL part makes the label NULL."""
    o = _t(spark, source_dir, "raw_orders")
    return o.select("order_id", F.concat(F.lit("user:"), "user_id", F.lit("/"), "product_id").alias("label"))


def hash_md5(spark, source_dir):
    """A 16-byte MD5 digest of the order's address text, as used for address keys."""
    o = _t(spark, source_dir, "raw_orders")
    return o.select("order_id", F.unhex(F.md5(F.concat(F.lit("addr_"), "order_id"))).alias("address_digest"))


def math_arithmetic(spark, source_dir):
    """Order amount and half of it; division does not truncate."""
    o = _t(spark, source_dir, "raw_orders")
    amount = F.col("quantity") * F.col("item_price") - F.col("discount_amount")
    return o.select("order_id", amount.alias("amount"), (amount / F.lit(2)).alias("half_amount"))


def math_mod_abs(spark, source_dir):
    """User bucket by remainder and the gap between price and discount."""
    o = _t(spark, source_dir, "raw_orders")
    return o.select(
        "order_id",
        (F.col("order_id").try_cast("bigint") % 67).alias("user_cycle"),
        F.abs(F.col("item_price") - F.col("discount_amount")).alias("price_gap"),
    )


def math_floor_round(spark, source_dir):
    """Reviewer playtime in whole hours, rounded down and to nearest (halves away from zero)."""
    r = _t(spark, source_dir, "review_docs")
    # Lists of the two fields, zipped, so that the scan leaves the review texts alone.
    fields = F.arrays_zip(
        F.col("review_data.reviews.recommendationid").alias("id"), F.col("review_data.reviews.author.playtime_forever").alias("minutes")
    )
    reviews = r.where(F.col("review_data.success") == 1).select("appid", F.explode(fields).alias("x"))
    hours = F.col("x.minutes") / F.lit(60.0)
    return reviews.select(
        "appid",
        F.col("x.id").alias("review_id"),
        F.floor(hours).alias("hours_floor"),
        F.round(hours).cast("bigint").alias("hours_round"),
    )


def math_safe_divide(spark, source_dir):
    """Cart adds per product view; NULL when there are no views."""
    s = _t(spark, source_dir, "raw_sessions")
    return s.select("session_id", F.try_divide(F.col("add_to_carts"), F.col("product_views")).alias("cart_rate"))


def date_subtract(spark, source_dir):
    """The day thirty days before each registration."""
    c = _t(spark, source_dir, "raw_customers")
    return c.select("user_id", "registration_date", F.date_sub("registration_date", 30).alias("lookback_start"))


def timestamp_shift(spark, source_dir):
    """Payment time two hours later and one day earlier."""
    p = _t(spark, source_dir, "raw_payments")
    return p.select(
        "payment_id",
        F.timestamp_add("HOUR", F.lit(2), F.col("payment_ts")).alias("plus_two_hours"),
        F.timestamp_add("HOUR", F.lit(-24), F.col("payment_ts")).alias("minus_one_day"),
    )


def timestamp_to_date(spark, source_dir):
    """The UTC calendar day of each order."""
    o = _t(spark, source_dir, "raw_orders")
    return o.select("order_id", utc_date("order_timestamp").alias("order_date"))


def date_extract(spark, source_dir):
    """Year, month and day of each order's UTC date."""
    o = _t(spark, source_dir, "raw_orders")
    d = utc_date("order_timestamp")
    return o.select(
        "order_id",
        F.year(d).cast("long").alias("year_number"),
        F.month(d).cast("long").alias("month_number"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
    )


def array_sequence(spark, source_dir):
    """The first three days of each customer, as a list; no list without a date."""
    c = _t(spark, source_dir, "raw_customers")
    start = F.col("registration_date")
    days = F.sequence(start, F.date_add(start, 2), F.expr("INTERVAL 1 DAY"))
    return c.select("user_id", "registration_date", days.alias("first_days"))


def array_transform(spark, source_dir):
    """Each app's genre names (from the genre records); a NULL list stays NULL."""
    g = _t(spark, source_dir, "game_docs")
    names = F.transform(F.col("app_details.data.genres"), lambda x: x["description"])
    return g.select("appid", names.alias("genre_names"))


def array_explode(spark, source_dir):
    """One row per developer of each app; empty and NULL lists give none."""
    g = _t(spark, source_dir, "game_docs")
    return g.select("appid", F.explode("app_details.data.developers").alias("developer"))


def struct_path(spark, source_dir):
    """Listed price and currency read four levels deep; a NULL parent gives NULL."""
    g = _t(spark, source_dir, "game_docs")
    return g.select(
        "appid",
        F.col("app_details.data.price_overview.final").alias("price"),
        F.col("app_details.data.price_overview.currency").alias("currency"),
    )
