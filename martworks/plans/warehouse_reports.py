"""Checks and reports over the warehouse: orphan keys, payment reconciliation, web activity.

All of them are aggregations with partial (map-side) aggregation; whole-row
deduplication, where a report needs it, is a grouping on every column, which
also combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.dates import utc_date
from martworks.plans.warehouse import open_build, stage_orders, stage_payments, stage_sessions
from martworks.sources.tables import SourceTables

FACT_KEYS = {
    "fact_sales": ["order_key_FK", "customer_key_FK", "product_key_FK", "date_key_FK", "location_key_FK"],
    "fact_payments": ["order_key_FK", "customer_key_FK", "date_key_FK"],
    "fact_sessions": ["customer_key_FK", "date_key_FK"],
}


def null_key_counts(fact: DataFrame, fact_name: str, key_columns: list[str]) -> DataFrame:
    """Rows ``(fact_name, key_column, total_rows, null_rows, null_share)``, one per key column.

    One pass over the fact computes every count.
    """
    counts = fact.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(k).isNull()).alias(k) for k in key_columns],
    )
    pairs = F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("null_rows")) for k in key_columns])
    return counts.select(F.lit(fact_name).alias("fact_name"), "__total", F.inline(pairs)).select(
        "fact_name",
        "key_column",
        F.col("__total").cast("long").alias("total_rows"),
        F.col("null_rows").cast("long").alias("null_rows"),
        F.when(F.col("__total") > 0, F.col("null_rows") / F.col("__total")).alias("null_share"),
    )


def orphan_key_report(facts: dict[str, DataFrame]) -> DataFrame:
    """NULL dimension keys per fact table and key column."""
    parts = [null_key_counts(facts[name], name, cols) for name, cols in FACT_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payment_reconciliation(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Each staged order's amount next to the total of its paid payments.

    ``order_amount`` is ``quantity * item_price - discount_amount`` when all the
    order's staged rows agree on one non-NULL value, else NULL.  Whole-row repeats
    of a payment count once.
    """
    amount = F.col("quantity") * F.col("item_price") - F.col("discount_amount")
    orders = (
        staged_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.count(amount).alias("__valued"),
            F.min(amount).alias("__lo"),
            F.max(amount).alias("__hi"),
        )
        .select(
            "order_id",
            F.when((F.col("__rows") == F.col("__valued")) & (F.col("__lo") == F.col("__hi")), F.col("__lo"))
            .cast("long")
            .alias("order_amount"),
        )
    )
    paid = (
        staged_payments.distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("paid_count"), F.sum("payment_amount").alias("paid_total"))
    )
    joined = orders.join(paid, "order_id", "left")
    return joined.select(
        "order_id",
        "order_amount",
        F.coalesce(F.col("paid_count"), F.lit(0)).cast("long").alias("paid_count"),
        F.col("paid_total").cast("long").alias("paid_total"),
        (F.col("paid_total") - F.col("order_amount")).cast("long").alias("balance"),
    )


def session_activity_daily(staged_sessions: DataFrame) -> DataFrame:
    """Daily web activity per device over staged sessions, whole-row repeats counted once."""
    rows = staged_sessions.distinct()
    agg = rows.groupBy(utc_date("session_start_ts").alias("activity_date"), "device_type").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.sum("product_views").alias("product_views"),
        F.sum("add_to_carts").alias("add_to_carts"),
        F.avg("session_duration_sec").alias("avg_duration_sec"),
    )
    return agg.select(
        "activity_date",
        "device_type",
        "sessions",
        "users",
        F.col("product_views").cast("long").alias("product_views"),
        F.col("add_to_carts").cast("long").alias("add_to_carts"),
        "avg_duration_sec",
        F.when(F.col("product_views") > 0, F.col("add_to_carts") / F.col("product_views")).alias("cart_rate"),
    )


def approx_daily_users(raw_sessions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sessions per start date (exact) and distinct users per day (HLL sketch).

    The DataSketches HLL sketch keeps exact hash lists while a group is small and
    switches to 2^``lg_config_k`` registers (about 0.8% error) as it grows, so
    small days are counted exactly and large ones in bounded memory; sketches
    merge map-side, so no day ships its users.
    """
    return raw_sessions.groupBy(utc_date("session_start_ts").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users"),
    )


# ---------------------------------------------------------------- jobs over a source folder


def run_orphan_key_report(spark, source_dir):
    """NULL dimension keys per fact and key column, over freshly built facts."""
    build = open_build(spark, source_dir)
    return orphan_key_report(
        {"fact_sales": build.fact_sales(), "fact_payments": build.fact_payments(), "fact_sessions": build.fact_sessions()}
    )


def run_payment_reconciliation(spark, source_dir):
    """Each staged order's amount next to the total of its paid payments."""
    src = SourceTables(spark, source_dir)
    return payment_reconciliation(stage_orders(src.read("raw_orders")), stage_payments(src.read("raw_payments")))


def run_session_activity_daily(spark, source_dir):
    """Daily web activity per device over staged sessions."""
    return session_activity_daily(stage_sessions(SourceTables(spark, source_dir).read("raw_sessions")))


def run_approx_daily_users(spark, source_dir):
    """Sessions and approximate distinct users per day."""
    return approx_daily_users(SourceTables(spark, source_dir).read("raw_sessions"))
