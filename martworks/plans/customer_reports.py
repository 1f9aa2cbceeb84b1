"""Reports on what customers do over time: spend tiers, visits before orders, retention, merchants' payments.

A few accounts and products hold a large part of all rows.  Each report sums up per key
before it joins, and spreads what cannot be summed up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.dates import utc_date, whole_seconds_between
from martworks.operators.as_of import last_event_before
from martworks.operators.hot_keys import spread_left_join
from martworks.operators.shares import values_at_shares
from martworks.plans.warehouse import STAGED_ORDER_STATUSES, stage_orders, stage_sessions
from martworks.session import shared_dir
from martworks.sources.tables import SourceTables

#: Customer tiers from the lowest spend on, and the share of customers below each of the later ones.
TIERS = ("Standard", "Gold", "Diamond", "VIP")
TIER_SHARES = (0.25, 0.5, 0.75)


def order_amount() -> Column:
    """What an order costs; NULL if one of its figures is."""
    return F.col("quantity") * F.col("item_price") - F.col("discount_amount")


def utc_month(ts: str) -> Column:
    """First day of an instant's UTC month."""
    return F.trunc(utc_date(ts), "month")


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """Paid and delivered orders, each id once: its latest delivery, then the largest amount, then the least user id."""
    amount, user = F.col("amount"), F.col("user_id")
    newest = F.struct((-F.unix_micros("ingested_at")).alias("age"), amount.isNull(), (-amount).alias("less"), user.isNull(), user)
    staged = raw_orders.where(F.col("order_status").isin(*STAGED_ORDER_STATUSES)).withColumn("amount", order_amount())
    return staged.groupBy("order_id").agg(F.min(newest).alias("o")).select("order_id", "o.user_id", (-F.col("o.less")).alias("amount"))


def customer_tiers(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """One row per customer: lifetime spend, and a tier by the share of customers who spent less.

    Equal spends share a tier.  Customers without orders have spent 0.
    """
    spend = current_orders(raw_orders).groupBy("user_id").agg(F.sum("amount").alias("spend"))
    customers = raw_customers.select("user_id").distinct().join(spend, "user_id", "left")
    shared_dir(raw_orders.sparkSession)
    spent = customers.select("user_id", F.coalesce("spend", F.lit(0)).cast("decimal(18,2)").alias("lifetime_spend")).checkpoint()
    tier = F.lit(TIERS[0])
    # The share below a spend never falls as the spend grows, so three limits decide.
    for name, least in zip(TIERS[1:], values_at_shares(spent, "lifetime_spend", TIER_SHARES)):
        if least is not None:
            tier = F.when(F.col("lifetime_spend") >= F.lit(least), name).otherwise(tier)
    return spent.withColumn("customer_tier", tier)


def order_session_attribution(staged_orders: DataFrame, staged_sessions: DataFrame) -> DataFrame:
    """Each order with the user's last session that started no later; NULLs where there is none."""
    orders = staged_orders.select("order_id", "user_id", "order_timestamp", "traffic_source", order_amount().alias("order_amount"))
    credited = last_event_before(
        orders, staged_sessions, key="user_id", row_time="order_timestamp", event_time="session_start_ts", event_columns=["session_id", "device_type"]
    )
    seconds = whole_seconds_between("found.session_start_ts", "order_timestamp").alias("seconds_since_start")
    return credited.select(*orders.columns, "found.session_id", "found.device_type", seconds)


def order_cohorts(staged_orders: DataFrame) -> DataFrame:
    """Per month of first order and month since: users who ordered, their orders, and their share of the cohort."""
    orders = staged_orders.where("user_id IS NOT NULL AND order_timestamp IS NOT NULL").select("order_id", "user_id", utc_month("order_timestamp").alias("month")).distinct()
    first = orders.groupBy(F.col("user_id").alias("buyer")).agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy(F.col("cohort_month").alias("cohort")).agg(F.count(F.lit(1)).alias("cohort_users"))
    placed = spread_left_join(orders, first, "user_id", "buyer")
    active = placed.groupBy("cohort_month", "month").agg(F.countDistinct("user_id").alias("active_users"), F.countDistinct("order_id").alias("orders"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    return active.join(sizes, F.col("cohort_month") == F.col("cohort")).select(
        "cohort_month", since, "cohort_users", "active_users", "orders", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def merchant_monthly_payments(raw_payments: DataFrame, raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Payments taken and refunded per merchant and month; what cannot be traced has no merchant.

    An order id stands for its least product id, and a product for its least merchant,
    so repeated orders and products neither lose nor double a payment.
    """
    kinds = {"paid": "paid", "refunded": "refunded"}
    payments = raw_payments.where(F.col("payment_status").isin(*kinds)).dropDuplicates(["payment_id"])

    def figures(make) -> list[Column]:
        return [make(k, c).alias(f"{k}_{c}") for k in kinds for c in ("payments", "amount")]

    def counted(kind: str, figure: str) -> Column:
        own = F.col("payment_status") == kind
        return F.count(F.when(own, 1)) if figure == "payments" else F.coalesce(F.sum(F.when(own, F.col("payment_amount"))), F.lit(0))

    # Summed up per order first, payments without an order are a few rows a month.
    per_order = payments.groupBy("order_id", utc_month("payment_ts").alias("payment_month")).agg(*figures(counted))
    products = raw_orders.where("product_id IS NOT NULL").groupBy("order_id").agg(F.min("product_id").alias("product_id"))
    merchants = raw_products.where("merchant_id IS NOT NULL").groupBy("product_id").agg(F.min("merchant_id").alias("merchant_id"))

    def added(kind: str, figure: str) -> Column:
        return F.sum(f"{kind}_{figure}").cast("long")

    per_product = per_order.join(products, "order_id", "left").groupBy("product_id", "payment_month").agg(*figures(added))
    return per_product.join(merchants, "product_id", "left").groupBy("merchant_id", "payment_month").agg(*figures(added))


def visit_to_payment_funnel(staged_sessions: DataFrame, raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Per month and device: sessions, and those with product views, cart adds, an order and a paid order.

    An order of any status counts for the user's last session that started no later.
    The stages are counted apart, so an order needs no cart.
    """
    sessions = staged_sessions.dropDuplicates(["session_id"])
    orders = raw_orders.select("order_id", "user_id", "order_timestamp").distinct()
    led_to = last_event_before(
        orders, sessions, key="user_id", row_time="order_timestamp", event_time="session_start_ts", event_columns=["session_id"]
    ).select("order_id", F.col("found.session_id").alias("visit"))
    paid = raw_payments.where("payment_status = 'paid' AND order_id IS NOT NULL").select(F.col("order_id").alias("paid_order")).distinct()
    ordered = led_to.where("visit IS NOT NULL").join(paid, F.col("order_id") == F.col("paid_order"), "left")
    visits = ordered.groupBy("visit").agg(F.bool_or(F.col("paid_order").isNotNull()).alias("led_to_payment"))
    counts = {"viewed": "product_views > 0", "carted": "add_to_carts > 0", "ordered": "visit IS NOT NULL", "paid": "led_to_payment"}
    return (
        sessions.join(visits, F.col("session_id") == F.col("visit"), "left")
        .groupBy(utc_month("session_start_ts").alias("session_month"), "device_type")
        .agg(F.count(F.lit(1)).alias("sessions"), *[F.count_if(F.expr(test)).alias(name) for name, test in counts.items()])
    )


# ---------------------------------------------------------------- jobs over a source folder


def run_customer_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime spend and tier of every customer."""
    src = SourceTables(spark, source_dir)
    return customer_tiers(src.read("raw_customers"), src.read("raw_orders"))


def run_order_session_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged order with the web session it is credited to."""
    src = SourceTables(spark, source_dir)
    return order_session_attribution(stage_orders(src.read("raw_orders")), stage_sessions(src.read("raw_sessions")))


def run_order_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention by month of first order."""
    return order_cohorts(stage_orders(SourceTables(spark, source_dir).read("raw_orders")))


def run_merchant_monthly_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payment statement of every merchant."""
    src = SourceTables(spark, source_dir)
    return merchant_monthly_payments(src.read("raw_payments"), src.read("raw_orders"), src.read("raw_products"))


def run_visit_to_payment_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly funnel from web sessions to paid orders, per device."""
    src = SourceTables(spark, source_dir)
    return visit_to_payment_funnel(stage_sessions(src.read("raw_sessions")), src.read("raw_orders"), src.read("raw_payments"))
