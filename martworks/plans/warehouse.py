"""The online shop's warehouse: staged tables, dimensions, facts and marts.

Layers, as a data team would run them::

    raw_*  ->  stage_*  ->  dim_* + fact_*  ->  mart_*

Each step is a function from DataFrames to a DataFrame; :class:`WarehouseBuild`
stores every step's result in its namespace (created only if absent) and feeds
the stored tables to the next step, so each layer is a materialization barrier
and a rerun never changes what is stored.

Scale notes
-----------
* Staging is a filter and projection; both reach the Parquet scan.
* Dimension keys are dense 1..n numbers built by range partitioning, never by a
  single-partition window (see ``martworks.operators.numbering``).
* Fact lookups are left joins.  Order and location dimensions grow with the
  facts, so they are shuffled on their keys; the calendar and product
  dimensions are left to adaptive execution, which broadcasts them only when
  their measured size is under the broadcast threshold.  A hot user (one
  account holds ~10% of orders) is split by adaptive skew-join handling.
* Marts aggregate with partial (map-side) aggregation; distinct counts are
  planned as two-level aggregates that first spread a hot group by the counted
  column.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.dates import as_date, date_key, utc_date, weekday_name, whole_seconds_between
from martworks.functions.draws import pick
from martworks.operators.numbering import dense_key_ordered, dense_key_unordered
from martworks.operators.point_in_time import point_in_time_join
from martworks.sources.tables import Layers, SourceTables, store_if_absent

STAGED_ORDER_STATUSES = ("paid", "delivered")
PAID_STATUS = "paid"
# Customer tiers drawn for the customer dimension, each equally likely.
CUSTOMER_TIERS = ("Standard", "Gold", "Diamond", "VIP")
MONEY = "decimal(18,2)"
SUM_MONEY = "decimal(38,2)"

ORDER_COLUMNS = [
    "order_id", "user_id", "product_id", "order_timestamp", "quantity", "item_price",
    "discount_amount", "traffic_source", "promo_code", "order_status", "address_hash",
    "city_name", "district_name", "region",
]
PAYMENT_COLUMNS = [
    "payment_id", "order_id", "user_id", "payment_ts", "payment_amount", "payment_method",
    "payment_status", "discount_amount",
]
SESSION_COLUMNS = [
    "session_id", "user_id", "session_start_ts", "session_end_ts", "session_duration_sec",
    "product_views", "add_to_carts", "device_type",
]
PRODUCT_COLUMNS = ["product_id", "merchant_id", "product_name", "brand", "current_price"]


# ---------------------------------------------------------------- staging


def stage_orders(raw_orders: DataFrame, statuses=STAGED_ORDER_STATUSES) -> DataFrame:
    """Orders whose status is exactly one of ``statuses``; nothing is deduplicated."""
    return raw_orders.where(F.col("order_status").isin(*statuses)).select(*ORDER_COLUMNS)


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """Payments whose status is exactly ``paid``."""
    return raw_payments.where(F.col("payment_status") == PAID_STATUS).select(*PAYMENT_COLUMNS)


def stage_sessions(raw_sessions: DataFrame) -> DataFrame:
    """Sessions that end strictly after they start, with their length in whole seconds."""
    kept = raw_sessions.where(F.col("session_end_ts") > F.col("session_start_ts"))
    return kept.withColumn(
        "session_duration_sec", whole_seconds_between("session_start_ts", "session_end_ts")
    ).select(*SESSION_COLUMNS)


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer rows under the customer dimension's column names."""
    return raw_customers.select(
        "user_id", "registration_date", F.col("city").alias("customer_city"), "account_status"
    )


def stage_products(raw_products: DataFrame) -> DataFrame:
    """The five product columns."""
    return raw_products.select(*PRODUCT_COLUMNS)


# ---------------------------------------------------------------- dimensions


def dim_product(staged_products: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Products keyed 1..n in product id order (text by bytes, NULL first)."""
    keyed = dense_key_ordered(staged_products, PRODUCT_COLUMNS, "product_key", num_partitions=num_partitions)
    return keyed.select(
        "product_key",
        F.col("product_id").alias("product_id_NK"),
        "merchant_id",
        "product_name",
        "brand",
        F.col("current_price").cast(MONEY).alias("current_price"),
    )


def dim_location(staged_orders: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Distinct delivery addresses keyed 1..n in address hash order."""
    cols = ["address_hash", "city_name", "district_name", "region"]
    distinct = staged_orders.where(F.col("address_hash").isNotNull()).select(*cols).distinct()
    keyed = dense_key_ordered(distinct, cols, "location_key", num_partitions=num_partitions)
    return keyed.select(
        "location_key",
        F.col("address_hash").alias("address_hash_NK"),
        "city_name",
        "district_name",
        "region",
    )


def dim_order(staged_orders: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Staged order rows keyed 1..n in order id order, repeats kept."""
    cols = ["order_id", "order_timestamp", "order_status", "traffic_source", "promo_code"]
    keyed = dense_key_ordered(staged_orders.select(*cols), cols, "order_key", num_partitions=num_partitions)
    return keyed.select(
        "order_key",
        F.col("order_id").alias("order_id_NK"),
        "order_timestamp",
        "order_status",
        "traffic_source",
        "promo_code",
    )


def dim_customer(staged_customers: DataFrame, seed: int, num_partitions: int | None = None) -> DataFrame:
    """One open version per staged customer row, keyed in user id order, with a drawn tier."""
    cols = ["user_id", "registration_date", "customer_city", "account_status"]
    keyed = dense_key_ordered(staged_customers.select(*cols), cols, "customer_key", num_partitions=num_partitions)
    return keyed.select(
        "customer_key",
        F.col("user_id").alias("user_id_NK"),
        "registration_date",
        "customer_city",
        pick(CUSTOMER_TIERS, seed, "customer_tier", "customer_key").alias("customer_tier"),
        F.lit(0).cast(MONEY).alias("lifetime_spend"),
        "account_status",
        F.col("registration_date").alias("date_valid_from"),
        F.lit(None).cast("date").alias("date_valid_to"),
    )


def dim_date(staged_orders: DataFrame) -> DataFrame:
    """A gapless daily calendar from the first to the last staged order date (UTC).

    The bounds are one whole-table aggregate (partial per task, one row out);
    the calendar itself has one row per day, so it stays small at any scale.
    """
    days = staged_orders.select(utc_date("order_timestamp").alias("d"))
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    return calendar.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").cast("long").alias("year_number"),
        F.month("full_date").cast("long").alias("month_number"),
        F.dayofmonth("full_date").cast("long").alias("day_of_month"),
        weekday_name("full_date").alias("day_of_week"),
    )


# ---------------------------------------------------------------- facts


def _customer_versions(dim_cust: DataFrame) -> DataFrame:
    return dim_cust.select(
        F.col("user_id_NK").alias("__c_user"),
        F.col("customer_key").alias("customer_key_FK"),
        F.col("date_valid_from").alias("__c_from"),
        F.col("date_valid_to").alias("__c_to"),
    )


def _lookup_customer(facts: DataFrame, dim_cust: DataFrame, user_col: str, day_col: str, as_of: dt.date) -> DataFrame:
    joined = point_in_time_join(
        facts,
        _customer_versions(dim_cust),
        fact_key=user_col,
        version_key="__c_user",
        fact_date=F.col(day_col),
        valid_from="__c_from",
        valid_to="__c_to",
        as_of=as_of,
    )
    return joined.drop("__c_user", "__c_from", "__c_to")


def _lookup(facts: DataFrame, dim: DataFrame, fact_col: str, dim_col: str, key: str, key_alias: str) -> DataFrame:
    d = dim.select(F.col(dim_col).alias(f"__{key_alias}_nk"), F.col(key).alias(key_alias))
    joined = facts.join(d, facts[fact_col] == d[f"__{key_alias}_nk"], "left")
    return joined.drop(f"__{key_alias}_nk")


def fact_sales(
    staged_orders: DataFrame,
    d_order: DataFrame,
    d_customer: DataFrame,
    d_product: DataFrame,
    d_date: DataFrame,
    d_location: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Staged orders with their five dimension keys; misses stay NULL, repeats multiply."""
    s = staged_orders.select(
        "order_id", "user_id", "product_id", "address_hash", "quantity", "item_price",
        "discount_amount", utc_date("order_timestamp").alias("__day"),
    )
    # The customer lookup goes first: its NULL-user split then only re-reads the scan.
    s = _lookup_customer(s, d_customer, "user_id", "__day", as_of)
    return _numbered_sales(s, ["order_key_FK", "customer_key_FK"], d_order, d_product, d_date, d_location)


def _numbered_sales(
    s: DataFrame, first_columns: list[str], d_order: DataFrame, d_product: DataFrame, d_date: DataFrame, d_location: DataFrame
) -> DataFrame:
    """Orders whose customers have been looked up, with their other dimension keys and a row key."""
    s = _lookup(s, d_order, "order_id", "order_id_NK", "order_key", "order_key_FK")
    s = _lookup(s, d_product, "product_id", "product_id_NK", "product_key", "product_key_FK")
    s = _lookup(s, d_date, "__day", "full_date", "date_key", "date_key_FK")
    s = _lookup(s, d_location, "address_hash", "address_hash_NK", "location_key", "location_key_FK")
    rows = s.select(
        *first_columns, "product_key_FK", "date_key_FK", "location_key_FK",
        F.col("quantity").alias("quantity_sold"),
        F.col("item_price").cast(MONEY).alias("item_price"),
        F.col("discount_amount").cast(MONEY).alias("discount_amount"),
    )
    # The row key may follow any order, so the fact is numbered where it stands:
    # no sort or shuffle of the whole fact, only a checkpoint and per-partition counts.
    return dense_key_unordered(rows, "sales_key")


def fact_sales_with_versions(
    staged_orders: DataFrame,
    history: DataFrame,
    d_order: DataFrame,
    d_product: DataFrame,
    d_date: DataFrame,
    d_location: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """The sales fact with each customer as they were on the order date, by the stored customer history."""
    s = staged_orders.select(
        "order_id", "user_id", "product_id", "address_hash", "quantity", "item_price",
        "discount_amount", utc_date("order_timestamp").alias("__day"),
    )
    versions = history.select(F.col("user_id").alias("__c_user"), "version_no", "city", "account_status", "valid_from", "valid_to")
    s = point_in_time_join(
        s, versions, fact_key="user_id", version_key="__c_user", fact_date=F.col("__day"), valid_from="valid_from", valid_to="valid_to", as_of=as_of
    )
    columns = ["order_key_FK", "user_id", "version_no", "city", "account_status"]
    return _numbered_sales(s, columns, d_order, d_product, d_date, d_location)


def fact_payments(
    staged_payments: DataFrame,
    d_order: DataFrame,
    d_customer: DataFrame,
    d_date: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Staged payments with order, customer (valid on the payment date) and date keys."""
    p = staged_payments.select(
        "order_id", "user_id", "payment_amount", "discount_amount", "payment_method",
        utc_date("payment_ts").alias("__day"),
    )
    p = _lookup_customer(p, d_customer, "user_id", "__day", as_of)
    p = _lookup(p, d_order, "order_id", "order_id_NK", "order_key", "order_key_FK")
    p = _lookup(p, d_date, "__day", "full_date", "date_key", "date_key_FK")
    return p.select(
        "order_key_FK", "customer_key_FK", "date_key_FK",
        F.col("payment_amount").cast(MONEY).alias("payment_amount"),
        F.col("discount_amount").cast(MONEY).alias("discount_amount"),
        "payment_method",
    )


def fact_sessions(staged_sessions: DataFrame, d_customer: DataFrame, d_date: DataFrame, as_of: dt.date) -> DataFrame:
    """Staged sessions with customer and date keys looked up on the start date."""
    s = staged_sessions.select(
        "session_id", "user_id", "product_views", "add_to_carts", "session_duration_sec",
        "device_type", utc_date("session_start_ts").alias("__day"),
    )
    s = _lookup_customer(s, d_customer, "user_id", "__day", as_of)
    s = _lookup(s, d_date, "__day", "full_date", "date_key", "date_key_FK")
    return s.select(
        F.col("session_id").alias("session_id_NK"), "customer_key_FK", "date_key_FK",
        "product_views", "add_to_carts", "session_duration_sec", "device_type",
    )


# ---------------------------------------------------------------- marts


def _avg_order_value(total: str, orders: str):
    return F.when(F.col(orders) > 0, F.col(total).cast("double") / F.col(orders))


def mart_daily_sales(f_sales: DataFrame) -> DataFrame:
    """Per date, product and location: quantity, revenue, distinct orders and customers.

    Revenue subtracts the discount once per row: ``quantity * price - discount``.
    """
    revenue = F.col("quantity_sold") * F.col("item_price") - F.col("discount_amount")
    agg = f_sales.groupBy("date_key_FK", "product_key_FK", "location_key_FK").agg(
        F.sum("quantity_sold").cast("long").alias("total_quantity"),
        F.sum(revenue).cast(SUM_MONEY).alias("total_revenue"),
        F.count_distinct("order_key_FK").alias("total_orders"),
        F.count_distinct("customer_key_FK").alias("unique_customers"),
    )
    return agg.select(
        "date_key_FK", "product_key_FK", "location_key_FK", "total_quantity", "total_revenue",
        "total_orders", _avg_order_value("total_revenue", "total_orders").alias("avg_order_value"),
        "unique_customers",
    )


def mart_daily_sales_approx(f_sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """The daily sales mart with HLL-sketch distinct counts, for very large facts.

    Sketches are exact while a group is small and bounded (2^``lg_config_k``
    registers, about 0.8% error) when it is large; they merge map-side, so no
    group ever ships its distinct values.
    """
    revenue = F.col("quantity_sold") * F.col("item_price") - F.col("discount_amount")

    def distinct(col: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))

    agg = f_sales.groupBy("date_key_FK", "product_key_FK", "location_key_FK").agg(
        F.sum("quantity_sold").cast("long").alias("total_quantity"),
        F.sum(revenue).cast(SUM_MONEY).alias("total_revenue"),
        distinct("order_key_FK").alias("total_orders"),
        distinct("customer_key_FK").alias("unique_customers"),
    )
    return agg.select(
        "date_key_FK", "product_key_FK", "location_key_FK", "total_quantity", "total_revenue",
        "total_orders", _avg_order_value("total_revenue", "total_orders").alias("avg_order_value"),
        "unique_customers",
    )


def _sales_by_customer_year(f_sales: DataFrame, d_date: DataFrame) -> DataFrame:
    years = d_date.select(F.col("date_key").alias("__dk"), "year_number")
    spend = F.col("quantity_sold") * (F.col("item_price") - F.col("discount_amount"))
    return (
        f_sales.join(years, f_sales["date_key_FK"] == years["__dk"])
        .groupBy("year_number", "customer_key_FK")
        .agg(
            F.count_distinct("order_key_FK").alias("total_orders"),
            F.sum(spend).cast(SUM_MONEY).alias("total_spend"),
        )
    )


def _sessions_by_customer_year(f_sessions: DataFrame, d_date: DataFrame) -> DataFrame:
    years = d_date.select(F.col("date_key").alias("__dk"), "year_number")
    return (
        f_sessions.join(years, f_sessions["date_key_FK"] == years["__dk"])
        .groupBy("year_number", "customer_key_FK")
        .agg(
            F.count_distinct("session_id_NK").alias("total_sessions"),
            F.sum("product_views").alias("total_product_views"),
            F.sum("add_to_carts").alias("total_add_to_carts"),
        )
    )


def mart_customer_year(f_sales: DataFrame, f_sessions: DataFrame, d_date: DataFrame) -> DataFrame:
    """Per year and customer: orders, spend, average order value, and that year's sessions.

    Spend is ``quantity * (price - discount)``, unlike the daily mart's revenue.
    Customer-years with sessions but no sales are not rows of this mart.
    """
    sales = _sales_by_customer_year(f_sales, d_date).alias("s")
    sess = _sessions_by_customer_year(f_sessions, d_date).alias("x")
    joined = sales.join(
        sess,
        (F.col("s.year_number") == F.col("x.year_number"))
        & (F.col("s.customer_key_FK") == F.col("x.customer_key_FK")),
        "left",
    )
    return joined.select(
        F.col("s.year_number").alias("year_number"),
        F.col("s.customer_key_FK").alias("customer_key_FK"),
        F.col("s.total_orders").alias("total_orders"),
        F.col("s.total_spend").alias("total_spend"),
        F.when(F.col("s.total_orders") > 0, F.col("s.total_spend").cast("double") / F.col("s.total_orders")).alias(
            "avg_order_value"
        ),
        F.col("x.total_sessions").alias("total_sessions"),
        F.col("x.total_product_views").alias("total_product_views"),
        F.col("x.total_add_to_carts").alias("total_add_to_carts"),
    )


def browse_only_customers(f_sales: DataFrame, f_sessions: DataFrame, d_date: DataFrame) -> DataFrame:
    """Customer-years with sessions but no sales: the rows the customer-year mart leaves out.

    A session group with a NULL customer key never matches a sales group.
    """
    sales = _sales_by_customer_year(f_sales, d_date).select("year_number", "customer_key_FK")
    sess = _sessions_by_customer_year(f_sessions, d_date)
    cond = (sess["year_number"] == sales["year_number"]) & (sess["customer_key_FK"] == sales["customer_key_FK"])
    return sess.join(sales, cond, "left_anti").select(
        "year_number", "customer_key_FK", "total_sessions", "total_product_views", "total_add_to_carts"
    )


# ---------------------------------------------------------------- layered build


@dataclass
class WarehouseBuild:
    """Builds and stores the warehouse tables on demand, each created only if absent.

    Tables are stored in ``layers.stage``, ``layers.dim`` and ``layers.mart``;
    every step reads its inputs back from storage, so the layers are
    materialization barriers and a rerun returns exactly what the first run stored.
    """

    spark: SparkSession
    sources: SourceTables
    as_of: dt.date
    seed: int = 7
    layers: Layers = field(default_factory=Layers)
    num_partitions: int | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def _stored(self, namespace: str, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = store_if_absent(build(), namespace, name)
        return self._cache[name]

    def stage_orders(self) -> DataFrame:
        return self._stored(self.layers.stage, "stage_orders", lambda: stage_orders(self.sources.read("raw_orders")))

    def stage_payments(self) -> DataFrame:
        return self._stored(self.layers.stage, "stage_payments", lambda: stage_payments(self.sources.read("raw_payments")))

    def stage_sessions(self) -> DataFrame:
        return self._stored(self.layers.stage, "stage_sessions", lambda: stage_sessions(self.sources.read("raw_sessions")))

    def stage_customers(self) -> DataFrame:
        return self._stored(self.layers.stage, "stage_customers", lambda: stage_customers(self.sources.read("raw_customers")))

    def stage_products(self) -> DataFrame:
        return self._stored(self.layers.stage, "stage_products", lambda: stage_products(self.sources.read("raw_products")))

    def dim_product(self) -> DataFrame:
        return self._stored(self.layers.dim, "dim_product", lambda: dim_product(self.stage_products(), self.num_partitions))

    def dim_location(self) -> DataFrame:
        return self._stored(self.layers.dim, "dim_location", lambda: dim_location(self.stage_orders(), self.num_partitions))

    def dim_order(self) -> DataFrame:
        return self._stored(self.layers.dim, "dim_order", lambda: dim_order(self.stage_orders(), self.num_partitions))

    def dim_customer(self) -> DataFrame:
        return self._stored(
            self.layers.dim, "dim_customer", lambda: dim_customer(self.stage_customers(), self.seed, self.num_partitions)
        )

    def dim_date(self) -> DataFrame:
        return self._stored(self.layers.dim, "dim_date", lambda: dim_date(self.stage_orders()))

    def fact_sales(self) -> DataFrame:
        return self._stored(
            self.layers.dim,
            "fact_sales",
            lambda: fact_sales(
                self.stage_orders(), self.dim_order(), self.dim_customer(), self.dim_product(),
                self.dim_date(), self.dim_location(), self.as_of,
            ),
        )

    def fact_payments(self) -> DataFrame:
        return self._stored(
            self.layers.dim,
            "fact_payments",
            lambda: fact_payments(self.stage_payments(), self.dim_order(), self.dim_customer(), self.dim_date(), self.as_of),
        )

    def fact_sessions(self) -> DataFrame:
        return self._stored(
            self.layers.dim,
            "fact_sessions",
            lambda: fact_sessions(self.stage_sessions(), self.dim_customer(), self.dim_date(), self.as_of),
        )

    def mart_daily_sales(self) -> DataFrame:
        return self._stored(self.layers.mart, "mart_daily_sales", lambda: mart_daily_sales(self.fact_sales()))

    def mart_customer_year(self) -> DataFrame:
        return self._stored(
            self.layers.mart,
            "mart_customer_year",
            lambda: mart_customer_year(self.fact_sales(), self.fact_sessions(), self.dim_date()),
        )

    def build_all(self) -> DataFrame:
        """Build all fifteen derived tables; return the customer-year mart."""
        for step in (
            self.stage_orders, self.stage_payments, self.stage_sessions, self.stage_customers,
            self.stage_products, self.dim_product, self.dim_location, self.dim_order,
            self.dim_customer, self.dim_date, self.fact_sales, self.fact_payments,
            self.fact_sessions, self.mart_daily_sales,
        ):
            step()
        return self.mart_customer_year()


# ---------------------------------------------------------------- jobs over a source folder

DEFAULT_AS_OF = dt.date(2026, 1, 31)


def open_build(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, seed: int = 7, layers: Layers | None = None) -> WarehouseBuild:
    """A build over the raw tables in ``source_dir``, storing into ``layers`` (fresh ones by default)."""
    return WarehouseBuild(
        spark=spark,
        sources=SourceTables(spark, source_dir),
        as_of=as_date(as_of),
        seed=seed,
        layers=layers or Layers.fresh("warehouse"),
    )


def run_warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the whole warehouse from the raw tables; return the customer-year mart."""
    return open_build(spark, source_dir).build_all()


def run_stage_orders(spark, source_dir):
    """Store the paid and delivered raw orders in a staging namespace."""
    return open_build(spark, source_dir).stage_orders()


def run_stage_payments(spark, source_dir):
    """Store the paid raw payments in a staging namespace."""
    return open_build(spark, source_dir).stage_payments()


def run_stage_sessions(spark, source_dir):
    """Store sessions that end after they start, with their length, in a staging namespace."""
    return open_build(spark, source_dir).stage_sessions()


def run_stage_customers(spark, source_dir):
    """Store raw customers under the dimension's column names in a staging namespace."""
    return open_build(spark, source_dir).stage_customers()


def run_stage_products(spark, source_dir):
    """Store the five product columns in a staging namespace."""
    return open_build(spark, source_dir).stage_products()


def run_dim_product(spark, source_dir):
    """Build and store the product dimension with dense keys in product id order."""
    return open_build(spark, source_dir).dim_product()


def run_dim_location(spark, source_dir):
    """Build and store the location dimension of distinct delivery addresses."""
    return open_build(spark, source_dir).dim_location()


def run_dim_order(spark, source_dir):
    """Build and store the order dimension with dense keys in order id order."""
    return open_build(spark, source_dir).dim_order()


def run_dim_customer(spark, source_dir):
    """Build and store the customer dimension: one open version per staged customer row."""
    return open_build(spark, source_dir).dim_customer()


def run_dim_date(spark, source_dir):
    """Build and store the gapless calendar of staged order dates."""
    return open_build(spark, source_dir).dim_date()


def run_fact_sales(spark, source_dir):
    """Build and store the sales fact with its five dimension keys."""
    return open_build(spark, source_dir).fact_sales()


def run_fact_payments(spark, source_dir):
    """Build and store the payment fact with order, customer and date keys."""
    return open_build(spark, source_dir).fact_payments()


def run_fact_sessions(spark, source_dir):
    """Build and store the session fact with customer and date keys."""
    return open_build(spark, source_dir).fact_sessions()


def run_mart_daily_sales(spark, source_dir):
    """Build and store the daily sales mart per date, product and location."""
    return open_build(spark, source_dir).mart_daily_sales()


def run_mart_customer_year(spark, source_dir):
    """Build and store the customer-year mart of orders, spend and sessions."""
    return open_build(spark, source_dir).mart_customer_year()


def run_mart_daily_sales_approx(spark, source_dir):
    """The daily sales mart with sketch-based distinct counts, over a freshly built sales fact."""
    return mart_daily_sales_approx(open_build(spark, source_dir).fact_sales())


def run_browse_only_customers(spark, source_dir):
    """Customer-years with sessions but no sales, over freshly built facts."""
    build = open_build(spark, source_dir)
    return browse_only_customers(build.fact_sales(), build.fact_sessions(), build.dim_date())
