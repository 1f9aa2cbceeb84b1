"""The customer/review shop: loading, layouts and the top-spender report.

The report asks for a region's highest-spending customers and how many
one-star reviews each left on products of one category.  It can be written with
per-customer subqueries (:func:`top_spenders_correlated`) or by aggregating
orders and reviews first and joining the aggregates (:func:`top_spenders`);
Catalyst rewrites the first into joins as well, and both give the same rows.

For repeated runs the orders and reviews are stored bucketed and sorted by
customer (the same bucket count on both), so per-customer aggregates and joins
on the customer read them without a shuffle, and products are stored
partitioned by category, so a category filter reads one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.dates import as_date
from martworks.functions.draws import pick, uniform, uniform_int
from martworks.operators.keys import append_with_ids, key_problems_of, max_id
from martworks.session import fresh_name
from martworks.sources.schemas import SHOP_CUSTOMERS, SHOP_ORDERS, SHOP_PRODUCTS, SHOP_REVIEWS
from martworks.sources.tables import (
    SourceTables,
    create_table,
    ensure_namespace,
    qualified,
    store_append,
    store_if_absent,
)

# Report parameters: region and category labels are compared exactly.
DEFAULT_REGION = "Центр"
DEFAULT_CATEGORY = "Електроніка"
SPENT = "decimal(20,2)"
#: Products the shop lists from the start, by category.
LISTED_PRODUCTS = {
    "Електроніка": ("Смартфон", "Ноутбук", "Навушники", "Смарт-годинник", "Телевізор"),
    "Книги": ("Наукова фантастика", "Детектив", "Історія", "Підручник з програмування"),
    "Одяг": ("Футболка", "Джинси", "Кросівки", "Куртка"),
    "Дім та сад": ("Кавоварка", "Лампа", "Набір інструментів", "Робот-пилосос"),
    "Їжа": ("Кава в зернах", "Чай", "Шоколад"),
}

# Regions drawn for generated customers, each equally likely.
CUSTOMER_REGIONS = ("Північ", "Південь", "Схід", "Захід", "Центр")


# ---------------------------------------------------------------- report


def _candidates(customers: DataFrame, region: str) -> DataFrame:
    return customers.where(F.col("region") == region).select("customer_id", "customer_name", "region")


def _order_report(df: DataFrame, k: int) -> DataFrame:
    return df.orderBy(
        F.col("total_spent").desc_nulls_last(),
        F.col("customer_name").asc_nulls_last(),
        F.col("angry_reviews_count").asc_nulls_last(),
    ).limit(k)


def top_spenders(
    customers: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    region: str = DEFAULT_REGION,
    category: str = DEFAULT_CATEGORY,
    rating: int = 1,
    k: int = 10,
) -> DataFrame:
    """A region's ``k`` top spenders with their count of ``rating``-star reviews in ``category``.

    Orders and matching reviews are aggregated per customer first (partial
    aggregation, then one row per customer), then left-joined to the region's
    customers: no spend gives NULL, no reviews gives 0.
    """
    spent = orders.groupBy("customer_id").agg(F.sum("total_amount").cast(SPENT).alias("total_spent"))
    in_category = products.where(F.col("category") == category).select("product_id")
    angry = (
        reviews.where(F.col("rating") == rating)
        .join(in_category, "product_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("angry_reviews_count"))
    )
    report = (
        _candidates(customers, region)
        .join(spent, "customer_id", "left")
        .join(angry, "customer_id", "left")
        .select(
            "customer_name",
            "region",
            "total_spent",
            F.coalesce(F.col("angry_reviews_count"), F.lit(0)).cast("long").alias("angry_reviews_count"),
        )
    )
    return _order_report(report, k)


def top_spenders_correlated(
    customers: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    region: str = DEFAULT_REGION,
    category: str = DEFAULT_CATEGORY,
    rating: int = 1,
    k: int = 10,
) -> DataFrame:
    """The same report written with per-customer scalar subqueries.

    Catalyst decorrelates both subqueries into aggregates and left joins, so the
    plan scales like :func:`top_spenders`.
    """
    c = _candidates(customers, region).alias("c")
    outer_id = F.col("c.customer_id").outer()
    spent = orders.alias("o").where(F.col("o.customer_id") == outer_id).select(F.sum("o.total_amount")).scalar()
    in_category = products.where(F.col("category") == category).select("product_id")
    angry = (
        reviews.alias("r")
        .join(in_category.alias("p"), F.col("r.product_id") == F.col("p.product_id"))
        .where((F.col("r.customer_id") == outer_id) & (F.col("r.rating") == rating))
        .select(F.count(F.col("r.review_id")))
        .scalar()
    )
    report = c.select(
        F.col("c.customer_name").alias("customer_name"),
        F.col("c.region").alias("region"),
        spent.cast(SPENT).alias("total_spent"),
        angry.cast("long").alias("angry_reviews_count"),
    )
    return _order_report(report, k)


# ---------------------------------------------------------------- layouts and hinted joins


def store_bucketed(df: DataFrame, namespace: str, table: str, key: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` in ``buckets`` buckets by ``key``, sorted by it inside each bucket.

    Tables joined on the key must share the bucket count.  By default it is the
    session's shuffle partition count, which a cluster sizes to its data.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    # One writing task a bucket, or a few for a hot key, instead of a file from every task.
    gathered = df.hint("rebalance", F.col(key))
    gathered.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return spark.table(name)


def store_partitioned(df: DataFrame, namespace: str, table: str, column: str) -> DataFrame:
    """Store ``df`` with one folder per value of ``column`` (NULL gets its own)."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    df.hint("rebalance", F.col(column)).write.mode("overwrite").format("parquet").partitionBy(column).saveAsTable(name)
    return spark.table(name)


JOIN_HINTS = {"broadcast": "broadcast", "sort-merge": "merge", "shuffle-hash": "shuffle_hash"}


MAX_BROADCAST_TOTALS = 5_000_000


def customer_totals(
    customers: DataFrame, orders: DataFrame, strategy: str = "sort-merge",
    max_broadcast_rows: int = MAX_BROADCAST_TOTALS,
) -> DataFrame:
    """Every customer with the sum of its orders (NULL without orders), joined with ``strategy``.

    The strategy (``broadcast``, ``sort-merge`` or ``shuffle-hash``) only steers
    the physical join; the rows are the same for each.  Broadcasting puts all
    per-customer totals in every executor's memory, so it is refused with a
    ``ValueError`` when an estimate of the number of ordering customers (HyperLogLog,
    one small job) is above ``max_broadcast_rows``.
    """
    if strategy == "broadcast":
        estimate = orders.agg(F.approx_count_distinct("customer_id", 0.05)).first()[0]
        if estimate > max_broadcast_rows:
            others = ", ".join(s for s in JOIN_HINTS if s != strategy)
            raise ValueError(
                f"about {estimate} customer totals are too many to broadcast (limit {max_broadcast_rows}); use {others}"
            )
    hint = JOIN_HINTS[strategy]
    totals = orders.groupBy("customer_id").agg(F.sum("total_amount").cast(SPENT).alias("total_spent"))
    return customers.select("customer_id").join(totals.hint(hint), "customer_id", "left")


# ---------------------------------------------------------------- generators


def gen_customers(spark: SparkSession, n: int = 1_000_000, seed: int = 1, as_of=None, first_id: int = 1) -> DataFrame:
    """``n`` numbered customers joined 0-1824 days before ``as_of``, in one of five regions."""
    as_of = as_date(as_of)
    ids = spark.range(first_id, first_id + n).withColumnRenamed("id", "customer_id")
    return ids.select(
        "customer_id",
        F.concat(F.lit("Customer_"), F.col("customer_id").cast("string")).alias("customer_name"),
        F.date_sub(F.lit(as_of), uniform_int(0, 1824, seed, "join_days", "customer_id").cast("int")).alias("join_date"),
        pick(CUSTOMER_REGIONS, seed, "region", "customer_id").alias("region"),
    )


def gen_reviews(customers: DataFrame, products: DataFrame, n: int = 2_000_000, seed: int = 1) -> DataFrame:
    """``n`` reviews with ids 1..n, customer and product drawn uniformly up to the largest ids.

    The largest ids are read once each; an empty parent gives NULL ids.
    """
    spark = customers.sparkSession
    c_max = customers.agg(F.max("customer_id")).first()[0]
    p_max = products.agg(F.max("product_id")).first()[0]
    ids = spark.range(1, n + 1).withColumnRenamed("id", "review_id")

    def draw(top, label):
        if top is None:
            return F.lit(None).cast("long")
        return uniform_int(1, int(top), seed, label, "review_id")

    return ids.select(
        "review_id",
        draw(c_max, "review_customer").alias("customer_id"),
        draw(p_max, "review_product").alias("product_id"),
        uniform_int(1, 5, seed, "rating", "review_id").cast("int").alias("rating"),
    )


def gen_orders(customers: DataFrame, orders: DataFrame, n: int = 1_000_000, seed: int = 1, as_of="2026-01-31") -> DataFrame:
    """``n`` orders numbered after the largest order id, for customers drawn up to the largest id.

    Dates are ``as_of`` minus 0-364 days; amounts are 50.00-1050.00.  No rows when
    there is no customer id of at least 1.
    """
    spark = customers.sparkSession
    as_of = as_date(as_of)
    c_max = customers.agg(F.max("customer_id")).first()[0]
    start = max_id(orders, "order_id")
    if c_max is None or c_max < 1:
        return spark.createDataFrame([], SHOP_ORDERS)
    seq = spark.range(1, n + 1).withColumnRenamed("id", "seq")
    cents = F.floor(uniform(seed, "amount", "seq") * F.lit(100000.0) + F.lit(0.5))
    return seq.select(
        (F.lit(start) + F.col("seq")).alias("order_id"),
        uniform_int(1, int(c_max), seed, "order_customer", "seq").alias("customer_id"),
        F.date_sub(F.lit(as_of), uniform_int(0, 364, seed, "order_days", "seq").cast("int")).alias("order_date"),
        ((F.lit(5000) + cents).cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)").alias("total_amount"),
    )


# ---------------------------------------------------------------- jobs over a source folder


def _shop(spark, source_dir):
    src = SourceTables(spark, source_dir)
    return src.read("shop_customers"), src.read("shop_orders"), src.read("shop_reviews"), src.read("shop_products")


def shop_key_problems(customers, orders, reviews, products) -> DataFrame:
    return key_problems_of([
        ("shop_customers", customers, "customer_id"),
        ("shop_products", products, "product_id"),
        ("shop_orders", orders, "order_id"),
        ("shop_reviews", reviews, "review_id"),
    ])


def run_shop_top_spenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check keys, lay out orders, reviews and products for the report, then run it."""
    customers, orders, reviews, products = _shop(spark, source_dir)
    ns = fresh_name("shop")
    store_if_absent(shop_key_problems(customers, orders, reviews, products), ns, "key_problems")
    stored_orders = store_bucketed(orders, ns, "orders", "customer_id")
    stored_reviews = store_bucketed(reviews, ns, "reviews", "customer_id")
    stored_products = store_partitioned(products, ns, "products", "category")
    return top_spenders(customers, stored_orders, stored_reviews, stored_products)


def run_shop_top_spenders_correlated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top-spender report in its correlated-subquery form."""
    customers, orders, reviews, products = _shop(spark, source_dir)
    return top_spenders_correlated(customers, orders, reviews, products)


def run_bucketed_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store orders and reviews bucketed by customer; return the stored orders."""
    _, orders, reviews, _ = _shop(spark, source_dir)
    ns = fresh_name("shop")
    stored = store_bucketed(orders, ns, "orders", "customer_id")
    store_bucketed(reviews, ns, "reviews", "customer_id")
    return stored


def run_partitioned_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store products partitioned by category; read back one category."""
    _, _, _, products = _shop(spark, source_dir)
    stored = store_partitioned(products, fresh_name("shop"), "products", "category")
    return stored.where(F.col("category") == DEFAULT_CATEGORY).select("product_id", "product_name", "category")


def run_hinted_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with their order totals, joined by sort-merge."""
    customers, orders, _, _ = _shop(spark, source_dir)
    return customer_totals(customers, orders, "sort-merge")


def run_gen_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate two million reviews for the shop's customers and products into a fresh reviews table."""
    customers, _, _, products = _shop(spark, source_dir)
    ns = fresh_name("shop")
    create_table(spark, ns, "reviews", SHOP_REVIEWS)
    return store_append(gen_reviews(customers, products, seed=1), ns, "reviews")


def run_gen_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append a million generated orders to a copy of the shop's orders; return the new rows."""
    customers, orders, _, _ = _shop(spark, source_dir)
    ns = fresh_name("shop")
    stored = store_if_absent(orders, ns, "orders")
    start = max_id(stored, "order_id")
    new_rows = gen_orders(customers, stored, seed=1, as_of="2026-01-31")
    new_rows.write.insertInto(qualified(ns, "orders"))
    return spark.table(qualified(ns, "orders")).where(F.col("order_id") > start)


def run_shop_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare the four shop tables and load them at the size of the given shop tables.

    Products are copied from the catalog table; customers, reviews and orders are
    generated with ids continuing in each table.  Returns one row per table with
    its row count and id range.
    """
    customers, orders, reviews, products = _shop(spark, source_dir)
    ns = fresh_name("shop")
    for table, ddl in (("customers", SHOP_CUSTOMERS), ("products", SHOP_PRODUCTS),
                       ("reviews", SHOP_REVIEWS), ("orders", SHOP_ORDERS)):
        create_table(spark, ns, table, ddl)
    n_customers, n_reviews, n_orders = customers.count(), reviews.count(), orders.count()
    append_with_ids(qualified(ns, "products"), products.select("product_name", "category", "product_id"),
                    "product_id", ["product_id"])
    store_append(gen_customers(spark, n_customers, seed=1, as_of="2026-01-31"), ns, "customers")
    loaded_customers = spark.table(qualified(ns, "customers"))
    loaded_products = spark.table(qualified(ns, "products"))
    store_append(gen_reviews(loaded_customers, loaded_products, n_reviews, seed=1), ns, "reviews")
    loaded_orders = spark.table(qualified(ns, "orders"))
    store_append(gen_orders(loaded_customers, loaded_orders, n_orders, seed=1), ns, "orders")
    summaries = []
    for table, key in (("customers", "customer_id"), ("products", "product_id"),
                       ("reviews", "review_id"), ("orders", "order_id")):
        t = spark.table(qualified(ns, table))
        summaries.append(t.agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.min(key).alias("min_id"), F.max(key).alias("max_id"),
        ))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def run_gen_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many generated customers as the given shop customers table has rows."""
    customers, _, _, _ = _shop(spark, source_dir)
    ns = fresh_name("shop")
    create_table(spark, ns, "customers", SHOP_CUSTOMERS)
    return store_append(gen_customers(spark, customers.count(), seed=1, as_of="2026-01-31"), ns, "customers")


def run_key_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and repeated ids of the four shop tables."""
    return shop_key_problems(*_shop(spark, source_dir))


def insert_listed_products(spark: SparkSession, table_name: str) -> None:
    """Append the listed products to a stored products table, numbered after its largest id."""
    names = [(name, category) for category, names in LISTED_PRODUCTS.items() for name in names]
    rows = spark.createDataFrame([(k, *row) for k, row in enumerate(names)], "place int, product_name string, category string")
    append_with_ids(table_name, rows, "product_id", ["place"])


def run_insert_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored products after the listed ones were inserted."""
    ns = fresh_name("shop")
    store_append(SourceTables(spark, source_dir).read("shop_products"), ns, "products")
    insert_listed_products(spark, qualified(ns, "products"))
    return spark.table(qualified(ns, "products"))
