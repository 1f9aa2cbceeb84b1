"""A daily sales table kept current by rewriting only the dates new orders touch.

Each run stages its batch of raw orders, appends the staged rows to a staged
orders table partitioned by order date, and recomputes the daily table for the
dates present in the batch (late rows included) from all staged rows of those
dates.  The daily table is partitioned by order date as well and written with
dynamic partition overwrite, so untouched dates keep their stored files.  The
recomputation reads only the touched date partitions, so a run's cost follows
the size of its batch, not of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.dates import utc_date
from martworks.plans.warehouse import stage_orders
from martworks.sources.tables import ensure_namespace, overwrite_partitions, qualified, table_exists

DAILY_COLUMNS = ["order_date", "product_id", "total_quantity", "total_revenue", "total_orders"]
_STAGED = ["order_id", "product_id", "quantity", "item_price", "discount_amount", "order_date"]


def daily_revenue(staged: DataFrame) -> DataFrame:
    """Per order date and product: quantity, revenue and distinct orders of staged rows."""
    revenue = F.col("quantity") * F.col("item_price") - F.col("discount_amount")
    return staged.groupBy("order_date", "product_id").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum(revenue).cast("long").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
    )


def rows_of_touched_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose order date occurs in ``batch``.

    An equi-join on the partition column lets Spark prune the scan to the touched
    dates at run time; a NULL date (its own partition) is read only when present.
    """
    touched = batch.select("order_date").distinct()
    affected = stored.join(F.broadcast(touched.where(F.col("order_date").isNotNull())), "order_date", "left_semi")
    if touched.where(F.col("order_date").isNull()).limit(1).count():
        affected = affected.unionByName(stored.where(F.col("order_date").isNull()))
    return affected


def refresh_daily_revenue(spark: SparkSession, raw_batch: DataFrame, namespace: str) -> DataFrame:
    """Apply one batch of raw orders; return the stored daily table."""
    ensure_namespace(spark, namespace)
    staged_name = qualified(namespace, "staged_orders_by_date")
    daily_name = qualified(namespace, "daily_revenue")
    staged = stage_orders(raw_batch).withColumn("order_date", utc_date("order_timestamp")).select(*_STAGED)
    if not table_exists(spark, staged_name):
        staged.limit(0).write.format("parquet").partitionBy("order_date").saveAsTable(staged_name)
        daily_revenue(staged.limit(0)).select(*DAILY_COLUMNS[1:], "order_date").write.format(
            "parquet"
        ).partitionBy("order_date").saveAsTable(daily_name)
    staged.write.insertInto(staged_name)
    affected = rows_of_touched_dates(spark.table(staged_name), staged)
    rebuilt = daily_revenue(affected)
    overwrite_partitions(rebuilt.select(*DAILY_COLUMNS[1:], "order_date"), daily_name)
    return spark.table(daily_name).select(*DAILY_COLUMNS)
