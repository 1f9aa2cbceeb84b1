"""Structured Streaming versions of the staging, dedup, daily activity, latest-status
and flattening jobs.

Every job reads a folder of arriving Parquet files with a declared schema and
keeps its progress in a checkpoint folder on shared storage, so stopping it at
any point and starting it again with the same checkpoint resumes where it
stopped, without losing or repeating rows:

* stateless jobs (staging, flattening) write with the file sink, whose commit
  log makes each micro-batch's files visible exactly once;
* the dedup job keeps the payment ids it has seen in the state store;
* the daily-activity and latest-status jobs update stored tables in
  ``foreachBatch``.  Each batch rewrites only the date or key-bucket partitions
  it touches (dynamic partition overwrite), recomputed from stored rows, so
  replaying a batch after a failure writes the same partitions again.

``trigger="available_now"`` processes what has arrived and stops; pass a
processing-time interval to run continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martworks.functions.dates import utc_date
from martworks.functions.draws import bucket
from martworks.plans.catalog import flatten_reviews
from martworks.plans.warehouse import stage_payments, stage_sessions
from martworks.plans.warehouse_reports import session_activity_daily
from martworks.sources.schemas import RAW_ORDERS, RAW_PAYMENTS, RAW_SESSIONS, REVIEW_DOC
from martworks.sources.tables import ensure_namespace, overwrite_partitions, qualified, table_exists

PAYMENT_COLUMNS = [
    "payment_id", "order_id", "user_id", "payment_ts", "payment_amount", "payment_method",
    "payment_status", "discount_amount",
]
LATEST_STATUS_COLUMNS = ["order_id", "user_id", "order_status", "order_timestamp", "ingested_at"]
DAILY_ACTIVITY_COLUMNS = [
    "activity_date", "device_type", "sessions", "users", "product_views", "add_to_carts",
    "avg_duration_sec", "cart_rate",
]
ORDER_BUCKETS = 64


def read_arrivals(spark: SparkSession, source_path: str, schema_ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``source_path``, oldest first."""
    reader = spark.readStream.schema(schema_ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def _trigger(writer, trigger: str):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _file_sink(df: DataFrame, sink_path: str, checkpoint: str, trigger: str) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), trigger).start()


def register_folder_table(spark: SparkSession, namespace: str, table: str, path: str, schema_ddl: str) -> str:
    """Expose a stream's output folder as a catalog table (reads honour the sink's commit log)."""
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet LOCATION '{path}'")
    return name


# ---------------------------------------------------------------- stateless and deduplicating jobs


def stream_stage_payments(spark, source_path, sink_path, checkpoint, *, trigger="available_now",
                          max_files_per_trigger=None) -> StreamingQuery:
    """Append paid payments (exact ``paid`` status, repeats kept) to ``sink_path``."""
    payments = read_arrivals(spark, source_path, RAW_PAYMENTS, max_files_per_trigger)
    return _file_sink(stage_payments(payments), sink_path, checkpoint, trigger)


def stream_dedup_payments(spark, source_path, sink_path, checkpoint, *, trigger="available_now",
                          max_files_per_trigger=None) -> StreamingQuery:
    """Append each payment id's first delivery; later re-deliveries are dropped.

    Seen ids live in the state store (RocksDB-backed state scales past memory),
    without a watermark, because a re-delivery may come any number of days later.
    Re-deliveries of one payment id are identical rows, so any copy is the first.
    """
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    payments = read_arrivals(spark, source_path, RAW_PAYMENTS, max_files_per_trigger)
    return _file_sink(payments.dropDuplicates(["payment_id"]), sink_path, checkpoint, trigger)


def stream_flatten_reviews(spark, source_path, sink_path, checkpoint, *, trigger="available_now",
                           max_files_per_trigger=None) -> StreamingQuery:
    """Append the flat reviews of arriving review documents to ``sink_path``."""
    docs = read_arrivals(spark, source_path, REVIEW_DOC, max_files_per_trigger)
    return _file_sink(flatten_reviews(docs), sink_path, checkpoint, trigger)


# ---------------------------------------------------------------- table-updating jobs


def _apply_daily_activity(namespace: str) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = qualified(namespace, "staged_sessions")
        daily = qualified(namespace, "session_activity_daily")
        rows = batch.withColumn("activity_date", utc_date("session_start_ts"))
        if not table_exists(spark, store):
            rows.limit(0).write.format("parquet").partitionBy("activity_date").saveAsTable(store)
            empty = session_activity_daily(rows.drop("activity_date").limit(0))
            empty.select(*DAILY_ACTIVITY_COLUMNS[1:], "activity_date").write.format("parquet").partitionBy(
                "activity_date"
            ).saveAsTable(daily)
        # A replayed batch appends its rows again; the daily figures count whole
        # rows once, so the rewrite below gives the same result.
        # Rows of one date go together, so a batch adds few files to each date it touches.
        rows.hint("rebalance", "activity_date").write.insertInto(store)
        touched = rows.select("activity_date").distinct()
        stored = spark.table(store)
        affected = stored.join(F.broadcast(touched), "activity_date", "left_semi").drop("activity_date")
        rebuilt = session_activity_daily(affected)
        overwrite_partitions(rebuilt.select(*DAILY_ACTIVITY_COLUMNS[1:], "activity_date"), daily)

    return apply


def stream_session_activity_daily(spark, source_path, namespace, checkpoint, *, trigger="available_now",
                                  max_files_per_trigger=None) -> StreamingQuery:
    """Keep ``namespace.session_activity_daily`` current as session rows arrive, late ones included."""
    ensure_namespace(spark, namespace)
    sessions = stage_sessions(read_arrivals(spark, source_path, RAW_SESSIONS, max_files_per_trigger))
    writer = sessions.writeStream.foreachBatch(_apply_daily_activity(namespace)).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def latest_per_order(rows: DataFrame) -> DataFrame:
    """One row per order id: the greatest ingestion time wins; ties go to the greatest
    (status, user, order time), NULL being smallest."""
    rank = F.struct("ingested_at", "order_status", "user_id", "order_timestamp")
    winner = F.max_by(F.struct(*LATEST_STATUS_COLUMNS), rank)
    return rows.groupBy("order_id").agg(winner.alias("__w")).select(
        *[F.col(f"__w.{c}").alias(c) for c in LATEST_STATUS_COLUMNS]
    )


def _apply_latest_status(namespace: str, buckets: int) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = qualified(namespace, "order_latest_status")
        incoming = latest_per_order(batch).withColumn("order_bucket", bucket(buckets, "order_id").cast("int"))
        if not table_exists(spark, table):
            incoming.limit(0).write.format("parquet").partitionBy("order_bucket").saveAsTable(table)
        touched = incoming.select("order_bucket").distinct()
        current = spark.table(table).join(F.broadcast(touched), "order_bucket", "left_semi")
        merged = latest_per_order(current.drop("order_bucket").unionByName(incoming.drop("order_bucket")))
        merged = merged.withColumn("order_bucket", bucket(buckets, "order_id").cast("int"))
        # The merged rows are read from the table they replace, so they are first
        # written to a staging table (replaced by every batch, so its size stays
        # that of one batch's buckets) and the touched buckets are overwritten from it.
        staging = qualified(namespace, "order_latest_status_batch")
        merged.select(*LATEST_STATUS_COLUMNS, "order_bucket").write.mode("overwrite").format("parquet").saveAsTable(
            staging
        )
        overwrite_partitions(spark.table(staging), table)

    return apply


def stream_order_latest_status(spark, source_path, namespace, checkpoint, *, trigger="available_now",
                               max_files_per_trigger=None, buckets: int = ORDER_BUCKETS) -> StreamingQuery:
    """Upsert one current row per order into ``namespace.order_latest_status``."""
    ensure_namespace(spark, namespace)
    orders = read_arrivals(spark, source_path, RAW_ORDERS, max_files_per_trigger).select(*LATEST_STATUS_COLUMNS)
    writer = orders.writeStream.foreachBatch(_apply_latest_status(namespace, buckets)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, trigger).start()


def stored_latest_status(spark: SparkSession, namespace: str) -> DataFrame:
    return spark.table(qualified(namespace, "order_latest_status")).select(*LATEST_STATUS_COLUMNS)


def stored_daily_activity(spark: SparkSession, namespace: str) -> DataFrame:
    return spark.table(qualified(namespace, "session_activity_daily")).select(*DAILY_ACTIVITY_COLUMNS)


def read_sink(spark: SparkSession, sink_path: str, schema_ddl: str) -> DataFrame:
    """Rows committed by a file-sink job (uncommitted files of a failed batch are ignored)."""
    return spark.read.schema(schema_ddl).parquet(sink_path)

