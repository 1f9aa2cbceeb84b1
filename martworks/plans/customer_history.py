"""Versioned customers from snapshots, and point-in-time lookups against them.

Snapshots of a user, in extraction order, open a new version whenever
registration date, city or account status changes (NULL equal to NULL).  The
first version is valid from the registration date, later ones from the day
they were extracted; of versions starting on one day only the last is kept,
and each version ends the day before the next one starts.

The stored history is kept current by merging snapshot batches:

* snapshots are appended to a snapshot table, skipping whole-row repeats;
* both tables are partitioned by a stable hash bucket of the user id, so a
  batch rewrites only the buckets of the users it touches (dynamic partition
  overwrite), recomputing those users from all their snapshots.

Loading snapshots in several batches therefore gives the same table as one
load of all, late snapshots included, and rerunning a batch changes nothing.
Nothing groups a user's snapshots in one task, so a user with a huge number of
snapshots is spread like any other rows (see :func:`customer_versions`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.dates import as_date, utc_date
from martworks.functions.draws import bucket
from martworks.operators.numbering import dense_key_ordered
from martworks.operators.point_in_time import point_in_time_join
from martworks.plans.warehouse import fact_sales_with_versions, open_build
from martworks.session import fresh_name
from martworks.sources.tables import SourceTables, ensure_namespace, overwrite_partitions, qualified, table_exists

ATTRIBUTES = ["registration_date", "city", "account_status"]
SNAPSHOT_COLUMNS = ["user_id", "registration_date", "city", "account_status", "extracted_at"]
HISTORY_COLUMNS = [
    "user_id", "version_no", "registration_date", "city", "account_status", "valid_from", "valid_to", "is_current",
]
DEFAULT_BUCKETS = 64
_BUCKET = "user_bucket"


def customer_versions(snapshots: DataFrame) -> DataFrame:
    """The version history of every user in ``snapshots`` (computed from scratch).

    No step gathers one user's rows in one task: snapshots get dense keys in
    (user, extraction time) order by range partitioning, which splits even a user
    holding a third of all rows, and each snapshot meets its predecessor by a
    join on key - 1, a unique key.  Kept versions are numbered the same way and
    meet their successor on key + 1.
    """
    s = snapshots.where(F.col("user_id").isNotNull()).select(*SNAPSHOT_COLUMNS).distinct()
    order = ["user_id", "extracted_at", *ATTRIBUTES]
    seq = dense_key_ordered(s, order, "__seq")
    prev = seq.select(
        (F.col("__seq") + 1).alias("__seq"),
        F.col("user_id").alias("__p_user"),
        *[F.col(a).alias(f"__p_{a}") for a in ATTRIBUTES],
    )
    paired = seq.join(prev, "__seq", "left")
    first = F.col("__p_user").isNull() | (F.col("__p_user") != F.col("user_id"))
    opens = first
    for a in ATTRIBUTES:
        opens = opens | ~F.col(a).eqNullSafe(F.col(f"__p_{a}"))
    day = utc_date("extracted_at")
    starts = paired.where(opens).select(
        *SNAPSHOT_COLUMNS,
        F.when(first, F.coalesce(F.col("registration_date"), day)).otherwise(day).alias("valid_from"),
    )
    # Of versions starting on one day only the last is kept.
    last_of_day = starts.groupBy("user_id", "valid_from").agg(F.max("extracted_at").alias("extracted_at"))
    kept = starts.join(last_of_day, ["user_id", "valid_from", "extracted_at"], "left_semi")
    numbered = dense_key_ordered(kept, order, "__k")
    first_key = numbered.groupBy("user_id").agg(F.min("__k").alias("__k0"))
    nxt = numbered.select(
        (F.col("__k") - 1).alias("__k"), F.col("user_id").alias("__n_user"), F.col("valid_from").alias("__n_from")
    )
    linked = numbered.join(first_key, "user_id").join(nxt, "__k", "left")
    next_from = F.when(F.col("__n_user") == F.col("user_id"), F.col("__n_from"))
    return linked.select(
        "user_id",
        (F.col("__k") - F.col("__k0") + 1).cast("long").alias("version_no"),
        "registration_date",
        "city",
        "account_status",
        "valid_from",
        F.date_sub(next_from, 1).alias("valid_to"),
        next_from.isNull().alias("is_current"),
    )


def merge_customer_snapshots(
    spark: SparkSession, batch: DataFrame, namespace: str, *, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Merge a batch of snapshots into ``namespace.customer_snapshots`` and
    ``namespace.customer_history``; return the stored history."""
    ensure_namespace(spark, namespace)
    snap_name = qualified(namespace, "customer_snapshots")
    hist_name = qualified(namespace, "customer_history")
    incoming = batch.select(*SNAPSHOT_COLUMNS).where(F.col("user_id").isNotNull()).distinct()
    incoming = incoming.withColumn(_BUCKET, bucket(buckets, "user_id").cast("int"))
    if not table_exists(spark, snap_name):
        incoming.limit(0).write.format("parquet").partitionBy(_BUCKET).saveAsTable(snap_name)
        empty_history = customer_versions(incoming.limit(0)).withColumn(_BUCKET, F.lit(0).cast("int"))
        empty_history.write.format("parquet").partitionBy(_BUCKET).saveAsTable(hist_name)
    stored = spark.table(snap_name)
    cols = SNAPSHOT_COLUMNS + [_BUCKET]
    touched = incoming.select(_BUCKET).distinct()
    known = stored.select(*cols).join(F.broadcast(touched), _BUCKET, "left_semi").select(*cols)
    new_rows = incoming.join(known, [incoming[c].eqNullSafe(known[c]) for c in cols], "left_anti")
    new_rows.select(*cols).hint("rebalance", F.col(_BUCKET)).write.insertInto(snap_name)
    affected = spark.table(snap_name).join(F.broadcast(touched), _BUCKET)
    rebuilt = customer_versions(affected).withColumn(_BUCKET, bucket(buckets, "user_id").cast("int"))
    overwrite_partitions(rebuilt.select(*HISTORY_COLUMNS, _BUCKET).hint("rebalance", F.col(_BUCKET)), hist_name)
    return spark.table(hist_name).select(*HISTORY_COLUMNS)


def sessions_with_versions(raw_sessions: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """Every session (repeats kept) with the customer version valid on its start date."""
    s = raw_sessions.select("session_id", "user_id", "session_start_ts", utc_date("session_start_ts").alias("__day"))
    v = history.select(
        F.col("user_id").alias("__v_user"), "version_no", "city", "account_status",
        F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"),
    )
    joined = point_in_time_join(
        s, v, fact_key="user_id", version_key="__v_user", fact_date=F.col("__day"),
        valid_from="__from", valid_to="__to", as_of=as_of,
    )
    return joined.select("session_id", "user_id", "session_start_ts", "version_no", "city", "account_status")


# ---------------------------------------------------------------- jobs over a source folder


def run_customer_history_merge(spark, source_dir):
    """Merge all customer snapshots into a fresh versioned customer table."""
    snapshots = SourceTables(spark, source_dir).read("raw_customers")
    return merge_customer_snapshots(spark, snapshots, fresh_name("customers"))


def run_point_in_time_lookup(spark, source_dir):
    """Every session with the customer version valid on its start date."""
    src = SourceTables(spark, source_dir)
    history = merge_customer_snapshots(spark, src.read("raw_customers"), fresh_name("customers"))
    return sessions_with_versions(src.read("raw_sessions"), history, as_date("2026-01-31"))


def run_customer_history_point_in_time_sales(spark, source_dir):
    """Every staged order's sales fact with the customer version valid on its date."""
    history = merge_customer_snapshots(spark, SourceTables(spark, source_dir).read("raw_customers"), fresh_name("customers"))
    build = open_build(spark, source_dir)
    return fact_sales_with_versions(
        build.stage_orders(), history, build.dim_order(), build.dim_product(), build.dim_date(), build.dim_location(), as_date("2026-01-31")
    )
