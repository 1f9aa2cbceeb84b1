"""Streaming jobs: the stored result after a stop and restart equals the batch result."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from martworks.plans import warehouse_reports_sql
from martworks.session import fresh_name, shared_dir
from martworks.sources.schemas import FLAT_REVIEWS, RAW_PAYMENTS
from martworks.sources.tables import SourceTables
from martworks.streaming import jobs
from tests import expected_rows
from tests.conftest import normalized_rows, assert_matches_sql, source_dir

SCALE = "odd"

LATEST_SQL = """
SELECT order_id, user_id, order_status, order_timestamp, ingested_at
FROM raw_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST,
          order_status DESC NULLS LAST, user_id DESC NULLS LAST, order_timestamp DESC NULLS LAST) = 1
"""

DEDUP_SQL = "SELECT DISTINCT ON (payment_id) * FROM raw_payments ORDER BY payment_id"


def _folder(spark, label):
    return f"{shared_dir(spark)}/test-{label}-{uuid.uuid4().hex[:8]}"


def _arrive_in_three(spark, table, folder):
    """Land a table as three arrival files, split by a stable hash of the row."""
    rows = SourceTables(spark, source_dir(SCALE)).read(table)
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(3))
    return [lambda i=i: rows.where(part == i).coalesce(1).write.mode("append").parquet(folder) for i in range(3)]


def _run_with_restart(spark, table, start):
    folder = _folder(spark, f"landing-{table}")
    landings = _arrive_in_three(spark, table, folder)
    landings[0]()
    start(folder).awaitTermination()
    landings[1]()
    start(folder).awaitTermination()
    start(folder).awaitTermination()
    landings[2]()
    start(folder).awaitTermination()


def test_dedup_payments_stream(spark):
    sink, ckpt = _folder(spark, "sink"), _folder(spark, "ckpt")
    _run_with_restart(spark, "raw_payments",
                      lambda f: jobs.stream_dedup_payments(spark, f, sink, ckpt, max_files_per_trigger=1))
    assert_matches_sql(jobs.read_sink(spark, sink, RAW_PAYMENTS), DEDUP_SQL, source_dir(SCALE))


def test_flatten_reviews_stream(spark):
    sink, ckpt = _folder(spark, "sink"), _folder(spark, "ckpt")
    _run_with_restart(spark, "review_docs",
                      lambda f: jobs.stream_flatten_reviews(spark, f, sink, ckpt, max_files_per_trigger=1))
    documents = spark.read.parquet(f"{source_dir(SCALE)}/review_docs.parquet").collect()
    got = normalized_rows(jobs.read_sink(spark, sink, FLAT_REVIEWS).collect())
    assert got == normalized_rows(expected_rows.flat_reviews(documents))


def test_session_activity_stream(spark):
    ns, ckpt = fresh_name("activity_test"), _folder(spark, "ckpt")
    _run_with_restart(spark, "raw_sessions",
                      lambda f: jobs.stream_session_activity_daily(spark, f, ns, ckpt, max_files_per_trigger=1))
    assert_matches_sql(jobs.stored_daily_activity(spark, ns), warehouse_reports_sql.SESSION_ACTIVITY_DAILY_SQL,
                       source_dir(SCALE))


@pytest.mark.parametrize("buckets", [1, 16])
def test_latest_status_stream(spark, buckets):
    ns, ckpt = fresh_name("latest_test"), _folder(spark, "ckpt")
    _run_with_restart(spark, "raw_orders",
                      lambda f: jobs.stream_order_latest_status(spark, f, ns, ckpt, max_files_per_trigger=1,
                                                                buckets=buckets))
    assert_matches_sql(jobs.stored_latest_status(spark, ns), LATEST_SQL, source_dir(SCALE))


def test_folder_table_reads_committed_rows(spark):
    sink, ckpt = _folder(spark, "sink"), _folder(spark, "ckpt")
    _run_with_restart(spark, "raw_payments",
                      lambda f: jobs.stream_stage_payments(spark, f, sink, ckpt, max_files_per_trigger=1))
    name = jobs.register_folder_table(spark, fresh_name("streams"), "paid", sink, RAW_PAYMENTS.replace(
        ", ingested_at timestamp", ""))
    assert spark.table(name).count() == jobs.read_sink(spark, sink, RAW_PAYMENTS).count()


def test_dedup_drops_redeliveries_after_restart(spark):
    """All payments arrive, the job stops; a later file re-delivers some of them."""
    payments = SourceTables(spark, source_dir(SCALE)).read("raw_payments")
    folder, sink, ckpt = _folder(spark, "landing"), _folder(spark, "sink"), _folder(spark, "ckpt")
    payments.coalesce(1).write.parquet(folder)
    jobs.stream_dedup_payments(spark, folder, sink, ckpt).awaitTermination()
    payments.where(F.pmod(F.xxhash64("payment_id"), F.lit(3)) == 0).coalesce(1).write.mode("append").parquet(folder)
    jobs.stream_dedup_payments(spark, folder, sink, ckpt).awaitTermination()
    out = jobs.read_sink(spark, sink, RAW_PAYMENTS)
    assert out.count() == payments.select("payment_id").distinct().count()
    assert_matches_sql(out, DEDUP_SQL, source_dir(SCALE))


def test_latest_status_ignores_older_rows_arriving_late(spark):
    """Newer rows arrive first; older rows of the same orders arrive after a restart."""
    orders = SourceTables(spark, source_dir(SCALE)).read("raw_orders")
    cut = orders.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    newer = orders.where(F.unix_micros("ingested_at") >= cut)
    older = orders.where(F.unix_micros("ingested_at") < cut)
    folder, ns, ckpt = _folder(spark, "landing"), fresh_name("late_test"), _folder(spark, "ckpt")
    newer.coalesce(1).write.parquet(folder)
    jobs.stream_order_latest_status(spark, folder, ns, ckpt, buckets=8).awaitTermination()
    older.coalesce(1).write.mode("append").parquet(folder)
    jobs.stream_order_latest_status(spark, folder, ns, ckpt, buckets=8).awaitTermination()
    assert_matches_sql(jobs.stored_latest_status(spark, ns), LATEST_SQL, source_dir(SCALE))
