"""Versioned customers, point-in-time lookups and the date-partition refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martworks.operators.point_in_time import point_in_time_join
from martworks.plans import customer_history as H
from martworks.plans import raw_sql
from martworks.functions.dates import utc_date
from martworks.plans.daily_revenue import refresh_daily_revenue, rows_of_touched_dates
from martworks.plans.warehouse import stage_orders
from martworks.session import fresh_name
from martworks.sources.schemas import RAW_CUSTOMERS
from martworks.sources.tables import SourceTables
from tests.conftest import assert_matches_sql, normalized_rows, source_dir

DAILY_SQL = """
SELECT CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date, product_id,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(quantity * item_price - discount_amount) AS BIGINT) AS total_revenue,
       count(DISTINCT order_id) AS total_orders
FROM raw_orders WHERE order_status IN ('paid', 'delivered')
GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_history_and_lookup_match_sql(spark, scale):
    folder = source_dir(scale)
    assert_matches_sql(H.run_customer_history_merge(spark, folder), raw_sql.CUSTOMER_HISTORY_MERGE_SQL, folder)
    assert_matches_sql(H.run_point_in_time_lookup(spark, folder), raw_sql.POINT_IN_TIME_LOOKUP_SQL, folder)


def test_batches_give_same_history_as_one_load_and_rerun_changes_nothing(spark):
    snapshots = SourceTables(spark, source_dir("odd")).read("raw_customers")
    whole = H.merge_customer_snapshots(spark, snapshots, fresh_name("hist_one"), buckets=8)
    expected = normalized_rows(whole.collect())
    ns = fresh_name("hist_many")
    # Later batches include snapshots older than ones already loaded.
    cut = snapshots.agg(F.percentile_approx(F.unix_micros("extracted_at"), 0.5)).first()[0]
    late_first = snapshots.where(F.unix_micros("extracted_at") >= cut)
    early_second = snapshots.where(F.unix_micros("extracted_at") < cut)
    H.merge_customer_snapshots(spark, late_first, ns, buckets=8)
    merged = H.merge_customer_snapshots(spark, early_second, ns, buckets=8)
    assert normalized_rows(merged.collect()) == expected
    again = H.merge_customer_snapshots(spark, snapshots, ns, buckets=8)
    assert normalized_rows(again.collect()) == expected


def test_versions_close_and_same_day_changes_keep_last(spark):
    rows = [
        ("u", dt.date(2024, 1, 1), "Kyiv", "active", dt.datetime(2024, 1, 5, 10)),
        ("u", dt.date(2024, 1, 1), "Kyiv", "active", dt.datetime(2024, 1, 6, 10)),
        ("u", dt.date(2024, 1, 1), "Lviv", "active", dt.datetime(2024, 2, 1, 9)),
        ("u", dt.date(2024, 1, 1), "Odesa", "active", dt.datetime(2024, 2, 1, 18)),
        ("u", dt.date(2024, 1, 1), None, "banned", dt.datetime(2024, 3, 1, 0)),
        ("v", None, None, None, dt.datetime(2024, 4, 2, 23, 59)),
    ]
    got = [tuple(r) for r in H.customer_versions(spark.createDataFrame(rows, RAW_CUSTOMERS))
           .orderBy("user_id", "version_no").collect()]
    assert got == [
        ("u", 1, dt.date(2024, 1, 1), "Kyiv", "active", dt.date(2024, 1, 1), dt.date(2024, 1, 31), False),
        ("u", 2, dt.date(2024, 1, 1), "Odesa", "active", dt.date(2024, 2, 1), dt.date(2024, 2, 29), False),
        ("u", 3, dt.date(2024, 1, 1), None, "banned", dt.date(2024, 3, 1), None, True),
        ("v", 1, None, None, None, dt.date(2024, 4, 2), None, True),
    ]


def test_point_in_time_boundaries(spark):
    """Versions Jan 1-10 and Jan 10-open, as_of Jan 20: facts on Jan 5, 10, 20, 21."""
    versions = spark.createDataFrame(
        [("k", 1, dt.date(2024, 1, 1), dt.date(2024, 1, 10)), ("k", 2, dt.date(2024, 1, 10), None)],
        "vk string, version int, vf date, vt date")
    facts = spark.createDataFrame(
        [(d, "k", dt.date(2024, 1, d)) for d in (5, 10, 20, 21)] + [(0, None, dt.date(2024, 1, 5))],
        "id int, fk string, day date")
    joined = point_in_time_join(facts, versions, fact_key="fk", version_key="vk", fact_date=F.col("day"),
                                valid_from="vf", valid_to="vt", as_of=dt.date(2024, 1, 20))
    got = normalized_rows(joined.select("id", "version").collect())
    assert got == normalized_rows([(5, 1), (10, 1), (10, 2), (20, 2), (21, None), (0, None)])


def test_refresh_rewrites_only_touched_dates(spark):
    folder = source_dir("odd")
    raw = SourceTables(spark, folder).read("raw_orders")
    ns = fresh_name("daily")
    cut = F.lit("2025-07-01 00:00:00").cast("timestamp")
    first = refresh_daily_revenue(spark, raw.where(F.col("ingested_at") < cut), ns)
    first_rows = {(r.order_date, r.product_id): tuple(r) for r in first.collect()}
    second_batch = raw.where(F.col("ingested_at") >= cut)
    touched = {r.d for r in second_batch.select(F.to_date("order_timestamp").alias("d")).distinct().collect()}
    after = refresh_daily_revenue(spark, second_batch, ns)
    assert_matches_sql(after, DAILY_SQL, folder)
    for r in after.collect():
        if r.order_date not in touched and (r.order_date, r.product_id) in first_rows:
            assert tuple(r) == first_rows[(r.order_date, r.product_id)]


def test_refresh_reads_only_touched_date_partitions(spark):
    raw = SourceTables(spark, source_dir("sf0.001")).read("raw_orders")
    ns = fresh_name("daily_prune")
    refresh_daily_revenue(spark, raw, ns)
    stored = spark.table(f"`{ns}`.`staged_orders_by_date`")
    batch = stage_orders(raw.where(F.col("ingested_at") >= F.lit("2025-07-01").cast("timestamp")))
    batch = batch.withColumn("order_date", utc_date("order_timestamp"))
    affected = rows_of_touched_dates(stored, batch)
    affected.collect()
    assert "dynamicpruningexpression(order_date" in affected._jdf.queryExecution().executedPlan().toString()


def _versions_by_windows(snapshots):
    """Brute force: the same history with per-user windows."""
    from pyspark.sql import Window

    s = snapshots.where(F.col("user_id").isNotNull()).distinct()
    w = Window.partitionBy("user_id").orderBy("extracted_at")
    first = F.row_number().over(w) == 1
    opens = first
    for a in ("registration_date", "city", "account_status"):
        opens = opens | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    day = F.to_date("extracted_at")
    starts = s.withColumn("__f", first).withColumn("__o", opens).where("__o").withColumn(
        "valid_from", F.when(F.col("__f"), F.coalesce("registration_date", day)).otherwise(day))
    d = Window.partitionBy("user_id", "valid_from").orderBy(F.col("extracted_at").desc())
    kept = starts.withColumn("__r", F.row_number().over(d)).where("__r = 1")
    nxt = F.lead("valid_from").over(w)
    return kept.select("user_id", F.row_number().over(w).cast("long").alias("version_no"), "registration_date",
                       "city", "account_status", "valid_from", F.date_sub(nxt, 1).alias("valid_to"),
                       nxt.isNull().alias("is_current"))


def test_history_of_a_user_holding_a_third_of_all_snapshots(spark):
    # Made-up snapshots: one user changes city every few days across a third of all rows.
    base = spark.range(0, 9000)
    rows = base.select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 700).cast("string")).alias("user_id"),
        F.lit(dt.date(2024, 1, 1)).alias("registration_date"),
        F.element_at(F.array(F.lit("Kyiv"), F.lit("Lviv"), F.lit("Odesa")),
                     (F.floor(F.col("id") / 21) % 3 + 1).cast("int")).alias("city"),
        F.lit("active").alias("account_status"),
        F.timestamp_add("HOUR", F.col("id").cast("int") * 7, F.lit(dt.datetime(2024, 1, 2))).alias("extracted_at"),
    )
    ours = H.customer_versions(rows)
    assert normalized_rows(ours.collect()) == normalized_rows(_versions_by_windows(rows).collect())
    plan = ours._jdf.queryExecution().executedPlan().toString()
    assert "windowspecdefinition(user_id" not in plan


def test_approximate_distinct_counts_within_five_percent(spark):
    from martworks.plans import warehouse as W
    from martworks.plans.warehouse_reports import approx_daily_users

    sessions = SourceTables(spark, source_dir("sf0.01")).read("raw_sessions")
    approx = {r.session_date: (r.sessions, r.users) for r in approx_daily_users(sessions).collect()}
    exact = sessions.groupBy(utc_date("session_start_ts").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"))
    for r in exact.collect():
        n, u = approx[r.d]
        assert n == r.n and abs(u - r.u) <= 0.05 * r.u

    build = W.open_build(spark, source_dir("odd"))
    keys = ["date_key_FK", "product_key_FK", "location_key_FK"]
    exact_mart = {tuple(r[k] for k in keys): r for r in build.mart_daily_sales().collect()}
    for r in W.mart_daily_sales_approx(build.fact_sales()).collect():
        e = exact_mart[tuple(r[k] for k in keys)]
        assert r.total_quantity == e.total_quantity and r.total_revenue == e.total_revenue
        assert abs(r.total_orders - e.total_orders) <= 0.05 * e.total_orders
        assert abs(r.unique_customers - e.unique_customers) <= 0.05 * e.unique_customers
