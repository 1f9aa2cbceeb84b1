"""Customer reports against plain SQL, their conservation laws, and how hot keys are dealt out."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from martworks.functions.dates import utc_date
from martworks.operators.as_of import last_event_before
from martworks.operators.hot_keys import spread_left_join
from martworks.operators.shares import values_at_shares
from martworks.plans import customer_history, customer_reports, customer_reports_sql, recommendations
from martworks.plans.warehouse import open_build
from martworks.sources.tables import SourceTables
from tests.conftest import assert_matches_sql, normalized_rows, source_dir

REPORTS = ["customer_tiers", "order_session_attribution", "order_cohorts", "merchant_monthly_payments", "visit_to_payment_funnel"]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_sql(spark, name, scale):
    report = getattr(customer_reports, f"run_{name}")(spark, source_dir(scale))
    assert_matches_sql(report, getattr(customer_reports_sql, f"{name.upper()}_SQL"), source_dir(scale))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_also_recommended_games_equal_sql(spark, scale):
    assert_matches_sql(recommendations.run_also_recommended_games(spark, source_dir(scale)), recommendations.ALSO_RECOMMENDED_GAMES_SQL, source_dir(scale))


def test_authors_of_many_games_are_counted_in_blocks(spark):
    likes = spark.createDataFrame([("heavy", a) for a in range(30)] + [("light", a) for a in (3, 7)], "author_id string, appid long")
    got = {(r.low, r.high): r.common_authors for r in recommendations.common_authors(likes, block_apps=4).collect()}
    assert got == {(a, b): 2 if (a, b) == (3, 7) else 1 for a in range(30) for b in range(a + 1, 30)}


def test_cohorts_start_whole_and_hold_every_buyer(spark):
    first = customer_reports.run_order_cohorts(spark, source_dir("odd")).where("months_since = 0")
    orders = SourceTables(spark, source_dir("odd")).read("raw_orders")
    buyers = orders.where("order_status IN ('paid', 'delivered') AND user_id IS NOT NULL AND order_timestamp IS NOT NULL")
    assert first.where("active_users != cohort_users OR retention != 1").count() == 0
    assert first.agg(F.sum("cohort_users")).first()[0] == buyers.select("user_id").distinct().count()


def test_no_payment_is_lost_or_doubled(spark):
    source = source_dir("odd")
    paid = SourceTables(spark, source).read("raw_payments").where("payment_status = 'paid'").select("payment_id").distinct().count()
    assert customer_reports.run_merchant_monthly_payments(spark, source).agg(F.sum("paid_payments")).first()[0] == paid


def test_sales_have_the_customer_of_their_day(spark):
    """Held against a plain loop over the orders, the customer history and the dimensions."""
    folder = source_dir("odd")
    got = customer_history.run_customer_history_point_in_time_sales(spark, folder).drop("sales_key").collect()
    build, src = open_build(spark, folder), SourceTables(spark, folder)
    history = customer_history.customer_versions(src.read("raw_customers")).collect()
    keys = {
        name: [(r[0], r[1]) for r in table.select(natural, key).collect()]
        for name, table, natural, key in (
            ("order", build.dim_order(), "order_id_NK", "order_key"), ("product", build.dim_product(), "product_id_NK", "product_key"),
            ("date", build.dim_date(), "full_date", "date_key"), ("location", build.dim_location(), "address_hash_NK", "location_key"),
        )
    }
    found = {name: {} for name in keys}
    for name, pairs in keys.items():
        for natural, key in pairs:
            if natural is not None:
                found[name].setdefault(natural, []).append(key)
    versions = {}
    for v in history:
        versions.setdefault(v.user_id, []).append(v)
    want = []
    for o in build.stage_orders().withColumn("day", utc_date("order_timestamp")).collect():
        own = [v for v in versions.get(o.user_id, []) if o.day and v.valid_from <= o.day <= (v.valid_to or dt.date(2026, 1, 31))]
        names = [(v.version_no, v.city, v.account_status) for v in own] or [(None, None, None)]
        lookups = [found[n].get(k, [None]) for n, k in (("order", o.order_id), ("product", o.product_id), ("date", o.day), ("location", o.address_hash))]
        for version, order, product, date, location in itertools.product(names, *lookups):
            want.append((order, o.user_id, *version, product, date, location, o.quantity, o.item_price, o.discount_amount))
    assert normalized_rows(got) == normalized_rows(want) and any(r.version_no for r in got)


def test_last_event_across_slots(spark):
    """Events of the same slot, of an earlier one, at the same time, later, and of nobody."""
    day = dt.datetime(2025, 1, 1)
    events = [("a", day, "first"), ("a", day, "second"), ("a", day + dt.timedelta(hours=5), "late"), ("b", day, None), (None, day, "lost")]
    rows = [("a", 0), ("a", 1), ("a", 5), ("a", 900), ("a", -1), ("b", 3), ("c", 3), (None, 3), ("a", 5)]
    asked = spark.createDataFrame([(k, day + dt.timedelta(hours=h)) for k, h in rows] + [("a", None)], "user string, at timestamp")
    happened = spark.createDataFrame(events, "user string, start timestamp, name string")
    got = last_event_before(asked, happened, key="user", row_time="at", event_time="start", event_columns=["name"], slot_seconds=3600)
    found = sorted(((r.user or "", r.at or day.replace(year=1999), r.found and (r.found.name or "?")) for r in got.collect()), key=str)
    want = {("a", 0): "second", ("a", 1): "second", ("a", 5): "late", ("a", 900): "late", ("b", 3): "?"}
    expected = [(k or "", day + dt.timedelta(hours=h), want.get((k, h))) for k, h in rows] + [("a", day.replace(year=1999), None)]
    assert found == sorted(expected, key=str)


def test_hot_keys_are_spread_and_join_alike(spark):
    facts = spark.range(4000).select("id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.col("id").cast("string")).alias("user"))
    people = spark.createDataFrame([("hot", 1), ("hot", 2), ("4", 3), ("none", 4)], "name string, number int")
    joined = spread_left_join(facts, people, "user", "name")
    plain = facts.join(people, F.col("user") == F.col("name"), "left").drop("name")
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        placed = spread_left_join(facts, people, "user", "name").withColumn("task", F.spark_partition_id())
        tasks = placed.groupBy("user").agg(F.countDistinct("task").alias("n"))
        counts = {r.user: r.n for r in tasks.where("user = 'hot' OR user IS NULL").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert counts["hot"] > 4 and counts[None] > 4


def test_values_at_shares(spark):
    rows = spark.createDataFrame([(v,) for v in [1] * 5 + [2] * 3 + [9, 10] + [None]], "v int")
    assert values_at_shares(rows, "v", [0.25, 0.5, 0.75, 0.9, 0.95]) == [2, 2, 9, 10, None]
    assert values_at_shares(rows.limit(0), "v", [0.5]) == [None]
