"""Warehouse layers checked against their reference SQL and the build's laws."""

from __future__ import annotations

import datetime as dt

import pytest

from martworks.plans import warehouse as W
from martworks.sources.tables import Layers
from tests.conftest import normalized_rows, source_dir


def test_rerun_leaves_tables_unchanged(spark):
    """A second build into the same namespaces changes nothing, even with other inputs."""
    layers = Layers.fresh("rerun")
    first = W.open_build(spark, source_dir("sf0.001"), layers=layers)
    before = normalized_rows(first.build_all().collect())
    again = W.open_build(spark, source_dir("odd"), layers=layers)
    after = normalized_rows(again.build_all().collect())
    assert before == after
    assert again.stage_orders().count() == first.stage_orders().count()


def test_keys_do_not_depend_on_partitioning(spark):
    scale = source_dir("sf0.001")
    a = W.open_build(spark, scale, layers=Layers.fresh("p3"))
    a.num_partitions = 3
    b = W.open_build(spark, scale, layers=Layers.fresh("p11"))
    b.num_partitions = 11
    assert normalized_rows(a.dim_order().collect()) == normalized_rows(b.dim_order().collect())
    assert normalized_rows(a.fact_sales().drop("sales_key").collect()) == normalized_rows(
        b.fact_sales().drop("sales_key").collect()
    )


def _ts(s):
    import datetime as dt

    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def test_session_durations_drop_fractions_and_empty_sessions(spark):
    """End minus start of -1, 0 and 1.2 seconds: one row, duration 1."""
    from martworks.sources.schemas import RAW_SESSIONS

    start = _ts("2024-05-01 10:00:00")
    rows = [
        ("a", "u", start, _ts("2024-05-01 09:59:59"), 1, 0, "mobile", start),
        ("b", "u", start, start, 1, 0, "mobile", start),
        ("c", "u", start, _ts("2024-05-01 10:00:01.200000"), 1, 0, "mobile", start),
        ("d", "u", start, None, 1, 0, "mobile", start),
    ]
    staged = W.stage_sessions(spark.createDataFrame(rows, RAW_SESSIONS)).collect()
    assert [(r.session_id, r.session_duration_sec) for r in staged] == [("c", 1)]


def test_calendar_spans_leap_day_and_is_empty_without_orders(spark):
    from martworks.sources.schemas import RAW_ORDERS

    def orders(days):
        return spark.createDataFrame(
            [(str(i), "u", "p", _ts(f"{d} 23:30:00"), 1, 10, 0, "seo", None, "paid", None, None, None, None,
              _ts(f"{d} 23:30:00")) for i, d in enumerate(days)], RAW_ORDERS)

    cal = W.dim_date(W.stage_orders(orders(["2024-02-27", "2024-03-01"]))).orderBy("date_key").collect()
    assert [r.date_key for r in cal] == [20240227, 20240228, 20240229, 20240301]
    assert cal[2].day_of_week == "Thursday" and cal[2].year_number == 2024
    assert W.dim_date(W.stage_orders(orders([]))).count() == 0


def test_two_revenue_formulas_and_browse_only_customers(spark):
    """Quantity 3, price 10, discount 2: daily revenue 28, yearly spend 24; A buys, B only browses."""
    from decimal import Decimal

    sales = spark.createDataFrame(
        [(1, 10, 1, 1, 20240105, 1, 3, Decimal("10.00"), Decimal("2.00"))],
        "sales_key bigint, order_key_FK bigint, customer_key_FK bigint, product_key_FK bigint, "
        "date_key_FK bigint, location_key_FK bigint, quantity_sold bigint, item_price decimal(18,2), "
        "discount_amount decimal(18,2)")
    sessions = spark.createDataFrame(
        [("s1", 2, 20240105, 5, 1, 60, "mobile")],
        "session_id_NK string, customer_key_FK bigint, date_key_FK bigint, product_views bigint, "
        "add_to_carts bigint, session_duration_sec bigint, device_type string")
    import datetime as dt

    calendar = spark.createDataFrame(
        [(20240105, dt.date(2024, 1, 5), 2024, 1, 5, "Friday")],
        "date_key bigint, full_date date, year_number bigint, month_number bigint, day_of_month bigint, "
        "day_of_week string")
    daily = W.mart_daily_sales(sales).first()
    assert daily.total_revenue == Decimal("28.00") and daily.avg_order_value == 28.0
    yearly = W.mart_customer_year(sales, sessions, calendar).collect()
    assert [(r.customer_key_FK, r.total_spend, r.total_sessions) for r in yearly] == [(1, Decimal("24.00"), None)]
    browse = W.browse_only_customers(sales, sessions, calendar).collect()
    assert [(r.customer_key_FK, r.total_sessions, r.total_product_views) for r in browse] == [(2, 1, 5)]


def test_same_warehouse_from_many_files(spark, scratch_dir):
    """Sources split over many files and partitions give the same tables."""
    import os
    import uuid

    from martworks.sources.tables import SourceTables

    single = source_dir("odd")
    folder = os.path.join(scratch_dir, f"multi-{uuid.uuid4().hex[:8]}")
    src = SourceTables(spark, single)
    for t in ("raw_orders", "raw_payments", "raw_sessions", "raw_customers", "raw_products"):
        src.read(t).repartition(7).write.parquet(os.path.join(folder, f"{t}.parquet"))
    one = W.open_build(spark, single)
    many = W.open_build(spark, folder)
    for table in ("dim_order", "dim_customer", "dim_location", "fact_payments", "mart_daily_sales",
                  "mart_customer_year"):
        assert normalized_rows(getattr(one, table)().collect()) == normalized_rows(getattr(many, table)().collect())
    assert normalized_rows(one.fact_sales().drop("sales_key").collect()) == normalized_rows(
        many.fact_sales().drop("sales_key").collect())
