"""Shop report, layouts, hinted joins, key checks, id-continuing appends and generators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martworks.operators.keys import append_with_ids, key_problems
from martworks.plans import shop
from martworks.plans import shop_sql as S
from martworks.session import fresh_name
from martworks.sources.schemas import SHOP_CUSTOMERS, SHOP_ORDERS, SHOP_PRODUCTS, SHOP_REVIEWS
from martworks.sources.tables import SourceTables, create_table, qualified, store_if_absent
from tests import expected_rows
from tests.conftest import assert_matches_sql, normalized_rows, source_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_report_matches_plain_python_in_both_forms(spark, scale):
    folder = source_dir(scale)
    tables = [SourceTables(spark, folder).read(f"shop_{t}").collect() for t in ("customers", "orders", "reviews", "products")]
    expected = normalized_rows(expected_rows.top_spenders(*tables, shop.DEFAULT_REGION, shop.DEFAULT_CATEGORY))
    assert normalized_rows(shop.run_shop_top_spenders(spark, folder).collect()) == expected
    assert normalized_rows(shop.run_shop_top_spenders_correlated(spark, folder).collect()) == expected


def test_hand_worked_report(spark):
    """A has orders 10.00 and 5.50 and two matching reviews; B has neither."""
    customers = spark.createDataFrame(
        [(1, "A", None, "Центр"), (2, "B", None, "Центр"), (3, "C", None, "центр")], SHOP_CUSTOMERS)
    orders = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 1), Decimal("10.00")), (2, 1, dt.date(2024, 1, 2), Decimal("5.50")),
         (3, 3, dt.date(2024, 1, 2), Decimal("99.00"))], SHOP_ORDERS)
    reviews = spark.createDataFrame(
        [(1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 2, 1), (4, 1, 1, 5), (5, 2, 9, 1)], SHOP_REVIEWS)
    products = spark.createDataFrame([(1, "Phone", "Електроніка"), (2, "Book", "Книги")], SHOP_PRODUCTS)
    for form in (shop.top_spenders, shop.top_spenders_correlated):
        rows = [tuple(r) for r in form(customers, orders, reviews, products).collect()]
        assert rows == [("A", "Центр", Decimal("15.50"), 2), ("B", "Центр", None, 0)]


def test_bucketed_tables_join_without_shuffle(spark):
    customers, orders, reviews, _ = shop._shop(spark, source_dir("sf0.01"))
    ns = fresh_name("bucket_test")
    o = shop.store_bucketed(orders, ns, "orders", "customer_id")
    r = shop.store_bucketed(reviews, ns, "reviews", "customer_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = o.join(r, "customer_id")
        joined.count()
        plan = _plan(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan
    assert normalized_rows(o.collect()) == normalized_rows(orders.collect())


def test_partitioned_read_prunes(spark):
    df = shop.run_partitioned_layout(spark, source_dir("sf0.01"))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(category" in plan
    assert {r.category for r in df.collect()} == {shop.DEFAULT_CATEGORY}


@pytest.mark.parametrize("strategy,marker", [
    ("broadcast", "BroadcastHashJoin"), ("sort-merge", "SortMergeJoin"), ("shuffle-hash", "ShuffledHashJoin"),
])
def test_hinted_join_strategy_visible_and_same_rows(spark, strategy, marker):
    customers, orders, _, _ = shop._shop(spark, source_dir("sf0.01"))
    df = shop.customer_totals(customers, orders, strategy)
    rows = normalized_rows(df.collect())
    assert marker in _plan(df)
    assert rows == normalized_rows(shop.customer_totals(customers, orders, "sort-merge").collect())


def test_oversized_broadcast_is_refused(spark):
    customers, orders, _, _ = shop._shop(spark, source_dir("sf0.01"))
    with pytest.raises(ValueError, match="too many to broadcast.*sort-merge, shuffle-hash"):
        shop.customer_totals(customers, orders, "broadcast", max_broadcast_rows=10)


def test_layouts_write_few_files(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id", "id % 16 AS k").repartition(16)
    for store, most in ((lambda: shop.store_bucketed(rows, "few_files", "by_bucket", "k", 8), 16), (lambda: shop.store_partitioned(rows, "few_files", "by_value", "k"), 32)):
        assert len(store().inputFiles()) <= most


def test_key_problems_reports_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "x"), (3, "z")], "k long, v string")
    got = normalized_rows((r.key_value, r.row_count, r.distinct_rows) for r in key_problems(df, "k", "t").collect())
    assert got == normalized_rows([("1", 2, 1), ("2", 2, 2), (None, 1, 1)])


def test_append_with_ids_continues_after_max(spark):
    """Appending 2 rows to ids 1, 2, 7 gives new ids 8 and 9."""
    ns = fresh_name("append_test")
    name = create_table(spark, ns, "orders", SHOP_ORDERS)
    base = spark.createDataFrame(
        [(i, 1, dt.date(2024, 1, 1), Decimal("1.00")) for i in (1, 2, 7)], SHOP_ORDERS)
    base.write.insertInto(name)
    batch = spark.createDataFrame(
        [(5, dt.date(2024, 2, 2), Decimal("3.00")), (None, dt.date(2024, 2, 1), None)],
        "customer_id bigint, order_date date, total_amount decimal(10,2)")
    added = append_with_ids(name, batch, "order_id", ["order_date", "customer_id"])
    assert sorted((r.order_id, r.customer_id) for r in added.collect()) == [(8, None), (9, 5)]
    table = spark.table(name)
    assert table.count() == 5 and table.select("order_id").distinct().count() == 5


def test_gen_orders_empty_customers_give_no_rows(spark):
    customers = spark.createDataFrame([], SHOP_CUSTOMERS)
    orders = spark.createDataFrame([], SHOP_ORDERS)
    assert shop.gen_orders(customers, orders, n=10).count() == 0


def test_generators_do_not_depend_on_partitioning(spark):
    src = SourceTables(spark, source_dir("sf0.001"))
    customers, products = src.read("shop_customers"), src.read("shop_products")
    a = shop.gen_reviews(customers.repartition(3), products, n=5000, seed=3)
    b = shop.gen_reviews(customers.repartition(7), products.repartition(2), n=5000, seed=3)
    assert normalized_rows(a.collect()) == normalized_rows(b.collect())
    shares = {r.rating: r["count"] / 5000 for r in a.groupBy("rating").count().collect()}
    assert set(shares) == {1, 2, 3, 4, 5}
    assert all(0.17 < s < 0.23 for s in shares.values())
    bounds = a.agg(F.min("customer_id"), F.max("customer_id"), F.min("product_id"), F.max("product_id")).first()
    c_max = customers.agg(F.max("customer_id")).first()[0]
    assert bounds[0] >= 1 and bounds[1] <= c_max and bounds[2] >= 1 and bounds[3] <= 40


def test_gen_orders_matches_sql_and_amount_range(spark):
    folder = source_dir("sf0.001")
    df = shop.run_gen_orders(spark, folder)
    assert_matches_sql(df, S.GEN_ORDERS_SQL, folder)
    lo, hi = df.agg(F.min("total_amount"), F.max("total_amount")).first()
    assert Decimal("50.00") <= lo and hi <= Decimal("1050.00")


def test_shop_load_declares_and_fills_four_tables(spark):
    rows = {r.table_name: r for r in shop.run_shop_load(spark, source_dir("sf0.001")).collect()}
    assert set(rows) == {"customers", "products", "reviews", "orders"}
    for r in rows.values():
        assert r.min_id == 1 and r.max_id == r.row_count


def test_store_if_absent_second_offer_changes_nothing(spark):
    ns = fresh_name("ignore_test")
    first = spark.range(3).toDF("id")
    store_if_absent(first, ns, "t")
    again = store_if_absent(spark.range(10).toDF("id"), ns, "t")
    assert again.count() == 3
    assert spark.table(qualified(ns, "t")).count() == 3


def test_gen_customers_matches_sql(spark):
    folder = source_dir("sf0.001")
    assert_matches_sql(shop.run_gen_customers(spark, folder), S.GEN_CUSTOMERS_SQL, folder)
