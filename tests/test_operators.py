"""Dense keys, keyed draws and sampling, zipped unnest, and plan properties."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from martworks.functions.draws import uniform
from martworks.operators.numbering import dense_key_ordered, dense_key_unordered
from martworks.operators.sampling import keyed_sample
from martworks.plans import raw_sql, raw_tables, warehouse
from martworks.sources.tables import SourceTables
from tests.conftest import assert_matches_sql, normalized_rows, source_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_keys_order_by_bytes(spark):
    """'2', '10', '1' get keys 3, 2, 1."""
    df = spark.createDataFrame([("2",), ("10",), ("1",)], "k string")
    got = {r.k: r.row_key for r in dense_key_ordered(df, ["k"], "row_key").collect()}
    assert got == {"1": 1, "10": 2, "2": 3}


def test_ordered_keys_equal_global_window(spark):
    sessions = SourceTables(spark, source_dir("sf0.01")).read("raw_sessions")
    ours = dense_key_ordered(sessions, sessions.columns, "row_key", num_partitions=5)
    window = sessions.withColumn("row_key", F.row_number().over(Window.orderBy(*sessions.columns)))
    assert normalized_rows(ours.collect()) == normalized_rows(window.select(*ours.columns).collect())


def test_hot_key_is_split_across_partitions(spark):
    """A key held by a third of all rows still spreads over several tasks."""
    base = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"))
    keyed = dense_key_ordered(base, ["k"], "key", num_partitions=6)
    stats = keyed.agg(F.min("key"), F.max("key"), F.count_distinct("key")).first()
    assert tuple(stats) == (1, 30000, 30000)
    per_task = base.where("k = 'hot'").count()
    sizes = [r["count"] for r in keyed.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < per_task


def test_unordered_keys_are_dense_and_keep_rows(spark):
    payments = SourceTables(spark, source_dir("odd")).read("raw_payments")
    keyed = dense_key_unordered(payments.repartition(7), "row_key")
    n = payments.count()
    stats = keyed.agg(F.min("row_key"), F.max("row_key"), F.count_distinct("row_key")).first()
    assert tuple(stats) == (1, n, n)
    assert normalized_rows(keyed.drop("row_key").collect()) == normalized_rows(payments.collect())


def test_no_single_partition_window_over_the_table(spark):
    df = raw_tables.run_surrogate_keys_ordered(spark, source_dir("sf0.001"))
    plan = _plan(df)
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_draws_are_uniform_and_independent_of_partitioning(spark):
    ids = spark.range(0, 20000)
    a = ids.repartition(3).select("id", uniform(5, "x", "id").alias("u"))
    b = ids.repartition(11).select("id", uniform(5, "x", "id").alias("u"))
    assert normalized_rows(a.collect()) == normalized_rows(b.collect())
    stats = a.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.01
    other = ids.select(uniform(6, "x", "id").alias("u")).agg(F.avg("u")).first()[0]
    assert abs(other - 0.5) < 0.01


def test_keyed_sample_is_repeatable_sub_multiset(spark):
    payments = SourceTables(spark, source_dir("sf0.01")).read("raw_payments")
    one = keyed_sample(payments.repartition(2), 0.8, seed=9)
    two = keyed_sample(payments.repartition(9), 0.8, seed=9)
    assert normalized_rows(one.collect()) == normalized_rows(two.collect())
    n, kept = payments.count(), one.count()
    assert abs(kept - 0.8 * n) <= 2 * n ** 0.5
    assert one.exceptAll(payments).count() == 0
    assert keyed_sample(payments, 0.8, seed=10).exceptAll(one).count() > 0
    assert_matches_sql(raw_tables.run_keyed_sample(spark, source_dir("odd")), raw_sql.KEYED_SAMPLE_SQL, source_dir("odd"))


def test_staging_filters_reach_the_scan(spark):
    raw = SourceTables(spark, source_dir("sf0.001")).read("raw_orders")
    plan = _plan(warehouse.stage_orders(raw))
    assert "PushedFilters: [In(order_status, [delivered,paid])]" in plan
    pruned = _plan(warehouse.stage_sessions(SourceTables(spark, source_dir("sf0.001")).read("raw_sessions")))
    assert "ingested_at" not in pruned.split("ReadSchema:")[1].split("\n")[0]


def test_unordered_keys_spread_a_single_partition_input(spark):
    payments = SourceTables(spark, source_dir("sf0.01")).read("raw_payments").coalesce(1)
    keyed = dense_key_unordered(payments, "row_key", spread=6)
    parts = keyed.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(parts) == 6
    n = payments.count()
    assert max(r["count"] for r in parts) < n / 3
    assert keyed.agg(F.min("row_key"), F.max("row_key"), F.countDistinct("row_key")).first() == (1, n, n)
