"""Storage rules, literal inserts, large documents, and dense keys against a plain sort on random rows."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martworks.operators.numbering import dense_key_ordered
from martworks.session import fresh_name
from martworks.sources.documents import read_json_records
from martworks.sources.tables import create_table, insert_rows, qualified, store_append, store_replace


def test_replace_changes_data_and_schema(spark):
    ns = fresh_name("replace_test")
    store_replace(spark.createDataFrame([(1, "a")], "id bigint, v string"), ns, "t")
    after = store_replace(spark.createDataFrame([(2.5,), (3.5,)], "x double"), ns, "t")
    assert after.columns == ["x"] and after.count() == 2


def test_append_adds_rows(spark):
    ns = fresh_name("append_rows")
    store_append(spark.createDataFrame([(1,)], "id bigint"), ns, "t")
    assert store_append(spark.createDataFrame([(2,), (3,)], "id bigint"), ns, "t").count() == 3


def test_insert_values_fills_unnamed_columns_with_null(spark):
    ns = fresh_name("insert_test")
    name = create_table(spark, ns, "players", "player string, team string, points int")
    insert_rows(spark, name, ["player", "team"], [("A", "X"), ("B", None)])
    rows = sorted(tuple(r) for r in spark.table(qualified(ns, "players")).collect())
    assert rows == [("A", "X", None), ("B", None, None)]


_ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["hot", "a", "b", "10", "2", "Ä"])),
              st.one_of(st.none(), st.integers(-3, 3))),
    min_size=0, max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=_ROWS)
def test_dense_keys_follow_a_plain_sort(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    keyed = dense_key_ordered(df, ["k", "v"], "key", num_partitions=3).collect()
    assert sorted(r.key for r in keyed) == list(range(1, len(rows) + 1))

    def order(row):
        k, v = row
        return (k is not None, (k or "").encode("utf-8"), v is not None, v or 0)

    expected = sorted(rows, key=order)
    got = [(r.k, r.v) for r in sorted(keyed, key=lambda r: r.key)]
    assert got == expected


def test_large_document_is_read_in_several_tasks(spark, scratch_dir):
    """Made-up records, one of which quotes the text that records start with."""
    records = [{"appid": k, "note": '{"appid"' if k == 7 else f"note {k}"} for k in range(3000)]
    folder = f"{scratch_dir}/one-document"
    text = json.dumps({"games": records})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(len(text) // 5))
    try:
        got = read_json_records(spark, folder, root_field="games", record_schema="appid long, note string", record_start='{"appid"')
        rows = got.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.appid, r.note) for r in rows) == [(r["appid"], r["note"]) for r in records]
    assert len({r.task for r in rows}) >= 4
