"""Key checks and appends with continuing integer ids.

Parquet tables have no primary keys or identity columns, so both are jobs:
``key_problems`` finds NULL and repeated keys before a load, and
``append_with_ids`` numbers a batch after the table's largest id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.operators.numbering import dense_key_ordered


def key_problems(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows ``(table_name, key_value, row_count, distinct_rows)`` for NULL or repeated keys.

    Whole rows are counted first (a map-side combined aggregate), then grouped by
    key, so even a key held by a third of the table never ships its rows to one
    task.  ``distinct_rows`` = 1 means the repeats are exact copies.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = whole.groupBy(key).agg(
        F.sum("__copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    problems = per_key.where(F.col(key).isNull() | (F.col("row_count") > 1))
    return problems.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("row_count").cast("long").alias("row_count"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
    )


def key_problems_of(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """:func:`key_problems` over several ``(table_name, df, key)`` triples, as one table."""
    parts = [key_problems(df, key, name) for name, df, key in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def max_id(df: DataFrame, id_col: str) -> int:
    """The largest id in ``df``, 0 for an empty table (one whole-table aggregate)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def number_after(
    batch: DataFrame, start_after: int, id_col: str, order_by: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Give the batch ids ``start_after + 1 ..`` in ``order_by`` order; keep ``columns``."""
    keyed = dense_key_ordered(batch, list(order_by), "__seq")
    return keyed.select(
        *[
            (F.lit(start_after) + F.col("__seq")).cast("long").alias(id_col) if c == id_col else F.col(c)
            for c in columns
        ]
    )


def append_with_ids(
    table_name: str, batch: DataFrame, id_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Append ``batch`` to a stored table, numbering it after the table's largest id.

    Assumes one writer at a time.  Returns the appended rows as stored.
    """
    spark = batch.sparkSession
    table = spark.table(table_name)
    start = max_id(table, id_col)
    new_rows = number_after(batch, start, id_col, order_by, table.columns)
    new_rows.write.insertInto(table_name)
    return spark.table(table_name).where(F.col(id_col) > F.lit(start))
