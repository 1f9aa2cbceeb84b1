"""Dense surrogate keys 1..n for whole tables, without a single-partition window.

``row_number() OVER (ORDER BY k)`` makes Spark move the whole table into one
task.  These helpers give the same numbering with the work spread out:

1. range-partition the rows on the order columns (plus a per-row tie breaker, so
   even a key held by a third of all rows is split across tasks) and sort each
   partition;
2. checkpoint the result to the shared checkpoint folder, which fixes partition
   contents and order for the next steps and survives lost executors;
3. count rows per partition, turn the counts into starting offsets (a table with
   one row per partition, so broadcasting it is bounded by the partition count);
4. key = offset of the row's partition + position of the row inside it.

The unordered variant skips step 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.session import shared_dir

_PART = "__mw_part"
_POS = "__mw_pos"
_TIE = "__mw_tie"
_OFFSET = "__mw_offset"


def _order_columns(order_by: Sequence[Column | str]) -> list[Column]:
    cols = []
    for c in order_by:
        col = F.col(c) if isinstance(c, str) else c
        cols.append(col)
    return cols


def _number_fixed_partitions(fixed: DataFrame, key_name: str, columns: list[str]) -> DataFrame:
    """Number the rows of a checkpointed DataFrame in partition order, then row order."""
    tagged = fixed.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_POS),
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__mw_n"))
    # One row per partition: this window and the broadcast below are bounded by the
    # partition count, never by the table size.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("__mw_n").over(before), F.lit(0)).cast("long").alias(_OFFSET)
    )
    keyed = tagged.join(F.broadcast(offsets), _PART)
    return keyed.select(
        (F.col(_OFFSET) + position + F.lit(1)).alias(key_name),
        *[F.col(c) for c in columns],
    )


def dense_key_ordered(
    df: DataFrame,
    order_by: Sequence[Column | str],
    key_name: str,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..n in ascending ``order_by`` order.

    Ascending order puts NULLs first and compares strings and binaries by their
    bytes, unsigned.  Rows equal in every ``order_by`` column get consecutive keys
    in an unspecified order, so pass enough columns to make the order total when
    the output must be repeatable.  The key goes first in the output.
    """
    spark = df.sparkSession
    shared_dir(spark)
    columns = df.columns
    order_cols = _order_columns(order_by)
    tagged = df.withColumn(_TIE, F.monotonically_increasing_id())
    range_cols = [*order_cols, F.col(_TIE)]
    # Without an explicit count, adaptive execution sizes the ranges from the data
    # (merging neighbouring ranges keeps the order).
    if num_partitions:
        ranged = tagged.repartitionByRange(int(num_partitions), *range_cols)
    else:
        ranged = tagged.repartitionByRange(*range_cols)
    ranged = ranged.sortWithinPartitions(*range_cols).drop(_TIE)
    fixed = ranged.checkpoint(eager=True)
    return _number_fixed_partitions(fixed, key_name, columns)


def dense_key_unordered(df: DataFrame, key_name: str, *, spread: int | None = None) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..n in any order; repeated rows get distinct keys.

    Rows are numbered where they stand.  ``spread`` deals them out over so many
    partitions first, for input that sits in too few (an unsplittable file, say).
    """
    spark = df.sparkSession
    shared_dir(spark)
    fixed = (df.repartition(spread) if spread else df).checkpoint(eager=True)
    return _number_fixed_partitions(fixed, key_name, df.columns)
