"""Where given shares of a table's rows lie on the scale of one column, for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.session import shared_dir


def values_at_shares(df: DataFrame, value: str, shares: Sequence[float]) -> list:
    """For each share, the smallest value that at least this share of the rows lies strictly below.

    None where no value has so many rows below it.  NULLs don't count.  Rows are summed
    up per value, the values are cut into sorted ranges, and each range
    gets the number of rows before it, so no task sorts the whole table.
    """
    shared_dir(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange("value").checkpoint().withColumn("part", F.spark_partition_id())
    # One row per range: this window and the broadcast grow with the partitions, not the rows.
    parts = ranged.groupBy("part").agg(F.sum("n").alias("n"))
    order = Window.orderBy("part")
    offsets = parts.select(
        "part", (F.sum("n").over(order) - F.col("n")).alias("offset"), F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total")
    )
    running = F.sum("n").over(Window.partitionBy("part").orderBy("value")) - F.col("n")
    placed = ranged.withColumn("running", running).join(F.broadcast(offsets), "part")
    below = F.col("running") + F.col("offset")
    return list(placed.agg(*[F.min(F.when(below >= s * F.col("total"), F.col("value"))) for s in shares]).first())
