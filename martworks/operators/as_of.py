"""The last earlier event for each row, without gathering a key's rows in one task.

Time is cut into slots.  Rows and events of one key and slot meet in one task, where a
running "last event so far" serves every row that has an event in its own slot.  For the
others each slot's last event is handed on to the key's later slots, which takes one
small row per key and slot.  So a key with a tenth of all rows is spread over as many
tasks as it has slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 6 * 3600


def last_event_before(
    rows: DataFrame, events: DataFrame, *, key: str, row_time: str, event_time: str, event_columns: Sequence[str], slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """``rows`` with ``found``: the latest event of the same ``key`` that is no later than the row.

    ``found`` is a struct of ``event_time`` and ``event_columns``.  Among events of one
    time the greatest ``event_columns`` win, NULLs least.  Rows without a key, a time or such an
    event have a NULL there.  Repeated rows stay, and repeated events change nothing.
    """
    slot = F.floor(F.unix_micros("__time") / (slot_seconds * 1_000_000))
    kept = F.struct(*[F.col(c) for c in rows.columns])
    event = F.struct(event_time, *event_columns)
    known = F.col(key).isNotNull() & F.col(row_time).isNotNull()
    asked = rows.where(known).select(F.col(key).alias("__key"), F.col(row_time).alias("__time"), kept.alias("__row"))
    happened = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("__key"), F.col(event_time).alias("__time"), event.alias("__event")
    )
    both = happened.unionByName(asked, allowMissingColumns=True).withColumn("__slot", slot)
    # Events sort by themselves; rows come after the events of their time.
    so_far = Window.partitionBy("__key", "__slot").orderBy("__time", F.col("__event").isNull(), "__event").rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("__inside", F.last("__event", ignorenulls=True).over(so_far)).where(F.col("__row").isNotNull())
    slots = both.groupBy("__key", "__slot").agg(F.max("__event").alias("__last"))
    earlier = Window.partitionBy("__key").orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    handed = slots.withColumn("__handed", F.last("__last", ignorenulls=True).over(earlier)).drop("__last")
    joined = inside.join(handed, ["__key", "__slot"], "left")
    found = joined.select("__row.*", F.coalesce("__inside", "__handed").alias("found"))
    return found.unionByName(rows.where(~known), allowMissingColumns=True)
