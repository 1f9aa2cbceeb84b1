"""A left join whose hot keys are spread over many tasks.

A shuffle sends all rows of a key to one task, however many there are.  Here the keys
that hold more than ``share`` of the facts are found first; there are at most
``1 / share`` of them, so their list can be broadcast.  Their facts are dealt out over
``salts`` buckets and only their rows of the other side are repeated in each.  Facts
without a key, which match nothing, are dealt out as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.002
SALTS = 64
_KEY, _SALT = "__mw_hot_key", "__mw_salt"


def hot_keys(facts: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """The keys of more than ``share`` of all rows, in one column."""
    counts = facts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(_KEY)).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("__total"))
    return counts.join(F.broadcast(total), F.col("__n") > share * F.col("__total")).select(_KEY)


def spread_left_join(facts: DataFrame, other: DataFrame, key: str, other_key: str, *, share: float = HOT_SHARE, salts: int = SALTS) -> DataFrame:
    """``facts`` left joined to ``other`` where ``key = other_key``; ``other_key`` is dropped.

    The same rows as a plain left join.  Apart from the key, column names must differ.
    """
    hot = F.broadcast(hot_keys(facts, key, share))
    # The salt follows from the row alone, so a repeated task deals it out alike.
    drawn = F.pmod(F.xxhash64(*facts.columns), F.lit(salts)).cast("int")
    marked = facts.join(hot, F.col(key) == F.col(_KEY), "left")
    dealt = marked.withColumn(_SALT, F.when(F.col(_KEY).isNotNull() | F.col(key).isNull(), drawn).otherwise(0)).drop(_KEY)
    every = F.when(F.col(_KEY).isNotNull(), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    repeated = other.join(hot, F.col(other_key) == F.col(_KEY), "left").withColumn("__o_salt", F.explode(every)).drop(_KEY)
    joined = dealt.join(repeated, (F.col(key) == F.col(other_key)) & (F.col(_SALT) == F.col("__o_salt")), "left")
    return joined.drop(_SALT, "__o_salt", other_key)
