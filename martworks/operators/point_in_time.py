"""Point-in-time lookup: attach the dimension version valid on a fact's date.

A version matches when its natural key equals the fact's key and
``valid_from <= fact_date <= valid_to``, both ends included, with an open
``valid_to`` (NULL) standing for ``as_of``.  Facts without a matching version
keep one row with NULL lookup columns; overlapping versions give several rows.

The range test stays inside the join condition: as a later filter it would drop
the misses.  Spark plans it as an equi-join on the key with a residual
condition, so it shuffles on the key (or broadcasts a dimension Spark has
measured as small) and never compares all pairs.  A hot key on the fact side is
split by adaptive execution's skew handling; facts with a NULL key, which can
never match, bypass the join instead of piling into one shuffle partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    *,
    fact_key: str,
    version_key: str,
    fact_date: Column,
    valid_from: str,
    valid_to: str,
    as_of: dt.date,
    how: str = "left",
) -> DataFrame:
    """Join each fact row to the versions valid on ``fact_date``.

    ``fact_date`` is an expression over ``facts``; ``versions`` columns must not
    clash with fact columns.
    """
    v = versions
    if how != "left":
        return facts.join(v, _condition(facts, v, fact_key, version_key, fact_date, valid_from, valid_to, as_of), how)
    # Facts without a key can never match; they skip the shuffle (where they would
    # all land in one partition) and get NULL version columns directly.
    known = facts.where(facts[fact_key].isNotNull())
    unknown = facts.where(facts[fact_key].isNull())
    joined = known.join(v, _condition(known, v, fact_key, version_key, fact_date, valid_from, valid_to, as_of), "left")
    missing = unknown.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in v.schema.fields])
    return joined.unionByName(missing)


def _condition(facts, v, fact_key, version_key, fact_date, valid_from, valid_to, as_of):
    return (
        (facts[fact_key] == v[version_key])
        & (fact_date >= v[valid_from])
        & (fact_date <= F.coalesce(v[valid_to], F.lit(as_of)))
    )
