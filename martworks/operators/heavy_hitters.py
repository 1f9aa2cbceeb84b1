"""Approximate most frequent values with bounded memory (Misra-Gries summaries).

Each task folds its rows, one Arrow batch at a time, into a summary of at most
``capacity`` counters: when the summary overflows, every counter drops by the
``capacity + 1``-th largest count and counters at zero go.  A value's summary
count undercounts its true count by at most ``rows / (capacity + 1)``.
Summaries of different tasks merge by adding counts, and the merged error is
bounded by the total row count over ``capacity + 1``.  Only ``capacity`` rows
per task reach the shuffle, whatever the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shrink(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarize(capacity: int, value_col: str):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            batch_counts = batch[value_col].value_counts(dropna=True)
            summary = summary.add(batch_counts, fill_value=0).astype("int64")
            summary = _shrink(summary, capacity)
        yield pd.DataFrame({value_col: summary.index.astype(object), "__mg_count": summary.values})

    return fold


def approx_top_values(
    df: DataFrame, value_col: str, k: int, count_name: str, *, capacity: int = 2000
) -> DataFrame:
    """Up to ``k`` values of ``value_col`` with the largest approximate counts, NULL ignored.

    Counts undercount by at most ``rows / (capacity + 1)``; with the default
    capacity that is under 0.05% of the rows.  Ties are broken by value.
    """
    values = df.where(F.col(value_col).isNotNull()).select(value_col)
    value_type = values.schema[value_col].dataType.simpleString()
    summaries = values.mapInPandas(
        _summarize(capacity, value_col), f"`{value_col}` {value_type}, __mg_count long"
    )
    merged = summaries.groupBy(value_col).agg(F.sum("__mg_count").alias(count_name))
    return merged.orderBy(F.col(count_name).desc(), F.col(value_col).asc_nulls_last()).limit(k)
