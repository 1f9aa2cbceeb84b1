"""Repeatable row sampling.

``DataFrame.sample`` draws per partition, so the kept rows change with the
partitioning.  ``keyed_sample`` keys each row's draw by the seed and the row's
own content, so the same seed and input keep the same rows on any cluster;
identical rows share a draw.  It is a filter, so it stays in the scan's
codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.draws import row_text, uniform


def keyed_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Rows of ``df``, each kept with probability ``fraction``, repeatably for ``seed``."""
    return df.where(uniform(seed, "sample", row_text(df)) < F.lit(float(fraction)))
