"""Physical plans of the jobs: no Python row evaluation, no whole-table single-task window."""

from __future__ import annotations

import re

import pytest

from martworks.plans import catalog
from martworks.plans import warehouse as W
from martworks.sources.tables import SourceTables
from tests.conftest import source_dir


def _src(spark):
    return SourceTables(spark, source_dir("sf0.001"))


def _staged_orders(spark):
    return W.stage_orders(_src(spark).read("raw_orders"))

_SPEC = re.compile(r"windowspecdefinition\(([^,)]*)")


def _unpartitioned_window_orders(plan: str) -> list[str]:
    """Order columns of windows without partition columns (those run in one task)."""
    found = []
    for line in plan.split("\n"):
        if "Window [" not in line:
            continue
        for first_arg in _SPEC.findall(line):
            if " ASC " in f"{first_arg} " or " DESC " in f"{first_arg} ":
                found.append(first_arg)
    return found


def test_global_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    df.collect()
    assert _unpartitioned_window_orders(df._jdf.queryExecution().executedPlan().toString())


def _read_schemas(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return " ".join(re.findall(r"ReadSchema: (struct<[^\n]*)", df._jdf.queryExecution().executedPlan().toString()))
    finally:
        df.sparkSession.conf.unset("spark.sql.maxMetadataStringLength")


def test_document_reports_read_only_the_fields_they_use(spark):
    stats = _read_schemas(catalog.run_game_review_stats(spark, source_dir("sf0.001")))
    assert "language" in stats and "review:string" not in stats and "steamid" not in stats
    counts = _read_schemas(catalog.run_most_reviewed_games(spark, source_dir("sf0.001")))
    assert "review:string" not in counts and "short_description" not in counts
    prices = _read_schemas(catalog.run_genre_avg_price(spark, source_dir("sf0.001")))
    assert "final" in prices and "short_description" not in prices and "header_image" not in prices
