"""Jobs over the raw tables themselves: key checks, dense row keys, repeatable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.keys import key_problems_of
from martworks.operators.numbering import dense_key_ordered, dense_key_unordered
from martworks.operators.sampling import keyed_sample
from martworks.sources.tables import SourceTables

RAW_KEYS = [
    ("raw_orders", "order_id"),
    ("raw_payments", "payment_id"),
    ("raw_sessions", "session_id"),
    ("raw_customers", "user_id"),
    ("raw_products", "product_id"),
]


def raw_key_problems(sources: SourceTables) -> DataFrame:
    """NULL and repeated natural keys of the five raw tables, before they are loaded."""
    return key_problems_of([(name, sources.read(name), key) for name, key in RAW_KEYS])


def run_primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and repeated natural keys of the five raw tables."""
    return raw_key_problems(SourceTables(spark, source_dir))


def run_surrogate_keys_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number every session row 1..n in session id order (text by bytes)."""
    sessions = SourceTables(spark, source_dir).read("raw_sessions")
    return dense_key_ordered(sessions, sessions.columns, "row_key")


def run_surrogate_keys_unordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number every payment row 1..n in any order."""
    return dense_key_unordered(SourceTables(spark, source_dir).read("raw_payments"), "row_key")


def run_keyed_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep each payment row with probability 0.8, repeatably."""
    return keyed_sample(SourceTables(spark, source_dir).read("raw_payments"), 0.8, seed=1)
