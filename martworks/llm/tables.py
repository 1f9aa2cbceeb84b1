"""Reading the corpus tables and cutting lineage in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later steps survive lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_name(df: DataFrame, name: str) -> str:
    """``name`` for a column to add, behind as many underscores as it takes to be new to ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name
