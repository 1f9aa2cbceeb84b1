"""Prepares a document corpus for training a language model.

The stages run one after the other, each on all documents the one before has kept.
Every stage's result is written as Parquet and read back, so a lost executor costs
at most one stage's work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.decontamination import without_benchmark_items
from martworks.llm.fuzzy_lines import without_repeated_lines
from martworks.llm.near_duplicates import near_duplicate_groups
from martworks.llm.source_mixing import mixed_documents
from martworks.llm.tables import free_name, read_table
from martworks.llm.text_quality import quality_report
from martworks.session import fresh_state_dir


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key made of id and text, so rows that share an id or have none are judged apart; and its name.

    Only rows that repeat both have equal keys.  The key depends on the row alone, so
    repeated tasks agree on it, and it sorts by id first.
    """
    key = free_name(docs, "row_key")
    return docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))), key


def _only(docs: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """The documents whose key is among those marked ``kept``."""
    return docs.join(kept.where("kept").select(key).distinct(), key, "left_semi").drop(key)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    keyed, key = _keyed(docs)
    return _only(keyed, quality_report(keyed, id_col=key), key)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat across documents, and drop documents that had nothing else.

    Rows that repeat id and text lose the same lines; the next stage keeps one of them.
    """
    keyed, key = _keyed(docs)
    cut = without_repeated_lines(keyed, id_col=key)
    left = (F.size(cut.columns[-1]) == 0) | F.col("text").rlike(r"\S")
    return cut.where(left).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat id and text."""
    keyed, key = _keyed(docs)
    return _only(keyed.dropDuplicates([key]), near_duplicate_groups(keyed, id_col=key), key)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed, key = _keyed(docs)
    return without_benchmark_items(keyed, read_table(spark, folder, "benchmark"), id_col=key).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their share of the words."""
    keyed, key = _keyed(docs)
    return mixed_documents(keyed, id_col=key).drop(key)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        written = fresh_state_dir(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
