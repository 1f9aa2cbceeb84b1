"""Benchmark decontamination: find test items inside training texts.

The normalised word windows of all test items form a set that Spark broadcasts as
a hash table.  Training texts stream past it window by window; a hash that is found
is verified on the words themselves.  Only hits are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.tables import read_table, settled
from martworks.llm.word_grams import count_words, same_words, word_grams, words_of

WINDOW_WORDS = 10
MAX_BROADCAST_WINDOWS = 1_000_000


def item_windows(tests: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows of the test items: ``length``, ``gram``, ``window`` (its words) and ``items``."""
    items = tests.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    lengths = items.where("size(words) > 0").select(F.least(F.size("words"), F.lit(window)).alias("n")).distinct()
    used = sorted(r.n for r in lengths.collect())  # at most ``window`` numbers
    if not used:
        used = [window]
    own_length = F.least(F.size("words"), F.lit(window))
    return (
        word_grams(items, used)
        .where(F.col("length") == own_length)
        .select("length", "gram", F.expr("slice(words, at + 1, length)").alias("window"), "item")
        .groupBy("length", "gram", "window")
        .agg(F.collect_set("item").alias("items"))
    )


def benchmark_hits(
    docs: DataFrame,
    tests: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Every place of a test window in a document: ``id``, ``at``, ``length`` and ``items``.

    An item of fewer than ``window`` words, but not none, is one window.  The windows
    are broadcast while there are at most ``MAX_BROADCAST_WINDOWS`` of them; a larger
    test set is joined by whatever plan Spark picks, with the same rows.
    """
    windows = settled(item_windows(tests, item_col, item_text_col, window))
    lengths = sorted(r.length for r in windows.select("length").distinct().collect()) or [window]
    wanted = windows.withColumnRenamed("length", "size")
    if windows.count() <= MAX_BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    return (
        word_grams(texts, lengths)
        .join(wanted, "gram")
        .where("length = size AND " + same_words("slice(words, at + 1, length)", "window"))
        .select("id", "at", "length", "items")
    )


def contamination_report(docs: DataFrame, tests: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **names) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` and ``contaminated``.

    ``n_hit`` counts the document's words inside any test window, ``n_items`` the
    items with such a window; the digest is that of their ids, sorted as text and
    joined by commas.  A NULL text has no words.  Items with a NULL id hit words but
    are not listed.  Rows that repeat a document id share the hits of all its rows.
    """
    hits = settled(benchmark_hits(docs, tests, id_col=id_col, text_col=text_col, **names))
    earlier = Window.partitionBy("id").orderBy("at", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.select("id", "at", "length")
        .distinct()
        .withColumn("reached", F.coalesce(F.max(F.col("at") + F.col("length")).over(earlier), F.lit(0)))
        .groupBy("id")
        .agg(F.sum(F.greatest(F.lit(0), F.expr("at + length - greatest(at, reached)"))).alias("n_hit"))
    )
    items = (
        hits.select("id", F.explode("items").alias("item"))
        .distinct()
        .groupBy("id")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
    )
    found = covered.join(items, covered.id.eqNullSafe(items.id), "left").select(covered.id, "n_hit", "items")
    rows = docs.select(F.col(id_col).alias("own_id"), count_words(F.col(text_col)).alias("n_words"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(found, F.col("own_id").eqNullSafe(F.col("id")), "left").select(
        F.col("own_id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def without_benchmark_items(docs: DataFrame, tests: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **names) -> DataFrame:
    """The documents that hold no test window, with all their columns."""
    hits = benchmark_hits(docs, tests, id_col=id_col, text_col=text_col, **names).select("id").distinct()
    hit = settled(hits)
    return docs.join(hit, docs[id_col].eqNullSafe(hit.id), "left_anti")


def run_contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark passages in every document of a corpus."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
