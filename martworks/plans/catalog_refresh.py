"""Keeping a stored game catalog current with newly fetched files.

The catalog's tables hold one row per app and one per review, each with the file it came from.
Files arrive as JSON text.  What cannot be read is set aside in a table of its own;
everything else is merged so that the newest fetch wins.  The winner of any
rows does not depend on the order or number of merges, so reading files again
changes nothing, and a merge that brings nothing new writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.plans.catalog import GAME_FIELDS
from martworks.session import fresh_name, shared_dir
from martworks.sources.documents import records_in_texts
from martworks.sources.schemas import GAME_DOC, REVIEW_DOC
from martworks.sources.tables import SourceTables, ensure_namespace, overwrite_partitions, qualified, table_exists

#: A new table gets one hash bucket for so many of its first rows, and keeps that number.
ROWS_PER_BUCKET = 1_000_000
_BUCKET, _BUCKETS = "bucket", "merge.buckets"
GAME_COLUMNS = ("name", "is_free", "price", "currency", "discount")


@dataclass(frozen=True)
class MergedTable:
    """A table with one row per key: of several the first one stays, sorted by the SQL expressions ``newest``."""

    name: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    newest: str

    def winners(self, rows: DataFrame) -> DataFrame:
        best = F.min_by(F.struct("file_id", *self.values), F.expr(f"struct({self.newest})"))
        return rows.groupBy(*self.keys).agg(best.alias("best")).select(*self.keys, "best.*")


# Later files have greater ids, and rows without a file are the oldest.
_NEWEST_FILE = "file_id IS NULL, -file_id"
GAMES = MergedTable("games", ("appid",), GAME_COLUMNS, ", ".join([_NEWEST_FILE, *(f"{c} IS NULL, {c}" for c in GAME_COLUMNS)]))
REVIEWS = MergedTable("reviews", ("appid", "review_id"), ("is_positive",), f"{_NEWEST_FILE}, NOT coalesce(is_positive, false)")


def game_rows(docs: DataFrame) -> DataFrame:
    """Successfully fetched games: ``file_id``, ``appid`` and the columns the catalog keeps."""
    fields = [F.col(GAME_FIELDS[c]).alias(c) for c in GAME_COLUMNS]
    return docs.where("app_details.success AND appid IS NOT NULL").select("file_id", "appid", *fields)


def review_rows(docs: DataFrame) -> DataFrame:
    """Reviews with an id of successfully fetched apps."""
    ids, votes = F.col("review_data.reviews.recommendationid").alias("review_id"), F.col("review_data.reviews.voted_up").alias("is_positive")
    ok = docs.where("review_data.success = 1 AND appid IS NOT NULL")
    return ok.select("file_id", "appid", F.inline(F.arrays_zip(ids, votes))).where("review_id IS NOT NULL")


def merge_newest(spark: SparkSession, namespace: str, table: MergedTable, rows: DataFrame) -> int:
    """Merge ``rows`` into a stored table and return how many of them it did not hold yet.

    Only the hash buckets of new rows are rewritten.
    """
    ensure_namespace(spark, namespace)
    shared_dir(spark)
    name = qualified(namespace, table.name)
    columns = [*table.keys, "file_id", *table.values]
    incoming = table.winners(rows).select(*columns)
    first = not table_exists(spark, name)
    if first:
        incoming = incoming.checkpoint()
        buckets = 1 + incoming.count() // ROWS_PER_BUCKET
        incoming.limit(0).withColumn(_BUCKET, F.lit(0)).write.format("parquet").partitionBy(_BUCKET).saveAsTable(name)
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_BUCKETS}' = '{buckets}')")
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {name} ('{_BUCKETS}')").first()["value"])

    def placed(df: DataFrame) -> DataFrame:
        return df.select(*columns, F.pmod(F.xxhash64(*table.keys), F.lit(buckets)).cast("int").alias(_BUCKET))

    if first:
        overwrite_partitions(placed(incoming).hint("rebalance", F.col(_BUCKET)), name)
        return incoming.count()
    stored = spark.table(name).select(*columns, _BUCKET)
    held = stored.toDF(*(f"held_{c}" for c in stored.columns))
    # Joined on the keys alone, and compared null-safe beyond them.
    same = [F.col(c) == F.col(f"held_{c}") for c in table.keys] + [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in ("file_id", *table.values)]
    new = placed(incoming.join(held, same, "left_anti")).checkpoint()
    count = new.count()
    if count:
        touched = F.broadcast(new.select(_BUCKET).distinct())  # a row per bucket
        merged = table.winners(stored.join(touched, _BUCKET, "left_semi").select(*new.columns).union(new))
        overwrite_partitions(placed(merged).checkpoint().hint("rebalance", F.col(_BUCKET)), name)
    return count


def set_aside(spark: SparkSession, namespace: str, broken: DataFrame) -> int:
    """Add unreadable texts ``(file_id, broken)`` to the stored table of them, each once; return how many were new."""
    ensure_namespace(spark, namespace)
    name = qualified(namespace, "broken_texts")
    rows = broken.select("file_id", F.col("broken").alias("text")).distinct()
    if not table_exists(spark, name):
        rows.limit(0).write.format("parquet").saveAsTable(name)
    new = rows.join(spark.table(name).toDF("held_id", "held_text"), F.expr("file_id = held_id AND text = held_text"), "left_anti").checkpoint()
    new.write.insertInto(name)
    return new.count()


def refresh_catalog(spark: SparkSession, namespace: str, files: DataFrame) -> dict[str, int]:
    """Bring the stored catalog up to date with ``files``; returns how many rows of each table were new."""
    shared_dir(spark)
    changes = {"broken_texts": 0}
    for kind, schema, rows_of, table in (("games", GAME_DOC, game_rows, GAMES), ("reviews", REVIEW_DOC, review_rows, REVIEWS)):
        own = files.where(F.col("kind") == kind)
        # Parsed once: the readable records feed the merge, the others are set aside.
        read = records_in_texts(own, kind, schema, id_col="file_id", format_col="format", text_col="content").checkpoint()
        changes["broken_texts"] += set_aside(spark, namespace, read.where("broken IS NOT NULL"))
        changes[table.name] = merge_newest(spark, namespace, table, rows_of(read.where("record IS NOT NULL").select("file_id", "record.*")))
    return changes


def load_catalog(spark: SparkSession, namespace: str, game_docs: DataFrame, review_docs: DataFrame) -> None:
    """Merge already fetched documents, which count as older than any file."""
    no_file = F.lit(None).cast("long")
    merge_newest(spark, namespace, GAMES, game_rows(game_docs.withColumn("file_id", no_file)))
    merge_newest(spark, namespace, REVIEWS, review_rows(review_docs.withColumn("file_id", no_file)))


def current_catalog(spark: SparkSession, namespace: str) -> DataFrame:
    """Every app's current record with its numbers of reviews and of positive ones."""
    reviews = spark.table(qualified(namespace, "reviews"))
    totals = reviews.groupBy("appid").agg(F.count(F.lit(1)).alias("review_count"), F.count_if("is_positive").alias("positive_reviews"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("review_count", "positive_reviews")]
    return spark.table(qualified(namespace, "games")).join(totals, "appid", "left").select("appid", *GAME_COLUMNS, *counts)


def run_catalog_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fetched documents, refresh them from the later files, and return the current catalog."""
    src, namespace = SourceTables(spark, source_dir), fresh_name("catalog")
    load_catalog(spark, namespace, src.read("game_docs"), src.read("review_docs"))
    refresh_catalog(spark, namespace, src.read("fetched_files"))
    return current_catalog(spark, namespace)
