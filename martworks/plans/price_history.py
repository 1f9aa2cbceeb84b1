"""How the prices of games change from one fetch of the catalog to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.plans.catalog_refresh import GAME_COLUMNS, game_rows
from martworks.session import shared_dir
from martworks.sources.documents import records_in_texts
from martworks.sources.schemas import GAME_DOC
from martworks.sources.tables import SourceTables

PRICE_COLUMNS = ("price", "currency", "discount")


def price_changes(games: DataFrame) -> DataFrame:
    """One row per fetch in which an app's price, currency or discount differs from its fetch before.

    ``games`` has ``appid``, ``file_id`` and the catalog's game columns; rows without a
    file are the first fetch.  Of an app's records in one fetch the least counts, NULLs
    last.  ``change_percent`` needs one known currency and an old price above 0.
    """
    least = F.min(F.struct(*(part for c in GAME_COLUMNS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c)))))
    fetches = games.groupBy("appid", "file_id").agg(least.alias("game")).select("appid", "file_id", *(f"game.{c}" for c in PRICE_COLUMNS))
    # An app has one row per fetch here, however many records it had.
    before = F.lag(F.struct(*PRICE_COLUMNS)).over(Window.partitionBy("appid").orderBy(F.col("file_id").asc_nulls_first()))
    same = F.expr(" AND ".join(f"{c} <=> before.{c}" for c in PRICE_COLUMNS))
    comparable = F.expr("currency = before.currency AND before.price > 0")
    percent = F.when(comparable, (F.col("price") - F.col("before.price")) * 100.0 / F.col("before.price"))
    return (
        fetches.withColumn("before", before)
        .where(F.col("before").isNotNull() & ~same)
        .select("appid", "file_id", *(F.col(f"before.{c}").alias(f"old_{c}") for c in PRICE_COLUMNS), *PRICE_COLUMNS, percent.alias("change_percent"))
    )


def fetched_games(game_docs: DataFrame, files: DataFrame) -> DataFrame:
    """The successfully fetched games of the first fetch and of every readable later file."""
    shared_dir(files.sparkSession)
    own = files.where("kind = 'games'")
    read = records_in_texts(own, "games", GAME_DOC, id_col="file_id", format_col="format", text_col="content")
    first = game_rows(game_docs.withColumn("file_id", F.lit(None).cast("long")))
    return first.unionByName(game_rows(read.where("record IS NOT NULL").select("file_id", "record.*")))


def run_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every price change of the catalog."""
    src = SourceTables(spark, source_dir)
    return price_changes(fetched_games(src.read("game_docs"), src.read("fetched_files")))
