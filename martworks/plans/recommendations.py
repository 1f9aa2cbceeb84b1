"""Games that the same reviewers recommend.

The number of reviewers two games share is counted over the sparse table of who
recommends what.  A reviewer of very many games is cut into blocks of games, and each
pair of blocks is counted on its own, so every reviewer counts and none fills a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.plans.catalog import flatten_reviews
from martworks.sources.tables import SourceTables

BLOCK_APPS = 256

ALSO_RECOMMENDED_GAMES_SQL = """
WITH reviews AS (
  SELECT appid, unnest(review_data.reviews) AS r FROM review_docs WHERE review_data.success = 1
), likes AS (
  SELECT DISTINCT appid, r.author.steamid AS author FROM reviews WHERE r.voted_up AND r.author.steamid IS NOT NULL
), pairs AS (
  SELECT a.appid, b.appid AS other_appid, count(*) AS common_authors
  FROM likes a JOIN likes b ON a.author = b.author AND a.appid <> b.appid GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY appid ORDER BY common_authors DESC, other_appid) AS position FROM pairs
)
SELECT appid, CAST(position AS INTEGER) AS position, other_appid, common_authors FROM placed WHERE position <= 10
"""


def common_authors(likes: DataFrame, block_apps: int = BLOCK_APPS) -> DataFrame:
    """``(low, high, common_authors)`` for every two apps that an author of ``likes`` recommends both of.

    ``likes`` holds each ``(author_id, appid)`` once.
    """
    blocks = F.ceil(F.count(F.lit(1)) / block_apps).cast("int")
    sized = likes.join(likes.groupBy("author_id").agg(blocks.alias("blocks")), "author_id")
    dealt = sized.withColumn("own", F.pmod(F.hash("appid"), F.col("blocks"))).withColumn("facing", F.explode(F.expr("sequence(0, blocks - 1)")))
    low = dealt.select("author_id", F.col("own").alias("a"), F.col("facing").alias("b"), F.col("appid").alias("low"))
    high = dealt.select("author_id", F.col("facing").alias("a"), F.col("own").alias("b"), F.col("appid").alias("high"))
    return low.join(high, ["author_id", "a", "b"]).where("low < high").groupBy("low", "high").agg(F.count(F.lit(1)).alias("common_authors"))


def also_recommended_games(review_docs: DataFrame, k: int = 10) -> DataFrame:
    """For each app the ``k`` others that most of its recommending authors recommend too; ties go to the smaller id."""
    reviews = flatten_reviews(review_docs, ["author_id", "is_positive"])
    likes = reviews.where("is_positive AND author_id IS NOT NULL AND appid IS NOT NULL").select("author_id", "appid").distinct()
    pairs = common_authors(likes)
    both = pairs.toDF("appid", "other_appid", "common_authors").union(pairs.select("high", "low", "common_authors"))
    order = Window.partitionBy("appid").orderBy(F.desc("common_authors"), "other_appid")
    placed = both.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return placed.select("appid", "position", "other_appid", "common_authors")


def run_also_recommended_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten games most often recommended together with each game."""
    return also_recommended_games(SourceTables(spark, source_dir).read("review_docs"))
