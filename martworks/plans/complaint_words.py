"""The words that set a game's negative reviews apart from its positive ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.plans.catalog import flatten_reviews
from martworks.sources.tables import SourceTables

#: Runs of letters, marks and numbers; those without a letter are no words.
RUN = r"[\p{L}\p{M}\p{N}]+"
WORDS_PER_GROUP = 10
GROUP = ("appid", "language")


def complaint_words(reviews: DataFrame, count: int = WORDS_PER_GROUP) -> DataFrame:
    """Per game and language, the ``count`` words whose share of negative reviews exceeds that of positive ones most.

    ``reviews`` are flat reviews; equal rows count once, and a word once per review.
    Ties go to the least word by its bytes.  Groups without both kinds of review have no rows.
    """
    judged = reviews.where("is_positive IS NOT NULL").distinct()
    runs = F.regexp_extract_all("review_text", F.lit(RUN), F.lit(0))
    found = F.array_distinct(F.transform(F.filter(runs, lambda run: run.rlike(r"\p{L}")), F.lower))
    # A NULL entry stands for the review itself, so one pass counts words and reviews.
    entries = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(found, F.array().cast("array<string>")))
    counts = judged.select(*GROUP, "is_positive", F.explode(entries).alias("word")).groupBy(*GROUP, "word").agg(
        F.count_if(~F.col("is_positive")).alias("negative"), F.count_if("is_positive").alias("positive")
    )
    totals = counts.where("word IS NULL AND negative > 0 AND positive > 0").select(
        F.col("appid").alias("app"), F.col("language").alias("lang"), F.col("negative").alias("negatives"), F.col("positive").alias("positives")
    )
    own = F.col("appid").eqNullSafe(F.col("app")) & F.col("language").eqNullSafe(F.col("lang"))
    # Shares of one group are compared as whole numbers over their common denominator.
    lead = F.expr("CAST(negative AS DECIMAL(19)) * positives - CAST(positive AS DECIMAL(19)) * negatives")
    ahead = counts.where("word IS NOT NULL").join(totals, own).withColumn("lead", lead).where("lead > 0")
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("lead"), "word"))
    return ahead.withColumn("position", place).where(F.col("position") <= count).select(
        *GROUP, "position", "word", F.expr("negative / negatives").alias("negative_share"), F.expr("positive / positives").alias("positive_share")
    )


def run_complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """The complaint words of every game and review language."""
    return complaint_words(flatten_reviews(SourceTables(spark, source_dir).read("review_docs")))
