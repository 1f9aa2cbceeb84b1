"""The game catalog: fetched app and review documents into flat tables and reports.

Flow::

    game_docs   --flatten_games-->   flat games   --> reports, CSV export
    review_docs --flatten_reviews--> flat reviews --> reports

A document's developers and genres are paired by position (zipped, never
crossed).  Reports read the stored flat tables.  Review counts per app are
heavily skewed, so reports aggregate reviews per app before any join: the hot
app then contributes one row to the join instead of all its reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.operators.heavy_hitters import approx_top_values
from martworks.operators.unnest import zipped_inline, zipped_posexplode
from martworks.session import fresh_name, fresh_state_dir
from martworks.sources.csv_files import read_csv, write_csv
from martworks.sources.documents import describe_schema
from martworks.sources.schemas import FLAT_GAMES
from martworks.sources.tables import SourceTables, store_replace

_DATA = "app_details.data"


# Flat review columns and where each comes from inside one review of the document.
REVIEW_FIELDS = {
    "review_id": "recommendationid",
    "review_text": "review",
    "language": "language",
    "is_positive": "voted_up",
    "helpful_votes": "votes_up",
    "created_at": "timestamp_created",
    "author_id": "author.steamid",
    "playtime_hours_total": "author.playtime_forever",
    "author_games_count": "author.num_games_owned",
}

GAME_FIELDS = {
    "original_name": "name_from_applist",
    "name": f"{_DATA}.name",
    "type": f"{_DATA}.type",
    "is_free": f"{_DATA}.is_free",
    "release_date": f"{_DATA}.release_date.date",
    "price": f"{_DATA}.price_overview.final",
    "currency": f"{_DATA}.price_overview.currency",
    "discount": f"{_DATA}.price_overview.discount_percent",
    "description": f"{_DATA}.short_description",
    "website": f"{_DATA}.website",
    "image_url": f"{_DATA}.header_image",
}


def flatten_games(game_docs: DataFrame) -> DataFrame:
    """Flat game rows of successfully fetched apps, developers zipped with genres.

    An app gives ``max(|developers|, |genres|)`` rows; one with neither gives none.
    Every field is lifted out of the document before the rows are generated, so a
    query that uses a few flat columns reads only those nested fields.
    """
    ok = game_docs.where(F.col("app_details.success"))
    lifted = ok.select(
        "appid",
        *[F.col(path).alias(name) for name, path in GAME_FIELDS.items()],
        F.col(f"{_DATA}.developers").alias("__developers"),
        F.col(f"{_DATA}.genres.description").alias("__genres"),
    )
    return lifted.select(
        "appid",
        *GAME_FIELDS,
        zipped_inline(F.col("__developers"), F.col("__genres"), "developers", "genres"),
    )


def zipped_unnest(game_docs: DataFrame) -> DataFrame:
    """Developers paired with genres by position (from 1) for every app that has data."""
    has_data = game_docs.where(F.col(_DATA).isNotNull())
    exploded = has_data.select(
        "appid",
        zipped_posexplode(F.col(f"{_DATA}.developers"), F.col(f"{_DATA}.genres.description"), "developer", "genre"),
    )
    return exploded.select(
        "appid",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col.developer").alias("developer"),
        F.col("col.genre").alias("genre"),
    )


def flatten_reviews(review_docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per review of an app whose fetch succeeded (``success = 1``).

    ``columns`` picks flat review columns (all by default).  Each one is taken as
    the list of that field over the app's reviews and the lists are zipped back
    into rows, so only the chosen nested fields are read: counting languages
    never reads review texts.  A NULL review gives NULL in every field.
    """
    wanted = list(columns) if columns else list(REVIEW_FIELDS)
    ok = review_docs.where(F.col("review_data.success") == 1)
    lists = [F.col(f"review_data.reviews.{REVIEW_FIELDS[c]}").alias(c) for c in wanted]
    rows = ok.select("appid", F.inline(F.arrays_zip(*lists)))
    converted = {
        "created_at": F.timestamp_seconds(F.col("created_at")).alias("created_at"),
        "playtime_hours_total": (F.col("playtime_hours_total") / F.lit(60.0)).cast("double").alias(
            "playtime_hours_total"
        ),
    }
    return rows.select("appid", *[converted.get(c, F.col(c)) for c in wanted])


# ---------------------------------------------------------------- reports


def most_reviewed_games(flat_reviews: DataFrame, flat_games: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` game names with the most (review, flat game row) pairs on equal appid.

    Equivalent to joining every review to every game row of its app and counting,
    but reviews are first counted per app, so a heavily reviewed app never
    floods one join task.
    """
    per_app = flat_reviews.groupBy("appid").agg(F.count(F.lit(1)).alias("__reviews"))
    return _most_reviewed(per_app, flat_games, k)


def review_counts_from_documents(review_docs: DataFrame) -> DataFrame:
    """Flat review rows per app, counted from the documents' list sizes without
    unnesting a single review; apps without reviews are left out."""
    ok = review_docs.where(F.col("review_data.success") == 1)
    # The list of one small field has one entry per review (NULL reviews included),
    # so only that field is read.
    size = F.coalesce(F.size("review_data.reviews.recommendationid"), F.lit(0))
    per_app = ok.groupBy("appid").agg(F.sum(size).alias("__reviews"))
    return per_app.where(F.col("__reviews") > 0)


def most_reviewed_games_from_documents(review_docs: DataFrame, flat_games: DataFrame, k: int = 20) -> DataFrame:
    """:func:`most_reviewed_games` straight from review documents, counting list sizes."""
    return _most_reviewed(review_counts_from_documents(review_docs), flat_games, k)


def _most_reviewed(per_app: DataFrame, flat_games: DataFrame, k: int) -> DataFrame:
    rows_per_name = flat_games.groupBy("appid", "name").agg(F.count(F.lit(1)).alias("__rows"))
    pairs = per_app.join(rows_per_name, "appid")
    counts = pairs.groupBy("name").agg(F.sum(F.col("__reviews") * F.col("__rows")).alias("review_count"))
    return counts.orderBy(F.col("review_count").desc(), F.col("name").asc_nulls_last()).limit(k)


def genre_avg_price(flat_games: DataFrame) -> DataFrame:
    """Mean listed price per genre, most expensive first; currencies are not converted."""
    priced = flat_games.where(F.col("price").isNotNull())
    agg = priced.groupBy("genres").agg(F.avg("price").alias("avg_price"))
    return agg.orderBy(F.col("avg_price").desc(), F.col("genres").asc_nulls_last())


def genre_currency_avg_price(flat_games: DataFrame) -> DataFrame:
    """Mean listed price per genre and currency, so currencies are never mixed."""
    priced = flat_games.where(F.col("price").isNotNull())
    return priced.groupBy("genres", "currency").agg(
        F.count(F.lit(1)).alias("flat_rows"), F.avg("price").alias("avg_price")
    )


def free_paid_split(flat_games: DataFrame) -> DataFrame:
    """Distinct apps per free flag; false and NULL are two separate ``paid_game`` rows."""
    agg = flat_games.groupBy("is_free").agg(F.count_distinct("appid").alias("games_count"))
    status = F.when(F.col("is_free"), F.lit("free_game")).otherwise(F.lit("paid_game"))
    return agg.select(status.alias("status"), "games_count")


def deep_discounts(flat_games: DataFrame, min_discount: int = 50) -> DataFrame:
    """Distinct (name, discount, price, currency) discounted strictly above ``min_discount``."""
    rows = flat_games.where(F.col("discount") > min_discount).select("name", "discount", "price", "currency").distinct()
    return rows.orderBy(
        F.col("discount").desc(),
        F.col("name").asc_nulls_last(),
        F.col("price").asc_nulls_last(),
        F.col("currency").asc_nulls_last(),
    )


def top_developers(flat_games: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` developers named on the most flat game rows."""
    counts = (
        flat_games.where(F.col("developers").isNotNull())
        .groupBy("developers")
        .agg(F.count(F.lit(1)).alias("games_count"))
    )
    return counts.orderBy(F.col("games_count").desc(), F.col("developers").asc()).limit(k)


def approx_top_developers(flat_games: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """Approximately the ``k`` developers on the most flat game rows, in bounded memory per task."""
    return approx_top_values(flat_games, "developers", k, "games_count", capacity=capacity)


def game_review_stats(flat_reviews: DataFrame) -> DataFrame:
    """Per app: reviews, positive share, mean playtime, languages, first and last review."""
    positive = F.count_if(F.col("is_positive"))
    labelled = F.count("is_positive")
    return flat_reviews.groupBy("appid").agg(
        F.count(F.lit(1)).alias("review_count"),
        positive.alias("positive_reviews"),
        F.when(labelled > 0, positive.cast("double") / labelled).alias("positive_share"),
        F.avg("playtime_hours_total").alias("avg_playtime_hours"),
        F.count_distinct("language").alias("languages"),
        F.min("created_at").alias("first_review_at"),
        F.max("created_at").alias("last_review_at"),
    )


def review_playtime_quantiles(flat_reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of reviewer playtime per app.

    ``percentile_approx`` keeps a mergeable sketch per group, so the heavily
    reviewed app is summarized partially in every task instead of in one.
    """
    with_time = flat_reviews.where(F.col("playtime_hours_total").isNotNull())
    agg = with_time.groupBy("appid").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.percentile_approx("playtime_hours_total", [0.5, 0.9], accuracy).alias("__q"),
    )
    return agg.select("appid", "reviews", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


# ---------------------------------------------------------------- export and build


def export_games_csv(flat_games: DataFrame, path: str) -> DataFrame:
    """Write the flat games as CSV with a header into ``path``; return the rows read back."""
    write_csv(flat_games, path)
    return read_csv(flat_games.sparkSession, path, FLAT_GAMES)


def catalog_build(spark: SparkSession, game_docs: DataFrame, review_docs: DataFrame,
                  namespace: str, export_path: str) -> dict[str, DataFrame]:
    """Flatten both document sets into stored tables (replaced on every run), run the
    five reports from the stored tables and export the flat games as CSV."""
    games = store_replace(flatten_games(game_docs), namespace, "games")
    reviews = store_replace(flatten_reviews(review_docs), namespace, "reviews")
    reports = {
        "most_reviewed_games": most_reviewed_games(reviews, games),
        "genre_avg_price": genre_avg_price(games),
        "free_paid_split": free_paid_split(games),
        "deep_discounts": deep_discounts(games),
        "top_developers": top_developers(games),
    }
    for name, report in reports.items():
        store_replace(report, namespace, name)
    exported = export_games_csv(games, export_path)
    return {"games": games, "reviews": reviews, "games_csv": exported, **reports}


# ---------------------------------------------------------------- jobs over a source folder


def _games(spark, source_dir):
    return SourceTables(spark, source_dir).read("game_docs")


def _reviews(spark, source_dir):
    return SourceTables(spark, source_dir).read("review_docs")


def run_flatten_games(spark, source_dir):
    """Flatten the game documents and store them as the flat games table."""
    return store_replace(flatten_games(_games(spark, source_dir)), fresh_name("catalog"), "games")


def run_flatten_reviews(spark, source_dir):
    """Flatten the review documents and store them as the flat reviews table."""
    return store_replace(flatten_reviews(_reviews(spark, source_dir)), fresh_name("catalog"), "reviews")


def run_zipped_unnest(spark, source_dir):
    """Developers paired with genres by position for every app with data."""
    return zipped_unnest(_games(spark, source_dir))


def run_describe_review_schema(spark, source_dir):
    """The top-level fields and types of the stored review documents."""
    stored = spark.read.parquet(SourceTables(spark, source_dir).path("review_docs"))
    return describe_schema(stored)


def run_most_reviewed_games(spark, source_dir):
    """The twenty most reviewed game names, counting reviews from list sizes."""
    return most_reviewed_games_from_documents(_reviews(spark, source_dir), flatten_games(_games(spark, source_dir)))


def run_genre_avg_price(spark, source_dir):
    """Mean listed price per genre, most expensive first."""
    return genre_avg_price(flatten_games(_games(spark, source_dir)))


def run_genre_currency_avg_price(spark, source_dir):
    """Mean listed price per genre and currency."""
    return genre_currency_avg_price(flatten_games(_games(spark, source_dir)))


def run_free_paid_split(spark, source_dir):
    """Distinct apps per free flag."""
    return free_paid_split(flatten_games(_games(spark, source_dir)))


def run_deep_discounts(spark, source_dir):
    """Distinct games discounted by more than half, largest discount first."""
    return deep_discounts(flatten_games(_games(spark, source_dir)))


def run_top_developers(spark, source_dir):
    """The twenty developers on the most flat game rows."""
    return top_developers(flatten_games(_games(spark, source_dir)))


def run_approx_top_developers(spark, source_dir):
    """Approximately the twenty developers on the most flat game rows, in bounded memory."""
    return approx_top_developers(flatten_games(_games(spark, source_dir)))


def run_game_review_stats(spark, source_dir):
    """Per-app review count, positive share, playtime, languages and review time span."""
    columns = ["is_positive", "playtime_hours_total", "language", "created_at"]
    return game_review_stats(flatten_reviews(_reviews(spark, source_dir), columns))


def run_review_playtime_quantiles(spark, source_dir):
    """Approximate median and 90th percentile of reviewer playtime per app."""
    return review_playtime_quantiles(flatten_reviews(_reviews(spark, source_dir), ["playtime_hours_total"]))


def run_games_csv_export(spark, source_dir):
    """Export the flat games as CSV with a header and read them back."""
    path = fresh_state_dir(spark, "games-csv")
    return export_games_csv(flatten_games(_games(spark, source_dir)), path)


def run_catalog_build(spark, source_dir):
    """Store both flat tables, run the five reports, export CSV; return the flat games."""
    tables = catalog_build(
        spark,
        _games(spark, source_dir),
        _reviews(spark, source_dir),
        fresh_name("catalog"),
        fresh_state_dir(spark, "games-csv"),
    )
    return tables["games"]
