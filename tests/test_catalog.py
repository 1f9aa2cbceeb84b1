"""Catalog flat tables and reports against reference SQL, plus hand-made documents."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from martworks.plans import catalog as C
from martworks.plans import catalog_sql as S
from martworks.sources.documents import describe_schema, read_json_records
from martworks.sources.schemas import FLAT_GAMES, GAME_DOC
from martworks.sources.tables import SourceTables
from tests import expected_rows
from tests.conftest import assert_matches_sql, normalized_rows, source_dir

SCALES = ["odd", "sf0.001", "sf0.01"]

JOBS = {
    "flatten_games": (C.run_flatten_games, lambda games, reviews: games),
    "flatten_reviews": (C.run_flatten_reviews, lambda games, reviews: reviews),
    "games_csv_export": (C.run_games_csv_export, lambda games, reviews: games),
    "most_reviewed_games": (C.run_most_reviewed_games, expected_rows.most_reviewed),
    "genre_avg_price": (C.run_genre_avg_price, lambda games, reviews: expected_rows.genre_prices(games)),
    "free_paid_split": (C.run_free_paid_split, lambda games, reviews: expected_rows.free_and_paid(games)),
    "deep_discounts": (C.run_deep_discounts, lambda games, reviews: expected_rows.deep_discounts(games)),
    "top_developers": (C.run_top_developers, lambda games, reviews: expected_rows.top_developers(games)),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_jobs_match_plain_python(spark, scale):
    tables = SourceTables(spark, source_dir(scale))
    games = expected_rows.flat_games(tables.read("game_docs").collect())
    reviews = expected_rows.flat_reviews(tables.read("review_docs").collect())
    for name, (job, expected) in JOBS.items():
        got = normalized_rows(job(spark, source_dir(scale)).collect())
        assert got == normalized_rows(expected(games, reviews)), name


@pytest.mark.parametrize("scale", SCALES)
def test_jobs_match_reference_sql(spark, scale):
    folder = source_dir(scale)
    assert_matches_sql(C.run_zipped_unnest(spark, folder), S.ZIPPED_UNNEST_SQL, folder)
    assert_matches_sql(C.run_describe_review_schema(spark, folder), S.DESCRIBE_REVIEW_SCHEMA_SQL, folder)


def test_ordered_reports_are_sorted(spark):
    scale = source_dir("sf0.01")
    rows = C.run_deep_discounts(spark, scale).collect()
    discounts = [r.discount for r in rows]
    assert discounts == sorted(discounts, reverse=True)
    top = C.run_top_developers(spark, scale).collect()
    assert [r.games_count for r in top] == sorted((r.games_count for r in top), reverse=True)
    prices = [r.avg_price for r in C.run_genre_avg_price(spark, scale).collect()]
    assert prices == sorted(prices, reverse=True)
    reviewed = C.run_most_reviewed_games(spark, scale).collect()
    assert [r.review_count for r in reviewed] == sorted((r.review_count for r in reviewed), reverse=True)
    assert len(reviewed) <= 20 and len(top) <= 20


def _doc(appid, success, developers, genres, is_free=True, name="G"):
    data = None
    if success is not None:
        data = {
            "name": name, "type": "game", "is_free": is_free,
            "release_date": {"coming_soon": False, "date": "1 Jan, 2024"},
            "price_overview": None, "short_description": "d", "website": None,
            "header_image": None, "developers": developers,
            "genres": None if genres is None else [{"id": str(i), "description": g} for i, g in enumerate(genres)],
        }
    return {"appid": appid, "name_from_applist": name, "app_details": {"success": success, "data": data}}


def test_zipped_pairs_by_position_from_json_document(spark, scratch_dir):
    """[a, b] with [x, y, z]; NULL with [x]; two empty lists; a failed fetch."""
    path = os.path.join(scratch_dir, "games.json")
    with open(path, "w") as fh:
        json.dump({"games": [
            _doc(1, True, ["a", "b"], ["x", "y", "z"]),
            _doc(2, True, None, ["x"]),
            _doc(3, True, [], []),
            _doc(4, False, ["q"], ["r"]),
        ]}, fh)
    docs = read_json_records(spark, path, root_field="games", record_schema=GAME_DOC)
    flat = C.flatten_games(docs).select("appid", "developers", "genres")
    got = normalized_rows(flat.collect())
    assert got == normalized_rows([(1, "a", "x"), (1, "b", "y"), (1, None, "z"), (2, None, "x")])


def test_json_lines_source_and_schema_description(spark, scratch_dir):
    path = os.path.join(scratch_dir, "games.jsonl")
    with open(path, "w") as fh:
        for d in [_doc(10, True, ["a"], ["x"]), _doc(11, None, None, None)]:
            fh.write(json.dumps(d) + "\n")
    docs = read_json_records(spark, path)
    described = {r.col_name: r.data_type for r in describe_schema(docs).collect()}
    assert set(described) == {"appid", "name_from_applist", "app_details"}
    assert C.flatten_games(read_json_records(spark, path, record_schema=GAME_DOC)).count() == 1


def test_free_paid_split_keeps_null_flag_apart(spark):
    rows = [(1, True), (2, False), (3, None)]
    games = spark.createDataFrame(rows, "appid bigint, is_free boolean")
    got = sorted(tuple(r) for r in C.free_paid_split(games).collect())
    assert got == [("free_game", 1), ("paid_game", 1), ("paid_game", 1)]


def test_most_reviewed_multiplies_by_game_rows(spark):
    """An app with 2 reviews and 3 flat game rows gives 6 pairs."""
    reviews = spark.createDataFrame([(1,), (1,)], "appid bigint")
    games = spark.createDataFrame([(1, "G"), (1, "G"), (1, "G")], "appid bigint, name string")
    assert [tuple(r) for r in C.most_reviewed_games(reviews, games).collect()] == [("G", 6)]


@pytest.mark.parametrize("scale", SCALES)
def test_review_counts_from_list_sizes_equal_flat_counts(spark, scale):
    src = spark.read.parquet(source_dir(scale) + "/review_docs.parquet")
    games = C.flatten_games(spark.read.parquet(source_dir(scale) + "/game_docs.parquet"))
    by_size = C.most_reviewed_games_from_documents(src, games)
    by_rows = C.most_reviewed_games(C.flatten_reviews(src), games)
    assert normalized_rows(by_size.collect()) == normalized_rows(by_rows.collect())
    assert "explode(" not in by_size._jdf.queryExecution().sparkPlan().toString()


def test_playtime_in_hours_and_failed_fetches(spark):
    docs = spark.createDataFrame(
        [
            (1, (1, [("r1", "ok", "english", True, 0, 0, ("s", 90, 3))])),
            (2, (0, [("r2", "x", "english", True, 0, 0, ("s", 60, 3))])),
            (3, (1, [])),
            (4, None),
        ],
        "appid bigint, review_data struct<success: bigint, reviews: array<struct<recommendationid: string, "
        "review: string, language: string, voted_up: boolean, votes_up: bigint, timestamp_created: bigint, "
        "author: struct<steamid: string, playtime_forever: bigint, num_games_owned: bigint>>>>",
    )
    rows = C.flatten_reviews(docs).collect()
    assert len(rows) == 1 and rows[0].playtime_hours_total == 1.5
    assert rows[0].created_at.year == 1970


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up descriptions with separators, quotes, line breaks and outer spaces.
    rows = [
        (1, "a,b", 'say "hi"', " spaced ", "x\ny", "", None),
        (2, None, "", "\ttab", "line\r\nbreak", "plain", "Ünïcödé ™"),
    ]
    ddl = "appid bigint, original_name string, name string, type string, description string, website string, image_url string"
    df = spark.createDataFrame(rows, ddl)
    from martworks.sources.csv_files import read_csv, write_csv

    path = os.path.join(scratch_dir, "roundtrip_csv")
    write_csv(df, path)
    back = read_csv(spark, path, ddl)
    assert normalized_rows(back.collect()) == normalized_rows(df.collect())
    first = [f for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]
    with open(os.path.join(path, first), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(c.split()[0] for c in ddl.split(", "))


def test_flat_games_schema_is_declared_one(spark):
    df = C.run_flatten_games(spark, source_dir("sf0.001"))
    assert df.schema.simpleString() == spark.createDataFrame([], FLAT_GAMES).schema.simpleString()


def test_approx_top_developers_within_bounds(spark):
    games = C.flatten_games(spark.read.schema(GAME_DOC).parquet(source_dir("sf0.01") + "/game_docs.parquet"))
    exact = {r.developers: r.games_count for r in
             games.where(F.col("developers").isNotNull()).groupBy("developers").count()
             .withColumnRenamed("count", "games_count").collect()}
    n = sum(exact.values())
    approx = {r.developers: r.games_count for r in C.approx_top_developers(games, capacity=50).collect()}
    assert 0 < len(approx) <= 20
    for dev, c in approx.items():
        assert abs(c - exact[dev]) <= n / 51
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for dev, c in exact.items():
        if c > twentieth + 2 * n / 51:
            assert dev in approx


def test_playtime_quantiles_are_group_values_near_rank(spark):
    reviews = C.flatten_reviews(spark.read.parquet(source_dir("sf0.01") + "/review_docs.parquet"))
    got = {r.appid: r for r in C.review_playtime_quantiles(reviews).collect()}
    values = {}
    for r in reviews.where(F.col("playtime_hours_total").isNotNull()).select("appid", "playtime_hours_total").collect():
        values.setdefault(r.appid, []).append(r.playtime_hours_total)
    assert set(got) == set(values)
    for appid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[appid].reviews == n
        for q, v in ((0.5, got[appid].p50), (0.9, got[appid].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)
