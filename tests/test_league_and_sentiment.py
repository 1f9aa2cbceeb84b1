"""League win rates and leaderboard on hand-made rows; review sentiment accuracy."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from martworks.plans.catalog import flatten_reviews
from martworks.plans.league import declare_league_tables, league_tables, player_leaderboard, team_win_rate
from martworks.plans.review_sentiment import load_model, save_model, score_reviews, train_sentiment_model
from martworks.session import fresh_name, fresh_state_dir
from martworks.sources.schemas import LEAGUE_LAST_FIVE, LEAGUE_PLAYERS
from martworks.sources.tables import SourceTables, insert_rows
from tests.conftest import source_dir


def test_win_rate_counts_exact_w_only(spark):
    """W, L, NULL, W, W gives 0.6; lower-case w is not a win."""
    games = spark.createDataFrame(
        [("A", "W", "L", None, "W", "W"), ("B", "w", "W", "L", "L", "L")], LEAGUE_LAST_FIVE)
    got = {r.team: r.win_rate for r in team_win_rate(games).collect()}
    assert got == {"A": 0.6, "B": 0.2}


def test_leaderboard_thresholds_are_strict_and_rows_distinct(spark):
    # Made-up players and teams.
    ns = fresh_name("league_test")
    names = declare_league_tables(spark, ns)
    insert_rows(spark, names["players"], ["player", "team"], [
        ("Ann", "Hawks"), ("Ann", "Hawks"), ("Bob", "Owls"), ("Cid", "Hawks"), ("Dee", "Bears"), ("Eve", "Owls"),
    ])
    insert_rows(spark, names["player_stats"], ["player", "fg"], [
        ("Ann", Decimal("56.6")), ("Bob", Decimal("50.5")), ("Cid", Decimal("50.0")),
        ("Dee", Decimal("58.3")), ("Eve", Decimal("52.4")),
    ])
    insert_rows(spark, names["team_profit"], ["team", "profit"], [
        ("Hawks", 135_000_000), ("Owls", 125_000_000), ("Bears", 75_000_000),
    ])
    insert_rows(spark, names["last_five_games"], ["team", "game1", "game2", "game3", "game4", "game5"], [
        ("Hawks", "W", "W", "L", "W", "W"), ("Owls", "W", "L", "W", "W", "L"), ("Bears", "W", "W", "W", "W", "W"),
    ])
    t = league_tables(spark, ns)
    rows = [tuple(r) for r in player_leaderboard(t["players"], t["player_stats"], t["team_profit"],
                                                 t["last_five_games"]).collect()]
    assert rows == [
        ("Ann", "Hawks", 135_000_000, Decimal("56.6"), 0.8),
        ("Bob", "Owls", 125_000_000, Decimal("50.5"), 0.6),
    ]
    assert set(league_tables(spark, ns)) == {"players", "last_five_games", "player_stats", "team_stats", "team_profit"}
    assert spark.table(names["players"]).schema.simpleString() == spark.createDataFrame([], LEAGUE_PLAYERS).schema.simpleString()
    assert spark.table(names["player_stats"]).schema["fg"].dataType.simpleString() == "decimal(4,1)"


def test_sentiment_beats_majority_on_held_out_reviews(spark):
    flat = flatten_reviews(SourceTables(spark, source_dir("sf0.01")).read("review_docs"))
    labelled = flat.where(F.col("is_positive").isNotNull())
    held = F.col("review_id").endswith("7")
    model = train_sentiment_model(labelled.where(~held))
    path = fresh_state_dir(spark, "sentiment-test")
    save_model(model, path)
    scored = score_reviews(load_model(path), labelled.where(held))
    stats = scored.agg(
        F.count(F.lit(1)),
        F.avg((F.col("predicted") == F.col("is_positive")).cast("double")),
        F.min("score"), F.max("score"),
    ).first()
    assert stats[0] == labelled.where(held).count()
    assert stats[1] >= 0.85
    assert 0.0 <= stats[2] and stats[3] <= 1.0


def test_sentiment_scores_empty_and_missing_texts(spark):
    flat = flatten_reviews(SourceTables(spark, source_dir("sf0.001")).read("review_docs"))
    model = train_sentiment_model(flat)
    odd = spark.createDataFrame(
        [("1", 1, True, "", "english"), ("2", 1, False, None, None), ("3", 1, None, "   ", "schinese")],
        "review_id string, appid bigint, is_positive boolean, review_text string, language string")
    rows = score_reviews(model, odd).collect()
    assert len(rows) == 3 and all(r.score is not None for r in rows)
