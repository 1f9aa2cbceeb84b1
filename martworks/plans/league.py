"""The basketball league: team win rates and a leaderboard of well-shooting players.

Five tables: players (player, team), each team's last five results (W or L),
player stats (points, shooting percentage), team stats and team profit.  The
leaderboard keeps players whose shooting is strictly above a threshold on teams
whose profit is strictly above another, and ranks them by team profit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.sources.schemas import (
    LEAGUE_LAST_FIVE,
    LEAGUE_PLAYER_STATS,
    LEAGUE_PLAYERS,
    LEAGUE_TEAM_PROFIT,
    LEAGUE_TEAM_STATS,
)
from martworks.sources.tables import create_table, qualified

GAME_COLUMNS = ["game1", "game2", "game3", "game4", "game5"]
WIN = "W"
LEAGUE_TABLES = {
    "players": LEAGUE_PLAYERS,
    "last_five_games": LEAGUE_LAST_FIVE,
    "player_stats": LEAGUE_PLAYER_STATS,
    "team_stats": LEAGUE_TEAM_STATS,
    "team_profit": LEAGUE_TEAM_PROFIT,
}


def declare_league_tables(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Create the five empty league tables; return their qualified names."""
    return {t: create_table(spark, namespace, t, ddl) for t, ddl in LEAGUE_TABLES.items()}


def league_tables(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    return {t: spark.table(qualified(namespace, t)) for t in LEAGUE_TABLES}


def team_win_rate(last_five: DataFrame, games=GAME_COLUMNS, win: str = WIN) -> DataFrame:
    """Share of each team's result columns equal to ``win``; NULL is not a win."""
    wins = sum(F.when(F.col(g) == win, 1).otherwise(0) for g in games)
    return last_five.select("team", (wins / F.lit(len(games))).cast("double").alias("win_rate"))


def player_leaderboard(
    players: DataFrame,
    player_stats: DataFrame,
    team_profit: DataFrame,
    last_five: DataFrame,
    min_fg: float = 50,
    min_profit: int = 75_000_000,
    k: int = 2,
) -> DataFrame:
    """The ``k`` distinct (player, team, team_profit, fg, win_rate) rows with the largest
    team profit, among players shooting above ``min_fg`` on teams earning above ``min_profit``."""
    wins = team_win_rate(last_five)
    good_shooters = player_stats.where(F.col("fg") > min_fg).select("player")
    joined = (
        players.join(player_stats.select("player", "fg"), "player")
        .join(team_profit.select("team", F.col("profit").alias("team_profit")), "team")
        .join(wins, "team")
        .where(F.col("team_profit") > min_profit)
        .join(good_shooters, "player", "left_semi")
    )
    grouped = joined.groupBy("player", "team", "team_profit", "fg", "win_rate").agg(
        F.bool_or(F.col("fg") > min_fg).alias("__any_good")
    )
    ranked = grouped.where("__any_good").select("player", "team", "team_profit", "fg", "win_rate")
    return ranked.orderBy(
        F.col("team_profit").desc(),
        F.col("player").asc_nulls_last(),
        F.col("team").asc_nulls_last(),
        F.col("fg").asc_nulls_last(),
        F.col("win_rate").asc_nulls_last(),
    ).limit(k)
