"""Catalog refresh from files made up for this test, with cut-off, repeated and failed ones."""

from __future__ import annotations

import json

import pytest

from martworks.plans import catalog_refresh
from martworks.session import fresh_name
from martworks.sources.schemas import GAME_DOC, REVIEW_DOC


def game(app: int, name: str | None, price: int | None = None, success: bool = True) -> dict:
    data = {"name": name, "is_free": price is None} | ({"price_overview": {"final": price, "currency": "EUR", "discount_percent": 0}} if price else {})
    return {"appid": app, "name_from_applist": "x", "app_details": {"success": success, "data": data if success else None}}


def votes(app: int, success: int = 1, **votes: bool | None) -> dict:
    return {"appid": app, "review_data": {"success": success, "reviews": [{"recommendationid": k, "voted_up": v} for k, v in votes.items()] + [{"review": "no id"}]}}


def lines(*records: dict) -> str:
    return "\n".join(json.dumps(r) for r in records) + "\n\n"


GAMES = [game(1, "old", 5), game(2, "kept", 7), game(2, "kept", 6), game(3, None, success=False)]
REVIEWS = [votes(1, a=True, b=False), votes(1, a=True), votes(8, a=True)]
FILES = [
    (7, "games", "lines", lines(game(1, "newest", 9), game(4, "zwei"), game(4, "eins"), game(4, None)) + json.dumps(game(5, "cut"))[:40]),
    (5, "games", "document", json.dumps({"games": [game(1, "newer", 8), game(2, None, success=False), game(6, 'quoted "games": [')]}, indent=1)),
    (6, "games", "document", json.dumps({"games": [game(1, "cut off", 8)]})[:-2]),
    (8, "reviews", "document", json.dumps({"reviews": [votes(1, b=True, c=None), votes(4, success=2, a=True)]})),
    (9, "reviews", "lines", lines(votes(1, b=False), votes(1, b=True), votes(6, a=True, b=False))),
]
EXPECTED = [
    (1, "newest", False, 9, "EUR", 0, 3, 2), (2, "kept", False, 6, "EUR", 0, 0, 0), (4, "eins", True, None, None, None, 0, 0),
    (6, 'quoted "games": [', True, None, None, None, 2, 1),
]


@pytest.fixture
def stored(spark):
    namespace = fresh_name("catalog")
    docs = [spark.createDataFrame([json.dumps(r) for r in rows], "string").selectExpr(f"from_json(value, '{ddl}') AS r").select("r.*") for rows, ddl in ((GAMES, GAME_DOC), (REVIEWS, REVIEW_DOC))]
    catalog_refresh.load_catalog(spark, namespace, *docs)
    return namespace


@pytest.mark.parametrize("batches", [[FILES], [FILES[:1], FILES[3:], FILES[1:3]]])
def test_newest_fetch_wins_in_any_order(spark, stored, batches):
    def state():
        return sorted(map(tuple, catalog_refresh.current_catalog(spark, stored).collect()))

    for files in batches:
        catalog_refresh.refresh_catalog(spark, stored, spark.createDataFrame(files, "file_id long, kind string, format string, content string"))
    assert state() == EXPECTED
    broken = {(r.file_id, r.text) for r in spark.table(f"{stored}.broken_texts").collect()}
    assert broken == {(7, json.dumps(game(5, "cut"))[:40]), (6, FILES[2][3])}
    again = catalog_refresh.refresh_catalog(spark, stored, spark.createDataFrame(FILES, "file_id long, kind string, format string, content string"))
    assert again == {"broken_texts": 0, "games": 0, "reviews": 0} and state() == EXPECTED
