"""Price changes and complaint words against plain Python, and the products a shop lists from the start."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
import regex

from martworks.plans import complaint_words, price_history, shop
from martworks.plans.catalog import flatten_reviews
from martworks.sources.tables import SourceTables
from tests.conftest import normalized_rows, source_dir

GAME = "appid long, file_id long, name string, is_free boolean, price long, currency string, discount long"


def test_price_changes(spark):
    rows = [
        (1, None, "a", False, 10, "EUR", 0), (1, None, "b", False, 99, "EUR", 0),  # the least name counts
        (1, 3, "a", False, 10, "EUR", 0), (1, 4, "a", False, 15, "EUR", 0), (1, 9, "a", False, 15, "USD", 0), (1, 12, "a", True, None, None, None),
        (2, 4, None, None, None, None, None), (2, 5, None, None, None, None, None), (2, 7, None, None, 0, "EUR", 5), (2, 8, None, None, 7, "EUR", 5),
        (3, 4, None, False, 1, "EUR", 0), (3, 4, "z", False, 2, "EUR", 0), (3, 5, "z", False, 1, "EUR", 0),
    ]
    got = sorted(map(tuple, price_history.price_changes(spark.createDataFrame(rows, GAME)).collect()))
    assert got == [
        (1, 4, 10, "EUR", 0, 15, "EUR", 0, 50.0),
        (1, 9, 15, "EUR", 0, 15, "USD", 0, None),
        (1, 12, 15, "USD", 0, None, None, None, None),
        (2, 7, None, None, None, 0, "EUR", 5, None),
        (2, 8, 0, "EUR", 5, 7, "EUR", 5, None),
        (3, 5, 2, "EUR", 0, 1, "EUR", 0, -50.0),
    ]


def test_price_changes_of_fetched_files_are_real_changes(spark):
    got = price_history.run_price_changes(spark, source_dir("odd")).collect()
    assert got and all(r.file_id is not None and r[2:5] != r[5:8] for r in got)
    assert len({(r.appid, r.file_id) for r in got}) == len(got)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_complaint_words_equal_a_plain_count(spark, scale):
    reviews = flatten_reviews(SourceTables(spark, source_dir(scale)).read("review_docs"))
    totals, words = defaultdict(Counter), defaultdict(Counter)
    for r in {tuple(r): r for r in reviews.where("is_positive IS NOT NULL").collect()}.values():
        group = (r.appid, r.language)
        totals[group][r.is_positive] += 1
        runs = regex.findall(r"[\p{L}\p{M}\p{N}]+", r.review_text or "")
        words[group].update((w, r.is_positive) for w in {run.lower() for run in runs if regex.search(r"\p{L}", run)})
    want = []
    for group, total in totals.items():
        if len(total) < 2:
            continue
        shares = {w: [Fraction(words[group][w, kind], total[kind]) for kind in (False, True)] for w, _ in words[group]}
        ahead = sorted((bad[1] - bad[0], w.encode(), w) for w, bad in shares.items() if bad[0] > bad[1])
        want += [(*group, k, w, *map(float, shares[w])) for k, (_, _, w) in enumerate(ahead[:10], 1)]
    assert want and normalized_rows(complaint_words.complaint_words(reviews).collect()) == normalized_rows(want)


def test_listed_products_get_the_next_ids(spark):
    before = SourceTables(spark, source_dir("odd")).read("shop_products").collect()
    after = shop.run_insert_values(spark, source_dir("odd")).collect()
    last = max(r.product_id or 0 for r in before)
    names = [(name, category) for category, names in shop.LISTED_PRODUCTS.items() for name in names]
    added = [(last + k, *row) for k, row in enumerate(names, 1)]
    assert len(added) == 20 and Counter(map(tuple, after)) == Counter([*map(tuple, before), *added])
