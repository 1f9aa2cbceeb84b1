"""Neighbour search against brute force over vectors made up for this test."""

from __future__ import annotations

import numpy as np
import pytest

from martworks.llm.neighbour_graph import nearest_neighbours

COLUMNS = "vec_id long, embedding array<float>, rank int, score string"  # the last two clash with result names


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    some = (centres[draw.integers(12, size=3000)] + 0.4 * draw.normal(size=(3000, 16))).astype(np.float32)
    some[1000:2000] = some[7]  # a third are copies of one vector
    return some


def brute_force(vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    gap = vectors.astype(float) - vectors[query].astype(float)
    far = np.sqrt((gap * gap).sum(axis=1))
    order = np.lexsort((np.arange(len(vectors)), far))
    return [(int(i), float(far[i])) for i in order if i != query][:k]


def test_recall_and_distances(spark, vectors):
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("nan")] * 16), (5004, [1.0, 2.0]), (5005, []), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + [(i, v, None, None) for i, v in odd] + rows[:3], COLUMNS)
    found: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), shard_rows=700).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    queries = range(0, 3000, 50)
    assert sorted(found) == list(queries)
    hits = 0
    for query in queries:
        want = dict(brute_force(vectors, query, 10))
        hits += len(want.keys() & dict(found[query]).keys())
        assert len(found[query]) == 10 and found[query] == sorted(found[query], key=lambda x: (x[1], x[0]))
        assert all(score == pytest.approx(want[i], rel=1e-12) for i, score in found[query] if i in want)
    assert hits >= 0.95 * 10 * len(queries)
    assert [i for i, _ in found[1000]] == [7, *range(1001, 1010)]  # ties go to the smaller id


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(k, [float(k), 1.0]) for k in range(4)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id = 1"))
    assert [(r.vec_id, r["rank"], r.score) for r in got.orderBy("rank").collect()] == [(0, 1, 1.0), (2, 2, 1.0), (3, 3, 2.0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0
