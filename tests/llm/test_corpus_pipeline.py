"""The pipeline's stages on rows made up for this test that have no id, share one or repeat."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, n_chars int, row_key string"


def prose(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(80))


def test_rows_are_judged_apart_whatever_their_ids(spark, scratch_dir):
    shared, a, b, c, d, e, f = map(prose, range(7))
    rows = [(None, a), (None, b), (None, "junk"), (1, c), (1, c), (2, d), (2, "junk"), (3, f"{shared}\n{e}"), (4, shared), (4, f)]
    spark.createDataFrame([(1, prose(99))], "item_id long, text string").write.parquet(f"{scratch_dir}/stages/benchmark.parquet")
    docs = spark.createDataFrame([(k, t, "s", len(t), "own") for k, t in rows], COLUMNS)
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, f"{scratch_dir}/stages").collect()
        assert {r.row_key for r in kept} == {"own"}
        seen.append(sorted((r.doc_id or 0, r.text) for r in kept))
        docs = spark.createDataFrame([r[:5] for r in kept], COLUMNS)
    good = sorted((k or 0, t) for k, t in rows if t != "junk")
    cut = [x for x in good if x != (4, shared)]
    once = sorted(set(cut))
    assert seen == [good, cut, once, once, once]
