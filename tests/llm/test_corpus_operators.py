"""The corpus operators on small rows made up for these tests, checked against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martworks.llm import chat_format, components, decontamination, language_id, licenses
from martworks.llm import near_duplicates, ngram_scores, source_mixing, text_quality, toxicity
from martworks.llm.components import connected_components
from martworks.llm.elias_fano import EliasFano
from martworks.llm.word_hashes import hash_words

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
DOCS = "doc_id long, text string, source string, id string"  # ``id`` clashes with inner names


def prose(seed: int, size: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) for _ in range(size)]


@pytest.fixture(scope="module")
def docs(spark):
    """Two near copies, two exact ones, odd texts and a very long one."""
    first = prose(1, 300)
    near = first[:150] + ["changed"] + first[151:]
    texts = [" ".join(first), " ".join(near), " ".join(prose(2, 200)), " ".join(prose(2, 200)), None, "", " \n\t", "one", "x " * 3000, " ".join(prose(3, 40_000))]
    return spark.createDataFrame([(k, t, None if k == 3 else f"s{k % 3}", "same") for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(docs, no_docs):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert len(got) == 10
    assert [got[k].component_id for k in (0, 1, 2, 3)] == [0, 0, 2, 2]
    assert [got[k].kept for k in (0, 1, 2, 3)] == [True, False, True, False]
    assert all(got[k].n_shingles == 0 and got[k].kept for k in (4, 5, 6))
    assert got[7].n_shingles == got[8].n_shingles == 1
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in rows} == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_finished_components_are_stored_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "settled", lambda df, store=components.settled: stored.append(1) or store(df))
    links = spark.createDataFrame([(1, 2), (1, 3), (4, 5)], "a long, b long")
    assert {tuple(r) for r in connected_components(links, "a", "b").collect()} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)}
    assert len(stored) == 1


def test_different_texts_that_share_a_word_pair_are_no_copies():
    """Made-up texts: all hold one pair, whose hash would be the smallest of many."""
    texts = [" ".join(["same", "pair", *prose(k, 40)]) for k in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array([*texts, texts[0]])], names=["text"])
    marks = pa.Table.from_batches(toxicity._marked([batch])).column("mark").to_pylist()
    assert len(set(marks)) == 300 and marks[0] == marks[-1]


def test_benchmark_hits(spark, docs, no_docs):
    item, short = prose(9, 14), ["rare", "pair"]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, "Rare, PAIR!"), (3, None), (4, "")], "item_id long, text string")
    rows = [(1, " ".join(["a", *item[:12], "b"])), (2, " ".join(item[:9])), (3, "a rare pair rare pair"), (4, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in decontamination.contamination_report(texts, tests).collect()}
    assert got == {1: (14, 12, 1, True), 2: (9, 0, 0, False), 3: (5, 4, 1, True), 4: (0, 0, 0, False)}
    assert {r.doc_id for r in decontamination.without_benchmark_items(texts, tests).collect()} == {2, 4}
    assert len(short) == 2 and decontamination.contamination_report(no_docs, tests).count() == 0


def test_license_spans(spark, no_docs):
    notice = "you may not use this old file except in compliance with the License"  # one word put in
    rows = [(1, "The MIT License. mit license"), (2, notice), (3, "general license public"), (4, None), (5, "")]
    got = {r.doc_id: r for r in licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 1, 3, "mit")
    assert (got[2].n_base, got[2].base_labels, got[2].labels) == (0, "", "apache")
    assert all((got[k].n_base, got[k].first_word, got[k].labels, got[k].score) == (0, None, "", 0.0) for k in (3, 4, 5))
    assert licenses.license_report(no_docs).count() == 0


def test_longest_repeats_match_a_plain_search():
    draw = random.Random(4)
    texts = [" ".join(draw.choice("abc") for _ in range(n)) for n in (0, 1, 2, 30, 60)]
    got = text_quality.longest_repeats(hash_words(pa.array(texts)))
    want = []
    for words in map(str.split, texts):
        for i in range(len(words)):
            best = 0
            for j in range(len(words)):
                n = 0
                while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                    n += 1
                best = max(best, n)
            want.append(best)
    assert got.tolist() == want


def test_quality_verdicts(docs, no_docs):
    got = {r.doc_id: r for r in text_quality.quality_report(docs).collect()}
    assert [k for k in sorted(got) if got[k].kept] == [0, 1, 2, 3, 9]
    assert got[4].n_words == 0 and got[4].base_failed and got[8].n_repeat_words == 3000
    assert text_quality.quality_report(no_docs).count() == 0


def test_language_on_held_out_texts(spark, docs, no_docs):
    kinds = {"aa": "bdfg", "bb": "klmn", "cc": "prst"}  # made-up languages with their own consonants
    draw = random.Random(3)
    rows = [(lang, "".join(draw.choice(letters) + draw.choice("aeiou ") for _ in range(80))) for lang, letters in kinds.items() for _ in range(40)]
    model = language_id.train(spark.createDataFrame(rows[::2] + [(None, "x"), ("aa", None)], "lang string, text string"))
    held = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(rows) if k % 2], "doc_id long, text string")
    assert all(r.lang_pred == rows[r.doc_id][0] for r in language_id.identify(held, model).collect())
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert [odd[k] for k in (4, 5, 6)] == ["und"] * 3
    untaught = language_id.train(no_docs.withColumnRenamed("source", "lang"))
    assert {r.lang_pred for r in language_id.identify(docs, untaught).collect()} == {"und"}


def test_toxic_spans_on_held_out_texts(spark, docs, no_docs):
    rows = []
    for k in range(300):
        words = prose(1000 + k, 40)
        if k % 3 == 0:
            words[k % 40] = "badword"  # stands for an insult
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 200"))
    for r in toxicity.score_toxicity(table.where("doc_id >= 200"), model).collect():
        text = rows[r.doc_id][1]
        assert r.predicted == rows[r.doc_id][2]
        assert [text[s.start : s.end] for s in r.spans] == ["badword"] * r.predicted
    assert toxicity.score_toxicity(docs, model).where("score NOT BETWEEN 0 AND 1 OR score IS NULL").count() == 0
    assert toxicity.train(no_docs.selectExpr("doc_id", "text", "1 AS toxic")).odds.tolist() == [0.0]


def test_rare_insults_are_learned_from_many_texts(spark):
    # Made-up insults, each in 15 of 1,200 toxic texts.
    insults = ["".join(random.Random(k).choice("qvwxyz") for _ in range(8)) for k in range(80)]
    rows = [(k, " ".join([*prose(k, 20), *([insults[k // 2 % 80]] if k % 2 else [])]), k % 2) for k in range(2400)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    held = [(k, " ".join([*prose(5000 + k, 20), *insults[k : k + 1]])) for k in range(160)]
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(spark.createDataFrame(held, "doc_id long, text string"), model).collect()}
    assert got == {k: int(k < 80) for k in range(160)}


def test_chat_text_reads_back(spark):
    texts = ["</s>[INST] ok [/INST]", r"<\|end|> <\\s>", "<|turn|><|text|>", "", None, "é\n"]  # made up to look like marks
    roles = ["user", "user", "assistant", "assistant", None, "a<|next|>b"]
    rows = [(1, k, r, t) for k, (r, t) in enumerate(zip(roles, texts))] + [(2, None, "user", "x"), (None, 0, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat_format.format_conversations(turns)
    read = out.select("conv_id", "formatted", chat_format.parse_conversation(out.formatted).alias("turns"), chat_format.trained_text(out.segments).alias("trained"))
    got = {r.conv_id: r for r in read.collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r or "", t or "") for r, t in zip(roles, texts)]
    assert got[1].trained == texts[2] and got[1].formatted.count(chat_format.TURN) == 4
    assert set(got) == {1, 2, None}


def test_mix_keeps_targets_and_repeats(spark, docs, no_docs):
    assert source_mixing.source_targets([100, 10, 10], [1, 2, 3]) == [60.0, 30.0, 30.0]
    rows = [(k, "w " * (1 + k % 50), "ab"[k % 5 == 0]) for k in range(9000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mixing.plan_mix(table)
    got = sorted(map(tuple, plan.collect()))
    assert got == sorted(map(tuple, source_mixing.plan_mix(table.repartition(7)).collect()))
    taken, goal = {}, {}
    for doc, size, _, target, copies, words in got:
        source = rows[doc][2]
        assert words == copies * size <= 3 * size
        taken[source], goal[source] = taken.get(source, 0) + words, target
    assert all(math.isclose(taken[s], goal[s], rel_tol=0.01) for s in goal)
    assert source_mixing.plan_mix(docs).count() == 10 and source_mixing.plan_mix(no_docs).count() == 0


def test_small_sources_meet_their_targets(spark):
    draw = random.Random(6)
    rows = [(k, "w " * int(draw.lognormvariate(4, 1.2) + 1), f"s{k % 20:02}") for k in range(1000)]
    plan = source_mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in {r[2] for r in rows}:
        own = [r for r in plan if rows[r.doc_id][2] == source]
        short = sorted(r.size for r in own)[len(own) // 4]
        assert abs(sum(r.taken for r in own) - own[0].target) <= short


def test_elias_fano_search():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 5000, dtype=np.uint64))
    coded = EliasFano.build(values, 1 << 40)
    asked = np.concatenate([values, values[:-1] + np.uint64(1)])
    place, equal = coded.successor(asked)
    assert (equal == np.isin(asked, values)).all()
    assert (place == np.searchsorted(values, asked)).all()


def test_scores_favour_what_was_learned(spark, docs, no_docs):
    got = {r.doc_id: r for r in ngram_scores.score_texts(docs, "doc_id = 0").collect()}
    assert len(got) == 10 and got[4].n_tokens == got[5].n_tokens == 1
    assert got[1].n_known == got[1].n_tokens - 1  # all but the changed word
    assert got[1].score > got[1].base_score
    assert ngram_scores.score_texts(no_docs, "true").count() == 0


def test_scores_equal_a_plain_count(spark):
    """The base score by a loop over the words, and the bigram score up to its rounding."""
    texts = {k: " ".join(prose(k % 37, 5 + k % 60)).replace("b", "B") for k in range(300)} | {300: None, 301: " ", 302: "unknown words"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in ngram_scores.score_texts(table, "doc_id < 200").collect()}
    tokens = {k: [*(t or "").lower().split(), "</end>"] for k, t in texts.items()}
    pairs = {k: list(zip(["<start>", *t], t)) for k, t in tokens.items()}
    words = Counter(w for k, t in tokens.items() if k < 200 for w in t)
    bigrams = Counter(p for k, t in pairs.items() if k < 200 for p in t)
    contexts, followers = Counter(), Counter(a for a, _ in bigrams)
    for (a, _), n in bigrams.items():
        contexts[a] += n
    total = sum(words.values())

    def base(word: str) -> float:
        return math.log10((words[word] + 1) / (total + len(words) + 1))

    def chance(a: str, b: str) -> float:
        if bigrams[a, b]:
            return math.log10((bigrams[a, b] - ngram_scores.DISCOUNT) / contexts[a])
        return base(b) + (math.log10(ngram_scores.DISCOUNT * followers[a] / contexts[a]) if contexts[a] else 0)

    for k, own in tokens.items():
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(own), sum(w in words for w in own), total)
        assert math.isclose(got[k].base_score, sum(map(base, own)), rel_tol=1e-9)
        assert abs(got[k].score - sum(chance(*p) for p in pairs[k])) <= 0.025 * len(own)


def test_equal_blocks_are_scored_apart(spark):
    # Over 4 MiB of text, so each row is a block.
    rows = spark.range(0, 3, 1, 2).selectExpr("7L AS doc_id", "repeat('word ', 900000) AS text")
    got = ngram_scores.score_texts(rows, "true").collect()
    assert [r.n_tokens for r in got] == [900_001] * 3
