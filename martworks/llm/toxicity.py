"""Toxic spans and document scores from a linear-chain conditional random field.

1. Words and word beginnings that labelled toxic texts use far more than clean ones
   become a lexicon of weighted hashes.  Spark counts them.
2. A token's evidence is the pair of its steps on the two weight scales, one of a few
   dozen symbols.  In toxic training texts, tokens of strong evidence are labelled
   toxic, all others clean.
3. The field learns a weight per symbol and per change between clean and toxic.
4. Forward and backward messages give each token its probability of being toxic.  The
   highest is the document's score; tokens above one half are the offending spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.language_id import held_out
from martworks.llm.tables import read_table, settled
from martworks.llm.word_hashes import PLAIN, Words, blocks, hash_words, mixed, shingles

#: The field is fitted on about this many labelled texts of each kind, chosen by a hash of their id.
SAMPLE_TEXTS = 10_000
SEQUENCE_SAMPLE = 500
LEXICON_SIZE = 100_000
DRAWS = 4
BEGINNINGS = (4, 5)  # bytes
#: A lexicon entry stands in so many toxic texts at least, and chance alone, without any
#: link to toxicity, would give its counts with a probability of about exp(-LEAST_EVIDENCE).
LEAST_TEXTS = 3
LEAST_EVIDENCE = 7.0
STEPS = np.array([1.0, 2.0, 3.0, 4.0, 5.0])  # log odds between evidence steps
SYMBOLS = (len(STEPS) + 1) ** 2
STRONG = 3
TOXIC_FROM = 0.3


@dataclass
class ToxicityModel:
    keys: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint64))
    odds: np.ndarray = field(default_factory=lambda: np.zeros(1))
    symbols: np.ndarray = field(default_factory=lambda: np.full(SYMBOLS, -5.0))
    # Log weight of going from a row's state to a column's; 0 is clean, 1 toxic.
    changes: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))


def beginning(words: Words, size: int) -> np.ndarray:
    """A hash of each word's first ``size`` bytes, apart from all hashes of whole words."""
    out = np.full(len(words.starts), size, np.uint64)
    for step in range(size):
        at = np.minimum(words.starts + step, words.ends - 1)
        letter = words.data[at].astype(np.uint64)
        letter = np.where((letter >= 65) & (letter <= 90), letter + np.uint64(32), letter)
        out = mixed(out * np.uint64(257) + np.where(words.starts + step < words.ends, letter, np.uint64(256)))
    return out


def _marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``mark``, made of ``DRAWS`` word pairs drawn from the text, which only copies share all of."""
    for block in blocks(batches):
        pairs, offsets = shingles(hash_words(block.column("text"), PLAIN), 2)
        marks, full = np.zeros(block.num_rows, np.uint64), np.diff(offsets) > 0
        for draw in range(DRAWS if full.any() else 0):
            marks[full] = mixed(marks[full] + np.minimum.reduceat(mixed(pairs + np.uint64(draw)), offsets[:-1][full]))
        yield block.append_column("mark", pa.array(marks.view(np.int64)))


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = hash_words(block.column("text"), PLAIN)
        toxic = block.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        both = np.concatenate([words.hashes, *(beginning(words, n) for n in BEGINNINGS)])
        owner = np.tile(words.owners, 1 + len(BEGINNINGS))
        order = np.lexsort((owner, both))
        both, owner = both[order], owner[order]
        first = np.ones(len(both), bool)
        first[1:] = (both[1:] != both[:-1]) | (owner[1:] != owner[:-1])
        keys, at, texts = np.unique(both[first], return_inverse=True, return_counts=True)
        bad = np.bincount(at, weights=toxic[owner[first]], minlength=len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(texts), pa.array(bad)], names=["key", "texts", "bad"])


def evidence(model: ToxicityModel, words: Words) -> np.ndarray:
    """The symbol of every word."""

    def step(keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
        return np.searchsorted(STEPS, np.where(model.keys[at] == keys, model.odds[at], 0.0))

    return step(words.hashes) * (len(STEPS) + 1) + np.max([step(beginning(words, n)) for n in BEGINNINGS], axis=0)


def _messages(own: np.ndarray, changes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state, for all sequences side by side."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    lengths, starts = lengths[order], offsets[:-1][order]
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    (cc, ct), (tc, tt) = np.exp(changes)
    forward, backward = own.copy(), np.ones(len(own))
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        before = forward[at - 1]
        forward[at] = np.minimum(own[at] * (ct + tt * before) / (cc + tc * before), 1e12)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        after = own[at] * backward[at]
        backward[at - 1] = (tc + tt * after) / (cc + ct * after)
    return forward, backward


def token_probabilities(model: ToxicityModel, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    forward, backward = _messages(np.exp(model.symbols)[symbols], model.changes, offsets)
    odds = forward * backward
    return odds / (1 + odds)


def fit_field(model: ToxicityModel, symbols: np.ndarray, labels: np.ndarray, offsets: np.ndarray, rounds: int = 150) -> None:
    """Raise the likelihood of the labels by gradient steps whose size adapts to each weight."""
    inner = np.ones(len(symbols), bool)
    inner[offsets[1:][np.diff(offsets) > 0] - 1] = False
    here = np.flatnonzero(inner)
    seen = np.bincount(2 * labels[here] + labels[here + 1], minlength=4).reshape(2, 2)
    history = np.full(SYMBOLS + 4, 1e-8)
    for _ in range(rounds):
        own = np.exp(model.symbols)[symbols]
        forward, backward = _messages(own, model.changes, offsets)
        odds = forward * backward
        gap = np.bincount(symbols, weights=labels - odds / (1 + odds), minlength=SYMBOLS)
        after = (own * backward)[here + 1]
        pairs = np.stack([np.ones(len(here)), after, forward[here], forward[here] * after], axis=1) * np.exp(model.changes).ravel()
        expected = (pairs / pairs.sum(axis=1, keepdims=True)).sum(axis=0)
        weights = np.concatenate([model.symbols, model.changes.ravel()])
        gradient = np.concatenate([gap, seen.ravel() - expected]) - 0.05 * weights
        history += gradient**2
        weights += 0.5 * gradient / np.sqrt(history)
        model.symbols, model.changes = weights[:SYMBOLS], weights[SYMBOLS:].reshape(2, 2)


def _symbols_of(model: ToxicityModel):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = hash_words(block.column("text"), PLAIN)
            raw = evidence(model, words).astype(np.uint8).tobytes()
            rows = [raw[a:b] for a, b in zip(words.offsets, words.offsets[1:])]
            yield pa.RecordBatch.from_arrays([block.column("toxic"), pa.array(rows, pa.binary())], names=["toxic", "symbols"])

    return read


def train(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit lexicon and field on rows with a text and a label of 0 or 1.

    The lexicon comes from about ``SAMPLE_TEXTS`` texts of each label, the field from
    about ``SEQUENCE_SAMPLE``; without texts of both labels nothing is learned.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where(
        "text IS NOT NULL AND toxic IN (0, 1)"
    )
    model, sizes = ToxicityModel(), {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return model
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) * F.when(F.col("toxic") == 1, sizes[1]).otherwise(sizes[0])
    # Of copies one counts, or the words of a much copied toxic text would all look toxic.
    sample = settled(
        rows.where(share < SAMPLE_TEXTS)
        .select("text", "toxic")
        .mapInArrow(_marked, "text string, toxic int, mark long")
        .dropDuplicates(["toxic", "mark"])
    )
    drawn = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counts = (
        sample.select("text", "toxic")
        .mapInArrow(_features, "key long, texts long, bad long")
        .groupBy("key")
        .agg(F.sum("texts").alias("texts"), F.sum("bad").alias("bad"))
    )
    odds = F.log((F.col("bad") + 0.5) / drawn[1]) - F.log((F.col("texts") - F.col("bad") + 0.5) / drawn[0])
    share_bad, clean = drawn[1] / (drawn[0] + drawn[1]), F.col("texts") - F.col("bad")
    # The log likelihood ratio of the entry's own share of toxic texts against that of the sample.
    proof = F.col("bad") * F.log(F.col("bad") / F.col("texts") / share_bad) + F.when(clean > 0, clean * F.log(clean / F.col("texts") / (1 - share_bad))).otherwise(0.0)
    proven = counts.where(F.col("bad") >= LEAST_TEXTS).where(proof >= LEAST_EVIDENCE)
    lexicon = proven.select("key", odds.alias("odds"), "bad").where(F.col("odds") > float(STEPS[0]))
    table = lexicon.orderBy(F.desc(F.col("odds") * F.log1p("bad")), "key").limit(LEXICON_SIZE).toPandas()
    if len(table):
        keys = table["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        model.keys, model.odds = keys[order], table["odds"].to_numpy(float)[order]
    texts = rows.where(share < SEQUENCE_SAMPLE).select("text", "toxic").mapInArrow(_symbols_of(model), "toxic int, symbols binary").collect()
    pieces = [(np.frombuffer(bytes(r["symbols"]), np.uint8).astype(np.int64), r["toxic"]) for r in texts if r["symbols"]]
    if pieces:
        symbols = np.concatenate([p for p, _ in pieces])
        strong = np.maximum(symbols // (len(STEPS) + 1), symbols % (len(STEPS) + 1)) >= STRONG
        labels = (strong & np.repeat([t == 1 for _, t in pieces], [len(p) for p, _ in pieces])).astype(np.int64)
        # Sequences of at most 200 words, cut where a text is longer.
        cuts = np.concatenate([np.full(-(-len(p) // 200), 200) - np.eye(1, -(-len(p) // 200), -(-len(p) // 200) - 1, dtype=int)[0] * (-len(p) % 200) for p, _ in pieces])
        fit_field(model, symbols, labels, np.concatenate(([0], np.cumsum(cuts))))
    return model


def _tag(model: ToxicityModel):
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def tag(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = hash_words(block.column("text"), PLAIN)
            chance = token_probabilities(model, evidence(model, words), words.offsets)
            score, full = np.zeros(block.num_rows), words.counts > 0
            if full.any():
                score[full] = np.maximum.reduceat(chance, words.offsets[:-1][full])
            points = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)))
            spans: list[list[dict]] = [[] for _ in range(block.num_rows)]
            owners = words.owners
            for at in np.flatnonzero(chance >= 0.5):
                start = points[words.bounds[owners[at]]]
                spans[owners[at]].append({"start": points[words.starts[at]] - start, "end": points[words.ends[at]] - start})
            others = [n for n in block.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(block.column(n) for n in others), pa.array(score), pa.array(spans, span)], names=[*others, "score", "spans"])

    return tag


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``score`` (0 to 1), ``predicted`` and ``spans``.

    ``spans`` holds the character offsets of words that are more likely toxic than
    not.  Texts without words, and NULL, score 0.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(
        _tag(model), f"`{id_col}` {id_type}, score double, spans array<struct<start:long,end:long>>"
    ).select(id_col, "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def sampled_labels(labels: DataFrame, *, id_col: str = "doc_id", label_col: str = "toxic", texts: int = SAMPLE_TEXTS) -> DataFrame:
    """About ``texts`` rows of each label, chosen by a hash of their id."""
    known = labels.where(F.col(label_col).isin(0, 1))
    sizes = {r[label_col]: r["count"] for r in known.groupBy(label_col).count().collect()}
    place = F.pmod(F.xxhash64(id_col, F.lit("label")), F.lit(1 << 30)) / (1 << 30)
    return known.where(place * F.when(F.col(label_col) == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0)) < texts)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learn toxicity from three quarters of the labelled documents and score every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id"), 4))
    # Drawn before the join, the labels are few enough to be broadcast, and only their texts are kept.
    model = train(settled(docs.join(F.broadcast(sampled_labels(labels)), "doc_id")))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "score", "predicted", "spans")
