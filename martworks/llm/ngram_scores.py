"""Language-model scores from a bigram trie that is spread over the cluster.

Texts are scored with absolute discounting: a word seen after its predecessor in
training gets its discounted share of what followed; the mass saved is shared among
all words by their own smoothed frequency.

No machine holds the whole model.  Texts are read in blocks, and each block asks about
every different word and bigram in it once, with how often it was trained on.  These
questions go to the task that owns the word, or the bigram's first word.  It sums them up
and builds the trie of its words: sorted contexts, Elias-Fano coded successors in the
order of their context, and one byte of log probability each, all memory-mapped.  The
answers go back in the order of the questions, and the block adds them up per text.
So a very common word costs each block one question, and an owner's memory follows the
distinct words and bigrams, not the texts: it keeps what it is asked in a temporary
file between its passes.
"""

from __future__ import annotations

import math
import tempfile
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from martworks.llm.elias_fano import EliasFano
from martworks.llm.language_id import held_out
from martworks.llm.tables import read_table, settled
from martworks.llm.word_hashes import blocks, hash_words, mixed

START, END = np.uint64(1), np.uint64(2)
DISCOUNT = 0.75
PART_BYTES = 32 << 20  # of text per task that owns words
WORD_BITS = 32
TEXTS, TOTALS = -1, -2
_PACKED = "part int, block long, words binary, pairs binary"
_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("pairs", pa.binary())])


def pack(*columns: np.ndarray) -> bytes:
    """Equally long columns as compressed bytes, column by column."""
    raw = b"".join(np.ascontiguousarray(c).tobytes() for c in columns)
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd").compress(raw, asbytes=True)


def unpack(data: bytes, *kinds: str) -> list[np.ndarray]:
    size = int.from_bytes(data[:8], "little")
    raw = pa.Codec("zstd").decompress(data[8:], size, asbytes=True) if size else b""
    rows, out, at = size // sum(np.dtype(k).itemsize for k in kinds), [], 0
    for kind in kinds:
        out.append(np.frombuffer(raw, kind, rows, at))
        at += rows * np.dtype(kind).itemsize
    return out


def _row(part: int, block: int, words: bytes, pairs: bytes = b"") -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"part": part, "block": block, "words": words, "pairs": pairs}], _SCHEMA)


class _Numbered(NamedTuple):
    """A block's different words, numbered by their owner, and bigrams, numbered by their first word."""

    tokens: np.ndarray  # per text
    words: np.ndarray
    owners: np.ndarray
    first: np.ndarray
    last: np.ndarray
    place: np.ndarray  # the bigram that ends at each token


def _numbered(texts: pa.Array, parts: int) -> _Numbered:
    found = hash_words(texts)
    tokens = found.counts + 1
    # 48 bits tell words apart and travel lighter than 64.
    after = np.insert(found.hashes >> np.uint64(16), found.offsets[1:], END)
    words, code = np.unique(np.append(after, START), return_inverse=True)
    owners = (mixed(words) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(owners, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    code = number[code]
    before = np.roll(code[:-1], 1)
    before[np.cumsum(tokens) - tokens] = code[-1]
    pairs, place = np.unique(before << 32 | code[:-1], return_inverse=True)
    return _Numbered(tokens, words[order], owners[order], pairs >> 32, pairs & 0xFFFFFFFF, place)


def _questions(parts: int):
    """Per block a row with its texts, and one for every task that owns words of it.

    The answers of all owners, put one after the other, are in the order of the block's numbers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for at, batch in enumerate(blocks(batches)):
            sink = pa.BufferOutputStream()
            texts = batch.select(["id", "text"])
            with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(texts)
            kept = sink.getvalue().to_pybytes()
            # A repeated task gives its block the same number; equal rows elsewhere get another.
            block = zlib.crc32(kept, zlib.crc32(b"%d %d" % (task, at))) << 31 | zlib.crc32(kept) >> 1
            yield _row(TEXTS, block, kept)

            own = _numbered(batch.column("text"), parts)
            trained = own.place[np.repeat(batch.column("trained").to_numpy(zero_copy_only=False), own.tokens)]
            pair_counts = np.bincount(trained, minlength=len(own.first)).astype(np.uint32)
            word_counts = np.bincount(own.last[trained], minlength=len(own.words)).astype(np.uint32)
            cuts = np.searchsorted(own.owners, np.arange(parts + 1))
            pair_cuts = np.searchsorted(own.first, cuts)
            for k in np.flatnonzero(np.diff(cuts)):
                mine, asked = slice(cuts[k], cuts[k + 1]), slice(pair_cuts[k], pair_cuts[k + 1])
                contexts = (own.first[asked] - cuts[k]).astype(np.uint32)
                successors = own.words[own.last[asked]].astype(np.uint32)
                yield _row(int(k), block, pack(own.words[mine], word_counts[mine]), pack(contexts, successors, pair_counts[asked]))

    return read


class _Counts:
    """Counts of distinct rows of integers, merged as they come."""

    def __init__(self) -> None:
        self.keys, self.counts, self.waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys[counts > 0], counts[counts > 0].astype(np.int64)))
        if sum(len(k) for k, _ in self.waiting) > 1_000_000 + len(self.keys) // 2:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        self.waiting = []


class BigramTrie:
    """Contexts, their successors and one byte of log probability a successor."""

    def __init__(self, contexts: _Counts, pairs: _Counts, folder: str) -> None:
        self.contexts, totals = contexts.keys, contexts.counts
        self.context_totals = totals
        # A pair's key has the context's rank above the successor's hash.
        rank = (pairs.keys >> np.uint64(WORD_BITS)).astype(np.int64)
        self.followers = np.bincount(rank, minlength=len(totals))
        chance = np.log10((pairs.counts - DISCOUNT) / totals[rank]) if len(rank) else np.zeros(0)
        coded = EliasFano.build(pairs.keys, len(totals) << WORD_BITS)
        levels = {"lows": coded.lows, "steps": coded.steps, "zeros_before": coded.zeros_before}
        self.successors = EliasFano(coded.low_bits, *(self._mapped(folder, n, x) for n, x in levels.items()), coded.size)
        self.chances = self._mapped(folder, "chances", np.clip(np.round(-chance * 24), 0, 255).astype(np.uint8))

    @staticmethod
    def _mapped(folder: str, name: str, values: np.ndarray) -> np.ndarray:
        np.save(f"{folder}/{name}.npy", values)
        return np.load(f"{folder}/{name}.npy", mmap_mode="r" if len(values) else None)

    def rank(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.contexts, words), max(len(self.contexts) - 1, 0))
        return at, self.contexts[at] == words if len(self.contexts) else np.zeros(len(words), bool)

    def look_up(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 of the bigram's probability, or of the share left to unseen words, and whether it was seen."""
        rank, known = self.rank(before)
        out, seen = np.zeros(len(before)), np.zeros(len(before), bool)
        at = np.flatnonzero(known)
        if len(at):
            out[at] = np.log10(DISCOUNT * self.followers[rank[at]] / self.context_totals[rank[at]])
            place, equal = self.successors.successor(pair_keys(rank[at], after[at]))
            seen[at] = equal
            out[at[equal]] = self.chances[place[equal]] / -24.0
        return out, seen


def pair_keys(rank: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (rank.astype(np.uint64) << np.uint64(WORD_BITS)) | (after & np.uint64((1 << WORD_BITS) - 1))


def _again(file) -> Iterator[tuple[int, int, bytes, bytes]]:
    """The kept questions: part, block, words and pairs."""
    file.seek(0)
    for batch in pa.ipc.open_stream(file):
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _answers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each question's training counts of words and codes of bigrams; also the owner's training words and vocabulary."""
    with tempfile.TemporaryDirectory() as folder, tempfile.TemporaryFile() as kept:
        words, contexts, pairs = _Counts(), _Counts(), _Counts()
        with pa.ipc.new_stream(kept, _SCHEMA) as stream:
            for batch in batches:
                for at in range(batch.num_rows):
                    row = pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(batch.slice(at, 1).columns, _SCHEMA.types)], schema=_SCHEMA)
                    if row.column("part")[0].as_py() == TEXTS:
                        yield row
                        continue
                    stream.write_batch(row)
                    own, counts = unpack(row.column("words")[0].as_py(), "u8", "u4")
                    before, _, trained = unpack(row.column("pairs")[0].as_py(), "u4", "u4", "u4")
                    words.add(own, counts)
                    contexts.add(own, np.bincount(before, weights=trained, minlength=len(own)))
        words.merge()
        contexts.merge()
        for _, _, asked, bigrams in _again(kept):
            own, _ = unpack(asked, "u8", "u4")
            before, after, trained = unpack(bigrams, "u4", "u4", "u4")
            met = trained > 0
            pairs.add(pair_keys(np.searchsorted(contexts.keys, own[before[met]]), after[met]), trained[met])
        pairs.merge()
        trie = BigramTrie(contexts, pairs, folder)
        yield _row(TOTALS, -1, pack(np.array([words.counts.sum(), len(words.keys)], np.int64)))
        for part, block, asked, bigrams in _again(kept):
            own, _ = unpack(asked, "u8", "u4")
            before, after, _ = unpack(bigrams, "u4", "u4", "u4")
            counts = np.zeros(len(own), np.int64)
            if len(words.keys):
                at = np.minimum(np.searchsorted(words.keys, own), len(words.keys) - 1)
                counts = np.where(words.keys[at] == own, words.counts[at], 0)
            chance, seen = trie.look_up(own[before], after.astype(np.uint64))
            code = np.round(chance * -1000).astype(np.uint32) * np.uint32(2) + seen
            yield _row(part, block, pack(counts), pack(code.astype(np.uint32)))


def _gather(parts: int, id_type: pa.DataType):
    """The summed scores of one block's texts; for the owners' totals, rows with tokens and vocabulary alone."""
    names = ["n_tokens", "n_known", "frequency", "n_unseen", "chance"]

    def gather(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("part", "words", "pairs"))))  # the texts come first
        if rows[0][0] == TOTALS:
            totals = np.array([unpack(words, "i8")[0] for _, words, _ in rows], float)
            none = pa.nulls(len(rows), pa.float64())
            return pa.Table.from_arrays([pa.nulls(len(rows), id_type), *map(pa.array, totals.T), none, none, none], names=["id", *names])
        texts = pa.ipc.open_stream(rows[0][1]).read_all().combine_chunks()
        own = _numbered(texts.column("text"), parts)
        counts = np.concatenate([unpack(words, "i8")[0] for _, words, _ in rows[1:]])[own.last]
        codes = np.concatenate([unpack(pairs, "u4")[0] for _, _, pairs in rows[1:]])
        frequency, unseen = np.log10(counts + 1.0), codes % 2 == 0
        text = np.repeat(np.arange(len(own.tokens)), own.tokens)
        values = (counts > 0, frequency, unseen, codes // 2 / -1000.0 + frequency * unseen)
        sums = [np.bincount(text, weights=v[own.place], minlength=len(own.tokens)) for v in values]
        return pa.Table.from_arrays([texts.column("id"), *map(pa.array, (own.tokens.astype(float), *sums))], names=["id", *names])

    return gather


def score_texts(docs: DataFrame, trained: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of those where the SQL condition ``trained`` holds.

    Returns one row per row of ``docs``: id, ``n_tokens`` (words and one end),
    ``n_known`` (tokens met in training), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word frequency) and ``score`` (by the bigram model).
    NULL and empty texts are just an end.  A NULL condition keeps a row from training.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.expr(trained), F.lit(False)).alias("trained"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    spread = F.when(F.col("part") == TEXTS, F.pmod("block", F.lit(parts))).otherwise(F.col("part"))
    answers = rows.mapInArrow(_questions(parts), _PACKED).repartition(parts, spread).mapInArrow(_answers, _PACKED)
    id_type = docs.schema[id_col].dataType
    sums = settled(answers.groupBy("block").applyInArrow(
        _gather(parts, to_arrow_type(id_type)), f"id {id_type.simpleString()}, n_tokens double, n_known double, frequency double, n_unseen double, chance double"
    ))
    totals = sums.where("frequency IS NULL").agg(F.sum("n_tokens"), F.sum("n_known")).first()
    tokens, vocabulary = (int(n or 0) for n in totals)
    texts = sums.where("frequency IS NOT NULL")
    whole = math.log10(tokens + vocabulary + 1)
    return texts.select(
        F.col("id").alias(id_col),
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequency") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("chance") - F.col("n_unseen") * whole).alias("score"),
    )


def run_ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from six sevenths of a corpus and score every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(docs, "crc32(cast(cast(doc_id AS string) AS binary)) % 7 != 2")
    return scored.withColumn("held_out", held_out(F.col("doc_id"), 7))
