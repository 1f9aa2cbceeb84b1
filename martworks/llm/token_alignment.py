"""Alignment of two tokenizers' tokens, text by text.

Both split the same bytes.  Each tokenizer's running byte ends become a dictionary from
end to token index; the ends that both dictionaries hold cut the two token lists into
groups that cover the same bytes.  All pairs of a group are linked, and a pair's weight is
the number of documents that hold it linked.

Neither vocabulary has a token that goes on after a space, so both tokenizers split
each word with the spaces before it as they split it in its text.  Documents are worked
on in blocks, and a block aligns each of its different words once.  It sends each of its different pairs once to
be counted, however often its texts hold it, and gets back one count for each.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martworks.llm.ngram_scores import pack, unpack
from martworks.llm.tables import read_table, settled
from martworks.llm.word_hashes import blocks

#: A group with more links is counted by its different tokens first.
LARGE_GROUP = 4096
WORDS_AT_ONCE = 1024
_BITS = 32

Encoder = Callable[[list[str]], list[list[int]]]


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def byte_level(definition: bytes) -> tuple[Encoder, list[bytes]]:
    """Encoder and token bytes of a byte-level tokenizer, which gets each text after a space."""
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True
    letters = byte_letters()
    table = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        table[number] = bytes(letters[c] for c in token)

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)]

    return encode, table


def pieces(model: bytes) -> tuple[Encoder, list[bytes]]:
    """Encoder and token bytes of a sentence-piece tokenizer, which puts a space first by itself."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)

    def content(number: int) -> bytes:
        piece = tokenizer.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if tokenizer.is_byte(number) else piece.replace("▁", " ").encode()

    return lambda texts: tokenizer.encode(texts, num_threads=1), [content(k) for k in range(tokenizer.get_piece_size())]


def common_cuts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes at which both lists of token lengths have an end, and the numbers of tokens up to there."""
    at_left = dict(zip(np.cumsum(left).tolist(), range(1, len(left) + 1)))
    at_right = dict(zip(np.cumsum(right).tolist(), range(1, len(right) + 1)))
    ends = sorted(at_left.keys() & at_right.keys())
    return np.array(ends, np.int64), *(np.array([at[e] for e in ends], np.int64) for at in (at_left, at_right))


def linked_pairs(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """All links of all groups, by owner: ``owner``, ``pair`` and ``times``; a pair can come several times."""
    starts_a, starts_b = np.concatenate(([0], cuts_a[:-1])), np.concatenate(([0], cuts_b[:-1]))
    n_a, n_b = cuts_a - starts_a, cuts_b - starts_b
    small = n_a * n_b <= LARGE_GROUP
    sizes = (n_a * n_b)[small]
    group, place = _spread(np.flatnonzero(small), sizes)
    pair = (a[starts_a[group] + place // n_b[group]] << _BITS) | b[starts_b[group] + place % n_b[group]]
    found = [(owners[group], pair, np.ones(len(group), np.int64))]
    for g in np.flatnonzero(~small):
        ids_a, times_a = np.unique(a[starts_a[g] : cuts_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[starts_b[g] : cuts_b[g]], return_counts=True)
        pair = ((ids_a << _BITS)[:, None] | ids_b).ravel()
        found.append((np.full(len(pair), owners[g]), pair, np.outer(times_a, times_b).ravel()))
    owner, pair, times = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(owner, kind="stable")
    return owner[order], pair[order], times[order]


def _spread(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value as often as its size says, and the numbers from 0 within each run."""
    return np.repeat(values, sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys once, in order, with the sum of their times."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(times, first) if len(first) else times


def _written(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> list[str]:
    """Each group as text, such as ``a1,a2|b1``."""
    a, b, ends_a, ends_b = list(map(str, a.tolist())), list(map(str, b.tolist())), cuts_a.tolist(), cuts_b.tolist()
    return [
        f"{a[i]}|{b[j]}" if k == i + 1 and m == j + 1 else f"{','.join(a[i:k])}|{','.join(b[j:m])}"
        for i, k, j, m in zip([0, *ends_a], ends_a, [0, *ends_b], ends_b)
    ]


def chunk_starts(words: list[str]) -> list[int]:
    """Where the runs of words start that are encoded as one text.

    A word with white space at its end was the last of its text, so it ends its run: the
    spaces of a next word would join its own, and both would be split otherwise than in their texts.
    """
    starts: list[int] = []
    for at, before in enumerate(["", *words[:-1]] if words else []):
        if not starts or at - starts[-1] == WORDS_AT_ONCE or before[-1:].isspace():
            starts.append(at)
    return starts


class Words:
    """The different words of a block, each with the groups of its tokens."""

    def __init__(self, words: list[str], left: tuple[Encoder, list[bytes]], right: tuple[Encoder, list[bytes]]):
        self.exact = np.ones(len(words), bool)
        ids_a, ids_b = [], []
        starts = chunk_starts(words)
        chunks = [words[i:k] for i, k in zip(starts, [*starts[1:], len(words)])]
        for start, chunk, both in zip(starts, chunks, _encoded(["".join(c) for c in chunks], left, right)):
            pairs = [both] if both else _encoded(chunk, left, right)
            for at, pair in enumerate(pairs, start):
                if pair:
                    ids_a += pair[0]
                    ids_b += pair[1]
                else:
                    self.exact[at] = False
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        size_a, size_b = (np.array([len(x) for x in table], np.int64) for _, table in (left, right))
        ends, cuts_a, cuts_b = common_cuts(size_a[a], size_b[b])
        stops = np.searchsorted(ends, np.cumsum(np.array([len(w.encode()) for w in words], np.int64) * self.exact), side="right")
        groups, bounds = _written(a, b, cuts_a, cuts_b), stops.tolist()
        self.written = [";".join(groups[i:k]) for i, k in zip([0, *bounds], bounds)]
        totals = np.stack([np.concatenate(([0], c))[stops] for c in (cuts_a, cuts_b, np.arange(1, len(ends) + 1))])
        self.counts = np.diff(totals, axis=1, prepend=0)
        owner, pair, self.times = linked_pairs(a, b, cuts_a, cuts_b, np.repeat(np.arange(len(words)), self.counts[2]))
        self.sizes = np.bincount(owner, minlength=len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pairs, self.places = np.unique(pair, return_inverse=True)


def _encoded(texts: list[str], left: tuple[Encoder, list[bytes]], right: tuple[Encoder, list[bytes]]) -> list[tuple | None]:
    """Both token lists of each text, or None where one doesn't give the text back; each text starts with a space."""
    (encode_a, bytes_a), (encode_b, bytes_b) = left, right
    bare, out = [t[1:] for t in texts], []  # both encoders put a space first
    for text, a, b in zip(texts, encode_a(bare), encode_b(bare)):
        full = text.encode()
        out.append((a, b) if b"".join([bytes_a[k] for k in a]) == full == b"".join([bytes_b[k] for k in b]) else None)
    return out


def word_splitter(*tables: list[bytes]) -> Callable[[str], list[str]]:
    """Splits a text before the spaces that end a word, or not at all if some token would be cut."""
    if any(re.search(r"\S ", token.decode(errors="replace")) for table in tables for token in table):
        return lambda text: [text]
    # A last single space stays with its word: without a letter after it, it would be lost.
    return re.compile(r"(?<=\S)(?= )(?! \Z)").split


def _align(left: bytes, right: bytes):
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        coders = byte_level(left), pieces(right)
        split = word_splitter(coders[0][1], coders[1][1])
        for number, rows in enumerate(blocks(batches)):
            numbers: dict[str, int] = {}
            texts = [[numbers.setdefault(w, len(numbers)) for w in split(f" {t}")] if t else [] for t in rows.column("text").to_pylist()]
            words = Words(list(numbers), *coders)
            exact = [all(words.exact[t].tolist()) if t else False for t in texts]
            texts = [t if ok else [] for t, ok in zip(texts, exact)]
            digests = [hashlib.sha256(";".join([words.written[w] for w in t]).encode()).hexdigest() if t else "" for t in texts]
            owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            word = np.array([w for t in texts for w in t], np.int64)
            sums = [np.bincount(owner, weights=c[word], minlength=len(texts)).astype(np.int64) for c in words.counts]
            keys, repeats = np.unique(owner * max(len(numbers), 1) + word, return_counts=True)
            owner, word = np.divmod(keys, max(len(numbers), 1))
            at, place = _spread(np.arange(len(word)), words.sizes[word])
            place += words.starts[word[at]]
            keys, times = _summed(owner[at] * max(len(words.pairs), 1) + words.places[place], repeats[at] * words.times[place])
            owner, place = np.divmod(keys, max(len(words.pairs), 1))
            links = np.bincount(owner, weights=times, minlength=len(texts)).astype(np.int64)
            names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
            docs = pa.StructArray.from_arrays([rows.column("id"), *map(pa.array, (*sums, links)), pa.array(digests, pa.string())], names=names)

            def listed(values: pa.Array) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([(TaskContext.get().partitionId() << 32) + number]),
                    listed(docs),
                    pa.array([pack(owner.astype(np.uint32), place.astype(np.uint32), times.astype(np.uint32))]),
                    listed(pa.array(words.pairs)),
                    listed(pa.array(np.bincount(place, minlength=len(words.pairs)))),
                ],
                names=["block", "docs", "links", "pairs", "held"],
            )

    return align


def _weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Back to one row per document, with the sums over its links."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            docs, counts = row.column("docs").flatten(), row.column("counts").flatten()
            owner, place, times = unpack(row.column("links")[0].as_py(), "u4", "u4", "u4")
            order = counts.field("at").to_numpy()
            count, best = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
            count[order], best[order] = counts.field("documents").to_numpy(), counts.field("best").to_numpy()
            sums = []
            for value in (best, count):
                total = np.zeros(len(docs), np.int64)
                np.add.at(total, owner, times * value[place])
                sums.append(pa.array(total))
            names = [f.name for f in docs.type]
            yield pa.RecordBatch.from_arrays([*(docs.field(n) for n in names), *sums], names=[*names, "n_best", "count_sum"])


def align_tokens(docs: DataFrame, left: str, right: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: how the tokens of two tokenizers cover its text.

    ``left`` is the file of a byte-level tokenizer, ``right`` that of a sentence-piece
    model; Spark's driver reads them and sends them to the tasks.  ``n_a`` and ``n_b`` are the numbers of
    tokens, ``n_groups`` and ``n_links`` those of groups and linked token pairs.
    ``count_sum`` adds up the weights of all links, and ``n_best`` counts the links no other of whose
    left token weighs more.  A text that is NULL, empty or not given back exactly by
    both tokenizers has no tokens: zeros and an empty ``groups_sha256``.
    """
    with open(left, "rb") as a, open(right, "rb") as b:
        align = _align(a.read(), b.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    own = f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = settled(texts.mapInArrow(align, f"block long, docs array<struct<{own}>>, links binary, pairs array<bigint>, held array<bigint>"))
    pairs = aligned.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("at", "found")).select("block", "at", "found.*")
    weights = pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("held").alias("documents")).withColumn("a", F.shiftright("pair", _BITS))
    most = weights.groupBy("a").agg(F.max("documents").alias("most"))
    rated = weights.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))
    counts = pairs.join(rated, F.col("pairs") == F.col("pair")).groupBy("block").agg(F.collect_list(F.struct("at", "documents", "best")).alias("counts"))
    joined = aligned.select("block", "docs", "links").join(counts, "block", "left")
    full = joined.select("docs", "links", F.coalesce("counts", F.array().cast("array<struct<at:int,documents:bigint,best:int>>")).alias("counts"))
    out = full.mapInArrow(_weigh, f"{own}, n_best long, count_sum long")
    return out.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a sentence-piece tokenizer over the documents of a corpus."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents")
    return align_tokens(docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
