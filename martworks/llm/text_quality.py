"""Quality rules for documents, with repetition measured on suffix arrays.

The words of each text are put in suffix order by prefix doubling, which sorts again
only suffixes that still tie.  The longest common prefixes of neighbours then give,
for every place, the longest word sequence that stands elsewhere in the text too;
these are its maximal repeated substrings.  The union of their spans and the longest
of them decide whether a text repeats itself too much.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_table
from martworks.llm.word_hashes import Words, blocks, hash_words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class RepetitionLimits:
    """A text goes if repeats of ``repeat_words`` or more cover too much of it or one is too long."""

    repeat_words: int = 6
    covered_share: float = 0.4
    longest_share: float = 0.3


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, the length of the longest run from it that also starts elsewhere in its text."""
    total = len(words.hashes)
    if total < 2:
        return np.zeros(total, np.int64)
    stop = np.repeat(words.offsets[1:], words.counts)
    order = np.lexsort((words.hashes, words.owners))
    new = np.ones(total, bool)
    new[1:] = (np.diff(words.hashes[order]) != 0) | (np.diff(words.owners[order]) != 0)
    rank = np.empty(total, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(total), 0))
    levels, width = [rank], 1
    while True:
        sizes = np.bincount(rank, minlength=total)
        open_ = np.flatnonzero(sizes[rank] > 1)
        if not len(open_):
            break
        after = np.where(open_ + width < stop[open_], rank[np.minimum(open_ + width, total - 1)] + 1, 0)
        key = rank[open_] * (total + 1) + after
        moved = np.argsort(key)
        key, at = key[moved], open_[moved]
        group = rank[at]
        first = np.searchsorted(group, group)
        place = group + np.arange(len(at)) - first
        fresh = np.ones(len(at), bool)
        fresh[1:] = key[1:] != key[:-1]
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(fresh, place, 0))
        levels.append(rank)
        width *= 2
    suffixes = np.argsort(rank)
    left, right = suffixes[:-1], suffixes[1:]
    shared = np.zeros(total - 1, np.int64)
    alive = np.flatnonzero(levels[0][left] == levels[0][right])
    for level in range(len(levels) - 1, -1, -1):
        names = np.append(levels[level], -1)
        a, b = left[alive] + shared[alive], right[alive] + shared[alive]
        same = (names[np.minimum(a, total)] == names[np.minimum(b, total)]) & (a < total) & (b < total)
        shared[alive[same]] += 1 << level
    longest = np.zeros(total, np.int64)
    longest[left] = shared
    longest[right] = np.maximum(longest[right], shared)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Marks the words inside any repeat of at least ``least`` words."""
    at = np.flatnonzero(longest >= least)
    steps = np.bincount(at, minlength=len(longest) + 1) - np.bincount(at + longest[at], minlength=len(longest) + 1)
    return np.cumsum(steps)[:-1] > 0


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds."""
    totals = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return totals[bounds[1:]] - totals[bounds[:-1]]


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def _measure(limits: RepetitionLimits):
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = hash_words(block.column("text"), fold_case=False)
            longest = longest_repeats(words)
            counts = words.counts
            points = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)))
            chars = points[words.ends] - points[words.starts]
            word_chars = _sums(chars, words.offsets)
            repeat_words = _sums(covered(longest, 3), words.offsets)
            repeat_chars = _sums(chars * covered(longest, limits.repeat_words), words.offsets)
            top = np.zeros(block.num_rows, np.int64)
            full = counts > 0
            if full.any():
                top[full] = np.maximum.reduceat(longest, words.offsets[:-1][full])
            raw = words.data.tobytes()
            lines = [repeated_lines(raw[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]
            failed = (counts < 50) | (100 * repeat_words > 50 * counts)
            share = repeat_chars / np.maximum(word_chars, 1)
            passed = (share <= limits.covered_share) & (top <= np.maximum(limits.repeat_words, limits.longest_share * counts))
            columns = {
                "n_words": counts, "word_chars": word_chars, "n_symbols": _sums(SYMBOLS[words.data], words.bounds),
                "n_dup_lines": np.array(lines, np.int64), "n_repeat_words": repeat_words, "base_failed": failed,
                "kept": passed & ~failed, "repeat_share": share, "longest_repeat": top,
            }
            others = [n for n in block.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(n) for n in others), *map(pa.array, columns.values())], names=[*others, *columns]
            )

    return measure


def quality_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row per row of ``docs`` with its measures and the verdict ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and those where three-word
    windows found twice cover more than half of the words; ``kept`` also needs
    ``repeat_share`` and ``longest_repeat`` within the limits.  A NULL text has no
    words and fails.  Rows are judged one by one, so repeated rows get equal results.
    """
    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(
        _measure(limits),
        f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, repeat_share double, longest_repeat long",
    )


def run_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document of a corpus against the quality rules."""
    return quality_report(read_table(spark, folder, "documents"))
