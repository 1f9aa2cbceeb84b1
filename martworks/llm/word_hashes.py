"""Words of Arrow string columns as numpy arrays of 64-bit hashes.

Text columns are cut into words and hashed for a whole batch at once, on the
bytes Arrow already holds, so no Python string is built per word.  Words are the
runs of bytes outside the ASCII white space ``\\x20 \\x09-\\x0D``; A-Z count as
a-z unless told otherwise.  Equal words always get equal hashes, on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of consecutive texts; ``offsets[i]:offsets[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray  # first byte of each text in ``data``, and the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the position of its text in the batch."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one mapping."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _letters(fold_case: bool) -> np.ndarray:
    """A random value per byte; if cases are folded, A-Z share those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    both = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False
#: Letters, digits and non-ASCII bytes only.
PLAIN = np.array([x > 127 or chr(x).isalnum() for x in range(256)])


def hash_words(column: pa.Array, inside_word: np.ndarray = SPACED, fold_case: bool = True) -> Words:
    """All words of a string column: its longest runs of the bytes marked in ``inside_word``."""
    data, bounds = text_bytes(column)
    inside = inside_word[data]
    size = len(data)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    firsts, lasts = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0] - 1
    opens[firsts] = inside[firsts]
    closes[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if size:
        power, inverse = _powers(1 << max(16, int(size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_letters(fold_case)[data] * power[:size], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data, bounds)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``BLOCK_BYTES`` of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        totals, start = np.cumsum(lengths.astype(np.int64)), 0
        while start < batch.num_rows:
            before = totals[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(totals, before + BLOCK_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` consecutive words of each text, and their offsets.

    A text of fewer words, but at least one, has its whole sequence as its only
    run.  Repeats within a text are kept.
    """
    counts = words.counts
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    first = np.repeat(words.offsets[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(np.uint64)
    for step in range(size):
        more = step < length
        at = np.minimum(first + step, max(len(words.hashes) - 1, 0))
        out = np.where(more, mixed(out * _BASE + words.hashes[at]) if len(at) else out, out)
    return out, offsets
