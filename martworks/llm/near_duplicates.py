"""Near-duplicate documents by MinHash, odd sketches and exact verification.

1. Every text becomes the set of its word shingles.  One pass keeps per document a
   digest of the set, MinHash band keys and an odd sketch: a bitmap in which every
   MinHash sample flips one bit.  Samples that two documents share cancel out in
   the XOR of their sketches, so its population count tells their similarity, most
   precisely where it is high.
2. Documents with equal sets form one class, represented by its smallest id.
3. Each band bucket points its members at one of them, drawn anew per bucket.  Pairs
   whose sketches are clearly too far apart go; the rest join classes into clusters
   that hold every link, without listing the pairs of a bucket.
4. Within a cluster all pairs are compared on their full shingle sets, in blocks of
   bounded size, and each block returns a spanning forest of its links.
5. Connected components of these links give the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.components import connected_components
from martworks.llm.tables import read_table, settled
from martworks.llm.word_hashes import blocks, hash_words, mixed, shingles

BANDS = 32
ROWS = 4
SKETCH_BITS = 512
BLOCK_DOCUMENTS = 1024


def sketch_distance(similarity: float, samples: int = BANDS * ROWS, bits: int = SKETCH_BITS) -> int:
    """Bits in which the odd sketches of two sets of this Jaccard similarity differ, as expected."""
    return math.ceil(bits / 2 * (1 - math.exp(-4 * samples * (1 - similarity) / bits)))


def _signatures(size: int):
    draws = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    factors, shifts = draws[::2] | np.uint32(1), draws[1::2]
    bands = mixed(np.arange(101, 101 + BANDS, dtype=np.uint64))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, offsets = shingles(hash_words(block.column("text")), size)
            owner = np.repeat(np.arange(block.num_rows), np.diff(offsets))
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            first = np.ones(len(hashes), bool)
            first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            hashes, owner = hashes[first], owner[first]
            counts = np.bincount(owner, minlength=block.num_rows)
            full = np.flatnonzero(counts)
            if not len(full):
                digests = np.zeros((2, 0), np.uint64)
                keys, sketches = np.zeros((0, BANDS), np.uint64), np.zeros((0, SKETCH_BITS // 64), np.uint64)
            else:
                at = (np.cumsum(counts) - counts)[full]
                digests = np.stack([np.add.reduceat(mixed(hashes ^ x), at) for x in bands[:2]])
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                lows = np.stack([np.minimum.reduceat(short * f + s, at) for f, s in zip(factors, shifts)], axis=1)
                keys = np.broadcast_to(bands, (len(full), BANDS)).copy()
                for row in range(ROWS):
                    keys = mixed(keys + lows[:, row::ROWS].astype(np.uint64))
                tagged = (lows.astype(np.uint64) << np.uint64(16)) + np.arange(lows.shape[1], dtype=np.uint64)
                flips = (mixed(tagged) % np.uint64(SKETCH_BITS)).astype(np.int64)
                flips += np.arange(len(full))[:, None] * SKETCH_BITS
                parity = np.bincount(flips.ravel(), minlength=len(full) * SKETCH_BITS).astype(np.uint8) & 1
                sketches = np.packbits(parity).view(np.uint64).reshape(len(full), -1)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id"),
                    pa.array(counts.astype(np.int64)),
                    *(_placed(x, full, block.num_rows) for x in digests),
                    _lists(keys, counts > 0),
                    _lists(sketches, counts > 0),
                ],
                names=["id", "n_shingles", "digest", "digest2", "bands", "sketch"],
            )

    return sign


def _placed(values: np.ndarray, at: np.ndarray, size: int) -> pa.Array:
    """64-bit values as a signed column that is NULL elsewhere."""
    out, missing = np.zeros(size, np.int64), np.ones(size, bool)
    out[at], missing[at] = values.view(np.int64), False
    return pa.array(out, mask=missing)


def _lists(rows: np.ndarray, present: np.ndarray) -> pa.Array:
    """Each row of a matrix as a list in the places marked present, empty lists elsewhere."""
    ends = np.cumsum(present * rows.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(np.append(np.int32(0), ends), pa.array(rows.ravel().view(np.int64)))


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Set size, set digest, band keys and odd sketch of every row's text."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _signatures(shingle_words),
        f"id {docs.schema[id_col].dataType.simpleString()}, n_shingles long, digest long, digest2 long, "
        "bands array<long>, sketch array<long>",
    )


def candidate_clusters(classes: DataFrame, similarity: float) -> DataFrame:
    """Clusters ``(node, component)`` of classes ``(id, bands, sketch)`` that hold every likely link."""
    members = classes.select("id", F.explode("bands").alias("bucket"))
    centres = (
        members.groupBy("bucket")
        .agg(F.min(F.struct(F.xxhash64("id", "bucket"), "id")).alias("centre"), F.count("id").alias("n"))
        .where("n > 1")
        .select("bucket", F.col("centre.id").alias("centre"))
    )
    pairs = members.join(centres, "bucket").where("id != centre").select("id", "centre").distinct()
    sketch = classes.select("id", "sketch")
    spread = math.sqrt(similarity * (1 - similarity) / (BANDS * ROWS))
    apart = F.expr("aggregate(zip_with(sketch, other, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
    close = (
        pairs.join(sketch, "id")
        .join(sketch.toDF("centre", "other"), "centre")
        .where(apart <= sketch_distance(similarity - 5 * spread))
    )
    return connected_components(close, "id", "centre")


def _shingle_sets(size: int):
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, offsets = shingles(hash_words(block.column("text")), size)
            lists = [np.unique(x).view(np.int64) for x in np.split(hashes, offsets[1:-1])]
            ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            sets = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(lists)))
            yield pa.RecordBatch.from_arrays(
                [block.column("cluster"), block.column("id"), sets], names=["cluster", "id", "shingles"]
            )

    return build


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of the first set it reaches over links of at least ``percent`` similarity."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    numbers = np.cumsum(uses > 1) - 1
    owner, column = owner[shared], numbers[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(64, (1 << 22) // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        part[owner[lo:hi], column[lo:hi] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    near = 100 * common.astype(np.float64) >= percent * union.astype(np.float64)
    np.fill_diagonal(near, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(near, label[None, :], len(sets)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def _verify(percent: int):
    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
            groups = np.append(0, np.flatnonzero(np.diff(table.column("part").to_numpy())) + 1)
            for start, stop in zip(groups, np.append(groups[1:], table.num_rows)):
                own = table.slice(start, stop - start).combine_chunks()
                sets = own.column("shingles").chunk(0)
                values, ends = sets.flatten().to_numpy(), sets.offsets.to_numpy() - sets.offsets[0].as_py()
                label = _linked(np.split(values, ends[1:-1]), percent)
                ids = own.column("id").chunk(0)
                yield pa.RecordBatch.from_arrays([ids, ids.take(pa.array(label))], names=["id", "near"])

        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part").to_numpy()
            last = int(np.searchsorted(part, part[-1]))
            if last or (waiting and waiting[0].column("part")[0].as_py() != part[0]):
                yield from settle(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from settle(pa.Table.from_batches(waiting))

    return links


def verified_links(docs: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(id, near)`` that span each group of documents ``(id, text)`` alike on their full sets.

    A cluster of more than ``BLOCK_DOCUMENTS`` documents is cut into blocks by a hash
    of the id, and every pair of blocks is compared on its own.
    """
    blocks_in = F.ceil(F.count("node") / BLOCK_DOCUMENTS).cast("int")
    sizes = clusters.groupBy("component").agg(blocks_in.alias("blocks"))
    placed = clusters.join(sizes, "component").select(
        F.col("node").alias("id"), F.struct("component", "blocks").alias("cluster")
    )
    id_type = docs.schema["id"].dataType.simpleString()
    sets = docs.join(placed, "id").mapInArrow(
        _shingle_sets(shingle_words),
        f"cluster struct<component:{id_type},blocks:int>, id {id_type}, shingles array<long>",
    )
    own = F.pmod(F.xxhash64("id"), F.col("cluster.blocks"))
    dealt = sets.select(
        "id", "shingles", "cluster", own.alias("own"), F.explode(F.expr("sequence(0, cluster.blocks - 1)")).alias("other")
    ).select(
        F.xxhash64("cluster.component", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "id", "shingles"
    )
    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(
        _verify(percent), f"id {id_type}, near {id_type}"
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their sets of distinct word
    shingles is at least ``percent`` hundredths; ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the row that has it.  A text of fewer
    words than a shingle has its whole word sequence as its only shingle.  A text
    without words, or NULL, has no shingles and is linked with nothing.  Rows that
    repeat an id are judged each by its own text.  A row with a NULL id belongs to
    the group of its text but never stands for it, unless nothing else does.
    """
    signed = settled(signatures(docs, id_col, text_col, shingle_words))
    classes = signed.where("n_shingles > 0").groupBy("digest", "digest2").agg(F.min("id").alias("id"))
    chosen = classes.where("id IS NOT NULL").select("id", "digest", "digest2")
    sketched = signed.join(chosen, ["id", "digest", "digest2"], "left_semi").dropDuplicates(["id", "digest", "digest2"])
    clusters = candidate_clusters(sketched.select("id", "bands", "sketch"), percent / 100)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    groups = connected_components(verified_links(texts, clusters, shingle_words, percent), "id", "near")
    named = classes.join(groups.toDF("id", "component"), "id", "left").select(
        "digest", "digest2", F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "id")
    return signed.join(named, ["digest", "digest2"], "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), component.isNull()).alias("kept"),
    )


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicate documents of a corpus by their sets of four-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4)
