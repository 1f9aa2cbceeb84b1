"""Approximate nearest neighbours from robust-pruned graphs.

Different vectors are dealt over shards.  Each shard links its vectors in a directed
graph: a greedy search over the vectors linked so far proposes neighbours for the next
ones, and relaxed pruning keeps those that no kept neighbour stands much closer to, so
edges lead in many directions.  Every query then walks every shard's graph with a beam.
A task holds one shard and one batch of queries at a time.

Copies share one place in the graph.  Of their ids only the ``k + 1`` smallest can be
among the ``k`` nearest of any query, as ties go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.tables import read_table, settled

#: Vectors of one graph: a task's memory and work follow it.
SHARD_ROWS = 4096
DEGREE = 24
BUILD_WIDTH, SEARCH_WIDTH = 40, 128
#: A neighbour goes if a kept one is this much closer to it than the vector itself is.
RELAXED = 1.2
STARTS = 16
STEP = 4  # vectors of the beam whose links are followed at once
BATCH = 256


def squared_distances(points: np.ndarray, at: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """From each target to its own row of points; numbers past the end are infinitely far."""
    gap = points[np.minimum(at, len(points) - 1)] - targets[:, None, :]
    return np.where(at < len(points), np.einsum("qcd,qcd->qc", gap, gap), np.inf)


def beam_search(points: np.ndarray, links: np.ndarray, targets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``width`` nearest points found per target, their squared distances, and the points on the way.

    ``links`` has one row of neighbours per point and a last one for "none", whose
    number is that of the row.
    """
    none, rows = len(links) - 1, np.arange(len(targets))[:, None]
    seen = np.zeros((len(targets), none + 1), bool)
    ids = np.broadcast_to(np.arange(min(STARTS, len(points))), (len(targets), min(STARTS, len(points)))).copy()
    seen[rows, ids], seen[:, none] = True, True
    far, waiting, way = squared_distances(points, ids, targets), np.ones(ids.shape, bool), []
    while waiting.any():
        best = np.argsort(np.where(waiting, far, np.inf), axis=1)[:, :STEP]
        taken = np.where(waiting[rows, best], ids[rows, best], none)
        waiting[rows, best] = False
        way.append(taken)
        found = links[taken].reshape(len(targets), -1)
        found = np.sort(np.where(seen[rows, found], none, found), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = none
        found = found[:, : max(1, int((found < none).sum(axis=1).max()))]
        seen[rows, found] = True
        ids, far = np.hstack([ids, found]), np.hstack([far, squared_distances(points, found, targets)])
        waiting = np.hstack([waiting, found < none])
        if ids.shape[1] > width:
            keep = np.argpartition(far, width - 1, axis=1)[:, :width]
            ids, far, waiting = ids[rows, keep], far[rows, keep], waiting[rows, keep]
    return ids, far, np.hstack(way)


def pruned(points: np.ndarray, own: np.ndarray, choice: np.ndarray, none: int) -> np.ndarray:
    """Up to ``DEGREE`` neighbours for each of the points ``own`` out of its row of ``choice``."""
    far = np.where(choice == own[:, None], np.inf, squared_distances(points, choice, points[own]))
    order, rows = np.argsort(far, axis=1), np.arange(len(own))
    choice, far = np.take_along_axis(choice, order, 1), np.take_along_axis(far, order, 1)
    near = points[np.minimum(choice, len(points) - 1)]
    lengths = np.einsum("bcd,bcd->bc", near, near)
    between = lengths[:, :, None] + lengths[:, None, :] - 2 * (near @ near.transpose(0, 2, 1))
    open_, kept = np.isfinite(far), np.full((len(own), DEGREE), none)
    for slot in range(DEGREE):
        first = open_.argmax(axis=1)
        any_ = open_[rows, first]
        if not any_.any():
            break
        kept[any_, slot] = choice[rows, first][any_]
        open_ &= RELAXED**2 * between[rows, first] > far
        open_[rows, first] = False
    return kept


def _link_back(points: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Give the neighbours of the ``new`` points links to them; who has too many is pruned."""
    none = len(links) - 1
    source, target = np.repeat(new, DEGREE), links[new].ravel()
    order = np.argsort(target, kind="stable")
    source, target = source[order][target[order] < none], target[order][target[order] < none]
    targets, first, counts = np.unique(target, return_index=True, return_counts=True)
    for size in np.unique(np.int64(1) << np.ceil(np.log2(counts)).astype(np.int64)):  # alike many at a time
        some = np.flatnonzero((counts <= size) & (counts > size // 2))
        for part in np.split(some, range(BATCH, len(some), BATCH)):
            place = np.arange(size)
            more = np.where(place < counts[part, None], source[np.minimum(first[part, None] + place, len(source) - 1)], none)
            choice = np.sort(np.hstack([links[targets[part]], more]), axis=1)
            full = choice[:, DEGREE] < none if choice.shape[1] > DEGREE else np.zeros(len(part), bool)
            links[targets[part[~full]]] = choice[~full, :DEGREE]
            if full.any():
                links[targets[part[full]]] = pruned(points, targets[part[full]], choice[full], none)


def linked(points: np.ndarray) -> np.ndarray:
    """The graph of a shard: a row of neighbours per point, and one for "none"."""
    none = len(points)
    links = np.full((none + 1, DEGREE), none)
    done = min(none, 64)
    everyone = np.broadcast_to(np.arange(done), (done, done))
    links[:done] = pruned(points, np.arange(done), everyone, none)
    while done < none:
        new = np.arange(done, min(none, done + min(done, BATCH)))
        ids, _, way = beam_search(points[:done], np.vstack([links[:done], np.full((1, DEGREE), done)]).clip(max=done), points[new], BUILD_WIDTH)
        choice = np.hstack([ids, way])
        links[new] = pruned(points, new, np.where(choice < done, choice, none), none)
        _link_back(points, links, new)
        done = new[-1] + 1
    return links


def _vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _same_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slices of sorted rows that are of one shard, of one dimension, and all points or all queries."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("shard", "dims", "asks")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if stop > start:
                yield tuple(keys[:, start]), batch.slice(start, stop - start)


def _search_shards(k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, graph = None, [], None
        for (number, dims, asks), rows in _same_shard(batches):
            if (number, dims) != shard:
                shard, parts, graph = (number, dims), [], None
            if not asks:
                parts.append(rows)
                continue
            if not parts:
                continue
            if graph is None:
                table = pa.Table.from_batches(parts)
                exact = _vectors(table)
                scale = np.abs(exact).max()
                points = (exact / scale).astype(np.float32)
                graph = linked(points)
            for start in range(0, rows.num_rows, BATCH):
                part = rows.slice(start, BATCH)
                asked = _vectors(part)
                ids, _, _ = beam_search(points, graph, (asked / scale).astype(np.float32), max(SEARCH_WIDTH, 2 * k))
                real = ids < len(points)
                gap = exact[np.where(real, ids, 0)] - asked[:, None, :]
                far = np.where(real, np.sqrt((gap * gap).sum(axis=2)), np.inf)
                last = np.partition(far, min(k, far.shape[1] - 1), axis=1)[:, min(k, far.shape[1] - 1)]
                query, hit = np.nonzero(real & (far <= last[:, None]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("ids").flatten().take(pa.array(query)),
                        pa.array(far[query, hit]),
                        table.column("ids").combine_chunks().take(pa.array(ids[query, hit])),
                    ],
                    names=["query", "score", "ids"],
                )

    return search


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: some component differs from 0, and all are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(rows: DataFrame, queries: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank`` from 1, the id and ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller
    id.  A query is not its own neighbour: rows of its id are left out.  Rows without an id or
    a usable vector take no part, and vectors meet only those of their own length.  An id
    with several vectors counts with its nearest one.
    """

    def placed(table: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return table.select(F.col(id_col).alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))

    by_vector = Window.partitionBy("vector").orderBy("id")
    least = placed(rows).withColumn("place", F.dense_rank().over(by_vector)).where(F.col("place") <= k + 1)
    points = settled(least.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")))
    shards = max(1, math.ceil(points.count() / shard_rows))
    dims = F.size("vector").alias("dims")
    held = points.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), dims, F.lit(0).alias("asks"), "ids", "vector")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asked = placed(queries).select(every, dims, F.lit(1).alias("asks"), F.array("id").alias("ids"), "vector")
    dealt = held.unionByName(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "dims", "asks", F.xxhash64("ids"))
    id_type = rows.schema[id_col].dataType.simpleString()
    found = dealt.mapInArrow(_search_shards(k), f"query {id_type}, score double, ids array<{id_type}>")
    pairs = found.select("query", "score", F.explode("ids").alias("id")).where("query != id")
    best = pairs.groupBy("query", "id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query").orderBy("score", "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, out of all."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))
