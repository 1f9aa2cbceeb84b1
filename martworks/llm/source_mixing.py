"""Mixing corpus sources to target weights by pivotal rounding.

Every document of a source should appear ``target / size`` times.  The whole part of
that is certain; the fractional part is rounded by the pivotal method: of two
documents at a time, one hands words to the other at random, until the fraction of one
is 0 or 1.  The source's words stay put, however different the documents are in length.
Long documents tend to be left open, so the last one of a block is drawn and shorter
ones take the difference, which leaves a short one open.
Blocks of documents are rounded in parallel and each leaves one open fraction; these
meet in the next level of a reduction tree until every source has one, and only that can miss the target.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import free_name, read_table, settled

BLOCK = 4096
MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: Sequence[int], weights: Sequence[float], max_copies: int = MAX_COPIES) -> list[float]:
    """Share the sum of all sizes by weight; what a source's limit leaves over is shared again among the rest."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[k] for k in free)
        full = {k for k in free if weights[k] * unit > max_copies * sizes[k]}
        for k in full or free:
            targets[k] = float(max_copies * sizes[k]) if full else weights[k] * unit
        if not full:
            break
        left -= sum(targets[k] for k in full)
        free -= full
    return targets


def _settle(first: float, second: float, sizes: tuple[int, int], draw: float) -> tuple[float, float]:
    """One pivotal step: both keep their expected value and the sum of their words, and one becomes 0 or 1."""
    gain = min(sizes[0] * (1 - first), sizes[1] * second)
    loss = min(sizes[0] * first, sizes[1] * (1 - second))
    words = gain if draw * (gain + loss) < loss else -loss
    # Rounding takes off what floating point leaves beside 0 and 1.
    return round(first + words / sizes[0], 9), round(second - words / sizes[1], 9)


def _hand_down(part: np.ndarray, size: np.ndarray, at: int, draw: float) -> None:
    """Draw the open fraction of ``at``; shorter texts, given from long to short, enter or leave to keep the words.

    The last of them becomes the open one.  Where neither outcome can be made up for, ``at`` stays open.
    """
    for value in (1.0, 0.0) if draw < part[at] else (0.0, 1.0):
        left = size[at] * abs(value - part[at])
        able = np.flatnonzero((part == value) & (size > 0) & (size < size[at]))
        if size[able].sum() <= left:
            continue
        part[at] = value
        for k in able:
            if size[k] <= left:
                part[k], left = 1 - value, left - size[k]
        last = able[part[able] == value][-1]
        part[last] = round(abs(value - left / size[last]), 9)
        return


def _round_block(key: tuple, table: pa.Table) -> pa.Table:
    """Round the fractions of one block, from long to short documents; the last open one stays."""
    table = table.sort_by([("size", "descending"), ("tie", "ascending")])
    size, part = table.column("size").to_numpy(), table.column("part").to_numpy().copy()
    seed = zlib.crc32(repr([k.as_py() for k in key]).encode() + np.sort(table.column("tie").to_numpy()).tobytes())
    draws = np.random.default_rng(seed).random(len(part) + 1)
    part = np.where(size > 0, part, draws[:-1] < part)  # texts without words have none to hand over
    open_ = -1
    for at in np.flatnonzero((part > 0) & (part < 1)):
        if open_ >= 0:
            part[open_], part[at] = _settle(part[open_], part[at], (size[open_], size[at]), draws[at])
            if not 0 < part[at] < 1:
                at = open_ if 0 < part[open_] < 1 else -1
        open_ = at
    if open_ >= 0:
        _hand_down(part, size, open_, draws[-1])
    return table.set_column(table.schema.get_field_index("part"), "part", pa.array(part))


def plan_mix(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = WEIGHTS,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """One row per row of ``docs``: id, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken``.

    Sources in code-point order, NULL last, take ``weights`` in turn.  Their targets
    share out the words of the whole corpus, at most ``max_copies`` times their own.
    Draws depend on the rows alone, so equal input gives equal output.  NULL texts
    have size 0.  Rows that repeat an id are drawn one by one.
    """
    size: Column = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    rows = settled(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")))
    # One row per source; a mix names its sources, so they are few.
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    own = [weights[k % len(weights)] for k in range(len(totals))]
    targets = source_targets([r["size"] for r in totals], own, max_copies)
    goals = docs.sparkSession.createDataFrame(
        [(r["source"], r["size"], t, t / r["size"] if r["size"] else 0.0, math.ceil(r["n"] / BLOCK)) for r, t in zip(totals, targets)],
        "goal_source string, source_size long, target double, ratio double, blocks int",
    )
    placed = rows.join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("goal_source"))).select(
        "id", "source", "size", "source_size", "target",
        F.floor("ratio").cast("long").alias("whole"), (F.col("ratio") - F.floor("ratio")).alias("part"),
        F.xxhash64("id", "size").alias("tie"), F.col("blocks"),
    )
    done, blocks = [], max([1, *(math.ceil(r["n"] / BLOCK) for r in totals)])
    open_ = placed.withColumn("block", F.pmod("tie", "blocks")).drop("blocks")
    while True:
        rounded = settled(open_.groupBy("source", "block").applyInArrow(_round_block, open_.schema))
        still = (F.col("part") > 0) & (F.col("part") < 1)
        if blocks == 1:
            last = F.pmod(F.xxhash64("tie", F.lit("last")), F.lit(1 << 30)) / (1 << 30) < F.col("part")
            done.append(rounded.withColumn("part", last.cast("double")))
            break
        done.append(rounded.where(~still))
        open_ = rounded.where(still).withColumn("block", F.floor(F.col("block") / BLOCK))
        blocks = math.ceil(blocks / BLOCK)
    plan = done[0]
    for more in done[1:]:
        plan = plan.union(more)
    copies = F.col("whole") + F.col("part").cast("long")
    return plan.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; all rows of an id follow its largest count.

    ``copy`` numbers the repeats from 1; it is named ``_copy`` where ``docs`` has a column ``copy``.
    """
    planned = plan_mix(docs, id_col=id_col, **options).select(F.col(id_col).alias("planned"), F.col("copies").alias("times"))
    most = planned.groupBy("planned").agg(F.max("times").alias("times")).where("times > 0")
    taken = docs.select(F.struct("*").alias("row")).join(most, F.col("row")[id_col].eqNullSafe(F.col("planned")))
    repeated = taken.select("row", F.explode(F.expr("sequence(1L, times)")).alias("copy"))
    return repeated.select("row.*", F.col("copy").alias(free_name(docs, "copy")))


def run_plan_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how often each document of a corpus enters the training mix."""
    return plan_mix(read_table(spark, folder, "documents"))
