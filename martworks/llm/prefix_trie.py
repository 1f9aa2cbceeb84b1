"""The trie of conversations that start alike, and what training on it once would save.

Conversations are sorted by their turns and cut into shards of bounded size.  A shard's
trie is written as balanced parentheses, one pair per node.  Blocks of their running
excess find the closing one of each node, which delimits its subtree; the rank of
leaf pairs counts leaves, and running sums give members and savings.

Only the nodes on a shard's first and last path can go on in another shard.  These two
spines keep what hangs below them as sums, and are sorted and merged in the same way
until one shard holds all that are left.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.tables import settled

SHARD_TURNS = 1 << 20
#: A shard of fewer conversations would leave hardly less than it took.
LEAST_ROWS = 64
BLOCK = 32
CODE = 16  # bytes that stand for a turn in a path
SALTS = 16
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
#: What is known of each node on a path besides its place in the trie.
CHARS, ENDED, CONVS, LEAVES, SAVED, CHILDREN, LOW = range(7)
_NO_ID = np.iinfo(np.int64).max
_COLUMNS = {
    "kind": pa.int32(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "parent_code": pa.binary(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "code": pa.binary(),
    "path": pa.binary(), "known": pa.list_(pa.int64()), "ends": pa.string(),
}
_SCHEMA = (
    "kind int, conv_id long, depth long, parent_conv_id long, parent_code binary, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, code binary, path binary, known array<long>, ends string"
)
NODE, SPINE, ENDS = range(3)


class Parentheses:
    """Balanced parentheses; ``True`` opens."""

    def __init__(self, opens: np.ndarray):
        self.rank = np.cumsum(opens)
        self.excess = 2 * self.rank - np.arange(1, len(opens) + 1)
        blocks = -(-len(opens) // BLOCK)
        self.leaves = 1 << max(0, blocks - 1).bit_length()
        padded = np.full(self.leaves * BLOCK, len(opens))
        padded[: len(opens)] = self.excess
        self.lows = np.concatenate([np.zeros(self.leaves, np.int64), padded.reshape(-1, BLOCK).min(axis=1)])
        width = self.leaves
        while width > 1:
            width //= 2
            self.lows[width : 2 * width] = self.lows[2 * width : 4 * width].reshape(-1, 2).min(axis=1)

    def _scan(self, start: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The first place from ``start`` to the end of its block whose excess falls to ``target``, or -1."""
        found, open_, at = np.full(len(start), -1), np.arange(len(start)), start.copy()
        while len(open_):
            inside = at < len(self.excess)
            open_, at = open_[inside], at[inside]
            hit = self.excess[at] <= target[open_]
            found[open_[hit]] = at[hit]
            open_, at = open_[~hit], at[~hit] + 1
            inside = at % BLOCK > 0
            open_, at = open_[inside], at[inside]
        return found

    def find_close(self, opening: np.ndarray) -> np.ndarray:
        """The closing partner of each opening parenthesis."""
        target = self.excess[opening] - 1
        found = np.where((opening + 1) % BLOCK > 0, self._scan(opening + 1, target), -1)
        left = np.flatnonzero(found < 0)
        # From the next block on, the tree of block minima leads to the first that is low enough.
        low, node = target[left], self.leaves + (opening[left] + 1 + BLOCK - 1) // BLOCK
        while (high := self.lows[node] > low).any():
            node = np.where(high, node + 1, node)
            node = np.where(high, node // (node & -node), node)
        while (inner := node < self.leaves).any():
            child = np.where(inner, 2 * node, node)
            node = np.where(inner & (self.lows[child] > low), child + 1, child)
        found[left] = self._scan((node - self.leaves) * BLOCK, low)
        return found


def range_minima(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The smallest value of each non-empty range."""
    out, power = np.empty(len(start), values.dtype), np.log2(stop - start).astype(np.int64)
    for level in range(int(power.max(initial=0)) + 1):
        if level:  # from ranges of half the width to those of this one
            half = 1 << (level - 1)
            values = np.minimum(values[:-half], values[half:])
        some = power == level
        out[some] = np.minimum(values[start[some]], values[stop[some] - (1 << level)])
    return out


def _sums(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values)))
    return total[stop] - total[start]


def _rows(kind: int, size: int, **columns: pa.Array) -> pa.RecordBatch:
    columns["kind"] = pa.array(np.full(size, kind, np.int32))
    return pa.RecordBatch.from_arrays([columns.get(n, pa.nulls(size, t)).cast(t) for n, t in _COLUMNS.items()], names=list(_COLUMNS))


def _prefix_codes(path: bytes) -> list[bytes]:
    """A short name for each node on a path, from the root on."""
    whole = hashlib.md5(usedforsecurity=False)
    out = [whole.digest()]
    for at in range(0, len(path), CODE):
        whole.update(path[at : at + CODE])
        out.append(whole.copy().digest())
    return out


def shard_trie(paths: list[bytes], known: np.ndarray, ids: np.ndarray | None, last: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes, spines, and the ids that end on a spine, of one shard of sorted paths.

    ``known`` holds seven numbers for each node on each path, root first.  ``ids`` are
    those of the conversations, or None if the paths are spines.  The ``last`` shard
    finishes all nodes.
    """
    lengths = np.array([len(p) // CODE + 1 for p in paths])
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    record, here = np.repeat(np.arange(len(paths)), lengths), np.arange(offsets[-1])
    depth = here - offsets[record]
    codes = np.zeros((len(here), 2), np.uint64)
    codes[depth > 0] = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    before = np.maximum(record - 1, 0)
    twin = offsets[before] + np.minimum(depth, lengths[before] - 1)
    same = (record > 0) & (depth < lengths[before]) & (codes == codes[twin]).all(axis=1)
    differs = np.append(np.flatnonzero(~same), len(here))
    shared = np.minimum(differs[np.searchsorted(differs, offsets[:-1])], offsets[1:]) - offsets[:-1]
    new = depth >= shared[record]
    number, nodes = np.cumsum(new) - 1, int(new.sum())
    # A path's shared nodes are the ones last made at their depth.
    by_depth = np.argsort(depth, kind="stable")
    level = depth[by_depth] * (nodes + 1)
    node = np.empty(len(here), np.int64)
    node[by_depth] = np.maximum.accumulate(level + np.where(new, number + 1, 0)[by_depth]) - level - 1

    turns = np.stack([np.append(0, lengths[:-1]) - shared, lengths - shared], axis=1).ravel()
    tree = Parentheses(np.repeat(np.tile([False, True], len(paths)).tolist() + [False], np.append(turns, lengths[-1])))
    opening = np.flatnonzero(np.diff(tree.rank, prepend=0))
    start, stop = np.arange(nodes), tree.rank[tree.find_close(opening)]
    made, own = np.flatnonzero(new), np.zeros((7, nodes), np.int64)
    own[LOW] = _NO_ID
    np.minimum.at(own[LOW], node, known[LOW])
    for k in (ENDED, CONVS, LEAVES, SAVED, CHILDREN):
        np.add.at(own[k], node, known[k])
    own[CHARS] = known[CHARS][made]
    parent = np.where(depth[made] > 0, node[made - 1], -1)
    leaf = (stop == start + 1) & (own[CHILDREN] == 0)

    spine = np.zeros(nodes, bool)
    if not last:
        spine[node[: lengths[0]]] = spine[node[offsets[-2] :]] = True
    n_convs = _sums(own[ENDED] + own[CONVS], start, stop)
    n_leaves = _sums(own[LEAVES] + (leaf & ~spine), start, stop)
    saved = _sums(own[SAVED] + np.where(spine, 0, (n_convs - 1) * own[CHARS]), start, stop)
    children = own[CHILDREN] + np.bincount(parent[1:], minlength=nodes)
    lows = range_minima(own[LOW], start, stop)

    names: dict[int, bytes] = {}
    for at in range(len(paths)) if ids is None else {0, len(paths) - 1}:
        if ids is None or not last:
            names.update(zip(node[offsets[at] : offsets[at + 1]].tolist(), _prefix_codes(paths[at])))

    digests: list[str | None] = [None if ids is None else NO_MEMBERS] * nodes
    if ids is not None:
        ends = node[offsets[1:] - 1]
        first = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
        chunks = []
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(ends)]):
            text = ",".join(map(str, ids[a:b].tolist()))
            if spine[ends[a]]:
                chunks.append((names[int(ends[a])], int(ids[a]), text))
            else:
                digests[ends[a]] = hashlib.sha256(text.encode()).hexdigest()
        if chunks:
            code, low, text = zip(*chunks)
            yield _rows(ENDS, len(chunks), code=pa.array(code), conv_id=pa.array(low), ends=pa.array(text))

    done = np.flatnonzero(~spine)
    above = parent[done]
    inside = (above >= 0) & ~spine[above]
    yield _rows(
        NODE, len(done),
        conv_id=pa.array(lows[done]), depth=pa.array(depth[made][done]), parent_conv_id=pa.array(lows[above], mask=~inside),
        parent_code=pa.array([names[k] if k >= 0 and out else None for k, out in zip(above.tolist(), ~inside)], pa.binary()),
        n_convs=pa.array(n_convs[done]), n_children=pa.array(children[done]), n_leaves=pa.array(n_leaves[done]), saved_tokens=pa.array(saved[done]),
        ends_sha256=pa.array([digests[k] for k in done.tolist()], pa.string()), code=pa.array([names.get(k) for k in done.tolist()], pa.binary()),
    )
    if not last:
        hung = done[spine[above] & (above >= 0)]
        for k, values in ((CONVS, n_convs), (LEAVES, n_leaves), (SAVED, saved), (CHILDREN, np.ones(nodes, np.int64))):
            np.add.at(own[k], parent[hung], values[hung])
        np.minimum.at(own[LOW], parent[hung], lows[hung])
        left, right = node[: lengths[0]], node[offsets[-2] :]
        kept = [(paths[0], own[:, left])]
        if not np.isin(right, left).all():
            other = own[:, right]
            other[CHARS + 1 : LOW, np.isin(right, left)] = 0  # the first spine has them
            kept.append((paths[-1], other))
        yield _rows(SPINE, len(kept), path=pa.array([p for p, _ in kept]), known=pa.array([k.ravel() for _, k in kept]))


def _shards(spines: bool, last: bool, shard_turns: int, least_rows: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows, size = [], 0, 0
        for batch in batches:
            at, ends = 0, np.cumsum([len(p) // CODE + 1 for p in batch.column("path").to_pylist()])
            while at < batch.num_rows:
                room = shard_turns - size + (ends[at - 1] if at else 0)
                stop = batch.num_rows if last else min(batch.num_rows, max(at + 1, at + least_rows - rows, int(np.searchsorted(ends, room, side="right"))))
                held.append(batch.slice(at, stop - at))
                rows, size, at = rows + stop - at, size + int(ends[stop - 1] - (ends[at - 1] if at else 0)), stop
                if not last and size >= shard_turns and rows >= least_rows:
                    yield pa.Table.from_batches(held)
                    held, rows, size = [], 0, 0
        if held:
            yield pa.Table.from_batches(held)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cut(batches):
            paths = table.column("path").to_pylist()
            if spines:
                known = np.hstack([np.array(k, np.int64).reshape(7, -1) for k in table.column("known").to_pylist()])
                yield from shard_trie(paths, known, None, last)
                continue
            lengths = np.array([len(p) // CODE + 1 for p in paths])
            ends, ids = np.cumsum(lengths) - 1, table.column("id").to_numpy()
            known = np.zeros((7, int(lengths.sum())), np.int64)
            inner = np.ones(known.shape[1], bool)
            inner[ends - lengths + 1] = False  # the roots
            known[CHARS, inner] = table.column("chars").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            known[LOW] = _NO_ID
            known[ENDED, ends], known[LOW, ends] = 1, ids
            yield from shard_trie(paths, known, ids, last)

    return build


def _digest_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per node over its sorted pieces, which pass by one after the other."""
    code, whole = None, None
    for batch in batches:
        done = []
        for own, text in zip(batch.column("code").to_pylist(), batch.column("ends").to_pylist()):
            if own == code:
                whole.update(b",")
            else:
                done += [(code, whole.hexdigest())] if whole else []
                code, whole = own, hashlib.sha256()
            whole.update(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["code", "digest"])
    if whole:
        yield pa.RecordBatch.from_arrays([pa.array([code]), pa.array([whole.hexdigest()])], names=["code", "digest"])


def collected_turns(turns: DataFrame, *, conversation_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation id: ``turns``, an array of ``(role, text)`` in order.

    Turns without a number come first, and turns that share one are sorted by role and
    text.  NULL roles and texts count as empty.
    """
    text = [F.coalesce(c, F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
    turn = F.struct(F.col(order_col).alias("turn"), *text)
    rows = turns.groupBy(conversation_col).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return rows.select(conversation_col, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def prefix_trie(conversations: DataFrame, *, conversation_col: str = "conv_id", turns_col: str = "turns", shard_turns: int = SHARD_TURNS, least_rows: int = LEAST_ROWS) -> DataFrame:
    """One row per different sequence of first turns, from the root without turns on.

    Takes one row per conversation with a number as its id and an array of ``(role, text)``; rows
    without an id are left out, and a NULL array has no turns.  A node's members are the
    conversations that start with it: ``n_convs`` counts them, ``conv_id`` is the
    smallest, and ``ends_sha256`` is a hash of the ids, in order, of those that end there.
    ``parent_conv_id`` is the parent's smallest member.  ``saved_tokens`` are the characters
    that members after the first repeat, in all nodes of the subtree.
    """
    bounds = shard_turns, least_rows
    turns = F.coalesce(turns_col, F.array().cast("array<struct<role:string,text:string>>"))

    def code(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text).cast("binary"))

    rows = conversations.where(F.col(conversation_col).isNotNull()).select(
        F.col(conversation_col).cast("long").alias("id"),
        F.unhex(F.array_join(F.transform(turns, code), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.char_length(t["text"]), F.lit(0)).cast("long")).alias("chars"),
    )
    dealt = settled(rows).repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    first = level = settled(dealt.mapInArrow(_shards(False, False, *bounds), _SCHEMA))
    merged, before = None, math.inf
    while True:
        spines = level.where(F.col("kind") == SPINE).select("path", "known")
        turns_left = spines.agg(F.sum(F.size("known") / 7)).first()[0] or 0
        # A few very long conversations shrink no further; they are what one shard must hold anyway.
        last = turns_left <= shard_turns or turns_left > before / 2
        before = turns_left
        dealt = spines.repartition(1) if last else spines.repartitionByRange(math.ceil(turns_left / shard_turns), "path")
        level = settled(dealt.sortWithinPartitions("path").mapInArrow(_shards(True, last, *bounds), _SCHEMA))
        merged = level if merged is None else merged.union(level)
        if last:
            break
    pieces = first.where(F.col("kind") == ENDS).select("code", "conv_id", "ends")
    digests = pieces.repartition("code").sortWithinPartitions("code", "conv_id").mapInArrow(_digest_ends, "code binary, digest string")
    upper = merged.where(F.col("kind") == NODE).drop("ends_sha256").join(digests, "code", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_MEMBERS)))
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = first.where(F.col("kind") == NODE).unionByName(upper, allowMissingColumns=True).select("conv_id", "depth", "parent_conv_id", "parent_code", *counts)
    # Nearly all first turns hang below the root, so its row is found in several places.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    above = merged.where(F.col("kind") == NODE).select(F.col("code").alias("parent_code"), F.col("conv_id").alias("above"), salts)
    hanging = nodes.where("parent_code IS NOT NULL").withColumn("salt", F.pmod(F.hash("conv_id", "depth"), F.lit(SALTS)))
    found = hanging.join(above, ["parent_code", "salt"]).withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", "depth", "parent_conv_id", *counts]
    return nodes.where("parent_code IS NULL").select(columns).union(found.select(columns))
