"""The prefix tree of conversations: what they share from the start, and what that saves.

Every conversation is a sequence of turns. All are sorted by the digests of their
turns, so those that share a prefix lie next to each other, and how much neighbours have
in common tells where a prefix begins and ends. A sparse table of range minima over
these lengths lets each prefix search for its first and last conversation on its own.

Spark sorts the conversations over all tasks, and each task works on blocks of them. A
prefix that reaches the edge of a block may go on in the next one. Everything reported
about a prefix is a sum or a minimum over its conversations, so such parts are added up by
a digest of the prefix. A common prefix, or thousands of equal conversations, thus
spread over as many tasks as they need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fundtrace.llm.words import buffers
from fundtrace.session import scratch_table

#: Bytes of the digest of a turn.
TURN = 16
#: Conversation ids in one row while they wait to be hashed.
IDS_A_ROW = 1000

# Prefixes; then rows with `ids` of conversations that end at the prefix `key`, and one row for the `first` and `last` conversation of a task.
FOUND = pa.schema([
    *((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
    ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent", pa.binary()),
    ("task", pa.int64()), ("nth", pa.int64()), ("ids", pa.string()), ("first", pa.binary()), ("sizes", pa.list_(pa.int64())), ("last", pa.binary())])
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
RESULT = ("conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256")
_SQL = ", ".join(f"{f.name} {({pa.int64(): 'long', pa.string(): 'string', pa.binary(): 'binary'}).get(f.type, 'array<long>')}" for f in FOUND)


def _rows(**columns) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in FOUND], schema=FOUND)


def _in_common(a: bytes, b: bytes) -> int:
    """Number of turns that two conversations share from the start."""
    n = min(len(a), len(b)) // TURN
    differ = (np.frombuffer(a, np.uint64, 2 * n) != np.frombuffer(b, np.uint64, 2 * n)).reshape(-1, 2).any(1)
    return int(differ.argmax()) if differ.any() else n


def _keys(path: bytes) -> list[bytes]:
    """A digest of every prefix of a conversation, the empty one first."""
    running = hashlib.blake2b(digest_size=16)
    out = [running.digest()]
    for i in range(0, len(path), TURN):
        running.update(path[i:i + TURN])
        out.append(running.copy().digest())
    return out


class RangeMinima:
    """A sparse table: the minimum of every range whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(last := self.levels[-1]) > (step := 1 << len(self.levels) - 1):
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        out = np.zeros(len(first), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, up: bool) -> np.ndarray:
        """How far one can go from ``start`` over values of at least ``least``: value i joins the places i - 1 and i."""
        at, n = start.copy(), len(self.levels[0])
        for k in range(len(self.levels) - 1, -1, -1):
            to = at + (1 << k if up else -(1 << k))
            some = np.flatnonzero((to >= 0) & (to < n))
            joined = self.levels[k][(at if up else to)[some] + 1] >= least[some]
            at[some[joined]] = to[some[joined]]
        return at


def _shared(halves: np.ndarray, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Turns that each conversation but the first has in common with the one before it."""
    most = np.minimum(n[1:], n[:-1])
    start = np.cumsum(most) - most
    turn = np.arange(most.sum()) - np.repeat(start, most)
    differ = np.flatnonzero((halves[np.repeat(at[:-1], most) + turn] != halves[np.repeat(at[1:], most) + turn]).any(1))
    i = np.searchsorted(differ, start)
    return np.minimum(np.append(differ, most.sum())[i] - start, most)


def _prefixes(batch: pa.RecordBatch, before: bytes | None, task: int, nth: int) -> Iterator[pa.RecordBatch]:
    """All prefixes of a block of sorted conversations; ``before`` is the conversation that precedes them."""
    data, bounds = buffers(batch["path"])
    path, conv, at = data.tobytes(), batch["conv_id"].to_numpy(), bounds[:-1] // TURN
    n, m = np.diff(bounds) // TURN, len(batch)
    first, last = path[:bounds[1]], path[bounds[-2]:]
    shared = np.append(-1 if before is None else _in_common(before, first), _shared(np.frombuffer(path, np.uint64).reshape(-1, 2), at, n))
    minima = RangeMinima(shared)

    # A prefix is listed at its first conversation in the block.
    known = np.append(-1, shared[1:])
    row = np.repeat(np.arange(m), n - known)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(n - known) - n - 1, n - known)
    end = minima.reach(row, depth, True)
    above, below = minima.reach(row, depth - 1, False), minima.reach(row, depth - 1, True)
    convs = end - row + 1

    # Sums over conversations: of bytes, of bytes not shared with the one before, and of those that continue the one before.
    size = np.append(0, np.cumsum(batch["sizes"].flatten().to_numpy()))
    whole = np.append(0, np.cumsum(size[at + n] - size[at]))
    new = np.append(0, np.cumsum(size[at + n] - size[at + np.maximum(shared, 0)]))
    longer = shared == np.append(-2 if before is None else len(before) // TURN, n[:-1])
    continued = np.append(0, np.cumsum(longer))
    higher = np.maximum(depth - 1, 0)
    begun = size[at[row] + n[row]] - size[at[row] + np.maximum(shared[row], higher)] + new[end + 1] - new[row + 1]
    saved = whole[end + 1] - whole[row] - convs * (size[at[row] + higher] - size[at[row]]) - begun
    leaves = convs - (continued[end + 1] - continued[row + 1]) - (longer[row] & (shared[row] >= depth))
    # A conversation starts a new child of the prefix that it shares with the one before.
    branch = np.flatnonzero((n > shared) & (np.arange(m) > 0))
    branch = np.sort(shared[branch] * m + branch)
    children = np.searchsorted(branch, depth * m + end, "right") - np.searchsorted(branch, depth * m + row, "right") + ((shared[row] <= depth) & (depth < n[row]))

    # Conversations that end at a prefix come first among its own.
    new_path = np.append(np.flatnonzero(~((shared == n) & (np.append(-1, n[:-1]) == n))), m)
    stop = np.where(n[row] == depth, new_path[np.searchsorted(new_path, row, "right")], row)
    open_, open_above = (row == 0) | (end == m - 1), (depth > 0) & ((above == 0) | (below == m - 1))
    least = RangeMinima(conv)
    parent = np.where(open_above | (depth == 0), -1, least.of(above, below))
    keys = _keys(first), _keys(last)
    hashes = [None if o else hashlib.sha256(",".join(map(str, conv[a:b].tolist())).encode()).hexdigest() for o, a, b in zip(open_.tolist(), row.tolist(), stop.tolist())]
    yield _rows(conv_id=least.of(row, end), depth=depth, parent_conv_id=pa.array(parent, mask=open_above | (depth == 0)), n_convs=convs, n_children=children,
                n_leaves=leaves, saved_tokens=saved, ends_sha256=hashes,
                key=[keys[a > 0][d] if o else None for o, a, d in zip(open_.tolist(), row.tolist(), depth.tolist())],
                parent=[keys[a > 0][d - 1] if o else None for o, a, d in zip(open_above.tolist(), above.tolist(), depth.tolist())])
    for i in np.flatnonzero(open_ & (stop > row)).tolist():
        ids = [",".join(map(str, conv[a:min(a + IDS_A_ROW, stop[i])].tolist())) for a in range(row[i], stop[i], IDS_A_ROW)]
        yield _rows(key=[keys[int(row[i] > 0)][depth[i]]] * len(ids), task=[task] * len(ids), nth=range(nth + row[i], nth + row[i] + len(ids)), ids=ids)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before, first, task, nth = None, None, TaskContext.get().partitionId(), 0
    for batch in batches:
        if len(batch):
            yield from _prefixes(batch, before, task, nth)
            first = first or [[batch[name][0].as_py()] for name in ("path", "sizes")]
            before, nth = batch["path"][-1].as_py(), nth + len(batch)
    if first:
        yield _rows(task=[task], first=first[0], sizes=first[1], last=[before])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the prefixes at which a task begins, as it couldn't see the conversation before its first."""
    for batch in batches:
        for first, sizes, before in zip(*(batch[name].to_pylist() for name in ("first", "sizes", "before"))):
            n = _in_common(before, first)
            depth = np.arange(n + 1)
            size = np.append(0, np.cumsum(np.array(sizes[:n], np.int64)))
            yield _rows(key=_keys(first[:n * TURN]), depth=depth, n_convs=0 * depth, n_children=-(depth < n).astype(np.int64),
                        n_leaves=0 * depth - (n * TURN == len(before)), saved_tokens=size[n] - size[np.maximum(depth - 1, 0)])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each key, over its rows of ids in order, however many there are."""
    key, running = None, hashlib.sha256()
    for batch in batches:
        done = []
        for k, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
            if k == key:
                running.update(b",")
            else:
                done.append((key, running.hexdigest()))
                key, running = k, hashlib.sha256()
            running.update(ids.encode())
        done = [d for d in done if d[0]]
        yield pa.record_batch([pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.binary(), pa.string()))], names=["key", "ends"])
    if key:
        yield pa.record_batch([pa.array([key], pa.binary()), pa.array([running.hexdigest()])], names=["key", "ends"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns in ``turns(conv_id, turn, role, text)``, the empty one included.

    ``conv_id`` is the smallest conversation that starts with the sequence, ``depth`` its
    number of turns, and ``parent_conv_id`` the ``conv_id`` of the sequence without its last turn.
    ``n_convs`` counts the conversations that start with it, ``n_children`` the sequences one
    turn longer, and ``n_leaves`` those at or below it that none continues. ``saved_tokens`` is
    what storing each text once saves at and below it, in bytes of UTF-8. ``ends_sha256``
    hashes the ascending ids, joined by commas, of the conversations that end with it.

    Turns are ordered by number, null first, and equal numbers by a digest of role and text.
    A null role or text counts as empty, and repeated rows are turns of their own.
    ``conversations(conv_id)`` may name further ones, which have no turns. Rows without a
    ``conv_id`` are left out, other columns are ignored, and an empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    listed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        listed = listed.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = listed.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths, _ = scratch_table(ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes")), "paths")
    # Equal conversations are told apart by id, so that many of them can be split over tasks.
    found, _ = scratch_table(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_blocks, _SQL), "prefixes")

    edges = found.where("first is not null").select("first", "sizes", F.lag("last").over(W.orderBy("task")).alias("before")).where("before is not null")
    ends = found.where("ids is not null").select("key", "task", "nth", "ids").repartition("key").sortWithinPartitions("key", "task", "nth").mapInArrow(_hashed, "key binary, ends string")
    parts = found.where("key is not null and depth is not null").unionByName(edges.mapInArrow(_joined, _SQL))
    whole = parts.groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), *(F.sum(c).alias(c) for c in SUMS))
    whole, _ = scratch_table(whole.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256))).drop("ends"), "common_prefixes")

    inside = found.where("key is null and depth is not null")
    orphans = inside.where("parent is not null").drop("parent_conv_id").select("parent", *(c for c in RESULT if c != "parent_conv_id"))
    orphans = orphans.unionByName(whole.drop("key"))
    parents = whole.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inside.where("parent is null").select(*RESULT).unionByName(orphans.join(parents, "parent", "left").select(*RESULT))
