"""Packing tokenised documents into training sequences of fixed capacity with little padding.

Every document becomes whole pieces of ``capacity`` tokens and one shorter rest.
Only the number of rests of each length matters for packing, so the plan is made on
a histogram of at most ``capacity`` lengths, however many documents there are. Each
sequence starts with the longest rest left. A subset-sum over bit sets then finds
the lengths that fill it closest to capacity (minimum bin slack), and the same
filling is repeated for as long as rests of these lengths last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fundtrace.llm.tokens import WordEncoder
from fundtrace.session import scratch_table

CAPACITY = 4096
#: Id that ends every document.
END_ID = 2


def _fill(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """``(length, number)`` of the rests that fill ``room`` as far as can be."""
    reach, steps, mask, goal = 1, [], (1 << (room + 1)) - 1, 1 << room
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reach & goal:
            take = min(take, left)
            steps.append((reach, length, take))
            reach |= reach << length * take & mask
            left, take = left - take, take * 2
        if reach & goal:
            break
    at, used = reach.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            used[length] = used.get(length, 0) + take
    return list(used.items())


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """``(copies, [(length, number), ...])`` for every distinct filling; uses each counted piece exactly once."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        rest = dict(_fill({n: c for n, c in left.items() if c}, capacity - longest))
        left[longest] += 1
        rest[longest] = rest.get(longest, 0) + 1
        copies = min(left[n] // k for n, k in rest.items())
        plan.append((copies, sorted(rest.items(), reverse=True)))
        for n, k in rest.items():
            left[n] -= copies * k
            if not left[n]:
                del left[n]
    return plan


class _Places:
    """Where the n-th piece of a length goes: arrays by length, cut into runs with the same filling."""

    def __init__(self, plan: list[tuple[int, list[tuple[int, int]]]]):
        runs: dict[int, list[tuple[int, int, int, int]]] = {}
        sequence, taken = 0, {}
        for copies, filling in plan:
            offset = 0
            for length, number in filling:
                runs.setdefault(length, []).append((taken.get(length, 0), number, sequence, offset))
                taken[length] = taken.get(length, 0) + copies * number
                offset += length * number
            sequence += copies
        self.runs = {length: np.array(r, np.int64).T for length, r in runs.items()}

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
        order = np.argsort(length, kind="stable")
        cuts = np.flatnonzero(np.diff(length[order], prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(order)]):
            mine, size = order[a:b], int(length[order[a]])
            first, number, start, at = self.runs[size]
            run = np.searchsorted(first, rank[mine], "right") - 1
            n = rank[mine] - first[run]
            sequence[mine], offset[mine] = start[run] + n // number[run], at[run] + n % number[run] * size
        return sequence, offset


def _pieces(path: str, capacity: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder(path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"], END_ID)):
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), part, seen[len(piece)]))
                    seen[len(piece)] += 1
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 7,
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"])
    return of


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all rows of ``docs(doc_id, text)`` and their places in sequences.

    Returns ``doc_id``; ``start`` and ``length`` of the piece in its document's ids,
    the end id included; ``ids_crc32`` of the ids as little-endian 32-bit integers;
    ``doc_tokens``; and ``sequence_id`` with the gapless ``offset`` in it. A null or
    empty text is its end id alone; repeated rows are packed each. An empty table
    gives an empty result. The tokenizer file must be readable on every executor.
    """
    pieces, _ = scratch_table(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _pieces(tokenizer_path, capacity), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, nth long"), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    # At most `capacity` rows.
    plan = plan_sequences({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    places = _Places(plan)
    before = F.sum("n").over(W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    ranked = pieces.join(counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before")), ["length", "part"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.of(batch["length"].to_numpy(), batch["rank"].to_numpy())
            kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.record_batch([*(batch[k] for k in kept), pa.array(sequence), pa.array(offset)], names=[*kept, "sequence_id", "offset"])

    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("nth")).alias("rank")).mapInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
