"""Packing tokenised documents into as few sequences as possible, cutting only what exceeds one.

Sequences are planned one after the other. Each starts with the longest piece left.
A subset-sum over the lengths still available, held as bits of one integer, then
finds the combination that fills it furthest (minimum bin slack), and its pieces are
taken away. Only lengths and their numbers matter, so the plan works on a histogram
of at most ``capacity`` lengths, and a combination is used again for as long as its
pieces last. Spark counts the pieces, and places each by its rank among those of its length.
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
END_ID = 1
#: Bits of a rank among the pieces of one length.
RANK_BITS = 48

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The number of pieces by length, at most those ``available``, that together fill ``room`` furthest."""
    sums, within, taken = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n in available if n <= room), reverse=True):
        # Adding 1, 2, 4, ... pieces and then the rest gives every number of them.
        left, some = min(available[length], room // length), 1
        while left:
            some = min(some, left)
            taken.append((sums, length, some))
            sums |= sums << length * some & within
            left, some = left - some, some * 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for before, length, some in reversed(taken):
        if not before >> total & 1:
            total -= length * some
            chosen[length] = chosen.get(length, 0) + some
    return chosen


def plan(pieces: dict[int, int], capacity: int = CAPACITY) -> Iterator[tuple[int, dict[int, int]]]:
    """``(sequences, {length: pieces in each})`` until all ``pieces``, given as numbers by length, are used."""
    left = {length: n for length, n in pieces.items() if n}
    while left:
        longest = max(left)
        others = {length: n - (length == longest) for length, n in left.items()}
        filling = fullest(others, capacity - longest)
        filling[longest] = filling.get(longest, 0) + 1
        sequences = min(left[length] // n for length, n in filling.items())
        yield sequences, filling
        left = {length: n for length, total in left.items() if (n := total - sequences * filling.get(length, 0))}


class Places:
    """Sequence and offset of a piece, from its length and its rank among the pieces of that length."""

    def __init__(self, planned: Iterator[tuple[int, dict[int, int]]]):
        rows, first, ranked = [], 0, {}
        for sequences, filling in planned:
            offset = 0
            for length, n in filling.items():
                rank = ranked.get(length, 0)
                rows.append((length << RANK_BITS | rank, rank, n, first, offset))
                ranked[length] = rank + sequences * n
                offset += length * n
            first += sequences
        self.key, self.rank, self.n, self.first, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(self.key, length << RANK_BITS | rank, "right") - 1
        nth = rank - self.rank[row]
        return self.first[row] + nth // self.n[row], self.offset[row] + nth % self.n[row] * length


def _cut(tokenizer_path: str, capacity: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = WordEncoder(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"], END_ID)):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part), task, seen[len(part)]))
                    seen[len(part)] += 1
            if rows:
                columns = [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows))]
                yield pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])
    return of


def fill_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all rows of ``docs(doc_id, text)`` and their places in as few sequences as can be found.

    A document of up to ``capacity`` ids, its end included, is one piece. A longer one
    is cut after every ``capacity`` ids. Returns ``doc_id``, ``piece`` counted from 0,
    ``start`` and ``length`` in the document's ids, ``ids_crc32`` of the ids as
    little-endian 32-bit integers, and ``sequence_id`` with the gapless ``offset`` in it.

    A null or empty text is its end alone. Repeated rows are packed each, rows without
    an id too. Other columns are ignored, and an empty table gives an empty result. The
    tokenizer file must be readable on every executor.
    """
    pieces, _ = scratch_table(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_cut(tokenizer_path, capacity), f"{PIECE}, task long, nth long"), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    # At most `capacity` rows reach the driver.
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(plan(total, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.of(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield pa.record_batch([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    before = F.sum("n").over(W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1))
    ranked = pieces.join(counts.select("length", "task", F.coalesce(before, F.lit(0)).alias("before")), ["length", "task"])
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")).mapInArrow(
        place, f"{PIECE}, sequence_id long, offset long")
