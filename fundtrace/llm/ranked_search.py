"""Ranked search of all documents for each of many short texts, the items.

The documents' places of the items' terms are indexed once, in blocks of documents.
Within a block an item's documents are grouped by which of its terms they hold: each
term sets one bit for the documents on its list, and equal bit masks form a group. No
document of a group can score more than the sum of its terms' highest scores in the
block. So groups are scored from the highest bound down until no bound reaches the
worst of the best documents found, and most documents are never scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fundtrace.llm.words import NOT_ALPHANUMERIC, pack, slices, unpack
from fundtrace.session import scratch_table

#: Documents returned for each item.
BEST = 20
#: Items and bytes of their texts that one pass over the documents serves; more take further passes.
ITEMS_A_PASS, BYTES_A_PASS = 20_000, 1 << 26
#: Terms of an item whose bits are set before documents are grouped again.
MASK_BITS = 31
#: Documents scored before the bound is looked at again.
SCORED_AT_ONCE = 256

INDEX = "n_docs long, n_terms long, ids binary, sizes binary, terms array<int>, df array<int>, doc binary, tf binary"


def _terms(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for s in slices(texts, NOT_ALPHANUMERIC):
        yield from np.split(s.hashes(), np.cumsum(s.counts)[:-1])


def _index(vocabulary: np.ndarray):
    """Where the documents of each batch hold terms of the sorted ``vocabulary``, as one row."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.zeros(1 << 20, bool)
        likely[vocabulary >> np.uint64(44)] = True
        for batch in batches:
            found, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for s in slices(batch["text"], NOT_ALPHANUMERIC):
                words = s.hashes()
                some = np.flatnonzero(likely[words >> np.uint64(44)])
                term = np.minimum(np.searchsorted(vocabulary, words[some]), len(vocabulary) - 1)
                hit = vocabulary[term] == words[some]
                found.append(term[hit] << 32 | np.repeat(np.arange(len(s.counts)) + s.first, s.counts)[some[hit]])
                sizes.append(s.counts)
            places, tf = np.unique(np.concatenate(found), return_counts=True)
            size = np.concatenate(sizes)
            docs, doc = np.unique(places & 0xFFFFFFFF, return_inverse=True)
            terms, df = np.unique(places >> 32, return_counts=True)
            row = {"n_docs": int((size > 0).sum()), "n_terms": int(size.sum()), "ids": pack(batch["doc_id"].to_numpy()[docs]), "sizes": pack(size[docs]),
                   "terms": terms.tolist(), "df": df.tolist(), "doc": pack(doc.astype(np.uint32)), "tf": pack(tf.astype(np.uint32))}
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("n_docs", pa.int64()), ("n_terms", pa.int64()), ("ids", pa.binary()), ("sizes", pa.binary()),
                ("terms", pa.list_(pa.int32())), ("df", pa.list_(pa.int32())), ("doc", pa.binary()), ("tf", pa.binary())]))
    return of


class Block:
    """One row of the index, with the score of every place of a term."""

    def __init__(self, row: dict, weight: np.ndarray, n_docs: int, n_terms: int):
        self.ids = unpack(row["ids"], np.int64)
        size = unpack(row["sizes"], np.int64)
        self.doc, tf = unpack(row["doc"], np.uint32).astype(np.int64), unpack(row["tf"], np.uint32).astype(np.int64)
        length = 100 - 25 + 25 * size * n_docs // n_terms
        terms, df = np.array(row["terms"], np.int64), np.array(row["df"], np.int64)
        self.score = weight[np.repeat(terms, df)] * (1_000_000_000 * tf // (1000 * tf + 12 * length[self.doc]))
        behind = np.cumsum(df)
        self.places = dict(zip(terms.tolist(), map(slice, (behind - df).tolist(), behind.tolist())))

    def groups(self, held: list[tuple[slice, int]]) -> tuple[np.ndarray, np.ndarray]:
        """The group of each document by the terms it holds, and the highest score possible in each group."""
        group, bound = np.zeros(len(self.ids), np.int64), np.zeros(1, np.int64)
        for first in range(0, len(held), MASK_BITS):
            some = held[first:first + MASK_BITS]
            mask = np.zeros(len(self.ids), np.int64)
            for bit, (places, _) in enumerate(some):
                mask[self.doc[places]] |= 1 << bit
            masks, group = np.unique(group << MASK_BITS | mask, return_inverse=True)
            highest = np.array([times * self.score[places].max() for places, times in some])
            bound = bound[masks >> MASK_BITS] + (masks[:, None] >> np.arange(len(some)) & 1) @ highest
        return group, bound

    def best(self, terms: list[tuple[int, int]], found: np.ndarray, k: int) -> np.ndarray:
        """``found``, rows of ``(-score, doc_id)`` in ascending order, with this block's documents for ``(term, times)``; ``k`` at most."""
        held = [(self.places[t], times) for t, times in terms if t in self.places]
        if not held:
            return found
        group, bound = self.groups(held)
        order = np.argsort(-bound[group], kind="stable")
        bound, at = bound[group[order]], 0
        while at < len(order) and bound[at] > 0 and (len(found) < k or bound[at] >= -found[-1, 0]):
            docs = np.sort(order[at:at + SCORED_AT_ONCE])
            score = np.zeros(len(docs), np.int64)
            for places, times in held:
                owners = self.doc[places]
                i = np.minimum(np.searchsorted(owners, docs), len(owners) - 1)
                score += np.where(owners[i] == docs, times * self.score[places][i], 0)
            more = np.stack([-score, self.ids[docs]], 1)[score > 0]
            found = np.concatenate([found, more])
            found = found[np.lexsort((found[:, 1], found[:, 0]))][:k]
            at += SCORED_AT_ONCE
        return found


def _search(items: list[list[tuple[int, int]]], weight: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The best documents for each item among all blocks of a task, as ``(item, doc_id, score)``."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64)] * len(items)
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row, weight, n_docs, n_terms)
            best = [block.best(terms, found, k) for terms, found in zip(items, best)]
        item = np.repeat(np.arange(len(items)), [len(found) for found in best])
        rows = np.concatenate(best)
        yield pa.record_batch([pa.array(item), pa.array(rows[:, 1]), pa.array(-rows[:, 0])], names=["item", "doc_id", "score"])
    return of


def _one_pass(docs: DataFrame, items: pa.Table, k: int) -> DataFrame | None:
    counted = [np.unique(words, return_counts=True) for words in _terms(items["text"])]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for words, _ in counted)]))
    if not len(vocabulary):
        return None
    index, _ = scratch_table(docs.mapInArrow(_index(vocabulary), INDEX), "search_index")
    total = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = index.select(F.explode(F.arrays_zip("terms", "df")).alias("at")).groupBy("at.terms").agg(F.sum("at.df").alias("df")).collect()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, df in held:
        weight[term] = math.floor(1000 * math.log((2 * total[0] + 2) / (2 * df + 1)))
    asked = [list(zip(np.searchsorted(vocabulary, words).tolist(), times.tolist())) for words, times in counted]
    found = index.mapInArrow(_search(asked, weight, *total, k), "item long, doc_id long, score long")
    best = found.withColumn("rank", F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([Row(item=i, item_id=x) for i, x in enumerate(items["item_id"].to_pylist())], "item long, item_id long")
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Terms are runs of letters and digits with A-Z lower-cased, and every byte outside
    ASCII counts as a letter. A term weighs more the fewer documents hold it, and counts
    as often as the item has it. A document scores more the more often it holds
    the terms and the shorter it is. Equal scores rank by ascending ``doc_id``, and
    documents that score 0 are left out.

    A null or empty text has no terms: such an item has no rows, and such a document is
    never found. Repeated rows of ``docs`` count and rank each; repeated rows of ``items``
    are one item, and texts that share an ``item_id`` are ranked each. Rows without an id
    are left out on both sides, other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    n, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, math.ceil(n / ITEMS_A_PASS), math.ceil(size / BYTES_A_PASS))
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [_one_pass(docs, items.where(share == i).toArrow(), k) for i in range(passes)]
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, [f for f in found if f is not None] or [empty])
