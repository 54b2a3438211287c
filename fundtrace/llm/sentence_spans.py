"""Removing passages that documents share, by hashing every run of consecutive sentences.

A passage is recognised by its runs of ``RUN`` sentences, or of more if these have few
words. The first place where a run occurs keeps it; every sentence that a later
occurrence covers is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.llm.words import Slice, slices
from fundtrace.session import scratch_table

#: Sentences and words in a run, at least.
RUN, LEAST_WORDS = 3, 12
#: A longer sentence is cut into parts of up to so many words, so that text without full stops has runs too.
LONGEST_SENTENCE = 12


def sentences(s: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word of every sentence, and the number of sentences of each document.

    A sentence ends after a full stop, question or exclamation mark, and at a line break.
    A long one is also cut after each word whose hash is the smallest of some ``LONGEST_SENTENCE``
    words in a row. So equal passages are cut alike wherever they stand in their sentences.
    """
    n = len(s.starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(s.counts), np.int64)
    new = np.zeros(n + 1, bool)
    first = np.cumsum(s.counts) - s.counts
    new[first] = True
    new[1:n] |= np.isin(s.data[s.ends[:-1] - 1], np.frombuffer(b".!?", np.uint8))
    lines = np.flatnonzero(s.data == 10)
    new[np.searchsorted(s.starts, lines)] = True
    at = np.flatnonzero(new[:n])
    size = np.diff(np.append(at, n))
    if (size > LONGEST_SENTENCE).any():
        words, m = s.hashes(), n - LONGEST_SENTENCE + 1
        least, place = words[:m].copy(), np.zeros(m, np.int64)
        for j in range(1, LONGEST_SENTENCE):
            place[words[j:j + m] <= least] = j
            np.minimum(least, words[j:j + m], out=least)
        inside = np.flatnonzero(np.arange(m) + LONGEST_SENTENCE <= np.repeat(at + size, size)[:m])
        inside = inside[np.repeat(size > LONGEST_SENTENCE, size)[inside]]
        new[inside + place[inside] + 1] = True
        at = np.flatnonzero(new[:n])
    return at, np.diff(np.searchsorted(at, np.append(first, n)))


def runs(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first sentence, sentence behind the last, and hash of every run; sentences count from the document's start.

    From each sentence a run goes on until it has enough sentences and words. Where no such
    run ends with a sentence, one that reaches back from it is added, so that runs
    cover a shared passage up to its last sentence.
    """
    at, counts = sentences(s)
    bounds = np.append(at, len(s.starts))
    doc = np.repeat(np.arange(len(counts)), counts)
    last = np.cumsum(counts)[doc]
    zero = last - counts[doc]
    first = np.arange(len(at))
    behind = np.maximum(first + RUN, np.searchsorted(bounds, at + LEAST_WORDS))
    fits = behind <= last
    ends = np.zeros(len(bounds), bool)
    ends[behind[fits]] = True
    back = np.minimum(first + 1 - RUN, np.searchsorted(bounds, bounds[1:] - LEAST_WORDS, "right") - 1)
    more = (back >= zero) & ~ends[1:]
    doc, zero = np.concatenate([doc[fits], doc[more]]), np.concatenate([zero[fits], zero[more]])
    behind, first = np.concatenate([behind[fits], first[more] + 1]), np.concatenate([first[fits], back[more]])
    return doc, first - zero, behind - zero, s.run_hashes(bounds[first], bounds[behind])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in slices(batch["text"]):
            doc, first, behind, hashes = runs(s)
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(first << 32 | behind), *(batch[c].take(pa.array(doc + s.first)) for c in ("doc_id", "doc"))],
                                  names=["run", "span", "doc_id", "doc"])


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, total, removed = [], [], []
        repeated = batch["repeated"].to_pylist()
        for s in slices(batch["text"]):
            at, counts = sentences(s)
            # A sentence reaches up to the first word of the next one.
            begin = s.starts[at]
            last = np.cumsum(counts)
            for i, (a, b) in enumerate(zip(last - counts, last), s.first):
                n = b - a
                drop = np.zeros(n, bool)
                for span in repeated[i] or ():
                    drop[span >> 32:span & 0xFFFFFFFF] = True
                lo, hi = s.bounds[i - s.first], s.bounds[i - s.first + 1]
                total.append(n)
                removed.append(int(drop.sum()))
                if not drop.any():
                    texts.append(batch["text"][i].as_py())
                    continue
                cuts = [*begin[a:b].tolist(), int(hi)]
                kept = [s.data[lo:cuts[0]].tobytes(), *(s.data[cuts[j]:cuts[j + 1]].tobytes() for j in np.flatnonzero(~drop))]
                texts.append(b"".join(kept).decode())
        yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                              names=["doc_id", "text", "n_sentences", "n_removed"])


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n_sentences, n_removed)`` for every row of ``docs(doc_id, text)``.

    The place that comes first by ``doc_id`` and position keeps a passage. Rows with
    equal id and text count as one document and are treated alike. Null texts stay
    null; a text that repeats others entirely becomes empty or nearly so.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    runs = docs.mapInArrow(_runs, "run long, span long, doc_id long, doc long")
    place = F.struct("doc_id", "doc", "span")
    # Written before the join, so that Spark can split a run that very many documents share.
    first, _ = scratch_table(runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
                             .select("run", F.col("first.doc").alias("first_doc"), F.col("first.span").alias("first_span")), "repeated_runs")
    # The hash of id and text stands for both here.
    later = (runs.select("run", "doc", "span").join(first, "run").where("doc != first_doc or span != first_span")
             .groupBy("doc").agg(F.collect_set("span").alias("repeated")))
    return docs.join(later, "doc", "left").select("doc_id", "text", "repeated").mapInArrow(
        _clean, "doc_id long, text string, n_sentences long, n_removed long")
