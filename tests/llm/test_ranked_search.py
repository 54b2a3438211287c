"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from fundtrace.llm import ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def by_brute_force(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in {i for i in items if i[0] is not None}:
        found = []
        for doc_id, c in counted:
            m = 100 - 25 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            found += [(-score, doc_id)] if score > 0 else []
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    pool = [f"w{i}é" if i % 3 else f"W{i}" for i in range(60)]

    def text(n):
        return rng.choice([" ", "-", "\n"]).join(rng.choices(pool, [1 / (i + 1) for i in range(60)], k=n))

    docs = [(i, text(rng.randint(1, 60))) for i in range(400)] + [(500, None), (501, ""), (502, " .,"), (None, "w1é w2é"), (503, text(5000))]
    docs += docs[7:9] + [(600 + i, docs[3][1]) for i in range(30)]
    # More terms than one mask has bits, repeated terms, an unknown one, no terms, and texts that share an id.
    items = [(i, text(rng.randint(1, 12))) for i in range(25)] + [(30, " ".join(pool)), (31, "w1é " * 5), (32, "nowhere"), (33, None), (34, ""), (None, "w1é"), (1, "w5é w6")]
    return docs, items + items[:2]


@pytest.mark.parametrize("batch, at_once, a_pass", [(10_000, 256, 20_000), (37, 3, 9)])
def test_equals_scoring_everything(spark, monkeypatch, tables, batch, at_once, a_pass):
    monkeypatch.setattr(ranked_search, "SCORED_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "ITEMS_A_PASS", a_pass)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        docs = spark.createDataFrame([(*r, 1) for r in tables[0]], "doc_id long, text string, score int")
        items = spark.createDataFrame(tables[1], "item_id long, text string")
        got = sorted(map(tuple, ranked_search.search_documents(docs, items, 7).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == by_brute_force(*tables, 7)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranked_search.search_documents(none, one.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert ranked_search.search_documents(one, none.withColumnRenamed("doc_id", "item_id")).collect() == []
