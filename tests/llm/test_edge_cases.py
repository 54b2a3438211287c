"""Cases that single operators must get right. All texts, pages and labels are made up for the tests."""

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from fundtrace.llm import decontamination, licenses, main_text, neighbours, packing, parity_join, pii, sentence_spans, toxicity
from fundtrace.llm.words import slices

DOCS = "doc_id long, text string"


@pytest.mark.parametrize("percent", [80, 85])
def test_ranges_follow_the_number_of_cells(percent):
    bands = parity_join.Bands(percent)
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64)) for n in (40, 90, 300, 1000, 5000)]
    cells, members = sum(len(bands.keys(s)) for s in sets), sum(map(len, sets))
    assert cells <= bands.share() * members <= 3 * cells


def test_a_column_named_like_a_row_number_is_kept(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "b"), (3, "other", "c")], f"{DOCS}, row_key string")
    assert sorted(map(tuple, parity_join.keep_one_of_each(docs).collect())) == [(1, text, "a"), (3, "other", "c")]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1)], [(1, None)]])
def test_nothing_is_toxic_without_labels_of_both_classes(spark, labels):
    docs = spark.createDataFrame([(1, "kind words here"), (2, "more of them"), (3, "unknown zzz"), (4, None)], DOCS)
    model = toxicity.train_on(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert toxicity.drop_toxic(docs, model).count() == 4
    assert all(r["predicted"] == 0 and r["score"] < 0.01 for r in toxicity.score_documents(docs, model).collect())


def test_every_feature_has_a_vector_of_its_own():
    known = np.random.default_rng(2).integers(1, 1 << 63, 50_000).astype(np.uint64)
    known[1::2] = known[::2] ^ np.uint64(1 << 50)  # pairs that want the same slot
    rows = toxicity.Vocabulary(known).rows_of(np.concatenate([known, np.array([0, 12345], np.uint64)]))
    assert (rows == [*range(1, len(known) + 1), 0, 0]).all()


@pytest.mark.parametrize("scale", [1e-7, 1.0, 1e6])
def test_neighbours_do_not_depend_on_scale(spark, scale):
    x = np.random.default_rng(3).standard_normal((300, 8))
    x[50:60] = x[7]
    rows = spark.createDataFrame([(i, [float(v * scale) for v in row]) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(rows, rows["vec_id"] % 20 == 0, 5, visits=81).collect()
    near = x @ x.T
    for q in range(0, 300, 20):
        expected = sorted((i for i in range(300) if i != q), key=lambda i: (-round(near[q, i], 9), i))[:5]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == expected


def test_a_secret_is_found_however_long_its_sentence():
    tagger = pii.train()
    said = "the api_key=9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c is set"
    for before in (0, 40, 47, 48, 49, 500):
        text = "word " * before + said
        (found,) = [tagged for _, tagged in pii.spans_of(pa.array([text]), tagger)]
        assert [(a - 5 * before, b - 5 * before, k) for a, b, k in found] == [t for _, x in pii.spans_of(pa.array([said]), tagger) for t in x] != []


def test_best_path_equals_trying_every_one():
    """Stretches that are decoded apart give the path that a search over whole sentences finds."""
    tagger = pii.train()
    rng = random.Random(4)
    words = ["call", "me", "at", "555-0100", "key=a1b2c3d4e5f6a7b8", "id", "DE44500105175407324931", "now", "x9", "078-05-1120", "end."]
    text = " ".join(rng.choices(words, k=400))
    (s,) = slices(pa.array([text]))
    scores, starts = tagger.weights[tagger.features(s)].sum(1), tagger.sentence_starts(s)
    path, best = [], None
    for t, e in enumerate(scores):
        if starts[t]:
            best, back = e, []
        else:
            each = best[:, None] + tagger.steps
            back.append(each.argmax(0))
            best = each.max(0) + e
        if starts[t + 1]:
            tags = [int(best.argmax())]
            for b in reversed(back):
                tags.append(int(b[tags[-1]]))
            path += tags[::-1]
    got = tagger.decode(s)
    assert len(path) == len(got) and got.any()
    assert (got == path).all()


@pytest.mark.parametrize("html, text", [
    ("<p>One short paragraph is all there is.</p>", "One short paragraph is all there is."),
    ("<div>First part of the text.</div><div>Second part of the text.</div>", "First part of the text. Second part of the text."),
    ("a line<br>and another<br>and a third", "a line and another and a third"), ("bare text without any tag", "bare text without any tag")])
def test_plain_pages_are_main_text(html, text):
    assert " ".join(main_text.train().main_blocks(main_text.text_blocks(html))) == text


def test_tagged_and_versioned_licences(spark):
    texts = {"SPDX-License-Identifier: MIT": "mit", "under the Eclipse Public License - v 2.0": "epl-2.0", "No rights reserved.": "cc0", "GNU Library General Public License": "gpl,lgpl",
             "SPDX-License-Identifier: GPL-2.0-only": "gpl-2", "GPL-3.0-or-later": "gpl-3+"}
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {r["doc_id"]: r["labels"].split(",") for r in licenses.scan_licenses(docs).collect()}
    for i, expected in enumerate(texts.values()):
        assert set(expected.split(",")) <= set(found[i]), (list(texts)[i], found[i])


def test_many_notices_in_one_text(spark):
    def seconds(n):
        docs = spark.createDataFrame([(1, "Apache License, Version 2.0 and the MIT License. " * n)], DOCS)
        start = time.perf_counter()
        r = licenses.scan_licenses(docs).first()
        assert r["labels"] == "apache-2.0,mit"
        return time.perf_counter() - start

    seconds(1), seconds(2000)
    assert seconds(16_000) < 16 * seconds(2000) + 2


def test_short_questions_are_found_with_their_own_values_only(spark):
    items = spark.createDataFrame([(1, "Who is Newton?"), (2, "What now?"), (3, "Name the largest ocean.")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "He asked: who is Newton? Nobody knew."), (2, "He asked: who is Einstein? Nobody knew."), (3, "What now? They left."),
                                  (4, "Who is Newton?"), (5, None), (6, "Please name the largest ocean."), (7, "Name the oldest ocean.")], DOCS)
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_copies(docs, items).collect()} == {(1, 1), (4, 1), (6, 3)}


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(7)
    passage = " ".join(f"{' '.join(rng.choices('abcdefghijk', k=6))}." for _ in range(8))
    own = lambda i: " ".join(f"{' '.join(f'own{i}x{rng.randint(0, 10**6)}' for _ in range(7))}." for _ in range(4))
    texts = [f"{own(i)} {passage} {own(i)}" if i % 2 else own(i) for i in range(12)] + ["", None]
    got = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    for i, t in enumerate(texts):
        expected = t if i < 2 or not t else re.sub(r"\s+", " ", t.replace(passage, ""))
        assert (got[i] and re.sub(r"\s+", " ", got[i])) == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels, items = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    results = [toxicity.score_documents(none, toxicity.train_on(none, labels)), packing.pack_documents(none, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"),
               decontamination.find_copies(none, items), main_text.extract_main_text(pages), neighbours.nearest_neighbours(vectors, vectors["vec_id"] > 0),
               licenses.scan_licenses(none), pii.find_private(none), sentence_spans.remove_repeated_spans(none)]
    assert [r.count() for r in results] == [0] * len(results)
