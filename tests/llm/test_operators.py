"""Every operator on small tables made here, against plain Python versions or known answers.

All texts, vectors, pages and private data are made up for the tests.
"""

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundtrace.llm import decontamination, interpolated_lm, licenses, main_text, neighbours, packing, parity_join, pii, sentence_spans, toxicity
from fundtrace.llm.components import connected_components

DOCS = "doc_id long, text string, source string, score double"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    r = np.random.default_rng(1)
    pool = ["".join(r.choice(list("abcdeéor"), r.integers(1, 7))) for _ in range(300)]
    base = [list(r.choice(pool, n)) for n in (1, 2, 3, 4, 30, 60, 200, 900)]
    out = [" ".join(w) for w in base]
    for w in base[4:]:
        for edits in (1, 2, 3, 5, 9, 20):
            copy = list(w)
            for i in r.integers(0, len(w), edits):
                copy[i] = f"new{r.integers(9999)}"
            out.append(" ".join(copy))
    return [None, "", " \n\t ", "ÀB c", *out, out[5], out[5].upper().replace("É", "é"), "x " * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like results must do no harm.
    return spark.createDataFrame([(i, t, "s", 0.5) for i, t in enumerate(texts)], DOCS)


def test_components(spark):
    pairs = [(1, 2), (3, 2), (3, 4), (9, 8), (7, 7), (None, 1), (10, 9)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 8: 8, 9: 8, 10: 8}


@pytest.mark.parametrize("percent, width", [(85, 4), (80, 5)])
def test_near_copies_match_brute_force(docs, texts, percent, width):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()})
    low = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low = [min(low[a], low[b]) if x in (low[a], low[b]) else x for x in low]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in parity_join.link_documents(docs, percent, width).collect()}
    assert got == {i: (len(s), low[i]) for i, s in enumerate(sets)}


def test_near_copies_across_blocks(spark, monkeypatch):
    """Large clusters are cut by set size; no link between blocks may be lost."""
    monkeypatch.setattr(parity_join, "BLOCK_SETS", 5)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[: 30 + i // 2] + [f"end{i % 3}"])) for i in range(60)]
    sets = {i: {tuple(t.split()[j:j + 4]) for j in range(len(t.split()) - 3)} for i, t in rows}
    least = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in sets.items():
            least[i] = min(least[j] for j, b in sets.items() if 100 * len(a & b) >= 85 * len(a | b))
    got = parity_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == least


def test_one_row_of_each_group_stays_with_shared_ids(spark):
    copy, other = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    rows = [(7, copy), (5, copy), (5, copy), (7, other), (None, copy), (8, "")]
    got = parity_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(5, copy), (7, other), (None, copy), (8, "")], key=str)


def test_language_model_base_score(docs, texts):
    held = F.col("doc_id") % 4 == 1
    rows = {r["doc_id"]: r for r in interpolated_lm.score_documents(docs, held).collect()}
    tokens = [[*words(t), None] for t in texts]
    count = {}
    for i, ts in enumerate(tokens):
        for t in ts if i % 4 != 1 else ():
            count[t] = count.get(t, 0) + 1
    n, v = sum(count.values()), len(count)
    for i, ts in enumerate(tokens):
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (i % 4 == 1, len(ts), sum(t in count for t in ts), n)
        assert r["base_score"] == pytest.approx(sum(np.log10((count.get(t, 0) + 1) / (n + v + 1)) for t in ts))
        assert r["score"] < 0
    assert sum(r["score"] for r in rows.values()) > sum(r["base_score"] for r in rows.values())


def test_toxicity_on_unseen_texts():
    r = np.random.default_rng(2)
    plain = ["".join(r.choice(list("abcdefgh"), 4)) for _ in range(80)]

    def text(toxic):
        w = list(r.choice(plain, r.integers(5, 120)))
        if toxic:
            w[r.integers(len(w))] = f"vilex{r.choice(list('abcdefgh'))}"
        return " ".join(w)

    label = np.arange(600) % 2
    model = toxicity.train(pa.array([text(x) for x in label]), label)
    new = pa.array([text(x) for x in label[:200]] + [None, ""])
    scores = np.concatenate([model.scores(s) for s in toxicity.slices(new, toxicity.NOT_ALPHANUMERIC)])
    assert ((scores[:200] >= 0.5) == label[:200]).mean() > 0.95 and (scores[200:] < 0.01).all()


def test_toxicity_reads_characters_of_unseen_words():
    # Made-up words: the toxic ones share a part that stands anywhere in them, and each occurs once.
    r = np.random.default_rng(3)
    letters = lambda n: "".join(r.choice(list("abcdéfgh"), n))
    text = lambda toxic: " ".join(letters(3) + ("zuxo" if toxic and i == 20 else letters(4)) + letters(3) for i in range(40))
    label = np.arange(800) % 2
    model = toxicity.train(pa.array([text(x) for x in label]), label)
    new = pa.array([text(x) for x in label[:200]])
    scores = np.concatenate([model.scores(s) for s in toxicity.slices(new, toxicity.NOT_ALPHANUMERIC)])
    assert ((scores >= 0.5) == label[:200]).mean() > 0.9


def test_character_runs_equal_those_of_python_strings():
    texts = ["abcdé fghij", "", "éa", "ABCDÉ", "x" * 50]
    s, = toxicity.slices(pa.array(texts), toxicity.NOT_ALPHANUMERIC)
    found = [w for t in texts for w in t.translate(LOWER).split()]
    seen = {}
    for n, (word, runs) in zip(toxicity.CHARACTERS, toxicity.character_runs(s, s.starts, s.ends)):
        expected = [(k, w[i:i + n], i == 0) for k, w in enumerate(found) for i in range(len(w) - n + 1)]
        assert word.tolist() == [k for k, _, _ in expected]
        for h, (_, run, starts) in zip(runs.tolist(), expected):
            assert seen.setdefault((run, starts), h) == h
    assert len(set(seen.values())) == len(seen)


def test_toxicity_gradients():
    r = np.random.default_rng(4)
    lexicon = toxicity.Lexicon(np.array([0, 0, 0, 1, 2, 2]), np.array([1, 3, 4, 2, 0, 4]), 3)
    network = toxicity.Network(r.standard_normal((5, toxicity.WIDTH)))
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    words, lengths = np.array([[0, 1, 2, 0], [2, 1, 0, 0]]), np.array([4, 2])
    loss = lambda: network.forward(words, lengths, lexicon.table(network.p["vectors"])).sum()
    _, cache = network.forward(words, lengths, lexicon.table(network.p["vectors"]), keep=True)
    g = network.gradients(np.ones(2), cache)
    g["vectors"] = lexicon.spread(g.pop("table"), network.p["vectors"])
    for name, values in network.p.items():
        at = tuple(n - 1 for n in values.shape)
        before = values[at]
        values[at] = before + 1e-3
        up = loss()
        values[at] = before - 1e-3
        down = loss()
        values[at] = before
        assert abs((up - down) / 2e-3 - g[name][at]) < 1e-3, name


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], np.uint32) for t in texts]
    rows = packing.pack_documents(docs, path, 512).collect()
    assert all(zlib.crc32(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]) == r["ids_crc32"] for r in rows)
    for i, x in enumerate(ids):
        mine = sorted((r["start"], r["length"]) for r in rows if r["doc_id"] == i)
        assert [a for a, _ in mine] == [0, *np.cumsum([n for _, n in mine])[:-1]] and sum(n for _, n in mine) == len(x)
    for s in {r["sequence_id"] for r in rows}:
        mine = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == s)
        assert [a for a, _ in mine] == [0, *np.cumsum([n for _, n in mine])[:-1]] and sum(n for _, n in mine) <= 512


def test_plan_fills_sequences():
    plan = packing.plan_sequences({5: 3, 4: 2, 3: 5, 2: 1, 10: 2}, 10)
    assert sum(c for c, _ in plan) == 6 and all(sum(n * k for n, k in f) <= 10 for _, f in plan)


def test_private_data(spark):
    rows = [(1, "é mail a.b@c-d.org, 10.0.0.256 10.0.0.1; 4111 1111 1111 1111 +1 (555) 010-2345"), (2, None), (3, "@ a@b 1.2.3 4111111111111112"), (4, 'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" of')]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in pii.find_private(df).collect()}
    assert [got[1][f"n_{k}"] for k in pii.BASE_KINDS] == [1, 1, 1, 1]
    assert got[2]["spans"] == "" and got[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert sum(got[3][f"n_{k}"] for k in pii.BASE_KINDS) == 0 and "secret:9:49" in got[4]["spans"]
    assert [r["text"] for r in pii.redact(df).orderBy("doc_id").collect()][1] is None


def test_license_notices(spark):
    rows = [(1, "Licensed under the Apache License, Version 2.0."), (2, None), (3, "a CC-BY; all RIGHTS reserved. General public license"), (4, "plain text")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["labels"] == "apache-2.0,licensed" and got[1]["score"] == 1
    assert tuple(got[3])[1:6] == (9, 3, 1, 6, "cc-by,gpl,reserved")
    assert tuple(got[2]) == (2, 0, 0, None, None, "", "", 0.0) and got[4]["labels"] == ""


def test_license_notices_over_wrapped_lines(spark):
    rows = [(1, "/*\n * under the GNU Lesser General Public\n * License, version 2.1\n */"), (2, "# GNU  Lesser General\r\n#\r\n#  Public License,\tversion 2.1"), (3, "Apache\n  License,\n  Version 2.0")]
    got = {r["doc_id"]: r["labels"].split(",") for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "lgpl-2.1" in got[1] and "lgpl-2.1" in got[2] and got[3] == ["apache-2.0"]


def test_benchmark_questions_with_other_values(spark):
    ask = "A farmer sells {} baskets of ripe apples to Maria for {} dollars and later sells {} baskets to a neighbour in town"
    items = spark.createDataFrame([(1, ask.format(12, 30, 12)), (2, None)], "item_id long, text string")
    rows = [(1, "So it goes. " + ask.format(12, 30, 12)), (2, ask.format(7, 45, 7) + " indeed"), (3, ask.format(7, 45, 8)), (4, None), (5, "Nothing of that kind is here at all")]
    got = {r["doc_id"]: r["changed"] for r in decontamination.find_copies(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert set(got) == {1, 2} and got[1] == 0 and got[2] == 2


def test_short_and_number_rich_questions_at_any_place(spark):
    asks = ["What is 12 times 7 plus 5 minus 3?", "What is the capital of France?", "Solve 12 x + 7 = 31 - 5"]
    items = spark.createDataFrame(list(enumerate(asks)), "item_id long, text string")
    before = ["", "Well. ", "So it goes. ", "And so it goes. ", "Question: "]
    rows = [(10 * i + j, b + a) for i, a in enumerate(asks) for j, b in enumerate(before)] + [(91, "Maria is 12 times 7 years old"), (92, "is 4 times 9 plus 2 minus 1")]
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_copies(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert got == {(10 * i + j, i) for i in range(len(asks)) for j in range(len(before))} | {(92, 0)}


def test_text_that_shares_an_id_with_a_copied_question_stays(spark):
    ask = "What is the capital of France?"
    rows = [(1, f"Well. {ask}"), (1, "Nothing of that kind is here at all"), (None, ask)]
    items = spark.createDataFrame([(1, ask)], "item_id long, text string")
    got = decontamination.drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {tuple(x) for x in got} == set(rows[1:])


def test_several_copies_of_a_question_in_one_document(spark):
    ask = "A farmer sells {} baskets of ripe apples to Maria for {} dollars and later sells {} baskets to a neighbour in town. "
    items = spark.createDataFrame([(1, ask.format(12, 30, 12)), (2, "3, 5, 8, 13")], "item_id long, text string")
    cut = ask.format(7, 45, 7).replace("and later", "and then a good while later")
    rows = [(1, ask.format(12, 30, 12) + ask.format(7, 45, 7)), (2, ask.format(7, 45, 7) + ask.format(8, 50, 8)), (3, ask.format(7, 45, 8) * 2), (4, cut), (5, "So 3, 5, 8, 13"), (6, "4, 6, 9, 14")]
    got = {(r["doc_id"], r["item_id"]): (r["covered"], r["changed"]) for r in decontamination.find_copies(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert got == {(1, 1): (1, 0), (2, 1): (1, 2), (4, 1): (1, 2), (5, 2): (1, 0)}


def test_neighbours_recall_and_odd_vectors(spark):
    x = np.random.default_rng(3).standard_normal((1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 1500, 20):
        s = x @ x[q]
        s[q] = -np.inf
        hits += len(set(got[q]) & set(np.argsort(-s)[:10].tolist()))
    assert set(got) == set(range(0, 1500, 20)) and hits / (75 * 10) >= 0.9


@pytest.mark.parametrize("times, visits", [(20, neighbours.VISITS), (1, 1)])
def test_neighbours_beside_a_long_vector_and_with_few_candidates(spark, times, visits):
    x = np.random.default_rng(4).standard_normal((1000, 16))
    x /= np.sqrt((x * x).sum(1, keepdims=True))
    x[7] *= times
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 20, visits=visits).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert {q: len(v) for q, v in got.items()} == dict.fromkeys(range(0, 1000, 20), 20)
    if visits > 1:
        near = np.argsort(-(x[::20] @ x.T - 100 * (np.arange(0, 1000, 20)[:, None] == np.arange(1000))))[:, :20]
        assert np.mean([len(got[20 * i] & set(n.tolist())) for i, n in enumerate(near)]) >= 0.9 * 20


def test_main_text(spark):
    page = ('<html><head><title>x</title></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>First\n  part of the story, told at some length.</p>'
            '<p>Second <b>part</b>, with more to tell than before.</p></article><div class="comments"><p>Nice story, I liked the first part of it.</p></div><footer>&copy; us</footer></body>')
    got = [r["text"] for r in main_text.extract_main_text(spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id long, url string, html string")).orderBy("page_id").collect()]
    assert got == ["A & B First part of the story, told at some length. Second part, with more to tell than before.", ""]


def test_shared_passages_stay_once(spark):
    passage = "One day the river rose over its banks. Nobody had seen it that high before. The bridge was closed until the next week."
    rows = [(1, f"First of all. {passage} The end."), (2, f"Something else here. {passage} Goodbye then."), (3, None), (4, "")]
    got = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "Something else here. Goodbye then.", 3: None, 4: ""}


def test_shared_passages_of_short_lines_stay_once(spark):
    lines = "".join(f"line {i}\n" if i % 3 else f"{i}!\n" for i in range(40))
    rows = [(1, f"Here it starts.\n{lines}Over."), (2, f"And once more.\n{lines}Goodbye then."), (3, "line 1\nline 2\n3!\nNot the same.")]
    got = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "And once more.\nGoodbye then.", 3: rows[2][1]}


def test_shared_passages_without_full_stops_stay_once(spark):
    r = np.random.default_rng(5)
    text = lambda n: " ".join(f"w{i}" for i in r.integers(0, 10**6, n))
    passage = text(300)
    rows = [(i, f"{text(40 + i)} {passage} {text(50)}") for i in range(13)]
    got = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == rows[0][1]
    for i, t in rows[1:]:
        kept = got[i].split()
        assert kept[:40 + i] == t.split()[:40 + i] and kept[-50:] == t.split()[-50:] and len(kept) <= 90 + i + 48


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (parity_join.link_documents(none), interpolated_lm.score_documents(none, F.lit(False)), pii.find_private(none), licenses.scan_licenses(none),
                decontamination.find_copies(none, items), sentence_spans.remove_repeated_spans(none)):
        assert out.count() == 0
