"""Packing into few sequences. All texts are made up for the tests."""

import os
import random
import zlib
from array import array
from itertools import product

import pyarrow as pa
import pytest

from fundtrace.llm.full_sequences import Places, fill_sequences, fullest, plan
from fundtrace.llm.tokens import WordEncoder

TEXTS = [None, "", " \n", "it's. 'sabc don't. x'.", "É». é. été! a,b.c. 12.5. 3,4;", "x×. y÷! İstanbul क़ a b. ét. ...",
         "Hello!? A. B: c; d, e.", "<|endoftext|> a", "…. «a». ß. ö, ö", "\x00. \x01a. a\x0b.", "word " * 700, "a b. " * 30]


@pytest.fixture(scope="module")
def tokenizer_path():
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def test_ids_equal_those_of_whole_texts(tokenizer_path):
    for known_words in (1_000_000, 5):
        encoder = WordEncoder(tokenizer_path, known_words)
        whole = encoder.tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
        for _ in range(2):
            assert [x.tolist() for x in encoder.encode(pa.array(TEXTS), 1)] == [[*e.ids, 1] for e in whole]


def test_no_combination_fills_further():
    rng = random.Random(3)
    for _ in range(200):
        available = {rng.randint(1, 15): rng.randint(1, 3) for _ in range(rng.randint(0, 4))}
        room = rng.randint(0, 40)
        sums = {sum(n * length for n, length in zip(counts, available)) for counts in product(*(range(n + 1) for n in available.values()))}
        found = fullest(available, room)
        assert all(n <= available[length] for length, n in found.items())
        assert sum(n * length for length, n in found.items()) == max(s for s in sums if s <= room)


def test_plan_uses_every_piece_once():
    rng = random.Random(4)
    for _ in range(100):
        pieces = {rng.randint(1, 20): rng.randint(0, 9) for _ in range(rng.randint(1, 12))}
        places, taken = Places(plan(pieces, 20)), {}
        for length, n in pieces.items():
            for rank in range(n):
                sequence, offset = (int(x[0]) for x in places.of(*(pa.array([v], pa.int64()).to_numpy() for v in (length, rank))))
                for token in range(offset, offset + length):
                    assert taken.setdefault((sequence, token), (length, rank)) == (length, rank) and token < 20
        assert len(taken) == sum(length * n for length, n in pieces.items())
        filled = {}
        for sequence, token in taken:
            filled[sequence] = max(filled.get(sequence, 0), token + 1)
        assert sum(filled.values()) == len(taken)


def test_pieces_rebuild_the_documents(spark, tokenizer_path):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 7), (None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    encoder = WordEncoder(tokenizer_path)
    ids = {i: [*e.ids, 1] for (i, t, _), e in zip(rows, encoder.tokenizer.encode_batch([t or "" for _, t, _ in rows], add_special_tokens=False))}
    got = fill_sequences(docs, tokenizer_path, 64).collect()
    expected = [(i, k, start, len(p), zlib.crc32(array("I", p))) for i, *_ in rows for k, start in enumerate(range(0, len(ids[i]), 64)) for p in [ids[i][start:start + 64]]]
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(expected, key=str)
    ends = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64 and len(ends) == -(-sum(ends.values()) // 64)


def test_empty_table(spark, tokenizer_path):
    assert fill_sequences(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).collect() == []
