"""The prefix tree of conversations against a plain dictionary of prefixes. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from fundtrace.llm.prefix_trie import prefix_trie

RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_brute_force(turns, more=()):
    paths = {c: [] for c in more}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            paths.setdefault(conv_id, []).append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(p)) for c, p in paths.items()}
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
    for path in filter(None, members):
        children[path[:-1]] += 1
    for path in members:
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(paths[c]) == len(p)).encode()).hexdigest()) for p, m in members.items())


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "hi", "", None, "été"])) for c in range(150) for t in range(rng.randint(1, 5))]
    # A third are the same conversation; one has many turns; one has unnumbered and repeated ones.
    rows += [(1000 + c, t, "user", f"same {t}") for c in range(80) for t in range(3)] + [(5000, t, "user", f"same {t}") for t in range(400)]
    return rows + [(6000, None, "user", "first"), (6000, 1, "user", "b"), (6000, 1, "user", "b"), (None, 1, "user", "hi")]


@pytest.mark.parametrize("batch, partitions", [(10_000, 4), (1, 4), (7, 23)])
def test_equals_a_dictionary_of_prefixes(spark, turns, batch, partitions):
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch, "spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.createDataFrame([(*r, 1) for r in turns], "conv_id long, turn long, role string, text string, depth int")
        got = prefix_trie(rows, spark.createDataFrame([(3,), (7000,), (7001,)], "conv_id long"))
        assert got.columns == RESULT
        got = sorted(tuple(-1 if v is None else v for v in r) for r in got.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == by_brute_force(turns, (7000, 7001))


def test_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(none).collect() == []
    assert [tuple(r)[:7] for r in prefix_trie(none, spark.createDataFrame([(9,), (4,)], "conv_id long")).collect()] == [(4, 0, None, 2, 0, 1, 0)]
