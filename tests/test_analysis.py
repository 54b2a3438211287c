"""Cosine neighbours and principal components against NumPy on the whole 2016 totals."""

import os

import numpy as np
import pytest

from fundtrace import jobs
from fundtrace.plans import analysis


@pytest.fixture(scope="module")
def matrix(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = jobs.candidate_industry_totals(spark, base).collect()
    cids = sorted({r["CID"] for r in rows})
    inds = sorted({r["industry"] for r in rows})
    m = np.zeros((len(cids), len(inds)))
    for r in rows:
        m[cids.index(r["CID"]), inds.index(r["industry"])] += r["amount"]
    return base, cids, m


def test_cosine_neighbours_match_numpy(spark, matrix):
    base, cids, m = matrix
    keep = np.linalg.norm(m, axis=1) > 0
    ids = [c for c, k in zip(cids, keep) if k]
    u = m[keep] / np.linalg.norm(m[keep], axis=1, keepdims=True)
    sims = u @ u.T
    got = {(r["CID"], r["rank"]): (r["other_CID"], r["cosine"]) for r in jobs.candidate_similarity(spark, base).collect()}
    for i, cid in enumerate(ids):
        others = sorted((-sims[i, j], ids[j]) for j in range(len(ids)) if j != i)[:5]
        for rank, (neg, other) in enumerate(others, start=1):
            g_other, g_cos = got[(cid, rank)]
            assert abs(g_cos + neg) < 1e-9
            if g_other != other:  # only a floating-point tie may swap neighbours
                assert abs(sims[i, ids.index(g_other)] + neg) < 1e-9


def test_small_blocks_give_the_same_neighbours(spark, matrix):
    base, _, _ = matrix
    totals = jobs.candidate_industry_totals(spark, base)
    one = {(r["CID"], r["rank"]): r["other_CID"] for r in analysis.cosine_neighbours(totals).collect()}
    many = {(r["CID"], r["rank"]): r["other_CID"] for r in analysis.cosine_neighbours(totals, block_rows=37).collect()}
    assert one == many


def test_pca_matches_numpy(spark, matrix):
    base, cids, m = matrix
    x = m - m.mean(axis=0)
    vals, vecs = np.linalg.eigh(x.T @ x / (len(cids) - 1))
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    for j in range(3):
        if top[np.abs(top[:, j]).argmax(), j] < 0:
            top[:, j] = -top[:, j]
    exp = x @ top
    got = {r["CID"]: (r["pc1"], r["pc2"], r["pc3"]) for r in jobs.industry_pca(spark, base).collect()}
    for i, cid in enumerate(cids):
        assert np.allclose(got[cid], exp[i], rtol=1e-6, atol=1e-6 * np.abs(exp).max())


def test_pivot_is_zero_filled_and_keeps_case_distinct_codes(spark):
    rows = [(2016, "N1", "b2000", 1.0), (2016, "N1", "B2000", 2.0), (2016, "N2", "A1000", 3.0), (2014, "N1", "A1000", 4.0)]
    totals = spark.createDataFrame(rows, "Cycle int, CID string, industry string, amount double")
    wide = analysis.pivot_industries(totals, ["Cycle", "CID"])
    assert wide.columns == ["Cycle", "CID", "A1000", "B2000", "b2000#2"]
    got = {(r[0], r[1]): tuple(r[2:]) for r in wide.collect()}
    assert got == {(2016, "N1"): (0.0, 2.0, 1.0), (2016, "N2"): (3.0, 0.0, 0.0), (2014, "N1"): (4.0, 0.0, 0.0)}


def test_pivot_of_totals_keeps_every_cell(spark, matrix):
    base, cids, m = matrix
    wide = jobs.pivot_industries(spark, base).where("Cycle = 2016")
    names = wide.columns[2:]
    got = {r["CID"]: [r[n] for n in names] for r in wide.collect()}
    assert sorted(got) == cids
    assert abs(sum(sum(v) for v in got.values()) - m.sum()) < 1e-6 * max(1.0, abs(m.sum()))


def test_cosine_blocks_are_plain_numbers(spark):
    """A list of (industry, amount) becomes one Python object per cell, several times the size of its numbers."""
    totals = spark.createDataFrame([(f"N{c}", i, 1.0 + c) for c in range(3) for i in ("A", "B")], "CID string, industry string, amount double")
    nodes = [analysis.cosine_neighbours(totals)._jdf.queryExecution().analyzed()]
    scored = []
    while nodes:
        node = nodes.pop()
        below = [node.children().apply(n) for n in range(node.children().size())]
        scored += [child.schema().simpleString() for child in below if node.nodeName() == "FlatMapGroupsInPandas"]
        nodes += below
    assert len(scored) == 1 and "array<double>" in scored[0] and "<struct" not in scored[0]
