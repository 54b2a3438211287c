"""Approximate reports within their stated bounds, the cycle check and the missing-value profile."""

import math
import os

import pyarrow.parquet as pq
import pytest

from fundtrace import jobs
from fundtrace.functions import codes
from fundtrace.plans.gifts import approx_distinct_donors


def base(dataset):
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_donors_within_five_percent(spark, dataset):
    exact = {}
    for r in pq.read_table(os.path.join(base(dataset), "indivs.parquet")).to_pylist():
        if r["RecipID"] is not None and r["ContribID"]:
            exact.setdefault((r["Cycle"], r["RecipID"]), set()).add(r["ContribID"])
    got = {(r["Cycle"], r["RecipID"]): r["n_donors"] for r in jobs.approx_distinct_donors(spark, base(dataset)).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= math.ceil(0.05 * len(ids))


def test_approx_quantiles_rank_within_one_percent(spark):
    groups = {}
    for r in pq.read_table(os.path.join(base("sf0.01"), "indivs.parquet")).to_pylist():
        if r["Type"] in codes.SUPPORT_TYPES and r["Amount"] is not None and r["Amount"] > 0:
            code = (r["RealCode"] or "NAN").upper() if r["RealCode"] is not None else "NAN"
            groups.setdefault((r["Cycle"], code), []).append(float(r["Amount"]))
    got = {(r["Cycle"], r["RealCode"]): r for r in jobs.approx_gift_quantiles(spark, base("sf0.01")).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k]["n_gifts"] == n
        slack = max(1, math.ceil(0.01 * n))
        for p, col in ((0.5, "median"), (0.9, "p90")):
            exact_rank = next(i for i, v in enumerate(values, start=1) if i >= p * n)
            ranks = [i for i, v in enumerate(values, start=1) if v == got[k][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack


@pytest.mark.parametrize("year", [1988, 2015, 2018, 2017])
def test_scan_cycle_rejects_years_without_data(spark, year):
    with pytest.raises(ValueError):
        jobs.scan_cycle(spark, base("sf0.01"), year)


def test_scan_cycle_accepts_first_year(spark):
    rows = jobs.scan_cycle(spark, base("sf0.01"), 1990).collect()
    assert sorted(r["table_name"] for r in rows) == sorted(["cands", "cmtes", "pacs", "pac_other", "indivs"])
    assert all(r["n_rows"] == 0 for r in rows)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_missing_value_profile_matches_plain_count(spark, dataset):
    table = pq.read_table(os.path.join(base(dataset), "indivs.parquet"))
    rows = table.to_pylist()
    got = {r["column_name"]: (r["n_rows"], r["n_null"], r["n_token"]) for r in jobs.missing_value_profile(spark, base(dataset)).collect()}
    assert list(got) == table.column_names
    for col in table.column_names:
        values = [r[col] for r in rows]
        tokens = sum(1 for v in values if isinstance(v, str) and v in codes.NULL_TOKENS)
        assert got[col] == (len(rows), sum(v is None for v in values), tokens)


def test_few_donors_take_small_sketches(spark):
    """Sketches that start at their full size would fill a task's memory where there are many recipients."""
    gifts = spark.range(3000).selectExpr("2016 AS Cycle", "concat('N', id % 1500) AS RecipID", "concat('U', id) AS ContribID")
    counts = approx_distinct_donors(gifts)
    assert {r["n_donors"] for r in counts.collect()} == {2}
    # Only an aggregate over objects has buffers that grow; others reserve a full sketch per recipient.
    assert "ObjectHashAggregate" in counts._jdf.queryExecution().sparkPlan().toString()
