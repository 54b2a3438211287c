"""Laws of the tabulation on whole tables, and checks on the flagship's physical plan."""

import os
from collections import defaultdict

import pytest

from fundtrace import jobs
from fundtrace.plans.tabulation import Tabulation
from fundtrace.sources.tables import Tables


@pytest.fixture(scope="module")
def odd_tab(spark):
    return Tabulation(Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")))


def test_shares_sum_to_one(odd_tab):
    sums = defaultdict(float)
    for r in odd_tab.receipt_shares.collect():
        sums[(r["Cycle"], r["committee"])] += r["share"]
    assert sums and all(abs(v - 1.0) < 1e-9 for v in sums.values())


def test_attributed_money_equals_outflow_of_funded_committees(odd_tab):
    funded = {(r["Cycle"], r["committee"]) for r in odd_tab.receipt_shares.collect()}
    outflow = sum(float(r["amount"]) for r in odd_tab.party_outflows.collect() if (r["Cycle"], r["committee"]) in funded)
    attributed = sum(r["amount"] for r in odd_tab.attributed.collect())
    assert abs(outflow - attributed) < 1e-6 * max(1.0, abs(outflow))


def test_result_does_not_depend_on_partitioning(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.catalog.clearCache()
            results.append({(r["Cycle"], r["CID"], r["industry"]): r["amount"]
                            for r in jobs.totals_by_cycle(spark, base).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    a, b = results
    assert set(a) == set(b)
    assert all(abs(a[k] - b[k]) < 1e-6 * max(1.0, abs(a[k])) for k in a)


def test_all_cycles_in_one_job_equal_one_cycle_at_a_time(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    every = {(r["CID"], r["industry"]): r["amount"]
             for r in jobs.totals_by_cycle(spark, base).where("Cycle = 2016").collect()}
    one = {(r["CID"], r["industry"]): r["amount"] for r in jobs.candidate_industry_totals(spark, base).collect()}
    assert set(every) == set(one)
    assert all(abs(every[k] - one[k]) < 1e-6 * max(1.0, abs(one[k])) for k in one)


def test_flagship_plan_has_no_cartesian_product_or_python(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = jobs.candidate_industry_totals(spark, base)._jdf.queryExecution().executedPlan().toString()
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan
    assert "PushedFilters: [IsNotNull(Cycle), EqualTo(Cycle,2016)" in plan
