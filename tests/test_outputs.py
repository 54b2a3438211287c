"""Writing jobs: amendment merge, audit sample and reports."""

import csv
from decimal import Decimal
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from fundtrace import jobs
from fundtrace.plans import outputs
from fundtrace.plans.tabulation import Tabulation
from fundtrace.sources.tables import Tables


def base(dataset):
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


def merged_by_hand(rows):
    table = {}
    for r in rows:
        key = (r["Cycle"], r["FECRecNo"])
        if r["Amend"] == "A" or key not in table:
            table[key] = tuple(r[c] for c in outputs.CURRENT_TRANSFER_COLUMNS)
    return table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_upsert_matches_sequential_merge_and_is_idempotent(spark, dataset):
    rows = pq.read_table(os.path.join(base(dataset), "pac_other.parquet")).to_pylist()
    t = Tables(spark, base(dataset))
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "current")
    got = {(r["Cycle"], r["FECRecNo"]): tuple(r) for r in
           outputs.upsert_transfers(t.ordered("pac_other"), path, ["_src_file", "_src_row"]).collect()}
    assert got == merged_by_hand(rows)
    again = {(r["Cycle"], r["FECRecNo"]): tuple(r) for r in
             outputs.upsert_transfers(t.ordered("pac_other"), path, ["_src_file", "_src_row"]).collect()}
    assert again == got


def test_upsert_applies_later_batches_in_order(spark):
    # Made-up transfer filings: an original, two amendments and a late duplicate.
    schema = ("Cycle int, FECRecNo string, Filerid string, RecipID string, Otherid string, Amount decimal(18,2), "
              "Date string, Amend string, Report string, Type string, RealCode string, _src_file string, _src_row bigint")
    first = [(2016, "1", "C1", "N1", "C2", Decimal(10), "01/01/2016", "N", "Q1", "24K", "A1", "f", 0),
             (2016, "2", "C1", "N1", "C2", Decimal(20), "01/01/2016", "N", "Q1", "24K", "A1", "f", 1)]
    later = [(2016, "1", "C1", "N1", "C2", Decimal(11), "02/01/2016", "A", "Q2", "24K", "A1", "g", 0),
             (2016, "2", "C1", "N1", "C2", Decimal(99), "02/01/2016", "N", "Q2", "24K", "A1", "g", 1),
             (2016, "1", "C1", "N1", "C2", Decimal(12), "03/01/2016", "A", "Q3", "24K", "A1", "g", 2),
             (2016, "3", "C1", "N1", "C2", Decimal(30), "03/01/2016", None, "Q3", "24K", "A1", "g", 3)]
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "current")
    order = ["_src_file", "_src_row"]
    outputs.upsert_transfers(spark.createDataFrame(first, schema), path, order)
    got = {r["FECRecNo"]: int(r["Amount"]) for r in outputs.upsert_transfers(spark.createDataFrame(later, schema), path, order).collect()}
    assert got == {"1": 12, "2": 20, "3": 30}


def test_audit_sample_draws_from_population(spark):
    resolved = Tabulation(Tables(spark, base("odd"))).resolved.select(*outputs.AUDIT_COLUMNS)
    population = {tuple(r) for r in resolved.collect()}
    sample = outputs.audit_sample(resolved, seed=7).collect()
    assert len(sample) == 300
    assert all(tuple(r) in population for r in sample)
    empty = outputs.audit_sample(resolved.limit(0)).collect()
    assert empty == []


def test_audit_csv_has_header_and_keeps_padding(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="audit-"), "csv")
    rows = [(2016, "1", "C1", "N1", "C2", Decimal(5), "15 ", "a", True, "C1")]
    df = spark.createDataFrame(rows, "Cycle int, FECRecNo string, Filerid string, RecipID string, Otherid string, "
                                     "Amount decimal(18,2), Type string, RealCode string, filer_is_donor boolean, DonorID string")
    outputs.write_audit_csv(df, out)
    (part,) = glob.glob(os.path.join(out, "part-*.csv"))
    with open(part) as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == list(outputs.AUDIT_COLUMNS)
    assert lines[1][6] == "15 "


def test_reports_are_replaced_on_rerun(spark):
    b = base("odd")
    first = jobs.write_reports(spark, b).count()
    second = jobs.write_reports(spark, b)
    assert second.count() == first
    keys = second.groupBy("level", "Cycle", "entity", "industry").count().where("count > 1").count()
    assert keys == 0
    tab = Tabulation(Tables(spark, b))
    assert second.where("level = 'candidate'").count() == tab.candidate_totals.count()
