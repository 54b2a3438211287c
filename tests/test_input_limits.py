"""Inputs without a size limit, and outputs that survive being written."""

import logging
import os

from fundtrace import jobs
from fundtrace.plans import loads
from fundtrace.plans.analysis import distinct_names
from fundtrace.plans.donors import resolve_donors
from fundtrace.sources.pipe_csv import scan_pipe_csv
from fundtrace.sources.tables import Tables


def test_line_with_twenty_thousand_fields(spark):
    rows = [("spending_data/a/pacs16.txt", 1, bytearray(b",".join([b"|x|"] * 20_000)))]
    r = scan_pipe_csv(spark.createDataFrame(rows, "path string, line_no bigint, value binary")).first()
    assert (r["n_fields"], r["malformed"]) == (20_000, False)


def test_names_that_differ_in_case_stay_apart():
    assert distinct_names(["A1", "Z5", "a1", "a1#2", "z5"], ["CID"]) == ["A1", "Z5", "a1#3", "a1#2", "z5#2"]


def test_pivot_can_be_written_and_read(spark, sf001, tmp_path):
    wide = jobs.pivot_industries(spark, sf001)
    wide.write.parquet(str(tmp_path / "wide"))
    back = spark.read.parquet(str(tmp_path / "wide"))
    assert back.columns == wide.columns
    keys = [c for c, t in wide.dtypes if t != "double"]
    money = [c for c in back.columns if c not in keys]
    total = sum(sum(r[c] for c in money) for r in back.collect())
    expected = sum(float(r["amount"]) for r in jobs.totals_by_cycle(spark, sf001).collect())
    assert abs(total - expected) < 1e-3 * max(1, abs(expected))


def test_corrected_lines_leave_the_quarantine(spark, odd, tmp_path):
    t = Tables(spark, odd)
    schemas = {k: t.table(k).schema for k in loads.KINDS}
    path = "spending_data/a/cands16.txt"
    # Made-up candidate rows; the first version of the second one lacks its last fields.
    good = b"2016,|H0AA00001|,|N00000001|,|Ann Lee (D)|,|D|,|AA01|,,,|Y|,,,"
    load = lambda *lines: loads.load_cycle_tables(
        spark.createDataFrame([(path, i, bytearray(v)) for i, v in enumerate(lines, 1)], "path string, line_no bigint, value binary"),
        schemas, str(tmp_path / "out")).collect()
    assert [(r["kept"], r["rejected"]) for r in load(good, good[:40])] == [(1, 1)]
    assert [(r["kept"], r["rejected"]) for r in load(good, good.replace(b"00001", b"00002"))] == [(2, 0)]


def test_dropped_transfers_are_reported(spark, sf001, caplog):
    with caplog.at_level(logging.WARNING):
        jobs.resolve_transfers(spark, sf001)
    audit = {r["Cycle"]: r for r in jobs.direction_audit(spark, sf001).collect() if r["n_unknown"]}
    assert audit and len(caplog.messages) == len(audit)
    for r in audit.values():
        assert any(f"cycle {r['Cycle']}: dropping {r['n_unknown']} of {r['n_rows']}" in m and str(r["unknown_amount"]) in m for m in caplog.messages)


def test_retired_namesakes_stay_apart(spark):
    # Made-up donors who share a name and a stated occupation only.
    rows = [(2016, f"T{z}", None, "SMITH, JOHN", z, "RETIRED", "f", i) for i, z in enumerate(("10001", "20002", "30003"))]
    df = spark.createDataFrame(rows, "Cycle int, FECTransID string, ContribID string, Contrib string, Zip string, Employer string, _src_file string, _src_row bigint")
    assert resolve_donors(df).select("donor_id").distinct().count() == 3
