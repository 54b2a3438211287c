"""Totals over versions of the input, straight from raw lines, and outputs that a stop midway leaves whole."""

import os
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import functions as F

from fundtrace import jobs
from fundtrace.plans import loads, outputs, versions
from fundtrace.plans.tabulation import Tabulation
from fundtrace.session import path_exists, read_note, write_note
from fundtrace.sources.layouts import LAYOUTS
from fundtrace.sources.tables import ORDER_COLS, GivenTables, Tables

from conftest import assert_same_rows


def given(spark, base, **changed):
    t = Tables(spark, base)
    frames = {k: t.table(k) for k in ("pacs", "pac_other", "indivs", "catcodes")} | {k: t.ordered(k) for k in ("cands", "cmtes")}
    frames["pac_other"] = t.ordered("pac_other")
    return GivenTables(spark, frames | changed)


def test_layouts_are_those_of_the_tables(spark, sf001):
    for kind, layout in LAYOUTS.items():
        assert spark.createDataFrame([], layout).schema == Tables(spark, sf001).table(kind).schema


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_repeated_filings_impact(spark, request, dataset, tmp_path):
    base = request.getfixturevalue(dataset)
    t = Tables(spark, base)
    once = outputs.upsert_transfers(t.ordered("pac_other"), str(tmp_path / "transfers"), list(ORDER_COLS))
    clean = given(spark, base, pacs=t.pacs.distinct(), indivs=t.indivs.distinct(), pac_other=once)
    total = lambda tables, name: Tabulation(tables).candidate_totals.groupBy("Cycle", "CID").agg(F.sum("amount").alias(name))
    expected = total(t, "as_filed").join(total(clean, "corrected"), ["Cycle", "CID"], "full").na.fill(0.0)
    got = versions.repeated_filings_impact(t)
    assert_same_rows(got, expected)
    assert got.where("abs(as_filed - corrected) > 1").count() > 0
    # Where nothing is repeated, both are equal.
    clean = GivenTables(spark, clean.frames | {"pac_other": once.withColumns({ORDER_COLS[0]: F.lit("f"), ORDER_COLS[1]: F.monotonically_increasing_id()})})
    assert versions.repeated_filings_impact(clean).where("abs(as_filed - corrected) > 1e-6 * (1 + abs(as_filed))").count() == 0


def test_only_changed_cycles_are_computed_anew(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    uncoded = Tables(spark, sf001).indivs.withColumn("RealCode", F.when(F.col("Cycle") != 2016, F.col("RealCode")))
    deliveries = [given(spark, sf001, indivs=uncoded), given(spark, sf001), given(spark, sf001)]
    for n, tables in enumerate(deliveries, 1):
        got = versions.refresh_totals(tables, store)
        assert_same_rows(got.drop("computed_in"), Tabulation(tables).candidate_totals)
        assert {tuple(r) for r in got.select("Cycle", "computed_in").distinct().collect()} == {(2010, 1), (2012, 1), (2014, 1), (2016, 2 if n > 1 else 1)}
    # A cycle that is no longer delivered goes.
    later = GivenTables(spark, {k: v.where("Cycle > 2010") if "Cycle" in v.columns else v for k, v in deliveries[1].frames.items()})
    assert {r[0] for r in versions.refresh_totals(later, store).select("Cycle").distinct().collect()} == {2012, 2014, 2016}


def test_totals_from_lines_equal_those_of_loaded_tables(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    frames = loads.tables_from_lines(t.raw_lines, str(tmp_path / "rejected"))
    counts = {(r["kind"], r["Cycle"]): (r["kept"], r["rejected"]) for r in loads.load_cycle_tables(t.raw_lines, LAYOUTS, str(tmp_path / "loaded")).collect()}
    kept = Counter({(k, r["Cycle"]): r["count"] for k, df in frames.items() for r in df.groupBy("Cycle").count().collect()})
    assert {k: v[0] for k, v in counts.items() if v[0]} == kept
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == sum(v[1] for v in counts.values())
    got = jobs.totals_from_source_files(spark, sf001)
    expected = Tabulation(GivenTables(spark, frames | {"catcodes": t.catcodes})).candidate_totals
    assert_same_rows(got, expected)
    assert got.count() > 0


def test_a_load_replaces_its_cycles_even_with_nothing(spark, tmp_path):
    # Made-up candidate lines; a short one is rejected.
    good = b"2016,|H0AA00001|,|N00000001|,|Ann Lee (D)|,|D|,|AA01|,,,|Y|,,,"
    out = str(tmp_path / "out")

    def load(**files):
        rows = [(f"spending_data/a/{name}.txt", i, bytearray(v)) for name, lines in files.items() for i, v in enumerate(lines, 1)]
        return {(r["Cycle"]): (r["kept"], r["rejected"]) for r in loads.load_cycle_tables(spark.createDataFrame(rows, "path string, line_no bigint, value binary"), LAYOUTS, out).collect()}

    stored = lambda name: Counter(r["Cycle"] for r in spark.read.parquet(f"{out}/{name}").collect())
    assert load(cands16=[good, good[:30]], cands14=[good.replace(b"2016", b"2014"), good[:30]]) == {2016: (1, 1), 2014: (1, 1)}
    assert load(cands16=[good, good]) == {2016: (2, 0)}
    assert (stored("cands"), stored("quarantine")) == ({2016: 2, 2014: 1}, {2014: 1})
    assert load(cands16=[good[:30]]) == {2016: (0, 1)}
    assert (stored("cands"), stored("quarantine")) == ({2014: 1}, {2016: 1, 2014: 1})


def test_the_tabulation_runs_on_loaded_tables(spark, sf001, tmp_path):
    """Loaded tables keep the order of their files, which decides the first row of a candidate or committee."""
    t = Tables(spark, sf001)
    loads.load_cycle_tables(t.raw_lines.repartition(5), LAYOUTS, str(tmp_path))
    t.catcodes.write.parquet(f"{tmp_path}/catcodes")
    loaded = Tables(spark, str(tmp_path), cycles=[2016], suffix="")
    split, _ = loads.split_records(t.raw_lines)
    records = {k: loads.typed_records(split, k, v).where("reason is null and Cycle = 2016").withColumnsRenamed({"path": ORDER_COLS[0], "line_no": ORDER_COLS[1]}) for k, v in LAYOUTS.items()}
    expected = Tabulation(GivenTables(spark, records | {"catcodes": t.catcodes})).candidate_totals
    assert expected.count() > 0
    assert_same_rows(Tabulation(loaded).candidate_totals, expected)
    in_order = loaded.ordered("cmtes").orderBy(*ORDER_COLS).select("CmteID", "PACShort").collect()
    assert in_order == records["cmtes"].orderBy(*ORDER_COLS).select("CmteID", "PACShort").collect()


def test_ingested_gifts_are_those_of_this_run(spark, sf001, tmp_path):
    lines = Tables(spark, sf001).raw_lines
    loads.ingest_individual_gifts(lines, LAYOUTS["indivs"], str(tmp_path))
    again = loads.ingest_individual_gifts(lines.where("path like '%indivs16.txt'"), LAYOUTS["indivs"], str(tmp_path))
    assert {r[0] for r in again.select("Cycle").distinct().collect()} == {2016}
    assert {r[0] for r in spark.read.parquet(f"{tmp_path}/indivs").select("Cycle").distinct().collect()} == {2010, 2012, 2014, 2016}


REPORT = "level string, Cycle int, entity string, industry string, amount double"


def test_reports_of_vanished_cycles_go_and_old_ones_outlive_a_stop(spark, tmp_path):
    out = str(tmp_path / "reports")
    rows = [("candidate", c, f"N{i}", f"A{j}", 1.0) for c in (2014, 2016) for i in range(20) for j in (2, 1)] + [("party", 2016, None, "A1", 2.0)]
    everything = spark.createDataFrame(rows, REPORT)
    assert outputs.write_reports(everything, out).count() == 81
    failing = everything.withColumn("amount", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        outputs.write_reports(failing, out)
    assert spark.read.parquet(outputs.current_run(spark, out)).count() == 81
    assert sorted(map(tuple, outputs.write_reports(everything.where("Cycle = 2016 and level = 'party'"), out).collect())) == [rows[-1]]
    assert spark.read.parquet(outputs.current_run(spark, out)).count() == 1


def test_report_files_in_turn_are_sorted(spark, tmp_path):
    rows = [("candidate", 2016, f"N{i % 50:02}", f"A{i // 50}", float(i)) for i in range(500)]
    outputs.write_reports(spark.createDataFrame(rows, REPORT).repartition(7), str(tmp_path))
    folder = f"{outputs.current_run(spark, str(tmp_path))}/level=candidate/Cycle=2016"
    read = [tuple(r) for f in sorted(os.listdir(folder)) if f.endswith(".parquet") for r in spark.read.parquet(f"{folder}/{f}").collect()]
    assert read == sorted(r[2:] for r in rows)


def test_an_interrupted_merge_is_finished_by_the_next(spark, sf001, tmp_path, monkeypatch):
    t, path = Tables(spark, sf001), str(tmp_path / "current")
    arriving = t.ordered("pac_other")
    expected = sorted(map(str, outputs.upsert_transfers(arriving, path, list(ORDER_COLS)).collect()))
    put = outputs._overwrite_partitions

    def stop_after_some(df, *args):
        df.where("Cycle = 2010").limit(0).write.mode("overwrite").parquet(f"{path}/Cycle=2010")
        raise RuntimeError("stopped")

    monkeypatch.setattr(outputs, "_overwrite_partitions", stop_after_some)
    with pytest.raises(RuntimeError):
        outputs.upsert_transfers(arriving.where("Cycle < 2014"), path, list(ORDER_COLS))
    monkeypatch.setattr(outputs, "_overwrite_partitions", put)
    assert sorted(map(str, outputs.upsert_transfers(arriving.where("Cycle = 2016"), path, list(ORDER_COLS)).collect())) == expected
    assert not path_exists(spark, f"{path}-merged")


def test_every_transfer_is_equally_likely_in_the_sample(spark):
    # Unequal parts: 1, 3, 0 and 16 rows.
    parts = [spark.range(a, b).select(*(F.col("id").cast("string").alias(c) for c in outputs.AUDIT_COLUMNS)).coalesce(1) for a, b in ((0, 1), (1, 4), (4, 4), (4, 20))]
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    drawn = Counter(r["FECRecNo"] for r in outputs.audit_sample(rows, 20_000, seed=5).collect())
    assert sum(drawn.values()) == 20_000 and len(drawn) == 20
    assert all(abs(n - 1000) < 150 for n in drawn.values())


def test_notes(spark, tmp_path):
    path = str(tmp_path / "note")
    assert read_note(spark, path) is None
    for text in ("one", "two"):
        write_note(spark, path, text)
        assert read_note(spark, path) == text
