"""Typed loads, record slices and line counts, checked against a plain Python reading of the files."""

import os
import re
import tempfile
from collections import Counter
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from fundtrace.functions import codes
from fundtrace.plans import loads
from fundtrace.sources.tables import Tables

from test_pipe_csv import split_by_hand

WIDTH = {"cands": 12, "cmtes": 14, "pacs": 10, "pac_other": 24, "indivs": 23}
KIND_RE = re.compile(r"(?:^|/)(cands|cmtes|pacs|pac_other|indivs)([0-9]{2})\.txt$")


def base(dataset):
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


def raw_rows(dataset):
    seen = {}
    for r in pq.read_table(os.path.join(base(dataset), "raw_lines.parquet")).to_pylist():
        seen[(r["path"], r["line_no"])] = r["value"]
    return seen


def is_decimal(text):
    if text is None:
        return True
    if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", text):
        return False
    try:
        return abs(Decimal(text)) < Decimal(10) ** 16
    except InvalidOperation:
        return False


def expected_records(dataset, tokens_to_null=False):
    """(kind, cycle, path, line_no, fields or None) for every record, and its keep decision."""
    out = []
    for (path, line_no), value in raw_rows(dataset).items():
        m = KIND_RE.search(path)
        text = value.decode("latin-1")
        if not m or text.strip() == "":
            continue
        kind, cycle = m.group(1), 2000 + int(m.group(2))
        fields = split_by_hand(text)
        if fields is not None and tokens_to_null:
            fields = [None if f in codes.NULL_TOKENS else f for f in fields]
        ok = fields is not None and len(fields) == WIDTH[kind]
        if ok:
            try:
                int(fields[0])
            except (TypeError, ValueError):
                ok = False
        if ok and kind in ("pacs", "pac_other", "indivs"):
            amount_idx = {"pacs": 4, "pac_other": 11, "indivs": 9}[kind]
            ok = is_decimal(fields[amount_idx])
        out.append((kind, cycle, path, line_no, fields, ok))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_load_counts_match_plain_reading(spark, dataset):
    out = tempfile.mkdtemp(prefix="load-")
    t = Tables(spark, base(dataset))
    schemas = {k: t.table(k).schema for k in loads.KINDS}
    got = {(r["kind"], r["Cycle"]): (r["kept"], r["rejected"])
           for r in loads.load_cycle_tables(t.raw_lines, schemas, out).collect()}
    exp = Counter()
    for kind, cycle, _, _, _, ok in expected_records(dataset):
        exp[(kind, cycle, ok)] += 1
    keys = {(k, c) for k, c, _ in exp}
    assert got == {(k, c): (exp[(k, c, True)], exp[(k, c, False)]) for k, c in keys}

    # A second run, and a run over one cycle only, leave every partition with its records once.
    again = {(r["kind"], r["Cycle"]): (r["kept"], r["rejected"])
             for r in loads.load_cycle_tables(t.raw_lines, schemas, out).collect()}
    assert again == got
    only_2016 = t.raw_lines.where("path like '%16.txt'")
    loads.load_cycle_tables(only_2016, schemas, out)
    counts = {(r["Cycle"]): r["n"] for r in spark.read.parquet(f"{out}/indivs").groupBy("Cycle").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()}
    assert counts == {c: got[("indivs", c)][0] for c in counts}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ingested_gifts_match_plain_reading(spark, dataset):
    out = tempfile.mkdtemp(prefix="ingest-")
    t = Tables(spark, base(dataset))
    df = loads.ingest_individual_gifts(t.raw_lines, t.indivs.schema, out)
    got = {(r["path"], r["line_no"]): r for r in df.collect()}
    exp = {(p, n): f for kind, _, p, n, f, ok in expected_records(dataset, tokens_to_null=True) if kind == "indivs" and ok}
    assert set(got) == set(exp)
    names = t.indivs.columns
    for key, fields in exp.items():
        row = got[key]
        for name, value in zip(names, fields):
            if name == "Cycle":
                assert row[name] == int(value)
            elif name == "Amount":
                assert row[name] == (None if value is None else Decimal(value).quantize(Decimal("0.01")))
            else:
                assert row[name] == value, (key, name)


@pytest.mark.parametrize("skip,take", [(100, 50), (0, 3), (5000, 10)])
def test_slice_rows_matches_plain_reading(spark, skip, take):
    t = Tables(spark, base("sf0.01"))
    got = sorted(tuple(r) for r in loads.slice_rows(t.raw_lines, skip, take).collect())
    per_file = {}
    for (path, line_no), value in sorted(raw_rows("sf0.01").items()):
        if re.search(r"indivs[0-9]{2}\.txt$", path) and len(value) > 0:
            per_file.setdefault(path, []).append((line_no, value))
    exp = []
    for path, lines in per_file.items():
        for rec_no, (line_no, value) in enumerate(lines, start=1):
            if skip < rec_no <= skip + take:
                f = split_by_hand(value.decode("latin-1"))
                typ = f[15] if f is not None and len(f) > 15 else None
                if typ in codes.SUPPORT_TYPES:
                    exp.append((path, line_no, rec_no, f[1], typ))
    assert got == sorted(exp)


def test_slice_numbering_crosses_blocks(spark):
    rows = [("f", n, b"x" if n % 7 else b"") for n in range(1, 60)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, value binary")
    got = loads.number_records(df.where("length(value) > 0"), 10, 30, block=8).orderBy("line_no").collect()
    nonblank = [n for n in range(1, 60) if n % 7]
    assert [(r["line_no"], r["record_no"]) for r in got] == [(n, i) for i, n in enumerate(nonblank, 1) if 10 <= i <= 30]
