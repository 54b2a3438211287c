"""The pipe-quoted line splitter against a plain character-by-character reading of the dialect."""

import os

import pytest

from fundtrace.sources import pipe_csv


def split_by_hand(line: str):
    """Reads one line field by field; returns None for a malformed line."""
    fields, i, n = [], 0, len(line)
    while True:
        while i < n and line[i] == " ":
            i += 1
        if i < n and line[i] == "|":
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == "|":
                    if i + 1 < n and line[i + 1] == "|":
                        buf.append("|")
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            while i < n and line[i] == " ":
                i += 1
            if i < n and line[i] != ",":
                return None
            value = "".join(buf)
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            value = line[i:j]
            i = j
        fields.append(value if value != "" else None)
        if i >= n:
            return fields
        i += 1  # the comma


CASES = [
    "|a|,|b|",
    "|a,b|,c",
    "  |x|  ,  y  ",
    "|a||b|,|c|||",
    "|a||",
    "|abc|x,1",
    ",,",
    "a|b,|c\\|",
    "| |,||, ,",
    "|unclosed,field",
    "|15 |,234,,|NA|",
    "1,2,3,",
    "|café|,|ü|",
    "|Peña, J|,|   |, |24K|,NA,|N/A|",
]


@pytest.mark.parametrize("line", CASES)
def test_split_matches_hand_reading(spark, line):
    df = spark.createDataFrame([(line,)], "text string")
    row = pipe_csv.with_fields(df).first()
    expected = split_by_hand(line)
    if expected is None:
        assert row["malformed"] and row["fields"] is None and row["n_fields"] is None
    else:
        assert not row["malformed"]
        assert list(row["fields"]) == expected
        assert row["n_fields"] == len(expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_whole_table_matches_hand_reading(spark, dataset):
    import pyarrow.parquet as pq

    base = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    raw = spark.read.parquet(os.path.join(base, "raw_lines.parquet"))
    got = {(r["path"], r["line_no"]): (r["fields"], r["malformed"]) for r in pipe_csv.scan_pipe_csv(raw).collect()}
    expected = {}
    for r in pq.read_table(os.path.join(base, "raw_lines.parquet")).to_pylist():
        if len(r["value"]) == 0:
            continue
        expected[(r["path"], r["line_no"])] = split_by_hand(r["value"].decode("latin-1"))
    assert set(got) == set(expected)
    for k, fields in expected.items():
        g_fields, g_bad = got[k]
        assert g_bad == (fields is None), k
        if fields is not None:
            assert list(g_fields) == fields, k


def test_count_lines_counts_blank_lines(spark):
    rows = [("f1", 1, b"a"), ("f1", 2, b""), ("f1", 3, b"b"), ("f2", 1, b"x")]
    df = spark.createDataFrame(rows, "path string, line_no bigint, value binary")
    got = {r["path"]: (r["n_lines"], r["n_blank"]) for r in pipe_csv.count_lines(df).collect()}
    assert got == {"f1": (3, 1), "f2": (1, 0)}
