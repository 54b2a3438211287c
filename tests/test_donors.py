"""Donor clusters against a plain union-find over the same match keys."""

import os
import re
import unicodedata

from fundtrace.plans import donors
from fundtrace.sources.tables import Tables

NOISE = set(donors.NAME_NOISE)


def words(text):
    text = unicodedata.normalize("NFKD", text.upper())
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    return [w for w in re.sub(r"[^A-Z ]", " ", text).split() if w not in NOISE]


def name_key(contrib):
    if contrib is None:
        return None
    last, sep, given = contrib.partition(",")
    lw, gw = words(last), words(given) if sep else []
    return f"{' '.join(lw)}|{gw[0]}" if lw and gw else None


def keys_of(r):
    out = []
    if r["ContribID"]:
        out.append("id:" + r["ContribID"])
    nk = name_key(r["Contrib"])
    z = r["Zip"][:5] if r["Zip"] and re.match(r"^[0-9]{5}", r["Zip"]) else None
    if nk and z:
        out.append(f"nz:{nk}|{z}")
    emp = r["Employer"]
    if nk and emp is not None:
        norm = re.sub(r"\s+", " ", emp).strip().upper()
        ew = " ".join(words(emp))
        if norm not in donors.EMPLOYER_PLACEHOLDERS and ew:
            out.append(f"ne:{nk}|{ew}")
    return out


def clusters_by_hand(rows):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i, r in enumerate(rows):
        find(("row", i))
        for k in keys_of(r):
            a, b = find(("row", i)), find(("key", k))
            if a != b:
                parent[a] = b
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(find(("row", i)), set()).add(i)
    return {frozenset(g) for g in groups.values()}


def test_clusters_match_union_find(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    ordered = t.ordered("indivs")
    rows = ordered.orderBy("_src_file", "_src_row").collect()
    index = {(r["_src_file"], r["_src_row"]): i for i, r in enumerate(rows)}
    with_ids = donors.gift_rows(ordered).select("row_id", "_src_file", "_src_row").collect()
    row_of = {r["row_id"]: index[(r["_src_file"], r["_src_row"])] for r in with_ids}
    got = {}
    for r in donors.resolve_donors(ordered).collect():
        got.setdefault(r["donor_id"], set()).add(row_of[r["row_id"]])
    assert {frozenset(g) for g in got.values()} == clusters_by_hand(rows)


def test_varied_spellings_join_one_donor(spark):
    # Made-up gift rows: one person written three ways, one namesake elsewhere.
    rows = [
        ("f", 0, 2016, "T1", "U1", "SMITH, JOHN", "12345", "ACME"),
        ("f", 1, 2016, "T2", None, "Smith,  John Q Jr.", "12345-6789", "N/A"),
        ("f", 2, 2016, "T3", "", "SMÍTH, JOHN", "99999", "Acme"),
        ("f", 3, 2016, "T4", None, "SMITH, JOHN", "55555", "INFORMATION REQUESTED"),
    ]
    df = spark.createDataFrame(rows, "_src_file string, _src_row bigint, Cycle int, FECTransID string, "
                                     "ContribID string, Contrib string, Zip string, Employer string")
    got = {r["FECTransID"]: r["donor_id"] for r in donors.resolve_donors(df).collect()}
    assert got["T1"] == got["T2"] == got["T3"] == "U1"
    assert got["T4"] != "U1"
