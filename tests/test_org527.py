"""Linking 527 expenditures to candidates by name, against a plain search over all names."""

import os
import re

from fundtrace.plans import org527
from fundtrace.sources.tables import Tables


def key(s):
    return re.sub(r"\s+", " ", s).strip().upper()


def brute_force(expends, cands):
    names = {}
    for c in cands:
        k = key(re.sub(r"\s*\([^()]*\)\s*$", "", c["FirstLastP"]))
        if k:
            names.setdefault((c["Cycle"], k), set()).add(c["CID"])
    out = {}
    for e in expends:
        words = key(e["Recipient"]).split(" ")
        found = set()
        for (cycle, k), cids in names.items():
            if cycle != e["Cycle"]:
                continue
            kw = k.split(" ")
            if any(words[i:i + len(kw)] == kw for i in range(len(words))):
                found |= cids
        out[e["ExpID"]] = ("unique" if len(found) == 1 else "ambiguous" if found else "none",
                           next(iter(found)) if len(found) == 1 else None, len(found))
    return out


def test_small_made_up_rows(spark):
    # Made-up candidates and expenditures: namesakes, spacing and case variants.
    cands = spark.createDataFrame(
        [(2016, "N1", "Ann Lee (D)"), (2016, "N2", "Bo  Chan (R)"), (2016, "N3", "Ann Lee (I)"), (2014, "N4", "Cy Dee (R)")],
        "Cycle int, CID string, FirstLastP string")
    exp = spark.createDataFrame(
        [(1, 2016, "Bo Chan for Congress"), (2, 2016, "  bo   chan victory fund"), (3, 2016, "Friends of Ann Lee"),
         (4, 2016, "Cy Dee"), (5, 2016, "Bochan Printing"), (5, 2016, "Bochan Printing")],
        "ExpID bigint, Cycle int, Recipient string")
    got = {r["ExpID"]: (r["status"], r["CID"], r["n_candidates"]) for r in org527.candidate_527_name_match(exp, cands).collect()}
    assert got == {1: ("unique", "N2", 1), 2: ("unique", "N2", 1), 3: ("ambiguous", None, 2),
                   4: ("none", None, 0), 5: ("none", None, 0)}


def test_whole_tables_match_brute_force(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    got = {r["ExpID"]: (r["status"], r["CID"], r["n_candidates"])
           for r in org527.candidate_527_name_match(t.expends527, t.cands).collect()}
    exp = brute_force(t.expends527.collect(), t.cands.collect())
    assert got == exp
    assert any(v[0] == "unique" for v in got.values())
