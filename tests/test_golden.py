"""A small hand-worked case that reaches every direction rule and routing branch.

All rows are made up for the test. Expected values were worked out by hand from
the tabulation's definition; tables are written as Parquet files in the order
given, which is their filing order.
"""

import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundtrace.functions import codes
from fundtrace.plans.tabulation import Tabulation
from fundtrace.sources.tables import Tables

CYCLE = 2016

CATCODES = [("A1000",), ("B2000",), ("Z5100",), ("Z5200",), ("Z9999",)]
CANDS = [("N1", "H1", "D", "CA01"), ("N1", "H9", "D", "CA02"), ("N2", "H2", "R", "TX02"), ("N2", "H2", "R", "TX02")]
CMTES = [("CP1", "CP1", "Z5100"), ("CP2", "CP2", "Z5200"), ("CP3", "CP3", "Z5200"),
         ("CA1", "N1", "Z1200"), ("CB1", "N2", "Z1100"), ("CX1", "CX1", "A1000")]
PACS = [("CX1", "N1", 1000, "a1000", "24K"), ("CX1", "N2", 500, None, "24K"), ("CP1", "N1", 400, "Z5100", "24K"),
        ("CP2", "N2", 900, "Z5200", "24K"), ("CX1", "N2", 700, "A1000", "24A")]
PAC_OTHER = [("CX1", "N1", None, 50, "A1000", "24K"), ("CP1", "CP1", "CX1", 300, "A1000", "18K"),
             ("CX1", "CA1", "CA1", 200, "A1000", "24K"), ("CP1", "N2", "H2", 200, "Z5100", "24K"),
             ("CX1", "N1", "CA1", 60, "b2000", "24K"), ("CB1", "N2", "CX1", 80, "A1000", "18K"),
             ("CX1", "N1", "H9", 70, "A1000", "24K"), ("CP2", "CP1", "CP1", 100, "Z5200", "24G"),
             ("CX1", "N1", "CA1", 30, None, "24K")]
INDIVS = [("CP1", 600, "b2000", "15 "), ("N1", 250, "B2000", "15 "), ("N1", -50, "B2000", "22Y"),
          ("CX1", 999, "A1000", "15 "), ("CP3", 40, "A1000", "15 "), ("N2", 11, "A1000", "19 "),
          ("N2", 13, "A1000", "18L"), ("N2", 5000, "Z9999", "15C")]


def write_table(folder, name, schema, rows, columns):
    """Rows of ``columns`` in order; every other column of the real schema is null."""
    data = {f.name: [] for f in schema}
    for row in rows:
        values = dict(zip(columns, row))
        for f in schema:
            if f.name == "Cycle":
                data[f.name].append(CYCLE)
            elif f.name in values:
                v = values[f.name]
                data[f.name].append(Decimal(v) if (v is not None and pa.types.is_decimal(f.type)) else v)
            else:
                data[f.name].append(None)
    pq.write_table(pa.table(data, schema=schema), os.path.join(folder, f"{name}.parquet"))


def build(extra_cmtes=(), extra_indivs=()):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = tempfile.mkdtemp(prefix="golden-")

    def schema(name):
        return pq.read_schema(os.path.join(src, f"{name}.parquet"))

    write_table(folder, "catcodes", schema("catcodes"), CATCODES, ["Catcode"])
    write_table(folder, "cands", schema("cands"), CANDS, ["CID", "FECCandID", "Party", "DistIDRunFor"])
    write_table(folder, "cmtes", schema("cmtes"), CMTES + list(extra_cmtes), ["CmteID", "RecipID", "PrimCode"])
    write_table(folder, "pacs", schema("pacs"), PACS, ["PACID", "CID", "Amount", "RealCode", "Type"])
    write_table(folder, "pac_other", schema("pac_other"), PAC_OTHER,
                ["Filerid", "RecipID", "Otherid", "Amount", "RealCode", "Type"])
    write_table(folder, "indivs", schema("indivs"), INDIVS + list(extra_indivs), ["RecipID", "Amount", "RealCode", "Type"])
    return folder


@pytest.fixture(scope="module")
def golden(spark):
    return Tabulation(Tables(spark, build()))


def close(a, b):
    return abs(float(a) - float(b)) < 1e-9


def test_candidate_totals(golden):
    got = {(r["CID"], r["industry"]): r["amount"] for r in golden.candidate_totals.collect()}
    expected = {
        ("N1", "A1000"): 1320, ("N1", "B2000"): 440, ("N1", "Z5200"): 40, ("N1", "b2000"): 60,
        ("N2", "A1000"): 140, ("N2", "B2000"): 120, ("N2", "NAN"): 500, ("N2", "Z5200"): 20, ("N2", "Z9999"): 5000,
    }
    nonzero = {k: v for k, v in got.items() if abs(v) > 1e-9}
    assert set(nonzero) == set(expected)
    assert all(close(nonzero[k], v) for k, v in expected.items())


def test_intermediates(golden):
    from fundtrace.operators.direction import direction_audit

    (audit,) = direction_audit(golden.classified).collect()
    assert (audit["n_rows"], audit["n_unknown"], audit["unknown_amount"]) == (9, 2, Decimal("120.00"))
    assert close(audit["pct_unknown"], 200 / 9)
    shares = {r["industry"]: r["share"] for r in golden.receipt_shares.where("committee = 'CP1'").collect()}
    assert set(shares) == {"A1000", "B2000", "Z5200"}
    assert close(shares["A1000"], 0.3) and close(shares["B2000"], 0.6) and close(shares["Z5200"], 0.1)
    assert close(sum(r["amount"] for r in golden.direct_totals.collect()), 8039)
    assert close(sum(r["amount"] for r in golden.party_outflows.collect()), 1600)
    assert close(sum(r["amount"] for r in golden.attributed.collect()), 600)
    (g,) = golden.grand_total().collect()
    assert close(g["before_rollup"], 8639) and close(g["after_rollup"], 7640)
    (s,) = golden.sanity_total().collect()
    assert close(s["amount"], 2580)
    assert "Z9999" in codes.DO_NOT_AGGREGATE


def test_second_committee_of_a_candidate_gives_one_row(spark):
    tab = Tabulation(Tables(spark, build(extra_cmtes=[("CA2", "N1", "Z1200")], extra_indivs=[("CA2", 25, "A1000", "15 ")])))
    rows = [r for r in tab.candidate_totals.collect() if r["CID"] == "N1" and r["industry"] == "A1000"]
    assert len(rows) == 1 and close(rows[0]["amount"], 1345)
    (g,) = tab.grand_total().collect()
    assert close(g["after_rollup"], 7665)


def test_committee_netting_to_zero_leaves_others_attributed(spark):
    tab = Tabulation(Tables(spark, build(extra_indivs=[("CP3", -40, "A1000", "22Y")])))
    (g,) = tab.grand_total().collect()
    assert close(g["after_rollup"], 7640)
