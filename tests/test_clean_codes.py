"""The opt-in code repair: trimmed types, the stray comma dropped, transfer codes upper-cased."""

import os

from fundtrace.plans.tabulation import Tabulation
from fundtrace.sources import feeds
from fundtrace.sources.tables import Tables


def test_type_matching_exact_by_default_and_trimmed_when_cleaning(spark):
    rows = [("15 ", "a"), ("15", "b"), ("18L", "c"), ("24K ", "d"), ("19 ", "e"), ("20 ", "f"), (None, "g")]
    df = spark.createDataFrame(rows, "Type string, RealCode string")
    exact = {r["RealCode"] for r in feeds.scan_transfers(df, "support").collect()}
    cleaned = {r["RealCode"] for r in feeds.scan_transfers(df, "support", clean_codes=True).collect()}
    assert exact == {"a"}
    assert cleaned == {"A", "B", "C", "D", "E"}


def test_cleaning_counts_lower_case_party_codes_as_party_outflow(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    plain = Tabulation(Tables(spark, base))
    clean = Tabulation(Tables(spark, base), clean_codes=True)
    lower = clean.ledger.where("feed = 'pac_other' and industry like 'Z5%'")
    assert lower.where("not is_party_outflow").count() == 0
    n_plain = plain.ledger.where("feed = 'pac_other' and is_party_outflow").count()
    n_clean = clean.ledger.where("feed = 'pac_other' and is_party_outflow").count()
    assert n_clean >= n_plain
    assert clean.candidate_totals.count() > 0
