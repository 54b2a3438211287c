"""Sectors, offices, employers and missing industries, on rows worked by hand."""

from decimal import Decimal

from fundtrace.plans import influence, network
from fundtrace.streaming.running import _replace_keys


def test_median_share_counts_unfunded_candidates_as_zero(spark):
    shares = spark.createDataFrame([(2016, "N1", "A", 0.4), (2016, "N1", "B", 0.6), (2016, "N2", "A", 1.0), (2016, "N3", "A", 1.0), (2016, "N4", "B", None)],
                                   "Cycle int, CID string, industry string, share double")
    cands = spark.createDataFrame([(2016, "N1", "H1"), (2016, "N2", "H2"), (2016, "N3", "x3")], "Cycle int, CID string, FECCandID string")
    got = {tuple(r) for r in influence.funding_mix_by_office(shares, cands).collect()}
    assert got == {(2016, "House", "A", 2, 2, 0.7), (2016, "House", "B", 2, 1, 0.3), (2016, None, "A", 1, 1, 1.0)}


def test_flow_edges(spark):
    out = spark.createDataFrame([(2016, "C1", "C9", 60), (2016, "C1", "N2", 20), (2016, "C1", "C8", 5), (2016, "C2", "N2", 7)], "Cycle int, committee string, recipient_id string, amount long")
    receipts = spark.createDataFrame([(2016, "C1", "A1", 30), (2016, "C1", "a1", 10), (2016, "C2", "A1", 0)], "Cycle int, committee string, industry string, amount long")
    c2c = spark.createDataFrame([(2016, "C9", "N1")], "Cycle int, CmteID string, CID string")
    sectors = spark.createDataFrame([("A1", "Farms")], "Catcode string, Sector string")
    got = {tuple(r) for r in influence.industry_flow_edges(out, receipts, c2c, sectors).collect()}
    assert got == {(2016, "Farms", "C1", "N1", 45.0), (2016, None, "C1", "N1", 15.0), (2016, "Farms", "C1", "N2", 15.0), (2016, None, "C1", "N2", 5.0)}


GIFT = "Cycle int, FECTransID string, ContribID string, RecipID string, Employer string, Amount decimal(18,2), RealCode string, Date string"


def test_missing_industries(spark):
    def gift(i, donor, employer, code):
        return (2016, i, donor, "N1", employer, Decimal(5), code, None)

    rows = [gift("1", "d", "Acme", "B1"), gift("2", "d", "Acme", "A1"), gift("3", "e", "ACME ", "C1"), gift("4", "f", "acme", "C1"), gift("5", "g", "Retired", "D1"), gift("6", "h", None, "Z9"),
            gift("7", "d", "Acme", "NAN"), gift("8", "", " acme", "NAN"), gift("9", None, "RETIRED", "NAN"), gift("10", "h", None, "NAN")]
    uncounted = spark.createDataFrame([("Z9",)], "Catcode string")
    got = {r["FECTransID"]: (r["inferred_code"], r["basis"]) for r in influence.infer_missing_industries(spark.createDataFrame(rows, GIFT), uncounted).collect()}
    assert got == {"7": ("A1", "donor"), "8": ("C1", "employer"), "9": (None, None), "10": (None, None)}


def test_client_spend(spark):
    income = spark.createDataFrame([("Acme Labs", 2015, 2, Decimal(10)), ("ACME  labs", 2015, 1, None), ("Other", 2015, 1, Decimal(3)), (None, 2015, 1, Decimal(9))],
                                   "clientName string, reportYear int, n_reports long, income decimal(28,2)")
    clients = spark.createDataFrame([(1, "Acme Labs", "Acme"), (1, "Acme Labs", "ACME"), (2, "Other", "X"), (3, "Other", "Y")], "ClientID long, ClientName string, Orgname string")
    gifts = spark.createDataFrame([(2016, "1", "d", "N1", "acme", Decimal(5), "A1", "02/03/2015"), (2016, "2", "d", "N1", "ACME", Decimal(-2), "A1", "12/31/2015"),
                                   (2016, "3", "d", "N1", "ACME", Decimal(7), "A1", "02/30/2015")], GIFT)
    got = {tuple(r) for r in influence.client_spend_vs_contributions(income, clients, gifts).collect()}
    assert got == {("ACME", 2015, 3, Decimal(10), 2, Decimal(3)), ("OTHER", 2015, 1, Decimal(3), 0, Decimal(0))}


def test_unstable_cycle_leaves_the_others_alone(spark, caplog):
    money = "Cycle int, committee string, {} string, amount double"
    # In 2014 refunds make each of two committees pass on twice what it takes in.
    receipts = spark.createDataFrame([(2014, "C1", "A", -50.0), (2014, "C2", "A", -50.0), (2016, "C1", "A", 50.0), (2016, "C2", "B", 50.0)], money.format("industry"))
    out = spark.createDataFrame([(2014, "C1", "C2", 100.0), (2014, "C2", "C1", 100.0), (2014, "C1", "N1", 8.0), (2016, "C1", "C2", 50.0), (2016, "C2", "N1", 8.0)], money.format("recipient_id"))
    direct = spark.createDataFrame([(2014, "N1", "A", 1.0)], "Cycle int, recipient_id string, industry string, amount double")
    got = {tuple(r) for r in network.multi_hop_attribution(direct, out, receipts, spark.createDataFrame([("Z5",)], "Catcode string")).collect()}
    assert got == {(2014, "N1", "A", 1.0), (2016, "N1", "A", 4.0), (2016, "N1", "B", 4.0)}
    assert "cycle 2014" in caplog.text and "C1, C2" in caplog.text


def test_replayed_batch_restores_a_lost_partition(spark, tmp_path):
    batch = spark.createDataFrame([(2016, "N1", 5)], "Cycle int, RecipID string, n long")
    first = spark.createDataFrame([(2016, "N2", 7), (2014, "N2", 1)], "Cycle int, RecipID string, n long")
    table, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    _replace_keys(first, table, ["Cycle", "RecipID"], 0, staging)
    _replace_keys(batch, table, ["Cycle", "RecipID"], 1, staging)
    # As after a stop between deleting the old partition and moving the new one in.
    (tmp_path / "table" / "Cycle=2016").rename(tmp_path / "lost")
    _replace_keys(batch, table, ["Cycle", "RecipID"], 1, staging)
    got = {(r["Cycle"], r["RecipID"], r["n"]) for r in spark.read.parquet(table).collect()}
    assert got == {(2014, "N2", 1), (2016, "N1", 5), (2016, "N2", 7)}
