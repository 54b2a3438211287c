"""Who stands behind the money: sectors behind party committees, offices and their
usual funders, employers behind lobbying clients, and industries of gifts filed
without a code.

Every side is summed on its join key before it is joined, and lookups that a hot
key meets are written first, so Spark can split the partition that holds that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.functions import codes
from fundtrace.functions.columns import money_sum, name_key, starts_with
from fundtrace.plans.gifts import gift_date
from fundtrace.session import materialize

# Employer texts, as name keys, that name no employer.
NO_EMPLOYER = ("", "N/A", "NA", "NONE", "NULL", "INFORMATION REQUESTED", "RETIRED", "SELF-EMPLOYED", "NOT EMPLOYED", "HOMEMAKER")

# Offices by the first letter of a candidate's federal id.
OFFICES = {"H": "House", "S": "Senate", "P": "President"}


def funding_mix_by_office(shares: DataFrame, cands_first: DataFrame) -> DataFrame:
    """The median share of each industry in candidates' money, per cycle and office.

    A candidate without money from an industry counts as a share of 0. Those cases
    enter the median as one row with their number, not as a row each.
    """
    letter = F.substring("FECCandID", 1, 1)
    office = F.coalesce(*[F.when(letter == k, F.lit(v)) for k, v in OFFICES.items()])
    offices = cands_first.select("Cycle", "CID", office.alias("office"))
    s = materialize(shares.where(F.col("share").isNotNull()).join(offices, ["Cycle", "CID"], "left"), "office_shares")
    group = ["Cycle", "office"]
    everyone = s.groupBy(*group).agg(F.count_distinct("CID").alias("n_candidates"))
    funded = s.groupBy(*group, "industry").agg(F.count(F.lit(1)).alias("n_funded"))
    f, e = funded.alias("f"), everyone.alias("e")
    counts = f.join(e, (F.col("f.Cycle") == F.col("e.Cycle")) & F.col("f.office").eqNullSafe(F.col("e.office"))).select("f.*", "n_candidates")
    none = F.lit(None).cast("bigint")
    rows = s.select(*group, "industry", "share", F.lit(1).cast("bigint").alias("times"), none.alias("n_candidates"), none.alias("n_funded")).unionByName(
        counts.select(*group, "industry", F.lit(0.0).alias("share"), (F.col("n_candidates") - F.col("n_funded")).alias("times"), "n_candidates", "n_funded"))
    return rows.groupBy(*group, "industry").agg(
        F.max("n_candidates").alias("n_candidates"), F.max("n_funded").alias("n_funded"), F.percentile("share", 0.5, F.col("times")).alias("median_share"))


def industry_flow_edges(outflows: DataFrame, receipts: DataFrame, c2c: DataFrame, catcodes_first: DataFrame) -> DataFrame:
    """Money from each sector through each party committee to each candidate, per cycle.

    A committee's spending is spread over sectors by their part in its receipts;
    committees whose receipts are missing or sum to 0 give no rows.
    """
    named = c2c.select("Cycle", F.col("CmteID").alias("recipient_id"), F.col("CID").alias("_cid"))
    paid = (outflows.join(named, ["Cycle", "recipient_id"], "left").withColumn("CID", F.coalesce("_cid", "recipient_id"))
            .where(starts_with("CID", codes.CANDIDATE_PREFIX)).groupBy("Cycle", "committee", "CID").agg(F.sum("amount").alias("paid")))
    sectors = catcodes_first.select(F.col("Catcode").alias("industry"), F.col("Sector").alias("sector"))
    taken = receipts.join(sectors, "industry", "left").groupBy("Cycle", "committee", "sector").agg(F.sum("amount").alias("taken"))
    total = receipts.groupBy("Cycle", "committee").agg(F.sum("amount").alias("total")).where("total != 0")
    amount = F.col("paid").cast("double") * F.col("taken").cast("double") / F.col("total").cast("double")
    return paid.join(taken.join(total, ["Cycle", "committee"]), ["Cycle", "committee"]).select("Cycle", "sector", "committee", "CID", amount.alias("amount"))


def _commonest_code(evidence: DataFrame, key: str, out: str) -> DataFrame:
    """The most frequent industry code per ``key``; the smallest of equally frequent ones."""
    counted = evidence.where(F.col(key).isNotNull()).groupBy(key, "RealCode").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(key).agg(F.min(F.struct(-F.col("n"), "RealCode"))["RealCode"].alias(out))


def infer_missing_industries(gifts: DataFrame, uncounted_codes: DataFrame) -> DataFrame:
    """Gifts without an industry code, with the code that the donor's other gifts, or else colleagues' gifts, have most often.

    ``uncounted_codes(Catcode)`` are codes that name no industry and prove nothing.
    """
    employer = name_key("Employer")
    g = gifts.withColumn("_donor", F.when(F.col("ContribID") != "", F.col("ContribID"))).withColumn("_employer", F.when(~employer.isin(*NO_EMPLOYER), employer))
    evidence = g.where(F.col("RealCode") != codes.MISSING_CODE).join(uncounted_codes.select(F.col("Catcode").alias("RealCode")), "RealCode", "left_anti")
    by_donor = materialize(_commonest_code(evidence, "_donor", "_by_donor"), "donor_codes")
    by_employer = materialize(_commonest_code(evidence, "_employer", "_by_employer"), "employer_codes")
    filled = g.where(F.col("RealCode") == codes.MISSING_CODE).join(by_donor, "_donor", "left").join(by_employer, "_employer", "left")
    basis = F.when(F.col("_by_donor").isNotNull(), "donor").when(F.col("_by_employer").isNotNull(), "employer")
    return filled.select("Cycle", "FECTransID", "ContribID", "RecipID", "Employer", "Amount", F.coalesce("_by_donor", "_by_employer").alias("inferred_code"), basis.alias("basis"))


def client_spend_vs_contributions(income_by_client: DataFrame, lobby_clients: DataFrame, gifts: DataFrame) -> DataFrame:
    """Per lobbying client and year, the income reported for it and the gifts of its employees.

    A client goes by its organisation's name where the client list gives exactly one.
    """
    org = name_key("Orgname")
    listed = lobby_clients.select(name_key("ClientName").alias("_name"), org.alias("org")).where("org != ''").groupBy("_name").agg(
        F.min("org").alias("_org"), F.max("org").alias("_last")).where("_org = _last").drop("_last")
    lobbying = (income_by_client.where("clientName is not null").withColumn("_name", name_key("clientName")).join(listed, "_name", "left")
                .groupBy(F.coalesce("_org", "_name").alias("client"), F.col("reportYear").alias("year"))
                .agg(F.sum("n_reports").alias("n_reports"), money_sum("income").alias("income")))
    given = (gifts.select(name_key("Employer").alias("client"), F.year(gift_date()).alias("year"), "Amount").where("client is not null and year is not null")
             .groupBy("client", "year").agg(F.count(F.lit(1)).alias("n_gifts"), money_sum("Amount").alias("gifts")))
    return lobbying.join(given, ["client", "year"], "left").select(
        "client", "year", "n_reports", "income", F.coalesce("n_gifts", F.lit(0)).alias("n_gifts"), F.coalesce("gifts", F.lit(0)).cast("decimal(28,2)").alias("gifts"))
