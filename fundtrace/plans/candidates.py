"""Reports on candidates and those who give to them: profiles, races, timelines,
intermediaries, organisations, and money that two filings report.

Gifts are summed on the keys of a report before anything is joined, so the joins
meet sums per recipient and not single gifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtrace.functions import codes
from fundtrace.functions.columns import money_sum, name_key, safe_ratio
from fundtrace.operators import ledger
from fundtrace.operators.rollup import to_candidates
from fundtrace.plans.analysis import top_industries_per_candidate
from fundtrace.plans.gifts import gift_date, opposition_spending_by_candidate
from fundtrace.plans.tabulation import Tabulation
from fundtrace.session import materialize
from fundtrace.sources import feeds

CANDIDATE = ["Cycle", "CID"]


def _money(c: str):
    """A money column with 0 for what a join didn't find."""
    return F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)").alias(c)


def candidate_profiles(tab: Tabulation) -> DataFrame:
    """Who a candidate is, its money by the way it came, what was spent against it, and its main industry."""
    totals = materialize(tab.candidate_totals, "candidate_totals")
    total = totals.groupBy(*CANDIDATE).agg(F.sum("amount").alias("total"))
    direct = ledger.direct_money(tab.summary).groupBy("Cycle", "recipient_id", "feed").agg(money_sum("amount").alias("amount"))
    by_feed = to_candidates(direct, tab.committee_to_candidate).groupBy(*CANDIDATE).agg(
        *(F.sum(F.when(F.col("feed") == feed, F.col("amount"))).alias(name) for name, feed in (("individuals", "indivs"), ("pacs", "pacs"), ("transfers", "pac_other"))))
    via = to_candidates(tab.attributed, tab.committee_to_candidate).groupBy(*CANDIDATE).agg(F.sum("amount").alias("via_parties"))
    against = opposition_spending_by_candidate(tab.tables.pacs).groupBy(*CANDIDATE).agg(F.sum("amount").alias("against"))
    top = top_industries_per_candidate(totals, 1).select(*CANDIDATE, F.col("industry").alias("top_industry"))
    who = tab.cands_first.select(*CANDIDATE, F.col("FirstLastP").alias("name"), F.col("Party").alias("party"), F.col("DistIDRunFor").alias("district"))
    out = total
    for part in (who, by_feed, via, against, top):
        out = out.join(part, CANDIDATE, "left")
    return out.select(*CANDIDATE, "name", "party", "district", "total", _money("individuals"), _money("pacs"), _money("transfers"),
                      F.coalesce("via_parties", F.lit(0.0)).alias("via_parties"), _money("against"), "top_industry")


def race_funding(tab: Tabulation) -> DataFrame:
    """Every candidate of a race with its total, share and rank, and its money from industries that also funded an opponent."""
    running = tab.cands_first.where((F.col("CycleCand") == "Y") & F.col("DistIDRunFor").isNotNull()).select(*CANDIDATE, F.col("DistIDRunFor").alias("district"))
    totals = materialize(tab.candidate_totals.join(running, CANDIDATE), "race_totals")
    given = totals.where((F.col("amount") > 0) & (F.col("industry") != codes.MISSING_CODE))
    shared = given.groupBy("Cycle", "district", "industry").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    both = given.join(shared, ["Cycle", "district", "industry"]).groupBy(*CANDIDATE).agg(F.sum("amount").alias("both_sides"))
    sums = running.join(totals.groupBy(*CANDIDATE).agg(F.sum("amount").alias("total")), CANDIDATE, "left").join(both, CANDIDATE, "left").na.fill(0.0, ["total", "both_sides"])
    race = Window.partitionBy("Cycle", "district")
    return sums.select("Cycle", "district", "CID", F.count(F.lit(1)).over(race).alias("n_candidates"), "total", safe_ratio(F.col("total"), F.sum("total").over(race)).alias("share"),
                       F.row_number().over(race.orderBy(F.desc("total"), "CID")).alias("rank"), "both_sides")


def fundraising_timeline(tab: Tabulation) -> DataFrame:
    """Each candidate's direct money by month through the cycle's two years, with the running total.

    Money dated outside these years, or without a valid date, is in one row without a month.
    """
    first = F.make_date(F.col("Cycle") - 1, F.lit(1), F.lit(1))
    month = F.trunc(gift_date(), "month")
    dated = ledger.direct_money(tab.ledger_with("Date")).withColumn("month", F.when(month.between(first, F.add_months(first, 23)), month))
    received = dated.groupBy("Cycle", "recipient_id", "month").agg(F.count(F.lit(1)).alias("n_gifts"), F.sum("amount").alias("amount"))
    monthly = materialize(to_candidates(received, tab.committee_to_candidate).groupBy(*CANDIDATE, "month").agg(F.sum("n_gifts").alias("n_gifts"), money_sum("amount").alias("amount")), "monthly")
    months = monthly.select(*CANDIDATE).distinct().withColumn("month", F.explode(F.sequence(first, F.add_months(first, 23), F.expr("interval 1 month"))))
    every = months.join(monthly, [*CANDIDATE, "month"], "left").select(*CANDIDATE, "month", F.coalesce("n_gifts", F.lit(0)).alias("n_gifts"), _money("amount"))
    running = F.sum("amount").over(Window.partitionBy(*CANDIDATE).orderBy("month")).cast("decimal(28,2)")
    undated = monthly.where("month is null").withColumn("running_total", F.lit(None).cast("decimal(28,2)"))
    return every.withColumn("running_total", running).unionByName(undated)


def conduit_dependence(tab: Tabulation) -> DataFrame:
    """Which intermediaries pass earmarked gifts to a candidate, and their share in its money from individuals."""
    gifts = feeds.scan_individuals(tab.tables.indivs).withColumnRenamed("RecipID", "recipient_id")
    earmarked = (F.col("Type") == "15E") & (F.col("OtherID") != "")
    received = gifts.groupBy("Cycle", "recipient_id").agg(F.sum("Amount").alias("amount"))
    everything = to_candidates(received, tab.committee_to_candidate).groupBy(*CANDIDATE).agg(F.sum("amount").alias("everything"))
    # One row per donor first, so the distinct count never meets single gifts.
    donors = gifts.where(earmarked).groupBy("Cycle", "recipient_id", F.col("OtherID").alias("conduit"), "ContribID").agg(F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amount"))
    passed = to_candidates(donors, tab.committee_to_candidate).groupBy(*CANDIDATE, "conduit").agg(
        F.sum("n").alias("n_gifts"), F.count_distinct(F.when(F.col("ContribID") != "", F.col("ContribID"))).alias("n_donors"), money_sum("amount").alias("amount"))
    names = tab.cmtes_first.select("Cycle", F.col("CmteID").alias("conduit"), F.col("PACShort").alias("conduit_name"))
    return passed.join(everything, CANDIDATE, "left").join(names, ["Cycle", "conduit"], "left").select(
        *CANDIDATE, "conduit", "conduit_name", "n_gifts", "n_donors", "amount", safe_ratio(F.col("amount"), F.col("everything")).alias("share"))


def organization_giving(tab: Tabulation) -> DataFrame:
    """What each organisation gave to candidates through its employees and its PACs, and to which parties."""
    def named(*columns: str):
        return name_key(F.coalesce(*(F.when(F.trim(c) != "", F.col(c)) for c in columns)))

    staff = (feeds.scan_individuals(tab.tables.indivs).groupBy("Cycle", F.col("RecipID").alias("recipient_id"), named("UltOrg", "Orgname").alias("organization"))
             .agg(F.sum("Amount").alias("employees")))
    owner = tab.cmtes_first.select("Cycle", F.col("CmteID").alias("PACID"), named("Ultorg", "PACShort").alias("organization"))
    given = feeds.scan_pac_contributions(tab.tables.pacs).groupBy("Cycle", "PACID", F.col("CID").alias("recipient_id")).agg(F.sum("Amount").alias("pacs"))
    pacs = given.join(tab.party_committees.withColumnRenamed("CmteID", "PACID"), ["Cycle", "PACID"], "left_anti").join(owner, ["Cycle", "PACID"]).drop("PACID")
    both = to_candidates(staff.unionByName(pacs, allowMissingColumns=True).where("organization is not null"), tab.committee_to_candidate)
    sums = both.groupBy(*CANDIDATE, "organization").agg(money_sum("employees").alias("employees"), money_sum("pacs").alias("pacs"))
    party = tab.cands_first.select(*CANDIDATE, "Party")
    total = F.col("employees") + F.col("pacs")
    return sums.join(party, CANDIDATE, "left").groupBy("Cycle", "organization").agg(
        money_sum("employees").alias("employees"), money_sum("pacs").alias("pacs"), money_sum(total).alias("total"), money_sum(F.when(F.col("Party") == "D", total)).alias("democrats"),
        money_sum(F.when(F.col("Party") == "R", total)).alias("republicans"), F.count(F.lit(1)).alias("n_candidates"))


def double_reported_money(tab: Tabulation) -> DataFrame:
    """Money from a donor to a recipient that at least two of three sources report, and how much of it may be counted twice."""
    gifts = feeds.scan_pac_contributions(tab.tables.pacs).select("Cycle", F.col("PACID").alias("donor_id"), F.col("CID").alias("recipient_id"), F.lit("pacs").alias("source"), "Amount")
    side = F.when(F.col("filer_is_donor"), "by_giver").otherwise("by_receiver")
    moved = tab.resolved.select("Cycle", F.col("DonorID").alias("donor_id"), F.col("RecipID").alias("recipient_id"), side.alias("source"), "Amount")
    key = ["Cycle", "donor_id", "recipient_id"]
    known = gifts.unionByName(moved).where("donor_id is not null and recipient_id is not null").groupBy(*key, "source").agg(F.sum("Amount").alias("amount"))
    candidates = tab.committee_to_candidate.select("Cycle", F.col("CmteID").alias("recipient_id"), "CID")
    named = known.join(candidates, ["Cycle", "recipient_id"], "left").withColumn("recipient_id", F.coalesce("CID", "recipient_id"))
    sources = ("pacs", "by_giver", "by_receiver")
    sums = named.groupBy(*key).agg(*(money_sum(F.when(F.col("source") == s, F.col("amount"))).alias(s) for s in sources))
    positive = [F.greatest(F.col(s), F.lit(0)) for s in sources]
    at_risk = positive[0] + positive[1] + positive[2] - F.greatest(*positive)
    return sums.withColumn("at_risk", at_risk.cast("decimal(28,2)")).where("at_risk > 0")
