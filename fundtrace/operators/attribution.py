"""Attributing party-committee spending back to the industries that funded it.

A party committee's receipts give each industry a share of its money; whatever
the committee pays to a recipient is spread over those industries by share.
Both sides are aggregated before they meet, so the join runs on committee totals
rather than on raw gifts: its size is (recipients x industries) per committee,
and the share side, bounded by committees x taxonomy codes, is small enough for
Spark to broadcast when it measures it under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtrace.functions.columns import safe_ratio


def receipt_shares(receipts: DataFrame) -> DataFrame:
    """Each industry's share of a committee's receipts; committees netting to 0 give no rows."""
    w = Window.partitionBy("Cycle", "committee")
    with_total = receipts.withColumn("_total", F.sum("amount").over(w))
    return with_total.where(F.col("_total") != 0).select(
        "Cycle", "committee", "industry", "amount", safe_ratio(F.col("amount"), F.col("_total")).alias("share")
    )


def attribute_pass_through(outflows: DataFrame, shares: DataFrame) -> DataFrame:
    """Outflows spread over the paying committee's industry shares, summed per recipient and industry.

    Committees without share rows attribute nothing (inner join); attribution is
    a single step, so money a party committee got from another party committee
    stays under that party code.
    """
    s = shares.select(
        F.col("Cycle").alias("_s_cycle"), F.col("committee").alias("_s_cmte"), "industry", "share"
    )
    j = outflows.join(s, (outflows["Cycle"] == s["_s_cycle"]) & (outflows["committee"] == s["_s_cmte"]), "inner")
    return j.groupBy("Cycle", "recipient_id", "industry").agg(
        F.sum(F.col("amount").cast("double") * F.col("share")).alias("amount")
    )


def add_aligned(direct: DataFrame, attributed: DataFrame) -> DataFrame:
    """Direct plus attributed money per (Cycle, recipient, industry); an absent side counts 0."""
    d = direct.select("Cycle", "recipient_id", "industry", F.col("amount").cast("double").alias("amount"))
    a = attributed.select("Cycle", "recipient_id", "industry", F.col("amount").cast("double").alias("amount"))
    return d.unionByName(a).groupBy("Cycle", "recipient_id", "industry").agg(F.sum("amount").alias("amount"))


def unmatched_committees(outflows: DataFrame, receipts: DataFrame, shares: DataFrame) -> DataFrame:
    """Committees that spend without attributable receipts, and those that receive but never spend."""
    out_tot = outflows.groupBy("Cycle", "committee").agg(F.sum("amount").alias("amount"))
    rec_tot = receipts.groupBy("Cycle", "committee").agg(F.sum("amount").alias("amount"))
    with_shares = shares.select("Cycle", "committee").distinct()
    spends_only = out_tot.join(with_shares, ["Cycle", "committee"], "left_anti").withColumn("side", F.lit("spends_only"))
    spenders = outflows.select("Cycle", "committee").distinct()
    receives_only = rec_tot.join(spenders, ["Cycle", "committee"], "left_anti").withColumn("side", F.lit("receives_only"))
    cols = ["Cycle", "committee", "side", F.col("amount").cast("decimal(28,2)").alias("amount")]
    return spends_only.select(*cols).unionByName(receives_only.select(*cols))
