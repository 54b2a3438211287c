"""Rolling committee money up to candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.functions import codes
from fundtrace.functions.columns import starts_with


def committee_to_candidate(cmtes_first: DataFrame) -> DataFrame:
    """(Cycle, CmteID, CID) for committees whose first row names a candidate as recipient."""
    return cmtes_first.where(starts_with("RecipID", codes.CANDIDATE_PREFIX)).select(
        "Cycle", "CmteID", F.col("RecipID").alias("CID")
    )


def to_candidates(received: DataFrame, c2c: DataFrame) -> DataFrame:
    """Rows of ``received(Cycle, recipient_id, ...)`` that reach a candidate, directly or through its committee, with its ``CID``."""
    m = c2c.select("Cycle", F.col("CmteID").alias("recipient_id"), F.col("CID").alias("_cid"))
    named = received.join(m, ["Cycle", "recipient_id"], "left").withColumn("CID", F.coalesce("_cid", "recipient_id"))
    return named.where(starts_with("CID", codes.CANDIDATE_PREFIX)).drop("_cid", "recipient_id")


def rollup_candidates(recipient_totals: DataFrame, c2c: DataFrame) -> DataFrame:
    """Relabel candidate committees with their candidate, keep candidates, and regroup.

    A candidate with several committees gets one row per industry holding the
    sum of its own money and all of its committees' money.
    """
    return to_candidates(recipient_totals, c2c).groupBy("Cycle", "CID", "industry").agg(F.sum("amount").alias("amount"))


def known_committees(recipient_totals: DataFrame, cmtes: DataFrame, c2c: DataFrame) -> DataFrame:
    """Recipients of the totals that are registered committees, with their candidate if any."""
    rec = recipient_totals.select("Cycle", "recipient_id").distinct()
    reg = cmtes.select("Cycle", F.col("CmteID").alias("recipient_id")).distinct()
    known = rec.join(reg, ["Cycle", "recipient_id"], "left_semi")
    m = c2c.select("Cycle", F.col("CmteID").alias("recipient_id"), "CID")
    return known.join(m, ["Cycle", "recipient_id"], "left").select("Cycle", "recipient_id", "CID")
