"""Which side of a committee transfer gave the money.

In the transfer feed the filing committee may be either the giver or the
receiver, and nothing states which. Seven rules, tried in order, decide it from
the transfer's own ids and three lookups in the first candidate and committee
rows of the same cycle:

1. ``Filerid``, ``RecipID`` or ``Otherid`` is null: unknown
2. ``RecipID = Filerid``: the filer received
3. ``RecipID = Otherid``: the filer gave
4. the candidate ``RecipID`` has ``FECCandID = Otherid``: the filer gave
5. the committee ``Otherid`` has ``RecipID = RecipID``: the filer gave
6. the committee ``Filerid`` has ``RecipID = RecipID``: the filer received
7. anything else: unknown

The lookups are left joins against small, deduplicated dimension tables; Spark
broadcasts them when their measured size is under the broadcast threshold and
falls back to a shuffle join (with adaptive skew splitting) otherwise, so the
fact table is never gathered in one place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.functions.columns import any_null, money_sum, safe_ratio

log = logging.getLogger(__name__)


def classify_direction(transfers: DataFrame, cands_first: DataFrame, cmtes_first: DataFrame) -> DataFrame:
    """Add ``rule`` (1-7) and ``filer_is_donor`` (null when unknown) to each transfer."""
    cand = cands_first.select(
        F.col("Cycle").alias("_c_cycle"), F.col("CID").alias("_c_id"), F.col("FECCandID").alias("_c_fec")
    )
    other = cmtes_first.select(
        F.col("Cycle").alias("_o_cycle"), F.col("CmteID").alias("_o_id"), F.col("RecipID").alias("_o_recip")
    )
    filer = cmtes_first.select(
        F.col("Cycle").alias("_f_cycle"), F.col("CmteID").alias("_f_id"), F.col("RecipID").alias("_f_recip")
    )
    t = transfers
    t = t.join(cand, (t["Cycle"] == cand["_c_cycle"]) & (t["RecipID"] == cand["_c_id"]), "left")
    t = t.join(other, (t["Cycle"] == other["_o_cycle"]) & (t["Otherid"] == other["_o_id"]), "left")
    t = t.join(filer, (t["Cycle"] == filer["_f_cycle"]) & (t["Filerid"] == filer["_f_id"]), "left")
    rule = (
        F.when(any_null("Filerid", "RecipID", "Otherid"), F.lit(1))
        .when(F.col("RecipID") == F.col("Filerid"), F.lit(2))
        .when(F.col("RecipID") == F.col("Otherid"), F.lit(3))
        .when(F.col("_c_fec") == F.col("Otherid"), F.lit(4))
        .when(F.col("_o_recip") == F.col("RecipID"), F.lit(5))
        .when(F.col("_f_recip") == F.col("RecipID"), F.lit(6))
        .otherwise(F.lit(7))
    )
    t = t.withColumn("rule", rule.cast("int"))
    t = t.withColumn(
        "filer_is_donor",
        F.when(F.col("rule").isin(3, 4, 5), F.lit(True))
        .when(F.col("rule").isin(2, 6), F.lit(False))
        .otherwise(F.lit(None).cast("boolean")),
    )
    return t.select(*transfers.columns, "rule", "filer_is_donor")


def resolve_transfers(classified: DataFrame) -> DataFrame:
    """Drop undecidable transfers and derive ``DonorID`` (the filer if it gave, else the other side)."""
    out = classified.where(F.col("filer_is_donor").isNotNull())
    out = out.withColumn(
        "DonorID", F.when(F.col("filer_is_donor"), F.col("Filerid")).otherwise(F.col("Otherid"))
    )
    return out.drop("rule")


def direction_audit(classified: DataFrame) -> DataFrame:
    """Per cycle: rows, undecidable rows, their percentage and the money they carry."""
    unknown = F.col("rule").isin(1, 7)
    agg = classified.groupBy("Cycle").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(unknown).alias("n_unknown"),
        F.sum(F.when(unknown, F.col("Amount"))).alias("unknown_amount"),
    )
    return agg.select(
        "Cycle",
        "n_rows",
        "n_unknown",
        (F.lit(100.0) * safe_ratio(F.col("n_unknown"), F.col("n_rows"))).alias("pct_unknown"),
        F.coalesce(F.col("unknown_amount"), F.lit(0)).cast("decimal(28,2)").alias("unknown_amount"),
    )


def report_unknown(classified: DataFrame) -> None:
    """Logs the undecidable transfers of every cycle, which ``resolve_transfers`` drops."""
    for r in direction_audit(classified).orderBy("Cycle").collect():
        if r["n_unknown"]:
            log.warning("cycle %s: dropping %d of %d transfers (%.2f%%) of unknown direction, worth %s",
                        r["Cycle"], r["n_unknown"], r["n_rows"], r["pct_unknown"], r["unknown_amount"])


def transfer_edges(resolved: DataFrame) -> DataFrame:
    """Resolved transfers summed per (Cycle, DonorID, RecipID)."""
    return resolved.groupBy("Cycle", "DonorID", "RecipID").agg(
        F.count(F.lit(1)).alias("n_transfers"), money_sum("Amount").alias("amount")
    )
