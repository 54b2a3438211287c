"""The three money feeds as the tabulation reads them.

PAC gifts and individual gifts get their industry code upper-cased (a missing code
becomes ``NAN``); committee transfers keep their codes exactly as filed. An
optional type list filters on ``Type`` by exact match; rows are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.functions.columns import normalize_code, type_filter


def _with_types(df: DataFrame, valid_types, clean_codes: bool = False) -> DataFrame:
    cond = type_filter(valid_types, clean_codes)
    return df if cond is None else df.where(cond)


def scan_pac_contributions(pacs: DataFrame, valid_types="support", clean_codes: bool = False) -> DataFrame:
    """PAC gifts to candidates, code upper-cased, optional type filter."""
    df = _with_types(pacs, valid_types, clean_codes)
    return df.withColumn("RealCode", normalize_code("RealCode"))


def scan_individuals(indivs: DataFrame, valid_types="support", clean_codes: bool = False) -> DataFrame:
    """Individual gifts, code upper-cased, optional type filter."""
    df = _with_types(indivs, valid_types, clean_codes)
    return df.withColumn("RealCode", normalize_code("RealCode"))


TRANSFER_COLUMNS = ("Cycle", "FECRecNo", "Filerid", "RecipID", "Otherid", "Amount", "Amend", "Type", "RealCode")


def scan_transfers(pac_other: DataFrame, valid_types="support", clean_codes: bool = False) -> DataFrame:
    """Committee transfers with an optional type filter; codes are left as filed.

    With ``clean_codes`` the industry code is upper-cased as in the other feeds
    (a missing code stays missing), so ``z5100`` counts as the party code it is.
    """
    df = _with_types(pac_other, valid_types, clean_codes)
    return df.withColumn("RealCode", F.upper("RealCode")) if clean_codes else df


def scan_transfers_report(pac_other: DataFrame, valid_types="support") -> DataFrame:
    """``scan_transfers`` narrowed to the columns a transfer review needs."""
    return scan_transfers(pac_other, valid_types).select(*TRANSFER_COLUMNS)


def feed_rows(pacs: DataFrame, pac_other: DataFrame, indivs: DataFrame) -> DataFrame:
    """All rows of the three feeds as (feed, Cycle, Type, Amount)."""
    cols = ["Cycle", "Type", "Amount"]
    return (
        pacs.select(F.lit("pacs").alias("feed"), *cols)
        .unionByName(pac_other.select(F.lit("pac_other").alias("feed"), *cols))
        .unionByName(indivs.select(F.lit("indivs").alias("feed"), *cols))
    )
