"""Reports over single feeds: donors, refunds, late and repeated gifts, type coverage.

Each report is one or two aggregations. Where a report looks at a rare subset
(repeated transaction ids), a cheap key count finds that subset first so the
wide rows are shuffled only for it. Top-k reports rank with a window whose
filter Spark turns into a per-partition group limit before the shuffle, so a
recipient holding a large share of all gifts does not sort in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtrace.functions import codes
from fundtrace.functions.columns import in_list, is_null_token, money_sum, normalize_code, starts_with
from fundtrace.sources import feeds


def _has_contrib_id() -> F.Column:
    return F.col("ContribID").isNotNull() & (F.col("ContribID") != "")


def opposition_spending_by_candidate(pacs: DataFrame) -> DataFrame:
    """Money PACs spent against each candidate, per cycle and industry."""
    df = pacs.where(in_list("Type", codes.OPPOSE_TYPES) & F.col("CID").isNotNull())
    df = df.withColumn("RealCode", normalize_code("RealCode"))
    return df.groupBy("Cycle", "CID", "RealCode").agg(
        F.count(F.lit(1)).alias("n_rows"), money_sum("Amount").alias("amount")
    )


def type_coverage_report(pacs: DataFrame, pac_other: DataFrame, indivs: DataFrame) -> DataFrame:
    """Rows and money per feed, cycle and type, with the type lists each type belongs to."""
    rows = feeds.feed_rows(pacs, pac_other, indivs)
    agg = rows.groupBy("feed", "Cycle", "Type").agg(
        F.count(F.lit(1)).alias("n_rows"), money_sum("Amount").alias("amount")
    )
    return agg.select(
        "feed", "Cycle", "Type", "n_rows", "amount",
        in_list("Type", codes.SUPPORT_TYPES).alias("in_support"),
        in_list("Type", codes.OPPOSE_TYPES).alias("in_oppose"),
        in_list("Type", codes.LOAN_TYPES).alias("in_loans"),
        in_list("Type", codes.COMPARISON_TYPES).alias("in_comparison"),
    )


def distinct_donors_per_recipient(indivs: DataFrame) -> DataFrame:
    """Exact distinct donors and gifts per (Cycle, RecipID).

    Spark plans the single distinct count as two aggregations, first on
    (Cycle, RecipID, ContribID), so a recipient with millions of donors is spread
    over many tasks before its partial counts meet.
    """
    df = indivs.where(F.col("RecipID").isNotNull())
    return df.groupBy("Cycle", "RecipID").agg(
        F.count(F.lit(1)).alias("n_gifts"),
        F.count_distinct(F.when(_has_contrib_id(), F.col("ContribID"))).alias("n_donors"),
        F.count_if(~_has_contrib_id()).alias("n_unidentified"),
    )


def approx_distinct_donors(indivs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct donors per (Cycle, RecipID) with HyperLogLog sketches.

    Sketches merge map-side and have a largest size, so the cost stays one pass and a
    small shuffle however many gifts a recipient has. A recipient with few donors has
    a small sketch, and a task holds few sketches at a time however many recipients
    there are.
    """
    lg_k = math.ceil(2 * math.log2(1.04 / rsd))
    df = indivs.where(F.col("RecipID").isNotNull() & _has_contrib_id())
    return df.groupBy("Cycle", "RecipID").agg(F.hll_sketch_estimate(F.hll_sketch_agg("ContribID", lg_k)).alias("n_donors"))


def approx_gift_quantiles(indivs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of positive gifts per (Cycle, industry)."""
    df = feeds.scan_individuals(indivs, "support").where(F.col("Amount") > 0)
    agg = df.groupBy("Cycle", "RealCode").agg(
        F.count(F.lit(1)).alias("n_gifts"),
        F.percentile_approx("Amount", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "Cycle", "RealCode", "n_gifts",
        F.col("_q")[0].cast("double").alias("median"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def refunds_by_recipient(indivs: DataFrame) -> DataFrame:
    df = indivs.where((F.col("Amount") < 0) & F.col("RecipID").isNotNull())
    return df.groupBy("Cycle", "RecipID").agg(
        F.count(F.lit(1)).alias("n_refunds"), F.sum("Amount").cast("decimal(28,2)").alias("amount")
    )


def gift_date(c: str = "Date") -> F.Column:
    """A ``MM/DD/YYYY`` date as a date; null when missing, malformed or not a real day."""
    text = F.col(c)
    parsed = F.try_to_timestamp(text, F.lit("MM/dd/yyyy")).cast("date")
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), parsed)


def late_filed_gifts(indivs: DataFrame) -> DataFrame:
    """Gifts dated after the end of their cycle, per (Cycle, RecipID)."""
    d = gift_date()
    df = indivs.where(d > F.make_date(F.col("Cycle"), F.lit(12), F.lit(31)))
    return df.groupBy("Cycle", "RecipID").agg(F.count(F.lit(1)).alias("n_late"), money_sum("Amount").alias("amount"))


def duplicate_gift_report(indivs: DataFrame) -> DataFrame:
    """Transaction ids filed more than once: rows, distinct versions and distinct amounts."""
    keys = ["Cycle", "FECTransID"]
    repeated = indivs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)
    dup = indivs.join(repeated, keys, "left_semi")
    versions = dup.groupBy(*dup.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("Amount").alias("n_amounts"),
    )


def state_industry_totals(indivs: DataFrame) -> DataFrame:
    df = feeds.scan_individuals(indivs, "support")
    return df.groupBy("Cycle", "State", "RealCode").agg(
        F.count(F.lit(1)).alias("n_gifts"), money_sum("Amount").alias("amount")
    )


def top_donors_per_candidate(indivs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` individual donors (by ContribID) who gave each candidate the most."""
    df = feeds.scan_individuals(indivs, "support")
    df = df.where(starts_with("RecipID", codes.CANDIDATE_PREFIX) & _has_contrib_id())
    per_donor = df.groupBy("Cycle", "RecipID", "ContribID").agg(F.sum("Amount").cast("decimal(28,2)").alias("amount"))
    w = Window.partitionBy("Cycle", "RecipID").orderBy(F.col("amount").desc_nulls_last(), F.col("ContribID").asc())
    ranked = per_donor.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("Cycle", "RecipID", F.col("rank").cast("int"), "ContribID", "amount")


def missing_value_profile(indivs: DataFrame) -> DataFrame:
    """Nulls and missing-value tokens per column, in one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    text_cols = {f.name for f in indivs.schema.fields if f.dataType.simpleString() == "string"}
    for i, c in enumerate(indivs.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
        if c in text_cols:
            aggs.append(F.count_if(is_null_token(c)).alias(f"_tok{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_tok{i}"))
    one = indivs.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("n_rows").alias("n_rows"),
                 F.col(f"_null{i}").alias("n_null"), F.col(f"_tok{i}").alias("n_token"))
        for i, c in enumerate(indivs.columns)
    ])
    return one.select(F.inline(entries))


def transfer_amendment_report(pac_other: DataFrame) -> DataFrame:
    """Transfer record numbers filed more than once, with amendment and amount counts."""
    agg = pac_other.groupBy("Cycle", "FECRecNo").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Amend") == "A").alias("n_amended"),
        F.count_distinct("Amount").alias("n_amounts"),
    )
    return agg.where(F.col("n_rows") > 1)
