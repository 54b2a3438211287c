"""One ledger of counted money, and the three totals drawn from it.

Each row of the ledger is one gift or transfer with a donor, a recipient, an
industry and two flags: ``is_party_outflow`` (party-committee money going out)
and ``is_party_receipt`` (money coming into a party committee). A transfer can
carry both flags.

The three totals (direct money, party outflows, party receipts) all read the
same pre-aggregated ledger summary, which the tabulation writes once so that the
largest feed is scanned a single time per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.functions import codes
from fundtrace.functions.columns import money_sum, starts_with

LEDGER_COLUMNS = (
    "Cycle", "feed", "donor_id", "recipient_id", "industry", "amount", "is_party_outflow", "is_party_receipt",
)


def party_codes(catcodes: DataFrame) -> DataFrame:
    """Distinct taxonomy codes starting with the party prefix (case-sensitive)."""
    return (
        catcodes.select("Catcode")
        .where(starts_with("Catcode", codes.PARTY_CODE_PREFIX))
        .distinct()
    )


def party_committees(cmtes: DataFrame, party: DataFrame) -> DataFrame:
    """(Cycle, CmteID) of committees with a party code on any of their rows."""
    return (
        cmtes.select("Cycle", "CmteID", "PrimCode")
        .join(party, F.col("PrimCode") == F.col("Catcode"), "left_semi")
        .select("Cycle", "CmteID")
        .distinct()
    )


def _flag_join(df: DataFrame, keys: DataFrame, left_cols: list[str], right_cols: list[str], flag: str) -> DataFrame:
    """Add a never-null Boolean ``flag``: whether the row's key is among ``keys``.

    ``keys`` must be unique on ``right_cols`` so that the left join keeps one row
    per input row.
    """
    marked = keys.select(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(right_cols)], F.lit(True).alias(flag))
    cond = None
    for i, lc in enumerate(left_cols):
        term = df[lc] == marked[f"_k{i}"]
        cond = term if cond is None else cond & term
    out = df.join(marked, cond, "left")
    return out.drop(*[f"_k{i}" for i in range(len(right_cols))]).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def route_flows(pac_gifts: DataFrame, resolved: DataFrame, indiv_gifts: DataFrame,
                party: DataFrame, party_cmtes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The ledger of all counted money from the three feeds.

    ``pac_gifts`` and ``indiv_gifts`` are the scanned feeds (codes normalised),
    ``resolved`` the transfers with a decided direction. ``extra`` names further
    columns, such as ``Date``, to carry along from every feed.
    """
    pacs = pac_gifts.select(
        "Cycle",
        F.lit("pacs").alias("feed"),
        F.col("PACID").alias("donor_id"),
        F.col("CID").alias("recipient_id"),
        F.col("RealCode").alias("industry"),
        F.col("Amount").alias("amount"),
        *extra,
    )
    pacs = _flag_join(pacs, party_cmtes, ["Cycle", "donor_id"], ["Cycle", "CmteID"], "is_party_outflow")
    pacs = pacs.withColumn("is_party_receipt", F.lit(False))

    tr = resolved.select(
        "Cycle",
        F.lit("pac_other").alias("feed"),
        F.col("DonorID").alias("donor_id"),
        F.col("RecipID").alias("recipient_id"),
        F.col("RealCode").alias("industry"),
        F.col("Amount").alias("amount"),
        *extra,
    )
    tr = _flag_join(tr, party, ["industry"], ["Catcode"], "is_party_outflow")
    tr = _flag_join(tr, party_cmtes, ["Cycle", "recipient_id"], ["Cycle", "CmteID"], "is_party_receipt")

    ind = indiv_gifts.select(
        "Cycle",
        F.lit("indivs").alias("feed"),
        F.col("ContribID").alias("donor_id"),
        F.col("RecipID").alias("recipient_id"),
        F.col("RealCode").alias("industry"),
        F.col("Amount").alias("amount"),
        *extra,
    )
    ind = ind.withColumn("is_party_outflow", F.lit(False))
    ind = _flag_join(ind, party_cmtes, ["Cycle", "recipient_id"], ["Cycle", "CmteID"], "is_party_receipt")

    cols = [*LEDGER_COLUMNS, *extra]
    return pacs.select(*cols).unionByName(tr.select(*cols)).unionByName(ind.select(*cols))


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """The ledger summed on every key the totals use.

    The donor is kept only on party outflows, the one total that groups by it, so
    individual donor ids do not inflate the summary.
    """
    return ledger.groupBy(
        "Cycle",
        "feed",
        F.when(F.col("is_party_outflow"), F.col("donor_id")).alias("donor_id"),
        "recipient_id",
        "industry",
        "is_party_outflow",
        "is_party_receipt",
    ).agg(F.sum("amount").alias("amount"))


def direct_money(ledger: DataFrame) -> DataFrame:
    """Rows of money that reached a recipient without passing a party committee."""
    return ledger.where(~F.col("is_party_outflow") & ~F.col("is_party_receipt") & F.col("recipient_id").isNotNull() & F.col("industry").isNotNull())


def direct_totals(summary: DataFrame) -> DataFrame:
    """Money that reached a recipient without passing a party committee, by industry."""
    return direct_money(summary).groupBy("Cycle", "recipient_id", "industry").agg(money_sum("amount").alias("amount"))


def party_outflows(summary: DataFrame) -> DataFrame:
    """Money each paying committee sent to each recipient in party outflows."""
    return (
        summary.where(F.col("is_party_outflow"))
        .where(F.col("donor_id").isNotNull() & F.col("recipient_id").isNotNull())
        .groupBy("Cycle", F.col("donor_id").alias("committee"), "recipient_id")
        .agg(money_sum("amount").alias("amount"))
    )


def party_receipts(summary: DataFrame) -> DataFrame:
    """Money each party committee received, by industry of the giver."""
    return (
        summary.where(F.col("is_party_receipt"))
        .where(F.col("industry").isNotNull())
        .groupBy("Cycle", F.col("recipient_id").alias("committee"), "industry")
        .agg(money_sum("amount").alias("amount"))
    )


def party_committee_balance(receipts: DataFrame, outflows: DataFrame) -> DataFrame:
    """Per (Cycle, committee): receipts, outflow and the difference; an absent side is 0."""
    zero = F.lit(0).cast("decimal(28,2)")
    r = receipts.groupBy("Cycle", "committee").agg(F.sum("amount").alias("receipts"), F.lit(None).cast("decimal(28,2)").alias("outflow"))
    o = outflows.groupBy("Cycle", "committee").agg(F.lit(None).cast("decimal(28,2)").alias("receipts"), F.sum("amount").alias("outflow"))
    both = r.select("Cycle", "committee", F.col("receipts").cast("decimal(28,2)").alias("receipts"),
                    F.col("outflow")).unionByName(
        o.select("Cycle", "committee", F.col("receipts"), F.col("outflow").cast("decimal(28,2)").alias("outflow")))
    out = both.groupBy("Cycle", "committee").agg(
        F.coalesce(F.sum("receipts"), zero).cast("decimal(28,2)").alias("receipts"),
        F.coalesce(F.sum("outflow"), zero).cast("decimal(28,2)").alias("outflow"),
    )
    return out.withColumn("net", (F.col("receipts") - F.col("outflow")).cast("decimal(29,2)"))
