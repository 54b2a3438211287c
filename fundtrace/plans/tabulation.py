"""The candidate-by-industry tabulation, for every cycle in one job.

``Tabulation`` builds each intermediate of the tabulation lazily from a
``Tables`` set, so every report can pick the pieces it needs and Spark plans them
as one query. ``Cycle`` is part of every deduplication, join, window and group
key, so cycles never mix and one job covers the whole history; a single-cycle
report passes ``cycles=[year]`` to the tables and the filter reaches every scan.

For recipient ``r``, industry ``i``, party committee ``c`` and candidate ``n``::

    share[c,i] = receipts[c,i] / sum_j receipts[c,j]
    total[r,i] = direct[r,i] + sum_c outflow[c,r] * share[c,i]
    result[n,i] = total[n,i] + sum over committees r of candidate n of total[r,i]
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.functions import codes
from fundtrace.functions.columns import in_list, starts_with
from fundtrace.operators import attribution, direction, ledger, rollup
from fundtrace.operators.dedupe import keep_first
from fundtrace.session import materialize
from fundtrace.sources import feeds
from fundtrace.sources.tables import ORDER_COLS, Tables


class Tabulation:
    def __init__(self, tables: Tables, valid_types="support", clean_codes: bool = False):
        """``clean_codes`` opts in to repaired code matching: types are trimmed and
        the type list's stray comma dropped, and transfer codes are upper-cased.
        The default keeps the established, exact behaviour."""
        self.tables = tables
        self.valid_types = valid_types
        self.clean_codes = clean_codes

    # -- dimensions -------------------------------------------------------------
    @cached_property
    def cands_first(self) -> DataFrame:
        return keep_first(self.tables.ordered("cands"), ["Cycle", "CID"])

    @cached_property
    def cmtes_first(self) -> DataFrame:
        return keep_first(self.tables.ordered("cmtes"), ["Cycle", "CmteID"])

    @cached_property
    def party_codes(self) -> DataFrame:
        return ledger.party_codes(self.tables.catcodes)

    @cached_property
    def party_committees(self) -> DataFrame:
        return ledger.party_committees(self.tables.cmtes, self.party_codes)

    @cached_property
    def committee_to_candidate(self) -> DataFrame:
        return rollup.committee_to_candidate(self.cmtes_first)

    # -- transfers --------------------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        transfers = feeds.scan_transfers(self.tables.pac_other, self.valid_types, self.clean_codes)
        # Lookups hold only what the rules read, and are written before the join: Spark
        # can then split a committee that a large share of the transfers refers to.
        cands = self.tables.ordered("cands").select("Cycle", "CID", "FECCandID", *ORDER_COLS)
        cmtes = self.tables.ordered("cmtes").select("Cycle", "CmteID", "RecipID", *ORDER_COLS)
        return direction.classify_direction(
            transfers, materialize(keep_first(cands, ["Cycle", "CID"]), "candidate_lookup"),
            materialize(keep_first(cmtes, ["Cycle", "CmteID"]), "committee_lookup"))

    @cached_property
    def resolved(self) -> DataFrame:
        return direction.resolve_transfers(self.classified)

    # -- ledger and totals ---------------------------------------------------------
    def ledger_with(self, *extra: str) -> DataFrame:
        """The ledger with further columns of the feeds."""
        return ledger.route_flows(
            feeds.scan_pac_contributions(self.tables.pacs, self.valid_types, self.clean_codes),
            self.resolved,
            feeds.scan_individuals(self.tables.indivs, self.valid_types, self.clean_codes),
            self.party_codes,
            self.party_committees,
            extra,
        )

    @cached_property
    def ledger(self) -> DataFrame:
        return self.ledger_with()

    @cached_property
    def summary(self) -> DataFrame:
        """The ledger summed on every key the totals use, written once.

        Direct totals, party outflows and party receipts all read it, and each
        pushes its own filters down, so without materialising it Spark would
        rebuild the summary (and rescan every feed) once per branch. It is
        bounded by recipients times industries, far smaller than the feeds, and
        is written to the shared work folder when first needed.
        """
        return materialize(ledger.ledger_summary(self.ledger), "ledger_summary")

    @cached_property
    def direct_totals(self) -> DataFrame:
        return ledger.direct_totals(self.summary)

    @cached_property
    def party_outflows(self) -> DataFrame:
        return ledger.party_outflows(self.summary)

    @cached_property
    def party_receipts(self) -> DataFrame:
        return ledger.party_receipts(self.summary)

    @cached_property
    def receipt_shares(self) -> DataFrame:
        return attribution.receipt_shares(self.party_receipts)

    @cached_property
    def attributed(self) -> DataFrame:
        return attribution.attribute_pass_through(self.party_outflows, self.receipt_shares)

    @cached_property
    def recipient_totals(self) -> DataFrame:
        return attribution.add_aligned(self.direct_totals, self.attributed)

    @cached_property
    def candidate_totals(self) -> DataFrame:
        """(Cycle, CID, industry, amount) after the candidate roll-up."""
        return rollup.rollup_candidates(self.recipient_totals, self.committee_to_candidate)

    # -- reports over the totals ------------------------------------------------
    def grand_total(self) -> DataFrame:
        before = self.recipient_totals.groupBy("Cycle").agg(F.sum("amount").alias("before_rollup"))
        after = self.candidate_totals.groupBy("Cycle").agg(F.sum("amount").alias("after_rollup"))
        return before.join(after, "Cycle", "left").select(
            "Cycle", "before_rollup", F.coalesce(F.col("after_rollup"), F.lit(0.0)).alias("after_rollup")
        )

    def sanity_total(self) -> DataFrame:
        excluded = distinct_codes(self.tables.catcodes).where("do_not_aggregate").select(
            F.col("Catcode").alias("_x_code"), F.lit(True).alias("_excluded")
        )
        t = self.candidate_totals.join(excluded, F.col("industry") == F.col("_x_code"), "left")
        return t.groupBy("Cycle").agg(
            F.coalesce(F.sum(F.when(F.col("_excluded").isNull(), F.col("amount"))), F.lit(0.0)).alias("amount")
        )

    def by_candidate_attribute(self, attribute: str) -> DataFrame:
        """Candidate totals summed per (Cycle, first-row ``attribute``, industry); no match is the null group."""
        c = self.cands_first.select(F.col("Cycle").alias("_a_cycle"), F.col("CID").alias("_a_cid"), F.col(attribute).alias("_a_val"))
        t = self.candidate_totals
        j = t.join(c, (t["Cycle"] == c["_a_cycle"]) & (t["CID"] == c["_a_cid"]), "left")
        return j.groupBy("Cycle", F.col("_a_val").alias(attribute), "industry").agg(F.sum("amount").alias("amount"))

    def known_committees(self) -> DataFrame:
        return rollup.known_committees(self.recipient_totals, self.tables.cmtes, self.committee_to_candidate)

    def unmatched_committees(self) -> DataFrame:
        return attribution.unmatched_committees(self.party_outflows, self.party_receipts, self.receipt_shares)

    def party_committee_balance(self) -> DataFrame:
        return ledger.party_committee_balance(self.party_receipts, self.party_outflows)

    def transfer_edges(self) -> DataFrame:
        return direction.transfer_edges(self.resolved)


def distinct_codes(catcodes: DataFrame) -> DataFrame:
    """Distinct taxonomy codes, flagged as party codes and as left out of sanity totals."""
    return catcodes.select("Catcode").distinct().select(
        "Catcode",
        starts_with("Catcode", codes.PARTY_CODE_PREFIX).alias("is_party"),
        in_list("Catcode", codes.DO_NOT_AGGREGATE).alias("do_not_aggregate"),
    )
