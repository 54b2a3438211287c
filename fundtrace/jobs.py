"""Entry points: one function per report, each taking ``(spark, base_dir)``.

``base_dir`` is a folder of Parquet tables named after the source files
(``cands``, ``cmtes``, ``pacs``, ``pac_other``, ``indivs``, ``catcodes``,
``raw_lines``, ``lobby_filings``, ``cmtes527``, ``expends527``). Every function
returns a DataFrame over the whole tables. Intermediate results that a report reads
several times, and the output of jobs that write (reports, loads, merges, samples,
streams), go to the shared folder named by ``spark.checkpoint.dir`` when it is called.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrace.operators.dedupe import dedupe_rows as _dedupe_rows
from fundtrace.operators.dedupe import keep_first
from fundtrace.plans import analysis, candidates, donors, gifts, influence, loads, lobbying, network, org527, outputs, versions
from fundtrace.session import materialize, work_path
from fundtrace.plans.tabulation import Tabulation
from fundtrace.plans.tabulation import distinct_codes as _distinct_codes
from fundtrace.sources import feeds, filings, pipe_csv
from fundtrace.sources.tables import GivenTables, Tables
from fundtrace.streaming import running
from fundtrace.sources.tables import scan_cycle as _scan_cycle

FLAGSHIP_CYCLE = 2016
# In how many batches, at most, a streaming job takes the files that wait for it.
STREAM_BATCHES = 8


def _tab(spark: SparkSession, base_dir: str, cycles=None) -> Tabulation:
    return Tabulation(Tables(spark, base_dir, cycles))


# -- dimensions and codes --------------------------------------------------------

def distinct_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _distinct_codes(Tables(spark, base_dir).catcodes)


def dedupe_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dedupe_rows(Tables(spark, base_dir).cands)


def dedupe_keep_first_cands(spark: SparkSession, base_dir: str) -> DataFrame:
    return keep_first(Tables(spark, base_dir).ordered("cands"), ["Cycle", "CID"])


def dedupe_keep_first_cmtes(spark: SparkSession, base_dir: str) -> DataFrame:
    return keep_first(Tables(spark, base_dir).ordered("cmtes"), ["Cycle", "CmteID"])


def party_committees(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).party_committees


def committee_to_candidate(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).committee_to_candidate


def scan_cycle(spark: SparkSession, base_dir: str, year: int = FLAGSHIP_CYCLE) -> DataFrame:
    return _scan_cycle(Tables(spark, base_dir), year)


# -- feeds -------------------------------------------------------------------------

def scan_pac_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.scan_pac_contributions(Tables(spark, base_dir).pacs, "support")


def scan_individuals(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.scan_individuals(Tables(spark, base_dir).indivs, "support")


def scan_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.scan_transfers_report(Tables(spark, base_dir).pac_other, "support")


# -- direction of transfers ----------------------------------------------------------

def classify_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    tab = Tabulation(Tables(spark, base_dir), valid_types=None)
    return tab.classified.select(
        "Cycle", "FECRecNo", "Filerid", "RecipID", "Otherid", "Type", "Amount", "rule", "filer_is_donor"
    )


def direction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    from fundtrace.operators.direction import direction_audit as audit

    return audit(_tab(spark, base_dir).classified)


def resolve_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers with their donor; logs how many undecidable ones each cycle loses, and their money."""
    from fundtrace.operators.direction import report_unknown
    from fundtrace.operators.direction import resolve_transfers as resolve

    # Classified once: the log and the result both read the written rows.
    classified = materialize(_tab(spark, base_dir).classified, "classified")
    report_unknown(classified)
    return resolve(classified)


def committee_transfer_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).transfer_edges()


# -- ledger and totals ---------------------------------------------------------------

def route_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).ledger


def direct_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).direct_totals


def party_outflows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).party_outflows


def party_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).party_receipts


def receipt_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).receipt_shares


def attribute_pass_through(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).attributed


def recipient_industry_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).recipient_totals


def totals_by_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).candidate_totals


def candidate_industry_totals(spark: SparkSession, base_dir: str, year: int = FLAGSHIP_CYCLE) -> DataFrame:
    """The flagship: one cycle's candidate-by-industry money, direct plus attributed."""
    tab = _tab(spark, base_dir, cycles=[year])
    return tab.candidate_totals.where(F.col("Cycle") == year).select("CID", "industry", "amount")


def grand_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).grand_total()


def sanity_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).sanity_total()


def district_industry_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).by_candidate_attribute("DistIDRunFor")


def party_industry_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).by_candidate_attribute("Party")


def known_committees(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).known_committees()


def unmatched_committees(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).unmatched_committees()


def party_committee_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tab(spark, base_dir).party_committee_balance()


# -- gift and transfer reports over single feeds ---------------------------------------

def opposition_spending_by_candidate(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.opposition_spending_by_candidate(Tables(spark, base_dir).pacs)


def type_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return gifts.type_coverage_report(t.pacs, t.pac_other, t.indivs)


def distinct_donors_per_recipient(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.distinct_donors_per_recipient(Tables(spark, base_dir).indivs)


def approx_distinct_donors(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.approx_distinct_donors(Tables(spark, base_dir).indivs)


def approx_gift_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.approx_gift_quantiles(Tables(spark, base_dir).indivs)


def refunds_by_recipient(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.refunds_by_recipient(Tables(spark, base_dir).indivs)


def late_filed_gifts(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.late_filed_gifts(Tables(spark, base_dir).indivs)


def duplicate_gift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.duplicate_gift_report(Tables(spark, base_dir).indivs)


def state_industry_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.state_industry_totals(Tables(spark, base_dir).indivs)


def top_donors_per_candidate(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.top_donors_per_candidate(Tables(spark, base_dir).indivs)


def missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.missing_value_profile(Tables(spark, base_dir).indivs)


def transfer_amendment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.transfer_amendment_report(Tables(spark, base_dir).pac_other)


# -- analyses of the candidate-by-industry totals ----------------------------------------

def candidate_industry_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.candidate_industry_shares(totals_by_cycle(spark, base_dir))


def industry_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.industry_concentration(totals_by_cycle(spark, base_dir))


def top_industries_per_candidate(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.top_industries_per_candidate(totals_by_cycle(spark, base_dir))


def top_candidates_per_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.top_candidates_per_industry(totals_by_cycle(spark, base_dir))


def industry_totals_by_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.industry_totals_by_cycle(totals_by_cycle(spark, base_dir))


def pivot_industries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cycle's candidate-by-industry matrix, one row per (Cycle, CID)."""
    return analysis.pivot_industries(totals_by_cycle(spark, base_dir), ["Cycle", "CID"])


def industry_pca(spark: SparkSession, base_dir: str, year: int = FLAGSHIP_CYCLE) -> DataFrame:
    return analysis.industry_pca(candidate_industry_totals(spark, base_dir, year))


def candidate_similarity(spark: SparkSession, base_dir: str, year: int = FLAGSHIP_CYCLE) -> DataFrame:
    return analysis.cosine_neighbours(candidate_industry_totals(spark, base_dir, year))


# -- raw source files -------------------------------------------------------------------

def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).raw_lines


def _output_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """A fixed folder per input under the shared work folder, so reruns replace their own output."""
    key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, name, key)


def scan_pipe_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipe_csv.scan_pipe_csv(_raw(spark, base_dir))


def count_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipe_csv.count_lines(_raw(spark, base_dir))


def slice_rows(spark: SparkSession, base_dir: str, skip: int = 100, take: int = 50) -> DataFrame:
    return loads.slice_rows(_raw(spark, base_dir), skip, take)


def load_cycle_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads every raw cycle file into typed tables; returns kept and rejected counts."""
    t = Tables(spark, base_dir)
    schemas = {kind: t.table(kind).schema for kind in loads.KINDS}
    return loads.load_cycle_tables(t.raw_lines, schemas, _output_dir(spark, "cycle_tables", base_dir))


def ingest_individual_gifts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loads.ingest_individual_gifts(
        t.raw_lines, t.indivs.schema, _output_dir(spark, "gift_ingest", base_dir)
    )


# -- lobbying filings ------------------------------------------------------------------

def _parsed_filings(spark: SparkSession, base_dir: str, fields: tuple[str, ...]) -> DataFrame:
    return filings.parse_filings(Tables(spark, base_dir).lobby_filings, *fields)


def scan_xml_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    return lobbying.scan_xml_filings(_parsed_filings(spark, base_dir, lobbying.TEXTS))


def lobbying_income(spark: SparkSession, base_dir: str) -> DataFrame:
    return lobbying.lobbying_income(_parsed_filings(spark, base_dir, lobbying.INCOME))


def lobbying_filings_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the typed filings table and the list of corrupt files; returns the table."""
    return lobbying.write_filings_table(_parsed_filings(spark, base_dir, lobbying.TABLE), _output_dir(spark, "filings", base_dir))


def xml_tag_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return lobbying.xml_tag_census(_parsed_filings(spark, base_dir, lobbying.CENSUS))


def lobbying_income_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    return lobbying.lobbying_income_by_client(_parsed_filings(spark, base_dir, lobbying.TABLE))


def lobbying_issue_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return lobbying.lobbying_issue_activity(_parsed_filings(spark, base_dir, lobbying.ACTIVITY))


# -- 527 organisations -----------------------------------------------------------------

def filter_527_expenditures(spark: SparkSession, base_dir: str) -> DataFrame:
    return org527.filter_527_expenditures(Tables(spark, base_dir).expends527)


def match_527_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return org527.match_527_by_name(t.expends527, t.cmtes527)


def spending_527_by_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return org527.spending_527_by_industry(t.expends527, t.ordered("cmtes527"))


def candidate_527_name_match(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return org527.candidate_527_name_match(t.expends527, t.cands)


# -- transfer network --------------------------------------------------------------------

def multi_hop_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    tab = _tab(spark, base_dir)
    return network.multi_hop_attribution(tab.direct_totals, tab.party_outflows, tab.party_receipts, tab.party_codes)


def committee_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.connected_components(_tab(spark, base_dir).transfer_edges(), "DonorID", "RecipID")


# -- jobs that write -----------------------------------------------------------------------

def write_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes candidate, district and party reports per cycle; returns the rows written."""
    tab = _tab(spark, base_dir)
    rows = outputs.report_rows(
        tab.candidate_totals, tab.by_candidate_attribute("DistIDRunFor"), tab.by_candidate_attribute("Party")
    )
    return outputs.write_reports(rows, _output_dir(spark, "reports", base_dir))


def transfer_audit_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draws 300 resolved transfers with replacement and writes them as CSV with a header."""
    sample = outputs.audit_sample(_tab(spark, base_dir).resolved)
    outputs.write_audit_csv(sample, _output_dir(spark, "audit_sample", base_dir))
    return sample


def upsert_transfer_amendments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges every transfer row, in filing order, into the current transfers table."""
    arriving = Tables(spark, base_dir).ordered("pac_other")
    return outputs.upsert_transfers(
        arriving, _output_dir(spark, "current_transfers", base_dir), ["_src_file", "_src_row"]
    )


# -- streams -------------------------------------------------------------------------------

def streaming_recipient_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running gift totals kept current from the gift stream; returns the table once caught up."""
    out = _output_dir(spark, "stream_recipient_totals", base_dir)
    src = running.stream_table(spark, base_dir, "indivs", most_batches=STREAM_BATCHES)
    return running.run_recipient_totals(src, f"{out}/table", f"{out}/checkpoint")


def streaming_direction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    tab = _tab(spark, base_dir)
    out = _output_dir(spark, "stream_direction_audit", base_dir)
    src = running.stream_table(spark, base_dir, "pac_other", most_batches=STREAM_BATCHES)
    return running.run_direction_audit(src, tab.cands_first, tab.cmtes_first, f"{out}/table", f"{out}/checkpoint")


def lobbying_income_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _output_dir(spark, "stream_lobbying_income", base_dir)
    src = running.stream_table(spark, base_dir, "lobby_filings", most_batches=STREAM_BATCHES)
    return running.run_lobbying_income(src, f"{out}/files", f"{out}/checkpoint")


# -- donors ---------------------------------------------------------------------------------

def donor_entity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    return donors.resolve_donors(Tables(spark, base_dir).ordered("indivs"))


def sector_totals_by_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate money per cycle and sector of the giving industry."""
    t = Tables(spark, base_dir)
    return analysis.sector_totals_by_cycle(totals_by_cycle(spark, base_dir), keep_first(t.ordered("catcodes"), ["Catcode"]))


def office_industry_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate money per cycle, office sought (House, Senate, President) and industry."""
    tab = _tab(spark, base_dir)
    return analysis.office_industry_totals(tab.candidate_totals, tab.cands_first)


# -- who stands behind the money --------------------------------------------------------------

def candidate_funding_mix_by_office(spark: SparkSession, base_dir: str) -> DataFrame:
    """The median share of each industry in the money of House, Senate and presidential candidates."""
    tab = _tab(spark, base_dir)
    return influence.funding_mix_by_office(analysis.candidate_industry_shares(tab.candidate_totals), tab.cands_first)


def industry_flow_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money from sectors through party committees to candidates."""
    tab = _tab(spark, base_dir)
    sectors = keep_first(tab.tables.ordered("catcodes"), ["Catcode"])
    return influence.industry_flow_edges(tab.party_outflows, tab.party_receipts, tab.committee_to_candidate, sectors)


def infer_missing_industries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gifts filed without an industry code, with the likeliest one."""
    return influence.infer_missing_industries(scan_individuals(spark, base_dir), distinct_codes(spark, base_dir).where("do_not_aggregate"))


def lobbying_client_spend_vs_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lobbying income per client and year next to the gifts of the client's employees."""
    return influence.client_spend_vs_contributions(
        lobbying_income_by_client(spark, base_dir), Tables(spark, base_dir).lobby_clients, feeds.scan_individuals(Tables(spark, base_dir).indivs, "support"))


# -- candidates and those who give to them -----------------------------------------------------

def candidate_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return candidates.candidate_profiles(_tab(spark, base_dir))


def race_funding(spark: SparkSession, base_dir: str) -> DataFrame:
    return candidates.race_funding(_tab(spark, base_dir))


def fundraising_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return candidates.fundraising_timeline(_tab(spark, base_dir))


def conduit_dependence(spark: SparkSession, base_dir: str) -> DataFrame:
    return candidates.conduit_dependence(_tab(spark, base_dir))


def organization_giving(spark: SparkSession, base_dir: str) -> DataFrame:
    return candidates.organization_giving(_tab(spark, base_dir))


def double_reported_money(spark: SparkSession, base_dir: str) -> DataFrame:
    return candidates.double_reported_money(_tab(spark, base_dir))


# -- versions of the input ---------------------------------------------------------------------

def repeated_filings_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate totals as filed next to totals that count every record once."""
    return versions.repeated_filings_impact(Tables(spark, base_dir))


def totals_from_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate totals of every cycle straight from the raw lines; sets rejected lines aside."""
    t = Tables(spark, base_dir)
    frames = loads.tables_from_lines(t.raw_lines, f"{_output_dir(spark, 'totals_from_lines', base_dir)}/quarantine")
    return Tabulation(GivenTables(spark, frames | {"catcodes": t.catcodes})).candidate_totals
