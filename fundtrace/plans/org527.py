"""Spending of 527 political organisations: the expenditures that concern
candidates, matching expenditures to organisations by name, spending per
industry, and linking expenditures to the candidates they name.

Name matching is an equi-join on a normalised name key, never a comparison of
all pairs. The organisation dictionary has one row per (Cycle, name key), so an
organisation with a great many expenditures only repeats on the probing side,
which a broadcast join (when the dictionary is small) or adaptive skew-join
splitting handles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.functions import codes
from fundtrace.functions.columns import in_list, money_sum, name_key
from fundtrace.operators.dedupe import keep_first

def filter_527_expenditures(expends: DataFrame, expend_codes=codes.CANDIDATE_EXPEND_CODES) -> DataFrame:
    """Expenditures whose code counts toward candidates; all columns, repeats kept."""
    return expends.where(in_list("ExpCode", expend_codes))


def name_dictionary(cmtes527: DataFrame) -> DataFrame:
    """Per (Cycle, name key of CmteName): how many distinct EINs, and the EIN when only one."""
    keyed = cmtes527.select("Cycle", name_key("CmteName").alias("name_key"), "EIN")
    return keyed.groupBy("Cycle", "name_key").agg(
        F.count_distinct("EIN").alias("_n_eins"), F.min("EIN").alias("_ein")
    )


def match_527_by_name(expends: DataFrame, cmtes527: DataFrame) -> DataFrame:
    """Each expenditure row with the organisation its filed name points to."""
    probe = expends.select("ExpID", "Cycle", "OrgName", name_key("OrgName").alias("name_key"))
    j = probe.join(name_dictionary(cmtes527), ["Cycle", "name_key"], "left")
    n = F.coalesce(F.col("_n_eins"), F.lit(0))
    status = F.when(n == 1, "unique").when(n > 1, "ambiguous").otherwise("none")
    return j.select(
        "ExpID", "Cycle", "OrgName", "name_key", status.alias("status"),
        F.when(n == 1, F.col("_ein")).alias("matched_EIN"),
    )


def spending_527_by_industry(expends: DataFrame, cmtes527_ordered: DataFrame) -> DataFrame:
    """Candidate-related 527 spending per (Cycle, PrimCode of the spending organisation).

    ``cmtes527_ordered`` carries the table-order columns, so the industry of an
    organisation is that of its first row.
    """
    spent = filter_527_expenditures(expends).select(
        "Cycle", "EIN", "Amount", name_key("OrgName").alias("name_key")
    )
    plain = cmtes527_ordered.drop("_src_file", "_src_row")
    m = spent.join(name_dictionary(plain), ["Cycle", "name_key"], "left")
    org = F.coalesce(F.col("EIN"), F.when(F.col("_n_eins") == 1, F.col("_ein")))
    with_org = m.select("Cycle", org.alias("_org"), "Amount")
    firsts = keep_first(cmtes527_ordered.select("Cycle", "EIN", "PrimCode", "_src_file", "_src_row"), ["Cycle", "EIN"])
    j = with_org.join(firsts.withColumnRenamed("EIN", "_org"), ["Cycle", "_org"], "left")
    return j.groupBy("Cycle", "PrimCode").agg(F.count(F.lit(1)).alias("n_rows"), money_sum("Amount").alias("amount"))


def candidate_name_key(c: str = "FirstLastP") -> F.Column:
    """A candidate's name key without the trailing party marker such as `` (D)``."""
    return name_key(F.regexp_replace(F.col(c), r"\s*\([^()]*\)\s*$", ""))


def word_runs(words: F.Column, max_words: int) -> F.Column:
    """Every run of 1..``max_words`` consecutive words, joined by single spaces."""
    n = F.size(words)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.transform(
                F.sequence(i, F.least(n, i + F.lit(max_words - 1))),
                lambda j: F.array_join(F.slice(words, i, j - i + 1), " "),
            ),
        )
    )


def candidate_527_name_match(expends: DataFrame, cands: DataFrame) -> DataFrame:
    """Links each 527 expenditure to the candidates of its cycle whose name appears in the recipient text.

    A candidate name matches when its words occur as consecutive whole words of
    the recipient (after the same case and spacing normalisation), so
    'Alxesa Toldri for Congress' names candidate 'Alxesa Toldri (R)'. The
    recipient's word runs are joined to candidate name keys; one row per
    expenditure id: status 'unique' (one candidate, given as CID), 'ambiguous'
    (several; n_candidates says how many) or 'none'. Runs are as long as the
    longest candidate name, found with one small aggregate, so no name is missed.
    """
    exp = expends.dropDuplicates(["ExpID"]).select("ExpID", "Cycle", "Recipient")
    names = (
        cands.select("Cycle", "CID", candidate_name_key().alias("cand_key"))
        .where(F.col("cand_key") != "")
        .distinct()
    )
    longest = names.agg(F.max(F.size(F.split("cand_key", " ")))).first()[0] or 1
    runs = exp.select(
        "ExpID", "Cycle",
        F.explode(F.array_distinct(word_runs(F.split(name_key("Recipient"), " "), int(longest)))).alias("cand_key"),
    )
    hits = runs.join(names, ["Cycle", "cand_key"]).groupBy("ExpID").agg(
        F.count_distinct("CID").alias("n_candidates"), F.min("CID").alias("_cid"),
        F.min("cand_key").alias("matched_name"),
    )
    j = exp.join(hits, "ExpID", "left")
    n = F.coalesce(F.col("n_candidates"), F.lit(0)).cast("bigint")
    return j.select(
        "ExpID", "Cycle", "Recipient",
        F.when(n == 1, "unique").when(n > 1, "ambiguous").otherwise("none").alias("status"),
        F.when(n == 1, F.col("_cid")).alias("CID"),
        F.when(n == 1, F.col("matched_name")).alias("matched_name"),
        n.alias("n_candidates"),
    )
