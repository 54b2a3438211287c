"""Donor entity resolution: which individual gift rows come from the same person.

Donor ids are missing for some rows, and names, employers and addresses are
written in varied ways. Each gift row is linked to match keys that identify a
person with high confidence:

- its donor id (``ContribID``), when present;
- its normalised name together with its five-digit ZIP code;
- its normalised name together with its normalised employer, when the employer
  is a real name and not a placeholder such as ``N/A``, ``RETIRED`` or ``SELF-EMPLOYED``.

Keys that occur on one row are linked, and connected clusters of keys are donors.
The graph holds each distinct combination of keys once, however many gifts carry
it; the rows are joined to their donor once, at the end.

Name normalisation: upper case, accented Latin letters folded to their base
letter, anything but letters, commas and spaces dropped, name suffixes and
titles removed; the key is the last name and the first given name, so middle
names and initials do not split a donor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrace.functions.columns import in_list
from fundtrace.plans import network
from fundtrace.session import materialize

# Accented capitals and the letters they fold to, position by position.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOOUUUUY"

# Words dropped from names: generational suffixes and titles.
NAME_NOISE = ("JR", "SR", "II", "III", "IV", "MR", "MRS", "MS", "DR")

# Employer texts that name no employer.
EMPLOYER_PLACEHOLDERS = (
    "", "N/A", "NA", "NONE", "NULL", "INFORMATION REQUESTED", "INFORMATION REQUESTED PER BEST EFFORTS", "REQUESTED", "UNKNOWN",
    "RETIRED", "SELF", "SELF-EMPLOYED", "SELF EMPLOYED", "HOMEMAKER", "HOUSEWIFE", "STUDENT", "UNEMPLOYED", "NOT EMPLOYED", "DISABLED",
)


def _clean_words(c: Column) -> Column:
    folded = F.translate(F.upper(c), ACCENTED, UNACCENTED)
    words = F.split(F.trim(F.regexp_replace(F.regexp_replace(folded, r"[^A-Z ]", " "), r"\s+", " ")), " ")
    return F.filter(words, lambda w: (w != "") & ~w.isin(list(NAME_NOISE)))


def name_key(contrib: str = "Contrib") -> Column:
    """``LAST|FIRST`` from a ``LAST, FIRST MIDDLE`` name; null when either part is missing."""
    col = F.col(contrib)
    last = _clean_words(F.substring_index(col, ",", 1))
    given = _clean_words(F.when(F.instr(col, ",") > 0, F.substring(col, F.instr(col, ",") + 1, F.length(col))))
    key = F.concat_ws("|", F.array_join(last, " "), F.try_element_at(given, F.lit(1)))
    ok = (F.size(last) > 0) & (F.size(given) > 0)
    return F.when(ok, key)


def employer_key(employer: str = "Employer") -> Column:
    text = F.upper(F.trim(F.regexp_replace(F.col(employer), r"\s+", " ")))
    words = F.array_join(_clean_words(F.col(employer)), " ")
    return F.when(F.col(employer).isNotNull() & ~in_list(text, EMPLOYER_PLACEHOLDERS) & (words != ""), words)


def zip5(zip_col: str = "Zip") -> Column:
    return F.when(F.col(zip_col).rlike(r"^[0-9]{5}"), F.substring(F.col(zip_col), 1, 5))


def gift_rows(indivs_ordered: DataFrame) -> DataFrame:
    """Gift rows with a stable ``row_id`` from their file and position."""
    row_id = F.concat_ws(":", F.lit("r"), F.xxhash64("_src_file").cast("string"), F.col("_src_row").cast("string"))
    return indivs_ordered.withColumn("row_id", row_id)


def match_keys() -> Column:
    """The match keys that a gift row carries, as an array."""
    nk = name_key()
    contrib = F.when(F.col("ContribID").isNotNull() & (F.col("ContribID") != ""), F.concat(F.lit("k:id:"), F.col("ContribID")))
    by_zip = F.when(nk.isNotNull() & zip5().isNotNull(), F.concat(F.lit("k:nz:"), nk, F.lit("|"), zip5()))
    by_employer = F.when(nk.isNotNull() & employer_key().isNotNull(), F.concat(F.lit("k:ne:"), nk, F.lit("|"), employer_key()))
    return F.filter(F.array(contrib, by_zip, by_employer), lambda k: k.isNotNull())


def resolve_donors(indivs_ordered: DataFrame) -> DataFrame:
    """One row per gift row with its donor cluster.

    ``donor_id`` is the smallest donor id (ContribID) seen in the cluster, or, for
    a cluster without any, a name-based label from its smallest key;
    ``cluster_rows`` counts the gift rows in the cluster and ``n_ids`` the
    distinct donor ids it joins.
    """
    rows = gift_rows(indivs_ordered).withColumn("keys", match_keys())
    first = F.get("keys", F.lit(0))
    edges = rows.where(F.size("keys") > 0).select("keys").distinct().select(first.alias("a"), F.explode("keys").alias("b"))
    comp = materialize(network.connected_components(edges, "a", "b", group=()).select(F.col("node_id").alias("first"), "component_id"), "donor_keys")
    row_comp = materialize(
        rows.select("row_id", "Cycle", "FECTransID", "ContribID", "Contrib", first.alias("first")).join(comp, "first", "left")
        .withColumn("component_id", F.coalesce("component_id", "row_id")).drop("first"), "donor_rows")
    has_id = F.col("ContribID").isNotNull() & (F.col("ContribID") != "")
    per = materialize(row_comp.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("cluster_rows"),
        F.count_distinct(F.when(has_id, F.col("ContribID"))).alias("n_ids"),
        F.min(F.when(has_id, F.col("ContribID"))).alias("_min_id"),
    ), "donors")
    out = row_comp.join(per, "component_id")
    donor = F.coalesce(F.col("_min_id"), F.concat(F.lit("C:"), F.col("component_id")))
    return out.select(
        "row_id", "Cycle", "FECTransID", "ContribID", "Contrib", donor.alias("donor_id"), "cluster_rows", "n_ids"
    )
