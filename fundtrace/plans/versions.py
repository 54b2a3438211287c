"""Candidate totals over several versions of the input: as filed against cleaned of
repeats, and stored totals kept current with each new delivery of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.operators.dedupe import distinct_rows
from fundtrace.plans.outputs import CURRENT_TRANSFER_COLUMNS, merge_amendments
from fundtrace.plans.tabulation import Tabulation
from fundtrace.session import path_exists
from fundtrace.sources.tables import ORDER_COLS, GivenTables, Tables, replace_partitions

# What the tabulation reads of the gift feeds.
GIFT_COLUMNS = {"pacs": ("Cycle", "PACID", "CID", "RealCode", "Amount", "Type"), "indivs": ("Cycle", "ContribID", "RecipID", "RealCode", "Amount", "Type")}

STORED = "CID string, industry string, amount double, computed_in int, Cycle int"


def repeated_filings_impact(tables: Tables) -> DataFrame:
    """Each candidate's total per cycle, as filed and with every record counted once.

    ``corrected`` takes exactly equal gifts once and puts amended transfers in place of those they
    amend. Both versions are tabulated in one job: a cycle's two versions count as two cycles.
    """
    def version(df: DataFrame, v: int) -> DataFrame:
        return df.withColumn("Cycle", (F.col("Cycle") * 2 + v).cast("int"))

    def both(filed: DataFrame, corrected: DataFrame) -> DataFrame:
        return version(filed, 0).unionByName(version(corrected, 1))

    frames = {name: both(tables.table(name).select(*columns), distinct_rows(tables.table(name), columns)) for name, columns in GIFT_COLUMNS.items()}
    transfers = tables.ordered("pac_other")
    frames["pac_other"] = both(transfers.select(*CURRENT_TRANSFER_COLUMNS), merge_amendments(None, transfers, list(ORDER_COLS)))
    frames |= {name: both(tables.ordered(name), tables.ordered(name)) for name in ("cands", "cmtes")}
    totals = Tabulation(GivenTables(tables.spark, frames | {"catcodes": tables.catcodes})).candidate_totals

    def total(v: int):
        return F.coalesce(F.sum(F.when(F.col("Cycle") % 2 == v, F.col("amount"))), F.lit(0.0))

    return totals.groupBy(F.floor(F.col("Cycle") / 2).cast("int").alias("of"), "CID").agg(total(0).alias("as_filed"), total(1).alias("corrected")).withColumnRenamed("of", "Cycle")


def fingerprints(tables: Tables) -> dict[int, str]:
    """For every cycle a text that changes with any row of its tables, or of the taxonomy, but not with their order."""
    found: dict[int, list[str]] = {}

    def digest(df: DataFrame, *key: str) -> list:
        missing = [F.col(c).isNull() for c in df.columns]
        sums = [F.sum(h.cast("decimal(38,0)")) for h in (F.xxhash64(*df.columns, *missing), F.xxhash64(*missing, *reversed(df.columns)))]
        return df.groupBy(*key).agg(F.concat_ws(":", F.count(F.lit(1)), *sums).alias("digest")).collect()

    for name in ("pacs", "pac_other", "indivs", "cands", "cmtes"):
        for row in digest(tables.table(name), "Cycle"):
            found.setdefault(row["Cycle"], []).append(f"{name}={row['digest']}")
    (codes,) = digest(tables.catcodes)
    return {cycle: " ".join([*parts, f"catcodes={codes['digest']}"]) for cycle, parts in found.items()}


def refresh_totals(tables: Tables, store: str) -> DataFrame:
    """Brings the candidate totals stored in the folder ``store`` up to date with ``tables``, and returns them.

    Only cycles whose rows differ from the delivery before are computed anew, and cycles that are
    gone are emptied. ``computed_in`` tells in which delivery a row's cycle was last computed.
    What a delivery looked like is recorded after its totals are written, so a rerun after a stop repeats its work.
    """
    spark, seen = tables.spark, f"{store}/deliveries"
    now, before = fingerprints(tables), {}
    if path_exists(spark, f"{seen}/_SUCCESS"):
        before = {r["Cycle"]: r for r in spark.read.parquet(seen).collect()}
    delivery = 1 + max((r["delivery"] for r in before.values()), default=0)
    changed = [c for c, text in now.items() if c not in before or before[c]["text"] != text]
    gone = [c for c in before if c not in now]
    if changed or gone:
        source = GivenTables(spark, tables.frames, changed) if isinstance(tables, GivenTables) else Tables(spark, tables.base_dir, changed, tables.suffix)
        totals = Tabulation(source).candidate_totals.select("CID", "industry", "amount", F.lit(delivery).alias("computed_in"), "Cycle")
        replace_partitions(totals, f"{store}/totals", ["Cycle"], [{"Cycle": c} for c in changed + gone])
    rows = [(c, text, delivery) for c, text in now.items()]
    spark.createDataFrame(rows, "Cycle int, text string, delivery int").coalesce(1).write.mode("overwrite").parquet(seen)
    return spark.read.schema(STORED).parquet(f"{store}/totals").select("Cycle", "CID", "industry", "amount", "computed_in")
