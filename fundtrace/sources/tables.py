"""Reading the typed campaign-finance and lobbying tables.

Every table lives in ``<base_dir>/<name>.parquet`` (a file or a directory of part
files). Reads are lazy: filters on ``Cycle`` and column selections applied later
reach the Parquet scan as pushed filters and a pruned read schema.

Where a job needs the order rows were filed in (keep-first deduplication, fixed
record ranges, amendment merges), ``ordered`` adds two columns from the file
metadata: the file path and the row's position inside that file. Together they
give a stable total order that does not depend on how Spark splits the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrace.functions import codes

ORDER_COLS = ("_src_file", "_src_row")

CYCLE_TABLES = ("cands", "cmtes", "pacs", "pac_other", "indivs", "cmtes527", "expends527")


def table_path(base_dir: str, name: str, suffix: str = ".parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}{suffix}"


def order_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("_src_file"),
        F.col("_metadata.row_index").alias("_src_row"),
    ]


class Tables:
    """The input tables of one data directory, optionally limited to some cycles.

    ``cycles`` restricts every table that has a ``Cycle`` column at the scan, so a
    single-cycle job reads only that cycle's row groups, or its folder if a table
    is partitioned by ``Cycle``, as loads write them (with ``suffix=""``).
    """

    def __init__(self, spark: SparkSession, base_dir: str, cycles: list[int] | None = None, suffix: str = ".parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.suffix = suffix
        self.cycles = None if cycles is None else [int(c) for c in cycles]

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.base_dir, name, self.suffix))

    def table(self, name: str) -> DataFrame:
        df = self._read(name)
        if self.cycles is not None and name in CYCLE_TABLES:
            df = df.where(F.col("Cycle").isin(self.cycles))
        return df

    def ordered(self, name: str) -> DataFrame:
        """The table with ``_src_file`` and ``_src_row`` giving its row order."""
        df = self._read(name)
        df = df.select("*", *order_columns())
        if self.cycles is not None and name in CYCLE_TABLES:
            df = df.where(F.col("Cycle").isin(self.cycles))
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


class GivenTables(Tables):
    """Tables given as DataFrames instead of a folder.

    ``cands`` and ``cmtes`` carry the order columns, as ``ordered`` returns them.
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame], cycles: list[int] | None = None):
        super().__init__(spark, "", cycles)
        self.frames = frames

    def ordered(self, name: str) -> DataFrame:
        df = self.frames[name]
        return df.where(F.col("Cycle").isin(self.cycles)) if self.cycles is not None and name in CYCLE_TABLES else df

    def table(self, name: str) -> DataFrame:
        return self.ordered(name).drop(*ORDER_COLS)


def replace_partitions(df: DataFrame, path: str, by: list[str], covered: list[dict]) -> None:
    """Writes ``df`` over the partitions that it has rows for, and empties the others in ``covered``."""
    written = df.select(*by).distinct().collect()
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    for part in covered:
        if not any(all(row[k] == part[k] for k in by) for row in written):
            df.drop(*by).limit(0).write.mode("overwrite").parquet("/".join([path, *(f"{k}={part[k]}" for k in by)]))


def scan_cycle(tables: Tables, year: int) -> DataFrame:
    """Row counts of one cycle's five source tables; invalid years raise ``ValueError``.

    Each count is a partition-pruned scan on ``Cycle``; the five one-row results
    are unioned, so a table without rows for the cycle reports 0.
    """
    cycle = codes.check_cycle(year)
    parts = []
    for name in ("cands", "cmtes", "pacs", "pac_other", "indivs"):
        df = tables._read(name).where(F.col("Cycle") == F.lit(cycle))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.lit(cycle).cast("int").alias("Cycle"), "n_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
