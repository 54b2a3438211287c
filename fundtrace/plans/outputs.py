"""Jobs that write: spending reports, the transfer audit sample and the current
transfers table kept up to date with amendments.

Every output folder is passed in by the caller (the job layer puts them under the
shared folder named by ``spark.checkpoint.dir``). Reports are replaced as a whole:
each run writes a folder of its own, and a small file names the current one. The
transfers table is replaced per ``Cycle`` partition, from a copy that stays until
all of them are in place. Rerunning a job, also after a stop midway, therefore
replaces what it wrote before instead of appending to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrace.session import discard, path_exists, read_note, remember, scratch_table, write_note

REPORT_LEVELS = ("candidate", "district", "party")

AUDIT_COLUMNS = (
    "Cycle", "FECRecNo", "Filerid", "RecipID", "Otherid", "Amount", "Type", "RealCode", "filer_is_donor", "DonorID",
)
AUDIT_SIZE = 300

CURRENT_TRANSFER_COLUMNS = (
    "Cycle", "FECRecNo", "Filerid", "RecipID", "Otherid", "Amount", "Date", "Amend", "Report", "Type", "RealCode",
)


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def report_rows(candidate: DataFrame, district: DataFrame, party: DataFrame) -> DataFrame:
    """The three report levels as (level, Cycle, entity, industry, amount)."""
    def level(df: DataFrame, name: str, entity: str) -> DataFrame:
        return df.select(F.lit(name).alias("level"), "Cycle", F.col(entity).alias("entity"), "industry", "amount")

    return level(candidate, "candidate", "CID").unionByName(level(district, "district", "DistIDRunFor")).unionByName(
        level(party, "party", "Party")
    )


def publish(df: DataFrame, out_dir: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Writes ``df`` in place of what ``out_dir`` held before, and returns it read back.

    Readers see the old content until the new one is whole. The folders of earlier
    runs stay for as long as their readers may need them, except those of this session.
    """
    spark, run = df.sparkSession, f"run-{uuid.uuid4().hex}"
    before = current_run(spark, out_dir)
    df.write.partitionBy(*partition_by).parquet(remember(f"{out_dir}/{run}"))
    write_note(spark, f"{out_dir}/current", run)
    if before:
        discard(spark, before)
    return spark.read.schema(df.schema).parquet(f"{out_dir}/{run}").select(*df.columns)


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """The folder that holds what was published last."""
    run = read_note(spark, f"{out_dir}/current")
    return f"{out_dir}/{run}" if run else None


def write_reports(rows: DataFrame, out_dir: str) -> DataFrame:
    """Writes one report per (level, Cycle), in place of all earlier ones, and returns what was written.

    Rows are ordered over all files of a report by entity and industry, so that a reader
    gets a sorted report from the files in turn, and no task sorts a whole one.
    """
    ordered = rows.repartitionByRange("level", "Cycle", "entity", "industry").sortWithinPartitions("level", "Cycle", "entity", "industry")
    return publish(ordered, out_dir, ("level", "Cycle"))


def audit_sample(resolved: DataFrame, size: int = AUDIT_SIZE, seed: int | None = None) -> DataFrame:
    """``size`` uniform draws, with replacement, from the resolved transfers, written once.

    Each draw is a slot that holds one row. A task passes over its rows in batches. After ``n``
    rows, a new batch of ``m`` takes over a slot with a chance of ``m / (n + m)``, so every row
    seen is equally likely to be in it. Across tasks a slot goes to the one with the largest
    ``log(u) / n`` for a random ``u``, which favours each in proportion to its rows. So the
    transfers are read once and only ``size`` rows leave a task.
    """
    rows = resolved.select(*AUDIT_COLUMNS)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(None if seed is None else (seed, TaskContext.get().partitionId()))
        held, n = None, 0
        for batch in batches:
            m = len(batch)
            if m:
                n += m
                new, taken = rng.integers(0, m, size), rng.random(size) * n < m
                both = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
                held = both.take(new if held is None else np.where(taken, size + new, np.arange(size))).combine_chunks()
        if held is not None:
            held = held.append_column("slot", pa.array(np.arange(size))).append_column("chance", pa.array(np.log(1 - rng.random(size)) / n))
            yield from held.to_batches()

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, slot long, chance double"
    slots = rows.mapInArrow(draw, schema).groupBy("slot").agg(F.max_by(F.struct(*AUDIT_COLUMNS), "chance").alias("row"))
    # Another run of the plan would draw other rows.
    return scratch_table(slots.select("row.*"), "audit_sample")[0]


def write_audit_csv(sample: DataFrame, path: str) -> None:
    """The sample as CSV with a header; padded codes such as ``'15 '`` keep their blanks."""
    (
        sample.repartition(1).write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def merge_amendments(current: DataFrame | None, arriving: DataFrame, order: list[str]) -> DataFrame:
    """The current transfers after merging ``arriving`` rows in ``order``.

    Per (Cycle, FECRecNo): the last arriving amendment (``Amend`` exactly 'A')
    replaces whatever is stored; otherwise a stored row stays; otherwise the first
    arriving row is inserted. Both picks are grouped minima and maxima over
    structs led by the order columns, so map-side partial aggregation keeps a key
    with very many versions from gathering in one task.
    """
    keys = ["Cycle", "FECRecNo"]
    payload = [c for c in CURRENT_TRANSFER_COLUMNS if c not in keys]
    is_amend = F.coalesce(F.col("Amend") == "A", F.lit(False))
    row = F.struct(*order, *payload)
    picked = arriving.groupBy(*keys).agg(
        F.max(F.when(is_amend, row)).alias("_last_amend"),
        F.min(row).alias("_first"),
    )
    if current is None:
        current = arriving.sparkSession.createDataFrame([], arriving.select(*CURRENT_TRANSFER_COLUMNS).schema)
    stored = current.select(*keys, F.struct(*payload).alias("_stored"))
    j = picked.join(stored, keys, "full")
    out = []
    for c in payload:
        out.append(
            F.coalesce(
                F.when(F.col("_last_amend").isNotNull(), F.col(f"_last_amend.{c}")),
                F.when(F.col("_last_amend").isNull() & F.col("_stored").isNotNull(), F.col(f"_stored.{c}")),
                F.when(F.col("_last_amend").isNull() & F.col("_stored").isNull(), F.col(f"_first.{c}")),
            ).alias(c)
        )
    return j.select(*keys, *out).select(*CURRENT_TRANSFER_COLUMNS)


def upsert_transfers(arriving_ordered: DataFrame, table_path: str, order: list[str]) -> DataFrame:
    """Merges arriving transfer rows into the stored table at ``table_path`` and returns the table.

    The merged ``Cycle`` partitions are first written beside the table and then put in
    its place. If a run stops while it does that, the next one finds the finished copy and
    puts it in place again before it merges anything, so no partition is lost.
    """
    spark, staged = arriving_ordered.sparkSession, f"{table_path.rstrip('/')}-merged"

    def put_in_place() -> None:
        _overwrite_partitions(spark.read.parquet(staged), table_path, ["Cycle"])

    if path_exists(spark, f"{staged}/_SUCCESS"):
        put_in_place()
    current = None
    if path_exists(spark, table_path):
        current = spark.read.parquet(table_path).select(*CURRENT_TRANSFER_COLUMNS).join(arriving_ordered.select("Cycle").distinct(), "Cycle", "left_semi")
    merge_amendments(current, arriving_ordered, order).write.mode("overwrite").parquet(remember(staged))
    put_in_place()
    discard(spark, staged)
    return spark.read.parquet(table_path).select(*CURRENT_TRANSFER_COLUMNS)
