"""Streaming jobs: running gift totals, a live direction audit and lobbying income
per quarter folder.

Each job reads its source with Structured Streaming, keeps its progress in a
checkpoint under the shared folder, and keeps an output table current with
``foreachBatch``. Every batch write is idempotent: a batch replayed after a stop
rewrites exactly what its first attempt wrote, so each input row counts once
however often the job restarts. ``run_until_caught_up`` processes everything
available and then stops (``availableNow``), which is how a scheduled job or a
test drives the stream; a long-running deployment starts the same query with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrace.functions.columns import money_sum
from fundtrace.operators import direction
from fundtrace.session import discard, materialize, path_exists, scratch_table
from fundtrace.sources import feeds, filings
from fundtrace.sources.tables import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, base_dir: str, name: str, most_batches: int | None = None) -> DataFrame:
    """A table of ``base_dir`` as a stream of its arriving Parquet files.

    With ``most_batches``, a backlog of the whole table arrives in at most so many
    batches, each of as many files. Every batch updates state and output tables that
    grow with the input, so a fixed number of files per batch would make the work of
    catching up grow with the square of the number of files.

    A table stored as a folder of part files streams that folder; a table stored
    as one file streams the data folder filtered to that file name.
    """
    path = table_path(base_dir, name)
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if most_batches:
        reader = reader.option("maxFilesPerTrigger", max(1, -(-len(table.inputFiles()) // most_batches)))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(base_dir)


def run_until_caught_up(stream_writer) -> None:
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _replace_keys(batch: DataFrame, table: str, keys: list[str], batch_id: int, staging: str) -> None:
    """Replaces the rows of ``keys`` present in ``batch`` in the Parquet table at ``table``.

    The new ``Cycle`` partitions are staged under ``staging/batch=<id>`` and then
    swapped in with dynamic partition overwrite. A stop during the swap can leave
    the table without a partition. The batch is then replayed, and its finished
    staged copy is swapped in again without reading the damaged table.
    """
    spark = batch.sparkSession
    staged = f"{staging}/batch={batch_id}"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        merged, made = scratch_table(batch, "stream_batch")
        if path_exists(spark, table):
            old = spark.read.parquet(table).select(*batch.columns)
            old = old.join(merged.select("Cycle").distinct(), "Cycle", "left_semi")
            merged = old.join(merged.select(*keys), keys, "left_anti").unionByName(merged)
        merged.write.mode("overwrite").parquet(staged)
        discard(spark, made)
    (
        spark.read.parquet(staged).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("Cycle").parquet(table)
    )


def recipient_totals_stream(indivs_stream: DataFrame) -> DataFrame:
    """Running gifts and money per (Cycle, RecipID, RealCode) of the counted types."""
    gifts = feeds.scan_individuals(indivs_stream, "support").where(F.col("RecipID").isNotNull())
    return gifts.groupBy("Cycle", "RecipID", "RealCode").agg(
        F.count(F.lit(1)).alias("n_gifts"), money_sum("Amount").alias("amount")
    )


def run_recipient_totals(indivs_stream: DataFrame, out_table: str, checkpoint: str) -> DataFrame:
    """Keeps ``out_table`` equal to the running totals; returns the table once caught up.

    The aggregation runs in update mode, so each batch carries only the groups it
    changed, with their full running values from the state store; those rows
    replace the same groups in the table.
    """
    keys = ["Cycle", "RecipID", "RealCode"]

    def write(batch: DataFrame, batch_id: int) -> None:
        _replace_keys(batch, out_table, keys, batch_id, f"{checkpoint}/staging")

    writer = (
        recipient_totals_stream(indivs_stream).writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/progress").foreachBatch(write)
    )
    run_until_caught_up(writer)
    spark = indivs_stream.sparkSession
    return spark.read.parquet(out_table).select(*keys, "n_gifts", "amount")


def run_direction_audit(transfers_stream: DataFrame, cands_first: DataFrame, cmtes_first: DataFrame,
                        out_table: str, checkpoint: str) -> DataFrame:
    """Per-cycle counts of undecidable transfers as transfers stream in, against static dimensions.

    The stream is joined to the static first-row candidate and committee tables,
    classified, and counted per cycle in update mode; the percentage is computed
    from the stored counts when the table is read. What the rules read of the static
    tables is written once, as every batch would otherwise compute them anew.
    """
    cands_first = materialize(cands_first.select("Cycle", "CID", "FECCandID"), "candidate_lookup")
    cmtes_first = materialize(cmtes_first.select("Cycle", "CmteID", "RecipID"), "committee_lookup")
    support = feeds.scan_transfers(transfers_stream, "support")
    classified = direction.classify_direction(support, cands_first, cmtes_first)
    unknown = F.col("rule").isin(1, 7)
    counts = classified.groupBy("Cycle").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(unknown).alias("n_unknown"),
        F.coalesce(F.sum(F.when(unknown, F.col("Amount"))), F.lit(0)).cast("decimal(28,2)").alias("unknown_amount"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _replace_keys(batch, out_table, ["Cycle"], batch_id, f"{checkpoint}/staging")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/progress").foreachBatch(write)
    run_until_caught_up(writer)
    t = transfers_stream.sparkSession.read.parquet(out_table)
    return t.select(
        F.col("Cycle").cast("int").alias("Cycle"), "n_rows", "n_unknown",
        (F.lit(100.0) * F.try_divide(F.col("n_unknown").cast("double"), F.col("n_rows").cast("double"))).alias("pct_unknown"),
        "unknown_amount",
    )


def run_lobbying_income(filings_stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Parses each arriving filing once and records it; returns income totals per quarter folder.

    Each batch's chosen files are written to ``<out_dir>/processed/batch=<id>``
    with their folder, income and corrupt flag (a replayed batch overwrites its
    own folder), and corrupt files are listed in ``<out_dir>/corrupt``. The
    source's checkpoint records which files were taken, so a restart resumes
    with the files not yet seen.
    """
    parsed = filings.parse_filings(filings_stream, "path", "modificationTime", "is_corrupt", "income_text")
    rows = parsed.select(
        "path", "modificationTime",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        "is_corrupt",
        filings.money_text(F.col("income_text")).alias("income"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/processed/batch={batch_id}")
        batch.where("is_corrupt").select("path").write.mode("overwrite").parquet(f"{out_dir}/corrupt/batch={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", f"{checkpoint}/progress").foreachBatch(write)
    run_until_caught_up(writer)
    spark = filings_stream.sparkSession
    try:
        done = spark.read.parquet(f"{out_dir}/processed")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], "folder string, n_files bigint, n_corrupt bigint, income decimal(28,2)")
    return done.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("is_corrupt").alias("n_corrupt"),
        F.coalesce(F.sum("income"), F.lit(0)).cast("decimal(28,2)").alias("income"),
    )
