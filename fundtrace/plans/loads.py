"""Loading the raw source files into typed tables.

The raw files are ``<kind><yy>.txt`` (kind one of cands, cmtes, pacs, pac_other,
indivs) in the pipe-quoted dialect. Loading splits each line on the executors,
checks it against the kind's layout, casts the fields to the table's declared
types and writes the kept records partitioned by ``Cycle``. Rejected lines go to
a quarantine table with their path, line number and reason.

A load replaces the partitions of the cycles that its files hold, also those that it
leaves empty, and leaves other cycles alone. Output is staged and moved into place
when a write commits, so a rerun after a stop replaces whatever the first run wrote.

Lines must be unique by path and number, as files give them.

Fixed record ranges (``slice_rows``) number records without sorting a whole file
in one task: lines are counted per block of line numbers, a running sum over
those few block counts gives each block's first record number, and only the
blocks that overlap the wanted range are numbered line by line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundtrace.functions import codes
from fundtrace.functions.columns import in_list, null_tokens_to_null
from fundtrace.session import discard, scratch_table
from fundtrace.sources import pipe_csv
from fundtrace.sources.layouts import LAYOUTS
from fundtrace.sources.tables import replace_partitions

KINDS = ("cands", "cmtes", "pacs", "pac_other", "indivs")
# Tables whose rows must stay in filing order: first rows and amendments depend on it.
ORDERED_KINDS = ("cands", "cmtes", "pac_other")
KIND_PATTERN = r"(?:^|/)(cands|cmtes|pacs|pac_other|indivs)([0-9]{2})\.txt$"
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"

# Line-number block used to number records without a whole-file sort.
RECORD_BLOCK = 1 << 20


def file_kind(path: str = "path") -> Column:
    """The file kind from a path ending in ``<kind><yy>.txt``; null for other files."""
    return F.nullif(F.regexp_extract(F.col(path), KIND_PATTERN, 1), F.lit(""))


def file_cycle(path: str = "path") -> Column:
    """The cycle year ``20yy`` from a path ending in ``<kind><yy>.txt``."""
    yy = F.nullif(F.regexp_extract(F.col(path), KIND_PATTERN, 2), F.lit(""))
    return (F.lit(2000) + yy.cast("int")).cast("int")


def nth_field(i: int) -> Column:
    """Field ``i`` (0-based) of ``fields``; null when the line has fewer fields."""
    return F.try_element_at(F.col("fields"), F.lit(i + 1))


def records(raw_lines: DataFrame) -> DataFrame:
    """Non-blank lines of the raw cycle files, decoded, with kind and file cycle."""
    df = raw_lines.select("path", "line_no", pipe_csv.decode_line("value").alias("text"), file_kind().alias("kind"), file_cycle().alias("file_cycle"))
    return df.where(F.col("kind").isNotNull() & (F.trim(F.col("text")) != ""))


def split_records(raw_lines: DataFrame) -> tuple[DataFrame, str]:
    """The fields of all records, parsed in one pass and written with a folder per kind; also returns the written path."""
    return scratch_table(pipe_csv.with_fields(records(raw_lines)), "records", partition_by=("kind",))


def typed_records(split: DataFrame, kind: str, layout: StructType | str, tokens_to_null: bool = False) -> DataFrame:
    """One kind's records with the typed columns of ``layout`` and a ``reason``, null if the record is kept."""
    schema = layout if isinstance(layout, StructType) else StructType.fromDDL(layout)
    names = schema.names

    def field(i: int) -> Column:
        v = nth_field(i)
        return null_tokens_to_null(v) if tokens_to_null else v

    checks = [
        (F.col("malformed"), "malformed"),
        (F.col("n_fields") != len(names), "field_count"),
        (field(names.index("Cycle")).try_cast("int").isNull(), "bad_cycle"),
    ]
    if "Amount" in names:
        a = field(names.index("Amount"))
        amount_ok = a.isNull() | (a.rlike(DECIMAL_TEXT) & a.try_cast("decimal(18,2)").isNotNull())
        checks.append((~amount_ok, "bad_amount"))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    typed = [field(i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return split.where(F.col("kind") == kind).select("path", "line_no", "kind", "file_cycle", "text", reason.alias("reason"), *typed)


def rejected_records(checked: DataFrame) -> DataFrame:
    """The records set aside, with where they stand and why; ``Cycle`` is the file's."""
    return checked.where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "text", "kind", F.col("file_cycle").alias("Cycle"))


def _loaded(split: DataFrame) -> list[dict]:
    """The kinds and cycles among the files: a few dozen rows."""
    return [{"kind": r["kind"], "Cycle": r["file_cycle"]} for r in split.select("kind", "file_cycle").distinct().collect()]


def load_cycle_tables(raw_lines: DataFrame, schemas: dict[str, StructType | str], out_dir: str) -> DataFrame:
    """Writes ``<out_dir>/<kind>`` for the five kinds and ``<out_dir>/quarantine``.

    Tables and quarantine keep what they hold of cycles that the input doesn't have.
    Returns this load's kept and rejected record counts per (kind, Cycle).
    """
    out_dir = out_dir.rstrip("/")
    split, path = split_records(raw_lines)
    loaded = _loaded(split)
    kept_counts, rejected = [], []
    for kind in KINDS:
        checked = typed_records(split, kind, schemas[kind])
        kept = checked.where(F.col("reason").isNull())
        in_order = kept.repartitionByRange("Cycle", "path", "line_no").sortWithinPartitions("Cycle", "path", "line_no") if kind in ORDERED_KINDS else kept
        replace_partitions(in_order.drop("path", "line_no", "kind", "file_cycle", "text", "reason"), f"{out_dir}/{kind}", ["Cycle"], [p for p in loaded if p["kind"] == kind])
        kept_counts.append(kept.groupBy("kind", "Cycle").agg(F.count(F.lit(1)).alias("kept")))
        rejected.append(rejected_records(checked))
    kept_counts, rejected = reduce(DataFrame.unionByName, kept_counts), reduce(DataFrame.unionByName, rejected)
    replace_partitions(rejected, f"{out_dir}/quarantine", ["kind", "Cycle"], loaded)
    counts = kept_counts.join(rejected.groupBy("kind", "Cycle").agg(F.count(F.lit(1)).alias("rejected")), ["kind", "Cycle"], "full")
    counts, _ = scratch_table(counts.select(
        "kind", "Cycle", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"), F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")), "load_counts")
    discard(raw_lines.sparkSession, path)
    return counts


def ingest_individual_gifts(raw_lines: DataFrame, schema: StructType | str, out_dir: str) -> DataFrame:
    """Writes the typed gift table (with path and line_no) and its quarantine; returns the rows kept by this run."""
    spark, out_dir = raw_lines.sparkSession, out_dir.rstrip("/")
    split, path = split_records(raw_lines.where(file_kind() == "indivs"))
    checked = typed_records(split, "indivs", schema, tokens_to_null=True)
    loaded = _loaded(split)
    kept = checked.where(F.col("reason").isNull()).drop("kind", "file_cycle", "text", "reason")
    cycles = [r["Cycle"] for r in kept.select("Cycle").distinct().collect()]
    replace_partitions(kept, f"{out_dir}/indivs", ["Cycle"], loaded)
    replace_partitions(rejected_records(checked), f"{out_dir}/quarantine", ["kind", "Cycle"], loaded)
    discard(spark, path)
    return spark.read.schema(kept.schema).parquet(f"{out_dir}/indivs").where(F.col("Cycle").isin(cycles)).select(*kept.columns)


def tables_from_lines(raw_lines: DataFrame, quarantine: str) -> dict[str, DataFrame]:
    """The five cycle tables straight from the raw lines, with columns for their order in the files.

    Null tokens count as missing. A record belongs to the cycle in its file's name.
    The records set aside are written to the folder ``quarantine``, in place of older ones.
    """
    split, _ = split_records(raw_lines)
    checked = {kind: typed_records(split, kind, LAYOUTS[kind], tokens_to_null=True) for kind in KINDS}
    reduce(DataFrame.unionByName, map(rejected_records, checked.values())).write.mode("overwrite").parquet(quarantine)
    return {kind: rows.where(F.col("reason").isNull()).withColumn("Cycle", F.col("file_cycle")).withColumnsRenamed({"path": "_src_file", "line_no": "_src_row"})
            .drop("kind", "file_cycle", "text", "reason") for kind, rows in checked.items()}


def number_records(lines: DataFrame, first: int, last: int, block: int = RECORD_BLOCK) -> DataFrame:
    """Records ``first``..``last`` (1-based) of each file, with ``record_no``.

    ``lines`` holds one row per record with ``path`` and ``line_no``; record numbers
    follow ``line_no`` within each path. Blocks of lines are counted where they are
    read, and line text is moved only for the blocks that overlap the range.
    """
    blk = F.floor((F.col("line_no") - 1) / F.lit(block)).cast("bigint")
    keyed = lines.withColumn("_blk", blk)
    counts = keyed.groupBy("path", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    wanted = starts.where((F.col("_before") < last) & (F.col("_before") + F.col("_n") >= first))
    chosen = keyed.join(wanted.select("path", "_blk", "_before"), ["path", "_blk"])
    wb = Window.partitionBy("path", "_blk").orderBy("line_no")
    numbered = chosen.withColumn("record_no", (F.col("_before") + F.row_number().over(wb)).cast("bigint"))
    return numbered.where(F.col("record_no").between(first, last)).drop("_blk", "_before")


def slice_rows(raw_lines: DataFrame, skip: int = 100, take: int = 50, valid_types="support") -> DataFrame:
    """Records ``skip+1``..``skip+take`` of each individual-gift file that have a counted type."""
    lines = raw_lines.where((F.col("path").rlike(r"indivs[0-9]{2}\.txt$")) & (F.length("value") > 0))
    sliced = number_records(lines, skip + 1, skip + take)
    parsed = pipe_csv.with_fields(sliced.select("path", "line_no", "record_no", pipe_csv.decode_line("value").alias("text")))
    types = codes.type_list(valid_types)
    out = parsed.select(
        "path", "line_no", "record_no",
        nth_field(1).alias("FECTransID"), nth_field(15).alias("Type"),
    )
    if types is not None:
        out = out.where(in_list("Type", types))
    return out
