"""Streams give the batch answer once every row has arrived, across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fundtrace import jobs
from fundtrace.functions.columns import money_sum
from fundtrace.plans.tabulation import Tabulation
from fundtrace.sources import feeds
from fundtrace.sources.tables import Tables
from fundtrace.streaming import running

from conftest import assert_same_rows


def base(dataset):
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


def split_into_parts(spark, df, n):
    """The rows of ``df`` as ``n`` separate folders of Parquet files, for arriving in turns."""
    root = tempfile.mkdtemp(prefix="arrivals-")
    parts = df.randomSplit([1.0] * n, seed=3)
    return [(p, os.path.join(root, f"part{i}")) for i, p in enumerate(parts)]


def arrive(spark, source_dir, parts, upto):
    for i, (p, _) in enumerate(parts[:upto]):
        target = os.path.join(source_dir, f"batch{i}")
        if not os.path.exists(target):
            p.coalesce(1).write.parquet(target)


@pytest.mark.parametrize("dataset", ["odd"])
def test_recipient_totals_survive_restart(spark, dataset):
    t = Tables(spark, base(dataset))
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "source")
    parts = split_into_parts(spark, t.indivs, 3)

    def run():
        stream = spark.readStream.schema(t.indivs.schema).option("recursiveFileLookup", True) \
            .option("maxFilesPerTrigger", 1).parquet(source)
        return running.run_recipient_totals(stream, os.path.join(work, "table"), os.path.join(work, "ckpt"))

    arrive(spark, source, parts, 2)
    run()
    arrive(spark, source, parts, 3)
    got = run()
    run()  # a restart with nothing new changes nothing
    got = spark.read.parquet(os.path.join(work, "table")).select(*got.columns)
    exp = feeds.scan_individuals(t.indivs, "support").where(F.col("RecipID").isNotNull()).groupBy(
        "Cycle", "RecipID", "RealCode").agg(F.count(F.lit(1)).alias("n_gifts"), money_sum("Amount").alias("amount"))
    assert_same_rows(got, exp.collect())


def test_direction_audit_stream_matches_batch(spark):
    t = Tables(spark, base("odd"))
    tab = Tabulation(t)
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "source")
    parts = split_into_parts(spark, t.pac_other, 2)

    def run():
        stream = spark.readStream.schema(t.pac_other.schema).option("recursiveFileLookup", True).parquet(source)
        return running.run_direction_audit(stream, tab.cands_first, tab.cmtes_first,
                                           os.path.join(work, "table"), os.path.join(work, "ckpt"))

    arrive(spark, source, parts, 1)
    run()
    arrive(spark, source, parts, 2)
    got = run()
    assert_same_rows(got, jobs.direction_audit(spark, base("odd")).collect())


@pytest.mark.parametrize("job, table", [("streaming_recipient_totals", "indivs"), ("streaming_direction_audit", "pac_other")])
def test_backlog_of_many_files_takes_few_batches(spark, tmp_path, job, table):
    """A batch updates state and tables that grow with the input, so their number must not."""
    t = Tables(spark, base("odd"))
    for name in ("indivs", "pac_other", "cands", "cmtes"):
        t.table(name).repartition(20 if name == table else 1).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = getattr(jobs, job)(spark, str(tmp_path))
    batches = os.listdir(os.path.join(jobs._output_dir(spark, f"stream_{job.split('_', 1)[1]}", str(tmp_path)), "checkpoint", "staging"))
    assert 1 < len(batches) <= jobs.STREAM_BATCHES
    rows = got.agg(F.sum("n_gifts" if table == "indivs" else "n_rows")).first()[0]
    counted = feeds.scan_individuals(t.indivs).where(F.col("RecipID").isNotNull()) if table == "indivs" else feeds.scan_transfers(t.pac_other)
    assert rows == counted.count()
