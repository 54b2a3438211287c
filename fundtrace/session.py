"""Session helpers: building a session for local runs and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes, splits skewed join partitions, and the
# broadcast threshold is the size check for every broadcast join.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "fundtrace", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session for local runs and tests. On a cluster, use the cluster's session instead."""
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs that write need it.

    A local session without the setting gets a fresh folder of its own, since
    every task runs on this machine; on a cluster the setting is required,
    because a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write or checkpoint need a shared folder")
        d = tempfile.mkdtemp(prefix="fundtrace-work-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared work folder, optionally made unique for this run."""
    segs = [checkpoint_dir(spark), "fundtrace", *parts]
    if unique:
        segs.append(uuid.uuid4().hex)
    return "/".join(segs)


def _located(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as it takes it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    store, at = _located(spark, path)
    return store.exists(at)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    return spark.read.text(path, wholetext=True).first()[0] if path_exists(spark, path) else None


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file in one step: readers find the old text or the new one."""
    jvm, (store, new) = spark.sparkContext._jvm, _located(spark, f"{path}.new")
    out = store.create(new, True)
    out.write(bytearray(text.encode()))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(new, jvm.org.apache.hadoop.fs.Path(path), options)


_MADE_HERE: set[str] = set()


def remember(path: str) -> str:
    """``path``, from now on a folder that this process made and that ``discard`` may remove."""
    _MADE_HERE.add(path)
    return path


def scratch_table(df, *parts: str, partition_by: tuple[str, ...] = ()):
    """Writes ``df`` to a new folder under the shared work folder and returns it read back, with the folder.

    The read-back has no lineage to replay. The folder is remembered so that
    ``discard`` may remove it once nothing reads it any more.
    """
    spark = df.sparkSession
    path = work_path(spark, *parts, unique=True)
    df.write.partitionBy(*partition_by).parquet(remember(path))
    return spark.read.parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Removes a folder that this process made; any other path is left alone."""
    if path not in _MADE_HERE:
        return
    store, at = _located(spark, path)
    store.delete(at, True)
    _MADE_HERE.discard(path)


def materialize(df, name: str):
    """``df`` written once to the shared work folder and read back.

    Used for small intermediates that several branches or actions read. Unlike a
    cached plan, the write runs with adaptive execution (join strategy, skew
    splitting, partition coalescing), and the read-back has no lineage to replay
    when an executor is lost.
    """
    out, _ = scratch_table(df, name)
    return out
