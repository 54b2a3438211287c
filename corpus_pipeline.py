"""Turning raw documents into packed training sequences.

Each stage is ``fn(spark, docs, data_dir) -> DataFrame``. It gets all documents that
the stage before it kept, and all but the last return the columns of the documents.
``data_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundtrace.llm.decontamination import drop_contaminated
from fundtrace.llm.packing import pack_documents
from fundtrace.llm.parity_join import keep_one_of_each
from fundtrace.llm.pii import redact
from fundtrace.llm.toxicity import drop_toxic, train_on
from fundtrace.session import scratch_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a network trained on the labelled ones doesn't take for toxic."""
    return drop_toxic(docs, train_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose runs of five words are at least four fifths the same."""
    return keep_one_of_each(docs, percent=80, width=5)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark question, not even with other values put in."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def without_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with private data replaced by its kind."""
    return redact(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces and their places in sequences of 4096, with the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents, each written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs, _ = scratch_table(stage(spark, docs, data_dir), "pipeline")
    return docs
