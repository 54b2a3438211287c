"""The training-data operators applied to whole tables, as ``fn(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int):
    """The fold of a document: CRC-32 of its id written as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them."""
    from fundtrace.llm.interpolated_lm import score_documents

    return score_documents(_table(spark, data_dir, "documents"), _fold(7) == 2)


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's set of word runs and the group of near copies it belongs to."""
    from fundtrace.llm.parity_join import link_documents

    return link_documents(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a network trained on the labelled documents of four folds in five."""
    from fundtrace.llm.toxicity import score_documents, train_on

    docs = _table(spark, data_dir, "documents")
    model = train_on(docs, _table(spark, data_dir, "labels").where(_fold(5) != 0))
    return score_documents(docs.withColumn("held_out", _fold(5) == 0), model, ("doc_id", "held_out"))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds private data, by exact patterns and by the trained tagger."""
    from fundtrace.llm.pii import find_private

    return find_private(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents cut into token pieces and packed into sequences of 4096.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the environment's ``TOKENIZER_DIR``.
    """
    from fundtrace.llm.packing import pack_documents

    return pack_documents(_table(spark, data_dir, "documents"), f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every vector whose id is divisible by 20."""
    from fundtrace.llm.neighbours import nearest_neighbours

    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions found in documents, with the share covered and the values changed."""
    from fundtrace.llm.decontamination import find_copies

    return find_copies(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence and copyright notices in every document."""
    from fundtrace.llm.licenses import scan_licenses

    return scan_licenses(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    from fundtrace.llm.main_text import extract_main_text

    return extract_main_text(_table(spark, data_dir, "pages"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document or place has."""
    from fundtrace.llm.sentence_spans import remove_repeated_spans

    return remove_repeated_spans(_table(spark, data_dir, "documents"))


def fewest_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into as few sequences of 4096 as can be found, cutting only longer ones.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the environment's ``TOKENIZER_DIR``.
    """
    from fundtrace.llm.full_sequences import fill_sequences

    return fill_sequences(_table(spark, data_dir, "documents"), f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark question best."""
    from fundtrace.llm.ranked_search import search_documents

    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
