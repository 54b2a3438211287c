"""Deduplication: exact repeats, and keep-first per key in filing order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.sources.tables import ORDER_COLS


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows; nulls compare equal. Order columns are ignored."""
    cols = [c for c in df.columns if c not in ORDER_COLS]
    return df.select(*cols).dropDuplicates(cols)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER_COLS) -> DataFrame:
    """One row per key: the one that comes first in ``order``.

    Implemented as a grouped ``min`` over a struct that leads with the order
    columns, so each map task reduces its rows to one per key before the shuffle;
    a key repeated millions of times never gathers in a single task.
    """
    keys = list(keys)
    order = list(order)
    payload = [c for c in df.columns if c not in keys and c not in order]
    first = df.groupBy(*keys).agg(F.min(F.struct(*order, *payload)).alias("_first"))
    out_cols = [c for c in df.columns if c not in order]
    return first.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in out_cols])


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every row, exactly equal rows (in all of their columns, nulls equal) taken once.

    Only ``columns`` and a 128-bit digest of the whole row are shuffled, so wide rows stay where they are.
    """
    missing = [F.col(c).isNull() for c in df.columns]
    digest = F.xxhash64(*df.columns, *missing).alias("_digest"), F.xxhash64(*missing, *reversed(df.columns)).alias("_digest2")
    return df.select(*columns, *digest).dropDuplicates(["_digest", "_digest2"]).select(*columns)
