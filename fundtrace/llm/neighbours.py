"""Nearest neighbours by inner product, with multiprobe p-stable hashing.

A hash projects a vector onto random Gaussian directions and cuts each projection
into steps of equal width; the steps together name a bucket. A query visits its own
bucket and the neighbouring ones in the order in which they are likeliest to hold
near vectors: the closer the query lies to the edges that must be crossed, the
earlier. Candidates from all tables are ranked by their exact inner product.

Inner products become distances by one extra component that gives all indexed
vectors the length of the longest one. This is done in bands of similar length, each
with tables of its own, so that a few long vectors don't push all others together.
A query that finds too few candidates is compared with all vectors. Buckets are joined
in blocks of bounded size, so a bucket with a large share of all rows is worked on by
many tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fundtrace.session import scratch_table

#: Hash tables, directions in each, width of a step, and buckets that a query visits in each table.
#: These reach nine tenths of the true neighbours even if the vectors point in all directions evenly,
#: which takes most of the buckets; clustered vectors do with more directions and fewer visits.
TABLES, DIRECTIONS, STEP, VISITS = 2, 4, 2.0, 24
#: Ratio of the largest to the smallest length in a band.
BAND_RATIO = 1.5
#: Indexed vectors and queries in a block.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096


def _matrix(column: pa.Array) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    if isinstance(flat, pa.ChunkedArray):
        flat = flat.combine_chunks()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products, always added up in the same order, so equal vectors score equally."""
    out = np.zeros(len(a))
    for j in range(a.shape[1]):
        out += a[:, j] * b[:, j]
    return out


class Hasher:
    """The random directions of all tables."""

    def __init__(self, size: int, tables: int, directions: int, step: float, seed: int = 11):
        r = np.random.default_rng(seed)
        self.step = step
        self.ways = r.standard_normal((tables, size + 1, directions))
        self.shift = r.random((tables, 1, directions)) * step
        #: Every way to stay (1) or to cross the lower (0) or upper (2) edge in each direction.
        self.moves = np.array(list(itertools.product((0, 1, 2), repeat=directions)))

    def _places(self, x: np.ndarray, extra: np.ndarray) -> np.ndarray:
        return (np.concatenate([x, extra[:, None]], 1) @ self.ways + self.shift) / self.step

    def _names(self, steps: np.ndarray) -> np.ndarray:
        return ((steps.astype(np.int64) + (1 << 14)) * (1 << 15) ** np.arange(steps.shape[-1])[::-1] % ((1 << 61) - 1)).sum(-1)

    def buckets(self, x: np.ndarray, longest: np.ndarray) -> np.ndarray:
        """The bucket of every vector in every table, as [table, vector]; ``longest`` is the greatest length in each one's band."""
        x = x / longest[:, None]
        return self._names(np.floor(self._places(x, np.sqrt(np.maximum(0, 1 - _inner(x, x))))))

    def probes(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The buckets to visit for every query, likeliest first, as [table, query, visit]."""
        places = self._places(x / np.sqrt(_inner(x, x))[:, None], np.zeros(len(x)))
        own = np.floor(places)
        inside = places - own
        cost = np.stack([inside, np.zeros_like(inside), 1 - inside], -1) ** 2
        total = sum(cost[:, :, j][:, :, self.moves[:, j]] for j in range(own.shape[2]))
        best = np.argsort(total, 2, kind="stable")[:, :, :visits]
        return self._names(own[:, :, None] + self.moves[best] - 1)


def _nearest(k: int):
    """For a block of queries and one of vectors: each query's ``k`` best."""
    def of(key: tuple[pa.Scalar, ...], queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            rows = rows.sort_by("vec_id")
            ids, x = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            asking, y = queries["query_id"].to_numpy(), _matrix(queries["vector"])
            # A product's last bits depend on the order of additions, by less than this share of the two lengths.
            margin = 1e-13 * np.sqrt(_inner(y, y)) * np.sqrt(_inner(x, x).max())
            for i in range(0, len(y), 256):
                near = y[i:i + 256] @ x.T
                near[asking[i:i + 256, None] == ids] = -np.inf
                n = min(k, len(ids))
                limit = np.partition(near, len(ids) - n, 1)[:, len(ids) - n]
                for q, (scores, least) in enumerate(zip(near, limit), i):
                    best = np.flatnonzero((scores >= least - margin[q]) & (scores > -np.inf))
                    exact = _inner(np.broadcast_to(y[q], (len(best), y.shape[1])), x[best])
                    first = np.lexsort((ids[best], -exact))[:n]
                    out["query_id"].append(np.full(len(first), asking[q]))
                    out["vec_id"].append(ids[best[first]])
                    out["score"].append(exact[first])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({n: np.concatenate(v) if v else np.zeros(0, kinds[n]) for n, v in out.items()})
    return of


def _search(asked: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` best or more of ``rows`` for each query, among those in the buckets that it visits."""
    place = ["table", "bucket"]
    sizes = (rows.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
             .join(asked.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("parts")), place))
    # Each pair of a block of rows and a block of queries in a bucket is one group.
    dealt = lambda df, own, n, other, m, name: (df.join(sizes, place).withColumn(own, F.pmod(F.xxhash64(name), F.col(n)))
                                                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(m) - 1))).drop("blocks", "parts"))
    keys = [*place, "block", "part"]
    return (dealt(asked, "part", "parts", "block", "blocks", "query_id").groupBy(keys)
            .cogroup(dealt(rows, "block", "blocks", "part", "parts", "vec_id").groupBy(keys))
            .applyInArrow(_nearest(k), "query_id long, vec_id long, score double"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = TABLES, directions: int = DIRECTIONS,
                       step: float = STEP, visits: int = VISITS) -> DataFrame:
    """The ``k`` rows with the largest inner product found for every row where ``is_query`` holds.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (an array of numbers).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product
    in double precision; ties go to the smaller ``vec_id``. A query never finds its own
    id. Vectors that are null, all zero, hold nulls or non-finite numbers, or differ
    in length from most take no part. A query has fewer than ``k`` rows only if there are
    no more other vectors. Without two usable rows the result is empty.
    """
    v = F.transform("embedding", lambda x: x.cast("double"))
    usable = (vectors.where("vec_id is not null and embedding is not null")
              .select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
              .where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    # Rounding puts lengths around 1 into the middle of a band.
    usable = usable.withColumn("band", F.round(F.log(norm) / F.log(F.lit(BAND_RATIO))))
    first = (usable.groupBy(F.size("vector").alias("size"), "band").agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest"))
             .groupBy("size").agg(F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("band", "longest"))).alias("bands")).orderBy(F.desc("n"), "size").first())
    if first is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == first["size"])
    hasher = Hasher(first["size"], tables, directions, step)
    bands, longest = (np.array([b[name] for b in first["bands"]], float) for name in ("band", "longest"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                band = np.searchsorted(bands, batch["band"].to_numpy())
                for t, names in enumerate(hasher.buckets(_matrix(batch["vector"]), longest[band])):
                    yield pa.record_batch([pa.array((band * tables + t).astype(np.int32)), pa.array(names), batch["vec_id"], batch["vector"]],
                                          names=["table", "bucket", "vec_id", "vector"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                for t, names in enumerate(hasher.probes(_matrix(small["vector"]), visits)):
                    yield pa.record_batch([pa.array(np.full(len(names), t, np.int32)), pa.array(list(names), pa.list_(pa.int64())), small["vec_id"], small["vector"]],
                                          names=["table", "buckets", "query_id", "vector"])

    rows = usable.select("vec_id", "vector", "band").mapInArrow(index, "table int, bucket long, vec_id long, vector array<double>")
    asked = (usable.where("asks").select("vec_id", "vector").mapInArrow(probe, "table int, buckets array<long>, query_id long, vector array<double>")
             .withColumn("table", F.explode(F.sequence(F.col("table"), F.lit(len(bands) * tables - 1), F.lit(tables))))
             .select("table", F.explode("buckets").alias("bucket"), "query_id", "vector"))
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    found, _ = scratch_table(best(_search(asked, rows, k)), "neighbours")
    enough = found.where(F.col("rank") == k).select("query_id")
    few, _ = scratch_table(usable.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(enough, "query_id", "left_anti"), "queries")
    if few.isEmpty():
        return found
    everywhere = [F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket")]
    more = _search(few.select(*everywhere, "query_id", "vector"), usable.select(*everywhere, "vec_id", "vector"), k)
    return found.join(enough, "query_id", "left_semi").unionByName(best(more))
