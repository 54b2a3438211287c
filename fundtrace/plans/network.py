"""The committee transfer network: multi-hop attribution through chains of party
committees, and connected clusters of committees and candidates.

Both are iterative graph computations written as repeated DataFrame joins and
aggregations keyed by ``Cycle``, so every cycle runs in the same rounds. Each
round's result is checkpointed to the shared checkpoint folder, which cuts the
growing lineage and lets a lost executor recompute only the current round; a
small aggregate per round decides whether to stop.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtrace.session import discard, scratch_table

# Largest change of any industry mix at which the multi-hop iteration stops.
MIX_TOLERANCE = 1e-12
# Refunds can leave a loop of committees without a stable mix. Its terms then grow
# past any bound, or still move after 2^60 single steps; in double precision, every
# mix that has a stable value has reached it by then.
DIVERGED = 1e100
SETTLED_ROUNDS = 60
# Committees, or industries, along one side of a block of the attribution's matrices.
BLOCK_SIDE = 1000

_log = logging.getLogger(__name__)


class _Rounds:
    """Round results written under the shared checkpoint folder.

    One write job materialises a round; the read-back has no lineage, so a lost
    executor never replays earlier rounds. A round's folder is removed as soon as
    the round after it no longer needs it.
    """

    def __init__(self, spark):
        self.spark = spark
        self.paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        out, path = scratch_table(df, "rounds")
        self.paths[id(out)] = path
        return out

    def drop(self, *dfs: DataFrame) -> None:
        for df in dfs:
            path = self.paths.pop(id(df), None)
            if path:
                discard(self.spark, path)


# A block of a matrix: its values, which cells exist (a value of 0 may be one), and, after
# a round, the largest value that the round added and the rows with one above the tolerance.
BLOCK = "Cycle int, i int, j int, cells binary, exists binary, change double, moving array<int>"
CELL = "Cycle int, i int, j int, row int, column int, v double"


def _placed(names: DataFrame, name: str, block_side: int, rounds_io: _Rounds) -> tuple[DataFrame, int, int]:
    """Every name's ``block`` and place ``at`` in it, the number of blocks and the size of the largest."""
    most = names.groupBy("Cycle").count().agg(F.max("count")).first()[0] or 0
    n_blocks = max(1, -(-most // block_side))
    dealt = names.withColumn("block", F.pmod(F.xxhash64(name), F.lit(n_blocks)).cast("int"))
    order = Window.partitionBy("Cycle", "block").orderBy(name)
    placed = rounds_io.keep(dealt.withColumn("at", F.row_number().over(order) - 1))
    return placed, n_blocks, (placed.agg(F.max("at")).first()[0] or 0) + 1


def _block_row(cycle: int, i: int, j: int, cells, exists, change: float = 0.0, moving=()):
    import numpy as np
    import pyarrow as pa

    return pa.table({
        "Cycle": pa.array([cycle], pa.int32()), "i": pa.array([i], pa.int32()), "j": pa.array([j], pa.int32()),
        "cells": pa.array([cells.tobytes()], pa.binary()), "exists": pa.array([np.packbits(exists).tobytes()], pa.binary()),
        "change": pa.array([change], pa.float64()), "moving": pa.array([list(moving)], pa.list_(pa.int32())),
    })


def _read_block(cells: bytes, exists: bytes, side: int):
    import numpy as np

    held = np.unpackbits(np.frombuffer(exists, np.uint8), count=side * side).reshape(side, side)
    return np.frombuffer(cells).reshape(side, side), held


def _filled(side: int):
    """Makes a block from its cells."""
    def fill(key, table):
        import numpy as np

        at = table["row"].to_numpy(), table["column"].to_numpy()
        cells, exists = np.zeros((side, side)), np.zeros((side, side), bool)
        np.add.at(cells, at, table["v"].to_numpy())
        exists[at] = True
        return _block_row(*(k.as_py() for k in key), cells, exists)

    return fill


def _cells(side: int):
    """The existing cells of blocks."""
    def read(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for cycle, i, j, cells, exists in zip(*(batch[c].to_pylist() for c in ("Cycle", "i", "j", "cells", "exists"))):
                values, held = _read_block(cells, exists, side)
                row, column = np.nonzero(held)
                same = [pa.array(np.full(len(row), v, np.int32)) for v in (cycle, i, j)]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(row.astype(np.int32)), pa.array(column.astype(np.int32)), pa.array(values[row, column])],
                    ["Cycle", "i", "j", "row", "column", "v"])

    return read


def _next_round(blocks: DataFrame, n_rows: int, n_all: int, side: int, tolerance: float) -> DataFrame:
    """``P P`` in the first ``n_rows`` columns of blocks and ``S + P S`` in the others."""
    def multiply(key, table):
        import numpy as np

        cycle, i, j = (k.as_py() for k in key)
        sides: dict[str, dict] = {"left": {}, "right": {}, "own": {}}
        for n, part in enumerate(table["part"].to_pylist()):
            sides[part][table["k"][n].as_py()] = n
        read = lambda n: _read_block(table["cells"][n].as_py(), table["exists"][n].as_py(), side)
        total, exists = np.zeros((side, side)), np.zeros((side, side), bool)
        with np.errstate(all="ignore"):
            for k in sides["left"].keys() & sides["right"].keys():
                (a, a_held), (b, b_held) = read(sides["left"][k]), read(sides["right"][k])
                total += a @ b
                exists |= a_held.astype(np.float32) @ b_held.astype(np.float32) > 0
            change = float(np.abs(total).max())
            moving = np.flatnonzero(~(np.abs(total) <= tolerance).all(axis=1)) if j >= n_rows else ()
            for n in sides["own"].values():
                own, held = read(n)
                total, exists = total + own, exists | (held > 0)
        made = _block_row(cycle, i, j, total, exists, change, moving)
        return made if exists.any() else made.slice(0, 0)

    p = blocks.where(F.col("j") < n_rows)
    value = ["cells", "exists"]
    left = p.select("Cycle", "i", F.explode(F.sequence(F.lit(0), F.lit(n_all - 1))).alias("j"), F.col("j").alias("k"), F.lit("left").alias("part"), *value)
    right = blocks.select("Cycle", F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1))).alias("i"), "j", F.col("i").alias("k"), F.lit("right").alias("part"), *value)
    own = blocks.where(F.col("j") >= n_rows).select("Cycle", "i", "j", F.lit(0).alias("k"), F.lit("own").alias("part"), *value)
    return left.unionByName(right).unionByName(own).groupBy("Cycle", "i", "j").applyInArrow(multiply, BLOCK)


def multi_hop_attribution(direct: DataFrame, outflows: DataFrame, receipts: DataFrame, party_codes: DataFrame,
                          tolerance: float = MIX_TOLERANCE, block_side: int = BLOCK_SIDE) -> DataFrame:
    """Money per (Cycle, recipient, industry) with party money traced through any number of party hops.

    For party committees ``c`` (those with receipts), ``R[c,i]`` are receipts
    from non-party industries, ``F[d,c]`` outflows between party committees and
    ``T[c] = sum_i R[c,i] + sum_d F[d,c]``. The industry mix solves
    ``x[c,i] = (R[c,i] + sum_d F[d,c] x[d,i]) / T[c]`` (0 where ``T[c] = 0``).

    Iterating ``x <- b + A x`` from ``x = b`` (with ``b = R / T`` and
    ``A[c,d] = F[d,c] / T[c]``) gives ``x_k = sum_{j<=k} A^j b``. The job doubles
    instead: ``S <- S + P S`` and ``P <- P P`` with ``S = b`` and ``P = A`` at the
    start, so round ``n`` holds ``x`` after ``2^n - 1`` single steps. It stops
    when the added term ``P S`` is within ``tolerance`` everywhere; for
    non-negative money that term bounds every single-step change it covers.
    Money runs in circles between party committees, so ``P`` soon links most of
    them with each other. ``P`` and ``S`` are therefore held as dense blocks of about
    ``block_side`` committees or industries, and each block of a round's result is
    one group: its row of ``P`` times its column of ``P`` or ``S``.
    Cycles settle independently. Committees without a stable mix are logged with
    their cycle, and their spending is attributed to no industry.
    Each recipient outside the party committees then gets its direct money plus
    ``sum_c outflow[c,r] * x[c,i]``.
    """
    keys = ["Cycle", "committee"]
    members = receipts.select(*keys).distinct()
    codes = party_codes.select(F.col("Catcode").alias("industry"))
    r = receipts.join(codes, "industry", "left_anti").select(*keys, "industry", F.col("amount").cast("double").alias("r"))
    inner = (
        outflows.join(members, keys, "left_semi")
        .join(members.withColumnRenamed("committee", "recipient_id"), ["Cycle", "recipient_id"], "left_semi")
        .select("Cycle", F.col("committee").alias("payer"), F.col("recipient_id").alias("committee"),
                F.col("amount").cast("double").alias("f"))
    )
    totals = (
        r.select(*keys, F.col("r").alias("t"))
        .unionByName(inner.select(*keys, F.col("f").alias("t")))
        .groupBy(*keys).agg(F.sum("t").alias("t"))
        .where(F.col("t") != 0)
    )
    rounds_io = _Rounds(receipts.sparkSession)
    rows, n_rows, height = _placed(members, "committee", block_side, rounds_io)
    columns, n_columns, width = _placed(r.select("Cycle", "industry").distinct(), "industry", block_side, rounds_io)
    side = max(height, width)
    at_row = rows.select(*keys, F.col("block").alias("i"), F.col("at").alias("row"))
    # P takes the first n_rows columns of blocks, S the ones after them.
    p_cells = inner.join(totals, keys).join(at_row, keys).join(
        rows.select("Cycle", F.col("committee").alias("payer"), F.col("block").alias("j"), F.col("at").alias("column")), ["Cycle", "payer"]
    ).select("Cycle", "i", "j", "row", "column", (F.col("f") / F.col("t")).alias("v"))
    s_cells = r.join(totals, keys).join(at_row, keys).join(
        columns.select("Cycle", "industry", (F.col("block") + n_rows).alias("j"), F.col("at").alias("column")), ["Cycle", "industry"]
    ).select("Cycle", "i", "j", "row", "column", (F.col("r") / F.col("t")).alias("v"))
    blocks = rounds_io.keep(p_cells.unionByName(s_cells).groupBy("Cycle", "i", "j").applyInArrow(_filled(side), BLOCK))

    mixes, lost = [], None
    rounds = 0
    while True:
        previous = blocks
        blocks = rounds_io.keep(_next_round(previous, n_rows, n_rows + n_columns, side, tolerance))
        rounds_io.drop(previous)
        changes = {c: v for c, v in blocks.where(F.col("j") >= n_rows).groupBy("Cycle").agg(F.max("change")).collect()}
        rounds += 1
        unstable = [c for c, v in changes.items() if not v < DIVERGED or (rounds >= SETTLED_ROUNDS and v > tolerance)]
        if unstable:
            still = blocks.where(F.col("Cycle").isin(unstable)).select("Cycle", "i", F.explode("moving").alias("row")).distinct()
            found = rounds_io.keep(still.join(at_row, ["Cycle", "i", "row"]).select(*keys))
            for c in unstable:
                names = [r[0] for r in found.where(F.col("Cycle") == c).select("committee").orderBy("committee").limit(20).collect()]
                _log.warning("cycle %s: no stable industry mix for party committees %s", c, ", ".join(names))
            lost = found if lost is None else lost.unionByName(found)
        moving = [c for c, v in changes.items() if v > tolerance and c not in unstable]
        settled = blocks.where(F.col("j") >= n_rows)
        if not moving or len(moving) < len(changes):
            mixes.append(rounds_io.keep(settled.where(~F.col("Cycle").isin(moving)).mapInArrow(_cells(side), CELL)))
        if not moving:
            break
        if len(moving) < len(changes):
            previous = blocks
            blocks = rounds_io.keep(previous.where(F.col("Cycle").isin(moving)))
            rounds_io.drop(previous)
    rounds_io.drop(blocks)

    s_mix = reduce(DataFrame.unionByName, mixes).join(at_row, ["Cycle", "i", "row"]).join(
        columns.select("Cycle", "industry", (F.col("block") + n_rows).alias("j"), F.col("at").alias("column")), ["Cycle", "j", "column"]
    ).select(*keys, "industry", "v")
    if lost is not None:
        s_mix = s_mix.join(lost, keys, "left_anti")
    x = s_mix.withColumnRenamed("v", "x")
    outside = outflows.join(members.withColumnRenamed("committee", "recipient_id"), ["Cycle", "recipient_id"], "left_anti")
    spread = outside.join(x, keys).select(
        "Cycle", "recipient_id", "industry", (F.col("amount").cast("double") * F.col("x")).alias("amount")
    )
    own = direct.join(members.withColumnRenamed("committee", "recipient_id"), ["Cycle", "recipient_id"], "left_anti")
    both = own.select("Cycle", "recipient_id", "industry", F.col("amount").cast("double").alias("amount")).unionByName(spread)
    return both.groupBy("Cycle", "recipient_id", "industry").agg(F.sum("amount").alias("amount"))


def _large_star(e: DataFrame, group: list[str]) -> DataFrame:
    both = e.unionByName(e.select(*group, F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy(*group, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u")).join(low, [*group, "u"])
        .select(*group, F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame, group: list[str]) -> DataFrame:
    down = e.select(*group, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    low = down.groupBy(*group, "u").agg(F.min("v").alias("m"))
    to_low = down.join(low, [*group, "u"]).select(*group, F.col("v").alias("u"), F.col("m").alias("v"))
    return to_low.unionByName(low.select(*group, "u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct()


def _edge_digest(e: DataFrame) -> tuple:
    """The number of distinct edges and a 128-bit digest of them, whatever their order."""
    digests = F.xxhash64(*e.columns), F.xxhash64(F.lit("edge"), *reversed(e.columns))
    return tuple(e.agg(F.count(F.lit(1)), *(F.bit_xor(d) for d in digests)).first())


def connected_components(edges: DataFrame, a: str, b: str, group: tuple[str, ...] = ("Cycle",)) -> DataFrame:
    """(*group, node_id, component_id, component_size) for an undirected edge list per ``group``.

    Alternates the large-star and small-star steps (Kiveris et al., 2014) until
    the edge set stops changing; each node then points at the smallest node of
    its component. The number of rounds grows with the logarithm of the graph
    size, and a node with a huge number of neighbours is handled by grouped
    minima and joins rather than by gathering its neighbours in one place.
    """
    group = list(group)
    pairs = edges.select(*group, F.col(a).alias("u"), F.col(b).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull()
    )
    nodes = pairs.select(*group, F.col("u").alias("node_id")).unionByName(
        pairs.select(*group, F.col("v").alias("node_id"))
    ).distinct()
    rounds_io = _Rounds(edges.sparkSession)
    e = rounds_io.keep(pairs.where(F.col("u") != F.col("v")).distinct())
    now = _edge_digest(e)
    while True:
        nxt = rounds_io.keep(_small_star(_large_star(e, group), group))
        rounds_io.drop(e)
        e, before, now = nxt, now, _edge_digest(nxt)
        if now == before:
            break
    parent = e.groupBy(*group, "u").agg(F.min("v").alias("component_id"))
    labelled = nodes.join(parent.withColumnRenamed("u", "node_id"), [*group, "node_id"], "left").select(
        *group, "node_id", F.coalesce("component_id", "node_id").alias("component_id")
    )
    sizes = labelled.groupBy(*group, "component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, [*group, "component_id"]).select(*group, "node_id", "component_id", "component_size")
