"""Linking documents whose sets of word runs are nearly equal, without missing a pair.

A document's set holds its distinct runs of ``SHINGLE`` consecutive words. Two
documents link when their sets have a Jaccard similarity of at least ``PERCENT`` / 100.

Each set is folded into a parity sketch: the hash of every member is XORed into
one of ``k`` cells chosen by that hash. Members common to two sets cancel out, so
the number of cells in which two sketches differ is at most the size of the sets'
symmetric difference, and similar sets of a given size band differ in fewer than
``k`` cells. They therefore agree in some cell, and joining on cells finds every
pair that can link. The pairs found are then verified on the sets themselves.

Equal sets form one class before anything is joined. Sets that agree in a cell,
directly or through others, form a cluster. A cluster is cut by set size into blocks
of bounded size, and blocks whose sets can be similar are compared by matrix products.
This is done twice. Texts that share a long passage often agree in a cell, so a cluster is
first taken apart by finer parity sketches of one bit a cell, which are far smaller than the sets.
What still holds together is verified on the sets themselves. A comparison returns one
link per set, so no list of pairs is ever written.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtrace.llm.components import connected_components
from fundtrace.llm.words import mix, pack, slices, unpack
from fundtrace.session import scratch_table

SHINGLE = 4
PERCENT = 85
#: Ratio of the largest to the smallest set size of a band.
BAND_RATIO = 1.3
#: Hashes and sets in a block of a cluster, and columns of the matrices that count common hashes.
BLOCK_HASHES, BLOCK_SETS, MATRIX_COLUMNS = 1_000_000, 4096, 1024
#: The same for sketches of one bit a cell.
BLOCK_SKETCHED = 4_000_000
#: Width of a range of set sizes, in ratios that similar sets can have at most; over 1 to allow for rounding.
SIZE_STEP = 1.001
#: A hash that more sets of a block hold is counted by matrix products.
FEW_OWNERS = 12
#: Documents whose ids are sent to every executor to pick their texts, at about 50 bytes each; more are joined by a shuffle.
BROADCAST_MEMBERS = 500_000
#: Cells that one range of hashes holds, on average.
RANGE_CELLS = 1_000_000

_WEIGHTS = mix(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(text: pa.Array, width: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted hashes of each row's distinct word runs; all words form one run if there are fewer than ``width``."""
    for s in slices(text):
        words = s.hashes()
        runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for j in range(width):
            runs += words[j:j + len(runs)] * _WEIGHTS[j]
        runs = mix(runs)
        at = 0
        for n in s.counts.tolist():
            if n >= width:
                yield np.unique(runs[at:at + n - width + 1])
            elif n:
                yield mix((words[at:at + n] * _WEIGHTS[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n))
            else:
                yield runs[:0]
            at += n


def _class_of(members: np.ndarray) -> int:
    """One 64-bit id for a set; different sets share one with a chance of 2**-64."""
    two = np.array([np.add.reduce(members), np.bitwise_xor.reduce(mix(members)) + np.uint64(len(members))], np.uint64)
    return int(mix(two[:1] ^ mix(two[1:])).view(np.int64)[0])


class Bands:
    """Size bands and the number of sketch cells that each one needs."""

    def __init__(self, percent: int = PERCENT, ratio: float = BAND_RATIO):
        self.percent, self.ratio = percent, ratio
        self.tops, self.cells, self.spare = [1], [1], [0]

    def _grow(self, n: int) -> None:
        while self.tops[-1] < n:
            low, top = self.tops[-1] + 1, max(self.tops[-1] + 1, int(self.tops[-1] * self.ratio))
            # |A ^ B| <= (1 - t) / (1 + t) * (|A| + |B|) if the similarity is at least t.
            differ = 2 * top * (100 - self.percent) // (100 + self.percent)
            # Cells left empty by both sets agree without meaning anything. With this many
            # more cells than differences, some filled cell agrees unless a set has even more empty ones.
            share = (differ + 1) * np.exp(-0.85 * low / (differ + 1))
            spare = int(np.ceil(share + 4.5 * np.sqrt(share))) if differ else 0
            self.tops.append(top)
            self.cells.append(differ + 1 + spare)
            self.spare.append(spare)

    def of(self, n: int) -> list[int]:
        """The band of a set of this size, and the next if a similar set can lie there."""
        self._grow(-(-n * 100 // self.percent) + 1)
        b = int(np.searchsorted(self.tops, n))
        return [b, b + 1] if n * 100 >= self.percent * (self.tops[b] + 1) else [b]

    def share(self) -> float:
        """The most cells a set needs for each of its members, among all but the smallest sets."""
        return max(sum(self.cells[b] for b in self.of(n)) / n for n in np.geomspace(30, 30_000, 40).astype(int).tolist())

    def keys(self, members: np.ndarray) -> np.ndarray:
        """One hash for each cell of the set's sketches that it has to be found by."""
        out = []
        for b in self.of(len(members)):
            k = self.cells[b]
            cell = ((members >> np.uint64(32)) * np.uint64(k)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            filled, value = cell[starts], np.bitwise_xor.reduceat(members, starts)
            if k - len(starts) > self.spare[b]:
                empty = np.setdiff1d(np.arange(k, dtype=np.uint64), filled)
                filled, value = np.concatenate([filled, empty]), np.concatenate([value, np.zeros(len(empty), np.uint64)])
            out.append(mix(mix(value) + filled * np.uint64(0x9E3779B97F4A7C15) + np.uint64(b)))
        return np.concatenate(out)


def _classes(width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ids = [], []
            for members in shingle_sets(batch["text"], width):
                n.append(len(members))
                ids.append(_class_of(members) if len(members) else None)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(n, pa.int64()), "class": pa.array(ids, pa.int64())})
    return of


def _cells(width: int, percent: int, ranges: int):
    """Cell keys with the classes that have them, cut into hash ranges.

    If several classes of a batch have a key, its hash range gets one of them. The
    others are linked with that one here, in a row with a negative range and no keys.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            found: dict[int, np.ndarray] = {}
            for members in shingle_sets(batch["text"], width):
                if len(members) and (c := _class_of(members)) not in found:
                    found[c] = bands.keys(members)
            if not found:
                continue
            keys = np.concatenate(list(found.values()))
            classes = np.repeat(np.fromiter(found, np.int64, len(found)), [len(k) for k in found.values()])
            order = np.argsort(keys)
            keys, classes = keys[order], classes[order]
            first = np.concatenate([[True], keys[1:] != keys[:-1]])
            chosen = classes[first][np.cumsum(first) - 1]
            links = _distinct_links(classes, chosen)
            rows = [(-1 - int(keys[0] >> np.uint64(34)), keys[:0], links.reshape(-1))] if links.size else []
            keys, classes = keys[first], classes[first]
            cuts = [*np.searchsorted(keys, np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)), len(keys)]
            rows += [(r, keys[a:b], classes[a:b]) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            named = [np.unique(r[2], return_inverse=True) for r in rows]
            yield pa.record_batch({
                "range": pa.array([r[0] for r in rows], pa.int64()), "keys": pa.array([pack(r[1]) for r in rows], pa.binary()),
                "classes": pa.array([names.tobytes() for names, _ in named], pa.binary()),
                "which": pa.array([pack(at.astype(np.uint32)) for _, at in named], pa.binary())})
    return of


def _distinct_links(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distinct pairs of ``a`` and ``b`` whose ends differ, one per row."""
    apart = np.flatnonzero(a != b)
    return np.unique(np.stack([a[apart], b[apart]], 1), axis=0)


def _agreeing(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Links between the classes that have a key of the range in common, each with the smallest of them."""
    classes = [np.frombuffer(names.as_buffer(), np.int64)[unpack(at.as_buffer(), np.uint32)] for names, at in zip(table["classes"], table["which"])]
    if key[0].as_py() < 0:
        links = np.concatenate([c.reshape(-1, 2) for c in classes])
    else:
        keys, held = np.concatenate([unpack(x.as_buffer(), np.uint64) for x in table["keys"]]), np.concatenate(classes)
        order = np.argsort(keys)
        keys, held = keys[order], held[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        least = np.repeat(np.minimum.reduceat(held, starts), np.diff(np.append(starts, len(keys))))
        links = _distinct_links(held, least)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _members(width: int, form):
    """The sets of rows of ``(text, class, ...)`` as bytes made by ``form``, in place of their texts."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            # Rows that share an id may have another text than the one meant.
            meant = [len(m) > 0 and _class_of(m) == c for m, c in zip(sets, batch["class"].to_pylist())]
            out = batch.set_column(0, "members", pa.array([form(m) for m in sets], pa.binary()))
            yield out.filter(pa.array(meant, pa.bool_()))
    return of


def bit_sketch(members: np.ndarray) -> bytes:
    """The size of a set, and the parity of its members in each of at least as many cells; a power of two, and 64 or more."""
    cells = 1 << max(6, (len(members) - 1).bit_length())
    parity = np.bincount((members & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.int64(len(members)).tobytes() + np.packbits(parity.astype(np.uint8)).tobytes()


def _alike(sketches: list[memoryview], left: int, percent: int) -> np.ndarray:
    """Whether the sketches of each of the first ``left`` sets and each of the others (or of themselves) allow for similar sets."""
    size = np.array([np.frombuffer(x, np.int64, 1)[0] for x in sketches])
    cells = np.array([8 * (len(x) - 8) for x in sketches])
    rows, columns = np.arange(left), np.arange(left, len(sketches)) if left < len(sketches) else np.arange(left)
    linked = np.zeros((len(rows), len(columns)), bool)
    for n in np.unique(cells).tolist():
        def folded(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Those with ``n`` cells or twice as many, as -1 and 1 in ``n`` cells; sizes further apart can't be similar."""
            which = np.flatnonzero((cells[which] == n) | (cells[which] == 2 * n)) + which[0]
            bits = np.zeros((len(which), n), np.uint8)
            for i, j in enumerate(which.tolist()):
                x = np.unpackbits(np.frombuffer(sketches[j], np.uint8, offset=8))
                bits[i] = x[:n] ^ x[n:] if len(x) > n else x
            return which, 1 - 2 * bits.astype(np.float32)

        (a, x), (b, y) = folded(rows), folded(columns)
        # Cells that differ are no more than members that differ.
        differ = (n - x @ y.T) / 2
        near = differ * (100 + percent) <= (100 - percent) * (size[a, None] + size[b])
        near &= (cells[a, None] == n) | (cells[b] == n)
        linked[np.ix_(a, b - columns[0])] |= near
    return linked


def _similar(members: list[memoryview], left: int, percent: int) -> np.ndarray:
    """Whether each of the first ``left`` sets and each of the others (or of themselves) are similar."""
    sets = [unpack(m, np.uint64) for m in members]
    size = np.array([len(m) for m in sets])
    rows, columns = slice(0, left), slice(left, None) if left < len(sets) else slice(0, left)
    # What few sets hold is counted pair by pair, the rest by matrix products.
    _, at, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(n > FEW_OWNERS) - 1
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    # Single precision counts exactly up to 2**24.
    kind = np.float32 if size.max() < 1 << 24 else np.float64
    common = np.zeros((left, len(size[columns])), kind)
    shift = columns.start or 0
    starts = np.cumsum(n) - n
    for few in range(2, FEW_OWNERS + 1):
        holders = owner[starts[n == few][:, None] + np.arange(few)]
        for i, j in itertools.product(range(few), repeat=2):
            a, b = holders[:, i], holders[:, j]
            pair = (a < left) & (b >= shift)
            np.add.at(common, (a[pair], b[pair] - shift), 1)
    keep = n[at] > FEW_OWNERS
    owner, at = owner[keep], number[at[keep]]
    for first in range(0, int(at[-1]) + 1 if len(at) else 0, MATRIX_COLUMNS):
        a, b = np.searchsorted(at, (first, first + MATRIX_COLUMNS))
        has = np.zeros((len(sets), MATRIX_COLUMNS), kind)
        has[owner[a:b], at[a:b] - first] = 1
        common += has[rows] @ has[columns].T
    linked = np.zeros(common.shape, bool)
    for i in range(0, left, 256):
        both = common[i:i + 256].astype(np.int64)
        linked[i:i + 256] = 100 * both >= percent * (size[i:min(i + 256, left), None] + size[columns] - both)
    return linked


def _compare(linked_sets, percent: int):
    """For two blocks of a cluster, or one with itself: every member with the smallest one that links lead to."""
    def of(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("class", "ascending")])
        classes = table["class"].to_numpy()
        left = int((table["side"].to_numpy() == 0).sum())
        _, job, i, j = (k.as_py() for k in key)
        if left == 0 or left == len(classes) and (job < 0 or i != j):
            # The other block is empty, and each one is compared with itself elsewhere.
            return pa.table({"a": classes[:0], "b": classes[:0]})
        rows, columns = slice(0, left), slice(left, None) if left < len(classes) else slice(0, left)
        linked = linked_sets([m.as_buffer() for m in table["members"]], left, percent)
        before = None
        # Ranks stand for the classes, to keep the tables below small.
        label = np.argsort(np.argsort(classes)).astype(np.int32)
        top = np.int32(len(label))
        while before is None or (label != before).any():
            before = label.copy()
            label[rows] = np.minimum(label[rows], np.where(linked, label[columns], top).min(1, initial=top))
            label[columns] = np.minimum(label[columns], np.where(linked, label[rows, None], top).min(0, initial=top))
        return pa.table({"a": classes, "b": np.sort(classes)[label]})
    return of


def _blocks(placed: DataFrame, hashes: int) -> DataFrame:
    """How the sets of each ``(cluster, step)`` are compared, a step being a range of set sizes.

    Similar sets lie in the same step or in adjacent ones. Consecutive steps form a
    ``unit`` of about one block, cut into ``parts`` if it is larger. Where a unit
    ends, its last step is also compared with the first of the next: ``above`` and
    ``below`` are the parts of that neighbour, or 0, and ``own_parts`` those of the step.
    """
    size = F.greatest(F.sum("n") / hashes, F.count(F.lit(1)) / BLOCK_SETS)
    steps = Window.partitionBy("cluster").orderBy("step")
    before = F.coalesce(F.sum("size").over(steps.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sized = placed.groupBy("cluster", "step").agg(size.alias("size")).withColumn("unit", F.floor(before)).withColumn("own_parts", F.ceil("size"))

    def neighbour(of, by: int):
        apart = (of("step").over(steps) == F.col("step") + by) & (of("unit").over(steps) != F.col("unit"))
        return F.when(apart, of("own_parts").over(steps)).otherwise(0)

    return sized.select("cluster", "step", "unit", F.ceil(F.sum("size").over(Window.partitionBy("cluster", "unit"))).alias("parts"), "own_parts",
                        neighbour(F.lead, 1).alias("above"), neighbour(F.lag, -1).alias("below"))


def _places() -> Column:
    """The comparisons that a set takes part in: within its unit, and with the steps next to it in other units."""
    def each(n: str, place) -> Column:
        return F.slice(F.transform(F.sequence(F.lit(0).cast("long"), F.col(n)), place), F.lit(1), F.col(n).cast("int"))

    def place(job: Column, i: Column, j: Column, side: Column) -> Column:
        return F.struct(job.alias("job"), i.alias("i"), j.alias("j"), side.cast("int").alias("side"))

    own, part = F.pmod(F.xxhash64("class"), F.col("parts")), F.pmod(F.xxhash64("class"), F.col("own_parts"))
    return F.concat(each("parts", lambda o: place(F.col("unit"), F.least(own, o), F.greatest(own, o), own > o)),
                    each("above", lambda o: place(-1 - F.col("step"), part, o, F.lit(0))),
                    each("below", lambda o: place(-F.col("step"), o, part, F.lit(1))))


def link_documents(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``n_shingles`` is the size of the document's set and ``component_id`` the
    smallest ``doc_id`` that links lead to, its own included. Words are runs of
    bytes other than ASCII white space with A-Z lower-cased. A null or empty text,
    or one of white space only, has an empty set and is linked with nothing. Rows
    with equal sets link whatever their ids; other columns are ignored. An empty
    table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    classes, _ = scratch_table(docs.mapInArrow(_classes(width), "doc_id long, n_shingles long, class long"), "classes")
    total = classes.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    ranges = max(1, math.ceil(total * Bands(percent).share() / RANGE_CELLS))
    agreeing = (docs.select("text").mapInArrow(_cells(width, percent, ranges), "range long, keys binary, classes binary, which binary")
                .groupBy("range").applyInArrow(_agreeing, "a long, b long"))

    # What shares a cell, directly or through others, is a cluster; only its members can link.
    near = connected_components(agreeing).select(F.col("node").alias("class"), F.col("component").alias("cluster"))
    one = classes.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("chosen"), F.max("n_shingles").alias("n"))
    step = F.floor(F.log("n") / (SIZE_STEP * math.log(100 / percent)))

    def linked(clusters: DataFrame, form, compare, hashes: int) -> DataFrame:
        """The groups into which clusters fall by comparing their sets in the given form."""
        placed, _ = scratch_table(clusters.join(one, "class").withColumn("step", step), "clusters")
        blocks, _ = scratch_table(_blocks(placed, hashes), "blocks")
        members = placed.join(blocks, ["cluster", "step"]).select("class", "cluster", "chosen", "step", "unit", "parts", "own_parts", "above", "below")
        if placed.count() <= BROADCAST_MEMBERS:
            members = F.broadcast(members)
        texts = docs.join(members, F.col("doc_id").eqNullSafe(F.col("chosen"))).drop("doc_id", "chosen")
        sets = texts.mapInArrow(_members(width, form), "members binary, class long, cluster long, step long, unit long, parts long, own_parts long, above long, below long")
        links = (sets.select("cluster", "class", "members", F.explode(_places()).alias("at")).select("cluster", "at.*", "class", "members")
                 .groupBy("cluster", "job", "i", "j").applyInArrow(_compare(compare, percent), "a long, b long").where("a != b"))
        return connected_components(links).select(F.col("node").alias("class"), F.col("component").alias("cluster"))

    near = linked(near, bit_sketch, _alike, BLOCK_SKETCHED)
    at = linked(near, pack, _similar, BLOCK_HASHES).withColumnRenamed("cluster", "component")

    placed = classes.join(at, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE) -> DataFrame:
    """``docs`` with only one row of every group that ``link_documents`` finds, one with the smallest ``doc_id``.

    Ids may be shared: of repeated rows one stays, and another text with the id of a copy
    is not touched. Documents without words, or without an id, all stay.
    """
    # Numbers of rows only last once they are written.
    rows, _ = scratch_table(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")), "rows")
    known = rows.select("row_key", F.col("row.doc_id").cast("long").alias("doc_id"), F.col("row.text").alias("text")).where("doc_id is not null")
    links = link_documents(known.select(F.col("row_key").alias("doc_id"), "text"), percent, width)
    groups, _ = scratch_table(links.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("component")), "groups")
    shared = groups.where("component != row_key").select("component").distinct()
    members = groups.join(shared, "component").join(known.select("row_key", "doc_id"), "row_key")
    kept = members.groupBy("component").agg(F.min(F.struct("doc_id", "row_key")).alias("kept")).select("component", F.col("kept.row_key").alias("kept"))
    copies, _ = scratch_table(members.join(kept, "component").where("row_key != kept").select("row_key"), "copies")
    if copies.count() <= BROADCAST_MEMBERS:
        copies = F.broadcast(copies)
    return rows.join(copies, "row_key", "left_anti").select("row.*")
