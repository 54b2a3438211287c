"""Scoring documents with a word-pair language model smoothed by deleted interpolation.

The probability of a word after another is a mix of three estimates: how often
the pair follows that context, how often the word occurs at all, and a uniform
share that also covers unseen words. The mix depends on how frequent the context
is. Its weights are learned by expectation-maximisation on a tenth of the
training documents, with counts taken from the other nine tenths; the final
counts use all training documents.

Counting and lookup run as a request and a reply. Documents are dealt into blocks
by a hash. Each block asks for the counts of its own distinct words and pairs, as
sorted arrays of 64-bit hashes cut into hash ranges. Each range adds up what the
blocks counted and answers every block with the totals in the order of its
request. A frequent word is one entry per block, so no key is hot, and neither a
task nor the driver ever holds the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrace.llm.words import mix, pack, unpack, word_hashes
from fundtrace.session import scratch_table

#: Bytes of text in a block of documents, and hashes that one range adds up, on average.
BLOCK_BYTES = 10 << 20
RANGE_KEYS = 1_000_000
#: One training document in this many is set aside to learn the mixture weights.
TUNING_SHARE = 10
#: Bins per factor of two in which probabilities are tallied for learning the weights.
BINS_PER_OCTAVE = 4

_FIT, _TUNE, _UNSEEN = 0, 1, 2
_KIND = 1 << 40
_END = np.uint64(0x5EED0F7E47E4D001)
_EVENT_BINS = 200


class _Tokens:
    """The words of a block with an end token after each document, as indices into sorted distinct keys."""

    def __init__(self, text: pa.ChunkedArray):
        words, counts = word_hashes(text)
        self.lengths = counts + 1
        ends = np.cumsum(self.lengths) - 1
        tokens = np.empty(len(words) + len(counts), np.uint64)
        is_word = np.ones(len(tokens), bool)
        is_word[ends] = False
        tokens[is_word], tokens[ends] = words, _END
        before = np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)
        pairs = mix(tokens * np.uint64(0xD6E8FEB86659FD93) + mix(before))
        self.keys, self.at, self.n = [], [], []
        for k in (tokens, pairs):
            keys, at, n = np.unique(k, return_inverse=True, return_counts=True)
            self.keys.append(keys)
            self.at.append(at)
            self.n.append(n.astype(np.uint32))
        #: Index of each token's predecessor; the first one follows an end token.
        self.before = np.concatenate([[np.searchsorted(self.keys[0], _END)], self.at[0][:-1]])

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def _requests(ranges: int):
    """For a block: one row per hash range with its distinct keys there and their counts."""
    def of(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = key[0].as_py()
        t = _Tokens(table["text"])
        rows = {"range": [], "block": [], "keys": [], "counts": []}
        for order in (0, 1):
            cuts = np.searchsorted(t.keys[order], _range_starts(ranges))
            for r, (lo, hi) in enumerate(zip(cuts, [*cuts[1:], len(t.keys[order])])):
                if lo < hi:
                    rows["range"].append(order * ranges + r)
                    rows["block"].append(block)
                    rows["keys"].append(pack(t.keys[order][lo:hi]))
                    rows["counts"].append(pack(t.n[order][lo:hi]) if block < _UNSEEN * _KIND else b"")
        return pa.table(rows, schema=pa.schema([("range", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))
    return of


def _range_starts(ranges: int) -> np.ndarray:
    return np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)


def _totals(ranges: int):
    """For a hash range: the total count of every key asked for, in each block's order, and a row of sums."""
    def of(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        blocks = table["block"].to_pylist()
        asked = [unpack(x.as_buffer(), np.uint64) for x in table["keys"]]
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        fit, every = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        bounds = np.cumsum([0, *map(len, asked)])
        for i, (block, counts) in enumerate(zip(blocks, table["counts"])):
            if block < _UNSEEN * _KIND:
                n, mine = unpack(counts.as_buffer(), np.uint32), at[bounds[i]:bounds[i + 1]]
                every[mine] += n
                if block < _TUNE * _KIND:
                    fit[mine] += n
        first = key[0].as_py() < ranges
        sums = [int(x) for x in (every.sum(), (every > 0).sum(), fit.sum(), (fit > 0).sum())] if first else [0] * 4
        answers = [pack(every[at[bounds[i]:bounds[i + 1]]]) for i in range(len(blocks))]
        fits = [pack(fit[at[bounds[i]:bounds[i + 1]]]) if _TUNE * _KIND <= b < _UNSEEN * _KIND else None for i, b in enumerate(blocks)]
        n = len(blocks)
        return pa.table({
            "range": pa.array([key[0].as_py()] * (n + 1), pa.int32()), "block": pa.array([*blocks, None], pa.int64()),
            "every": pa.array([*answers, None], pa.binary()), "fit": pa.array([*fits, None], pa.binary()),
            "sums": pa.array([*[None] * n, sums], pa.list_(pa.int64()))})
    return of


def _answers(replies: pa.Table, column: str, tokens: _Tokens, ranges: int) -> list[np.ndarray]:
    """The totals for the block's distinct words and for its distinct pairs."""
    order = np.argsort(replies["range"].to_numpy(), kind="stable")
    parts: list[list[np.ndarray]] = [[], []]
    for i in order:
        parts[replies["range"][int(i)].as_py() >= ranges].append(unpack(replies[column][int(i)].as_buffer(), np.int64))
    out = [np.concatenate(p) for p in parts]
    if [len(x) for x in out] != [len(k) for k in tokens.keys]:
        raise RuntimeError("the documents of a block changed between counting and scoring")
    return out


def _bucket(context: np.ndarray) -> np.ndarray:
    """Frequency class of a context: 0 if unseen, else one more than its binary logarithm."""
    return np.frexp(context.astype(np.float64))[1]


def _estimates(t: _Tokens, words: np.ndarray, pairs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: the context's frequency class, the pair estimate and the word estimate."""
    context = words[t.before]
    return _bucket(context), pairs[t.at[1]] / np.maximum(context, 1), words[t.at[0]] / max(n, 1)


def _tally(ranges: int, n: int):
    """For a tuning block: how many tokens fall in each class of context and bin of either estimate."""
    def bins(p: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            x = np.floor(-np.log2(p) * BINS_PER_OCTAVE) + 1
        return np.where(p > 0, np.minimum(x, _EVENT_BINS - 1), 0).astype(np.int64)

    def of(key: tuple[pa.Scalar, ...], docs: pa.Table, replies: pa.Table) -> pa.Table:
        cells = np.zeros(0, np.int64)
        if docs.num_rows and replies.num_rows:
            t = _Tokens(docs["text"])
            bucket, pair, word = _estimates(t, *_answers(replies, "fit", t, ranges), n)
            cells = (bucket * _EVENT_BINS + bins(pair)) * _EVENT_BINS + bins(word)
        cell, count = np.unique(cells, return_counts=True)
        return pa.table({"cell": pa.array(cell, pa.int64()), "n": pa.array(count, pa.int64())})
    return of


def learn_weights(cells: dict[int, int], uniform: float, rounds: int = 200) -> np.ndarray:
    """Mixture weights (pair, word, uniform) for each of 64 context classes, by expectation-maximisation.

    A class without events takes the weights of the class below it; class 0, the
    contexts never seen, has no pair estimate.
    """
    weights = np.tile([0.0, 0.8, 0.2], (64, 1))
    at = np.array(list(cells), np.int64)
    n = np.array(list(cells.values()), np.float64)
    value = lambda b: np.where(b > 0, 2.0 ** (-(b - 0.5) / BINS_PER_OCTAVE), 0.0)
    bucket = at // _EVENT_BINS ** 2
    p = np.stack([value(at // _EVENT_BINS % _EVENT_BINS), value(at % _EVENT_BINS), np.full(len(at), uniform)], 1)
    for b in range(64):
        mine = bucket == b
        if not mine.any():
            if b > 1:
                weights[b] = weights[b - 1]
            elif b == 1:
                weights[b] = [0.1, 0.7, 0.2]
            continue
        w = np.array([0.0, 0.5, 0.5]) if b == 0 else np.full(3, 1 / 3)
        for _ in range(rounds):
            share = p[mine] * w
            share *= (n[mine] / share.sum(1))[:, None]
            w = share.sum(0) / n[mine].sum()
        # Unseen words keep a share, however few of them the tuning documents had.
        w = np.maximum(w, [0.0, 1e-6, 1e-6])
        weights[b] = w / w.sum()
    return weights


def _scores(ranges: int, n: int, v: int, weights: np.ndarray, out: pa.Schema):
    def of(key: tuple[pa.Scalar, ...], docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return out.empty_table()
        t = _Tokens(docs["text"])
        words, pairs = _answers(replies, "every", t, ranges)
        bucket, pair, word = _estimates(t, words, pairs, n)
        w = weights[bucket]
        p = w[:, 0] * pair + w[:, 1] * word + w[:, 2] / (v + 1)
        base = np.log10((words + 1) / float(n + v + 1))[t.at[0]]
        return pa.table([docs["doc_id"], docs["held_out"], pa.array(t.lengths, pa.int64()),
                         pa.array(t.per_document((words > 0)[t.at[0]].astype(np.int64)), pa.int64()),
                         pa.array(np.full(docs.num_rows, n), pa.int64()),
                         pa.array(t.per_document(base)), pa.array(t.per_document(np.log10(p)))], schema=out)
    return of


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log-probability of every document under a model learned from those not held out.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are runs of bytes other than ASCII white space, with A-Z lower-cased,
    and each document ends with an end token. Returns one row per input row:

    - ``n_tokens`` with the end token, and ``n_known``, those seen in training;
    - ``train_tokens``, the tokens of all training documents;
    - ``base_score``: sum of ``log10((c + 1) / (N + V + 1))`` over tokens,
      with the training count ``c``, ``N`` training tokens and ``V`` distinct ones;
    - ``score``: log10 probability of the text under the interpolated model.

    A null or empty text is its end token alone; repeated rows are scored and
    counted each. Without training documents every token has probability 1 / (V + 1) = 1.
    An empty table gives an empty result.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    total = size["bytes"] + 8 * size["rows"]
    blocks, ranges = max(1, -(-total // BLOCK_BYTES)), max(1, total // (6 * RANGE_KEYS))
    spread = F.xxhash64("doc_id", F.octet_length("text"))
    kind = F.when(F.col("held_out"), _UNSEEN).when(F.pmod(F.xxhash64(spread), F.lit(TUNING_SHARE)) == 0, _TUNE).otherwise(_FIT)
    dealt = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
             .withColumn("block", kind.cast("long") * F.lit(_KIND) + F.pmod(spread, F.lit(blocks))))
    replies, _ = scratch_table(
        dealt.groupBy("block").applyInArrow(_requests(ranges), "range int, block long, keys binary, counts binary")
        .groupBy("range").applyInArrow(_totals(ranges), "range int, block long, every binary, fit binary, sums array<long>"),
        "counts")
    n, v, n_fit, v_fit = replies.where("sums is not null").agg(
        *(F.coalesce(F.sum(F.col("sums")[i]), F.lit(0)) for i in range(4))).first()

    tuning = (F.col("block") >= _TUNE * _KIND) & (F.col("block") < _UNSEEN * _KIND)
    tally = (dealt.where(tuning).groupBy("block")
             .cogroup(replies.where(tuning).select("range", "block", "fit").groupBy("block"))
             .applyInArrow(_tally(ranges, n_fit), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")))
    weights = learn_weights({r["cell"]: r["n"] for r in tally.collect()}, 1 / (v_fit + 1))
    if not n:
        weights = np.tile([0.0, 0.0, 1.0], (64, 1))

    out = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    return (dealt.groupBy("block").cogroup(replies.where("block is not null").select("range", "block", "every").groupBy("block"))
            .applyInArrow(_scores(ranges, n, v, weights, out),
                          "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
