"""Scoring texts for toxicity with a small recurrent network over overlapping windows.

Each word enters as the sum of learned vectors for the whole word and for all runs of
a few characters in it, so inflected, misspelt and disguised forms of a known word still count.
A gated recurrent unit reads every window in both directions, attention pools its
states into one, and a logistic layer gives the window's probability. A document
scores as its most toxic window.

The network is trained with NumPy from a sample of labelled documents whose size
is bounded by parameters. Training follows the same rule as scoring: a document's
label applies to its highest-scoring window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.llm.words import NOT_ALPHANUMERIC, Slice, mix, slices

WINDOW, STRIDE = 32, 16
#: Labelled documents of each class used for training, and the longest text among them in bytes.
SAMPLE_PER_CLASS = 2000
SAMPLE_TEXT_BYTES = 16_000
#: Lengths of the runs of characters that have vectors of their own.
CHARACTERS = (3, 4, 5)
#: Words and runs of characters have a vector if so many documents of the sample hold them.
LEAST_DOCUMENTS = 3
WIDTH, STATE = 8, 8


def character_runs(s: Slice, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in ``CHARACTERS``, all such runs in the words given by their bounds: each run's word and hash.

    A run that starts its word has another hash than the same run further in.
    """
    begins = (s.data & 0xC0) != 0x80
    at, before = np.append(np.flatnonzero(begins), len(s.data)), np.append(0, np.cumsum(begins))
    first, size = before[starts], before[ends] - before[starts]
    for n in CHARACTERS:
        runs = np.maximum(size - n + 1, 0)
        word = np.repeat(np.arange(len(starts)), runs)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(runs) - runs, runs)
        c = first[word] + nth
        yield word, mix(s.hashes(at[c], at[c + n]) + np.uint64(2 * n) + (nth == 0))


class Lexicon:
    """Distinct words, each with the rows of its vectors: its own one and those of its runs of characters."""

    def __init__(self, word: np.ndarray, row: np.ndarray, size: int):
        """Takes pairs of word and row, sorted by word; every word has one at least, its own first."""
        self.word, self.row, self.counts = word, row, np.bincount(word, minlength=size)
        self.first = np.cumsum(self.counts) - self.counts
        # The more runs a word has, the less each of them says.
        self.weight = (1 / np.sqrt(np.maximum(self.counts - 1, 1)))[word].astype(np.float32)[:, None]
        self.weight[self.first] = 1

    def only(self, words: np.ndarray) -> Lexicon:
        """The lexicon of the words with these numbers, numbered anew in the order given."""
        n = self.counts[words]
        word = np.repeat(np.arange(len(words)), n)
        return Lexicon(word, self.row[np.arange(len(word)) + (self.first[words] - np.cumsum(n) + n)[word]], len(words))

    def table(self, vectors: np.ndarray) -> np.ndarray:
        """The vector of each word."""
        return np.add.reduceat(vectors[self.row] * self.weight, self.first) if len(self.first) else vectors[:0]

    def spread(self, by_word: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The gradient of ``vectors``, given that of ``table``."""
        g = np.zeros_like(vectors)
        np.add.at(g, self.row, by_word[self.word] * self.weight)
        g[0] = 0
        return g


def window_starts(counts: np.ndarray, window: int = WINDOW, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and document of every window; all words are covered, an empty text has none."""
    n = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - window) // stride)), 0)
    doc = np.repeat(np.arange(len(counts)), n)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    first = np.cumsum(counts) - counts
    return first[doc] + nth * stride, np.minimum(window, counts[doc] - nth * stride), doc


class Vocabulary:
    """Row numbers of known feature hashes, from 1; row 0 stands for all others.

    A feature's lowest bits name its slot in a table. Of several that want one slot the first
    gets it, marked by a negative row number, and the others are searched for. Only the
    features travel to the tasks, which build the tables anew.
    """

    def __reduce__(self):
        return Vocabulary, (self.known,)

    def __init__(self, known: np.ndarray):
        self.known = known
        self.bits = np.uint64((1 << (8 * len(known)).bit_length()) - 1)
        slot, rows = (known & self.bits).astype(np.int64), np.arange(1, len(known) + 1, dtype=np.int32)
        _, first = np.unique(slot, return_index=True)
        self.hashes, self.rows = np.zeros(int(self.bits) + 1, np.uint64), np.zeros(int(self.bits) + 1, np.int32)
        self.hashes[slot[first]], self.rows[slot[first]] = known[first], rows[first]
        rest = np.setdiff1d(np.arange(len(known)), first)
        rest = rest[np.argsort(known[rest])]
        self.rows[slot[rest]] = -np.abs(self.rows[slot[rest]])
        self.others, self.other_rows = known[rest], rows[rest]

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        slot = (features & self.bits).astype(np.int64)
        row = self.rows[slot]
        found = (self.hashes[slot] == features) & (features != 0)
        out = np.where(found, np.abs(row), 0)
        if len(self.others):
            again = np.nonzero((row < 0) & ~found)
            at = np.minimum(np.searchsorted(self.others, features[again]), len(self.others) - 1)
            out[again] = np.where(self.others[at] == features[again], self.other_rows[at], 0)
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Bidirectional gated recurrent unit with attention pooling and a logistic output."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        r = np.random.default_rng(seed)
        normal = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)
        self.p = {"vectors": vectors.astype(np.float32), "wx": normal(2, vectors.shape[1], 3 * STATE), "bx": np.zeros((2, 1, 3 * STATE), np.float32),
                  "u": normal(2, STATE, 3 * STATE), "attend": 0.1 * normal(2 * STATE), "w": 0.5 * normal(2 * STATE), "b": np.zeros(1, np.float32)}

    def forward(self, words: np.ndarray, lengths: np.ndarray, table: np.ndarray, keep: bool = False):
        """Logits of windows, given the numbers of their words in ``table`` [windows, words] and their lengths."""
        p, (n, steps) = self.p, words.shape
        x = table[words]
        live = (np.arange(steps)[:, None] < lengths).astype(np.float32)[:, :, None]
        xt = np.ascontiguousarray(x.transpose(1, 0, 2)).reshape(steps * n, -1)
        gates = (xt @ p["wx"] + p["bx"]).reshape(2, steps, n, 3 * STATE)
        states = np.zeros((2, steps + 1, n, STATE), np.float32)
        seen = []
        h, z_r, new = states[:, 0], slice(0, 2 * STATE), slice(2 * STATE, None)
        for t in range(steps):
            g = np.stack([gates[0, t], gates[1, steps - 1 - t]])
            m = np.stack([live[t], live[steps - 1 - t]])
            hu = h @ p["u"]
            zr = _sigmoid(g[..., z_r] + hu[..., z_r])
            z, r = zr[..., :STATE], zr[..., STATE:]
            c = np.tanh(g[..., new] + r * hu[..., new])
            if keep:
                seen.append((z, r, c, hu[..., new], m))
            h = h + m * (1 - z) * (c - h)
            states[:, t + 1] = h
        both = np.concatenate([states[0, 1:], states[1, :0:-1]], 2)
        e = np.where(live[..., 0] > 0, both @ p["attend"], -1e9)
        a = np.exp(e - e.max(0))
        a /= a.sum(0)
        pooled = (a[..., None] * both).sum(0)
        logits = pooled @ p["w"] + p["b"]
        return (logits, (words, len(table), xt, live, states, seen, both, a, pooled)) if keep else logits

    def gradients(self, d_logit: np.ndarray, cache) -> dict[str, np.ndarray]:
        """Gradients of all parameters, given that of the loss by each logit; ``table`` stands for the vectors."""
        p, (words, size, xt, live, states, seen, both, a, pooled) = self.p, cache
        n, steps = len(d_logit), len(seen)
        g = {"w": pooled.T @ d_logit, "b": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * p["w"]
        d_a = (both * d_pooled).sum(2)
        d_e = a * (d_a - (a * d_a).sum(0)) * live[..., 0]
        g["attend"] = np.tensordot(d_e, both, 2)
        d_both = a[..., None] * d_pooled + d_e[..., None] * p["attend"]
        d_out = np.stack([d_both[..., :STATE], d_both[::-1, :, STATE:]])
        d_gates = np.zeros((2, steps, n, 3 * STATE), np.float32)
        g["u"], dh = np.zeros_like(p["u"]), np.zeros((2, n, STATE), np.float32)
        for t in range(steps - 1, -1, -1):
            z, r, c, hun, m = seen[t]
            h = states[:, t]
            dh = dh + d_out[:, t]
            d_c = dh * m * (1 - z) * (1 - c * c)
            d_z = -dh * m * (c - h) * z * (1 - z)
            d_r = d_c * hun * r * (1 - r)
            d_hu = np.concatenate([d_z, d_r, d_c * r], 2)
            g["u"] += h.transpose(0, 2, 1) @ d_hu
            dg = np.concatenate([d_z, d_r, d_c], 2)
            d_gates[0, t], d_gates[1, steps - 1 - t] = dg[0], dg[1]
            dh = dh * (1 - m * (1 - z)) + d_hu @ p["u"].transpose(0, 2, 1)
        flat = d_gates.reshape(2, steps * n, 3 * STATE)
        g["wx"], g["bx"] = xt.T @ flat, flat.sum(1, keepdims=True)
        dx = (flat @ p["wx"].transpose(0, 2, 1)).sum(0)
        g["table"] = np.zeros((size, dx.shape[1]), np.float32)
        np.add.at(g["table"], words.T.ravel(), dx)
        return g


class _Adam:
    def __init__(self, p: dict[str, np.ndarray], rate: float = 0.01):
        self.p, self.rate, self.t = p, rate, 0
        self.m, self.v = ({k: np.zeros_like(x) for k, x in p.items()} for _ in range(2))

    def step(self, g: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, x in self.p.items():
            self.m[k] += 0.1 * (g[k] - self.m[k])
            self.v[k] += 0.001 * (g[k] ** 2 - self.v[k])
            x -= self.rate * (self.m[k] / (1 - 0.9 ** self.t)) / (np.sqrt(self.v[k] / (1 - 0.999 ** self.t)) + 1e-6)


class Model:
    """A vocabulary and a network; ``scores`` rates the documents of a slice."""

    def __init__(self, vocabulary: Vocabulary, network: Network):
        self.vocabulary, self.network = vocabulary, network

    def windows(self, words: np.ndarray, counts: np.ndarray, lexicon: Lexicon, batch: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Logit, first word, length and document of every window."""
        first, length, doc = window_starts(counts)
        words, table = np.append(words, np.zeros(WINDOW, words.dtype)), lexicon.table(self.network.p["vectors"])
        logits = [self.network.forward(words[first[i:i + batch, None] + np.arange(WINDOW)], length[i:i + batch], table) for i in range(0, len(first), batch)]
        return np.concatenate(logits) if logits else np.zeros(0), first, length, doc

    def scores(self, s: Slice) -> np.ndarray:
        known, at, words = np.unique(s.hashes(), return_index=True, return_inverse=True)
        pairs = [(np.arange(len(known)), self.vocabulary.rows_of(known))]
        for word, runs in character_runs(s, s.starts[at], s.ends[at]):
            row = self.vocabulary.rows_of(runs)
            pairs.append((word[row > 0], row[row > 0]))
        logits, _, _, doc = self.windows(words, s.counts, _lexicon(pairs, len(known)))
        # A text without words has nothing toxic in it.
        best = np.full(len(s.counts), -20.0)
        np.maximum.at(best, doc, logits)
        return 1 / (1 + np.exp(-best))


def _lexicon(pairs: list[tuple[np.ndarray, np.ndarray]], size: int) -> Lexicon:
    word, row = (np.concatenate(x) for x in zip(*pairs))
    order = np.argsort(word, kind="stable")
    return Lexicon(word[order], row[order], size)


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 12, batch: int = 128, seed: int = 7) -> Model:
    """A model learned from labelled texts; without texts of both classes it has learned nothing and takes no text for toxic."""
    hashes, counts, pairs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
    for s in slices(texts, NOT_ALPHANUMERIC):
        hashes.append(s.hashes())
        counts.append(s.counts)
        own, at = np.unique(hashes[-1], return_index=True)
        pairs += [(own, own), *((own[word], runs) for word, runs in character_runs(s, s.starts[at], s.ends[at]))]
    counts = np.concatenate(counts)
    ends = np.cumsum(counts)
    own, words = np.unique(np.concatenate(hashes), return_inverse=True)
    # Every distinct word with its features, itself first; a word in several slices counts once.
    word, feature = (np.concatenate(x) for x in zip(*pairs)) if pairs else (own, own)
    order = np.lexsort((feature, feature != word, word))
    order = order[np.append(True, (word[order][1:] != word[order][:-1]) | (feature[order][1:] != feature[order][:-1]))[:len(order)]]
    known, feature = np.unique(feature[order], return_inverse=True)
    every = Lexicon(np.searchsorted(own, word[order]), feature, len(own))
    n, bad = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
    for e, c, label in zip(ends, counts, toxic > 0):
        held = np.unique(every.only(np.unique(words[e - c:e])).row)
        n[held] += 1
        bad[held] += label
    order = np.flatnonzero((n >= LEAST_DOCUMENTS) & (known != 0))
    order = order[np.argsort(-n[order], kind="stable")]
    rows = np.zeros(len(known), np.int64)
    rows[order] = np.arange(1, len(order) + 1)
    used = (rows[every.row] > 0) | (np.arange(len(every.row)) == every.first[every.word])
    lexicon = Lexicon(every.word[used], rows[every.row[used]], len(own))
    known, bad, good = known[order], bad[order], (n - bad)[order]

    # The first component starts as the log-odds of toxic documents among those with the feature.
    r = np.random.default_rng(seed)
    vectors = 0.05 * r.standard_normal((len(known) + 1, WIDTH))
    share = max((toxic > 0).sum(), 1) / max((toxic <= 0).sum(), 1)
    vectors[1:, 0] = 0.5 * np.clip(np.log((bad + 0.5) / (good + 0.5) / share), -3, 3)
    vectors[0] = 0
    model = Model(Vocabulary(known), Network(vectors, seed))
    if not (toxic > 0).any() or not (toxic <= 0).any():
        model.network.p["w"][:], model.network.p["b"][:] = 0, -20
        return model

    adam = _Adam(model.network.p)
    padded = np.append(words, np.zeros(2 * WINDOW, words.dtype))
    filled = np.flatnonzero(counts)
    for epoch in range(epochs):
        if epoch < 3:
            # At first any stretch stands for its document; long ones are likelier to hold what made it toxic.
            length = np.minimum(counts[filled], 2 * WINDOW)
            first = (ends - counts)[filled] + (r.random(len(filled)) * (counts[filled] - length + 1)).astype(np.int64)
            doc = filled
        else:
            logits, starts, lengths, docs = model.windows(words, counts, lexicon)
            last = np.lexsort((logits, docs))
            top = last[np.append(docs[last][1:] != docs[last][:-1], True)]
            clean = np.flatnonzero(toxic[docs] <= 0)
            top = np.concatenate([top, r.choice(clean, min(len(clean), len(top) // 2), False)])
            first, length, doc = starts[top], lengths[top], docs[top]
        order = r.permutation(len(first))
        for i in range(0, len(order), batch):
            pick = order[i:i + batch]
            steps = int(length[pick].max())
            read, at = np.unique(padded[first[pick, None] + np.arange(steps)], return_inverse=True)
            part, vectors = lexicon.only(read), model.network.p["vectors"]
            logits, cache = model.network.forward(at.reshape(len(pick), steps), length[pick], part.table(vectors), keep=True)
            d = (1 / (1 + np.exp(-logits)) - (toxic[doc[pick]] > 0)) / len(pick)
            g = model.network.gradients(d.astype(np.float32), cache)
            adam.step(g | {"vectors": part.spread(g.pop("table"), vectors)})
        adam.rate *= 0.85
    return model


def train_on(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Trains on up to ``per_class`` documents of each class of ``labels(doc_id, toxic)``, picked by a hash of the id.

    Documents labelled both ways, null labels and texts over ``SAMPLE_TEXT_BYTES`` are left out.
    The sample is bounded, so one task trains on it, and only the learned weights reach the driver.
    """
    agreed = (labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("labelled"))
              .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other").drop("other"))
    picks = [agreed.where(F.col("toxic") > 0 if c else F.col("toxic") <= 0).orderBy(F.xxhash64("labelled"), "labelled").limit(per_class) for c in (0, 1)]
    # At most 2 * per_class ids, so this side always fits a broadcast.
    sample = (docs.where(F.octet_length("text") <= SAMPLE_TEXT_BYTES).select("doc_id", "text")
              .join(F.broadcast(picks[0].union(picks[1])), F.col("doc_id") == F.col("labelled"))
              .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("toxic", pa.int32())]))
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        model = train(rows["text"], rows["toxic"].to_numpy())
        yield pa.record_batch([pa.array([pickle.dumps((model.vocabulary.known, model.network.p))], pa.binary())], names=["learned"])

    sample = sample.withColumn("doc_id", F.col("doc_id").cast("long")).repartition(1)
    learned = sample.mapInArrow(fit, "learned binary").first()
    if learned is None:  # no sample, no task
        return train(pa.array([], pa.string()), np.zeros(0, np.int32))
    known, weights = pickle.loads(learned[0])
    model = Model(Vocabulary(known), Network(weights["vectors"]))
    model.network.p = weights
    return model


def score_documents(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    Whole texts are scored. A null or empty text, or one without words, scores close to 0.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.scores(s) for s in slices(batch["text_to_score"], NOT_ALPHANUMERIC)]
            score = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.record_batch([*(batch[k] for k in keep), pa.array(score, pa.float64()), pa.array((score >= 0.5).astype(np.int32))],
                                  names=[*keep, "score", "predicted"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = ", ".join([*(f"`{k}` {kinds[k]}" for k in keep), "score double", "predicted int"])
    return docs.select(*keep, F.col("text").alias("text_to_score")).mapInArrow(of, schema)


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without the rows that ``model`` scores at 0.5 or more; all columns stay."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.scores(s) < 0.5 for s in slices(batch["text"], NOT_ALPHANUMERIC)]
            yield batch.filter(pa.array(np.concatenate(parts) if parts else [], pa.bool_()))

    return docs.mapInArrow(of, docs.schema)
