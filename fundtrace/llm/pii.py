"""Finding private data in texts: exact patterns, and a trained tagger for what they miss.

Email addresses, network addresses, card numbers and international phone numbers
have exact patterns. A linear-chain conditional random field adds spans without
one: local phone numbers and disguised addresses (``contact``), national and bank
ids (``account``), and keys, tokens and passwords (``secret``). It sees only the
shape of each word (its length, digits, letter case and symbols) and whether it
or the word before is one of the cue words of the labelled table. Most words can't be
private whatever stands beside them. They divide a sentence, and the stretches between
them are decoded together, one Viterbi step at a time for all of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.llm.pii_examples import KINDS, labelled_sentences
from fundtrace.llm.words import WHITE_SPACE, Slice, slices

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match never starts inside a run of digits: what follows the run would be the same.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(2 * int(c) - 9 * (c > "4") for c in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at + 1) if start < at else None
        if m:
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def patterned_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points of everything with an exact pattern, by start and kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def _flags(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_DIGIT, _UPPER, _LOWER = _flags(b"0123456789"), _flags(bytes(range(65, 91))), _flags(bytes(range(97, 123)))
_HEX = _flags(b"0123456789abcdef")
_SIGNS = [_flags(c) for c in (b"@", b"=", b".", b"-", b"()/", b"\"'", b":,;$%&#*!?|<>_")]
_FEW = np.array([0, 1, 2, 2, 3, 4, 4, 4, 5, 5, 5, 5, 6, 6, 6, 6, 6, 6, 6, 6, 7])
_ENDS = _flags(b".!?\n")


class Tagger:
    """The conditional random field: emission weights per feature and transitions between tags."""

    #: Sizes of the groups of features; a word has one feature of each.
    GROUPS = (8, 8, 8, 8, 8, 3, 3, 4, 4, 3, 3, 3, 64, 64)

    def __init__(self, cues: np.ndarray):
        self.cues = cues
        self.offsets = np.cumsum((0, *self.GROUPS))[:-1]
        self.weights = np.zeros((sum(self.GROUPS), 1 + len(KINDS)), np.float32)
        self.steps = np.zeros((1 + len(KINDS),) * 2, np.float32)

    def features(self, s: Slice) -> np.ndarray:
        """The feature of every word in each group."""
        a, b = s.starts, s.ends

        def count(table: np.ndarray) -> np.ndarray:
            at = np.flatnonzero(table[s.data])
            return np.searchsorted(at, b) - np.searchsorted(at, a) if len(at) < len(a) // 8 else np.diff(np.concatenate([[0], np.cumsum(table[s.data], dtype=np.int32)])[np.stack([a, b])], axis=0)[0]

        few = lambda n: _FEW[np.minimum(n, 20)]
        digits, upper, lower, size = count(_DIGIT), count(_UPPER), count(_LOWER), b - a
        hexes = count(_HEX)
        signs = [np.minimum(count(t), 3) for t in _SIGNS]
        word = np.minimum(np.searchsorted(self.cues, s.hashes()), max(len(self.cues) - 1, 0))
        cue = np.where(self.cues[word] == s.hashes(), word + 1, 0) if len(self.cues) else np.zeros(len(a), int)
        before = np.concatenate([[0], cue[:-1]])
        mixed = 4 * (digits > 0) + 2 * (upper > 0) + (lower > 0)
        groups = [few(digits), few(size), mixed, few(upper), np.where((size >= 12) & (digits > 0), few(np.maximum(hexes - size + 8, 0)), 0),
                  np.minimum(signs[0], 2), np.minimum(signs[1], 2), signs[2], signs[3], np.minimum(signs[4], 2), np.minimum(signs[5], 2),
                  np.minimum(signs[6], 2), cue, before]
        return np.stack(groups, 1) + self.offsets

    def sentence_starts(self, s: Slice) -> np.ndarray:
        """For every word, and for the place behind the last one, whether a sentence starts there."""
        new = np.ones(len(s.starts) + 1, bool)
        new[1:-1] = _ENDS[s.data[s.ends[:-1] - 1]]
        new[np.cumsum(s.counts) - s.counts] = True
        return new

    def decode(self, s: Slice) -> np.ndarray:
        """The tag of every word on the best path of its sentence: 0, or 1 plus the index of its kind."""
        tags = np.zeros(len(s.starts), np.int8)
        if not len(tags):
            return tags
        f = self.features(s)
        scores = self.weights[f[:, 0]]
        for g in range(1, f.shape[1]):
            scores += self.weights[f[:, g]]
        # The most that any neighbours' tags can add to a tag over none. A word that gains by
        # no tag even then has none on the best path, and what stands before and behind it is independent.
        most = (self.steps - self.steps[:, :1]).max(0) + (self.steps - self.steps[:1]).max(1)
        unsure = np.flatnonzero((scores[:, 1:] - scores[:, :1] + most[1:] > 0).any(1))
        if not len(unsure):
            return tags
        starts = self.sentence_starts(s)
        at = np.flatnonzero(np.append(True, (np.diff(unsure) > 1) | starts[unsure[1:]]))
        first, length = unsure[at], np.diff(np.append(at, len(unsure)))
        scores[first] += np.where(starts[first, None], 0, self.steps[0])
        scores[first + length - 1] += np.where(starts[first + length, None], 0, self.steps[:, 0])
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        back = []
        best = scores[first]
        for t in range(1, length[0]):
            n = int(np.searchsorted(-length, -t, "left"))
            each = best[:n, :, None] + self.steps
            back.append(each.argmax(1).astype(np.int8))
            best[:n] = each.max(1) + scores[first[:n] + t]
        tag = best.argmax(1)
        for t in range(length[0] - 1, -1, -1):
            n = int(np.searchsorted(-length, -t, "left"))
            tags[first[:n] + t] = tag[:n]
            if t:
                tag[:n] = back[t - 1][np.arange(n), tag[:n]]
        return tags

    def spans(self, s: Slice) -> list[list[tuple[int, int, str]]]:
        """Tagged stretches of each document in code points, without surrounding punctuation."""
        out: list[list[tuple[int, int, str]]] = [[] for _ in s.counts]
        tags = self.decode(s)
        hit = np.flatnonzero(tags)
        if not len(hit):
            return out
        doc = np.searchsorted(np.cumsum(s.counts), hit, "right")
        new = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(doc) > 0) | (np.diff(tags[hit]) != 0)])
        starts = np.flatnonzero(new)
        known, chars = -1, 0
        for i, j in zip(starts, [*starts[1:], len(hit)]):
            a, b, d = int(s.starts[hit[i]]), int(s.ends[hit[j - 1]]), int(doc[i])
            raw = s.data[a:b].tobytes()
            a, b = a + len(raw) - len(raw.lstrip(b"\"'([<,;:")), b - len(raw) + len(raw.rstrip(b"\"')]>.,;:!?#$%&*|"))
            # Bare letters and punctuation are never private on their own.
            if a >= b or not (_DIGIT | _SIGNS[1])[s.data[a:b]].any() and b"(at)" not in raw:
                continue
            if d != known:
                known, chars, upto = d, 0, int(s.bounds[d])
            chars += int(np.count_nonzero((s.data[upto:a] & 0xC0) != 0x80))
            upto = a
            out[d].append((chars, chars + int(np.count_nonzero((s.data[a:b] & 0xC0) != 0x80)), KINDS[tags[hit[i]] - 1]))
        return out


def train(table: list[tuple[str, list[tuple[int, int, int]]]] | None = None, rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> Tagger:
    """Fits the tagger to labelled sentences by maximum likelihood with an L2 penalty."""
    table = labelled_sentences() if table is None else table
    s = Slice(*_joined([t for t, _ in table]), 0, WHITE_SPACE)
    hashes = s.hashes()
    kinds, n = np.unique(hashes[s.ends - s.starts > 1], return_counts=True)
    tags = np.zeros(len(hashes), int)
    for (_, spans), lo, a, b in zip(table, s.bounds, *(np.split(x, np.cumsum(s.counts)[:-1]) for x in (np.arange(len(hashes)), np.arange(len(hashes))))):
        for start, end, kind in spans:
            tags[a[(s.ends[a] > lo + start) & (s.starts[a] < lo + end)]] = kind + 1
    # Cue words: the commonest that are never private themselves.
    plain = ~np.isin(kinds, hashes[tags > 0])
    beside = np.isin(kinds, hashes[:-1][tags[1:] > 0])
    model = Tagger(np.sort(kinds[plain & beside][np.argsort(-n[plain & beside], kind="stable")[:63]]))

    f = model.features(s)
    first, length = np.cumsum(s.counts) - s.counts, s.counts
    steps, k = int(length.max()), 1 + len(KINDS)
    live = np.arange(steps) < length[:, None]
    at = np.where(live, first[:, None] + np.arange(steps), 0)
    w, m = [model.weights, model.steps], [np.zeros_like(x) for x in (model.weights, model.steps, model.weights, model.steps)]
    gold = np.eye(k, dtype=np.float32)[tags]
    pairs = np.zeros((k, k), np.float32)
    np.add.at(pairs, (tags[at[:, :-1]][live[:, 1:]], tags[at[:, 1:]][live[:, 1:]]), 1)
    for i in range(1, rounds + 1):
        e = model.weights[f].sum(1)[at]
        e = np.exp(e - e.max(2, keepdims=True)) * live[..., None] + ~live[..., None]
        move = np.exp(model.steps)
        ahead, behind = np.zeros_like(e), np.ones_like(e)
        ahead[:, 0] = e[:, 0] / e[:, 0].sum(1, keepdims=True)
        for t in range(1, steps):
            x = np.where(live[:, t, None], (ahead[:, t - 1] @ move) * e[:, t], ahead[:, t - 1])
            ahead[:, t] = x / x.sum(1, keepdims=True)
        expected = np.zeros((k, k), np.float32)
        for t in range(steps - 2, -1, -1):
            on = live[:, t + 1]
            next_ = e[:, t + 1] * behind[:, t + 1]
            joint = ahead[:, t, :, None] * move * next_[:, None]
            expected += (joint / joint.sum((1, 2), keepdims=True))[on].sum(0)
            x = np.where(on[:, None], next_ @ move.T, 1)
            behind[:, t] = x / x.sum(1, keepdims=True)
        p = ahead * behind
        p = (p / p.sum(2, keepdims=True))[live]
        grad = np.zeros_like(model.weights)
        miss = gold[at[live]] - p
        for g in range(f.shape[1]):
            np.add.at(grad, f[at[live], g], miss)
        for j, g in enumerate((grad, pairs - expected)):
            g = g / len(table) - decay * w[j]
            m[j] += 0.1 * (g - m[j])
            m[j + 2] += 0.01 * (g * g - m[j + 2])
            w[j] += rate * (m[j] / (1 - 0.9 ** i)) / (np.sqrt(m[j + 2] / (1 - 0.99 ** i)) + 1e-8)
    return model


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def spans_of(texts: pa.Array, tagger: Tagger) -> Iterator[tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]]:
    """For each text: the patterned spans, and the tagged ones that touch none of them."""
    for s in slices(texts):
        # Every pattern needs a digit or an at sign.
        marks = np.searchsorted(np.flatnonzero(_DIGIT[s.data] | (s.data == 64)), s.bounds)
        for i, tagged in enumerate(tagger.spans(s)):
            base = patterned_spans(s.data[s.bounds[i]:s.bounds[i + 1]].tobytes().decode()) if marks[i + 1] > marks[i] else []
            yield base, [t for t in tagged if not any(t[0] < b and a < t[1] for a, b, _ in base)]


def _text(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def find_private(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with what was found in the whole text.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count patterned spans and
    ``base_sha256`` digests their list. ``spans`` lists all spans as
    ``kind:start:end``, ordered by start, with the end exclusive and offsets in code
    points. A null text counts as empty; repeated rows are treated alike.
    """
    tagger = tagger or train()
    order = {k: i for i, k in enumerate((*BASE_KINDS, *KINDS))}

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digest, every = [[] for _ in BASE_KINDS], [], []
            for base, tagged in spans_of(batch["text"], tagger):
                for n, kind in zip(counts, BASE_KINDS):
                    n.append(sum(s[2] == kind for s in base))
                digest.append(hashlib.sha256(_text(base).encode()).hexdigest())
                every.append(_text(sorted(base + tagged, key=lambda s: (s[0], order[s[2]]))))
            yield pa.record_batch([batch["doc_id"], *(pa.array(n, pa.int64()) for n in counts), pa.array(digest, pa.string()), pa.array(every, pa.string())],
                                  names=["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        of, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with every span found in ``text`` replaced by its kind in brackets, such as ``[email]``.

    Null texts stay null; the other columns are kept as they are.
    """
    tagger = tagger or train()
    at = docs.columns.index("text")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, (base, tagged) in zip(batch["text"], spans_of(batch["text"], tagger)):
                if base or tagged:
                    text, parts, done = text.as_py(), [], 0
                    for a, b, kind in sorted(base + tagged):
                        if a >= done:
                            parts += [text[done:a], f"[{kind}]"]
                        done = max(done, b)
                    out.append("".join(parts) + text[done:])
                else:
                    out.append(text.as_py())
            yield batch.set_column(at, "text", pa.array(out, batch.schema.field(at).type))

    return docs.mapInArrow(of, docs.schema)
