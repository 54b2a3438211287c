"""Token ids of many texts at once, encoding each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fundtrace.llm.words import Slice, slices

#: Words whose ids an encoder remembers.
KNOWN_WORDS = 1_000_000
#: Words that one call encodes as a single text.
WORDS_A_TEXT = 100


def _table(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars.encode())] = True
    return out


_STOPS = _table(".,;:!?")
_ALPHANUMERIC = _table("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _units(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and number by document of the words, with a stop after a letter or digit as a unit of its own."""
    last = s.ends - 1
    before, two = s.data[last - 1], s.data[last - 2]
    # 0xC3 leads the accented letters of Latin-1, and the signs for times and division.
    letter = _ALPHANUMERIC[before] | (two == 0xC3) & (last - s.starts >= 2) & (before != 0x97) & (before != 0xB7)
    cut = np.flatnonzero(_STOPS[s.data[last]] & letter & (last > s.starts))
    starts, ends = np.insert(s.starts, cut + 1, last[cut]), np.insert(s.ends, cut, last[cut])
    doc = np.searchsorted(s.bounds, s.starts[cut], "right") - 1
    return starts, ends, s.counts + np.bincount(doc, minlength=len(s.counts))


class WordEncoder:
    """Encodes columns of text, remembering the ids of words.

    The tokenizer must split at white space, drop it, and put letters and the stops
    after them into different tokens, so that the ids of a text are those of its units in order.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.known_words = Tokenizer.from_file(path), known_words
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        #: Whether an id ends a word; all False if the tokenizer doesn't mark that.
        self.closes = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.closes[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        """Remembered words: their hashes in ascending order, and where their ids stand in ``ids``."""
        self.hashes, self.starts, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each one has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    def _spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_ids``, but words of letters only are encoded together and told apart by their closing ids."""
        plain = np.fromiter(map(str.isalpha, words), bool, len(words))
        together = np.flatnonzero(plain)
        ids, length = self._ids([" ".join([words[i] for i in together[j:j + WORDS_A_TEXT]]) for j in range(0, len(together), WORDS_A_TEXT)])
        text = np.repeat(np.arange(len(length)), length)
        # Normalising can split a word, but never joins two: a text with one closing id a word has none split.
        meant = np.bincount(np.arange(len(together)) // WORDS_A_TEXT, minlength=len(length))
        whole = np.bincount(text[self.closes[ids]], minlength=len(length)) == meant
        plain[together] = np.repeat(whole, meant)
        ids = ids[whole[text]]
        other, sizes = self._ids([w for w, p in zip(words, plain) if not p])
        size = np.zeros(len(words), np.int64)
        size[plain], size[~plain] = np.diff(np.flatnonzero(self.closes[ids]), prepend=-1), sizes
        out, mine = np.zeros(size.sum(), np.uint32), np.repeat(plain, size)
        out[mine], out[~mine] = ids, other
        return out, size

    def _learn(self, s: Slice, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = s.data.tobytes()
        ids, sizes = self._spell([raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())])
        hashes, at = np.concatenate([self.hashes, hashes]), np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.starts, self.sizes = hashes[order], at[order], np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers, followed by ``end_id``; a null text has the end alone."""
        for s in slices(texts):
            starts, ends, counts = _units(s)
            words, first, which = np.unique(s.hashes(starts, ends), return_index=True, return_inverse=True)
            new = ~np.isin(words, self.hashes, assume_unique=True)
            if len(self.hashes) + new.sum() > self.known_words:
                self._forget()
                new[:] = True
            if new.any():
                self._learn(s, words[new], starts[first[new]], ends[first[new]])
            at = np.searchsorted(self.hashes, words)[which]
            ids = np.append(self.ids, np.uint32(end_id))
            # The units of all documents in order, with the end after each document.
            behind = np.cumsum(counts)
            begin, size = np.insert(self.starts[at], behind, len(self.ids)), np.insert(self.sizes[at], behind, 1)
            total = np.cumsum(size)
            out = ids[np.repeat(begin - total + size, size) + np.arange(total[-1])]
            bounds = [0, *total[behind + np.arange(len(behind))].tolist()]
            yield from (out[a:b] for a, b in zip(bounds, bounds[1:]))
