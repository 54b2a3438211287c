"""Splitting columns of text into hashed words, many documents at a time.

The functions work on the UTF-8 bytes of an Arrow column with NumPy, so no
Python object is made per word. Equal words get equal 64-bit hashes on every
machine. Only A-Z are folded to lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once; a longer document forms a slice of its own.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry flag table of the bytes that end a word, given as inclusive ranges."""
    table = np.zeros(256, bool)
    for lo, hi in ranges:
        table[lo:hi + 1] = True
    return table


#: Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
#: Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (the finaliser of SplitMix64)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_FOLD]


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer slices arrive."""

    up = np.ones(0, np.uint64)
    down = np.ones(0, np.uint64)

    @classmethod
    def upto(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            cls.up, cls.down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            cls.up[0] = cls.down[0] = 1
            np.cumprod(cls.up, out=cls.up)
            np.cumprod(cls.down, out=cls.down)


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its rows in them; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


class Slice:
    """Some consecutive documents: their bytes, and where each word starts and ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int, ends_word: np.ndarray):
        self.data, self.bounds, self.first = data, bounds, first
        n = len(data)
        inside = np.empty(n + 1, bool)
        np.logical_not(ends_word[data], out=inside[:n])
        inside[n] = False
        edge = inside.copy()
        edge[1:] = inside[1:] != inside[:-1]
        # Two documents may touch without white space between them.
        cut = bounds[1:-1]
        cut = np.unique(cut[(cut > 0) & (cut < n)])
        cut = cut[inside[cut] & inside[cut - 1]]
        at = np.flatnonzero(edge)
        if len(cut):
            at = np.sort(np.concatenate([at, cut, cut]))
        self.starts, self.ends = at[0::2], at[1::2]
        #: Number of words of each document.
        self.counts = np.diff(np.searchsorted(self.starts, bounds))
        self._sums: np.ndarray | None = None

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the byte ranges given, of all words by default."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        n = len(self.data)
        _Powers.upto(n + 1)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_VALUES[self.data] * _Powers.up[:n], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * _Powers.down[starts])

    def run_hashes(self, first: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Hashes of the runs of words from index ``first`` to before ``behind``, whatever separates the words."""
        n = len(self.starts)
        _Powers.upto(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes() * _Powers.up[:n], out=sums[1:])
        return mix((sums[behind] - sums[first]) * _Powers.down[first] + (behind - first).astype(np.uint64))


def slices(column: pa.Array | pa.ChunkedArray, ends_word: np.ndarray = WHITE_SPACE,
           size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column in consecutive slices of about ``size`` bytes; no document is cut."""
    data, bounds = buffers(column)
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        j = min(j, n)
        yield Slice(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], i, ends_word)
        i = j


def word_hashes(column: pa.Array | pa.ChunkedArray, ends_word: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column in order, and the number of words of each row."""
    parts = [(s.hashes(), s.counts) for s in slices(column, ends_word)]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([h for h, _ in parts]), np.concatenate([c for _, c in parts])


def pack(values: np.ndarray) -> bytes:
    """Bytes of an integer array, all lowest bytes first; sorted or small values then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(kind)
