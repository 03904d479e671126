"""Vectorised word scanning of Arrow text batches.

Texts are scanned as UTF-8 bytes. Every byte is classified through a
256-entry table, so a whole batch of documents is split into words, and the
words are hashed, with a fixed number of NumPy passes and no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_HASH_BLOCK = 1 << 20
#: odd multipliers of the polynomial hashes (arithmetic modulo 2**64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_CHAIN = 0xC2B2AE3D27D4EB4F

BYTE_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: ASCII white space: space and \t \n \v \f \r
SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
#: everything but white space
NON_SPACE = ~SPACE
#: digits, letters and all non-ASCII bytes
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Texts:
    """A run of documents as one byte array; document i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a run of documents: byte ranges, hashes, and each document's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole documents of about max_bytes; NULL counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    pa.default_memory_pool().release_unused()  # workers live on between tasks


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of a common public hash)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


_POWER_TABLES: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the usual sizes are kept for the next batch."""
    if n > 2 * _HASH_BLOCK:
        return _powers(base, n)
    if len(_POWER_TABLES.get(base, ())) < n:
        _POWER_TABLES[base] = _powers(base, max(n, _HASH_BLOCK))
    return _POWER_TABLES[base][:n]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """64-bit hashes of data[start:end] for ascending, disjoint, non-empty ranges.

    Equal byte strings get equal hashes wherever they stand. The ranges are
    hashed in blocks, so that scratch memory follows the longest range and
    not the text.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, base + _HASH_BLOCK, side="right")))
        s, e = starts[first:last] - base, ends[first:last] - base
        n = int(e[-1])
        weighted = values[data[base : base + n]]
        weighted *= powers(BASE, n)
        cuts = np.empty(2 * len(s), dtype=np.int64)
        cuts[::2], cuts[1::2] = s, e
        sums = np.add.reduceat(weighted, cuts[:-1])[::2]
        out[first:last] = mix(sums * powers(INVERSE, n)[s] + (e - s).astype(np.uint64))
        first = last
    return out


def scan_words(texts: Texts, word: np.ndarray, fold_case: bool = False) -> Words:
    """Maximal runs of bytes of the class ``word``; ``fold_case`` makes A-Z equal a-z in the hashes."""
    data, inner = texts.data, texts.offsets[(texts.offsets > 0) & (texts.offsets < len(texts.data))]
    inside = word[data]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    before[inner] = False
    starts = np.flatnonzero(inside & ~before)
    after = before  # reuse: is the next byte part of the same word
    after[-1:], after[:-1] = False, inside[1:]
    after[inner - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    values = BYTE_VALUES
    if fold_case:
        values = values.copy()
        values[0x41:0x5B] = values[0x61:0x7B]
    return Words(starts, ends, hash_ranges(data, starts, ends, values), np.searchsorted(starts, texts.offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes (runs across documents included)."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out *= np.uint64(_CHAIN)
        out += hashes[i : i + n]
    return mix(out)


def whole_windows(bounds: np.ndarray, size: int) -> np.ndarray:
    """Start positions of the windows of ``size`` words that lie within one document."""
    n = np.maximum(np.diff(bounds) - size + 1, 0)
    shift = bounds[:-1] - (np.cumsum(n) - n)
    return np.arange(int(n.sum())) + np.repeat(shift, n)


def covered(starts: np.ndarray, size: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n positions lie in any of the ranges [start, start + size)."""
    depth = np.zeros(n + 1, dtype=np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + size, -1)
    return np.cumsum(depth[:-1]) > 0


def sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of true values in flags[bounds[i]:bounds[i + 1]] for each i."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges [start, end), one range after the other, and the range that each comes from."""
    size = ends - starts
    shifts = np.repeat(starts - (np.cumsum(size) - size), size)
    return np.arange(len(shifts)) + shifts, np.repeat(np.arange(len(starts)), size)
