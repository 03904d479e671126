"""An FM-index over a sequence of small integers, built and searched with NumPy.

The suffix array comes from prefix doubling, in which only suffixes that are
still tied are sorted again. Its Burrows-Wheeler transform is kept as a wavelet
matrix (one bit vector per bit of the symbols), which answers rank queries for
many patterns at once. Positions are found from a sampled suffix array.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_array(symbols: np.ndarray, bits: int) -> np.ndarray:
    """Order of all suffixes; a suffix that is a prefix of another comes first."""
    n = len(symbols)
    # first key: as many symbols as fit in 62 bits, one higher so that the end of the text is smallest
    bits += 1
    width = max(1, 62 // bits)
    padded = np.zeros(n + width, dtype=np.int64)
    padded[:n] = symbols.astype(np.int64) + 1
    key = np.zeros(n, dtype=np.int64)
    for i in range(width):
        key = (key << bits) | padded[i : i + n]
    order = np.argsort(key, kind="stable")
    rank = np.zeros(n + 1, dtype=np.int64)  # the place of the first suffix with the same key, plus one; 0 past the end

    def settle(where: np.ndarray, suffixes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Rank sorted suffixes that stand at the places ``where``; returns the places that are still tied."""
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(keys)))
        rank[suffixes] = np.repeat(where[heads] + 1, sizes)
        return where[np.repeat(sizes > 1, sizes)]

    tied, depth = settle(np.arange(n), order, key[order]), width
    while len(tied):
        suffixes = order[tied]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + depth, n)]
        by_key = np.argsort(key, kind="stable")
        suffixes = suffixes[by_key]
        order[tied] = suffixes
        tied = settle(tied, suffixes, key[by_key])
        depth *= 2
    return order


class FMIndex:
    """Backward search over ``symbols`` (integers from 0 to 2**bits - 1)."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.n = bits, len(symbols)
        order = suffix_array(symbols, bits)
        # the row of the empty suffix comes first, so every row moves down by one; its symbol is the last of the text
        transform = np.empty(self.n + 1, dtype=np.int32)
        transform[0] = symbols[-1] if self.n else 0
        transform[1:] = symbols[order - 1]
        self.end_row = int(np.flatnonzero(order == 0)[0]) + 1 if self.n else 0
        sampled = order % SAMPLE_EVERY == 0
        self.is_sampled = np.concatenate([[False], sampled])
        self.sample_rank = np.cumsum(self.is_sampled)
        self.samples = order[sampled]
        transform = np.delete(transform, self.end_row)  # that row's symbol is the end mark
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << bits))]) + 1

        self.ones = np.zeros((bits, self.n + 1), dtype=np.int32)
        self.zeros = np.zeros(bits, dtype=np.int64)
        for level in range(bits):
            bit = (transform >> (bits - 1 - level)) & 1
            np.cumsum(bit, out=self.ones[level, 1:])
            self.zeros[level] = self.n - self.ones[level, -1]
            high = bit.astype(bool)
            transform = np.concatenate([transform[~high], transform[high]])
        every = np.arange(1 << bits)
        self.block = self._descend(every, np.zeros(1 << bits, dtype=np.int64))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for level in range(self.bits):
            ones = self.ones[level, row]
            row = np.where((symbol >> (self.bits - 1 - level)) & 1, self.zeros[level] + ones, row - ones)
        return row

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row of the suffixes made by putting ``symbol`` before those of the rows from ``row`` on."""
        row = row - (row > self.end_row)
        return self.first[symbol] + self._descend(symbol, row) - self.block[symbol]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of the suffixes that start with each pattern (a row of ``patterns``, left-aligned)."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), self.n + 1, dtype=np.int64)
        for at in range(patterns.shape[1] - 1, -1, -1):
            live = np.flatnonzero((lengths > at) & (low < high))
            symbol = patterns[live, at]
            low[live], high[live] = self._step(symbol, low[live]), self._step(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, by walking back to the nearest sampled position."""
        out = np.zeros(len(rows), dtype=np.int64)
        left, row, steps = np.arange(len(rows)), rows.astype(np.int64), 0
        while len(left):
            done = self.is_sampled[row]
            out[left[done]] = self.samples[self.sample_rank[row[done]] - 1] + steps
            left, row = left[~done], row[~done]
            # one step back in the text: read the row's symbol from the wavelet matrix and follow it
            at = row - (row > self.end_row)
            symbol = np.zeros(len(row), dtype=np.int64)
            for level in range(self.bits):
                before = self.ones[level, at]
                bit = self.ones[level, at + 1] - before
                at = np.where(bit, self.zeros[level] + before, at - before)
                symbol = symbol * 2 + bit
            row = self.first[symbol] + at - self.block[symbol]
            steps += 1
        return out
