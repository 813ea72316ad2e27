"""A full-text index of a word sequence: backward search by ranks in a wavelet
matrix of the Burrows-Wheeler transform, positions from a sample of the suffix array."""

from __future__ import annotations

import numpy as np

#: Symbols 0 and 1 end the text and stand for words that no search uses.
END, OTHER, FIRST = 0, 1, 2
_SAMPLE = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.  ``text`` ends with its only END."""
    size = len(text)
    bits = max(1, int(text.max()).bit_length())
    width = max(1, 62 // bits)
    key = np.zeros(size, np.int64)
    for i in range(width):
        key <<= bits
        if i < size:
            key[:size - i] |= text[i:]
    order = np.argsort(key)
    placed = key[order]
    new = np.concatenate([[True], placed[1:] != placed[:-1]])
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    while True:
        # Places of suffixes that still tie with a neighbour, ordered by what follows.
        open_ = np.flatnonzero(~(new & np.concatenate([new[1:], [True]])))
        if not len(open_):
            return order
        suffixes = order[open_]
        follow = suffixes + width
        key = rank[suffixes] * (size + 1) + np.where(follow < size, rank[np.minimum(follow, size - 1)] + 1, 0)
        by = np.argsort(key)
        suffixes, key = suffixes[by], key[by]
        order[open_] = suffixes
        differs = np.concatenate([[True], key[1:] != key[:-1]])
        new[open_] = differs
        rank[suffixes] = np.maximum.accumulate(np.where(differs, open_, 0))
        width *= 2


class FmIndex:
    def __init__(self, text: np.ndarray):
        """``text``: symbols from OTHER on; END is added."""
        text = np.append(text, END).astype(np.int32)
        order = suffix_array(text)
        self.size = len(text)
        self.bits = max(1, int(text.max()).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.bits))])
        sampled = order % _SAMPLE == 0
        self.sampled, self.sample_rank = sampled, np.cumsum(sampled) - 1
        self.sample = order[sampled]
        row = text[order - 1]
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (row >> level & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]).astype(np.int32))
            self.zeros.append(self.size - int(self.ones[-1][-1]))
            row = np.concatenate([row[~bit], row[bit]])

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row."""
        start = np.zeros_like(rows)
        for i, level in enumerate(reversed(range(self.bits))):
            one = (symbols >> level & 1).astype(bool)
            up, low = self.ones[i][rows], self.ones[i][start]
            rows = np.where(one, self.zeros[i] + up, rows - up)
            start = np.where(one, self.zeros[i] + low, start - low)
        return rows - start

    def symbols(self, rows: np.ndarray) -> np.ndarray:
        """The transform's symbol in each row."""
        out = np.zeros_like(rows)
        for ones, zeros in zip(self.ones, self.zeros):
            up = ones[rows]
            one = ones[rows + 1] > up
            out = out * 2 + one
            rows = np.where(one, zeros + up, rows - up)
        return out

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of the suffixes that begin with each phrase.
        ``phrases`` has a phrase of ``lengths`` symbols right-aligned in each row."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for back in range(1, phrases.shape[1] + 1):
            at = np.flatnonzero((low < high) & (lengths >= back))
            symbol = phrases[at, -back].astype(np.int64)
            known = symbol < 1 << self.bits
            low[at[~known]] = high[at[~known]] = 0
            at, symbol = at[known], symbol[known]
            low[at] = self.before[symbol] + self.rank(symbol, low[at])
            high[at] = self.before[symbol] + self.rank(symbol, high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of the suffix in each row: steps back to a sampled one."""
        out, rows, index, steps = np.empty_like(rows), rows, np.arange(len(rows)), 0
        while len(rows):
            here = self.sampled[rows]
            out[index[here]] = self.sample[self.sample_rank[rows[here]]] + steps
            rows, index = rows[~here], index[~here]
            symbol = self.symbols(rows)
            rows = self.before[symbol] + self.rank(symbol, rows)
            steps += 1
        return out
