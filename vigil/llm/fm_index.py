"""A compressed full-text index over numbers: backward search on a wavelet matrix of the Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Finds where sequences of up to 16 symbols occur in ``text``, for many sequences at once.

    Symbols are whole numbers from 0; 0 may separate parts of the text.
    """

    def __init__(self, text: np.ndarray):
        self.suffixes = np.argsort(self.ranks(text), kind="stable")
        last = text[self.suffixes - 1]  # the symbol before each suffix in sorted order
        symbols = int(text.max()) + 1
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        self.levels = []
        for shift in range(symbols.bit_length() - 1, -1, -1):
            bits = (last >> shift & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            packed = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<u8")
            ones = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((shift, packed, ones, len(bits) - int(bits.sum())))
            last = np.concatenate((last[~bits], last[bits]))
        self.first = self.follow(np.arange(symbols), np.zeros(symbols, np.int64))

    @staticmethod
    def ranks(text: np.ndarray) -> np.ndarray:
        """Order of all suffixes by their first 16 symbols."""
        rank = text.astype(np.int64) + 1
        for step in (1, 2, 4, 8):
            after = np.zeros_like(rank)
            after[:-step] = rank[step:]
            rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)[1] + 1
        return rank

    def follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the places before ``place`` that hold ``symbol`` end at the bottom of the wavelet matrix."""
        for shift, packed, ones, zeros in self.levels:
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            set_before = ones[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            place = np.where(symbol >> shift & 1, zeros + set_before, place - set_before)
        return place

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row, the range of sorted suffixes that begin with it."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.suffixes))
        for symbol in patterns.T[::-1]:
            start = self.before[symbol] - self.first[symbol]
            low, high = start + self.follow(symbol, low), start + self.follow(symbol, high)
        return low, high
