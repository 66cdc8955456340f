"""Words of whole Arrow text columns as 64-bit numbers, computed with numpy over the raw UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20  # bytes hashed at once; a block ends at white space, so no word is cut

_RADIX = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def is_space(data: np.ndarray) -> np.ndarray:
    """True at spaces and at tab to carriage return."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


class WordHasher:
    """Hashes the words (runs of bytes other than space and tab to carriage return) of text columns.

    A word's hash is a polynomial over random 64-bit byte values, taken from
    prefix sums and then mixed, so equal words have equal hashes anywhere and
    two different words share one with a chance of about 2**-64.
    ``fold_case`` reads A-Z as a-z.
    """

    def __init__(self, fold_case: bool = False):
        self.values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
        if fold_case:
            self.values[65:91] = self.values[97:123]
        self.grow(BLOCK + (1 << 16))

    def grow(self, n: int) -> None:
        self.up = _powers(_RADIX, n + 1)
        self.down = _powers(pow(_RADIX, -1, 1 << 64), n + 1)

    def spans(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end byte of every word; no word crosses a text's bounds."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        space = is_space(data)
        change = np.flatnonzero(space[1:] != space[:-1]) + 1
        change = np.concatenate(([0] * (not space[0]), change, [len(data)] * (not space[-1]))).astype(np.int64)
        starts, ends = change[::2], change[1::2]
        cuts = bounds[(bounds > 0) & (bounds < len(data))]
        cuts = np.unique(cuts[~space[cuts] & ~space[cuts - 1]])
        if len(cuts):
            starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
        return starts, ends

    def hashes(self, data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> np.ndarray:
        """One row of hashes for each array of ends; the first is the furthest for every start."""
        out = np.empty((len(ends), len(starts)), np.uint64)
        at = 0
        while at < len(starts):
            first = starts[at]
            to = max(at + 1, int(np.searchsorted(ends[0], first + BLOCK, "right")))
            size = int(ends[0][to - 1] - first)
            if size >= len(self.up):
                self.grow(size)
            total = np.zeros(size + 1, np.uint64)
            np.cumsum(self.values[data[first:first + size]] * self.up[:size], out=total[1:])
            begin = starts[at:to] - first
            for row, end in zip(out, ends):
                row[at:to] = (total[end[at:to] - first] - total[begin]) * self.down[begin]
            at = to
        return mix(out)

    def column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(hash of every word in order, index of each text's first word plus the total); null counts as empty."""
        hashes, bounds = self.stems(texts)
        return hashes[0], bounds

    def stems(self, texts: pa.Array, *sizes: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``column``, with one more row of hashes for the first bytes of every word for each size."""
        data, bounds = utf8(texts)
        starts, ends = self.spans(data, bounds)
        return (self.hashes(data, starts, ends, *(np.minimum(starts + n, ends) for n in sizes)),
                np.searchsorted(starts, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and each text's first byte plus the total."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds.astype(np.int64) - bounds[0]
