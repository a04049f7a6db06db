"""Vectorised word splitting and hashing over the UTF-8 bytes of Arrow text columns.

Words are maximal runs of bytes that are not separators.  Every separator is
an ASCII byte, so no multi-byte character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
NOT_ALPHANUMERIC = tuple(b for b in range(128) if not chr(b).isalnum())
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) for runs of rows of about max_bytes.

    A null is empty.  A text is never divided, so a longer one comes alone.
    """
    column = (column.fill_null("") if column.null_count else column).cast(pa.large_string())
    n = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """Splits texts into words and hashes each one; equal words have equal hashes in every process."""

    def __init__(self, separators: tuple[int, ...] = WHITE_SPACE, fold_case: bool = True):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        folded = np.arange(256, dtype=np.uint64)
        if fold_case:
            folded[65:91] += np.uint64(32)
        self.value = mix(folded + np.uint64(0x632BE59BD9B4E019)) | np.uint64(1)
        self.power = self.inverse = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if n > len(self.power):
            n = 1 << (n - 1).bit_length()
            steps = np.full(n, _BASE, np.uint64)
            back = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.power, self.inverse = np.cumprod(steps), np.cumprod(back)

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the index of each text's first word (one more at the end)."""
        inside = self.inside[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        starts = np.flatnonzero(inside & (~before | cut[:-1]))
        ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        return starts, ends, np.searchsorted(starts, offsets)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums from which ``between`` hashes any stretch of the data."""
        self._powers(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.power[: len(data)], out=total[1:])
        return total

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverse[starts])

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.between(self.sums(data), starts, ends)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words of each text, and the index of each text's first run.

    A text with fewer words, but at least one, has a single run of all its words.
    """
    counts = np.diff(bounds)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out = np.zeros(int(runs.sum()), np.uint64)
    first = np.concatenate([[0], np.cumsum(runs)])
    where = np.repeat(bounds[:-1] - first[:-1], runs) + np.arange(len(out))
    length = np.repeat(np.minimum(counts, size), runs)
    for k in range(size):
        here = length > k
        out[here] += words[where[here] + k] * factors[k]
    return mix(out + length.astype(np.uint64)), first
