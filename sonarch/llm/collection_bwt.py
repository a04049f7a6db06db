"""Burrows-Wheeler transform and common prefixes of a collection of strings, built column by column.

All suffixes of all strings are kept in order.  Each round puts one more symbol
in front of the current suffix of every string and inserts the longer suffixes
into the order.  Their places follow from the transform alone: the suffix cS
comes after all suffixes with a smaller first symbol and after as many with the
same one as the transform has c before S.  The transform and the common
prefixes lie in files that each round reads and writes once, in sequence.
"""

from __future__ import annotations

import tempfile

import numpy as np


def _least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Minimum of values[low:high] for each pair, low < high."""
    order = np.argsort(low, kind="stable")
    ends = np.stack([low[order], high[order]], 1).ravel()
    out = np.empty(len(low), values.dtype)
    out[order] = np.minimum.reduceat(np.append(values, values.dtype.type(0)), ends)[::2]
    return out


def _rewrite(file, mask: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
    """Read a column, spread it over the true places of the mask, set the given places, and write it back."""
    file.seek(0)
    merged = np.empty(len(mask), np.uint8)
    merged[mask] = np.fromfile(file, np.uint8)
    merged[places] = values
    file.seek(0)
    merged.tofile(file)


def repeated_prefixes(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, whether its ``length`` bytes from each place on occur at another place of the collection.

    The strings must not hold the byte 255, as UTF-8 never does; ``length`` is at most 255.
    """
    n = len(strings)
    sizes = np.array([len(s) for s in strings], np.int64)
    text, last = np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes)
    if not len(text):
        return [np.zeros(0, bool) for _ in strings]

    def symbol(who: np.ndarray, k: int) -> np.ndarray:  # 0: the string has no more
        return np.where(sizes[who] > k, text[np.maximum(last[who] - 1 - k, 0)] + 1, 0).astype(np.uint8)

    with tempfile.TemporaryFile() as transform, tempfile.TemporaryFile() as prefixes:
        who, own = np.arange(n), symbol(np.arange(n), 0)
        own.tofile(transform)
        np.zeros(n, np.uint8).tofile(prefixes)
        # places of the transform by symbol, and where each symbol begins there
        order = np.argsort(own, kind="stable").astype(np.int32)
        begin = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=256))])
        who, rank = order[begin[1] :], np.arange(begin[1], n)
        for k in range(int(sizes.max())):
            # the empty suffixes stand before all others, in place of the finished strings
            shift = n - begin[1]
            new = rank + shift
            # a new suffix, and the one behind it, get a new common prefix with the one before
            changed = np.concatenate([rank, rank[np.append(np.diff(rank) > 1, True)] + 1])
            changed = changed[changed < len(order)]
            common = np.zeros(len(changed), np.uint8)
            first = np.zeros(len(order) + 1, bool)
            first[begin] = True
            paired = ~first[changed]
            if paired.any():
                at = changed[paired]
                prefixes.seek(0)
                least = _least(np.fromfile(prefixes, np.uint8), order[at - 1] + 1, order[at] + 1)
                common[paired] = np.minimum(least, length - 1) + 1
            old = np.ones(len(order) + len(new), bool)
            old[new] = False
            symbols = symbol(who, k + 1)
            _rewrite(transform, old, new, symbols)
            _rewrite(prefixes, old, changed + shift, common)
            # the places move up, and the new ones join those of their symbols
            order = np.flatnonzero(old).astype(np.int32)[order]
            sort = np.argsort(symbols, kind="stable")
            who, new, symbols = who[sort], new[sort], symbols[sort]
            cut = np.searchsorted(symbols, np.arange(257))
            into = np.empty(len(new), np.int64)
            for c in np.flatnonzero(np.diff(cut)):
                into[cut[c] : cut[c + 1]] = begin[c] + np.searchsorted(order[begin[c] : begin[c + 1]], new[cut[c] : cut[c + 1]])
            into += np.arange(len(into))
            old[:] = True
            old[into] = False
            merged = np.empty(len(old), np.int32)
            merged[old], merged[into] = order, new
            order, begin = merged, begin + cut
            who, rank = who[cut[1] :], into[cut[1] :]
        prefixes.seek(0)
        common = np.append(np.fromfile(prefixes, np.uint8), np.uint8(0))
    step = np.empty(len(order), np.int64)
    step[order] = np.arange(len(order)) - begin[1] + n
    return _by_string(step, np.maximum(common[:-1], common[1:]) >= length, sizes)


def _by_string(step: np.ndarray, repeated: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Walk all strings backwards, from each suffix to the one a symbol longer, and pick up their flags."""
    flat, last = np.zeros(int(sizes.sum()), bool), np.cumsum(sizes)
    who = place = np.arange(len(sizes))
    for k in range(int(sizes.max())):
        more = sizes[who] > k
        who, place = who[more], step[place[more]]
        flat[last[who] - 1 - k] = repeated[place]
    return np.split(flat, last[:-1])
