"""Quality rules: boosted trees over document statistics, scored through flat node arrays.

``measure`` computes the statistics of every whole text, ``fit_trees`` grows
gradient-boosted trees on labelled rows, and ``judge_quality`` applies fixed
base rules and then the trees.  For the features in ``MONOTONE`` a larger value
can never raise a document's score, whatever the labels say.

Empty, null and very short texts fail the base rules.  Repeated rows are judged
alike, extra columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonarch.llm.textbytes import Words, byte_slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "upper_share",
            "digit_share", "exclamation_share", "punctuation_share", "line_words")
#: Features whose growth may only lower the score.
MONOTONE = ("symbol_share", "dup_line_share", "repeat_share", "upper_share", "exclamation_share")
WINDOW = 5


def _repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of WINDOW words occurring at least twice."""
    if len(words) <= WINDOW:
        return 0
    runs = sum(words[k : len(words) - WINDOW + 1 + k] * np.uint64(2 * k + 3) ** np.uint64(9) for k in range(WINDOW))
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    edge[: len(runs)] += twice
    edge[WINDOW : WINDOW + len(runs)] -= twice
    return int(np.count_nonzero(np.cumsum(edge[:-1])))


def _byte_class(chars: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[[ord(c) for c in chars]] = 1
    return table


def measure(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts (rows x COUNTS) and features (rows x FEATURES) of each text of an Arrow column."""
    split = Words(fold_case=False)
    classes = [_byte_class(s) for s in ("#*$%&|<>", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!", ".,;:?")]
    letter = ~np.isin(np.arange(256), np.arange(0x80, 0xC0))  # all but continuation bytes
    counts, shares = np.zeros((len(column), len(COUNTS)), np.int64), np.zeros((len(column), len(FEATURES)))
    for first, last, data, offsets in byte_slices(column):
        starts, ends, bounds = split.split(data, offsets)
        hashes = split.hashes(data, starts, ends)
        total = lambda per_byte: np.diff(np.concatenate([[0], np.cumsum(per_byte)])[offsets])
        n = np.diff(bounds)
        chars = total(letter[data] & split.inside[data])
        symbols, upper, digits, bangs, stops = (total(c[data]) for c in classes)
        lines, repeats, raw = np.zeros((2, len(n)), np.int64), np.zeros(len(n), np.int64), data.tobytes()
        for d in range(len(n)):
            own = [x for x in raw[offsets[d] : offsets[d + 1]].split(b"\n") if x.strip(b" \t\n\r\x0b\x0c")]
            lines[:, d] = len(own), len(own) - len(set(own))
            repeats[d] = _repeated_words(hashes[bounds[d] : bounds[d + 1]])
        counts[first:last] = np.stack([n, chars, symbols, lines[1], repeats], 1)
        w, c = np.maximum(n, 1), np.maximum(chars, 1)
        shares[first:last] = np.stack([np.log1p(n), chars / w, symbols / c, lines[1] / np.maximum(lines[0], 1), repeats / w,
                                       upper / c, digits / c, bangs / w, stops / w, np.log1p(n / np.maximum(lines[0], 1))], 1)
    return counts, shares


@dataclass
class Trees:
    """All trees in one set of node arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row is good."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[row, self.feature[at]] <= self.threshold[at], self.low[at], self.high[at])
        return 1 / (1 + np.exp(-self.base - self.value[at].sum(1)))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: tuple[int, ...] = (), n_trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, smoothing: float = 5.0, least: int = 10) -> Trees:
    """Boost regression trees on the logistic loss.

    A split on a feature in ``monotone`` is taken only if the side with larger
    values gets the lower value, and both sides' later values stay on their own
    side of the middle, so the whole model never rises with that feature.
    """
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], 1)
    share = (y.sum() + 1) / (len(y) + 2)
    base, nodes, roots = float(np.log(share / (1 - share))), [], []
    margin = np.full(len(y), base)

    def grow(rows: np.ndarray, level: int, lower: float, upper: float) -> int:
        g, h = gradient[rows], hessian[rows]
        leaf = lambda a, b: float(np.clip(a / (b + smoothing), lower, upper))
        me, best = len(nodes), (1e-6, None)
        nodes.append([0, np.inf, me, me, leaf(g.sum(), h.sum()) * rate])
        if level < depth and len(rows) >= 2 * least:
            for f in range(x.shape[1]):
                size = len(cuts[f]) + 1
                a, b = (np.cumsum(np.bincount(binned[rows, f], w, size))[:-1] for w in (g, h))
                n = np.cumsum(np.bincount(binned[rows, f], minlength=size))[:-1]
                left, right = (np.clip(p / (q + smoothing), lower, upper) for p, q in ((a, b), (g.sum() - a, h.sum() - b)))
                gain = a * a / (b + smoothing) + (g.sum() - a) ** 2 / (h.sum() - b + smoothing) - g.sum() ** 2 / (h.sum() + smoothing)
                gain[(n < least) | (len(rows) - n < least) | ((left < right) if f in monotone else False)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (float(gain[k]), (f, k, (left[k] + right[k]) / 2))
        if best[1]:
            f, k, middle = best[1]
            goes_low = binned[rows, f] <= k
            bounded = f in monotone
            nodes[me][:2] = f, cuts[f][k]
            nodes[me][2] = grow(rows[goes_low], level + 1, middle if bounded else lower, upper)
            nodes[me][3] = grow(rows[~goes_low], level + 1, lower, middle if bounded else upper)
        else:
            margin[rows] += nodes[me][4]
        return me

    for _ in range(n_trees if len(y) else 0):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = y - p, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
    feature, threshold, low, high, value = (np.array(c) for c in zip(*nodes)) if nodes else [np.zeros(0, int)] * 5
    return Trees(feature.astype(int), threshold, low.astype(int), high.astype(int), value, np.array(roots, int), depth, base)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Fit on at most ``max_rows`` labelled documents, taken in the order of a hash of their ids."""
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = measure(b.column(0))[1]
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), b.column(1)], ["x", "y"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("double"))
    got = rows.mapInArrow(features, "x array<double>, y double").toArrow()
    x = np.array(got.column("x").to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # rows arrive in any order; the trees don't depend on it
    return fit_trees(x[order], got.column("y").to_numpy()[order], tuple(FEATURES.index(f) for f in MONOTONE))


def judge_quality(docs: DataFrame, trees: Trees, threshold: float = 0.5, min_words: int = 10,
                  max_repeat_percent: int = 20) -> DataFrame:
    """One row per document: its counts, whether it fails the base rules, the trees' score, and the verdict."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, x = measure(b.column(1))
            failed = (counts[:, 0] < min_words) | (100 * counts[:, 4] > max_repeat_percent * counts[:, 0])
            score = trees.score(x)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *map(pa.array, counts.T.copy()), pa.array(failed), pa.array(~failed & (score >= threshold)), pa.array(score)],
                ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    out = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(judge, f"{_id(docs)}, {out}, base_failed boolean, kept boolean, score double")


def _id(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
