"""Whitening of embeddings from exact integer statistics.

Entries become whole numbers ``floor(scale * x) + shift``.  Their sums and
products are added up exactly, so the covariance does not depend on the order or
number of tasks, and its eigenvalues are the roots of an exact characteristic
polynomial.

Rows with a null vector, or one with a null, infinite or undefined entry, take
no part.  Shorter vectors end in zeros, repeated rows count each time, and a null
id is an id like any other.  Directions in which the vectors do not vary can't be
whitened: there is no component for them, and no row where nothing varies or the
table is empty.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonarch.llm.charpoly import characteristic_polynomial, eigenvectors, largest_roots
from sonarch.llm.vector_batches import usable_vectors, whole_numbers

BITS = 64


@dataclass
class Whitening:
    """``n`` vectors with ``sums`` per dimension, and the leading components of their covariance."""

    scale: int
    n: int
    sums: list[int]  # of the whole numbers without the shift, which changes no deviation
    components: np.ndarray
    variances: list[Fraction]
    total_variance: Fraction


def _products(whole: np.ndarray) -> np.ndarray:
    """Exact sums of products, and of the entries themselves, as one triangle of a symmetric matrix."""
    with_one = np.hstack([np.ones((len(whole), 1), dtype=np.int64), whole])
    if len(whole) * float(np.abs(with_one).max(initial=0)) ** 2 < 2.0**53:
        square = (with_one.T.astype(float) @ with_one.astype(float)).astype(np.int64)
    else:
        square = with_one.T.astype(object) @ with_one.astype(object)
    return square[np.tril_indices(len(square))]


def fit_whitening(vectors: DataFrame, many: int = 8, scale: int = 1024) -> Whitening:
    """The first ``many`` components of the whole numbers' covariance, by falling variance."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=object)
        for b in batches:
            sums = _products(whole_numbers(usable_vectors(b.column(0))[1], scale))
            total, sums = (np.pad(a.astype(object), (0, max(len(total), len(sums)) - len(a))) for a in (total, sums))
            total = total + sums
        texts = pa.array([str(v) for v in total], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), texts], ["place", "value"])

    # the triangle's rows follow each other, so a place means the same entry at any width
    sums = vectors.select("embedding").mapInArrow(partial, "place int, value string").groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    flat = [int(r["value"]) for r in sums.orderBy("place").collect()] or [0]
    d = next(k for k in range(len(flat) + 1) if (k + 1) * (k + 2) // 2 == len(flat))
    raw = [[flat[max(i, j) * (max(i, j) + 1) // 2 + min(i, j)] for j in range(d + 1)] for i in range(d + 1)]
    n, s = raw[0][0], raw[0][1:]
    scatter = [[n * raw[i + 1][j + 1] - s[i] * s[j] for j in range(d)] for i in range(d)]
    trace = sum(scatter[k][k] for k in range(d))
    if trace == 0:
        return Whitening(scale, n, s, np.zeros((0, d)), [], Fraction(0))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), many, BITS)
    unit = n * n
    return Whitening(scale, n, s, eigenvectors(scatter, roots, BITS), [Fraction(r, unit << BITS) for r in roots], Fraction(trace, unit))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened of every usable vector.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum of x) ** 2``, and
    ``whitened`` holds the vector's coordinate on each component in standard deviations.
    """
    n, s, squares = model.n, model.sums, sum(v * v for v in model.sums)
    means = np.array([float(Fraction(v, max(n, 1))) for v in s])
    onto = model.components.T / np.sqrt([float(v) for v in model.variances])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            usable, matrix = usable_vectors(b.column(1))
            whole = whole_numbers(np.pad(matrix, ((0, 0), (0, len(s) - matrix.shape[1]))), model.scale)
            largest = float(np.abs(whole).max(initial=1))
            exact = whole if len(s) * largest * max(largest, *map(abs, s)) < 2.0**62 else whole.astype(object)
            own, shared = (exact * exact).sum(axis=1), (exact * np.array(s, dtype=exact.dtype)).sum(axis=1)
            deviation = [str(n * n * int(a) - 2 * n * int(c) + squares) for a, c in zip(own, shared)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0).filter(pa.array(usable)), pa.array(deviation, pa.string()),
                 pa.array(((whole - means) @ onto).tolist(), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    if not len(model.components):
        vectors = vectors.limit(0)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = vectors.select("vec_id", "embedding").mapInArrow(project, f"vec_id {kind}, deviation string, whitened array<double>")
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(whitened: DataFrame, many: int) -> float:
    """Largest absolute entry of the whitened coordinates' covariance minus the identity."""
    w = [F.get("whitened", k) for k in range(many)]
    entries = [F.abs(F.covar_pop(w[i], w[j]) - int(i == j)) for i in range(many) for j in range(i + 1)]
    return max([v for v in whitened.agg(*entries).first() if v is not None], default=0.0) if many else 0.0
