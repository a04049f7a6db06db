"""Exact characteristic polynomials of integer matrices and their leading eigenpairs.

The matrices are as wide as an embedding, whatever the number of rows behind
them.  The polynomial is computed modulo many primes, each in a Spark task, and
put together by Chinese remaindering.  Since all roots of a symmetric matrix's
polynomial are real, the sign changes of its coefficients after a shift count
the roots beyond that shift exactly; halving intervals by that count finds each
root to any precision, repeated ones included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def primes_below(top: int, product: int) -> list[int]:
    """The largest primes below ``top`` (at most 2**32) whose product exceeds ``product``."""

    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 3, 5, 7):  # enough below 3.2e9
            x = pow(base, odd, n)
            if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
                return False
        return True

    found, n = [], top - 1 - top % 2
    while product >= 1:
        if is_prime(n):
            found.append(n)
            product //= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2**31, the constant one first."""
    h, d = matrix % p, len(matrix)
    for m in range(1, d - 1):  # similarity steps to Hessenberg form
        pivots = np.flatnonzero(h[m:, m - 1])
        if not len(pivots):
            continue
        k = m + pivots[0]
        h[[m, k]] = h[[k, m]]
        h[:, [m, k]] = h[:, [k, m]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(axis=1)) % p
    minors = np.zeros((d + 1, d + 1), dtype=np.int64)  # polynomials of the leading blocks
    minors[0, 0] = 1
    for k in range(1, d + 1):
        below, weights = 1, [int(h[k - 1, k - 1])]
        for row in range(k - 2, -1, -1):
            below = below * int(h[row + 1, row]) % p
            weights.append(int(h[row, k - 1]) * below % p)
        minors[k, 1:] = minors[k - 1, :-1]
        minors[k] = (minors[k] - (minors[k - 1 :: -1] * np.array(weights)[:, None] % p).sum(axis=0)) % p
    return minors[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), constant first, for a positive semi-definite integer matrix."""
    d, trace = len(matrix), sum(matrix[k][k] for k in range(len(matrix)))
    # elementary symmetric functions of d non-negative numbers are largest when these are equal
    bound = max(math.comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = primes_below(2**31, 2 * bound + 1)
    flat = [v for row in matrix for v in row]

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [polynomial_modulo(np.array([v % primes[k] for v in flat], dtype=np.int64).reshape(d, d), primes[k]).tolist()
                     for k in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.range(0, len(primes), 1, tasks).mapInArrow(residues, "id long, residues array<long>").collect()
    whole, out = math.prod(primes), [0] * (d + 1)
    for row in rows:
        rest = whole // primes[row["id"]]
        unit = rest * pow(rest, -1, primes[row["id"]])
        out = [c + unit * r for c, r in zip(out, row["residues"])]
    return [c if 2 * c < whole else c - whole for c in (c % whole for c in out)]


def largest_roots(coefficients: list[int], many: int, bits: int = 64) -> list[int]:
    """The ``many`` largest roots times ``2**bits``, rounded up, of a polynomial with real roots of 0 or more only.

    Roots that are 0 are left out, so there may be fewer; repeated ones are returned as often as they occur.
    """
    zeros = next(k for k, c in enumerate(coefficients) if c)
    coefficients = coefficients[zeros:]
    d = len(coefficients) - 1
    scaled = [c << bits * (d - k) for k, c in enumerate(coefficients)]

    def above(at: int) -> int:
        shifted = scaled[::-1]
        for stop in range(d, 0, -1):
            for k in range(1, stop + 1):
                shifted[k] += at * shifted[k - 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def is_odd(at: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * at + c
        return value < 0

    known = {0: d, (-coefficients[d - 1] << bits) + 1 if d else 1: 0}  # no root exceeds their sum
    out = []
    for rank in range(1, min(many, d) + 1):
        low = max(at for at, count in known.items() if count >= rank)
        high = min(at for at, count in known.items() if count < rank)
        while high - low > 1:
            middle = (low + high) // 2
            # a root that is alone in its interval shows by the polynomial's sign
            alone = known[low] == rank and known[high] == rank - 1
            count = rank - (is_odd(middle) != bool(rank % 2)) if alone else above(middle)
            known[middle] = count
            low, high = (middle, high) if count >= rank else (low, middle)
        out.append(high)
    return out


def eigenvectors(matrix: list[list[int]], roots: list[int], bits: int = 64, digits: int = 90) -> np.ndarray:
    """A unit eigenvector for each root of ``largest_roots``, by inverse iteration, orthogonal to each other."""
    d, found = len(matrix), []
    with localcontext() as context:
        context.prec = digits
        for root in roots:
            rest = np.array([[Decimal((v << bits) - (root if i == j else 0)) for j, v in enumerate(row)] for i, row in enumerate(matrix)], dtype=object)
            order, tiny = np.arange(d), Decimal(10) ** -20
            for k in range(d):
                pivot = max(range(k, d), key=lambda i: abs(rest[i, k]))
                rest[[k, pivot]], order[[k, pivot]] = rest[[pivot, k]], order[[pivot, k]]
                if abs(rest[k, k]) < tiny:
                    rest[k, k] = tiny  # singular when the root is exact; its null space then stands out all the more
                rest[k + 1 :, k] /= rest[k, k]
                rest[k + 1 :, k + 1 :] -= rest[k + 1 :, k, None] * rest[k, None, k + 1 :]
            v = np.array([Decimal(1 + (7919 * (k + 1) * (len(found) + 3)) % 101) for k in range(d)], dtype=object)
            for _ in range(4):
                v = v[order]
                for k in range(d):
                    v[k] -= (rest[k, :k] * v[:k]).sum()
                for k in range(d - 1, -1, -1):
                    v[k] = (v[k] - (rest[k, k + 1 :] * v[k + 1 :]).sum()) / rest[k, k]
                v = v / max(abs(x) for x in v)
                for other in found:
                    v = v - (v * other).sum() * other
                v = v / (v * v).sum().sqrt()
            found.append(v)
    return np.array(found, dtype=float).reshape(len(found), d)
