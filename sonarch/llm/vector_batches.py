"""Arrow columns of embeddings as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable_vectors(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a vector of finite numbers only, and those vectors in double.

    Vectors shorter than the longest one end in zeros.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))))
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    usable = column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(matrix).all(axis=1)
    return usable, matrix[usable]


def whole_numbers(matrix: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every entry as a 64-bit integer."""
    scaled = np.floor(matrix * scale)
    if scaled.size and np.abs(scaled).max() >= 2.0**62:
        raise OverflowError("a vector's entry is too large for a 64-bit integer")
    return scaled.astype(np.int64)
