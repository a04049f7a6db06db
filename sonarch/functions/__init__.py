"""Column expressions shared by the jobs (all built-in Spark functions)."""

from sonarch.functions.columns import (
    cosine,
    dot,
    finite,
    is_valid_json,
    l2_norm,
    middle_image_url,
    portable_hash,
    rank_status,
    release_year,
    row_minmax,
    squared_l2,
    all_finite,
)

__all__ = [
    "all_finite", "cosine", "dot", "finite", "is_valid_json", "l2_norm", "middle_image_url", "portable_hash",
    "rank_status", "release_year", "row_minmax", "squared_l2",
]
