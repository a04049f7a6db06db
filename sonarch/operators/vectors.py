"""Stored track vectors: validation, cluster summaries, inertia and silhouette."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonarch.functions import all_finite, l2_norm
from sonarch.operators.ingest import landed_once

DIM = 7


def invalid_reason(dim: int = DIM):
    e = F.col("embedding")
    return (
        F.when(e.isNull(), "null")
        .when(F.size(e) != dim, "length")
        .when(~all_finite(e), "not finite")
    )


def vector_table(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """One row per valid vec_id (non-null, ``dim`` finite values) with its norm."""
    once = landed_once(vectors, "vec_id")
    return once.filter(invalid_reason(dim).isNull()).select(
        "vec_id", "track_id", "cluster", "embedding", l2_norm("embedding").alias("norm")
    )


def invalid_vectors(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows set aside, with the reason: null, length or not finite."""
    once = landed_once(vectors, "vec_id")
    return once.withColumn("reason", invalid_reason(dim)).filter(F.col("reason").isNotNull())


def _mean_vector(dim: int):
    return F.array(*[F.avg(F.get(F.col("embedding"), i).cast("double")) for i in range(dim)])


def centroids(valid: DataFrame, dim: int = DIM) -> DataFrame:
    """Size and element-wise mean vector (in double) of each cluster."""
    return valid.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"), _mean_vector(dim).alias("centroid")
    )


def squared_distance_unrolled(a, b, dim: int):
    """Sum of squared differences of two arrays of known length, as one flat expression.

    Unrolling keeps the arithmetic inside whole-stage code generation, which
    array lambdas would leave.
    """
    total = None
    for i in range(dim):
        d = F.get(a, i).cast("double") - F.get(b, i).cast("double")
        total = d * d if total is None else total + d * d
    return total


def dot_unrolled(a, b, dim: int):
    total = None
    for i in range(dim):
        p = F.get(a, i).cast("double") * F.get(b, i).cast("double")
        total = p if total is None else total + p
    return total


def cluster_inertia(valid: DataFrame, dim: int = DIM) -> DataFrame:
    """Per cluster and in total (cluster null): rows and sum of squared distances to the centroid."""
    cents = centroids(valid, dim).select("cluster", "centroid")
    per_row = valid.join(cents, "cluster").select(
        "cluster", squared_distance_unrolled(F.col("embedding"), F.col("centroid"), dim).alias("sq")
    )
    return per_row.rollup("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("sq").alias("inertia")
    ).select("cluster", "n_rows", "inertia")
