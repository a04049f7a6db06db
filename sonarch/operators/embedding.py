"""Principal components and k-means on catalog features.

Only model parameters reach the driver: a 13 x 13 covariance matrix, the
component loadings and k centroids.  Scores and cluster assignments are
plain column expressions over the data, inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class PCAModel:
    columns: list[str]
    means: np.ndarray
    components: np.ndarray  # one row per component, by descending eigenvalue
    eigenvalues: np.ndarray

    @property
    def explained_variance_ratio(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)


def fit_pca(df: DataFrame, columns: list[str]) -> PCAModel:
    """Eigen-decomposition of the covariance of ``columns`` (centred, divisor n - 1).

    Means come from one pass; the centred cross products from a second, so
    the covariance does not lose precision to cancellation.  Each component
    is signed so that its largest absolute loading is positive.
    """
    d = len(columns)
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    n = row["n"]
    means = np.array([row[f"m{i}"] or 0.0 for i in range(d)])
    centred = [F.col(c).cast("double") - F.lit(float(means[i])) for i, c in enumerate(columns)]
    prods = [F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    crow = df.agg(*prods).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = (crow[f"c{i}_{j}"] or 0.0) / max(n - 1, 1)
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order].T
    for k in range(d):
        if vecs[k, np.argmax(np.abs(vecs[k]))] < 0:
            vecs[k] = -vecs[k]
    return PCAModel(list(columns), means, vecs, vals)


def pca_score_columns(model: PCAModel, n_components: int | None = None):
    """Score expressions: the centred row dotted with each component."""
    m = model.components.shape[0] if n_components is None else n_components
    out = []
    for k in range(m):
        expr = None
        for i, c in enumerate(model.columns):
            term = (F.col(c).cast("double") - F.lit(float(model.means[i]))) * F.lit(float(model.components[k, i]))
            expr = term if expr is None else expr + term
        out.append(expr)
    return out


def with_scores(df: DataFrame, model: PCAModel, out_col: str = "scores") -> DataFrame:
    return df.withColumn(out_col, F.array(*pca_score_columns(model)))


def explained_variance_table(spark, model: PCAModel) -> DataFrame:
    ratios = model.explained_variance_ratio
    cum = np.cumsum(ratios)
    rows = [(k + 1, float(ratios[k]), float(cum[k])) for k in range(len(ratios))]
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, cumulative_ratio double")


# ---- k-means -----------------------------------------------------------------


def _sq_dist_to(vec_col: str, center: np.ndarray, dim: int):
    expr = None
    for i in range(dim):
        d = F.get(F.col(vec_col), i) - F.lit(float(center[i]))
        expr = d * d if expr is None else expr + d * d
    return expr


def nearest_center(vec_col: str, centers: np.ndarray):
    """Index of the nearest center (Euclidean), ties to the lower index."""
    dim = centers.shape[1]
    dists = [_sq_dist_to(vec_col, c, dim) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for k in range(len(dists) - 1, -1, -1):
        expr = F.lit(k) if expr is None else F.when(dists[k] == best, F.lit(k)).otherwise(expr)
    return expr.cast("int")


def _means_by(df: DataFrame, label, vec_col: str, dim: int, k: int, prev_label=None):
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(F.get(F.col(vec_col), i)).alias(f"m{i}") for i in range(dim)]
    if prev_label is not None:
        aggs.append(F.sum((label != prev_label).cast("long")).alias("changed"))
    rows = df.groupBy(label.alias("_k")).agg(*aggs).collect()
    centers = np.full((k, dim), np.nan)
    changed = 0
    counts = np.zeros(k, dtype=np.int64)
    for r in rows:
        centers[r["_k"]] = [r[f"m{i}"] for i in range(dim)]
        counts[r["_k"]] = r["n"]
        if prev_label is not None:
            changed += r["changed"] or 0
    return centers, counts, changed


def _farthest_rows(data: DataFrame, vec_col: str, centers: np.ndarray, n: int) -> list:
    """Up to ``n`` distinct rows that lie farthest from their nearest center, none that lie on one."""
    away = F.least(*[_sq_dist_to(vec_col, c, centers.shape[1]) for c in centers])
    far = data.select(vec_col, away.alias("_away")).filter(F.col("_away") > 1e-12).distinct()
    return [r[0] for r in far.orderBy(F.col("_away").desc(), vec_col).limit(n).collect()]


def fit_kmeans(df: DataFrame, vec_col: str, k: int, seed: int, max_iter: int = 300, start_iter: int = 1000) -> np.ndarray:
    """Centroids of a k-means fixed point on the array column ``vec_col``.

    MLlib's k-means (k-means|| start with ``seed``) runs until its centroids hardly move.  Lloyd
    steps then run as plain aggregations until no assignment changes, so the
    returned centroids are exactly the means of the rows nearest to them; it is
    an error if ``max_iter`` steps do not get there.  A cluster that runs empty
    restarts at the row farthest from its centroid, so one stays empty only when
    there are fewer than ``k`` distinct rows.
    Centroids are ordered by their first coordinate.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = df.select(F.col(vec_col)).persist()
    try:
        dim = len(data.first()[0])
        model = KMeans(k=k, seed=seed, maxIter=start_iter, tol=1e-9, featuresCol="_v").fit(
            data.select(array_to_vector(vec_col).alias("_v"))
        )
        centers = np.array([np.asarray(c, dtype=float) for c in model.clusterCenters()])
        # The start may hold fewer centers than asked for.
        centers = np.array([*centers, *_farthest_rows(data, vec_col, centers, k - len(centers))])
        prev = None
        for _ in range(max_iter):
            label = nearest_center(vec_col, centers)
            prev_label = nearest_center(vec_col, prev) if prev is not None else None
            means, counts, changed = _means_by(data, label, vec_col, dim, len(centers), prev_label)
            empty = counts == 0
            moved = _farthest_rows(data, vec_col, centers, int(empty.sum())) if empty.any() else []
            if prev is not None and changed == 0 and not len(moved):
                break
            means[empty] = centers[empty]
            for place, row in zip(np.flatnonzero(empty), moved):
                means[place] = row
            prev, centers = centers, means
        else:
            raise RuntimeError(f"k-means still changes after {max_iter} steps")
    finally:
        data.unpersist()
    return centers[np.argsort(centers[:, 0], kind="stable")]


def assign_clusters(df: DataFrame, vec_col: str, centers: np.ndarray, out_col: str = "cluster") -> DataFrame:
    return df.withColumn(out_col, nearest_center(vec_col, centers))


def nearest_of(df: DataFrame, vec_col: str, centroids: DataFrame) -> DataFrame:
    """``df`` with the ``cluster`` of the nearest of the given centroids, ties to the lower number."""
    rows = centroids.select("cluster", "centroid").orderBy("cluster").collect()
    if not rows:
        return df.withColumn("cluster", F.lit(None).cast("int"))
    index = nearest_center(vec_col, np.array([r["centroid"] for r in rows], dtype=float))
    return df.withColumn("cluster", F.get(F.array(*[F.lit(r["cluster"]) for r in rows]), index))
