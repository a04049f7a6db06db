"""The catalog's embedding as fitted parameters: stored as two small tables, applied to other tracks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonarch.operators.embedding import PCAModel, fit_pca, pca_score_columns
from sonarch.operators.features import column_ranges, scale_to_ranges
from sonarch.schemas import AUDIO_FEATURES


@dataclass
class FittedEmbedding:
    """Range of each audio feature, components of the scaled features, and the catalog's distinct years."""

    ranges: dict[str, tuple[float, float]]
    pca: PCAModel
    years: list[int]

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, c, *map(float, self.ranges[c]), float(self.pca.means[i]), self.pca.components[:, i].tolist(), float(self.pca.eigenvalues[i]))
                for i, c in enumerate(self.pca.columns)]
        shape = "position int, feature string, low double, high double, mean double, loadings array<double>, eigenvalue double"
        spark.createDataFrame(rows, shape).write.parquet(f"{path}/features")
        spark.createDataFrame([(y,) for y in self.years], "year int").write.parquet(f"{path}/years")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedEmbedding:
        rows = spark.read.parquet(f"{path}/features").orderBy("position").collect()
        pca = PCAModel([r.feature for r in rows], np.array([r["mean"] for r in rows]), np.array([r.loadings for r in rows]).T, np.array([r.eigenvalue for r in rows]))
        return cls({r.feature: (r.low, r.high) for r in rows}, pca, [r.year for r in spark.read.parquet(f"{path}/years").orderBy("year").collect()])


def _shifted(rows: DataFrame) -> DataFrame:
    return rows.withColumn("key", F.col("key") + 1)


def fit_embedding(lines: DataFrame) -> FittedEmbedding:
    """Fit on the deduplicated catalog lines, which are read three times."""
    rows = _shifted(lines)
    ranges = column_ranges(rows, AUDIO_FEATURES)
    years = sorted(r[0] for r in rows.select("year").distinct().collect() if r[0] is not None)
    return FittedEmbedding(ranges, fit_pca(scale_to_ranges(rows, ranges), AUDIO_FEATURES), years)


def embed_tracks(tracks: DataFrame, model: FittedEmbedding, components: int = 6) -> DataFrame:
    """``tracks`` (audio features and ``year``) with their ``embedding``: the first components and the scaled year.

    A track with the features and year of a catalog row gets that row's embedding.
    """
    years = F.array(*[F.lit(y) for y in model.years]).cast("array<int>")
    below = F.size(F.filter(years, lambda y: y < F.col("year"))).cast("double")
    year = below / F.lit(float(len(model.years) - 1)) if len(model.years) > 1 else F.lit(0.0)
    scaled = scale_to_ranges(_shifted(tracks), model.ranges)
    return scaled.withColumn("embedding", F.array(*pca_score_columns(model.pca, components), year))
