"""What sets each cluster of stored vectors apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonarch.functions import finite
from sonarch.operators.vectors import DIM, centroids, squared_distance_unrolled
from sonarch.schemas import AUDIO_FEATURES
from sonarch.session import checkpointed


def _first_of_each(rows: DataFrame, order: list, value: str, name: str, k: int) -> DataFrame:
    """The first ``k`` values of each cluster as a list; every task passes on at most ``k`` rows per cluster."""
    place = F.row_number().over(Window.partitionBy("cluster").orderBy(*order))
    best = rows.withColumn("place", place).filter(F.col("place") <= k)
    return best.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("place", value))).getField(value).alias(name))


def cluster_profiles(valid: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """Per cluster: its size, how many deviations its audio features lie off the average, its ``k`` main genres and most typical tracks.

    ``lines`` holds each track once.  Null and non-finite features are ignored: a
    feature without values in a cluster is null, and one that is the same
    everywhere is 0.  The most typical tracks are those nearest to the centroid.
    """
    features = [finite(c).alias(c) for c in AUDIO_FEATURES]
    rows = checkpointed(valid.select("track_id", "cluster").join(lines.select("track_id", "genre", *features), "track_id", "left"))
    spread = rows.agg(*[f(c).alias(f"{name}_{c}") for c in AUDIO_FEATURES for name, f in
                        (("mean", F.avg), ("deviation", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()

    def off_average(c: str):
        mean = F.avg(c)
        if spread[f"low_{c}"] == spread[f"high_{c}"]:
            return F.when(mean.isNotNull(), F.lit(0.0)).alias(c)
        return F.round((mean - spread[f"mean_{c}"]) / spread[f"deviation_{c}"], 6).alias(c)

    sizes = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_vectors"), *[off_average(c) for c in AUDIO_FEATURES])
    genres = rows.filter(F.col("genre").isNotNull()).groupBy("cluster", "genre").agg(F.count(F.lit(1)).alias("n"))
    away = squared_distance_unrolled(F.col("embedding"), F.col("centroid"), DIM)
    placed = valid.join(centroids(valid).select("cluster", "centroid"), "cluster").select("cluster", "vec_id", "track_id", F.round(away, 6).alias("away"))
    top = _first_of_each(genres, [F.col("n").desc(), F.col("genre")], "genre", "top_genres", k)
    typical = _first_of_each(placed, [F.col("away"), F.col("vec_id")], "track_id", "typical_tracks", k)
    return sizes.join(top, "cluster", "left").join(typical, "cluster").select(
        "cluster", "n_vectors", *AUDIO_FEATURES, F.coalesce("top_genres", F.array().cast("array<string>")).alias("top_genres"), "typical_tracks")
