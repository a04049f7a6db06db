"""Jobs over the stored track vectors: validation, cluster summaries, exact search, re-ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonarch.operators import backtest
from sonarch.operators import catalog as cat
from sonarch.operators import cluster_profiles as describe
from sonarch.operators import profiles
from sonarch.operators import sampling
from sonarch.operators import search
from sonarch.operators import vectors as vec
from sonarch.plans.catalog_jobs import prepare_features
from sonarch.plans.ingest_jobs import artist_store_merge, track_store_merge
from sonarch.schemas import AUDIO_FEATURES
from sonarch.session import checkpointed
from sonarch.sources.tables import read_catalog, read_playlist_docs, read_vectors

SAMPLE_SEED = 44


def valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.vector_table(read_vectors(spark, data_dir))


def vector_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable stored vector with its norm."""
    return valid_vectors(spark, data_dir)


def cluster_sizes_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean vector of each cluster."""
    return vec.centroids(valid_vectors(spark, data_dir))


def kmeans_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of squared distances to the own centroid, per cluster and in total."""
    return vec.cluster_inertia(valid_vectors(spark, data_dir))


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette over all valid vectors."""
    return search.silhouette(valid_vectors(spark, data_dir))


def sample_per_cluster(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to n seeded vectors per cluster, without replacement."""
    valid = valid_vectors(spark, data_dir).select("vec_id", "cluster")
    return sampling.sample_per_group(valid, "vec_id", "cluster", n, seed).select("vec_id", "cluster")


def silhouette_sampled(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = SAMPLE_SEED) -> DataFrame:
    """Silhouette estimated on up to n vectors per cluster."""
    valid = valid_vectors(spark, data_dir)
    chosen = sampling.sample_per_group(valid.select("vec_id", "cluster"), "vec_id", "cluster", n, seed)
    return search.silhouette(valid.join(chosen.select("vec_id"), "vec_id"))


def sample_with_replacement(spark: SparkSession, data_dir: str, m: int = 20000, seed: int = SAMPLE_SEED) -> DataFrame:
    """m seeded draws of vectors with replacement."""
    valid = valid_vectors(spark, data_dir).select("vec_id", "cluster")
    return sampling.sample_with_replacement(spark, valid, "vec_id", m, seed).select("draw_id", "vec_id", "cluster")


def knn_l2_all(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """Every vector's k nearest vectors by squared Euclidean distance."""
    return search.knn_l2_all(valid_vectors(spark, data_dir), k)


def knn_l2_seed(spark: SparkSession, data_dir: str, seed_id: int | None = None, k: int = 200) -> DataFrame:
    """The k nearest vectors to one seed vector."""
    return search.knn_l2_seed(valid_vectors(spark, data_dir), seed_id, k)


def cosine_top_seed(spark: SparkSession, data_dir: str, seed_id: int | None = None, k: int = 10) -> DataFrame:
    """The k vectors most cosine-similar to one seed."""
    return search.cosine_top_seed(valid_vectors(spark, data_dir), seed_id, k)


def cosine_top_in_cluster(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each vector, the k most cosine-similar other vectors of its cluster."""
    return search.cosine_top_in_cluster(valid_vectors(spark, data_dir), k)


def pair_cosine(spark: SparkSession, data_dir: str, pairs: list[tuple[int, int]] | None = None) -> DataFrame:
    """Cosine of chosen pairs; default: each vector with the next higher vec_id."""
    listed = None
    if pairs is not None:
        listed = spark.createDataFrame(
            [(i + 1, a, b) for i, (a, b) in enumerate(pairs)], "position bigint, id_a bigint, id_b bigint"
        )
    return search.pair_cosine(valid_vectors(spark, data_dir), listed)


def cluster_pair_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of every ordered same-cluster pair, self-pairs included."""
    return search.cluster_pairs(valid_vectors(spark, data_dir))


def cluster_similarity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-cluster pair cosine of vectors first scaled within their own row."""
    return search.cluster_pairs(search.scaled_within_rows(valid_vectors(spark, data_dir)))


def seed_cluster_candidates(spark: SparkSession, data_dir: str, seed_ids: list[int] | None = None) -> DataFrame:
    """All vectors sharing a cluster with each seed; default seeds: lowest vec_id per cluster."""
    return search.seed_cluster_candidates(valid_vectors(spark, data_dir), seed_ids, spark)


def scaled_catalog_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity of each track's first catalog line, min-max scaled over all catalog lines."""
    catalog = read_catalog(spark, data_dir)
    stats = catalog.agg(F.min("popularity").alias("lo"), F.max("popularity").alias("hi")).first()
    first = cat.first_line_per_track(catalog).select("track_id", "popularity")
    lo, hi = stats.lo, stats.hi
    if lo is None or hi == lo:
        scaled = F.when(F.col("popularity").isNotNull(), F.lit(0.0))
    else:
        scaled = (F.col("popularity").cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))
    return first.select("track_id", scaled.alias("popularity_scaled"))


def popularity_rerank(spark: SparkSession, data_dir: str, weight: float = 5.0, descending: bool = True) -> DataFrame:
    """Each query's 200 nearest neighbours re-ranked by distance times popularity weight."""
    rated = valid_vectors(spark, data_dir).join(scaled_catalog_popularity(spark, data_dir), "track_id", "left")
    knn = search.knn_l2_all(rated, 200, along="popularity_scaled")
    return search.popularity_rerank(knn, weight=weight, descending=descending)


def similar_tracks_with_details(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten most similar same-cluster tracks per track, with names for display."""
    valid = valid_vectors(spark, data_dir)
    top = search.cosine_top_in_cluster(valid, k)
    ids = valid.select("vec_id", "track_id")
    names = cat.first_line_per_track(read_catalog(spark, data_dir)).select("track_id", "track_name", "artist_name")
    # names are looked up once per vector, not once per neighbour, and join the neighbours last
    named = ids.join(names, "track_id", "left").select(
        F.col("vec_id").alias("neighbor_id"),
        F.col("track_id").alias("neighbor_track_id"),
        F.col("track_name").alias("neighbor_track_name"),
        F.col("artist_name").alias("neighbor_artist_name"),
    )
    j = top.join(ids.select(F.col("vec_id").alias("query_id"), F.col("track_id").alias("query_track_id")), "query_id")
    return j.join(named, "neighbor_id").select(
        "query_id", "query_track_id", "rank", "neighbor_id", "neighbor_track_id", "neighbor_track_name",
        "neighbor_artist_name", "cosine",
    )


def vector_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors set aside, with the reason: null, length or not finite."""
    return vec.invalid_vectors(read_vectors(spark, data_dir))


def popularity_rerank_ascending(spark: SparkSession, data_dir: str, weight: float = 5.0) -> DataFrame:
    """The popularity re-ranking in ascending order of score: near and obscure tracks first."""
    return popularity_rerank(spark, data_dir, weight, descending=False)


def knn_l2_in_cluster(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """Every vector's k nearest vectors of its own cluster by squared distance (itself included)."""
    return search.knn_l2_in_cluster(valid_vectors(spark, data_dir), k)


def silhouette_with_replacement(spark: SparkSession, data_dir: str, m: int = 20000, seed: int = SAMPLE_SEED) -> DataFrame:
    """Silhouette estimated on m draws with replacement, each draw a point of its own."""
    valid = valid_vectors(spark, data_dir)
    draws = sampling.sample_with_replacement(spark, valid, "vec_id", m, seed)
    return search.silhouette(draws.withColumn("vec_id", F.col("draw_id")))


def feature_pair_cosine(spark: SparkSession, data_dir: str, pairs: list[tuple[int, int]] | None = None) -> DataFrame:
    """Cosine of pairs of catalog rows on their features; default: row 0 with every row."""
    features = checkpointed(prepare_features(spark, data_dir))
    if pairs is None:
        listed = features.select((F.col("unique_id") + 1).alias("position"), F.lit(0).cast("bigint").alias("id_a"), F.col("unique_id").alias("id_b"))
    else:
        rows = [(i + 1, a, b) for i, (a, b) in enumerate(pairs)]
        listed = spark.createDataFrame(rows, "position bigint, id_a bigint, id_b bigint")
    return search.feature_pair_cosine(features, listed, AUDIO_FEATURES)


def chart_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every playlist, the k tracks outside its latest chart that are most similar to the chart as a whole."""
    return profiles.chart_recommendations(read_playlist_docs(spark, data_dir), valid_vectors(spark, data_dir), k)


def similar_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every artist, the k artists whose tracks are most alike on the whole."""
    tracks, artists = track_store_merge(spark, data_dir), artist_store_merge(spark, data_dir)
    return profiles.similar_artists(tracks.select("track_id", "artist_id"), artists, valid_vectors(spark, data_dir), k)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How highly similarity to a playlist's first chart ranks the tracks that entered it later."""
    return backtest.recommendation_backtest(read_playlist_docs(spark, data_dir), valid_vectors(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets each cluster apart: audio features against the average, main genres, typical tracks."""
    lines = cat.first_line_per_track(read_catalog(spark, data_dir))
    return describe.cluster_profiles(checkpointed(valid_vectors(spark, data_dir)), lines)
