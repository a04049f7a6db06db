"""Jobs that fit models on the catalog: PCA, k-means, the embedding tables and autoencoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonarch.operators import autoencoder as ae
from sonarch.operators import embedding as emb
from sonarch.operators import features as feat
from sonarch.operators import vectors as vec
from sonarch.operators.fitted import FittedEmbedding, embed_tracks, fit_embedding
from sonarch.plans.catalog_jobs import numbered_lines, prepare_features
from sonarch.plans.ingest_jobs import audio_features_store_upsert, track_store_merge
from sonarch.schemas import AUDIO_FEATURES, SCALED_FEATURES
from sonarch.session import checkpointed
from sonarch.sources.tables import read_vectors

KMEANS_SEED = 44
N_CLUSTERS = 6


def _pca(spark: SparkSession, data_dir: str):
    # The fit reads the features twice and scoring once more: checkpoint them once.
    features = checkpointed(prepare_features(spark, data_dir))
    model = emb.fit_pca(features, AUDIO_FEATURES)
    return features, model


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 13 principal component scores of the scaled audio features per row."""
    features, model = _pca(spark, data_dir)
    return emb.with_scores(features, model).select("unique_id", "scores")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share of each component and the running total."""
    _, model = _pca(spark, data_dir)
    return emb.explained_variance_table(spark, model)


def clustered_scores(spark: SparkSession, data_dir: str):
    """Features with their 13 component ``scores`` and ``cluster``, and the cluster centers."""
    features, model = _pca(spark, data_dir)
    scored = emb.with_scores(features, model)
    centers = emb.fit_kmeans(scored, "scores", N_CLUSTERS, KMEANS_SEED)
    return emb.assign_clusters(scored, "scores", centers), centers


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six k-means clusters of the principal component scores, numbered by first coordinate."""
    clustered, _ = clustered_scores(spark, data_dir)
    return clustered.select("unique_id", "cluster")


def catalog_embedding_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings: cluster, year_encoded and 6 components + year_encoded per row."""
    clustered, _ = clustered_scores(spark, data_dir)
    return stored_embeddings(clustered)


def stored_embeddings(clustered: DataFrame) -> DataFrame:
    """The columns stored per row: the first 6 components and the year make the embedding."""
    embedding = F.concat(F.slice("scores", 1, 6), F.array(F.col("year_encoded")))
    return clustered.select("unique_id", "track_id", "cluster", "year_encoded", embedding.alias("embedding"))


def fitted_embedding(spark: SparkSession, data_dir: str) -> FittedEmbedding:
    """The catalog's scaling, components and years, as needed to embed other tracks."""
    return fit_embedding(checkpointed(numbered_lines(spark, data_dir)))


def embed_new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding and nearest stored cluster of every track with audio features and a year but no valid vector."""
    vectors = checkpointed(vec.vector_table(read_vectors(spark, data_dir)))
    years = track_store_merge(spark, data_dir).select("track_id", F.col("track_release_year").alias("year")).filter("year IS NOT NULL")
    features = audio_features_store_upsert(spark, data_dir).select("track_id", *AUDIO_FEATURES).dropna()
    new = features.join(years, "track_id").join(vectors.select("track_id"), "track_id", "left_anti")
    embedded = embed_tracks(new, fitted_embedding(spark, data_dir))
    return emb.nearest_of(embedded, "embedding", vec.centroids(vectors)).select("track_id", "embedding", "cluster")


# ---- autoencoders -------------------------------------------------------------

EPOCHS = 10
AE_SEED = 0
LOSS_WEIGHTS = [2.0 if c in ("popularity", "year_encoded") else 1.0 for c in SCALED_FEATURES]


def _feature_block() -> list[ae.Block]:
    return [ae.Block("features", list(SCALED_FEATURES), ae.autoencoder_net(len(SCALED_FEATURES)))]


def _trained(spark: SparkSession, data_dir: str, blocks_fn=_feature_block, table=None):
    features = prepare_features(spark, data_dir) if table is None else table
    blocks = blocks_fn() if callable(blocks_fn) else blocks_fn
    weights, history = ae.train(features, "unique_id", blocks, epochs=EPOCHS, seed=AE_SEED)
    return features, blocks, weights, history


def autoencoder_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch loss of the d-8-4-2-4-8-d autoencoder, with the final weights."""
    _, blocks, weights, history = _trained(spark, data_dir)
    rows = [(e, b, loss) for e, b, loss in history]
    final = [(b.name, [float(x) for x in weights[b.name]]) for b in blocks]
    losses = spark.createDataFrame(rows, "epoch int, block string, loss double")
    w = spark.createDataFrame(final, "block string, weights array<double>")
    return losses.join(w, "block").select("epoch", "block", "loss", "weights")


def _ensemble_table(spark: SparkSession, data_dir: str):
    features = prepare_features(spark, data_dir)
    genres = feat.genre_positions(features)
    genre_cols = [f"genre_{i}" for i in range(genres.count())]
    onehot = feat.one_hot(features, genres, len(genre_cols))
    table = onehot.select("unique_id", *SCALED_FEATURES, *[F.get("genre_vector", i).alias(c) for i, c in enumerate(genre_cols)])
    blocks = [
        ae.Block("genres", genre_cols, ae.small_autoencoder_net(len(genre_cols), 32, 1)),
        ae.Block("audio", list(AUDIO_FEATURES), ae.small_autoencoder_net(len(AUDIO_FEATURES), 6, 2)),
    ]
    return table, blocks


def ensemble_autoencoder_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch loss of the genre (d-32-1-32-d) and audio (13-6-2-6-13) autoencoders."""
    table, blocks = _ensemble_table(spark, data_dir)
    weights, history = ae.train(table, "unique_id", blocks, epochs=EPOCHS, seed=AE_SEED)
    losses = spark.createDataFrame(history, "epoch int, block string, loss double")
    w = spark.createDataFrame([(b.name, [float(x) for x in weights[b.name]]) for b in blocks], "block string, weights array<double>")
    return losses.join(w, "block").select("epoch", "block", "loss", "weights")


def autoencoder_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained encoder's 2-d code for every features row."""
    features, blocks, weights, _ = _trained(spark, data_dir)
    return ae.encode_rows(features, "unique_id", blocks, weights)


def ensemble_autoencoder_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ensemble's 3-d code (1 genre value, 2 audio values) for every features row."""
    table, blocks = _ensemble_table(spark, data_dir)
    weights, _ = ae.train(table, "unique_id", blocks, epochs=EPOCHS, seed=AE_SEED)
    return ae.encode_rows(table, "unique_id", blocks, weights)


def reconstruction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared reconstruction error of the trained autoencoder over all cells, popularity and year doubled."""
    features, blocks, weights, _ = _trained(spark, data_dir)
    return ae.reconstruction_loss(features, blocks, weights, {"features": LOSS_WEIGHTS})


def autoencoder_embedding_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autoencoder codes clustered into six groups; the first two code values are stored."""
    features, blocks, weights, _ = _trained(spark, data_dir)
    codes = checkpointed(ae.encode_rows(features, "unique_id", blocks, weights))
    centers = emb.fit_kmeans(codes, "code", N_CLUSTERS, KMEANS_SEED)
    clustered = emb.assign_clusters(codes, "code", centers)
    return clustered.select("unique_id", "cluster", F.slice("code", 1, 2).alias("embedding"))
