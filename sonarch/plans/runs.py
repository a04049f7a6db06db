"""Jobs with their side effects: versioned store writes, quarantine tables and exports.

The query functions elsewhere return results; the functions here also
write them the way a scheduled job does.  Every write goes to a path the
caller passes in.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonarch.operators import catalog as cat
from sonarch.operators import ingest
from sonarch.operators import lookups as lk
from sonarch.operators import sampling
from sonarch.operators import search
from sonarch.operators import vectors as vec
from sonarch.plans import catalog_jobs as cj
from sonarch.plans import model_jobs as mj
from sonarch.schemas import ARTIST_STORE, AUDIO_FEATURES, AUDIO_FEATURES_STORE, TRACK_STORE
from sonarch.session import checkpointed
from sonarch.sources import files, lookup, versioned
from sonarch.sources.documents import split_valid
from sonarch.sources.tables import read_artist_store, read_audio_features_store, read_catalog, read_lookups, read_playlist_docs, read_track_store, read_vectors


def _current_store(spark: SparkSession, root: str, fallback: DataFrame, schema) -> DataFrame:
    latest = versioned.read_latest(spark, root, schema)
    return fallback if latest is None else latest


def _upsert_job(spark, root: str, store: DataFrame, incoming: DataFrame, key: str, schema, bad: DataFrame, quarantine: str) -> int:
    result = ingest.upsert(store, incoming, key).select(*schema.fieldNames())
    version = versioned.next_version(spark, root)
    versioned.write_version(result, root, version)
    bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/v={version}")
    return version


def ingest_playlist_tracks_job(spark: SparkSession, data_dir: str, store_root: str, quarantine: str, artist_ids_out: str | None = None) -> int:
    """Upsert playlist tracks into a new version of the tracks table; returns the version.

    The store is the latest version below ``store_root`` (or the landed
    tracks store the first time), so a rerun on the same input writes the
    same rows again.
    """
    docs = ingest.landed_once(read_playlist_docs(spark, data_dir), "snapshot_id")
    _, bad = split_valid(docs)
    store = _current_store(spark, store_root, read_track_store(spark, data_dir), TRACK_STORE)
    version = _upsert_job(spark, store_root, store, ingest.latest_playlist_tracks(docs), "track_id", TRACK_STORE, bad, quarantine)
    if artist_ids_out:
        ids = ingest.playlist_rows(docs).select("artist_id").filter(F.col("artist_id").isNotNull()).distinct()
        ids.write.mode("overwrite").parquet(artist_ids_out)
    return version


def ingest_track_details_job(spark: SparkSession, data_dir: str, store_root: str, quarantine: str) -> int:
    lookups = ingest.landed_once(read_lookups(spark, data_dir), "response_id")
    _, bad = split_valid(lookups)
    store = _current_store(spark, store_root, read_track_store(spark, data_dir), TRACK_STORE)
    return _upsert_job(spark, store_root, store, ingest.latest_lookup_tracks(lookups), "track_id", TRACK_STORE, bad, quarantine)


def ingest_artist_details_job(spark: SparkSession, data_dir: str, store_root: str, quarantine: str) -> int:
    lookups = ingest.landed_once(read_lookups(spark, data_dir), "response_id")
    _, bad = split_valid(lookups)
    store = _current_store(spark, store_root, read_artist_store(spark, data_dir), ARTIST_STORE)
    return _upsert_job(spark, store_root, store, ingest.latest_lookup_artists(lookups), "artist_id", ARTIST_STORE, bad, quarantine)


def _bad_bodies(docs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Bodies of both sources that are not valid JSON, with their source and document id."""
    columns = [F.col("fetched_at"), F.col("body")]
    a = split_valid(docs)[1].select(F.lit("playlist_docs").alias("source"), F.col("snapshot_id").alias("document_id"), *columns)
    b = split_valid(lookups)[1].select(F.lit("lookup_responses").alias("source"), F.col("response_id").alias("document_id"), *columns)
    return a.unionByName(b)


def track_store_merge_job(spark: SparkSession, data_dir: str, store_root: str, quarantine: str) -> int:
    """Upsert tracks of playlists and lookups into a new version of the tracks table; returns the version."""
    docs = ingest.landed_once(read_playlist_docs(spark, data_dir), "snapshot_id")
    lookups = ingest.landed_once(read_lookups(spark, data_dir), "response_id")
    store = _current_store(spark, store_root, read_track_store(spark, data_dir), TRACK_STORE)
    incoming = ingest.merged_track_candidates(docs, lookups)
    return _upsert_job(spark, store_root, store, incoming, "track_id", TRACK_STORE, _bad_bodies(docs, lookups), quarantine)


def artist_store_merge_job(spark: SparkSession, data_dir: str, store_root: str, quarantine: str) -> int:
    """Upsert artists of lookups, playlists and tracks into a new version of the artists table; returns the version."""
    docs = ingest.landed_once(read_playlist_docs(spark, data_dir), "snapshot_id")
    lookups = ingest.landed_once(read_lookups(spark, data_dir), "response_id")
    store = _current_store(spark, store_root, read_artist_store(spark, data_dir), ARTIST_STORE)
    merged = ingest.merged_artists(docs, lookups, store)
    return _upsert_job(spark, store_root, store, merged, "artist_id", ARTIST_STORE, _bad_bodies(docs, lookups), quarantine)


def audio_features_store_job(spark: SparkSession, data_dir: str, store_root: str, quarantine: str) -> int:
    """Upsert looked-up audio features into a new version of their table; returns the version."""
    lookups = ingest.landed_once(read_lookups(spark, data_dir), "response_id")
    store = _current_store(spark, store_root, read_audio_features_store(spark, data_dir), AUDIO_FEATURES_STORE)
    incoming = ingest.latest_audio_features(lookups)
    return _upsert_job(spark, store_root, store, incoming, "track_id", AUDIO_FEATURES_STORE, split_valid(lookups)[1], quarantine)


def autoencoder_embedding_job(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the autoencoder's embedding table by cluster."""
    mj.autoencoder_embedding_build(spark, data_dir).write.mode("overwrite").partitionBy("cluster").parquet(out)


def ingest_audio_features_job(spark: SparkSession, data_dir: str, table_path: str, quarantine: str) -> None:
    """Write the audio features table; a rerun replaces each track's row."""
    lookups = ingest.landed_once(read_lookups(spark, data_dir), "response_id")
    _, bad = split_valid(lookups)
    ingest.latest_audio_features(lookups).write.mode("overwrite").parquet(table_path)
    bad.write.mode("overwrite").parquet(quarantine)


def failed_lookups_job(spark: SparkSession, data_dir: str, failed_path: str, succeeded_path: str) -> None:
    """Write ids that never succeeded to their own table, and keep successful responses."""
    lookups = read_lookups(spark, data_dir)
    lk.failed_ids(lookups).write.mode("overwrite").parquet(failed_path)
    ingest.successful_responses(lookups).write.mode("overwrite").parquet(succeeded_path)


def features_job(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the features table, its CSV export (header, no index) and the quarantined lines."""
    features_path = f"{out}/features"
    cj.prepare_features(spark, data_dir).write.mode("overwrite").parquet(features_path)
    files.write_csv(spark.read.parquet(features_path), f"{out}/features_csv")
    cj.catalog_quarantine(spark, data_dir).write.mode("overwrite").parquet(f"{out}/quarantine")


def first_tracks_csv_job(spark: SparkSession, data_dir: str, path: str) -> None:
    """Export the first track id of each artist as a CSV with a header and no index."""
    files.write_csv(cat.first_track_per_artist(read_catalog(spark, data_dir)).select("track_id"), path)


def catalog_embedding_job(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the embedding table by cluster, its CSV export and the quarantine; report fit quality."""
    clustered = checkpointed(mj.clustered_scores(spark, data_dir)[0])
    mj.stored_embeddings(clustered).write.mode("overwrite").partitionBy("cluster").parquet(f"{out}/embeddings")
    table = spark.read.parquet(f"{out}/embeddings")
    export = table.select(
        "unique_id", "cluster", *[F.get("embedding", i).alias(f"feature_{i}") for i in range(6)], "year_encoded"
    )
    files.write_csv(export, f"{out}/embeddings_csv")
    cj.catalog_quarantine(spark, data_dir).write.mode("overwrite").parquet(f"{out}/quarantine")
    scored = clustered.select(
        F.col("unique_id").alias("vec_id"), "cluster", F.col("scores").alias("embedding"), F.lit(0.0).alias("norm")
    )
    total = vec.cluster_inertia(scored, dim=len(AUDIO_FEATURES)).filter(F.col("cluster").isNull()).first()
    chosen = sampling.sample_per_group(scored.select("vec_id", "cluster"), "vec_id", "cluster", 5000, mj.KMEANS_SEED)
    sil = search.silhouette(scored.join(chosen.select("vec_id"), "vec_id")).first()
    return {"inertia": total["inertia"], "silhouette": sil["silhouette"], "rows": total["n_rows"]}


def vector_table_job(spark: SparkSession, data_dir: str, out: str) -> None:
    """Store valid vectors partitioned by cluster and quarantine the others with a reason."""
    vectors = read_vectors(spark, data_dir)
    vec.vector_table(vectors).write.mode("overwrite").partitionBy("cluster").parquet(f"{out}/vectors")
    vec.invalid_vectors(vectors).write.mode("overwrite").parquet(f"{out}/quarantine")


def cluster_similarity_export_job(spark: SparkSession, csv_path: str, columns: list[str], out_text: str) -> DataFrame:
    """Read ``id, f1..fn, cluster`` text rows (failing on a bad field) and write same-cluster pair cosines.

    Columns are addressed by name, so the cluster may stand anywhere in the
    file.  Each line written is ``id,other_id,cluster_id,cosine_similarity``.
    """
    rows = files.read_numeric_rows(spark, csv_path, columns, id_col="id")
    feats = [c for c in columns if c not in ("id", "cluster")]
    valid = rows.select(
        F.col("id").alias("vec_id"), F.col("cluster").cast("int").alias("cluster"), F.array(*feats).alias("embedding")
    )
    scaled = search.scaled_within_rows(valid.withColumn("norm", F.lit(0.0)))
    pairs = search.cluster_pairs(scaled, dim=len(feats))
    files.write_pair_text(pairs, out_text, ["id", "other_id", "cluster_id", "cosine_similarity"])
    return pairs


def backfill_lookup_job(
    spark: SparkSession,
    data_dir: str,
    fetch,
    out: str,
    endpoint: str = "tracks",
    partitions: int = 8,
    requests_per_second: float | None = None,
    sleep=None,
) -> DataFrame:
    """Look up the catalog tracks the store lacks, land every response, and write the failed ids.

    Responses are written before anything reads them, so a retried task
    downstream never repeats a request; ids that never succeed go to their
    own table for a later run.
    """
    ids = lk.missing_ids(read_catalog(spark, data_dir), read_track_store(spark, data_dir))
    batches = lookup.request_batches(ids)
    responses = lookup.batched_lookup(
        batches, fetch, endpoint, partitions=partitions, requests_per_second=requests_per_second,
        sleep=sleep or time.sleep,
    )
    landed = lookup.land(responses, f"{out}/responses")
    lk.failed_ids(landed).write.mode("overwrite").parquet(f"{out}/failed")
    return landed


def queued_backfill_job(
    spark: SparkSession, queue: DataFrame, send: Callable[[DataFrame, str], DataFrame], track_store: DataFrame, artist_store: DataFrame, out: str
) -> DataFrame:
    """Send queued track lookups, then look up the artists of the tracks found; returns the outcome of every track id.

    ``queue`` holds requests (``batch_no``, ``requested_ids`` and what ``send`` needs besides), and
    ``send(requests, endpoint)`` returns a response row for each attempt.  The artists' round starts from
    the tracks' landed responses, so a run that is interrupted has sent nothing that is not on record.
    Below ``out`` go the responses of both rounds, new versions of both stores, and the ids that failed.
    """
    tracks = lookup.land(send(queue, "tracks"), f"{out}/track_responses")
    found = ingest.latest_lookup_tracks(tracks)
    root = f"{out}/tracks"
    versioned.write_version(ingest.upsert(track_store, found, "track_id"), root, versioned.next_version(spark, root))
    lk.failed_ids(tracks).write.mode("overwrite").parquet(f"{out}/failed")

    ids = found.select("artist_id").filter(F.col("artist_id").isNotNull())
    artists = lookup.land(send(lookup.request_batches(ids, "artist_id"), "artists"), f"{out}/artist_responses")
    root = f"{out}/artists"
    versioned.write_version(ingest.upsert(artist_store, ingest.latest_lookup_artists(artists), "artist_id"), root, versioned.next_version(spark, root))

    track_rows = versioned.read_latest(spark, f"{out}/tracks", TRACK_STORE).select("track_id", "track_name", "track_popularity", "track_release_year", "artist_id")
    artist_rows = versioned.read_latest(spark, f"{out}/artists", ARTIST_STORE).select("artist_id", "artist_name", "artist_popularity", "artist_followers")
    rows = lk.track_outcomes(tracks).join(track_rows, "track_id", "left").join(artist_rows, "artist_id", "left")
    return rows.select("track_id", "outcome", "track_name", "track_popularity", "track_release_year", "artist_id", "artist_name", "artist_popularity", "artist_followers")


def read_embedding_store(spark: SparkSession, path: str, clusters: list[int] | None = None) -> DataFrame:
    """Read the embedding table; a cluster filter prunes whole partitions."""
    df = spark.read.parquet(path)
    return df if clusters is None else df.filter(F.col("cluster").isin(clusters))
