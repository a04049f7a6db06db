"""Jobs over landed documents: flattening, upserts, lookup bookkeeping and chart movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonarch.operators import charts
from sonarch.operators import ingest
from sonarch.operators import histories
from sonarch.operators import lookups as lk
from sonarch.schemas import ARTIST_COLUMNS, AUDIO_FEATURES, TRACK_COLUMNS
from sonarch.sources.documents import quarantine_report
from sonarch.sources.tables import (
    read_artist_store,
    read_audio_features_store,
    read_catalog,
    read_chart_store,
    read_lookups,
    read_playlist_docs,
    read_track_store,
)


def flatten_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per track item of every valid playlist document, with its chart rank."""
    rows = ingest.playlist_rows(read_playlist_docs(spark, data_dir))
    return rows.select("snapshot_id", "playlist_id", "track_rank", *TRACK_COLUMNS)


def flatten_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat track rows with a preview from successful track lookups."""
    rows = ingest.track_rows(read_lookups(spark, data_dir))
    return rows.select("response_id", "position", *TRACK_COLUMNS)


def flatten_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat artist rows from successful artist lookups."""
    rows = ingest.artist_rows(read_lookups(spark, data_dir))
    return rows.select("response_id", "position", *ARTIST_COLUMNS)


def flatten_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of 13 audio features per entry of successful audio-feature lookups."""
    rows = ingest.audio_feature_rows(read_lookups(spark, data_dir))
    return rows.select("response_id", "position", "track_id", *AUDIO_FEATURES)


def primary_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listed artist of every non-null track in successful track lookups."""
    return ingest.primary_artist_rows(read_lookups(spark, data_dir))


def artist_ids_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct first-artist ids from playlist tracks and track lookups."""
    a = ingest.playlist_rows(read_playlist_docs(spark, data_dir)).select("artist_id")
    b = ingest.track_rows(read_lookups(spark, data_dir)).select("artist_id")
    return a.unionByName(b).filter(F.col("artist_id").isNotNull()).distinct()


def ingest_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks store after upserting every playlist document's tracks (latest fetch wins)."""
    incoming = ingest.latest_playlist_tracks(read_playlist_docs(spark, data_dir))
    return ingest.upsert(read_track_store(spark, data_dir), incoming, "track_id")


def ingest_track_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks store after upserting track lookups with a preview (latest response wins)."""
    incoming = ingest.latest_lookup_tracks(read_lookups(spark, data_dir))
    return ingest.upsert(read_track_store(spark, data_dir), incoming, "track_id")


def ingest_artist_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists store after upserting artist lookups (latest response wins)."""
    incoming = ingest.latest_lookup_artists(read_lookups(spark, data_dir))
    return ingest.upsert(read_artist_store(spark, data_dir), incoming, "artist_id")


def ingest_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio features per track from the latest successful response."""
    return ingest.latest_audio_features(read_lookups(spark, data_dir))


def track_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks store after one upsert from playlist documents and track lookups together."""
    incoming = ingest.merged_track_candidates(read_playlist_docs(spark, data_dir), read_lookups(spark, data_dir))
    return ingest.upsert(read_track_store(spark, data_dir), incoming, "track_id")


def artist_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists store after one upsert from artist lookups and the first artists of tracks."""
    docs, lookups = read_playlist_docs(spark, data_dir), read_lookups(spark, data_dir)
    return ingest.merged_artists(docs, lookups, read_artist_store(spark, data_dir))


def audio_features_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio features store after upserting the latest looked-up features, each row as a whole."""
    return ingest.upsert(read_audio_features_store(spark, data_dir), ingest_audio_features(spark, data_dir), "track_id")


def upsert_payload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON upsert payload per track lookup response with rows."""
    return ingest.payload_batches(ingest.track_rows(read_lookups(spark, data_dir)))


def missing_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tracks the tracks store lacks."""
    return lk.missing_ids(read_catalog(spark, data_dir), read_track_store(spark, data_dir))


def lookup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing track ids cut into lookup batches of at most 50."""
    return lk.batches_of(missing_track_ids(spark, data_dir))


def lookup_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, final status and success of each batched lookup request."""
    return lk.attempt_outcomes(read_lookups(spark, data_dir))


def failed_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose lookups never succeeded."""
    return lk.failed_ids(read_lookups(spark, data_dir))


def unknown_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ids a successful response answered with null."""
    return lk.unknown_ids(read_lookups(spark, data_dir))


def unparseable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed documents whose body is not valid JSON."""
    a = quarantine_report(read_playlist_docs(spark, data_dir), "playlist_docs", "snapshot_id")
    b = quarantine_report(read_lookups(spark, data_dir), "lookup_responses", "response_id")
    return a.unionByName(b)


def stored_chart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of each stored chart."""
    return charts.stored_chart_items(read_chart_store(spark, data_dir))


def chart_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each playlist's first fetched chart against its stored chart."""
    return charts.first_snapshot_diffs(read_playlist_docs(spark, data_dir), read_chart_store(spark, data_dir))


def chart_diff_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot against the one landed before it (rank-number labels)."""
    return charts.all_snapshot_diffs(read_playlist_docs(spark, data_dir), read_chart_store(spark, data_dir))


def chart_diff_chart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot against the one before it, with chart-style labels."""
    return charts.all_snapshot_diffs(
        read_playlist_docs(spark, data_dir), read_chart_store(spark, data_dir), labels="chart"
    )


def chart_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks entering each snapshot's chart."""
    return charts.new_entries(read_playlist_docs(spark, data_dir), read_chart_store(spark, data_dir))


def chart_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-snapshot counts of chart movement."""
    return charts.status_counts(read_playlist_docs(spark, data_dir), read_chart_store(spark, data_dir))


def chart_track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks and movement labels of every playlist's tracks across all snapshots."""
    return charts.track_history(read_playlist_docs(spark, data_dir), read_chart_store(spark, data_dir))


def latest_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart each playlist holds after all snapshots."""
    return charts.latest_charts(read_playlist_docs(spark, data_dir), read_chart_store(spark, data_dir))


def trending_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest chart of every playlist with track and artist details."""
    chart = latest_charts(spark, data_dir)
    return charts.with_details(chart, read_track_store(spark, data_dir), read_artist_store(spark, data_dir))


def track_popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods over which each track's popularity stayed the same, over the store and all fetches."""
    docs, lookups = read_playlist_docs(spark, data_dir), read_lookups(spark, data_dir)
    return histories.popularity_history(docs, lookups, read_track_store(spark, data_dir))


def catalog_artist_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist id behind every artist name of the catalog, with details, or a track to look up."""
    docs, lookups = read_playlist_docs(spark, data_dir), read_lookups(spark, data_dir)
    links = histories.track_artist_links(docs, lookups, read_track_store(spark, data_dir))
    return histories.artist_directory(read_catalog(spark, data_dir), links, artist_store_merge(spark, data_dir))
