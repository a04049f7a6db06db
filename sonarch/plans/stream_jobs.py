"""Streaming jobs run to completion over a landed table, returning their final table.

Each run gets a fresh folder below the session's work folder for its
checkpoint and output, so a repeated run starts from a clean state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonarch.schemas import ARTIST_STORE, TRACK_STORE
from sonarch.session import run_dir
from sonarch.sources.tables import read_artist_store, read_chart_store, read_track_store, table_path
from sonarch.streaming import jobs


def _source(data_dir: str, name: str) -> str:
    # A glob keeps the file source usable on a single landed file as well as a folder.
    return table_path(data_dir, name) + "*"


def playlist_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat chart rows of every landed playlist document, built as a stream."""
    out = run_dir(spark, "playlist-rows")
    jobs.run_playlist_rows(spark, _source(data_dir, "playlist_docs"), out, f"{out}/_checkpoint")
    return jobs.read_playlist_rows(spark, out)


def chart_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored chart per playlist after streaming every landed snapshot."""
    out = run_dir(spark, "chart-refresh")
    jobs.run_chart_refresh(
        spark, _source(data_dir, "playlist_docs"), read_chart_store(spark, data_dir),
        read_track_store(spark, data_dir), out, f"{out}/_checkpoint",
    )
    return jobs.read_chart(spark, out)


def track_lookup_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracks store after streaming every landed track lookup."""
    out = run_dir(spark, "track-lookups")
    jobs.run_track_lookup_upsert(spark, _source(data_dir, "lookup_responses"), read_track_store(spark, data_dir), out, f"{out}/_checkpoint")
    return jobs.read_store(spark, out, TRACK_STORE, jobs.TRACK_VERSION)


def artist_lookup_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artists store after streaming every landed artist lookup."""
    out = run_dir(spark, "artist-lookups")
    jobs.run_artist_lookup_upsert(spark, _source(data_dir, "lookup_responses"), read_artist_store(spark, data_dir), out, f"{out}/_checkpoint")
    return jobs.read_store(spark, out, ARTIST_STORE, jobs.ARTIST_VERSION)
