"""Readers for the landed tables, always with a declared schema.

A declared schema keeps reads stable when files evolve and lets Catalyst
push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonarch.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet``."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_tracks")


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_vectors")


def read_playlist_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "playlist_docs")


def read_chart_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_store")


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_responses")


def read_track_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_store")


def read_artist_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artist_store")


def read_lookup_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_queue")


def read_service_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_records")


def read_audio_features_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audio_features_store")
