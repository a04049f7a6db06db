"""What travels between tasks: small columns instead of documents, and each table read once."""

import re

import pytest

from sonarch.operators import charts, ingest
from sonarch.plans import ingest_jobs as ij


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [
    ij.flatten_playlist, ij.flatten_tracks, ij.flatten_artists, ij.flatten_audio_features, ij.primary_artists,
    ij.artist_ids_to_fetch, ij.lookup_attempt_outcomes, ij.failed_lookup_ids, ij.unknown_lookup_ids, ij.chart_diff,
])
def test_bodies_are_not_shuffled(spark, sf0001, job):
    shuffled = [line for line in _plan(job(spark, sf0001)).splitlines() if "Aggregate" in line]
    assert shuffled and not [line for line in shuffled if re.search(r"\bbody#", line)]


def test_an_upsert_reads_each_table_once(spark, sf0001):
    assert _plan(ij.ingest_track_details(spark, sf0001)).count("Relation [") == 2


def test_upsert_keeps_incoming_rows_and_the_rest_of_the_store(spark):
    store = spark.createDataFrame([("a", 1), ("b", None), (None, 3)], "id string, n int")
    incoming = spark.createDataFrame([(None, "a"), (5, "c")], "n int, id string")
    rows = sorted(map(tuple, ingest.upsert(store, incoming, "id").collect()), key=str)
    assert rows == sorted([("a", None), ("b", None), (None, 3), ("c", 5)], key=str)


def test_previous_snapshots_cross_partitions(spark):
    """One playlist holds most snapshots, so its order runs through several partitions."""
    rows = [("hot" if k % 5 else None if k % 2 else "p", k) for k in range(300)]
    found = charts.with_previous(spark.createDataFrame(rows, "playlist_id string, snapshot_id long").repartition(5))
    assert not re.search(r"Window .*playlist_id", _plan(found))
    last, expected = {}, {}
    for playlist, k in rows:
        expected[k] = last.get(playlist)
        last[playlist] = k
    assert {r.snapshot_id: r.prev_snapshot_id for r in found.collect()} == expected
