"""Artists merged from three sources, chart histories, feature cosines and write jobs.  All rows are made up for the tests."""

import datetime as dt
import json

import pytest

from sonarch.operators import catalog, charts, embedding, ingest, search
from sonarch.plans import runs
from sonarch.schemas import ARTIST_STORE, CHART_STORE, LOOKUP_RESPONSES, PLAYLIST_DOCS
from sonarch.sources import versioned


def day(n):
    return dt.datetime(2024, 1, n)


def playlist_doc(spark, rows):
    """Rows of (snapshot_id, day, [(track_id, artist_id, artist_name)])."""
    def body(tracks):
        items = [{"track": {"id": t, "artists": [{"id": a, "name": n}]}} for t, a, n in tracks]
        return json.dumps({"tracks": {"items": items}})

    values = {"playlist_id": lambda r: "p", "snapshot_id": lambda r: r[0], "fetched_at": lambda r: day(r[1]), "body": lambda r: body(r[2])}
    data = [tuple(values[f.name](r) if f.name in values else None for f in PLAYLIST_DOCS) for r in rows]
    return spark.createDataFrame(data, PLAYLIST_DOCS)


def lookups(spark, rows):
    """Rows of (response_id, day, endpoint, body)."""
    values = {
        "response_id": lambda r: r[0], "fetched_at": lambda r: day(r[1]), "endpoint": lambda r: r[2],
        "body": lambda r: json.dumps(r[3]), "status": lambda r: 200,
    }
    data = [tuple(values[f.name](r) if f.name in values else None for f in LOOKUP_RESPONSES) for r in rows]
    return spark.createDataFrame(data, LOOKUP_RESPONSES)


def test_artists_take_the_latest_name_and_the_looked_up_details(spark):
    store = spark.createDataFrame(
        [("a", "old a", 1, "u", 2, "l", day(1)), ("b", "old b", 3, None, 4, None, day(1)), ("z", None, 5, None, None, None, day(9))],
        ARTIST_STORE,
    )
    docs = playlist_doc(spark, [(1, 5, [("t1", "a", "newest a"), ("t2", "b", "listed b"), ("t3", None, "nobody")])])
    found = lookups(spark, [
        (1, 3, "artists", {"artists": [{"id": "a", "name": "looked a", "popularity": 50}, None]}),
        (2, 5, "tracks", {"tracks": [{"id": "t", "artists": [{"id": "b", "name": "track b"}]}, {"id": "u", "artists": [{"id": "c", "name": "c"}]}]}),
    ])
    once = ingest.merged_artists(docs, found, store)
    got = {r.artist_id: tuple(r)[1:] for r in once.collect()}
    assert got == {
        "a": ("newest a", 50, None, None, None, day(5)),
        "b": ("track b", 3, None, 4, None, day(5)),
        "c": ("c", None, None, None, None, day(5)),
        "z": (None, 5, None, None, None, day(9)),
    }
    assert {r.artist_id: tuple(r)[1:] for r in ingest.merged_artists(docs, found, once).collect()} == got


def test_history_of_a_track_that_leaves_and_returns(spark):
    fill = [(f"f{i}", None, None) for i in range(6)]
    at = lambda rank: fill[: rank - 1] + [("t", None, None)] + fill[rank - 1:]
    docs = playlist_doc(spark, [(1, 1, at(3)), (2, 2, at(1)), (3, 3, fill), (4, 4, fill), (5, 5, at(7) + at(7))])
    row = charts.track_history(docs, spark.createDataFrame([], CHART_STORE)).where("track_id = 't'").first()
    assert row.snapshot_ids == [1, 2, 3, 5] and row.fetched_ats == [day(1), day(2), day(3), day(5)]
    assert row.ranks == [3, 1, None, 7] and row.labels == ["still", "down", "new", "new"]


def test_feature_cosine_counts_equal_genres(spark):
    features = spark.createDataFrame(
        [(0, 1.0, "pop", 1.0, 0.0), (1, 0.0, "pop", 0.0, 1.0), (2, 0.0, None, 0.0, 0.0)],
        "unique_id bigint, popularity double, genre string, x double, y double",
    )
    pairs = spark.createDataFrame([(1, 0, 1), (2, 0, 2), (3, 0, 9), (4, 0, 1)], "position bigint, id_a bigint, id_b bigint")
    got = search.feature_pair_cosine(features, pairs, ["x", "y"]).orderBy("position").collect()
    assert [r.audio_cosine for r in got] == [0.0, 0.0, None, 0.0]
    assert [r.full_cosine for r in got] == [pytest.approx(1 / 6 ** 0.5), 0.0, None, pytest.approx(1 / 6 ** 0.5)]


def test_quartiles_with_one_value_in_most_rows(spark):
    df = spark.createDataFrame([(4, float(i)) for i in range(97)] + [(1, None), (9, None)], "a int, b double")
    got = catalog.exact_quantiles(df, ["a", "b"], [0.0, 0.25, 0.5, 1.0])
    assert got == {"a": [1.0, 4.0, 4.0, 9.0], "b": [0.0, 24.0, 48.0, 96.0]}


def test_kmeans_fills_every_cluster(spark):
    rows = [([float(i // 10), 0.0],) for i in range(60)]
    df = spark.createDataFrame(rows, "v array<double>")
    centers = embedding.fit_kmeans(df, "v", 6, 44)
    assert embedding.assign_clusters(df, "v", centers).select("cluster").distinct().count() == 6


@pytest.mark.parametrize("job", [runs.track_store_merge_job, runs.artist_store_merge_job, runs.audio_features_store_job])
def test_store_jobs_can_run_again(spark, sf001, tmp_path, job):
    versions = [job(spark, sf001, f"{tmp_path}/store", f"{tmp_path}/bad") for _ in range(2)]
    first, again = (spark.read.parquet(versioned.version_path(f"{tmp_path}/store", v)) for v in versions)
    assert first.count() > 0 and first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_quartiles_of_widely_spread_values(spark):
    values = [1e-320, 5e-324, 0.0, 1.7e308, -1.7e308, float("inf"), float("inf"), float("-inf"), 3.5, 3.5, 3.5, 3.5000000000000004, float("nan")]
    df = spark.createDataFrame([(v, None) for v in values] + [(None, None)], "a double, b double")
    got = catalog.exact_quantiles(df, ["a", "b"], [i / 12 for i in range(12)], cells=8)
    assert got == {"a": sorted(values[:-1]), "b": [None] * 12}
