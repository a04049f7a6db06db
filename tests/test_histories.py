"""Popularity periods, artists behind names, drift, cluster profiles and backtests on small rows."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from sonarch.operators.cluster_profiles import cluster_profiles
from sonarch.operators.drift import feature_drift
from sonarch.operators.histories import artist_directory, popularity_history
from sonarch.schemas import AUDIO_FEATURES, LOOKUP_RESPONSES, PLAYLIST_DOCS, TRACK_STORE

DAY = datetime(2024, 1, 1)


def test_equal_popularity_in_a_row_is_one_period(spark):
    days = [DAY + timedelta(days=i) for i in range(5)]
    lookup = lambda i, day, popularity: (i, i, "tracks", 1, ["t"], 200, day, '{"tracks": [null, {"id": "t", "popularity": %s}]}' % popularity)
    responses = [lookup(1, days[2], 38), lookup(1, days[2], 38), lookup(2, days[1], 40), lookup(3, days[3], 40), lookup(4, days[4], "null")]
    # the playlist was fetched together with the third response, which counts first
    playlists = [(9, "p", days[3], '{"tracks": {"items": [{"track": {"id": "t", "popularity": 7}}, {"track": {"id": "u", "popularity": 7}}]}}')]
    store = [("t", None, None, None, 40, None, None, None, days[0]), ("v", None, None, None, None, None, None, None, days[0])]
    found = popularity_history(spark.createDataFrame(playlists, PLAYLIST_DOCS), spark.createDataFrame(responses, LOOKUP_RESPONSES), spark.createDataFrame(store, TRACK_STORE))
    assert {tuple(r) for r in found.collect()} == {
        ("t", 40, days[0], days[2], 2), ("t", 38, days[2], days[3], 1), ("t", 40, days[3], None, 1), ("u", 7, days[3], None, 1)}


def test_most_tracks_decide_the_artist(spark):
    catalog = spark.createDataFrame([(1, "N", "t1"), (2, "N", "t2"), (3, "N", "t3"), (4, "N", "t4"), (5, "N", "t4"), (7, "n", "t6"), (6, "n", "t5"), (8, None, "t1"), (9, "M", "t9")],
                                    "src_order long, artist_name string, track_id string")
    links = spark.createDataFrame([("t1", "a"), ("t2", "b"), ("t3", "b"), ("t9", "d"), ("t9", "c"), ("t8", "a")], "track_id string, artist_id string")
    artists = spark.createDataFrame([("b", 5, 100, "url")], "artist_id string, artist_popularity int, artist_followers long, artist_url string")
    assert {tuple(r) for r in artist_directory(catalog, links, artists).collect()} == {
        ("N", 4, 3, "b", 5, 100, "url", None), ("n", 2, 0, None, None, None, None, "t5"), ("M", 1, 1, "c", None, None, None, None)}


def test_drift_is_the_greatest_distance_of_the_distributions(spark):
    rows = lambda *values: spark.createDataFrame([v for v in values], "a double, b double, c int")
    old = rows((1.0, 1.0, None), (2.0, 1.0, None), (3.0, float("nan"), None), (4.0, float("inf"), None))
    new = rows((3.0, 1.0, 1), (4.0, 1.0, 1), (5.0, None, 1), (6.0, None, 1))
    found = {r.feature: tuple(r)[1:] for r in feature_drift(old, new, ["a", "b", "c"]).collect()}
    assert found == {"a": (4, 4, 0.5, 0.5), "b": (2, 2, 0.0, 0.0), "c": (0, 4, None, None)}
    assert [tuple(r)[1:] for r in feature_drift(old.limit(0), new.limit(0), ["a"]).collect()] == [(0, 0, None, None)]


def test_clusters_differ_from_the_average(spark):
    vectors = spark.createDataFrame([(i, f"t{i}", i % 2, [float(i)] + [0.0] * 6) for i in range(8)], "vec_id long, track_id string, cluster int, embedding array<float>")
    flat = {c: F.lit(1.0) for c in AUDIO_FEATURES} | {"energy": (F.col("i") % 2).cast("double"), "tempo": F.when(F.col("i") % 2 == 0, F.lit(float("nan")))}
    lines = spark.range(7).toDF("i").select(F.concat(F.lit("t"), "i").alias("track_id"), F.when(F.col("i") % 2 == 0, F.when(F.col("i") < 3, "pop").otherwise("folk")).alias("genre"),
                                           *[x.alias(c) for c, x in flat.items()])
    even, odd = sorted(cluster_profiles(vectors, lines, 3).collect(), key=lambda r: r.cluster)
    assert (even.n_vectors, even.top_genres, even.typical_tracks) == (4, ["folk", "pop"], ["t2", "t4", "t0"])
    assert (odd.n_vectors, odd.top_genres, odd.typical_tracks) == (4, [], ["t3", "t5", "t1"])
    spread = np.std([0, 1, 0, 1, 0, 1, 0])
    assert (even.energy, odd.energy) == pytest.approx((-3 / 7 / spread, 4 / 7 / spread), abs=1e-6)
    assert (even.tempo, odd.tempo, even.key) == (None, None, 0.0)
