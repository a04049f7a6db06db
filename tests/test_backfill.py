"""Queued lookups against small services made up for the tests."""

import json

from sonarch.plans.runs import queued_backfill_job
from sonarch.schemas import ARTIST_STORE, TRACK_STORE
from sonarch.sources.lookup import batched_lookup
from sonarch.sources.recorded import RecordedService


def _track(key, artist, preview="http://p"):
    album = {"images": [], "release_date": "1999-05", "release_date_precision": "month"}
    return json.dumps({"id": key, "name": key.upper(), "popularity": 7, "preview_url": preview, "external_urls": {}, "artists": [{"id": artist, "name": "x"}], "album": album})


def test_outcomes_and_both_stores(spark, tmp_dir):
    queue = spark.createDataFrame([
        (1, ["a", "b", None, "a"], [401]), (2, ["c", "none"], [429, 500]), (3, ["lost", "b"], [500, 500, 500]), (4, ["quiet", "old", "broken"], []), (5, [], None),
    ], "batch_no long, requested_ids array<string>, failures array<int>")
    artist = json.dumps({"id": "A", "name": "Ann", "popularity": 3, "followers": {"total": 9}, "images": [], "external_urls": {}})
    records = spark.createDataFrame([
        ("a", "track", _track("a", "A")), ("b", "track", _track("b", "B")), ("c", "track", _track("c", "A")), ("lost", "track", _track("lost", "A")),
        ("quiet", "track", _track("quiet", "A", None)), ("broken", "track", '{"id": '), ("none", "artist", artist), ("A", "artist", artist),
    ], "record_id string, kind string, body string")
    tracks = spark.createDataFrame([("old", "Old", None, None, 1, None, 1950, "B", None)], TRACK_STORE)
    artists = spark.createDataFrame([("B", "Bob", 5, None, 50, None, None)], ARTIST_STORE)
    rows = queued_backfill_job(spark, queue, RecordedService(records).send, tracks, artists, tmp_dir).collect()
    assert {tuple(r) for r in rows} == {
        ("a", "stored", "A", 7, 1999, "A", "Ann", 3, 9), ("b", "stored", "B", 7, 1999, "B", "Bob", 5, 50), ("c", "stored", "C", 7, 1999, "A", "Ann", 3, 9),
        ("none", "unknown", *[None] * 7), ("broken", "unknown", *[None] * 7), ("lost", "failed", *[None] * 7), ("quiet", "no_preview", *[None] * 7),
        ("old", "unknown", "Old", 1, 1950, "B", "Bob", 5, 50),
    }
    assert {r.track_id for r in spark.read.parquet(f"{tmp_dir}/tracks/v=0").collect()} == {"a", "b", "c", "old"}
    assert {r.artist_id: r.artist_name for r in spark.read.parquet(f"{tmp_dir}/artists/v=0").collect()} == {"A": "Ann", "B": "Bob"}
    assert [r.id for r in spark.read.parquet(f"{tmp_dir}/failed").collect()] == ["lost"]
    sent = spark.read.parquet(f"{tmp_dir}/track_responses").groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in sent} == {1: 2, 2: 3, 3: 3, 4: 1, 5: 1}


def test_token_is_renewed_and_a_busy_service_gets_time(spark):
    steps = []

    def fetch(ids, attempt, failures):
        steps.append(attempt)
        return (int(failures[attempt - 1]), None) if attempt <= len(failures) else (200, json.dumps(steps))

    requests = spark.createDataFrame([(1, ["a"], [401, 429])], "batch_no long, requested_ids array<string>, failures array<int>")
    rows = batched_lookup(requests, fetch, "tracks", partitions=1, on_unauthorized=lambda: steps.append("renewed"), sleep=lambda s: steps.append(s), context=("failures",))
    assert [r.body for r in rows.collect() if r.status == 200] == ['[1, "renewed", 2, 60.0, 3]']
