"""Odd documents: text around a JSON value, and snapshots without tracks."""

import datetime as dt
import json
import os

import pytest

from sonarch.functions import is_valid_json
from sonarch.operators import charts
from sonarch.schemas import TABLE_SCHEMAS, TRACK_STORE
from sonarch.streaming import jobs


@pytest.mark.parametrize("body, valid", [
    ('{"a":1}', True), ('{"a":1} trailing', False), ('{"a":1}}', False), ('{"a":1}{"b":2}', False), ('{"a":1,"a":2}', True), ('{"a":1', False),
    ('{"a":1},"c":2', False), ("{'a':1}", False), ('{"a":NaN}', False), ("", False), (None, False), (' [1,{"x":"é"}] ', True),
])
def test_json_validity(spark, body, valid):
    assert spark.createDataFrame([(body,)], "body string").select(is_valid_json("body")).first()[0] is valid


def _fetch(number, tracks, tail=""):
    items = [{"added_at": None, "track": {"id": t, "name": t, "artists": [{"id": "x", "name": "x"}], "popularity": 1}} for t in tracks]
    body = json.dumps({"id": "p", "name": "p", "tracks": {"items": items}}) + tail
    return {"snapshot_id": number, "playlist_id": "p", "fetched_at": dt.datetime(2024, 1, number), "body": body}


def test_chart_stream_after_an_empty_snapshot(spark, tmp_dir):
    # made-up fetches: the second has no tracks and ends a batch, the third is damaged
    fetches = [_fetch(1, ["b", "a"]), _fetch(2, []), _fetch(3, ["q"], " cut"), _fetch(4, ["a", "b"])]
    order = TABLE_SCHEMAS["playlist_docs"].fieldNames()
    docs = spark.createDataFrame([tuple(f[c] for c in order) for f in fetches], TABLE_SCHEMAS["playlist_docs"])
    stored = {"playlist_id": "p", "saved_at": dt.datetime(2023, 1, 1),
              "body": json.dumps({"items": [{"track_id": t, "track_rank": k, "status": "new"} for k, t in enumerate(["z", "a"], 1)]})}
    store = spark.createDataFrame([tuple(stored[c] for c in TABLE_SCHEMAS["chart_store"].fieldNames())], TABLE_SCHEMAS["chart_store"])
    landing, out = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "out")
    tracks = spark.createDataFrame([], TRACK_STORE)
    for low in (1, 3):
        docs.where(f"snapshot_id between {low} and {low + 1}").coalesce(1).write.mode("append").parquet(landing)
        jobs.run_chart_refresh(spark, landing, store, tracks, out, os.path.join(out, "_ck"))
    columns = ["playlist_id", "track_id", "track_rank", "status"]
    expected = charts.latest_charts(docs, store).select(*columns).collect()
    assert sorted(jobs.read_chart(spark, out).select(*columns).collect(), key=str) == sorted(expected, key=str) and len(expected) == 2
