"""Streaming jobs equal their batch results, also across a restart with more landed files."""

import os
from datetime import datetime

import compare
from pyspark.sql import functions as F
from sonarch.plans import sql_statement
from sonarch.schemas import PLAYLIST_DOCS
from sonarch.sources.tables import read_artist_store, read_lookups
from sonarch.streaming import jobs
from sonarch.streaming.last_lists import with_list_before


def _land(df, folder, key, parts):
    """Write ``df`` as ``parts`` files in key order, the way landings arrive."""
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        chunk = df.filter((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        path = os.path.join(folder, f"part-{i:03d}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, src_paths, landing, upto):
    import shutil

    os.makedirs(landing, exist_ok=True)
    for p in src_paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(landing, os.path.basename(p) + ".parquet")
                if not os.path.exists(target):
                    shutil.copy(os.path.join(p, f), target)


def test_artist_lookup_upsert_late_landing_does_not_overwrite(spark, sf001, tmp_dir):
    lookups = read_lookups(spark, sf001)
    # Land the newest responses first, then the older ones.
    order = lookups.withColumn("_neg", -F.col("response_id"))
    parts = _land(order, os.path.join(tmp_dir, "parts"), "_neg", 3)
    landing, out = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "out")
    os.makedirs(landing, exist_ok=True)
    _stage(spark, parts, landing, 3)
    src = spark.read.parquet(landing).drop("_neg")
    clean = os.path.join(tmp_dir, "clean")
    src.write.parquet(clean)
    jobs.run_artist_lookup_upsert(spark, clean, read_artist_store(spark, sf001), out, os.path.join(out, "_ck"), max_files=1)
    got = jobs.read_store(spark, out, jobs.ARTIST_STORE, jobs.ARTIST_VERSION)
    compare.assert_same(got, compare.duck(sf001), sql_statement("artist_lookup_stream_upsert"))


def test_state_of_the_chart_refresh_is_one_list_per_playlist(spark, tmp_dir):
    chart = lambda *ids: '{"tracks": {"items": [%s]}}' % ", ".join('{"track": %s}' % ('{"id": "%s"}' % i if i else "null") for i in ids)
    days = [datetime(2024, 1, d) for d in range(1, 10)]
    landings = [
        [(1, "p", days[0], chart("a", "b")), (2, "p", days[1], chart("b", None, "c")), (3, "q", days[2], chart())],
        [(2, "p", days[1], chart("b", None, "c")), (5, "p", days[4], "{"), (4, "p", days[3], chart("c", "d"))],
        [(1, "p", days[0], chart("a", "b"))],  # an old snapshot lands again
    ]
    pairs = []
    for part, rows in enumerate(landings):
        spark.createDataFrame(rows, PLAYLIST_DOCS).coalesce(1).write.mode("append").parquet(os.path.join(tmp_dir, "in"))
        stream = with_list_before(spark.readStream.schema(PLAYLIST_DOCS).parquet(os.path.join(tmp_dir, "in")))
        query = stream.writeStream.foreachBatch(lambda df, _: pairs.extend(map(tuple, df.collect()))).option(
            "checkpointLocation", os.path.join(tmp_dir, "ck")).trigger(availableNow=True).start()
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert sorted(pairs) == [
        ("p", 1, ["a", "b"], [1, 2], True, [], []), ("p", 2, ["b", "c"], [1, 3], False, ["a", "b"], [1, 2]),
        ("p", 4, ["c", "d"], [1, 2], False, ["b", "c"], [1, 3]), ("q", 3, [], [], True, [], [])]
