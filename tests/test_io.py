"""Sources and sinks round-trip through fresh folders; jobs rerun without change."""

import json
import os

import pytest

from sonarch.operators import lookups as lk
from sonarch.plans import runs
from sonarch.schemas import CATALOG
from sonarch.sources import files, lookup, versioned


def test_catalog_csv_round_trip(spark, tmp_dir):
    # Made-up catalog lines: a quoted comma, a doubled quote, non-ASCII text, an empty last field.
    rows = [
        (0, 'Beyoncé, "Queen"', "Mañana, Tonight", "id0", 1, 2001, "pop", 0.1, 0.2, 1, -5.0, 0, 0.1, 0.1, 0.0, 0.1, 0.5, 120.0, 4, None),
        (1, "Sigur Rós", "Ágætis byrjun", "id1", 2, 1999, None, 0.3, 0.4, 2, -6.0, 1, 0.2, 0.2, 0.1, 0.2, 0.6, 90.0, 3, 200000),
    ]
    df = spark.createDataFrame(rows, CATALOG)
    path = os.path.join(tmp_dir, "catalog_csv")
    files.write_csv(df, path)
    back = files.read_catalog_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_numeric_rows_fail_on_bad_field(spark, tmp_dir):
    path = os.path.join(tmp_dir, "rows.csv")
    with open(path, "w") as f:
        f.write("id,f1,f2,cluster\n1,0.5,0.25,2\n2,oops,0.1,2\n")
    df = files.read_numeric_rows(spark, path, ["id", "f1", "f2", "cluster"])
    with pytest.raises(Exception, match="(?s)oops|Malformed|NumberFormat"):
        df.collect()


def test_cluster_similarity_export_writes_lines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "sim.csv")
    with open(path, "w") as f:
        f.write("id,cluster,f1,f2,f3\n1,0,2,4,6\n2,0,3,3,3\n3,1,1,0,0\n")
    out = os.path.join(tmp_dir, "pairs")
    runs.cluster_similarity_export_job(spark, path, ["id", "cluster", "f1", "f2", "f3"], out)
    lines = sorted(r.value.split(",") for r in spark.read.text(out).collect())
    got = [(int(a), int(b), int(c), round(float(d), 9)) for a, b, c, d in lines]
    assert got == [(1, 1, 0, 1.0), (1, 2, 0, 0.0), (2, 1, 0, 0.0), (2, 2, 0, 0.0), (3, 3, 1, 1.0)]


def test_versioned_table_replay(spark, tmp_dir):
    root = os.path.join(tmp_dir, "t")
    a = spark.createDataFrame([(1,)], "x int")
    versioned.write_version(a, root, 0)
    versioned.write_version(spark.createDataFrame([(2,)], "x int"), root, 1)
    versioned.write_version(spark.createDataFrame([(3,)], "x int"), root, 1)
    assert versioned.list_versions(spark, root) == [0, 1]
    assert versioned.read_latest(spark, root).collect()[0].x == 3
    assert versioned.read_latest(spark, root, before=1).collect()[0].x == 1


def test_ingest_job_rerun_leaves_table_unchanged(spark, sf001, tmp_dir):
    root, q = os.path.join(tmp_dir, "tracks"), os.path.join(tmp_dir, "quarantine")
    v1 = runs.ingest_track_details_job(spark, sf001, root, q)
    first = sorted(spark.read.parquet(versioned.version_path(root, v1)).collect())
    v2 = runs.ingest_track_details_job(spark, sf001, root, q)
    second = sorted(spark.read.parquet(versioned.version_path(root, v2)).collect())
    assert v2 == v1 + 1 and first == second


def _ids(spark, n):
    return spark.createDataFrame([(f"id{i:04d}",) for i in range(n)], "track_id string")


def test_batches_of_fifty(spark):
    batches = lookup.request_batches(_ids(spark, 120))
    sizes = sorted(len(r.requested_ids) for r in batches.collect())
    assert sizes == [20, 50, 50]


class FlakyService:
    """A made-up service: answers 429 on the first call of each batch, then 200."""

    def __init__(self, always_fail=False):
        self.always_fail = always_fail
        self.seen = set()

    def __call__(self, ids):
        key = ids[0]
        if self.always_fail or key not in self.seen:
            self.seen.add(key)
            return 429, None
        return 200, json.dumps({"tracks": [None for _ in ids]})


def test_retries_until_success(spark, tmp_dir):
    batches = lookup.request_batches(_ids(spark, 60))
    out = lookup.batched_lookup(batches, FlakyService(), "tracks", partitions=2, sleep=lambda s: None)
    landed = lookup.land(out, os.path.join(tmp_dir, "landed"))
    per_req = {r.request_id: r.attempts for r in lk.attempt_outcomes(landed).collect()}
    assert sorted(per_req.values()) == [2, 2]
    assert lk.failed_ids(landed).count() == 0


def test_ids_that_never_succeed_go_to_the_failed_table(spark, tmp_dir):
    batches = lookup.request_batches(_ids(spark, 10))
    out = lookup.batched_lookup(batches, FlakyService(always_fail=True), "tracks", partitions=1, sleep=lambda s: None)
    landed = lookup.land(out, os.path.join(tmp_dir, "landed"))
    failed = lk.failed_ids(landed).collect()
    assert len(failed) == 10 and {r.last_status for r in failed} == {429} and {r.failed_requests for r in failed} == {1}
    assert landed.count() == 3


def test_vector_table_job_partitions_by_cluster(spark, sf001, tmp_dir):
    runs.vector_table_job(spark, sf001, tmp_dir)
    assert any(d.startswith("cluster=") for d in os.listdir(os.path.join(tmp_dir, "vectors")))
    reasons = {r.reason for r in spark.read.parquet(os.path.join(tmp_dir, "quarantine")).collect()}
    assert reasons <= {"null", "length", "not finite"}


class UnknownService:
    """A made-up service that knows no id: every answer is 200 with null entries."""

    def __call__(self, ids):
        return 200, json.dumps({"tracks": [None for _ in ids]})


def test_backfill_lands_responses_and_failed_table(spark, sf0001, tmp_dir):
    landed = runs.backfill_lookup_job(spark, sf0001, UnknownService(), tmp_dir, partitions=2, sleep=lambda s: None)
    missing = lk.missing_ids(spark.read.parquet(os.path.join(sf0001, "catalog_tracks.parquet")),
                             spark.read.parquet(os.path.join(sf0001, "track_store.parquet"))).count()
    assert sum(len(r.requested_ids) for r in landed.collect()) == missing
    assert spark.read.parquet(os.path.join(tmp_dir, "failed")).count() == 0
    assert lk.unknown_ids(landed).count() == missing


def test_embedding_store_prunes_clusters(spark, sf0001, tmp_dir):
    df = spark.createDataFrame([(1, 0, [0.1]), (2, 1, [0.2]), (3, 1, [0.3])], "unique_id bigint, cluster int, embedding array<double>")
    df.write.partitionBy("cluster").parquet(os.path.join(tmp_dir, "emb"))
    got = runs.read_embedding_store(spark, os.path.join(tmp_dir, "emb"), [1])
    assert sorted(r.unique_id for r in got.collect()) == [2, 3]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "cluster" in plan


def test_payload_round_trips_to_flat_rows(spark, sf001):
    from sonarch.plans import ingest_jobs as ij
    from sonarch.schemas import TRACK_COLUMNS

    flat = {}
    for r in ij.flatten_tracks(spark, sf001).collect():
        flat.setdefault(r.response_id, []).append((r.position, tuple(r[c] for c in TRACK_COLUMNS)))
    payloads = {r.response_id: r for r in ij.upsert_payload_batches(spark, sf001).collect()}
    assert set(payloads) == set(flat)
    for rid, rows in flat.items():
        doc = json.loads(payloads[rid].payload)
        assert list(doc) == ["payload"]
        got = [tuple(item[c] for c in TRACK_COLUMNS) for item in doc["payload"]]
        assert all(set(item) == set(TRACK_COLUMNS) for item in doc["payload"])
        assert got == [row for _, row in sorted(rows)]
        assert payloads[rid].n_rows == len(rows)


def test_features_job_writes_table_csv_and_quarantine(spark, sf0001, tmp_dir):
    from sonarch.plans import catalog_jobs as cj

    runs.features_job(spark, sf0001, tmp_dir)
    table = spark.read.parquet(os.path.join(tmp_dir, "features"))
    assert table.count() == cj.prepare_features(spark, sf0001).count()
    csv = spark.read.option("header", True).csv(os.path.join(tmp_dir, "features_csv"))
    assert csv.columns == table.columns and csv.count() == table.count()
    quarantine = spark.read.parquet(os.path.join(tmp_dir, "quarantine"))
    assert quarantine.count() == cj.catalog_quarantine(spark, sf0001).count()


def test_catalog_embedding_job_writes_partitions_and_reports(spark, sf0001, tmp_dir):
    report = runs.catalog_embedding_job(spark, sf0001, tmp_dir)
    parts = sorted(d for d in os.listdir(os.path.join(tmp_dir, "embeddings")) if d.startswith("cluster="))
    assert parts == [f"cluster={k}" for k in range(6)]
    csv = spark.read.option("header", True).csv(os.path.join(tmp_dir, "embeddings_csv"))
    assert csv.columns == ["unique_id", "cluster"] + [f"feature_{i}" for i in range(6)] + ["year_encoded"]
    assert report["rows"] == csv.count() and report["inertia"] > 0 and -1 <= report["silhouette"] <= 1


def test_first_tracks_csv_has_header_and_no_index(spark, sf0001, tmp_dir):
    path = os.path.join(tmp_dir, "first")
    runs.first_tracks_csv_job(spark, sf0001, path)
    csv = spark.read.option("header", True).csv(path)
    assert csv.columns == ["track_id"]


def test_failed_lookups_job_keeps_successes(spark, sf0001, tmp_dir):
    failed, ok = os.path.join(tmp_dir, "failed"), os.path.join(tmp_dir, "ok")
    runs.failed_lookups_job(spark, sf0001, failed, ok)
    lookups = spark.read.parquet(os.path.join(sf0001, "lookup_responses.parquet"))
    assert spark.read.parquet(failed).count() == lk.failed_ids(lookups).count()
    assert {r.status for r in spark.read.parquet(ok).collect()} <= {200}


def test_playlist_and_audio_ingest_jobs_rerun_unchanged(spark, sf0001, tmp_dir):
    root, q = os.path.join(tmp_dir, "tracks"), os.path.join(tmp_dir, "q")
    v1 = runs.ingest_playlist_tracks_job(spark, sf0001, root, q, artist_ids_out=os.path.join(tmp_dir, "artists"))
    v2 = runs.ingest_playlist_tracks_job(spark, sf0001, root, q)
    a = sorted(spark.read.parquet(versioned.version_path(root, v1)).collect())
    b = sorted(spark.read.parquet(versioned.version_path(root, v2)).collect())
    assert a == b and spark.read.parquet(os.path.join(tmp_dir, "artists")).count() > 0
    table = os.path.join(tmp_dir, "audio")
    runs.ingest_audio_features_job(spark, sf0001, table, os.path.join(tmp_dir, "aq"))
    first = sorted(spark.read.parquet(table).collect())
    runs.ingest_audio_features_job(spark, sf0001, table, os.path.join(tmp_dir, "aq"))
    again = sorted(spark.read.parquet(table).collect())
    assert again == first and len({r.track_id for r in again}) == len(again)
