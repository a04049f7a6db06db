"""Small hand-computed cases for null handling, ties and labelling decisions."""

import json
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from sonarch.functions import cosine, middle_image_url, release_year, row_minmax
from sonarch.operators import catalog as cat
from sonarch.operators import charts, ingest, search
from sonarch.operators import embedding as emb
from sonarch.operators import features as feat
from sonarch.operators import vectors as vec
from sonarch.operators import autoencoder as ae
from sonarch.schemas import CHART_STORE, PLAYLIST_DOCS


def _track(tid, preview="https://p.example/x", images=1, date="1994-11-01"):
    return {
        "id": tid, "name": f"name {tid}", "popularity": 10, "preview_url": preview,
        "external_urls": {"spotify": f"https://t.example/{tid}"},
        "artists": [{"id": f"a{tid}", "name": f"artist {tid}"}],
        "album": {"release_date": date, "release_date_precision": "day",
                  "images": [{"url": f"u{i}"} for i in range(images)]},
    }


def _playlist_doc(snapshot_id, playlist, track_ids):
    items = [{"track": None if t is None else _track(t)} for t in track_ids]
    body = json.dumps({"id": playlist, "tracks": {"items": items}})
    return (snapshot_id, playlist, datetime(2024, 1, 1 + snapshot_id, tzinfo=timezone.utc), body)


def _chart(playlist, ranks):
    body = json.dumps({"items": [{"track_id": t, "track_rank": r, "status": "still"} for t, r in ranks]})
    return (playlist, datetime(2023, 12, 1, tzinfo=timezone.utc), body)


def _labels(spark, labels):
    docs = spark.createDataFrame([_playlist_doc(1, "p", ["B", "A", "C", "E"])], PLAYLIST_DOCS)
    store = spark.createDataFrame([_chart("p", [("A", 1), ("B", 2), ("C", 3), ("D", 4)])], CHART_STORE)
    rows = charts.all_snapshot_diffs(docs, store, labels).collect()
    return {r.track_id: (r.track_rank, r.status) for r in rows}


def test_chart_diff_rank_labels(spark):
    assert _labels(spark, "rank") == {
        "A": (2, "up"), "B": (1, "down"), "C": (3, "still"), "D": (None, "new"), "E": (4, "new")}


def test_chart_diff_chart_labels(spark):
    assert _labels(spark, "chart") == {
        "A": (2, "down"), "B": (1, "up"), "C": (3, "still"), "D": (None, "out"), "E": (4, "new")}


def test_first_snapshot_without_old_chart_is_still(spark):
    docs = spark.createDataFrame([_playlist_doc(1, "q", ["A", "B"])], PLAYLIST_DOCS)
    store = spark.createDataFrame([], CHART_STORE)
    rows = charts.all_snapshot_diffs(docs, store).collect()
    assert sorted((r.track_id, r.track_rank, r.status) for r in rows) == [("A", 1, "still"), ("B", 2, "still")]


def test_duplicate_track_multiplies_and_null_items_keep_ranks(spark):
    docs = spark.createDataFrame(
        [_playlist_doc(1, "p", ["A", None, "A"]), _playlist_doc(2, "p", ["A"])], PLAYLIST_DOCS
    )
    store = spark.createDataFrame([], CHART_STORE)
    rows = charts.all_snapshot_diffs(docs, store).filter("snapshot_id = 2").collect()
    # The old list holds A at ranks 1 and 3: each pairs with the new A at rank 1,
    # and under rank-number labels a smaller rank number is "down".
    assert sorted(r.status for r in rows) == ["down", "still"]


def test_playlist_keeps_null_previews_and_lookup_drops_them(spark):
    tracks = [_track("t1"), _track("t2", preview=None), _track("t3")]
    doc = (1, "p", datetime(2024, 1, 2, tzinfo=timezone.utc),
           json.dumps({"id": "p", "tracks": {"items": [{"track": t} for t in tracks]}}))
    rows = ingest.playlist_rows(spark.createDataFrame([doc], PLAYLIST_DOCS)).collect()
    assert [r.track_rank for r in rows] == [1, 2, 3]
    lookup = spark.createDataFrame(
        [(1, 1, "tracks", 1, ["t1", "t2", "t3"], 200, datetime(2024, 1, 2, tzinfo=timezone.utc), json.dumps({"tracks": tracks}))],
        "response_id bigint, request_id bigint, endpoint string, attempt int, requested_ids array<string>, status int, fetched_at timestamp, body string",
    )
    assert [r.track_id for r in ingest.track_rows(lookup).collect()] == ["t1", "t3"]


def test_middle_image_and_release_year(spark):
    df = spark.createDataFrame(
        [(n, [{"url": f"u{i}"} for i in range(n)]) for n in range(5)], "n int, images array<struct<url: string>>"
    )
    got = [r.u for r in df.orderBy("n").select(middle_image_url("images").alias("u")).collect()]
    assert got == [None, "u0", "u1", "u1", "u2"]
    dates = spark.createDataFrame([("1994",), ("1994-11",), ("1994-11-01",)], "d string")
    assert [r.y for r in dates.select(release_year("d").alias("y")).collect()] == [1994, 1994, 1994]


def test_row_minmax_and_cosine(spark):
    df = spark.createDataFrame([([2.0, 4.0, 6.0],), ([3.0, 3.0, 3.0],)], "v array<double>")
    assert [r.s for r in df.select(row_minmax("v").alias("s")).collect()] == [[0.0, 0.5, 1.0], [0.0, 0.0, 0.0]]
    pairs = spark.createDataFrame([([1.0, 1.0], [1.0, 0.0]), ([0.0, 0.0], [1.0, 0.0])], "a array<double>, b array<double>")
    got = [round(r.c, 6) for r in pairs.select(cosine("a", "b").alias("c")).collect()]
    assert got == [0.707107, 0.0]


def test_quartile_interpolation(spark):
    df = spark.createDataFrame([(x,) for x in [1, 2, 6, 9]], "popularity int")
    row = cat.describe_numeric(df, ["popularity"]).first()
    assert row.q25 == pytest.approx(1.75) and row.n == 4


def test_year_codes_standardize_minmax(spark):
    years = spark.createDataFrame([(2,), (10,), (9,), (2,)], "year int")
    codes = {r.year: r.year_code for r in feat.year_codes(years).collect()}
    assert codes == {2: 0, 9: 1, 10: 2}
    xs = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 6.0, 7.0)], "i int, x double, c double")
    std = [r.x for r in feat.standardize(xs, ["x"]).orderBy("i").collect()]
    assert std == pytest.approx([-0.925820, -0.462910, 1.388730], abs=1e-6)
    mm = feat.minmax_scale(xs, ["x", "c"]).orderBy("i").collect()
    assert [r.x for r in mm] == pytest.approx([0.0, 0.2, 1.0]) and [r.c for r in mm] == [0.0, 0.0, 0.0]


def test_pca_on_a_line(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (2.0, 2.0)], "a double, b double")
    model = emb.fit_pca(df, ["a", "b"])
    assert model.explained_variance_ratio == pytest.approx([1.0, 0.0], abs=1e-12)
    scores = sorted(r.s[0] for r in emb.with_scores(df, model, "s").collect())
    assert scores == pytest.approx([-1.414214, 0.0, 1.414214], abs=1e-6)


def _line_vectors(spark):
    rows = [(i, "t", c, [float(x), 0.0]) for i, (c, x) in enumerate([(0, 0), (0, 1), (1, 4), (1, 5)])]
    df = spark.createDataFrame(rows, "vec_id bigint, track_id string, cluster int, embedding array<float>")
    return vec.vector_table(df, dim=2)


def test_inertia_and_silhouette_on_a_line(spark):
    valid = _line_vectors(spark)
    total = vec.cluster_inertia(valid, dim=2).filter(F.col("cluster").isNull()).first()
    assert total.inertia == pytest.approx(1.0)
    sil = search.silhouette(valid).first()
    assert sil.silhouette == pytest.approx(0.746032, abs=1e-6) and sil.n_rows == 4


def test_knn_example(spark):
    rows = [(i, "t", 0, v) for i, v in enumerate([[0.0, 0.0], [3.0, 4.0], [1.0, 0.0], [0.0, 1.0]])]
    df = spark.createDataFrame(rows, "vec_id bigint, track_id string, cluster int, embedding array<float>")
    valid = vec.vector_table(df, dim=2)
    seed = [(r.neighbor_id, r.distance) for r in search.knn_l2_seed(valid, 0, 200, dim=2).orderBy("rank").collect()]
    assert seed == [(0, 0.0), (2, 1.0), (3, 1.0), (1, 25.0)]
    allq = search.knn_l2_all(valid, 200).filter("query_id = 0").orderBy("rank").collect()
    assert [(r.neighbor_id, r.distance) for r in allq] == seed


def test_rerank_example(spark):
    knn = spark.createDataFrame([(9, 0, 0.0), (9, 1, 0.01), (9, 2, 0.02)], "query_id bigint, neighbor_id bigint, distance double")
    vecs = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "vec_id bigint, track_id string")
    pop = spark.createDataFrame([("a", 0.9), ("b", 1.0), ("c", 0.0)], "track_id string, popularity_scaled double")
    rows = search.popularity_rerank(knn, pop, vecs).orderBy("rerank").collect()
    assert [r.neighbor_id for r in rows] == [1, 2, 0]
    assert [round(r.score, 6) for r in rows] == [0.06, 0.02, 0.0]


def test_reconstruction_loss_weights(spark):
    net = ae.Net([2, 2], ["linear"], 1)
    weights = {"b": np.zeros(net.n_params())}
    df = spark.createDataFrame([(1.0, 0.0)], "x double, y double")
    block = ae.Block("b", ["x", "y"], net)
    # A zero linear layer reconstructs (0, 0); replace by a constant 0.5 output via the bias.
    weights["b"][-2:] = 0.5
    row = ae.reconstruction_loss(df, [block], weights, {"b": [2.0, 1.0]}).first()
    assert row.loss == pytest.approx(0.375)


def test_upsert_twice(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    src = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    once = ingest.upsert(target, src, "k")
    twice = ingest.upsert(once, src, "k")
    assert sorted(twice.collect()) == sorted(once.collect()) == [("a", 1), ("b", 3), ("c", 4)]
