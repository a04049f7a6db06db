"""Laws of the fitted models and samplers, and independence from partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sonarch.operators import autoencoder as ae
from sonarch.operators import embedding as emb
from sonarch.operators import sampling
from sonarch.operators.ordering import with_ordinal
from sonarch.plans import catalog_jobs as cj
from sonarch.plans import model_jobs as mj
from sonarch.plans import vector_jobs as vj
from sonarch.schemas import AUDIO_FEATURES


def test_pca_matches_numpy_eigh(spark, sf001):
    features = cj.prepare_features(spark, sf001).persist()
    model = emb.fit_pca(features, AUDIO_FEATURES)
    x = np.array([[r[c] for c in AUDIO_FEATURES] for r in features.select(*AUDIO_FEATURES).collect()])
    vals = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    assert np.allclose(model.eigenvalues, np.clip(vals, 0, None), rtol=1e-8, atol=1e-12)
    scores = np.array([r.scores for r in emb.with_scores(features, model).select("scores").collect()])
    assert np.allclose(scores.mean(axis=0), 0, atol=1e-9)
    cov = np.cov(scores, rowvar=False)
    assert np.allclose(cov - np.diag(np.diag(cov)), 0, atol=1e-9)
    # Distances between rows are preserved by the rotation.
    xc = x - x.mean(axis=0)
    assert np.allclose(np.linalg.norm(xc[:50] - xc[1:51], axis=1), np.linalg.norm(scores[:50] - scores[1:51], axis=1))
    for k in range(len(AUDIO_FEATURES)):
        comp = model.components[k]
        assert comp[np.argmax(np.abs(comp))] > 0


def test_kmeans_reaches_a_fixed_point(spark, sf001):
    clustered = mj.kmeans_clusters(spark, sf001)
    scores = mj.pca_scores(spark, sf001)
    rows = clustered.join(scores, "unique_id").collect()
    x = np.array([r.scores for r in rows])
    lab = np.array([r.cluster for r in rows])
    assert sorted(set(lab)) == list(range(6))
    cent = np.array([x[lab == k].mean(axis=0) for k in range(6)])
    assert np.all(np.diff(cent[:, 0]) >= 0)
    d = ((x[:, None, :] - cent[None, :, :]) ** 2).sum(-1)
    assert np.array_equal(d.argmin(axis=1), lab)


def test_exact_half_sample(spark, sf001):
    rows = cj.dense_row_ids(spark, sf001)
    n = rows.count()
    a = cj.catalog_half_sample(spark, sf001)
    ids = [r.unique_id for r in a.collect()]
    assert len(ids) == len(set(ids)) == round(0.5 * n)
    b = sampling.exact_fraction_sample(rows.repartition(3), "unique_id", 0.5, 44)
    assert sorted(ids) == sorted(r.unique_id for r in b.collect())


def test_bernoulli_sample_size(spark, sf001):
    n = cj.dense_row_ids(spark, sf001).count()
    m = cj.catalog_sample_approx(spark, sf001).count()
    assert abs(m - 0.5 * n) <= 2 * np.sqrt(n) + 1


def test_sample_per_cluster_sizes(spark, sf001):
    valid = vj.valid_vectors(spark, sf001)
    sizes = {r.cluster: r["count"] for r in valid.groupBy("cluster").count().collect()}
    got = sampling.sample_per_group(valid.select("vec_id", "cluster"), "vec_id", "cluster", 300, 44)
    counts = {r.cluster: r["count"] for r in got.groupBy("cluster").count().collect()}
    assert counts == {c: min(300, s) for c, s in sizes.items()}
    assert got.select("vec_id").distinct().count() == got.count()


def test_sample_with_replacement(spark, sf001):
    draws = vj.sample_with_replacement(spark, sf001, m=2000)
    rows = draws.collect()
    assert sorted(r.draw_id for r in rows) == list(range(2000))
    again = vj.sample_with_replacement(spark, sf001, m=2000).collect()
    assert sorted((r.draw_id, r.vec_id) for r in rows) == sorted((r.draw_id, r.vec_id) for r in again)


def test_dense_ids_do_not_depend_on_partitioning(spark, sf001):
    rows = cj.deduplicated_lines(spark, sf001).select("src_order")
    a = with_ordinal(rows.repartition(7), ["src_order"], "i").collect()
    b = with_ordinal(rows.coalesce(1), ["src_order"], "i").collect()
    assert sorted((r.src_order, r.i) for r in a) == sorted((r.src_order, r.i) for r in b)
    assert sorted(r.i for r in a) == list(range(len(a)))


def test_silhouette_sampled_equals_exact_when_clusters_are_small(spark, sf001):
    exact = vj.silhouette_exact(spark, sf001).first()
    sampled = vj.silhouette_sampled(spark, sf001).first()
    assert sampled.n_rows == exact.n_rows
    assert sampled.silhouette == pytest.approx(exact.silhouette, abs=1e-12)


def test_autoencoder_gradient_matches_finite_differences():
    net = ae.autoencoder_net(5)
    w = net.init(3)
    x = np.random.default_rng(1).random((16, 5))
    _, g = ae.loss_and_grad(net, w, x)
    eps = 1e-6
    for i in range(0, net.n_params(), 7):
        wp, wm = w.copy(), w.copy()
        wp[i] += eps
        wm[i] -= eps
        num = (ae.loss_and_grad(net, wp, x)[0] - ae.loss_and_grad(net, wm, x)[0]) / (2 * eps)
        assert num == pytest.approx(g[i], rel=1e-4, abs=1e-8)


def test_autoencoder_loss_falls(spark, sf001):
    losses = [r.loss for r in mj.autoencoder_train(spark, sf001).orderBy("epoch").collect()]
    assert losses[-1] < losses[0]
    codes = mj.autoencoder_encode(spark, sf001)
    assert codes.count() == cj.dense_row_ids(spark, sf001).count()
    assert all(len(r.code) == 2 for r in codes.limit(5).collect())


def test_ordinal_with_many_buckets(spark, monkeypatch):
    from sonarch.operators import ordering

    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 997)
    df = spark.range(0, 20000).withColumn("src_order", (F.col("id") * 7919) % 100003).dropDuplicates(["src_order"])
    got = ordering.with_ordinal(df.repartition(5), ["src_order"], "i").collect()
    expected = list(enumerate(sorted(r.src_order for r in got)))
    assert sorted((r.i, r.src_order) for r in got) == expected


def test_quartiles_approx_rank_bound(spark, sf001):
    from sonarch.operators.catalog import NUMERIC_COLUMNS
    from sonarch.sources.tables import read_catalog

    cat = read_catalog(spark, sf001)
    approx = {r.column_name: r for r in cj.catalog_quartiles_approx(spark, sf001).collect()}
    for c in NUMERIC_COLUMNS:
        values = np.sort(np.array([r[0] for r in cat.select(c).collect() if r[0] is not None], dtype=float))
        n = len(values)
        assert approx[c].n == n
        for p, q in [(0.25, approx[c].q25), (0.5, approx[c].q50), (0.75, approx[c].q75)]:
            target = int(np.ceil(p * n))
            lo = np.searchsorted(values, q, side="left") + 1
            hi = np.searchsorted(values, q, side="right")
            assert q in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
