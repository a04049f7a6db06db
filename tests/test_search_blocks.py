"""Exact search over many small blocks against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sonarch.operators import search
from sonarch.operators.vectors import vector_table


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 16)
    monkeypatch.setattr(search, "CAND_BLOCK", 24)


def _vectors(spark, rows):
    schema = "vec_id bigint, track_id string, cluster int, embedding array<float>"
    return vector_table(spark.createDataFrame([(i, f"t{i}", c, v) for i, c, v in rows], schema))


def _made_up_rows(n=150):
    # Few distinct values, so that many distances tie.
    rng = np.random.default_rng(3)
    return [(i * 7, int(i % 5 == 0), [float(x) for x in rng.integers(0, 3, 7)]) for i in range(n)]


def test_nearest_over_many_blocks_equal_brute_force(spark, small_blocks):
    rows = _made_up_rows()
    got = {(r.query_id, r["rank"]): r.neighbor_id for r in search.knn_l2_all(_vectors(spark, rows), 20).collect()}
    assert len(got) == 20 * len(rows)
    for i, _, v in rows:
        order = sorted((sum((a - b) ** 2 for a, b in zip(v, w)), j) for j, _, w in rows)
        assert [got[i, r + 1] for r in range(20)] == [j for _, j in order[:20]]


def test_tasks_hold_their_own_blocks_and_not_all_stored_ones(spark):
    plan = search.knn_l2_in_cluster(_vectors(spark, _made_up_rows()), 3)._jdf.queryExecution().executedPlan().toString()
    all_stored = next(line for line in plan.splitlines() if "Coalesce 1" in line)
    assert ":" in all_stored.split("Coalesce")[0]  # on the left of the join, whose right side is held


def test_vectors_far_away_are_ranked(spark):
    rows = [(1, 0, [0.0] * 7), (2, 0, [1e7] * 7), (3, 0, [-1e7] * 7), (4, 1, [3e38] * 7)]
    got = search.knn_l2_all(_vectors(spark, rows), 200).orderBy("query_id", "rank").collect()
    assert [r.neighbor_id for r in got if r.query_id == 2] == [2, 1, 3, 4]
    assert [r.neighbor_id for r in got if r.query_id == 4] == [4, 1, 2, 3]


def test_silhouette_over_many_blocks_equals_brute_force(spark, small_blocks):
    rows = _made_up_rows()
    x, c = np.array([v for _, _, v in rows]), np.array([k for _, k, _ in rows])
    dist = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    values = []
    for i in range(len(rows)):
        a = dist[i, c == c[i]].sum() / ((c == c[i]).sum() - 1)
        b = dist[i, c != c[i]].mean()
        values.append((b - a) / max(a, b))
    got = search.silhouette(_vectors(spark, rows)).first()
    assert got.n_rows == len(rows) and got.silhouette == pytest.approx(np.mean(values), abs=1e-9)


def test_most_similar_over_many_blocks_equal_brute_force(spark, small_blocks):
    rows = _made_up_rows() + [(5000, 0, [0.0] * 7), (5001, 1, [0.0] * 7), (5002, 2, [1.0] * 7)]
    got = {(r.query_id, r["rank"]): r.neighbor_id for r in search.cosine_top_in_cluster(_vectors(spark, rows), 4).collect()}
    assert len(got) == 4 * (len(rows) - 1)  # one is alone in its cluster

    def cosine(v, w):
        norms = np.linalg.norm(v) * np.linalg.norm(w)
        return round(float(np.dot(v, w) / norms), 6) if norms else 0.0

    for i, c, v in rows[:-1]:
        order = sorted((-cosine(v, w), j) for j, d, w in rows if d == c and j != i)
        assert [got[i, r + 1] for r in range(4)] == [j for _, j in order[:4]]


@pytest.mark.parametrize("job", [search.cosine_top_in_cluster, search.knn_l2_in_cluster, search.knn_l2_all])
def test_blocks_are_not_shuffled_once_per_query_block(spark, job):
    plan = job(_vectors(spark, _made_up_rows()), 3)._jdf.queryExecution().executedPlan().toString()
    # blocks meet after the last shuffle, not before it
    assert "CartesianProduct" in plan.split("Exchange")[0]


def test_silhouette_blocks_are_not_copied_for_each_other(spark):
    plan = search.silhouette(_vectors(spark, _made_up_rows()))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan.split("CartesianProduct")[1]


def test_pairs_over_many_blocks_equal_brute_force(spark):
    rows = _made_up_rows()
    pairs = search.cluster_pairs(_vectors(spark, rows), block=16)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan.split("Exchange")[0]  # vectors are paired after the last shuffle
    got = {(r.id, r.other_id): (r.cluster_id, r.cosine_similarity) for r in pairs.collect()}
    assert len(got) == sum(c == d for _, c, _ in rows for _, d, _ in rows)
    for i, c, v in rows[:20]:
        for j, d, w in rows:
            if c == d:
                norms = np.linalg.norm(v) * np.linalg.norm(w)
                assert got[i, j] == (c, pytest.approx(np.dot(v, w) / norms if norms else 0.0))


def test_neighbours_that_bring_their_popularity_are_ranked_without_a_shuffle(spark, small_blocks):
    valid = _vectors(spark, _made_up_rows())
    popularity = valid.select("track_id", F.when(F.col("vec_id") % 4 > 0, F.col("vec_id") % 11 / 10).alias("popularity_scaled"))
    rated = valid.join(popularity, "track_id")
    for descending in (True, False):
        ranked = search.popularity_rerank(search.knn_l2_all(rated, 20, along="popularity_scaled"), descending=descending)
        assert "Exchange" not in ranked._jdf.queryExecution().executedPlan().toString().split("CartesianProduct")[0]
        looked_up = search.popularity_rerank(search.knn_l2_all(valid, 20), popularity, valid, descending=descending)
        assert ranked.count() == 20 * 150 and sorted(map(str, ranked.collect())) == sorted(map(str, looked_up.collect()))
