"""Every job with a DuckDB statement returns the same rows as DuckDB."""

import os

import pytest

import compare
from sonarch.plans import backfill_jobs, catalog_jobs, ingest_jobs, model_jobs, sql_statement, sql_statement_names, stream_jobs, vector_jobs

MODULES = [backfill_jobs, catalog_jobs, ingest_jobs, vector_jobs, stream_jobs, model_jobs]
# Jobs whose result grows with the square of the vectors are compared on the smallest folder.
QUADRATIC = {"chart_recommendations", "recommendation_backtest", "knn_l2_all", "knn_l2_in_cluster", "popularity_rerank", "popularity_rerank_ascending", "cluster_pair_cosine", "cluster_similarity_export", "silhouette_exact"}


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sql_statement_names())
def test_matches_duckdb(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001" if name in QUADRATIC else "sf0.01")
    df = job(name)(spark, folder)
    compare.assert_same(df, compare.duck(folder), sql_statement(name))


# Nulls, repeated rows and repeated keys; quadratic jobs stay on the smallest folder.
ODD = [n for n in sql_statement_names() if n not in QUADRATIC]


@pytest.mark.parametrize("name", ODD)
def test_matches_duckdb_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    compare.assert_same(job(name)(spark, folder), compare.duck(folder), sql_statement(name))
