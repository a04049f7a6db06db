import numpy as np
import pytest

from sonarch.operators.fitted import FittedEmbedding, embed_tracks
from sonarch.operators.vectors import vector_table
from sonarch.plans import model_jobs as mj
from sonarch.plans.catalog_jobs import numbered_lines
from sonarch.schemas import AUDIO_FEATURES


def test_catalog_rows_keep_their_embedding_with_stored_parameters(spark, sf0001, tmp_dir):
    mj.fitted_embedding(spark, sf0001).save(spark, tmp_dir)
    lines = numbered_lines(spark, sf0001)
    again = embed_tracks(lines.select("unique_id", "year", *AUDIO_FEATURES), FittedEmbedding.load(spark, tmp_dir))
    found = {r.unique_id: r.embedding for r in again.select("unique_id", "embedding").collect()}
    expected = {r.unique_id: r.embedding for r in mj.catalog_embedding_build(spark, sf0001).collect()}
    assert found.keys() == expected.keys() and np.allclose([found[k] for k in found], [expected[k] for k in found], atol=1e-9)


def test_new_tracks_have_features_and_a_year_but_no_vector(spark, sf0001):
    rows = mj.embed_new_tracks(spark, sf0001).collect()
    known = {r.track_id for r in mj.vec.vector_table(mj.read_vectors(spark, sf0001)).collect()}
    assert rows and len({r.track_id for r in rows}) == len(rows) and not known & {r.track_id for r in rows}
    centres = sorted(mj.vec.centroids(mj.vec.vector_table(mj.read_vectors(spark, sf0001))).collect(), key=lambda r: r.cluster)
    for r in rows:
        assert np.isfinite(r.embedding).all() and len(r.embedding) == 7
        assert r.cluster == centres[int(np.argmin([np.sum((np.array(r.embedding) - c.centroid) ** 2) for c in centres]))].cluster
