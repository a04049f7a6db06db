import numpy as np
import pytest

from sonarch.llm.charpoly import characteristic_polynomial, eigenvectors, largest_roots
from sonarch.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, deviation string"  # the last two clash with names used inside


def _table(spark, vectors):
    return spark.createDataFrame([(k, v, "x", "y") for k, v in enumerate(vectors)], SCHEMA)


def test_polynomial_and_roots_are_exact(spark):
    assert characteristic_polynomial(spark, [[2, 1], [1, 2]]) == [3, -4, 1]
    matrix = np.diag([7, 5, 5, 5, 0]).tolist()
    roots = largest_roots(characteristic_polynomial(spark, matrix), 9)
    assert [r / 2**64 for r in roots] == [7, 5, 5, 5]
    found = eigenvectors(matrix, roots)
    assert np.allclose(found @ found.T, np.eye(4), atol=1e-15) and np.allclose(found @ matrix, [[r / 2**64] for r in roots] * found)


def test_close_eigenvalues_keep_their_vectors(spark):
    # the gaps are a few parts in 10**15, which double precision can't resolve
    matrix = [[10**15 + 1, 0, 3], [0, 10**15 + 4, 0], [3, 0, 10**15 + 9]]
    found = eigenvectors(matrix, largest_roots(characteristic_polynomial(spark, matrix), 3))
    assert np.allclose(np.abs(found) * 10**0.5, [[1, 0, 3], [0, 10**0.5, 0], [3, 0, 1]], atol=1e-15)


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [None] * 6, [1.0, float("nan")], [float("inf")] + [0.0] * 5]
    docs = _table(spark, vectors + odd + [vectors[0]])
    model = fit_whitening(docs, many=4)
    x = np.floor(1024 * np.array(vectors + [vectors[0]], dtype=np.float32).astype(float)) + 100000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    rows = whiten(docs, model).collect()
    assert [r.vec_id for r in rows] == [*range(300), 304]
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected), atol=1e-9)
    whole, sums = x.astype(int).astype(object), x.astype(int).sum(axis=0)
    assert [int(r.deviation) for r in rows] == [sum((len(x) * a - int(b)) ** 2 for a, b in zip(row, sums)) for row in whole]
    assert [float(v / model.total_variance) for v in model.variances] == pytest.approx(values[::-1][:4] / values.sum())
    assert identity_error(whiten(docs, model), 4) < 1e-9


@pytest.mark.parametrize("vectors, components", [([], 0), ([None], 0), ([[0.5, 1.0]] * 3, 0), ([[0.5, 1.0], [0.5], [0.5, 2.0]], 1)])
def test_directions_without_variance_have_no_component(spark, vectors, components):
    docs = _table(spark, vectors)
    model = fit_whitening(docs)
    rows = whiten(docs, model).collect()
    assert len(model.variances) == components and len(rows) == (3 if components else 0)
    assert identity_error(whiten(docs, model), components) < 1e-9
