import math

import numpy as np
import pytest

from laborcube.llm.whitening import eigenvalues_above, fit, grid_vectors, leading_eigenvectors, squared_deviation, whitened

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n int"


def whiten(spark, vectors):
    table = spark.createDataFrame([(i, v, 0, "x", 1) for i, v in enumerate(vectors)], SCHEMA)
    grid = grid_vectors(table)
    return whitened(grid, fit(grid)).orderBy("vec_id", "component").collect()


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 5, 5, 1, 1], [1, 1, 1e-6, 0, 0], [1e12, 1, 1e-3], [3.0], [2, 2, 2, 2, 2, 2], [0, 0]])
def test_eigenvectors(values):
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    v = basis @ np.diag(values) @ basis.T
    v = (v + v.T) / 2
    found, vectors = leading_eigenvectors(v, 4)
    wanted = [e for e in sorted(values, reverse=True)[:4] if e > 1e-10 * max(values)]
    assert found == pytest.approx(wanted, rel=1e-3, abs=1e-12 * max(values))
    assert np.allclose(v @ vectors, vectors * found, atol=1e-12 * max(1, max(values)))
    assert np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-12)
    assert eigenvalues_above(v, 1.5) == sum(e > 1.5 for e in values)


def test_whitening_equals_plain_formulas(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((300, 6)) * [4, 3, 2, 1, 0.5, 0.1]).astype("float32").tolist()
    vectors += [vectors[0]] * 200 + [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows = whiten(spark, vectors)
    x = np.floor(np.array(vectors[:500], dtype=float) * 256).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    assert [r.vec_id for r in rows] == [i for i in range(500) for _ in range(4)] and {r.n for r in rows} == {n}
    assert [r.deviation for r in rows[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    scores = np.array([r.whitened for r in rows]).reshape(500, 4)
    expected = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    signs = np.sign(scores[1] * expected[1])
    assert np.allclose(scores * signs, expected, atol=1e-9)
    assert [r.explained for r in rows[:4]] == pytest.approx((values[::-1] / values.sum())[:4].tolist())
    assert max(r.identity_error for r in rows) < 1e-10


def test_small_and_empty_tables(spark):
    assert whiten(spark, []) == [] and whiten(spark, [None, []]) == []
    assert whiten(spark, [[1.0, 2.0], [1.0, 2.0]]) == []  # a single distinct vector has no variance
    line = whiten(spark, [[0.0, 0.0], [1.0, 1.0]])
    assert [(r.component, abs(r.whitened), r.explained) for r in line] == [(1, pytest.approx(1), pytest.approx(1))] * 2
    with pytest.raises(ValueError):
        whiten(spark, [[1.0], [1.0, 2.0]])


def test_large_deviations_are_exact_or_null(spark):
    grid = grid_vectors(spark.createDataFrame([(i, [v], 0, "x", 1) for i, v in enumerate([0.0, 0.00390625, 4e6])], SCHEMA))
    model = fit(grid)
    assert squared_deviation(np.array([[2 ** 30 + 1]]), model) == [(3 * (2 ** 30 + 1) - model.sums[0]) ** 2]
    assert squared_deviation(np.array([[2 ** 40]]), model) == [None]
