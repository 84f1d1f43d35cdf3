"""Whitening against plain numpy, and its odd cases. All vectors are invented."""

import numpy as np
import pytest

from lexiforge.llm import whitening


def frame(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")


def whitened(spark, vectors, components=4):
    rows = whitening.on_grid(frame(spark, vectors), "embedding", 256)
    distinct = whitening.distinct_vectors(rows, "x")
    model = whitening.fit(distinct, components)
    return model, whitening.whiten(rows.select("vec_id", "x"), "x", model).collect(), whitening.identity_error(distinct, model)


def test_like_a_direct_computation(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((200, 6)) * [9, 5, 3, 2, 1, 0.5] + 1000).astype("float32")
    vectors = np.vstack([vectors, vectors[:1].repeat(300, axis=0)])  # copies of one vector count once
    model, rows, error = whitened(spark, vectors.tolist())
    x = np.floor(vectors.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert model.n == n and error < 1e-9 and len(rows) == 4 * len(x)
    for row in rows:
        value, axis = values[-row.component], axes[:, -row.component]
        assert row.deviation == sum(int(d) ** 2 for d in n * x[row.vec_id] - total)
        assert abs(row.whitened) == pytest.approx(abs((x[row.vec_id] - total / n) @ axis / np.sqrt(value)), abs=1e-8)
        assert row.explained == pytest.approx(value / values.sum(), rel=1e-9)
    signs = {r.component: np.sign(r.whitened * ((x[r.vec_id] - total / n) @ axes[:, -r.component])) for r in rows}
    assert all(np.sign(r.whitened * ((x[r.vec_id] - total / n) @ axes[:, -r.component])) == signs[r.component] for r in rows if abs(r.whitened) > 1e-6)


def test_unusable_and_constant_vectors(spark):
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0]]
    _, rows, _ = whitened(spark, [*odd, [0.0, 0.0], [1.0, 1.0], [2.0, 2.0]])
    # Two dimensions, but all vectors lie on a line.
    assert {(r.vec_id, r.component) for r in rows} == {(6, 1), (7, 1), (8, 1)}
    for constant in ([], [[3.0, 4.0]] * 3, [None]):
        assert whitened(spark, constant)[1] == []


def test_far_vectors_keep_exact_deviations(spark):
    _, rows, error = whitened(spark, [[1e12, 0.0], [0.0, 1.0], [5.0, 1e11]], 2)
    x = np.array([[256 * 10**12, 0], [0, 256], [1280, 0]], object)
    x[:, 0][0], x[:, 1][2] = int(np.float32(1e12)) * 256, int(np.float32(1e11)) * 256
    total = x.sum(axis=0)
    assert {r.vec_id: int(r.deviation) for r in rows} == {i: int(((3 * v - total) ** 2).sum()) for i, v in enumerate(x)}
    assert error < 1e-4


@pytest.mark.parametrize("matrix", [np.eye(5), np.diag([2.0, 2, 2, 1, 1]), np.ones((4, 4)), np.zeros((3, 3)), np.array([[7.0]])])
def test_repeated_eigenvalues(matrix):
    values, axes = whitening.leading_eigenpairs(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4])
    assert np.allclose(axes @ axes.T, np.eye(len(axes))) and np.allclose(axes @ matrix, values[:, None] * axes)
