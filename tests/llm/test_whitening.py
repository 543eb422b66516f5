"""Whitening against NumPy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm import whitening

DRAW = np.random.default_rng(3)
TURN, _ = np.linalg.qr(DRAW.standard_normal((24, 24)))


@pytest.mark.parametrize(
    "values",
    [np.arange(24.0), 2.0 ** -np.arange(24), np.r_[np.full(3, 5.0), np.full(21, 1.0)], np.ones(24), np.zeros(24), np.r_[5, 5 - 1e-9, np.arange(22)]],
    ids=["even", "steep", "two values", "equal", "zero", "close"],
)
def test_principal_axes_diagonalise(values):
    matrix = (TURN * values) @ TURN.T
    found, axes = whitening.principal_axes(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * max(1, values.max()))
    assert np.allclose(axes.T @ axes, np.eye(24), atol=1e-13)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-13 * max(1, values.max()))


def test_eigenvalue_at_the_first_shift():
    found, axes = whitening.principal_axes(np.diag([1.0, 2.0, 3.0]))
    assert np.allclose(found, [3, 2, 1]) and np.allclose(np.abs(axes), np.eye(3)[::-1].T)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = DRAW.standard_normal((90, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(base)]
    rows += [(200 + i, rows[5][1], "copy") for i in range(40)]
    rows += [(300, None, ""), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (302, [float("nan")] * 6, ""), (303, [float("-inf")] * 6, ""), (304, [], ""), (None, rows[7][1], "")]
    path = tmp_path_factory.mktemp("vectors")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(4).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def test_embeddings_equal_numpy(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 300 or vec_id is null").collect()
    x = np.floor(256 * np.array([r.embedding for r in rows], dtype=float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    scores = np.abs((x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    wanted = {(r.vec_id, k + 1): (((n * v - sums) ** 2).sum(), s[k], values[::-1][k] / values.sum()) for r, v, s in zip(rows, x, scores, strict=True) for k in range(4)}
    found = whitening.whitened_embeddings(spark, folder).collect()
    assert len(found) == 4 * len(rows) and {r.n for r in found} == {n}
    for r in found:
        deviation, score, share = wanted[r.vec_id, r.component]
        assert r.deviation == deviation
        assert (abs(r.whitened), r.explained) == pytest.approx((score, share), abs=1e-10)
        assert r.identity_error < 1e-10


def test_rows_keep_their_columns(spark, folder):
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    found, fitted, error = whitening.whiten(table, 2, "embedding")
    assert found.columns == table.columns and found.count() == 131 and error < 1e-10 and fitted.count == 90


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None]], ids=["empty", "one", "copies", "missing"])
def test_tables_without_variance_have_no_components(spark, tmp_path, vectors):
    spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"] and found.count() == 0


def test_vectors_of_several_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="one length"):
        whitening.whiten(spark.createDataFrame([([1],), ([1, 2],)], "x array<long>"), 1)
