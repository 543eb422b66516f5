"""Model invariants on planted data: PCA, k-means, isolation forest, random forest."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from strata.operators.features import assemble, fit_pca, fit_standardizer, project, standardized_array
from strata.operators.models import assign_clusters, feature_importance, fit_forest, fit_kmeans


def _planted(n=600, p=6, seed=0):
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(n, 2))
    mix = rng.normal(size=(2, p))
    return z @ mix * 3 + rng.normal(scale=0.3, size=(n, p))


def test_pca_matches_eigh(spark):
    x = _planted()
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id long, a array<double>")
    vec = assemble(df.select("id", *[F.col("a")[j].alias(f"f{j}") for j in range(x.shape[1])]), [f"f{j}" for j in range(x.shape[1])], "v")
    st = fit_standardizer(vec, "v", center=True, ddof=1)
    z = vec.select("id", standardized_array(F.col("v"), st).alias("z"))
    comps = fit_pca(z, "z", 3)
    zs = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    w, v = np.linalg.eigh(np.cov(zs, rowvar=False))
    order = np.argsort(w)[::-1]
    assert comps.eigenvalues == pytest.approx(w[order][:3], rel=1e-6)
    for j in range(3):
        assert abs(float(np.dot(comps.loadings[:, j], v[:, order[j]]))) == pytest.approx(1.0, abs=1e-6)
    scores = np.array([r.s for r in z.select(F.array(*project(F.col("z"), comps, 3)).alias("s")).collect()])
    assert np.abs(scores.mean(axis=0)).max() < 1e-9
    cov = np.cov(scores, rowvar=False)
    assert np.abs(cov - np.diag(np.diag(cov))).max() < 1e-6
    assert np.diag(cov) == pytest.approx(w[order][:3], rel=1e-6)


def test_kmeans_recovers_blobs_and_assigns_nearest(spark):
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0], [10, 0], [0, 10]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.5, size=(100, 2)) for c in centres])
    truth = np.repeat([0, 1, 2], 100)
    df = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(pts)], "id long, p array<double>")
    model = fit_kmeans(df, "p", 3, seed=42)
    lab = {r.id: r.cluster_id for r in assign_clusters(model, df, "p").collect()}
    got = np.array([lab[i] for i in range(len(pts))])
    # same partition up to renumbering
    for c in range(3):
        assert len(set(got[truth == c])) == 1
    cs = np.array(model.clusterCenters())
    nearest = np.argmin(((pts[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == got).all()


def test_forest_importance_ranks_signal_first(spark):
    rng = np.random.default_rng(3)
    n = 400
    signal = rng.normal(size=n)
    noise = rng.normal(size=(n, 3))
    y = (signal > 0).astype(float)
    rows = [(float(y[i]), [float(signal[i]), *map(float, noise[i])]) for i in range(n)]
    df = spark.createDataFrame(rows, "label double, a array<double>").select("label", array_to_vector("a").alias("v"))
    model = fit_forest(df, "v", "label", trees=20, seed=42, max_depth=4)
    imp = feature_importance(spark, model, ["signal", "n1", "n2", "n3"]).collect()
    assert imp[0].feature == "signal" and imp[0].rank == 1
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert all(0 <= r.importance <= 1 for r in imp)
