"""K-means from several starts, and predictions for specimens without a diagnosis. All measures are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.operators.restarts import fit_restarts
from strata.plans import cohort
from strata.plans.clinical import FEATURES


def test_best_start_finds_separate_groups(spark):
    draw = np.random.default_rng(1)
    middles = np.array([[0, 0], [9, 0], [0, 9], [9, 9], [30, 30]])
    points = np.concatenate([m + draw.standard_normal((60, 2)) * 0.5 for m in middles])
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<double>").repartition(5)
    found = fit_restarts(df, "v", "id", 5, starts=6, seed=3)
    own = sum(((points[i * 60 : i * 60 + 60] - points[i * 60 : i * 60 + 60].mean(axis=0)) ** 2).sum() for i in range(5))
    assert found.inertia[found.best] == pytest.approx(own)
    for centres, inertia in zip(found.centres, found.inertia, strict=True):
        assert inertia == pytest.approx(((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    again = fit_restarts(df.repartition(2), "v", "id", 5, starts=6, seed=3)
    assert np.allclose(again.inertia, found.inertia)


def test_fewer_rows_than_clusters(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "id long, v array<double>")
    assert fit_restarts(df, "v", "id", 3, starts=2).inertia.tolist() == [0, 0]
    with pytest.raises(ValueError, match="at least one row"):
        fit_restarts(df.limit(0), "v", "id", 3)


def test_cohort_restarts_mark_one_best_start_and_keep_its_clusters(spark, small, tmp_path):
    rows = cohort.cohort_kmeans_restarts(spark, small, str(tmp_path / "best")).collect()
    assert [r.start for r in rows] == list(range(1, 11)) and sum(r.is_best for r in rows) == 1
    best = next(r for r in rows if r.is_best)
    assert best.inertia == min(r.inertia for r in rows)
    kept = spark.read.parquet(str(tmp_path / "best")).toPandas()
    points = np.stack(kept["pcs"])
    left = 0.0
    for c in kept["cluster_id"].unique():
        own = points[kept["cluster_id"] == c]
        left += ((own - own.mean(axis=0)) ** 2).sum()
    assert best.inertia == pytest.approx(left, rel=1e-3)
    assert best.inertia < ((points - points.mean(axis=0)) ** 2).sum()
