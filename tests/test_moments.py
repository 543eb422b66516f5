"""Moments of many columns in one pass, against NumPy on the whole table."""

import numpy as np
import pytest

from strata.operators.moments import fit_moments, no_rows, summarise


def test_moments_of_parts_merge_to_those_of_the_whole():
    rng = np.random.default_rng(3)
    x = rng.normal(loc=1e6, size=(500, 4))
    x[rng.random(x.shape) < 0.1] = np.nan
    found = no_rows(4)
    for part in np.array_split(x, [3, 4, 200]):
        found = found.merge(summarise(part))
    for i in range(4):
        for j in range(4):
            both = x[~np.isnan(x[:, i]) & ~np.isnan(x[:, j])]
            a, b = both[:, i], both[:, j]
            assert found.rows[i, j] == len(both)
            assert found.mean[i, j] == pytest.approx(a.mean(), rel=1e-14)
            assert found.covariance()[i, j] == pytest.approx(np.cov(a, b)[0, 1], abs=1e-9)
            assert found.correlation()[i, j] == pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-9)
            assert (found.least[i, j], found.most[i, j]) == (a.min(), a.max())


def test_moments_over_many_tasks(spark):
    x = np.random.default_rng(4).normal(size=(300, 3))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, `b.c` double, d double").repartition(40)
    assert fit_moments(df).covariance() == pytest.approx(np.cov(x, rowvar=False))


def test_moments_without_values(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "a double, b double")
    found = fit_moments(df)
    assert found.rows.tolist() == [[0, 0], [0, 2]]
    assert np.isnan(found.correlation()[0]).all() and found.correlation()[1, 1] == 1.0
    assert fit_moments(df.limit(0)).rows.sum() == 0
