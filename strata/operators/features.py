"""Feature vectors, standardisation and principal components.

Fits are distributed aggregations (column moments and the covariance matrix)
whose results are sized by the number of features, never by rows. Scores are applied with one projection per row. Fitted parameters come
back as small NumPy arrays so callers can report them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import col, nan_to_null
from strata.operators.moments import fit_moments


def assemble(df: DataFrame, features: Sequence[str], out: str = "vec", invalid: str = "skip") -> DataFrame:
    """Pack feature columns into one MLlib vector.

    ``invalid="skip"`` drops rows with a NULL or NaN feature, ``"error"`` fails on them,
    ``"keep"`` keeps NaN.
    """
    tmp = [f"__f{i}" for i in range(len(features))]
    renamed = df.select("*", *[col(f).cast("double").alias(t) for f, t in zip(features, tmp)])
    va = VectorAssembler(inputCols=tmp, outputCol=out, handleInvalid=invalid)
    return va.transform(renamed).drop(*tmp)


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows whose features are all non-NULL and not NaN."""
    cond = F.lit(True)
    for f in features:
        cond = cond & nan_to_null(col(f)).isNotNull()
    return df.filter(cond)


@dataclass
class Standardizer:
    """Fitted per-feature centre and scale."""

    mean: np.ndarray
    std: np.ndarray
    center: bool
    ddof: int

    def constant(self) -> list[int]:
        return [i for i, s in enumerate(self.std) if not s > 0]


def fit_standardizer(df: DataFrame, vec: str, center: bool = True, ddof: int = 1) -> Standardizer:
    """Column means and standard deviations of a vector column (one distributed pass).

    ``ddof=1`` gives the sample deviation, ``ddof=0`` the population one.
    """
    model = StandardScaler(inputCol=vec, outputCol="__unused", withMean=center, withStd=True).fit(df)
    mean = np.array(model.mean.toArray())
    std = np.array(model.std.toArray())
    if ddof == 0:
        n = df.count()
        if n > 1:
            std = std * np.sqrt((n - 1) / n)
    return Standardizer(mean, std, center, ddof)


def scaled_array(arr: Column, mean: np.ndarray, std: np.ndarray) -> Column:
    """An array's values less their means, over their deviations; NULL where the deviation is 0."""
    means = F.array(*[F.lit(float(m)) for m in mean])
    stds = F.array(*[F.lit(float(s)) for s in std])
    return F.transform(arr, lambda x, i: F.when(stds[i] > 0, (x - means[i]) / stds[i]))


def standardized_array(vec: Column, st: Standardizer) -> Column:
    """Standardised values as ``array<double>``; a constant feature gives NULL."""
    return scaled_array(vector_to_array(vec), st.mean if st.center else st.mean * 0, st.std)


@dataclass
class Components:
    """Principal axes (columns of ``loadings``), the covariance eigenvalues and the features' means."""

    loadings: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    mean: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        return self.eigenvalues / self.total_variance if self.total_variance > 0 else self.eigenvalues * 0


def principal_axes(covariance: np.ndarray, k: int, mean: np.ndarray) -> Components:
    """Top-``k`` eigenvectors of a covariance matrix.

    Signs are fixed so each axis's largest-magnitude loading is positive.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    if vectors.size:
        largest = np.abs(vectors).argmax(axis=0)
        vectors = vectors * np.where(vectors[largest, np.arange(vectors.shape[1])] < 0, -1.0, 1.0)
    return Components(vectors, np.maximum(values, 0.0), float(np.trace(covariance)), mean)


def fit_pca(df: DataFrame, arr: str, k: int) -> Components:
    """Top-``k`` principal axes of an ``array<double>`` column, from one pass over the rows.

    Only the covariance matrix, sized by the number of features, reaches the
    driver. Rows must have no NULL entry.
    """
    first = df.select(F.size(arr)).first()
    p = first[0] if first else 0
    if p == 0:
        return principal_axes(np.zeros((0, 0)), k, np.zeros(0))
    found = fit_moments(df.select(*[F.col(arr)[i].alias(f"v{i}") for i in range(p)]))
    return principal_axes(found.covariance(), k, np.diag(found.mean))


def project(arr: Column, comps: Components, k: int | None = None, center: np.ndarray | None = None) -> list[Column]:
    """Scores on the first ``k`` components, as one double column per component."""
    k = comps.loadings.shape[1] if k is None else k
    out = []
    for j in range(k):
        w = comps.loadings[:, j]
        terms = None
        for i, wi in enumerate(w):
            x = arr[i] if center is None else (arr[i] - F.lit(float(center[i])))
            t = x * F.lit(float(wi))
            terms = t if terms is None else terms + t
        out.append(terms if terms is not None else F.lit(0.0))
    return out


def explained_variance(spark, comps: Components) -> DataFrame:
    """``(component, eigenvalue, pct, cumulative_pct)`` of fitted components."""
    ev = comps.eigenvalues
    pct = 100.0 * comps.explained
    cum = np.cumsum(pct)
    rows = [(j + 1, float(ev[j]), float(pct[j]), float(cum[j])) for j in range(len(ev))]
    return spark.createDataFrame(rows, "component int, eigenvalue double, pct double, cumulative_pct double")
