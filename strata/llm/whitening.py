"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance of the distinct vectors is summed in one distributed pass. Its
eigenvectors come from spectral divide and conquer: the polar factor of the
shifted covariance is +1 on the eigenvectors above the shift and -1 on those
below, which gives projectors that split the space in two, again and again,
until every part is one component. The polar factor is found by dynamically
weighted Halley iterations in their QR form (QDWH). Only matrices as wide as a
vector reach the driver; the components are then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize, ship_package

EPS = np.finfo(float).eps
#: Components whose share of the total variance is below this carry rounding errors only.
LEAST_SHARE = 1e-13


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, which is its matrix sign."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = EPS
    for _ in range(12):
        # weights of the Halley step that lifts singular values from [low, 1] closest to 1
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:size] @ both[size:].T
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x = new
        low = min(1 - EPS, low * (p + q * low**2) / (1 + r * low**2))
        if moved < np.cbrt(4 * EPS) and 1 - low < 1e-8:
            break
    return x


def split_space(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift near the mean eigenvalue; None if all are equal."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size))
    if spread <= 4 * EPS * size * max(abs(mean), np.finfo(float).tiny):
        return None
    draw = np.random.default_rng(size)
    # an eigenvalue at the shift has no sign, so the shift then moves off it
    for step in (0, 1, -1, 2, -2, 3, -3, 5, -5):
        sign = polar_factor(a - (mean + step * spread / size / 16) * np.eye(size))
        above = int(round((np.trace(sign) + size) / 2))
        if 0 < above < size and np.linalg.norm(sign @ sign - np.eye(size)) < 1e-10 * size:
            upper = (sign + np.eye(size)) / 2
            basis, _ = np.linalg.qr(upper @ draw.standard_normal((size, above)))
            basis, _ = np.linalg.qr(upper @ basis, mode="complete")
            return basis[:, :above], basis[:, above:]
    return None


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns."""
    a = (covariance + covariance.T) / 2
    if not len(a):
        return np.zeros(0), np.zeros((0, 0))
    open_spaces, axes = [np.eye(len(a))], []
    while open_spaces:
        basis = open_spaces.pop()
        halves = split_space(basis.T @ a @ basis) if basis.shape[1] > 1 else None
        if halves is None:
            axes.append(basis)
        else:
            open_spaces += [basis @ half for half in halves]
    vectors = np.hstack(axes)
    # what rounding left between two axes is a small rotation in their plane; turning back by it restores full precision
    for _ in range(2):
        rest = vectors.T @ a @ vectors
        values = np.diag(rest)
        gap = values[None, :] - values[:, None]
        clear = np.abs(gap) > 1e3 * np.abs(rest)
        turn = np.where(clear & ~np.eye(len(a), dtype=bool), rest / np.where(clear, gap, 1), 0)
        vectors, r = np.linalg.qr(vectors + vectors @ turn)
        vectors *= np.sign(np.diag(r))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``count`` distinct vectors: their sum and the components that have variance."""

    count: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total: float


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor empty and holds finite numbers only."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def rows_of(column: pa.Array) -> np.ndarray:
    """A list column as a matrix with one row for each list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def centred_products(vectors: DataFrame, mean: np.ndarray, into: np.ndarray) -> np.ndarray:
    """Sum over all vectors ``x`` of the outer product of ``(x - mean) @ into`` with itself."""
    ship_package(vectors.sparkSession)
    width = into.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                moved = (rows_of(batch.column(0)) - mean) @ into
                total += moved.T @ moved
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(width * width), pa.int32()), "value": pa.array(total.ravel())})

    cells = vectors.mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    products = np.zeros(width * width)
    for r in cells:
        products[r.cell] = r.value
    return products.reshape(width, width)


def distinct_vectors(docs: DataFrame, vector_column: str) -> DataFrame:
    """Each usable vector once, written to the shared folder because several passes read it."""
    return materialize(docs.select(F.col(vector_column).alias("x")).where(usable(F.col("x"))).distinct(), "vectors")


def fit_whitening(vectors: DataFrame) -> Whitening:
    """Learn the components of a table with one column of whole-number vectors of one length.

    An empty table gives no components, and neither does a single vector.
    """
    width = vectors.agg(F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most"), F.count(F.lit(1)).alias("rows")).first()
    if not width["rows"]:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    if width["least"] != width["most"]:
        raise ValueError(f"vectors must have one length, not {width['least']} to {width['most']}")
    # whole numbers add up exactly in any order
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    sums = [int(r["sum"]) for r in sums]
    mean = np.array(sums, dtype=float) / width["rows"]
    covariance = centred_products(vectors, mean, np.eye(len(mean))) / width["rows"]
    values, axes = principal_axes(covariance)
    total = float(np.trace(covariance))
    real = values > LEAST_SHARE * total
    return Whitening(width["rows"], sums, values[real], axes[:, real], total)


def whitened(vector: Column, fitted: Whitening, components: int) -> Column:
    """The vector's scores on the first components, each divided by the component's standard deviation."""
    scaled = fitted.axes[:, :components] / np.sqrt(fitted.variances[:components])
    mean = np.array(fitted.sums, dtype=float) / max(1, fitted.count)

    @F.pandas_udf("array<double>")
    def project(vectors):
        import pandas as pd

        if not len(vectors):
            return pd.Series([], dtype=object)
        return pd.Series(list((np.stack(vectors.to_numpy()).astype(float) - mean) @ scaled), index=vectors.index)

    return project(vector)


def identity_error(vectors: DataFrame, fitted: Whitening, components: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    scaled = fitted.axes[:, :components] / np.sqrt(fitted.variances[:components])
    if not scaled.size:
        return 0.0
    mean = np.array(fitted.sums, dtype=float) / fitted.count
    return float(np.abs(centred_products(vectors, mean, scaled) / fitted.count - np.eye(scaled.shape[1])).max())


def whiten(docs: DataFrame, components: int, vector_column: str = "x") -> tuple[DataFrame, Whitening, float]:
    """Whiten a column of whole-number vectors.

    Returns the rows whose vector is usable, with ``whitened`` added (an
    existing column of that name is replaced), what was learned, and the
    measured ``identity_error``. Rows whose vector is NULL, empty or holds NULL
    or non-finite entries are left out. Repeated vectors are learned from once,
    and each row is returned. There are fewer components than asked for where
    fewer have variance. An empty table stays empty; vectors of several lengths
    are an error.
    """
    ship_package(docs.sparkSession)
    vectors = distinct_vectors(docs, vector_column)
    fitted = fit_whitening(vectors)
    found = docs.where(usable(F.col(vector_column))).withColumn("whitened", whitened(F.col(vector_column), fitted, components))
    return found, fitted, identity_error(vectors, fitted, components)


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """Whiten the ``embeddings`` table, kept as whole 256ths: one row for each vector and component.

    ``deviation`` is the exact squared distance from the mean, times the square of the number of vectors; NULL where it
    exceeds a long.
    """
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").where(usable(F.col("embedding")))
    steps = table.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 256)).alias("x"))
    found, fitted, error = whiten(steps, components)
    n = F.lit(fitted.count).cast("long")
    away = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in fitted.sums]), lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    shares = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances[:components]]).cast("array<double>")
    return found.select(
        "vec_id",
        F.aggregate(away, F.lit(0).cast("long"), lambda done, x: F.try_add(done, F.try_multiply(x, x))).alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened"),
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
