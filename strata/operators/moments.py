"""Means, deviations and co-moments of many columns in one pass over the rows.

Every task reduces its rows to a few matrices, sized by the number of columns,
with matrix products. Such summaries of two sets of rows merge exactly into
that of both (the parallel form of the variance formula), so they combine in
any order, first across tasks and at last, a handful of them, at the caller.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ship_package

#: Tasks that merge the summaries of all others; as many summaries reach the caller.
MERGING_TASKS = 16
#: Most values summarised at once, which bounds a task's memory.
BLOCK_VALUES = 1 << 20


@dataclass
class Moments:
    """Square matrices over pairs of columns; entry (i, j) covers the rows that hold both values.

    ``rows`` counts them; ``mean``, ``spread`` (sum of squared deviations),
    ``least`` and ``most`` describe column i on them, and ``joint`` sums the
    products of both columns' deviations.
    """

    rows: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    joint: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def stacked(self) -> np.ndarray:
        return np.stack([self.rows, self.mean, self.spread, self.joint, self.least, self.most])

    def merge(self, other: Moments) -> Moments:
        rows = self.rows + other.rows
        share = other.rows / np.maximum(rows, 1)
        gap = other.mean - self.mean
        weight = self.rows * share
        return Moments(
            rows,
            self.mean + gap * share,
            self.spread + other.spread + gap * gap * weight,
            self.joint + other.joint + gap * gap.T * weight,
            np.minimum(self.least, other.least),
            np.maximum(self.most, other.most),
        )

    def covariance(self) -> np.ndarray:
        """Sample covariance; 0 where fewer than two rows hold both values."""
        return self.joint / np.maximum(self.rows - 1, 1)

    def correlation(self) -> np.ndarray:
        """Pearson correlation; NaN below two rows or where a side has a single value on them."""
        varies = (self.rows >= 2) & (self.least < self.most)
        scale = np.sqrt(self.spread * self.spread.T)
        known = varies & varies.T & (scale > 0)
        return np.where(known, np.clip(self.joint / np.where(known, scale, 1.0), -1.0, 1.0), np.nan)


def no_rows(columns: int) -> Moments:
    zero = np.zeros((columns, columns))
    return Moments(zero, zero, zero, zero, zero + np.inf, zero - np.inf)


def summarise(x: np.ndarray) -> Moments:
    """Moments of a block of rows, in which NaN marks a missing value."""
    held = ~np.isnan(x)
    w = held.astype(float)
    centre = np.where(held, x, 0.0).sum(axis=0) / np.maximum(w.sum(axis=0), 1)
    d = np.where(held, x - centre, 0.0)
    rows = w.T @ w
    shift = (d.T @ w) / np.maximum(rows, 1)
    least = np.repeat(np.where(held, x, np.inf).min(axis=0)[:, None], x.shape[1], axis=1)
    most = np.repeat(np.where(held, x, -np.inf).max(axis=0)[:, None], x.shape[1], axis=1)
    for j in np.flatnonzero(~held.all(axis=0)):
        both = held & held[:, [j]]
        least[:, j] = np.where(both, x, np.inf).min(axis=0)
        most[:, j] = np.where(both, x, -np.inf).max(axis=0)
    return Moments(
        rows,
        np.where(rows > 0, centre[:, None] + shift, 0.0),
        np.maximum((d * d).T @ w - rows * shift * shift, 0.0),
        d.T @ d - rows * shift * shift.T,
        least,
        most,
    )


def fit_moments(df: DataFrame) -> Moments:
    """Moments of all columns of ``df``, which must be numeric; NULL and NaN are missing values."""
    ship_package(df.sparkSession)
    columns = len(df.columns)

    def as_batch(found: Moments) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"found": pa.array([found.stacked().tobytes()], pa.binary())})

    def from_bytes(raw: bytes) -> Moments:
        return Moments(*np.frombuffer(raw).reshape(6, columns, columns))

    def merged(found: Iterable[Moments]) -> Moments:
        return reduce(Moments.merge, found, no_rows(columns))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        step = max(1, BLOCK_VALUES // columns)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                yield np.column_stack([c.to_numpy(zero_copy_only=False) for c in part.columns])

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield as_batch(merged(summarise(x) for x in blocks(batches)))

    def merges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield as_batch(merged(from_bytes(raw) for batch in batches for raw in batch["found"].to_pylist()))

    values = df.toDF(*[f"v{i}" for i in range(columns)]).select(*[F.col(f"v{i}").cast("double") for i in range(columns)])
    partial = values.mapInArrow(summaries, "found binary").repartition(MERGING_TASKS, F.xxhash64("found"))
    return merged(from_bytes(bytes(r.found)) for r in partial.mapInArrow(merges, "found binary").collect())
