"""K-means from several random starts at once.

A single start can end in a poor solution. Running the starts one after the
other reads the data again for each of them; here every pass over the data
moves the centres of all starts, so ten starts cost about as many passes as the
slowest of them. Each task sends one small table of sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import col
from strata.operators.ranking import sample_n
from strata.session import ship_package

SEEDING_ROWS = 1000


@dataclass(frozen=True)
class Restarts:
    """Final centres of every start (starts x k x dimensions) and the squared distances they leave."""

    centres: np.ndarray
    inertia: np.ndarray

    @property
    def best(self) -> int:
        """The start with the least inertia; the first of equal ones."""
        return int(np.argmin(self.inertia))


def seed_centres(sample: np.ndarray, k: int, draw: np.random.Generator) -> np.ndarray:
    """Random rows as first centres, far ones likelier (k-means++)."""
    chosen = [sample[draw.integers(len(sample))]]
    while len(chosen) < k:
        away = np.min([((sample - c) ** 2).sum(axis=1) for c in chosen], axis=0)
        chosen.append(sample[draw.choice(len(sample), p=away / away.sum()) if away.sum() > 0 else draw.integers(len(sample))])
    return np.array(chosen)


def assignment_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per start and cluster: number of nearest points, their squared distances and their sum."""
    starts, k, size = centres.shape
    sums = np.zeros((starts, k, size + 2))
    for s in range(starts):
        apart = ((points[:, None, :] - centres[s]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        sums[s, :, 0] = np.bincount(nearest, minlength=k)
        sums[s, :, 1] = np.bincount(nearest, weights=apart.min(axis=1), minlength=k)
        for d in range(size):
            sums[s, :, d + 2] = np.bincount(nearest, weights=points[:, d], minlength=k)
    return sums


def fit_restarts(df: DataFrame, arr: str, id_col: str, k: int, starts: int = 10, seed: int = 42, max_passes: int = 200, tolerance: float = 1e-4) -> Restarts:
    """Run k-means on an ``array<double>`` column from ``starts`` seeded starts over all rows.

    First centres come from a seeded sample of 1,000 rows. Passes end when no
    centre moves farther than ``tolerance`` times the sample's spread. A
    cluster that loses all its rows keeps its centre. An empty table has no result.
    """
    ship_package(df.sparkSession)
    sample = np.array([r[0] for r in sample_n(df.select(arr, id_col), SEEDING_ROWS, id_col, seed).select(arr).collect()], dtype=float)
    if not len(sample):
        raise ValueError("k-means needs at least one row")
    draw = np.random.default_rng(seed)
    # the sample comes in any order, the starts must not
    sample = sample[np.lexsort(sample.T)]
    centres = np.array([seed_centres(sample, k, draw) for _ in range(starts)])
    still = tolerance * max(float(sample.std()), np.finfo(float).tiny)
    points = df.select(col(arr))
    for _ in range(max_passes):
        shape = (starts, k, sample.shape[1] + 2)

        def run(batches: Iterable[pa.RecordBatch], centres: np.ndarray = centres, shape: tuple = shape) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                if batch.num_rows:
                    flat = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                    total += assignment_sums(flat.reshape(batch.num_rows, -1), centres)
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(total.size), pa.int32()), "value": pa.array(total.ravel())})

        cells = points.mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
        sums = np.zeros(int(np.prod(shape)))
        for r in cells:
            sums[r.cell] = r.value
        sums = sums.reshape(shape)
        inertia = sums[:, :, 1].sum(axis=1)
        count = sums[:, :, :1]
        moved = np.where(count > 0, sums[:, :, 2:] / np.maximum(count, 1), centres)
        farthest = np.sqrt(((moved - centres) ** 2).sum(axis=2)).max()
        if farthest <= still:
            break
        centres = moved
    return Restarts(centres, inertia)
