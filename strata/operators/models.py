"""Model fitting and evaluation: random forest, k-means, silhouette, binary metrics.

Estimators are Spark MLlib's, so training is distributed. Silhouette needs
pairwise distances, so it runs on a seeded sample whose size is capped by the
caller (1,000 rows by default); the sample is broadcast - its size is bounded
by that cap, not by the data - and each task scores its share of sample rows
against it with NumPy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import sample_n
from strata.session import ship_package


# ---------------------------------------------------------------- random forest


def fit_forest(
    train: DataFrame,
    vec: str,
    label: str,
    trees: int = 100,
    seed: int = 42,
    max_depth: int = 10,
):
    """Random forest classifier on a vector column; returns the fitted MLlib model."""
    rf = RandomForestClassifier(
        featuresCol=vec,
        labelCol=label,
        numTrees=trees,
        seed=seed,
        maxDepth=max_depth,
        probabilityCol="__prob",
        rawPredictionCol="__raw",
        predictionCol="prediction",
    )
    return rf.fit(train)


def forest_scores(model, df: DataFrame) -> DataFrame:
    """Adds ``prediction`` and ``probability`` (of class 1) to ``df``."""
    out = model.transform(df)
    return out.withColumn("probability", vector_to_array(F.col("__prob"))[1]).drop("__prob", "__raw")


def feature_importance(spark, model, features: Sequence[str]) -> DataFrame:
    """``(feature, importance, rank)``: impurity importance, descending, ties in table order."""
    imp = model.featureImportances.toArray()
    rows = sorted([(f, float(imp[i]), i) for i, f in enumerate(features)], key=lambda r: (-r[1], r[2]))
    return spark.createDataFrame(
        [(f, v, k + 1) for k, (f, v, _) in enumerate(rows)], "feature string, importance double, rank int"
    )


# ---------------------------------------------------------------- evaluation


def confusion_counts(df: DataFrame, label: Column, pred: Column) -> dict[str, int]:
    """TN, FP, FN, TP of a binary label/prediction pair in one aggregation."""
    y = label.cast("double") == 1.0
    p = pred.cast("double") == 1.0
    r = df.agg(
        F.count(F.when(~y & ~p, 1)).alias("tn"),
        F.count(F.when(~y & p, 1)).alias("fp"),
        F.count(F.when(y & ~p, 1)).alias("fn"),
        F.count(F.when(y & p, 1)).alias("tp"),
    ).first()
    return {k: int(r[k]) for k in ("tn", "fp", "fn", "tp")}


def binary_metrics(cells: dict[str, int]) -> dict[str, float]:
    """Accuracy, and precision, recall and F1 of class 1 (0 on an empty denominator)."""
    tn, fp, fn, tp = cells["tn"], cells["fp"], cells["fn"], cells["tp"]
    n = tn + fp + fn + tp
    acc = (tn + tp) / n if n else 0.0
    prec = tp / (tp + fp) if tp + fp else 0.0
    rec = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    return {"accuracy": acc, "precision": prec, "recall": rec, "f1": f1}


# ---------------------------------------------------------------- k-means


def fit_kmeans(df: DataFrame, arr: str, k: int, seed: int = 42, max_iter: int = 100, tol: float = 1e-6):
    """MLlib k-means (k-means|| start) on an ``array<double>`` column; returns the model."""
    vecs = df.select(array_to_vector(F.col(arr)).alias("__v"))
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="__v", predictionCol="__c")
    return km.fit(vecs)


def assign_clusters(model, df: DataFrame, arr: str, out: str = "cluster_id") -> DataFrame:
    """Cluster id of each row by a fitted k-means model."""
    return nearest_centre(df, arr, model.clusterCenters(), out)


def nearest_centre(df: DataFrame, arr: str, centres: Sequence[np.ndarray], out: str = "cluster_id") -> DataFrame:
    """Number of the nearest centre for each row (a projection with the centres as literals)."""
    a = F.col(arr)
    dists = []
    for j, c in enumerate(centres):
        d = None
        for i, ci in enumerate(c):
            t = (a[i] - F.lit(float(ci))) * (a[i] - F.lit(float(ci)))
            d = t if d is None else d + t
        dists.append(F.struct(d.alias("d"), F.lit(j).alias("j")))
    return df.withColumn(out, F.least(*dists)["j"].cast("int") if len(dists) > 1 else F.lit(0))


def kmeans_inertia(model) -> float:
    return float(model.summary.trainingCost)


# ---------------------------------------------------------------- silhouette


def _silhouette_rows(points: np.ndarray, labels: np.ndarray, mine_x: np.ndarray, mine_l: np.ndarray) -> np.ndarray:
    """Silhouette of each row in ``mine_x`` against the whole (sampled) set ``points``."""
    uniq = np.unique(labels)
    out = np.zeros(len(mine_x))
    counts = {u: int((labels == u).sum()) for u in uniq}
    for r in range(len(mine_x)):
        d = np.sqrt(((points - mine_x[r]) ** 2).sum(axis=1))
        own = mine_l[r]
        if counts[own] <= 1:
            out[r] = 0.0
            continue
        a = d[labels == own].sum() / (counts[own] - 1)
        b = min((d[labels == u].mean() for u in uniq if u != own), default=np.nan)
        if np.isnan(b):
            out[r] = 0.0
            continue
        m = max(a, b)
        out[r] = 0.0 if m == 0 else (b - a) / m
    return out


def squared_silhouette(df: DataFrame, arr: str, label: str, out: str = "silhouette") -> DataFrame:
    """Add every row's silhouette by squared Euclidean distance.

    The mean squared distance from a row to a cluster follows from the
    cluster's size, mean vector and mean squared norm, so one small aggregation
    serves rows of any number. A row alone in its cluster scores 0, as does
    every row of a single cluster. Labels are few: their figures become literals.
    """
    size = len(df.first()[arr]) if not df.isEmpty() else 0
    norm = F.aggregate(arr, F.lit(0.0), lambda s, x: s + x * x)
    means = F.array(*[F.avg(F.col(arr)[i]) for i in range(size)]) if size else F.array()
    clusters = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), means.alias("mean"), F.avg(norm).alias("norm")).collect()

    def apart(c) -> Column:
        dot = F.lit(0.0)
        for i, m in enumerate(c["mean"]):
            dot = dot + F.col(arr)[i] * F.lit(m)
        return F.greatest(F.lit(0.0), norm - 2 * dot + F.lit(c["norm"]))

    score = F.lit(0.0)
    for c in clusters:
        others = [apart(o) for o in clusters if o[label] != c[label]]
        if c["n"] > 1 and others:
            own = apart(c) * F.lit(c["n"] / (c["n"] - 1))
            near = F.least(*others) if len(others) > 1 else others[0]
            most = F.greatest(own, near)
            score = F.when(F.col(label) == c[label], F.when(most > 0, (near - own) / most).otherwise(0.0)).otherwise(score)
    return df.withColumn(out, score)


def silhouette_of(sampled: DataFrame, arr: str, label: str, id_col: str) -> DataFrame:
    """Per-row silhouette ``(id, label, silhouette)`` within an already bounded sample.

    Plain Euclidean distance, distances taken within the sample; a row alone
    in its group scores 0. The sample is broadcast and each task scores its
    share of rows against it with NumPy.
    """
    spark = sampled.sparkSession
    ship_package(spark)
    local = sampled.select(id_col, label, arr).toPandas()  # bounded by the caller's sample size
    schema = sampled.select(id_col, label).schema.add("silhouette", "double")
    if local.empty:
        return spark.createDataFrame([], schema)
    pts = np.vstack(local[arr].apply(lambda v: np.asarray(v, dtype=float)).to_numpy())
    labs = local[label].astype(str).to_numpy()
    bc = spark.sparkContext.broadcast((pts, labs))

    def score(batches):
        P, L = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.vstack(pdf[arr].apply(lambda v: np.asarray(v, dtype=float)).to_numpy())
            sil = _silhouette_rows(P, L, X, pdf[label].astype(str).to_numpy())
            yield pd.DataFrame({id_col: pdf[id_col], label: pdf[label], "silhouette": sil})

    sdf = spark.createDataFrame(local[[id_col, label, arr]], sampled.select(id_col, label, arr).schema)
    return sdf.repartition(max(1, min(8, len(local) // 125 + 1))).mapInPandas(score, schema)


def silhouette_sample(
    df: DataFrame,
    arr: str,
    label: str,
    id_col: str,
    sample: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Per-row silhouette over a seeded uniform sample of ``min(sample, n)`` rows
    (see ``silhouette_of``); the sample bounds the quadratic cost."""
    return silhouette_of(sample_n(df.select(id_col, label, arr), sample, id_col, seed), arr, label, id_col)


def confusion_matrix(df: DataFrame, label: Column, pred: Column) -> DataFrame:
    """``(cell, count, share)`` for tn, fp, fn, tp; shares are of all rows; zero-filled."""
    cells = confusion_counts(df, label, pred)
    n = sum(cells.values())
    return df.sparkSession.createDataFrame(
        [(k, cells[k], (cells[k] / n) if n else 0.0) for k in ("tn", "fp", "fn", "tp")],
        "cell string, count bigint, share double",
    )


def kmeans_sweep(
    df: DataFrame, arr: str, id_col: str, ks=range(2, 7), sample: int = 1000, seed: int = 42
) -> DataFrame:
    """Elbow table ``(k, inertia, silhouette)``: k-means per k, silhouette on a seeded sample."""
    spark = df.sparkSession
    # the seeded sample does not depend on k: draw it once (at most `sample` rows)
    local = sample_n(df.select(id_col, arr), sample, id_col, seed).toPandas()
    sampled = spark.createDataFrame(local, df.select(id_col, arr).schema)
    rows = []
    for k in ks:
        model = fit_kmeans(df, arr, int(k), seed)
        lab = assign_clusters(model, sampled, arr).withColumn("__cl", F.col("cluster_id").cast("string"))
        sil = silhouette_of(lab, arr, "__cl", id_col).agg(F.avg("silhouette")).first()[0]
        rows.append((int(k), kmeans_inertia(model), float(sil) if sil is not None else None))
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")
