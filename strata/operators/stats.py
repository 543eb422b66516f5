"""Per-feature and per-group statistics, all in long form.

Every function here runs a fixed number of Spark jobs however many features it
covers: the wide table is unpivoted into ``(group..., feature, value)`` inside
the scan stage, partial aggregation runs before the shuffle, and only
``groups x features`` rows cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import col, nan_to_null
from strata.operators.joins import join_keys
from strata.operators.moments import fit_moments
from strata.operators.quantiles import exact_quantiles
from strata.operators.reshape import unpivot_features


def feature_grid(groups: DataFrame, features: Sequence[str], feature_col: str = "feature") -> DataFrame:
    """Every (group..., feature) combination: distinct groups, each with all features."""
    return groups.select(*groups.columns, F.explode(F.array(*[F.lit(f) for f in features])).alias(feature_col))


def describe_by(df: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per (group, feature).

    NaN counts as NULL and NULL values are skipped. A group whose values of a
    feature are all NULL gets a row with NULL statistics (count 0).
    """
    long = unpivot_features(df, [group], features)
    basic = long.groupBy(group, "feature").agg(
        F.count("value").alias("values"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = (
        exact_quantiles(long, [group, "feature"], [0.25, 0.5, 0.75], "interpolated")
        .groupBy(group, "feature")
        .agg(
            F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
            F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median"),
            F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"),
        )
    )
    grid = feature_grid(df.select(group).distinct(), features)
    out = join_keys(join_keys(grid, basic, [group, "feature"], "left"), qs, [group, "feature"], "left")
    return out.select(
        group,
        "feature",
        F.coalesce("values", F.lit(0)).cast("long").alias("values"),
        "mean",
        "std",
        "min",
        "q1",
        "median",
        "q3",
        "max",
    )


def group_stats(df: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min and max per (group, feature); a group without values has a row with count 0."""
    long = unpivot_features(df, [group], features, drop_nulls=False)
    return long.groupBy(group, "feature").agg(
        F.count("value").alias("values"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def fisher_ratio(
    df: DataFrame,
    label: str,
    a: str,
    b: str,
    features: Sequence[str],
    eps: float = 1e-9,
) -> DataFrame:
    """``(mean_a - mean_b)^2 / (var_a + var_b + eps)`` per feature with its rank.

    Sample variances over each class's non-NULL values; NULL when either class
    has fewer than 2 values. Rank 1 is the largest ratio; ties keep table order;
    NULL ratios rank last.
    """
    long = unpivot_features(df.filter(col(label).isin(a, b)), [label], features)
    is_a = F.col(label) == a
    is_b = F.col(label) == b
    st = long.groupBy("feature").agg(
        F.count(F.when(is_a, F.col("value"))).alias("n_a"),
        F.count(F.when(is_b, F.col("value"))).alias("n_b"),
        F.avg(F.when(is_a, F.col("value"))).alias("m_a"),
        F.avg(F.when(is_b, F.col("value"))).alias("m_b"),
        F.var_samp(F.when(is_a, F.col("value"))).alias("v_a"),
        F.var_samp(F.when(is_b, F.col("value"))).alias("v_b"),
    )
    ratio = F.when(
        (F.col("n_a") >= 2) & (F.col("n_b") >= 2),
        F.pow(F.col("m_a") - F.col("m_b"), 2) / (F.col("v_a") + F.col("v_b") + F.lit(eps)),
    )
    spark = df.sparkSession
    order = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, position int")
    # one row per feature: this window sorts only len(features) rows
    w = Window.orderBy(F.col("fisher_ratio").desc_nulls_last(), F.col("position"))
    return (
        order.join(st.select("feature", ratio.alias("fisher_ratio")), "feature", "left")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("feature", "fisher_ratio", "rank")
    )


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included), on pairwise-complete rows.

    The rows are read once; the result has one row per pair of features. r is
    NULL when fewer than 2 complete rows exist or either side has a single
    value on them.
    """
    found = fit_moments(df.select(*[col(f) for f in features]))
    r = found.correlation()
    pairs = [
        (a, b, None if np.isnan(r[i, j]) else float(r[i, j]), int(found.rows[i, j]))
        for i, a in enumerate(features)
        for j, b in enumerate(features)
    ]
    return df.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string, r double, n long")


def correlated_pairs(df: DataFrame, features: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """Unordered pairs with ``abs(r) > threshold``; var1 is the later feature in table order."""
    features = list(features)
    pos = {f: i for i, f in enumerate(features)}
    cm = correlation_matrix(df, features)
    spark = df.sparkSession
    order = spark.createDataFrame(list(pos.items()), "feature string, position int")
    a = order.withColumnRenamed("feature", "feature_a").withColumnRenamed("position", "pa")
    b = order.withColumnRenamed("feature", "feature_b").withColumnRenamed("position", "pb")
    return (
        cm.join(F.broadcast(a), "feature_a")
        .join(F.broadcast(b), "feature_b")
        .filter((F.col("pa") > F.col("pb")) & (F.abs(F.col("r")) > threshold))
        .select(F.col("feature_a").alias("var1"), F.col("feature_b").alias("var2"), "r")
    )


def standardized_group_means(df: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """Per (group, feature): (group mean - global mean) / global population std.

    One scan: a rollup over (feature, group) yields the per-group and the
    per-feature moments together. NULL when the std is 0 or the group has no
    value.
    """
    long = unpivot_features(df, [group], features)
    moments = long.rollup("feature", group).agg(
        F.sum("value").alias("s"),
        F.count("value").alias("c"),
        F.avg("value").alias("mu"),
        F.stddev_pop("value").alias("sigma"),
        F.grouping("feature").alias("gf"),
        F.grouping(group).alias("gg"),
    ).filter(F.col("gf") == 0).cache()
    g = moments.filter(F.col("gg") == 0).select(group, "feature", "s", "c")
    glob = moments.filter(F.col("gg") == 1).select("feature", "mu", "sigma")
    grid = feature_grid(df.select(group).distinct(), features)
    j = join_keys(grid, g, [group, "feature"], "left").join(glob, "feature", "left")
    z = F.when(
        (F.col("c") > 0) & (F.col("sigma") > 0),
        (F.col("s") / F.col("c") - F.col("mu")) / F.col("sigma"),
    )
    return j.select(group, "feature", z.alias("mean_scaled_value"))


def box_stats(df: DataFrame, group: str, features: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Box-plot table per (group, feature) with at least one value.

    Interpolated quartiles; whiskers are the most extreme values within
    ``whisker * IQR`` of the box; ``outliers`` counts values beyond them.
    """
    long = unpivot_features(df, [group], features)
    keys = [group, "feature"]
    qs = (
        exact_quantiles(long, keys, [0.25, 0.5, 0.75], "interpolated")
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
            F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median"),
            F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"),
        )
        .withColumn("lf", F.col("q1") - whisker * (F.col("q3") - F.col("q1")))
        .withColumn("uf", F.col("q3") + whisker * (F.col("q3") - F.col("q1")))
    )
    v = F.col("value")
    # Values below the lower whisker are exactly those below the lower fence
    # (the whisker is the smallest value at or above it), and likewise above,
    # so one aggregation gives whiskers and outlier counts.
    # the quartile table has a row per group and feature
    w = join_keys(long, F.broadcast(qs), keys).groupBy(*keys).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("uf"), v)).alias("upper_whisker"),
        F.count(F.when((v < F.col("lf")) | (v > F.col("uf")), F.lit(1))).cast("long").alias("outliers"),
    )
    return w.select(*keys, "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def _kernel_partials(group: str, params: dict, points: int):
    """Per-batch Gaussian kernel sums on each (group, feature) grid, by NumPy broadcasting."""
    import numpy as np
    import pandas as pd

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            for (g, f), part in pdf.groupby([group, "feature"], dropna=False, sort=False):
                key = (g, f)
                if key not in params:
                    continue
                h, lo, step = params[key]
                grid = lo + step * np.arange(points)
                v = part["value"].to_numpy(dtype=float)
                # chunks bound the (values x grid) matrix held at once
                total = acc.get(key, np.zeros(points))
                for k in range(0, len(v), 4096):
                    u = (grid[None, :] - v[k : k + 4096, None]) / h
                    total = total + np.exp(-0.5 * u * u).sum(axis=0)
                acc[key] = total
        if not acc:
            return
        rows = [(g, f, i, float(lo_step[1] + lo_step[2] * i), float(tot[i]))
                for (g, f), tot in acc.items()
                for lo_step in [params[(g, f)]]
                for i in range(points)]
        yield pd.DataFrame(rows, columns=[group, "feature", "point_index", "x", "k"])

    return run


def kernel_density(
    df: DataFrame,
    group: str,
    features: Sequence[str],
    points: int = 100,
) -> DataFrame:
    """Gaussian kernel density per (group, feature) on a shared evenly spaced grid.

    The grid spans the feature's minimum to maximum over all groups. Bandwidth
    is Silverman's rule ``1.06 * s * n^(-1/5)`` per group; groups with fewer
    than 2 values or ``s = 0`` get no rows, nor do rows with a NULL group.
    One aggregation finds grids and
    bandwidths (a row per group and feature, sent to the tasks); each task
    then sums the kernels of its values on every grid point with NumPy and
    emits one row per grid point, and Spark adds the partial sums.
    """
    from strata.session import ship_package

    spark = df.sparkSession
    ship_package(spark)
    long = unpivot_features(df.filter(col(group).isNotNull()), [group], features)
    # one scan: per-feature span and per-group bandwidth inputs from a rollup
    moments = (
        long.rollup("feature", group)
        .agg(
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
            F.count("value").alias("n"),
            F.stddev_samp("value").alias("s"),
            F.grouping("feature").alias("gf"),
            F.grouping(group).alias("gg"),
        )
        .filter(F.col("gf") == 0)
        .collect()  # one row per group and feature, plus one per feature
    )
    span = {r["feature"]: (r["lo"], r["hi"]) for r in moments if r["gg"] == 1}
    params = {}
    norms = []
    for r in moments:
        if r["gg"] == 1 or r["n"] < 2 or r["s"] is None or not r["s"] > 0:
            continue
        lo, hi = span[r["feature"]]
        h = 1.06 * float(r["s"]) * float(r["n"]) ** -0.2
        step = (hi - lo) / (points - 1) if points > 1 else 0.0
        params[(r[group], r["feature"])] = (h, float(lo), float(step))
        norms.append((r[group], r["feature"], float(r["n"]) * h))
    gtype = df.schema[group].dataType.simpleString()
    schema = f"{group} {gtype}, feature string, point_index int, x double, k double"
    if not params:
        return spark.createDataFrame([], f"{group} {gtype}, feature string, point_index int, x double, density double")
    partial = long.mapInPandas(_kernel_partials(group, params, points), schema)
    sums = partial.groupBy(group, "feature", "point_index").agg(F.first("x").alias("x"), F.sum("k").alias("k"))
    nh = spark.createDataFrame(norms, f"{group} {gtype}, feature string, nh double")
    inv_sqrt_2pi = 0.3989422804014327
    return join_keys(sums, nh, [group, "feature"]).select(
        group,
        "feature",
        F.col("point_index").cast("int"),
        "x",
        (F.col("k") * F.lit(inv_sqrt_2pi) / F.col("nh")).alias("density"),
    )


def class_balance(df: DataFrame, label: Column | str, name: str = "label", count_name: str = "rows") -> DataFrame:
    """Rows and percent of all rows per value of ``label`` (NULL is its own value), largest first."""
    c = F.col(label) if isinstance(label, str) else label
    counts = df.groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    # the window and the sort run over one row per class, not per input row
    shares = counts.select(name, F.col(count_name).cast("long"), (F.lit(100.0) * F.col(count_name) / total).alias("pct"))
    return shares.orderBy(F.col(count_name).desc(), name)


def crosstab(df: DataFrame, row: str, column: str, count_name: str = "rows") -> DataFrame:
    """Counts for every (row value, column value) pair seen anywhere, zero-filled.

    One aggregation counts the pairs; the zeros come from the distinct values
    of both columns, which are as few as the result's rows and columns.
    """
    counts = df.groupBy(row, column).agg(F.count(F.lit(1)).alias(count_name))
    grid = counts.select(row).distinct().crossJoin(F.broadcast(counts.select(column).distinct()))
    cells = join_keys(grid, counts, [row, column], "left")
    return cells.select(row, column, F.coalesce(count_name, F.lit(0)).cast("long").alias(count_name))
