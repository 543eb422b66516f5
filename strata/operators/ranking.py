"""Orderings at scale: running sums, ROC curves and AUC, seeded splits and samples.

A running sum over a sorted column is usually written as an unpartitioned
window, which moves the whole table into one task. ``cumulative_counts``
instead:

1. collapses the input to one row per (key, distinct value) with a
   map-side-combined ``groupBy``;
2. writes these rows in ranges of keys and values, as many as their size asks for;
3. sums up inside each range, and adds the totals of the ranges before it.

Seeded selection (``hash_unit``) derives a row's random number from a hash of
the seed and its id, so splits and samples never depend on partitioning or row
order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import col
from strata.operators.joins import join_keys
from strata.operators.quantiles import exact_quantiles
from strata.session import materialize

def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value: str, counts: Sequence[str], descending: bool = False
) -> DataFrame:
    """Per (keys, distinct value): the summed ``counts`` columns and their running sums.

    Running sums include the current value and every value before it in the
    chosen direction. Output columns: keys, value, each count ``c``, and
    ``cum_c`` for each.
    """
    keys = list(keys)
    order = F.col(value).desc() if descending else F.col(value).asc()
    per_value = df.groupBy(*keys, value).agg(*[F.sum(c).alias(c) for c in counts])
    # written, because Spark may draw other range borders when it runs the plan again
    ranges = materialize(
        per_value.repartitionByRange(*[F.col(k) for k in keys], order).withColumn("__range", F.spark_partition_id()), "value-ranges"
    )
    totals = ranges.groupBy(*keys, "__range").agg(*[F.sum(c).alias(f"__t_{c}") for c in counts])
    # one row per key and range that holds it
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, "__range", *[F.coalesce(F.sum(f"__t_{c}").over(earlier), F.lit(0)).alias(f"__o_{c}") for c in counts])
    within = Window.partitionBy(*keys, "__range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    sums = ranges.select("*", *[F.sum(c).over(within).alias(f"__w_{c}") for c in counts])
    return join_keys(sums, before, [*keys, "__range"]).select(
        *keys, value, *counts, *[(F.col(f"__w_{c}") + F.col(f"__o_{c}")).alias(f"cum_{c}") for c in counts]
    )


def _label_counts(df: DataFrame, keys: Sequence[str], label: Column, score: str) -> DataFrame:
    return df.filter(F.col(score).isNotNull() & label.isNotNull()).select(
        *keys,
        F.col(score).alias("score"),
        F.when(label, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("pos"),
        F.when(label, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("neg"),
    )


def roc_auc(df: DataFrame, keys: Sequence[str], label: Column, score: str = "score") -> DataFrame:
    """Area under the ROC curve per key group: ``(keys..., auc, positives, negatives)``.

    ``label`` is a boolean column (True = positive; NULL rows are skipped). AUC
    is the share of (positive, negative) pairs where the positive scores higher,
    ties counting one half, computed from running counts of negatives below
    each distinct score. NULL when either class is absent.
    """
    keys = list(keys)
    lc = _label_counts(df, keys, label, score)
    cum = cumulative_counts(lc, keys, "score", ["pos", "neg"])
    contrib = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.lit(0.5) * F.col("neg"))
    agg = cum.groupBy(*keys).agg(
        F.sum(contrib).alias("__u"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("__u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return agg.select(*keys, auc.alias("auc"), F.col("positives").cast("long"), F.col("negatives").cast("long"))


def roc_curve(df: DataFrame, label: Column, score: str = "score", keys: Sequence[str] = ()) -> DataFrame:
    """ROC points ``(keys..., threshold, fpr, tpr)``: one per distinct score plus the origin.

    ``fpr``/``tpr`` are the shares of negatives/positives scoring at or above the
    threshold. Collinear points are kept. The origin row has a NULL threshold.
    """
    keys = list(keys)
    lc = _label_counts(df, keys, label, score)
    cum = cumulative_counts(lc, keys, "score", ["pos", "neg"], descending=True)
    tot = lc.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if keys:
        with_tot = join_keys(cum, tot, keys)
    else:
        # the two class totals are scalars
        t = tot.first()
        p_, n_ = int(t["P"] or 0), int(t["N"] or 0)
        with_tot = cum.withColumn("P", F.lit(p_)).withColumn("N", F.lit(n_))
    pts = with_tot.select(
        *keys,
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("tpr"),
    )
    origin = tot.select(
        *keys,
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return pts.unionByName(origin)


def hash_unit(seed: int, *cols: Column) -> Column:
    """A uniform number in [0, 1) derived from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    # keep 53 bits so the double is exact and uniform
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def hash_split(df: DataFrame, id_col: str, test: float = 0.2, seed: int = 42, tag_col: str = "dataset_split") -> DataFrame:
    """Per-row random split: 'test' with probability ``test``, else 'train'.

    Depends only on the seed and the id (plus the whole row for NULL ids), never on partitioning.
    """
    u = hash_unit(seed, col(id_col), F.xxhash64(*[col(c) for c in df.columns]))
    u = F.when(col(id_col).isNotNull(), hash_unit(seed, col(id_col))).otherwise(u)
    return df.withColumn(tag_col, F.when(u < test, F.lit("test")).otherwise(F.lit("train")))


def sort_key(seed: int, id_col: str, df: DataFrame) -> Column:
    """Seeded random sort key of a row: a hash of seed and id, tie-broken by the whole row."""
    return F.struct(
        F.xxhash64(F.lit(seed), col(id_col)).alias("h"),
        col(id_col).alias("id"),
        F.xxhash64(F.lit(seed), *[col(c) for c in df.columns]).alias("row"),
    )


def exact_split(
    df: DataFrame, id_col: str, test: float = 0.2, seed: int = 42, tag_col: str = "dataset_split"
) -> DataFrame:
    """Exact-size random split: the ``ceil(test * n)`` rows with the smallest seeded
    hash form the test set, the rest train.

    The cut-off hash is found by exact selection (sketch bracket, then counting),
    not by sorting the table, so no task ever holds all rows.
    """
    # 53 bits of the seeded hash: exact as a double, so the cut-off compares
    # exactly. Rows without an id hash by their whole row, so they spread like
    # the others instead of all tying at one value.
    row_hash = F.xxhash64(F.lit(seed), *[col(c) for c in df.columns])
    h = F.when(col(id_col).isNotNull(), F.xxhash64(F.lit(seed), col(id_col))).otherwise(row_hash)
    keyed = df.withColumn("__h", F.shiftrightunsigned(h, 11).cast("double"))
    n = keyed.count()
    k = math.ceil(test * n - 1e-9)
    if k <= 0:
        return keyed.drop("__h").withColumn(tag_col, F.lit("train"))
    if k >= n:
        return keyed.drop("__h").withColumn(tag_col, F.lit("test"))
    # the k-th smallest hash, by exact selection
    cut = exact_quantiles(keyed.select(F.col("__h").alias("value")), [], [k / n], "observed").collect()[0]["quantile"]
    need = k - keyed.filter(F.col("__h") < cut).count()
    ties = keyed.filter(F.col("__h") == cut).withColumn(
        "__h2", F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), *[col(c) for c in df.columns]), 11).cast("double")
    )
    m = ties.count()
    if need >= m:
        ties = ties.withColumn(tag_col, F.lit("test"))
    else:
        # Repeated ids tie on the id hash; a second exact selection on a
        # whole-row hash splits them. Only identical rows can still tie there,
        # and those are numbered among themselves.
        cut2 = exact_quantiles(ties.select(F.col("__h2").alias("value")), [], [need / m], "observed").collect()[0]["quantile"]
        need2 = need - ties.filter(F.col("__h2") < cut2).count()
        same = Window.partitionBy("__h2").orderBy("__h2")
        ranked = ties.withColumn("__r", F.when(F.col("__h2") == cut2, F.row_number().over(same)))
        ties = ranked.withColumn(
            tag_col,
            F.when((F.col("__h2") < cut2) | ((F.col("__h2") == cut2) & (F.col("__r") <= need2)), F.lit("test")).otherwise(
                F.lit("train")
            ),
        ).drop("__r")
    rest = keyed.filter(F.col("__h") != cut).withColumn(
        tag_col, F.when(F.col("__h") < cut, F.lit("test")).otherwise(F.lit("train"))
    )
    return rest.unionByName(ties.drop("__h2")).drop("__h")


def sample_n(df: DataFrame, n: int, id_col: str, seed: int = 42) -> DataFrame:
    """Seeded uniform sample of ``min(n, rows)`` rows without replacement.

    Sorting by a seeded hash and keeping the first ``n`` is a top-k: each task
    keeps only its ``n`` best rows before the merge.
    """
    return df.orderBy(sort_key(seed, id_col, df)).limit(n)


def top_k(df: DataFrame, score: str, k: int, tiebreak: str) -> DataFrame:
    """The ``k`` rows with the largest score, ties by ``tiebreak`` ascending."""
    return df.orderBy(F.col(score).desc_nulls_last(), F.col(tiebreak).asc()).limit(k)
