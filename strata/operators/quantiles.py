"""Quantiles and order statistics over long-form values.

Two families:

* ``approx_quantiles`` - one pass of ``percentile_approx``. Each group keeps a
  bounded sketch, partial sketches merge after the shuffle, and the answer is an
  observed value whose rank is within ``n / accuracy`` of the target. Use it for
  thresholds on very large tables.
* ``exact_quantiles`` - exact observed (``percentile_disc``) or linearly
  interpolated (``percentile``) quantiles, found by *bracketed selection*
  instead of buffering a whole column in one task:

  1. one pass computes ``n`` and a sketch per group; the sketch gives, for each
     target rank, a narrow value bracket ``[lo, hi]`` around it;
  2. one pass counts values below ``lo`` and counts each *distinct* value
     inside the bracket (map-side combine collapses ties), so at most about
     ``6 n / accuracy`` distinct values per target reach the reducer;
  3. a running sum over those few values picks the exact order statistic.

  A bracket that misses its rank (possible only with a sketch error) is retried
  with the whole value range for that target alone, so results are always exact.
  A bracket holding more than ``BRACKET_CAP`` values (very large groups) is
  first narrowed by re-sketching only its own values, so the final pick never
  gathers more than the cap per target, whatever the table size.

  Groups small enough to buffer (``SMALL_GROUP`` values) skip the bracket:
  each is sorted whole in one aggregation, which needs fewer stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import join_keys
from strata.session import materialize

DEFAULT_ACCURACY = 10000


def approx_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    value: str = "value",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """``(keys..., p, quantile)`` from ``percentile_approx``; one row per group and p."""
    probs = [float(p) for p in probs]
    agg = values.groupBy(*keys).agg(
        F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), accuracy).alias("__qs")
    )
    return agg.select(
        *keys,
        F.posexplode(F.col("__qs")).alias("__i", "quantile"),
    ).select(
        *keys,
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("__i") + 1).alias("p"),
        "quantile",
    )


def _ranks(n: Column, p: Column):
    """1-based ranks for the observed quantile (``r0``) and the two order
    statistics around the interpolation position (``r1``, ``r2``), plus the
    interpolation fraction."""
    r0 = F.least(F.greatest(F.lit(1), F.ceil(p * n - F.lit(1e-9))).cast("long"), n)
    pos = p * (n - 1)
    lo = F.floor(pos + F.lit(1e-12))
    r1 = (lo + 1).cast("long")
    r2 = F.least(r1 + 1, n)
    return r0, r1, r2, F.greatest(pos - lo, F.lit(0.0))


def _select_ranks(values: DataFrame, keys: list[str], bounds: DataFrame) -> DataFrame:
    """For each (keys, p) bound row, the r0-th, r1-th and r2-th smallest values.

    ``bounds`` has keys, p, lo, hi, r0, r1, r2, frac. Two aggregations: the
    first counts values below each bracket and each distinct value inside it
    (map-side combined, so ties collapse); the second gathers the few
    in-bracket (value, count) pairs per target, and a JVM-side fold over the
    sorted pairs finds the ranks. ``ok`` says the bracket held every rank.
    """
    bounds_arr = bounds.groupBy(*keys).agg(
        F.collect_list(F.struct("p", "lo", "hi", "r0", "r1", "r2", "frac")).alias("__bs")
    )
    exploded = join_keys(values.select(*keys, "value"), bounds_arr, keys).select(
        *keys, F.col("value").alias("__v"), F.explode("__bs").alias("__b")
    )
    side = (
        F.when(F.col("__v") < F.col("__b.lo"), F.lit(-1))
        .when(F.col("__v") > F.col("__b.hi"), F.lit(1))
        .otherwise(F.lit(0))
    )
    counted = (
        exploded.select(*keys, F.col("__b").alias("b"), side.alias("side"), F.col("__v"))
        .select(*keys, "b", "side", F.when(F.col("side") == 0, F.col("__v")).alias("v"))
        .groupBy(*keys, "b", "side", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    per_target = counted.groupBy(*keys, "b").agg(
        F.coalesce(F.sum(F.when(F.col("side") == -1, F.col("c"))), F.lit(0)).alias("c_lt"),
        F.array_sort(F.collect_list(F.when(F.col("side") == 0, F.struct("v", "c")))).alias("inb"),
    )

    def pick(rank):
        start = F.struct(F.col("c_lt").cast("long").alias("acc"), F.lit(None).cast("double").alias("pick"))
        return F.aggregate(
            "inb",
            start,
            lambda s, x: F.struct(
                (s["acc"] + x["c"]).alias("acc"),
                F.coalesce(s["pick"], F.when(s["acc"] + x["c"] >= rank, x["v"])).alias("pick"),
            ),
            lambda s: s["pick"],
        )

    out = per_target.select(
        *keys,
        F.col("b.p").alias("p"),
        F.col("b.frac").alias("frac"),
        pick(F.col("b.r0")).alias("v0"),
        pick(F.col("b.r1")).alias("v1"),
        pick(F.col("b.r2")).alias("v2"),
        (F.col("c_lt") < F.least(F.col("b.r0"), F.col("b.r1"))).alias("__below_ok"),
    )
    ok = F.col("__below_ok") & F.col("v0").isNotNull() & F.col("v1").isNotNull() & F.col("v2").isNotNull()
    return out.withColumn("ok", ok).drop("__below_ok")


# Groups with at most this many values are sorted whole in one task (a bounded
# buffer); larger groups use bracketed selection, whose memory does not grow
# with the group.
SMALL_GROUP = 100_000


def _sorted_groups(vals: DataFrame, keys: list[str], probs: list[float]) -> DataFrame:
    """Both quantile kinds from each group's sorted values (groups known to be small)."""
    g = vals.groupBy(*keys).agg(F.array_sort(F.collect_list("value")).alias("__s"), F.count(F.lit(1)).alias("n"))
    per_p = g.select(*keys, "__s", "n", F.explode(F.array(*[F.lit(p) for p in probs])).alias("p"))
    r0, r1, r2, frac = _ranks(F.col("n"), F.col("p"))
    v1 = F.element_at("__s", r1.cast("int"))
    v2 = F.element_at("__s", r2.cast("int"))
    return per_p.select(
        *keys,
        "p",
        F.element_at("__s", r0.cast("int")).alias("observed"),
        (v1 + frac * (v2 - v1)).alias("interpolated"),
    )


# Brackets may hold at most this many values before the final pick; larger
# ones are narrowed first.
BRACKET_CAP = 200_000
REFINE_GRID = 1000


def _bracket_counts(vals: DataFrame, keys: list[str], bounds: DataFrame) -> DataFrame:
    """Per (keys, p): values below the bracket and values inside it (one aggregation)."""
    bounds_arr = bounds.groupBy(*keys).agg(F.collect_list(F.struct("p", "lo", "hi")).alias("__bs"))
    e = join_keys(vals, bounds_arr, keys).select(*keys, "value", F.explode("__bs").alias("__b"))
    v = F.col("value")
    return e.groupBy(*keys, F.col("__b.p").alias("p")).agg(
        F.count(F.when(v < F.col("__b.lo"), 1)).alias("c_lt"),
        F.count(F.when((v >= F.col("__b.lo")) & (v <= F.col("__b.hi")), 1)).alias("c_in"),
    )


def _refine(vals: DataFrame, keys: list[str], bounds: DataFrame, accuracy: int, cap: int) -> DataFrame:
    """Narrow brackets holding more than ``cap`` values, round after round.

    A round sketches only the values inside each wide bracket on a fixed grid
    of probabilities and moves the bracket to the grid points around the
    target ranks (measured from the bracket's lower end), shrinking it by
    about the grid size per round. Brackets within the cap stay as they are.
    """
    grid = [i / REFINE_GRID for i in range(REFINE_GRID + 1)]
    slack = 3.0 / accuracy
    for _ in range(6):
        # bounds is groups x probs rows; writing it each round keeps the plan
        # from nesting the previous rounds
        bounds = materialize(bounds, "quantile-bounds")
        counted = materialize(join_keys(bounds, _bracket_counts(vals, keys, bounds), [*keys, "p"]), "quantile-counts")
        # equal values are counted as one, so a bracket of a single value is never too wide
        too_wide = (F.col("c_in") > cap) & (F.col("lo") < F.col("hi"))
        if counted.filter(too_wide).isEmpty():
            return counted.drop("c_lt", "c_in")
        wide = counted.filter(too_wide)
        inside = join_keys(
            vals,
            wide.groupBy(*keys).agg(F.collect_list(F.struct("p", "lo", "hi")).alias("__bs")),
            keys,
        ).select(*keys, "value", F.explode("__bs").alias("__b")).filter(
            (F.col("value") >= F.col("__b.lo")) & (F.col("value") <= F.col("__b.hi"))
        )
        sk = inside.groupBy(*keys, F.col("__b.p").alias("p")).agg(
            F.percentile_approx("value", F.array(*[F.lit(g) for g in grid]), accuracy).alias("__g")
        )
        lo_rank = F.least(F.col("r0"), F.col("r1")) - F.col("c_lt")
        hi_rank = F.greatest(F.col("r0"), F.col("r2")) - F.col("c_lt")
        lo_i = F.greatest(F.lit(0), F.floor((lo_rank / F.col("c_in") - F.lit(slack)) * REFINE_GRID - 1)).cast("int")
        hi_i = F.least(F.lit(REFINE_GRID), F.ceil((hi_rank / F.col("c_in") + F.lit(slack)) * REFINE_GRID + 1)).cast("int")
        narrowed = join_keys(wide, sk, [*keys, "p"]).select(
            *keys, "n", "p", F.element_at("__g", lo_i + 1).alias("lo"), F.element_at("__g", hi_i + 1).alias("hi"),
            "r0", "r1", "r2", "frac",
        )
        kept = counted.filter(~too_wide).drop("c_lt", "c_in")
        bounds = kept.unionByName(narrowed)
    return bounds


def exact_quantile_table(
    values: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    value: str = "value",
    accuracy: int = DEFAULT_ACCURACY,
    small_group: int = SMALL_GROUP,
    bracket_cap: int = BRACKET_CAP,
) -> DataFrame:
    """Exact quantiles ``(keys..., p, observed, interpolated)`` of non-NULL ``value`` per group.

    ``observed``: smallest v with at least ``p*n`` values <= v.
    ``interpolated``: linear between order statistics at ``p*(n-1)``.
    Groups with no value are absent; callers left-join to keep them.

    One aggregation measures the groups (count and sketch). When no group has
    more than ``small_group`` values, each group is sorted whole in one more
    aggregation; otherwise bracketed selection runs, narrowing brackets that
    hold more than ``bracket_cap`` values before the final pick.
    """
    keys = list(keys)
    if not keys:
        out = exact_quantile_table(
            values.withColumn("__all", F.lit(0)), ["__all"], probs, value, accuracy, small_group, bracket_cap
        )
        return out.drop("__all")
    probs = [float(p) for p in probs]
    vals = values.select(*keys, F.col(value).cast("double").alias("value")).filter(F.col("value").isNotNull())
    margin = 3.0 / accuracy
    edges = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-margin, margin)})
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", F.array(*[F.lit(e) for e in edges]), accuracy).alias("__qs"),
    )
    if small_group > 0:
        largest = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
        if largest <= small_group:
            return _sorted_groups(vals, keys, probs)
    per_p = []
    for p in probs:
        i_lo = edges.index(min(1.0, max(0.0, p - margin)))
        i_hi = edges.index(min(1.0, max(0.0, p + margin)))
        per_p.append(F.struct(F.lit(p).alias("p"), F.col("__qs")[i_lo].alias("lo"), F.col("__qs")[i_hi].alias("hi")))
    r0, r1, r2, frac = _ranks(F.col("n"), F.col("p"))
    bounds = (
        sketch.select(*keys, "n", F.explode(F.array(*per_p)).alias("__b"))
        .select(*keys, "n", "__b.p", "__b.lo", "__b.hi")
        .select("*", r0.alias("r0"), r1.alias("r1"), r2.alias("r2"), frac.alias("frac"))
    )
    bounds = _refine(vals, keys, bounds, accuracy, bracket_cap)
    # The picked table is groups x probs rows; caching it lets the bracket check
    # below and the caller's action share one pass over the values.
    picked = _select_ranks(vals, keys, bounds).cache()
    missed = picked.filter(~F.col("ok"))
    if missed.limit(1).count() > 0:
        # retry only the missed targets, with the whole value range as bracket
        wide = (
            join_keys(bounds, missed.select(*keys, "p"), [*keys, "p"])
            .withColumn("lo", F.lit(float("-inf")))
            .withColumn("hi", F.lit(float("inf")))
        )
        fixed = _select_ranks(join_keys(vals, missed.select(*keys).distinct(), keys), keys, wide)
        picked = picked.filter(F.col("ok")).unionByName(fixed)
    return picked.select(
        *keys,
        "p",
        F.col("v0").alias("observed"),
        (F.col("v1") + F.col("frac") * (F.col("v2") - F.col("v1"))).alias("interpolated"),
    )


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    kind: str = "interpolated",
    value: str = "value",
    accuracy: int = DEFAULT_ACCURACY,
    small_group: int = SMALL_GROUP,
    bracket_cap: int = BRACKET_CAP,
) -> DataFrame:
    """``(keys..., p, quantile)`` of one kind: ``"observed"`` or ``"interpolated"``."""
    if kind not in ("observed", "interpolated"):
        raise ValueError(f"unknown quantile kind {kind!r}")
    t = exact_quantile_table(values, keys, probs, value, accuracy, small_group, bracket_cap)
    return t.select(*list(keys), "p", F.col(kind).alias("quantile"))


def order_statistics(
    values: DataFrame,
    keys: Sequence[str],
    ranks: DataFrame,
    value: str = "value",
    accuracy: int = DEFAULT_ACCURACY,
    small_group: int | None = None,
    bracket_cap: int | None = None,
) -> DataFrame:
    """The ``rank``-th smallest non-NULL ``value`` (1-based) for each row of ``ranks``.

    ``ranks`` has the key columns, a target name ``t`` and a ``rank``; the
    result is ``(keys..., t, value)``, NULL when the rank is outside 1..n.
    Small groups are sorted whole; large ones start from the whole value
    range and are narrowed by sketch rounds before the exact pick.
    """
    keys = list(keys)
    small_group = SMALL_GROUP if small_group is None else small_group
    bracket_cap = BRACKET_CAP if bracket_cap is None else bracket_cap
    vals = values.select(*keys, F.col(value).cast("double").alias("value")).filter(F.col("value").isNotNull())
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.agg(F.max("n")).first()[0] or 0
    if largest <= small_group:
        g = vals.groupBy(*keys).agg(F.array_sort(F.collect_list("value")).alias("__s"))
        j = join_keys(ranks, g, keys, "left")
        r = F.col("rank").cast("int")
        pick = F.when((r >= 1) & (r <= F.size("__s")), F.element_at("__s", F.greatest(r, F.lit(1))))
        return j.select(*keys, "t", pick.alias("value"))
    targets = join_keys(ranks, sizes, keys).filter((F.col("rank") >= 1) & (F.col("rank") <= F.col("n")))
    bounds = targets.select(
        *keys,
        "n",
        F.col("t").alias("p"),
        F.lit(float("-inf")).alias("lo"),
        F.lit(float("inf")).alias("hi"),
        F.col("rank").cast("long").alias("r0"),
        F.col("rank").cast("long").alias("r1"),
        F.col("rank").cast("long").alias("r2"),
        F.lit(0.0).alias("frac"),
    )
    bounds = _refine(vals, keys, bounds, accuracy, bracket_cap)
    picked = _select_ranks(vals, keys, bounds).select(*keys, F.col("p").alias("t"), F.col("v0").alias("value"))
    return join_keys(ranks.select(*keys, "t"), picked, [*keys, "t"], "left")
