import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.quantiles import approx_quantiles, exact_quantiles


def _observed(vals, p):
    s = sorted(vals)
    n = len(s)
    r = max(1, math.ceil(p * n - 1e-9))
    return s[min(r, n) - 1]


def _interp(vals, p):
    return float(np.quantile(np.array(vals, dtype=float), p, method="linear"))


@pytest.mark.parametrize("kind", ["observed", "interpolated"])
def test_exact_quantiles_match_brute_force(spark, kind):
    rng = np.random.default_rng(7)
    rows = []
    groups = {"a": list(rng.normal(size=500)), "b": [1.0, 2.0, 3.0, 4.0], "c": [5.0] * 40 + [1.0], None: [2.0, 9.0]}
    for g, vs in groups.items():
        rows += [(g, float(v)) for v in vs]
    rows.append(("b", None))
    df = spark.createDataFrame(rows, "g string, value double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {(r.g, r.p): r.quantile for r in exact_quantiles(df, ["g"], probs, kind, accuracy=50, small_group=0).collect()}
    small = {(r.g, r.p): r.quantile for r in exact_quantiles(df, ["g"], probs, kind).collect()}
    assert got == pytest.approx(small)
    # a tiny bracket cap forces the narrowing rounds
    narrowed = {
        (r.g, r.p): r.quantile
        for r in exact_quantiles(df, ["g"], probs, kind, accuracy=50, small_group=0, bracket_cap=5).collect()
    }
    assert narrowed == pytest.approx(small)
    ref = _observed if kind == "observed" else _interp
    for g, vs in groups.items():
        for p in probs:
            assert got[(g, p)] == pytest.approx(ref(vs, p), abs=1e-12), (g, p)


def test_median_of_four(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]] + [(None,)], "value double")
    obs = exact_quantiles(df, [], [0.5], "observed").collect()[0].quantile
    itp = exact_quantiles(df, [], [0.25, 0.5, 0.75], "interpolated").orderBy("p").collect()
    assert obs == 2.0
    assert [r.quantile for r in itp] == [1.75, 2.5, 3.25]


def test_approx_quantiles_rank_error(spark):
    df = spark.range(0, 10000).select(F.col("id").cast("double").alias("value"))
    got = {r.p: r.quantile for r in approx_quantiles(df, [], [0.25, 0.5, 0.75]).collect()}
    for p, v in got.items():
        assert abs((v + 1) - math.ceil(p * 10000)) <= 0.01 * 10000
