"""Edge cases of the cleansing, profiling and statistics operators on small built rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.functions.columns import normalized_label
from strata.operators import clean, profile, stats
from strata.operators.models import binary_metrics, silhouette_sample
from strata.operators.ranking import cumulative_counts, exact_split, roc_auc, roc_curve


def test_coerce_types_bad_values_become_null(spark):
    df = spark.createDataFrame([("1.5",), ("x",), ("NaN",), (None,)], "v string")
    got = [r.v for r in clean.coerce_types(df, {"v": "double"}).collect()]
    assert got == [1.5, None, None, None]


def test_drop_empty_columns_keeps_empty_table(spark):
    df = spark.createDataFrame([], "a double, b string")
    out, dropped = clean.drop_empty_columns(df)
    assert dropped == [] and out.columns == ["a", "b"]


def test_drop_empty_columns_drops_all_null(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b string")
    out, dropped = clean.drop_empty_columns(df)
    assert dropped == ["b"] and out.columns == ["a"]


def test_normalize_domain(spark):
    df = spark.createDataFrame([(" m ",), ("b",), ("X",), ("",), (None,)], "d string")
    got = [r.d for r in clean.normalize_domain(df, "d", ["M", "B"]).collect()]
    assert got == ["M", "B", None, None, None]


def test_fill_categorical(spark):
    df = spark.createDataFrame([(" usa",), ("  ",), (None,)], "c string")
    got = [r.c for r in clean.fill_categorical(df, ["c", "absent"]).collect()]
    assert got == ["USA", "UNKNOWN", "UNKNOWN"]


def test_impute_median_is_observed(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    med = clean.fit_median(df, ["v"])
    assert med == {"v": 2.0}
    got = sorted(r.v for r in clean.apply_fill(df, med).collect())
    assert got == [1.0, 2.0, 2.0, 3.0, 4.0]


def test_impute_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    med = clean.fit_median(df, ["v"])
    assert med == {"v": None}
    assert [r.v for r in clean.apply_fill(df, med).collect()] == [None, None]


def test_clamp_iqr(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)] + [(None,)], "v double")
    fences = clean.fit_iqr_fences(df, ["v"])
    assert fences["v"] == (-1.0, 7.0)
    got = [r.v for r in clean.apply_clamp(df, fences).collect()]
    assert got == [1.0, 2.0, 3.0, 4.0, 7.0, None]


def test_clamp_skips_zero_iqr(spark):
    df = spark.createDataFrame([(float(v),) for v in (5, 5, 5, 5, 100)], "v double")
    fences = clean.fit_iqr_fences(df, ["v"])
    assert fences["v"] is None
    assert [r.v for r in clean.apply_clamp(df, fences).collect()] == [5.0, 5.0, 5.0, 5.0, 100.0]


def test_filter_allowed_keeps_case(spark):
    df = spark.createDataFrame([("Benign",), ("uncategorized",), (None,), ("MALIGNANT ",)], "c string")
    got = [r.c for r in clean.filter_allowed(df, "c", ["benign", "malignant", "normal"]).collect()]
    assert got == ["Benign"]


def test_filter_positive_null_fails(spark):
    df = spark.createDataFrame([(1, 2), (0, 5), (None, 3), (4, -1), (3, 3)], "w int, h int")
    assert sorted(tuple(r) for r in clean.filter_positive(df, ["w", "h"]).collect()) == [(1, 2), (3, 3)]


def test_dedup_by_key_keeps_null_key_rows(spark):
    df = spark.createDataFrame(
        [(None, 1.0), (None, 2.0), (None, 3.0), (None, 3.0), (7, 1.0), (7, 9.0), (8, 2.0)], "id long, v double"
    )
    got = sorted((r.id is None, r.id, r.v) for r in clean.dedup_by_key(df, "id").collect())
    assert got == [(False, 7, 1.0), (False, 8, 2.0), (True, None, 1.0), (True, None, 2.0), (True, None, 3.0)]


@pytest.mark.parametrize("most_hashes", [100, 1])
def test_dedup_of_a_stored_table_moves_only_repeated_rows(spark, tmp_path, monkeypatch, most_hashes):
    monkeypatch.setattr(clean, "SMALL_TABLE_ROWS", 1)
    monkeypatch.setattr(clean, "BROADCAST_HASHES", most_hashes)
    rows = [(i, float(i), "x") for i in range(50)]
    rows += [(1, 1.0, "x"), (2, 2.0, "y"), (None, float("nan"), None), (None, float("nan"), None), (None, None, "x"), (7, 0.0, "z"), (7, -0.0, "z")]
    spark.createDataFrame(rows, "id int, value double, kind string").repartition(3).write.parquet(f"{tmp_path}/table")
    found = clean.dedup_stored(spark.read.parquet(f"{tmp_path}/table"))
    assert found.count() == 54
    assert found.exceptAll(found.distinct()).isEmpty() and found.where("id = 1").count() == 1 and found.where("id is null").count() == 2
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_dedup_keep_first_by_hash(spark):
    df = spark.createDataFrame(
        [("malignant/b", "h1"), ("benign/a", "h1"), ("x/c", None), ("y/d", None), ("z/e", "h2")], "path string, hash string"
    )
    got = sorted(r.path for r in clean.dedup_keep_first(df, "hash", "path").collect())
    assert got == ["benign/a", "x/c", "y/d", "z/e"]


def test_duplicate_pairs(spark):
    df = spark.createDataFrame(
        [("b", "h1"), ("a", "h1"), ("c", "h1"), ("d", None), ("e", None), ("f", "h2")], "path string, hash string"
    )
    got = sorted(tuple(r) for r in clean.duplicate_pairs(df, "hash", "path").collect())
    assert got == [("b", "a", "h1"), ("c", "a", "h1")]


def test_range_violations(spark):
    df = spark.createDataFrame([(0.0,), (120.0,), (-1.0,), (121.0,), (None,), (float("nan"),)], "age double")
    got = {r.column_name: r.value for r in profile.range_violations(df, {"age": (0, 120), "absent": (0, 1)}).collect()}
    assert got == {"age": 3}


def test_null_profile_rounds_and_totals(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, b string")
    got = {r.column_name: (r.rows, r.null_count, r.null_pct) for r in profile.null_profile(df).collect()}
    assert got["a"] == (3, 1, 33.33)
    assert got["b"] == (3, 2, 66.67)
    assert got[None] == (6, 3, 50.0)


def test_null_profile_empty_table(spark):
    df = spark.createDataFrame([], "a int")
    got = {r.column_name: (r.rows, r.null_count, r.null_pct) for r in profile.null_profile(df).collect()}
    assert got == {"a": (0, 0, 0.0), None: (0, 0, 0.0)}


def test_describe_interpolated_quartiles(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)] + [("b", None)], "g string, v double")
    rows = {r.g: r for r in stats.describe_by(df, "g", ["v"]).collect()}
    assert (rows["a"].q1, rows["a"].median, rows["a"].q3) == (1.75, 2.5, 3.25)
    assert rows["b"]["values"] == 0 and rows["b"].mean is None


def test_fisher_ratio(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3)] + [("b", float(v)) for v in (5, 6, 7)], "c string, v double")
    r = stats.fisher_ratio(df, "c", "a", "b", ["v"]).collect()[0]
    assert r.fisher_ratio == pytest.approx(16 / (2 + 1e-9)) and r.rank == 1


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    got = {(r.feature_a, r.feature_b): r.r for r in stats.correlation_matrix(df, ["x", "k"]).collect()}
    assert got[("x", "x")] == pytest.approx(1.0)
    assert got[("x", "k")] is None and got[("k", "k")] is None


def test_correlation_pairwise_complete(spark):
    rng = random.Random(3)
    rows = [(rng.random(), rng.random() if i % 4 else None, rng.random()) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.feature_a, r.feature_b): (r.r, r.n) for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    pairs = [(a, b) for a, b, _ in rows if b is not None]
    n = len(pairs)
    ma = sum(p[0] for p in pairs) / n
    mb = sum(p[1] for p in pairs) / n
    sxy = sum((x - ma) * (y - mb) for x, y in pairs)
    sxx = sum((x - ma) ** 2 for x, _ in pairs)
    syy = sum((y - mb) ** 2 for _, y in pairs)
    assert got[("a", "b")][1] == n
    assert got[("a", "b")][0] == pytest.approx(sxy / math.sqrt(sxx * syy))
    assert got[("b", "a")] == got[("a", "b")]


def test_crosstab_zero_fills(spark):
    df = spark.createDataFrame([("x", "u"), ("x", "v"), ("y", "u")], "r string, c string")
    got = sorted(tuple(r) for r in stats.crosstab(df, "r", "c").collect())
    assert got == [("x", "u", 1), ("x", "v", 1), ("y", "u", 1), ("y", "v", 0)]


def test_class_balance_shares_sum_to_100(spark):
    df = spark.createDataFrame([("M",), ("M",), ("B",), (None,)], "d string")
    got = {r.label: (r.rows, r.pct) for r in stats.class_balance(df, "d").collect()}
    assert got == {"M": (2, 50.0), "B": (1, 25.0), None: (1, 25.0)}
    assert sum(v[1] for v in got.values()) == pytest.approx(100.0)


def test_binary_metrics_recorded_matrix():
    m = binary_metrics({"tn": 69, "fp": 2, "fn": 1, "tp": 42})
    assert m["accuracy"] == pytest.approx(0.973684, abs=1e-6)
    assert m["precision"] == pytest.approx(0.954545, abs=1e-6)
    assert m["recall"] == pytest.approx(0.976744, abs=1e-6)
    assert m["f1"] == pytest.approx(0.965517, abs=1e-6)


def test_binary_metrics_empty_denominators():
    assert binary_metrics({"tn": 3, "fp": 0, "fn": 0, "tp": 0}) == {"accuracy": 1.0, "precision": 0.0, "recall": 0.0, "f1": 0.0}


def test_roc_auc_with_ties(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "y int, score double")
    r = roc_auc(df, [], F.col("y") == 1, "score").collect()[0]
    assert r.auc == pytest.approx(0.875) and r.positives == 2 and r.negatives == 2


def _brute_auc(pos, neg):
    s = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return s / (len(pos) * len(neg))


def test_roc_auc_and_curve_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(int(rng.random() < 0.4), float(rng.randint(0, 40))) for _ in range(400)]
    df = spark.createDataFrame(rows, "y int, score double")
    auc = roc_auc(df, [], F.col("y") == 1, "score").collect()[0].auc
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    assert auc == pytest.approx(_brute_auc(pos, neg))
    curve = {r.threshold: (r.fpr, r.tpr) for r in roc_curve(df, F.col("y") == 1, "score").collect()}
    assert curve[None] == (0.0, 0.0)
    for t in set(s for _, s in rows):
        assert curve[t][0] == pytest.approx(sum(1 for s in neg if s >= t) / len(neg))
        assert curve[t][1] == pytest.approx(sum(1 for s in pos if s >= t) / len(pos))


def test_cumulative_counts_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), float(rng.randint(0, 300)), rng.randint(0, 3)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, v double, c long")
    got = {(r.k, r.v): r.cum_c for r in cumulative_counts(df, ["k"], "v", ["c"]).collect()}
    for (k, v), cum in got.items():
        assert cum == sum(c for kk, vv, c in rows if kk == k and vv <= v)
    down = {(r.k, r.v): r.cum_c for r in cumulative_counts(df, ["k"], "v", ["c"], descending=True).collect()}
    for (k, v), cum in down.items():
        assert cum == sum(c for kk, vv, c in rows if kk == k and vv >= v)


def test_exact_split_size_and_stability(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "sid")
    a = exact_split(df, "sid", 0.2, 42)
    got = {r.sid: r.dataset_split for r in a.collect()}
    assert sum(1 for v in got.values() if v == "test") == math.ceil(0.2 * 1003)
    b = {r.sid: r.dataset_split for r in exact_split(df.repartition(7), "sid", 0.2, 42).collect()}
    assert got == b


def test_exact_split_with_repeated_and_null_ids(spark):
    rows = [(None, float(i)) for i in range(6)] + [(1, 0.0), (1, 1.0)] + [(i, 0.0) for i in range(2, 12)]
    df = spark.createDataFrame(rows, "id long, v double")
    out = exact_split(df, "id", 0.5, 7).collect()
    assert len(out) == len(rows)
    assert sum(1 for r in out if r.dataset_split == "test") == math.ceil(0.5 * len(rows))


def test_silhouette_two_clusters_on_a_line(spark):
    df = spark.createDataFrame(
        [(1, "a", [0.0]), (2, "a", [1.0]), (3, "b", [10.0]), (4, "b", [11.0])], "id long, g string, x array<double>"
    )
    mean = silhouette_sample(df, "x", "g", "id", 1000, 1).agg(F.avg("silhouette")).first()[0]
    assert mean == pytest.approx((19 / 21 + 17 / 19) / 2, abs=1e-6)


def test_silhouette_singleton_scores_zero(spark):
    df = spark.createDataFrame([(1, "a", [0.0]), (2, "b", [5.0]), (3, "b", [6.0])], "id long, g string, x array<double>")
    got = {r.id: r.silhouette for r in silhouette_sample(df, "x", "g", "id").collect()}
    assert got[1] == 0.0


def test_kernel_density_integrates_to_one(spark):
    rng = random.Random(2)
    df = spark.createDataFrame([("a", rng.gauss(0, 1)) for _ in range(300)], "g string, v double")
    rows = sorted((r.point_index, r.x, r.density) for r in stats.kernel_density(df, "g", ["v"], 100).collect())
    # the grid spans min..max only, so most but not all of the mass is inside it
    area = sum((rows[i + 1][1] - rows[i][1]) * (rows[i][2] + rows[i + 1][2]) / 2 for i in range(len(rows) - 1))
    assert 0.9 < area < 1.01


def test_standardized_group_means_weighted_sum_is_zero(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["M", "B"]), rng.gauss(3, 2) if rng.random() > 0.1 else None) for _ in range(200)]
    df = spark.createDataFrame(rows, "d string, v double")
    z = {r.d: r.mean_scaled_value for r in stats.standardized_group_means(df, "d", ["v"]).collect()}
    n = {c: sum(1 for d, v in rows if d == c and v is not None) for c in ("M", "B")}
    assert n["M"] * z["M"] + n["B"] * z["B"] == pytest.approx(0.0, abs=1e-9)


def test_normalized_label_is_null_outside_set(spark):
    df = spark.createDataFrame([("Benign",), (" b ",)], "d string")
    assert [r.d for r in df.select(normalized_label(F.col("d"), ["M", "B"]).alias("d")).collect()] == [None, "B"]


def test_exact_split_with_a_hot_repeated_id(spark):
    rows = [(5, float(i)) for i in range(300)] + [(i, 0.0) for i in range(100, 200)] + [(5, 1.0)] * 3
    df = spark.createDataFrame(rows, "id long, v double")
    out = exact_split(df, "id", 0.3, 9).collect()
    assert sum(1 for r in out if r.dataset_split == "test") == math.ceil(0.3 * len(rows))


@pytest.mark.parametrize("small_group", [100_000, 0])
def test_median_and_fences_match_two_step_fit(spark, monkeypatch, small_group):
    from strata.operators import quantiles

    monkeypatch.setattr(quantiles, "SMALL_GROUP", small_group)
    monkeypatch.setattr(quantiles, "BRACKET_CAP", 7 if small_group == 0 else quantiles.BRACKET_CAP)
    rng = random.Random(8)
    rows = []
    for i in range(400):
        a = rng.choice([None, None, 5.0, rng.gauss(5, 2)])
        b = None if i % 3 == 0 else float(rng.randint(0, 9))
        c = None if i < 390 else float(i)
        rows.append((a, b, c, float("nan") if i % 50 == 0 else rng.random()))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    feats = ["a", "b", "c", "d"]
    med, fences, nulls = clean.fit_median_and_fences(df, feats)
    med2 = clean.fit_median(df, feats)
    fences2 = clean.fit_iqr_fences(clean.apply_fill(df, med2), feats)
    assert med == med2
    assert fences == fences2
    assert nulls["d"] == 8 and nulls["c"] == 390


def test_impute_and_clamp_reports(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)] + [(None,)], "v double")
    filled, rep = clean.impute_median(df, ["v", "absent"])
    assert rep == [{"column": "v", "nulls": 1, "median": 3.0}]
    clamped, rep2 = clean.clamp_iqr(filled, ["v"])
    assert rep2 and rep2[0]["column"] == "v" and rep2[0]["values"] == 1
    assert clamped.count() == 6


def test_confusion_matrix_shares(spark):
    from strata.operators.models import confusion_matrix

    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (0.0, 0.0), (0.0, 0.0)], "y double, p double")
    got = {r.cell: (r["count"], r.share) for r in confusion_matrix(df, F.col("y"), F.col("p")).collect()}
    assert got == {"tn": (2, 0.5), "fp": (1, 0.25), "fn": (0, 0.0), "tp": (1, 0.25)}


def test_correlation_is_null_for_a_side_with_one_value(spark):
    """``b`` varies, but not on the rows that ``c`` shares with it."""
    rows = [(float(i), 0.1 if i % 2 else i * 1.7, float(i * i) if i % 2 else None) for i in range(40)]
    found = stats.correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
    got = {(r.feature_a, r.feature_b): (r.r, r.n) for r in found.collect()}
    assert got[("b", "c")] == (None, 20) and got[("c", "b")] == (None, 20)
    odd = np.arange(1, 40, 2)
    assert got[("a", "a")] == (pytest.approx(1.0), 40) and got[("a", "c")][0] == pytest.approx(np.corrcoef(odd, odd**2)[0, 1])


def test_groups_without_values_are_listed(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "g string, v double")
    got = {r.g: (r["values"], r["mean"]) for r in stats.group_stats(df, "g", ["v"]).collect()}
    assert got == {"a": (2, 2.0), "b": (0, None)}


def test_class_balance_is_largest_first(spark):
    df = spark.createDataFrame([(x,) for x in "abbcccdd"], "k string")
    assert [r.label for r in stats.class_balance(df, "k").collect()] == ["c", "b", "d", "a"]


def test_repeated_ids_keep_a_preferred_row(spark):
    df = spark.createDataFrame([(1, None), (1, "M"), (2, None)], "id int, label string")
    assert sorted((r.id, r.label) for r in clean.dedup_by_key(df, "id", F.col("label").isNotNull()).collect()) == [(1, "M"), (2, None)]


def test_squared_silhouette_by_hand(spark):
    """Squared distances: 0 and 2 are 4 apart; to 10 they are 100 and 64."""
    from strata.operators.models import squared_silhouette

    df = spark.createDataFrame([([0.0], 0), ([2.0], 0), ([10.0], 1)], "x array<double>, c int")
    got = [r.silhouette for r in squared_silhouette(df, "x", "c").orderBy(F.col("x")[0]).collect()]
    assert got == [pytest.approx(0.96), pytest.approx(1 - 4 / 64), 0.0]


def test_snapshot_replaces_a_broken_write(spark, tmp_path):
    from strata.sources.sinks import write_snapshot

    (tmp_path / "t" / "_temporary").mkdir(parents=True)
    df = spark.range(3)
    assert write_snapshot(df, str(tmp_path / "t")) and not write_snapshot(df, str(tmp_path / "t"))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3


def test_running_sums_cross_range_borders(spark):
    """More values than one task takes, of one frequent key and a rare one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 5000).select(F.when(F.col("id") % 1000 == 0, "b").otherwise("a").alias("k"), "id", F.lit(2).alias("c"))
        up = cumulative_counts(df, ["k"], "id", ["c"])
        down = cumulative_counts(df, [], "id", ["c"], descending=True)
        assert {(r.k, r.id): r.cum_c for r in up.where("k = 'b'").collect()} == {("b", 1000 * i): 2 * (i + 1) for i in range(5)}
        assert up.where("k = 'a' and cum_c != 2 * (id - floor(id / 1000))").isEmpty()
        assert down.where("cum_c != 2 * (5000 - id)").isEmpty() and down.count() == 5000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
