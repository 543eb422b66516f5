"""Jobs over the labelled biopsy-measurement table (``biopsy_measures``).

The table holds a specimen id, a diagnosis label (malignant ``M`` or benign
``B``, often dirty) and 30 cell-nucleus measures. The statistics jobs here
answer "how do the classes differ?" (describe, Fisher ranking, box and violin
tables, radar means, per-feature ROC), the quality jobs say what is wrong with
the raw table (NULL profile, raw labels, class balance, outliers), and
``cleanse_clinical`` publishes the cleansed layer that the model jobs in
``strata.plans.clinical_models`` start from.

Every job takes the Spark session and the folder holding the lake tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import col, nan_to_null, normalized_label, round_half_up
from strata.operators import stats
from strata.operators.clean import (
    add_audit_columns,
    apply_clamp,
    apply_fill,
    column_counts,
    dedup_by_key,
    fit_iqr_fences,
    fit_median,
    fit_median_and_fences,
    outside_counts,
    run_timestamp,
    select_features,
)
from strata.operators.profile import distinct_values, null_profile
from strata.operators.ranking import roc_auc, roc_curve
from strata.session import lake_path, materialize
from strata.sources.sinks import layer_is_current, records_failure, write_layer, write_report_rows
from strata.sources.tables import read_table, table_path

TABLE = "biopsy_measures"
ID = "id"
LABEL = "diagnosis"
CLASSES = ("M", "B")
POSITIVE = "M"

# The ten cell-nucleus measures, and the three summaries recorded for each.
MEASURES = [
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
]
SUFFIXES = ["mean", "se", "worst"]
FEATURES = [f"{m}_{s}" for s in SUFFIXES for m in MEASURES]


def read_biopsy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def labelled(df: DataFrame) -> DataFrame:
    """Rows whose diagnosis normalises to M or B, with the normalised label and NaN-free features."""
    present = [f for f in FEATURES if f in df.columns]
    return df.select(
        col(ID).alias(ID) if ID in df.columns else F.lit(None).cast("bigint").alias(ID),
        normalized_label(col(LABEL), CLASSES).alias(LABEL),
        *[nan_to_null(col(f)).alias(f) for f in present],
    ).filter(F.col(LABEL).isNotNull())


def features_of(df: DataFrame) -> list[str]:
    return [f for f in FEATURES if f in df.columns]


# ---------------------------------------------------------------- statistics by class


def fisher_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank features by class separation: Fisher ratio, largest first."""
    df = labelled(read_biopsy(spark, root))
    return stats.fisher_ratio(df, LABEL, "M", "B", features_of(df))


def describe_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every feature per class."""
    df = labelled(read_biopsy(spark, root))
    return stats.describe_by(df, LABEL, features_of(df))


def clinical_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot table (quartiles, whiskers, outlier counts) of every feature per class."""
    df = labelled(read_biopsy(spark, root))
    return stats.box_stats(df, LABEL, features_of(df))


def clinical_violin_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of every feature per class on a 100-point grid."""
    df = labelled(read_biopsy(spark, root))
    return stats.kernel_density(df, LABEL, features_of(df), points=100)


def clinical_scatter_points(
    spark: SparkSession, root: str, x: str = "radius_mean", y: str = "texture_mean"
) -> DataFrame:
    """One point per labelled row with both coordinates present: id, class, x, y."""
    # the plain IS NOT NULL reaches the Parquet scan; the NaN check stays after it
    raw = read_biopsy(spark, root).filter(col(x).isNotNull() & col(y).isNotNull())
    df = labelled(raw)
    return df.select(col(ID).alias("id"), LABEL, col(x).alias("x"), col(y).alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )


def standardized_class_means(spark: SparkSession, root: str) -> DataFrame:
    """Radar table: class means of globally standardised features."""
    df = labelled(read_biopsy(spark, root))
    return stats.standardized_group_means(df, LABEL, features_of(df))


def feature_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of each feature used alone as a malignancy score."""
    df = labelled(read_biopsy(spark, root))
    from strata.operators.reshape import unpivot_features

    long = unpivot_features(df, [LABEL], features_of(df), value_col="score")
    found = roc_auc(long, ["feature"], F.col(LABEL) == POSITIVE, "score")
    # a feature without values is listed too
    every = spark.createDataFrame([(f,) for f in features_of(df)], "feature string")
    return every.join(found, "feature", "left").fillna(0, ["positives", "negatives"])


def feature_roc_curve(spark: SparkSession, root: str, score: str = "radius_worst") -> DataFrame:
    """ROC curve of one feature used as a malignancy score, every distinct threshold kept."""
    df = labelled(read_biopsy(spark, root)).select(LABEL, col(score).alias("score"))
    return roc_curve(df, F.col(LABEL) == POSITIVE, "score")


def clinical_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every feature pair over all rows, in long form."""
    df = read_biopsy(spark, root)
    return stats.correlation_matrix(df, features_of(df))


def correlated_feature_pairs(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Feature pairs with |r| above the threshold, each pair once."""
    df = read_biopsy(spark, root)
    return stats.correlated_pairs(df, features_of(df), threshold)


# ---------------------------------------------------------------- data quality


def clinical_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and share per column and over all cells of the raw table."""
    return null_profile(read_biopsy(spark, root))


def diagnosis_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw diagnosis labels exactly as stored."""
    return distinct_values(read_biopsy(spark, root), LABEL)


def diagnosis_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per normalised class; invalid labels form the NULL class."""
    df = read_biopsy(spark, root)
    return stats.class_balance(df, normalized_label(col(LABEL), CLASSES), name=LABEL, count_name="rows")


def outlier_report(df: DataFrame, features: list[str], factor: float = 1.5, rel_err: float | None = None) -> DataFrame:
    """Per feature with values outside its IQR fences: fences (4 decimals) and the count;
    plus a total row with NULL feature. Features with IQR 0 or no outside value are left out."""
    spark = df.sparkSession
    fences = fit_iqr_fences(df, features, factor, rel_err)
    counts = outside_counts(df, fences)
    rows = [
        (f, round_half_up(fences[f][0], 4), round_half_up(fences[f][1], 4), counts[f])
        for f in features
        if fences.get(f) and counts.get(f, 0) > 0
    ]
    rows.append((None, None, None, sum(r[3] for r in rows)))
    return spark.createDataFrame(rows, "feature string, lower_fence double, upper_fence double, outliers bigint")


def clinical_outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """IQR fences and strictly-outside counts per feature over the raw table."""
    df = read_biopsy(spark, root)
    return outlier_report(df, features_of(df))


# ---------------------------------------------------------------- cleanse


JOB_CLEANSE = "cleanse_clinical"


def cleanse_labelled(
    df: DataFrame,
    id_col: str = ID,
    label: str = LABEL,
    classes=CLASSES,
    factor: float = 1.5,
    rel_err: float | None = None,
    job: str = JOB_CLEANSE,
    ts: str | None = None,
) -> tuple[DataFrame, dict]:
    """Cleanse a labelled table; returns the cleansed (lazy) table and a step report.

    Steps, in order, each over the whole current table: drop all-NULL columns;
    one row per non-NULL id, one with a valid label if there is any (rows with a
    NULL id lose only exact repeats);
    normalise the label (trim, upper-case, outside ``classes`` -> NULL); NaN ->
    NULL; impute each feature's NULLs with its observed median; clamp each
    feature to its IQR fences (a column with IQR 0 is left alone); drop rows
    with a NULL label; add audit columns. Medians and quartiles are computed on
    the table as it is at that step, imputed values and later-dropped rows
    included. ``rel_err=None`` makes them exact.

    The deduplicated table is written once to a shared scratch table, so the
    statistics passes and the final write all start from it rather than from
    the raw scan and shuffle.
    """
    report: dict = {"job": job, "steps": []}
    rows_in, counts = column_counts(df)
    report["rows_in"] = rows_in
    dropped = [] if rows_in == 0 else [c for c in df.columns if counts[c] == 0]
    df = df.drop(*dropped)
    report["dropped_columns"] = dropped
    deduped = dedup_by_key(df, id_col, normalized_label(col(label), classes).isNotNull() if label in df.columns else None)
    feats = [f for f in select_features(deduped, exclude=[id_col])]
    normalised = deduped.select(
        *[
            normalized_label(col(c), classes).alias(c)
            if c == label
            else (nan_to_null(col(c)).alias(c) if c in feats else col(c))
            for c in deduped.columns
        ]
    )
    stage = materialize(normalised, "cleanse-dedup")
    rows_dedup, stage_counts = column_counts(stage)
    report["steps"].append({"step": "dedup_by_key", "rows_removed": rows_in - rows_dedup})
    invalid = rows_dedup - stage_counts[label]
    report["invalid_labels"] = invalid
    nulls = {f: rows_dedup - stage_counts[f] for f in feats}
    if rel_err is None:
        # exact: medians and post-imputation fences from one order-statistic selection
        medians, fences, _ = fit_median_and_fences(stage, feats, factor)
    else:
        medians = fit_median(stage, feats, rel_err)
        fences = fit_iqr_fences(apply_fill(stage, medians), feats, factor, rel_err)
    report["imputed"] = [
        {"column": f, "nulls": nulls[f], "median": medians[f]} for f in feats if nulls[f] > 0
    ]
    imputed = apply_fill(stage, medians)
    clamped_counts = outside_counts(imputed, fences)
    report["clamped"] = [
        {"column": f, "values": clamped_counts[f], "lower": round_half_up(fences[f][0], 4), "upper": round_half_up(fences[f][1], 4)}
        for f in feats
        if fences.get(f) and clamped_counts.get(f, 0) > 0
    ]
    out = apply_clamp(imputed, fences).filter(col(label).isNotNull())
    out = add_audit_columns(out, job, ts or run_timestamp())
    report["steps"].append({"step": "drop_missing_label", "rows_removed": invalid})
    return out, report


@records_failure(JOB_CLEANSE, "cleanse", "clinical")
def cleanse_clinical(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Cleanse the biopsy table and publish it partitioned by diagnosis.

    Writes the table (overwrite), a JSON step report (dropped columns, rows
    removed per step, imputed and clamped columns with fences), the NULL
    profile and class balance of the result, and a run summary. Returns the
    published table.
    """
    target = target or lake_path(spark, root, "cleanse", "clinical")
    raw = read_biopsy(spark, root)
    out, report = cleanse_labelled(raw)
    ordered = [c for c in out.columns]
    write_layer(out, target + "/table", partition_by=LABEL)
    published = spark.read.schema(out.schema).parquet(target + "/table").select(*[col(c) for c in ordered])
    report["rows_out"] = published.count()
    write_report_rows(null_profile(published), target + "/null_profile")
    write_report_rows(
        stats.class_balance(published, LABEL, name=LABEL, count_name="rows"), target + "/class_balance"
    )
    from strata.sources.sinks import append_run_summary, write_json_document

    write_json_document(spark, report, target + "/report")
    append_run_summary(spark, target + "/runs", JOB_CLEANSE, "SUCCESS", report["rows_in"], report["rows_out"])
    return published


def cleansed_biopsy(spark: SparkSession, root: str) -> DataFrame:
    """The cleansed biopsy layer, as the model jobs start from it.

    Reads the layer ``cleanse_clinical`` published when it is newer than the
    raw table; otherwise runs the cleanse first (which publishes it). Jobs are
    chained through the lake's files, so each model job does not redo the
    cleanse.
    """
    layer = lake_path(spark, root, "cleanse", "clinical") + "/table"
    if layer_is_current(spark, layer, table_path(root, TABLE)):
        cols = [c for c in spark.read.parquet(layer).columns if c != LABEL]
        order = [ID, LABEL, *[c for c in cols if c != ID]]
        return spark.read.parquet(layer).select(*[col(c) for c in order])
    return cleanse_clinical(spark, root)


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL over the raw table (a view named biopsy_measures) stating what the
# jobs above return; the test suite compares each job with its statement.


def _nan_free(cols) -> str:
    return ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in cols)


_FEATURE_LIST = ", ".join(FEATURES)
_POSITIONS = "SELECT * FROM (VALUES " + ", ".join(f"('{f}', {i})" for i, f in enumerate(FEATURES)) + ") t(feature, position)"
_LABELLED_LONG = f"""
lab AS (
  SELECT id,
         CASE WHEN upper(trim(diagnosis)) IN ('M', 'B') THEN upper(trim(diagnosis)) END AS diagnosis,
         {_nan_free(FEATURES)}
  FROM biopsy_measures
),
long AS (
  SELECT diagnosis, feature, value
  FROM (UNPIVOT (SELECT diagnosis, {_FEATURE_LIST} FROM lab WHERE diagnosis IS NOT NULL)
        ON {_FEATURE_LIST} INTO NAME feature VALUE value)
),
pos AS ({_POSITIONS}),
classes AS (SELECT DISTINCT diagnosis FROM lab WHERE diagnosis IS NOT NULL)
"""

FISHER_RATIO_RANKING_SQL = f"""
WITH {_LABELLED_LONG},
st AS (
  SELECT feature,
         count(value) FILTER (WHERE diagnosis = 'M') AS n_m, count(value) FILTER (WHERE diagnosis = 'B') AS n_b,
         avg(value) FILTER (WHERE diagnosis = 'M') AS m_m, avg(value) FILTER (WHERE diagnosis = 'B') AS m_b,
         var_samp(value) FILTER (WHERE diagnosis = 'M') AS v_m, var_samp(value) FILTER (WHERE diagnosis = 'B') AS v_b
  FROM long GROUP BY feature
),
r AS (
  SELECT pos.feature, pos.position,
         CASE WHEN n_m >= 2 AND n_b >= 2 THEN power(m_m - m_b, 2) / (v_m + v_b + 1e-9) END AS fisher_ratio
  FROM pos LEFT JOIN st USING (feature)
)
SELECT feature, fisher_ratio,
       CAST(row_number() OVER (ORDER BY fisher_ratio DESC NULLS LAST, position) AS INTEGER) AS rank
FROM r
"""

CLASS_FEATURE_SUMMARY_SQL = f"""
WITH {_LABELLED_LONG},
grid AS (SELECT classes.diagnosis, pos.feature FROM classes CROSS JOIN pos)
SELECT g.diagnosis, g.feature, CAST(count(l.value) AS BIGINT) AS "values",
       avg(l.value) AS mean, stddev_samp(l.value) AS std, min(l.value) AS min,
       quantile_cont(l.value, 0.25) AS q1, quantile_cont(l.value, 0.5) AS median,
       quantile_cont(l.value, 0.75) AS q3, max(l.value) AS max
FROM grid g LEFT JOIN long l ON g.diagnosis = l.diagnosis AND g.feature = l.feature
GROUP BY g.diagnosis, g.feature
"""

CLASS_FEATURE_BOX_SQL = f"""
WITH {_LABELLED_LONG},
q AS (
  SELECT diagnosis, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY diagnosis, feature
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
w AS (
  SELECT f.diagnosis, f.feature, any_value(f.q1) AS q1, any_value(f.median) AS median, any_value(f.q3) AS q3,
         min(l.value) FILTER (WHERE l.value >= f.lf) AS lower_whisker,
         max(l.value) FILTER (WHERE l.value <= f.uf) AS upper_whisker
  FROM f JOIN long l ON f.diagnosis = l.diagnosis AND f.feature = l.feature
  GROUP BY f.diagnosis, f.feature
)
SELECT w.diagnosis, w.feature, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
       CAST(count(l.value) FILTER (WHERE l.value < w.lower_whisker OR l.value > w.upper_whisker) AS BIGINT) AS outliers
FROM w JOIN long l ON w.diagnosis = l.diagnosis AND w.feature = l.feature
GROUP BY ALL
"""

CLASS_KERNEL_DENSITY_SQL = f"""
WITH {_LABELLED_LONG},
span AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature),
bw AS (
  SELECT diagnosis, feature, count(value) AS n, stddev_samp(value) AS s
  FROM long GROUP BY diagnosis, feature HAVING count(value) >= 2 AND stddev_samp(value) > 0
),
grid AS (
  SELECT b.diagnosis, b.feature, b.n, 1.06 * b.s * power(b.n, -0.2) AS h, k.point_index,
         s.lo + k.point_index * (s.hi - s.lo) / 99.0 AS x
  FROM bw b JOIN span s USING (feature) CROSS JOIN range(0, 100) k(point_index)
)
SELECT g.diagnosis, g.feature, CAST(g.point_index AS INTEGER) AS point_index, g.x,
       sum(exp(-0.5 * power((g.x - l.value) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN long l ON g.diagnosis = l.diagnosis AND g.feature = l.feature
GROUP BY g.diagnosis, g.feature, g.point_index, g.x, g.n, g.h
"""

CLASS_SCATTER_POINTS_SQL = f"""
WITH {_LABELLED_LONG}
SELECT id, diagnosis, radius_mean AS x, texture_mean AS y
FROM lab WHERE diagnosis IS NOT NULL AND radius_mean IS NOT NULL AND texture_mean IS NOT NULL
"""

STANDARDIZED_CLASS_MEANS_SQL = f"""
WITH {_LABELLED_LONG},
g AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sigma FROM long GROUP BY feature),
c AS (SELECT diagnosis, feature, avg(value) AS m, count(value) AS n FROM long GROUP BY diagnosis, feature),
grid AS (SELECT classes.diagnosis, pos.feature FROM classes CROSS JOIN pos)
SELECT grid.diagnosis, grid.feature,
       CASE WHEN c.n > 0 AND g.sigma > 0 THEN (c.m - g.mu) / g.sigma END AS mean_scaled_value
FROM grid LEFT JOIN c ON grid.diagnosis = c.diagnosis AND grid.feature = c.feature
LEFT JOIN g ON grid.feature = g.feature
"""

FEATURE_AUC_SQL = f"""
WITH {_LABELLED_LONG},
cnt AS (
  SELECT feature, count(*) FILTER (WHERE diagnosis = 'M') AS positives,
         count(*) FILTER (WHERE diagnosis = 'B') AS negatives
  FROM long GROUP BY feature
),
u AS (
  SELECT p.feature,
         sum(CASE WHEN p.value > n.value THEN 1.0 WHEN p.value = n.value THEN 0.5 ELSE 0.0 END) AS u
  FROM long p JOIN long n ON p.feature = n.feature AND p.diagnosis = 'M' AND n.diagnosis = 'B'
  GROUP BY p.feature
)
SELECT cnt.feature,
       CASE WHEN positives > 0 AND negatives > 0 THEN u.u / (positives * negatives) END AS auc,
       CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives
FROM cnt LEFT JOIN u USING (feature)
"""

FEATURE_ROC_POINTS_SQL = f"""
WITH {_LABELLED_LONG},
s AS (SELECT diagnosis, radius_worst AS score FROM lab WHERE diagnosis IS NOT NULL AND radius_worst IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE diagnosis = 'M') AS p, count(*) FILTER (WHERE diagnosis = 'B') AS n FROM s),
t AS (SELECT DISTINCT score AS threshold FROM s)
SELECT t.threshold,
       (SELECT count(*) FROM s WHERE diagnosis = 'B' AND score >= t.threshold) / nullif(tot.n, 0) AS fpr,
       (SELECT count(*) FROM s WHERE diagnosis = 'M' AND score >= t.threshold) / nullif(tot.p, 0) AS tpr
FROM t, tot
UNION ALL
SELECT NULL, CASE WHEN n > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 0.0 END FROM tot
"""

_ALL_ROWS_LONG = f"""
base AS (SELECT row_number() OVER () AS rid, {_nan_free(FEATURES)} FROM biopsy_measures),
long AS (SELECT rid, feature, value FROM (UNPIVOT base ON {_FEATURE_LIST} INTO NAME feature VALUE value)),
pos AS ({_POSITIONS}),
pairs AS (
  SELECT a.feature AS fa, b.feature AS fb, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.rid = b.rid
),
m AS (
  SELECT fa, fb, count(*) AS n,
         CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
              THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
  FROM pairs GROUP BY fa, fb
),
matrix AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, a.position AS pa, b.position AS pb,
         m.r, CAST(coalesce(m.n, 0) AS BIGINT) AS n
  FROM pos a CROSS JOIN pos b LEFT JOIN m ON m.fa = a.feature AND m.fb = b.feature
)
"""

FEATURE_CORRELATION_MATRIX_SQL = f"""
WITH {_ALL_ROWS_LONG}
SELECT feature_a, feature_b, r, n FROM matrix
"""

HIGHLY_CORRELATED_PAIRS_SQL = f"""
WITH {_ALL_ROWS_LONG}
SELECT feature_a AS var1, feature_b AS var2, r FROM matrix WHERE pa > pb AND abs(r) > 0.9
"""


def null_profile_sql(table: str) -> str:
    """NULL count and share per column of ``table`` plus the all-cells row, for any schema."""
    return f"""
WITH nn AS (UNPIVOT (SELECT count(COLUMNS(*)) AS "\\0" FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE nonnull),
r AS (SELECT count(*) AS rows FROM {table}),
per AS (SELECT column_name, rows, rows - nonnull AS null_count FROM nn, r)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(null_count AS BIGINT) AS null_count,
       CASE WHEN rows > 0 THEN round(100.0 * null_count / rows, 2) ELSE 0.0 END::DOUBLE AS null_pct
FROM per
UNION ALL
SELECT NULL, CAST(max(rows) * count(*) AS BIGINT), CAST(sum(null_count) AS BIGINT),
       CASE WHEN max(rows) > 0 THEN round(100.0 * sum(null_count) / (max(rows) * count(*)), 2) ELSE 0.0 END::DOUBLE
FROM per
"""


BIOPSY_NULL_PROFILE_SQL = null_profile_sql("biopsy_measures")

RAW_DIAGNOSIS_VALUES_SQL = "SELECT DISTINCT diagnosis FROM biopsy_measures"

DIAGNOSIS_CLASS_SHARE_SQL = """
WITH c AS (
  SELECT CASE WHEN upper(trim(diagnosis)) IN ('M', 'B') THEN upper(trim(diagnosis)) END AS diagnosis
  FROM biopsy_measures
)
SELECT diagnosis, CAST(count(*) AS BIGINT) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM c GROUP BY diagnosis
"""

IQR_OUTLIER_REPORT_SQL = f"""
WITH base AS (SELECT {_nan_free(FEATURES)} FROM biopsy_measures),
long AS (SELECT feature, value FROM (UNPIVOT base ON {_FEATURE_LIST} INTO NAME feature VALUE value)),
q AS (SELECT feature, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3 FROM long GROUP BY feature),
f AS (SELECT feature, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q WHERE q3 - q1 <> 0),
c AS (
  SELECT f.feature, round(any_value(f.lf), 4) AS lower_fence, round(any_value(f.uf), 4) AS upper_fence,
         count(*) FILTER (WHERE l.value < f.lf OR l.value > f.uf) AS outliers
  FROM f JOIN long l USING (feature) GROUP BY f.feature
  HAVING count(*) FILTER (WHERE l.value < f.lf OR l.value > f.uf) > 0
)
SELECT feature, lower_fence, upper_fence, CAST(outliers AS BIGINT) AS outliers FROM c
UNION ALL
SELECT NULL, NULL, NULL, CAST(coalesce(sum(outliers), 0) AS BIGINT) FROM c
"""
