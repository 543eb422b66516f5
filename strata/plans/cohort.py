"""Jobs over the wide cohort table (``cohort_profiles``).

One row per sample: ancestry, country, sequencing batch, molecular subtype,
follow-up, clinical measures and about fifty gene-expression levels. The
jobs validate the raw table, publish a cleansed layer, summarise it by country
and subtype, and build the curated segment (PCA + k-means) and anomaly tables
with their evaluation (inertia sweep, silhouettes, isolation forest).

The table is wide, so its rows are neither shuffled nor copied where that can be
helped: scaler and PCA read them where they are stored, and only the few scores
that k-means reads many times are written to a shared scratch table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import col, label_or_token, nan_to_null
from strata.operators import stats
from strata.operators.anomaly import filter_top_quantile, histogram, isolation_forest, norm_score, quantile_threshold
from strata.operators.clean import (
    add_audit_columns,
    apply_fill,
    conform_schema,
    dedup_exact,
    dedup_stored,
    drop_empty_columns,
    fill_categorical,
    fit_median,
    null_counts,
    run_timestamp,
    select_features,
)
from strata.operators.features import Components, complete_rows, explained_variance, principal_axes, project, scaled_array
from strata.operators.models import assign_clusters, fit_kmeans, kmeans_sweep, nearest_centre, silhouette_sample, squared_silhouette
from strata.operators.moments import fit_moments
from strata.operators.profile import duplicate_row_count, null_profile, range_violations, schema_rows
from strata.operators.quantiles import approx_quantiles, exact_quantile_table
from strata.operators.reshape import unpivot_features
from strata.operators.restarts import fit_restarts
from strata.session import lake_path, materialize
from strata.sources.sinks import (
    append_run_summary,
    layer_is_current,
    records_failure,
    write_json_document,
    write_layer,
    write_report_rows,
)
from strata.sources.tables import read_merged, read_salvaged, table_path

TABLE = "cohort_profiles"
ID = "sample_id"
SUBTYPE = "molecular_subtype"
COUNTRY = "country"

# Columns every delivery must carry.
REQUIRED = [
    "population",
    "country",
    "age_at_diagnosis",
    "batch",
    "molecular_subtype",
    "survival_months",
    "vital_status",
    "recurrence_free_months",
    "recurrence_event",
    "distant_metastasis",
]
# Valid inclusive ranges of the follow-up columns.
RANGES = {"age_at_diagnosis": (0.0, 120.0), "survival_months": (0.0, 600.0), "recurrence_free_months": (0.0, 600.0)}
# Categorical columns that are trimmed, upper-cased and filled with UNKNOWN when cleansing.
CATEGORICAL = ["population", "country", "batch", "vital_status", "recurrence_event", "molecular_subtype"]
# Numeric follow-up columns whose NULLs are imputed with the median when cleansing.
IMPUTED = ["age_at_diagnosis", "survival_months", "recurrence_free_months"]
# The first five clinical and expression features, used for per-group summaries.
FIRST_FIVE = ["tumor_grade", "tumor_size_cm", "lymph_nodes_positive", "BMI", "ESR1_expr"]

JOB_CLEANSE = "cleanse_cohort"
JOB_VALIDATE = "validate_cohort_parquet"


def read_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The cohort table with the columns of all its deliveries; later ones may add some."""
    return read_merged(spark, table_path(root, TABLE))


def distinct_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The cohort table without exact repeats."""
    return dedup_stored(read_cohort(spark, root))


def features_of(df: DataFrame) -> list[str]:
    """Numeric columns except the sample id, in table order."""
    return select_features(df, exclude=[ID])


def country_name(c=None):
    return label_or_token(F.col(COUNTRY) if c is None else c, "UNKNOWN")


# ---------------------------------------------------------------- quality and summaries


def cohort_schema_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The cohort table's schema as rows (position, name, type, nullable); reads no data."""
    return schema_rows(read_cohort(spark, root))


def cohort_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and share per column and over all cells of the raw cohort table."""
    return null_profile(read_cohort(spark, root))


def cohort_country_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per normalised country after removing exact repeats."""
    df = distinct_cohort(spark, root)
    return stats.class_balance(df, country_name(), name=COUNTRY, count_name="rows")


def cohort_location_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per country with underscores shown as spaces (map table)."""
    df = distinct_cohort(spark, root)
    loc = F.translate(country_name(), "_", " ")
    return df.groupBy(loc.alias("location")).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def cohort_country_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample std of the first five features per normalised country."""
    df = distinct_cohort(spark, root).withColumn(COUNTRY, country_name())
    feats = [f for f in FIRST_FIVE if f in df.columns]
    return stats.group_stats(df, COUNTRY, feats).select(COUNTRY, "feature", F.col("values").cast("long"), "mean", "std")


def subtype_country_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Subtype-by-country counts, zero-filled, after normalising both labels."""
    df = distinct_cohort(spark, root).select(
        label_or_token(col(SUBTYPE)).alias(SUBTYPE), country_name().alias(COUNTRY)
    )
    return stats.crosstab(df, SUBTYPE, COUNTRY, "rows")


def cohort_feature_quantiles(spark: SparkSession, root: str, probs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Exact observed and interpolated quantiles of every numeric column."""
    df = read_cohort(spark, root)
    feats = features_of(df)
    long = unpivot_features(df, [], feats, feature_col="column_name")
    q = exact_quantile_table(long, ["column_name"], probs)
    grid = spark.createDataFrame([(f, float(p)) for f in feats for p in probs], "column_name string, p double")
    return grid.join(q, ["column_name", "p"], "left")


def cohort_approx_quantiles(spark: SparkSession, root: str, probs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """One-pass sketch quartiles of every numeric column (rank error at most n / accuracy)."""
    df = read_cohort(spark, root)
    feats = features_of(df)
    long = unpivot_features(df, [], feats, feature_col="column_name")
    q = approx_quantiles(long, ["column_name"], probs, accuracy=accuracy).withColumnRenamed("quantile", "value")
    grid = spark.createDataFrame([(f, float(p)) for f in feats for p in probs], "column_name string, p double")
    return grid.join(q, ["column_name", "p"], "left")


# ---------------------------------------------------------------- validate and cleanse


def validate_cohort(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validation rows ``(check, column_name, value)`` and the conformed table.

    Required columns are added as NULL when absent; range violations are
    counted before removing repeats, NULL counts after.
    """
    spark = df.sparkSession
    rows_read = df.count()
    missing = [c for c in REQUIRED if c not in df.columns]
    extra = [c for c in df.columns if c not in REQUIRED]
    types = {c: ("double" if c in RANGES else "string") for c in REQUIRED}
    conformed = conform_schema(df, [(c, types[c]) if c in missing else (c, df.schema[c].dataType) for c in REQUIRED])
    head = [("rows_read", None, rows_read)] + [("missing_column", c, 1) for c in missing] + [
        ("extra_columns", None, len(extra))
    ]
    checks = spark.createDataFrame(head, "check string, column_name string, value bigint")
    viol = range_violations(conformed, RANGES).select(F.lit("range_violations").alias("check"), "column_name", "value")
    dup = duplicate_row_count(conformed).select(
        F.lit("duplicate_rows").alias("check"), F.lit(None).cast("string").alias("column_name"), F.col("duplicate_rows").alias("value")
    )
    deduped = dedup_exact(conformed)
    nulls = null_profile(deduped, REQUIRED).filter(F.col("column_name").isNotNull()).select(
        F.lit("null_count").alias("check"), "column_name", F.col("null_count").alias("value")
    )
    return checks.unionByName(viol).unionByName(dup).unionByName(nulls), conformed


@records_failure(JOB_VALIDATE, "validate", "cohort")
def validate_cohort_parquet(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate the raw cohort delivery without writing data.

    Reads with merged file schemas, adds absent required columns, counts range
    violations, exact repeats and NULLs, saves a schema snapshot and a run
    summary beside the other reports.
    """
    target = target or lake_path(spark, root, "validate", "cohort")
    path = table_path(root, TABLE)
    detail = None
    try:
        df = read_merged(spark, path)
        df.limit(1).count()
    except Exception:
        # a damaged delivery: keep every readable file and record the fallback
        df, unread = read_salvaged(spark, path)
        write_report_rows(unread, target + "/unread_files")
        detail = "salvaged: read every readable file"
    checks, conformed = validate_cohort(df)
    checks = checks.cache()
    write_report_rows(schema_rows(conformed), target + "/schema_snapshot")
    rows = checks.filter(F.col("check") == "rows_read").first()
    append_run_summary(spark, target + "/runs", JOB_VALIDATE, "SUCCESS", rows["value"] if rows else 0, None, detail)
    return checks


def cleanse_wide(df: DataFrame, job: str = JOB_CLEANSE, ts: str | None = None, rel_err: float | None = None) -> tuple[DataFrame, dict]:
    """Cleanse the wide table: drop all-NULL columns, remove exact repeats,
    normalise categorical columns (UNKNOWN for NULL or empty), cast the
    follow-up columns to double with NaN as NULL and impute their medians,
    add audit columns. Returns the lazy table and a step report."""
    report: dict = {"job": job}
    report["rows_in"] = df.count()
    df, dropped = drop_empty_columns(df)
    report["dropped_columns"] = dropped
    cat = fill_categorical(dedup_stored(df), CATEGORICAL)
    nums = [c for c in IMPUTED if c in cat.columns]
    typed = cat.withColumns({c: nan_to_null(col(c).try_cast("double")) for c in nums})
    followed = materialize(typed.select(F.lit(True).alias("__row"), *[col(c) for c in nums]), "cohort-follow-up")
    report["rows_after_dedup"] = followed.count()
    nulls = null_counts(followed, nums)
    med = fit_median(followed, nums, rel_err)
    report["imputed"] = [{"column": c, "nulls": nulls[c], "median": med[c]} for c in nums if nulls[c] > 0]
    out = add_audit_columns(apply_fill(typed, {c: med[c] for c in nums if nulls[c] > 0}), job, ts or run_timestamp())
    return out, report


@records_failure(JOB_CLEANSE, "cleanse", "cohort")
def cleanse_cohort(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Cleanse the cohort table and publish it partitioned by molecular subtype."""
    target = target or lake_path(spark, root, "cleanse", "cohort")
    out, report = cleanse_wide(read_cohort(spark, root))
    cols = out.columns
    write_layer(out, target + "/table", partition_by=SUBTYPE)
    published = spark.read.schema(out.schema).parquet(target + "/table").select(*[col(c) for c in cols])
    report["rows_out"] = published.count()
    write_json_document(spark, report, target + "/report")
    append_run_summary(spark, target + "/runs", JOB_CLEANSE, "SUCCESS", report["rows_in"], report["rows_out"])
    return published


# ---------------------------------------------------------------- standardise / PCA


@dataclass
class Standardized:
    table: DataFrame  # keys + "features" array<double> (NULL at constant positions)
    features: list[str]
    covariance: np.ndarray  # of the standardised features that vary


def standardize(df: DataFrame, keys: list[str], features: list[str], ddof: int = 1) -> Standardized:
    """Drop rows with a NULL or NaN feature, centre and scale every feature.

    ``df`` is read once to fit and once for whatever is made of the result, so
    it should be a stored table or little more than one.
    """
    values = F.array(*[col(f).cast("double") for f in features])
    v = complete_rows(df, features).select(*[col(k) for k in keys], values.alias("__vec"))
    found = fit_moments(v.select(*[F.col("__vec")[i].alias(f"v{i}") for i in range(len(features))]))
    rows = found.rows[0, 0]
    varies = np.diag(found.least) < np.diag(found.most)
    std = np.where(varies, np.sqrt(np.diag(found.spread) / max(rows - ddof, 1)), 0.0)
    scale = np.outer(std[varies], std[varies])
    z = v.select(*[col(k) for k in keys], scaled_array(F.col("__vec"), np.diag(found.mean), std).alias("features"))
    return Standardized(z, features, found.covariance()[np.ix_(varies, varies)] / scale)


def dense(arr_col: str = "features"):
    """The standardised array without the positions of constant features."""
    return F.filter(F.col(arr_col), lambda x: x.isNotNull())


def principal_axes_of(z: Standardized, k: int) -> Components:
    return principal_axes(z.covariance, k, np.zeros(len(z.covariance)))


def principal_scores(z: Standardized, k: int) -> tuple[DataFrame, Components]:
    """Scores on the first ``k`` principal components: keys + ``pcs`` array<double>."""
    keys = [c for c in z.table.columns if c != "features"]
    d = z.table.select(*[col(c) for c in keys], dense().alias("__z"))
    comps = principal_axes_of(z, k)
    return d.select(*[col(c) for c in keys], F.array(*project(F.col("__z"), comps)).cast("array<double>").alias("pcs")), comps


def standardize_cohort_features(spark: SparkSession, root: str) -> DataFrame:
    """Standardised numeric features (centred, unit sample variance) as one array per sample."""
    df = distinct_cohort(spark, root)
    return standardize(df, [ID], features_of(df)).table.select(ID, "features")


def cohort_pca_scores(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Scores of each sample on the first five principal components of the standardised features."""
    df = distinct_cohort(spark, root)
    scores, _ = principal_scores(standardize(df, [ID], features_of(df)), k)
    return scores.select(ID, *[F.col("pcs")[j].alias(f"pc{j + 1}") for j in range(k)])


def cohort_explained_variance(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Eigenvalue, percent and cumulative percent of variance for the first ten components."""
    df = distinct_cohort(spark, root)
    z = standardize(df, [ID], features_of(df))
    return explained_variance(spark, principal_axes_of(z, k))


# ---------------------------------------------------------------- anomaly score (norm of 5 PCs)


def anomaly_scores(df: DataFrame, keys: list[str]) -> DataFrame:
    """keys + ``anomaly_score``: norm of the scores on the five largest components."""
    z = standardize(df, keys, features_of(df))
    scores, _ = principal_scores(z, 5)
    return materialize(
        scores.select(*[col(c) for c in keys], norm_score(F.col("pcs")).alias("anomaly_score")), "cohort-anomaly"
    )


def anomaly_breakdown_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Top-1% anomaly-score samples overall (country NULL) and per country, with shares of all scored rows."""
    df = distinct_cohort(spark, root)
    sc = anomaly_scores(df.withColumn(COUNTRY, country_name()), [ID, COUNTRY])
    total = sc.count()
    t = quantile_threshold(sc, "anomaly_score", 0.99, "observed")
    flagged = sc.filter(F.col("anomaly_score") >= F.lit(t))
    by = flagged.rollup(COUNTRY).agg(F.count(F.lit(1)).alias("anomalies"), F.grouping(COUNTRY).alias("__g"))
    return by.select(
        F.when(F.col("__g") == 1, F.lit(None).cast("string")).otherwise(F.col(COUNTRY)).alias(COUNTRY),
        F.col("anomalies").cast("long"),
        (F.lit(100.0) * F.col("anomalies") / F.lit(total)).alias("pct"),
    )


def anomaly_score_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Fifty-bin equal-width histogram of the anomaly score."""
    df = distinct_cohort(spark, root)
    return histogram(anomaly_scores(df, [ID]), "anomaly_score", bins)


def curated_input(spark: SparkSession, root: str) -> DataFrame:
    """The cleansed cohort layer the curation jobs start from.

    Reads the layer ``cleanse_cohort`` published when it is newer than the raw
    table; otherwise runs the cleanse first (which publishes it).
    """
    layer = lake_path(spark, root, "cleanse", "cohort") + "/table"
    if layer_is_current(spark, layer, table_path(root, TABLE)):
        raw_cols = [c for c in read_cohort(spark, root).columns]
        published = spark.read.parquet(layer)
        order = [c for c in raw_cols if c in published.columns] + [c for c in published.columns if c not in raw_cols]
        return published.select(*[col(c) for c in order])
    return cleanse_cohort(spark, root)


def meta_columns(df: DataFrame) -> list[str]:
    """Non-feature columns, in table order."""
    feats = set(features_of(df))
    return [c for c in df.columns if c not in feats]


def curate_cohort_anomalies(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Curated anomaly table: samples whose 5-component norm is in the top 1%."""
    target = target or lake_path(spark, root, "curated", "cohort_anomalies")
    df = curated_input(spark, root)
    meta = meta_columns(df)
    sc = anomaly_scores(df, meta)
    top = filter_top_quantile(sc, "anomaly_score", 0.99)
    write_layer(top, target)
    return spark.read.parquet(target).select(*[col(c) for c in meta], "anomaly_score")


# ---------------------------------------------------------------- segments (PCA 2 + k-means)


def segments(df: DataFrame, keys: list[str], k: int = 3, seed: int = 42):
    """keys + ``pca_features`` (2 components) + ``cluster_id`` from k-means; and the model."""
    z = standardize(df, keys, features_of(df))
    scores, _ = principal_scores(z, 2)
    pts = materialize(scores.withColumnRenamed("pcs", "pca_features"), "cohort-pca2")
    model = fit_kmeans(pts, "pca_features", k, seed)
    return assign_clusters(model, pts, "pca_features"), model, pts


def curate_cohort_clusters(spark: SparkSession, root: str, target: str | None = None, k: int = 3) -> DataFrame:
    """Curated segment table: two PCA scores and a k-means cluster per sample."""
    target = target or lake_path(spark, root, "curated", "cohort_clusters")
    df = curated_input(spark, root)
    meta = meta_columns(df)
    out, _, _ = segments(df, meta, k)
    write_layer(out, target)
    return spark.read.parquet(target).select(*[col(c) for c in meta], "pca_features", "cluster_id")


def cohort_kmeans_sweep(spark: SparkSession, root: str, ks=range(2, 7), sample: int = 1000, seed: int = 42) -> DataFrame:
    """Elbow table: k-means inertia and sampled silhouette for k = 2..6 on two components."""
    df = distinct_cohort(spark, root)
    z = standardize(df, [ID], features_of(df))
    scores, _ = principal_scores(z, 2)
    pts = materialize(scores.withColumnRenamed("pcs", "pca_features"), "cohort-pca2")
    return kmeans_sweep(pts, "pca_features", ID, ks, sample, seed)


def subtype_silhouette_sample(spark: SparkSession, root: str, sample: int = 1000, seed: int = 42) -> DataFrame:
    """Mean silhouette of molecular subtypes in standardised feature space, on a seeded sample."""
    df = distinct_cohort(spark, root)
    sub = F.nullif(F.upper(F.trim(col(SUBTYPE))), F.lit(""))
    df = df.withColumn(SUBTYPE, sub)
    z = standardize(df, [ID, SUBTYPE], features_of(df))
    t = z.table.filter(F.col(SUBTYPE).isNotNull()).select(ID, SUBTYPE, dense().alias("__z"))
    s = silhouette_sample(t, "__z", SUBTYPE, ID, sample, seed)
    return s.agg(F.avg("silhouette").alias("silhouette"), F.count(F.lit(1)).cast("long").alias("rows"))


def cohort_cluster_profile(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per k-means cluster: size, mean silhouette by squared distance and means of the first five unscaled features."""
    df = curated_input(spark, root)
    return cluster_profile(df, clustered(df, k))


def clustered(df: DataFrame, k: int) -> DataFrame:
    """Sample id, ``pca_features`` and ``cluster_id`` of each complete row, written once."""
    lab, _, _ = segments(df.select(ID, *[col(f) for f in features_of(df)]), [ID], k)
    return materialize(lab, "cohort-clusters")


def cluster_profile(df: DataFrame, lab: DataFrame) -> DataFrame:
    """Per cluster of ``lab``: size, mean silhouette and means of the first five features of ``df``."""
    feats = [f for f in FIRST_FIVE if f in df.columns]
    per_sil = squared_silhouette(lab, "pca_features", "cluster_id").groupBy("cluster_id").agg(F.avg("silhouette").alias("mean_silhouette"))
    prof = lab.join(df.select(ID, *[col(f) for f in feats]), ID).groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("long").alias("size"), *[F.avg(col(f)).alias(f"mean_{f}") for f in feats]
    )
    return prof.join(per_sil, "cluster_id", "left").select(
        "cluster_id", "size", F.coalesce("mean_silhouette", F.lit(0.0)).alias("mean_silhouette"), *[f"mean_{f}" for f in feats]
    )


def cluster_country_crosstab(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Cluster-by-country counts, zero-filled (stacked-bar table)."""
    df = curated_input(spark, root)
    lab, _, _ = segments(df, [ID, COUNTRY], k)
    return stats.crosstab(lab.select("cluster_id", COUNTRY), "cluster_id", COUNTRY, "rows")


# ---------------------------------------------------------------- isolation forest


def filled_scores(df: DataFrame, feats: list[str], k: int) -> DataFrame:
    """Zero-filled features standardised with the population deviation, projected on ``k`` components."""
    filled = df.select(ID, *[F.coalesce(nan_to_null(col(f)), F.lit(0.0)).alias(f) for f in feats])
    z = standardize(filled, [ID], feats, ddof=0)
    scores, _ = principal_scores(z, k)
    return scores


def cohort_kmeans_restarts(spark: SparkSession, root: str, target: str | None = None, k: int = 3, starts: int = 10, seed: int = 42) -> DataFrame:
    """Inertia of k-means from ten random starts, the best one marked; its clusters are kept as a table.

    Rows are clustered by two principal components of their clinical and expression features.
    """
    target = target or lake_path(spark, root, "curated", "cohort_kmeans_best")
    df = distinct_cohort(spark, root)
    points = materialize(filled_scores(df, [f for f in features_of(df) if f not in IMPUTED], 2), "cohort-pca2")
    found = fit_restarts(points, "pcs", ID, k, starts, seed)
    write_layer(nearest_centre(points, "pcs", found.centres[found.best]), target)
    rows = [(i + 1, float(x), i == found.best) for i, x in enumerate(found.inertia)]
    return spark.createDataFrame(rows, "start int, inertia double, is_best boolean")


def cohort_isolation_forest(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Isolation-forest anomaly flags on five principal components at 1% contamination."""
    df = distinct_cohort(spark, root)
    scored = isolation_forest(filled_scores(df, features_of(df), 5), ID, "pcs", trees=100, max_samples=256, contamination=0.01, seed=seed)
    return scored.select(ID, "decision_score", "is_anomaly")


def isolation_score_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Histogram of the isolation-forest scores, and a second one of the anomalous scores, those below 0."""
    scored = materialize(cohort_isolation_forest(spark, root), "cohort-isolation-scores")
    series = {"all": scored, "anomaly": scored.where("decision_score < 0")}
    tables = [histogram(df, "decision_score", bins).select(F.lit(name).alias("series"), "*") for name, df in series.items()]
    return tables[0].unionByName(tables[1])


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL over the raw table (a view named cohort_profiles) stating what the
# jobs above return; the test suite compares each job with its statement.

_STRING_COLUMNS = ("population", "country", "batch", "molecular_subtype", "vital_status", "recurrence_event", "distant_metastasis")
_NUMERIC = f"COLUMNS(lambda c: c NOT IN ('sample_id', {', '.join(repr(s) for s in _STRING_COLUMNS)}))"
_NORM_COUNTRY = "coalesce(nullif(upper(trim(country)), ''), 'UNKNOWN')"

COHORT_SCHEMA_ROWS_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'BOOLEAN' THEN 'boolean'
                        ELSE lower(column_type) END AS type,
       "null" = 'YES' AS nullable
FROM (DESCRIBE cohort_profiles)
"""

COHORT_NULL_PROFILE_SQL = """
WITH nn AS (UNPIVOT (SELECT count(COLUMNS(*)) AS "\\0" FROM cohort_profiles) ON COLUMNS(*) INTO NAME column_name VALUE nonnull),
r AS (SELECT count(*) AS rows FROM cohort_profiles),
per AS (SELECT column_name, rows, rows - nonnull AS null_count FROM nn, r)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(null_count AS BIGINT) AS null_count,
       CASE WHEN rows > 0 THEN round(100.0 * null_count / rows, 2) ELSE 0.0 END::DOUBLE AS null_pct
FROM per
UNION ALL
SELECT NULL, CAST(max(rows) * count(*) AS BIGINT), CAST(sum(null_count) AS BIGINT),
       CASE WHEN max(rows) > 0 THEN round(100.0 * sum(null_count) / (max(rows) * count(*)), 2) ELSE 0.0 END::DOUBLE
FROM per
"""

COUNTRY_SHARE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM cohort_profiles)
SELECT {_NORM_COUNTRY} AS country, CAST(count(*) AS BIGINT) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM d GROUP BY 1
"""

LOCATION_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM cohort_profiles)
SELECT replace({_NORM_COUNTRY}, '_', ' ') AS location, CAST(count(*) AS BIGINT) AS rows FROM d GROUP BY 1
"""

COUNTRY_FEATURE_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM cohort_profiles),
b AS (
  SELECT {_NORM_COUNTRY} AS country,
         {", ".join(f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}" for c in FIRST_FIVE)}
  FROM d
),
long AS (SELECT country, feature, value FROM (UNPIVOT b ON {", ".join(FIRST_FIVE)} INTO NAME feature VALUE value))
SELECT country, feature, CAST(count(value) AS BIGINT) AS "values", avg(value) AS mean, stddev_samp(value) AS std
FROM long GROUP BY country, feature
"""

SUBTYPE_COUNTRY_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM cohort_profiles),
n AS (SELECT coalesce(nullif(upper(trim(molecular_subtype)), ''), 'UNKNOWN') AS molecular_subtype, {_NORM_COUNTRY} AS country FROM d),
s AS (SELECT DISTINCT molecular_subtype FROM n),
c AS (SELECT DISTINCT country FROM n),
k AS (SELECT molecular_subtype, country, count(*) AS rows FROM n GROUP BY ALL)
SELECT s.molecular_subtype, c.country, CAST(coalesce(k.rows, 0) AS BIGINT) AS rows
FROM s CROSS JOIN c LEFT JOIN k ON k.molecular_subtype = s.molecular_subtype AND k.country = c.country
"""

_QUANTILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)
_NUMERIC_LONG = f"""
b AS (SELECT CAST({_NUMERIC} AS DOUBLE) FROM cohort_profiles),
long AS (
  SELECT column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM b UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
"""

EXACT_COLUMN_QUANTILES_SQL = f"""
WITH {_NUMERIC_LONG}
""" + "UNION ALL\n".join(
    f"""SELECT column_name, CAST({p} AS DOUBLE) AS p, quantile_disc(value, {p}) AS observed, quantile_cont(value, {p}) AS interpolated
FROM long GROUP BY column_name
"""
    for p in _QUANTILE_PROBS
)

COHORT_VALIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM cohort_profiles)
SELECT 'rows_read' AS "check", NULL AS column_name, CAST(count(*) AS BIGINT) AS value FROM cohort_profiles
UNION ALL
SELECT 'extra_columns', NULL, CAST(count(*) - {len(REQUIRED)} AS BIGINT) FROM (DESCRIBE cohort_profiles)
UNION ALL
""" + "UNION ALL\n".join(
    f"""SELECT 'range_violations', '{c}', CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND (isnan({c}) OR {c} < {lo} OR {c} > {hi})) AS BIGINT) FROM cohort_profiles
"""
    for c, (lo, hi) in RANGES.items()
) + """UNION ALL
SELECT 'duplicate_rows', NULL, CAST((SELECT count(*) FROM cohort_profiles) - (SELECT count(*) FROM d) AS BIGINT)
UNION ALL
""" + "UNION ALL\n".join(
    f"""SELECT 'null_count', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM d
"""
    for c in REQUIRED
)
