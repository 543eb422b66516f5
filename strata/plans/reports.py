"""Reports, chart tables, dashboard tables and BI exports across the three datasets.

* A **report** is a set of named sections whose sizes are bounded by the
  number of features, classes, clusters or metrics. It is returned as rows
  ``(section, payload)`` with each section's rows as a JSON array, and also
  written as one JSON document.
* **Chart tables** and **dashboard tables** can be as long as the data (ROC
  points, scatter points), so they stay long-form: one row per chart row,
  ``(chart, row)`` with the row as JSON, and each chart is also written as its
  own JSON dataset. Nothing unbounded is gathered into a single row.
* **BI exports** write flat CSV datasets; one dataset failing does not stop
  the others.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import col
from strata.operators import stats
from strata.operators.clean import encode_label
from strata.operators.features import assemble, fit_pca, project
from strata.operators.models import feature_importance, fit_forest
from strata.plans import clinical, clinical_models, cohort, images
from strata.session import lake_path, materialize
from strata.sources.sinks import export_csv, write_json_document, write_report_rows

# ---------------------------------------------------------------- shared shapes


def sections(spark: SparkSession, parts: dict[str, DataFrame]) -> DataFrame:
    """``(section, payload)``: each (small) section's rows as one JSON array."""
    out = None
    for name, df in parts.items():
        s = df.agg(F.to_json(F.collect_list(F.struct(*[col(c) for c in df.columns])), {"ignoreNullFields": "false"}).alias("payload")).select(
            F.lit(name).alias("section"), "payload"
        )
        out = s if out is None else out.unionByName(s)
    return out


def publish_report(spark: SparkSession, parts: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the report as one JSON document and return its section rows."""
    rows = sections(spark, parts)
    local = rows.collect()  # one row per section; sections are bounded by design
    doc = {r["section"]: json.loads(r["payload"]) for r in local}
    write_json_document(spark, doc, target)
    return spark.createDataFrame([(r["section"], r["payload"]) for r in local], "section string, payload string")


def chart_rows(parts: dict[str, DataFrame], target: str | None = None) -> DataFrame:
    """Long-form ``(chart, row)`` union of chart tables; each is also written as JSON."""
    out = None
    for name, df in parts.items():
        if target:
            write_report_rows(df, f"{target}/{name}")
        t = df.select(F.lit(name).alias("chart"), F.to_json(F.struct(*[col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row"))
        out = t if out is None else out.unionByName(t)
    return out


# ---------------------------------------------------------------- clinical


def report_clinical_metrics(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One JSON report: statistics by class, Fisher ranking, correlated pairs, forest
    metrics with confusion matrix and AUC, and the top-10 importance."""
    target = target or lake_path(spark, root, "results", "clinical_metrics")
    raw = clinical.read_biopsy(spark, root)
    lab = clinical.labelled(raw)
    feats = clinical.features_of(raw)
    run = clinical_models.fit_evaluation_forest(spark, root)
    metrics = spark.createDataFrame(clinical_models.evaluation_rows(run), "metric string, value double")
    parts = {
        "statistics_by_class": stats.describe_by(lab, clinical.LABEL, feats),
        "fisher_ranking": stats.fisher_ratio(lab, clinical.LABEL, "M", "B", feats),
        "correlated_pairs": stats.correlated_pairs(raw, feats, 0.9),
        "forest_metrics": metrics.filter(~F.col("metric").startswith("share_") & ~F.col("metric").isin("tn", "fp", "fn", "tp")),
        "confusion_matrix": metrics.filter(F.col("metric").startswith("share_") | F.col("metric").isin("tn", "fp", "fn", "tp")),
        "feature_importance_top10": feature_importance(spark, run.model, run.features).filter(F.col("rank") <= 10),
    }
    return publish_report(spark, parts, target)


def clinical_chart_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Correlation heatmap, box plots of the top six Fisher features, importance bars,
    confusion matrix and ROC curve, as long-form chart rows."""
    target = target or lake_path(spark, root, "charts", "clinical")
    raw = clinical.read_biopsy(spark, root)
    lab = clinical.labelled(raw)
    feats = clinical.features_of(raw)
    fisher = stats.fisher_ratio(lab, clinical.LABEL, "M", "B", feats)
    top6 = [r["feature"] for r in fisher.filter(F.col("rank") <= 6).orderBy("rank").collect()]
    run = clinical_models.fit_evaluation_forest(spark, root)
    test = run.scored.filter(F.col("dataset_split") == "test")
    from strata.operators.ranking import roc_curve

    cells = spark.createDataFrame(clinical_models.evaluation_rows(run), "metric string, value double").filter(
        F.col("metric").isin("tn", "fp", "fn", "tp")
    )
    parts = {
        "correlation_heatmap": stats.correlation_matrix(raw, feats),
        "box_top6_fisher": stats.box_stats(lab, clinical.LABEL, top6),
        "importance_bars": feature_importance(spark, run.model, run.features),
        "confusion_matrix": cells,
        "roc_curve": roc_curve(test, F.col("label") == 1.0, "probability"),
    }
    return chart_rows(parts, target)


# ---------------------------------------------------------------- cohort


def report_cohort_segments(spark: SparkSession, root: str, target: str | None = None, k: int = 3) -> DataFrame:
    """One JSON report: country balance and statistics, k-means sweep with silhouettes,
    cluster profiles, isolation-forest anomalies and their breakdown by country and cluster."""
    target = target or lake_path(spark, root, "results", "cohort_segments")
    df = cohort.curated_input(spark, root)
    sweep = cohort.cohort_kmeans_sweep(spark, root)
    lab = cohort.clustered(df, k)
    dedup = cohort.distinct_cohort(spark, root)
    iso = cohort.isolation_forest(cohort.filled_scores(dedup, cohort.features_of(dedup), 5), cohort.ID, "pcs")
    iso = materialize(iso.join(dedup.select(cohort.ID, cohort.country_name().alias("country")), cohort.ID), "iforest")
    total = iso.count()
    flagged = iso.filter(F.col("is_anomaly") == -1)
    by_cluster = flagged.join(lab.select(cohort.ID, "cluster_id"), cohort.ID).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("anomalies")
    )
    parts = {
        "country_balance": cohort.cohort_country_balance(spark, root),
        "country_stats": cohort.cohort_country_stats(spark, root),
        "kmeans_sweep": sweep,
        "subtype_silhouette": cohort.subtype_silhouette_sample(spark, root),
        "cluster_profiles": cohort.cluster_profile(df, lab),
        "isolation_forest": flagged.agg(
            F.count(F.lit(1)).alias("anomalies"), (F.lit(100.0) * F.count(F.lit(1)) / F.lit(max(total, 1))).alias("pct")
        ),
        "anomalies_by_country": flagged.groupBy("country").agg(F.count(F.lit(1)).alias("anomalies")),
        "anomalies_by_cluster": by_cluster,
    }
    return publish_report(spark, parts, target)


def cohort_chart_tables(spark: SparkSession, root: str, target: str | None = None, k: int = 3) -> DataFrame:
    """Elbow curve, PCA scatter with clusters, cluster-by-country bars and the
    anomaly-score histogram, as long-form chart rows."""
    target = target or lake_path(spark, root, "charts", "cohort")
    df = cohort.curated_input(spark, root)
    lab, _, _ = cohort.segments(df, [cohort.ID, cohort.COUNTRY], k)
    parts = {
        "elbow": cohort.cohort_kmeans_sweep(spark, root),
        "pca_scatter": lab.select(
            cohort.ID, F.col("pca_features")[0].alias("pc1"), F.col("pca_features")[1].alias("pc2"), "cluster_id"
        ),
        "cluster_country": stats.crosstab(lab.select("cluster_id", cohort.COUNTRY), "cluster_id", cohort.COUNTRY, "rows"),
        "anomaly_histogram": cohort.anomaly_score_histogram(spark, root),
    }
    return chart_rows(parts, target)


# ---------------------------------------------------------------- images


def report_image_catalog(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One JSON report: class balance, dimension statistics, intensity statistics, aspect ratios."""
    target = target or lake_path(spark, root, "results", "image_catalog")
    parts = {
        "class_balance": images.catalog_class_balance(spark, root),
        "dimension_stats": images.catalog_dimension_stats(spark, root),
        "intensity_stats": images.catalog_intensity_stats(spark, root),
        "aspect_ratio": images.catalog_aspect_ratio_profile(spark, root),
    }
    return publish_report(spark, parts, target)


def image_chart_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Class pie, width-height scatter and intensity box plots, as long-form chart rows."""
    target = target or lake_path(spark, root, "charts", "images")
    parts = {
        "class_pie": images.catalog_class_balance(spark, root),
        "dimension_scatter": images.catalog_dimension_scatter(spark, root),
        "intensity_box": images.catalog_intensity_box_stats(spark, root),
    }
    return chart_rows(parts, target)


# ---------------------------------------------------------------- dashboard / BI


def name_clusters(df: DataFrame, cluster_col: str, out: str = "cluster") -> DataFrame:
    """Name cluster ids ``Cluster A``, ``Cluster B``, ... in string order of the ids.

    The distinct ids (one per cluster) are numbered with a small window and
    joined back by broadcast: the id table is as small as the number of clusters.
    """
    from pyspark.sql import Window

    ids = df.select(col(cluster_col).cast("string").alias("__k")).distinct()
    named = ids.withColumn("__r", F.dense_rank().over(Window.orderBy("__k"))).select(
        "__k", F.concat(F.lit("Cluster "), F.char(F.lit(64) + F.col("__r"))).alias(out)
    )
    return df.withColumn("__k", col(cluster_col).cast("string")).join(F.broadcast(named), "__k").drop("__k")


def export_forest_importance(spark: SparkSession, root: str, trees: int = 50) -> DataFrame:
    """Importance of a forest fitted on all cleansed rows (the export's own model)."""
    df = clinical.cleansed_biopsy(spark, root)
    feats = clinical_models.model_features(df)
    v = assemble(
        df.select(encode_label(col(clinical.LABEL), clinical.POSITIVE).alias("label"), *[F.coalesce(col(f), F.lit(0.0)).alias(f) for f in feats]),
        feats,
        "features",
        "keep",
    )
    model = fit_forest(materialize(v, "export-forest"), "features", "label", trees, clinical_models.SEED)
    return feature_importance(spark, model, feats).select(
        F.col("feature").alias("Feature"), F.col("importance").alias("Importance")
    )


def radar_means(spark: SparkSession, root: str, importance: DataFrame | None = None, top: int = 5) -> DataFrame:
    """Class means of globally standardised (population std) top features, long form."""
    df = clinical.cleansed_biopsy(spark, root)
    imp = importance if importance is not None else export_forest_importance(spark, root)
    top_feats = [r["Feature"] for r in imp.orderBy(F.col("Importance").desc(), "Feature").limit(top).collect()]
    return stats.standardized_group_means(df, clinical.LABEL, top_feats).select(
        clinical.LABEL, F.col("feature").alias("Feature"), F.col("mean_scaled_value").alias("Mean_Scaled_Value")
    )


def cohort_export(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Cleansed cohort rows with three PCA scores of the zero-filled, centred,
    unscaled features and a named k-means cluster fitted on the first two."""
    df = cohort.curated_input(spark, root)
    feats = cohort.features_of(df)
    x = df.withColumn("__x", F.array(*[F.coalesce(col(f).cast("double"), F.lit(0.0)) for f in feats]))
    comps = fit_pca(x, "__x", 3)
    pcs = project(F.col("__x"), comps, 3, comps.mean)
    scored = x.select(*[col(n) for n in df.columns], *[p.alias(f"PC{j + 1}") for j, p in enumerate(pcs)])
    from strata.operators.models import assign_clusters, fit_kmeans

    pts = scored.withColumn("__p", F.array("PC1", "PC2"))
    # only the points are read many times; the wide rows stay where they are stored
    model = fit_kmeans(materialize(pts.select("__p"), "cohort-pcs"), "__p", k)
    lab = assign_clusters(model, pts, "__p", "__cid").drop("__p")
    return name_clusters(lab, "__cid", "cluster").drop("__cid")


def export_bi_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the five BI CSV datasets; returns ``(table, path, rows, status)`` per dataset."""
    target = target or lake_path(spark, root, "exports", "bi")
    results = []

    def attempt(name, build, writes_itself=False):
        path = f"{target}/{name}"
        try:
            if writes_itself:
                build(path)
            else:
                export_csv(build(), path)
            n = spark.read.option("header", True).csv(path).count()
            results.append((name, path, n, "SUCCESS"))
        except Exception as exc:  # one dataset failing does not stop the others
            results.append((name, path, None, f"FAILED: {type(exc).__name__}"))

    imp = {}

    def importance():
        imp["t"] = export_forest_importance(spark, root)
        return imp["t"]

    attempt("clinical_pca", lambda path: clinical_models.clinical_bi_export(spark, root, target=path), writes_itself=True)
    attempt("feature_importance", importance)
    attempt("radar", lambda: radar_means(spark, root, imp.get("t")))
    attempt("cohort_clusters", lambda: cohort_export(spark, root))
    attempt("image_metadata", lambda: images.cleanse_image_catalog(spark, root))
    return spark.createDataFrame(results, "table string, path string, rows bigint, status string")


def dashboard_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Correlations, radar, importance, clusters, map counts, class pie and dimension
    scatter across the three datasets, as long-form chart rows."""
    target = target or lake_path(spark, root, "dashboard")
    raw = clinical.read_biopsy(spark, root)
    imp = export_forest_importance(spark, root)
    clusters = materialize(cohort_export(spark, root).select(cohort.ID, "PC1", "PC2", "cluster"), "cohort-named")
    parts = {
        "clinical_correlations": stats.correlation_matrix(raw, clinical.features_of(raw)),
        "clinical_radar": radar_means(spark, root, imp),
        "clinical_importance": imp,
        "cohort_clusters": clusters,
        "cohort_map": cohort.cohort_location_counts(spark, root),
        "image_class_pie": images.catalog_class_balance(spark, root),
        "image_dimension_scatter": images.catalog_dimension_scatter(spark, root),
    }
    return chart_rows(parts, target)
