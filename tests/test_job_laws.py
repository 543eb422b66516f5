"""Laws the model and curation jobs must obey on the sample tables."""

import math
import os

import numpy as np
import pytest

from strata.plans import clinical, cohort, reports


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_cleanse_clinical_output(spark, root):
    out = clinical.cleanse_clinical(spark, root)
    rows = out.collect()
    feats = clinical.FEATURES
    assert out.columns == ["id", "diagnosis", *feats, "_clean_ts", "_clean_job"]
    assert {r.diagnosis for r in rows} <= {"M", "B"}
    ids = [r.id for r in rows if r.id is not None]
    assert len(ids) == len(set(ids))
    assert all(r[f] is not None and not math.isnan(r[f]) for r in rows for f in feats)
    assert len({r._clean_ts for r in rows}) == 1


def test_standardized_features_have_unit_variance(spark, root):
    x = np.array([r.features for r in cohort.standardize_cohort_features(spark, root).collect()], dtype=float)
    assert x.shape[1] == 57
    assert np.abs(x.mean(axis=0)).max() < 1e-9
    assert np.abs(x.std(axis=0, ddof=1) - 1).max() < 1e-9


def test_pca_scores_are_centred_uncorrelated_and_ordered(spark, root):
    s = np.array([[r.pc1, r.pc2, r.pc3, r.pc4, r.pc5] for r in cohort.cohort_pca_scores(spark, root).collect()])
    ev = [r.eigenvalue for r in cohort.cohort_explained_variance(spark, root).orderBy("component").collect()]
    cov = np.cov(s, rowvar=False)
    assert np.abs(s.mean(axis=0)).max() < 1e-8
    assert np.abs(cov - np.diag(np.diag(cov))).max() < 1e-6
    assert np.diag(cov) == pytest.approx(ev[:5], rel=1e-6)
    assert all(a >= b for a, b in zip(ev, ev[1:]))


def test_explained_variance_shares(spark, root):
    rows = cohort.cohort_explained_variance(spark, root).orderBy("component").collect()
    assert [r.component for r in rows] == list(range(1, 11))
    assert rows[-1].cumulative_pct <= 100.0 + 1e-9
    assert rows[0].pct == pytest.approx(rows[0].cumulative_pct)


def test_clusters_are_nearest_centre(spark, root):
    rows = cohort.curate_cohort_clusters(spark, root).collect()
    pts = np.array([r.pca_features for r in rows])
    lab = np.array([r.cluster_id for r in rows])
    assert set(lab) == {0, 1, 2}
    centres = np.array([pts[lab == c].mean(axis=0) for c in range(3)])
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(lab)), lab]
    assert (own <= d.min(axis=1) + 1e-6).mean() > 0.99


def test_anomaly_table_is_top_percent(spark, root):
    top = cohort.curate_cohort_anomalies(spark, root)
    scores = [r.anomaly_score for r in top.collect()]
    n = cohort.curated_input(spark, root).select(*cohort.features_of(cohort.curated_input(spark, root))).dropna().count()
    assert len(scores) >= math.ceil(0.01 * n) - 1
    assert len(scores) <= 0.02 * n + 2


def test_breakdown_and_histogram_agree(spark, root):
    b = {r.country: r.anomalies for r in cohort.anomaly_breakdown_by_country(spark, root).collect()}
    assert b[None] == sum(v for k, v in b.items() if k is not None)
    h = cohort.anomaly_score_histogram(spark, root).collect()
    assert len(h) == 50
    assert sorted(r.bin for r in h) == list(range(50))
    scored = cohort.standardize_cohort_features(spark, root).count()
    assert sum(r.rows for r in h) == scored


def test_isolation_forest_flags_about_one_percent(spark, root):
    rows = cohort.cohort_isolation_forest(spark, root).collect()
    flagged = sum(1 for r in rows if r.is_anomaly == -1)
    assert 0.005 * len(rows) <= flagged <= 0.015 * len(rows) + 1
    assert all((r.decision_score < 0) == (r.is_anomaly == -1) for r in rows)


def test_subtype_silhouette_sample(spark, root):
    r = cohort.subtype_silhouette_sample(spark, root).first()
    assert r.rows == 1000 and -1 <= r.silhouette <= 1


def test_isolation_score_series_agree_with_the_forest(spark, root):
    scored = cohort.cohort_isolation_forest(spark, root)
    found = cohort.isolation_score_histogram(spark, root).collect()
    series = {name: sorted((r for r in found if r.series == name), key=lambda r: r.bin) for name in ("all", "anomaly")}
    assert [r.bin for r in series["all"]] == [r.bin for r in series["anomaly"]] == list(range(50))
    assert sum(r.rows for r in series["all"]) == scored.count()
    assert sum(r.rows for r in series["anomaly"]) == scored.where("is_anomaly = -1").count() > 0
    assert series["all"][0].lower == series["anomaly"][0].lower
    assert series["anomaly"][-1].upper < 0


def test_cohort_export_copies_no_wide_rows(spark, small, monkeypatch):
    written = []
    write = reports.materialize
    monkeypatch.setattr(reports, "materialize", lambda df, name: written.append(len(df.columns)) or write(df, name))
    rows = reports.cohort_export(spark, small)
    assert {r.cluster for r in rows.select("cluster").collect()} == {"Cluster A", "Cluster B", "Cluster C"}
    assert rows.count() == cohort.curated_input(spark, small).count()
    assert written == [1]


def test_cohort_report_fits_its_clusters_once(spark, small, monkeypatch):
    fitted = []
    fit = cohort.fit_kmeans
    monkeypatch.setattr(cohort, "fit_kmeans", lambda *args: fitted.append(1) or fit(*args))
    sections = {r.section for r in reports.report_cohort_segments(spark, small).collect()}
    assert {"cluster_profiles", "anomalies_by_cluster"} <= sections
    assert len(fitted) == 1
