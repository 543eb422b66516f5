"""Every job that SQL can state exactly agrees with its SQL statement.

Runs on the sample with nulls, repeated rows and repeated keys (odd) and on
the smallest scale folder.
"""

import os

import pytest

from strata.plans import clinical, clinical_csv, cohort, images, survival
from tests.compare import assert_same, duck

CASES = [
    (clinical.fisher_ranking, clinical.FISHER_RATIO_RANKING_SQL),
    (clinical.describe_by_diagnosis, clinical.CLASS_FEATURE_SUMMARY_SQL),
    (clinical.clinical_box_stats, clinical.CLASS_FEATURE_BOX_SQL),
    (clinical.clinical_violin_density, clinical.CLASS_KERNEL_DENSITY_SQL),
    (clinical.clinical_scatter_points, clinical.CLASS_SCATTER_POINTS_SQL),
    (clinical.standardized_class_means, clinical.STANDARDIZED_CLASS_MEANS_SQL),
    (clinical.feature_roc_auc, clinical.FEATURE_AUC_SQL),
    (clinical.feature_roc_curve, clinical.FEATURE_ROC_POINTS_SQL),
    (clinical.clinical_correlation_matrix, clinical.FEATURE_CORRELATION_MATRIX_SQL),
    (clinical.correlated_feature_pairs, clinical.HIGHLY_CORRELATED_PAIRS_SQL),
    (clinical.clinical_null_profile, clinical.BIOPSY_NULL_PROFILE_SQL),
    (clinical.diagnosis_values, clinical.RAW_DIAGNOSIS_VALUES_SQL),
    (clinical.diagnosis_balance, clinical.DIAGNOSIS_CLASS_SHARE_SQL),
    (clinical.clinical_outlier_report, clinical.IQR_OUTLIER_REPORT_SQL),
    (clinical_csv.quarantine_clinical_csv, clinical_csv.MALFORMED_RECORDS_SQL),
    (clinical_csv.clinical_csv_schema_report, clinical_csv.EXPORT_SCHEMA_ISSUES_SQL),
    (cohort.cohort_schema_snapshot, cohort.COHORT_SCHEMA_ROWS_SQL),
    (cohort.cohort_null_profile, cohort.COHORT_NULL_PROFILE_SQL),
    (cohort.cohort_country_balance, cohort.COUNTRY_SHARE_SQL),
    (cohort.cohort_country_stats, cohort.COUNTRY_FEATURE_STATS_SQL),
    (cohort.cohort_location_counts, cohort.LOCATION_COUNTS_SQL),
    (cohort.subtype_country_crosstab, cohort.SUBTYPE_COUNTRY_COUNTS_SQL),
    (cohort.cohort_feature_quantiles, cohort.EXACT_COLUMN_QUANTILES_SQL),
    (cohort.validate_cohort_parquet, cohort.COHORT_VALIDATION_SQL),
    (survival.survival_by_subtype, survival.SUBTYPE_SURVIVAL_SQL),
    (survival.country_survival_equity, survival.COUNTRY_EXPECTED_DEATHS_SQL),
    (images.catalog_class_balance, images.CATALOG_CLASS_SHARE_SQL),
    (images.catalog_dimension_stats, images.CATALOG_DIMENSION_SUMMARY_SQL),
    (images.catalog_aspect_ratio_profile, images.CATALOG_ASPECT_RATIO_SQL),
    (images.catalog_intensity_stats, images.CATALOG_INTENSITY_SUMMARY_SQL),
    (images.catalog_intensity_box_stats, images.CATALOG_INTENSITY_BOX_SQL),
    (images.catalog_dimension_scatter, images.CATALOG_SCATTER_POINTS_SQL),
    (images.catalog_duplicate_pairs, images.CATALOG_SHARED_HASH_PAIRS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql_statement(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    expected = duck(root).sql(sql).df()
    assert_same(job(spark, root), expected)
