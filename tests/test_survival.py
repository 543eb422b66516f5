"""Survival jobs on a small cohort made up for the test, worked out by hand."""

import pytest

from strata.plans.survival import country_survival_equity, survival_by_subtype

COLUMNS = "sample_id string, molecular_subtype string, country string, survival_months double, vital_status string"
SAMPLES = [
    ("s1", "LumA", "Peru", 5.0, "DECEASED"),
    ("s2", " luma ", "PERU", 5.0, "alive "),
    ("s3", "LUMA", "Chile", 8.0, "Deceased"),
    ("s3", "LUMA", "Chile", 8.0, "Deceased"),
    ("s4", "LumA", None, 2.0, "ALIVE"),
    ("s5", "Basal", "Chile", 3.0, "ALIVE"),
    ("s6", "LumA", "Peru", 700.0, "DECEASED"),
    ("s7", "LumA", "Peru", float("nan"), "DECEASED"),
    ("s8", "LumA", "Peru", 4.0, None),
]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(SAMPLES, COLUMNS).write.parquet(str(tmp_path / "cohort_profiles.parquet"))
    return str(tmp_path)


def test_survival_by_subtype(spark, folder):
    found = [tuple(r) for r in survival_by_subtype(spark, folder).orderBy("survival_months").collect()]
    assert found == [("LUMA", 5.0, 3, 1, pytest.approx(2 / 3)), ("LUMA", 8.0, 1, 1, 0.0)]


def test_country_survival_equity(spark, folder):
    found = {r.country: tuple(r)[1:] for r in country_survival_equity(spark, folder).collect()}
    assert found == {
        "PERU": (2, 1, pytest.approx(2 / 3), pytest.approx(1.5)),
        "CHILE": (2, 1, pytest.approx(4 / 3), pytest.approx(0.75)),
        "UNKNOWN": (1, 0, 0.0, None),
    }
