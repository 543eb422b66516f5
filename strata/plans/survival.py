"""Survival in the cohort: curves by molecular subtype, and how evenly countries fare.

A sample counts with a follow-up of 0 to 600 months and a known vital status.
Deceased samples died at that time; those alive were last seen then and are
*censored*: they count as at risk up to that time and tell nothing beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import label_or_token
from strata.operators.clean import dedup_exact
from strata.operators.joins import join_keys
from strata.operators.ranking import cumulative_counts
from strata.plans.cohort import COUNTRY, RANGES, SUBTYPE, country_name, read_cohort

MONTHS = "survival_months"
VITAL_STATUS = "vital_status"


def followed_samples(cohort: DataFrame) -> DataFrame:
    """Subtype, country and months of the samples that count, each with 1 in ``samples`` and, if it died, in ``deaths``."""
    least, most = RANGES[MONTHS]
    status = F.upper(F.trim(VITAL_STATUS))
    return dedup_exact(cohort).where(F.col(MONTHS).between(least, most) & status.isin("DECEASED", "ALIVE")).select(
        label_or_token(F.col(SUBTYPE)).alias(SUBTYPE),
        country_name().alias(COUNTRY),
        F.col(MONTHS).cast("double").alias(MONTHS),
        F.lit(1).cast("long").alias("samples"),
        (status == "DECEASED").cast("long").alias("deaths"),
    )


def at_risk(samples: DataFrame) -> DataFrame:
    """Per subtype and distinct time: ``deaths`` then, and the samples followed at least as long (``at_risk``)."""
    found = cumulative_counts(samples, [SUBTYPE], MONTHS, ["samples", "deaths"], descending=True)
    return found.select(SUBTYPE, MONTHS, F.col("cum_samples").alias("at_risk"), "deaths")


def survival_by_subtype(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier survival of each molecular subtype, one row per time with a death."""
    times = at_risk(followed_samples(read_cohort(spark, root))).where("deaths > 0")
    # the share that survives is a product; its logarithm is a running sum, which needs no single task per subtype.
    # Where all samples at risk die, it is 0 and no later time follows.
    all_die = F.col("deaths") == F.col("at_risk")
    step = F.when(all_die, 0.0).otherwise(F.log1p(-F.col("deaths") / F.col("at_risk")))
    found = cumulative_counts(times.withColumn("step", step), [SUBTYPE], MONTHS, ["at_risk", "deaths", "step"])
    return found.select(SUBTYPE, MONTHS, "at_risk", "deaths", F.when(all_die, 0.0).otherwise(F.exp("cum_step")).alias("survival"))


def country_survival_equity(spark: SparkSession, root: str) -> DataFrame:
    """Each country's deaths against those expected if samples of a subtype fared alike everywhere.

    Deaths at one time are expected to spread evenly over the subtype's samples
    still at risk. A sample is therefore expected to bring as many deaths as the
    shares of deaths among those at risk add up to until it was last seen, and a
    country as many as its samples together.
    """
    samples = followed_samples(read_cohort(spark, root))
    share = at_risk(samples).withColumn("share", F.col("deaths") / F.col("at_risk"))
    expected = cumulative_counts(share, [SUBTYPE], MONTHS, ["share"]).select(SUBTYPE, MONTHS, F.col("cum_share").alias("each"))
    counts = samples.groupBy(SUBTYPE, MONTHS, COUNTRY).agg(F.sum("samples").alias("samples"), F.sum("deaths").alias("deaths"))
    return (
        join_keys(counts, expected, [SUBTYPE, MONTHS])
        .groupBy(COUNTRY)
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("deaths").alias("deaths"),
            F.sum(F.col("samples") * F.col("each")).alias("expected_deaths"),
        )
        .withColumn("ratio", F.try_divide(F.col("deaths").cast("double"), F.col("expected_deaths")))
    )


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL over the raw table stating what the jobs above return.

_FOLLOWED = """
WITH followed AS (
  SELECT coalesce(nullif(upper(trim(molecular_subtype)), ''), 'UNKNOWN') AS molecular_subtype,
         coalesce(nullif(upper(trim(country)), ''), 'UNKNOWN') AS country,
         survival_months, upper(trim(vital_status)) = 'DECEASED' AS died
  FROM (SELECT DISTINCT * FROM cohort_profiles)
  WHERE survival_months BETWEEN 0 AND 600 AND upper(trim(vital_status)) IN ('DECEASED', 'ALIVE')),
died AS (SELECT molecular_subtype, survival_months, count(*) AS deaths FROM followed WHERE died GROUP BY ALL),
risk AS (
  SELECT d.molecular_subtype, d.survival_months, d.deaths, count(*) AS at_risk
  FROM died d JOIN followed f ON f.molecular_subtype = d.molecular_subtype AND f.survival_months >= d.survival_months
  GROUP BY ALL)
"""

SUBTYPE_SURVIVAL_SQL = _FOLLOWED + """
SELECT molecular_subtype, survival_months, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY molecular_subtype ORDER BY survival_months) AS survival
FROM risk
"""

COUNTRY_EXPECTED_DEATHS_SQL = _FOLLOWED + """,
expected AS (
  SELECT f.country, sum(r.deaths / r.at_risk) AS expected_deaths
  FROM risk r JOIN followed f ON f.molecular_subtype = r.molecular_subtype AND f.survival_months >= r.survival_months
  GROUP BY ALL),
counted AS (SELECT country, count(*) AS samples, count(*) FILTER (died) AS deaths FROM followed GROUP BY ALL)
SELECT country, samples, deaths, coalesce(expected_deaths, 0.0) AS expected_deaths,
       deaths / nullif(expected_deaths, 0) AS ratio
FROM counted LEFT JOIN expected USING (country)
"""
