"""Jobs over the raw biopsy CSV exports (``biopsy_csv_records``).

Each row is one record of one delivered file copy: ``(file_name, landed_at)``
names the copy, ``record_no`` orders its records and record 1 is the header.
Files arrive with different column orders, extra or missing columns and dirty
values, so every record is read against its own file's header.

* ``quarantine_clinical_csv`` lists malformed records (wrong field count, or a
  feature field that is not empty, NaN or a decimal number) so they can be set
  aside instead of loaded.
* ``load_csv_exports`` reads the exports from their files and reconciles each.
* ``specimen_diagnosis_history`` traces corrected diagnoses to their files.
* ``clinical_csv_schema_report`` lists, per file, missing and unexpected
  columns and expected feature columns holding non-numeric values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from strata.functions.columns import normalized_label
from strata.functions.csv_fields import fields, numeric_or_empty
from strata.operators.clean import dedup_keep_latest
from strata.operators.profile import distinct_values, null_profile
from strata.plans.clinical import CLASSES, MEASURES, SUFFIXES
from strata.session import lake_path, materialize
from strata.sources.csv_records import read_csv_records
from strata.sources.sinks import append_run_summary, records_failure, write_layer, write_report_rows, write_snapshot
from strata.sources.tables import read_table

TABLE = "biopsy_csv_records"
COPY = ["file_name", "landed_at"]

# Feature names as spelled in the CSV exports: the measure names with spaces
# ("concave points_mean"), then the suffix.
CSV_FEATURES = [f"{m.replace('_', ' ') if m == 'concave_points' else m}_{s}" for s in SUFFIXES for m in MEASURES]
EXPECTED = ["id", "diagnosis", *CSV_FEATURES]


def read_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def _headers(records: DataFrame, keys: list[str]) -> DataFrame:
    return records.filter(F.col("record_no") == 1).select(*keys, fields(F.col("record_text")).alias("header"))


def _checked(records: DataFrame, features: list[str]) -> DataFrame:
    """Data records joined to their copy's header, with field count and bad feature names."""
    headers = _headers(records, COPY)
    data = records.filter(F.col("record_no") > 1)
    j = data.join(headers, COPY, "inner").withColumn("__f", fields(F.col("record_text")))
    feat = F.array(*[F.lit(f) for f in features])
    pairs = F.arrays_zip(F.col("header").alias("name"), F.col("__f").alias("value"))
    bad = F.transform(
        F.filter(pairs, lambda p: F.array_contains(feat, p["name"]) & ~numeric_or_empty(p["value"])),
        lambda p: p["name"],
    )
    return j.select(
        "*",
        (F.size("__f") == F.size("header")).alias("__count_ok"),
        bad.alias("__bad"),
    )


def quarantine_records(records: DataFrame, features: list[str] = CSV_FEATURES) -> DataFrame:
    """Malformed data records, copied unchanged (each landed copy and position reported)."""
    c = _checked(records, features)
    return c.filter(~F.col("__count_ok") | (F.size("__bad") > 0)).select(*COPY, "record_no", "record_text")


def quarantine_clinical_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed biopsy CSV record as received."""
    return quarantine_records(read_records(spark, root))


def csv_schema_report(records: DataFrame, expected: list[str] = EXPECTED, features: list[str] = CSV_FEATURES) -> DataFrame:
    """``(file_name, column_name, issue)`` with issue 'missing', 'extra' or 'mistyped'."""
    headers = _headers(records, ["file_name"]).dropDuplicates(["file_name"])
    exp = F.array(*[F.lit(e) for e in expected])
    missing = headers.select(
        "file_name", F.explode(F.array_except(exp, F.col("header"))).alias("column_name")
    ).withColumn("issue", F.lit("missing"))
    extra = headers.select(
        "file_name", F.explode(F.array_except(F.col("header"), exp)).alias("column_name")
    ).withColumn("issue", F.lit("extra"))
    c = _checked(records, features)
    mistyped = (
        c.filter(F.col("__count_ok"))
        .select("file_name", F.explode("__bad").alias("column_name"))
        .distinct()
        .withColumn("issue", F.lit("mistyped"))
    )
    return missing.unionByName(extra).unionByName(mistyped)


def clinical_csv_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: missing expected columns, unexpected columns, non-numeric feature columns."""
    return csv_schema_report(read_records(spark, root))


def _value_of(name: str):
    """The field under header ``name`` (the first one when a header repeats a name)."""
    z = F.arrays_zip(F.col("header").alias("n"), F.col("__f").alias("v"))
    return F.try_element_at(F.filter(z, lambda p: p["n"] == F.lit(name)), F.lit(1))["v"]


def typed_records(records: DataFrame, features: list[str] = CSV_FEATURES, origin: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``(typed, malformed)``: well-formed records as a typed labelled table, and the rest.

    Each record is read against its own file's header, so column order and
    extra columns may differ per file. Expected columns come first (absent ones
    as NULL), then other header columns sorted by name. Feature values become
    doubles (empty and NaN as NULL), ids bigints; feature names use ``_`` for
    spaces, as in the typed table. ``origin`` names columns of the records to
    carry along, such as the landing time.
    """
    c = _checked(records, features).cache()
    ok = c.filter(F.col("__count_ok") & (F.size("__bad") == 0))
    bad = c.filter(~F.col("__count_ok") | (F.size("__bad") > 0)).select(*COPY, "record_no", "record_text")
    # the union of header names across files is as small as the schema vocabulary
    names = [r[0] for r in _headers(records, COPY).select(F.explode("header")).distinct().collect()]
    extras = sorted(n for n in names if n not in EXPECTED)
    typed_name = {f: f.replace(" ", "_") for f in features}

    def as_double(v):
        d = v.try_cast("double")
        return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)

    cols = [
        _value_of("id").try_cast("bigint").alias("id"),
        _value_of("diagnosis").alias("diagnosis"),
        *[as_double(_value_of(f)).alias(typed_name[f]) for f in features],
        *[_value_of(e).alias(e) for e in extras],
        *origin,
    ]
    return ok.select(*cols), bad


JOB_INGEST = "ingest_clinical_csv"


@records_failure(JOB_INGEST, "raw", "clinical_csv")
def ingest_clinical_csv(spark: SparkSession, root: str, target: str | None = None, force: bool = True) -> DataFrame:
    """Raw CSV exports to a typed, deduplicated labelled table.

    Quarantines malformed records, reads the rest against their file's header,
    conforms and types the columns, keeps the latest row per id (rows without an id
    lose only exact repeats), writes the NULL profile, the raw label values,
    the schema issues and the quarantined records as reports, publishes the
    table write-once (``force`` rewrites it) and appends a run summary.
    """
    target = target or lake_path(spark, root, "raw", "clinical_csv")
    records = read_records(spark, root)
    arrival = ("landed_at", "file_name", "record_no")
    typed, bad = typed_records(records, origin=arrival)
    write_report_rows(bad, target + "/quarantine")
    write_report_rows(csv_schema_report(records), target + "/schema_report")
    deduped = materialize(dedup_keep_latest(typed, "id", arrival), "csv-typed")
    write_report_rows(null_profile(deduped), target + "/null_profile")
    write_report_rows(distinct_values(deduped, "diagnosis"), target + "/diagnosis_values")
    written = write_snapshot(deduped, target + "/table", force=force)
    rows_in = records.filter(F.col("record_no") > 1).count()
    rows_out = spark.read.parquet(target + "/table").count()
    append_run_summary(spark, target + "/runs", JOB_INGEST, "SUCCESS" if written else "SKIPPED", rows_in, rows_out)
    return spark.read.parquet(target + "/table")


JOB_LOAD = "load_csv_exports"


@records_failure(JOB_LOAD, "raw", "csv_exports")
def load_csv_exports(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Read CSV exports from their files and reconcile each landed copy: records, malformed records, distinct specimens.

    Copies lie in ``<folder>/file_name=<name>/landed_at=<time>/``. Each record
    is read against its own file's header. Malformed records are set aside in
    ``quarantine``. Specimens are the whole numbers in the ``id`` column of
    well-formed records.
    """
    target = target or lake_path(spark, folder, "raw", "csv_exports")
    copy = StructType([StructField("file_name", StringType()), StructField("landed_at", TimestampNTZType())])
    records = materialize(read_csv_records(spark, folder, copy), "csv-records")
    well_formed = F.col("__count_ok") & (F.size("__bad") == 0)
    identifier = F.trim(_value_of("id"))
    specimen = F.when(well_formed & identifier.rlike(r"^[+-]?[0-9]+\z"), identifier.try_cast("decimal(38,0)"))
    checked = materialize(_checked(records, CSV_FEATURES).select(*COPY, "record_no", "record_text", well_formed.alias("good"), specimen.alias("specimen")), "csv-checked")
    write_report_rows(checked.where("not good").select(*COPY, "record_no", "record_text"), target + "/quarantine")
    counts = checked.groupBy(*COPY).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("good")).alias("malformed"), F.count_distinct("specimen").alias("specimens")
    )
    found = records.where("record_no = 1").select(*COPY).join(counts, COPY, "left").fillna(0, ["records", "malformed", "specimens"])
    write_layer(found, target + "/files")
    files = spark.read.parquet(target + "/files")
    total = files.agg(F.sum("records").alias("read"), F.sum(F.col("records") - F.col("malformed")).alias("good")).first()
    append_run_summary(spark, target + "/runs", JOB_LOAD, "SUCCESS", total["read"] or 0, total["good"] or 0)
    return files


def specimen_diagnosis_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each specimen had one diagnosis, with the file that brought it.

    Only well-formed records with a whole number as id and a valid diagnosis
    count. A record that a file delivers again brings no news. Of several
    records that land at once, the last one by file name and position holds.
    """
    well_formed = F.col("__count_ok") & (F.size("__bad") == 0)
    identifier = F.trim(_value_of("id"))
    stated = _checked(read_records(spark, root), CSV_FEATURES).where(well_formed).select(
        *COPY,
        "record_no",
        "record_text",
        F.when(identifier.rlike(r"^[+-]?[0-9]+\z"), identifier.try_cast("bigint")).alias("id"),
        normalized_label(_value_of("diagnosis"), CLASSES).alias("diagnosis"),
    )
    # the first landing of each text, at its last position there
    first = F.min(F.struct("landed_at", (-F.col("record_no")).alias("before"))).alias("first")
    news = stated.where("id is not null and diagnosis is not null").groupBy("id", "diagnosis", "file_name", "record_text").agg(first)
    held = news.groupBy("id", F.col("first.landed_at").alias("valid_from")).agg(
        F.max(F.struct("file_name", (-F.col("first.before")).alias("record_no"), "diagnosis")).alias("last")
    )
    # one row per specimen and landing time
    order = Window.partitionBy("id").orderBy("valid_from")
    changes = held.withColumn("earlier", F.lag("last.diagnosis").over(order)).where(~F.col("earlier").eqNullSafe(F.col("last.diagnosis")))
    return changes.select("id", "last.diagnosis", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "last.file_name")


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL over the records (a view named biopsy_csv_records) stating what the
# jobs above return; the test suite compares each job with its statement.



def _sql_list(names) -> str:
    return "[" + ", ".join("'" + n.replace("'", "''") + "'" for n in names) + "]"


_PARSED = r"""
parsed AS (
  SELECT file_name, landed_at, record_no, record_text,
         [CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
          FOR f IN regexp_extract_all(',' || record_text, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1)] AS fields
  FROM biopsy_csv_records
),
h AS (SELECT file_name, landed_at, fields AS header FROM parsed WHERE record_no = 1),
d AS (SELECT p.*, h.header FROM parsed p JOIN h USING (file_name, landed_at) WHERE p.record_no > 1),
c AS (
  SELECT *, len(fields) = len(header) AS count_ok,
         [z[1] FOR z IN list_zip(header, fields)
          IF list_contains(FEATURES, z[1])
             AND NOT (z[2] = '' OR lower(z[2]) = 'nan'
                      OR regexp_full_match(z[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))] AS bad
  FROM d
)
"""

MALFORMED_RECORDS_SQL = (
    "WITH "
    + _PARSED.replace("FEATURES", _sql_list(CSV_FEATURES))
    + """
SELECT file_name, landed_at, record_no, record_text FROM c WHERE NOT count_ok OR len(bad) > 0
"""
)

EXPORT_SCHEMA_ISSUES_SQL = (
    "WITH "
    + _PARSED.replace("FEATURES", _sql_list(CSV_FEATURES))
    + f""",
hh AS (SELECT file_name, any_value(header) AS header FROM h GROUP BY file_name)
SELECT file_name, unnest(list_filter({_sql_list(EXPECTED)}, lambda e: NOT list_contains(header, e))) AS column_name,
       'missing' AS issue FROM hh
UNION ALL
SELECT file_name, unnest(list_distinct(list_filter(header, lambda x: NOT list_contains({_sql_list(EXPECTED)}, x)))), 'extra' FROM hh
UNION ALL
SELECT DISTINCT file_name, unnest(bad), 'mistyped' FROM c WHERE count_ok
"""
)
