"""Jobs over the two image sources.

``image_files`` is a landed folder tree with one row per file (path,
modification time, length, bytes); ``scan_files`` reads a real folder into the
same shape. The ingest
jobs decode headers, hash contents, audit bad files, report duplicate content
and publish a write-once metadata table.

``image_catalog`` is image metadata from a second archive; its jobs profile
classes, sizes, aspect ratios and intensity, report duplicate hashes and
publish a cleansed catalog partitioned by category.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import col, nan_to_null
from strata.functions.image_headers import (
    IMAGE_EXTENSIONS,
    content_hash,
    extension,
    file_name,
    fixed_header,
    parent_category,
    walked_header,
)
from strata.operators import stats
from strata.operators.clean import (
    add_audit_columns,
    dedup_exact,
    dedup_keep_first,
    duplicate_pairs,
    filter_allowed,
    filter_positive,
    run_timestamp,
)
from strata.session import lake_path, materialize, ship_package
from strata.sources.folders import list_files, with_content
from strata.sources.sinks import (
    append_run_summary,
    path_exists,
    records_failure,
    write_json_document,
    write_layer,
    write_report_rows,
    write_snapshot,
)
from strata.sources.tables import read_table

FILES = "image_files"
CATALOG = "image_catalog"
LANDING_ROOT = "landing/images"
KNOWN_CATEGORIES = ["benign", "malignant", "normal"]
METADATA_COLUMNS = ["name", "path", "category", "width", "height", "channels", "mode", "format", "size_bytes", "file_hash"]

JOB_INGEST = "ingest_image_files"
JOB_FOLDER = "ingest_image_folder"
JOB_CLEANSE = "cleanse_image_catalog"


# ---------------------------------------------------------------- landed files


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under a folder as (path, modification_time, length, content), empty and hidden ones included.

    Paths are relative to ``folder``. Only image files are read; others have no content.
    """
    return with_content(list_files(spark, folder), folder, extension(F.col("path")).isin(IMAGE_EXTENSIONS))


def describe_files(files: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """One row per file with its status and header metadata.

    ``status`` is 'skipped' (not an image extension), 'empty' (no bytes),
    'corrupt' (no header opens) or 'valid'. Hashes are the lower-case MD5 of
    the whole file.
    """
    ship_package(files.sparkSession)
    path = F.col("path")
    content = F.col("content")
    ext = extension(path)
    is_image = ext.isin(IMAGE_EXTENSIONS)
    empty = F.coalesce(F.length(content), F.lit(0)) == 0
    header = F.coalesce(fixed_header(content), walked_header(content))
    base = files.select(
        path,
        F.col("length").cast("long").alias("size_bytes"),
        content,
        file_name(path).alias("name"),
        parent_category(path, root).alias("category"),
        is_image.alias("__img"),
        empty.alias("__empty"),
    )
    with_header = base.withColumn("__h", F.when(F.col("__img") & ~F.col("__empty"), header))
    status = (
        F.when(~F.col("__img"), F.lit("skipped"))
        .when(F.col("__empty"), F.lit("empty"))
        .when(F.col("__h").isNull(), F.lit("corrupt"))
        .otherwise(F.lit("valid"))
    )
    return with_header.select(
        "name",
        "path",
        "category",
        F.col("__h.width").alias("width"),
        F.col("__h.height").alias("height"),
        F.col("__h.channels").alias("channels"),
        F.col("__h.mode").alias("mode"),
        F.col("__h.format").alias("format"),
        "size_bytes",
        content_hash(content, "md5").alias("file_hash"),
        status.alias("status"),
    )


def image_metadata(files: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Metadata rows of the files whose header opens."""
    return describe_files(files, root).filter(F.col("status") == "valid").select(*METADATA_COLUMNS)


def file_audit(described: DataFrame, known=KNOWN_CATEGORIES) -> DataFrame:
    """Audit rows ``(measure, category, files)``.

    Valid images per category; empty, corrupt and skipped totals (always
    present); errors = empty + corrupt; and the valid count of every category
    outside ``known`` (compared exactly).
    """
    spark = described.sparkSession
    counts = described.groupBy("status", "category").agg(F.count(F.lit(1)).alias("files")).cache()
    valid = counts.filter(F.col("status") == "valid").select(
        F.lit("valid").alias("measure"), "category", F.col("files").cast("long")
    )
    totals = counts.groupBy("status").agg(F.sum("files").alias("files"))
    base = spark.createDataFrame([(s,) for s in ("empty", "corrupt", "skipped")], "status string")
    per_status = base.join(totals, "status", "left").select(
        F.col("status").alias("measure"),
        F.lit(None).cast("string").alias("category"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
    )
    errors = per_status.filter(F.col("measure").isin("empty", "corrupt")).agg(
        F.lit("errors").alias("measure"), F.lit(None).cast("string").alias("category"), F.sum("files").cast("long").alias("files")
    )
    unknown = valid.filter(~F.col("category").isin(list(known))).select(
        F.lit("unknown_category").alias("measure"), "category", "files"
    )
    return valid.unionByName(per_status).unionByName(errors).unionByName(unknown)


def dimension_profile(meta: DataFrame) -> DataFrame:
    """One row: width/height min, max and mean (1 decimal), distinct sizes, sorted modes, formats, channels."""
    return meta.agg(
        F.min("width").cast("int").alias("width_min"),
        F.max("width").cast("int").alias("width_max"),
        F.round(F.avg("width"), 1).alias("width_mean"),
        F.min("height").cast("int").alias("height_min"),
        F.max("height").cast("int").alias("height_max"),
        F.round(F.avg("height"), 1).alias("height_mean"),
        F.count_distinct(F.struct("width", "height")).cast("long").alias("unique_sizes"),
        F.array_sort(F.collect_set("mode")).alias("modes"),
        F.array_sort(F.collect_set("format")).alias("formats"),
        F.array_sort(F.collect_set(F.col("channels").cast("int"))).alias("channels"),
    )


def read_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FILES)


def image_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Valid, empty, corrupt and skipped files, valid images per category, unknown categories."""
    return file_audit(describe_files(read_files(spark, root)))


def image_duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed files with identical bytes, each paired with the smallest path of its group."""
    meta = image_metadata(read_files(spark, root))
    return duplicate_pairs(meta, "file_hash", "path")


def image_dimension_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size and format profile of the valid landed images."""
    return dimension_profile(image_metadata(read_files(spark, root)))


def source_manifest(files: DataFrame) -> dict:
    """Number of files, and a checksum of their paths, times and sizes; contents are not read."""
    key = F.xxhash64("path", "modification_time", "length")
    found = files.agg(F.count(F.lit(1)).alias("files"), F.bit_xor(key).alias("checksum")).first()
    return found.asDict()


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    """The manifest written with the last snapshot, if there is one."""
    return json.loads(spark.read.text(path).first()[0]) if path_exists(spark, path + "/_SUCCESS") else None


def ingest_images(files: DataFrame, target: str, force: bool = False, root: str = LANDING_ROOT) -> dict:
    """Decode, audit and publish: writes the reports, and the metadata table once for each state of the source.

    The manifest beside the table names the files it was made from. While they
    are the same the table stays as it is (unless forced); after files have
    landed, changed or gone it is written anew.
    Nothing is written to the table path when no image is valid. Returns a
    small summary dict.
    """
    spark = files.sparkSession
    described = describe_files(files, root).cache()
    meta = described.filter(F.col("status") == "valid").select(*METADATA_COLUMNS)
    audit = file_audit(described).cache()
    valid = described.filter(F.col("status") == "valid").count()
    summary = {"job": JOB_INGEST, "files": described.count(), "valid": valid}
    manifest = source_manifest(files)
    current = manifest == read_manifest(spark, target + "/manifest")
    write_report_rows(audit, target + "/audit")
    write_report_rows(dimension_profile(meta), target + "/dimension_profile")
    write_report_rows(duplicate_pairs(meta, "file_hash", "path"), target + "/duplicate_pairs")
    if valid == 0:
        summary["status"] = "SKIPPED"
        summary["written"] = False
    else:
        summary["written"] = write_snapshot(meta, target + "/table", force=force or not current)
        if summary["written"]:
            write_json_document(spark, manifest, target + "/manifest")
        summary["status"] = "SUCCESS" if summary["written"] else "SKIPPED"
    append_run_summary(spark, target + "/runs", JOB_INGEST, summary["status"], summary["files"], valid)
    described.unpersist()
    return summary


@records_failure(JOB_INGEST, "raw", "images")
def ingest_image_files(spark: SparkSession, root: str, target: str | None = None, force: bool = False) -> DataFrame:
    """Scan landed files, extract header metadata and hashes, audit, publish write-once.

    Returns the published metadata table (or the metadata computed in this run
    when no image is valid, which is then empty).
    """
    target = target or lake_path(spark, root, "raw", "images")
    files = read_files(spark, root)
    summary = ingest_images(files, target, force=force)
    if summary["valid"] == 0:
        return image_metadata(files)
    return spark.read.parquet(target + "/table").select(*METADATA_COLUMNS)


@records_failure(JOB_FOLDER, "raw", "image_folder")
def ingest_image_folder(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Ingest a folder of files: one row for each, with its status, so that empty and corrupt ones can be requested again.

    ``path`` is relative to ``folder``. Size and hash are given for valid images only.
    """
    target = target or lake_path(spark, folder, "raw", "image_folder")
    found = describe_files(scan_files(spark, folder))
    valid = F.col("status") == "valid"
    columns = [F.when(valid, F.col(c)).alias(c) for c in ("width", "height", "file_hash")]
    write_layer(found.select("path", "category", "status", "size_bytes", *columns), target + "/table")
    table = spark.read.parquet(target + "/table")
    count = table.agg(F.count(F.lit(1)).alias("files"), F.count_if(valid).alias("valid")).first()
    append_run_summary(spark, target + "/runs", JOB_FOLDER, "SUCCESS", count["files"], count["valid"])
    return table


# ---------------------------------------------------------------- catalog


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOG)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog without exact repeated rows."""
    return dedup_exact(read_catalog(spark, root))


def intensity_column(df: DataFrame) -> str | None:
    """First column whose name contains brightness, intensity or mean_pixel."""
    for c in df.columns:
        low = c.lower()
        if "brightness" in low or "intensity" in low or "mean_pixel" in low:
            return c
    return None


def catalog_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Images and share per category as stored (case kept, NULL its own class)."""
    return stats.class_balance(catalog(spark, root), "category", name="category", count_name="images")


def catalog_dimension_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min and max of width and height per category."""
    df = catalog(spark, root)
    return stats.group_stats(df, "category", ["width", "height"]).select(
        "category", F.col("feature").alias("dimension"), F.col("values").cast("long"), "mean", "std", "min", "max"
    )


def aspect_ratio_profile(df: DataFrame, lo: float = 0.5, hi: float = 2.0) -> DataFrame:
    r = F.try_divide(F.col("width").cast("double"), F.col("height").cast("double"))
    ratios = df.select(F.when(F.col("height") != 0, r).alias("r")).filter(F.col("r").isNotNull())
    return ratios.agg(
        F.count("r").cast("long").alias("images"),
        F.avg("r").alias("mean"),
        F.stddev_samp("r").alias("std"),
        F.min("r").alias("min"),
        F.max("r").alias("max"),
        F.count(F.when((F.col("r") < lo) | (F.col("r") > hi), F.lit(1))).cast("long").alias("outside"),
    )


def catalog_aspect_ratio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Aspect ratio (width / height) mean, spread, extremes and count outside 0.5-2.0."""
    return aspect_ratio_profile(catalog(spark, root))


def intensity_stats(df: DataFrame) -> DataFrame:
    c = intensity_column(df)
    spark = df.sparkSession
    if c is None:
        return spark.createDataFrame([], "category string, values bigint, mean double, std double")
    v = nan_to_null(col(c))
    return (
        df.select("category", v.alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("category")
        .agg(F.count("v").cast("long").alias("values"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"))
    )


def catalog_intensity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample std of the intensity column per category."""
    return intensity_stats(catalog(spark, root))


def intensity_box(df: DataFrame) -> DataFrame:
    c = intensity_column(df)
    spark = df.sparkSession
    if c is None:
        return spark.createDataFrame(
            [],
            "category string, q1 double, median double, q3 double, lower_whisker double, upper_whisker double, outliers bigint",
        )
    return stats.box_stats(df, "category", [c]).drop("feature")


def catalog_intensity_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot table of intensity per category."""
    return intensity_box(catalog(spark, root))


def catalog_dimension_scatter(spark: SparkSession, root: str) -> DataFrame:
    """One point per catalog image with both dimensions: path, category, width, height."""
    df = catalog(spark, root)
    return df.filter(F.col("width").isNotNull() & F.col("height").isNotNull()).select("path", "category", "width", "height")


def catalog_duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows sharing a content hash, each paired with the smallest path of its group."""
    return duplicate_pairs(catalog(spark, root), "file_hash", "path")


def cleanse_catalog(df: DataFrame, job: str = JOB_CLEANSE, ts: str | None = None) -> tuple[DataFrame, dict]:
    """Dedup exact, keep the smallest path per content hash, keep positive sizes and
    known classes, add audit columns. The hash rule runs before the filters.

    The two deduplications (the shuffles) are written once to a shared scratch
    table; the row counts of the filter steps then come from one aggregation.
    """
    rows_in = df.count()
    d1 = dedup_exact(df)
    d2 = materialize(dedup_keep_first(d1, "file_hash", "path"), "catalog-dedup")
    pos = F.coalesce((F.col("width") > 0) & (F.col("height") > 0), F.lit(False))
    known = F.coalesce(F.lower(F.col("category")).isin(KNOWN_CATEGORIES), F.lit(False))
    c = d2.agg(
        F.count(F.lit(1)).alias("d2"),
        F.count(F.when(pos, 1)).alias("d3"),
        F.count(F.when(pos & known, 1)).alias("d4"),
    ).first()
    rows_d1 = d1.count()
    out = filter_allowed(filter_positive(d2, ["width", "height"]), "category", KNOWN_CATEGORIES)
    counts = [rows_in, rows_d1, c["d2"], c["d3"], c["d4"]]
    names = ["dedup_exact", "dedup_by_hash", "filter_positive", "filter_category"]
    report = {
        "job": job,
        "rows_in": rows_in,
        "steps": [{"step": n, "rows_removed": counts[i] - counts[i + 1]} for i, n in enumerate(names)],
        "rows_out": counts[-1],
    }
    return add_audit_columns(out, job, ts or run_timestamp()), report


@records_failure(JOB_CLEANSE, "cleanse", "images")
def cleanse_image_catalog(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Cleanse the catalog and publish it partitioned by category (nothing written when empty)."""
    target = target or lake_path(spark, root, "cleanse", "images")
    out, report = cleanse_catalog(read_catalog(spark, root))
    cols = out.columns
    write_json_document(spark, report, target + "/report")
    if report["rows_out"] == 0:
        append_run_summary(spark, target + "/runs", JOB_CLEANSE, "SKIPPED", report["rows_in"], 0)
        return out.limit(0)
    write_layer(out, target + "/table", partition_by="category")
    append_run_summary(spark, target + "/runs", JOB_CLEANSE, "SUCCESS", report["rows_in"], report["rows_out"])
    return spark.read.parquet(target + "/table").select(*[col(c) for c in cols])


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL over the catalog (a view named image_catalog) stating what the
# catalog jobs above return; the test suite compares each job with its statement.

_CATALOG = "(SELECT DISTINCT * FROM image_catalog)"

CATALOG_CLASS_SHARE_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS images, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {_CATALOG} GROUP BY category
"""

CATALOG_DIMENSION_SUMMARY_SQL = f"""
WITH b AS (SELECT category, CAST(width AS DOUBLE) AS width, CAST(height AS DOUBLE) AS height FROM {_CATALOG}),
long AS (SELECT category, dimension, value FROM (UNPIVOT b ON width, height INTO NAME dimension VALUE value))
SELECT category, dimension, CAST(count(value) AS BIGINT) AS "values", avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min, max(value) AS max
FROM long GROUP BY category, dimension
"""

CATALOG_ASPECT_RATIO_SQL = f"""
WITH r AS (SELECT CAST(width AS DOUBLE) / height AS r FROM {_CATALOG} WHERE width IS NOT NULL AND height IS NOT NULL AND height <> 0)
SELECT CAST(count(r) AS BIGINT) AS images, avg(r) AS mean, stddev_samp(r) AS std, min(r) AS min, max(r) AS max,
       CAST(count(*) FILTER (WHERE r < 0.5 OR r > 2.0) AS BIGINT) AS outside
FROM r
"""

CATALOG_INTENSITY_SUMMARY_SQL = f"""
WITH v AS (SELECT category, CASE WHEN isnan(mean_intensity) THEN NULL ELSE mean_intensity END AS v FROM {_CATALOG})
SELECT category, CAST(count(v) AS BIGINT) AS "values", avg(v) AS mean, stddev_samp(v) AS std
FROM v WHERE v IS NOT NULL GROUP BY category
"""

CATALOG_INTENSITY_BOX_SQL = f"""
WITH v AS (
  SELECT category, CASE WHEN isnan(mean_intensity) THEN NULL ELSE mean_intensity END AS v FROM {_CATALOG}
),
l AS (SELECT * FROM v WHERE v IS NOT NULL),
q AS (
  SELECT category, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM l GROUP BY category
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
w AS (
  SELECT f.category, any_value(f.q1) AS q1, any_value(f.median) AS median, any_value(f.q3) AS q3,
         min(l.v) FILTER (WHERE l.v >= f.lf) AS lower_whisker, max(l.v) FILTER (WHERE l.v <= f.uf) AS upper_whisker
  FROM f JOIN l ON f.category IS NOT DISTINCT FROM l.category GROUP BY f.category
)
SELECT w.category, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
       CAST(count(*) FILTER (WHERE l.v < w.lower_whisker OR l.v > w.upper_whisker) AS BIGINT) AS outliers
FROM w JOIN l ON w.category IS NOT DISTINCT FROM l.category GROUP BY ALL
"""

CATALOG_SCATTER_POINTS_SQL = f"""
SELECT path, category, width, height FROM {_CATALOG} WHERE width IS NOT NULL AND height IS NOT NULL
"""

CATALOG_SHARED_HASH_PAIRS_SQL = f"""
WITH d AS (SELECT * FROM {_CATALOG} WHERE file_hash IS NOT NULL),
f AS (SELECT file_hash, min(path) AS original FROM d GROUP BY file_hash)
SELECT d.path AS duplicate, f.original, d.file_hash FROM d JOIN f USING (file_hash) WHERE d.path <> f.original
"""
