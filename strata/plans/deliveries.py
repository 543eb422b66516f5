"""Jobs over cohort deliveries (``cohort_deliveries``), as their files landed.

A delivery is a folder of Parquet files, ``<site>/<delivery>/<file>``. Files
may be damaged and columns come and go, so each delivery is salvaged on its
own: what can be read is ingested, what can't is listed, and a delivery without
a readable file fails without stopping the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import col
from strata.operators.clean import run_timestamp
from strata.operators.profile import out_of_range
from strata.plans.cohort import RANGES, REQUIRED
from strata.session import lake_path, materialize
from strata.sources.parquet_files import common_type, inspect_files, read_files, united_schema
from strata.sources.sinks import append_run_summary, records_failure, write_layer, write_report_rows
from strata.sources.tables import read_table

TABLE = "cohort_deliveries"
JOB_SALVAGE = "read_salvaged_cohort"
JOB_INGEST = "ingest_cohort_deliveries"

# Columns that a complete delivery holds.
DELIVERED = {
    "sample_id": "bigint",
    "population": "string",
    "country": "string",
    "age_at_diagnosis": "double",
    "batch": "string",
    "molecular_subtype": "string",
    "survival_months": "double",
    "vital_status": "string",
    "recurrence_free_months": "double",
    "recurrence_event": "string",
    "distant_metastasis": "string",
    "tumor_grade": "double",
    "tumor_size_cm": "double",
    "ESR1_expr": "double",
    "ERBB2_expr": "double",
    "MKI67_expr": "double",
    "UBE2C_expr": "double",
    "PTTG1_expr": "double",
}


def folder_of(path: Column) -> Column:
    """A path without its last part."""
    return F.regexp_replace(path, r"/[^/]*\z", "")


def salvage(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, inspected)``: all rows of the readable files, and one row for each data file. Both are written once."""
    inspected = materialize(inspect_files(files), "inspected-files")
    return materialize(read_files(files, united_schema(inspected, DELIVERED)), "salvaged-rows"), inspected


@records_failure(JOB_SALVAGE, "raw", "cohort_salvaged")
def read_salvaged_cohort(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every stored row of every readable delivery file, with the ``path`` it came from.

    The paths of unread files, with the reason, are written to ``unread_files``
    beside the run summary. No readable file at all is an error.
    """
    target = target or lake_path(spark, root, "raw", "cohort_salvaged")
    rows, inspected = salvage(read_table(spark, root, TABLE))
    write_report_rows(inspected.where("not readable").select("path", "error"), target + "/unread_files")
    count = inspected.agg(F.count_if("readable").alias("readable"), F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows")).first()
    if not count["readable"]:
        raise ValueError(f"none of {count['files']} data files is readable")
    detail = f"{count['files'] - count['readable']} of {count['files']} files unread"
    append_run_summary(spark, target + "/runs", JOB_SALVAGE, "SUCCESS", count["rows"], count["rows"], detail)
    return rows


def delivery_schemas(inspected: DataFrame) -> DataFrame:
    """``(delivery, name, type)``: every column that any readable file of a delivery has."""
    columns = inspected.where("readable").select(folder_of(F.col("path")).alias("delivery"), F.explode("columns").alias("column"))
    return columns.groupBy("delivery", "column.name").agg(common_type(F.collect_set("column.type")).alias("type"))


@records_failure(JOB_INGEST, "raw", "cohort_deliveries")
def ingest_cohort_deliveries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest every delivery on its own and return one row for each: status, files, unread files and rows.

    Rows of a delivery lose their exact repeats. ``table`` gets the rows of all
    deliveries, with required columns that a delivery lacks as NULL. Beside it
    lie each delivery's schema, its range violations and one run row, which for
    a failed delivery carries the error.
    """
    target = target or lake_path(spark, root, "raw", "cohort_deliveries")
    rows, inspected = salvage(read_table(spark, root, TABLE))
    write_layer(rows.withColumn("delivery", folder_of(F.col("path"))).drop("path").distinct(), target + "/table")
    write_report_rows(delivery_schemas(inspected), target + "/schema_snapshots")
    table = spark.read.parquet(target + "/table")
    broken = [F.count_if(out_of_range(col(c), lo, hi)).alias(c) for c, (lo, hi) in RANGES.items()]
    kept = materialize(table.groupBy("delivery").agg(F.count(F.lit(1)).alias("kept"), *broken), "kept-rows")
    write_report_rows(kept.unpivot("delivery", list(RANGES), "column_name", "violations"), target + "/range_violations")

    unread = F.array_sort(F.collect_list(F.when(~F.col("readable"), F.col("path"))))
    names = F.array_distinct(F.flatten(F.collect_set(F.col("columns.name"))))
    found = inspected.groupBy(folder_of(F.col("path")).alias("delivery")).agg(
        F.when(F.bool_or("readable"), "SUCCESS").otherwise("FAILED").alias("status"),
        F.count(F.lit(1)).alias("files"),
        unread.alias("unread_files"),
        F.sum("rows").alias("rows_read"),
        F.array_sort(F.array_except(F.array(*[F.lit(c) for c in REQUIRED]), names)).alias("missing"),
        F.min(F.struct("path", "error")).alias("first"),
    )
    failed = F.col("status") == "FAILED"
    runs = materialize(found.join(kept, "delivery", "left").withColumn("kept", F.coalesce("kept", F.lit(0))), "delivery-runs")
    runs.select(
        F.lit(JOB_INGEST).alias("job"),
        F.lit(run_timestamp()).alias("run_ts"),
        "status",
        F.col("rows_read").alias("rows_in"),
        F.col("kept").alias("rows_out"),
        F.concat(F.col("delivery"), F.when(failed, F.concat(F.lit(": no readable file; "), F.col("first.error"))).otherwise("")).alias("detail"),
    ).write.mode("append").parquet(target + "/runs")
    return runs.select(
        "delivery",
        "status",
        "files",
        "unread_files",
        "rows_read",
        (F.col("rows_read") - F.col("kept")).alias("duplicate_rows"),
        F.when(failed, F.array().cast("array<string>")).otherwise(F.col("missing")).alias("missing_columns"),
    )


def cohort_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns added, removed or retyped from one delivery of a site to its next; unreadable deliveries are passed over."""
    schemas = delivery_schemas(materialize(inspect_files(read_table(spark, root, TABLE)), "inspected-files"))
    types = schemas.groupBy("delivery").agg(F.map_from_entries(F.collect_list(F.struct("name", "type"))).alias("new"))
    before = Window.partitionBy(folder_of(F.col("delivery"))).orderBy("delivery")
    pairs = types.select("delivery", "new", F.lag("delivery").over(before).alias("previous"), F.lag("new").over(before).alias("old"))
    columns = pairs.where("previous is not null").select(
        "delivery", "previous", "old", "new", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new"))).alias("column_name")
    )
    old, new = F.try_element_at("old", "column_name"), F.try_element_at("new", "column_name")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("retyped")
    return columns.where(~old.eqNullSafe(new)).select("delivery", "previous", "column_name", change.alias("change"), old.alias("old_type"), new.alias("new_type"))
