"""Data-quality profiles: NULL counts, range checks, distinct labels, schema rows.

Each profile is one aggregation over the table however many columns it has,
returned as a long-form DataFrame (one row per column or rule).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import col


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, rows, null_count, null_pct)`` per column plus an all-cells row.

    ``null_count`` counts SQL NULLs only (NaN and blank strings are values).
    ``null_pct`` is rounded half away from zero to 2 decimals and is 0 for an
    empty table. The extra row with ``column_name`` NULL covers every cell.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    spark = df.sparkSession
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(col(c).isNull(), F.lit(1))).alias(f"__n{i}") for i, c in enumerate(columns)],
    )
    per_col = agg.select(
        F.col("__rows"),
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count")) for i, c in enumerate(columns)]
            )
        ).alias("__c"),
    ).select(F.col("__c.column_name"), F.col("__rows").alias("rows"), F.col("__c.null_count"))
    total = per_col.groupBy().agg(
        F.lit(None).cast("string").alias("column_name"),
        (F.max("rows") * F.lit(len(columns))).alias("rows"),
        F.sum("null_count").alias("null_count"),
    )
    if not columns:
        total = spark.createDataFrame([], "column_name string, rows bigint, null_count bigint")
    both = per_col.unionByName(total)
    pct = F.when(F.col("rows") > 0, F.round(F.lit(100.0) * F.col("null_count") / F.col("rows"), 2)).otherwise(
        F.lit(0.0)
    )
    return both.select(
        "column_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count"),
        pct.alias("null_pct"),
    )


def out_of_range(c: Column, lo: float, hi: float) -> Column:
    """Whether a value lies outside inclusive ``[lo, hi]``; NaN does, NULL doesn't."""
    v = c.cast("double")
    return v.isNotNull() & (F.isnan(v) | (v < lo) | (v > hi))


def range_violations(df: DataFrame, rules: Mapping[str, tuple[float, float]]) -> DataFrame:
    """``(column_name, value)``: non-NULL values outside inclusive ``[lo, hi]`` per rule.

    NaN is a value and counts as out of range; NULL never does. Rules naming an
    absent column are skipped.
    """
    present = [(c, lo, hi) for c, (lo, hi) in rules.items() if c in df.columns]
    spark = df.sparkSession
    if not present:
        return spark.createDataFrame([], "column_name string, value bigint")

    agg = df.agg(*[F.count(F.when(out_of_range(col(c), lo, hi), F.lit(1))).alias(f"__r{i}") for i, (c, lo, hi) in enumerate(present)])
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__r{i}").cast("long").alias("value")) for i, (c, _, _) in enumerate(present)])
        ).alias("__r")
    ).select("__r.*")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column exactly as stored; NULL once if present."""
    return df.select(col(column)).distinct()


def schema_rows(df: DataFrame) -> DataFrame:
    """The schema as rows ``(position, name, type, nullable)``; reads no data."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """One row ``(rows, distinct_rows, duplicate_rows)`` from one grouping of whole rows."""
    per_row = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__c"))
    return per_row.agg(
        F.coalesce(F.sum("__c"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
