"""Readers for Parquet layers (raw, cleansed, curated).

``read_layer`` is a plain Parquet scan, so filters and projections applied later
reach the file scan (``PushedFilters`` / ``ReadSchema``). ``read_merged`` unions
the schemas of all files so columns added in later deliveries are not lost;
``read_salvaged`` keeps going past unreadable files and reports which files gave
no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Location of a named table in a lake folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet scan; directory partitions come back as columns.

    Pass ``schema`` to keep partition values such as ``'01'`` as strings.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from lake folder ``root``."""
    return read_layer(spark, table_path(root, name))


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan with the union of all file schemas; absent columns read as NULL."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def _norm_uri(c):
    # inputFiles() gives file:///x while _metadata.file_path gives file:/x; compare on the path part.
    return F.regexp_replace(c, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/+", "/")


def read_salvaged(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read every whole Parquet file under ``path``, leaving out damaged ones.

    Returns ``(data, unread)`` where ``unread`` lists the paths of files that
    gave no rows or fewer than their footer promises. Spark would keep the rows
    that come before the damage, so each file's values are decoded and its rows
    compared with the footer's count first. Files whose names start with ``_``
    or ``.`` are ignored, as Hadoop does.
    """
    data = (
        spark.read.option("mergeSchema", "true")
        .option("ignoreCorruptFiles", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )
    file = _norm_uri(F.col("_metadata.file_path"))
    # a checksum needs every value, while a count alone reads footers only
    rows = data.select(file.alias("file"), F.xxhash64(*data.columns).alias("row"))
    decoded = rows.groupBy("file").agg(F.count(F.lit(1)).alias("decoded"), F.bit_xor("row").alias("checksum"))
    promised = data.select(file.alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("promised"))
    whole = promised.join(decoded, "file").where("promised = decoded and checksum is not null").select("file")
    listed = spark.createDataFrame([(p,) for p in data.inputFiles()], "file string").select(_norm_uri(F.col("file")).alias("file"))
    kept = data.withColumn("__file", file).join(whole.withColumnRenamed("file", "__file"), "__file", "left_semi").drop("__file")
    return kept, listed.join(whole, "file", "left_anti")
