"""CSV files: a tolerant reader and the quarantine of malformed rows.

``read_csv`` reads with a header, UTF-8, ``"`` quoting and escaping, quoted
newlines (``multiLine``) and PERMISSIVE mode. Spark only keeps the raw text
of a malformed row when the schema carries a corrupt-record column, so the
reader first settles a schema (the caller's, or one inferred from the files)
and adds that column before the real read.

``quarantine_corrupt`` splits the rows into good and malformed ones. The
parsed frame is cached first: Spark refuses queries that touch only the
corrupt-record column of a raw CSV scan, and pruning the other columns would
hide type errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files into a DataFrame with a ``_corrupt_record`` column.

    A missing or empty input is an error. Without ``schema`` the types are
    inferred from the files (one extra pass).
    """
    if schema is None:
        inferred = _reader(spark).option("inferSchema", True).csv(path)
        if not inferred.columns:
            raise ValueError(f"no CSV header found under {path}")
        schema = StructType([f for f in inferred.schema.fields if f.name != CORRUPT])
    if CORRUPT not in schema.fieldNames():
        schema = StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])
    return _reader(spark).schema(schema).csv(path)


def quarantine_corrupt(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: rows Spark parsed, and the raw text of those it could not."""
    if CORRUPT not in df.columns:
        return df, df.sparkSession.createDataFrame([], f"{CORRUPT} string")
    parsed = df.cache()
    good = parsed.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = parsed.filter(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return good, bad
