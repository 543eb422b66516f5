"""Writers for the lake layers and for reports.

* ``write_snapshot`` - write-once Parquet (skipped if present unless forced).
* ``write_layer`` - overwrite a dataset, optionally partitioned by one column.
  Rows are rebalanced by the partition column first, so each task writes few
  partition folders and files stay evenly sized (no ``coalesce(1)``).
* ``export_csv`` - flat CSV with header for BI tools; vector/array columns are
  expanded to scalar columns first.
* ``write_report_rows`` / ``write_json_document`` - metric tables and nested
  reports as UTF-8 JSON.
* ``append_run_summary`` - one audit row per job run appended to a runs table.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from strata.functions.columns import col
from strata.session import lake_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset exists at ``path`` (through the Hadoop file system API)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def write_snapshot(df: DataFrame, path: str, force: bool = False) -> bool:
    """Write once: returns False (and writes nothing) when ``path`` holds a finished table, unless forced.

    A folder that a broken-off write left behind has no ``_SUCCESS`` file and is written anew.
    """
    if not force and path_exists(df.sparkSession, path + "/_SUCCESS"):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def write_layer(df: DataFrame, path: str, partition_by: str | None = None, max_records_per_file: int = 5_000_000) -> None:
    """Overwrite a dataset; partition by one column when it is present."""
    w = df
    if partition_by and partition_by in df.columns:
        w = df.hint("rebalance", partition_by)
        writer = w.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file).partitionBy(partition_by)
    else:
        writer = w.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def expand_arrays(df: DataFrame) -> DataFrame:
    """Replace each array column ``v`` of fixed length by ``v_1 .. v_k`` scalar columns.

    The length is read from one row; all rows of such columns have the same length here.
    """
    arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]
    if not arrays:
        return df
    first = df.select(*[F.size(col(a)).alias(a) for a in arrays]).first()
    out = []
    for f in df.schema.fields:
        if f.name in arrays:
            k = first[f.name] if first is not None and first[f.name] is not None else 0
            out += [col(f.name)[i].alias(f"{f.name}_{i + 1}") for i in range(max(k, 0))]
        else:
            out.append(col(f.name))
    return df.select(*out)


def export_csv(df: DataFrame, path: str) -> None:
    """Flat CSV with a header line (Spark writes one file per task)."""
    expand_arrays(df).write.mode("overwrite").option("header", True).csv(path)


def write_report_rows(df: DataFrame, path: str) -> None:
    """A metric table as JSON lines."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_json_document(spark: SparkSession, doc: dict, path: str) -> None:
    """A nested report (already small: sized by columns, classes or steps) as one JSON document."""
    text = json.dumps(doc, default=str, ensure_ascii=False)
    spark.createDataFrame([(text,)], "value string").write.mode("overwrite").text(path)


def append_run_summary(
    spark: SparkSession,
    path: str,
    job: str,
    status: str,
    rows_in: int | None,
    rows_out: int | None,
    detail: str | None = None,
) -> None:
    """Append one audit row (job, time, status, rows in and out) to a runs table."""
    ts = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    spark.createDataFrame(
        [(job, ts, status, rows_in, rows_out, detail)],
        "job string, run_ts string, status string, rows_in bigint, rows_out bigint, detail string",
    ).write.mode("append").parquet(path)


def records_failure(job: str, *parts: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Make a job ``(spark, root, target=None, ...)`` append a FAILED row to its runs table when it raises.

    ``parts`` name the job's default output folder. The error is raised again.
    """

    def wrap(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(run)
        def recorded(spark: SparkSession, root: str, target: str | None = None, **options) -> DataFrame:
            try:
                return run(spark, root, target, **options)
            except Exception as error:
                runs = (target or lake_path(spark, root, *parts)) + "/runs"
                append_run_summary(spark, runs, job, "FAILED", None, None, f"{type(error).__name__}: {error}"[:1000])
                raise

        return recorded

    return wrap


def modification_time(spark: SparkSession, path: str) -> int | None:
    """Latest modification time (ms) of a file or of the files under a folder; None if absent."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    status = fs.getFileStatus(p)
    if not status.isDirectory():
        return int(status.getModificationTime())
    latest = int(status.getModificationTime())
    files = fs.listFiles(p, True)
    while files.hasNext():
        latest = max(latest, int(files.next().getModificationTime()))
    return latest


def layer_is_current(spark: SparkSession, layer: str, source: str) -> bool:
    """True when a published layer exists and was written after its source last changed."""
    done = modification_time(spark, layer.rstrip("/") + "/_SUCCESS")
    src = modification_time(spark, source)
    return done is not None and src is not None and done >= src
