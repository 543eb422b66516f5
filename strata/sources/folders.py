"""Files of a folder tree, every one of them.

Spark's ``binaryFile`` source passes over empty files and names that start with
``_`` or ``.``, so an audit based on it misses just the files it looks for.
Here tasks list the folders themselves, one level of the tree at a time, and
read the files through Arrow's file systems (local, HDFS and object stores).
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.session import materialize, ship_package

LISTED = "path string, folder boolean, modification_time timestamp, length long"
TASK_BYTES = 128 << 20


def list_folder(system: fs.FileSystem, base: str, folder: str) -> Iterator[dict]:
    """Files and folders directly in ``folder``, with paths relative to ``base``."""
    for found in system.get_file_info(fs.FileSelector(f"{base}/{folder}" if folder else base)):
        yield {
            "path": f"{folder}/{found.base_name}".lstrip("/"),
            "folder": found.type == fs.FileType.Directory,
            "modification_time": found.mtime,
            "length": found.size,
        }


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, modification_time, length)`` of every file under ``folder``, empty and hidden ones included.

    Paths are relative to ``folder``. Each level of the tree is listed by many
    tasks at once; only one folder's entries are in memory at a time.
    """
    ship_package(spark)
    schema = to_arrow_schema(T.StructType.fromDDL(LISTED))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pylist(list(list_folder(system, base, path)), schema)

    files, level = [], spark.createDataFrame([("",)], "path string")
    while True:
        found = materialize(level.mapInArrow(run, LISTED), "listed-files")
        files.append(found.where("not folder").drop("folder"))
        level = found.where("folder").select("path")
        if level.isEmpty():
            return functools.reduce(DataFrame.union, files)
        level = level.repartition(spark.sparkContext.defaultParallelism)


def with_content(files: DataFrame, folder: str, wanted: Column) -> DataFrame:
    """Add ``content``, the whole bytes of the files for which ``wanted`` holds; NULL for the others."""
    spark = files.sparkSession
    ship_package(spark)
    out = T.StructType([*files.schema.fields, T.StructField("content", T.BinaryType())])
    schema = to_arrow_schema(out)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if row.pop("__wanted"):
                    with system.open_input_file(f"{base}/{row['path']}") as opened:
                        row["content"] = opened.read()
                yield pa.RecordBatch.from_pylist([row], schema)

    # the listing is small, so its own size says nothing about the work of a task
    size = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES)
    return files.withColumn("__wanted", wanted).repartition(tasks, "path").mapInArrow(run, out)
