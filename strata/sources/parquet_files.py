"""Parquet files that arrive as rows: one row for each file, with its path and bytes.

That is the shape of Spark's ``binaryFile`` source and of landing tables.
Damaged files are common among deliveries: cut short, overwritten with zeros,
or no Parquet at all. A footer can be whole while the data is not, so every
value of a file is decoded before any of its rows counts. Files are decoded
inside tasks, one row group at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from strata.functions.columns import q
from strata.functions.image_headers import file_name
from strata.session import ship_package

BATCH_ROWS = 10_000
INSPECTED = "path string, readable boolean, error string, rows long, columns array<struct<name:string,type:string>>"
# Numeric types from narrow to wide; columns that differ between files take the widest.
WIDENING = ("tinyint", "smallint", "int", "bigint", "float", "double")


def is_data_file(path: Column) -> Column:
    """Parquet files by name; names that start with ``_`` or ``.`` are notes of the writer."""
    name = file_name(path)
    return name.endswith(".parquet") & ~name.startswith("_") & ~name.startswith(".")


def common_type(types: Column) -> Column:
    """The type that holds the values of all ``types`` (distinct names): the widest number, or text where they don't agree."""
    order = F.array(*[F.lit(t) for t in WIDENING])
    ranks = F.transform(types, lambda t: F.array_position(order, t))
    # a float holds no more than 24 bits of a whole number
    lossy = F.arrays_overlap(types, F.array(F.lit("int"), F.lit("bigint"))) & F.array_contains(types, "float")
    widest = F.when(lossy, F.greatest(F.array_max(ranks), F.lit(len(WIDENING)))).otherwise(F.array_max(ranks))
    return F.when(F.size(types) == 1, types[0]).when(F.array_contains(ranks, 0), "string").otherwise(F.get(order, (widest - 1).cast("int")))


def record_batches(content: bytes | None) -> Iterator[pa.RecordBatch]:
    return pq.ParquetFile(pa.BufferReader(content or b""), page_checksum_verification=True).iter_batches(BATCH_ROWS)


def inspect_file(content: bytes | None) -> dict:
    """Decode a whole file and report its rows and columns, or why it can't be read."""
    try:
        rows = sum(batch.num_rows for batch in record_batches(content))
        schema = from_arrow_schema(pq.ParquetFile(pa.BufferReader(content)).schema_arrow)
        columns = [{"name": f.name, "type": f.dataType.simpleString()} for f in schema]
        return {"readable": True, "error": None, "rows": rows, "columns": columns}
    except Exception as error:  # a damaged file can fail in any part of the decoder
        return {"readable": False, "error": f"{type(error).__name__}: {error}"[:500], "rows": 0, "columns": []}


def inspect_files(files: DataFrame) -> DataFrame:
    """One row for each data file: path, whether it is readable, the error if not, its rows and its columns."""
    ship_package(files.sparkSession)
    schema = to_arrow_schema(T.StructType.fromDDL(INSPECTED))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{"path": p.as_py(), **inspect_file(c.as_py())} for p, c in zip(batch["path"], batch["content"], strict=True)]
            yield pa.RecordBatch.from_pylist(found, schema)

    return files.where(is_data_file(F.col("path"))).select("path", "content").mapInArrow(run, INSPECTED)


def united_schema(inspected: DataFrame, expected: Mapping[str, str] | None = None) -> T.StructType:
    """The ``expected`` columns (types by name), then every other column that a readable file has, by exact name and usual place."""
    expected = expected or {}
    known = [(i - len(expected), name, type_) for i, (name, type_) in enumerate(expected.items())]
    seen = inspected.where("readable").select(F.posexplode("columns").alias("place", "column")).select("place", "column.*")
    every = seen.union(inspected.sparkSession.createDataFrame(known, seen.schema)) if known else seen
    columns = every.groupBy("name").agg(common_type(F.collect_set("type")).alias("type"), F.min("place").alias("place")).orderBy("place", "name")
    return T.StructType.fromDDL(", ".join(f"{q(r['name'])} {r['type']}" for r in columns.collect()))


def read_files(files: DataFrame, columns: T.StructType) -> DataFrame:
    """Every stored row of every readable data file, with ``path``. Columns that a file lacks are NULL."""
    ship_package(files.sparkSession)
    out = T.StructType([T.StructField("path", T.StringType()), *columns.fields])
    schema = to_arrow_schema(out)

    def conformed(path: str, batch: pa.RecordBatch) -> pa.RecordBatch:
        held = dict(zip(batch.schema.names, batch.columns, strict=True))
        values = [pc.cast(held[f.name], f.type) if f.name in held else pa.nulls(batch.num_rows, f.type) for f in list(schema)[1:]]
        return pa.RecordBatch.from_arrays([pa.array([path] * batch.num_rows, pa.string()), *values], schema=schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                data = content.as_py()
                if inspect_file(data)["readable"]:
                    for rows in record_batches(data):
                        yield conformed(path.as_py(), rows)

    return files.where(is_data_file(F.col("path"))).select("path", "content").mapInArrow(run, out)
