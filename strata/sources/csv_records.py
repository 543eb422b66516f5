"""Records of CSV files, put together from their lines by many tasks.

A quoted field may hold line breaks, so whether a line starts a record depends
on the quotes of all lines before it. Instead of reading each file in one task,
Spark reads all files as lines, in blocks. Each block's quotes and record
starts are counted, and the sums over the blocks before it tell every line
which record it belongs to. No task holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import col
from strata.session import materialize


def before_block(blocks: DataFrame, name: str) -> DataFrame:
    """Add ``<name>_before``, the sum of ``name`` over a file's earlier blocks, and ``<name>_total``, that over all."""
    file = Window.partitionBy("file")
    return blocks.withColumns(
        {f"{name}_before": F.sum(name).over(file.orderBy("block")) - F.col(name), f"{name}_total": F.sum(name).over(file)}
    ).drop(name)


def read_csv_records(spark: SparkSession, folder: str, copy: T.StructType) -> DataFrame:
    """``(*copy, record_no, record_text)`` of every record of the CSV files under ``folder``.

    The ``copy`` columns name a file by its partition folders
    (``<name>=<value>/``). Record 1 is the header. A record keeps the line
    breaks inside its quotes; blank lines between records are none. Where a
    quote never closes, each line after it is a record of its own.
    """
    schema = T.StructType([T.StructField("value", T.StringType()), *copy.fields])
    # Spark numbers the lines of a block in their order; the numbers of different blocks are not compared
    lines = spark.read.schema(schema).option("lineSep", "\n").text(folder).select(
        *[col(c) for c in copy.names],
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        (F.length(F.regexp_replace("value", '[^"]', "")) % 2).alias("odd"),
    )
    quotes = before_block(lines.groupBy("file", "block").agg(F.sum("odd").alias("odd")), "odd")
    so_far = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    opened = F.col("odd_before") + F.sum("odd").over(so_far) - F.col("odd")
    inside = (opened % 2 == 1) & (opened < F.col("odd_total"))
    placed = lines.join(quotes, ["file", "block"]).withColumn("inside", inside).where("inside or trim(text) <> ''")
    placed = materialize(placed.drop("odd", "odd_before", "odd_total"), "csv-lines").withColumn("start", F.when(F.col("inside"), 0).otherwise(1))

    starts = before_block(placed.groupBy("file", "block").agg(F.sum("start").alias("start")), "start")
    number = F.col("start_before") + F.sum("start").over(so_far)
    numbered = placed.join(starts, ["file", "block"]).withColumn("record_no", number.cast("int"))
    text = F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "text"))), lambda x: x["text"])
    return numbered.groupBy(*[col(c) for c in copy.names], "file", "record_no").agg(F.array_join(text, "\n").alias("record_text")).drop("file")
