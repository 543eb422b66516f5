"""Contiguous shards of nearly equal byte size.

Documents keep their id order. Ranges of ids are totalled first; running sums
over those few totals give each range its first byte and row, and running sums
inside a range place every document. Cutting the byte axis at equal targets
gives the shards. No step sorts or sums the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import materialize

ROWS_PER_RANGE = 50_000
MOST_RANGES = 10_000


def shard_by_bytes(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id column, ``size``, ``text_crc32``, ``shard`` from 0, ``slot`` from 0 in its shard.

    ``size`` is the text's UTF-8 length plus 1; a NULL text counts as empty.
    A document goes to the shard in which its middle byte falls, so shard
    sizes differ by less than the largest document. Rows with equal ids are
    ordered by size and checksum (equal rows are interchangeable), NULL ids
    come first, other columns are left out, and an empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
    )
    count = docs.count()
    ranges = min(MOST_RANGES, count // ROWS_PER_RANGE + 1)
    parted = materialize(
        rows.repartitionByRange(ranges, "id", "size", "crc").withColumn("part", F.spark_partition_id()), "shard-ranges"
    )
    # one row per range
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        parted.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
            F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
        )
    )
    upto = Window.partitionBy("part").orderBy("id", "size", "crc").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("first_byte") + F.col("upto") - F.col("size") / 2
    placed = (
        parted.withColumns({"upto": F.sum("size").over(upto), "place": F.row_number().over(upto)})
        .join(F.broadcast(totals), "part")
        .withColumn("shard", F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"))
    )
    # the rows of a shard that lie in earlier ranges
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        placed.groupBy("shard", "part")
        .agg(F.count("*").alias("rows"), F.min("place").alias("first_place"))
        .select("shard", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first_place")).alias("shift"))
    )
    return placed.join(F.broadcast(runs), ["shard", "part"]).select(
        F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("place") + F.col("shift")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place the ``documents`` table in 16 contiguous shards of nearly equal bytes."""
    placed = shard_by_bytes(spark.read.parquet(f"{folder}/documents.parquet"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
