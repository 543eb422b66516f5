"""Running totals of landed image files by status, kept while files land.

The landing table is read as a stream: each new part of it is judged by the
rules of the batch audit and added to the counts, which Spark keeps in the
query's checkpoint together with the parts already seen. A stopped or broken
query goes on where it was, so no file is lost or counted twice. After every
micro-batch the totals so far are written to a folder named after the batch; a
repeated batch replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.images import FILES, describe_files
from strata.session import lake_path
from strata.sources.sinks import path_exists
from strata.sources.tables import read_table, table_path
from strata.streaming.image_landing import NO_AGE_LIMIT

STATUSES = ("valid", "empty", "corrupt", "skipped")


def landing_table_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The landing table as a stream of its parts, however old the files in them are."""
    reader = spark.readStream.schema(read_table(spark, root, FILES).schema).option("maxFileAge", NO_AGE_LIMIT)
    # a stream takes a table that is one file, not a folder, by a pattern only
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(table_path(root, FILES)[:-1] + "[t]")


def start_landing_audit(files: DataFrame, totals: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start counting ``files`` (path, length, content) by status.

    ``available_now`` counts what is there and stops; otherwise the query keeps
    watching. Read the result with ``landing_totals``.
    """
    counts = describe_files(files).groupBy("status").agg(F.count(F.lit(1)).alias("files"))

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_totals).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def landing_totals(spark: SparkSession, totals: str) -> DataFrame:
    """Files of each of the four statuses after the last finished batch; 0 where there are none."""
    every = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    if not path_exists(spark, totals):
        return every.select("status", F.lit(0).cast("long").alias("files"))
    found = spark.read.schema("status string, files long, batch_id long").parquet(totals)
    last = found.groupBy("status").agg(F.max_by("files", "batch_id").alias("files"))
    return every.join(last, "status", "left").select("status", F.coalesce("files", F.lit(0)).cast("long").alias("files"))


def image_landing_audit(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Count the files that landed since the last call, and return the totals of all so far."""
    target = target or lake_path(spark, root, "raw", "image_landing_audit")
    start_landing_audit(landing_table_stream(spark, root), target + "/totals", target + "/checkpoint").awaitTermination()
    return landing_totals(spark, target + "/totals")
