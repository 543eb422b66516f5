"""Where jobs put their outputs and scratch tables.

Outputs go under a shared folder that every executor can reach: the lake root
named by the ``strata.lake.root`` setting, else a ``lake`` folder inside the
cluster's checkpoint directory (``spark.checkpoint.dir``). Nothing is written to
a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). Only when neither is set does the
    library set one itself, inside the session's warehouse folder, which a
    cluster keeps on shared storage.
    """
    d = None
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/_strata_checkpoints")
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root folder for published tables and reports."""
    root = spark.conf.get("strata.lake.root", None)
    return root.rstrip("/") if root else checkpoint_dir(spark) + "/lake"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the lake root."""
    return "/".join([lake_root(spark), *parts])


def lake_path(spark: SparkSession, source: str, *parts: str) -> str:
    """Default output folder for a job reading lake folder ``source``.

    Outputs of different sources are kept apart by a short digest of the
    source path, so one session can process several inputs.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:10]
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", source.rstrip("/").split("/")[-1]) or "root"
    return output_path(spark, f"{name}-{tag}", *parts)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path for an intermediate table written to cut lineage."""
    return f"{checkpoint_dir(spark)}/scratch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh shared scratch table and read it back.

    Used where a result feeds several fits (PCA, k-means, forest): the
    re-read plan has no lineage to recompute if an executor is lost, and the
    table survives executor loss because it lives in the shared folder.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    _CREATED.append(path)
    return spark.read.parquet(path)


_CREATED: list[str] = []


def release_scratch(spark: SparkSession) -> int:
    """Delete the scratch tables this process wrote with ``materialize``.

    Only folders this run created are removed. Call it once the results that
    read them have been written or collected; returns how many were removed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _CREATED:
        p = jvm.org.apache.hadoop.fs.Path(_CREATED.pop())
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)
            removed += 1
    return removed


_SHIPPED: set[str] = set()
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bound what a task exchanges with its Python worker at once to 8 MB, unless the session sets its own bound.

    Spark's own bound is several times larger and counts in the executor and in
    the worker, for each of the tasks that run side by side.
    """
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application), and bound their batches.

    Operators that run Python inside tasks (Arrow-batched UDFs, grouped and
    per-partition pandas functions) refer to functions of this package. The
    package is zipped into the shared checkpoint folder and registered with
    ``addPyFile``, so every executor receives it.
    """
    bound_batches(spark)
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import io
    import os
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(folder, n)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{checkpoint_dir(spark)}/pyfiles/strata-{uuid.uuid4().hex[:8]}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
