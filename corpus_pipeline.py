"""Turn a table of documents into token sequences for training.

Five stages, each reading what the one before kept: drop toxic documents, keep
one of each group of similar documents, remove passages that occur earlier,
mask secrets, and pack the rest. Every stage is written before the next reads
it, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jaccard_join, packing, secret_scan, substring_dedup, toxicity
from strata.session import materialize


def set_aside(docs: DataFrame) -> DataFrame:
    """Id and text as columns, all others within ``__other``, where no operator's own columns can replace them."""
    others = [F.col(c) for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("__other"))


def put_back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the text as it is now and ``n_chars``, where there is one, as its length."""
    columns = {c: F.col("text") if c == "text" else F.col("__other")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.select(*[c.alias(name) for name, c in columns.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a network trained on the ``labels`` table does not find toxic."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    model = toxicity.fit_on_labels(docs.select("doc_id", "text"), labels)
    return put_back(toxicity.score_toxicity(set_aside(docs), model).where("toxicity < 0.5"), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of similar documents: that with the least id, or any if none has an id."""
    # ids may be missing or repeated, so rows are numbered; the numbers are written because another read may deal them differently
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = jaccard_join.similar_groups(rows, "__row").join(rows.select("__row", "doc_id"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = materialize(groups.groupBy("component_id").agg(first.alias("__row")).select("__row"), "kept")
    few = kept.count() <= jaccard_join.BROADCAST_IDS
    return rows.join(F.broadcast(kept) if few else kept, "__row", "left_semi").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their repeated passages, else as written; those of which nothing is left go."""
    found = substring_dedup.without_repeats(set_aside(docs), as_written=True)
    return put_back(found.where("n_removed = 0 or n_removed < n_words").withColumn("text", F.col("kept_text")), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by a marker."""
    return put_back(secret_scan.mask_secrets(secret_scan.find_secrets(set_aside(docs))), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2,048 ids, each from one document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
