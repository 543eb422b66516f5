"""Document quality rules with cross-document line frequency.

Lines that many documents of one host share are boilerplate: menus, notices,
templates. Normalised lines are hashed, the distinct documents holding each are
counted per host, lines above a fixed number are removed, however large the host
is, and a document that loses most of its words this way is rejected. Rules that need one text only (too few
words, too much repetition) are applied first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text_batches import mix, slices, split_words, window_hashes
from strata.session import materialize, ship_package

SYMBOLS = re.compile(r"[#*$%&|<>]")
SEPARATORS = re.compile(r"[\x20\x09-\x0D]")
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: A line is boilerplate if more documents of a host hold it.
LINE_DOCUMENTS = 20
MAX_REMOVED = 0.5
#: Most removed lines that are broadcast to the texts; more are joined by a shuffle.
BROADCAST_LINES = 2_000_000


def repeated_words(bounds: np.ndarray, codes: np.ndarray, window: int = 3) -> np.ndarray:
    """Per text, how many words lie in windows whose words occur at least twice in that text."""
    docs = len(bounds) - 1
    owner = np.repeat(np.arange(docs), np.diff(bounds))
    if len(codes) < window:
        return np.zeros(docs, np.int64)
    keys = window_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), window)
    inside = np.flatnonzero(owner[: len(keys)] == owner[window - 1 :])
    _, group, count = np.unique(mix(keys[inside] + owner[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
    covered = np.zeros(len(codes), bool)
    for k in range(window):
        covered[inside[count[group] > 1] + k] = True
    return np.bincount(owner[covered], minlength=docs)


def text_lines(text: str) -> Iterator[tuple[str, int | None, int]]:
    """Every line with its hash, which neither case nor spacing changes, and its number of words. A line without words has no hash."""
    for line in text.split("\n"):
        own = [w for w in SEPARATORS.split(line) if w]
        yield line, xxhash.xxh3_64_intdigest(" ".join(own).lower()) - (1 << 63) if own else None, len(own)


def without_lines(text: str, removed: set[int]) -> tuple[str, int, int]:
    """The text without the lines whose hash is in ``removed``, the words in those, and how many lines equal an earlier one."""
    seen: set[str] = set()
    kept, gone, repeated = [], 0, 0
    for line, key, words in text_lines(text):
        if key is not None:
            repeated += line in seen
            seen.add(line)
        if key in removed:
            gone += words
        else:
            kept.append(line)
    return "\n".join(kept), gone, repeated


def boilerplate(texts: DataFrame, line_documents: int) -> DataFrame:
    """Rows ``key``, ``removed``: the hashes of a text's lines that more than ``line_documents`` texts of its host hold."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = [list({key for _, key, _ in text_lines(t or "")} - {None}) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("host"), pa.array(own, pa.list_(pa.int64()))], names=["key", "host", "lines"])

    held = materialize(texts.mapInArrow(run, "key long, host string, lines array<long>"), "text-lines")
    lines = held.select("key", "host", F.explode("lines").alias("line"))
    common = lines.groupBy("host", "line").agg(F.count("*").alias("holders")).where(F.col("holders") > line_documents).select("host", "line")
    return lines.join(common, ["host", "line"]).groupBy("key").agg(F.collect_set("line").alias("removed"))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def clean_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    line_documents: int = LINE_DOCUMENTS,
) -> DataFrame:
    """Every row and column of ``docs``, with counts, ``base_failed``, ``n_removed_words``, ``clean_text`` and ``kept`` added.

    ``clean_text`` is the text without boilerplate lines; the counts are those
    of the whole text. Existing columns of these names are replaced. A NULL or
    empty text has no words, fails and is clean as it is. Documents without a
    host form a host of their own. Repeated rows count as documents of their
    own and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    added = [*COUNTS, "n_removed_words", "clean_text"]
    columns = [c for c in docs.columns if c not in (*added, "base_failed", "kept")]
    host = F.coalesce(F.col(host_column).cast("string"), F.lit(""))
    # equal keys are equal rows, which have the same lines removed
    key = F.xxhash64(F.col(id_column), host, F.col(text_column)).alias("key")
    text = F.col(text_column).alias("text")
    removed = materialize(boilerplate(docs.select(key, host.alias("host"), text), line_documents), "boilerplate")
    few = (removed.agg(F.sum(F.size("removed") + 1)).first()[0] or 0) <= BROADCAST_LINES
    rows = docs.select(key, text, F.struct(*columns).alias("row")).join(F.broadcast(removed) if few else removed, "key", "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            bounds, codes, vocabulary = split_words(texts)
            chars = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False)[codes]
            upto = np.concatenate([[0], np.cumsum(chars)])[bounds]
            every = texts.to_pylist()
            clean = [without_lines(t, set(gone or ())) for t, gone in zip(every, batch.column("removed").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array(np.diff(bounds)),
                    pa.array(np.diff(upto).astype(np.int64)),
                    pa.array([len(SYMBOLS.findall(t)) for t in every], pa.int64()),
                    pa.array([repeated for _, _, repeated in clean], pa.int64()),
                    pa.array(repeated_words(bounds, codes)),
                    pa.array([gone for _, gone, _ in clean], pa.int64()),
                    pc.if_else(batch.column("text").is_valid(), pa.array([t for t, _, _ in clean], pa.string()), None),
                ],
                names=["row", *added],
            )

    schema = T.StructType(
        [rows.schema["row"], *(T.StructField(c, T.LongType()) for c in added[:-1]), T.StructField("clean_text", T.StringType())]
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        rows.select("row", "text", "removed")
        .mapInArrow(run, schema)
        .select("row.*", *COUNTS, failed.alias("base_failed"), "n_removed_words", "clean_text")
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_removed_words") <= MAX_REMOVED * F.col("n_words")))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the ``documents`` table, taking each document's source as its host; the clean text appears as its SHA-256."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    found = clean_documents(docs)
    return found.select("doc_id", *COUNTS, "base_failed", "n_removed_words", "kept", F.sha2("clean_text", 256).alias("clean_sha256"))
