"""Locality-sensitive document fingerprints from byte triplets.

Byte triplets of a text are hashed into 256 buckets. Each bucket is written as
its quartile among all buckets (two bits), after one byte for the logarithm of
the text's length. Similar texts fill the buckets alike, so digests are
compared by their mean quartile difference, scaled to a likeness from 0 to 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text_batches import slices
from strata.session import ship_package

BUCKETS = 256
#: Mean difference of two independent quartiles, at which the likeness is 0.
UNRELATED = 1.25
LENGTH_STEP = 1.25
#: Stands for a missing id, which comes before all others.
NO_ID = -(2**63)


def digests(texts: list[bytes]) -> np.ndarray:
    """Digest bytes of each text: one row of 1 + BUCKETS / 4 bytes."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    # neighbours at these distances, within one text
    for near, far, salt in ((1, 2, 0x9E3779B1), (1, 3, 0x85EBCA6B), (2, 3, 0xC2B2AE35)):
        if len(data) > far:
            key = (data[:-far] << 16 | data[near : len(data) - far + near] << 8 | data[far:]) * np.uint32(salt)
            key = (key ^ (key >> 15)) * np.uint32(0x2C1B3C6D) >> 24
            same = owner[:-far] == owner[far:]
            counts += np.bincount((owner[:-far] * BUCKETS + key)[same], minlength=len(counts))
    table = counts.reshape(len(texts), BUCKETS)
    ordered = np.sort(table, axis=1)
    quartile = sum((table > ordered[:, BUCKETS * q // 4 - 1, None]).astype(np.uint8) for q in (1, 2, 3))
    packed = quartile[:, 0::4] | quartile[:, 1::4] << 2 | quartile[:, 2::4] << 4 | quartile[:, 3::4] << 6
    length = np.minimum(255, np.ceil(np.log1p(sizes) / np.log(LENGTH_STEP))).astype(np.uint8)
    return np.concatenate([length[:, None], packed.astype(np.uint8)], axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Likeness, 0 to 1, of digests row by row; equal digests give 1.

    The mean quartile difference counts in full; each length step beyond the
    first adds a hundredth of the range.
    """
    apart = np.zeros(len(a))
    for shift in (0, 2, 4, 6):
        apart += np.abs((a[:, 1:] >> shift & 3).astype(np.int16) - (b[:, 1:] >> shift & 3)).sum(axis=1)
    steps = np.abs(a[:, 0].astype(np.int16) - b[:, 0])
    return np.clip(1 - apart / BUCKETS / UNRELATED - np.maximum(0, steps - 1) / 100, 0, 1)


def with_fingerprint(docs: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the digest of ``text_column`` as hexadecimal text; NULL counts as empty. All rows and columns are kept."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def digest(texts):
        import pandas as pd

        return pd.Series([d.tobytes().hex() for t in texts.fillna("") for d in digests([t.encode()])], index=texts.index, dtype=object)

    return docs.withColumn(name, digest(F.col(text_column)))


def with_next_document(docs: DataFrame, blocks: int) -> DataFrame:
    """Rows ``block``, ``key``, ``text``, ``guest`` in which every document is followed by the next one.

    Blocks are ranges of ids. Each starts at an id that the table holds, and
    that first document is also sent, as a guest, to the end of the block
    before; the very first one goes to the end of the last block. Every text
    is shuffled once and no block holds more than its range.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / blocks for i in range(1, blocks)] or [0.5]
    cut = rows.agg(F.min("key").alias("least"), F.percentile_approx("key", shares, 10_000).alias("cuts")).first()
    if cut["least"] is None:
        return rows.select(F.lit(0).alias("block"), "key", "text", F.lit(False).alias("guest"))
    firsts = sorted({cut["least"], *cut["cuts"]})
    starts = F.array(*[F.lit(x) for x in firsts])
    own = F.size(F.filter(starts, lambda x: x <= F.col("key"))) - 1
    before = F.pmod(own - 1, F.lit(len(firsts)))
    places = F.when(
        F.array_contains(starts, F.col("key")),
        F.array(F.struct(own.alias("block"), F.lit(False).alias("guest")), F.struct(before.alias("block"), F.lit(True).alias("guest"))),
    ).otherwise(F.array(F.struct(own.alias("block"), F.lit(False).alias("guest"))))
    sent = rows.select("key", "text", F.explode(places).alias("at")).select("at.block", "key", "text", "at.guest")
    return sent.repartition("block").sortWithinPartitions("block", "guest", "key", "text")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint the ``documents`` table and an edited copy of every text.

    The edit replaces a text's last quarter by the start of the next document
    in id order. Likeness to the edited text and to the next document shows how
    well the digests tell a revision from an unrelated text. A missing id comes
    first and stays missing; rows that share an id are ordered by their text.
    NULL texts count as empty, and an empty table gives no rows.
    """
    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    blocks = min(2_000, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def compare(rows: list[tuple[int, int, str, bool]]) -> pa.RecordBatch:
        pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if a[0] == b[0] and not a[3]]
        texts, nexts = [a[2] for a, _ in pairs], [b[2] for _, b in pairs]
        edited = []
        for t, following in zip(texts, nexts, strict=True):
            quarter = len(t) // 4
            edited.append((t[: len(t) - quarter] + following[:quarter]).encode())
        every = digests([t.encode() for t in texts] + ([nexts[-1].encode()] if pairs else []))
        own, changed = every[:-1] if pairs else every, digests(edited)
        after = every[1:]
        # the follower of a block's last document is a guest, which is no row of its own
        for i, (a, b) in enumerate(pairs[:-1]):
            if b[3]:
                after[i] = digests([b[2].encode()])[0]
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array([None if a[1] == NO_ID else a[1] for a, _ in pairs], pa.int64()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array([d.tobytes().hex() for d in own], pa.string()),
                "edited_fingerprint": pa.array([d.tobytes().hex() for d in changed], pa.string()),
                "near_edited": pa.array(likeness(own, changed), pa.float64()),
                "near_next": pa.array(likeness(own, after), pa.float64()),
            }
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, str, bool]] = []
        for batch in slices(batches, limit=2 << 20):
            rows = held + list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            yield compare(rows)
            held = rows[-1:]

    schema = T.StructType(
        [T.StructField("doc_id", T.LongType()), T.StructField("n_chars", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [T.StructField(c, T.DoubleType()) for c in ("near_edited", "near_next")]
    )
    return with_next_document(docs, blocks).mapInArrow(run, schema)
