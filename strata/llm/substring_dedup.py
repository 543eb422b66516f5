"""Removal of word passages that occur earlier in the corpus.

Repeated windows are found level by level. Short pieces of every window are
compared over the whole corpus first; windows whose piece occurs only once
can't be repeated and drop out. Pieces of twice that length are then compared
for the windows that are left, and so on until whole windows are compared or
none is left. A window's piece is the one with the least hash, so neighbouring
windows mostly share it and equal windows always choose equal pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_batches import mix, ragged_ranges, release_memory, releasing, slices, split_words, window_hashes, word_hashes
from strata.session import materialize, ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WINDOW_WORDS = 20
SHORTEST_PIECE = 5
#: Most passages that are broadcast to the texts; more are joined by a shuffle.
BROADCAST_RUNS = 2_000_000


def piece_lengths(window: int) -> list[int]:
    """Lengths to compare, each twice the one before; the last is the window's."""
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST_PIECE:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def least_piece(hashes: np.ndarray, choices: int) -> np.ndarray:
    """For every window of ``choices`` pieces in a row, the place of the piece with the least hash, the first if tied."""
    least = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < choices:
        step = min(width, choices - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def marked(bounds: np.ndarray, starts: pa.Array, stops: pa.Array) -> np.ndarray:
    """A mask over all words that is true from every start to its stop, both counted within their text."""
    rows = np.repeat(np.arange(len(starts)), pc.fill_null(pc.list_value_length(starts), 0).to_numpy(zero_copy_only=False))
    change = np.zeros(int(bounds[-1]) + 1, np.int64)
    most = np.diff(bounds)[rows]
    np.add.at(change, bounds[rows] + np.minimum(starts.flatten().to_numpy(), most), 1)
    np.add.at(change, bounds[rows] + np.minimum(stops.flatten().to_numpy(), most), -1)
    return np.cumsum(change)[:-1] > 0


def pieces(texts: DataFrame, length: int, window: int) -> DataFrame:
    """Pieces of the windows that are still candidates.

    Rows ``hash``, ``check``, ``id``, ``key``, ``start``, ``stop``, ``seen``: the windows
    of the text ``key`` that start from ``start`` to before ``stop`` share the piece. Whole windows
    that occur earlier in the same slice of texts are marked as seen and spread
    over all tasks, so a passage with very many copies sends few rows to one.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bounds, codes, vocabulary = split_words(batch.column("text"))
            if len(codes) < window:
                continue
            words = mix(word_hashes(vocabulary))[codes]
            hashes = window_hashes(words, length)
            piece = least_piece(hashes, window - length + 1)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            open_ = owner[: len(piece)] == owner[window - 1 :]
            if "starts" in batch.schema.names:
                open_ &= marked(bounds, batch.column("starts"), batch.column("stops"))[: len(piece)]
            place = np.flatnonzero(open_)
            if not len(place):
                continue
            first = np.flatnonzero((np.diff(piece[place], prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
            last = np.append(first[1:], len(place)) - 1
            start, stop = place[first], place[last] + 1
            doc = owner[start]
            ids, keys = (batch.column(c).to_numpy()[doc] for c in ("id", "key"))
            found = hashes[piece[start]]
            check = np.zeros(len(start), np.int32)
            seen = np.zeros(len(start), bool)
            if length == window:
                check = (window_hashes(mix(words + np.uint64(1)), window)[start] >> np.uint64(33)).astype(np.int32)
                at = start - bounds[doc]
                order = np.lexsort((at, keys, ids, check, found))
                same = (np.diff(found[order]) == 0) & (np.diff(check[order]) == 0)
                # copies of one row tie for the first place
                head = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(order)), 0))
                tied = (keys[order] == keys[order[head]]) & (at[order] == at[order[head]])
                seen[order[1:]] = same & ~tied[1:]
                found = np.where(seen, mix(found + start.astype(np.uint64)), found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(check), pa.array(ids), pa.array(keys), pa.array(start - bounds[doc]), pa.array(stop - bounds[doc]), pa.array(seen)],
                names=["hash", "check", "id", "key", "start", "stop", "seen"],
            )

    return texts.mapInArrow(releasing(run), "hash long, check int, id long, key long, start long, stop long, seen boolean")


def repeated(found: DataFrame, all_copies: bool) -> DataFrame:
    """Rows ``key``, ``start``, ``stop`` of pieces that occur twice or more: all copies, or those after the first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # one row stands for all earlier rows of a key that goes on in the next batch
        carried, sent = [], False
        for batch in batches:
            rows = pa.Table.from_batches([*carried, batch]).combine_chunks().to_batches()[0]
            hashes, check, keys, start = (rows.column(c).to_numpy() for c in ("hash", "check", "key", "start"))
            fresh = np.append(True, (np.diff(hashes) != 0) | (np.diff(check) != 0))
            head = np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))
            if all_copies:
                kept = ~fresh | np.append(~fresh[1:], False)
            else:
                kept = (keys != keys[head]) | (start != start[head]) | rows.column("seen").to_numpy(zero_copy_only=False)
            at = len(keys) - 1 if all_copies else int(head[-1])
            sent_before, sent = sent, bool(kept[at]) or (sent and at == 0)
            if sent_before:
                kept[0] = False
            carried = [rows.slice(at, 1)]
            yield rows.select(["key", "start", "stop"]).filter(pa.array(kept))

    dealt = found.repartition("hash").sortWithinPartitions("hash", "check", "id", "key", "start")
    return dealt.mapInArrow(releasing(run), "key long, start long, stop long")


def joined_runs(rows: DataFrame, reach: int) -> DataFrame:
    """Per ``key`` the stretches that the rows cover, each row ``reach`` places longer: arrays ``starts`` and ``stops``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, stops = [], []
            for spans in batch.column("spans"):
                own = np.sort(spans.values.field(0).to_numpy() << 32 | spans.values.field(1).to_numpy())
                start, stop = own >> 32, np.maximum.accumulate((own & 0xFFFFFFFF) + reach)
                new = np.append(True, start[1:] > stop[:-1])
                starts.append(start[new])
                stops.append(stop[np.append(new[1:], True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(starts, pa.list_(pa.int64())), pa.array(stops, pa.list_(pa.int64()))], names=["key", "starts", "stops"]
            )

    spans = rows.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return spans.mapInArrow(releasing(run), "key long, starts array<long>, stops array<long>")


def with_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Join texts with their runs. Few runs travel to the texts; many are met by a shuffle."""
    few = (runs.agg(F.sum(F.size("starts"))).first()[0] or 0) <= BROADCAST_RUNS
    return texts.join(F.broadcast(runs) if few else runs, "key", how)


def repeated_passages(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per ``key`` the words that lie in windows which start earlier elsewhere: arrays ``starts`` and ``stops``."""
    left = texts
    for length in piece_lengths(window):
        whole = length == window
        runs = materialize(joined_runs(repeated(pieces(left, length, window), not whole), window - 1 if whole else 0), "passages")
        if whole or runs.isEmpty():
            return runs
        left = with_runs(texts, runs, "inner")


KEPT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


def text_around(text: str, kept: np.ndarray) -> str:
    """The text without the words that are not kept and the white space after them."""
    words = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(kept, prepend=False, append=False))
    stretches = [text[words[a] : words[b]] for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return "".join(stretches) if not kept[0] else text[: words[0]] + "".join(stretches)


def kept_words(batch: pa.RecordBatch, as_written: bool = False) -> pa.Array:
    """Number of words, number of words in runs, and the other words, of every text."""
    bounds, codes, vocabulary = split_words(batch.column("text"))
    kept = ~marked(bounds, batch.column("starts"), batch.column("stops"))
    upto = np.concatenate([[0], np.cumsum(kept)])[bounds]
    words = pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), vocabulary.take(pa.array(codes[kept])))
    count = np.diff(bounds)
    removed = count - np.diff(upto)
    left = pc.binary_join(words, " ").cast(pa.string())
    if as_written:
        texts = zip(batch.column("text"), removed, bounds, bounds[1:], strict=False)
        left = pa.array([text_around(t.as_py(), kept[a:b]) if n else t.as_py() for t, n, a, b in texts], pa.string())
    return pa.StructArray.from_arrays([pa.array(count), pa.array(removed), left], fields=list(KEPT))


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text", as_written: bool = False) -> DataFrame:
    """Every row and column of ``docs``, with ``n_words``, ``n_removed`` and ``kept_text`` added.

    A word is removed if it lies in a window of ``window`` words that also
    starts earlier: in a document with a smaller id, or before in the same one.
    Different texts that share an id, or have none, come in the order of a hash.
    ``kept_text`` joins the kept words by single spaces or, with
    ``as_written``, is the text with its own white space. NULL texts have no
    words, and a NULL id comes before all others. Rows that repeat an id and
    text are one document. An empty table gives no rows. Ids are integers.
    """
    ship_package(docs.sparkSession)
    order = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    key = F.xxhash64(order, text_column).alias("key")
    runs = repeated_passages(docs.select(order.alias("id"), key, F.coalesce(text_column, F.lit("")).alias("text")), window)
    added = ["n_words", "n_removed", "kept_text"]

    # only the text and its runs go to Python, not the other columns
    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, starts, stops in columns:
            parts = [kept_words(b, as_written) for b in slices([pa.RecordBatch.from_arrays([texts, starts, stops], names=["text", "starts", "stops"])])]
            yield pa.concat_arrays(parts) if parts else pa.array([], KEPT)
        release_memory()

    rows = docs.select(key, F.col(text_column).alias("text"), F.struct(*[F.col(c) for c in docs.columns if c not in added]).alias("row"))
    return with_runs(rows, runs, "left").select("row", cut("text", "starts", "stops").alias("cut")).select("row.*", "cut.*")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 20-word passages from the ``documents`` table; the kept words appear as their SHA-256."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
