"""Encoding to and decoding from the pieces of a merge-based SentencePiece vocabulary.

Texts are cut into units before each run of spaces and between characters that
are neighbours in no piece, because no piece reaches across those borders.
Every task takes the units of a stretch of texts that it has not met yet, joins
their substrings with the piece table and groups the matches by unit: the
lattice of possible pieces. A fold over each unit's lattice in the order of
scores applies the merges, and the units' ids are written in place of the texts.
The few units that are too long for that fold are merged one by one over a list
of borders. The rows of a stretch stay in one task from start to end, so nothing
is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.language_id import PieceTable
from strata.llm.text_batches import ragged_ranges, slices, spell, substrings
from strata.session import ship_package

VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Longest unit that the fold takes; it keeps the borders in a unit as bits of a long.
MOST_CHARACTERS = 61
#: Most pieces that are broadcast; the table's size is fixed by the vocabulary.
MOST_PIECES = 1_000_000
#: Units whose lattices are held in memory at once.
UNITS_AT_ONCE = 30_000
#: Units that a task remembers before it starts anew.
REMEMBERED_UNITS = 400_000
#: Places in the table of neighbours, which characters share when their hashes agree.
NEIGHBOUR_BITS = 20


def piece_table(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``id``, ``piece``, ``score``, ``byte`` (the value of a byte piece) of a vocabulary file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if model.get_piece_size() > MOST_PIECES:
        raise ValueError("the vocabulary is too large to broadcast")
    rows = [
        (i, model.id_to_piece(i), model.get_score(i), int(model.id_to_piece(i)[3:5], 16) if model.is_byte(i) else None)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i))
    ]
    return spark.createDataFrame(rows, "id int, piece string, score double, byte int")


def neighbours(chars: np.ndarray) -> np.ndarray:
    """A place in the table of neighbours for each character, but the first, and the one before it."""
    before = chars[:-1] * np.uint32(0x9E3779B1) >> np.uint32(32 - NEIGHBOUR_BITS)
    return before ^ chars[1:] & np.uint32((1 << NEIGHBOUR_BITS) - 1)


def split_units(texts: pa.Array, pairs: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Units of every text: first unit of each text (one more entry than texts), and all units in a row. An empty text has none.

    ``pairs`` marks the neighbours that occur in pieces. Others that share their place only leave a unit longer.
    """
    texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)])
    joined = "".join(texts.to_pylist())
    data = np.frombuffer(joined.encode(), np.uint8)
    space = data == ord(" ")
    begins = space & ~np.concatenate([[False], space[:-1]])[: len(data)]
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    character = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each
    begins[character[1:][~pairs[neighbours(np.frombuffer(joined.encode("utf-32-le"), np.uint32))]]] = True
    starts = np.flatnonzero(begins)
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    return np.searchsorted(starts, bounds), pa.Array.from_buffers(pa.string(), len(starts), [None, offsets, pa.py_buffer(data)])


@dataclass
class Pieces:
    """The piece table as arrays. ``ids``, ``ranks`` (0 for the best score) and the table's hashes have one order.

    ``late`` marks, by rank, pieces that may be joined from a part with a worse score than their own.
    ``pairs`` marks the neighbours that occur in pieces.
    """

    table: PieceTable
    ids: np.ndarray
    ranks: np.ndarray
    lengths_by_rank: np.ndarray
    late: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    rank_of: dict[str, int]

    @staticmethod
    def of(pieces: DataFrame) -> Pieces:
        rows = pieces.collect()
        real = sorted((r for r in rows if r["byte"] is None), key=lambda r: (-r["score"], r["id"]))
        names = [r["piece"].replace(SPACE, " ") for r in real]
        table = PieceTable.of(names)
        chars, bounds = spell(names)
        ids, ranks = np.zeros((2, len(table.hashes)), np.int64)
        for length, starts, hashes in substrings(chars, bounds, table.longest):
            own = np.flatnonzero(np.diff(bounds) == length)
            at = table.number(hashes[np.searchsorted(starts, bounds[own])])
            ids[at], ranks[at] = np.array([r["id"] for r in real])[own], own
        made = {name: rank if len(name) > 1 else -1 for rank, name in enumerate(names)}
        late = [
            any(name[:i] in made and name[i:] in made and max(made[name[:i]], made[name[i:]]) > rank for i in range(1, len(name)))
            for rank, name in enumerate(names)
        ]
        byte_ids = np.zeros(256, np.int32)
        for r in rows:
            if r["byte"] is not None:
                byte_ids[r["byte"]] = r["id"]
        inside = np.delete(np.arange(1, len(chars)), bounds[1:-1] - 1)
        pairs = np.zeros(1 << NEIGHBOUR_BITS, bool)
        pairs[neighbours(chars)[inside - 1]] = True
        return Pieces(table, ids, ranks, np.diff(bounds), np.array(late), byte_ids, pairs, {name: rank for rank, name in enumerate(names)})

    def lattices(self, units: list[str]) -> pa.ListArray:
        """For every unit, its substrings of two or more characters that are pieces, best score first, then leftmost.

        A substring is given by the bits of its two ends and of the borders between them. From the first late piece
        on, they follow a second time, for merges that only a later one makes possible. Units that are too long for
        the fold have none.
        """
        chars, bounds = spell([u if len(u) <= MOST_CHARACTERS else "" for u in units])
        unit = np.repeat(np.arange(len(units)), np.diff(bounds))
        keys = [np.zeros(0, np.int64)]
        for length, starts, hashes in substrings(chars, bounds, self.table.longest):
            number = self.table.number(hashes) if length > 1 else np.zeros(0, np.int64)
            found = np.flatnonzero(number >= 0)
            at = starts[found]
            keys.append(unit[at] << 27 | self.ranks[number[found]] << 6 | at - bounds[unit[at]])
        key = np.sort(np.concatenate(keys))
        late = np.flatnonzero(self.late[key >> 6 & (1 << 20) - 1])
        first = np.full(len(units), len(key))
        np.minimum.at(first, key[late] >> 27, late)
        key = np.sort(np.concatenate([key, key[np.arange(len(key)) >= first[key >> 27]] | 1 << 26]))
        start = key & 63
        end = start + self.lengths_by_rank[key >> 6 & (1 << 20) - 1]
        ends = 1 << start | 1 << end
        edges = pa.StructArray.from_arrays([pa.array(ends), pa.array((1 << end) - (2 << start))], names=["ends", "between"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(key >> 27, np.arange(len(units) + 1)).astype(np.int32)), edges)

    def merged_parts(self, unit: str) -> np.ndarray:
        """A mask of the characters that start a part when all merges have been applied, best score first, then leftmost."""
        ends = list(range(1, len(unit) + 1))  # by first character of a part; 0 where no part starts
        before = list(range(-1, len(unit)))
        merges: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(unit) and (rank := self.rank_of.get(unit[left : ends[right]])) is not None:
                heappush(merges, (rank, left, right, ends[right]))

        for i in range(len(unit) - 1):
            offer(i, i + 1)
        while merges:
            _, left, right, end = heappop(merges)
            if ends[left] != right or ends[right] != end:
                continue  # a part has been merged otherwise
            ends[left], ends[right], before[end] = end, 0, left
            offer(before[left], left)
            offer(left, end)
        return np.array(ends) > 0

    def write(self, units: list[str], borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units in a row, and how many each unit has. Characters outside the vocabulary are written as bytes."""
        chars, bounds = spell(units)
        unit = np.repeat(np.arange(len(units)), np.diff(bounds))
        opens = (borders[unit] >> np.minimum(np.arange(len(chars)) - bounds[unit], 63) & 1).astype(bool)
        for i in np.flatnonzero(np.diff(bounds) > MOST_CHARACTERS):
            opens[bounds[i] : bounds[i + 1]] = self.merged_parts(units[i])
        at = np.flatnonzero(opens)
        size = np.diff(at, append=len(chars))
        number = np.full(len(at), -1)
        for length, starts, hashes in substrings(chars, bounds, self.table.longest):
            own = np.flatnonzero(size == length)
            number[own] = self.table.number(hashes[np.searchsorted(starts, at[own])])
        missing = np.flatnonzero(number < 0)
        spelled = [chr(c).encode() for c in chars[at[missing]]]
        count = np.ones(len(at), np.int64)
        count[missing] = [len(b) for b in spelled]
        ids = np.repeat(self.ids[number], count)
        first = np.cumsum(count) - count
        ids[ragged_ranges(first[missing], count[missing])] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids.astype(np.int32), np.bincount(unit[at], count, len(units)).astype(np.int64)


def merged_borders(edges: str, length: Column) -> Column:
    """The borders that are left in a unit, as bits, when merges have been applied in the order of its edges.

    An edge is merged if it joins exactly two neighbouring parts.
    """

    def merge(borders: Column, edge: Column) -> Column:
        inner = borders.bitwiseAND(edge["between"])
        # most edges have lost an end to an earlier merge, so the ends are looked at first
        joins_two = (borders.bitwiseAND(edge["ends"]) == edge["ends"]) & (F.bit_count(inner) == 1)
        return F.when(joins_two, borders.bitwiseXOR(inner)).otherwise(borders)

    every = F.call_function("shiftleft", F.lit(1).cast("long"), F.least(length, F.lit(MOST_CHARACTERS)) + 1) - 1
    return F.aggregate(edges, every, merge)


def encode_texts(docs: DataFrame, pieces: DataFrame, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with its text replaced by ``ids`` (an existing column of that name is replaced).

    NULL and empty texts have no ids. Repeated rows and all other columns are
    kept; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    table = spark.sparkContext.broadcast(Pieces.of(pieces))
    others = [c for c in docs.columns if c not in ("ids", text_column)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("doc"), F.col(text_column).alias("text"))
    doc = rows.schema["doc"]

    def units_then_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the new units of a slice come first, then its texts as lists of unit numbers; unit 0 starts a new numbering
        names = ["doc", "codes", "number", "unit", "edges"]
        numbers: dict[str, int] = {}
        for batch in slices(batches):
            bounds, units = split_units(batch.column("text"), table.value.pairs)
            coded = units.dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            if len(numbers) + len(distinct) > REMEMBERED_UNITS:
                numbers = {}
            new = [u for u in distinct if u not in numbers]
            for at in range(0, len(new), UNITS_AT_ONCE):
                unit = new[at : at + UNITS_AT_ONCE]
                number = range(len(numbers), len(numbers) + len(unit))
                numbers.update(zip(unit, number, strict=True))
                empty = [pa.nulls(len(unit), t) for t in (batch.column("doc").type, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*empty, pa.array(number, pa.int32()), pa.array(unit), table.value.lattices(unit)], names=names)
            number = np.fromiter(map(numbers.__getitem__, distinct), np.int32, len(distinct))
            codes = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(number[coded.indices.to_numpy()]))
            empty = [pa.nulls(len(codes), t) for t in (pa.int32(), pa.string(), pa.list_(pa.struct({"ends": pa.int64(), "between": pa.int64()})))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), codes, *empty], names=names)

    def texts_as_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: list[tuple[np.ndarray, np.ndarray]] = []
        ids = lengths = starts = None
        for batch in batches:
            is_text = batch.column("codes").is_valid().to_numpy(zero_copy_only=False)
            turns = np.flatnonzero(np.diff(is_text, prepend=not is_text[0])) if len(is_text) else []
            for start, end in zip(turns, [*turns[1:], batch.num_rows], strict=True):
                part = batch.slice(start, end - start)
                if not is_text[start]:
                    if part.column("number")[0].as_py() == 0:
                        known = []
                    ids = None
                    known.append(table.value.write(part.column("unit").to_pylist(), part.column("borders").to_numpy()))
                    continue
                if ids is None:
                    ids, lengths = (np.concatenate([k[i] for k in known] or [np.zeros(0, np.int32)]) for i in (0, 1))
                    known, starts = [(ids, lengths)], np.cumsum(lengths) - lengths
                for texts in slices([part], "codes", 1 << 20):
                    codes = texts.column("codes")
                    bounds = codes.offsets.to_numpy() - codes.offsets[0].as_py()
                    unit = codes.flatten().to_numpy()
                    ends = np.concatenate([[0], np.cumsum(lengths[unit])])[bounds]
                    own = ids[ragged_ranges(starts[unit], lengths[unit])]
                    yield pa.RecordBatch.from_arrays([texts.column("doc"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(own))], names=["doc", "ids"])

    def schema(*fields: tuple[str, T.DataType]) -> T.StructType:
        return T.StructType([T.StructField("doc", doc.dataType), *(T.StructField(*f) for f in fields)])

    numbers = T.ArrayType(T.IntegerType())
    edges = T.ArrayType(T.StructType([T.StructField("ends", T.LongType()), T.StructField("between", T.LongType())]))
    lattices = rows.mapInArrow(units_then_texts, schema(("codes", numbers), ("number", T.IntegerType()), ("unit", T.StringType()), ("edges", edges)))
    folded = lattices.select("doc", "codes", "number", "unit", merged_borders("edges", F.length("unit")).alias("borders"))
    return folded.mapInArrow(texts_as_ids, schema(("ids", numbers))).select(*[F.col("doc")[c].alias(c) for c in others], "ids")


def decode_ids(encoded: DataFrame, pieces: DataFrame, name: str = "text") -> DataFrame:
    """Replace ``ids`` by the text they stand for, in the column ``name``. Ids outside the vocabulary are skipped."""
    size = pieces.agg(F.max("id")).first()[0] + 1
    written = F.when(F.col("byte").isNull(), F.hex(F.encode(F.replace("piece", F.lit(SPACE), F.lit(" ")), "utf-8"))).otherwise(F.lpad(F.hex("byte"), 2, "0"))
    every = encoded.sparkSession.range(size).join(pieces.select("id", written.alias("hex")), "id", "left")
    entries = every.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("hex", F.lit("")).alias("hex")))).alias("entries"))
    held = encoded.withColumn("__hex", entries.select("entries.hex").scalar())
    text = F.decode(F.unhex(F.array_join(F.transform("ids", lambda i: F.coalesce(F.get("__hex", i), F.lit(""))), "")), "utf-8")
    return held.withColumn(name, F.substring(text, 2, 2**31 - 1)).drop("ids", "__hex")


def document_pieces(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Piece ids of every text in the ``documents`` table."""
    pieces = piece_table(spark, os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, pieces).select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids")
