"""Packing by power-of-two decomposition.

A document's token ids are cut into pieces whose lengths are powers of two:
full-length pieces first, then the binary digits of what is left, largest
first. Each piece is a sequence of its own, so no sequence mixes documents and
none needs padding. Pieces of one length form a bucket; a trainer draws each
batch from one bucket.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text_batches import ragged_ranges, releasing, slices, split_words
from strata.session import ship_package

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
REMEMBERED_WORDS = 1_000_000
#: Words encoded at once. The tokenizer's notes on a text take many times the text's own memory.
WORDS_AT_ONCE = 10_000
#: Text packed at once: every token takes several 64-bit positions while it is placed.
TEXT_BYTES_AT_ONCE = 1 << 20
#: Characters that the tokenizer's normaliser leaves alone, but for case.
PLAIN = r"^[!-~¡-ÿ]+$"
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\pL+|\pN|[^\s\pL\pN]+"
PART_END = "</w>"
IS_LETTER, IS_MARK = (np.isin(np.arange(256), list(characters)) for characters in (b"abcdefghijklmnopqrstuvwxyz", b".,;:!?"))


class WordEncoder:
    """Token ids of words. Each distinct word is encoded once while it is remembered.

    The tokenizer must ignore case and split at white space, so that a text's
    ids are those of its words in turn. Word 0 is the end of a document.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for piece, i in vocabulary.items() if piece.endswith(PART_END)]] = True
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.array([self.end_id], np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.lengths = np.ones(1, np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and how many each word has.

        Words of plain characters are encoded as one text, which is faster. The
        tokenizer marks the last id of each part of a word, so the number of
        parts tells where a word ends.
        """
        column = pa.array(words, pa.string())
        # most words are letters alone, a single part, which is seen faster than by patterns
        other = np.flatnonzero(~pc.ascii_is_alpha(column).to_numpy(zero_copy_only=False))
        odd = column.take(pa.array(other))
        special, parts = np.zeros(len(words), bool), np.ones(len(words), np.int64)
        special[other] = pc.or_(pc.invert(pc.match_substring_regex(odd, PLAIN)), pc.match_substring(odd, "<|")).to_numpy(zero_copy_only=False)
        parts[other] = pc.count_substring_regex(pc.ascii_lower(odd), PARTS).to_numpy()
        ids, lengths = np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
        if not special.all():
            text = " ".join(compress(words, ~special))
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            lengths[~special] = np.diff(np.flatnonzero(self.last[ids])[np.cumsum(parts[~special]) - 1] + 1, prepend=0)
        rest = [e.ids for e in self.tokenizer.encode_batch_fast(column.filter(pa.array(special)).to_pylist(), add_special_tokens=False)]
        lengths[special] = [len(x) for x in rest]
        starts = np.zeros(len(words), np.int64)
        for chosen, first in ((~special, 0), (special, len(ids))):
            starts[chosen] = first + np.cumsum(lengths[chosen]) - lengths[chosen]
        ids = np.concatenate([ids, np.array([i for x in rest for i in x], np.uint32)])
        return ids[ragged_ranges(starts, lengths)], lengths

    def look_up(self, words: list[str]) -> np.ndarray:
        """Positions in ``starts`` and ``lengths`` of each word."""
        if len(self.index) + len(words) > REMEMBERED_WORDS:
            self.forget()
        new = [w for w in words if w not in self.index]
        if new:
            parts = [self.encode(new[at : at + WORDS_AT_ONCE]) for at in range(0, len(new), WORDS_AT_ONCE)]
            ids, lengths = (np.concatenate(found) for found in zip(*parts, strict=True))
            first = len(self.starts)
            self.index.update(zip(new, range(first, first + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids])
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))


def marks_apart(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """Texts with a space between each letter a-z and a mark right after it, where the tokenizer ends a part anyway."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    places = np.flatnonzero(IS_LETTER[data[:-1]] & IS_MARK[data[1:]]) + 1
    spaced = np.insert(data, places, ord(" "))
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds + np.searchsorted(places, bounds)), pa.py_buffer(spaced)])


def fewer_words(texts: pa.Array) -> pa.Array:
    """Texts in lower case and with marks apart, which gives the same tokens; those that may name special tokens stay as they are."""
    texts = pc.fill_null(texts, "")
    apart = marks_apart(pc.ascii_lower(texts).cast(pa.large_string()))
    return pc.if_else(pc.match_substring(texts, "<|"), texts.cast(pa.large_string()), apart)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, largest first, that add up to ``tokens``; none above ``longest``."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = END_ID, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece: id column, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` holds the piece's token ids as unsigned 32-bit little-endian
    integers; a document's ids end with ``end_id``. ``length`` is also the
    bucket and ``offset`` is always 0. A NULL or empty text gives one piece with
    the end id alone. NULL ids are kept, repeated rows are packed each for
    itself, other columns are left out and an empty table gives no rows.
    ``sequence_id`` numbers pieces within the input's partitions: read the
    input from files or a written table, so that a repeated task gives the same
    numbers. ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer.value, end_id)
        for batch in slices(batches, limit=TEXT_BYTES_AT_ONCE):
            bounds, codes, vocabulary = split_words(fewer_words(batch.column("text")))
            words = np.insert(encoder.look_up(vocabulary.to_pylist())[codes], bounds[1:], 0)
            lengths = encoder.lengths[words]
            ids = encoder.ids[ragged_ranges(encoder.starts[words], lengths)]
            ends = np.concatenate([[0], np.cumsum(lengths)])[bounds[1:] + np.arange(1, batch.num_rows + 1)]
            tokens = np.diff(ends, prepend=0)
            cut = [piece_lengths(int(n), longest) for n in tokens]
            per_doc = np.fromiter(map(len, cut), np.int64, len(cut))
            length = np.fromiter((n for own in cut for n in own), np.int64, int(per_doc.sum()))
            stop = np.cumsum(length)
            row = np.repeat(np.arange(batch.num_rows), per_doc)
            offsets = np.concatenate([[0], stop * 4]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            start = stop - length - (ends - tokens)[row]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(start), pa.array(length), packed, pa.array(tokens[row])],
                names=[id_column, "start", "length", "ids", "doc_tokens"],
            )

    schema = T.StructType(
        [
            T.StructField(id_column, docs.schema[id_column].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
        ]
    )
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(releasing(pieces), schema).withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def packed_pieces(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack the ``documents`` table into sequences of at most 2,048 tokens; token ids appear as their checksum."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
