"""Language identification with segmentation-marginalised unigrams.

A fixed public vocabulary cuts words into pieces in many ways. Each language
has its own piece probabilities; the probability of a word is the sum over all
its segmentations, found by the forward algorithm. Piece probabilities are
learned by expectation maximisation over the same lattice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text_batches import slices, spell, split_words, substrings
from strata.session import ship_package

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN = "und"
#: Most training documents of each language.
TRAINING_DOCUMENTS = 200
ROUNDS = 4
#: Runs of characters beyond this length are scored in stretches, which keeps products within floating point range.
STRETCH = 40
LEAST = 1e-7


@dataclass
class PieceTable:
    """Hashes of the vocabulary's pieces, sorted; a piece's number is its place. One more number stands for unknown characters."""

    hashes: np.ndarray
    longest: int

    @staticmethod
    def of(pieces: list[str]) -> PieceTable:
        longest = max(map(len, pieces))
        chars, bounds = spell(pieces)
        found = [h[np.isin(s, bounds[:-1][np.diff(bounds) == n])] for n, s, h in substrings(chars, bounds, longest)]
        return PieceTable(np.unique(np.concatenate(found)), longest)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers, or -1."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place, -1)


class Lattice:
    """All segmentations of some words: pieces as edges between character places, in the order of their ends."""

    def __init__(self, words: list[str], table: PieceTable):
        chars, self.bounds = spell([WORD_START + w for w in words])
        # one place before each character and one after each word
        node = np.arange(len(chars)) + np.repeat(np.arange(len(words)), np.diff(self.bounds))
        starts, ends, pieces = [], [], []
        for length, start, hashes in substrings(chars, self.bounds, table.longest):
            number = table.number(hashes)
            if length == 1:
                number = np.where(number < 0, len(table.hashes), number)
            real = number >= 0
            starts.append(node[start[real]])
            ends.append(node[start[real]] + length)
            pieces.append(number[real])
        start, end, piece = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, ends, pieces))
        self.first = self.bounds[:-1] + np.arange(len(words))
        self.last = self.bounds[1:] + np.arange(len(words))
        self.nodes = len(chars) + len(words)
        depth = np.zeros(self.nodes, np.int64)
        depth[:] = np.arange(self.nodes) - np.repeat(self.first, np.diff(self.bounds) + 1)
        order = np.lexsort((end, depth[end]))
        self.start, self.end, self.piece = start[order], end[order], piece[order]
        self.steps = np.searchsorted(depth[self.end], np.arange(1, int(depth.max(initial=0)) + 2))
        back = np.lexsort((self.start, -depth[self.start]))
        self.back = back
        self.back_steps = np.searchsorted(-depth[self.start][back], np.arange(-int(depth.max(initial=0)), 2))

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Probability of reaching each place, per column of ``chance`` (pieces by languages)."""
        reach = np.zeros((self.nodes, chance.shape[1]))
        reach[self.first] = 1
        for a, b in zip(self.steps[:-1], self.steps[1:], strict=True):
            _sum_into(reach, self.end[a:b], reach[self.start[a:b]] * chance[self.piece[a:b]])
        return reach

    def backward(self, chance: np.ndarray) -> np.ndarray:
        """Probability of ending the word from each place."""
        reach = np.zeros((self.nodes, chance.shape[1]))
        reach[self.last] = 1
        for a, b in zip(self.back_steps[:-1], self.back_steps[1:], strict=True):
            own = self.back[a:b]
            _sum_into(reach, self.start[own], reach[self.end[own]] * chance[self.piece[own]])
        return reach


def _sum_into(table: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
    """Add values to the table's rows; equal places are neighbours."""
    if len(places):
        heads = np.flatnonzero(np.diff(places, prepend=-1))
        table[places[heads]] += np.add.reduceat(values, heads, axis=0)


def stretches(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words in lower case, long ones in stretches, and how many stretches each has."""
    cut = [[w[i : i + STRETCH] for i in range(0, len(w), STRETCH)] or [""] for w in (x.lower() for x in words)]
    return [s for own in cut for s in own], np.fromiter(map(len, cut), np.int64, len(cut))


@dataclass
class LanguageModel:
    languages: list[str]
    table: PieceTable
    chance: np.ndarray

    def word_scores(self, words: list[str], chunk: int = 30_000) -> np.ndarray:
        """Logarithm of each word's probability in each language. Lattices of ``chunk`` words are held at once."""
        parts = [self._scores(words[i : i + chunk]) for i in range(0, len(words), chunk)]
        return np.concatenate([np.zeros((0, len(self.languages))), *parts])

    def _scores(self, words: list[str]) -> np.ndarray:
        own, count = stretches(words)
        lattice = Lattice(own, self.table)
        score = np.log(np.maximum(lattice.forward(self.chance)[lattice.last], 1e-300))
        return np.add.reduceat(score, np.cumsum(count) - count, axis=0)


def fit_languages(samples: dict[str, list[str]], pieces: list[str], rounds: int = ROUNDS) -> LanguageModel:
    """Piece probabilities of each language from its sample texts, by expectation maximisation."""
    table = PieceTable.of(pieces)
    languages = sorted(samples)
    columns = []
    for language in languages:
        bounds, codes, vocabulary = split_words(pa.array(samples[language], pa.string()))
        own, count = stretches(vocabulary.to_pylist())
        times = np.repeat(np.bincount(codes, minlength=len(vocabulary)), count).astype(float)
        lattice = Lattice(own, table)
        chance = np.full((len(table.hashes) + 1, 1), 1e-3)
        word = np.repeat(np.arange(len(own)), np.diff(lattice.bounds) + 1)
        for _ in range(rounds):
            ahead, after = lattice.forward(chance), lattice.backward(chance)
            whole = np.maximum(ahead[lattice.last, 0], 1e-300)
            use = ahead[lattice.start, 0] * chance[lattice.piece, 0] * after[lattice.end, 0] * (times / whole)[word[lattice.end]]
            total = np.bincount(lattice.piece, use, len(chance))
            chance = np.maximum((total + 0.01) / (total.sum() + 0.01 * len(total)), LEAST)[:, None]
        columns.append(chance)
    return LanguageModel(languages, table, np.concatenate(columns, axis=1) if columns else np.zeros((len(table.hashes) + 1, 0)))


def training_sample(docs: DataFrame, label: str, most: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``most`` rows of each label, chosen by a hash of the id. Only ids are ranked; their texts follow."""
    rank = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(id_column), id_column))
    chosen = docs.where(F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(id_column, label).withColumn("rank", rank)
    return docs.drop(label).join(F.broadcast(chosen.where(F.col("rank") <= most).drop("rank")), id_column)


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id column, ``lang_pred`` and ``score``, the language's probability given the text.

    Texts without a letter (NULL and empty ones too) are ``und`` with score 0,
    as is everything if the model knows no language. Repeated rows and rows
    without an id are scored like any other; other columns are left out.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in slices(batches):
            bounds, codes, vocabulary = split_words(batch.column("text"))
            scores = own.word_scores(vocabulary.to_pylist())
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            total = np.stack([np.bincount(owner, c[codes], batch.num_rows) for c in scores.T], axis=1) if own.languages else np.zeros((batch.num_rows, 0))
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False) & bool(own.languages)
            best = np.where(letters, total.argmax(axis=1) if own.languages else 0, len(own.languages))
            chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1) if own.languages else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names[best], pa.string()), pa.array(np.where(letters, chance, 0.0))], names=["id", "lang_pred", "score"]
            )

    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def read_pieces(path: str) -> list[str]:
    """The ordinary pieces of a vocabulary file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def document_languages(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Predict the language of the ``documents`` table; a quarter of the documents is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    sample = training_sample(docs.where(~held_out).select("doc_id", "text", "lang"), "lang", TRAINING_DOCUMENTS).select("lang", "text").toPandas()
    pieces = read_pieces(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    model = fit_languages({k: own.tolist() for k, own in sample.groupby("lang")["text"]}, pieces)
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
