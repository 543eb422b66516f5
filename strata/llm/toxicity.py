"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters the network with what its characters and the word itself say:
the log-odds of its character groups and of the whole word between toxic and
clean training documents. The network reads overlapping windows of words in
both directions, pools them by attention and is trained in NumPy. A document
scores as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.language_id import training_sample
from strata.llm.text_batches import release_memory, slices, spell, split_words, substrings, word_hashes
from strata.session import ship_package

#: Most training documents of each class.
TRAINING_DOCUMENTS = 1_000
WINDOW = 64
STRIDE = 48
HIDDEN = 8
SHORTEST_GROUP, LONGEST_GROUP = 3, 6
FILTER_SLOTS = 1 << 22
LEAST_HELD = 4
STEPS = 300
#: Most of the clean training documents that may count as toxic.
CLEAN_REJECTED = 0.002
BATCH = 256


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def character_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words' character groups, the word of each, and whether it opens the word."""
    chars, bounds = spell([f"<{w}>" for w in words])
    owner = np.repeat(np.arange(len(words)), np.diff(bounds))
    found = [(s, h) for n, s, h in substrings(chars, bounds, LONGEST_GROUP) if n >= SHORTEST_GROUP]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    start, groups = (np.concatenate(x) for x in zip(*found, strict=True))
    return groups, owner[start], start == bounds[owner[start]]


@dataclass
class Odds:
    """Log-odds of toxic against clean documents by hash; only hashes that speak for toxic ones are kept."""

    keys: np.ndarray
    values: np.ndarray
    slots: np.ndarray

    @staticmethod
    def of(held: Callable[[int], Iterator[np.ndarray]], sizes: np.ndarray) -> Odds:
        """``held`` gives the distinct hashes of each document of a class; ``sizes`` counts both classes.

        Two standard errors are taken off, so that rare hashes say nothing by
        chance. Hashes of few toxic documents would say nothing and are left out first.
        """
        keys, toxic = np.unique(np.concatenate([np.zeros(0, np.uint64), *held(1)]), return_counts=True)
        keys, toxic = keys[toxic >= LEAST_HELD], toxic[toxic >= LEAST_HELD]
        clean = np.zeros(len(keys))
        for own in held(0) if len(keys) else ():
            place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            clean[place[keys[place] == own]] += 1
        b, c = toxic + 0.5, clean + 0.5
        odds = np.log(b / (sizes[1] + 1)) - np.log(c / (sizes[0] + 1)) - 2 * np.sqrt(1 / b + 1 / c)
        keys, odds = keys[odds > 0], odds[odds > 0]
        slots = np.zeros(FILTER_SLOTS, bool)
        slots[keys >> np.uint64(42)] = True
        return Odds(keys, odds.astype(np.float32), slots)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), np.float32)
        likely = np.flatnonzero(self.slots[hashes >> np.uint64(42)])
        if len(likely) and len(self.keys):
            place = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
            found[likely] = np.where(self.keys[place] == hashes[likely], self.values[place], 0)
        return found


@dataclass
class Evidence:
    """What character groups and whole words say about a text."""

    groups: Odds
    words: Odds

    @staticmethod
    def of(texts: pa.Array, toxic: np.ndarray) -> Evidence:
        def vocabularies(label: int) -> Iterator[pa.Array]:
            for i in np.flatnonzero(toxic == label):
                yield split_words(texts.slice(int(i), 1))[2]

        sizes = np.bincount(toxic, minlength=2)
        groups = Odds.of(lambda y: (np.unique(character_groups([w.lower() for w in v.to_pylist()])[0]) for v in vocabularies(y)), sizes)
        return Evidence(groups, Odds.of(lambda y: (word_hashes(v, 1) for v in vocabularies(y)), sizes))

    def inputs(self, vocabulary: pa.Array, chunk: int = 50_000) -> np.ndarray:
        """Four numbers for each word: its strongest opening, its mean character group, the whole word, and 1."""
        found = [np.zeros((0, 4), np.float32)]
        for i in range(0, len(vocabulary), chunk):
            part = vocabulary.slice(i, chunk)
            groups, owner, opens = character_groups([w.lower() for w in part.to_pylist()])
            weight = self.groups.look_up(groups)
            most = np.zeros(len(part), np.float32)
            np.maximum.at(most, owner[opens], weight[opens])
            mean = np.bincount(owner, weight, len(part)) / np.maximum(1, np.bincount(owner, minlength=len(part)))
            whole = self.words.look_up(word_hashes(part, 1))
            found.append(np.stack([most, 2 * mean, whole, np.ones(len(part))], axis=1).astype(np.float32))
        return np.concatenate(found)


def window_places(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and text of overlapping windows that cover every text; a text without words has none."""
    sizes = np.diff(bounds)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    at = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    start = bounds[text] + np.minimum(at, np.maximum(0, sizes[text] - WINDOW))
    return start, np.minimum(start + WINDOW, bounds[text + 1]), text


def window_inputs(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Inputs by place, window and feature; places after the end are 0."""
    place = start[None, :] + np.arange(WINDOW)[:, None]
    return words[np.minimum(place, len(words) - 1)] * (place < end)[:, :, None]


class Network:
    """The recurrent network. Arrays are ordered by place, window and feature."""

    def __init__(self, features: int = 4, hidden: int = HIDDEN, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = draw.normal(0, 0.3, (features, 3 * hidden)).astype(np.float32)
            self.weights[f"{way}_state"] = draw.normal(0, 0.3, (hidden, 3 * hidden)).astype(np.float32)
        self.weights["attend"] = draw.normal(0, 0.3, 2 * hidden).astype(np.float32)
        self.weights["out"] = draw.normal(0, 0.3, 2 * hidden).astype(np.float32)
        self.weights["bias"] = np.zeros(1, np.float32)

    def read(self, x: np.ndarray, way: str, kept: list | None = None) -> np.ndarray:
        """States after each place; padding leaves the state as it is. ``kept`` gets what training needs."""
        n = self.hidden
        given = x @ self.weights[f"{way}_in"]
        given[:, :, :n] += 30 * (1 - x[:, :, 3:])
        state, states = np.zeros((x.shape[1], n), np.float32), np.zeros((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            carried = state @ self.weights[f"{way}_state"]
            gates = sigmoid(given[t, :, : 2 * n] + carried[:, : 2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(given[t, :, 2 * n :] + reset * carried[:, 2 * n :])
            if kept is not None:
                kept.append((t, state, carried, keep, reset, new))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = np.where(real, states @ self.weights["attend"], np.float32(-1e9))
        share = np.exp(share - share.max(axis=0))
        share /= share.sum(axis=0)
        return share, np.einsum("tb,tbh->bh", share, states)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The logit of every window."""
        states = np.concatenate([self.read(x, "ahead"), self.read(x, "back")], axis=2)
        return self.pool(states, x[:, :, 3] > 0)[1] @ self.weights["out"] + self.weights["bias"]

    def slopes(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        n, kept = self.hidden, {"ahead": [], "back": []}
        states = np.concatenate([self.read(x, way, kept[way]) for way in kept], axis=2)
        share, pooled = self.pool(states, x[:, :, 3] > 0)
        error = (sigmoid(pooled @ self.weights["out"] + self.weights["bias"]) - labels).astype(np.float32) / len(labels)
        slopes = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        wanted = error[:, None] * self.weights["out"]
        pull = np.einsum("tbh,bh->tb", states, wanted)
        pull = share * (pull - (share * pull).sum(axis=0))
        slopes["attend"] = np.einsum("tb,tbh->h", pull, states)
        on_states = share[:, :, None] * wanted + pull[:, :, None] * self.weights["attend"]
        for k, way in enumerate(kept):
            onto, weight = np.zeros_like(on_states[0, :, :n]), self.weights[f"{way}_state"]
            slopes[f"{way}_in"], slopes[f"{way}_state"] = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(weight)
            for t, state, carried, keep, reset, new in reversed(kept[way]):
                onto = onto + on_states[t, :, k * n : (k + 1) * n]
                on_new = onto * (1 - keep) * (1 - new * new)
                on_keep = onto * (state - new) * keep * (1 - keep)
                on_reset = on_new * carried[:, 2 * n :] * reset * (1 - reset)
                on_carried = np.concatenate([on_keep, on_reset, on_new * reset], axis=1)
                slopes[f"{way}_in"] += x[t].T @ np.concatenate([on_keep, on_reset, on_new], axis=1)
                slopes[f"{way}_state"] += state.T @ on_carried
                onto = onto * keep + on_carried @ weight.T
        return slopes

    def train(self, x: np.ndarray, labels: np.ndarray, steps: int = STEPS, rate: float = 0.02, seed: int = 11) -> None:
        """Adam on random batches with as many windows of either class."""
        draw = np.random.default_rng(seed)
        sides = [np.flatnonzero(labels == y) for y in (0, 1)]
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            own = np.concatenate([draw.choice(side, BATCH // 2) for side in sides])
            for name, slope in self.slopes(x[:, own], labels[own]).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope * slope
                move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] = (self.weights[name] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)


@dataclass
class ToxicityModel:
    evidence: Evidence
    network: Network | None

    def score_texts(self, texts: pa.Array, chunk: int = 2_048) -> np.ndarray:
        """Score, 0 to 1, of every text: that of its most toxic window, or 0 without words."""
        scores = np.zeros(len(texts))
        bounds, codes, vocabulary = split_words(texts)
        if self.network is None or not len(codes):
            return scores
        words = self.evidence.inputs(vocabulary)[codes]
        start, end, text = window_places(bounds)
        for i in range(0, len(start), chunk):
            part = slice(i, i + chunk)
            np.maximum.at(scores, text[part], sigmoid(self.network.score(window_inputs(words, start[part], end[part])).astype(float)))
        return scores


def fit_toxicity(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Train on labelled texts.

    A label marks a whole text. Its window with the most evidence stands for
    it; clean texts add a second window. After a first training, the windows of
    clean texts that score highest join the examples. At last the bias is
    lowered until no more than ``CLEAN_REJECTED`` of the clean texts score above
    one half. Without examples of both classes the model scores everything 0.
    """
    table = pa.array(texts, pa.string())
    toxic = np.asarray(toxic, np.int64)
    evidence = Evidence.of(table, toxic)
    bounds, codes, vocabulary = split_words(table)
    if len(np.unique(toxic[np.diff(bounds) > 0])) < 2:
        return ToxicityModel(evidence, None)
    words = evidence.inputs(vocabulary)[codes]
    start, end, text = window_places(bounds)
    upto = np.concatenate([[0], np.cumsum(words[:, 1] * words[:, 0])])
    weight = upto[end] - upto[start]

    def strongest(weight: np.ndarray) -> np.ndarray:
        order = np.lexsort((-weight, text))
        return order[np.flatnonzero(np.diff(text[order], prepend=-1))]

    every = np.concatenate([strongest(weight), np.flatnonzero((toxic[text] == 0) & (start == bounds[text]))])
    network = Network()
    network.train(window_inputs(words, start[every], end[every]), toxic[text[every]])
    for steps in (STEPS // 2, 0):
        parts = [slice(i, i + 4_096) for i in range(0, len(start), 4_096)]
        found = np.concatenate([network.score(window_inputs(words, start[p], end[p])) for p in parts])
        clean = np.flatnonzero(toxic[text] == 0)
        if steps:
            every = np.concatenate([every, clean[np.argsort(-found[clean], kind="stable")[: len(every) // 4]]])
            network.train(window_inputs(words, start[every], end[every]), toxic[text[every]], steps=steps, rate=0.01)
    most = np.full(len(toxic), -np.inf)
    np.maximum.at(most, text, found)
    network.weights["bias"] -= np.float32(max(0, np.quantile(most[(toxic == 0) & np.isfinite(most)], 1 - CLEAN_REJECTED)))
    return ToxicityModel(evidence, network)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", name: str = "toxicity") -> DataFrame:
    """Every row and column of ``docs`` with the score added as ``name`` (an existing column of that name is replaced).

    NULL and empty texts score 0; all other texts are read whole.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # only the text goes to Python and only the score comes back
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = slices([pa.RecordBatch.from_arrays([batch], names=["text"])])
            yield pa.array(np.concatenate([np.zeros(0), *[shared.value.score_texts(p.column("text")) for p in parts]]))
        release_memory()

    return docs.select(*[F.col(c) for c in docs.columns if c != name], score(F.col(text_column)).alias(name))


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on at most ``most`` documents of either class; ``labels`` has ``doc_id`` and ``toxic``."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = training_sample(known.withColumn("text", F.lit("")), "toxic", most).select("doc_id", "toxic")
    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"])
    return fit_toxicity(sample["text"].tolist(), sample["toxic"].to_numpy(np.int64))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the ``documents`` table for toxicity; a fifth of the documents is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
