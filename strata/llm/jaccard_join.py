"""Similarity join on word shingles with several global token orders.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least a threshold. Linked sets differ in few tokens, so under
any fixed order of all tokens the first part of one set must share tokens with
the first part of the other. The join asks for this under several orders, each
over what the one before left, and only then compares whole texts.

Copies are folded first: equal sets by a digest, and most near copies by
comparing each document with the first one that shares its least tokens. What
remains are links between different groups, and only those are searched for.
A group of any size thus costs about one comparison per member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.linked_groups import connected_groups
from strata.llm.text_batches import mix, ragged_ranges, releasing, slices, spelling_hashes, split_words, window_hashes
from strata.session import materialize, ship_package

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
ORDERS = 2
LEADERS = 16
#: Leaders that a document must share with the first holder to be compared early. It changes the work, not the result.
SHARED_LEADERS = 5
#: Counters of the token frequency table, four bytes each. Frequent tokens go last in every order.
COUNTERS = 1 << 20
COUNTER_SLICE = 1 << 14
#: Most ids that are broadcast to pick out texts; more ids are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Tokens of the documents of one group that are held in memory at once.
PART_TOKENS = 1_000_000
#: Text cut into shingles at once: its letters and shingles take many times its own memory while they are hashed.
TEXT_BYTES_AT_ONCE = 1 << 20


def lower_latin(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case and everything else unchanged."""
    import pyarrow.compute as pc

    return pc.ascii_lower(pc.fill_null(texts, ""))


def shingle_rows(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles, one text after another, and where each text's begin (one more entry than texts).

    A text with fewer words has its whole sequence as one shingle.
    """
    bounds, codes, vocabulary = split_words(lower_latin(texts))
    hashes = spelling_hashes(vocabulary)[codes] if len(codes) else np.zeros(0, np.uint64)
    windows = window_hashes(hashes, words)
    length = np.diff(bounds)
    places = np.concatenate([[0], np.cumsum(np.where(length >= words, length - words + 1, np.minimum(length, 1)))])
    tokens = np.empty(places[-1], np.uint64)
    for start, end, at, to in zip(*(x.tolist() for x in (bounds[:-1], bounds[1:], places[:-1], places[1:])), strict=True):
        if end - start >= words:
            own = tokens[at:to]
            own[:] = windows[start : start + to - at]
            own.sort()
        elif end > start:
            tokens[at] = window_hashes(hashes[start:end], end - start)[0]
    new = np.ones(len(tokens), bool)
    new[1:] = tokens[1:] != tokens[:-1]
    new[places[:-1][length > 0]] = True
    return tokens[new], np.concatenate([[0], np.cumsum(new)])[places]


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text has its whole sequence as one."""
    tokens, bounds = shingle_rows(texts, words)
    return [tokens[start:end] for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def shared_tokens(size: int | Column) -> float | Column:
    """How many tokens linked sets share in their first parts, by the smaller set's size: 1, and 1 more for every 50."""
    return 1 + (size - size % 50) / 50


def prefix_length(size: int) -> int:
    """How many first tokens of a set are searched: those it may lose, and those that must be shared."""
    return size - -(-THRESHOLD_PERCENT * size // 100) + int(shared_tokens(size))


def describe_sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Per document ``id``: its set's ``size``, a 128-bit digest of the set, and its least tokens under several hashes.

    The same pass over the texts counts how often tokens occur, in ``COUNTERS``
    hash buckets: a table of fixed size, summed by the executors.
    """
    factors = mix(np.arange(1, LEADERS + 1, dtype=np.uint64)) | np.uint64(1)
    schema = "id long, size long, first long, second long, leaders array<long>, part long, counts binary"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches, limit=TEXT_BYTES_AT_ONCE):
            tokens, bounds = shingle_rows(batch.column("text"))
            table += np.bincount((tokens >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
            size = np.diff(bounds)
            filled = np.flatnonzero(size)
            starts = bounds[:-1][filled]
            digests = np.zeros((2, len(size)), np.uint64)
            least = np.zeros((len(filled), LEADERS), np.uint64)
            if len(filled):
                digests[0, filled] = np.add.reduceat(mix(tokens), starts)
                digests[1, filled] = np.add.reduceat(mix(tokens ^ factors[0]), starts)
                for order, factor in enumerate(factors):
                    least[:, order] = np.minimum.reduceat(tokens * factor, starts) >> np.uint64(1)
            offsets = np.concatenate([[0], np.cumsum((size > 0) * LEADERS)]).astype(np.int32)
            leaders = pa.ListArray.from_arrays(pa.array(offsets), pa.array(least.ravel().view(np.int64)))
            described = [batch.column("id"), pa.array(size, pa.int64()), *(pa.array(d.view(np.int64)) for d in digests), leaders]
            yield pa.RecordBatch.from_arrays([*described, pa.nulls(len(size), pa.int64()), pa.nulls(len(size), pa.binary())], names=columns)
        counted = parts({i: table[i * COUNTER_SLICE : (i + 1) * COUNTER_SLICE] for i in range(COUNTERS // COUNTER_SLICE)})
        for batch in counted if table.any() else ():
            empty = [pa.nulls(1, t) for t in (*[pa.int64()] * 4, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*empty, *batch.columns], names=columns)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_py(), np.uint32).astype(np.int64)
        yield from parts(sums)

    def parts(tables: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for part, counts in tables.items():
            data = np.minimum(counts, 2**32 - 1).astype(np.uint32).tobytes()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "counts": pa.array([data], pa.binary())})

    columns = [c.split()[0] for c in schema.split(", ")]
    rows = materialize(docs.mapInArrow(releasing(run), schema), "sets")
    counted = rows.where("part is not null").select("part", "counts").repartition("part")
    frequencies = np.zeros(COUNTERS, np.uint32)
    for r in counted.mapInArrow(releasing(add), "part long, counts binary").collect():
        frequencies[r["part"] * COUNTER_SLICE : (r["part"] + 1) * COUNTER_SLICE] = np.frombuffer(r["counts"], np.uint32)
    return rows.where("part is null").drop("part", "counts"), frequencies


def pick_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join ``docs`` with ``wanted`` on ``id``. Few ids travel to the texts; many are met by a shuffle, which need not sort the texts."""
    small = wanted.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.join(wanted.hint("broadcast" if small else "shuffle_hash"), "id")


def confirm(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole texts reach the threshold."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = materialize(pick_texts(docs, ids), "texts")
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in slices(batches, "text_a", TEXT_BYTES_AT_ONCE):
            for batch in slices([whole], "text_b", TEXT_BYTES_AT_ONCE):
                linked = []
                coded = batch.column("text_b").dictionary_encode()
                others = shingle_sets(coded.dictionary)
                for one, code in zip(shingle_sets(batch.column("text_a")), coded.indices.to_pylist(), strict=True):
                    common = len(np.intersect1d(one, others[code], assume_unique=True))
                    linked.append(100 * common >= THRESHOLD_PERCENT * (len(one) + len(others[code]) - common) > 0)
                yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(releasing(run), "a long, b long")


def early_pairs(sets: DataFrame) -> DataFrame:
    """Each document with the first one that has the same least tokens, if it shares several of them."""
    held = sets.select("id", "size", F.posexplode("leaders").alias("order", "token"))
    first = held.groupBy("order", "token").agg(F.min(F.struct("id", "size")).alias("first"), F.count("*").alias("holders")).where("holders > 1")
    return (
        held.join(first, ["order", "token"])
        .where("id != first.id and 100 * least(size, first.size) >= 80 * greatest(size, first.size)")
        .groupBy(F.col("id").alias("a"), F.col("first.id").alias("b"))
        .count()
        .where(F.col("count") >= SHARED_LEADERS)
        .select("a", "b")
    )


def first_tokens(docs: DataFrame, frequencies: np.ndarray, order: int) -> DataFrame:
    """Rows ``token``, ``id``, ``group``: the first tokens of every set under one of the orders, rare tokens first.

    The lowest bit of a token names its order.
    """
    levels = docs.sparkSession.sparkContext.broadcast(np.log2(frequencies + 1.0).astype(np.uint8))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=TEXT_BYTES_AT_ONCE):
            tokens, bounds = shingle_rows(batch.column("text"))
            rare = levels.value[(tokens >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(57)
            ranks = (rare | mix(tokens + np.uint64(order)) >> np.uint64(7)) & ~np.uint64(1) | np.uint64(order)
            lists = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                length = prefix_length(end - start)
                own = ranks[start:end]
                lists.append((np.partition(own, length - 1)[:length] if length < len(own) else own).view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("id", "group")] + [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists)))],
                names=["id", "group", "tokens"],
            )

    rows = docs.select("id", "group", "text").mapInArrow(releasing(run), "id long, group long, tokens array<long>")
    return rows.select(F.explode("tokens").alias("token"), "id", "group")


def tokens_between_groups(tokens: DataFrame) -> DataFrame:
    """The rows of those tokens that several groups hold."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows of the last token wait for the next batch as long as all are of one group
        held: list[pa.RecordBatch] = []
        mixed = False
        for batch in batches:
            token, group = batch.column("token").to_numpy(), batch.column("group").to_numpy()
            starts = np.flatnonzero(np.diff(token, prepend=token[0] - 1))
            ends = np.append(starts[1:], len(token))
            several = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
            if held and held[0].column("token")[0].as_py() == token[0]:
                several[0] |= mixed or held[0].column("group")[0].as_py() != group[0]
                if several[0]:
                    yield from held
                    held = []
                if len(starts) == 1 and not several[0]:
                    held.append(batch)
                    continue
            elif mixed and held == [] and last == token[0]:
                several[0] = True
            keep = np.repeat(several, ends - starts)
            yield batch.filter(pa.array(keep))
            last, mixed = token[-1], bool(several[-1])
            held = [] if mixed else [batch.slice(int(starts[-1]))]

    dealt = tokens.repartition("token").sortWithinPartitions("token")
    return dealt.mapInArrow(releasing(run), "token long, id long, group long")


def with_room(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows ``token``, ``id``, ``size``, ``room`` for the tokens of one order: ``room`` is the largest set to which such a token may lead.

    Of two linked sets, one has first tokens that end no later than the other's.
    It shares only those of them that other groups hold too, and later tokens.
    If it must share some of them, then one that is not among its last ones: the
    more frequent a token, the less room it leaves. Texts that have little but a
    frequent passage in common are thus not compared through it.
    """
    held = shared.groupBy("id").agg(F.sort_array(F.collect_list("token")).alias("tokens")).join(sets.select("id", "size"), "id")
    first = F.least(F.col("size"), F.floor(F.col("size") * (100 - THRESHOLD_PERCENT) / 100) + shared_tokens(F.col("size")))
    rows = held.select("id", "size", (F.col("size") - first + F.size("tokens")).alias("most"), F.posexplode("tokens").alias("place", "token"))
    # linked sets share at least this part of the sum of their sizes
    part = THRESHOLD_PERCENT / (100 + THRESHOLD_PERCENT)
    return rows.select("token", "id", "size", ((F.col("most") - F.col("place")) / part - F.col("size") + 0.001).alias("room"))


def may_link(least: str, most_room: str) -> Column:
    """Whether a row of ``with_room`` or the sets it meets, of ``least`` size and ``most_room``, leave room for a link."""
    return (F.greatest(F.col(least), F.col("size") * THRESHOLD_PERCENT / 100) <= F.col("room")) | (F.col("size") <= F.col(most_room))


def searched_tokens(heads: DataFrame, texts: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """The rows of ``with_room`` under all orders, for documents that every order leaves room for a link."""
    found = []
    for order in range(ORDERS):
        tokens = first_tokens(pick_texts(texts, heads), frequencies, order)
        shared = materialize(tokens_between_groups(tokens).drop("group"), "shared")
        rows = materialize(with_room(shared, heads), "room")
        limits = rows.groupBy("token").agg(F.min("size").alias("least"), F.max("room").alias("most_room"))
        open_ids = rows.join(limits, "token").where(may_link("least", "most_room")).select("id").distinct()
        heads = materialize(heads.join(open_ids, "id", "left_semi"), "open")
        found.append(rows)
    return materialize(reduce(DataFrame.union, found).join(heads.select("id").distinct(), "id", "left_semi"), "searched")


def probes(searched: DataFrame, heads: DataFrame, largest_only: bool) -> DataFrame:
    """Rows ``id``, ``group``: documents to compare with another group, which is never a lighter one than their own.

    Under every order they must share a first token with the group that leaves
    room for a link. A linked document has at least the threshold's part of the
    other's size.
    """
    weights = heads.groupBy("group").agg(F.count("*").alias("weight"))
    rows = searched.join(heads.select("id", "group").distinct(), "id").join(weights, "group").withColumn("own", F.struct("weight", "group")).drop("weight", "group")
    limits = [F.min("size").alias("least"), F.max("size").alias("most"), F.max("room").alias("most_room")]
    held = rows.groupBy("token", F.col("own").alias("other")).agg(*limits)
    if largest_only:
        held = held.groupBy("token").agg(F.max(F.struct("other", "least", "most", "most_room")).alias("held")).select("token", "held.*")
    alike = (100 * F.col("most") >= THRESHOLD_PERCENT * F.col("size")) & (THRESHOLD_PERCENT * F.col("least") <= 100 * F.col("size"))
    met = rows.join(held, "token").where((F.col("own") < F.col("other")) & alike & may_link("least", "most_room"))
    orders = F.count_distinct(F.col("token").bitwiseAND(F.lit(1)))
    return met.groupBy("id", "other.group").agg(orders.alias("orders")).where(F.col("orders") == ORDERS).select("id", "group")


def confirm_groups(asked: DataFrame, heads: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from the asked documents to a member of the group that each is compared with.

    The members of a heavy group are dealt into parts of bounded size, and the
    documents that ask for it are sent to every part. Whole texts are compared.
    """
    weight = heads.groupBy("group").agg(F.ceil(F.sum("size") / PART_TOKENS).cast("int").alias("parts"))
    asked = materialize(asked.join(weight, "group"), "asked")
    members = heads.join(asked.select("group", "parts").distinct(), "group").select("id", "group", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(0).alias("asks"))
    sent = asked.select("id", "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("asks"))
    places = materialize(members.union(sent), "places")
    chosen = materialize(pick_texts(docs, places.select("id").distinct()), "texts")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, sets, index = None, [], [], None
        for batch in slices(batches, limit=TEXT_BYTES_AT_ONCE):
            found: list[tuple[int, int]] = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("group", "part", "asks", "id")), shingle_sets(batch.column("text")), strict=True)
            for group, part, asks, own, tokens in rows:
                if (group, part) != now:
                    now, ids, sets, index = (group, part), [], [], None
                if not asks:
                    ids.append(own)
                    sets.append(tokens)
                    continue
                if not sets:
                    continue
                if index is None:
                    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                    order = np.argsort(every, kind="stable")
                    index = every[order], owner[order], np.array([len(s) for s in sets])
                first, last = (np.searchsorted(index[0], tokens, side) for side in ("left", "right"))
                common = np.bincount(index[1][ragged_ranges(first, last - first)], minlength=len(sets))
                linked = np.flatnonzero((common > 0) & (100 * common >= THRESHOLD_PERCENT * (len(tokens) + index[2] - common)))
                if len(linked):
                    found.append((own, ids[linked[0]]))
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    dealt = places.join(chosen, "id").repartition("group", "part").sortWithinPartitions("group", "part", "asks")
    return dealt.select("group", "part", "asks", "id", "text").mapInArrow(releasing(run), "a long, b long")


def join_groups(heads: DataFrame, links: DataFrame) -> DataFrame:
    """``heads`` with the groups that all links together make."""
    groups = materialize(connected_groups(links), "groups")
    return materialize(heads.drop("group").join(groups, "id", "left").select("id", "size", F.coalesce("group", "id").alias("group")), "heads")


def links_between_groups(heads: DataFrame, early: DataFrame, texts: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Links that join groups of ``heads`` further; with the early ones they connect all that is linked.

    Documents are compared with the heaviest group they share tokens with
    first, which leaves few groups for the complete search that follows.
    """
    searched = searched_tokens(heads, texts, frequencies)
    links = early
    for largest_only in (True, False):
        found = confirm_groups(probes(searched, heads, largest_only), heads, texts)
        links = materialize(links.union(found), "links")
        heads = join_groups(heads, links) if largest_only else heads
    return links


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id column, ``n_shingles``, ``component_id``.

    ``component_id`` is the least id that links lead to, the row's own
    included. Ids are integers. Texts without words (NULL ones too) are linked
    with nothing. Rows that share an id count as one document that has the
    links of each; rows without an id are returned with a NULL component.
    Other columns are left out and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets, frequencies = describe_sets(texts)
    same = ["size", "first", "second"]
    classes = sets.where("size > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("class"), F.first("leaders").alias("leaders"))
    classes = materialize(classes, "classes")
    texts = texts.where("id is not null")
    folds = early_pairs(classes.select(F.col("class").alias("id"), "size", "leaders"))
    early = materialize(confirm(materialize(folds, "pairs"), texts), "links")
    heads = join_groups(classes.select(F.col("class").alias("id"), "size"), early)
    links = links_between_groups(heads, early, texts, frequencies)
    member = sets.join(classes.drop("leaders"), same, "left").select("id", "size", F.coalesce("class", "id").alias("class"))
    member = materialize(member, "members")
    repeated = member.groupBy("id").agg(F.min("class").alias("a"), F.max("class").alias("z")).where("a != z").select("id")
    shared_ids = member.join(repeated, "id").select(F.col("id").alias("a"), F.col("class").alias("b"))
    groups = connected_groups(links.union(shared_ids)).withColumnRenamed("id", "class")
    return member.join(groups, "class", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("group", "class")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar texts in the ``documents`` table, by links of at least 80 percent of their shingles."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
