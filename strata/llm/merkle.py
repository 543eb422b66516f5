"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every group of rows is a tree with up to 16 children a node, and the groups'
roots are the leaves of one more tree. Trees are computed by time-forward
processing: nodes are numbered so that parents follow their children, and each
node sends its digest to its parent through a priority queue ordered by node
number. Between tasks that queue is Spark's sorted shuffle, which spills to
disk; within a task, which works through one block of 4,096 neighbouring nodes
at a time, it is a small heap. A sweep in the opposite order then sends every
node the siblings that lead from it to the root.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.session import materialize, ship_package

FAN = 16
BLOCK_LEVELS = 3
BLOCK = FAN**BLOCK_LEVELS
ROWS_OUT = 10_000

#: A node as sent to its parent; ``nodes`` is the number of nodes of its level in its tree.
NODE = "tree binary, place long, nodes long, digest string"
#: What a block of nodes is told from above: the root of its tree and the path that leads on from the block's top.
MESSAGE = "tree binary, place long, root string, path array<struct<before:string,after:string>>"
#: The siblings before and after a node, joined, for each level from the node up.
Path = tuple[tuple[str, str], ...]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(nodes: int) -> int:
    """Levels above ``nodes`` neighbours until one node is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def merge_block(digests: list[str], levels: int) -> list[list[str]]:
    """Digests of every level above a block's lowest nodes, which come first.

    Nodes are numbered level by level, so a parent's number exceeds its
    children's. Taking messages from the queue in order completes each node
    before its parent is due.
    """
    tree = [list(digests)] + [[] for _ in range(levels)]
    queue = [((1, i // FAN), i, d) for i, d in enumerate(digests)] if levels else []
    while queue:
        (level, node), _, first = heapq.heappop(queue)
        parts = [first]
        while queue and queue[0][0] == (level, node):
            parts.append(heapq.heappop(queue)[2])
        own = digest("".join(parts))
        tree[level].append(own)
        if level < levels:
            heapq.heappush(queue, ((level + 1, node // FAN), node, own))
    return tree


def block_paths(tree: list[list[str]], above: Path) -> list[Path]:
    """The path of each lowest node: its siblings in the block from below, then ``above``, the path of the block's top."""
    paths = [above]
    for nodes in reversed(tree[:-1]):
        lower = []
        for i in range(len(nodes)):
            start = i - i % FAN
            lower.append((("".join(nodes[start:i]), "".join(nodes[i + 1 : start + FAN])), *paths[i // FAN]))
        paths = lower
    return paths


def follow(leaf: str, path: Path) -> str:
    """The root that a leaf's digest and its path lead to."""
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


def block_levels(nodes: int) -> int:
    """Levels that one sweep adds to a tree of ``nodes``."""
    return min(BLOCK_LEVELS, levels_of(nodes))


def by_block(queue: DataFrame, schema: StructType, visit: Callable[[list[dict]], Iterable[dict]]) -> DataFrame:
    """Visit the nodes block by block, in order of tree and place; ``visit`` gets a block's rows and yields new ones.

    Whole blocks are dealt to tasks, so a large tree spreads over many. The
    sort within each task spills to disk.
    """
    ship_package(queue.sparkSession)
    block = F.floor(F.col("place") / BLOCK)
    order = [F.col("path").isNull()] if "path" in queue.columns else []

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and (row["tree"], row["place"] // BLOCK) != (held[0]["tree"], held[0]["place"] // BLOCK):
                    yield held
                    held = []
                held.append(row)
        if held:
            yield held

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types, found = to_arrow_schema(schema), []
        for rows in blocks(batches):
            for row in visit(rows):
                found.append(row)
                if len(found) == ROWS_OUT:
                    yield pa.RecordBatch.from_pylist(found, types)
                    found = []
        yield pa.RecordBatch.from_pylist(found, types)

    return queue.repartition("tree", block).sortWithinPartitions("tree", "place", *order).mapInArrow(run, schema)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, a row's place in its ``tree`` in the given order, from 0, and ``nodes``, the tree's size.

    Rows are range-partitioned by tree and order, so a large tree spreads over
    many tasks. Each task numbers its rows, and the totals of the tasks before
    it, one row for each tree that a task holds, move the numbers up.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    spots = materialize(dealt.withColumn("spot", F.monotonically_increasing_id()), "ordered").withColumn("task", F.shiftright("spot", 33))
    shares = spots.groupBy("tree", "task").agg(F.min("spot").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    moved = shares.select("tree", "task", (earlier - F.col("first")).alias("move"), F.sum("rows").over(tree).alias("nodes"))
    placed = spots.join(moved, ["tree", "task"]).withColumn("place", F.col("spot") + F.col("move"))
    return materialize(placed.drop("spot", "task", "move"), "leaves")


def sweep_up(leaves: DataFrame) -> list[DataFrame]:
    """Merge numbered leaves (``NODE`` and further columns) up to the roots.

    Each sweep makes one node of 4,096. Returns the node tables, leaves first;
    the last one holds each tree's root.
    """

    def visit(rows: list[dict]) -> Iterator[dict]:
        first = rows[0]
        top = merge_block([r["digest"] for r in rows], block_levels(first["nodes"]))[-1][0]
        yield {"tree": first["tree"], "place": first["place"] // BLOCK, "nodes": -(-first["nodes"] // BLOCK), "digest": top}

    tables = [leaves]
    while (tables[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        nodes = tables[-1].select("tree", "place", "nodes", "digest")
        tables.append(materialize(by_block(nodes, StructType.fromDDL(NODE), visit), "nodes"))
    return tables


def sweep_down(tables: list[DataFrame], above: DataFrame, finish: Callable[[dict, str, Path], dict], schema: StructType) -> DataFrame:
    """Tell every leaf its tree's root and the path that leads there; returns ``finish(leaf, root, path)`` for each.

    ``tables`` are those of ``sweep_up``, and ``above`` holds the ``MESSAGE`` to each tree.
    """

    def visit(rows: list[dict], last: bool) -> Iterator[dict]:
        told, nodes = rows[0], rows[1:]
        above = tuple((p["before"], p["after"]) for p in told["path"])
        tree = merge_block([r["digest"] for r in nodes], block_levels(nodes[0]["nodes"]))
        for node, path in zip(nodes, block_paths(tree, above), strict=True):
            yield finish(node, told["root"], path) if last else message(node["tree"], node["place"] * BLOCK, told["root"], path)

    messages = above
    for i, nodes in reversed(list(enumerate(tables[:-1] or tables))):
        queue = nodes.unionByName(messages, allowMissingColumns=True)
        messages = by_block(queue, StructType.fromDDL(MESSAGE) if i else schema, lambda rows, last=not i: visit(rows, last))
    return messages


def message(tree: bytes, place: int, root: str, path: Path) -> dict:
    return {"tree": tree, "place": place, "root": root, "path": [{"before": a, "after": b} for a, b in path]}


def written(value: Column) -> Column:
    """A value with its length in UTF-8 bytes before it; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values."""
    return F.sha2(F.concat(*[written(c) for c in columns]), 256)


def manifest(rows: DataFrame, group: Column, key: Column, leaf: Column, received: Column | None = None) -> DataFrame:
    """One row for each input row: its place in the dataset's Merkle tree, and whether the received copy still fits it.

    ``leaf`` is the digest of a row and ``received`` that of the copy to verify
    (``leaf`` unless given). Returns ``key``, ``leaf``, ``subroot`` (root of
    the row's group), ``root`` (of the dataset), ``proof_sha256`` (digest of
    all siblings from the leaf to the root), ``folded_root`` (where the
    received copy and those siblings lead) and ``verified``.

    Rows of a group are ordered by key, NULL first, and rows that share a key
    by digest; equal rows are leaves of their own. Groups are ordered by the
    bytes of their name, NULL first. An empty table gives an empty manifest.
    """
    spark = rows.sparkSession
    # a mark before each name keeps the NULL group apart from the empty name, and first
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).cast("binary")
    leaves = rows.select(tree.alias("tree"), key.alias("key"), leaf.alias("digest"), (leaf if received is None else received).alias("received"))
    lower = sweep_up(numbered(leaves, "key", "digest"))
    upper = sweep_up(numbered(lower[-1].select(F.lit(b"").alias("tree"), F.col("tree").alias("group"), "digest"), "group"))
    top = upper[-1].first()
    root = top["digest"] if top else ""

    def tell(group: dict, _: str, path: Path) -> dict:
        return message(group["group"], 0, group["digest"], path)

    def verify(row: dict, subroot: str, path: Path) -> dict:
        folded = follow(row["received"], path)
        proof = digest("".join(side for level in path for side in level))
        return {
            "key": row["key"],
            "leaf": row["digest"],
            "subroot": subroot,
            "root": root,
            "proof_sha256": proof,
            "folded_root": folded,
            "verified": folded == root,
        }

    start = spark.createDataFrame([message(b"", 0, root, ())] if top else [], MESSAGE)
    to_groups = materialize(sweep_down(upper, start, tell, StructType.fromDDL(MESSAGE)), "messages")
    texts = ("leaf", "subroot", "root", "proof_sha256", "folded_root")
    schema = StructType([leaves.schema["key"]])
    for name in texts:
        schema = schema.add(name, "string")
    return sweep_down(lower, to_groups, verify, schema.add("verified", "boolean"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of the ``documents`` table by source, and a drill of its use.

    In a fixed fifth of the documents, those whose id's checksum is a multiple
    of five, the received text has lost its capital letters. ``verified`` shows
    which documents the manifest finds changed.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text, names = F.col("text"), ("doc_id", "source", "lang", "n_chars")
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    received = F.when(damaged, lowered).otherwise(text)
    before, after = (row_digest(*map(F.col, names), t) for t in (text, received))
    found = manifest(docs, F.col("source"), F.col("doc_id"), before, F.when(damaged, after).otherwise(before))
    return found.withColumnRenamed("key", "doc_id")
