"""The manifest against a plain Python tree."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import merkle


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    tree = [nodes]
    while len(tree[-1]) > 1:
        tree.append([h("".join(tree[-1][i : i + 16])) for i in range(0, len(tree[-1]), 16)])
    return tree


def siblings(tree, at):
    for nodes in tree[:-1]:
        start = at - at % 16
        yield "".join(nodes[start:at]), "".join(nodes[at + 1 : start + 16])
        at //= 16


def plain_manifest(rows):
    """Rows of (id, source, lang, n_chars, text) to what the manifest holds for each id."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(r[1], []).append(r)
    trees = [levels([leaf_of(*r) for r in g]) for g in groups.values()]
    top = levels([t[-1][0] for t in trees])
    found = {}
    for g, (own, tree) in enumerate(zip(groups.values(), trees, strict=True)):
        for i, r in enumerate(own):
            path = [*siblings(tree, i), *siblings(top, g)]
            text = r[4]
            if text and zlib.crc32(str(r[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf_of(*r[:4], text)
            for before, after in path:
                folded = h(before + folded + after)
            proof = h("".join(a + b for a, b in path))
            found[r[0]] = (tree[0][i], tree[-1][0], top[-1][0], proof, folded, folded == top[-1][0])
    return found


def read(spark, folder, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, tree string, place int"
    table = [(i, text, lang, source, n, "x", 1) for i, source, lang, n, text in rows]
    spark.createDataFrame(table, schema).repartition(6).write.parquet(f"{folder}/documents.parquet")
    return merkle.document_manifest(spark, folder)


def test_trees_of_many_sizes_equal_plain_python(spark, tmp_path):
    """A tree of several blocks, single leaves, full and broken runs, and more than 16 groups."""
    sizes = {"large": 4100, None: 17, "": 16, "é": 2, "z": 257, **{f"s{i}": 1 for i in range(20)}}
    rows, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            i += 7
            rows.append((i * 31 % 1_000_003, source, None if i % 3 else "EN", i, None if i % 11 == 0 else "" if i % 13 == 0 else f"Text É {i}"))
    found = read(spark, str(tmp_path), rows)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    result = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert result == plain_manifest(rows)
    assert {v[-1] for v in result.values()} == {True, False}


@pytest.mark.parametrize("rows", [[], [(5, "a", "en", 1, "x")]], ids=["empty", "one"])
def test_small_tables(spark, tmp_path, rows):
    assert {r[0]: tuple(r)[1:] for r in read(spark, str(tmp_path), rows).collect()} == plain_manifest(rows)


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b"), (3, "c")], "id int, text string")
    found = merkle.manifest(rows, F.lit(None), F.col("id"), merkle.row_digest(F.col("id"), F.col("text"))).collect()
    assert len(found) == 5 and all(r.verified for r in found) and {r.root for r in found} == {r.subroot for r in found}
    ordered = [leaf_of(None, "a")] * 2 + sorted([leaf_of(3, "b")] * 2 + [leaf_of(3, "c")])
    assert found[0].root == h("".join(ordered))
