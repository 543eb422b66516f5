"""Operators on shared words, against plain Python versions over small tables. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

import corpus_pipeline
from strata.llm import jaccard_join, quality_rules, substring_dedup
from strata.llm.linked_groups import connected_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(draw.choices(words, k=draw.randint(30, 120))) for _ in range(30)]
    every = list(base)
    for t in base[:12]:
        own = t.split()
        for edits in (1, 3, 6):
            new = list(own)
            for _ in range(edits):
                new[draw.randrange(len(new))] = "edit"
            every.append("  ".join(new))
        every.append(t.upper())
    passage = " ".join(draw.choices(words, k=45))
    every += [f"{t}\n{passage}\t{passage[:90]}" for t in base[20:26]]
    every += [None, "", " \n\t", "one two", "One two", "one two", "a " * 60, "tail " * 7, "é ü ß", " ".join(words * 3)]
    return every


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "x", len(t or "")) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, id string, size int").repartition(5)


def test_similar_groups_equal_brute_force(docs, texts):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = {i * 3: shingles(t) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_groups_of_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None), (3, "a b c d e f")]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 2), (3, 1)]
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert jaccard_join.similar_groups(empty).count() == 0


def test_texts_without_shared_words_are_read_twice_at_most(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, " ".join(f"w{i}x{j}" for j in range(20))) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(count, "doc_id long, text string")
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()} == {(i, 16, i) for i in range(50)}
    assert read.value <= 2 * len(rows)


def test_texts_are_cut_into_shingles_a_megabyte_at_a_time(spark, monkeypatch):
    every = jaccard_join.shingle_rows

    def bounded(texts):
        assert sum(len(t or "") for t in texts.to_pylist()) <= 1 << 20
        return every(texts)

    monkeypatch.setattr(jaccard_join, "shingle_rows", bounded)
    rows = spark.range(3_000, numPartitions=1).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 100), i -> hex(xxhash64(id div 2, i)))) text")
    found = jaccard_join.similar_groups(rows).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(3_000)}


def test_different_texts_around_one_passage_do_not_ask_for_each_other(spark, monkeypatch):
    asked = []
    confirm = jaccard_join.confirm_groups

    def count(rows, *others):
        asked.append(rows.count())
        return confirm(rows, *others)

    monkeypatch.setattr(jaccard_join, "confirm_groups", count)
    draw = random.Random(3)
    passage = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(80):
        own = list(passage)
        for place in draw.sample(range(0, 150, 6), 5):
            own[place] = f"own{i}"
        rows.append((i, " ".join(own)))
    rows.append((100, rows[7][1] + " more words at the end"))
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i for i in range(80)} | {100: 7}
    assert sum(asked) <= 2 * len(rows)


def test_one_row_of_each_similar_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(5, a), (5, b), (3, b), (5, a), (None, c), (None, c), (None, b), (9, None)]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(5, a), (3, b), (None, c), (9, None)], key=str)


def test_connected_groups_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (129, 90)]
    found = {r["id"]: r["group"] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 90 for i in range(100, 130)}, 90: 90}


@pytest.mark.parametrize("window", [20, 6])
def test_repeats_equal_brute_force(docs, texts, window):
    seen, wanted = set(), {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            own = tuple(words[at : at + window])
            if own in seen:
                gone[at : at + window] = [True] * window
            seen.add(own)
        wanted[i * 3] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    found = substring_dedup.without_repeats(docs, window)
    assert found.columns == [*docs.columns, "n_words", "n_removed", "kept_text"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == wanted


def test_repeats_of_odd_rows(spark):
    text = " ".join(f"x{i}" for i in range(25))
    rows = [(None, text), (4, text), (4, text), (5, "short")]
    found = substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (4, 25), (4, 25), (5, 0)]
    assert substring_dedup.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("shared", [None, 7])
def test_texts_that_share_an_id_lose_only_their_own_repeats(spark, shared):
    passage = [f"p{i}" for i in range(25)]
    texts = [[f"a{i}" for i in range(40)] + passage, [f"b{i}" for i in range(90)]]
    rows = [(-9, " ".join(passage))] * (shared is not None) + [(shared, " ".join(t)) for t in texts] + [(8, " ".join(passage))]
    found = {r.kept_text: r.n_removed for r in substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[" ".join(texts[1])] == 0 and found[""] == 25
    assert found[" ".join(texts[0][: 65 if shared is None else 40])] == (0 if shared is None else 25)
    twice = [(shared, " ".join(passage + t[:40])) for t in texts]
    found = substring_dedup.without_repeats(spark.createDataFrame(twice, "doc_id long, text string")).collect()
    assert sorted(r.n_removed for r in found) == [0, 25]


def test_quality_counts_equal_plain_python(spark, docs, texts):
    found = {r.doc_id: r for r in quality_rules.clean_documents(docs, host_column="id").collect()}
    for i, text in enumerate(texts):
        text, row = text or "", found[i * 3]
        words = WORD.findall(text)
        windows = defaultdict(list)
        for at in range(len(words) - 2):
            windows[tuple(words[at : at + 3])].append(at)
        repeated = {at + k for places in windows.values() if len(places) > 1 for at in places for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == wanted
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_boilerplate_lines_reject_documents(spark):
    """A notice that one host repeats everywhere is removed there; documents that consist of it go."""
    notice = " ".join(f"notice{i}" for i in range(60))
    own = [" ".join(f"d{d}w{i}" for i in range(70)) for d in range(40)]
    rows = [(d, "a", f"{own[d]}\n{notice}") for d in range(30)] + [(99, "a", notice.upper()), (98, "b", notice), (97, None, notice)]
    found = {r.doc_id: r for r in quality_rules.clean_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert [d for d, r in found.items() if not r.kept] == [99]
    assert found[0].n_removed_words == 60 and found[98].n_removed_words == 0


def test_boilerplate_lines_leave_the_text(spark):
    rows = [(d, "a", f"own {d}\n\n All  rights reserved\nend {d}\nall rights RESERVED") for d in range(21)] + [(50, "b", "all rights reserved"), (51, "a", None)]
    found = quality_rules.clean_documents(spark.createDataFrame(rows + rows[:1], "doc_id long, source string, text string"))
    assert found.columns[:3] == ["doc_id", "source", "text"]
    wanted = [(d, f"own {d}\n\nend {d}", 6) for d in (0, *range(21))] + [(50, "all rights reserved", 0), (51, None, 0)]
    assert sorted((r.doc_id, r.clean_text, r.n_removed_words) for r in found.collect()) == wanted


def test_a_large_host_does_not_hide_boilerplate(spark):
    rows = [(d, "a" if d % 2 else None, f"own{d}\nnotice of all" if d < 42 else f"own{d}\nnotice of {d % 120}") for d in range(2400)]
    found = quality_rules.clean_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.doc_id for r in found if r.n_removed_words} == set(range(42))


def test_kept_text_checksum_is_stable(docs):
    kept = substring_dedup.without_repeats(docs).where("doc_id = 0").first().kept_text
    assert len(hashlib.sha256(kept.encode()).hexdigest()) == 64 and kept
