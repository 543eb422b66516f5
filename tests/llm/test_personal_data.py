"""Personal data in open and in disguised form. All names, addresses and numbers are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from strata.llm import personal_data
from strata.llm.personal_data import KINDS, identifiers, open_identifiers

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def holds(kind, text):
    numbers = [int(c) for c in text if c in "0123456789"]
    luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(numbers))) % 10 == 0
    return (True, kind != 1 or all(int(p) < 256 for p in text.split(".")), 13 <= len(numbers) <= 19 and luhn, 9 <= len(numbers) <= 15)[kind]


def test_open_identifiers_equal_plain_patterns():
    draw = random.Random(4)
    pieces = "a b.c @ @x.yz . 1 23 255 256 0 4111111111111111 - + ( ) 1.2.3.4 é % a@b.co one at dot [ ] x@y".split() + [" ", "\n", "+1 555 123 4567"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 14)))
        wanted = [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if holds(k, m[0])]
        assert open_identifiers(text) == wanted, text
        for _, start, end, _ in identifiers(text):
            assert 0 <= start < end <= len(text)


@pytest.mark.parametrize(
    ("kind", "hidden"),
    [
        ("email", "j.doe7 at mail8.example.com"),
        ("email", "jane at example dot com"),
        ("email", "Jane (AT) example [dot] com"),
        ("email", "jane[at]mail3[.]example[.]com"),
        ("email", "user@exаmple.com"),
        ("email", "ＪＯＥ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "ja​ne@exa​mple.com"),
        ("email", "jane&#64;example&#46;com"),
        ("phone", "plus one nine eight eight five five five two four eight five"),
        ("phone", "+1 (988) five five five 2485"),
        ("card", "four one one one one one one one one one one one one one one one"),
        ("card", "4111-one one one one-1111-1111"),
        ("card", "٤١١١١١١١١١١١١١١١"),
        ("ip", "192 dot 168 dot zero dot one"),
        ("ip", "192[.]168[.]0[.]1"),
    ],
)
@pytest.mark.parametrize("around", ["{}", "see {} now", "ünd ({})\nthen", "écrire: {}; a@b.example"])
def test_disguises_are_found_where_they_lie(kind, hidden, around):
    text = around.format(hidden)
    assert (KINDS.index(kind), text.index(hidden), text.index(hidden) + len(hidden), True) in identifiers(text)


@pytest.mark.parametrize(
    "text",
    ["look at example.com for more", "meet at noon. one of the two", "version 2.5 at 3.1", "one two three four five six seven eight nine one two three four", "a polka dot dress", "", " "],
)
def test_ordinary_texts_hold_nothing(text):
    assert identifiers(text) == []


@pytest.mark.parametrize("piece", ["a", "1", "1.", "a@", "+1 (", "one ", " at a", "( ", " ", "a-"])
def test_long_monotonous_texts_take_linear_time(piece):
    text = piece * 200_000 + " jane at example dot com"
    assert (0, len(text) - 23, len(text), True) in identifiers(text)


def test_table_of_odd_rows(spark):
    rows = [(1, "a@b.example", "x"), (1, "a@b.example", "x"), (None, None, None), (2, "", "y"), (3, "host 1.2.3.4, jane at c dot example", "z")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string, spans string"))
    assert found.columns == ["doc_id", "text", "spans"]
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in found.collect()) == [
        (0, []),
        (1, [(0, 0, 11, False)]),
        (1, [(0, 0, 11, False)]),
        (2, []),
        (3, [(0, 14, 35, True), (1, 5, 12, False)]),
    ]
    assert personal_data.find_personal_data(spark.createDataFrame([], "text string")).count() == 0


def test_documents_in_digest_form(spark, tmp_path):
    spark.createDataFrame([(7, "1.2.3.4 and 5.6.7.8, x@y.example; jane at c dot example"), (8, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = sorted(personal_data.personal_data_spans(spark, str(tmp_path)).collect())
    assert tuple(first)[:5] == (7, 1, 2, 0, 0) and tuple(second)[:5] == (8, 0, 0, 0, 0)
    assert first.base_sha256 == sha256(b"email:21:32,ip:0:7,ip:12:19").hexdigest()
    assert first.spans == "email:21:32,email:34:55,ip:0:7,ip:12:19" and second.spans == ""
