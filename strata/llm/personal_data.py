"""Personal data in texts, disguised or not: e-mail and IP addresses, payment cards and phone numbers.

Plain patterns find what is written openly. Disguises are undone by a chain of
transducers: lookalike characters become the ASCII ones they stand for,
spelled digits become digits, and written-out signs (``at``, ``[dot]``) become
signs. Each transducer notes which piece of its input every piece of its output
stands for, so what is found in the last text is reported where it lies in the
original one.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

# ---------------------------------------------------------------- open identifiers

MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# the look back follows the first digit, because a search for a digit is much faster than one for a place
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Numbers as they are usually grouped, also next to other numbers.
WHOLE_CARD = re.compile(
    r"[0-9](?<![0-9][0-9])(?:[0-9]{12,18}|[0-9]{3}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{3}([\x20-])[0-9]{6}\2[0-9]{5})(?![0-9])"
)
WHOLE_PHONE = re.compile(r"\+[0-9](?:[\x20().-]{0,2}[0-9]){8,14}(?![0-9])")


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @ so that long texts without one cost nothing."""
    done = 0
    for host in MAIL_HOST.finditer(text):
        start = host.start()
        while start > done and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < host.start():
            done = host.end()
            yield start, done


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def is_card(text: str) -> bool:
    """13 to 19 digits whose Luhn checksum holds."""
    number = digits(text)
    if not 13 <= len(number) <= 19:
        return False
    doubled = (sum(divmod(2 * int(c), 10)) for c in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= len(digits(text)) <= 15


def matches(pattern: re.Pattern, text: str, test: Callable[[str], bool]) -> Iterator[Span]:
    return (m.span() for m in pattern.finditer(text) if test(m[0]))


def open_identifiers(text: str) -> list[tuple[int, int, int]]:
    """``kind``, ``start``, ``end`` of what is written openly: leftmost matches of each kind that don't overlap."""
    found = (emails(text), matches(IP, text, is_ip), matches(CARD, text, is_card), matches(PHONE, text, is_phone))
    return [(kind, *span) for kind, spans in enumerate(found) for span in spans]


# ---------------------------------------------------------------- transducers

#: Cyrillic, Greek and Armenian letters, dashes and spaces, and the ASCII characters they look like.
LOOKALIKES = (
    "АВЕЅІЈКМНОРСТУХаеѕіјорсухһԁɡ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανιρυκ" "օսո" "‐‑‒–—−" "    ",
    "ABESIJKMHOPCTYXaesijopcyxhdg" "ABEZHIKMNOPTYXoavipuk" "oun" "------" "    ",
)
INVISIBLE = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"


def lookalike_table() -> dict[int, str]:
    """The letters above, the compatibility forms of ASCII characters (full width, styled) and the digits of all scripts."""
    table = dict(zip(map(ord, LOOKALIKES[0]), LOOKALIKES[1], strict=True))
    for code in (*range(0xA0, 0x3000), *range(0xA000, 0xAC00), *range(0xFE00, 0xFFF0), *range(0x1D400, 0x1D800)):
        plain = unicodedata.normalize("NFKC", chr(code))
        if chr(code).isdecimal():
            plain = str(unicodedata.decimal(chr(code)))
        if len(plain) == 1 and "!" <= plain <= "~":
            table.setdefault(code, plain)
    return table


TO_ASCII = lookalike_table()

DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_OF = {word: str(i) for line in DIGIT_WORDS for i, word in enumerate(line.split())}


def whole(word: str) -> str:
    """Pattern of a word that starts no later than its first letter; patterns that begin with a letter are found fastest."""
    return rf"{word[0]}(?<!\w{word[0]}){word[1:]}"


WORD = "(?:" + "|".join(whole(w) for w in sorted(DIGIT_OF, key=len, reverse=True)) + r")\b"
SPELLED = re.compile(rf"{WORD}(?:(?:-|,?\x20){WORD})*+")
#: Written-out signs in lower-case text, without the spaces before them.
DOT = r"[\[({<]\x20*+(?:dot|punkt|point|punto|\.)\x20*+[\])}>]\x20*+|\x20dot\x20++|&(?:#0*46|#x0*2e|period);"
SIGN = re.compile(
    rf"(?P<dot>{DOT})|(?P<at>[\[({{<]\x20*+(?:at|@|arroba)\x20*+[\])}}>]\x20*+|&(?:#0*64|#x0*40|commat);|%40)|(?P<plus>{whole('plus')}\x20++(?=[0-9]))"
)
#: A bare "at" or a spaced @, before a host name with a written-out dot or with plain ones.
BARE_AT = re.compile(rf"\x20(?:at|@)\x20++(?=[a-z0-9-]++(?:(?P<told>\x20?(?:{DOT}))|\.)[a-z0-9-]*[a-z])")
NAME_LENGTH = 64


class Rewritten:
    """A text after some pieces of it were replaced, with the way back to the places before."""

    def __init__(self, before: str, edits: Iterable[tuple[int, int, str]]):
        pieces, done, length = [], 0, 0
        self.at, self.source = [], []
        for start, end, new in edits:
            for piece, first, last in ((before[done:start], done, None), (new, start, end)):
                self.at.append(length)
                self.source.append((first, last))
                pieces.append(piece)
                length += len(piece)
            done = end
        self.at.append(length)
        self.source.append((done, None))
        self.text = "".join([*pieces, before[done:]])

    def before(self, start: int, end: int) -> Span:
        """Where a span (not empty) lay; a replaced piece counts whole."""
        i, j = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        first, last = self.source[i], self.source[j]
        return first[0] + (start - self.at[i] if first[1] is None else 0), last[0] + end - self.at[j] if last[1] is None else last[1]


Edits = Iterator[tuple[int, int, str]]


def in_lower_case(text: str) -> str:
    """The text in lower case, character by character."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def read_characters(text: str) -> Edits:
    """Lookalikes as ASCII characters, invisible ones as nothing."""
    if not text.isascii():
        odd = "".join(c for c in set(text) if ord(c) in TO_ASCII or c in INVISIBLE)
        for m in re.finditer(f"[{re.escape(odd)}]", text) if odd else ():
            yield *m.span(), TO_ASCII.get(ord(m[0]), "")


def read_digits(text: str) -> Edits:
    """Spelled digits as digits, neighbours joined."""
    low = in_lower_case(text)
    for m in SPELLED.finditer(low) if not DIGIT_OF.keys().isdisjoint(re.split(r"[\W_]+", low)) else ():
        yield *m.span(), "".join(DIGIT_OF[w] for w in re.split(r"[\x20,-]+", m[0]))


def read_bare_at(text: str) -> Edits:
    """``name at host dot org``; with a plain dot only after a name that is no ordinary word, such as ``j.doe7``."""
    for m in BARE_AT.finditer(in_lower_case(text)):
        name = re.search(r"[A-Za-z0-9._%+-]*$", text[max(0, m.start() - NAME_LENGTH) : m.start()])[0]
        if name and (m["told"] or re.search("[A-Za-z]", name) and re.search("[0-9._-]", name)):
            yield *m.span(), "@"


def read_signs(text: str) -> Edits:
    """Written-out dots, at and plus signs, with the spaces around them."""
    done = 0
    for m in SIGN.finditer(in_lower_case(text)):
        start = m.start()
        while start > done and text[start - 1] == " " and m.lastgroup != "plus":
            start -= 1
        done = m.end()
        yield start, done, {"at": "@", "dot": ".", "plus": "+"}[m.lastgroup]


TRANSDUCERS = (read_characters, read_bare_at, read_digits, read_signs)


def identifiers(text: str) -> list[tuple[int, int, int, bool]]:
    """``kind``, ``start``, ``end``, ``disguised`` of all personal data, by kind and start.

    What is written openly comes first: nothing is added that overlaps it.
    """
    plain = open_identifiers(text)
    taken = sorted(span for _, *span in plain)
    steps: list[Rewritten] = []
    now = text
    for transducer in TRANSDUCERS:
        edits = list(transducer(now))
        if edits:
            steps.append(Rewritten(now, edits))
            now = steps[-1].text
    found = [(kind, False, *span) for kind, *span in plain]
    more = (emails(now), matches(IP, now, is_ip), matches(WHOLE_CARD, now, is_card), matches(WHOLE_PHONE, now, is_phone))
    for kind, spans in enumerate(more):
        for span in spans:
            for step in reversed(steps):
                span = step.before(*span)
            after = bisect_right(taken, [span[1] - 1, len(text)])
            # open spans of different kinds may overlap each other, so earlier ones can reach further than the last
            if not any(end > span[0] for _, end in taken[max(0, after - len(KINDS)) : after]):
                found.append((kind, True, *span))
    return sorted((kind, start, end, hidden) for kind, hidden, start, end in found)


# ---------------------------------------------------------------- tables


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every row and column of ``docs`` with ``spans`` added (an existing column of that name is replaced).

    ``spans`` lists ``kind`` (place in ``KINDS``), ``start``, ``end``
    (exclusive, in characters of the text as stored) and ``disguised``. NULL
    and empty texts have none. Repeated rows and rows without an id are
    searched like any other; an empty table stays empty.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<struct<kind:int,start:int,end:int,disguised:boolean>>")
    def search(texts):
        import pandas as pd

        names = ("kind", "start", "end", "disguised")
        return pd.Series([[dict(zip(names, x, strict=True)) for x in identifiers(t or "")] for t in texts], index=texts.index, dtype=object)

    return docs.withColumn("spans", search(F.col(text_column)))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts and checksum of what is written openly, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in KINDS])
    plain = F.filter("spans", lambda x: ~x["disguised"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")

    def of_kind(i: int) -> Column:
        return F.size(F.filter(plain, lambda x: x["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}")

    return found.select("doc_id", *map(of_kind, range(len(KINDS))), F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
