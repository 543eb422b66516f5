"""Secret scans through a trigram inverted index.

Each rule's pattern is turned into a Boolean query over three-letter strings
that any match must contain. Postings of those trigrams are intersected to find
candidate documents, and only candidates are searched with the pattern. A
pattern without such trigrams (a run of hexadecimal digits) is searched in
every document. All work on documents is done by Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import IGNORECASE, _constants, _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of the whole match or of one group."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: What separates the lines of a key: line breaks, also spelled out as \n, and the quotes or marks around quoted lines.
KEY_GAP = r"(?:\\[nrt]|[^A-Za-z0-9+/=-]){1,12}+"
KEY_LINE = r"[A-Za-z0-9+/=]{20,}+"
KEY_HEADER = rf"{KEY_GAP}(?:Proc-Type|DEK-Info):\x20?[^\x09-\x0D\x20]++"
#: A key reaches from its BEGIN to its END marker. Where one marker is missing, it is the other with the key lines next
#: to it, and a short last line without spaces. The empty group is set by BEGIN only, so nothing is looked for after an END.
PRIVATE_KEY = (
    rf"(?:-----BEGIN()\x20|(?<![A-Za-z0-9+/=])(?<![A-Za-z0-9+/=]{{20}}[\x09-\x0D\x20])(?:{KEY_LINE}{KEY_GAP})++(?:[A-Za-z0-9+/=]++{KEY_GAP})?+-----END\x20)"
    r"[A-Z\x20]*PRIVATE\x20KEY-----"
    r"(?:\1(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
    rf"|(?:{KEY_HEADER})*+(?:{KEY_GAP}{KEY_LINE})++(?:{KEY_GAP}[A-Za-z0-9+/]++(?:=++|(?![^\r\n\x22\x27\\])))?))?"
)
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{30,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("login_url", r"://[A-Za-z0-9._~%-]+:[A-Za-z0-9._~%!$&*+=-]+@"),
)


def required_strings(pattern: str) -> list[list[str]]:
    """Lower-case strings that a match must contain: one string of every inner list.

    Literals are joined as far as the possible strings stay few; whatever can't
    be listed ends the current strings. Lists with a string of under three
    letters tell nothing and are left out.
    """
    clauses: list[list[str]] = []

    def close(strings: set[str]) -> None:
        least = [s for s in strings if not any(t in s for t in strings - {s})]
        if all(len(s) >= 3 for s in least):
            clauses.append(sorted(least))

    def listed(items) -> set[str] | None:
        """Every string that the items match, or None if they are too many."""
        strings = {""}
        for kind, value in items:
            own: set[str] | None = None
            if kind is _constants.LITERAL:
                own = {chr(value).lower()}
            elif kind is _constants.IN and all(k is _constants.LITERAL for k, _ in value):
                own = {chr(v).lower() for _, v in value}
            elif kind is _constants.SUBPATTERN:
                own = listed(value[3])
            elif kind is _constants.BRANCH:
                parts = [listed(x) for x in value[1]]
                own = None if None in parts else set().union(*parts)
            elif kind is _constants.MAX_REPEAT and value[:2] == (0, 1):
                inner = listed(value[2])
                own = None if inner is None else inner | {""}
            if own is None or len(strings) * len(own) > MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in own}
        return strings

    def walk(items) -> None:
        strings = {""}
        for item in items:
            own = listed([item])
            if own is not None and len(strings) * len(own) <= MOST_STRINGS:
                strings = {a + b for a in strings for b in own}
                continue
            close(strings)
            strings = own or {""}
            if own is None and item[0] is _constants.SUBPATTERN:
                walk(item[1][3])
        close(strings)

    walk(_parser.parse(pattern, IGNORECASE))
    return clauses


def trigrams(string: str) -> list[str]:
    return sorted({string[i : i + 3] for i in range(len(string) - 2)})


def trigram_postings(texts: DataFrame, wanted: list[str]) -> DataFrame:
    """The index of the ``wanted`` trigrams: rows ``trigram``, ``key`` for every text that holds it in either case."""
    lowered = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(lowered, F.lit(t)), F.lit(t)) for t in wanted]))
    return texts.select("key", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, rules: dict[str, list[list[str]]]) -> DataFrame:
    """Rows ``key``, ``kinds``: the rules whose trigram query a text's postings fulfil."""
    spark = postings.sparkSession
    query = [
        (kind, c, string, trigram, len(trigrams(string)), len(clauses))
        for kind, clauses in rules.items()
        for c, strings in enumerate(clauses)
        for string in strings
        for trigram in trigrams(string)
    ]
    asked = spark.createDataFrame(query, "kind string, clause int, string string, trigram string, trigrams int, clauses int")
    return (
        postings.join(F.broadcast(asked), "trigram")
        .groupBy("key", "kind", "clause", "string", "trigrams", "clauses")
        .agg(F.count_distinct("trigram").alias("found"))
        .where("found = trigrams")
        .groupBy("key", "kind", "clauses")
        .agg(F.count_distinct("clause").alias("met"))
        .where("met = clauses")
        .groupBy("key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def match_spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches that don't overlap: ``start``, ``order``, ``end`` (exclusive) in characters.

    The texts between matches and the matches themselves add up to every
    position. Matches that are too short are dropped afterwards.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.zip_with(
        F.split(text, rule.pattern, -1),
        found,
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"),
            F.coalesce(F.length(match), F.lit(0)).alias("size"),
            (F.length(F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match) >= max(1, rule.least)).alias("real"),
        ),
    )
    none = F.array().cast("array<struct<start:int,order:int,end:int>>")
    walked = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + x["size"]).alias("at"),
            F.when(
                x["real"],
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + x["gap"]).alias("start"), F.lit(order).alias("order"), (done["at"] + x["gap"] + x["size"]).alias("end")
                        )
                    ),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), walked).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row and column of ``docs`` with ``spans`` added (an existing column of that name is replaced).

    ``spans`` lists ``start``, ``order`` (the rule's place in ``rules``) and
    ``end``, sorted. NULL and empty texts have none. Repeated rows and rows
    without an id are searched like any other.
    """
    queries = {r.kind: required_strings(r.pattern) for r in rules}
    indexed = {kind: clauses for kind, clauses in queries.items() if clauses}
    wanted = sorted({t for clauses in indexed.values() for strings in clauses for s in strings for t in trigrams(s)})
    # equal keys are equal rows, but for chance, which at worst adds a candidate
    texts = docs.select(F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    chosen = candidates(trigram_postings(texts, wanted), indexed)
    columns = [c for c in docs.columns if c != "spans"]
    row = F.struct(*[F.col(c) for c in columns]).alias("row")
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    own = [
        F.when(F.array_contains("kinds", rule.kind), match_spans(text, rule, i)).otherwise(F.array()) if rule.kind in indexed else match_spans(text, rule, i)
        for i, rule in enumerate(rules)
    ]
    return (
        docs.select(F.xxhash64(id_column, text_column).alias("key"), row)
        .join(chosen, "key", "left")
        .select("row.*", F.array_sort(F.concat(*own)).alias("spans"))
    )


def mask_secrets(found: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every span of ``find_secrets`` in the text by ``mask`` (overlapping spans by one) and drop ``spans``."""
    cut = F.aggregate(
        F.col("spans"),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text"), F.col(text_column).alias("whole")),
        lambda done, x: F.struct(
            F.greatest(done["at"], x["end"]).alias("at"),
            F.when(x["start"] < done["at"], done["text"])
            .otherwise(F.concat(done["text"], F.substring(done["whole"], done["at"] + 1, x["start"] - done["at"]), F.lit(mask)))
            .alias("text"),
            done["whole"].alias("whole"),
        ),
        lambda done: F.concat(done["text"], F.substring(done["whole"], done["at"] + 1, F.length(done["whole"]))),
    )
    return found.withColumn(text_column, F.when(F.size("spans") > 0, cut).otherwise(F.col(text_column))).drop("spans")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts of the base kinds, a checksum of their spans, and all spans as text."""
    rules = BASE_RULES + MORE_RULES
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), rules)
    names = F.array(*[F.lit(r.kind) for r in rules])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["order"]], x["start"], x["end"])), ",")

    def of_kind(i: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["order"] == i)).cast("long")

    return found.select(
        "doc_id",
        of_kind(0).alias("n_assign"),
        of_kind(1).alias("n_access"),
        of_kind(2).alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda x: x["order"] < len(BASE_RULES))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
