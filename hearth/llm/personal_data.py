"""Personal data in texts: generous candidates, judged by format and context.

Strict patterns with their own checks (e-mail, IP address, payment card, phone number)
always count, and so do numbers called by their kind ("phone: ...") and explicit assignments
("token = ..."). Beside them two loose generators propose every long number and every long mixed
string. Two sets of boosted trees judge these candidates, and each learns from what the other
cannot see: one knows only a candidate's format and learns which formats are called personal by
the words before them; the other knows only the words and signs before it and learns where
candidates of a personal format stand. They learn from the candidates of the whole corpus,
grouped by features. A candidate counts if either score reaches the lowest level at which
enough of the corpus agrees.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What stays equal wherever a match may start: a run is only tried from its first
# character, or from where the last match ended.
WORD_START = r"(?:(?<![A-Za-z0-9._%+-])|\G)"
DIGIT_START = r"(?:(?<![0-9])|\G)"
EMAIL = WORD_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++"
IP = DIGIT_START + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = DIGIT_START + r"\(?[0-9](?:[\x20().-]{0,2}+[0-9]){7,}+"
SECRET = r"(?:(?<![A-Za-z0-9_])|\G)[A-Za-z0-9_]{16,}+"

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
CONTEXT = 24
BLOCK = 128
PRECISION = 0.9
TREES = 20


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """A digit string's check digit is right."""
    def worth(c: Column, i: Column) -> Column:
        d = c.cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    each = F.transform(F.filter(F.split(F.reverse(number), ""), lambda c: c != ""), worth)
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid_card(value: Column) -> Column:
    return F.length(digits(value)).between(12, 19) & luhn(F.substring(digits(value), 1, 19))


def valid_phone(value: Column) -> Column:
    return F.length(digits(value)).between(9, 15)


def valid_ip(value: Column) -> Column:
    return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")


# What a number is called right before it, and how many digits it then has. Letters may
# stand inside an IBAN, ahead of the number.
CALLED = {r"(?:tele|cell)?phone|tel": (8, 15), "card": (12, 19), "ssn": (9, 9), "iban": (12, 32)}
LINK = r"s?(?:[^\p{L}\p{N}]{0,3}(?:number|no|nr|is))*[^\p{L}\p{N}]{0,4}"
IBAN_LETTERS = r"(?:[A-Z]{2}(?:[0-9]{2}\x20?[A-Z]{4}\x20?)?)?"


def _word_before(c: Column, word: str) -> Column:
    return c["before"].rlike(rf"(?i)(?<!\p{{L}})(?:{word}){LINK}{IBAN_LETTERS if word == 'iban' else ''}$")


def called(c: Column) -> Column:
    """The word right before a number says what it is, and the number's length fits."""
    return reduce(or_, [F.length(digits(c["value"])).between(*fit) & _word_before(c, word)
                        for word, fit in CALLED.items()])


def assigned(c: Column) -> Column:
    """A secret's name and an equals sign or colon stand right before a string."""
    return c["before"].rlike("(?i)(?:token|secret|key|passw)[a-z_]*[\"'`]?\\s*[=:]\\s*[\"'`]?$")


STRICT = {"email": (EMAIL, lambda v: F.lit(True), "@"), "ip": (IP, valid_ip, "."),
          "card": (CARD, valid_card, None), "phone": (PHONE, valid_phone, "+")}
LOOSE = {"number": NUMBER, "secret": SECRET}
# What every text with a candidate holds; others are not searched further.
POSSIBLE = {"number": r"[0-9](?:[\x20().-]{0,2}+[0-9]){7}", "secret": "[A-Za-z0-9_]{16}"}
KINDS = [*STRICT, *LOOSE]

PAIRS = r"^[0-9]{2}(?:[\x20.-][0-9]{2}){3,}+$"
THREES = r"^\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$"
HEXADECIMAL = "^(?:[0-9a-f]+|[0-9A-F]+)$"


def _digits_between(low: int, high: int):
    return lambda c: F.length(digits(c["value"])).between(low, high)


def _value(pattern: str):
    return lambda c: c["value"].rlike(pattern)


def _before(pattern: str):
    return lambda c: c["before"].rlike(pattern)


def _mixed_case(c: Column) -> Column:
    return c["value"].rlike("[a-z]") & c["value"].rlike("[A-Z]")


# What each set of trees knows of a candidate: its own characters, or those ahead of it.
FORMAT = {
    "number": [_digits_between(13, 19), _digits_between(9, 12),
               lambda c: luhn(F.substring(digits(c["value"]), 1, 40)),
               _value("^[0-9]+$"), _value(r"^[0-9]+(?:\.[0-9]+){3}$"), _value(PAIRS), _value(THREES),
               _value(r"^[0-9]{4}(?:[\x20-][0-9]{4}){2}"), _value("^(?:19|20)[0-9]{2}[.-]?[01][0-9]")],
    "secret": [lambda c: F.length(c["value"]) >= 32, _digits_between(4, 400), _value("^[0-9]+$"), _value(HEXADECIMAL),
               _mixed_case, _value("_")],
}
CONTEXT_SIGNS = {
    "number": [_before(r"\+[0-9\x20]{0,4}$"), _before("[=:]\\s*[\"'`]?$"), _before(r"\p{L}\s*$"), _before(r"[\p{Sc}#/]\s*$"),
               _before("(?i)(?:phone|call|tel|fax|mobile)"), _before("(?i)(?:card|visa|iban|account|ssn)"),
               _before("(?i)(?:order|item|page|version|id)")],
    "secret": [_before("[\"'`]$"), _before("[=:]\\s*[\"'`]?$"), _before("[/.]$"), _before("(?i)(?:token|secret|key|passw)"),
               _before("(?i)(?:commit|hash|sha|md5|digest)")],
}
# What the other set of trees takes for the truth: the first is told by the words before a
# candidate, the second by its format.
TOLD = {
    "number": (lambda c: reduce(or_, [_word_before(c, word) for word in CALLED]),
               lambda c: valid_card(c["value"]) | valid_ip(c["value"]) | c["value"].rlike(f"{PAIRS}|{THREES}")),
    "secret": (assigned, lambda c: _digits_between(4, 400)(c) & ~c["value"].rlike("^[0-9]+$")
               & (c["value"].rlike(HEXADECIMAL) | _mixed_case(c))),
}
# The strict phone pattern needs a digit right after the plus sign.
SURE = {"number": lambda c: called(c) | (c["before"].endswith("+") & c["value"].startswith("(")
                                         & valid_phone(c["value"])),
        "secret": lambda c: assigned(c) & _digits_between(4, 400)(c)}


def running_sums(values: Column) -> Column:
    """Sums of the first 1, 2, ... values, in blocks, so long arrays stay cheap."""
    def sums(a: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("t"), F.array().cast("array<bigint>").alias("all"))
        return F.aggregate(a, start, lambda s, v: F.struct(
            (s["t"] + v).alias("t"), F.concat(s["all"], F.array(s["t"] + v)).alias("all")),
            lambda s: s["all"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")),
                         lambda i: sums(F.slice(values, i * BLOCK + 1, BLOCK)))
    cut = F.transform(F.array(F.struct(blocks.alias("b"))), lambda s: F.struct(
        s["b"].alias("b"), sums(F.transform(
            s["b"], lambda b: F.coalesce(F.get(b, F.size(b) - 1), F.lit(0).cast("bigint")))).alias("t")))
    return F.flatten(F.flatten(F.transform(cut, lambda s: F.transform(s["b"], lambda b, i: F.transform(
        b, lambda v: v + F.coalesce(F.get(s["t"], i - 1), F.lit(0).cast("bigint")))))))


def matches(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value, before): code points, and the characters ahead."""
    parts = F.struct(F.split(text, pattern, -1).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))
    placed = F.transform(F.array(parts), lambda p: F.struct(
        p["gaps"].alias("gaps"), p["found"].alias("found"), running_sums(F.zip_with(
            p["gaps"], p["found"], lambda g, f: (F.length(g) + F.coalesce(F.length(f), F.lit(0)))
            .cast("bigint"))).alias("ends")))
    return F.flatten(F.transform(placed, lambda p: F.transform(p["found"], lambda f, i: F.struct(
        (F.get(p["ends"], i) - F.length(f)).alias("start"), F.get(p["ends"], i).alias("end"),
        f.alias("value"), F.right(F.get(p["gaps"], i), F.lit(CONTEXT)).alias("before")))))


def _none() -> Column:
    return F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string>>")


def _strict(text: Column, kind: str) -> Column:
    pattern, valid, sign = STRICT[kind]
    found = F.filter(matches(text, pattern), lambda m: valid(m["value"]))
    may = F.contains(text, F.lit(sign)) if sign else text.rlike("[0-9]")
    return F.when(may, found).otherwise(_none())


@dataclass(frozen=True)
class Stump:
    """Two features and the value of each of their four combinations."""
    first: int
    second: int
    leaves: tuple[float, float, float, float]


def boost(groups: list[tuple[tuple[bool, ...], int, int]], trees: int = TREES,
          rate: float = 0.5) -> list[Stump]:
    """Gradient-boosted two-level trees on feature groups (features, size, labelled)."""
    width = len(groups[0][0]) if groups else 0
    score = [0.0] * len(groups)
    model = []
    for _ in range(trees if groups else 0):
        p = [1 / (1 + math.exp(-s)) for s in score]
        best = None
        for a in range(width):
            for b in range(a + 1, width):
                g, h = [0.0] * 4, [1.0] * 4
                for (x, n, y), q in zip(groups, p):
                    leaf = 2 * x[a] + x[b]
                    g[leaf] += y - n * q
                    h[leaf] += n * q * (1 - q)
                gain = sum(u * u / v for u, v in zip(g, h))
                if best is None or gain > best[0]:
                    best = gain, Stump(a, b, tuple(max(-4.0, min(4.0, rate * u / v)) for u, v in zip(g, h)))
        model.append(best[1])
        score = [s + best[1].leaves[2 * x[best[1].first] + x[best[1].second]]
                 for s, (x, _, _) in zip(score, groups)]
    return model


def score(model: list[Stump], x) -> float:
    return sum(t.leaves[2 * x[t.first] + x[t.second]] for t in model)


def calibrate(model: list[Stump], groups, precision: float = PRECISION) -> float:
    """The lowest score down to which ``precision`` of all candidates are labelled, and at least
    half of those at every score."""
    levels: dict[float, tuple[int, int]] = {}
    for x, size, good in groups:
        at = score(model, x)
        n, y = levels.get(at, (0, 0))
        levels[at] = n + size, y + good
    cut, n, y = math.inf, 0, 0
    for at, (size, good) in sorted(levels.items(), reverse=True):
        n, y = n + size, y + good
        if 2 * good < size:
            break
        if y >= precision * n:
            cut = at
    return cut


def _key(features: list, c: Column) -> Column:
    """The features that hold, as the bits of one number."""
    return sum((F.coalesce(f(c), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(features)), F.lit(0))


def choose(groups: dict[int, tuple[int, int]], width: int) -> list[int]:
    """The feature keys that count, given (size, labelled) of each."""
    rows = [(tuple(bool(key >> i & 1) for i in range(width)), n, y) for key, (n, y) in sorted(groups.items())]
    model = boost(rows)
    cut = calibrate(model, rows)
    return [key for key, (x, _, _) in zip(sorted(groups), rows) if score(model, x) >= cut]


def learn(texts: DataFrame) -> dict[str, tuple[list[int], list[int]]]:
    """For each loose generator, the formats and the contexts whose candidates count. The corpus
    comes back as one row for each combination of features, whatever its size."""
    views = {kind: (FORMAT[kind], CONTEXT_SIGNS[kind]) for kind in LOOSE}
    tables = []
    for kind, pattern in LOOSE.items():
        found = texts.where(F.col("text").rlike(POSSIBLE[kind])).select(
            F.explode(matches(F.col("text"), pattern)).alias("c"))
        tables.append(found.select(F.lit(kind).alias("kind"), F.inline(F.array(*[F.struct(
            F.lit(view).alias("view"), _key(features, F.col("c")).alias("key"),
            TOLD[kind][view](F.col("c")).cast("int").alias("y"))
            for view, features in enumerate(views[kind])]))))
    seen = reduce(DataFrame.union, tables).groupBy("kind", "view", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")).collect()

    def counts(kind: str, view: int) -> dict[int, tuple[int, int]]:
        return {r["key"]: (r["n"], r["y"]) for r in seen if (r["kind"], r["view"]) == (kind, view)}

    return {kind: tuple(choose(counts(kind, view), len(features)) for view, features in enumerate(views[kind]))
            for kind in LOOSE}


def _loose(text: Column, kind: str, chosen: tuple[list[int], list[int]]) -> Column:
    formats, contexts = chosen
    found = F.filter(matches(text, LOOSE[kind]), lambda c: SURE[kind](c)
                     | _key(FORMAT[kind], c).isin(formats) | _key(CONTEXT_SIGNS[kind], c).isin(contexts))
    return F.when(text.rlike(POSSIBLE[kind]), found).otherwise(_none())


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """All columns of ``docs`` and ``spans_col``: an array of (start, kind, end, name) in the order
    of start and kind; start and end count code points, end is exclusive, ``kind`` is the
    place of ``name`` in KINDS.

    Strict spans do not overlap within a kind; spans of different kinds may. Null and empty
    texts have none. Repeated rows and rows without an id are searched like any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    chosen = learn(docs.select(text.alias("text")))
    spans = []
    for i, kind in enumerate(KINDS):
        found = _strict(text, kind) if kind in STRICT else _loose(text, kind, chosen[kind])
        spans.append(_tagged(found, i))
    return docs.withColumn(spans_col, F.sort_array(F.concat(*spans)))


def _tagged(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"),
        F.lit(KINDS[kind]).alias("name")))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every stretch of spans replaced by the first one's name in brackets."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    joined = F.aggregate(spans, start, lambda s, m: F.when(m["end"] <= s["at"], s).otherwise(F.struct(
        m["end"].alias("at"), F.when(m["start"] < s["at"], s["parts"]).otherwise(F.concat(
            s["parts"], F.array(F.substr(text, (s["at"] + 1).cast("int"), (m["start"] - s["at"]).cast("int")),
                                F.concat(F.lit("["), F.upper(m["name"]), F.lit("]"))))).alias("parts"))),
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, (s["at"] + 1).cast("int"))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in the whole ``documents`` table."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["name"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    strict = F.filter("spans", lambda s: s["kind"] < len(STRICT))
    counts = [(F.size("spans") - F.size(F.array_remove("spans.name", kind))).cast("bigint")
              .alias(f"n_{kind}") for kind in STRICT]
    return found.select("doc_id", "spans").select(
        "doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
