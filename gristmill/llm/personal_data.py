"""Find and mask personal data in whole texts.

Regular expressions propose spans, checks confirm them (Luhn for payment cards,
mod 97 for bank account numbers, value ranges for addresses), and words near a
span raise its score. E-mail addresses, IP addresses, cards and phone numbers
that pass their checks are always reported; bank accounts and national ids are
reported when their score reaches the threshold.

Everything is a column expression over one row: no shuffle, whatever the length
or the number of copies of a text. Possessive quantifiers and look-behinds keep
the patterns linear on very long runs of one kind of character.

A null text counts as empty and has no spans. Repeated rows give one result
each, an empty table an empty result, and only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.columns import let, read_table

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CONTEXT_CHARS = 40
THRESHOLD = 0.6
#: Characters of an international bank account number after its two check digits, by country.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "LY PT ST", 22: "IS TR", 23: "BI DJ FR GR IT MC MR SM", 24: "AL AZ BY CY DO GT HU LB NI PL SV",
    25: "BR EG PS QA UA", 26: "JO KW MU YE", 27: "MT SC", 28: "LC", 29: "RU",
}
#: Code points in one piece of a text that is cut up for masking.
PIECE = 4096


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of those before it."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    terms = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(terms, F.lit(0), lambda a, t: a + t) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 when divided by 97."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.instr(F.lit(_ALPHABET), c) - 1)
    return F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str            # plain text that every match contains, looked for first
    context: str         # words that raise the score when they stand nearby
    score: float         # score of a span that passed its check
    always: bool         # reported whatever the score


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", "mail|contact|write to", 0.9, True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", r"\bip\b|address|host|server", 0.7, True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", "card|visa|credit|carte|tarjeta|karte", 0.7, True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", "phone|call|tel|mobile|fax", 0.7, True),
    Kind("iban", r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
        rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n}}}+" for n, c in ACCOUNT_LENGTHS.items())
        + ")(?![A-Za-z0-9])", "",
         "iban|account|konto|compte|cuenta", 0.8, False),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", "ssn|social security|national id",
         0.4, False),
)


def _valid(kind: str, m: Column) -> Column:
    """The check of one kind; cheap conditions come first, so sums are only taken where they can matter."""
    n = F.length(_digits(m))
    if kind == "ip":
        return m.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")
    if kind == "card":
        return F.when(n.between(12, 19), luhn(_digits(m))).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    if kind == "iban":
        return mod_97(m)
    if kind == "national_id":
        return ~m.rlike("^(?:000|666|9)|-00-|-0000$")
    return F.lit(True)


_SPAN = "struct<start:int,kind:int,end:int,score:double>"


def _spans(text: Column, number: int, kind: Kind) -> Column:
    """Valid spans of one kind, as offsets in code points.

    The matches and the text between them, in turn, make up the whole text, so
    the lengths of both give every offset in one walk. The text on either side of a
    match, up to the next match, is its context.
    """
    gaps = F.split(text, kind.pattern, -1)
    near = lambda pair: F.lower(F.concat(F.right(pair["gap"], F.lit(CONTEXT_CHARS)), F.lit(" "),
                                         F.left(pair["next"], F.lit(CONTEXT_CHARS))))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"),
                        (F.lit(kind.score) + F.when(near(pair).rlike(kind.context), 0.2).otherwise(0.0))
                        .alias("score"))
        return F.struct(end.alias("at"), F.when(_valid(kind.name, pair["match"]), F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    none = F.array().cast(f"array<{_SPAN}>")

    def walk(matches: Column) -> Column:
        sides = let(gaps, lambda g: F.zip_with(g, F.slice(g, 2, F.size(g)), lambda a, b: F.struct(
            a.alias("gap"), b.alias("next"))))
        pairs = F.zip_with(matches, sides, lambda m, s: F.struct(m.alias("match"), s["gap"].alias("gap"),
                                                                 s["next"].alias("next")))
        whole = F.filter(pairs, lambda p: p["match"].isNotNull())
        return F.when(F.size(matches) > 0, F.aggregate(
            whole, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])).otherwise(none)

    found = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), walk)
    if kind.hint:
        found = F.when(F.contains(text, F.lit(kind.hint)), found).otherwise(none)
    return found if kind.always else F.filter(found, lambda s: s["score"] >= THRESHOLD)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``row`` (the input row), ``text`` (null as empty) and ``spans``, sorted by start and then by kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select(F.struct("*").alias("row"), text.alias("text"))
            .withColumn("spans", F.array_sort(F.concat(*[_spans(F.col("text"), i, k) for i, k in enumerate(KINDS)]))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same documents with every span replaced by its kind in angle brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{k.name.upper()}>") for k in KINDS])
    none = F.array().cast("array<string>")

    def between(start: Column, end: Column | None = None) -> Column:
        """The text from ``start`` to ``end``, read from the pieces that hold it and not from the beginning."""
        first, last = F.floor(start / PIECE).cast("int"), F.size("pieces") if end is None else F.floor(end / PIECE)
        own = F.array_join(F.slice("pieces", first + 1, last.cast("int") - first + 1), "")
        return F.substr(own, start % PIECE + 1, F.length(own) if end is None else end - start)

    def step(state: Column, s: Column) -> Column:
        new = F.concat(between(state["at"], F.greatest(state["at"], s["start"])), F.get(names, s["kind"]))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], F.array_append(state["parts"], new))
                        .otherwise(state["parts"]).alias("parts"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), none.alias("parts")), step,
                         lambda s: F.concat(F.array_join(s["parts"], ""), between(s["at"])))
    pieces = F.when(F.size("spans") > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)))
    found = find_personal_data(docs).withColumn("pieces", pieces).withColumn(
        "masked", F.when(F.size("spans") > 0, masked))
    new = {"text": F.coalesce("masked", F.col("row.text")),
           "n_chars": F.when(F.col("masked").isNotNull(), F.length("masked").cast("long"))
           .otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts by kind, a digest of the always-reported spans, and all spans as ``kind:start:end``."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    base = sum(k.always for k in KINDS)
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", *[count(i).alias(f"n_{k.name}") for i, k in enumerate(KINDS) if k.always],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
