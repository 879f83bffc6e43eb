"""Line-first quality rules: drop bad lines, then reject documents that lost too much.

Each line of a text is judged by itself. A line fails when it shouts, is full
of symbols, is a row of menu items, is a short link or legal notice, or runs on
without any punctuation. Failing lines are removed, and a document is rejected
when the words that remain are too small a share of what it had, when it has
too few words at all, or when most of its words lie in repeated three-word
windows. Everything is a column expression over one row, so no text is
shuffled and a long document costs only its own task time.

Nulls and empty texts have no words and are rejected. Repeated rows are judged
alike, one result row each; an empty table gives an empty result. Columns other
than ``doc_id`` and ``text`` are never read, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.columns import let, read_table, words_of

#: Bits that hold a word's position in a text; the longest text that Spark can hold has fewer words than this.
POSITION_BITS = 30
SYMBOLS = r"[#*$%&|<>]"
SEPARATORS = r"[|»›·•→]"
LINK_WORDS = (r"(?i)\b(?:home|menu|log ?in|sign (?:in|up)|register|contact us|about us|site ?map|"
              r"read more|click here|next page|previous page|back to top|share this|subscribe|follow us)\b")
BOILERPLATE = (r"(?i)(?:all rights reserved|privacy policy|terms (?:of|and) (?:use|service|conditions)|"
               r"cookie (?:policy|settings)|we use cookies|enable javascript|lorem ipsum|copyright (?:©|\(c\)))")
SENTENCE_MARKS = r"[.!?,;:…。！？،؟।]"


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules. Shares are per word of the line or document."""

    symbols_per_word: float = 0.3
    marks_per_word: float = 0.5
    separators: int = 3
    separators_per_word: float = 0.2
    notice_words: int = 15
    run_on_words: int = 60
    min_words: int = 50
    max_repeat_percent: int = 50
    min_kept_share: float = 0.7


def _line_fails(line: Column, n: Column, symbols: Column, r: LineRules) -> Column:
    """Whether a line of ``n`` words and ``symbols`` symbol characters breaks a rule; cheap conditions come first."""
    count = lambda pattern: F.regexp_count(line, F.lit(pattern))
    punctuation = ((symbols > 2) & (symbols > n * r.symbols_per_word)
                   | let(count("[!?]"), lambda m: (m > 3) & (m > n * r.marks_per_word))
                   | (n > r.run_on_words) & ~line.rlike(SENTENCE_MARKS))
    navigation = ((n <= r.run_on_words) & let(count(SEPARATORS), lambda s: (
        s >= r.separators) & (s > n * r.separators_per_word))
        | (n <= r.notice_words) & (count(LINK_WORDS) >= 2))
    return punctuation | navigation | (n <= r.notice_words) & line.rlike(BOILERPLATE)


def repeated_words(words: Column) -> Column:
    """Words lying in three-word windows that occur at least twice in the text, the first occurrence included.

    Windows are compared by a 64-bit hash. A first pass packs the upper bits of
    each hash and the window's position into one number and sorts the numbers, so
    that windows which may be equal become neighbours. Only those few are then
    compared by their full hash. The positions found are walked in order, each
    adding the words that the window before it did not cover.
    """
    key = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    packed = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(
        F.lit(-1 << POSITION_BITS)).bitwiseOR(i.cast("long")))
    neighbours = lambda s, same, position: F.array_distinct(F.flatten(F.filter(
        F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(same(a, b), F.array(position(a), position(b)))),
        lambda pair: pair.isNotNull())))
    maybe = let(F.sort_array(F.slice(packed, 1, F.size(words) - 2)), lambda s: neighbours(
        s, lambda a, b: F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS),
        lambda a: a.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")))
    twice = let(F.sort_array(F.transform(maybe, lambda p: F.struct(key(p).alias("k"), p.alias("p")))),
                lambda s: neighbours(s, lambda a, b: a["k"] == b["k"], lambda a: a["p"]))
    covered = F.aggregate(
        F.sort_array(twice), F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")),
        lambda a: a["n"])
    return F.when(F.size(words) > 3, covered).otherwise(0).cast("long")


def judge_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per document: word and line counts, ``base_failed``, ``kept`` and the cleaned text.

    ``row`` holds the input row, so that callers can keep any of its columns.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(F.struct("*").alias("row"), text.alias("text"))
    # A line feed parts words too, so the words of the lines are the words of the text.
    lines = base.withColumn("lines", F.transform(F.split("text", "\n"), lambda l: F.struct(
        l.alias("line"), words_of(l).alias("words"), F.regexp_count(l, F.lit(SYMBOLS)).alias("symbols"))))
    judged = lines.select(
        "row", F.flatten(F.transform("lines", lambda l: l["words"])).alias("words"),
        F.transform("lines", lambda l: let(F.size(l["words"]), lambda n: F.struct(
            l["line"].alias("line"), n.alias("n"), l["symbols"].alias("symbols"),
            ((n > 0) & _line_fails(l["line"], n, l["symbols"], rules)).alias("fails")))).alias("lines"))
    worded = F.transform(F.filter("lines", lambda l: l["n"] > 0), lambda l: l["line"])
    total = lambda value: F.aggregate("lines", F.lit(0), lambda a, l: a + value(l)).cast("long")
    counted = judged.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        total(lambda l: l["symbols"]).alias("n_symbols"),
        let(worded, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        total(lambda l: F.when(l["fails"], 0).otherwise(l["n"])).alias("n_words_left"),
        F.size(F.filter("lines", lambda l: l["fails"])).cast("long").alias("n_lines_removed"),
        F.array_join(F.transform(F.filter("lines", lambda l: ~l["fails"]), lambda l: l["line"]), "\n")
        .alias("clean_text"),
        F.monotonically_increasing_id().alias("place"))
    failed = ((F.col("n_words") < rules.min_words)
              | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("n_words_left") >= rules.min_kept_share * F.col("n_words"))))


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with failing lines taken out of ``text`` and ``n_chars`` brought up to date."""
    # Naming the place keeps Spark from moving the filter below the counts, where each would be worked out anew
    # for every word.
    kept = judge_documents(docs, rules).where("kept AND place >= 0")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    return judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines_removed", "n_words_left")
