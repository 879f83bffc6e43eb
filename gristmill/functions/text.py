"""Text expressions: markup removal, word tokens, stop words, stemming, and the
named-punctuation tokens used for script text.

Everything that regular expressions can express runs JVM-side. Two steps need
per-value Python and run in Arrow batches: decoding HTML character entities
(``html.unescape``) and Porter stemming (memoised per worker).
"""

from __future__ import annotations

import html
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from gristmill.functions import porter
from gristmill.session import ship_package

# Script, style and comment blocks go first, because a script may hold text
# that looks like a tag.
BLOCK_PATTERN = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
TAG_PATTERN = r"(?s)</?[A-Za-z!?][^>]*>"
WORD_PATTERN = "[a-z0-9]+"


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def strip_tags(c, separator: str = "") -> Column:
    """Remove script/style blocks, comments and tags; text on either side joins with ``separator``."""
    no_blocks = F.regexp_replace(_col(c), BLOCK_PATTERN, separator)
    return F.regexp_replace(no_blocks, TAG_PATTERN, separator)


@F.pandas_udf(StringType())
def unescape_entities(s: pd.Series) -> pd.Series:
    """Decode HTML character entities (named and numeric), as a browser would."""
    return s.map(lambda t: html.unescape(t) if isinstance(t, str) and "&" in t else t)


def strip_markup(c, separator: str = "") -> Column:
    """Text content of an HTML fragment: blocks and tags removed, entities decoded."""
    ship_package()
    return unescape_entities(strip_tags(c, separator))


def word_tokens(c, pattern: str = WORD_PATTERN) -> Column:
    """Lower-case, then maximal runs of ASCII letters and digits (accented letters split words)."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0)


def tokenize_words(words, pattern: str = WORD_PATTERN) -> list[str]:
    """Pass a plain word list through the same tokenising as the text (for stop-word lists)."""
    import re

    rx = re.compile(pattern)
    out: list[str] = []
    for w in words:
        for t in rx.findall(w.lower()):
            if t not in out:
                out.append(t)
    return out


def english_stop_words() -> list[str]:
    """Spark's English stop-word list, tokenised like the text so fragments such as 'll' match."""
    from pyspark.ml.feature import StopWordsRemover

    return tokenize_words(StopWordsRemover.loadDefaultStopWords("english"))


def remove_words(tokens, words) -> Column:
    """Drop listed tokens, keeping order and repeats (unlike ``array_except``)."""
    words = list(words)
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def map_tokens(lists: pa.Array, change: Callable, to: pa.DataType) -> pa.Array:
    """``change`` applied to every token of a column of arrays; null arrays stay null.

    Each different token of a batch becomes a Python object once; the others stay in Arrow's compact form.
    """
    words = lists.flatten().dictionary_encode()
    made = pa.array([None if w is None else change(w) for w in words.dictionary.to_pylist()], to)
    ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(lists), 0)).cast(pa.int32())
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
    return pa.ListArray.from_arrays(offsets, made.take(words.indices), mask=lists.is_null() if lists.null_count else None)


@F.arrow_udf(ArrayType(StringType()))
def stem_tokens(s: pa.Array) -> pa.Array:
    """Porter-stem every token of each array, keeping order."""
    return map_tokens(s, porter.stem, pa.string())


def clean_tokens(c, stop_words=None, separator: str = "") -> Column:
    """Markup removal, word tokens, stop-word removal and stemming, in that order.

    The same expression serves training and scoring, so both see identical tokens. It is declared
    non-deterministic, so that Spark doesn't clean every text a second time to filter on the result.
    """
    ship_package()
    words = english_stop_words() if stop_words is None else tokenize_words(stop_words)
    return stem_tokens.asNondeterministic()(remove_words(word_tokens(strip_markup(c, separator)), words))


# The ten punctuation marks of script text and their token names, in the order applied.
PUNCTUATION_TOKENS = [
    (".", "||period||"),
    (",", "||comma||"),
    ('"', "||quotation_mark||"),
    (";", "||semicolon||"),
    ("!", "||exclamation_mark||"),
    ("?", "||question_mark||"),
    ("(", "||left_parentheses||"),
    (")", "||right_parentheses||"),
    ("-", "||dash||"),
    ("\n", "||return||"),
]


def punctuation_tokens(c) -> Column:
    """Replace each mark by ' ||name|| ', lower-case, split at Unicode white space."""
    out = _col(c)
    for mark, name in PUNCTUATION_TOKENS:
        out = F.replace(out, F.lit(mark), F.lit(f" {name} "))
    return F.regexp_extract_all(F.lower(out), F.lit(r"(?U)\S+"), 0)


def detokenize(tokens) -> Column:
    """Join tokens with spaces, restore marks without the space before them,
    then drop a space right after a newline or '('."""
    out = F.array_join(_col(tokens), " ")
    for mark, name in PUNCTUATION_TOKENS:
        out = F.replace(out, F.lit(" " + name), F.lit(mark))
    out = F.replace(out, F.lit("\n "), F.lit("\n"))
    return F.replace(out, F.lit("( "), F.lit("("))
