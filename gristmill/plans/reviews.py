"""Film-review corpus jobs: ingest, clean, count, build a vocabulary, encode, sample.

The raw ``reviews`` table holds one row per review file (path, text). Split,
class and rating live only in the path ``.../{train|test}/{pos|neg}/{n}_{rating}.txt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.random import uniform
from gristmill.functions.text import clean_tokens
from gristmill.operators.corpus import capped_vocabulary, encode_and_pad, term_counts
from gristmill.operators.ordering import limit_per_group, row_index
from gristmill.session import scratch_path
from gristmill.sources.encoded import write_encoded
from gristmill.sources.stored import keep, materialize
from gristmill.sources.tables import read_table

PATH_PATTERN = r"(^|/)(train|test)/(pos|neg)/([0-9]+)_([0-9]+)\.txt$"


def review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled corpus: path, split, label (pos 1, neg 0), rating, text, empty.

    Rows whose path does not follow the layout are left out; copies of a text
    under other paths stay separate rows.
    """
    raw = read_table(spark, data_dir, "reviews").select("path", "text")
    return (raw.where(F.col("path").rlike(PATH_PATTERN))
            .select("path",
                    F.regexp_extract("path", PATH_PATTERN, 2).alias("split"),
                    F.when(F.regexp_extract("path", PATH_PATTERN, 3) == "pos", 1)
                    .when(F.regexp_extract("path", PATH_PATTERN, 3) == "neg", 0).alias("label"),
                    F.regexp_extract("path", PATH_PATTERN, 5).cast("int").alias("rating"),
                    "text",
                    F.coalesce(F.col("text"), F.lit("")).rlike(r"^\s*$").alias("empty")))


def review_corpus_ingest(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The labelled corpus.

    Empty files are listed under ``quarantine_dir``, by default a new
    ``review-quarantine`` folder in the checkpoint area.
    """
    corpus = review_corpus(spark, data_dir)
    check_label_counts(corpus)
    corpus.where("empty").select("path", "split", "label").write.mode("overwrite").parquet(
        quarantine_dir or scratch_path(spark, "review-quarantine"))
    return corpus


def check_label_counts(corpus: DataFrame) -> DataFrame:
    """Documents and labels per split; raises if any split has a document without a label."""
    counts = corpus.groupBy("split").agg(F.count(F.lit(1)).alias("documents"),
                                         F.count("label").alias("labels"))
    bad = counts.where(F.col("documents") != F.col("labels")).collect()
    if bad:
        raise ValueError(f"label and document counts differ: {bad}")
    return counts


def review_clean_tokens(spark: SparkSession, data_dir: str, stop_words=None,
                        store_root: str | None = None, version: str | None = None) -> DataFrame:
    """Stemmed word tokens per review (path, tokens); an empty review gives an empty array.

    With ``store_root`` and ``version`` the result is stored and later calls
    with the same version read it instead of recomputing.
    """
    def build() -> DataFrame:
        corpus = review_corpus(spark, data_dir)
        return corpus.select("path", clean_tokens(F.coalesce("text", F.lit("")), stop_words).alias("tokens"))

    if store_root is not None and version is not None:
        return materialize(spark, build, store_root, "review_tokens", version)
    return build()


def _train_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = review_corpus(spark, data_dir).where(F.col("split") == "train").select("path", "text")
    return corpus.select("path", clean_tokens(F.coalesce("text", F.lit(""))).alias("tokens"))


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned token of the training reviews: n, docs, first_path, first_pos."""
    return term_counts(_train_tokens(spark, data_dir), key="path", tokens="tokens")


def review_vocabulary(spark: SparkSession, data_dir: str, size: int = 5000) -> DataFrame:
    """Capped vocabulary (token, id, n): ids from 2 by frequency, ties by first occurrence."""
    return capped_vocabulary(review_term_counts(spark, data_dir), size=size)


def review_encoded_training_set(spark: SparkSession, data_dir: str, width: int = 500, size: int = 5000,
                                export_dir: str | None = None) -> DataFrame:
    """Every review as (path, split, label, length, ids) with ``width`` ids, padded with 0.

    The vocabulary (bounded by ``size``) is fitted on training reviews only and
    sent to every executor once. Each split is also written as headerless CSV (label, length, ids) for an external
    trainer, under ``export_dir`` or a new ``encoded-reviews`` folder in the checkpoint area.
    """
    corpus = review_corpus(spark, data_dir)
    tokens = corpus.select("path", "split", "label",
                           clean_tokens(F.coalesce("text", F.lit(""))).alias("tokens"))
    # Cleaning runs Python over every review; keep its result for the vocabulary and the encoding.
    tokens = keep(tokens, "review-tokens")
    counts = term_counts(tokens.where(F.col("split") == "train").select("path", "tokens"), key="path", tokens="tokens")
    encoded = encode_and_pad(tokens, capped_vocabulary(counts, size=size), "path", width=width)
    out = keep(encoded.select("path", "split", "label", "length", "ids"), "encoded-table")
    folder = export_dir or scratch_path(spark, "encoded-reviews")
    for split in ("train", "test"):
        write_encoded(out.where(F.col("split") == split), f"{folder}/{split}", width)
    return out


def review_balanced_eval_set(spark: SparkSession, data_dir: str, n: int = 250) -> DataFrame:
    """Up to ``n`` test reviews per label, the first by path, with their position in the label."""
    test = review_corpus(spark, data_dir).where(F.col("split") == "test").select("path", "label")
    return limit_per_group(test, ["label"], ["path"], n).select("path", "label", "position")


def review_shuffle(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible permutation: position is the rank by (md5-uniform of 'seed:path', path)."""
    corpus = review_corpus(spark, data_dir).select("path", "label")
    keyed = corpus.withColumn("_u", uniform(seed, "path"))
    return row_index(keyed, ["_u", "path"], "position", uniform=True).select("path", "label", "position")


REVIEW_CORPUS_INGEST_SQL = r"""
SELECT path,
       regexp_extract(path, '(^|/)(train|test)/(pos|neg)/([0-9]+)_([0-9]+)\.txt$', 2) AS split,
       CASE WHEN regexp_extract(path, '(^|/)(train|test)/(pos|neg)/([0-9]+)_([0-9]+)\.txt$', 3) = 'pos'
            THEN 1 ELSE 0 END::INTEGER AS label,
       CAST(regexp_extract(path, '(^|/)(train|test)/(pos|neg)/([0-9]+)_([0-9]+)\.txt$', 5) AS INTEGER) AS rating,
       text,
       regexp_matches(coalesce(text, ''), '^[ \t\n\r\f\v]*$') AS empty
FROM reviews
WHERE regexp_matches(path, '(^|/)(train|test)/(pos|neg)/([0-9]+)_([0-9]+)\.txt$')
"""

REVIEW_BALANCED_EVAL_SET_SQL = r"""
WITH corpus AS (
  SELECT path,
         CASE WHEN regexp_extract(path, '(^|/)(train|test)/(pos|neg)/([0-9]+)_([0-9]+)\.txt$', 3) = 'pos'
              THEN 1 ELSE 0 END::INTEGER AS label
  FROM reviews
  WHERE regexp_matches(path, '(^|/)(train|test)/(pos|neg)/([0-9]+)_([0-9]+)\.txt$')
    AND regexp_extract(path, '(^|/)(train|test)/(pos|neg)/([0-9]+)_([0-9]+)\.txt$', 2) = 'test'
), ranked AS (
  SELECT path, label, (row_number() OVER (PARTITION BY label ORDER BY path) - 1)::INTEGER AS position
  FROM corpus
)
SELECT path, label, position FROM ranked WHERE position < 250
"""

REVIEW_SHUFFLE_SQL = r"""
WITH corpus AS (
  SELECT path,
         CASE WHEN regexp_extract(path, '(^|/)(train|test)/(pos|neg)/([0-9]+)_([0-9]+)\.txt$', 3) = 'pos'
              THEN 1 ELSE 0 END::INTEGER AS label,
         ('0x' || substr(md5('42:' || path), 1, 13))::BIGINT / 4503599627370496.0 AS u
  FROM reviews
  WHERE regexp_matches(path, '(^|/)(train|test)/(pos|neg)/([0-9]+)_([0-9]+)\.txt$')
)
SELECT path, label, (row_number() OVER (ORDER BY u, path) - 1)::BIGINT AS position FROM corpus
"""
