"""Corpus operators: token counts, vocabularies and fixed-width id encoding."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from gristmill.functions.text import map_tokens
from gristmill.session import ship_package

# Above this many entries a vocabulary is joined rather than broadcast.
BROADCAST_ENTRIES = 200_000


def term_counts(docs: DataFrame, key: str = "path", tokens: str = "tokens") -> DataFrame:
    """Per distinct token: occurrences ``n``, documents ``docs`` and the first (key, pos) it occurs at.

    Two aggregations, both with map-side partial aggregation, so a token that
    appears in every document costs no more than a rare one.
    """
    exploded = docs.select(key, F.posexplode(tokens).alias("pos", "token"))
    per_doc = exploded.groupBy("token", key).agg(F.count(F.lit(1)).alias("n"),
                                                  F.min("pos").alias("first_pos"))
    return (per_doc.groupBy("token")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs"),
                 F.min(F.struct(F.col(key).alias("k"), F.col("first_pos").cast("int").alias("p"))).alias("f"))
            .select("token", "n", "docs", F.col("f.k").alias(f"first_{key}"),
                    F.col("f.p").alias("first_pos")))


def capped_vocabulary(counts: DataFrame, size: int = 5000, first: tuple[str, str] = ("first_path", "first_pos"),
                      reserved: int = 2) -> DataFrame:
    """The ``size - reserved`` most frequent tokens, ids from ``reserved`` in rank order.

    Ties go to the token seen first. Ids below ``reserved`` stay free (0 padding, 1 unknown).
    The top-k is a bounded ``TakeOrderedAndProject``; numbering it runs over at
    most ``size`` rows.
    """
    keep = max(0, size - reserved)
    order = [F.col("n").desc(), F.col(first[0]).asc(), F.col(first[1]).asc()]
    top = counts.orderBy(*order).limit(keep)
    return top.select("token", (F.row_number().over(Window.orderBy(*order)) - 1 + reserved).cast("int").alias("id"),
                      "n")


def encode_and_pad(docs: DataFrame, vocabulary: DataFrame, key: str, tokens: str = "tokens", width: int = 500,
                   unknown: int = 1, pad: int = 0, ids: str = "ids", length: str = "length") -> DataFrame:
    """First ``width`` tokens as vocabulary ids (unknown -> 1), right-padded with 0 to ``width``.

    ``length`` is min(token count, width). A vocabulary of up to BROADCAST_ENTRIES is sent to every executor
    once as a hash table, so the encoding needs no shuffle and one lookup per token. (A map literal would be
    scanned key by key for every token.) A larger one is joined by token, and documents are matched by ``key``.
    """
    few = vocabulary.select("token", "id").limit(BROADCAST_ENTRIES + 1).collect()
    first = F.slice(F.coalesce(F.col(tokens), F.array().cast("array<string>")), 1, width)
    docs = docs.withColumn(length, F.size(first).cast("int"))
    if len(few) > BROADCAST_ENTRIES:
        long = docs.select(key, F.posexplode(first).alias("pos", "token"))
        found = encode_by_join(long, vocabulary, key, id_col="_id", unknown=unknown).select(key, F.col("ids").alias("_found"))
        own = F.coalesce("_found", F.array().cast("array<int>"))
        padded = F.concat(own, F.array_repeat(F.lit(pad), F.lit(width) - F.size(own))).cast("array<int>")
        return docs.join(found, key, "left").withColumn(ids, padded).drop("_found")
    table = docs.sparkSession.sparkContext.broadcast({r["token"]: int(r["id"]) for r in few})

    ship_package(docs.sparkSession)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(lists: pa.Array) -> pa.Array:
        vocab = table.value
        return map_tokens(lists, lambda t: vocab.get(t, unknown), pa.int32())

    # A null among the tokens is unknown too.
    known = F.transform(encode(first), lambda i: F.coalesce(i, F.lit(unknown)))
    return docs.withColumn("_known", known).withColumn(ids, F.concat("_known", F.array_repeat(
        F.lit(pad), F.lit(width) - F.size("_known")))).drop("_known")


def encode_tokens(pieces: DataFrame, vocabulary: DataFrame, key: str, tokens: str = "tokens", ids: str = "ids") -> DataFrame:
    """The array ``tokens`` replaced by vocabulary ids, for a vocabulary that holds every token.

    Up to BROADCAST_ENTRIES entries are sent to every executor, so nothing is shuffled. A larger vocabulary is joined by
    token, and the pieces are put together again by their unique ``key``.
    """
    few = vocabulary.select("token", "id").limit(BROADCAST_ENTRIES + 1).collect()
    if len(few) > BROADCAST_ENTRIES:
        found = encode_by_join(pieces.select(key, F.posexplode(tokens).alias("pos", "token")), vocabulary, key, id_col="_id")
        return pieces.drop(tokens).join(found.select(key, F.col("ids").cast("array<int>").alias(ids)), key)
    table = pieces.sparkSession.sparkContext.broadcast({r["token"]: int(r["id"]) for r in few})
    ship_package(pieces.sparkSession)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(lists: pa.Array) -> pa.Array:
        return map_tokens(lists, table.value.__getitem__, pa.int32())

    return pieces.withColumn(ids, encode(tokens)).drop(tokens)


def encode_by_join(long_tokens: DataFrame, vocab: DataFrame, key: str, pos: str = "pos",
                   token: str = "token", id_col: str = "id", unknown: int | None = None) -> DataFrame:
    """Map a long-form (key, pos, token) table to ids through an unbounded vocabulary table.

    Joins on the token (Catalyst chooses broadcast or sort-merge by size; AQE
    splits skewed token partitions), then regroups each key's ids in pos order.
    """
    joined = long_tokens.join(vocab.select(F.col("token").alias(token), F.col("id").alias(id_col)), token, "left")
    if unknown is not None:
        joined = joined.withColumn(id_col, F.coalesce(F.col(id_col), F.lit(unknown)))
    return (joined.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(pos), F.col(id_col)))).alias("_p"))
            .select(key, F.transform("_p", lambda s: s[id_col]).alias("ids"))
            .withColumn("length", F.size("ids")))
