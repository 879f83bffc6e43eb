"""Labelled documents for training: a fixed third is held out, the rest is sampled up to a stated size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: the crc32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


#: A training text has at most this many characters; longer ones are scored like any other, but not learned from.
MAX_CHARS = 100_000


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple[str, int]]:
    """At most ``per_class`` (text, label) pairs of each class, equal texts once, chosen by a hash of the id.

    What reaches the driver is bounded by twice ``per_class`` texts of MAX_CHARS characters, also where many
    documents share an id.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .select("doc_id", F.col(label).alias("label")))
    order = F.xxhash64(F.lit(label), "doc_id")
    chosen = [known.where(F.col("label") == y).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    texts = (docs.select("doc_id", "text").where(F.length("text") <= MAX_CHARS)
             .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
             .orderBy(order, "doc_id", F.xxhash64("text")).limit(2 * per_class))
    rows = texts.select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "text"])
    return list(dict.fromkeys(zip(rows["text"], rows["label"])))
