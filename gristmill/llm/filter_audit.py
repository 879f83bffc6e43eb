"""Show how document filters overlap: what each removes in every order they could run in.

Every text passes once through a byte transducer: a table gives the class of each
UTF-8 byte, and the state, inside or outside a word, follows from it. The pass
counts words, capitals, code points and symbols. The spans of words go into a
hash table, where a word only counts as known once its bytes were compared with
those of the word that holds the place.

Copies of a text are told by a digest, and all but those with the least id fail
the filter for repeated texts. Documents are then counted by part and by the set
of filters they fail. That small table holds all there is to know: documents left
after some filters are those that fail none of them, whatever the order.

Texts are taken a few megabytes at a time, so memory depends on the longest text
only. Nulls count as empty texts. Documents without an id are never repeats and
have no labels; rows that repeat an id are copies of each other only if a smaller
id has the same text. A label given twice counts as 1 if any copy says so. An
empty table gives no rows. Only ``doc_id``, ``source`` and ``text`` are read, and of the
labels ``doc_id``, ``quality`` and ``toxic``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.llm.columns import read_table
from gristmill.session import ship_package

GAP, CAPITAL, SYMBOL, CONTINUED = 1, 2, 4, 8
BYTES_AT_ONCE = 1 << 21
COUNTS = ("n_words", "n_distinct", "n_capitals", "n_points", "n_symbols")

_CLASS = np.zeros(256, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = GAP
_CLASS[ord("A"):ord("Z") + 1] = CAPITAL
_CLASS[list(b"#$%&*|")] = SYMBOL
_CLASS[0x80:0xC0] = CONTINUED


def _known(data: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each word whether an equal one of the same text took a place in the hash table before it.

    Up to 16 bytes, the first and last eight bytes and the length are the word.
    Longer words carry a hash of all bytes and are compared in full.
    """
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    size = end - start
    head = eight[start] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (8 * (8 - np.minimum(size, 8))).astype(np.uint64))
    tail = np.where(size > 8, eight[np.maximum(end - 8, 0)], np.uint64(0))
    long_ = np.flatnonzero(size > 16)
    whole = lambda i: data[start[i]:end[i]].tobytes()
    head[long_] = [hash(whole(i)) & 0xFFFFFFFFFFFFFFFF for i in long_.tolist()]
    mixed = (head * np.uint64(0x9E3779B97F4A7C15) ^ tail) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= (mixed >> np.uint64(29)) ^ (text * 0x2545F491 + size).astype(np.uint64)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    places = 1 << (2 * len(start)).bit_length()
    place = (mixed >> np.uint64(64 - places.bit_length() + 1)).astype(np.int64)
    table = np.full(places, -1, np.int64)
    known, left = np.zeros(len(start), bool), np.arange(len(start))
    while len(left):
        free = left[table[place[left]] < 0]
        table[place[free]] = free
        holder = table[place[left]]
        same = ((text[holder] == text[left]) & (size[holder] == size[left]) & (head[holder] == head[left])
                & (tail[holder] == tail[left]))
        for i in np.flatnonzero(same & (size[left] > 16) & (holder != left)).tolist():
            same[i] = whole(holder[i]) == whole(left[i])
        known[left] = same & (holder != left)
        left = left[~same]
        place[left] = (place[left] + 1) % places
    return known


def count_bytes(data: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
    """The COUNTS of every text; text i lies in ``data`` from ``stops[i]`` to ``stops[i + 1]``."""
    texts = len(stops) - 1
    kind = _CLASS[data]
    inside = np.concatenate([[False], kind != GAP, [False]])
    # A word starts and ends where the state changes, and at the borders of its text.
    border = np.zeros(len(data) + 1, bool)
    border[stops] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    text = np.searchsorted(stops, start, "right") - 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    known = _known(padded, text, start, end) if len(start) else np.zeros(0, bool)
    per_text = lambda at: np.diff(np.searchsorted(np.flatnonzero(at), stops))
    return [np.bincount(text, minlength=texts), np.bincount(text[~known], minlength=texts), per_text(kind == CAPITAL),
            np.diff(stops) - per_text(kind == CONTINUED), per_text(kind == SYMBOL)]


def count_texts(docs: DataFrame) -> DataFrame:
    """All columns but ``text``, and the COUNTS of each text."""
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column("text").cast(pa.large_binary())
            stops = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
            first, parts = 0, []
            while first < len(column):
                last = max(first + 1, int(np.searchsorted(stops, stops[first] + BYTES_AT_ONCE, "right")) - 1)
                parts.append(count_bytes(data[stops[first]:stops[last]], stops[first:last + 1] - stops[first]))
                first = last
            counts = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], *counts], [*names, *COUNTS])

    ship_package(docs.sparkSession)
    schema = docs.select(names)
    for c in COUNTS:
        schema = schema.withColumn(c, F.lit(0).cast("long"))
    return docs.mapInArrow(run, schema.schema)


def failed_sets(counted: DataFrame, labels: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Documents, good and toxic ones by ``part`` and ``fails``, a number with one bit for each filter.

    ``filters`` tells when a text fails. One more filter, the last bit, is failed by texts that a smaller id has too.
    """
    bits = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    said = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    rows = counted.select("doc_id", "part", "digest", bits.alias("fails")).join(said, "doc_id", "left")
    like = ["digest", "part", "fails", "good", "toxic", "nameless"]
    once = (rows.select("doc_id", "part", "digest", "fails", *flags, F.isnull("doc_id").alias("nameless"))
            .groupBy("doc_id", *like).agg(F.count("*").alias("n")))
    alike = once.groupBy(like).agg(F.sum("n").alias("n"), F.min("doc_id").alias("least"),
                                   F.min_by("n", "doc_id").alias("n_least"))
    first = F.min("least").over(Window.partitionBy("digest"))
    new = F.when(F.col("nameless"), F.col("n")).when(F.col("least") == F.col("first"), F.col("n_least")).otherwise(0)
    split = alike.withColumn("first", first).withColumn("new", new).select("part", "good", "toxic", F.inline(F.array(
        F.struct("fails", F.col("new").alias("n")),
        F.struct((F.col("fails") + (1 << len(filters))).alias("fails"), (F.col("n") - F.col("new")).alias("n")))))
    of = lambda flag: F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).alias(flag)
    return split.where("n > 0").groupBy("part", "fails").agg(F.sum("n").alias("documents"), of("good"), of("toxic"))


def filter_orders(sets: DataFrame, letters: str) -> DataFrame:
    """What each filter does at each step of each order, from the table of ``failed_sets``.

    ``letters`` names the filters by bit. ``left[s]`` holds the documents that fail no filter of the set s.
    """
    n, every = len(letters), (1 << len(letters)) - 1
    left = lambda c: F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(s) == 0, F.col(c)).otherwise(0))
                               for s in range(every + 1)]).alias(c)
    parts = sets.groupBy("part").agg(left("documents"), left("good"), left("toxic"))
    drop = lambda c, s, f: F.get(F.col(c), s) - F.get(F.col(c), s.bitwiseOR(f))

    def in_all_orders(bit: int) -> Column:
        """Removed documents, summed over all orders; each set of earlier filters stands for all its orders."""
        return sum((drop("documents", F.lit(s), F.lit(bit))
                    * (math.factorial(s.bit_count()) * math.factorial(n - 1 - s.bit_count()))
                    for s in range(every + 1) if not s & bit), F.lit(0))

    bit_of = F.create_map(*[F.lit(x) for i, letter in enumerate(letters) for x in (letter, 1 << i)])
    steps = (parts.withColumn("total", F.array(*[in_all_orders(1 << i) for i in range(n)]))
             .withColumn("filter_order", F.explode(F.array(*[F.lit("".join(p)) for p in permutations(letters)])))
             .withColumn("bits", F.transform(F.split("filter_order", ""), lambda letter: bit_of[letter]))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
             .withColumn("bit", F.get("bits", F.col("step") - 1))
             .withColumn("before", F.aggregate(F.slice("bits", F.lit(1), F.col("step") - 1), F.lit(0),
                                               lambda a, b: a + b)))
    before, bit = F.col("before"), F.col("bit")
    removed = drop("documents", before, bit)
    return steps.select(
        "part", "filter_order", "step", F.get("documents", before.bitwiseOR(bit)).alias("kept"),
        removed.alias("removed"),
        (drop("documents", F.lit(0), bit) - removed).alias("redundant"),
        drop("documents", F.lit(every) - bit, bit).alias("unique_fails"),
        drop("good", before, bit).alias("good_lost"), drop("toxic", before, bit).alias("toxic_lost"),
        F.get("total", F.instr(F.lit(letters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1)
        .alias("shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source in all 120 orders: short texts (A), few different words (B), many
    capitals (C), symbols (D) and texts seen before (E)."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"))
    filters = {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 2 * F.col("n_points"),
        "D": F.col("n_symbols") > 0,
    }
    labels = read_table(spark, data_dir, "labels")
    return filter_orders(failed_sets(count_texts(docs), labels, filters), "ABCDE")
