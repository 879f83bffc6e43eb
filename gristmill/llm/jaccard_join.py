"""Join documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

1. Texts with the same set of shingles are one class. Only classes are compared,
   so thousands of copies cost as much as one text.
2. Each class gets MinHash values. Bands of them find candidates: classes that
   agree on a whole band share a bucket.
3. Within a bucket, values are compared a few at a time. After each batch, the
   posterior probability that the pair reaches the threshold follows from the
   number of agreements, and pairs below the tolerance are dropped. What is left
   joins classes into groups; a bucket only reports a tree of its pairs.
4. Each group's shingles are brought together once. All its pairs pass through
   the same pruning, and the rest is verified exactly on the full sets.

A bucket or group with more classes than fit in a task is cut into blocks, and
every two blocks meet in a task of their own. No step makes a row for each pair:
tasks return a count of links for each class and a tree of the links.

A text of fewer than five words has one shingle, all its words. Texts without
words, nulls included, are one class without links. Repeated rows are copies.
An empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.columns import by_slot, let, read_table, stored, words_of
from gristmill.llm.components import connected_components
from gristmill.session import ship_package

SHINGLE, THRESHOLD = 5, 0.8
BANDS, BAND_VALUES = 24, 5
VALUES = BANDS * BAND_VALUES
BATCH = 20
TOLERANCE = 1e-4
BLOCK = 4096


def shingles(text: Column) -> Column:
    """The sorted distinct 64-bit hashes of all runs of five words."""
    return let(words_of(F.lower(text)), lambda w: F.when(F.size(w) > 0, F.sort_array(F.array_distinct(F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, SHINGLE)])),
        1, F.greatest(F.lit(1), F.size(w) - SHINGLE + 1))))).otherwise(F.array().cast("array<long>")))


def _class_of(own: Column) -> Column:
    """A 128-bit name for a set of shingles."""
    return F.concat(F.hex(F.xxhash64(F.lit(1), own)), F.lit("-"), F.hex(F.xxhash64(F.lit(2), own)))


def least_agreements(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After n compared values, the fewest agreements that keep a pair.

    With a uniform prior, the chance that the similarity reaches the threshold
    after m agreements of n is that of at most m successes in n + 1 trials.
    """
    out = {}
    for n in range(BATCH, VALUES + 1, BATCH):
        chance = 0.0
        for m in range(n + 1):
            chance += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if chance >= tolerance:
                out[n] = m
                break
    return out


_LEAST = least_agreements()
_RNG = np.random.default_rng(2)
_TURN = (_RNG.integers(0, 1 << 32, (2, VALUES), np.uint64).astype(np.uint32) | np.array([[1], [0]], np.uint32))


def min_hashes(own: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set of 64-bit hashes."""
    low = (own ^ (own >> np.uint64(32))).astype(np.uint32)
    out = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 4096):
        mixed = (low[None, i:i + 4096] ^ _TURN[1][:, None]) * _TURN[0][:, None]
        mixed ^= mixed >> np.uint32(15)
        out = np.minimum(out, (mixed * np.uint32(0x2C1B3C6D)).min(1))
    return out


def likely(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Indices of ``others`` that may still be similar to ``one`` after all values were compared."""
    left, agreed = np.arange(len(others)), np.zeros(len(others), np.int64)
    for n, least in _LEAST.items():
        agreed = agreed + (others[left, n - BATCH:n] == one[n - BATCH:n]).sum(1)
        keep = agreed >= least
        left, agreed = left[keep], agreed[keep]
    return left


def _bucket_tree(nodes: list[int], values: np.ndarray, _: list, __: np.ndarray) -> list[tuple]:
    """Edges that join the classes of a bucket wherever a pair survives; pairs already joined are not compared."""
    group = np.arange(len(nodes))
    edges = []
    for i in range(len(nodes)):
        others = np.flatnonzero(group != group[i])
        if not len(others):
            break
        for j in others[likely(values[i], values[others])].tolist():
            if group[j] != group[i]:
                edges.append((nodes[i], nodes[j], 0))
                group[group == group[j]] = group[i]
    return edges


def _verified_links(nodes: list[int], values: np.ndarray, sets: list[np.ndarray], side: np.ndarray) -> list[tuple]:
    """Exact links within a group: a tree of them, and for each class the number of its links.

    ``side`` tells the two blocks of a task apart; if there are two, only pairs across them are counted.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    stops = np.cumsum(sizes)
    codes = np.split(codes, stops[:-1])
    across, here = len(np.unique(side)) > 1, np.zeros(int(max(c.max() for c in codes)) + 1, np.int32)
    links, group, rows = np.zeros(len(nodes), np.int64), np.arange(len(nodes)), []
    for i in range(len(nodes)):
        later = np.arange(i + 1, len(nodes))
        later = later[side[later] != side[i]] if across else later
        later = later[likely(values[i], values[later])] if len(later) else later
        if not len(later):
            continue
        here[codes[i]] = 1
        common = np.add.reduceat(here[np.concatenate([codes[j] for j in later])],
                                 np.cumsum(sizes[later]) - sizes[later])
        here[codes[i]] = 0
        found = later[common >= THRESHOLD * (sizes[i] + sizes[later] - common) - 1e-9]
        links[i] += len(found)
        links[found] += 1
        for j in found.tolist():
            if group[j] != group[i]:
                rows.append((nodes[i], nodes[j], 0))
                group[group == group[j]] = group[i]
    return rows + [(nodes[i], nodes[i], int(n)) for i, n in enumerate(links.tolist()) if n]


def _in_groups(rows: DataFrame, members: Column, work: Callable) -> DataFrame:
    """Run ``work`` on the classes of each ``key``; ``members`` is the number of classes the key has.

    Keys of more than BLOCK classes are cut into blocks that meet in pairs. Rows
    are sorted by task key, so a worker only holds the classes of one at a time.
    """
    blocks = F.ceil(members / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    spread = (rows.withColumn("_blocks", blocks).withColumn("_own", own).withColumn("_met", met)
              .select(F.xxhash64("key", F.least("_own", "_met"), F.greatest("_own", "_met")).alias("task"),
                      F.col("_own").alias("side"), "node", "values",
                      *[c for c in ("own_shingles",) if c in rows.columns]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(held: list[pa.Table]) -> pa.RecordBatch:
            table = pa.concat_tables(held)
            first = {n: i for i, n in reversed(list(enumerate(table["node"].to_pylist())))}
            table = table.take(sorted(first.values()))
            values = np.frombuffer(b"".join(table["values"].to_pylist()), "<u4").reshape(-1, VALUES)
            sets = [np.asarray(s.values) for s in table["own_shingles"]] if "own_shingles" in table.column_names else []
            found = work(table["node"].to_pylist(), values, sets, table["side"].to_numpy())
            a, b, n = zip(*found) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                               pa.array(n, pa.int64())], ["a", "b", "links"])

        held, task = [], None
        for batch in batches:
            keys = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for i, j in zip(cuts, cuts[1:]):
                if i == j:
                    continue
                if held and keys[i] != task:
                    yield finish(held)
                    held = []
                task = keys[i]
                held.append(pa.Table.from_batches([batch.slice(i, j - i)]))
        if held:
            yield finish(held)

    ship_package(rows.sparkSession)
    return (spread.repartition("task").sortWithinPartitions("task")
            .mapInArrow(run, "a long, b long, links long"))


def _with_values(classes: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            flat, stops = np.asarray(column.flatten()).view(np.uint64), np.asarray(column.offsets) - column.offsets[0].as_py()
            values = [min_hashes(flat[a:b]).tobytes() if b > a else None for a, b in zip(stops, stops[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values, pa.binary())],
                                             ["doc_id", "name", "values"])

    ship_package(classes.sparkSession)
    return classes.mapInArrow(add, "doc_id long, name string, values binary")


def _named(docs: DataFrame) -> DataFrame:
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), shingles(F.col("text")).alias("own_shingles"))
    return own.select("doc_id", _class_of(F.col("own_shingles")).alias("name"), "own_shingles")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document: ``name`` (its class), ``group_name`` (of all classes linked to it) and ``n_links`` (its class's
    links to other classes)."""
    signed = stored(_with_values(_named(docs)), "min-hashes")
    classes = stored(signed.where("values IS NOT NULL").groupBy("name").agg(
        F.min("doc_id").alias("doc_id"), F.first("values").alias("values"))
        .withColumn("node", F.monotonically_increasing_id()), "text-classes")
    band = lambda b: F.xxhash64(b, F.call_function("substring", F.col("values"), b * (4 * BAND_VALUES) + 1,
                                                   F.lit(4 * BAND_VALUES)))
    banded = classes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("key"))
    # Buckets with the same members would find the same pairs, so one of them is enough.
    full = (banded.groupBy("key").agg(F.count("*").alias("members"), F.min("node").alias("least"),
                                      F.sum(F.shiftright(F.xxhash64("node"), 20)).alias("mark")).where("members > 1")
            .groupBy("members", "least", "mark").agg(F.min("key").alias("key")).select("key", "members"))
    pairs = stored(banded.join(stored(full, "buckets"), "key"), "bucket-members")
    compared = by_slot(classes.select("node", "values"), pairs, "node")[0].join(pairs, "node")
    groups = stored(connected_components(_in_groups(compared, F.col("members"), _bucket_tree)), "candidate-groups")
    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("members")), "component").select(
        "node", F.col("component").alias("key"), "members")
    chosen = stored(by_slot(classes, sized, "node")[0].join(sized, "node"), "candidates")
    texts = by_slot(docs.select("doc_id", "text"), chosen, "doc_id")[0]
    # One document speaks for its class, so copies do not send their shingles too. Within a struct, null ids are equal.
    one = F.struct("doc_id", "name").alias("one")
    again = _named(texts).select(one, "own_shingles").dropDuplicates(["one"])
    links = stored(_in_groups(chosen.select("*", one).join(again, "one"), F.col("members"), _verified_links), "links")
    counted = links.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    linked = (counted.join(connected_components(links.where("a != b").select("a", "b")), "node")
              .join(chosen.select("node", "name"), "node").select("name", "component", "n_links"))
    group = F.coalesce(F.col("component").cast("string"), F.col("name"))
    return signed.join(stored(linked, "linked-classes"), "name", "left").select(
        "doc_id", "name", group.alias("group_name"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` (the least id of its group of similar documents), ``copy_of`` (the least id with the
    same shingles) and ``n_links`` (how many different texts are similar to it)."""
    found = stored(similar_documents(docs), "similar-documents")
    first = lambda column, name: found.groupBy(column).agg(F.min("doc_id").alias(name))
    return (found.join(first("group_name", "class_id"), "group_name").join(first("name", "copy_of"), "name")
            .select("doc_id", "class_id", "copy_of", "n_links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group: that with the least id, documents without an id last.

    Most ids belong to one document that stays, and those documents are passed on
    as they are. The others, told apart by their shingles where ids repeat, are
    matched with the list of documents that stay.
    """
    found = stored(similar_documents(docs).select("doc_id", "name", "group_name"), "similar-documents")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "name")
    stays = found.groupBy("group_name").agg(F.min(order).alias("first"), F.count("*").alias("n"))
    alone = F.col("n") == 1
    stays = stored(stays.select("first.doc_id", "first.name", alone.alias("alone")), "documents-that-stay")
    single = stays.where("alone AND doc_id IS NOT NULL").select("doc_id")
    unclear = found.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id").union(
        found.select("doc_id").exceptAll(single))
    maybe, clear = by_slot(docs, unclear, "doc_id")
    named = maybe.select(F.struct(*docs.columns).alias("row"), "doc_id",
                         _class_of(shingles(F.col("text"))).alias("name"))
    right = stays.select(F.col("doc_id").alias("_id"), F.col("name").alias("_name"))
    told = named.join(right, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("name") == F.col("_name")),
                      "left_semi").dropDuplicates(["doc_id", "name"])
    return clear.unionByName(told.select("row.*"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to, and its number of links."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
