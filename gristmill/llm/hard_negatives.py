"""Mine hard negatives: rows of another label that score almost as high as an anchor's own positives.

Rows are dealt to shards of bounded size. A task holds one shard and one block of
anchors and builds an inverted multi-index over the shard: each half of the vectors
has its own codebook, and a pair of codewords is a cell. With the greatest distance
from a codeword to its members, a codeword bounds the half score of all of them.
An anchor visits cells in order of the summed bounds, taken from a heap, and scores
every member exactly. It stops when no cell left can change its result, so results
are exact for any codebook.

First each anchor finds its positives, the best other rows of its label, in shards of
that label. Their scores then set the windows for negatives: scores between ``low``
and ``high`` percent of the positive's. All windows of an anchor are filled in one
visit to each shard. Shards only return the first few rows of each window, and the
best of those are the result.

Vectors hold whole numbers: each component is multiplied by ``scale`` and rounded
down. Scores are exact while they stay below 2^53. Rows with a null label, or with a
vector that is null, empty or holds null or non-finite values, take no part. Vectors of
different lengths never meet. Rows that repeat in full count once; if an id stands
on different rows, each counts by itself. An anchor without other rows of its label
has no result, and an empty table gives an empty one. Only ``vec_id``, ``label`` and
``embedding`` are read.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.llm.columns import stored
from gristmill.session import ship_package

SHARD = 16384
BLOCK = 16384
#: Codewords of each half, the rows of a shard that fit them, and the rows that an anchor scores at once.
CODEWORDS, FITTED_ON, AT_ONCE = 16, 4096, 512
#: Labels with more than this share of all rows are cut into shards, so at most this many labels are listed.
SHARES = 16384
FOUND = "anchor long, place int, score long, vec_id long, row long"


class Codebook:
    """Codewords for one half of the vectors, and bounds on what their members score."""

    def __init__(self, x: np.ndarray, rng: np.random.Generator):
        sample = x[rng.permutation(len(x))[:FITTED_ON]]
        self.words = sample[:CODEWORDS].copy()
        for _ in range(4):
            nearest = self._nearest(sample)
            for k in np.unique(nearest):
                self.words[k] = sample[nearest == k].mean(0)
        self.member_of = self._nearest(x)
        self.radius = np.zeros(len(self.words))
        np.maximum.at(self.radius, self.member_of, np.linalg.norm(x - self.words[self.member_of], axis=1))

    def _nearest(self, x: np.ndarray) -> np.ndarray:
        return ((self.words ** 2).sum(1) - 2 * x @ self.words.T).argmin(1)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest half score that members of each codeword can reach."""
        middle = queries @ self.words.T
        reach = np.linalg.norm(queries, axis=1)[:, None] * self.radius
        return middle - reach, middle + reach


class MultiIndex:
    """Rows of whole-number vectors by cell, searched for the best scores within windows."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, seed: int = 5):
        rng, self.half = np.random.default_rng(seed), x.shape[1] // 2
        self.books = [Codebook(x[:, :self.half], rng), Codebook(x[:, self.half:], rng)]
        cell = self.books[0].member_of * CODEWORDS + self.books[1].member_of
        order = np.argsort(cell, kind="stable")
        self.x, self.ids, self.rows, self.labels = x[order], ids[order], rows[order], labels[order]
        self.stops = np.searchsorted(cell[order], np.arange(CODEWORDS ** 2 + 1))

    def search(self, queries: np.ndarray, k: int, windows: list[np.ndarray], allowed) -> list[tuple]:
        """For each query and each of its windows (least and greatest score), the first ``k`` allowed rows.

        ``allowed(query, members)`` tells which members may be returned. Gives (query, window, score, id, row).
        """
        (low_1, high_1), (low_2, high_2) = (b.bounds(q) for b, q in zip(
            self.books, (queries[:, :self.half], queries[:, self.half:])))
        out = []
        for i, q in enumerate(queries):
            if len(windows[i]):
                best = self._visit(q, k, windows[i], (low_1[i], high_1[i], low_2[i], high_2[i]),
                                   lambda members: allowed(i, members))
                out += [(i, *b) for b in best]
        return out

    def _visit(self, q: np.ndarray, k: int, windows: np.ndarray, bounds: tuple, allowed) -> list[tuple]:
        low_1, high_1, low_2, high_2 = bounds
        first, second = np.argsort(-high_1), np.argsort(-high_2)
        floors, ceilings = windows.T
        floors = np.where(floors > ceilings, np.inf, floors)  # below zero a window has no scores
        needed, highest = floors.min(), ceilings.max()
        scores, members = np.zeros(0), np.zeros(0, np.int64)
        heap, waiting, n = [(-(high_1[first[0]] + high_2[second[0]]), 0, 0)], [], 0
        while heap or waiting:
            # Bounds are sums of rounded numbers and scores are whole, so one unit is room enough.
            done = not heap or -heap[0][0] + 1 < needed
            if waiting and (done or n >= AT_ONCE):
                new = np.concatenate([np.arange(a, b) for a, b in waiting])
                waiting, n = [], 0
                new = new[allowed(new)]
                score = self.x[new] @ q
                fits = (score >= needed) & (score <= highest)
                scores, members = np.concatenate([scores, score[fits]]), np.concatenate([members, new[fits]])
                order = np.lexsort((self.rows[members], self.ids[members], -scores))
                scores, members = scores[order], members[order]
                starts = np.searchsorted(-scores, -ceilings)
                # A window that is full needs no more than its last score; ties with it may still have a smaller id.
                last = np.where(starts + k <= len(scores), np.append(scores, -np.inf)[
                    np.minimum(starts + k - 1, len(scores))], -np.inf)
                needed = np.maximum(floors, last).min()
                keep = np.unique(np.minimum(starts[:, None] + np.arange(k), len(scores)))
                keep = keep[keep < len(scores)]
                scores, members = scores[keep], members[keep]
                continue
            if done:
                break
            _, i, j = heapq.heappop(heap)
            a, b = first[i], second[j]
            if j + 1 < len(second):
                heapq.heappush(heap, (-(high_1[a] + high_2[second[j + 1]]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(high_1[first[i + 1]] + high_2[b]), i + 1, 0))
            start, stop = self.stops[a * CODEWORDS + b:a * CODEWORDS + b + 2]
            if stop > start and low_1[a] + low_2[b] - 1 <= highest:
                waiting.append((start, stop))
                n += stop - start
        out = []
        for w, (floor, ceiling) in enumerate(windows):
            start = np.searchsorted(-scores, -ceiling)
            out += [(w, int(scores[m]), int(self.ids[members[m]]), int(self.rows[members[m]]))
                    for m in range(start, min(start + k, len(scores))) if scores[m] >= floor]
        return out


def _numbers(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    values = column.combine_chunks()
    return np.floor(np.asarray(values.flatten(), np.float64).reshape(len(values), -1) * scale)


def _searcher(k: int, scale: float, same_label: bool):
    """Search one shard for a block of anchors: their own label without windows, or other labels within windows."""
    def search(points: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(points) and len(anchors):
            ids, rows, labels = (points[c].to_numpy() for c in ("vec_id", "row", "label"))
            index = MultiIndex(_numbers(points["embedding"], scale), ids, rows, labels)
            own_row, own_label = anchors["row"].to_numpy(), anchors["label"].to_numpy()
            if same_label:
                windows = [np.array([[-np.inf, np.inf]])] * len(anchors)
                allowed = lambda i, m: (index.rows[m] != own_row[i]) & (index.labels[m] == own_label[i])
            else:
                windows = [np.array(w, float).reshape(-1, 2) for w in anchors["windows"].to_pylist()]
                allowed = lambda i, m: index.labels[m] != own_label[i]
            found = index.search(_numbers(anchors["embedding"], scale), k, windows, allowed)
            found = [(own_row[i], *rest) for i, *rest in found]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.table({n: pa.array([r[c] for r in found], t) for c, (n, t) in enumerate(
            zip(("anchor", "place", "score", "vec_id", "row"), types))})

    return search


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each key with their ``rank``; each task drops the others before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its positives, the first ``negatives`` rows of other labels within the window."""
    e = F.col("embedding")
    fit = (F.size(e) > 0) & F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & e.isNotNull() & fit)
                  .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding",
                          is_anchor.alias("asks")).distinct()
                  .withColumn("row", F.monotonically_increasing_id()).withColumn("length", F.size("embedding")),
                  "labelled-vectors")
    ship_package(vectors.sparkSession)
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(1, math.ceil(asking / BLOCK))
    anchors = stored(rows.where("asks").withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")),
                     "anchors")
    upto = lambda n: F.explode(F.sequence(F.lit(0), n - 1))

    def meet(points: DataFrame, asking: DataFrame, keys: list[str], k: int, same_label: bool) -> DataFrame:
        points = points.withColumn("block", upto(F.lit(blocks)))
        return (points.groupBy(keys).cogroup(asking.groupBy(keys))
                .applyInArrow(_searcher(k, scale, same_label), FOUND))

    big = rows.groupBy("label").count().where(F.col("count") * SHARES > total).select(
        "label", F.ceil(F.col("count") / SHARD).cast("int").alias("shards"))
    cut = lambda df: df.join(F.broadcast(big), "label", "left").withColumn("shards", F.coalesce("shards", F.lit(1)))
    own = meet(cut(rows).withColumn("shard", F.pmod(F.xxhash64("row"), "shards").cast("int")),
               cut(anchors).withColumn("shard", upto(F.col("shards"))), ["length", "label", "shard", "block"],
               positives, True)
    chosen = stored(_first(own, ["anchor"], positives), "positives")
    windows = F.transform("positives", lambda p: F.array(
        F.ceil(low * p["score"] / F.lit(100)), F.floor(high * p["score"] / F.lit(100))))
    shards = max(1, math.ceil(total / SHARD))
    asking = (chosen.groupBy(F.col("anchor").alias("row"))
              .agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("positives"))
              .select("row", windows.alias("windows")).join(anchors, "row"))
    others = meet(rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")),
                  asking.withColumn("shard", upto(F.lit(shards))), ["length", "shard", "block"], negatives, False)
    best = _first(others, ["anchor", "place"], negatives).select(
        "anchor", (F.col("place") + 1).alias("positive"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    of = chosen.select("anchor", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"),
                       F.col("score").alias("positive_score"))
    named = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return best.join(of, ["anchor", "positive"]).join(named, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
