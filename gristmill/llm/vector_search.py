"""Nearest neighbours from a robust-pruned directed graph per shard.

Equal vectors are indexed once. Distinct vectors are dealt to shards by a hash;
a shard holds a bounded number of them and is indexed by one task. The graph
starts at random. Every vector then searches the graph greedily from its
middle, and of what it met it keeps the nearest neighbours, leaving out those that
are clearly nearer to a neighbour already kept than to the vector itself; the
factor ``spread`` relaxes that rule and so keeps some long edges. Kept edges
also run back, pruned by the same rule.

Each shard is asked for every query by beam search and ranks what it found by
exact distance on the original vectors. Queries come in blocks of bounded size,
and each block meets each finished graph in a task of its own. The best of all
shards are merged and equal vectors take their places again by id.

Vectors that are null, all zero, or hold null or non-finite values take no part.
Vectors of different lengths never meet. Rows that repeat an id count once per
vector. An empty table, or one without queries, gives an empty result. Only
``vec_id`` and ``embedding`` are read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from gristmill.llm.columns import read_table, stored
from gristmill.session import ship_package

SHARD = 8192
BLOCK = 32768
AT_ONCE = 256
ROUNDS = 4


class VectorGraph:
    """A directed graph over the rows of ``x``; every row has at most ``degree`` neighbours.

    With the ``edges`` of a finished graph over the same rows, nothing is built again.
    """

    def __init__(self, x: np.ndarray, degree: int = 32, beam: int = 64, spread: float = 1.2, seed: int = 3,
                 edges: np.ndarray | None = None):
        self.x, self.degree = x.astype(np.float32), min(degree, max(1, len(x) - 1))
        self.start = int(((self.x - self.x.mean(0)) ** 2).sum(1).argmin())
        if edges is not None:
            self.edges, self.degree = edges, edges.shape[1]
            return
        rng, n = np.random.default_rng(seed), len(x)
        self.edges = rng.integers(0, n, (n, self.degree))
        for factor in (1.0, spread):
            # Edges run back after each of a few rounds, so that later points already find earlier ones.
            for points in np.array_split(rng.permutation(n), ROUNDS):
                for i in range(0, len(points), AT_ONCE):
                    part = points[i:i + AT_ONCE]
                    met, _ = self.search(self.x[part], beam)
                    self.edges[part] = self._prune(part, np.concatenate([met, self.edges[part]], 1), factor)
                self._link_back(points, factor)

    def _distances(self, to: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distance from each row of ``to`` to its own row of ``ids``."""
        apart = self.x[ids] - to[:, None]
        return np.einsum("qkd,qkd->qk", apart, apart)

    def _prune(self, points: np.ndarray, ids: np.ndarray, factor: float) -> np.ndarray:
        """Up to ``degree`` neighbours for each point; free places repeat the nearest one."""
        ids = np.sort(ids, 1)
        apart = self.x[ids] - self.x[points][:, None]  # seen from the point, so that tiny distances stay exact
        away = np.einsum("qkd,qkd->qk", apart, apart)
        between = factor * factor * (away[:, :, None] + away[:, None] - 2 * apart @ apart.transpose(0, 2, 1))
        away[(ids == points[:, None]) | np.pad(ids[:, 1:] == ids[:, :-1], ((0, 0), (1, 0)))] = np.inf
        rows, out = np.arange(len(points)), np.empty((len(points), self.degree), np.int64)
        for k in range(self.degree):
            best = away.argmin(1)
            open_ = np.isfinite(away[rows, best])
            out[:, k] = np.where(open_, ids[rows, best], out[:, 0] if k else ids[rows, best])
            if not open_.any():
                out[:, k:] = out[:, k:k + 1]
                break
            away[(between[rows, best] <= away) & open_[:, None]] = np.inf
            away[rows, best] = np.inf
        return out

    def _link_back(self, points: np.ndarray, factor: float) -> None:
        """Offer every point to its neighbours, at most ``degree`` new ones to each, and prune those."""
        pairs = np.unique(np.stack([self.edges[points].ravel(), np.repeat(points, self.degree)], 1), axis=0)
        targets, first, counts = np.unique(pairs[:, 0], return_index=True, return_counts=True)
        place = np.arange(len(pairs)) - np.repeat(first, counts)
        offered = np.repeat(targets[:, None], self.degree, 1)  # a point itself is no neighbour and falls out
        fits = place < self.degree
        offered[np.repeat(np.arange(len(targets)), counts)[fits], place[fits]] = pairs[fits, 1]
        for i in range(0, len(targets), AT_ONCE):
            part = targets[i:i + AT_ONCE]
            self.edges[part] = self._prune(part, np.concatenate([self.edges[part], offered[i:i + AT_ONCE]], 1), factor)

    def search(self, queries: np.ndarray, beam: int, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest rows that a greedy walk meets, nearest first, with squared distances."""
        q, n = len(queries), len(self.x)
        beam = min(beam, n)
        rows = np.arange(q)[:, None]
        seen = np.zeros((q, n), bool)
        ids = np.full((q, beam), self.start)
        away = np.full((q, beam), np.inf, np.float32)
        away[:, 0] = self._distances(queries, ids[:, :1])[:, 0]
        seen[:, self.start] = True
        walked = ~np.isfinite(away)
        while not walked.all():
            next_ = np.argsort(np.where(walked, np.inf, away), 1)[:, :width]
            fresh = ~walked[rows, next_]
            walked[rows, next_] = True
            near = self.edges[ids[rows, next_]].reshape(q, -1)
            new = np.repeat(fresh, self.degree, 1) & ~seen[rows, near]
            order = np.argsort(near, 1)
            ranked = near[rows, order]
            double = np.zeros_like(new)
            double[rows, order[:, 1:]] = (ranked[:, 1:] == ranked[:, :-1]) & new[rows, order[:, :-1]]
            new &= ~double
            seen[rows, near] = True
            found = np.where(new, self._distances(queries, near), np.inf)
            all_ids, all_away = np.concatenate([ids, near], 1), np.concatenate([away, found], 1)
            best = np.argsort(all_away, 1, kind="stable")[:, :beam]
            ids, away = all_ids[rows, best], all_away[rows, best]
            walked = np.concatenate([walked, ~new], 1)[rows, best] | ~np.isfinite(away)
        return ids, away


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return np.asarray(values.flatten()).reshape(len(values), -1)


def _in_order(points: pa.Table) -> pa.Table:
    return points.sort_by([("least", "ascending"), ("vector_id", "ascending")])


def _index_shard(points: pa.Table) -> pa.Table:
    """Add each point's ``edges``: places of its neighbours among the shard's points in order."""
    points = _in_order(points)
    edges = VectorGraph(_matrix(points["embedding"])).edges.astype("<i4")
    return points.append_column("edges", pa.array([e.tobytes() for e in edges], pa.binary()))


def _search_shard(k: int, beam: int):
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        parts = []
        if len(points) and len(queries):
            points = _in_order(points)
            least = points["least"].to_numpy()
            x, q = _matrix(points["embedding"]), _matrix(queries["embedding"])
            ids, query_ids = points["vector_id"].to_numpy(), queries["vector_id"].to_numpy()
            edges = np.frombuffer(b"".join(points["edges"].to_pylist()), "<i4").reshape(len(x), -1)
            graph = VectorGraph(x, edges=edges.astype(np.int64))
            for i in range(0, len(q), AT_ONCE):
                part = q[i:i + AT_ONCE]
                found, away = graph.search(part.astype(np.float32), beam)
                exact = np.sqrt(((x[found].astype(float) - part[:, None].astype(float)) ** 2).sum(2))
                exact[~np.isfinite(away)] = np.inf
                best = np.lexsort((least[found], exact), axis=1)[:, :k]
                score = np.take_along_axis(exact, best, 1)
                real = np.isfinite(score)
                parts.append((np.broadcast_to(query_ids[i:i + AT_ONCE, None], best.shape)[real],
                              ids[np.take_along_axis(found, best, 1)][real], score[real]))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[], [], []]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("asked", "vector_id", "score"), columns, types)})

    return search


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, beam: int = 256, shard: int = SHARD,
                       block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` holds, by Euclidean distance."""
    e = F.col("embedding")
    fit = (F.size(e) > 0) & F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) \
        & F.exists(e, lambda v: v != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & e.isNotNull() & fit).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks"))
    distinct = stored(rows.groupBy("embedding").agg(F.min("vec_id").alias("vector_id"), F.max("asks").alias("asks")),
                      "distinct-vectors")
    # An id may stand on several vectors, so a vector is named by its place, not by its least id alone.
    named = stored(distinct.withColumn("least", F.col("vector_id"))
                   .withColumn("vector_id", F.monotonically_increasing_id()), "named-vectors")
    members = stored(rows.join(named.select("embedding", "vector_id"), "embedding")
                     .select("vector_id", "vec_id", "asks").distinct(), "vector-members")
    shards = max(1, math.ceil(named.count() / shard))
    length = F.size("embedding")
    points = named.withColumn("shard", F.pmod(F.xxhash64("vector_id"), F.lit(shards))).withColumn("length", length)
    asking = named.where("asks").withColumn("length", length)
    blocks = max(1, math.ceil(asking.count() / block))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = asking.withColumn("block", F.pmod(F.xxhash64("vector_id"), F.lit(blocks))).withColumn("shard", each(shards))
    ship_package(vectors.sparkSession)
    columns = ["length", "shard", "vector_id", "least", "embedding"]
    wanted = points.join(F.broadcast(asking.select("length").distinct()), "length", "left_semi").select(columns)
    graphs = wanted.groupBy("length", "shard").applyInArrow(
        _index_shard, StructType([*wanted.schema, StructField("edges", BinaryType())]))
    keys = ["length", "shard", "block"]
    found = (graphs.withColumn("block", each(blocks)).groupBy(keys)
             .cogroup(asked.select("block", *columns).groupBy(keys))
             .applyInArrow(_search_shard(k + 1, beam), "asked long, vector_id long, score double"))
    first = lambda keys, order, n: F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) <= n
    # A vector's own copies come with it, and the query itself is one of them: k + 1 of each are enough.
    few = members.select("vector_id", "vec_id", first(["vector_id"], ["vec_id"], k + 1).alias("few")).where("few")
    best = (found.join(few, "vector_id").select("asked", "vec_id", "score", first(
        ["asked"], ["score", "vec_id"], k + 1).alias("few")).where("few").drop("few"))
    queries = members.where("asks").select(F.col("vector_id").alias("asked"), F.col("vec_id").alias("query_id"))
    ranked = best.join(queries, "asked").where("vec_id != query_id").withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, searched among all others."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
