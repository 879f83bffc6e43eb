"""Connected components of a graph that may be far larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.columns import join_dealt, stored


def _with_least(edges: DataFrame, total: int) -> DataFrame:
    """Both directions of each edge as (node, other), with the least node of the neighbourhood, node included."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"), F.count("*").alias("n"))
    return join_dealt(both, least, "node", 2 * total)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least member, for every node of the edges (a, b).

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its least neighbour, then itself and its smaller neighbours.
    Neighbourhoods are only ever reduced to their minimum, and the edges of a node
    with very many neighbours are dealt over many tasks. Each round starts from files.
    """
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    now, before = state(edges), None
    while now != before:
        total = max(1, now[0])
        larger = (_with_least(edges, total).where("other > node")
                  .select(F.col("other").alias("a"), F.col("least").alias("b")).where("a != b").distinct())
        smaller = larger.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        hung = join_dealt(larger, smaller, "a", total).select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct("a", F.col("least").alias("b")))).alias("e")).select("e.*").where("a != b").distinct()
        edges = stored(hung, "edges")
        now, before = state(edges), now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
