"""Operators on long token sequences stored as (key, pos, value) rows.

A single file can hold a large share of all tokens, so nothing here partitions
by file alone. Looking back k positions is done in fixed blocks of positions:
the last k rows of each block are copied into the next block as a halo, so every
block is an independent window task of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 65_536


def preceding_values(long_df: DataFrame, key: str, pos: str, value: str, k: int, name: str = "prev",
                     block: int = BLOCK) -> DataFrame:
    """Add ``name``: the array of up to ``k`` values before each row within its key, oldest first.

    Positions must run 0..n-1 within each key.
    """
    if block < k:
        raise ValueError("block must be at least k")
    blk = F.floor(F.col(pos) / F.lit(block))
    own = long_df.withColumn("_blk", blk).withColumn("_halo", F.lit(False))
    halo = (long_df.where(F.pmod(F.col(pos), F.lit(block)) >= F.lit(block - k))
            .withColumn("_blk", blk + 1).withColumn("_halo", F.lit(True)))
    w = Window.partitionBy(key, "_blk").orderBy(pos).rowsBetween(-k, -1)
    return (own.unionByName(halo).withColumn(name, F.collect_list(value).over(w))
            .where(~F.col("_halo")).drop("_blk", "_halo"))


def gather_sequence(long_df: DataFrame, key: str, pos: str, value: str, name: str) -> DataFrame:
    """One row per key with its values in position order (the per-key output itself is one array)."""
    return (long_df.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(value).alias("v")))).alias("_s"))
            .select(key, F.transform("_s", lambda s: s["v"]).alias(name)))


def values_in_context(pieces: DataFrame, keys: Sequence[str], start: str, values: str, k: int, pos: str = "pos",
                      value: str = "value", name: str = "prev", block: int = BLOCK) -> DataFrame:
    """One row per value (keys, ``pos``, ``value``) with ``name``, the up to ``k`` values before it, oldest first.

    ``pieces`` are arrays of values, none of them empty, that follow each other within their keys; ``start`` is the
    position of a piece's first value. Whole pieces are shuffled, which takes a fraction of the room of single values.
    A piece belongs to the block of positions that it starts in, and its last values go to the next pieces' block as well.
    """
    if block < k:
        raise ValueError("block must be at least k")
    size, first = F.size(values), F.col(start).cast("long")
    block_of = lambda p: F.floor(p / F.lit(block))
    tail = F.least(size, F.lit(k))
    own = F.struct(first.alias("s"), F.lit(True).alias("own"), F.col(values).alias("v"))
    halo = F.struct((first + size - tail).alias("s"), F.lit(False).alias("own"), F.slice(values, size - tail + 1, tail).alias("v"))
    spread = pieces.select(*keys, block_of(first).alias("_own"), own.alias("_p"), halo.alias("_h"), F.explode(F.array_distinct(
        F.array(block_of(first), block_of(first + size), block_of(first + size + k - 1)))).alias("_blk"))
    blocks = (spread.select(*keys, "_blk", F.when(F.col("_blk") == F.col("_own"), F.col("_p")).otherwise(F.col("_h")).alias("_p"))
              .groupBy(*keys, "_blk").agg(F.sort_array(F.collect_list("_p")).alias("_s")).where(F.exists("_s", lambda p: p["own"])))
    flat = blocks.select(*keys, F.flatten(F.transform("_s", lambda p: p["v"])).alias("_all"),
                         F.get(F.filter("_s", lambda p: p["own"]), F.lit(0))["s"].alias("_from"),
                         F.aggregate(F.filter("_s", lambda p: ~p["own"]), F.lit(0), lambda n, p: n + F.size(p["v"])).alias("_lead"))
    rows = F.transform(F.sequence(F.col("_lead"), F.size("_all") - 1), lambda i: F.struct(
        (F.col("_from") + i - F.col("_lead")).cast("int").alias(pos), F.get("_all", i).alias(value),
        F.slice("_all", F.greatest(i - k, F.lit(0)) + 1, F.least(i, F.lit(k))).alias(name)))
    return flat.select(*keys, F.inline(rows))


def ngram_counts(ids_long: DataFrame, key: str, pos: str, value: str, max_order: int = 3) -> DataFrame:
    """(order, context, target, n, p) for contexts of 0..max_order-1 preceding values, never crossing keys."""
    return count_ngrams(preceding_values(ids_long, key, pos, value, max_order - 1), value, max_order)


def count_ngrams(with_prev: DataFrame, value: str, max_order: int = 3) -> DataFrame:
    """The table of ``ngram_counts`` from values that already have their ``max_order - 1`` preceding ones in ``prev``."""
    orders = F.array(*[F.struct(F.lit(k).alias("order"),
                                F.slice(F.col("prev"), F.greatest(F.size("prev") - F.lit(k - 2), F.lit(1)), k - 1)
                                .alias("context") if k > 1 else F.array().cast("array<int>").alias("context"),
                                (F.size("prev") >= F.lit(k - 1)).alias("ok"))
                       for k in range(1, max_order + 1)])
    long = with_prev.select(F.col(value).alias("target"), F.inline(orders)).where("ok")
    counts = long.groupBy("order", "context", "target").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("order", "context").agg(F.sum("n").alias("_t"))
    return (counts.join(totals, ["order", "context"])
            .select(F.col("order").cast("int"), F.col("context").cast("array<int>"), F.col("target").cast("int"),
                    "n", (F.col("n") / F.col("_t")).alias("p")))


def top_k_candidates(table: DataFrame, group: list[str], k: int, weight: str = "p", item: str = "target",
                     name: str = "rank") -> DataFrame:
    """The ``k`` heaviest items per group (ties: smaller item), with their share among the kept ones.

    Planned as a window group limit: each task keeps at most k rows per group
    before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col(weight).desc(), F.col(item).asc())
    kept = table.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    wg = Window.partitionBy(*group)
    wc = wg.orderBy(name).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (kept.withColumn("_tot", F.sum(weight).over(wg))
            .withColumn("share", F.col(weight) / F.col("_tot"))
            .withColumn("cum_share", F.sum(weight).over(wc) / F.col("_tot"))
            .withColumn("kept", F.count(F.lit(1)).over(wg)).drop("_tot"))


def draw_from_candidates(cands: DataFrame, group: list[str], u_col: str, item: str = "target",
                         rank: str = "rank") -> DataFrame:
    """Per group, the first item (by rank) whose running share exceeds u; the last kept item
    is taken when rounding leaves every running share at or below u."""
    hit = (F.col("cum_share") > F.col(u_col)) | (F.col(rank) == F.col("kept"))
    return (cands.where(hit).groupBy(*group)
            .agg(F.min_by(F.col(item), F.col(rank)).alias(item)))


#: How much the shorter context may weigh, as a multiple of the number of different followers.
WEIGHTS = [2.0 ** i for i in range(-2, 13)]


def fit_backoff_weights(ngrams: DataFrame, vocabulary_size: int, max_order: int = 3) -> list[float]:
    """For each context length from 1 on, the weight of the shorter context that predicts the counted tokens best.

    Each token is predicted from the counts without itself. The counts of one length are read once, for all weights.
    """
    total = ngrams.where("order = 1").agg(F.sum("n")).first()[0] or 0
    shorter = ngrams.where("order = 1").select(F.col("context").alias("_c"), F.col("target").alias("_t"),
                                               (F.col("n") / F.lit(float(total + vocabulary_size - 1))).alias("_p"))
    found = []
    for order in range(2, max_order + 1):
        seen = ngrams.where(F.col("order") == order).select("context", "target", "n")
        after = seen.groupBy("context").agg(F.sum("n").alias("all"), F.count("*").alias("kinds"))
        last = F.slice("context", 2, order - 2) if order > 2 else F.array().cast("array<int>")
        rows = seen.join(after, "context").join(shorter, (last == F.col("_c")) & (F.col("target") == F.col("_t")))
        own = lambda w: ((F.col("n") - 1 + w * F.col("kinds") * F.col("_p")) / (F.col("all") - 1 + w * F.col("kinds")))
        losses = rows.agg(*[F.sum(-F.log(own(w)) * F.col("n")) for w in WEIGHTS]).first()
        best = min(range(len(WEIGHTS)), key=lambda i: losses[i] if losses[i] is not None else 0.0)
        found.append(WEIGHTS[best])
        shorter = rows.select(F.col("context").alias("_c"), F.col("target").alias("_t"), own(WEIGHTS[best]).alias("_p"))
    return found


def backoff_probabilities(asked: DataFrame, ngrams: DataFrame, vocabulary_size: int, weights: Sequence[float],
                          target: str = "target", context: str = "context", name: str = "probability") -> DataFrame:
    """Add the probability of ``target`` after the values in ``context`` (oldest first) to every row of ``asked``.

    ``ngrams`` is the table of ``ngram_counts``. With no context, one more occurrence is added to every word of the
    vocabulary. Each longer context then mixes what followed it with the probability from the shorter one, which
    weighs as much as the context had different followers, times its entry of ``weights``. So the probabilities of all
    words add up to 1 after any context, and none is 0. A context never seen changes nothing.
    """
    total = ngrams.where("order = 1").agg(F.sum("n")).first()[0] or 0
    singles = ngrams.where("order = 1").select(F.col("target").alias("_t"), F.col("n").alias("_n"))
    out = (asked.join(singles, F.col(target) == F.col("_t"), "left")
           .withColumn(name, (F.coalesce("_n", F.lit(0)) + 1) / F.lit(float(total + vocabulary_size))).drop("_t", "_n"))
    for order, weight in enumerate(weights, 2):
        seen = ngrams.where(F.col("order") == order).select(F.col("context").alias("_c"), F.col("target").alias("_t"), "n")
        after = seen.groupBy("_c").agg(F.sum("n").alias("_all"), (F.count("*") * weight).alias("_kinds"))
        own = F.when(F.size(context) >= order - 1, F.slice(context, -(order - 1), order - 1))
        keyed = out.withColumn("_own", own)
        out = (keyed.join(seen.withColumnRenamed("n", "_n"), (F.col("_own") == F.col("_c")) & (F.col(target) == F.col("_t")),
                          "left").drop("_c", "_t").join(after, F.col("_own") == F.col("_c"), "left")
               .withColumn(name, F.when(F.col("_all").isNull(), F.col(name)).otherwise(
                   (F.coalesce("_n", F.lit(0)) + F.col("_kinds") * F.col(name)) / (F.col("_all") + F.col("_kinds"))))
               .drop("_c", "_own", "_n", "_all", "_kinds"))
    return out
