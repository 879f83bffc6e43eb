"""Global row positions, prefix sums, cuts and batches without a single-partition sort.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. Here rows are first cut into buckets by ranges of the leading order
column (bounds from the data, or fixed bounds when the column is a uniform
value in [0, 1)). Bucket sizes are counted in one small aggregate, turned into
offsets on the driver (one number per bucket, so bounded by the bucket count),
and each bucket is numbered by its own window task. The order must be total;
ties in the leading column always share a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 1024
SAMPLE_PER_BUCKET = 64
#: A slice that ends before this row is found by a bounded sort.
MAX_SLICE_SORT = 100_000
_BUCKET = "__bucket"


def _tree(col: Column, bounds: list, lo: int, hi: int) -> Column:
    """Balanced comparison tree: the index of the bucket that ``col`` falls in.

    Bucket i holds values v with bounds[i-1] < v <= bounds[i]; the last bucket
    holds everything above the last bound.
    """
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(col <= F.lit(bounds[mid]), _tree(col, bounds, lo, mid)).otherwise(
        _tree(col, bounds, mid + 1, hi))


def _bucket_count(n: int, rows_per_bucket: int) -> int:
    return max(1, min(MAX_BUCKETS, math.ceil(n / max(1, rows_per_bucket))))


def _struct_bucket(df: DataFrame, cols: Sequence[str], n: int, b: int) -> tuple[Column, int]:
    """Buckets over a composite key: sampled bounds compared as structs, so one hot
    leading value can still be cut into several buckets."""
    frac = min(1.0, b * SAMPLE_PER_BUCKET / max(n, 1))
    sample = sorted(tuple(r) for r in df.select(*cols).sample(False, frac, seed=11).collect()
                    if all(v is not None for v in r))
    if not sample:
        return F.lit(0), 1
    picks = sorted(set(sample[min(len(sample) - 1, (i * len(sample)) // b)] for i in range(1, b)))
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)])
    bounds = [F.struct(*[F.lit(v).cast(df.schema[c].dataType).alias(f"k{i}") for i, (c, v) in
                         enumerate(zip(cols, t))]) for t in picks]

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key <= bounds[mid], tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return tree(0, len(bounds)), len(bounds) + 1


def bucket_column(df: DataFrame, first, n: int, *, uniform: bool = False,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[Column, int]:
    """A bucket expression over the leading order column (or all order columns when a
    list is given), and the number of buckets."""
    b = _bucket_count(n, rows_per_bucket)
    if b == 1:
        return F.lit(0), 1
    if not isinstance(first, str):
        if len(first) > 1 and not uniform:
            return _struct_bucket(df, list(first), n, b)
        first = first[0]
    if uniform:
        return F.least(F.floor(F.col(first) * b).cast("int"), F.lit(b - 1)), b
    if isinstance(df.schema[first].dataType, NumericType):
        probs = [i / b for i in range(1, b)]
        bounds = df.approxQuantile(first, probs, 1.0 / (4 * b))
    else:
        frac = min(1.0, b * SAMPLE_PER_BUCKET / max(n, 1))
        sample = sorted(r[0] for r in df.select(first).sample(False, frac, seed=11).collect()
                        if r[0] is not None)
        bounds = [sample[min(len(sample) - 1, (i * len(sample)) // b)] for i in range(1, b)] if sample else []
    bounds = sorted(set(bounds))
    if not bounds:
        return F.lit(0), 1
    return _tree(F.col(first), bounds, 0, len(bounds)), len(bounds) + 1


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def prefix_sum(df: DataFrame, order: Sequence[str], weight: str | None, name: str, *,
               uniform: bool = False, rows_per_bucket: int = ROWS_PER_BUCKET,
               composite: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows strictly before each row in ``order``.

    With ``weight=None`` every row weighs 1, which gives the 0-based position.
    With ``composite`` buckets are cut on the whole order key, for inputs where
    one leading value (one file, one system) may hold a large share of rows.
    """
    n = df.count()
    lead = list(order) if composite else order[0]
    bucket, nb = bucket_column(df, lead, n, uniform=uniform, rows_per_bucket=rows_per_bucket)
    tagged = df.withColumn(_BUCKET, bucket)
    w_expr = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    if nb == 1:
        offsets_expr = F.lit(0).cast("long")
    else:
        totals = dict(tagged.groupBy(_BUCKET).agg(F.sum(w_expr).alias("w")).collect())
        offsets, acc = [], 0
        for i in range(nb):
            offsets.append(acc)
            acc += int(totals.get(i, 0) or 0)
        offsets_expr = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                                    F.col(_BUCKET) + 1)
    win = Window.partitionBy(_BUCKET).orderBy(*_order_cols(order))
    running = F.sum(w_expr).over(win.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (tagged.withColumn(name, offsets_expr + running - w_expr).drop(_BUCKET))


def row_index(df: DataFrame, order: Sequence[str], name: str = "position", *,
              uniform: bool = False, rows_per_bucket: int = ROWS_PER_BUCKET, composite: bool = False) -> DataFrame:
    """Add a 0-based global position by ``order`` (which must be a total order)."""
    return prefix_sum(df, order, None, name, uniform=uniform, rows_per_bucket=rows_per_bucket,
                      composite=composite)


def first_k_flag(df: DataFrame, order: Sequence[str], k: int, name: str, *,
                 uniform: bool = False, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Flag the first ``k`` rows by ``order`` without numbering all of them.

    Buckets wholly before the cut are flagged true and wholly after false; only
    the one bucket the cut falls in is numbered by a window.
    """
    n = df.count()
    bucket, nb = bucket_column(df, order[0], n, uniform=uniform, rows_per_bucket=rows_per_bucket)
    tagged = df.withColumn(_BUCKET, bucket)
    if nb == 1:
        cut_bucket, before = 0, 0
    else:
        totals = dict(tagged.groupBy(_BUCKET).count().collect())
        cut_bucket, before = nb - 1, 0
        for i in range(nb):
            c = int(totals.get(i, 0))
            if before + c > k:
                cut_bucket = i
                break
            before += c
        else:
            cut_bucket = nb
    outside = (tagged.where(F.col(_BUCKET) != cut_bucket)
               .withColumn(name, F.col(_BUCKET) < cut_bucket))
    rn = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*_order_cols(order)))
    inside = (tagged.where(F.col(_BUCKET) == cut_bucket)
              .withColumn(name, (F.lit(before) + rn - 1) < F.lit(k)))
    return outside.unionByName(inside).drop(_BUCKET)


def assign_batches(df: DataFrame, order: Sequence[str], size: int, drop_last: bool = False,
                   position: str = "position", batch: str = "batch") -> DataFrame:
    """Number rows by ``order`` and cut them into batches of ``size`` rows.

    With ``drop_last`` the rows of a final batch shorter than ``size`` are left out.
    """
    indexed = row_index(df, order, position)
    out = indexed.withColumn(batch, F.floor(F.col(position) / F.lit(size)).cast("long"))
    if drop_last:
        n = df.count()
        out = out.where(F.col(position) < F.lit((n // size) * size))
    return out


def slice_rows(df: DataFrame, order: Sequence[str], start: int = 0, stop: int | None = None,
               step: int = 1, position: str = "position") -> DataFrame:
    """Rows at positions start <= p < stop with (p - start) divisible by step, by ``order``."""
    if step < 1:
        raise ValueError("step must be at least 1")
    if stop is not None and 0 <= stop <= MAX_SLICE_SORT:
        df = df.orderBy(*_order_cols(order)).limit(stop)  # each task keeps its first rows; the rest is never numbered
    indexed = row_index(df, order, position)
    cond = F.col(position) >= F.lit(start)
    if stop is not None:
        cond &= F.col(position) < F.lit(stop)
    if step > 1:
        cond &= ((F.col(position) - F.lit(start)) % F.lit(step)) == 0
    return indexed.where(cond)


def limit_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str], n: int,
                    position: str = "position") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with their 0-based position.

    Spark plans this as a window group limit, so each task keeps at most ``n``
    rows per group before the shuffle; a hot group costs nothing extra.
    """
    rn = F.row_number().over(Window.partitionBy(*group).orderBy(*_order_cols(order)))
    return (df.withColumn("__rn", rn).where(F.col("__rn") <= n)
            .withColumn(position, (F.col("__rn") - 1).cast("int")).drop("__rn"))


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "rank") -> DataFrame:
    """0-based position of each row within its group by ``order``.

    Computed as a global position over (group, order) cut into composite-key
    buckets, minus the group's first position, so a group holding a large share
    of rows is still numbered by many tasks.
    """
    indexed = row_index(df, [*group, *order], "_gpos", composite=True)
    starts = indexed.groupBy(*group).agg(F.min("_gpos").alias("_gstart"))
    return (indexed.join(starts, list(group))
            .withColumn(name, F.col("_gpos") - F.col("_gstart")).drop("_gpos", "_gstart"))
