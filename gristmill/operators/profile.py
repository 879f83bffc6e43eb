"""Profiling operators: the tables behind counts, summaries and charts.

Each runs as one or two aggregations with map-side partial aggregation, so the
shuffle carries only partial states (one per group per task), never raw rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from gristmill.operators.ordering import row_index
from gristmill.operators.percentiles import exact_percentiles


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Integer and floating columns (booleans are not numeric here)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)
            and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in exclude]


def _unpivot_struct(df: DataFrame, names: list[str], struct_of, label: str = "column") -> DataFrame:
    """One aggregate row of per-column structs -> one row per column."""
    arr = F.array(*[F.struct(F.lit(n).alias(label), struct_of(n)) for n in names])
    return df.select(F.inline(arr))


def null_counts(df: DataFrame) -> DataFrame:
    """(column, nulls) for every column, in one pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    one = df.agg(*aggs)
    return _unpivot_struct(one, df.columns, lambda c: F.col(c).cast("long").alias("nulls"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, n, rank) over non-null values; rank is the row number by (n desc, value asc)."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")).withColumn("_neg", -F.col("n")))
    ranked = row_index(counts, ["_neg", "value"], "_pos", composite=True)
    return ranked.select("value", "n", (F.col("_pos") + 1).cast("int").alias("rank"))


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75 (linear interpolation, or approximate), max."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"))
                                        for c in cols])))
    sketch = [] if exact else [F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("percentiles")]
    stats = long.groupBy("column").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"), F.min("x").alias("min"),
        F.max("x").alias("max"), *sketch)
    if exact:
        stats = stats.join(exact_percentiles(long, ["column"], [0.25, 0.5, 0.75], "x"), "column", "left")
    quartiles = [F.get("percentiles", F.lit(i)).alias(n) for i, n in enumerate(("p25", "p50", "p75"))]
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column"))
    return names.join(stats, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).alias("count"), "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        *quartiles, "max")


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, with the rows used.

    Uses the regression sums, so a constant column gives null instead of a
    division-by-zero error; all pairs come from one aggregation.
    """
    cols = list(cols)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            k = f"{i}_{cols.index(b)}"
            aggs += [F.regr_count(xb, xa).alias(f"n{k}"), F.regr_sxy(xb, xa).alias(f"sxy{k}"),
                     F.regr_sxx(xb, xa).alias(f"sxx{k}"), F.regr_syy(xb, xa).alias(f"syy{k}")]
            pairs.append((a, b, k))
    one = df.agg(*aggs)
    structs = []
    for a, b, k in pairs:
        n = F.col(f"n{k}")
        sxx, syy, sxy = F.col(f"sxx{k}"), F.col(f"syy{k}"), F.col(f"sxy{k}")
        valid = (n >= 2) & (sxx > 0) & (syy > 0)
        if a == b:
            r = F.when(valid, F.lit(1.0))
        else:
            r = F.when(valid, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))
        structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), n.cast("long").alias("n"), r.alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), n.cast("long").alias("n"), r.alias("r")))
    return one.select(F.inline(F.array(*structs)))


def category_by_label(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """(column, value, label, n): counts per column, value and class; null values kept as null."""
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    long = df.select(F.col(label), F.inline(arr))
    return long.groupBy("column", "value", label).agg(F.count(F.lit(1)).alias("n"))


def equal_width_histogram(df: DataFrame, col: str, lo: float, hi: float, bins: int, by: str,
                          by_values: Sequence[str]) -> DataFrame:
    """Counts per (by, bin) over [lo, hi] in ``bins`` equal bins; the last bin is closed.

    Rows outside the range or null are dropped; every (by value, bin) appears, 0 when empty.
    """
    width = (hi - lo) / bins
    x = F.col(col).cast("double")
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = (df.where(x.between(lo, hi)).groupBy(F.col(by).alias(by), b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    spark = df.sparkSession
    grid = spark.createDataFrame([(v, k, lo + width * (k - 1), lo + width * k)
                                  for v in by_values for k in range(1, bins + 1)],
                                 f"{by} string, bin int, lo double, hi double")
    return (grid.join(counts, [by, "bin"], "left")
            .select(by, "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def letter_values(df: DataFrame, cols: Sequence[str], by: str, depth: int = 4) -> DataFrame:
    """Per (column, class, level d): percentiles 2^-d and 1 - 2^-d with linear interpolation."""
    shares = [s for d in range(1, depth + 1) for s in (2.0 ** -d, 1 - 2.0 ** -d)]
    long = df.select(by, F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                            for c in cols])))
    groups = long.select("column", by).distinct()
    found = groups.join(exact_percentiles(long, ["column", by], shares), ["column", by], "left")
    at = lambda i: F.get("percentiles", F.lit(i))
    levels = F.array(*[F.struct(F.lit(d).alias("level"), at(2 * d - 2).alias("lower"), at(2 * d - 1).alias("upper"))
                       for d in range(1, depth + 1)])
    return found.select("column", by, F.inline(levels))


def kernel_density(df: DataFrame, col: str, x: Column, label: str, form: str, points: int = 100) -> DataFrame:
    """Gaussian KDE on ``points`` grid points from min - 3h to max + 3h, h = s n^(-1/5).

    One aggregate gives the bandwidth and range. Equal values are counted first,
    then the fixed grid is exploded per distinct value and the kernel averaged per
    point straight away, so the expansion never reaches a shuffle.
    """
    vals = df.select(x.cast("double").alias("v")).where(F.col("v").isNotNull())
    st = vals.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if st is None or not st["n"] or st["n"] < 2 or not st["s"] or st["s"] == 0 or math.isnan(st["s"]):
        return df.sparkSession.createDataFrame([], "column string, form string, point int, x double, density double")
    h = st["s"] * st["n"] ** (-0.2)
    lo, hi = st["lo"] - 3 * h, st["hi"] + 3 * h
    step = (hi - lo) / (points - 1)
    grid = F.array(*[F.lit(i) for i in range(points)])
    expanded = vals.groupBy("v").agg(F.count("v").alias("n")).select("v", "n", F.explode(grid).alias("point"))
    gx = F.lit(lo) + F.col("point") * F.lit(step)
    z = (gx - F.col("v")) / F.lit(h)
    kern = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi) * h)
    return (expanded.groupBy("point").agg((F.sum(kern * F.col("n")) / F.sum("n")).alias("density"))
            .select(F.lit(label).alias("column"), F.lit(form).alias("form"), F.col("point").cast("int"),
                    (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"), "density"))


def pair_grid(df: DataFrame, cols: Sequence[str], by: str, bins: int = 10) -> DataFrame:
    """Joint bin counts for every unordered column pair (a < b by name), per class.

    Bins are equal-width between each column's own min and max; the max falls in
    the last bin. Each row emits one record per pair, aggregated in the same stage.
    """
    cols = sorted(cols)
    st = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    binned = {}
    for c in cols:
        lo, hi = st[f"lo_{c}"], st[f"hi_{c}"]
        x = F.col(c).cast("double")
        if lo is None:
            binned[c] = F.lit(None).cast("int")
        elif hi == lo:
            binned[c] = F.when(x.isNotNull(), F.lit(1))
        else:
            place = F.floor((x - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)).cast("int") + 1
            binned[c] = F.when(x.isNotNull(), F.least(place, F.lit(bins)))  # least() alone would skip a null
    structs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), binned[a].alias("bin_a"), binned[b].alias("bin_b"))
               for i, a in enumerate(cols) for b in cols[i + 1:]]
    long = df.select(F.col(by), F.inline(F.array(*structs)))
    return (long.where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
            .groupBy("a", "b", by, "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n")))
