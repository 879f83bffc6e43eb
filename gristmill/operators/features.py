"""Feature transforms. Stages that learn something fit a few small statistics in
one aggregation on training rows and apply them as literals, so applying never
shuffles and held-out rows never affect what was learned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.operators.percentiles import column_percentiles


def top_values(df: DataFrame, col: str, k: int = 5) -> list[str]:
    """The ``k`` most frequent non-null exact values (ties: smaller value first).

    A grouped count with partial aggregation, then a bounded top-k; only k
    values reach the driver.
    """
    rows = (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .orderBy(F.col("count").desc(), F.col(col).asc()).limit(k).collect())
    return [r[0] for r in rows]


def collapse_categories(col: str, keep: Sequence[str], other: str = "other") -> Column:
    """Kept values become lower-case with spaces as '_'; everything else, null included, ``other``."""
    keep = list(keep)
    if not keep:
        return F.lit(other)
    return F.when(F.col(col).isin(keep), F.replace(F.lower(F.col(col)), F.lit(" "), F.lit("_"))).otherwise(F.lit(other))


def flag_text(col: str, unknown: str = "unknown") -> Column:
    """A nullable boolean as 'true', 'false' or ``unknown``; cast first so the fill type matches."""
    return F.coalesce(F.lower(F.col(col).cast("string")), F.lit(unknown))


def bin_decades(col: str) -> Column:
    """'60s'..'00s' for years in [1960, 2010), '10s' from 2010, else 'unknown'."""
    y = F.col(col)
    out = F.when(y >= 2010, F.lit("10s"))
    for start, name in [(2000, "00s"), (1990, "90s"), (1980, "80s"), (1970, "70s"), (1960, "60s")]:
        out = out.when((y >= start) & (y < start + 10), F.lit(name))
    return out.otherwise(F.lit("unknown"))


def replace_sentinel(col: str, fill: float | None, sentinel: float = 0) -> Column:
    """``fill`` where the value equals the sentinel; other values (and nulls) unchanged."""
    x = F.col(col).cast("double")
    return F.when(x == F.lit(sentinel), F.lit(fill).cast("double")).otherwise(x)


def log1p10(col) -> Column:
    """log10(x + 1); null for x <= -1 or null."""
    x = (F.col(col) if isinstance(col, str) else col).cast("double")
    return F.when(x > -1, F.log10(x + F.lit(1.0)))


def one_hot_levels(df: DataFrame, cols: Sequence[str], max_levels: int = 10_000) -> dict[str, list[str]]:
    """Distinct non-null values per column, learned in one pass.

    Distinct (column, value) pairs come from one grouped aggregate; a level
    count above ``max_levels`` per column is refused, since one indicator per
    level would not be a sensible feature.
    """
    arr = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
    pairs = (df.select(F.inline(arr)).where(F.col("v").isNotNull()).groupBy("c", "v").count())
    sizes = {r["c"]: r["n"] for r in pairs.groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    too_many = {c: n for c, n in sizes.items() if n > max_levels}
    if too_many:
        raise ValueError(f"too many levels for one-hot encoding: {too_many}")
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for r in pairs.select("c", "v").collect():
        levels[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in levels.items()}


def one_hot_columns(levels: dict[str, list[str]], sep: str = "_") -> list[Column]:
    """One 0/1 column per learned level named ``col_level``; null or unseen values give all zeros."""
    out = []
    for c, vals in levels.items():
        for v in vals:
            out.append(F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}{sep}{v}"))
    return out


def one_hot_long(df: DataFrame, key: str, train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long form (key, feature, indicator): one row per key and level that ``train`` holds for a column.

    Levels stay a table that is joined by column, so their number has no limit.
    """
    pairs = lambda name: F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias(name))
                                            for c in cols]))
    levels = train.select(pairs("level")).where("level IS NOT NULL").distinct()
    return df.select(key, pairs("value")).join(levels, "column").select(
        key, F.concat_ws("_", "column", "level").alias("feature"),
        F.coalesce((F.col("value") == F.col("level")).cast("int"), F.lit(0)).alias("indicator"))


def robust_stats(df: DataFrame, cols: dict[str, Column]) -> dict[str, tuple[float, float]]:
    """Per named expression: (median, interquartile range) with linear interpolation; IQR 0 counts as 1."""
    out = {}
    for name, q in column_percentiles(df, cols, [0.25, 0.5, 0.75]).items():
        out[name] = (None, 1.0) if q is None else (q[1], q[2] - q[0] if q[2] != q[0] else 1.0)
    return out


def robust_scale(expr: Column, median: float, iqr: float) -> Column:
    if median is None:
        return F.lit(None).cast("double")
    return (expr - F.lit(median)) / F.lit(iqr)


def standard_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(mean, sample standard deviation) per column in one aggregation."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def target_rates(labelled: DataFrame, scored: DataFrame, key: str, cols: Sequence[str], label: str,
                 classes: Sequence[int], folds: int = 5, fold_expr: Column | None = None,
                 unknown: str = "Unknown") -> DataFrame:
    """Long form (key, column, class, rate) of ``target_rate_rows``."""
    rows = target_rate_rows(labelled, scored, key, cols, label, classes, folds, fold_expr, unknown)
    cls = F.array(*[F.struct(F.lit(k).alias("class"), F.col(f"r{k}").alias("rate")) for k in classes])
    return rows.select(key, "column", F.inline(cls))


def target_rate_rows(labelled: DataFrame, scored: DataFrame, key: str, cols: Sequence[str], label: str,
                     classes: Sequence[int], folds: int = 5, fold_expr: Column | None = None,
                     unknown: str = "Unknown") -> DataFrame:
    """Smoothed per-class label rates of category values that never use a row's own label.

    For a labelled row, counts come from labelled rows with the same value in
    other folds (totals minus the row's own fold); for any other row, from all
    labelled rows. rate_c = (count_c + prior_c) / (count + 1), in column ``rc``.

    Counts per (column, value, fold, class) are one aggregate; the join back is
    on (column, value), with AQE splitting a value that holds many rows.
    """
    fold_expr = fold_expr if fold_expr is not None else F.pmod(F.col(key), F.lit(folds))
    n_all = labelled.count()
    priors = {r[label]: r["count"] / n_all for r in labelled.groupBy(label).count().collect()}
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit(unknown))
                             .alias("value")) for c in cols])
    lab_long = labelled.select(F.col(key), fold_expr.alias("fold"), F.col(label).alias("y"), F.inline(arr))
    class_cnt = [F.count_if(F.col("y") == F.lit(k)).alias(f"c{k}") for k in classes]
    by_fold = lab_long.groupBy("column", "value", "fold").agg(F.count(F.lit(1)).alias("cnt"), *class_cnt)
    totals = by_fold.groupBy("column", "value").agg(
        F.sum("cnt").alias("t_cnt"), *[F.sum(f"c{k}").alias(f"t{k}") for k in classes])
    per_fold = by_fold.join(totals, ["column", "value"])
    own = per_fold.select("column", "value", "fold",
                          (F.col("t_cnt") - F.col("cnt")).alias("cnt"),
                          *[(F.col(f"t{k}") - F.col(f"c{k}")).alias(f"c{k}") for k in classes])
    rates = lambda: [((F.coalesce(F.col(f"c{k}"), F.lit(0)) + F.lit(priors.get(k, 0.0)))
                      / (F.coalesce(F.col("cnt"), F.lit(0)) + F.lit(1.0))).alias(f"r{k}") for k in classes]
    lab_rows = lab_long.select(key, "fold", "column", "value").join(own, ["column", "value", "fold"], "left")
    lab_rows = lab_rows.select(key, "column", *rates())
    other_long = scored.select(F.col(key), F.inline(arr))
    tot = totals.select("column", "value", F.col("t_cnt").alias("cnt"), *[F.col(f"t{k}").alias(f"c{k}") for k in classes])
    other_rows = other_long.join(tot, ["column", "value"], "left").select(key, "column", *rates())
    return lab_rows.unionByName(other_rows)
