"""Exact percentiles with linear interpolation, where no task holds all values of a column.

A sketch first gives two values that surely lie below and above each percentile. A second
pass counts what lies below them and counts equal values in between. Only those
few are put in order to find the exact ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The sketch is off by at most 1 / ACCURACY of the rows.
ACCURACY = 10_000


def exact_percentiles(values: DataFrame, keys: Sequence[str], shares: Sequence[float], value: str = "value",
                      accuracy: int = ACCURACY) -> DataFrame:
    """``keys`` and ``percentiles``, one for each of ``shares``, of the non-null values of every key.

    A percentile between two ranks lies on the line between their values. NaN counts as the greatest value. Keys
    are broadcast with their brackets, so there should be few, such as columns and classes.
    """
    keys, slack = list(keys), 4 / accuracy
    rows = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("value"))
    ends = [e for p in shares for e in (max(0.0, p - slack), min(1.0, p + slack))]
    sketch = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"),
                                     F.percentile_approx("value", ends, accuracy).alias("ends"))
    # With few rows one rank is more than the slack, and all values may lie in between.
    few = F.col("n") * F.lit(slack) < 4
    brackets = F.array(*[F.struct(
        F.lit(i).alias("share"), (F.lit(float(p)) * (F.col("n") - 1)).alias("rank"),
        F.when(few, F.col("least")).otherwise(F.get("ends", F.lit(2 * i))).alias("low"),
        F.when(few, F.col("most")).otherwise(F.get("ends", F.lit(2 * i + 1))).alias("high"))
        for i, p in enumerate(shares)])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    named = sketch.select(*[F.col(k).alias(f"_{k}") for k in keys], brackets.alias("brackets"))
    at = [*keys, "share", "rank"]
    counted = (rows.join(F.broadcast(named), same or F.lit(True)).select(*keys, "value", F.inline("brackets"))
               .where("value <= high").groupBy(*at, F.when(F.col("value") >= F.col("low"), F.col("value")).alias("value"))
               .agg(F.count("*").alias("n")))
    upto = F.sum("n").over(Window.partitionBy(*at).orderBy(F.col("value").asc_nulls_first()))
    ranked = counted.withColumn("upto", upto).where("value IS NOT NULL")
    reach = lambda rank: F.min(F.when(F.col("upto") > rank, F.struct("value")))["value"]
    low, high = reach(F.floor("rank")), reach(F.ceil("rank"))
    part = F.col("rank") - F.floor("rank")
    found = ranked.groupBy(*at).agg(low.alias("low"), high.alias("high")).select(*keys, "share", F.when(
        F.col("low") == F.col("high"), F.col("low")).otherwise((1 - part) * F.col("low") + part * F.col("high")).alias("value"))
    return found.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("share", "value"))).alias("_found")).select(
        *keys, F.transform("_found", lambda s: s["value"]).alias("percentiles"))


def column_percentiles(df: DataFrame, columns: dict, shares: Sequence[float]) -> dict[str, list[float] | None]:
    """Percentiles of each named expression, null for one without values."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column"), c.cast("double").alias("value"))
                                        for n, c in columns.items()])))
    found = {r["column"]: list(r["percentiles"]) for r in exact_percentiles(long, ["column"], shares).collect()}
    return {n: found.get(n) for n in columns}
