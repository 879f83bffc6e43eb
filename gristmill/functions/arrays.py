"""Array expressions for score vectors: arg-max, stable softmax and log-sum-exp.

All run JVM-side on ``array<double>`` columns (float arrays are widened first).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _arr(c) -> Column:
    return (c if isinstance(c, Column) else F.col(c)).cast("array<double>")


def has_nan(c) -> Column:
    return F.exists(_arr(c), lambda x: F.isnan(x))


def argmax(c) -> Column:
    """0-based index of the largest value, first on ties."""
    a = _arr(c)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def _running_lse(a: Column) -> Column:
    """One pass over the array keeping (max so far, sum of exp(x - max so far)).

    Each step rescales the running sum when the maximum grows, so large logits
    never overflow and no whole-array value is recomputed inside the loop.
    """
    init = F.struct(F.lit(float("-inf")).alias("m"), F.lit(0.0).alias("s"))

    def step(acc, x):
        m = F.greatest(acc["m"], x)
        return F.struct(m.alias("m"), (acc["s"] * F.exp(acc["m"] - m) + F.exp(x - m)).alias("s"))

    return F.aggregate(a, init, step, lambda acc: acc["m"] + F.log(acc["s"]))


def log_sum_exp(c) -> Column:
    """log(sum(exp(z))), computed stably in one pass."""
    return _running_lse(_arr(c))


def softmax_at(c, index) -> Column:
    """Softmax probability of entry ``index`` (0-based column or int)."""
    a = _arr(c)
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.exp(F.get(a, idx) - _running_lse(a))


def softmax(c) -> Column:
    """The whole softmax vector; the normaliser is computed once and paired with every entry."""
    a = _arr(c)
    lse = F.array_repeat(_running_lse(a), F.size(a))
    return F.zip_with(a, lse, lambda x, z: F.exp(x - z))
