"""Exact percentiles against Spark's own, which holds all distinct values in one task."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gristmill.operators.percentiles import column_percentiles, exact_percentiles

SHARES = [0.0, 0.03, 0.25, 0.5, 0.731, 0.75, 1.0]


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_equal_to_a_full_sort(spark, accuracy):
    rng = np.random.default_rng(3)
    rows = [("spread", float(v)) for v in rng.normal(size=5000)] + [("ties", float(v)) for v in rng.integers(0, 4, 3000)]
    rows += [("two", 1.0), ("two", 2.0), ("one", 5.0), (None, 3.0), ("none", None), ("wide", float("inf")), ("wide", -1e300)]
    table = spark.createDataFrame(rows, "key string, value double").repartition(4)
    got = {r["key"]: r["percentiles"] for r in exact_percentiles(table, ["key"], SHARES, accuracy=accuracy).collect()}
    want = {r["key"]: r["p"] for r in table.where("value IS NOT NULL").groupBy("key").agg(
        F.percentile("value", SHARES).alias("p")).collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k], rtol=1e-12) for k in want if k != "wide")


def test_columns_without_values(spark):
    table = spark.createDataFrame([(1, None), (4, None)], "a int, b double")
    assert column_percentiles(table, {"a": F.col("a"), "b": F.col("b")}, [0.5]) == {"a": [2.5], "b": None}
    assert column_percentiles(table.limit(0), {"a": F.col("a")}, [0.5]) == {"a": None}
