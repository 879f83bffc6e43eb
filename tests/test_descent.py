"""Gradient steps against a plain version, on made-up rows in one and in several partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gristmill.operators.descent import Network, fit_network


@pytest.mark.parametrize("parts", [1, 3])
def test_steps_equal_a_plain_loop(spark, parts):
    rng = np.random.default_rng(2)
    x, y, trains = rng.normal(size=(90, 4)), rng.normal(size=90), np.arange(90) % 4 > 0
    w, u = rng.normal(size=(4, 3)), rng.normal(size=3)
    rows = [(a.tolist(), float(b), bool(t)) for a, b, t in zip(x, y, trains)]
    table = spark.createDataFrame(rows, "features array<double>, target double, own boolean").repartition(parts)
    net, curve = fit_network(table, Network(w, u), 8, 0.5, F.col("own"))
    for step in range(9):
        hidden = 1 / (1 + np.exp(-x @ w))
        miss = hidden @ u - y
        assert np.allclose(curve[step], ((miss[trains] ** 2).mean(), (miss[~trains] ** 2).mean()))
        if step < 8:
            m = miss[trains] / trains.sum()
            slope_w = x[trains].T @ (m[:, None] * u * hidden[trains] * (1 - hidden[trains]))
            w, u = w - 0.5 * slope_w, u - 0.5 * hidden[trains].T @ m
    assert len(curve) == 9 and np.allclose(net.hidden, w) and np.allclose(net.out, u)
    scored = table.select("features", net.predict().alias("p")).collect()
    assert np.allclose([r.p for r in scored], 1 / (1 + np.exp(-np.array([r.features for r in scored]) @ w)) @ u)
    nothing = fit_network(table.withColumn("own", F.lit(False)), Network(w, u), 8, 0.5, F.col("own"))
    assert nothing[1] == [] and np.array_equal(nothing[0].hidden, w)


def test_a_step_adds_up_all_partitions_in_one_job(spark):
    table = spark.range(0, 60, 1, 6).selectExpr("array(double(id % 2), double(id)) AS features", "double(id % 3) AS target")
    spark.sparkContext.setJobGroup("gradient-steps", "one job for each step")
    try:
        _, curve = fit_network(table, Network(np.full((2, 3), 0.1), np.ones(3)), 8, 0.1, F.lit(True))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("gradient-steps")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(curve) == 9 and all(held is None for _, held in curve)
    assert 9 <= len(jobs) < 18
