"""Water-point models on small presets: well-formed probabilities, importances, folds and reproducibility."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gristmill.operators import models as mx
from gristmill.plans import rides


def test_stratified_folds_are_balanced(spark):
    # one label holds most rows, another only a handful
    rows = [(i, 0 if i % 10 < 7 else (1 if i % 10 < 9 else 2)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id long, label int")
    folds = mx.stratified_folds(df, "label", "id", 10).collect()
    assert len(folds) == 1000
    for label in (0, 1, 2):
        sizes = Counter(r.fold for r in folds if r.label == label)
        assert max(sizes.values()) - min(sizes.values()) <= 1
        assert set(sizes) <= set(range(10))


def test_balanced_weights_equalise_classes(spark):
    df = spark.createDataFrame([(i, i % 3 if i < 60 else 0) for i in range(100)], "id long, label int")
    w = mx.balanced_weights(df, "label", 3).groupBy("label").agg(F.sum("weight").alias("w")).collect()
    totals = [r.w for r in w]
    assert max(totals) - min(totals) == pytest.approx(0, abs=1e-9)
    assert sum(totals) == pytest.approx(100)


def test_wide_rows_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(mx, "VALUES_PER_FIT_PARTITION", 5_000)
    parts = lambda **width: mx.canonical_layout(spark.range(100), "id", **width).rdd.glom().map(len).collect()
    assert parts() == [100]
    assert len(parts(width=784)) == 16 and sum(parts(width=784)) == 100


def test_ride_trees_are_fitted_on_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(mx, "VALUES_PER_FIT_PARTITION", 56 * 50)
    table = spark.range(200).selectExpr("id AS instant", "'train' AS split", "double(id % 7) AS target",
                                        "transform(sequence(1, 56), i -> double((id + i) % 5)) AS features").coalesce(1)
    _, data = rides._fit_gbt(table, max_iter=1, depth=2)
    assert data.rdd.getNumPartitions() == 4 and data.count() == 200
