"""Ride jobs: scaling statistics round-trip, and forecasts reported in ride counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gristmill.plans import rides


def test_scale_and_unscale_round_trip(spark, small_dir):
    stats = {r.column: (r.mean, r.std) for r in rides.ride_scaling_statistics(spark, small_dir).collect()}
    assert set(stats) == {"temp", "hum", "windspeed", "casual", "registered", "cnt"}
    hours = spark.read.parquet(os.path.join(small_dir, "ride_hours.parquet"))
    for col, (mean, std) in stats.items():
        back = hours.select(F.col(col).cast("double").alias("x"),
                            (((F.col(col) - F.lit(mean)) / F.lit(std)) * F.lit(std) + F.lit(mean)).alias("y"))
        worst = back.agg(F.max(F.abs(F.col("x") - F.col("y")) / F.greatest(F.abs("x"), F.lit(1.0)))).first()[0]
        assert worst < 1e-9


def test_forecast_is_in_ride_counts(spark, small_dir, tmp_path):
    out = rides.ride_demand_forecast(spark, small_dir, max_iter=10, log_path=str(tmp_path / "log"))
    r = out.agg(F.count(F.lit(1)).alias("n"), F.avg("actual").alias("a"), F.avg("predicted").alias("p"),
                F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae")).first()
    assert r.n > 0
    # standardised forecasts would average near 0; counts average near the actual mean
    assert abs(r.p - r.a) < 0.5 * r.a
    assert r.mae < r.a
    log = spark.read.parquet(str(tmp_path / "log"))
    assert {x.split for x in log.select("split").distinct().collect()} == {"train", "validation"}


def test_forecast_uses_the_saved_network(spark, small_dir, tmp_path):
    folder, curve = rides.train_demand_network(spark, small_dir, 20, str(tmp_path / "net"))
    assert len(curve) == 21 and curve[-1][0] < curve[0][0]
    first = rides.ride_demand_forecast(spark, small_dir, model_dir=folder)
    assert first.count() == first.where("predicted IS NOT NULL").count() > 0
