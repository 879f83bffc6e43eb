"""Hourly bike-ride jobs: time splits, scaling statistics, encoded feature tables,
batches, slices, bootstrap draws and demand models.

``ride_hours`` holds one row per system and recorded hour (some hours missing).
Splits count rows, not hours: per system the last rows by ``instant`` are test,
the ones before them validation, the rest train.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.functions.random import uniform
from gristmill.operators.descent import Network, fit_network
from gristmill.operators.features import standard_stats
from gristmill.operators import models as mx
from gristmill.operators.ordering import assign_batches, rank_within, row_index, slice_rows
from gristmill.session import scratch_path
from gristmill.sources.tables import read_table

ONE_HOT_LEVELS = [("season", range(1, 5)), ("weathersit", range(1, 5)), ("mnth", range(1, 13)),
                  ("hr", range(0, 24)), ("weekday", range(0, 7))]
FLAGS = ["yr", "holiday"]
SCALED = ["temp", "hum", "windspeed"]
STAT_COLUMNS = ["temp", "hum", "windspeed", "casual", "registered", "cnt"]


def ride_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_hours")


def with_time_split(rides: DataFrame, test_rows: int = 504, val_rows: int = 1440) -> DataFrame:
    """Add ``split`` by each system's rows counted back from its latest instant."""
    ranked = rank_within(rides.withColumn("_neg", -F.col("instant")), ["system_id"], ["_neg"], "_from_end")
    split = (F.when(F.col("_from_end") < test_rows, "test")
             .when(F.col("_from_end") < test_rows + val_rows, "validation").otherwise("train"))
    return ranked.withColumn("split", split).drop("_neg", "_from_end")


def ride_time_split(spark: SparkSession, data_dir: str, test_rows: int = 504, val_rows: int = 1440) -> DataFrame:
    """(instant, system_id, split) for every hourly row."""
    rides = ride_hours(spark, data_dir).select("instant", "system_id")
    return with_time_split(rides, test_rows, val_rows).select("instant", "system_id", "split")


def scaling_statistics(train: DataFrame, cols=STAT_COLUMNS) -> dict[str, tuple[float, float]]:
    return standard_stats(train, cols)


def ride_scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the continuous columns over training rows."""
    split = with_time_split(ride_hours(spark, data_dir))
    aggs = [F.struct(F.lit(c).alias("column"), F.avg(F.col(c).cast("double")).alias("mean"),
                     F.stddev_samp(F.col(c).cast("double")).alias("std")) for c in STAT_COLUMNS]
    return split.where(F.col("split") == "train").agg(F.array(*aggs).alias("a")).select(F.inline("a"))


def feature_expressions(stats: dict[str, tuple[float, float]]):
    """The 56 feature values in order: 51 one-hot flags, yr, holiday, then scaled temp, hum, windspeed."""
    parts = []
    for col, levels in ONE_HOT_LEVELS:
        parts += [(F.col(col) == F.lit(v)).cast("double") for v in levels]
    parts += [F.col(c).cast("double") for c in FLAGS]
    parts += [(F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in SCALED]
    return F.array(*parts)


def ride_feature_table(spark: SparkSession, data_dir: str, output_path: str | None = None,
                       stats_path: str | None = None) -> DataFrame:
    """Encoded, standardised rows with split, features and standardised cnt target.

    Statistics come from training rows only. They are written to ``stats_path`` for later unscaling, and the table
    itself to ``output_path``; by default both go to new folders in the checkpoint area.
    """
    split = with_time_split(ride_hours(spark, data_dir))
    stats = scaling_statistics(split.where(F.col("split") == "train"))
    out = split.select("instant", "system_id", "split", feature_expressions(stats).alias("features"),
                       ((F.col("cnt").cast("double") - F.lit(stats["cnt"][0])) / F.lit(stats["cnt"][1]))
                       .alias("target"))
    _write_statistics(spark, stats, stats_path or scratch_path(spark, "ride-statistics"))
    path = output_path or scratch_path(spark, "ride-features")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _write_statistics(spark: SparkSession, stats: dict[str, tuple[float, float]], path: str) -> None:
    rows = [(c, m, s) for c, (m, s) in stats.items()]
    spark.createDataFrame(rows, "column string, mean double, std double").write.mode("overwrite").parquet(path)


def ride_batches(spark: SparkSession, data_dir: str, size: int = 128, drop_last: bool = False) -> DataFrame:
    """Rows in instant order numbered into batches of ``size``."""
    rides = ride_hours(spark, data_dir).select("instant")
    return assign_batches(rides, ["instant"], size, drop_last).select("instant", "position", "batch")


def ride_hours_slice(spark: SparkSession, data_dir: str, start: int = 0, stop: int = 240, step: int = 24) -> DataFrame:
    """Rows at positions start <= p < stop, every ``step``-th, in instant order."""
    rides = ride_hours(spark, data_dir).select("instant", "dteday", "hr", "cnt")
    return slice_rows(rides, ["instant"], start, stop, step).select("position", "instant", "dteday", "hr", "cnt")


def ride_bootstrap_batch(spark: SparkSession, data_dir: str, n: int = 128, seed: int = 42) -> DataFrame:
    """``n`` training instants drawn uniformly with replacement, a function of (seed, draw) only.

    Training rows get positions by instant; draws are a table of n rows joined
    on position; Spark broadcasts it when it is small.
    """
    train = with_time_split(ride_hours(spark, data_dir).select("instant", "system_id")).where(F.col("split") == "train")
    count = train.count()
    indexed = row_index(train.select("instant"), ["instant"], "position")
    draws = (spark.range(n).select(F.col("id").cast("int").alias("draw"))
             .withColumn("position", F.least(F.floor(uniform(seed, "draw") * F.lit(count)).cast("long"),
                                             F.lit(count - 1))))
    return indexed.join(draws, "position").select("draw", "instant")


def _fit_gbt(table: DataFrame, max_iter: int = 40, depth: int = 5, seed: int = 42):
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import GBTRegressor

    # Encoded hours take next to no room in a file, so a file's size says little about what a task has to hold.
    rows = table.count()
    if rows * INPUTS > mx.VALUES_PER_FIT_PARTITION:
        table = mx.canonical_layout(table, "instant", rows, width=INPUTS)
    data = table.withColumn("fv", array_to_vector("features")).persist()
    gbt = GBTRegressor(featuresCol="fv", labelCol="target", maxIter=max_iter, maxDepth=depth, stepSize=0.1,
                       seed=seed)
    model = gbt.fit(data.where(F.col("split") == "train"))
    return model, data


def ride_boosted_regressor(spark: SparkSession, data_dir: str, max_iter: int = 40, depth: int = 5) -> DataFrame:
    """Gradient-boosted trees on the feature table; mean squared error of standardised cnt per split."""
    table = ride_feature_table(spark, data_dir)
    model, data = _fit_gbt(table, max_iter, depth)
    pred = model.transform(data)
    return pred.groupBy("split").agg(F.avg(F.pow(F.col("target") - F.col("prediction"), 2)).alias("mse"))


# The demand network: inputs, hidden units, and the share of the mean gradient that a step takes.
INPUTS, HIDDEN, RATE = 56, 12, 0.9


def train_demand_network(spark: SparkSession, data_dir: str, steps: int = 3500,
                         model_dir: str | None = None) -> tuple[str, list[tuple[float, float | None]]]:
    """Fit the network on all training hours; its folder, and both errors at the start and after every step.

    Weights are saved as ``weights`` and the scaling statistics as ``statistics`` under ``model_dir``, by default a
    new folder in the checkpoint area.
    """
    folder = model_dir or scratch_path(spark, "demand-network")
    rows = ride_feature_table(spark, data_dir, stats_path=f"{folder}/statistics").where(F.col("split") != "test")
    i, j = np.arange(INPUTS)[:, None], np.arange(HIDDEN)
    start = Network(np.cos(HIDDEN * i + j + 1) * np.sqrt(2 / INPUTS), np.cos(j + 1) * np.sqrt(2 / HIDDEN))
    ordered = mx.canonical_layout(rows.select("instant", "features", "target", "split"), "instant", width=INPUTS)
    net, curve = fit_network(ordered, start, steps, RATE, F.col("split") == "train")
    weights = [(net.hidden.tolist(), net.out.tolist())]
    spark.createDataFrame(weights, "hidden array<array<double>>, out array<double>").write.mode("overwrite").parquet(
        f"{folder}/weights")
    return folder, curve


def ride_network_training(spark: SparkSession, data_dir: str, steps: int = 3500,
                          model_dir: str | None = None) -> DataFrame:
    """Mean squared error on training and validation hours at the start and after every gradient step."""
    _, curve = train_demand_network(spark, data_dir, steps, model_dir)
    rows = [(step, own, held) for step, (own, held) in enumerate(curve)]
    return spark.createDataFrame(rows, "step int, train_loss double, validation_loss double")


def ride_demand_forecast(spark: SparkSession, data_dir: str, max_iter: int = 40, depth: int = 5, every: int = 10,
                         log_path: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Forecasts in ride counts for held-out test hours, with day label and actual count.

    With ``model_dir`` the network saved there forecasts. Otherwise boosted trees are fitted on the training hours,
    which also hold where those cover only part of a year; their squared error on train and validation rows per block
    of rounds is written to ``log_path``, by default a new ``demand-log`` folder in the checkpoint area.
    """
    test = F.col("split") == "test"
    if model_dir is not None:
        weights = spark.read.parquet(f"{model_dir}/weights").first()
        net = Network(np.array(weights["hidden"]), np.array(weights["out"]))
        stats = {r["column"]: (r["mean"], r["std"]) for r in spark.read.parquet(f"{model_dir}/statistics").collect()}
        hours = with_time_split(ride_hours(spark, data_dir)).where(test).withColumn("features", feature_expressions(stats))
        raw = hours.withColumn("prediction", net.predict())
    else:
        split = with_time_split(ride_hours(spark, data_dir))
        stats = scaling_statistics(split.where(F.col("split") == "train"))
        model, data = _fit_gbt(ride_feature_table(spark, data_dir), max_iter, depth)
        log = [(name, i, float(e)) for name in ("train", "validation")
               for i, e in enumerate(model.evaluateEachIteration(data.where(F.col("split") == name), "squared"))
               if (i + 1) % every == 0]
        spark.createDataFrame(log, "split string, step int, mse double").write.mode("overwrite").parquet(
            log_path or scratch_path(spark, "demand-log"))
        raw = split.where(test).join(model.transform(data.where(test)).select("instant", "prediction"), "instant")
    mean, std = stats["cnt"]
    return raw.select("instant", F.date_format(F.to_date("dteday"), "MMM dd").alias("day"), "hr",
                      F.col("cnt").alias("actual"), (F.col("prediction") * F.lit(std) + F.lit(mean)).alias("predicted"))


def ride_unusual_days(spark: SparkSession, data_dir: str, days: int = 28, limit: float = 3.0) -> DataFrame:
    """Per system and day the rides, what the same hours of the ``days`` before led to expect, and whether the day
    departs by more than ``limit`` times the usual departure.

    Only earlier days count. Windows hold one hour of the day of one system, or the days of one system.
    """
    before = lambda *keys: Window.partitionBy("system_id", *keys).orderBy("day").rangeBetween(-days, -1)
    hours = ride_hours(spark, data_dir).select("system_id", "dteday", "hr", "workingday", F.col("cnt").cast("double").alias(
        "cnt"), F.unix_date(F.to_date("dteday")).alias("day"))
    usual = hours.withColumn("usual", F.avg("cnt").over(before("hr", "workingday")))
    known = F.count("usual") == F.count("*")
    daily = usual.groupBy("system_id", "dteday", "day").agg(
        F.sum("cnt").cast("long").alias("rides"), F.when(known, F.sum("usual")).alias("expected"))
    departure = F.when(F.col("expected") != 0, F.col("rides") / F.col("expected") - 1)
    typical = F.sqrt(F.avg(F.col("departure") ** 2).over(before()))
    enough = (F.count("departure").over(before()) >= days / 2) & (typical > 0)
    return (daily.withColumn("departure", departure)
            .withColumn("score", F.when(enough, F.col("departure") / typical))
            .select("system_id", "dteday", "rides", "expected", "score",
                    F.coalesce(F.abs("score") > limit, F.lit(False)).alias("unusual")))


RIDE_UNUSUAL_DAYS_SQL = """
WITH hours AS (
  SELECT *, date_diff('day', DATE '1970-01-01', dteday::DATE) AS day FROM ride_hours
), usual AS (
  SELECT *, avg(cnt) OVER (PARTITION BY system_id, hr, workingday ORDER BY day
                           RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual FROM hours
), daily AS (
  SELECT system_id, dteday, day, sum(cnt)::BIGINT AS rides,
         CASE WHEN count(usual) = count(*) THEN sum(usual) END AS expected
  FROM usual GROUP BY ALL
), departures AS (
  SELECT *, CASE WHEN expected <> 0 THEN rides / expected - 1 END AS departure FROM daily
), scored AS (
  SELECT *, count(departure) OVER w AS n, sqrt(avg(departure * departure) OVER w) AS typical FROM departures
  WINDOW w AS (PARTITION BY system_id ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT system_id, dteday, rides, expected, CASE WHEN n >= 14 AND typical > 0 THEN departure / typical END AS score,
       coalesce(abs(CASE WHEN n >= 14 AND typical > 0 THEN departure / typical END) > 3, false) AS unusual
FROM scored
"""

_SPLIT_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY instant DESC) - 1 AS from_end FROM ride_hours
), sp AS (
  SELECT *, CASE WHEN from_end < 504 THEN 'test' WHEN from_end < 1944 THEN 'validation' ELSE 'train' END AS split
  FROM s
)
"""

RIDE_TIME_SPLIT_SQL = _SPLIT_SQL + "SELECT instant, system_id, split FROM sp"

RIDE_SCALING_STATISTICS_SQL = _SPLIT_SQL + """
SELECT n."column", a.mean, a.std
FROM (VALUES ('temp'), ('hum'), ('windspeed'), ('casual'), ('registered'), ('cnt')) n("column")
LEFT JOIN (
  SELECT "column", avg(v) AS mean, stddev_samp(v) AS std FROM (
    UNPIVOT (SELECT temp::DOUBLE AS temp, hum::DOUBLE AS hum, windspeed::DOUBLE AS windspeed,
                    casual::DOUBLE AS casual, registered::DOUBLE AS registered, cnt::DOUBLE AS cnt
             FROM sp WHERE split = 'train')
    ON temp, hum, windspeed, casual, registered, cnt INTO NAME "column" VALUE v
  ) GROUP BY "column"
) a USING ("column")
"""

RIDE_BATCHES_SQL = """
SELECT instant, row_number() OVER (ORDER BY instant) - 1 AS position,
       (row_number() OVER (ORDER BY instant) - 1) // 128 AS batch
FROM ride_hours
"""

RIDE_HOURS_SLICE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY instant) - 1 AS position, instant, dteday, hr, cnt FROM ride_hours
) WHERE position >= 0 AND position < 240 AND position % 24 = 0
"""
