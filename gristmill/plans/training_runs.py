"""Training-log jobs: per-epoch curves, step blocks and run summaries.

``train_log`` has one row per logged step and series. A run restarted from a
checkpoint logs some steps again; for each (run, series, step) the row logged
last counts (ties: the larger value). NaN values are left out after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.sources.tables import read_table


def latest_steps(log: DataFrame) -> DataFrame:
    """One row per (run_id, series, step): the latest logged row, with the raw row count.

    A grouped max over a struct, so partial aggregation keeps one candidate per
    key per task; NaN values are dropped after choosing.
    """
    best = F.max(F.struct("logged_at", "value", "epoch", "batch_rows", "task")).alias("_b")
    dedup = log.groupBy("run_id", "series", "step").agg(best, F.count(F.lit(1)).alias("raw_rows"))
    return dedup.select("run_id", "series", "step", F.col("_b.epoch").alias("epoch"),
                        F.col("_b.value").alias("value"), F.col("_b.batch_rows").alias("batch_rows"),
                        F.col("_b.task").alias("task"), "raw_rows")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_steps(read_table(spark, data_dir, "train_log"))


def training_metric_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, series, epoch): steps, rows, batch-weighted mean, and the running weighted mean."""
    steps = _clean(spark, data_dir).where(F.col("value").isNotNull() & ~F.isnan("value"))
    per = (steps.groupBy("run_id", "series", "epoch")
           .agg(F.count(F.lit(1)).alias("steps"), F.sum("batch_rows").cast("long").alias("rows"),
                F.sum(F.col("value") * F.col("batch_rows")).alias("_wv")))
    w = Window.partitionBy("run_id", "series").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("run_id", "series", "epoch", "steps", "rows",
                      (F.col("_wv") / F.col("rows")).alias("mean"),
                      (F.sum("_wv").over(w) / F.sum("rows").over(w)).alias("cumulative"))


def training_loss_blocks(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """Plain mean of each series per block of ``every`` consecutive steps."""
    steps = _clean(spark, data_dir).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return (steps.withColumn("block", F.floor(F.col("step") / F.lit(every)).cast("long"))
            .groupBy("run_id", "series", "block")
            .agg(F.min("step").alias("first_step"), F.max("step").alias("last_step"),
                 F.count(F.lit(1)).alias("steps"), F.avg("value").alias("mean")))


def training_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, series): task, epochs, steps, restarted steps, final and best value."""
    all_steps = _clean(spark, data_dir)
    restarts = all_steps.groupBy("run_id", "series").agg(F.count_if(F.col("raw_rows") > 1).alias("restarted_steps"),
                                                         F.min("task").alias("task"))
    steps = all_steps.where(F.col("value").isNotNull() & ~F.isnan("value"))
    is_loss = F.col("series").endswith("loss")
    per = (steps.groupBy("run_id", "series")
           .agg(F.count_distinct("epoch").alias("epochs"), F.count(F.lit(1)).alias("steps"),
                F.max_by("value", "step").alias("final"), F.min("value").alias("_min"),
                F.max("value").alias("_max")))
    return (restarts.join(per, ["run_id", "series"], "left")
            .select("run_id", "series", "task", F.coalesce("epochs", F.lit(0)).alias("epochs"),
                    F.coalesce("steps", F.lit(0)).alias("steps"), "restarted_steps", "final",
                    F.when(is_loss, F.col("_min")).otherwise(F.col("_max")).alias("best")))


_DEDUP_SQL = """
WITH d AS (
  SELECT run_id, series, step, count(*) AS raw_rows,
         arg_max(value, (logged_at, value IS NOT NULL, value)) AS value,
         arg_max(epoch, (logged_at, value IS NOT NULL, value)) AS epoch,
         arg_max(batch_rows, (logged_at, value IS NOT NULL, value)) AS batch_rows,
         min(task) AS task
  FROM train_log GROUP BY run_id, series, step
), c AS (SELECT * FROM d WHERE NOT isnan(value))
"""

TRAINING_METRIC_CURVES_SQL = _DEDUP_SQL + """
, e AS (
  SELECT run_id, series, epoch, count(*) AS steps, sum(batch_rows)::BIGINT AS rows,
         sum(value * batch_rows) AS wv
  FROM c GROUP BY ALL
)
SELECT run_id, series, epoch, steps, rows, wv / rows AS mean,
       sum(wv) OVER w / sum(rows) OVER w AS cumulative
FROM e WINDOW w AS (PARTITION BY run_id, series ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TRAINING_LOSS_BLOCKS_SQL = _DEDUP_SQL + """
SELECT run_id, series, floor(step / 100)::BIGINT AS block, min(step) AS first_step, max(step) AS last_step,
       count(*) AS steps, avg(value) AS mean
FROM c GROUP BY ALL
"""

TRAINING_RUN_SUMMARY_SQL = _DEDUP_SQL + """
, r AS (SELECT run_id, series, count(*) FILTER (WHERE raw_rows > 1) AS restarted_steps, min(task) AS task
        FROM d GROUP BY ALL),
p AS (SELECT run_id, series, count(DISTINCT epoch) AS epochs, count(*) AS steps,
             arg_max(value, step) AS final, min(value) AS mn, max(value) AS mx FROM c GROUP BY ALL)
SELECT r.run_id, r.series, r.task, coalesce(p.epochs, 0) AS epochs, coalesce(p.steps, 0) AS steps,
       r.restarted_steps, p.final, CASE WHEN r.series LIKE '%loss' THEN p.mn ELSE p.mx END AS best
FROM r LEFT JOIN p USING (run_id, series)
"""
