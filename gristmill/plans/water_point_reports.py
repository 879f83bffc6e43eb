"""Reports around the water-point models: where repairs are needed, and whether new records still look familiar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gristmill.operators.ordering import prefix_sum
from gristmill.plans.water_point_models import water_point_status_forecast
from gristmill.plans.water_points import STATUS_CODES, pump_test, pump_train
from gristmill.session import scratch_path
from gristmill.sources.stored import materialize


def water_point_repair_plan(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per region and local area the predicted status of its water points, and the people at those that need work."""
    forecast = water_point_status_forecast(spark, data_dir, **settings)
    points = pump_test(spark, data_dir).select("id", "region", "lga", "population").join(forecast, "id")
    count = lambda status: F.count_if(F.col("status_group") == status).alias(status.replace("functional needs", "needs")
                                                                             .replace(" ", "_"))
    people = F.sum(F.when(F.col("status_group") != "functional", F.col("population")).otherwise(0))
    return points.groupBy("region", "lga").agg(F.count("*").alias("points"), *[count(s) for s in STATUS_CODES],
                                               people.cast("long").alias("people"))


def _largest_gap(numbers: DataFrame) -> DataFrame:
    """Per column the largest difference between the shares of train and test values up to any value."""
    root = scratch_path(numbers.sparkSession, "survey-drift")
    counts = materialize(numbers.sparkSession, lambda: numbers.groupBy("column", "value").agg(
        F.count_if("new").alias("test"), F.count_if(~F.col("new")).alias("train")), root, "counts", "0")
    upto = counts
    for side in ("train", "test"):
        upto = prefix_sum(upto, ["column", "value"], side, f"before_{side}", composite=True)
    totals = upto.groupBy("column").agg(*[f(c).alias(f"{n}_{s}") for s in ("train", "test") for n, f, c in (
        ("all", F.sum, s), ("first", F.min, f"before_{s}"))])
    share = lambda s: (F.col(f"before_{s}") - F.col(f"first_{s}") + F.col(s)) / F.col(f"all_{s}")
    known = (F.col("all_train") > 0) & (F.col("all_test") > 0)
    gap = F.when(known, F.abs(share("train") - share("test")))
    return upto.join(F.broadcast(totals), "column").groupBy("column").agg(F.max(gap).alias("distance"))


def survey_drift(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Per column null shares, the share of test rows with a value unknown to ``train``, and the distance of both.

    For numbers the distance is the largest gap between the two cumulative shares, for categories half the sum of all
    differences between shares. Values are counted before they are ordered, and the order is cut into ranges, so
    no task holds all values of a column.
    """
    numbers = [c for c in columns if isinstance(train.schema[c].dataType, NumericType)]
    both = train.select(F.lit(False).alias("new"), *columns).unionByName(test.select(F.lit(True).alias("new"), *columns))
    long = lambda names, kind: both.select("new", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(kind).alias("value")) for c in names])))
    as_number = long(numbers, "double").withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    texts = [c for c in columns if c not in numbers]
    as_text = long(texts, "string")
    sizes = {r["new"]: r["count"] for r in both.groupBy("new").count().collect()}
    share = lambda n, new: (n / sizes[new]) if sizes.get(new) else F.lit(None).cast("double")
    nulls = as_number.select("new", "column", F.isnull("value").alias("none")).union(
        as_text.select("new", "column", F.isnull("value"))).groupBy("column").agg(
        share(F.count_if(F.col("none") & ~F.col("new")), False).alias("train_nulls"),
        share(F.count_if(F.col("none") & F.col("new")), True).alias("test_nulls"))
    counts = as_text.where("value IS NOT NULL").groupBy("column", "value").agg(
        F.count_if("new").alias("test"), F.count_if(~F.col("new")).alias("train"))
    totals = counts.groupBy("column").agg(F.sum("test").alias("all_test"), F.sum("train").alias("all_train"))
    apart = F.abs(F.col("train") / F.nullif("all_train", F.lit(0)) - F.col("test") / F.nullif("all_test", F.lit(0)))
    categories = counts.join(F.broadcast(totals), "column").groupBy("column").agg(
        share(F.sum(F.when(F.col("train") == 0, F.col("test")).otherwise(0)), True).alias("unseen"),
        (F.sum(apart) / 2).alias("distance"))
    measured = categories.unionByName(_largest_gap(as_number.where("value IS NOT NULL")), allowMissingColumns=True)
    kind = F.when(F.col("column").isin(numbers), "number").otherwise("category")
    unseen = F.when(kind == "category", F.coalesce("unseen", share(F.lit(0.0), True)))
    return nulls.join(measured, "column", "left").select("column", kind.alias("kind"), "train_nulls", "test_nulls",
                                                         unseen.alias("unseen"), "distance")


def water_point_survey_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every column of the new survey records departs from the records that the models learned from."""
    train = pump_train(spark, data_dir)
    return survey_drift(train, pump_test(spark, data_dir), [c for c in train.columns if c != "id"])


# The same for two columns of either kind (DuckDB).
WATER_POINT_SURVEY_DRIFT_SQL = """
WITH records AS (SELECT false AS new, * FROM pump_train UNION ALL BY NAME SELECT true AS new, * FROM pump_test),
sizes AS (SELECT count(*) FILTER (NOT new) AS train, count(*) FILTER (new) AS test FROM records),
numbers AS (
  SELECT new, 'population' AS "column", population::DOUBLE AS value FROM records
  UNION ALL SELECT new, 'longitude', CASE WHEN NOT isnan(longitude) THEN longitude END FROM records),
texts AS (
  SELECT new, 'funder' AS "column", funder AS value FROM records UNION ALL SELECT new, 'permit', permit::VARCHAR FROM records),
upto AS (
  SELECT DISTINCT "column", value,
    count(*) FILTER (NOT new) OVER w / nullif(count(*) FILTER (NOT new) OVER (PARTITION BY "column"), 0) AS train,
    count(*) FILTER (new) OVER w / nullif(count(*) FILTER (new) OVER (PARTITION BY "column"), 0) AS test
  FROM numbers WHERE value IS NOT NULL WINDOW w AS (PARTITION BY "column" ORDER BY value)),
counts AS (
  SELECT "column", value, count(*) FILTER (NOT new) AS train, count(*) FILTER (new) AS test
  FROM texts WHERE value IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT *, train / sum(train) OVER p AS a, test / sum(test) OVER p AS b FROM counts WINDOW p AS (PARTITION BY "column")),
measured AS (
  SELECT "column", 'number' AS kind, NULL AS unseen, max(abs(train - test)) AS distance FROM upto GROUP BY ALL
  UNION ALL
  SELECT "column", 'category', sum(CASE WHEN train = 0 THEN test ELSE 0 END) / (SELECT test FROM sizes), sum(abs(a - b)) / 2
  FROM shares GROUP BY ALL),
nulls AS (
  SELECT "column", count(*) FILTER (value IS NULL AND NOT new) / (SELECT train FROM sizes) AS train_nulls,
    count(*) FILTER (value IS NULL AND new) / (SELECT test FROM sizes) AS test_nulls
  FROM (SELECT new, "column", value::VARCHAR AS value FROM numbers UNION ALL SELECT * FROM texts) GROUP BY "column")
SELECT "column", kind, train_nulls, test_nulls, unseen, distance FROM nulls JOIN measured USING ("column")
"""
