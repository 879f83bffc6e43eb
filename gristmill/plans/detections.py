"""Object-detector outputs: people per image, threshold sweeps and collection totals.

``detections`` holds 100 slots per image (best score first; unused slots have
class -1), ``detector_classes`` the class names. Counting is one grouped
aggregate per image with partial aggregation; no detection row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.sources.tables import read_table

SWEEP_THRESHOLDS = [0.0, 0.5, 0.75, 0.9, 0.99, 0.999]


def class_id(spark: SparkSession, data_dir: str, name: str) -> int:
    """Id of a detector class by exact name; an unknown name is an error."""
    rows = read_table(spark, data_dir, "detector_classes").where(F.col("name") == name).select("class_id").collect()
    if not rows:
        raise ValueError(f"unknown detector class: {name!r}")
    return int(rows[0][0])


def _hits(cid: int, threshold: float, max_slots: int = 100):
    return ((F.col("slot") < max_slots) & (F.col("class_id") == cid)
            & (F.col("score").cast("double") > F.lit(float(threshold))))


def count_objects(dets: DataFrame, cid: int, threshold: float) -> DataFrame:
    """(image_id, n): detections of the class scoring strictly above the threshold, 0 when none."""
    return dets.groupBy("image_id").agg(F.count_if(_hits(cid, threshold)).alias("n"))


def people_count(spark: SparkSession, data_dir: str, name: str = "person", threshold: float = 0.75) -> DataFrame:
    """People (or any named class) found per image above a confidence threshold."""
    cid = class_id(spark, data_dir, name)
    return count_objects(read_table(spark, data_dir, "detections"), cid, threshold)


def people_count_sweep(spark: SparkSession, data_dir: str, name: str = "person",
                       thresholds: list[float] | None = None) -> DataFrame:
    """Counts per image at several thresholds from one scan: one conditional count per threshold."""
    thresholds = thresholds or SWEEP_THRESHOLDS
    cid = class_id(spark, data_dir, name)
    dets = read_table(spark, data_dir, "detections")
    per = dets.groupBy("image_id").agg(*[F.count_if(_hits(cid, t)).alias(f"n{i}") for i, t in enumerate(thresholds)])
    arr = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"n{i}").alias("n"))
                    for i, t in enumerate(thresholds)])
    return per.select("image_id", F.inline(arr))


def people_count_total(spark: SparkSession, data_dir: str, name: str = "person", threshold: float = 0.75) -> DataFrame:
    """Per-image counts plus one total row (image_id null, is_total true), via a rollup."""
    counts = people_count(spark, data_dir, name, threshold)
    return (counts.rollup("image_id").agg(F.sum("n").alias("n"), F.grouping("image_id").alias("_g"))
            .select("image_id", (F.col("_g") == 1).alias("is_total"), F.col("n").cast("long").alias("n")))


PEOPLE_COUNT_SQL = """
SELECT image_id, count(*) FILTER (WHERE slot < 100 AND class_id = (SELECT class_id FROM detector_classes
                                  WHERE name = 'person') AND score::DOUBLE > 0.75) AS n
FROM detections GROUP BY image_id
"""

PEOPLE_COUNT_SWEEP_SQL = """
WITH t(threshold) AS (VALUES (0.0::DOUBLE), (0.5::DOUBLE), (0.75::DOUBLE), (0.9::DOUBLE), (0.99::DOUBLE),
                             (0.999::DOUBLE))
SELECT d.image_id, t.threshold,
       count(*) FILTER (WHERE d.slot < 100 AND d.class_id = (SELECT class_id FROM detector_classes
                        WHERE name = 'person') AND d.score::DOUBLE > t.threshold) AS n
FROM detections d, t GROUP BY d.image_id, t.threshold
"""

PEOPLE_COUNT_TOTAL_SQL = """
WITH c AS (""" + PEOPLE_COUNT_SQL + """)
SELECT image_id, false AS is_total, n FROM c
UNION ALL SELECT NULL, true, sum(n)::BIGINT FROM c
"""
