"""Stored intermediate results: compute once per caller-given version, then reuse.

A result is written as Parquet under ``root/name/v=<version>``; Spark writes
``_SUCCESS`` only after every task committed, so a partial write from a lost
executor or a killed job is never read back as complete.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gristmill.session import scratch_path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether every task of the write to ``path`` was committed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return p.getFileSystem(conf).exists(p)


def stored_path(root: str, name: str, version: str) -> str:
    return os.path.join(root, name, f"v={version}")


def materialize(spark: SparkSession, build: Callable[[], DataFrame], root: str, name: str,
                version: str) -> DataFrame:
    """Read the stored result for ``version`` if it is complete, else build, write and read it.

    The version is the caller's statement of what the inputs and settings were;
    change it when they change. Read errors are not hidden.
    """
    path = stored_path(root, name, version)
    if not is_complete(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the checkpoint area, for results that several steps read.

    Unlike a cached table it takes no memory and outlives lost executors.
    """
    spark = df.sparkSession
    return materialize(spark, lambda: df, scratch_path(spark, name), "table", "0")


def append_snapshot(df: DataFrame, epoch: int, path: str, column: str = "epoch") -> None:
    """Store one epoch's rows under ``path``, partitioned by epoch; rewriting an epoch replaces it."""
    from pyspark.sql import functions as F

    (df.withColumn(column, F.lit(int(epoch)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def read_snapshot(spark: SparkSession, path: str, epoch: int = -1, column: str = "epoch") -> DataFrame:
    """Rows of one stored epoch; -1 means the latest. The epoch filter prunes partitions."""
    from pyspark.sql import functions as F

    snaps = spark.read.parquet(path)
    if epoch < 0:
        # Partition values come from the folder listing, so this reads no data files.
        epochs = sorted(r[0] for r in snaps.select(column).distinct().collect())
        if not epochs:
            return snaps
        epoch = epochs[epoch]
    return snaps.where(F.col(column) == F.lit(int(epoch)))
