"""Headerless CSV of encoded documents: label, length, then ``width`` ids per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def write_encoded(df: DataFrame, path: str, width: int, label: str = "label", length: str = "length",
                  ids: str = "ids") -> None:
    """Write ``label, length, ids[0] .. ids[width-1]`` without a header. Whole numbers need no quotes, so lines are text."""
    line = F.concat_ws(",", F.col(label).cast("int"), F.col(length).cast("int"), F.slice(ids, 1, width).cast("array<string>"))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_encoded(spark: SparkSession, path: str, width: int, limit: int | None = None) -> DataFrame:
    """Read the layout ``write_encoded`` writes back into (label, length, ids)."""
    fields = [StructField("label", IntegerType()), StructField("length", IntegerType())]
    fields += [StructField(f"i{i}", IntegerType()) for i in range(width)]
    raw = spark.read.schema(StructType(fields)).option("header", "false").option("mode", "FAILFAST").csv(path)
    out = raw.select("label", "length", F.array(*[F.col(f"i{i}") for i in range(width)]).alias("ids"))
    return out.limit(limit) if limit is not None else out
