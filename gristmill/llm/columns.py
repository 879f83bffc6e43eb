"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.session import scratch_path

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for an empty or null text.

    Splitting at single spaces takes no pattern matching, so only texts that
    hold other white space pay for it.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_remove(F.when(text.rlike(r"[\x09-\x0D]"), F.split(text, GAP)).otherwise(F.split(text, " ")), "")


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and the reader
    knows the table's size, so Spark broadcasts it only when it is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Hash slots of a filter table; it is broadcast, and never has more rows than this.
SLOTS = 1 << 20


def by_slot(df: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``column`` may be in ``ids`` and rows for which it is not, without a shuffle.

    A later exact join then moves only the first part, which is small while ids are few.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(SLOTS)).cast("int")
    slots = F.broadcast(stored(ids.select(slot.alias("_slot")).distinct(), "slots"))
    at = slot == slots["_slot"]  # not by name alone, which ``df`` may have too
    return df.join(slots, at, "left_semi"), df.join(slots, at, "left_anti")


#: A key with more than this share of all rows is dealt over several tasks, so at most this many keys are.
SHARES = 1024


def join_dealt(rows: DataFrame, per_key: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with the one row that ``per_key`` has for each key.

    ``per_key.n`` is the number of rows of a key, ``total`` that of all keys. The row of a busy key is copied to all
    tasks that its rows are dealt to.
    """
    deals = F.ceil(F.col("n") * SHARES / total).cast("int")
    busy = per_key.where(F.col("n") * SHARES > total).select(F.col(key).alias("_key"), deals.alias("_deals"))
    others = [c for c in rows.columns if c != key]
    left = (rows.join(F.broadcast(busy), F.col(key) == F.col("_key"), "left")
            .withColumn("_deal", F.when(F.col("_deals") > 0, F.pmod(F.xxhash64(*others), "_deals")).otherwise(0)
                        .cast("int")))
    right = per_key.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(1), deals) - 1)))
    return left.drop("_key", "_deals").join(right, [key, "_deal"]).drop("_deal", "n")
