"""Model operators: feature-vector stages, deterministic fitting layouts, folds and evaluation.

Every learned step is a ``pyspark.ml`` stage, so a fitted pipeline carries its
imputation values, category levels, scaling statistics and weights together and
can be saved and reloaded as one unit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, RobustScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.functions.random import uniform
from gristmill.operators.ordering import rank_within

ROWS_PER_FIT_PARTITION = 1_000_000
# Numbers that one task holds of a table of vectors, 80 MB.
VALUES_PER_FIT_PARTITION = 10_000_000
# Tree ensembles do heavy work per pass and gain from at least this many tasks
# even on small tables; iterative optimisers with cheap passes do better with
# fewer. Either way the layout is a constant or a function of the data alone.
FOREST_MIN_PARTITIONS = 8


def vector_stages(categorical: Sequence[str], numeric: Sequence[str], scale: bool = False,
                  features: str = "features") -> list:
    """Stages that turn raw columns into one feature vector.

    Numeric columns: nulls filled with the training mean, optionally robust-scaled
    with training statistics. Categorical columns: levels learned from training
    rows (alphabetical), one indicator per level; a level never seen in training,
    or a null, gives all zeros.
    """
    stages: list = []
    num_cols = list(numeric)
    if num_cols:
        filled = [f"{c}__f" for c in num_cols]
        stages.append(Imputer(inputCols=num_cols, outputCols=filled, strategy="mean"))
        stages.append(VectorAssembler(inputCols=filled, outputCol="__num", handleInvalid="keep"))
        if scale:
            stages.append(RobustScaler(inputCol="__num", outputCol="__num_s", withCentering=True,
                                       withScaling=True))
    idx = [f"{c}__i" for c in categorical]
    ohe = [f"{c}__v" for c in categorical]
    for c, i in zip(categorical, idx):
        stages.append(StringIndexer(inputCol=c, outputCol=i, handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
    if categorical:
        stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True))
    parts = (["__num_s" if scale else "__num"] if num_cols else []) + ohe
    stages.append(VectorAssembler(inputCols=parts, outputCol=features))
    return stages


def vector_feature_names(model: PipelineModel, categorical: Sequence[str], numeric: Sequence[str]) -> list[str]:
    """Name of every slot of the assembled feature vector: numeric columns, then ``column=level``."""
    labels = {}
    for stage in model.stages:
        if hasattr(stage, "labels") and hasattr(stage, "getInputCol"):
            labels[stage.getInputCol()] = list(stage.labels)
    names = list(numeric)
    for c in categorical:
        names.extend(f"{c}={level}" for level in labels[c])
    return names


def canonical_layout(df: DataFrame, key: str, rows: int | None = None,
                     rows_per_partition: int = ROWS_PER_FIT_PARTITION,
                     min_partitions: int = 1, width: int = 1) -> DataFrame:
    """Hash-partition by ``key`` into a count fixed by the row count, sorted by ``key``.

    MLlib samplers seed per partition, so a fit is only reproducible when the
    partition layout is. This layout depends on the data alone, not on how the
    input happened to be split, and spreads rows evenly over the cluster. With rows
    of ``width`` numbers a partition holds fewer of them.
    """
    n = df.count() if rows is None else rows
    parts = max(min_partitions, math.ceil(n / rows_per_partition), math.ceil(n * width / VALUES_PER_FIT_PARTITION))
    return df.repartition(parts, key).sortWithinPartitions(key)


def stratified_folds(df: DataFrame, label: str, key: str, k: int, seed: int = 42, name: str = "fold") -> DataFrame:
    """Fold 0..k-1 per row: within each label, rows in seeded-uniform order are dealt round-robin.

    Fold sizes differ by at most one per label. The rank within a label is
    computed by many tasks even when one label holds most rows.
    """
    keyed = df.withColumn("__u", uniform(seed, key))
    ranked = rank_within(keyed, [label], ["__u", key], "__r")
    return ranked.withColumn(name, (F.col("__r") % k).cast("int")).drop("__u", "__r")


def probability_columns(df: DataFrame, classes: int, probability: str = "probability",
                        prefix: str = "p") -> DataFrame:
    """Split a probability vector into ``p0..p{k-1}`` and set ``prediction`` to the most likely class."""
    arr = vector_to_array(F.col(probability))
    out = df.withColumn("__p", arr)
    for i in range(classes):
        out = out.withColumn(f"{prefix}{i}", F.col("__p")[i])
    best = F.array_position(F.col("__p"), F.array_max(F.col("__p"))) - 1
    return out.withColumn("prediction", best.cast("int")).drop("__p")


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> Column:
    """Share of rows whose prediction equals the label, as an aggregate expression."""
    return F.avg((F.col(label).cast("int") == F.col(prediction).cast("int")).cast("double"))


def majority_share(df: DataFrame, label: str = "label") -> float:
    """Share of the most frequent label: the accuracy of always guessing it."""
    counts = df.groupBy(label).count().agg(F.max("count").alias("m"), F.sum("count").alias("n")).first()
    return float(counts["m"]) / float(counts["n"]) if counts["n"] else 0.0


def balanced_weights(df: DataFrame, label: str, classes: int, name: str = "weight") -> DataFrame:
    """Row weight n / (classes * n_class), so every class carries the same total weight."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    m = F.create_map(*[x for c, k in counts.items() for x in (F.lit(c), F.lit(n / (classes * k)))])
    return df.withColumn(name, F.element_at(m, F.col(label)).cast("double"))


def fit_pipeline(stages: list, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=stages).fit(train)
