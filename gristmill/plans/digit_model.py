"""Ten-class digit classifier on normalised digit tensors.

A multilayer perceptron (784-120-84-10) trained in epochs: each epoch runs a
fixed number of solver iterations starting from the previous epoch's weights,
so accuracy can be reported after every epoch as training proceeds.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.operators import models as mx
from gristmill.plans.images import digit_tensors
from gristmill.session import scratch_path

HIDDEN = [120, 84]
DIGIT_PIXELS = 784


def train_by_epochs(spark: SparkSession, data_dir: str, epochs: int = 5, iterations: int = 20,
                    seed: int = 42) -> tuple[MultilayerPerceptronClassificationModel, DataFrame, list[dict]]:
    """Fit epoch by epoch; return the final model, the tensor table and per-epoch accuracy.

    Accuracy per epoch is over all training and all test rows (each row counts
    once, so batches of any size weigh by their rows).
    """
    tensors = digit_tensors(spark, data_dir).select("image_id", "split", "label",
                                                    array_to_vector("data").alias("features"))
    tensors = mx.canonical_layout(tensors, "image_id", width=DIGIT_PIXELS).persist(StorageLevel.MEMORY_AND_DISK)
    train = tensors.where(F.col("split") == "train")
    width = len(train.select("features").first()["features"])
    layers = [width, *HIDDEN, 10]
    weights = None
    history = []
    model = None
    for epoch in range(1, epochs + 1):
        mlp = MultilayerPerceptronClassifier(layers=layers, maxIter=iterations, seed=seed, blockSize=128,
                                             labelCol="label", featuresCol="features")
        if weights is not None:
            mlp.setInitialWeights(weights)
        model = mlp.fit(train)
        weights = model.weights
        scored = model.transform(tensors)
        acc = {r["split"]: r["a"] for r in scored.groupBy("split").agg(mx.accuracy(scored).alias("a")).collect()}
        history.append({"epoch": epoch, "train_accuracy": acc.get("train"), "test_accuracy": acc.get("test")})
    return model, tensors, history


def digit_classifier(spark: SparkSession, data_dir: str, epochs: int = 5, iterations: int = 20, seed: int = 42,
                     report_dir: str | None = None) -> DataFrame:
    """Predictions (image_id, label, prediction) for every test digit.

    Accuracy per epoch is written as JSON under ``report_dir``.
    """
    model, tensors, history = train_by_epochs(spark, data_dir, epochs, iterations, seed)
    path = report_dir or scratch_path(spark, "digit-classifier-report")
    spark.createDataFrame([(json.dumps(history),)], "report string").write.mode("overwrite").text(path)
    test = tensors.where(F.col("split") == "test")
    return model.transform(test).select("image_id", "label", F.col("prediction").cast("int").alias("prediction"))


def digit_accuracy_by_epoch(spark: SparkSession, data_dir: str, epochs: int = 5, iterations: int = 20,
                            seed: int = 42) -> DataFrame:
    """Row-weighted train and test accuracy after every training epoch (epoch, train_accuracy, test_accuracy)."""
    _, _, history = train_by_epochs(spark, data_dir, epochs, iterations, seed)
    rows = [(h["epoch"], h["train_accuracy"], h["test_accuracy"]) for h in history]
    return spark.createDataFrame(rows, "epoch int, train_accuracy double, test_accuracy double")
