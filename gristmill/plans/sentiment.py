"""Review sentiment: train a saved pipeline, score test reviews, score large sets in batches.

The pipeline is cleaning (``ReviewCleaner``, first 500 tokens), token counts
over the capped training vocabulary, and a logistic regression. Saving it keeps
cleaning settings, vocabulary and weights together; reloading it gives the same
scores.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.operators.corpus import encode_and_pad
from gristmill.operators.text_model import ReviewCleaner, linear_id_predictor, score_batches
from gristmill.plans.reviews import review_corpus, review_vocabulary
from gristmill.session import scratch_path

WIDTH = 500
VOCAB_SIZE = 5000
LOSS_CLAMP = 1e-7


def sentiment_pipeline(vocabulary: list[str], width: int = WIDTH, reg: float = 0.01) -> Pipeline:
    """Cleaner, count vectoriser with a fixed vocabulary, L2-penalised logistic regression.

    Counts are left unstandardised: rare invented words would otherwise be
    scaled up to the weight of the common sentiment words.
    """
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="tokens", outputCol="counts")
    lr = LogisticRegression(featuresCol="counts", labelCol="label", regParam=reg, standardization=False,
                            maxIter=200)
    return Pipeline(stages=[ReviewCleaner(inputCol="text", outputCol="tokens", width=width), counts, lr])


def fit_sentiment(spark: SparkSession, data_dir: str, model_dir: str | None = None, width: int = WIDTH,
                  size: int = VOCAB_SIZE) -> str:
    """Fit on training reviews, save the pipeline, and return where it was saved."""
    vocab = [r.token for r in review_vocabulary(spark, data_dir, size).orderBy("id").collect()]
    train = review_corpus(spark, data_dir).where(F.col("split") == "train").select("path", "text", "label")
    model = sentiment_pipeline(vocab, width).fit(train)
    path = model_dir or scratch_path(spark, "sentiment-pipeline")
    model.write().overwrite().save(path)
    return path


def score_with_pipeline(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` of the positive class and ``prediction`` (1 only when probability > 0.5)."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return (scored.withColumn("probability", p)
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))


def sentiment_report(scored: DataFrame) -> DataFrame:
    """Accuracy and mean binary cross-entropy with probabilities clamped to [1e-7, 1 - 1e-7]."""
    p = F.least(F.greatest(F.col("probability"), F.lit(LOSS_CLAMP)), F.lit(1 - LOSS_CLAMP))
    y = F.col("label").cast("double")
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                      F.avg(-y * F.ln(p) - (1 - y) * F.ln(1 - p)).alias("log_loss"))


def review_sentiment_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the pipeline, reload it, and score every test review (path, label, probability, prediction).

    Test accuracy and log loss are written as JSON beside the saved pipeline.
    """
    path = fit_sentiment(spark, data_dir, model_dir)
    model = PipelineModel.load(path)
    test = review_corpus(spark, data_dir).where(F.col("split") == "test").select("path", "text", "label")
    scored = score_with_pipeline(model, test).select("path", "label", "probability", "prediction")
    report = sentiment_report(scored).first().asDict()
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{path}-report")
    return scored


def review_sentiment_report(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test rows, accuracy and clamped log loss of the saved pipeline (fitted first when no folder is given)."""
    model = PipelineModel.load(model_dir or fit_sentiment(spark, data_dir))
    test = review_corpus(spark, data_dir).where(F.col("split") == "test").select("path", "text", "label")
    return sentiment_report(score_with_pipeline(model, test))


def linear_weights(model: PipelineModel) -> tuple[list[str], list[float], float, int, list[str]]:
    """Vocabulary, weights, intercept, width and stop words of a saved sentiment pipeline."""
    cleaner, counts, lr = model.stages
    return (list(counts.vocabulary), lr.coefficients.toArray().tolist(), float(lr.intercept),
            cleaner.getOrDefault(cleaner.width), cleaner.getOrDefault(cleaner.stopWords))


def review_batch_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None, split: str = "test",
                         batch_size: int = 512) -> DataFrame:
    """Predictions (path, prediction) for every review of ``split``, scored in chunks of ``batch_size``.

    Cleaning and id encoding run as Spark expressions with the saved settings;
    the saved weights travel once to each Python worker and score Arrow batches.
    Each row's score depends on that row alone, so chunking and partitioning do
    not change results.
    """
    path = model_dir or fit_sentiment(spark, data_dir)
    vocab, weights, intercept, width, stop_words = linear_weights(PipelineModel.load(path))
    docs = review_corpus(spark, data_dir).where(F.col("split") == split).select("path", "text")
    cleaned = ReviewCleaner(inputCol="text", outputCol="tokens", width=width, stopWords=stop_words).transform(docs)
    known = spark.createDataFrame([(t, i + 2) for i, t in enumerate(vocab)], "token string, id int")
    encoded = encode_and_pad(cleaned, known, "path", width=width)
    prob = score_batches(linear_id_predictor(weights, intercept), "ids", width, batch_size)
    return encoded.select("path", (prob > 0.5).cast("int").alias("prediction"))
