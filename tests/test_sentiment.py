"""Sentiment pipeline: held-out quality, identical output after reload, batch scoring equals the pipeline."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gristmill.plans import sentiment as st
from gristmill.plans.reviews import review_corpus, review_term_counts


def test_quality_reload_and_batches(spark, small_dir, tmp_path):
    path = str(tmp_path / "model")
    scored = st.review_sentiment_model(spark, small_dir, model_dir=path)
    report = st.sentiment_report(scored).first()
    assert report["accuracy"] >= 0.75
    assert report["log_loss"] < math.log(2)
    assert scored.where((F.col("probability") == 0.5) & (F.col("prediction") != 0)).count() == 0

    test = review_corpus(spark, small_dir).where(F.col("split") == "test").select("path", "text", "label")
    again = st.score_with_pipeline(PipelineModel.load(path), test).select("path", F.col("probability").alias("q"))
    diff = scored.join(again, "path").where(F.abs(F.col("probability") - F.col("q")) > 1e-12)
    assert diff.count() == 0

    for size, split_bytes in ((1, None), (7, "16384"), (512, None)):
        if split_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            batch = st.review_batch_scoring(spark, small_dir, model_dir=path, batch_size=size)
            joined = batch.join(scored.select("path", F.col("prediction").alias("p")), "path").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert len(joined) == scored.count()
        assert all(r.prediction == r.p for r in joined)


def test_reviews_are_cleaned_once(spark, small_dir):
    """One Python step decodes entities and one stems."""
    plan = review_term_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2
