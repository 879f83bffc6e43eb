"""Request streams: restarts neither lose nor repeat requests, and live scores equal batch scores."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import duckdb
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gristmill.plans.sentiment import fit_sentiment, score_with_pipeline
from gristmill.streaming import requests as rq


def _write_one(df, folder):
    df.coalesce(1).write.mode("overwrite").parquet(folder)
    return os.path.join(folder, [f for f in os.listdir(folder) if f.endswith(".parquet")][0])


def _expected(data_dir):
    con = duckdb.connect()
    path = os.path.join(data_dir, "score_requests.parquet")
    con.execute(f"CREATE VIEW score_requests AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.sql(rq.SCORE_REQUEST_VALIDATION_SQL).fetchall(), key=lambda r: r[0])


def _run_in_two_files(spark, first, second, tmp_path, horizon):
    source = tmp_path / "incoming"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.link(_write_one(first, str(tmp_path / "s1")), source / "part-1.parquet")
    rq.run_validation(spark, str(source), out, ckpt, horizon)
    os.link(_write_one(second, str(tmp_path / "s2")), source / "part-2.parquet")
    rq.run_validation(spark, str(source), out, ckpt, horizon)
    rq.run_validation(spark, str(source), out, ckpt, horizon)  # restart with nothing new
    return spark.read.parquet(f"{out}/requests"), spark.read.parquet(f"{out}/quarantine")


def _check(got, quarantined, expected):
    assert got.count() == got.select("request_id").distinct().count()
    rows = sorted(((r.request_id, r.received_at, r.status, r.text) for r in got.collect()), key=lambda r: r[0])
    assert rows == expected
    assert quarantined.where(F.col("status") == "ok").count() == 0
    assert quarantined.count() == got.where(F.col("status") != "ok").count()


def test_validation_in_arrival_order_across_restarts(spark, tiny_dir, tmp_path):
    src = spark.read.parquet(os.path.join(tiny_dir, "score_requests.parquet"))
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    cut = src.select(F.percentile(micros, 0.5).alias("m")).first().m
    early = micros < F.lit(cut)
    first, later = src.where(early), src.where(~early)
    second = later.unionByName(first)  # every early request retried in the later file
    got, quarantined = _run_in_two_files(spark, first, second, tmp_path, rq.RETRY_HORIZON)
    _check(got, quarantined, _expected(tiny_dir))


def test_validation_in_any_order_without_horizon(spark, tiny_dir, tmp_path):
    src = spark.read.parquet(os.path.join(tiny_dir, "score_requests.parquet"))
    first = src.where(F.col("request_id") % 2 == 0)
    second = src.where(F.col("request_id") % 2 == 1).unionByName(first.where(F.col("request_id") % 4 == 0))
    got, quarantined = _run_in_two_files(spark, first, second, tmp_path, None)
    _check(got, quarantined, _expected(tiny_dir))


def test_stream_scores_equal_batch_scores(spark, small_dir, tmp_path):
    model_dir = fit_sentiment(spark, small_dir, str(tmp_path / "model"))
    live = rq.review_stream_scoring(spark, small_dir, model_dir=model_dir, output_dir=str(tmp_path / "out"))
    assert live.count() == live.select("request_id").distinct().count()
    assert live.where((F.col("status") != "ok") & F.col("prediction").isNotNull()).count() == 0
    validated = rq.score_request_validation(spark, small_dir, output_dir=str(tmp_path / "v"))
    batch = score_with_pipeline(PipelineModel.load(model_dir), validated.where(F.col("status") == "ok"))
    joined = live.where(F.col("status") == "ok").join(
        batch.select("request_id", F.col("prediction").alias("batch")), "request_id")
    assert joined.count() == validated.where(F.col("status") == "ok").count()
    assert joined.where(F.col("prediction") != F.col("batch")).count() == 0


def test_a_request_from_ten_days_before_still_counts(spark, tiny_dir, tmp_path):
    src = spark.read.parquet(os.path.join(tiny_dir, "score_requests.parquet"))
    late = src.orderBy("request_id").limit(1).withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 10 DAYS"))
    rest = src.join(late.select("request_id"), "request_id", "left_anti").select(src.columns)
    source, out, ckpt = tmp_path / "incoming", str(tmp_path / "out"), str(tmp_path / "ckpt")
    source.mkdir()
    for name, part in (("part-1", rest), ("part-2", late.select(src.columns))):
        os.link(_write_one(part, str(tmp_path / name)), source / f"{name}.parquet")
        rq.run_validation(spark, str(source), out, ckpt)
    got = spark.read.parquet(f"{out}/requests")
    assert got.count() == got.select("request_id").distinct().count() == src.select("request_id").distinct().count()


def test_waiting_times_are_kept_across_restarts(spark, tiny_dir, tmp_path):
    """Half of the requests first, then the rest with the first half delivered again."""
    src = spark.read.parquet(os.path.join(tiny_dir, "score_requests.parquet"))
    source, out = tmp_path / "incoming", str(tmp_path / "out")
    source.mkdir()
    model = PipelineModel.load(fit_sentiment(spark, tiny_dir))
    run = lambda: rq.run_scoring(spark, model, str(source), out, str(tmp_path / "ckpt"))
    begin = datetime.now(timezone.utc).replace(tzinfo=None)
    os.link(_write_one(src.where("request_id % 2 = 0"), str(tmp_path / "s1")), source / "part-1.parquet")
    run()
    before = rq.read_latency(spark, out).collect()
    os.link(_write_one(src, str(tmp_path / "s2")), source / "part-2.parquet")
    run()
    run()
    rows = rq.read_latency(spark, out).orderBy("batch_id").collect()
    assert rows[:1] == before and len(rows) == 2
    expected = _expected(tiny_dir)
    assert sum(r.rows for r in rows) == len(expected) and sum(r.rejects for r in rows) == sum(e[2] != "ok" for e in expected)
    assert begin <= rows[0].written_at <= rows[1].written_at <= datetime.now(timezone.utc).replace(tzinfo=None)
    waited = [(rows[0].written_at - e[1]).total_seconds() for e in expected if e[0] % 2 == 0]
    assert abs(rows[0].max_seconds - max(waited)) < 1e-3 and abs(rows[0].mean_seconds - sum(waited) / len(waited)) < 1e-3
