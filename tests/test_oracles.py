"""Each job with a SQL statement of its result agrees with DuckDB over the same tables.

Run on the smallest scale and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from duckdb_rows import rows_equal
from gristmill.plans import detections, reviews, rides, scripts, training_runs, water_points
from gristmill.plans import water_point_reports as reports
from gristmill.streaming import requests

WP_SQL = water_points.reference_sql()

PAIRS = {
    "review_corpus_ingest": (reviews.review_corpus_ingest, reviews.REVIEW_CORPUS_INGEST_SQL),
    "review_balanced_eval_set": (reviews.review_balanced_eval_set, reviews.REVIEW_BALANCED_EVAL_SET_SQL),
    "review_shuffle": (reviews.review_shuffle, reviews.REVIEW_SHUFFLE_SQL),
    "script_corpus_text": (scripts.script_corpus_text, scripts.SCRIPT_CORPUS_TEXT_SQL),
    "people_count": (detections.people_count, detections.PEOPLE_COUNT_SQL),
    "people_count_sweep": (detections.people_count_sweep, detections.PEOPLE_COUNT_SWEEP_SQL),
    "people_count_total": (detections.people_count_total, detections.PEOPLE_COUNT_TOTAL_SQL),
    "training_metric_curves": (training_runs.training_metric_curves, training_runs.TRAINING_METRIC_CURVES_SQL),
    "training_loss_blocks": (training_runs.training_loss_blocks, training_runs.TRAINING_LOSS_BLOCKS_SQL),
    "training_run_summary": (training_runs.training_run_summary, training_runs.TRAINING_RUN_SUMMARY_SQL),
    "ride_time_split": (rides.ride_time_split, rides.RIDE_TIME_SPLIT_SQL),
    "ride_scaling_statistics": (rides.ride_scaling_statistics, rides.RIDE_SCALING_STATISTICS_SQL),
    "ride_batches": (rides.ride_batches, rides.RIDE_BATCHES_SQL),
    "ride_hours_slice": (rides.ride_hours_slice, rides.RIDE_HOURS_SLICE_SQL),
    "ride_unusual_days": (rides.ride_unusual_days, rides.RIDE_UNUSUAL_DAYS_SQL),
    "water_point_survey_drift": (
        lambda spark, data_dir: reports.water_point_survey_drift(spark, data_dir).where(
            "column IN ('population', 'longitude', 'funder', 'permit')"), reports.WATER_POINT_SURVEY_DRIFT_SQL),
    "score_request_validation": (requests.score_request_validation, requests.SCORE_REQUEST_VALIDATION_SQL),
    **{name: (getattr(water_points, name), sql) for name, sql in WP_SQL.items()},
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql = PAIRS[name]
    rows_equal(job(spark, data_dir), sql, data_dir)
