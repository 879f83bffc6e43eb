"""Out-of-fold target rates rebuilt in pandas: a labelled row's rate never counts its own label."""

from __future__ import annotations

import os

import duckdb
import pytest

from gristmill.plans import water_points

COLS = ["funder", "installer", "lga", "ward", "scheme_name"]
CODES = {"functional": 2, "functional needs repair": 1, "non functional": 0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_target_rates_match_pandas(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    train = duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(data_dir, 'pump_train.parquet')}')").df()
    test = duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(data_dir, 'pump_test.parquet')}')").df()
    labels = duckdb.sql(f"SELECT DISTINCT id, status_group FROM read_parquet('{os.path.join(data_dir, 'pump_labels.parquet')}')").df()
    labels["y"] = labels["status_group"].map(CODES)
    lab = train.merge(labels[["id", "y"]], on="id")
    others = [*train[~train["id"].isin(lab["id"])].to_dict("records"), *test.to_dict("records")]
    n = len(lab)
    prior = {k: (lab["y"] == k).sum() / n for k in (0, 1, 2)}
    val = lambda v: "Unknown" if v is None or v != v else str(v)
    expected = {}
    for c in COLS:
        vals = lab[c].map(val)
        folds = lab["id"] % 5
        for idx, row in lab.iterrows():
            same = (vals == vals[idx]) & (folds != folds[idx])
            cnt = same.sum()
            for k in (0, 1, 2):
                expected[(row["id"], c, k)] = ((lab["y"][same] == k).sum() + prior[k]) / (cnt + 1)
        for row in others:
            same = vals == val(row[c])
            for k in (0, 1, 2):
                expected[(row["id"], c, k)] = ((lab["y"][same] == k).sum() + prior[k]) / (same.sum() + 1)
    got = {(r.id, r.column, r["class"]): r.rate
           for r in water_points.water_point_target_encoding(spark, data_dir).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in expected)
