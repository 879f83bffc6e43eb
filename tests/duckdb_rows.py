"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["pump_train", "pump_test", "pump_labels", "ride_hours", "reviews", "score_requests",
          "script_lines", "image_files", "detections", "class_logits", "detector_classes", "train_log", "pages"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_equal(spark_df, sql: str, data_dir: str, tol: float = 1e-6):
    """Compare a Spark result with a DuckDB query over the same tables, ignoring row order."""
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = rel.columns
    expected = rel.fetchall()
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    key = lambda r: tuple((x is None, str(_norm(x))) for x in r)
    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, e)
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (g, e)
                else:
                    assert abs(a - b) <= tol * max(1.0, abs(a), abs(b)), (g, e)
            else:
                assert _norm(a) == _norm(b), (g, e)
