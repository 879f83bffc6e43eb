"""Seeded randomness that depends only on (seed, key), never on partitioning.

``uniform(seed, key)`` reads the first 13 hex digits of md5('seed:key') as an
integer and divides by 2^52, giving a value in [0, 1). The same formula can be
written in any SQL engine with md5, so random splits and draws are
reproducible across engines and across any partitioning of the input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def _as_col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def uniform(seed, *keys) -> Column:
    """Uniform value in [0, 1) as a function of the seed and the key columns.

    Several keys are joined with ':' after the seed, e.g. ``uniform(7, "id", "pos")``
    hashes '7:<id>:<pos>'.
    """
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.extend([F.lit(":"), _as_col(k).cast("string")])
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(TWO_POW_52)


def uniform_sql(seed_sql: str, key_sql: str) -> str:
    """The same uniform written for DuckDB, for reference queries."""
    return (f"(('0x' || substr(md5({seed_sql} || ':' || {key_sql}), 1, 13))::BIGINT "
            f"/ 4503599627370496.0)")


def mix64(keys: np.ndarray, *seeds: int) -> np.ndarray:
    """Uniform values in [0, 1) from 64-bit keys and seeds, for use inside Arrow batches."""
    out = keys.astype(np.int64).view(np.uint64)
    for s in (*seeds, 0):
        out = (out ^ np.uint64(s)) * np.uint64(0x9E3779B97F4A7C15)
        out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        out = out ^ (out >> np.uint64(29))
    return (out >> np.uint64(11)) / float(1 << 53)
