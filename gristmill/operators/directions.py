"""The main directions in which long vectors differ, found by repeated passes over the rows.

Each pass multiplies the current directions with all rows where they lie; a task returns one matrix of directions
for all its rows. No matrix of the vectors' length squared is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.session import ship_package


def _sum(blocks: DataFrame, part) -> np.ndarray | None:
    """The sum of ``part(rows)`` over all blocks; none without rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column(0).to_pylist():
                total = part(np.frombuffer(x, np.float32)) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([np.asarray(total, np.float64).tobytes()], pa.binary())], ["sum"])

    found = [np.frombuffer(r["sum"]) for r in blocks.mapInArrow(run, "sum binary").toLocalIterator()]
    return sum(found) if found else None


def main_directions(rows: DataFrame, column: str, count: int, passes: int = 8,
                    seed: int = 42) -> tuple[np.ndarray, np.ndarray, list[float]] | None:
    """Mean, directions scaled by the deviation along them, and after each pass the variance that they miss.

    None if there are fewer than two different rows.
    """
    ship_package(rows.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = np.asarray(batch.column(0).flatten(), np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary())], ["x"])

    first = rows.select(F.size(column)).first()
    if first is None:
        return None
    width = first[0]
    blocks = rows.select(column).mapInArrow(pack, "x binary").persist(StorageLevel.MEMORY_AND_DISK)
    sums = _sum(blocks, lambda x: np.append(x.reshape(-1, width).sum(0, dtype=float), [
        len(x) / width, (x.astype(float) ** 2).sum()]))
    n, mean = sums[-2], sums[:-2] / sums[-2]
    spread = sums[-1] / n - (mean ** 2).sum()
    if spread < 1e-12:
        blocks.unpersist()
        return None
    found, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, min(count, width))))
    missed = []
    for _ in range(passes):
        def turn(x: np.ndarray, now: np.ndarray = found) -> np.ndarray:
            away = x.reshape(-1, width) - mean
            return (away.T @ (away @ now)).ravel()

        pulled = _sum(blocks, turn).reshape(found.shape) / n
        values, mix = np.linalg.eigh(found.T @ pulled)
        missed.append(float(max(0.0, spread - values.sum())))
        scaled = (found @ mix * np.sqrt(np.maximum(values, 0))).T[::-1]
        found, _ = np.linalg.qr(pulled)
    blocks.unpersist()
    return mean, scaled, missed
