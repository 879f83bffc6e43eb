"""A small network fitted by full gradient steps, with gradients summed where the rows lie.

The network has one hidden layer of sigmoid units, one output and no biases. Each step
lowers all weights at once by the mean gradient over every training row. Rows are
kept as blocks of numbers; a task returns one sum of gradients for all its blocks, no larger than
the weights. If the table has a single partition there is nothing to merge, and one task
takes all steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.session import ship_package


@dataclass(frozen=True)
class Network:
    """``hidden`` holds a weight for each input and hidden unit, ``out`` one for each hidden unit."""

    hidden: np.ndarray
    out: np.ndarray

    def predict(self, features: str = "features") -> Column:
        """The output as an expression over an array column, so that scoring needs no Python."""
        unit = lambda w: 1 / (1 + F.exp(-F.aggregate(F.zip_with(features, F.array(*map(F.lit, w.tolist())), lambda x, v: x * v),
                                                     F.lit(0.0), lambda a, v: a + v)))
        return sum((unit(w) * F.lit(float(u)) for w, u in zip(self.hidden.T, self.out)), F.lit(0.0))


def _sums(blocks: Iterable[tuple[np.ndarray, np.ndarray, int]], net: Network) -> np.ndarray:
    """Gradient sums over training rows, then squared error and number of training and of held-out rows."""
    inner, outer, errors = np.zeros(net.hidden.shape), np.zeros(len(net.out)), np.zeros(4)
    for x, y, own in blocks:
        hidden = 1 / (1 + np.exp(-np.clip(net.hidden.T @ x, -500, 500)))
        miss = net.out @ hidden - y
        errors += miss[:own] @ miss[:own], own, miss[own:] @ miss[own:], len(miss) - own
        hidden, miss = hidden[:, :own], miss[:own]
        outer += hidden @ miss
        inner += x[:, :own] @ (hidden * (1 - hidden) * miss).T
    return np.concatenate([(inner * net.out).ravel(), outer, errors])


def _step(net: Network, sums: np.ndarray, rate: float) -> tuple[Network, tuple[float, float | None]]:
    """The network after one step, and the mean squared errors before it."""
    slopes, (error, n, held_error, held) = sums[:-4] / sums[-3], sums[-4:]
    inner = net.hidden.size
    new = Network(net.hidden - rate * slopes[:inner].reshape(net.hidden.shape), net.out - rate * slopes[inner:])
    return new, (float(error / n), float(held_error / held) if held else None)


_BLOCK = "slots binary, flags binary, numbers binary, y binary, own long"


def _pack(x: np.ndarray, y: np.ndarray, trains: np.ndarray) -> tuple[bytes, bytes, bytes, bytes, int]:
    """Rows as a block, training rows first. Inputs that are only 0 or 1 take a bit for each row."""
    order = np.argsort(~trains, kind="stable")
    columns = x[order].T
    slots = ((columns == 0) | (columns == 1)).all(1)
    flags = np.packbits(columns[slots].astype(bool), axis=1)
    return slots.tobytes(), flags.tobytes(), columns[~slots].tobytes(), y[order].tobytes(), int(trains.sum())


def _unpack(block: tuple[bytes, bytes, bytes, bytes, int]) -> tuple[np.ndarray, np.ndarray, int]:
    """Inputs by column and row, targets, and how many of the rows are for training; those come first."""
    slots, flags, numbers, y, own = block
    slots, y = np.frombuffer(slots, bool), np.frombuffer(y)
    x, width = np.empty((len(slots), len(y))), -(-len(y) // 8)
    x[slots] = np.unpackbits(np.frombuffer(flags, np.uint8).reshape(slots.sum(), width), axis=1, count=len(y))
    x[~slots] = np.frombuffer(numbers).reshape(-1, len(y))
    return x, y, own


def fit_network(rows: DataFrame, start: Network, steps: int, rate: float, trains: Column, features: str = "features",
                target: str = "target") -> tuple[Network, list[tuple[float, float | None]]]:
    """The fitted network, and the errors on training and held-out rows at the start and after each step.

    Without training rows the network stays as it is and there are no errors.
    """
    ship_package(rows.sparkSession)
    width = start.hidden.shape[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y, own = batch.columns
                block = _pack(x.flatten().to_numpy().reshape(-1, width), y.to_numpy(), np.asarray(own.to_pylist(), bool))
                yield pa.RecordBatch.from_arrays([pa.array([part]) for part in block],
                                                 ["slots", "flags", "numbers", "y", "own"])

    blocks = (rows.select(features, F.col(target).cast("double"), trains.alias("trains"))
              .mapInArrow(pack, _BLOCK).persist(StorageLevel.MEMORY_AND_DISK))

    def all_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_unpack(block) for batch in batches for block in zip(*(c.to_pylist() for c in batch.columns))]
        net, curve = start, []
        while len(curve) <= steps and any(own for _, _, own in held):
            new, errors = _step(net, _sums(held, net), rate)
            curve.append(errors)
            net = new if len(curve) <= steps else net
        flat = np.concatenate([net.hidden.ravel(), net.out])
        yield pa.RecordBatch.from_arrays([pa.array([flat.tolist()]), pa.array([[e for e, _ in curve]], pa.list_(pa.float64())),
                                          pa.array([[v for _, v in curve]], pa.list_(pa.float64()))], ["net", "own", "held"])

    if blocks.rdd.getNumPartitions() == 1:
        found = blocks.mapInArrow(all_steps, "net array<double>, own array<double>, held array<double>").first()
        flat, curve = np.array(found["net"]), list(zip(found["own"], found["held"]))
        net = Network(flat[:start.hidden.size].reshape(start.hidden.shape), flat[start.hidden.size:])
    else:
        # Thousands of short jobs: a cached RDD needs no new query plan for each.
        held = blocks.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)
        net, curve = start, []
        while len(curve) <= steps:
            total = sum(held.mapPartitions(lambda part, now=net: [_sums(map(_unpack, part), now)]).collect())
            if not total[-3]:
                break
            new, errors = _step(net, total, rate)
            curve.append(errors)
            net = new if len(curve) <= steps else net
        held.unpersist()
    blocks.unpersist()
    return net, curve
