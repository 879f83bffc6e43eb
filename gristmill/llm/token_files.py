"""Packed token-id matrices, ready to be read by a training loop.

Each task packs its own documents, some millions of tokens at a time, by
best-fit decreasing: pieces go longest first into the open sequence with the
least room that still holds them. A segment tree over the room left finds that
sequence in a few steps. Nothing is shuffled, memory is bounded by the number of
tokens packed at once, and a lost task is simply run again.

A row is one sequence: its ids padded to the full length, the position of each
id within its piece (starting at 0 again with every piece), the cumulative
lengths of the pieces, and the documents and starts they come from, so that
every document can be put together again without loss. Ids and positions are
little-endian arrays in binary columns.

Null and empty texts are one closing token. Repeated rows are packed as often as
they occur; an empty table gives no sequences. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.columns import read_table
from gristmill.llm.tokens import encoder, tokenizer_path
from gristmill.session import ship_package

TEXTS_AT_ONCE = 256
SCHEMA = pa.schema([("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
                    ("cu_seqlens", pa.list_(pa.int32())), ("n_tokens", pa.int32()),
                    ("input_ids", pa.binary()), ("position_ids", pa.binary())])
SPARK_SCHEMA = ("doc_ids array<long>, starts array<long>, cu_seqlens array<int>, n_tokens int, "
                "input_ids binary, position_ids binary")


class RoomTree:
    """Open sequences by the room they have left; finds the least room that is enough."""

    def __init__(self, size: int):
        self.base = 1 << size.bit_length()
        self.filled = [0] * (2 * self.base)  # open sequences below each node
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.base
        while node:
            self.filled[node] += n
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """(room, sequence) of the open sequence with the least room of at least ``need``."""
        node = need + self.base
        while not self.filled[node]:
            while node & 1:  # a right child: nothing more to the right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.base:
            node *= 2
            node += not self.filled[node]
        room = node - self.base
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Indices of the pieces of each sequence, in order of placing."""
    tree, out = RoomTree(size), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        room, sequence = found or (size, len(out))
        if not found:
            out.append([])
        out[sequence].append(i)
        tree.put(room - lengths[i], sequence)
    return out


def _sequences(pieces: list[tuple[int, int, np.ndarray]], size: int, pad_id: int, id_type: str) -> pa.RecordBatch:
    rows = []
    for members in best_fit_decreasing([len(p[2]) for p in pieces], size):
        chosen = [pieces[i] for i in members]
        ids, positions = np.full(size, pad_id, id_type), np.zeros(size, "<u4")
        stops = np.cumsum([0, *[len(p[2]) for p in chosen]])
        for (_, _, piece), a, b in zip(chosen, stops, stops[1:]):
            ids[a:b], positions[a:b] = piece, np.arange(b - a)
        rows.append(([p[0] for p in chosen], [p[1] for p in chosen], stops.tolist(), int(stops[-1]), ids.tobytes(),
                     positions.astype(id_type).tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SCHEMA)], schema=SCHEMA)


def token_matrices(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, end_id: int = 1, pad_id: int = 0,
                   id_type: str = "<u2", tokens_at_once: int = 4_000_000) -> DataFrame:
    """Pack all documents into rows of ``size`` ids. ``id_type`` must hold every id and position."""
    path = tokenizer or tokenizer_path()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, waiting, tokens = encoder(path).encode, [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids = np.append(ids, np.uint32(end_id))
                    if int(ids.max()) > np.iinfo(id_type).max:
                        raise ValueError(f"an id does not fit in {id_type}")
                    waiting.extend((doc, a, ids[a:a + size].astype(id_type)) for a in range(0, len(ids), size))
                    tokens += len(ids)
                if tokens >= tokens_at_once:
                    yield _sequences(waiting, size, pad_id, id_type)
                    waiting, tokens = [], 0
        if waiting:
            yield _sequences(waiting, size, pad_id, id_type)

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SPARK_SCHEMA)


def document_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids in packed sequences of 2,048, with piece bounds and position resets."""
    return token_matrices(read_table(spark, data_dir, "documents"))
