"""Pack documents into fixed-length token sequences from the histogram of their lengths.

Every document is cut into full sequences and one rest. Only the histogram of
rest lengths, never longer than a sequence, goes to one place. There lengths are
placed longest first, each into the open pack with the fewest tokens, and packs
that are filled alike are one pattern with a count. The patterns are then joined
back to the pieces: the r-th piece of a length takes the r-th place that the
patterns hold for that length.

A null or empty text is one closing token. Repeated rows are packed as often as
they occur, ties are broken by document and start, and an empty table gives no
pieces. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.llm.columns import read_table, stored
from gristmill.llm.tokens import encoder, tokenizer_path
from gristmill.session import ship_package

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
TEXTS_AT_ONCE = 256
ROWS_PER_RANGE = 250_000


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int, with_ids: bool) -> DataFrame:
    """Pieces of at most ``size`` tokens of every document; ``with_ids`` keeps the ids as 32-bit integers."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), size):
                        piece = ids[start:start + size].tobytes()
                        rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece))
                columns = list(zip(*rows))[:len(names)]
                types = [pa.int64()] * 5 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Patterns as (number of packs, lengths in order), for so many pieces of each length.

    Longest lengths come first. A length goes to the packs with most room, which
    hold the fewest tokens; what does not fit anywhere opens new packs.
    """
    room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            most = max((r for r, packs in room.items() if packs), default=0)
            if most < length:
                # New packs take one piece each; further pieces of this length may join them below.
                fit = size // length
                opened = -(-left // fit)
                full, rest = divmod(left, fit)
                room[size - fit * length].extend([(full, [length] * fit)] if full else [])
                room[size - rest * length].extend([(opened - full, [length] * rest)] if rest else [])
                left = 0
                continue
            packs, pattern = room[most].pop()
            used = min(packs, left)
            if packs > used:
                room[most].append((packs - used, pattern))
            room[most - length].append((used, [*pattern, length]))
            left -= used
    return [p for packs in room.values() for p in packs]


def _places(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, rank after the last, first sequence, offset) of every slot of every pattern."""
    rank, sequence, out = defaultdict(int), 0, []
    for packs, lengths in patterns:
        offset = 0
        for length in lengths:
            out.append((length, rank[length], rank[length] + packs, sequence, offset))
            rank[length] += packs
            offset += length
        sequence += packs
    return out


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    Pieces are numbered as they are stored, ranked without their ids and joined with them afterwards. Pieces of one
    length are ranked in ranges of a hash, so that a length held by a large share
    of all pieces is ranked by many tasks, also where rows repeat. The table of places
    has at most a few slots per length and filling level, whatever the corpus.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(_places(pack_histogram(counts, size)),
                                   "p_length long, rank_from long, rank_to long, sequence_from long, offset long")
    ranges = max(1, -(-sum(counts.values()) // ROWS_PER_RANGE))
    numbered = pieces.withColumn("_piece", F.monotonically_increasing_id())
    keys = ["doc_id", "start", "ids_crc32", "_piece"]
    ranged = numbered.select("length", *keys, F.pmod(F.xxhash64(*keys), F.lit(ranges)).alias("_range"))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_range")) - F.col("count")
    offsets = ranged.groupBy("length", "_range").count().select("length", "_range", before.alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_range").orderBy(*keys))
    ranked = (ranged.withColumn("_row", inside).join(offsets, ["length", "_range"])
              .withColumn("_rank", F.col("_before") + F.col("_row") - 1))
    slot = (F.col("length") == F.col("p_length")) & (F.col("_rank") >= F.col("rank_from")) \
        & (F.col("_rank") < F.col("rank_to"))
    sequence = F.col("sequence_from") + F.col("_rank") - F.col("rank_from")
    placed = ranked.join(F.broadcast(places), slot).select("_piece", sequence.alias("sequence_id"), "offset")
    return numbered.join(placed, "_piece").select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """All pieces of all documents with the sequence and the offset where each lies."""
    pieces = cut_documents(docs, tokenizer or tokenizer_path(), size, end_id, with_ids)
    return pack_pieces(stored(pieces, "pieces"), size)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
