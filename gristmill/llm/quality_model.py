"""Quality of whole texts from a small convolutional network over their bytes.

A text is cut into overlapping chunks that cover all of it. Learned filters
slide over the bytes of a chunk, the highest answer of each filter is kept, a
hidden layer combines them, and the mean over all chunks gives one probability.
The network is plain numpy: it is fitted on the driver on a sample of bounded
size and applied where the texts lie, a few chunks at a time, so that memory
does not depend on the length of a text.

A null or empty text is one chunk of padding and gets a score like any other.
Repeated rows score alike, an empty table gives an empty result, and with labels
of one class only the network learns that class's share. Only ``doc_id`` and
``text`` are read for a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.columns import read_table
from gristmill.llm.labelled import held_out, training_sample
from gristmill.session import ship_package

CHUNK, STEP = 512, 448
WIDTH, STRIDE = 8, 2
EMBEDDING, FILTERS, HIDDEN = 8, 32, 16
CHUNKS_AT_ONCE = 128


def chunks_of(text: str) -> np.ndarray:
    """Overlapping chunks over all bytes of a text, the last one padded with zeros."""
    raw = np.frombuffer(text.encode(errors="replace"), np.uint8)
    n = max(1, -(-(len(raw) - (CHUNK - STEP)) // STEP))
    padded = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
    padded[:len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


class ByteNetwork:
    """Filters over embedded bytes, highest answer per chunk, one hidden layer, one logit."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.p = {"bytes": rng.normal(0, 1, (256, EMBEDDING)).astype(np.float32),
                  "filters": draw(WIDTH * EMBEDDING, FILTERS), "filter_bias": np.zeros(FILTERS, np.float32),
                  "hidden": draw(FILTERS + 1, HIDDEN), "hidden_bias": np.zeros(HIDDEN, np.float32),
                  "out": draw(HIDDEN, 1)[:, 0], "out_bias": np.zeros(1, np.float32)}

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest answer of each filter in each chunk, and where it was."""
        places = (CHUNK - WIDTH) // STRIDE + 1
        embedded = self.p["bytes"][chunks].reshape(len(chunks), -1)
        windows = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[:, ::STRIDE * EMBEDDING]
        answers = (windows.reshape(-1, WIDTH * EMBEDDING) @ self.p["filters"]).reshape(len(chunks), places, FILTERS)
        best = answers.argmax(1)
        return np.take_along_axis(answers, best[:, None], 1)[:, 0] + self.p["filter_bias"], best

    @staticmethod
    def with_fill(top: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        """The answers and the share of each chunk that holds text: short texts have lower answers by nature."""
        return np.column_stack([top, np.count_nonzero(chunks, axis=1) / np.float32(CHUNK)]).astype(np.float32)

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        out = []
        for i in range(0, len(chunks), CHUNKS_AT_ONCE):
            part = chunks[i:i + CHUNKS_AT_ONCE]
            top = np.maximum(self.pooled(part)[0], 0)
            hidden = np.maximum(self.with_fill(top, part) @ self.p["hidden"] + self.p["hidden_bias"], 0)
            out.append(hidden @ self.p["out"] + self.p["out_bias"])
        return np.concatenate(out)

    def slopes(self, chunks: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted log loss over chunks."""
        p = self.p
        top, best = self.pooled(chunks)
        active = self.with_fill(np.maximum(top, 0), chunks)
        hidden = np.maximum(active @ p["hidden"] + p["hidden_bias"], 0)
        logit = hidden @ p["out"] + p["out_bias"]
        d_logit = ((1 / (1 + np.exp(-logit)) - labels) * weights / len(chunks)).astype(np.float32)
        d_hidden = d_logit[:, None] * p["out"] * (hidden > 0)
        d_top = (d_hidden @ p["hidden"][:FILTERS].T) * (top > 0)
        at = best[:, :, None] * STRIDE + np.arange(WIDTH)
        chosen = chunks[np.arange(len(chunks))[:, None, None], at]
        windows = p["bytes"][chosen].reshape(len(chunks), FILTERS, -1)
        d_window = d_top[:, :, None] * p["filters"].T
        d_bytes = np.zeros_like(p["bytes"])
        np.add.at(d_bytes, chosen.ravel(), d_window.reshape(-1, EMBEDDING))
        return {"bytes": d_bytes, "filters": np.einsum("cf,cfw->wf", d_top, windows), "filter_bias": d_top.sum(0),
                "hidden": active.T @ d_hidden, "hidden_bias": d_hidden.sum(0), "out": hidden.T @ d_logit,
                "out_bias": d_logit.sum(keepdims=True)}

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is of good quality: the mean logit over all its chunks."""
        result = np.empty(len(texts))
        for i, text in enumerate(texts):
            result[i] = 1 / (1 + np.exp(-np.clip(self.logits(chunks_of(text)).mean(dtype=float), -30, 30)))
        return result


def fit_network(sample: list[tuple[str, int]], epochs: int = 16, chunks_per_text: int = 4, batch: int = 128,
                rate: float = 0.004, seed: int = 5) -> ByteNetwork:
    """Fit by Adam steps; in every epoch each text gives some of its chunks, drawn over its whole length.

    Classes weigh the same whatever their share of the sample.
    """
    network, rng = ByteNetwork(seed), np.random.default_rng(seed)
    if not sample:
        return network
    texts = [chunks_of(t) for t, _ in sample]
    labels = np.array([y for _, y in sample], np.float32)
    share = np.clip(labels.mean(), 0.01, 0.99)
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    mean = {k: np.zeros_like(v) for k, v in network.p.items()}
    square = {k: np.zeros_like(v) for k, v in network.p.items()}
    steps = epochs * (-(-len(texts) * chunks_per_text // batch))
    step = 0
    for _ in range(epochs):
        owner = rng.permutation(np.repeat(np.arange(len(texts)), chunks_per_text))
        for i in range(0, len(owner), batch):
            own = owner[i:i + batch]
            chunks = np.stack([texts[k][rng.integers(len(texts[k]))] for k in own])
            slopes = network.slopes(chunks, labels[own], weights[own])
            step += 1
            for k, g in slopes.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                network.p[k] -= (rate * (1 - 0.9 * step / steps) * (mean[k] / (1 - 0.9 ** step))
                                 / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return network


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str, per_class: int = 2000) -> DataFrame:
    """Quality of every document by a network fitted on at most ``per_class`` labelled documents of each class."""
    docs = read_table(spark, data_dir, "documents")
    network = fit_network(training_sample(docs, read_table(spark, data_dir, "labels"), "quality", per_class))
    return score_documents(docs, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
