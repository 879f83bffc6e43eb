"""Toxic spans from a linear-chain conditional random field, and a toxicity score for each document.

Labels say which documents are toxic, not which words. Words of toxic documents
are therefore labelled first: a word counts as toxic when it, or its opening
letters, stand in clearly more different contexts in toxic documents than in
clean ones. Contexts, not occurrences, are counted, so copies of one text weigh once.

The field has two tags. Its features are the word, its opening letters and the
tag before. It is fitted on the labelled words by gradient steps on the driver,
on a sample of bounded size. Whole texts are then tagged where they lie: the
forward-backward pass runs over all texts of a batch at once, one word position
after the other, and needs memory only for the words of the batch. A document's
score is the highest marginal of its words; words above one half are the spans.

Null and empty texts, and texts without a word, score 0. Repeated rows score
alike; an empty table gives an empty result; without toxic examples every
document scores 0. Only ``doc_id`` and ``text`` are read for a score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.columns import read_table
from gristmill.llm.labelled import held_out, training_sample
from gristmill.session import ship_package

WORDS = re.compile(r"\w+")
OPENINGS = (4, 5)
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 1_500_000


def features(word: str) -> list[str]:
    return [f"w:{word}", *[f"{n}:{word[:n]}" for n in OPENINGS if len(word) >= n]]


class Layout:
    """Word positions of many texts, laid out so that the n-th words of all texts lie side by side."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths))
        longest = int(lengths.max(initial=0))
        self.active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")  # texts longer than n
        self.first = np.concatenate([[0], np.cumsum(self.active)])
        starts = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(starts, lengths)
        self.at = self.first[place] + np.repeat(rank, lengths)


def log_odds(scores: np.ndarray, layout: Layout, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marginal log odds of the toxic tag for every word, with the forward and backward ratios by position.

    With two tags only the ratio of their weights matters, so each step of either
    pass is one fraction. ``moves[i, j]`` is the weight of tag j after tag i.
    """
    (a, b), (c, d) = np.exp(moves)
    weight = np.empty(len(scores))
    weight[layout.at] = np.exp(np.clip(scores, -30, 30))
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    last = None
    for n, (i, j) in enumerate(zip(layout.first, layout.first[1:])):
        prior = 1.0 if n == 0 else (b + d * last[:j - i]) / (a + c * last[:j - i])
        last = forward[i:j] = weight[i:j] * prior
    for n in range(len(layout.active) - 2, -1, -1):
        i, j, k = layout.first[n:n + 3]
        after = weight[j:k] * backward[j:k]
        backward[i:i + k - j] = (c + d * after) / (a + b * after)
    return np.log(forward * backward)[layout.at], forward, backward


class ToxicField:
    """The fitted field: a weight for each feature, and for each pair of tags."""

    def __init__(self, weights: dict[str, float], bias: float, moves: np.ndarray):
        self.weights, self.bias, self.moves = weights, bias, moves
        self.known: dict[str, float] = {}

    def _score(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            found = self.known[word] = self.bias + sum(self.weights.get(f, 0.0) for f in features(word.lower()))
        return found

    def tag(self, texts: list[str]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Score and toxic spans (start and end in code points) of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        words = [WORDS.findall(t) for t in texts]  # not lower-cased as a whole, which can move what follows
        lengths = np.array([len(w) for w in words], np.int64)
        scores = np.fromiter((s for w in words for s in map(self._score, w)), float, int(lengths.sum()))
        odds, _, _ = log_odds(scores, Layout(lengths), self.moves)
        result, spans, start = np.zeros(len(texts)), [], 0
        for i, n in enumerate(lengths.tolist()):
            own = odds[start:start + n]
            start += n
            if n:
                result[i] = 1 / (1 + np.exp(-own.max()))
            hits = set(np.flatnonzero(own > 0).tolist())
            spans.append([m.span() for k, m in enumerate(WORDS.finditer(texts[i])) if k in hits]
                         if hits else [])
        return result, spans


def _toxic_features(docs: list[np.ndarray], toxic: np.ndarray, vocabulary: list[str]) -> set[str]:
    """Features in significantly more contexts of toxic documents than their share of all contexts."""
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    triples = [np.unique(np.concatenate([np.stack([np.roll(d, 1), d, np.roll(d, -1)], 1)
                                         for d, t in zip(docs, toxic) if t == y and len(d)] or
                                        [np.empty((0, 3), np.int64)]), axis=0) for y in (0, 1)]
    for y, t in enumerate(triples):
        for code, n in zip(*np.unique(t[:, 1], return_counts=True)):
            for f in features(vocabulary[code]):
                counts[f][y] += int(n)
    share = len(triples[1]) / max(1, len(triples[0]) + len(triples[1]))
    found = set()
    for f, (clean, bad) in counts.items():
        rate = bad / (clean + bad)
        if bad and rate > max(0.9, share):
            evidence = bad * np.log(rate / share) + (clean * np.log((1 - rate) / (1 - share)) if clean else 0)
            if evidence > np.log(len(counts)) + 4:
                found.add(f)
    return found


def fit_field(sample: list[tuple[str, int]], steps: int = 60, rate: float = 0.5, decay: float = 1e-6) -> ToxicField:
    """Fit the field on (text, label) pairs by Adam steps on the log-likelihood of the word tags."""
    codes: dict[str, int] = {}
    docs = [np.array([codes.setdefault(w.lower(), len(codes)) for w in WORDS.findall(t)], np.int64) for t, _ in sample]
    toxic, vocabulary = np.array([y for _, y in sample]), list(codes)
    marked = _toxic_features(docs, toxic, vocabulary) if len(set(toxic.tolist())) == 2 else set()
    if not marked:
        return ToxicField({}, -30.0, np.zeros((2, 2)))
    bad = np.array([any(f in marked for f in features(w)) for w in vocabulary])
    lengths = np.array([len(d) for d in docs], np.int64)
    words = np.concatenate(docs)
    tags = (bad[words] & np.repeat(toxic == 1, lengths)).astype(float)
    index: dict[str, int] = {}
    feature = np.fromiter((index.setdefault(f, len(index)) for w in vocabulary for f in features(w)), np.int64)
    owner = np.repeat(np.arange(len(vocabulary)), [len(features(w)) for w in vocabulary])
    layout, n = Layout(lengths), len(words)
    starts = np.zeros(n, bool)
    starts[np.cumsum(lengths[lengths > 0]) - lengths[lengths > 0]] = True
    before = np.flatnonzero(~starts) - 1
    seen = np.array([[np.sum((tags[before] == i) & (tags[before + 1] == j)) for j in (0, 1)] for i in (0, 1)], float)
    value = np.zeros(len(index) + 5)
    value[-5], mean, square = -4.0, np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        moves = value[-4:].reshape(2, 2)
        emit = value[-5] + np.bincount(owner, value[:-5][feature], len(vocabulary))
        odds, forward, backward = log_odds(emit[words], layout, moves)
        miss = 1 / (1 + np.exp(-odds)) - tags
        by_word = np.bincount(words, miss, len(vocabulary))
        # Expected pairs of tags: forward weight, move, weight of the next word and what follows it.
        f, after = forward[layout.at[before]], (np.exp(np.clip(emit[words], -30, 30)) *
                                                backward[layout.at])[before + 1]
        pair = np.exp(moves)[:, :, None] * np.stack([np.stack([np.ones_like(f), after]), np.stack([f, f * after])])
        expected = (pair / pair.sum((0, 1))).sum(2)
        slope = np.concatenate([np.bincount(feature, by_word[owner], len(index)), [miss.sum()],
                                (expected - seen).ravel()]) / n + decay * value
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    weights = {f: float(value[i]) for f, i in index.items() if abs(value[i]) > 0.05}
    return ToxicField(weights, float(value[-5]), value[-4:].reshape(2, 2).copy())


def tag_documents(docs: DataFrame, field: ToxicField) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` (start and end of each toxic word) of every document."""
    schema = "doc_id long, score double, spans array<struct<start:int,end:int>>"
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(t or "") // 5 for t in batch.column(1).to_pylist()]) // WORDS_AT_ONCE
            for part in range(int(sizes[-1]) + 1 if len(sizes) else 0):
                a, b = np.searchsorted(sizes, [part, part + 1])
                if a < b:
                    ids, texts = (c.slice(a, b - a) for c in batch.columns)
                    scores, spans = shared.value.tag([t or "" for t in texts.to_pylist()])
                    rows = [[{"start": i, "end": j} for i, j in own] for own in spans]
                    yield pa.RecordBatch.from_arrays([ids, pa.array(scores), pa.array(rows, span)],
                                                     ["doc_id", "score", "spans"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tag, schema)


def document_toxicity(spark: SparkSession, data_dir: str, per_class: int = 1500) -> DataFrame:
    """Toxicity of every document by a field fitted on at most ``per_class`` labelled documents of each class."""
    docs = read_table(spark, data_dir, "documents")
    field = fit_field(training_sample(docs, read_table(spark, data_dir, "labels"), "toxic", per_class))
    return tag_documents(docs, field).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")
