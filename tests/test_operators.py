"""Shared operators against brute force on small built rows, including a key holding a third of all rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from gristmill.functions import porter
from gristmill.functions.random import uniform
from gristmill.functions.text import detokenize, punctuation_tokens
from gristmill.operators import corpus
from gristmill.operators.ordering import rank_within, row_index


def _py_uniform(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:13], 16) / 2 ** 52


def test_uniform_matches_md5(spark):
    df = spark.range(50).select(F.col("id"), uniform(42, "id").alias("u"))
    for r in df.collect():
        assert abs(r.u - _py_uniform(42, r.id)) < 1e-15


def test_row_index_and_rank_within_with_a_hot_key(spark):
    rows = [(0 if i % 3 == 0 else i % 17, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r.v: r.position for r in row_index(df, ["k", "v"], rows_per_bucket=100, composite=True).collect()}
    expected = {v: p for p, (_, v) in enumerate(sorted(rows))}
    assert got == expected
    ranks = {(r.k, r.v): r.rank for r in rank_within(df, ["k"], ["v"]).collect()}
    by_key: dict[int, list[int]] = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    for k, vs in by_key.items():
        for i, v in enumerate(sorted(vs)):
            assert ranks[(k, v)] == i


@pytest.mark.parametrize("entries", [200_000, 1])
def test_encode_and_pad(spark, monkeypatch, entries):
    df = spark.createDataFrame([(1, ["a", "b", "zzz", "a"]), (2, []), (3, ["b"] * 7)], "id int, tokens array<string>")
    monkeypatch.setattr(corpus, "BROADCAST_ENTRIES", entries)
    vocabulary = spark.createDataFrame([("a", 2), ("b", 3)], "token string, id int")
    out = {r.id: (r.length, r.ids) for r in corpus.encode_and_pad(df, vocabulary, "id", width=5).collect()}
    assert out[1] == (4, [2, 3, 1, 2, 0])
    assert out[2] == (0, [0, 0, 0, 0, 0])
    assert out[3] == (5, [3, 3, 3, 3, 3])


def test_porter_stems():
    cases = {"caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed", "agreed": "agre",
             "plastered": "plaster", "motoring": "motor", "sing": "sing", "happy": "happi",
             "relational": "relat", "generalization": "gener", "hopefulness": "hope", "adjustable": "adjust"}
    for word, stem in cases.items():
        assert porter.stem(word) == stem, word


def test_punctuation_tokens_round_trip(spark):
    # made-up dialogue line for the test
    text = 'jerry: hello, newman! (sighs) are you "there"?\nyes - i am.'
    df = spark.createDataFrame([(text,)], "t string")
    toks = df.select(punctuation_tokens("t").alias("x")).first().x
    assert "||comma||" in toks and "||return||" in toks and "jerry:" in toks
    back = df.select(detokenize(punctuation_tokens("t")).alias("y")).first().y
    assert back.replace(" ", "") == text.lower().replace(" ", "")
