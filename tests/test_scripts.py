"""Script vocabulary, token ids and generated text against a plain-Python rebuild of the same rules."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import duckdb
import pytest
from pyspark.sql import functions as F

from gristmill.functions.text import PUNCTUATION_TOKENS
from gristmill.operators import sequences
from gristmill.plans import scripts


def _python_tokens(data_dir):
    path = os.path.join(data_dir, "script_lines.parquet")
    rows = duckdb.sql(f"SELECT DISTINCT path, line_no, line FROM read_parquet('{path}') ORDER BY path, line_no").fetchall()
    files: dict[str, list[str]] = {}
    for p, _, line in rows:
        files.setdefault(p, []).append(line)
    out = {}
    for p, lines in files.items():
        text = "\n".join(lines)
        for mark, name in PUNCTUATION_TOKENS:
            text = text.replace(mark, f" {name} ")
        out[p] = text.lower().split()
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vocabulary_and_ids(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    tokens = _python_tokens(data_dir)
    counts = Counter(t for toks in tokens.values() for t in toks)
    first = {}
    for p in sorted(tokens):
        for i, t in enumerate(tokens[p]):
            first.setdefault(t, (p, i))
    order = sorted(counts, key=lambda t: (-counts[t], first[t]))
    expected = {t: i for i, t in enumerate(order)}
    expected[scripts.PAD_TOKEN] = len(order)
    got = {r.token: r.id for r in scripts.script_vocabulary(spark, data_dir).collect()}
    assert got == expected
    ids = {r.path: r.ids for r in scripts.script_token_ids(spark, data_dir).collect()}
    assert ids == {p: [expected[t] for t in toks] for p, toks in tokens.items()}


def _python_generation(tokens, ids, prompt, length, k, seed):
    """The same back-off draws from plain dictionaries of n-gram counts."""
    counts = {}
    for toks in tokens.values():
        own = [ids[t] for t in toks]
        for i, target in enumerate(own):
            for n in range(min(i, 2) + 1):
                counts.setdefault(tuple(own[i - n:i]), Counter())[target] += 1
    out = [ids.get(prompt)]
    for step in range(length):
        options = next(counts[c] for c in (tuple(out[-2:]) if len(out) > 1 else None, tuple(out[-1:]), ()) if c in counts)
        best = sorted(options.items(), key=lambda o: (-o[1], o[0]))[:k]
        u = int(hashlib.md5(f"{seed}:{prompt}:{step}".encode()).hexdigest()[:13], 16) / 2 ** 52
        running = accumulate(n for _, n in best)
        total = sum(n for _, n in best)
        out.append(next((t for (t, _), r in zip(best, running) if r / total > u), best[-1][0]))
    return out


def test_generation_draws_and_unknown_prompt(spark, tiny_dir):
    tokens = _python_tokens(tiny_dir)
    ids = {r.token: r.id for r in scripts.script_vocabulary(spark, tiny_dir).collect()}
    known = sorted(t for t in ids if t.endswith(":"))[:3]
    prompts = [*known, "nobody-says-this:"]
    rows = spark.createDataFrame([(p, [ids.get(p)]) for p in prompts], "prompt string, ids array<int>")
    drawn = scripts.generate_ids(rows, scripts.script_ngram_counts(spark, tiny_dir), length=12)
    assert {r.prompt: r.ids for r in drawn.collect()} == {
        p: _python_generation(tokens, ids, p, 12, 5, 42) for p in prompts}
    texts = {r.prompt: r.text for r in scripts.script_generation(spark, tiny_dir, prompts, length=3).collect()}
    assert set(texts) == set(prompts) and all(t.startswith(p) for p, t in texts.items())


def test_backoff_probabilities_add_up_to_one(spark):
    """Made-up ids; contexts seen, partly seen, too short and never seen."""
    ids = [0, 1, 2, 0, 1, 3, 0, 1, 2, 2, 2, 1]
    table = spark.createDataFrame([("a", i, v) for i, v in enumerate(ids)], "path string, pos int, id int")
    ngrams = sequences.ngram_counts(table, "path", "pos", "id", 3)
    asked = spark.createDataFrame([(c, t) for c in ([0, 1], [3, 1], [1], [], [9, 9], [5, 0, 1]) for t in range(6)],
                                  "context array<int>, target int")
    rows = sequences.backoff_probabilities(asked, ngrams, 6, [1.0, 1.0]).collect()
    assert len(rows) == 36 and min(r.probability for r in rows) > 0
    sums = defaultdict(float)
    for r in rows:
        sums[tuple(r.context)] += r.probability
    assert all(abs(s - 1) < 1e-12 for s in sums.values())
    chance = {(tuple(r.context), r.target): r.probability for r in rows}
    single = lambda t: (ids.count(t) + 1) / (12 + 6)
    after_1 = lambda t: ({2: 2, 3: 1}.get(t, 0) + 2 * single(t)) / (3 + 2)
    assert abs(chance[(9, 9), 2] - single(2)) < 1e-12 and abs(chance[(1,), 2] - after_1(2)) < 1e-12
    assert abs(chance[(0, 1), 2] - (2 + 2 * after_1(2)) / (3 + 2)) < 1e-12 and chance[(5, 0, 1), 2] == chance[(0, 1), 2]


def test_model_beats_word_frequencies_on_unseen_text(spark, tiny_dir):
    rows = scripts.script_model_loss(spark, tiny_dir).collect()
    n = {r.path: r.n for r in scripts.script_tokens(spark, tiny_dir).groupBy("path").agg(F.count("*").alias("n")).collect()}
    assert {r.path: r.held_out for r in rows} == {p: k - int(0.9 * k + 1e-9) for p, k in n.items()}
    total = sum(r.held_out for r in rows)
    assert sum(r.loss * r.held_out for r in rows) / total < sum(r.baseline_loss * r.held_out for r in rows) / total
