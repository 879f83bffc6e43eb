"""Operators on small built tables, against values worked out by hand, in plain Python or with NumPy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gristmill.functions import text
from gristmill.functions.arrays import argmax, log_sum_exp, softmax_at
from gristmill.functions.text import clean_tokens, detokenize, punctuation_tokens
from gristmill.operators import corpus, models, profile, sequences
from gristmill.plans import images, rides, water_points
from gristmill.sources import encoded, stored, tables


def test_describe_interpolates_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1.0, 7), (2.0, None), (3.0, None), (4.0, None), (None, None)], "a double, b int")
    got = {r["column"]: r for r in profile.describe(df, ["a", "b"]).collect()}
    a = got["a"]
    assert (a["count"], a["mean"], a["min"], a["p25"], a["p50"], a["p75"], a["max"]) == (4, 2.5, 1, 1.75, 2.5, 3.25, 4)
    assert a["std"] == pytest.approx(np.std([1, 2, 3, 4], ddof=1))
    assert got["b"]["count"] == 1 and got["b"]["std"] is None


def test_correlations_use_complete_pairs(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (4.0, 7.0, 5.0), (8.0, 6.0, 5.0), (9.0, None, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.a, r.b): (r.n, r.r) for r in profile.correlations(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9 and got["a", "a"] == (5, 1.0) and got["a", "c"] == (5, None)
    expected = np.corrcoef([1, 2, 4, 8], [2, 1, 7, 6])[0, 1]
    assert got["a", "b"][0] == 4 and got["a", "b"][1] == pytest.approx(expected) == got["b", "a"][1]


def test_density_counts_repeated_values(spark):
    values = np.array([1.0, 1.0, 1.0, 2.0, 5.0, 5.0])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = sorted(profile.kernel_density(df, "v", F.col("v"), "v", "raw", points=20).collect(), key=lambda r: r.point)
    h = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 20)
    density = np.exp(-0.5 * ((x[:, None] - values) / h) ** 2).mean(1) / (h * np.sqrt(2 * np.pi))
    assert np.allclose([r.x for r in got], x) and np.allclose([r.density for r in got], density)


def test_pair_grid_counts_joint_bins(spark):
    rows = [("x", float(i % 7), float(i % 5)) for i in range(40)] + [("y", 6.0, 0.0), ("y", None, 1.0)]
    got = {(r.k, r.bin_a, r.bin_b): r.n for r in profile.pair_grid(
        spark.createDataFrame(rows, "k string, a double, b double"), ["b", "a"], "k", bins=3).collect()}
    place = lambda v, top: min(int(v * 3 / top) + 1, 3)
    assert got == Counter((k, place(a, 6), place(b, 4)) for k, a, b in rows if a is not None)


def test_term_counts_and_capped_vocabulary(spark):
    docs = spark.createDataFrame([("p1", ["b", "a", "b"]), ("p2", ["c", "a"]), ("p3", [])], "path string, tokens array<string>")
    counts = corpus.term_counts(docs)
    got = {r.token: (r.n, r.docs, r.first_path, r.first_pos) for r in counts.collect()}
    assert got == {"a": (2, 2, "p1", 1), "b": (2, 1, "p1", 0), "c": (1, 1, "p2", 0)}
    assert [(r.token, r.id) for r in corpus.capped_vocabulary(counts, size=4).orderBy("id").collect()] == [("b", 2), ("a", 3)]


@pytest.mark.parametrize("block", [3, 5, 1000])
def test_values_keep_their_context_across_pieces_and_blocks(spark, block):
    sizes, rows, values = [1, 4, 1, 1, 9, 2, 3, 1], [], {"a": [], "b": []}
    for k in values:
        for n in sizes[::-1 if k == "b" else 1]:
            piece = [100 + len(values[k]) + i for i in range(n)]
            rows.append((k, len(values[k]), piece))
            values[k] += piece
    pieces = spark.createDataFrame(rows, "k string, start long, v array<int>")
    got = sequences.values_in_context(pieces, ["k"], "start", "v", 3, block=block).collect()
    assert sorted((r.k, r.pos, r.value, r.prev) for r in got) == [
        (k, i, v, own[max(0, i - 3):i]) for k, own in values.items() for i, v in enumerate(own)]


def test_each_different_token_is_changed_once():
    seen = []
    lists = pa.array([["x"], ["a", "b", "a"], None, [], ["b", None]], pa.list_(pa.string()))[1:]
    got = text.map_tokens(lists, lambda t: seen.append(t) or t.upper(), pa.string())
    assert got.to_pylist() == [["A", "B", "A"], None, [], ["B", None]] and sorted(seen) == ["a", "b"]


def test_large_vocabularies_are_joined(spark, monkeypatch):
    pieces = spark.createDataFrame([(0, ["b", "a", "b"]), (3, ["c"])], "place long, tokens array<string>")
    words = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "token string, id int")
    for entries in (10, 2):
        monkeypatch.setattr(corpus, "BROADCAST_ENTRIES", entries)
        assert {r.place: r.ids for r in corpus.encode_tokens(pieces, words, "place").collect()} == {0: [1, 0, 1], 3: [2]}


@pytest.mark.parametrize("block", [2, 1000])
def test_preceding_values_across_blocks(spark, block):
    rows = [(k, i, 10 * i) for k, n in (("one", 9), ("two", 1)) for i in range(n)]
    got = sequences.preceding_values(spark.createDataFrame(rows, "k string, pos int, v int"), "k", "pos", "v", 2, block=block)
    assert {(r.k, r.pos): r.prev for r in got.collect()} == {
        (k, i): [10 * j for j in range(max(0, i - 2), i)] for k, i, _ in rows}


def test_ngrams_stay_within_a_file(spark):
    files = {"one": [1, 2, 1, 2, 3], "two": [1]}
    rows = [(k, i, v) for k, ids in files.items() for i, v in enumerate(ids)]
    got = {(r.order, tuple(r.context), r.target): (r.n, r.p) for r in sequences.ngram_counts(
        spark.createDataFrame(rows, "k string, pos int, v int"), "k", "pos", "v", 3).collect()}
    grams = Counter((n, tuple(ids[i - n + 1:i]), ids[i]) for ids in files.values() for n in (1, 2, 3)
                    for i in range(n - 1, len(ids)))
    totals = Counter()
    for (n, context, _), count in grams.items():
        totals[n, context] += count
    assert got == {g: (count, count / totals[g[:2]]) for g, count in grams.items()}


def test_top_k_breaks_ties_by_item(spark):
    table = spark.createDataFrame([("g", 3, 0.25), ("g", 1, 0.5), ("g", 2, 0.25)], "g string, target int, p double")
    top = sequences.top_k_candidates(table, ["g"], 2)
    assert [(r.target, round(r.cum_share, 6)) for r in top.orderBy("rank").collect()] == [(1, 0.666667), (2, 1.0)]
    for u, expected in ((0.0, 1), (0.66, 1), (0.67, 2), (1.0, 2)):
        assert sequences.draw_from_candidates(top.withColumn("u", F.lit(u)), ["g"], "u").first().target == expected


def test_review_text_is_cleaned(spark):
    text = 'I&#39;m <b>Running</b>, ran<br />cafés <script>if (a < b) x()</script>2nd the'
    df = spark.createDataFrame([(text,), ("",)], "t string")
    got = [r[0] for r in df.select(clean_tokens("t", ["I", "the"])).collect()]
    assert got == [["m", "run", "rancaf", "s", "2nd"], []]


def test_detokenize_restores_spacing(spark):
    df = spark.createDataFrame([('Jerry: hello, newman! (sighs) yes.\nno',)], "t string")
    assert df.select(detokenize(punctuation_tokens("t"))).first()[0] == "jerry: hello, newman!(sighs) yes.\nno"


def test_logit_functions_match_numpy(spark):
    z = np.array([[1.0, 3.0, 3.0], [1000.0, -5.0, 2.0]])
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(z)], "id int, z array<double>")
    rows = df.select("id", argmax("z").alias("top"), log_sum_exp("z").alias("lse"), softmax_at("z", 1).alias("p")).collect()
    top = z.max(1)
    lse = top + np.log(np.exp(z - top[:, None]).sum(1))
    for r in rows:
        assert r.top == z[r.id].argmax() and r.lse == pytest.approx(lse[r.id])
        assert r.p == pytest.approx(np.exp(z[r.id, 1] - lse[r.id]))


def test_accuracy_and_majority_share(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (0, 0), (1, 1)], "label int, prediction int")
    assert df.agg(models.accuracy(df)).first()[0] == models.majority_share(df) == 0.75


def test_encoded_files_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, [5, 6, 0]), (0, 0, [0, 0, 0])], "label int, length int, ids array<int>")
    encoded.write_encoded(df, str(tmp_path / "e"), 3)
    assert sorted(encoded.read_encoded(spark, str(tmp_path / "e"), 3).collect()) == sorted(df.collect())


def test_csv_keeps_declared_types(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,day,n\n1,2013-01-02,\n2,2013-01-03,4\n")
    got = tables.read_csv_table(spark, str(tmp_path / "t.csv"), "id long, day string, n int").orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "2013-01-02", None), (2, "2013-01-03", 4)]


def test_stored_results_are_reused_by_version(spark, tmp_path):
    first = stored.materialize(spark, lambda: spark.range(3), str(tmp_path), "t", "1")
    again = stored.materialize(spark, lambda: pytest.fail("built again"), str(tmp_path), "t", "1")
    other = stored.materialize(spark, lambda: spark.range(5), str(tmp_path), "t", "2")
    assert (first.count(), again.count(), other.count()) == (3, 3, 5)


def test_snapshots_replace_one_epoch(spark, tmp_path):
    path = str(tmp_path / "s")
    for epoch, n in ((0, 2), (1, 3), (0, 4)):
        stored.append_snapshot(spark.range(n), epoch, path)
    assert stored.read_snapshot(spark, path).count() == 3 and stored.read_snapshot(spark, path, 0).count() == 4


def test_random_vectors_depend_on_seed_only(spark):
    draw = lambda seed: {r.id: tuple(r.z) for r in images.random_vectors(spark, 20, dim=5, seed=seed).collect()}
    one = draw(1)
    assert one == draw(1) != draw(2) and len(set(one.values())) == 20
    assert all(len(z) == 5 and -1 <= min(z) and max(z) < 1 for z in one.values())


def test_bootstrap_draws_training_rows(spark, small_dir):
    draw = lambda: sorted(map(tuple, rides.ride_bootstrap_batch(spark, small_dir, n=3000).collect()))
    rows = draw()
    train = {r.instant for r in rides.ride_time_split(spark, small_dir).where("split = 'train'").select("instant").collect()}
    assert [r[0] for r in rows] == list(range(3000)) and {r[1] for r in rows} <= train and rows == draw()
    assert len({r[1] for r in rows}) < 3000


def test_imputation_fills_only_missing_cells(spark, tiny_dir):
    columns = water_points.IMPUTE_COLUMNS
    raw = {r.id: r for r in water_points.pump_train(spark, tiny_dir).collect()}
    filled = water_points.water_point_iterative_imputation(spark, tiny_dir, rounds=2).collect()
    assert {r.id for r in filled} == set(raw)
    for r in filled:
        for c in columns:
            assert r[c] == raw[r.id][c] if raw[r.id][c] else r[c] is not None
