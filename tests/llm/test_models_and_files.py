"""Packing, archives, scoring and vector search on small made-up rows: round trips, exact versions, held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gristmill.llm import packing, quality_model, token_files, toxic_spans, vector_search, warc
from gristmill.llm.tokens import encoder, tokenizer_path
from gristmill.session import scratch_path

TEXTS = ["It's we're 'something' don't ''s ,'s 12'd 34½ a\xa0b\x85c\td", None, "", "Σίσυφος “quoted” œuvre", "naïve\x00\x1c café µ",
         "<|endoftext|> a", "rock'n'roll y'all'd've " * 900, "same text", "same text", "日本語"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")


def _ids(text):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_ids_equal_the_tokenizers_own():
    assert [[*a.tolist(), 1] for a in encoder(tokenizer_path()).encode(TEXTS)] == [_ids(t) for t in TEXTS]


def test_packing_keeps_every_token_once(docs):
    rows = packing.pack_documents(docs, size=256, with_ids=True).collect()
    assert sum(r.length for r in rows) == sum(len(_ids(t)) for t in TEXTS)
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)
    by_sequence: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        own = by_sequence.setdefault(r.sequence_id, [])
        assert r.offset == sum(x.length for x in own)
        own.append(r)
    assert all(sum(x.length for x in own) <= 256 for own in by_sequence.values())
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_histogram_packing_places_every_length():
    rng = random.Random(1)
    counts = {n: rng.randint(1, 50) for n in rng.sample(range(1, 101), 60)}
    patterns = packing.pack_histogram(counts, 100)
    placed = {n: sum(packs * lengths.count(n) for packs, lengths in patterns) for n in counts}
    assert placed == counts and all(sum(lengths) <= 100 for _, lengths in patterns)


def test_best_fit_equals_a_plain_search():
    rng = random.Random(2)
    lengths = [rng.randint(1, 64) for _ in range(500)]
    room: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - n)
        else:
            room.append(64 - n)
    got = token_files.best_fit_decreasing(lengths, 64)
    assert sorted(64 - sum(lengths[i] for i in own) for own in got) == sorted(room)


def test_matrices_give_back_every_document(docs):
    pieces = []
    for r in token_files.token_matrices(docs, size=512).collect():
        ids, places = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == 512
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert places[a:b].tolist() == list(range(b - a))
            pieces.append((doc, start, ids[a:b].tolist()))
    expected = [(i // 2, a, ids[a:a + 512]) for i, t in enumerate(TEXTS) for ids in [_ids(t)] for a in range(0, len(ids), 512)]
    assert sorted(pieces) == sorted(expected)


def test_archives_give_back_every_page(spark):
    long = "<p>ünï</p>" * 50
    pages = [(3, "http://a/ b\n", long), (1, None, long), (2, "u", long), (4, "u", None), (5, "u", "x"), (6, "u", "x"),
             (None, "u", long), (7, "u", "\r\n\r\n" * 100)]
    folder = "file://" + scratch_path(spark, "warc-test").removeprefix("file://").removeprefix("file:")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(table, folder), folder).collect()
    assert len(got) == len(pages)
    for r in got:
        html = next(h or "" for i, _, h in pages if i == r.page_id)
        again = html == long and r.page_id != 1
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), hashlib.sha256(html.encode()).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if again else ("response", None))
        assert r.html == (None if again else html)


def test_a_damaged_record_is_noticed():
    member = zlib.decompress(warc.record(1, "u", b"abc", 3, hashlib.sha256(b"abc").hexdigest(), None), 31)
    assert warc.parse(member)[1] == b"abc"
    with pytest.raises(ValueError):
        warc.parse(member.replace(b"abc", b"abd"))


def _prose(rng, n):
    return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(n))


def test_network_tells_held_out_texts_apart():
    rng = random.Random(3)
    sample = [(_prose(rng, 150) if y else _prose(rng, 150).replace(" ", "$$$ "), y) for y in (0, 1) for _ in range(60)]
    rng.shuffle(sample)
    network = quality_model.fit_network(sample[:80])
    scores = network.score([t for t, _ in sample[80:]] + [""])
    assert np.mean((scores[:-1] >= 0.5) == [y for _, y in sample[80:]]) >= 0.95 and 0 <= scores[-1] <= 1


def test_field_finds_the_planted_words():
    rng = random.Random(4)
    sample = []
    for i in range(400):
        words = _prose(rng, 60).split()
        if i % 2:
            words[rng.randrange(60)] = rng.choice(["vilewordy", "vilewords"])
        sample.append((" ".join(words), i % 2))
    field = toxic_spans.fit_field(sample[:300])
    scores, spans = field.tag([t for t, _ in sample[300:]] + ["", "vilewordly"])
    assert np.mean((scores[:-2] >= 0.7) == [y for _, y in sample[300:]]) >= 0.98
    assert scores[-2] == 0 and all(t[a:b].startswith("vileword") for (t, _), own in zip(sample[300:], spans) for a, b in own)


def test_spans_fit_texts_whose_lower_case_is_longer():
    field = toxic_spans.ToxicField({"w:vile": 20.0}, -10.0, np.zeros((2, 2)))
    text = "İİİ a VILE word"
    scores, spans = field.tag([text, "", "İ"])
    assert [text[a:b] for a, b in spans[0]] == ["VILE"] and scores[0] > 0.99 and scores[1] == 0 and not spans[2]


def test_marginals_equal_all_tag_sequences():
    rng = np.random.default_rng(0)
    moves, scores = rng.normal(size=(2, 2)), rng.normal(size=9)
    lengths, start = np.array([4, 0, 5]), 0
    odds, _, _ = toxic_spans.log_odds(scores, toxic_spans.Layout(lengths), moves)
    for n in lengths:
        own, weight = scores[start:start + n], np.zeros((n, 2))
        for code in range(1 << n if n else 0):
            tags = [code >> k & 1 for k in range(n)]
            w = np.exp(sum(own[k] * tags[k] for k in range(n)) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
            weight[range(n), tags] += w
        assert np.allclose(odds[start:start + n], np.log(weight[:, 1] / weight[:, 0]) if n else [])
        start += n


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 12)).astype(np.float32)
    x[300:340] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (1000, [0.0] * 12), (1100, [float("nan")] * 12), (1200, [None] + [1.0] * 11), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    from pyspark.sql import functions as F
    got = vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0, shard=250).collect()
    found: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 700, 50))
    hits = 0
    for q, ids in found.items():
        away = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(700), away)) if i != q][:10]
        hits += len(set(ids) & set(best))
    assert hits >= 0.9 * 10 * len(found) and found[0] == list(range(300, 310))


def test_no_task_holds_all_queries(spark, monkeypatch):
    from pyspark.sql import functions as F
    x = np.random.default_rng(2).normal(size=(600, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    ask = lambda **options: sorted(vector_search.nearest_neighbours(table, F.col("vec_id") % 5 == 0, shard=300,
                                                                    **options).collect())
    at_once = ask()
    search_shard = vector_search._search_shard

    def bounded(k, beam):
        search = search_shard(k, beam)

        def run(points, queries):
            assert len(queries) < 60, "120 queries in blocks of about 30"
            return search(points, queries)
        return run

    monkeypatch.setattr(vector_search, "_search_shard", bounded)
    assert len(at_once) == 1200 and ask(block=30) == at_once
