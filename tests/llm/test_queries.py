"""Every query over a small folder of made-up tables with odd rows, compared with plain versions of its columns."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import pytest
from test_text_operators import ROWS, _rule_counts, _spans, _words

from gristmill.llm import mixing, packing, personal_data, quality_model, quality_rules, toxic_spans, vector_search, warc

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, _slot int",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
TEXTS = [(i, t) for i, t in ROWS if len(t or "") < 5000]


def _folder(spark, path, rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    prose = [(100 + i, " ".join(word() for _ in range(70)) + ("." if i % 3 else " vileword.")) for i in range(120)]
    documents = [(i, t, "en", None if n % 5 == 0 else f"s{n % 3}", len(t or ""), 1) for n, (i, t) in enumerate(TEXTS + prose)]
    pages = [(1, "u", "x" * 200), (2, None, "x" * 200), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "é" * 60),
             (7, "u", "é" * 60), (0, "u", "y\r\n\r\n" * 40)]
    vectors = [(i, [rng.gauss(0, 1) for _ in range(4)], i % 3) for i in range(250)] + [(300, None, 1), (400, [0.0] * 4, 1)]
    return _folder(spark, tmp_path_factory.mktemp("tables"), {
        "documents": documents, "labels": [(i, 1, int("vileword" in t)) for i, t in prose] + [(1, 0, 0), (2, 0, None)],
        "pages": pages, "embeddings": vectors})


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return _folder(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r.doc_id, r.text or "", r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def test_personal_data_columns(spark, folder, texts):
    got = Counter(tuple(r)[:6] for r in personal_data.document_personal_data(spark, folder).collect())
    want = Counter()
    for doc, text, _ in texts:
        spans = _spans(text)
        kinds = Counter(s.split(":")[0] for s in spans.split(",") if s)
        want[doc, *(kinds[k] for k in ("email", "ip", "card", "phone")), hashlib.sha256(spans.encode()).hexdigest()] += 1
    assert got == want


def test_quality_rule_columns(spark, folder, texts):
    rows = quality_rules.document_quality_rules(spark, folder).collect()
    want = Counter()
    for doc, text, _ in texts:
        n, chars, symbols, lines, repeated = _rule_counts(text)
        want[doc, n, chars, symbols, lines, repeated, n < 50 or 100 * repeated > 50 * n] += 1
    assert Counter(tuple(r)[:7] for r in rows) == want
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)


@pytest.mark.parametrize("query, bar", [(quality_model.document_quality, 0.5), (toxic_spans.document_toxicity, 0.7)])
def test_score_columns(spark, folder, texts, query, bar):
    rows = query(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(d for d, _, _ in texts)
    for r in rows:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= bar)


def test_toxic_words_are_found_in_unseen_documents(spark, folder, texts):
    scores = {r.doc_id: r.score for r in toxic_spans.document_toxicity(spark, folder).collect() if r.held_out}
    held = [(d, "vileword" in t) for d, t, _ in texts if d in scores and d >= 100]
    assert sum((scores[d] >= 0.7) == bad for d, bad in held) >= 0.95 * len(held)


def test_packing_columns(spark, folder, texts):
    rows = packing.document_packing(spark, folder).collect()
    sequences, docs = defaultdict(list), Counter()
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id] += r.length / r.doc_tokens
    assert {d: round(n) for d, n in docs.items()} == Counter(d for d, _, _ in texts)
    for pieces in sequences.values():
        pieces.sort()
        assert pieces[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
        assert sum(pieces[-1]) <= 2048


def test_mixing_columns(spark, folder, texts):
    rows = mixing.document_mix(spark, folder).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((d, len(_words(t))) for d, t, _ in texts)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert rows and sorted(map(str, rows)) == sorted(map(str, mixing.document_mix(spark, folder).collect()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 and sum(r.size for r in own) == own[0].source_size


def test_archive_columns(spark, folder):
    got = {tuple(r) for r in warc.page_archives(spark, folder).collect()}
    sizes = {1: 200, 2: 200, 3: 5, 4: 5, 5: 0, 6: 120, 7: 120, 0: 200}
    assert {(r[0], r[1], r[3], r[4]) for r in got} == {
        (i, n, "revisit" if i in (2, 7) else "response", {2: 1, 7: 6}.get(i)) for i, n in sizes.items()}
    assert {r[2] for r in got if r[0] in (6, 7)} == {hashlib.sha256("é".encode() * 60).hexdigest()}


def test_neighbour_columns(spark, folder):
    rows = vector_search.embedding_neighbours(spark, folder).collect()
    assert {r.query_id for r in rows} == {0, 100, 200} and len(rows) == 30
    assert all(r.vec_id < 250 and r.vec_id != r.query_id for r in rows)


def test_pipeline_packs_each_clean_text_and_drops_copies(spark, folder, texts):
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in rows}
    assert 1 in ids and not {2, 3, 4, 5, 6, 8} & ids  # copies, empty texts and repetitions go
    assert len([i for i in ids if i is not None and i >= 100]) > 100
    assert all(len(r.ids) == 4 * r.length and r.offset + r.length <= 2048 for r in rows)


@pytest.mark.parametrize("query", [
    personal_data.document_personal_data, quality_rules.document_quality_rules, quality_model.document_quality,
    toxic_spans.document_toxicity, packing.document_packing, mixing.document_mix, warc.page_archives,
    vector_search.embedding_neighbours, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).count() == 0
