"""Text operators against plain-Python versions on small rows, odd ones included. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gristmill.llm import columns, components, jaccard_join, mixing, personal_data, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, words string"
SENTENCES = [" ".join(f"word{(i * 7 + j * 13) % 97}x{i}" for j in range(12)) + "." for i in range(40)]
CLEAN = "\n".join(SENTENCES[:10])
ROWS = [
    (1, CLEAN), (2, CLEAN), (2, CLEAN), (3, CLEAN.replace("word0x0", "changed")), (4, None), (5, ""), (6, " \t\n "),
    (None, "\n".join(SENTENCES[10:20])), (7, "Home | Log in | About us | Contact us\n" + CLEAN),
    (8, "again and again and again " * 30), (9, " ".join(SENTENCES * 150)),
    (10, "Mail a.b@c-d.org_x@y.com, call +1 (255) 555-8013, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111."),
    (11, "ünï +49 30 1234567 é 4111111111111112 x@y"), (12, "1" * 5000 + "@" + "a" * 5000), (13, "one two"),
    (13, "\n".join(SENTENCES[20:30])),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if n % 5 == 0 else f"s{n % 3}", len(t or ""), 0.5, "r", "w") for n, (i, t) in enumerate(ROWS)]
    return spark.createDataFrame(rows, SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _rule_counts(text):
    words = _words(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if _words(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_rule_counts_equal_a_plain_count(docs):
    got = quality_rules.judge_documents(docs).select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                     "n_repeat_words").collect()
    assert len(got) == len(ROWS)
    assert all(tuple(r)[1:] == _rule_counts(r.text) for r in got)


def test_bad_lines_go_and_clean_documents_stay(docs):
    kept = quality_rules.clean_documents(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[1] == CLEAN and texts[7] == CLEAN and not {4, 5, 6, 8} & set(texts)
    assert quality_rules.clean_documents(docs.limit(0)).count() == 0


def _spans(text):
    def luhn(d):
        return sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(map(int, reversed(d)))) % 10 == 0

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) < 256 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15)]
    found = [(m.start(), k, m.end()) for k, (_, p, ok) in enumerate(kinds) for m in re.finditer(p, text)
             if ok(m[0], re.sub("[^0-9]", "", m[0]))]
    return ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in sorted(found))


def test_personal_data_equals_plain_patterns(docs):
    short = docs.where("length(text) < 5000 OR text IS NULL")
    for r in personal_data.find_personal_data(short).select("text", "spans").collect():
        names = [k.name for k in personal_data.KINDS]
        got = ",".join(f"{names[s.kind]}:{s.start}:{s.end}" for s in r.spans if s.kind < 4)
        assert got == _spans(r.text)


def test_masking_leaves_other_text_alone(docs):
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == len(ROWS)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[1] == CLEAN and texts[4] is None
    assert "<PHONE>" in texts[10] and "<CARD>" in texts[10] and "10.0.0.256" in texts[10]
    assert hashlib.sha256(texts[12].encode()).digest() == hashlib.sha256(ROWS[13][1].encode()).digest()


def test_account_numbers_need_the_right_length_and_remainder(spark):
    """Sample numbers from public documentation, no real accounts."""
    texts = {"account GB82 WEST 1234 5698 7654 32 ok": 35, "account GB83 WEST 1234 5698 7654 32 ok": None,
             "IBAN DE89 3704 0044 0532 0130 00 Bank": 32, "IBAN DE89370400440532013000 BIC COBADEFFXXX": 27,
             "IBAN DE89 3704 0044 0532 0130 00": 32, "IBAN DE89 3704 0044 0532 0130 0": None}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ends = {r.text: [s.end for s in r.spans if s.kind == 4] for r in personal_data.find_personal_data(rows).collect()}
    assert ends == {t: [e] if e else [] for t, e in texts.items()}


def test_long_texts_with_many_spans_are_masked_whole(spark):
    """Made-up addresses; pieces of the text and spans cut each other everywhere."""
    text = "".join(f"é{i} at 10.0.{i % 256}.7 or a{i}@b.org, {'x' * (i % 97)}\n" for i in range(3000))
    row = spark.createDataFrame([(1, text), (2, "𝄞" * 5000 + " 10.0.0.1")], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(row).collect()}
    assert masked[1] == re.sub(r"a\d+@b\.org", "<EMAIL>", re.sub(r"10\.0\.\d+\.7", "<IP>", text))
    assert masked[2] == "𝄞" * 5000 + " <IP>"


def test_every_source_meets_its_target(docs):
    sized, plan = mixing.mixing_plan(docs)
    sources = plan.collect()
    total = sum(len(_words(t)) for _, t in ROWS)
    assert abs(sum(s.target for s in sources) - 1.5 * total) < 1e-6
    mixed = Counter()
    for r in mixing.mix_documents(docs).collect():
        mixed[r.source] += len(_words(r.text))
    assert all(abs(mixed[s.source] - s.target) <= 2 and s.target <= 2 * s.source_size + 1e-9 for s in sources)
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_documents_are_taken_as_often_as_their_odds_say(spark):
    rng = random.Random(4)
    made = [(i, " ".join(f"w{i}" for _ in range(rng.choice([3, 20, 150, 900]))), f"s{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string").persist()
    taken, runs = Counter(), 30
    for seed in range(runs):
        sized, plan = mixing.mixing_plan(docs, share=0.6, seed=seed)
        chance = mixing._chance(F.col("factor"), F.col("size")).alias("chance")
        rows = mixing._on_source(sized, plan).select("source", "size", "copies", mixing._taken().alias("taken"), chance).collect()
        for r in rows:
            taken[r.source, r.size, round(r.copies + r.chance, 9)] += r.taken / r.size
    number = Counter((r.source, r.size, round(r.copies + r.chance, 9)) for r in rows)
    assert len({c for _, _, c in number}) > 6
    assert all(abs(taken[k] / (n * runs) - k[2]) < 0.06 for k, n in number.items())
    for source in {r.source for r in plan.collect()}:
        expected = sum(n * size * odds for (s, size, odds), n in number.items() if s == source)
        assert abs(expected - plan.where(F.col("source") == source).first().target) < 1e-3 * expected


def _shingles(text):
    w = _words((text or "").lower())
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_duplicates_equal_all_pairs(spark, docs):
    extra = [(100 + i, CLEAN.replace(f"word{i}x", f"other{i}x")) for i in range(40)]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    texts = {_shingles(t) for _, t in ROWS + extra} - {frozenset()}
    links = {a: sum(a != b and len(a & b) >= 0.8 * len(a | b) for b in texts) for a in texts} | {frozenset(): 0}
    got = jaccard_join.near_duplicates(every).collect()
    assert Counter((r.doc_id, r.n_links) for r in got) == Counter((i, links[_shingles(t)]) for i, t in ROWS + extra)
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, None, 8, 9, 10, 11, 12, 13, 13])
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_hub_and_a_chain(spark):
    """One node with 3,000 neighbours, which is dealt over many tasks, a chain, and a pair."""
    edges = [(5000 - i, 7000) for i in range(3000)] + [(10000 + i, 10001 + i) for i in range(60)] + [(1, 2), (2, 1), (3, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {**{i: 2001 for i in (*range(2001, 5001), 7000)}, **{10000 + i: 10000 for i in range(61)}, 1: 1, 2: 1}
    assert len(found) == len(want) and {r.node: r.component for r in found} == want


def test_each_text_is_compared_once_however_many_copies(spark, monkeypatch):
    """On large tables many ids share the filter's slots; a single slot does the same to a small one."""
    monkeypatch.setattr(columns, "SLOTS", 1)
    sent, in_groups = [], jaccard_join._in_groups

    def counted(rows, members, work):
        if "own_shingles" in rows.columns:
            sent.extend(r["count"] for r in rows.groupBy("node").count().collect())
        return in_groups(rows, members, work)

    monkeypatch.setattr(jaccard_join, "_in_groups", counted)
    near = [CLEAN.replace("word0x0", "changed"), CLEAN.replace("word0x0", "nameless")]
    rows = [(i, CLEAN) for i in range(50)] + [(7, CLEAN)] * 5 + [(7, near[0])] * 5 + [(None, near[1])] * 5
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sent == [1, 1, 1]
    assert len(got) == len(rows) and {r.n_links for r in got} == {2} and {r.class_id for r in got} == {0}
