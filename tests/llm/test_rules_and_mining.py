"""Address rules, the filter audit and hard negatives against plain-Python versions on small rows, odd ones included.

All addresses, texts and vectors are made up for the test.
"""

from __future__ import annotations

import math
import random
import re
from itertools import permutations

import numpy as np
import pytest
from duckdb_rows import rows_equal

from gristmill.llm import filter_audit, hard_negatives, url_rules

URLS = [None, "", "no scheme", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/a?b=/c#d", "x://example.com/en/",
        "x://example.com/en", "x://a.example.com/en/x", "x://a.www.example.com/en/x", "x://badexample.com/en/", "x://net/es/1",
        "x://a.b.net/es/1", "x://a.b.net/ES/1", "x://a.net/fr/#x", "x://a.net./fr/", "x://.com/", "x://a..com/", "x://É.com/é",
        "x://a.net/fr/\n/x", "x://a.com:80/", "a://b://com/", "x://com?/x", "x://" + "a." * 3000 + "com/", "x://a.net/fr/y"]


def _judge(url, rules, otherwise="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [(len(h + p), h + p, a) for h, p, a in rules if (host == h or host.endswith("." + h)) and path.startswith(p) and host]
    _, rule, action = max(fits, default=(0, None, otherwise))
    return host, path, rule, action


@pytest.mark.parametrize("shares", [1024, 4])
def test_addresses_take_the_longest_rule(spark, monkeypatch, shares):
    monkeypatch.setattr(url_rules, "SHARES", shares)
    rng = random.Random(1)
    rules = list(url_rules.RULES) + [("a.net", "/fr/y", "allow"), ("b.net", "/", "allow"), ("b.net", "/es", "block"),
                                     ("b.net", "/es/1", "allow"), ("b.net", "/es/1", "block"), ("b.net", "/esx", "allow")]
    more = ["x://" + rng.choice(["a.", "b.", ""]) + rng.choice(["b.net", "net", "example.com"]) + rng.choice(
        ["/", "/es", "/es/", "/es/1", "/es/12", "/esxy", "/en/", "/é"]) for _ in range(300)]
    urls = URLS + more + URLS[-1:] * 50
    pages = spark.createDataFrame([(i // 2, u, "h", "r") for i, u in enumerate(urls)], "page_id long, url string, host string, row string")
    got = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()
    merged = {}
    for h, p, a in rules:
        merged[h, p] = max(a, merged.get((h, p), ""))
    want = [(i // 2, *_judge(u, [(*k, a) for k, a in merged.items()])) for i, u in enumerate(urls)]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_verdicts_on_tables_equal_sql(spark, tiny_dir):
    rows_equal(url_rules.page_url_verdicts(spark, tiny_dir), url_rules.PAGE_URL_VERDICTS_SQL, tiny_dir)


def test_addresses_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "x://a.com/b")], "page_id long, url string")
    rules = url_rules.rule_table(spark)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert tuple(url_rules.judge_urls(pages, rules.limit(0), "block").first()) == (1, "a.com", "/b", None, "block")


TEXTS = [None, "", " \n\t", "One two two #x", "one two", "one two", "a" * 40 + " " + "a" * 40 + " " + "a" * 39 + "b " + "a" * 40,
         "é É ü é\x0bé", "word " * 300, " ".join(f"w{i}" for i in range(250)), " ".join(f"w{i}" for i in range(250)), "ABC",
         "x" * 8 + " " + "x" * 9 + " " + "x" * 16 + " " + "x" * 17 + " " + "x" * 8, "日本 語 日本", "\u00a0a \u00a0a", "|"]


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""), len(re.findall(r"[#$%&*|]", text or "")))


def test_one_pass_counts_like_patterns(monkeypatch):
    rng = random.Random(2)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice("aB é\n#\u2028𝄞") for _ in range(rng.randrange(60))) for _ in range(400)]
    data = [t.encode() for t in texts]
    stops = np.cumsum([0, *map(len, data)])
    got = filter_audit.count_bytes(np.frombuffer(b"".join(data), np.uint8), stops)
    assert list(zip(*(c.tolist() for c in got))) == [_counts(t) for t in texts]


def _audit(rows, labels):
    fails, parts = {}, {}
    for n, (doc, source, text) in enumerate(rows):
        words, distinct, capitals, points, symbols = _counts(text)
        same = any(d is not None and doc is not None and d < doc and (t or "") == (text or "") for d, _, t in rows)
        fails[n] = {f for f, c in zip("ABCDE", (words < 200, 100 * distinct < 50 * words, 100 * capitals > 2 * points, symbols, same)) if c}
        parts.setdefault(source or "", []).append(n)
    out = {}
    for part, members in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, f in enumerate(order, 1):
                gone = [n for n in left if f in fails[n]]
                left = [n for n in left if f not in fails[n]]
                total[f] += len(gone)
                said = lambda i: sum(labels.get(rows[n][0], (0, 0))[i] == 1 for n in gone)
                out[part, order, step] = [len(left), len(gone), sum(f in fails[n] for n in members) - len(gone),
                                          sum(fails[n] == {f} for n in members), said(0), said(1)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_filter_audit_equals_running_every_order(spark, tmp_path):
    rows = [(i, f"s{i % 3}" if i % 4 else None, t) for i, t in enumerate(TEXTS * 2)]
    rows += [(3, "s0", "one two"), (3, "s0", "one two"), (None, "s1", "one two"), (99, "", " ".join(f"w{i}" for i in range(201)))]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(25)}
    spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, part string, fails int").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    got = filter_audit.document_filter_audit(spark, str(tmp_path))
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == _audit(rows, labels)
    empty = filter_audit.count_texts(got.sparkSession.createDataFrame([], "doc_id long, text string"))
    assert empty.columns == ["doc_id", *filter_audit.COUNTS] and empty.count() == 0


def _mine(rows, anchors, k=5):
    out = []
    vector = lambda r: [math.floor(256 * x) for x in r[2]]
    good = list(dict.fromkeys((i, y, tuple(v)) for i, y, v in rows if None not in (i, y, v) and v and all(
        x is not None and math.isfinite(x) for x in v)))
    for a in (r for r in good if r[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(vector(a), vector(r))), r[0], r[1]) for r in good if r != a and len(r[2]) == len(a[2]))
        for p, pid, _ in [s for s in scored if s[2] == a[1]][:k]:
            fit = [s for s in scored if s[2] != a[1] and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(a[0], pid, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard, block", [(16384, 16384), (60, 7)])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, shard, block):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(12, 8))
    rows = [(i, int(rng.integers(0, 4)), (middles[i % 12] + rng.normal(size=8) * 0.3).round(2).tolist()) for i in range(400)]
    rows += [(400 + i, i % 2, rows[10][2]) for i in range(30)] + [rows[20]] * 3
    rows += [(500, None, rows[0][2]), (510, 1, None), (520, 1, [None] * 8), (530, 1, [float("nan")] * 8), (540, 1, []), (550, 0, [0.0] * 8),
             (560, 1, [0.5, 1.0]), (570, 2, [0.5, 1.0]), (580, 1, [0.4, 1.0]), (590, 7, [1.0] * 8)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, row int")
    got = hard_negatives.hard_negatives(table, table.vec_id % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _mine(rows, set(range(0, 600, 10)))
    if shard > 60:
        assert hard_negatives.hard_negatives(table.limit(0), table.vec_id % 10 == 0).count() == 0
