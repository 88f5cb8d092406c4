"""Line removal, ranked search and the source audit against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwatch.llm import line_dedup, ranked_search, source_audit
from shelfwatch.llm.line_dedup import PerfectHash, drop_repeated_lines
from shelfwatch.llm.ranked_search import rank_documents
from shelfwatch.llm.source_audit import audit_sources

WORDS = "stone river Light under maple seven été walks on a über glass never tall quiet 7th 42 don't".split()
ODD = [None, "", " ", "\n\n", "a", "é\n", "…", "x" * 3000, "Stone river under\n" * 2000, "\t stone RIVER under \x0b"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Lines that many documents share, copies, null groups and odd rows, with extra columns that clash."""
    rng = random.Random(11)
    shared = [" ".join(rng.choices(WORDS, k=rng.randint(1, 8))) for _ in range(25)]

    def line():
        if rng.random() < 0.3:
            return rng.choice(["", " ", "\t"]) + rng.choice(shared).upper() + rng.choice(["", "\r"])
        return " ".join(rng.choices(WORDS, k=rng.randint(0, 12)))
    texts = ["\n".join(line() for _ in range(rng.randint(1, 12))) for _ in range(150)]
    texts += texts[:20] + ODD + ODD
    rng.shuffle(texts)
    rows = [(i * 7 - 300, t, rng.choice(["en", "de", None]), rng.choice(["web", "book", "", None, "news"]), "x", 1)
            for i, t in enumerate(texts)] + [(9999, "!", "xx", "empty", "x", 1), (9998, None, "xx", "none", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string, n int").repartition(3)


def without_lines(docs):
    texts = sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    first, held = {}, Counter()
    for i, text in texts:
        for key in {lower(x.strip(" \t\n\x0b\x0c\r")) for x in text.split("\n")}:
            first.setdefault(key, i)
            held[key] += len(key) >= 10
    out = {}
    for i, text in texts:
        lines = text.split("\n")
        keys = [lower(x.strip(" \t\n\x0b\x0c\r")) for x in lines]
        kept = [x for x, key in zip(lines, keys) if held[key] < 2 or first[key] == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("limits", [{}, {"SHARD_LINES": 4, "TASK_LINES": 50}])
def test_repeated_lines_equal_brute_force(docs, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(line_dedup, name, value)
    found = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in drop_repeated_lines(docs).collect()}
    assert found == without_lines(docs)


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(1, 2**63, 5000, dtype=np.uint64)
    hashed = PerfectHash.build(keys)
    assert sorted(hashed.find(keys)) == list(range(5000))
    assert len(hashed.words) * 64 < 6 * len(keys)
    assert PerfectHash.build(keys[:0]).find(keys[:3]).tolist() == [-1, -1, -1]


def best_documents(docs, items, top=20):
    found = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = {r["doc_id"]: Counter(found.findall(lower(r["text"]))) for r in docs.collect()}
    size = {i: sum(c.values()) for i, c in held.items()}
    n, total = sum(s > 0 for s in size.values()), sum(size.values())
    df = Counter(t for c in held.values() for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for i, c in held.items():
            m = 75 + 25 * size[i] * n // total if total else 0
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, k in Counter(found.findall(lower(text))).items() if t in c)
            if score > 0:
                scores.append((-score, i))
        out |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])}
    return out


@pytest.mark.parametrize("limits", [{}, {"LEAF": 2, "DEPTH": 3, "ITEM_BLOCK_CHARS": 40, "TREE_BYTES": 1}])
def test_ranked_documents_equal_brute_force(spark, docs, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    items = {1: "Stone, stone under the GLASS 42", 2: "été", 3: "absent", 4: None, 5: "a a a on on don't 7th", 6: ""}
    rows = [*items.items(), (1, items[1])]
    found = rank_documents(docs, spark.createDataFrame(rows, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == best_documents(docs, items)


def audit(docs):
    found = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    used, held = defaultdict(Counter), defaultdict(Counter)
    for r in docs.collect():
        words = Counter(found.findall(lower(r["text"])))
        used[r["lang"] or "", r["source"] or ""].update(words)
        held[r["lang"] or ""].update(words.keys())
    out = set()
    for lang, df in held.items():
        terms = [t for t in df if df[t] >= 3]

        def shares(counts):
            return {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts[x] for x in terms) + len(terms)) for t in terms}
        own = {s: c for (x, s), c in used.items() if x == lang}
        every, p = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}

        def far(t, a, b):
            return (a[t] - b[t]) ** 2 // b[t]
        for s in own:
            pairs = [(-sum(far(t, p[s], p[o]) for t in terms), o) for o in own if o != s]
            apart = [(-far(t, p[s], every), t) for t in terms if own[s][t] and p[s][t] > every[t]]
            for part, rows, top in (("pair", pairs, None), ("term", apart, 200)):
                out |= {(lang, s, part, item, -v, k + 1)
                        for k, (v, item) in enumerate(sorted(rows, key=lambda x: (x[0], x[1].encode()))[:top])}
    return out


@pytest.mark.parametrize("terms", [source_audit.RANGE_TERMS, 5])
def test_source_audit_equals_brute_force(docs, monkeypatch, terms):
    monkeypatch.setattr(source_audit, "RANGE_TERMS", terms)
    assert {tuple(r) for r in audit_sources(docs).collect()} == audit(docs)


def test_empty_tables_give_empty_results(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "stone")], "item_id long, text string")
    assert drop_repeated_lines(none).count() == rank_documents(none, items).count() == audit_sources(none).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
