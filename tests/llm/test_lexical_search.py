"""Lexical search against a plain loop over all documents, on texts that the test makes up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from ticklake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score double, item_id string"


def counted(text: str | None) -> Counter:
    return Counter(TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")))


def brute_force(docs: list[tuple], queries: list[tuple], size: int) -> list[tuple]:
    rows = [(doc_id, counted(text)) for doc_id, text, *_ in docs]
    total, length = sum(1 for _, c in rows if c), sum(sum(c.values()) for _, c in rows)
    having = Counter(t for _, c in rows for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, own in rows:
            norm = 8 * (10 + 90 * sum(own.values()) * total // max(length, 1))
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * having[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + norm))
                for t in counted(text) if own[t]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:size], 1)]
    return sorted(out, key=str)


def some_docs(seed: int, n: int) -> list[tuple]:
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "Café", "日本語", "X9"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(draw.choices(words, weights, k=draw.randint(1, 40))) for _ in range(n)]
    texts += [texts[0]] * 12 + [None, "", "...", "w1-W2_w3", "w5 " * 200_000]
    return [*((i * 3 % 1000, t, 0.5, "x") for i, t in enumerate(texts)), (None, texts[1], None, None), (3, texts[2], 0.1, "y")]


def test_results_match_a_plain_loop(spark):
    docs = some_docs(1, 400)
    queries = [(1, "w1 w2 W2 w40 café"), (2, docs[5][1]), (3, None), (4, ""), (5, "unknown"), (None, "w50 日本語"), (1, "w59"), (7, docs[0][1])]
    found = lexical_search.search(
        spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(queries, "item_id long, text string"), 10
    )
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, queries, 10)


def test_size_of_shards_changes_nothing():
    draw = np.random.default_rng(5)
    values = np.where(draw.random((300, 40)) < 0.2, draw.integers(1, 9, (300, 40)), 0).astype(float)
    uses = (draw.random((40, 12)) < 0.3).astype(float)
    group = lexical_search.Group(list(range(12)), np.arange(40), uses)
    scores = values @ uses
    for step in (300, 50, 7):
        results = lexical_search.Results(np.zeros(12), 10)
        for at in range(0, 300, step):
            lexical_search.search_shard(np.arange(at, min(at + step, 300)), values[at : at + step], group, results)
        for query, (best, ids) in enumerate(results.found):
            order = np.lexsort((np.arange(300), -scores[:, query]))[:10]
            assert ids.tolist() == order.tolist() and best.tolist() == scores[order, query].tolist()


def test_queries_are_read_in_sets(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 4)
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", 2)
    docs = some_docs(2, 60)
    queries = [(i, f"w{i} w{i + 1} w{2 * i}") for i in range(7)]
    found = lexical_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, "item_id long, text string"), 3)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, queries, 3)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs, queries).count() == 0
    assert lexical_search.search(spark.createDataFrame([(1, "a", None, None)], DOCS), queries.limit(0)).count() == 0
