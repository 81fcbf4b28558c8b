"""The text jobs on small tables with nulls, repeated rows, ties and extra columns."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticklake.llm import components, decontamination, secrets, simhash, syncmers
from ticklake.llm import  warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, found string"


def test_components_match_brute_force(spark):
    draw = random.Random(3)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 360)]
    group = {n: n for link in links for n in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {n: g for n, g in group.items() if any(a != b and n in (a, b) for a, b in links)}


def test_large_shards_are_searched_in_chunks(spark):
    codes = [(1 << i) | (1 << j) for i in range(12) for j in range(i)]
    table = spark.createDataFrame([(c,) for c in codes], "code long")
    found = components.components(simhash.near_links(table, 3, chunk=8)).collect()
    assert len(found) == len(codes) and {r["root"] for r in found} == {min(codes)}


def test_pattern_findings_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    found = {r["doc_id"]: r for r in secrets.document_secrets(spark, f"{data_dir}/sf0.001").collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        spans = []
        for i, (kind, pattern, least) in enumerate((("assign", secrets.ASSIGN.pattern, 8), ("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32))):
            for m in re.finditer(f"(?i:{pattern})" if not i else pattern, text or "", re.ASCII):
                if len(m[0] if i else m[2]) >= least:
                    spans.append((m.start(), i, f"{kind}:{m.start()}:{m.end()}"))
        joined = ",".join(s for *_, s in sorted(spans))
        assert found[doc_id]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [found[doc_id][f"n_{k}"] for k in secrets.KINDS[:3]] == [sum(j == i for _, j, _ in spans) for i in range(3)]


def test_anchors_are_compared_by_position(spark):
    kind = "array<struct<at:int,code:int>>"
    row = ([(0, 5), (4, 6), (9, 7)], [(0, 5), (6, 6), (11, 7)])
    both = spark.createDataFrame([row], f"a {kind}, b {kind}").select(*(syncmers.placed(F.col(c)).alias(c) for c in "ab"))
    assert both.select(syncmers.likeness(F.col("a"), F.col("b"))).first()[0] == pytest.approx(2 / 3)


def test_pages_are_archived_and_read_back(spark, tmp_path):
    pages = [(1, "u", "same"), (2, "u", "same"), (2, "u", "same"), (3, None, None), (4, "u", ""), (None, "u", "same"), (6, "u", "é")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = warc.archived_pages(spark, str(tmp_path)).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    last = {"same": 2, "": 4, "é": 6}
    expected = [
        (i, len((t or "").encode()), digest(t or ""), *(("response", None) if i == last[t or ""] else ("revisit", last[t or ""])))
        for i, _, t in pages
    ]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_counting_only_wanted_words_gives_the_same_numbers(spark):
    texts = ["The cat, the dog.", "the CAT! sat;", "dog dog: .", "", None]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    every = {row["word"]: row["n"] for row in decontamination.document_frequencies(docs).collect()}
    some = {row["word"]: row["n"] for row in decontamination.document_frequencies(docs, ["", "cat", "dog", "fish"]).collect()}
    assert some == {"": 5, "cat": 2, "dog": 2} == {word: every[word] for word in some}
