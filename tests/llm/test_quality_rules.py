"""Quality rules against plain-Python counts, and robust estimates on made-up clouds of points."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ticklake.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, own string, cloud double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n = len(words)
    failed = n < 10 or 100 * len(repeated) > 20 * n
    return n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed


def texts() -> list[str | None]:
    draw = random.Random(3)
    some = lambda n, letters="abc": " ".join(draw.choices(letters, k=n))
    out = [None, "", " \n\t", "a b\xa0c d\n\n a\x0bb\x0cc", "é | <日本> # x", "a b c d e a b c d e", "a a a a a a", "x\nx\n x\nx "]
    out += [some(n) for n in range(3, 60)] + [some(400, "abcdefghij") for _ in range(5)]
    return [*out, "same five words again here " * 40_000, some(50_000, "abcdefghijklmnopqrstuvwxyz")]


def test_counts_match_plain_python(spark, tmp_path):
    rows = [(i, t, "xx" if i % 2 else None, "s", "o", 1.0) for i, t in enumerate(texts())]
    rows += [rows[9], (None, "no id", None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = quality_rules.document_quality(spark, str(tmp_path)).collect()
    assert sorted(str(tuple(r)[:7]) for r in found) == sorted(str((r[0], *brute_force(r[1]))) for r in rows)
    assert all(r["kept"] is not None and not (r["kept"] and r["base_failed"]) for r in found)


def test_strange_documents_are_rejected_and_others_stay(spark):
    draw = random.Random(8)

    def text(letters: str, longest: int, end: str = "") -> str:
        return " ".join("".join(draw.choices(letters, k=draw.randint(2, longest))) + end for _ in range(draw.randint(60, 400)))

    rows = [(i, text("abcdefghij", 8), "xx", f"s{i % 2}", None, None) for i in range(400)]
    rows += [(1000 + i, text("abcdefghij", 8, "###"), "xx", "s0", None, None) for i in range(40)]
    rows += [(2000 + i, text("abcdefghij", 40), "xx", "s1", None, None) for i in range(40)]
    found = {r["doc_id"]: r["kept"] for r in quality_rules.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(kept for doc_id, kept in found.items() if doc_id >= 1000)
    assert sum(kept for doc_id, kept in found.items() if doc_id < 1000) >= 398


def test_estimate_ignores_a_quarter_of_outliers(spark):
    draw = np.random.default_rng(2)
    near = draw.normal(3, 0.5, (900, 5)) @ np.diag([1, 2, 1, 1, 3])
    far = draw.normal(40, 0.1, (200, 5))
    names = [f"x{i}" for i in range(5)]
    rows = [("c", *map(float, p)) for p in np.concatenate([near, far])]
    found = quality_rules.robust_spread(spark.createDataFrame(rows, ["cloud", *names])).first()
    assert [found[f"m{i}"] for i in range(5)] == pytest.approx(near.mean(axis=0).tolist(), abs=0.3)
    # One more step from the estimate changes nothing.
    factor = np.array([[found[f"f{i}_{j}"] if j <= i else 0.0 for j in range(5)] for i in range(5)])
    points = np.array([r[1:] for r in rows])
    away = (np.linalg.solve(factor, (points - [found[f"m{i}"] for i in range(5)]).T) ** 2).sum(axis=0)
    chosen = points[np.argsort(away)[: int(0.75 * len(points))]]
    least = np.diag(np.array(list(quality_rules.PARTS.values())) ** 2)
    assert factor @ factor.T == pytest.approx(np.cov(chosen.T, bias=True) + least, rel=0.2, abs=0.02)


def test_no_python_workers_take_part(spark, tmp_path):
    spark.createDataFrame([(1, "a b", "xx", "s", "o", 1.0)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    plan = quality_rules.document_quality(spark, str(tmp_path))._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_empty_table(spark):
    assert quality_rules.judged(spark.createDataFrame([], SCHEMA)).count() == 0
