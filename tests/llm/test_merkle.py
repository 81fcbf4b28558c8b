"""The Merkle manifest against a plain-Python tree, on rows that the test makes up."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from ticklake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string, steps int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and for each leaf its siblings before and after on every level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, own in enumerate(at):
            first = own // 3 * 3
            steps[leaf].append(("".join(nodes[first:own]), "".join(nodes[own + 1 : first + 3])))
        nodes, at = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], steps


def expected(rows: list[tuple]) -> list[tuple]:
    def leaf(row: tuple) -> str:
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))

    sources: dict = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        own = sorted(sources[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *climb([leaf(r) for r in own])))
    root, last = climb([top for _, top, _ in trees])
    out = []
    for (own, top, steps), more in zip(trees, last, strict=True):
        for row, path in zip(own, steps, strict=True):
            changed = row[0] is not None and row[4] and zlib.crc32(str(row[0]).encode()) % 2 == 0
            now = leaf((*row[:4], row[4].replace("\n", "")) if changed else row)
            for before, after in path + more:
                now = digest(before, now, after)
            proof = digest(*(a + b for a, b in path + more))
            out.append((row[0], leaf(row), top, root, proof, now, now == root))
    return sorted(out, key=str)


def some_rows(sizes: dict) -> list[tuple]:
    texts = [None, "", "one\ntwo", "é\n", "plain", "x" * 100_000]
    return [
        (i * 7 + k, source, None if i % 5 == 0 else "xx", None if i % 4 == 0 else i, texts[(i + k) % 6], "r", 1)
        for k, (source, n) in enumerate(sizes.items())
        for i in range(n)
    ]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 4, "": 2, "é": 3, "z": 10}, {"hot": 2200, "b": 28, None: 1}])
def test_manifest_matches_a_plain_tree(spark, tmp_path, sizes):
    rows = some_rows(sizes)
    if None in sizes:
        rows += [rows[0], (None, None, None, None, None, None, None), (None, "b", None, None, "a\n", None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle.document_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_trees_of_many_buckets_of_levels(spark):
    names = [f"s{i % 4 or ''}" for i in range(90)]
    leaves = spark.createDataFrame([(i, s, digest(str(i))) for i, s in enumerate(names)], "doc_id long, source string, digest string")
    found = merkle.with_proofs(leaves.withColumn("leaf", leaves.digest), ["doc_id"], levels=1)
    found = found.select("doc_id", merkle.folded(found.leaf, found.steps), "root", "subroot").collect()
    trees = {s: climb([digest(str(i)) for i in range(90) if names[i] == s])[0] for s in sorted(set(names))}
    root = climb(list(trees.values()))[0]
    assert sorted(map(tuple, found)) == [(i, root, root, trees[names[i]]) for i in range(90)]


def test_empty_table_has_no_manifest(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert merkle.document_manifest(spark, str(tmp_path)).count() == 0
