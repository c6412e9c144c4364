"""Proofs against a manifest that plain Python builds over the same rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orderdeck.llm.manifest import fold, path_digest, row_digest, with_proofs


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree and the siblings of each leaf, level by level."""
    nodes, paths = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for first in range(0, len(nodes), 16):
            run = [digest for digest, _ in nodes[first:first + 16]]
            for k, (_, below) in enumerate(nodes[first:first + 16]):
                for i in below:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append((sha(*run), [i for _, below in nodes[first:first + 16] for i in below]))
        nodes = above
    return nodes[0][0], paths


def expected(rows: list[tuple]) -> dict[int, tuple]:
    digest = lambda row: sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([digest(row) for row in sorted(groups[name])]) for name in names]
    root, tops = tree([subroot for subroot, _ in trees])
    return {row[0]: (digest(row), subroot, root, path + top)
            for name, (subroot, paths), top in zip(names, trees, tops) for row, path in zip(sorted(groups[name]), paths)}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {"a": 17, None: 1}, {"a": 300, "b": 1, "é": 33, None: 5, "": 2}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs(spark, sizes):
    rows = [(1000 * k + i, name, None if i % 5 == 1 else f"té {i}") for k, (name, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    fields = [F.col(c) for c in docs.columns]
    proved = with_proofs(docs.withColumn("leaf", row_digest(*fields)).withColumns({"path": F.lit("clash"), "tree": F.lit("kept")}))
    found = {r.doc_id: r for r in proved.withColumns({"folded": fold(F.col("leaf"), F.col("path")), "digest": path_digest(F.col("path")),
                                                      "forged": fold(F.sha2(F.lit("other"), 256), F.col("path"))}).collect()}
    want = expected(rows)
    assert {i: (r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for i, r in found.items()} == want
    assert all(r.folded == r.root != r.forged and r.tree == "kept" for r in found.values())
    assert all(r.digest == sha(*[a + b for a, b in want[i][3]]) for i, r in found.items())


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (1, "a", "x"), (1, "a", "x"), (1, "a", "y")], "doc_id long, source string, leaf string")
    assert with_proofs(docs).where(fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 4
    assert with_proofs(docs.limit(0)).columns == docs.columns + ["subroot", "root", "path"]
    assert with_proofs(docs.limit(0)).count() == 0
