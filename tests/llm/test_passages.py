"""Removal of repeated passages against a set of all strings seen before."""

from __future__ import annotations

import random

import pytest

from orderdeck.llm import passages


def expected(rows: list[tuple], length: int) -> dict:
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(data[i:i + length])
        spans = sum(here and not (i and gone[i - 1]) for i, here in enumerate(gone))
        found[doc_id] = (bytes(b for b, cut in zip(data, gone) if not cut), len(data), sum(gone), spans)
    return found


@pytest.mark.parametrize("length", [7, 12, 31])
def test_matches_all_strings_seen_before(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choice("ab cé") for _ in range(rng.randint(0, 120))) for _ in range(40)]
    texts += [text[rng.randint(0, 20):] + rng.choice("xyz") + texts[i * 7 % 40][5:60] for i, text in enumerate(texts)]
    texts += ["a" * 100, "ab" * 70, None, "", texts[3], texts[3], "b" + "a" * 50, "long text " * 3000]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, doc string, n_bytes int")
    found = passages.without_repeated_passages(docs, length)
    assert found.columns == ["doc_id", "text", "doc", "kept", "n_bytes", "n_removed", "n_spans"]
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found.collect()} == expected(rows, length)


def test_null_ids_repeated_rows_and_no_rows(spark):
    text = "a sentence that is long enough to count"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, "other"), (2, "other")], "doc_id long, text string")
    found = passages.without_repeated_passages(docs, 20)
    assert sorted((r.doc_id or 0, r.n_removed) for r in found.collect()) == [(0, 0), (1, len(text)), (1, len(text)), (2, 0), (2, 0)]
    assert passages.without_repeated_passages(docs.limit(0)).count() == 0
