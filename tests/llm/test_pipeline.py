"""The registered corpus queries and the pipeline on the small tables of odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderdeck.llm import queries
from tests.llm.test_passages import expected as expected_passages
from tests.llm.test_text_operators import fingerprint


@pytest.fixture(scope="module")
def docs(spark, odd) -> dict:
    return {r.doc_id: r for r in queries.read(spark, odd, "documents").collect()}


def held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


def columns(found, *names: str) -> dict:
    return {r[0]: tuple(r[n] for n in names) for r in found.collect()}


def test_languages(spark, odd, docs):
    found = columns(queries.document_languages(spark, odd), "held_out", "lang_pred", "score")
    assert {i: f[0] for i, f in found.items()} == {i: held_out(i) for i in docs}
    assert all(0 <= score <= 1 for *_, score in found.values())
    assert all(f[1] == "und" for i, f in found.items() if not any(c.isalpha() for c in docs[i].text or ""))
    asked = [i for i, d in docs.items() if held_out(i) and d.lang and d.text]
    assert np.mean([found[i][1] == docs[i].lang for i in asked]) > 0.93


def test_quality(spark, odd, docs):
    found = columns(queries.document_quality(spark, odd), "held_out", "score", "predicted")
    assert found.keys() == docs.keys() and all(p == (s >= 0.3) and 0 <= s <= 1 and h == held_out(i) for i, (h, s, p) in found.items())
    labels = {r.doc_id: r.quality for r in queries.read(spark, odd, "labels").collect() if held_out(r.doc_id) and r.quality is not None and r.doc_id in docs}
    assert np.mean([found[i][2] == quality for i, quality in labels.items()]) > 0.9


def test_near_duplicates(spark, odd, docs):
    codes = {i: fingerprint(d.text) for i, d in docs.items()}
    ids, values = np.array(sorted(codes)), np.array([codes[i] for i in sorted(codes)], np.uint64)
    near, group = np.bitwise_count(values[:, None] ^ values) <= 4, ids.copy()
    while (group != (new := np.array([group[row].min() for row in near]))).any():
        group = new
    assert columns(queries.near_duplicate_documents(spark, odd), "fingerprint", "component_id") == {i: (f"{codes[i]:016x}", g) for i, g in zip(ids.tolist(), group.tolist())}


def test_shards_and_lines(spark, odd, docs):
    found = columns(queries.document_shards(spark, odd), "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    raw = {i: (d.text or "").encode() for i, d in docs.items()}
    assert {i: f[:3] for i, f in found.items()} == {i: (len(t) + 8, crc32(t), "rows") for i, t in raw.items()}
    slots = defaultdict(list)
    for *_, shard, slot, grown in found.values():
        slots[shard].append(slot)
        assert grown is None
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1

    white = " \t\n\x0b\f\r"
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(white))
    holders = defaultdict(set)
    for i, d in docs.items():
        for line in (d.text or "").split("\n"):
            holders[key(line)].add(i)
    common = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    want = {}
    for i, d in docs.items():
        lines = (d.text or "").split("\n")
        kept = [line for line in lines if common.get(key(line), i) == i]
        want[i] = len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert columns(queries.documents_without_common_lines(spark, odd), "n_lines", "n_dropped", "kept_sha256") == want


def test_passages(spark, odd, docs):
    want = expected_passages([(i, d.text) for i, d in docs.items()], 100)
    found = columns(queries.documents_without_repeated_passages(spark, odd), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert found == {i: (size, removed, spans, hashlib.sha256(kept).hexdigest()) for i, (kept, size, removed, spans) in want.items()}


def test_benchmark_items(spark, odd, docs):
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = lambda text: {tuple(w[i:i + 5]) for w in [words(text)] for i in range(max(1, len(w) - 4))} if words(text) else set()
    items = [(r.item_id, shingles(r.text)) for r in queries.read(spark, odd, "benchmark").collect()]
    want = Counter()
    for i, d in docs.items():
        own = shingles(d.text)
        want.update((i, item) for item, test in items if test and len(test & own) >= 0.8 * len(test))
    assert Counter((r.doc_id, r.item_id) for r in queries.contaminated_documents(spark, odd).collect()) == want and want


def test_vectors(spark, odd):
    rows = queries.read(spark, odd, "embeddings").collect()
    usable = [r for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]
    unit = np.array([r.embedding for r in usable], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near, ids = unit @ unit.T >= 0.9, np.array([r.vec_id for r in usable])
    np.fill_diagonal(near, True)
    group = ids.copy()
    while (group != (new := np.array([group[row].min() for row in near]))).any():
        group = new
    want = {r.vec_id: (0, r.vec_id, True) for r in rows} | {int(i): (int(row.sum()) - 1, int(g), bool(i == g)) for i, row, g in zip(ids, near, group)}
    assert columns(queries.near_duplicate_embeddings(spark, odd), "n_links", "component_id", "kept") == want


def test_pages(spark, odd):
    pages = {r.page_id: r.html for r in queries.read(spark, odd, "pages").collect()}
    newest = {html or "": i for i, html in sorted(pages.items())}
    from base64 import b32encode
    digest = lambda html: b32encode(hashlib.sha1(html.encode()).digest()).decode()
    want = {i: (len((h or "").encode()), digest(h or ""), "response" if newest[h or ""] == i else "revisit", None if newest[h or ""] == i else newest[h or ""]) for i, h in pages.items()}
    assert columns(queries.archived_pages(spark, odd), "payload_bytes", "payload_digest", "record_type", "refers_to") == want

    def article(html: str) -> str:
        """The only article of these pages, without the markup known to be in them."""
        from html import unescape
        inside = re.search(r"<article>(.*?)</article>", html or "", re.S)
        blocks = re.split(r"</?(?:p|h1|div)\b[^>]*>", inside[1] if inside else "")
        return " ".join(" ".join(unescape(re.sub(r"<br>", " ", re.sub(r"</?b>", "", b))).split()) for b in blocks if b.strip())

    texts = columns(queries.page_texts(spark, odd), "text", "n_chars")
    assert texts == {i: (article(h), len(article(h))) for i, h in pages.items()}


def test_mix(spark, odd, docs):
    found = columns(queries.document_mix(spark, odd), "size", "source_size", "target", "taken")
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for i, d in docs.items()}
    by_source, taken = Counter(), Counter()
    for i, d in docs.items():
        by_source[d.source] += size[i]
        taken[d.source] += found[i][3]
        assert found[i][3] <= 3 * size[i]
    assert {i: f[:2] for i, f in found.items()} == {i: (size[i], by_source[d.source]) for i, d in docs.items()}
    target = {d.source: found[i][2] for i, d in docs.items()}
    assert sum(target.values()) == pytest.approx(sum(size.values())) and all(abs(taken[s] - t) < 0.05 * t + 60 for s, t in target.items())


def test_pipeline_keeps_columns_and_parts_copies(spark, odd):
    names = ["score", "size", "target", "row", "lang_pred", "copies"]
    docs = queries.read(spark, odd, "documents").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for name, stage in corpus_pipeline.STAGES[:1] + corpus_pipeline.STAGES[3:4]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and kept.count() > 500
        assert kept.where(" or ".join(f"{n} != concat('{n}', doc_id)" for n in names)).isEmpty(), name
        assert stage(spark, docs.limit(0), odd).isEmpty()
    found = corpus_pipeline.run(spark, odd).collect()
    places = defaultdict(list)
    for r in found:
        places[r.doc_id].append((r.shard, r.slot))
    repeated = [p for p in places.values() if len(p) > 1]
    together = [p for p in repeated if any(a[0] == b[0] and abs(a[1] - b[1]) == 1 for a in p for b in p)]
    assert len(repeated) > 50 and len(together) < 0.1 * len(repeated)
    assert all(r.text for r in found)
