"""Vectors, archives and page texts on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from orderdeck.llm import vectors, warc
from orderdeck.llm.extraction import cut, extract_text, main_text
from orderdeck.session import fresh_location


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TASK_ROWS", 20)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(60, 24))
    points = np.concatenate([points, points[:20] + rng.normal(size=(20, 24)) * 0.3, points[:5], points[:1] * 7])
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(500, None, "x"), (501, [0.0] * 24, "x"), (502, [float("nan")] * 24, "x"), (503, [None] + [1.0] * 23, "x"), (504, [], "x"), (505, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id string")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    group = np.arange(len(points))
    for _ in points:
        group = np.array([group[row].min() for row in close])
    want = {(i, int(row.sum()) - 1, int(group[i])) for i, row in enumerate(close)} | {(i, 0, i) for i, *_ in odd}
    assert {tuple(r) for r in vectors.near_duplicate_vectors(table).collect()} == want
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_archive_round_trip(spark):
    pages = [(1, "http://a/", "same"), (2, "http://b/\r\n", "same"), (3, None, None), (4, "http://c/", ""), (5, "http://d/", "é\r\n\r\nWARC/1.1\r\n" * 40_000), (None, "http://e/", "same"), (6, "u", "own"), (6, "u", "own")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    index = warc.write_bundles(table, fresh_location(spark, "test-warc"))
    found = warc.read_bundles(index).collect()
    payload = {i: (h or "").encode() for i, _, h in pages}
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found) == [
        (0, "revisit", 2), (1, "revisit", 2), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "response", None), (6, "response", None), (6, "response", None)]
    assert all(r.payload_bytes == len(payload[r.page_id]) and r.payload_digest == warc.payload_digest(payload[r.page_id]) for r in found)
    assert all(r.payload == payload[r.page_id] for r in found if r.record_type == "response")
    assert [r.payload for r in warc.read_records(index.where("page_id = 5")).collect()] == [payload[5]]
    assert warc.read_bundles(warc.write_bundles(table.limit(0), fresh_location(spark, "test-warc"))).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Head&nbsp;line</h1><p>One <b>bold</b>
 word &amp; more.<p>Tiny<div class="ad">Buy now!</div><form><button>Go</button></form></article>
<section id="comments"><article><p>I liked this.</p></article></section><footer>&copy; me</footer>"""


@pytest.mark.parametrize("page, text", [
    (PAGE, "Head line One bold word & more. Tiny"),
    (None, ""), ("", ""), ("<div>", ""), ("<nav>Menu</nav>", ""),
    ("<article>unclosed <a href='x>y'>link</a> 1 < 2", "unclosed link 1 < 2"),
    ("<main><p>" + "long " * 50_000 + "</main>", ("long " * 50_000).strip()),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_pages_without_semantic_elements():
    story = "This is a long paragraph with many words in it, which reads like a story and ends with a full stop."
    page = f"<div><a href=/>Home</a> <a href=/n>News</a></div><div><p>{story}</p><p>Short.</p><p>{story}</p></div><div><a href=/i>Imprint</a></div>"
    assert main_text(page) == f"{story} Short. {story}"


LONG = "A paragraph of the story with enough words in it to be read as such, and then some more of them, so that its length alone speaks for it, whatever the name of the element around it may be."


@pytest.mark.parametrize("page, text", [
    ('<div class="content has-sidebar"><article><h1>Title</h1><p>Short text</p></article></div>', "Title Short text"),
    ('<article><header class="entry-header"><h1>Title</h1></header><p>Short text</p></article>', "Title Short text"),
    (f'<div class="sidebar-right"><article><h1>Title</h1><p>{LONG}</p><p>Short.</p></article></div>', f"Title {LONG} Short."),
    (f'<form id="page"><div class="content"><p>{LONG}</p></div></form>', LONG),
    (f'<article><p>{LONG}</p><div class="notice">{LONG}</div><p>{LONG}</p></article>', f"{LONG} {LONG}"),
    (f'<article><p>{LONG}</p><div class="notice"><a href="/">{LONG}</a></div><p>{LONG}</p></article>', f"{LONG} {LONG}"),
    (f'<article><p>{LONG}</p></article><div class="post-comments"><article class="comment-content"><p>{LONG}</p></article></div>', LONG),
    (f'<div class="sidebar"><p>{LONG}</p></div><article><p>Short text</p></article>', "Short text"),
])
def test_names_are_weighed_against_each_other_and_the_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page, text", [
    (f'<article><p>{LONG}</p><aside>{LONG}</aside><p>{LONG}</p></article>', f"{LONG} {LONG}"),
    (f'<article><p>{LONG}</p><aside><a href="/">{LONG}</a></aside><p>{LONG}</p></article>', f"{LONG} {LONG}"),
    (f'<article><nav>Top</nav><p><a href="/">Share</a></p><nav>Parts</nav><p>{LONG}</p><p><a href="/">Source</a></p><p>{LONG}</p></article>', f"{LONG} Source {LONG}"),
])
def test_neighbours_count_inside_marked_elements(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("side", ["nav", "footer", "aside", "form", "menu", *[f'div class="{name}"' for name in (
    "ad", "notice", "sidebar", "comments", "cookie-notice", "popup", "newsletter", "related-posts")]])
def test_long_side_texts_stay_out_of_an_article(side):
    inside = f"<{side}><h2>{LONG}</h2><p>{LONG}</p></{side.split()[0]}>"
    assert main_text(f"<article><p>Before.</p>{inside}<p>After.</p></article>") == "Before. After."
    assert main_text(f"<div class='content'><p>{LONG}</p>{inside}<p>{LONG}</p></div>{inside}") == f"{LONG} {LONG}"


def test_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(6)
    for _ in range(60):
        n = 7
        weights = rng.normal(0, 2, n).round(3).tolist()
        edges = {(i, j): float(rng.random()) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.6}

        def cost(label):
            return sum(abs(w) for w, x in zip(weights, label) if x != (w > 0)) + sum(c for (i, j), c in edges.items() if label[i] != label[j])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(cut(weights, edges)) == pytest.approx(best)


def test_extract_column(spark):
    table = spark.createDataFrame([(PAGE,), (None,)], "html string")
    assert sorted(r[0] for r in table.select(extract_text(table.html)).collect()) == ["", "Head line One bold word & more. Tiny"]
    assert table.limit(0).select(extract_text(table.html)).count() == 0
