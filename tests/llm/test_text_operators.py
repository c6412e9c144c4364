"""Text operators on small made-up documents, against plain Python versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderdeck.llm import contamination, language, lines, mixing, quality, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, code string, shard string"
WORDS = "river stone cloud market garden window paper winter candle harbour silver bridge".split()


def made_up(n: int = 120) -> list[tuple]:
    """Random documents with copies, near copies, nulls, empty texts, repeated rows and a very long text."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 300))) for _ in range(n)]
    texts += texts[:10] + [t + " lantern" for t in texts[10:20]] + [None, "", " \t\n", "One", "é É ñ", "word " * 30_000]
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "no id here at all", None, "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, empty, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 5)
    monkeypatch.setattr(simhash, "TASK_ROWS", 8)
    found = {(r.doc_id, r.code % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    codes = {i: fingerprint(t) for i, t, *_ in made_up()}
    group = {i: i for i in codes if i is not None}
    for _ in codes:
        for i in group:
            group[i] = min(group[j] for j in group if (codes[i] ^ codes[j]).bit_count() <= 4)
    near = lambda i: group.get(i, min((group[j] for j in group if codes[j] == codes[i]), default=None))
    assert found == {(i, code, near(i)) for i, code in codes.items()}
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(group.values())) and ids.count(None) == 1
    assert simhash.near_duplicate_groups(empty).count() == simhash.one_per_group(empty).count() == 0


def test_texts_are_not_linked_by_a_shared_id(spark):
    a, b, c = (" ".join(random.Random(i).choices(WORDS, k=80)) for i in range(3))
    rows = [(1, a), (1, b), (2, a), (3, b), (4, c), (4, a), (5, c), (1, b)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(1, a), (1, b), (4, c)])


def test_contained_items(spark, docs, empty):
    passage = "a short passage that only the test items hold, with a few more words in it"
    extra = spark.createDataFrame([(900, "river stone " * 4000 + passage.upper() + " cloud" * 50), (901, passage[:30]), (902, "tiny item"), (902, "tiny item")], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage, 0), (2, "Tiny  item", 0), (3, None, 0), (4, "", 0), (5, " ".join(WORDS) + " unseen" * 8, 0)], "item_id long, text string, doc_id int")
    everything = docs.unionByName(extra, allowMissingColumns=True)
    found = contamination.contained_items(everything, items)
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found.collect()) == [(900, 1, 1.0), (902, 2, 1.0), (902, 2, 1.0)]
    clean = contamination.clean_documents(everything, items)
    assert clean.columns == everything.columns and clean.count() == docs.count() + 1
    assert contamination.contained_items(empty, items).count() == contamination.contained_items(docs, items.limit(0)).count() == 0


def test_short_items_are_found_inside_documents(spark):
    docs = spark.createDataFrame([(1, "before it a Tiny\nitem and more after it"), (2, "tiny other item"), (3, "item"), (4, "tiny item")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "tiny item"), (2, "and more after it"), (3, "before it a tiny item and")], "item_id long, text string")
    found = contamination.contained_items(docs, items)
    assert sorted((r.doc_id, r.item_id, r.containment, r.item_shingles) for r in found.collect()) == [(1, 1, 1.0, 1), (1, 2, 1.0, 1), (1, 3, 1.0, 2), (4, 1, 1.0, 1)]
    assert sorted(r.doc_id for r in contamination.clean_documents(docs, items).collect()) == [2, 3]


def test_sketches_never_miss():
    for shingles in range(1, 300):
        missed = shingles - int(np.ceil(0.8 * shingles - 1e-9))
        assert missed < contamination.sketch_length(shingles, 0.8) <= shingles


def test_shards_are_even_and_stable(docs, empty):
    found = sharding.assign_shards(docs, 7)
    assert found.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    rows = found.collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(slots == list(range(len(slots))) for slots in sizes) and sum(map(len, sizes)) == docs.count()
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert sharding.assign_shards(empty, 7).count() == 0
    before, after = sharding.ring_owners(20), sharding.ring_owners(21)
    assert all(b in (a, 20) for a, b in zip(before, after)), "a new shard takes cells only for itself"


def test_common_lines(spark, docs, empty):
    notice = "All rights are reserved by whoever wrote this line."
    extra = spark.createDataFrame([(1000 + i, f"own {i}\n  {notice.upper() if i % 2 else notice}\t\n\nshort\n") for i in range(6)]
                                  + [(1000, f"{notice}\n{notice}\nsame id, other text")], "doc_id long, text string")
    everything = docs.unionByName(extra, allowMissingColumns=True).withColumn("n_lines", F.lit("clash"))
    rows = lines.drop_common_lines(everything).collect()
    assert sorted((r.n_dropped, r.text) for r in rows if r.doc_id == 1000) == [(1, "own 0\n\nshort\n"), (2, "same id, other text")]
    found = {r.doc_id: r for r in rows if r.n_dropped < 2}
    assert [found[1000 + i].n_dropped for i in range(6)] == [1] * 5 + [0]
    assert found[1002].text == "own 2\n\nshort\n" and found[1002].n_lines == 5 and found[1005].text.count("\n") == 4
    texts = {i: t or "" for i, t, *_ in made_up()}
    assert all(found[i].text == t and found[i].n_lines == t.count("\n") + 1 for i, t in texts.items())
    assert lines.drop_common_lines(empty).count() == 0


def test_mix_reaches_its_targets(spark, docs, empty):
    rows = mixing.with_copies(docs, mixing.plan_mix(docs)).collect()
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 3 for r in rows)
    by_source = {r.source: (r.source_size, r.target) for r in rows}
    weight = dict(zip(sorted(by_source, key=lambda s: (s is None, s or "")), (5, 2, 1, 5)))
    total, target, full = sum(s for s, _ in by_source.values()), {}, set()
    while True:  # water-filling, one overflow at a time
        rest = total - sum(3 * by_source[s][0] for s in full)
        target = {s: 3 * by_source[s][0] if s in full else rest * weight[s] / sum(weight[x] for x in weight if x not in full) for s in weight}
        over = {s for s in weight if target[s] > 3 * by_source[s][0]}
        if not over:
            break
        full |= over
    assert {s: t for s, (_, t) in by_source.items()} == pytest.approx(target)
    for source, (size, goal) in by_source.items():
        largest = max(r["size"] for r in rows if r.source == source)
        assert abs(sum(r["size"] * r.copies for r in rows if r.source == source) - goal) <= largest / 2 + 1
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_documents(empty).count() == 0


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(2)
    # Two languages made up for the test, which share letters but not words.
    words = {"aa": ["lomi", "sanu", "pelo", "miru"], "bb": ["krest", "dorn", "schlop", "wirst"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i, lang in enumerate(["aa", "bb"] * 100)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "Sanu miru lomi pelo sanu"), (2, "wirst dorn krest"), (3, "12 -- 3"), (4, None), (5, ""), (6, "lomi " * 50_000)], "score long, text string")
    found = {r.text and r.text[:4]: (r.lang_pred, r.rejected) for r in language.identify_language(asked, model).collect()}
    assert found == {"Sanu": ("aa", False), "wirs": ("bb", False), "12 -": ("und", True), None: ("und", True), "": ("und", True), "lomi": ("aa", False)}
    nothing = language.fit_language_model(empty)
    assert {r.lang_pred for r in language.identify_language(asked, nothing).collect()} == {"und"}


def test_quality_is_learned(spark, empty):
    rng = random.Random(3)
    good = [" ".join(rng.choices(WORDS, k=40)) + "." for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=40)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(good + bad)) + [(998, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 5] + [(998, None)], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert all((scores[i] > 0.5) == (i < 150) for i in range(0, 300, 5))
    assert all(0 <= s <= 1 for s in scores.values()) and scores[998] == scores[999]
    nothing = quality.fit_quality_model(docs, labels.limit(0))
    assert docs.select(nothing.score(F.col("text")).alias("s")).distinct().collect()[0].s == 0.5


def test_quality_weights_minimise_the_hinge_loss():
    # One row of value 0.5: w * w / 2 + max(0, 1 - w / 2) is least at w = 0.5.
    weights = quality._hinge([np.array([0])], [np.array([0.5])], np.array([1.0]), np.array([1.0]), 20)
    assert weights[0] == pytest.approx(0.5)
