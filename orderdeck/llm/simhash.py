"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; two documents are linked when theirs differ in few
of them. Fingerprints are dealt into shards by vantage-point trees: a level
holds a vantage point and a radius, and a fingerprint goes inside or outside
by its Hamming distance to that point. By the triangle inequality, a
neighbour can sit on the other side only if the distance is near the radius,
so only fingerprints in that band are also sent across.

Distances over all 64 bits crowd around 32, which puts most fingerprints in
the band. Therefore the bits are cut into three ranges with a tree each: two
fingerprints that differ in at most ``max_bits`` bits differ in at most a
third of that in one range at least, where the band is narrow.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.meeting import meeting_tasks
from orderdeck.llm.textbatch import Words, slices
from orderdeck.operators.components import connected_components
from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

RANGES = ((0, 21), (21, 42), (42, 64))  # the bits each tree looks at
SHARD_ROWS = 1000  # fingerprints that have their home in a shard, about
TASK_ROWS = 20_000
SAMPLE = 4096  # fingerprints from which vantage points and radii are taken
_ONES = np.uint64(0x0101010101010101)


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(texts)
    begin, end, counts = words.shingles(shingle_words)
    out = np.zeros(len(texts), np.uint64)
    if not len(begin):
        return out
    buf, last = words.buf.tobytes(), end - 1
    pieces = map(buf.__getitem__, map(slice, words.start[begin].tolist(), (words.start[last] + words.length[last]).tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), np.uint64, len(begin))
    # Eight counters of a byte each fit a 64-bit sum as long as no more than
    # 255 values are added; longer texts are added up in such pieces.
    blocks = -(-counts // 255)
    block_start = ranges_of(counts, blocks)
    row = np.repeat(np.arange(len(texts)), blocks)
    full = np.flatnonzero(counts)
    row_start = (np.cumsum(blocks) - blocks)[full]
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _ONES, block_start).view(np.uint8).reshape(len(row), 8)
        ones = np.add.reduceat(lanes.astype(np.int64), row_start, axis=0)
        for lane in range(8):
            out[full] |= (2 * ones[:, lane] > counts[full]).astype(np.uint64) << np.uint64(8 * lane + bit)
    return out


def ranges_of(counts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Where each piece of 255 values begins, for rows of ``counts`` values."""
    first = np.cumsum(counts) - counts
    piece = np.arange(int(blocks.sum())) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.repeat(first, blocks) + 255 * piece


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text as a long.

    Shingles are runs of ``shingle_words`` lower-cased words, repeats
    included, hashed with XXH64 (seed 42); a bit is set if over half of them
    have it. A text of fewer words is one shingle; one without words, or
    null, has fingerprint 0.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(part, shingle_words) for part in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return simhash(text)


def _levels(sample: np.ndarray, depth: int, low: int, high: int) -> list[tuple[int, int]]:
    """Vantage point (within the bit range) and radius of each level of a tree."""
    mask = np.uint64((1 << high) - (1 << low))
    found = []
    for point in np.random.default_rng(low).choice(sample, depth) & mask:
        found.append((int(point), int(np.median(np.bitwise_count((sample ^ point) & mask)))))
    return found


def _route(codes: np.ndarray, trees: list, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, shard and whether it is the row's home, for every shard a fingerprint goes to."""
    rows, shards, homes = [], [], []
    for tree, ((low, high), levels) in enumerate(zip(RANGES, trees)):
        mask = np.uint64((1 << high) - (1 << low))
        row, shard, home = np.arange(len(codes)), np.full(len(codes), tree, np.int64), np.ones(len(codes), bool)
        for point, radius in levels:
            away = np.bitwise_count((codes[row] ^ np.uint64(point)) & mask).astype(np.int64)
            inside = away <= radius
            # A home row crosses only outwards: of two neighbours on either
            # side, the inner one visits the outer one's shards.
            crosses = np.where(inside, away + reach > radius, (away - reach <= radius) & ~home)
            shard = np.concatenate([2 * shard + inside, 2 * shard[crosses] + ~inside[crosses]])
            home = np.concatenate([home, np.zeros(int(crosses.sum()), bool)])
            row = np.concatenate([row, row[crosses]])
        rows.append(row)
        shards.append(shard * len(RANGES) + tree)
        homes.append(home)
    return np.concatenate(rows), np.concatenate(shards), np.concatenate(homes)


def spanning_links(codes: np.ndarray, ids: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that connect what close fingerprints connect: fewer than there are rows.

    Rows are compared with home rows; all close pairs are looked at, but one
    is kept only where it joins two groups that were apart.
    """
    group = np.arange(len(codes))
    at = np.flatnonzero(home)
    left, right = [], []
    for first in range(0, len(codes), 256):
        close = np.bitwise_count(codes[first:first + 256, None] ^ codes[None, at]) <= max_bits
        for i in np.flatnonzero(close.sum(1) > home[first:first + 256]):
            near = at[close[i]]
            apart, which = np.unique(group[near], return_index=True)
            own = group[first + i]
            for other, k in zip(apart[apart != own], which[apart != own]):
                left.append(ids[first + i])
                right.append(ids[near[k]])
                group[group == other] = own
    return left, right


def _links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (columns ``code``, ``id``), each a struct of ``id`` and ``code``."""
    sample = np.array([r.code for r in fingerprints.select("code").orderBy(F.xxhash64("code"), "code").limit(SAMPLE).collect()], np.int64).view(np.uint64)
    depth = max(0, int(np.ceil(np.log2(max(1, fingerprints.count()) / SHARD_ROWS))))
    trees = [_levels(sample, depth, low, high) for low, high in RANGES] if len(sample) else [[], [], []]
    reach = max_bits // len(RANGES)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["code"].to_numpy().view(np.uint64)
            row, shard, home = _route(codes, trees, reach)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), batch["code"].take(pa.array(row)), batch["id"].take(pa.array(row)), pa.array(home)],
                names=["shard", "code", "id", "home"])

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        codes, ids = rows["code"].to_numpy(np.int64).view(np.uint64), rows["id"].to_numpy(np.int64)
        a, b = (np.array(x, np.int64) for x in spanning_links(codes, np.arange(len(codes)), rows["home"].to_numpy(bool), max_bits))
        codes = codes.view(np.int64)
        return pd.DataFrame({"a_id": ids[a], "a_code": codes[a], "b_id": ids[b], "b_code": codes[b]})

    routed = fingerprints.mapInArrow(route, "shard long, code long, id long, home boolean")
    return (meeting_tasks(routed.withColumn("spread", F.xxhash64("code")), "shard", TASK_ROWS)
            .groupBy("shard", "part_a", "part_b").applyInPandas(connect, "a_id long, a_code long, b_id long, b_code long")
            .select(*[F.struct(F.col(f"{x}_id").alias("id"), F.col(f"{x}_code").alias("code")).alias(x) for x in "ab"]))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``code`` and ``first`` of every row: the smallest id of its group, with that row's fingerprint.

    The fingerprint tells groups apart whose smallest ids are the same.
    """
    spark = docs.sparkSession
    coded = persist_table(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("code")),
                          fresh_location(spark, "fingerprints"))
    distinct = persist_table(coded.where("doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("id")),
                             fresh_location(spark, "distinct-fingerprints"))
    groups = connected_components(distinct.select(F.struct("id", "code").alias("node")), _links(distinct, max_bits))
    return coded.join(groups.select("node.code", F.col("component").alias("first")), "code", "left").select("doc_id", "code", "first")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Two fingerprints are linked if they differ in at most ``max_bits`` bits.
    Returns ``doc_id``, ``code`` (the fingerprint) and ``component_id``, the
    smallest id of the group, for every row of ``docs``; other columns are
    not read. Copies share a fingerprint and are compared once. Texts that
    are null or have no words share fingerprint 0 and are grouped. A null id
    takes the group of its fingerprint; it never names a group, so a group of
    null ids alone has a null ``component_id``. Unrelated texts with the same
    id are not linked by it, but groups may then have the same name.
    """
    return _grouped(docs, doc_id, text, shingle_words, max_bits).select("doc_id", "code", F.col("first.id").alias("component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    All columns stay. Where that id has several rows in the group, one of them
    stays; documents without an id stay only if no document with an id is near.
    """
    groups = persist_table(_grouped(docs, "doc_id", "text", shingle_words, max_bits), fresh_location(docs.sparkSession, "groups"))
    is_first = (F.col("doc_id") == F.col("first.id")) & (F.col("code") == F.col("first.code"))
    kept = (groups.where("doc_id is not null").groupBy("doc_id")
            .agg(F.count("*").alias("_rows"), F.max(is_first).alias("_kept")).where("_kept"))
    single = docs.join(kept.where("_rows = 1").select("doc_id"), "doc_id", "left_semi")
    if not kept.where("_rows > 1").isEmpty():
        repeated = docs.join(kept.where("_rows > 1").select("doc_id"), "doc_id", "left_semi").withColumn("_code", fingerprint(F.col("text"), shingle_words))
        firsts = groups.where(is_first).select("doc_id", F.col("code").alias("_code"))
        single = single.unionByName(repeated.join(firsts, ["doc_id", "_code"], "left_semi").dropDuplicates(["doc_id", "_code"]).drop("_code"))
    if not groups.where("first is null").isEmpty():
        alone = docs.where("doc_id is null").withColumn("_code", fingerprint(F.col("text"), shingle_words))
        codes = groups.where("first is null").select(F.col("code").alias("_code"))
        single = single.unionByName(alone.join(codes, "_code", "left_semi").dropDuplicates(["_code"]).drop("_code"))
    return single.select(docs.columns)
