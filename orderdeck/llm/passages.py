"""Removal of passages that occurred before, in the same document or another.

Every byte covered by a string of ``min_bytes`` that also starts earlier goes.
Such strings are found as in building a suffix array by prefix doubling:
positions are ranked by the bytes that follow them, Spark sorts them by pairs
of ranks a growing distance apart, and a position stays in the race only while
its rank is shared, until the ranks cover ``min_bytes``. A rank is a
fingerprint, so equal strings have equal ranks in all tasks.

Two rounds are enough, because ranks of short pieces need no sorting and few
positions take part:

1. Of every string of ``min_bytes``, the piece of half that length with the
   smallest rank stands for it. One piece serves a run of neighbouring strings,
   so about one position in 25 is sorted: by its piece, then by the whole run.
   A run whose piece is unique is done. If the same run came before, so did all
   its strings.
2. Where equal pieces have different surroundings, as at the ends of a repeated
   passage, every string is sorted by itself: by the ranks of its two halves.

Sorted rows are cut into tasks anywhere, so no task gets all rows of a rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.llm.textbatch import mix, ranges, slices, text_bytes
from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

SLICE_BYTES = 50_000  # so that the numbers of a slice stay in the processor's cache
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)  # a 64-bit number for each byte


class Ranks:
    """Fingerprints of any piece of a slice of texts."""

    def __init__(self, raw: np.ndarray):
        n = len(raw)
        power = np.full(n + 1, _BASE, np.uint64)
        power[0] = 1
        self._sum = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[raw] * np.cumprod(power, dtype=np.uint64)[:n], dtype=np.uint64, out=self._sum[1:])
        power[1:] = _BACK
        self._back = np.cumprod(power, dtype=np.uint64)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sum[end] - self._sum[start]) * self._back[start])

    def each(self, length: int) -> np.ndarray:
        """The rank of the ``length`` bytes from every position on."""
        return mix((self._sum[length:] - self._sum[:-length]) * self._back[:-length])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n - width + 1], before[width - 1:n])


def _runs(texts: pa.Array, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Row, piece, rank of the whole, start and end of each run of strings that share a piece."""
    raw, at = text_bytes(texts)
    piece = max(1, min_bytes // 2)
    if len(raw) < min_bytes:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    ranks = Ranks(raw)
    values = ranks.each(piece)
    least = smallest(values, min_bytes - piece + 1)
    size = np.diff(at)
    inside = ranges(at[:-1], np.maximum(size - min_bytes + 1, 0))  # where the strings start
    first = np.ones(len(inside), bool)
    # A new run begins with a text, with another rank, or when the piece chosen has been passed.
    first[1:] = (np.diff(inside) != 1) | (least[inside[1:]] != least[inside[:-1]]) | (values[inside[:-1]] == least[inside[:-1]])
    row = np.repeat(np.arange(len(size)), np.maximum(size - min_bytes + 1, 0))
    first[1:] |= row[1:] != row[:-1]
    begin = np.flatnonzero(first)
    last = np.append(begin[1:], len(inside))[:len(begin)] - 1
    start, end = inside[begin], inside[last] + min_bytes
    owner = row[begin]
    return owner, least[start], ranks.of(start, end), start - at[owner], end - at[owner]


def _in_order(rows: DataFrame, ranks: list[str]) -> DataFrame:
    """Rows sorted by rank and then as they occur."""
    order = [*ranks, "id", "twin", "start"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _ranks_of(batch: pa.RecordBatch, ranks: list[str]) -> np.ndarray:
    return np.stack([batch[r].to_numpy() for r in ranks])


def _sift_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted runs, those that came before (``again``) and those that share no more than their piece.

    The first and the last piece of a task may go on in the next one. They
    count as shared, so their strings are looked at one by one.
    """
    held = None  # the latest run unlike the one before it: what follows tells whether its piece is shared
    piece = whole = None
    for batch in filter(len, batches):
        pieces, wholes = _ranks_of(batch, ["piece", "whole"])
        new_piece = np.append(piece is None or pieces[0] != piece, pieces[1:] != pieces[:-1])
        new = new_piece | np.append(piece is None or wholes[0] != whole, wholes[1:] != wholes[:-1])
        begins = np.flatnonzero(new)
        shared = ~new_piece[begins]
        if len(begins):
            if held is not None and (held[1] or shared[0]):
                yield held[0]
            follows = np.append(shared[1:], False)
            opened = shared | follows
            opened[0] |= piece is None
            last = int(begins[-1])
            held = _sifted(batch.slice(last, 1), False), bool(opened[-1])
            yield _sifted(batch.take(pa.array(begins[:-1][opened[:-1]])), False)
        yield _sifted(batch.filter(pa.array(~new)), True)
        piece, whole = pieces[-1], wholes[-1]
    if held is not None:
        yield held[0]


def _sifted(rows: pa.RecordBatch, again: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(rows[c] for c in ("id", "twin", "start", "size")), pa.array(np.full(len(rows), again))], names=["id", "twin", "start", "size", "again"])


def _sift_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted strings, those equal to the one before; also the first and last of the task, with their ranks."""
    task, before, last = TaskContext.get().partitionId(), None, None
    names = ["id", "twin", "start", "one", "two", "edge"]
    edge = lambda batch, at, end: pa.RecordBatch.from_arrays([*(batch[c].slice(at, 1) for c in names[:5]), pa.array([2 * task + end], pa.int64())], names=names)
    for batch in filter(len, batches):
        ranks = _ranks_of(batch, ["one", "two"])
        again = np.append(before is not None and (ranks[:, 0] == before).all(), (ranks[:, 1:] == ranks[:, :-1]).all(axis=0))
        if before is None:
            yield edge(batch, 0, 0)
        rows = batch.filter(pa.array(again))
        yield pa.RecordBatch.from_arrays([*(rows[c] for c in names[:5]), pa.nulls(len(rows), pa.int64())], names=names)
        before, last = ranks[:, -1], batch
    if last is not None:
        yield edge(last, len(last) - 1, 1)


def _twin(docs: DataFrame, doc_id: str, text: str) -> Column:
    """What tells different texts of one id apart; 0 if no id occurs twice."""
    repeated = not docs.groupBy(doc_id).count().where("count > 1").isEmpty()
    return F.xxhash64(text) if repeated else F.lit(0).cast("long")


def _stretches(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Where strings occur that started before: ``id``, ``twin``, ``start`` and ``size``; stretches may overlap."""
    spark = texts.sparkSession

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"], SLICE_BYTES):
                row, piece, whole, start, end = _runs(part, min_bytes)
                owner = pa.array(row + done)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(owner), batch["twin"].take(owner), pa.array(piece.view(np.int64)), pa.array((whole >> np.uint64(33)).astype(np.int32)),
                     pa.array(start.astype(np.int32)), pa.array((end - start).astype(np.int32))], names=["id", "twin", "piece", "whole", "start", "size"])
                done += len(part)

    found = _in_order(texts.mapInArrow(runs, "id long, twin long, piece long, whole int, start int, size int"), ["piece", "whole"])
    sifted = persist_table(found.mapInArrow(_sift_runs, "id long, twin long, start int, size int, again boolean"), fresh_location(spark, "runs"))
    ends = sifted.where("not again").groupBy("id", "twin").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    ends = persist_table(ends, fresh_location(spark, "run-ends"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = min_bytes // 2
        for batch in batches:
            for i in range(len(batch)):
                raw, _ = text_bytes(batch["text"].slice(i, 1).cast(pa.large_string()))
                ranks, first, size = Ranks(raw), *(batch[c][i].values.to_numpy().astype(np.int64) for c in ("starts", "sizes"))
                start = np.unique(ranges(first, size - min_bytes + 1))
                one, two = ranks.of(start, start + half), ranks.of(start + half, start + min_bytes)
                owner = pa.array(np.full(len(start), i))
                yield pa.RecordBatch.from_arrays([batch["id"].take(owner), batch["twin"].take(owner), pa.array(start.astype(np.int32)),
                                                  pa.array(one.view(np.int64)), pa.array((two >> np.uint64(33)).astype(np.int32))], names=["id", "twin", "start", "one", "two"])

    ends = ends.withColumnsRenamed({"id": "_id", "twin": "_twin"})
    single = texts.join(ends, F.col("id").eqNullSafe(F.col("_id")) & (F.col("twin") == F.col("_twin"))).select("id", "twin", "text", "starts", "sizes")
    ordered = _in_order(single.mapInArrow(strings, "id long, twin long, start int, one long, two int"), ["one", "two"])
    again = persist_table(ordered.mapInArrow(_sift_strings, "id long, twin long, start int, one long, two int, edge long"), fresh_location(spark, "strings"))
    # Two rows a task: the first string of one may equal the last of the task before.
    before = Window.orderBy("edge")
    edges = again.where("edge is not null").withColumn("same", (F.lag("one").over(before) == F.col("one")) & (F.lag("two").over(before) == F.col("two"))).where("same and edge % 2 = 0")
    return reduce(DataFrame.unionByName, [
        sifted.where("again").drop("again"),
        *[rows.select("id", "twin", "start", F.lit(min_bytes).alias("size")) for rows in (again.where("edge is null"), edges)]])


def _merged(starts: Column, sizes: Column) -> Column:
    """Stretches without overlaps, as a list of starts and ends in turn."""
    @F.arrow_udf("array<int>")
    def merge(first: pa.Array, size: pa.Array) -> pa.Array:
        found = []
        for a, n in zip(first, size):
            start = a.values.to_numpy()
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate((start + n.values.to_numpy())[order])
            apart = np.append(True, start[1:] > end[:-1])
            found.append(np.column_stack([start[apart], end[np.append(apart[1:], True)]]).ravel())
        return pa.array(found, pa.list_(pa.int32()))

    return merge(starts, sizes)


def _cut(text: Column, stretches: Column) -> Column:
    """What is left of a text without its stretches, the bytes gone and the number of stretches."""
    @F.arrow_udf("struct<kept:binary,n_removed:long,n_spans:long>")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, own in zip(texts, gone):
            raw = (text.as_py() or "").encode()
            edges = [0, *(own.as_py() or ()), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(len(raw) - len(kept[-1]))
            spans.append(len(edges) // 2 - 1)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    return cut(text, stretches)


def without_repeated_passages(docs: DataFrame, min_bytes: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept`` (the bytes left), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (stretches cut out) to every row.

    Texts are taken as UTF-8 bytes and strings may begin or end inside a
    character, so ``kept`` is binary. What occurs again is judged on the texts
    as given. Documents come in order of their ids, a null id first; texts that
    share an id follow a hash. Rows equal in id and text count as one document
    and get the same result. A null text is empty. Existing columns of the
    names above are replaced; an empty table stays empty.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    twin = _twin(docs, doc_id, text)
    gone = _stretches(docs.select(F.col(doc_id).alias("id"), twin.alias("twin"), F.col(text).alias("text")), min_bytes)
    gone = gone.groupBy(F.col("id").alias("_id"), F.col("twin").alias("_twin")).agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    gone = persist_table(gone.select("_id", "_twin", _merged(F.col("starts"), F.col("sizes")).alias("_gone")), fresh_location(docs.sparkSession, "stretches"))
    return (docs.withColumn("_text", twin).join(gone, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_twin")), "left")
                .withColumn("_cut", _cut(F.col(text), F.col("_gone")))
                .select(*docs.columns, "_cut.kept", F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_bytes"), "_cut.n_removed", "_cut.n_spans"))
